"""Convert a multi-party conversation into one training example per participant."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    explode_outer,
    expr,
    first,
    floor,
    format_string,
    get,
    isnull,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    regexp_replace,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from airtally.operators.skew import size_aware_join
from airtally.workspace import materialize

# Range partitioning collects a sample of the keys, so text in the partition key is truncated to this length.
_RANGE_KEY_LENGTH = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters that wrap each turn. The defaults are ChatML, and ``%s`` is the speaker's name."""

    system: str = "<|im_start|>system\n"
    assistant: str = "<|im_start|>assistant\n"
    named_user: str = "<|im_start|>user name=%s\n"
    end: str = "<|im_end|>"
    separator: str = "\n"


def rotate_perspectives(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    conv_id_col: str = "conv_id",
    turn_col: str = "turn",
    speaker_col: str = "role",
    text_col: str = "text",
    system_speaker: str = "system",
    turns_per_part: int | None = None,
) -> DataFrame:
    """Render each conversation once per participant, with them as the assistant and the others as named users.

    Returns ``conv_id``, ``part``, ``perspective``, ``n_turns``, ``text`` and ``loss_spans``: half-open
    character ranges covering the participant's own messages and their end tokens. Turns by
    ``system_speaker`` are always rendered as system messages, and that speaker gets no example of its own.

    By default a conversation is rendered whole, as part 0, so its distinct turns must fit in one row.
    Set ``turns_per_part`` to bound the example size. Conversations are then split into consecutive parts of
    that many distinct turns, numbered from 0 and rendered for the participants who speak in them. Later parts
    are prefixed with context: the first part's leading system messages, the latest preceding system turn and
    the latest preceding participant turn. Context turns count toward ``n_turns`` but are excluded from the
    loss spans, so every turn is trained on once.

    Ties in turn number are broken by speaker and text, and null turn numbers sort last. Exact duplicate rows
    are deduplicated. A null speaker becomes ``unknown``, null text becomes empty, and null IDs form one
    conversation. A part with only system turns produces one row, with a null perspective and no spans.
    """
    normalized = turns.select(
        col(conv_id_col).alias("conv_id"),
        col(turn_col).cast("long").alias("turn"),
        coalesce(col(speaker_col).cast("string"), lit("unknown")).alias("speaker"),
        coalesce(col(text_col), lit("")).alias("text"),
    )
    message = struct(
        isnull("turn").alias("is_unnumbered"), "turn", "speaker", "text", "is_context"
    )
    if turns_per_part is None:
        parts = normalized.withColumns(
            {"part": lit(0).cast("long"), "is_context": lit(False)}
        )
    else:
        parts = _split_into_parts(normalized, system_speaker, turns_per_part)
    dialogues = parts.groupBy("conv_id", "part").agg(
        sort_array(collect_set(message)).alias("turns")
    )
    speakers = F.filter("turns", lambda message: ~message.is_context).speaker
    participants = array_remove(array_distinct(speakers), system_speaker)
    perspectives = dialogues.withColumn("perspective", explode_outer(participants))

    def apply_template(message: Column) -> Column:
        is_assistant = message.speaker.eqNullSafe(col("perspective"))
        user = format_string(
            template.named_user, regexp_replace(message.speaker, r"\s+", "_")
        )
        header = (
            when(is_assistant, template.assistant)
            .when(message.speaker == system_speaker, template.system)
            .otherwise(user)
        )
        body = concat(message.text, lit(template.end))
        return struct(
            (is_assistant & ~message.is_context).alias("in_loss"),
            header.alias("header"),
            body.alias("body"),
        )

    rendered = transform(
        "turns",
        lambda message: concat(message.header, message.body, lit(template.separator)),
    )
    return perspectives.withColumn("turns", transform("turns", apply_template)).select(
        "conv_id",
        "part",
        "perspective",
        size("turns").alias("n_turns"),
        array_join(rendered, "").alias("text"),
        _build_loss_spans(col("turns"), len(template.separator)).alias("loss_spans"),
    )


def _split_into_parts(
    turns: DataFrame, system_speaker: str, turns_per_part: int
) -> DataFrame:
    # Wrap the ID in a struct to make the join key null-safe.
    indexed = _with_positions(turns.withColumn("conv", struct("conv_id")).distinct())
    parts = indexed.withColumns(
        {"part": expr(f"position DIV {turns_per_part:d}"), "is_context": lit(False)}
    )
    context = indexed.join(
        _get_context_positions(parts, system_speaker), ["conv", "position"]
    )
    return parts.unionByName(context.withColumn("is_context", lit(True))).drop(
        "position"
    )


def _with_positions(turns: DataFrame) -> DataFrame:
    """Add each distinct turn's zero-based position within its conversation.

    Turns are sorted within range partitions, so the per-conversation window runs only over partition counts.
    """
    sort_keys = ["conv", isnull("turn"), "turn", "speaker"]
    partitioned = turns.repartitionByRange(
        *sort_keys, substring("text", 1, _RANGE_KEY_LENGTH)
    )
    id_columns = {
        "slice": spark_partition_id(),
        "serial": monotonically_increasing_id(),
    }
    # Materialize because recomputation would sample different partition boundaries.
    ordered = materialize(
        partitioned.sortWithinPartitions(*sort_keys, "text").withColumns(id_columns),
        "ordered",
    )
    partition_stats = ordered.groupBy("conv", "slice").agg(
        count("*").alias("size"), F.min("serial").alias("first")
    )
    n_preceding = F.sum("size").over(Window.partitionBy("conv").orderBy("slice")) - col(
        "size"
    )
    offsets = materialize(
        partition_stats.select(
            "conv", "slice", (n_preceding - col("first")).alias("shift")
        ),
        "shifts",
    )
    with_offsets = size_aware_join(ordered, offsets, ["conv", "slice"])
    return with_offsets.select(
        *turns.columns, (col("serial") + col("shift")).alias("position")
    )


def _get_context_positions(turns: DataFrame, system_speaker: str) -> DataFrame:
    """Return the positions of the context turns to prepend to each part after the first."""
    is_system = col("speaker") == system_speaker
    position = col("position")
    parts = turns.groupBy("conv", "part").agg(
        coalesce(F.min(when(~is_system, position)), count("*")).alias("opening_end"),
        F.max(when(is_system, position)).alias("last_narrated"),
        F.max(when(~is_system, position)).alias("last_spoken"),
    )
    preceding_parts = (
        Window.partitionBy("conv")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_end = first("opening_end").over(preceding_parts)
    opening_positions = when(
        opening_end > 0, sequence(lit(0), opening_end - 1)
    ).otherwise(array())
    latest_positions = array(
        F.max("last_narrated").over(preceding_parts),
        F.max("last_spoken").over(preceding_parts),
    )
    context = parts.withColumn(
        "positions", array_union(opening_positions, latest_positions)
    )
    return context.select(
        "conv", "part", explode(array_compact("positions")).alias("position")
    )


def _build_loss_spans(messages: Column, separator_length: int) -> Column:
    def build_span(message: Column, next_start: Column) -> Column:
        end = next_start - separator_length
        return when(
            message.in_loss,
            struct((end - length(message.body)).alias("start"), end.alias("end")),
        )

    lengths = transform(
        messages,
        lambda turn: length(turn.header) + length(turn.body) + separator_length,
    )
    return array_compact(
        zip_with(messages, _prefix_sums(lengths.cast("array<long>")), build_span)
    )


def _prefix_sums(values: Column) -> Column:
    """Compute inclusive prefix sums with a Hillis-Steele scan, doubling the stride at each step.

    Appending the sums one by one would copy the array for every element.
    """

    def apply_scan_step(sums: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    return aggregate(
        sequence(lit(0), floor(log2(size(values)))), values, apply_scan_step
    )
