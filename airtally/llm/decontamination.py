"""Find benchmark passages in documents with a prefix-filtered set join, using only Spark SQL.

A document contains a benchmark window only if it contains all of the window's shingles. With shingles
ordered by ascending corpus frequency, the prefix filter therefore needs only the first one (Chaudhuri,
Ganti and Kaushik, 2006). Its offset in the window gives a candidate start position. Candidates are
bounds-checked against the document length and then verified by comparing the words.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from airtally.operators.skew import size_aware_join
from airtally.workspace import Store, intermediate_tables, materialize

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    shingle_width: int = 4,
    doc_id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``hit_spans`` and the sorted matching ``item_ids`` per document.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Each item is split into
    sliding windows of ``window`` words, and a shorter item forms a single window. A word is a hit if it
    lies in an occurrence of a window; spans are maximal zero-based, half-open ranges of such words.

    Null texts have no words. Items may be duplicated or share windows; an item with a null ID produces hits
    but isn't listed. Rows with the same document ID, including null, are merged into one document with the
    union of their hits and their maximum length. ``shingle_width`` only tunes the filter and doesn't affect
    the result.
    """
    texts = docs.select(
        struct(col(doc_id_col).alias("id")).alias("doc"), col(text_col).alias("text")
    )
    items = benchmark.select(
        col(item_id_col).alias("item_id"), _extract_words(item_text_col).alias("words")
    )
    with intermediate_tables(docs.sparkSession, "decontamination") as store:
        windows = store(_build_benchmark_windows(items, window), "windows")
        shingles = store(_build_window_shingles(windows, shingle_width), "shingles")
        postings = store(_build_postings(texts, shingles, store), "postings")
        matches = postings.filter("token IS NOT NULL")
        prefixes = store(_build_prefix_index(shingles, matches), "prefixes")
        candidates = store(_find_candidate_spans(matches, prefixes), "candidates")
        occurrences = store(
            _verify_candidates(texts, candidates, windows), "occurrences"
        )

        lengths = postings.groupBy("doc").agg(
            F.max("n_words").cast("long").alias("n_words")
        )
        report = lengths.join(_aggregate_hit_spans(occurrences), "doc", "left").join(
            _collect_item_ids(occurrences, windows), "doc", "left"
        )
        report = report.select(
            col("doc.id").alias("doc_id"),
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            coalesce("hit_spans", array()).alias("hit_spans"),
            coalesce("item_ids", array()).alias("item_ids"),
        )
        return materialize(report, "contamination")


def is_contaminated(min_percent: int = 5) -> Column:
    """Return whether a ``find_contamination`` row has hits and they cover at least ``min_percent`` of its words."""
    return (col("n_hit") > 0) & (100 * col("n_hit") >= min_percent * col("n_words"))


def _extract_words(text_col: str) -> Column:
    lowercased = translate(
        coalesce(col(text_col), lit("")), ascii_uppercase, ascii_lowercase
    )
    return regexp_extract_all(lowercased, lit(_WORD), 0)


def _build_benchmark_windows(items: DataFrame, window: int) -> DataFrame:
    starts = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    windows = transform(
        starts, lambda start: array_join(F.slice("words", start, window), " ")
    )
    exploded = items.filter(size("words") > 0).select(
        "item_id", explode(windows).alias("window")
    )
    return exploded.groupBy("window").agg(collect_set("item_id").alias("item_ids"))


def _explode_shingles(words_col: str, width: int) -> Column:
    """Generate each position (``place``) with its null-padded shingle of ``width`` words.

    An empty array produces one row of nulls.
    """
    shifted = (
        F.slice(words_col, n + 1, size(words_col)).alias(f"w{n}") for n in range(width)
    )
    return posexplode_outer(arrays_zip(*shifted)).alias("place", "shingle")


def _hash_shingle(width: int) -> Column:
    # xxhash64 skips nulls, so padding doesn't affect the token of a window shorter than a shingle.
    return xxhash64(*(col("shingle")[f"w{n}"] for n in range(width)))


def _build_window_shingles(windows: DataFrame, width: int) -> DataFrame:
    tokenized = windows.withColumn("words", split("window", " "))
    shingles = tokenized.select(
        "window", size("words").alias("length"), _explode_shingles("words", width)
    )
    return shingles.filter(
        (col("place") == 0) | (col("place") + width <= col("length"))
    ).select(
        "window",
        "length",
        col("place").alias("offset"),
        least("length", lit(width)).alias("width"),
        _hash_shingle(width).alias("token"),
    )


def _build_postings(texts: DataFrame, shingles: DataFrame, store: Store) -> DataFrame:
    """Return the corpus positions of benchmark shingles. Every document gets a row, possibly with a null token."""
    widths = [row.width for row in shingles.select("width").distinct().collect()] or [1]
    tokens = store(
        shingles.select("token", lit(True).alias("is_known")).distinct(), "tokens"
    )
    # Wrap in explode so each document is tokenized once rather than once per word.
    tokenized = texts.select(
        "doc", explode(array(_extract_words("text"))).alias("words")
    )
    positions = tokenized.select("doc", "words", size("words").alias("n_words"))
    positions = positions.select(
        "doc", "n_words", _explode_shingles("words", max(widths))
    )
    positions = positions.select(
        "doc",
        "n_words",
        "place",
        explode(array(*map(_hash_shingle, widths))).alias("token"),
    )
    joined = size_aware_join(positions, tokens, ["token"], "left").filter(
        "is_known OR coalesce(place, 0) = 0"
    )
    return joined.select(
        "doc", "n_words", "place", when(col("is_known"), col("token")).alias("token")
    )


def _build_prefix_index(shingles: DataFrame, matches: DataFrame) -> DataFrame:
    """Map each token to ``shapes``: the distinct (shingle offset, window length) pairs where it is the rarest shingle.

    The number of pairs depends on the window size and stays bounded however many windows share the token.
    """
    sort_key = struct(
        coalesce("count", lit(0)).alias("count"), "token", "offset", "length"
    )
    with_counts = shingles.join(matches.groupBy("token").count(), "token", "left")
    rarest = (
        with_counts.groupBy("window")
        .agg(F.min(sort_key).alias("prefix"))
        .select("prefix.*")
        .filter("count > 0")
    )
    return rarest.groupBy("token").agg(
        collect_set(struct("offset", "length")).alias("shapes")
    )


def _find_candidate_spans(matches: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each document's candidate word spans from its prefix token matches, dropping any out of bounds."""
    aligned = size_aware_join(matches, prefixes, ["token"]).select(
        "doc", "n_words", "place", inline("shapes")
    )
    in_bounds = aligned.withColumn("start", expr("place - offset")).filter(
        "start >= 0 AND start + length <= n_words"
    )
    return in_bounds.groupBy("doc").agg(
        collect_set(struct("start", "length")).alias("stretches")
    )


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, windows: DataFrame
) -> DataFrame:
    def extract_window(span: Column) -> Column:
        words = F.slice("words", span.start + 1, span["length"])
        end = span.start + size(words)
        return struct(
            span.start.alias("start"),
            end.alias("end"),
            array_join(words, " ").alias("window"),
        )

    candidate_docs = size_aware_join(texts, candidates, ["doc"])
    tokenized = candidate_docs.select(
        "doc", "stretches", explode(array(_extract_words("text"))).alias("words")
    )
    candidate_windows = tokenized.select(
        "doc", inline(transform("stretches", extract_window))
    )
    return size_aware_join(
        candidate_windows, windows.select("window"), ["window"], "semi"
    )


def _collect_item_ids(occurrences: DataFrame, windows: DataFrame) -> DataFrame:
    matched = size_aware_join(occurrences, windows, ["window"]).select(
        "doc", explode("item_ids").alias("item_id")
    )
    return matched.groupBy("doc").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )


def _aggregate_hit_spans(occurrences: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = occurrences.withColumn(
        "is_first", coalesce(col("start") > prev_max_end, lit(True))
    )
    spans = flagged.withColumn("span", count_if("is_first").over(window_spec)).groupBy(
        "doc", "span"
    )
    spans = spans.agg(
        F.min("start").cast("long").alias("start"),
        F.max("end").cast("long").alias("end"),
    )
    return spans.groupBy("doc").agg(
        F.sum(col("end") - col("start")).alias("n_hit"),
        sort_array(collect_list(struct("start", "end"))).alias("hit_spans"),
    )
