"""Profiling of keys and value types in schemaless JSON payloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    from_json,
    isnotnull,
    lit,
    posexplode,
    regexp_replace,
    replace,
    when,
)

from airtally.operators.messages import STRICT_JSON_OPTIONS

# Matches a JSON string after its opening quote. The closing quote is optional, so truncated text is scanned only once.
_STRING_TAIL_PATTERN = r'((?:[^"\\]++|\\.)*+"?)'

# A value's first character identifies its type. All numbers map to '0' to limit the number of distinct schemas.
_FIRST_CHAR_CODE_SQL = "if(text >= '-' AND text < ':', ascii('0'), ascii(text))"
_JSON_TYPE_SQL = """CASE char(initials[place]) WHEN ' ' THEN 'string' WHEN '0' THEN 'number' WHEN '{' THEN 'object'
    WHEN '[' THEN 'array' WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'null' END"""


def payload_key_profile(records: DataFrame) -> DataFrame:
    """Return payload counts and first and last seen times per service, top-level key and JSON type.

    Payloads are aggregated by schema (ordered keys and types) first, so only a few rows
    are exploded by key. For duplicate keys, the last value is used.
    """
    parsed_payload = from_json(
        _add_string_markers(col("payload")), "map<string,string>", STRICT_JSON_OPTIONS
    )
    schema_counts = (
        records.select("append_time", explode(array(parsed_payload)).alias("body"))
        .filter(isnotnull("body"))
        .selectExpr(
            "append_time", "map_keys(body) AS json_keys", "map_values(body) AS texts"
        )
        .groupBy(
            expr(
                "get(texts, size(texts) - int(array_position(reverse(json_keys), ' serviceName'))) AS service"
            ),
            "json_keys",
            expr(f"transform(texts, text -> {_FIRST_CHAR_CODE_SQL}) AS initials"),
        )
        .agg(
            count("*").alias("payloads"),
            F.min("append_time").alias("first"),
            F.max("append_time").alias("last"),
        )
    )
    return (
        schema_counts.select("*", posexplode("json_keys").alias("place", "marked_key"))
        .filter(
            "place = size(json_keys) - array_position(reverse(json_keys), marked_key)"
        )
        .groupBy(
            _strip_string_markers("service").alias("service_name"),
            _strip_string_markers("marked_key").alias("json_key"),
            expr(_JSON_TYPE_SQL).alias("json_type"),
        )
        .agg(
            F.sum("payloads").alias("message_count"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )


def _add_string_markers(payload: Column) -> Column:
    """Prefix every JSON string with a space so that 5 and "5" stay distinct when parsed as text.

    If the payload has no escapes, adding a space after every quote is enough, because a space
    after a closing quote is insignificant whitespace.
    """
    regex_marked = regexp_replace(payload, f'"{_STRING_TAIL_PATTERN}', '" $1')
    return when(payload.contains("\\"), regex_marked).otherwise(
        replace(payload, lit('"'), lit('" '))
    )


def _strip_string_markers(col_name: str) -> Column:
    """Remove the space marker from a decoded string, or from the strings in a nested value's JSON text."""
    return regexp_replace(col_name, f'(?s)^ (.*)|(") {_STRING_TAIL_PATTERN}', "$1$2$3")
