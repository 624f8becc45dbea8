"""Parsing of the province lookup table and enrichment with province names."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by

# Default name in reports for null and unmatched codes: "unknown province".
UNKNOWN_PROVINCE = "未知省份"


def parse_provinces(lines: DataFrame) -> DataFrame:
    """Parse ``<code> <name>`` lines, skipping malformed lines and keeping the last name for each code."""
    parsed = lines.selectExpr(
        "line_no",
        "split_part(line_text, ' ', 1) AS province_code",
        "split_part(line_text, ' ', 2) AS province",
    )
    return (
        parsed.filter("province_code <> '' AND province <> ''")
        .groupBy("province_code")
        .agg(max_by("province", "line_no").alias("province"))
    )


def with_province(df: DataFrame, provinces: DataFrame) -> DataFrame:
    """Add the ``province`` name for each ``province_code``.

    Reports call this on totals per code, never on individual messages. Spark broadcasts the lookup
    table if it is small enough; otherwise the join shuffles only those few aggregated rows.
    """
    return df.join(provinces, "province_code", "left").fillna(
        {"province": UNKNOWN_PROVINCE}
    )
