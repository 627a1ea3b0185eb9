"""Parser for the zone lookup, a hand-edited CSV file with one record per line.

Spark's CSV reader silently repairs stray and unclosed quotes. Malformed lookup records should be
quarantined for review, so lines are validated against a regex built from the schema instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    length,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    substring,
    when,
)

from cabstand.operators.dedup import keep_greatest
from cabstand.schemas import ZONES

# Regex for a complete field of each column type, quoted or unquoted.
_FIELD_PATTERNS = {
    "bigint": r'([0-9]{1,18}|"[0-9]{1,18}")',
    "string": r'("(?:[^"]++|"")*+"|[^",][^,]*+|)',
}
_ZONE_LINE_PATTERN = (
    r"\A" + ",".join(_FIELD_PATTERNS[sql_type] for sql_type in ZONES.values()) + r"\z"
)


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a lookup file into `line_no` (1-based) and `line_text` columns."""
    # Read the whole file as one record, since line numbers are lost across input splits.
    text = regexp_replace("value", r"\A\x{FEFF}|\r?\n\z", "")
    lines = spark.read.text(path, wholetext=True).select(
        posexplode(split(text, r"\r?\n"))
    )
    return lines.selectExpr("CAST(pos + 1 AS bigint) AS line_no", "col AS line_text")


def parse_zones(lines: DataFrame) -> DataFrame:
    """Parse well-formed lines into zones and deduplicate by id, keeping the last occurrence.

    Empty fields become null. All other text, including `N/A`, is preserved.
    """
    fields = [
        _unquote(regexp_extract("line_text", _ZONE_LINE_PATTERN, group_index))
        .cast(sql_type)
        .alias(name)
        for group_index, (name, sql_type) in enumerate(ZONES.items(), start=1)
    ]
    zones = lines.filter(col("line_text").rlike(_ZONE_LINE_PATTERN)).select(
        *fields, "line_no"
    )
    return keep_greatest(zones, ["locationid"], ["line_no"]).drop("line_no")


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that cannot be parsed as zones, including the header and blank lines."""
    return lines.filter(~col("line_text").rlike(_ZONE_LINE_PATTERN))


def _unquote(field: Column) -> Column:
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return nullif(when(field.startswith('"'), unquoted).otherwise(field), lit(""))
