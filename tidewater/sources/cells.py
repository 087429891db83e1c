"""Decoding wide-column export records into cells.

An export record is a row key (UTF-8 bytes) and a payload: a UTF-8 JSON
array of cells ``{family, qualifier, ts, value}``.  A payload that is not
valid UTF-8 or not one complete JSON array rejects its whole record.  The
cell model is the classic sparse wide-column map (row key, column family,
qualifier, timestamp) -> value, kept here as a long DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.sources.json_lines import parse_variant, single_json_value, variant_kind

CELL_ARRAY = "array<struct<family:string,qualifier:string,ts:bigint,value:string>>"
CELL_KEY = ["row_key", "family", "qualifier", "ts"]
CELL_SCHEMA = "row_key string, family string, qualifier string, ts bigint, value string"


def decode_records(records: DataFrame) -> DataFrame:
    """Records with ``row_key`` as text and ``cells`` decoded; ``cells`` is NULL for a rejected record."""
    text = F.col("payload").cast("string")
    v = parse_variant(text)
    complete = (
        F.is_valid_utf8(text)
        & v.isNotNull()
        & variant_kind(v).startswith("ARRAY")
        & F.rtrim(text).endswith("]")
        & single_json_value(text)
    )
    cells = F.when(complete, F.try_variant_get(v, "$", CELL_ARRAY))
    return records.select(
        "source_file", F.col("row_key").cast("string").alias("row_key"), "payload", cells.alias("cells")
    )


def explode_cells(decoded: DataFrame) -> DataFrame:
    """One row per cell of every accepted record."""
    return decoded.filter(F.col("cells").isNotNull()).select("source_file", "row_key", F.inline("cells"))


def split_by_family(cells: DataFrame, families: list[str]) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) cells by whether the family is declared, exact text."""
    declared = F.col("family").isin(*families)
    return cells.filter(declared), cells.filter(~declared | F.col("family").isNull())


def distinct_cells(cells: DataFrame) -> DataFrame:
    """One cell per coordinate; when a coordinate carries several values the smallest is kept."""
    return cells.groupBy(*CELL_KEY).agg(F.min("value").alias("value"))
