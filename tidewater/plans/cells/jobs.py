"""Wide-column cell tables: importing export records, re-importing without duplicates, backups and restores.

A cell table is a long table (row_key, family, qualifier, ts, value) whose
declared column families are recorded as a table property.  An import only
appends the cells that the table lacks, in row-key order, so that the cells of
one user or a range of users are read without the rest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.key_ranges import describe_files, in_key_order, key_files, read_between, read_files
from tidewater.operators.lineage import written_once
from tidewater.operators.pairs import SLICE_ROWS, pairs_within
from tidewater.operators.recommend import BLOCK_ROWS, PART_LINKS, recommend
from tidewater.operators.tables import replace_table, restore_table, snapshot_table
from tidewater.operators.workspace import Workspace
from tidewater.sources.cells import CELL_KEY, CELL_SCHEMA, decode_records, distinct_cells, explode_cells, split_by_family
from tidewater.sources.files import read_sequence_cells
from tidewater.sources.tables import read_table

SESSION_FAMILIES = ["Engagements", "Sales"]
RECOMMENDATION_FAMILIES = ["Recommendations"]
SESSION_PREFIX = "session-export"
RECOMMENDATION_PREFIX = "recommendation-export"
BACKUP_RETENTION_DAYS = 7
# Users looked up unless the caller names others.
FIRST_USER, END_USER = "u000100000", "u000200000"
RECOMMENDED_PRODUCTS = 5
# Table, start of the export's name and column families of each import from files.
FILE_IMPORTS = [
    ("SessionHistory", SESSION_PREFIX, SESSION_FAMILIES),
    ("PersonalizedProducts", RECOMMENDATION_PREFIX, RECOMMENDATION_FAMILIES),
]


def records_table(spark: SparkSession, data_dir: str, prefix: str) -> DataFrame:
    return read_table(spark, data_dir, "cell_records").filter(F.col("source_file").startswith(prefix))


def declare_cell_table(spark: SparkSession, table: str, families: list[str]) -> None:
    """Create the cell table with its column families, if absent."""
    if spark.catalog.tableExists(table):
        return
    spark.sql(
        f"CREATE TABLE {table} ({CELL_SCHEMA}) USING parquet "
        f"TBLPROPERTIES ('column_families' = '{','.join(families)}')"
    )


def append_missing_cells(spark: SparkSession, incoming: DataFrame, table: str) -> None:
    """Append the cells of ``incoming`` whose coordinates ``table`` lacks, in row-key order.

    ``incoming`` is stored in row-key order, with one cell per coordinate.
    Only those files of the table are read whose keys overlap its files' keys.
    """
    arriving = describe_files(spark, incoming.inputFiles(), "row_key", incoming.schema)
    touched = [f for f in key_files(spark, table, "row_key") if any(f.touches(new) for new in arriving)]
    if touched:
        stored = read_files(spark, table, touched).alias("stored")
        incoming = incoming.alias("incoming")
        # A missing part of a coordinate equals a missing one.
        same = [F.col(f"incoming.{c}").eqNullSafe(F.col(f"stored.{c}")) for c in CELL_KEY]
        incoming = incoming.join(stored, same, "left_anti")
        if incoming.isEmpty():
            return
    in_key_order(incoming, CELL_KEY).write.insertInto(table)


def import_cells(
    spark: SparkSession,
    records: DataFrame,
    table: str,
    families: list[str],
    rejected_cells_table: str,
    rejected_records_table: str,
) -> DataFrame:
    """Import export records into ``table``; cells already stored are kept and never duplicated.

    Records whose payload does not decode go to ``rejected_records_table``,
    cells of undeclared families to ``rejected_cells_table``.  A failed import
    leaves the stored cells as they were and can be repeated.
    """
    declare_cell_table(spark, table, families)
    with written_once(decode_records(records), "decoded-cells") as decoded:
        accepted, rejected = split_by_family(explode_cells(decoded), families)
        rejected.write.mode("overwrite").format("parquet").saveAsTable(rejected_cells_table)
        (
            decoded.filter(F.col("cells").isNull())
            .select("source_file", "row_key", "payload")
            .write.mode("overwrite")
            .format("parquet")
            .saveAsTable(rejected_records_table)
        )
        with written_once(in_key_order(distinct_cells(accepted), CELL_KEY), "incoming-cells") as incoming:
            append_missing_cells(spark, incoming, table)
    return spark.table(table).select("row_key", "family", "qualifier", "ts", "value")


def user_cells(spark: SparkSession, table: str, start: str, end: str) -> DataFrame:
    """The stored cells whose row key is at or after ``start`` and before ``end``; a user X has the keys from 'X#' to 'X$'."""
    return read_between(spark, table, "row_key", start, end).select("row_key", "family", "qualifier", "ts", "value")


def import_cell_files(ws: Workspace, folder: str) -> DataFrame:
    """Import the SequenceFiles of session and recommendation exports under ``folder``, each into its own table."""
    imported = None
    for table, prefix, families in FILE_IMPORTS:
        records = read_sequence_cells(ws.spark, f"{folder}/{prefix}*").withColumn("source_file", F.lit(f"{prefix}*"))
        cells = import_cells(
            ws.spark, records, ws.table(table), families,
            ws.table(f"{table}_rejected_cells"), ws.table(f"{table}_rejected_records"),
        ).select(F.lit(table).alias("table_name"), "*")
        imported = cells if imported is None else imported.unionByName(cells)
    return imported


def cells_per_user(cells: DataFrame) -> DataFrame:
    """Per user (row key text before the first '#'): sessions, engagement cells and purchase cells."""
    return cells.groupBy(F.substring_index("row_key", "#", 1).alias("user")).agg(
        F.count_distinct("row_key").alias("sessions"),
        F.count_if(F.col("family") == "Engagements").alias("engagements"),
        F.count_if(F.col("family") == "Sales").alias("purchases"),
    )


def products_held(cells: DataFrame) -> DataFrame:
    """Distinct (user, product): the values of each user's cells, whatever their family and qualifier."""
    return (
        cells.filter(F.col("value").isNotNull())
        .select(F.substring_index("row_key", "#", 1).alias("user"), F.col("value").alias("product"))
        .distinct()
    )


def recommend_products(
    held: DataFrame, slice_rows: int = SLICE_ROWS, block_rows: int = BLOCK_ROWS, part_links: int = PART_LINKS
) -> DataFrame:
    """Per user, the products that users with the same products had most often, best first.

    ``held`` is read several times, so it should be a stored table.  Users with
    more than ``slice_rows`` products are cut into slices that separate tasks
    can pair; ``block_rows`` and ``part_links`` bound the tasks that score.
    """
    sizes = held.groupBy("user").agg(F.count(F.lit(1)).alias("products"))
    pairs = pairs_within(held.join(sizes, "user"), "user", "product", "products", slice_rows)
    counted = pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("users"))
    shared = counted.select(F.inline(F.array(*(
        F.struct(F.col(a).alias("item"), F.col(b).alias("other"), F.col("users").alias("weight"))
        for a, b in (("item_a", "item_b"), ("item_b", "item_a"))
    ))))
    products = held.select("product").distinct().count()
    met = sizes.agg(F.sum(F.col("products").cast("double") * (F.col("products") - 1))).first()[0] or 0
    best = recommend(
        held.select("user", F.col("product").alias("item")), shared, int(min(products**2, met)), RECOMMENDED_PRODUCTS, block_rows, part_links
    )
    return best.withColumnRenamed("item", "product")


def import_rejects(records: DataFrame, families_by_prefix: dict[str, list[str]]) -> DataFrame:
    """Per source file: records refused for an unreadable payload and cells refused for an undeclared family."""
    decoded = decode_records(records)
    unreadable = (
        decoded.filter(F.col("cells").isNull())
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("items"))
        .withColumn("reason", F.lit("unreadable_payload"))
    )
    declared = None
    for prefix, families in families_by_prefix.items():
        rule = F.col("source_file").startswith(prefix) & F.col("family").isin(*families)
        declared = rule if declared is None else declared | rule
    undeclared = (
        explode_cells(decoded)
        .filter(~F.coalesce(declared, F.lit(False)))
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("items"))
        .withColumn("reason", F.lit("undeclared_family"))
    )
    return unreadable.unionByName(undeclared).select("source_file", "reason", "items")


# ---------------------------------------------------------------- jobs of (spark, data_dir)


def session_history_import_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace.for_inputs(spark, data_dir)
    return import_cells(
        spark,
        records_table(spark, data_dir, SESSION_PREFIX),
        ws.table("session_history"),
        SESSION_FAMILIES,
        ws.table("session_history_rejected_cells"),
        ws.table("session_history_rejected_records"),
    )


def user_cells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the session history up to date and look up the cells of a range of users in it."""
    session_history_import_job(spark, data_dir)
    return user_cells(spark, Workspace.for_inputs(spark, data_dir).table("session_history"), FIRST_USER, END_USER)


def recommendations_import_backup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import recommendations, back them up for seven days, and restore the backup into a new table."""
    ws = Workspace.for_inputs(spark, data_dir)
    table = ws.table("recommendations")
    declare_cell_table(spark, table, RECOMMENDATION_FAMILIES)
    import_cells(
        spark,
        records_table(spark, data_dir, RECOMMENDATION_PREFIX),
        table,
        RECOMMENDATION_FAMILIES,
        ws.table("recommendations_rejected_cells"),
        ws.table("recommendations_rejected_records"),
    )
    now = dt.datetime.now(dt.timezone.utc)
    stamp = now.strftime("%Y%m%d%H%M%S%f")
    backup = ws.table(f"recommendations_backup_{stamp}")
    snapshot_table(spark, table, backup, BACKUP_RETENTION_DAYS, now=now)
    restored = restore_table(spark, backup, ws.table(f"recommendations_restored_{stamp}"))
    return restored.select("row_key", "family", "qualifier", "ts", "value")


def session_cells_per_user_job(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = decode_records(records_table(spark, data_dir, SESSION_PREFIX))
    accepted, _ = split_by_family(explode_cells(decoded), SESSION_FAMILIES)
    return cells_per_user(accepted.select(*CELL_KEY).distinct())


def product_recommendations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace.for_inputs(spark, data_dir)
    decoded = decode_records(records_table(spark, data_dir, SESSION_PREFIX))
    accepted, _ = split_by_family(explode_cells(decoded), SESSION_FAMILIES)
    held = replace_table(products_held(accepted), ws.table("products_held"))
    return replace_table(recommend_products(held), ws.table("product_recommendations"))


def cell_import_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    records = read_table(spark, data_dir, "cell_records")
    return import_rejects(
        records, {SESSION_PREFIX: SESSION_FAMILIES, RECOMMENDATION_PREFIX: RECOMMENDATION_FAMILIES}
    )
