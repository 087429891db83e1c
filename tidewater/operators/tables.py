"""Storing, replacing, expiring, snapshotting and restoring catalog tables.

The default file-based catalog cannot replace a table that the new contents
are read from, and has no UPDATE or MERGE.  A replacement that reads its own
target is therefore written to a staging table first; the target is then
overwritten from the staging copy, which is dropped only once that second
write has succeeded.  A failure leaves either the old table or a complete
staging copy.  Tables are never swapped by renaming, because a renamed
partitioned table keeps pointing at its old partition folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.rows import row_fingerprint


def _properties_sql(properties: dict[str, str]) -> str:
    items = ", ".join(f"'{k}' = '{v}'" for k, v in sorted(properties.items()))
    return f"TBLPROPERTIES ({items})"


def set_table_properties(spark: SparkSession, table: str, properties: dict[str, str]) -> None:
    if properties:
        spark.sql(f"ALTER TABLE {table} SET {_properties_sql(properties)}")


def table_properties(spark: SparkSession, table: str) -> dict[str, str]:
    rows = spark.sql(f"SHOW TBLPROPERTIES {table}").collect()
    return {r["key"]: r["value"] for r in rows}


def replace_table(
    df: DataFrame,
    table: str,
    partition_by: list[str] | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Store ``df`` as ``table``, replacing any earlier contents; returns the stored table.

    For a partitioned table the rows are rebalanced on the partition columns
    first: adaptive execution then splits a partition value that is too large
    for one task and packs small ones together, so a hot date neither lands
    on a single writer nor produces thousands of tiny files.
    """
    spark = df.sparkSession
    writer_input = df.hint("rebalance", *partition_by) if partition_by else df
    writer = writer_input.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)
    set_table_properties(spark, table, properties or {})
    return spark.table(table)


def replace_table_staged(
    df: DataFrame,
    table: str,
    partition_by: list[str] | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Replace ``table`` with ``df`` even when ``df`` reads ``table`` itself.

    The new contents go to ``<table>__staging`` first.  If overwriting the
    target then fails, the staging table stays as a complete copy.
    """
    spark = df.sparkSession
    staging = f"{table}__staging"
    spark.sql(f"DROP TABLE IF EXISTS {staging}")
    replace_table(df, staging, partition_by)
    replace_table(spark.table(staging), table, partition_by, properties)
    spark.sql(f"DROP TABLE IF EXISTS {staging}")
    return spark.table(table)


def contents(df: DataFrame, *by: str) -> DataFrame:
    """Per value of ``by`` (all rows if none): the number of rows and the sums of their fingerprints.

    Equal figures mean equal rows in any order, copies counted.
    """
    marked = df.select(*by, row_fingerprint(df).alias("_row"))
    sums = [F.sum(F.col(f"_row.{h}").cast("decimal(20,0)")).alias(h) for h in ("h1", "h2")]
    return marked.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), *sums)


def overwrite_partitions(df: DataFrame, table: str, by: str) -> list:
    """Replace those partitions of ``table`` whose rows in ``df`` differ; returns their values of column ``by``.

    ``df`` holds every row of the partitions it mentions and may read ``table``
    itself.  The new files are complete before the old ones go; files of all
    other partitions are not touched.
    """
    spark = df.sparkSession
    new, old = contents(df, by).alias("new"), contents(spark.table(table).select(*df.columns), by).alias("old")
    same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in (by, "rows", "h1", "h2")]
    changed = [row[by] for row in new.join(old, same, "left_anti").select(by).collect()]
    if not changed:
        return []
    rows = df.filter(F.col(by).isin([v for v in changed if v is not None]) | (F.col(by).isNull() & F.lit(None in changed)))
    mode = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(mode)
    spark.conf.set(mode, "dynamic")
    try:
        rows.select(*spark.table(table).columns).hint("rebalance", by).write.mode("overwrite").insertInto(table)
    finally:
        spark.conf.set(mode, before)
    return changed


def create_table(
    spark: SparkSession,
    table: str,
    schema: str,
    comment: str | None = None,
    properties: dict[str, str] | None = None,
    partition_by: list[str] | None = None,
    location: str | None = None,
) -> bool:
    """Create an empty typed table if it does not exist; returns True if it was created.

    With ``location`` the table is declared over that folder, for sinks such
    as streaming file sinks that write there themselves.
    """
    if spark.catalog.tableExists(table):
        return False
    parts = [f"CREATE TABLE {table} ({schema}) USING parquet"]
    if partition_by:
        parts.append(f"PARTITIONED BY ({', '.join(partition_by)})")
    if location:
        parts.append(f"LOCATION '{location}'")
    if comment:
        parts.append("COMMENT '" + comment.replace("'", "''") + "'")
    if properties:
        parts.append(_properties_sql(properties))
    spark.sql(" ".join(parts))
    return True


def expired_partition_dates(spark: SparkSession, table: str, column: str, cutoff: dt.date) -> list[str]:
    """Partition values of ``column`` on or before ``cutoff``, read from the catalog.

    Only the partition list is collected to the driver; its length is the
    number of distinct dates, not the number of rows.
    """
    rows = spark.sql(f"SHOW PARTITIONS {table}").collect()
    prefix = f"{column}="
    values = []
    for row in rows:
        for part in row[0].split("/"):
            if part.startswith(prefix):
                value = part[len(prefix):]
                if dt.date.fromisoformat(value) <= cutoff:
                    values.append(value)
    return sorted(values)


def drop_partitions(spark: SparkSession, table: str, column: str, values: list[str], batch: int = 500) -> None:
    """Drop the listed partitions of a managed table, deleting their files."""
    for i in range(0, len(values), batch):
        specs = ", ".join(f"PARTITION ({column} = '{v}')" for v in values[i : i + batch])
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")


def expire_partitions(spark: SparkSession, table: str, column: str, as_of: dt.date, days: int) -> list[str]:
    """Drop every date partition whose value is on or before ``as_of - days``; returns what was dropped."""
    cutoff = as_of - dt.timedelta(days=days)
    values = expired_partition_dates(spark, table, column, cutoff)
    drop_partitions(spark, table, column, values)
    return values


def snapshot_table(spark: SparkSession, table: str, snapshot: str, retention_days: int, now: dt.datetime | None = None) -> DataFrame:
    """Copy ``table`` to ``snapshot`` and record when the copy expires.

    The copy is an ordinary table; its ``snapshot.expires_at`` property tells
    a clean-up job when it may be dropped.
    """
    now = now or dt.datetime.now(dt.timezone.utc)
    expires = now + dt.timedelta(days=retention_days)
    props = {
        "snapshot.source": table,
        "snapshot.created_at": now.isoformat(timespec="seconds"),
        "snapshot.expires_at": expires.isoformat(timespec="seconds"),
        "snapshot.retention_days": str(retention_days),
    }
    return replace_table(spark.table(table), snapshot, properties=props)


def restore_table(spark: SparkSession, snapshot: str, destination: str) -> DataFrame:
    """Restore ``snapshot`` into the new table ``destination``; fails if it already exists."""
    if spark.catalog.tableExists(destination):
        raise ValueError(f"restore target {destination} already exists")
    spark.table(snapshot).write.mode("errorifexists").format("parquet").saveAsTable(destination)
    set_table_properties(spark, destination, {"restored.from": snapshot})
    return spark.table(destination)


def drop_expired_snapshots(spark: SparkSession, database: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Drop the snapshots of ``database`` whose retention has passed; one row per dropped snapshot.

    A snapshot has expired at the very end of its retention.  Tables that are
    not snapshots have no expiry and stay.
    """
    as_of = as_of or dt.datetime.now(dt.timezone.utc)
    dropped = []
    for row in spark.sql(f"SHOW TABLES IN {database}").collect():
        if row["isTemporary"]:
            continue
        name = f"{database}.{row['tableName']}"
        properties = table_properties(spark, name)
        if "snapshot.expires_at" not in properties:
            continue
        created, expires = (dt.datetime.fromisoformat(properties[f"snapshot.{p}_at"]) for p in ("created", "expires"))
        if expires <= as_of:
            dropped.append((row["tableName"], created, expires, count_rows(spark.table(name))))
            spark.sql(f"DROP TABLE {name}")
    return spark.createDataFrame(
        dropped, "backup_name string, created_at timestamp, expired_at timestamp, rows long"
    )


def count_rows(df: DataFrame) -> int:
    return df.select(F.count(F.lit(1))).first()[0]
