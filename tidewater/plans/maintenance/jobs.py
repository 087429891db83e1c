"""Table maintenance: partitioned copies with retention, expiry, struct updates, audits and bulk copies.

Inputs are the government-response tables: ``policy_tracker`` (one row per
country or region and day), ``covid_tracker`` (one row per country and day,
with a ``mobility`` struct), ``mobility_reports`` (movement change per place
and day) and ``case_distribution`` (reported cases per territory and day).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.text import fold_name
from tidewater.operators.tables import (
    contents,
    count_rows,
    expire_partitions,
    overwrite_partitions,
    replace_table,
    replace_table_staged,
    table_properties,
)
from tidewater.operators.updates import update_from
from tidewater.operators.workspace import Workspace
from tidewater.sources.tables import read_table

# Countries kept out of the partitioned policy copy (they also carry region rows).
EXCLUDED_CODES = ("GBR", "CAN", "USA", "BRA")
RETENTION_DAYS = 1080
# Date at which the partitioned copy is written, and the later one at which it is cleaned up, unless the caller passes one.
DEFAULT_AS_OF = dt.date(2023, 1, 20)
EXPIRY_AS_OF = dt.date(2024, 1, 20)

# Mobility measure column prefixes and the tracker struct field each one fills.
MOBILITY_FIELDS = {
    "retail_and_recreation": "avg_retail",
    "grocery_and_pharmacy": "avg_grocery",
    "parks": "avg_parks",
    "transit_stations": "avg_transit",
    "workplaces": "avg_workplace",
    "residential": "avg_residential",
}
MEASURE_SUFFIX = "_percent_change_from_baseline"


def policy_retained(policy: DataFrame, as_of: dt.date, days: int = RETENTION_DAYS, excluded=EXCLUDED_CODES) -> DataFrame:
    """Policy rows outside the excluded countries whose date is still within retention."""
    cutoff = as_of - dt.timedelta(days=days)
    return policy.filter(
        F.col("alpha_3_code").isNotNull()
        & ~F.col("alpha_3_code").isin(*excluded)
        & (F.col("date") > F.lit(cutoff))
    )


def write_policy_partitioned(
    ws: Workspace, policy: DataFrame, as_of: dt.date = DEFAULT_AS_OF, days: int = RETENTION_DAYS
) -> DataFrame:
    """Store the retained policy rows partitioned by date, record the retention, then expire old partitions.

    Returns the stored table.
    """
    table = ws.table("policy_partitioned")
    kept = policy_retained(policy, as_of, days)
    replace_table(kept, table, partition_by=["date"], properties={"partition_expiration_days": str(days)})
    expire_partitions(ws.spark, table, "date", as_of, days)
    return ws.read("policy_partitioned").select(*kept.columns)


def partition_expiry(ws: Workspace, as_of: dt.date = EXPIRY_AS_OF, days: int = RETENTION_DAYS) -> DataFrame:
    """Drop the expired date partitions of the partitioned policy table; rows per remaining partition."""
    table = ws.table("policy_partitioned")
    expire_partitions(ws.spark, table, "date", as_of, days)
    return ws.read("policy_partitioned").groupBy("date").agg(F.count(F.lit(1)).alias("rows"))


def mobility_daily_country(mobility: DataFrame) -> DataFrame:
    """Mean of each of the six mobility measures per country name and date, over all its places."""
    return mobility.groupBy("country_region", "date").agg(
        *[F.avg(f"{m}{MEASURE_SUFFIX}").alias(field) for m, field in MOBILITY_FIELDS.items()]
    )


def mobility_backfill(tracker: DataFrame, mobility: DataFrame) -> DataFrame:
    """Tracker rows with ``mobility`` replaced by the daily country averages where country and date match.

    A matched row takes every average, NULL ones included, and a NULL struct
    becomes a struct; an unmatched row keeps all its values.  The averages
    are grouped by (country, date), so no tracker row can match twice and the
    uniqueness check is skipped.
    """
    averages = mobility_daily_country(mobility)
    new_struct = F.struct(*[averages[f].alias(f) for f in MOBILITY_FIELDS.values()])
    return update_from(
        tracker,
        averages,
        on={"country_name": "country_region", "date": "date"},
        assignments={"mobility": new_struct},
        check_unique=False,
    )


def population_backfill(tracker: DataFrame, distribution: DataFrame) -> DataFrame:
    """Tracker rows with a missing population taken from the territory of the same code, if it has one.

    A territory's population is that of its latest date, the largest if that
    date has several.  Populations already there stay.
    """
    known = (
        distribution.filter(F.col("pop_data_2019").isNotNull() & F.col("country_territory_code").isNotNull())
        .groupBy(F.col("country_territory_code").alias("_code"))
        .agg(F.max(F.struct("date", "pop_data_2019"))["pop_data_2019"].alias("_population"))
    )
    return update_from(
        tracker,
        known,
        on={"alpha_3_code": "_code"},
        assignments={"population": F.coalesce(tracker["population"], known["_population"])},
        check_unique=False,
    )


def corrections(distribution: DataFrame) -> DataFrame:
    """(code, date, confirmed_cases, deaths) for every day on which a territory took back reported cases or deaths.

    If a territory has several rows for a day, the one with the most confirmed
    cases counts, then the one with the most deaths.
    """
    taken_back = (F.col("daily_confirmed_cases") < 0) | (F.col("daily_deaths") < 0)
    return (
        distribution.filter(taken_back & F.col("country_territory_code").isNotNull())
        .groupBy(F.col("country_territory_code").alias("code"), "date")
        .agg(F.max(F.struct("confirmed_cases", "deaths")).alias("most"))
        .select("code", "date", "most.*")
    )


def corrected(tracker: DataFrame, source: DataFrame) -> DataFrame:
    """Tracker rows with the counts of :func:`corrections` where code and date match; all others unchanged."""
    return update_from(
        tracker,
        source,
        on={"alpha_3_code": "code", "date": "date"},
        assignments={c: source[c] for c in ("confirmed_cases", "deaths")},
        check_unique=False,
    )


def apply_corrections(spark: SparkSession, table: str, source: DataFrame) -> list[dt.date]:
    """Correct the date-partitioned tracker ``table``; returns the dates that were rewritten.

    Only partitions of dates with a correction are read, and only those are
    written whose rows change.  Applying the same corrections again writes nothing.
    """
    dates = [row["date"] for row in source.select("date").distinct().collect()]
    return overwrite_partitions(corrected(spark.table(table).filter(F.col("date").isin(dates)), source), table, "date")


def store_by_date(tracker: DataFrame, table: str) -> None:
    """Store the tracker partitioned by date, unless ``table`` was stored from the same rows."""
    spark = tracker.sparkSession
    source = " ".join(map(str, contents(tracker).first()))
    if spark.catalog.tableExists(table) and table_properties(spark, table).get("source.contents") == source:
        return
    replace_table(tracker, table, partition_by=["date"], properties={"source.contents": source})


def missing_data_audit(tracker: DataFrame) -> DataFrame:
    """Country names once per row lacking population and once per row lacking area."""
    no_population = tracker.filter(F.col("population").isNull()).select("country_name")
    no_area = tracker.filter(F.col("country_area").isNull()).select("country_name")
    return no_population.unionAll(no_area)


def population_extract(distribution: DataFrame) -> DataFrame:
    return distribution.select("country_territory_code", "pop_data_2019")


def mobility_name_mismatch(mobility: DataFrame, tracker: DataFrame) -> DataFrame:
    """Mobility country names with no exact tracker match, with a unique loosely folded match if any."""
    names = mobility.groupBy("country_region").agg(F.count(F.lit(1)).alias("rows"))
    tracker_names = tracker.select("country_name").distinct()
    unmatched = names.join(tracker_names, names["country_region"] == tracker_names["country_name"], "left_anti")
    folded = (
        tracker_names.withColumn("_key", fold_name("country_name"))
        .groupBy("_key")
        .agg(F.min("country_name").alias("_name"), F.count(F.lit(1)).alias("_n"))
        .select("_key", F.when(F.col("_n") == 1, F.col("_name")).alias("close_match"))
    )
    return (
        unmatched.withColumn("_key", fold_name("country_region"))
        .join(folded, "_key", "left")
        .select("country_region", "rows", "close_match")
    )


# ---------------------------------------------------------------- bulk copies


def _read_any(spark: SparkSession, source: str) -> DataFrame:
    return spark.read.parquet(source) if "/" in source else spark.table(source)


def _write_any(df: DataFrame, destination: str) -> DataFrame:
    spark = df.sparkSession
    if "/" in destination:
        df.write.mode("overwrite").parquet(destination)
        return spark.read.parquet(destination)
    return replace_table(df, destination)


def copy_listed_tables(spark: SparkSession, manifest_csv: str) -> DataFrame:
    """Copy every (source, destination) pair listed in a CSV file with a header.

    A source or destination containing '/' is a Parquet folder, otherwise a
    catalog table.  Each copy is its own distributed read and write; only the
    manifest rows and the row counts pass through the driver.  Reruns replace
    the earlier copies, so the result is the same.
    """
    manifest = spark.read.csv(manifest_csv, header=True, schema="source string, destination string")
    results = []
    for row in manifest.collect():
        copied = _write_any(_read_any(spark, row["source"]), row["destination"])
        results.append((row["source"], row["destination"], count_rows(copied)))
    schema = T.StructType(
        [
            T.StructField("source_table", T.StringType()),
            T.StructField("destination_table", T.StringType()),
            T.StructField("rows_copied", T.LongType()),
        ]
    )
    return spark.createDataFrame(results, schema)


# ---------------------------------------------------------------- jobs of (spark, data_dir)


def policy_partitioned_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace.for_inputs(spark, data_dir)
    return write_policy_partitioned(ws, read_table(spark, data_dir, "policy_tracker"))


def partition_expiry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace.for_inputs(spark, data_dir)
    write_policy_partitioned(ws, read_table(spark, data_dir, "policy_tracker"))
    return partition_expiry(ws)


def mobility_daily_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return mobility_daily_country(read_table(spark, data_dir, "mobility_reports"))


def mobility_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the workspace tracker up to date with its source and the mobility averages (through a staging table)."""
    ws = Workspace.for_inputs(spark, data_dir)
    updated = mobility_backfill(read_table(spark, data_dir, "covid_tracker"), read_table(spark, data_dir, "mobility_reports"))
    return replace_table_staged(updated, ws.table("covid_tracker"))


def population_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring a tracker table up to date with its source and fill its missing populations (through a staging table)."""
    ws = Workspace.for_inputs(spark, data_dir)
    updated = population_backfill(read_table(spark, data_dir, "covid_tracker"), read_table(spark, data_dir, "case_distribution"))
    return replace_table_staged(updated, ws.table("population_tracker"))


def tracker_corrections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the tracker by date and apply the corrections that territories reported to it."""
    table = Workspace.for_inputs(spark, data_dir).table("tracker_by_date")
    tracker = read_table(spark, data_dir, "covid_tracker")
    store_by_date(tracker, table)
    apply_corrections(spark, table, corrections(read_table(spark, data_dir, "case_distribution")))
    return spark.table(table).select(*tracker.columns)


def missing_data_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_data_audit(read_table(spark, data_dir, "covid_tracker"))


def population_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace.for_inputs(spark, data_dir)
    extract = population_extract(read_table(spark, data_dir, "case_distribution"))
    return replace_table(extract, ws.table("population_extract"))


def mobility_name_mismatch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return mobility_name_mismatch(
        read_table(spark, data_dir, "mobility_reports"), read_table(spark, data_dir, "covid_tracker")
    )


def object_load(ws: Workspace, folder: str, glob: str | None = None) -> DataFrame:
    """Load a folder of binary objects into the workspace table ``objects``."""
    from tidewater.sources.files import read_objects

    return replace_table(read_objects(ws.spark, folder, glob), ws.table("objects"))
