"""Analytics over daily cumulative counters per place (``covid_series``).

Rows are (location_key, date) observations of cumulative confirmed, deceased
and recovered counts, for countries (NULL subregion) and their subregions.
The sums below add country and subregion rows alike and count repeated rows
each time, exactly as the statements they answer were written; callers who
want one level filter on ``subregion1_name`` first.

Per-place work (increments, corrections, gaps) runs on one shuffle keyed by
``location_key``: a place holds at most one row per day and copy, so no key
can grow beyond the length of the calendar, and every later grouping or
window that includes ``location_key`` reuses that partitioning.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.dates import week_start
from tidewater.functions.rows import distinct_rows, row_fingerprint
from tidewater.sources.tables import read_table

MEASURES = ("confirmed", "deceased", "recovered")
COUNTERS = (*MEASURES, "tested")


def series_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "covid_series")


def _date(d: str | dt.date) -> F.Column:
    return F.lit(dt.date.fromisoformat(d) if isinstance(d, str) else d)


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def closest_rising(series: pa.Array) -> pa.Array:
    """For each array of whole numbers the array that never falls and has the least squared distance from it.

    Neighbours that fall are pooled at their mean until no mean falls.  Means
    are compared as whole numbers, so rounding decides nothing.
    """

    def fit(values: list[int]) -> list[float]:
        pools: list[tuple[int, int]] = []
        for value in values:
            total, size = value, 1
            while pools and pools[-1][0] * size > total * pools[-1][1]:
                total, size = total + pools[-1][0], size + pools[-1][1]
                pools.pop()
            pools.append((total, size))
        return [mean for total, size in pools for mean in [total / size] * size]

    return pa.array((fit(values) for values in series.to_pylist()), pa.list_(pa.float64()))


def series_monotone(series: DataFrame) -> DataFrame:
    """Each cumulative counter of each place beside the closest series that never falls.

    Dates without a value get no row.  A series is as long as the calendar at
    most, so each is fitted as one array.
    """
    measures = F.array(*(F.struct(F.lit(m).alias("measure"), F.col(f"cumulative_{m}").alias("value")) for m in COUNTERS))
    reported = series.select("location_key", "date", F.inline(measures)).filter("value is not null")
    gathered = reported.groupBy("location_key", "measure").agg(F.array_sort(F.collect_set(F.struct("date", "value"))).alias("days"))
    fitted = gathered.withColumn("fitted", closest_rising("days.value"))
    return fitted.select("location_key", "measure", F.inline(F.arrays_zip("days.date", "days.value", "fitted"))).toDF(
        "location_key", "measure", "date", "value", "fitted"
    ).select("location_key", "date", "measure", "value", "fitted")


def total_on_date(series: DataFrame, on: str = "2020-06-10") -> DataFrame:
    """Sum of cumulative confirmed cases over all rows of one date."""
    return series.filter(F.col("date") == _date(on)).agg(
        F.sum("cumulative_confirmed").alias("total_cases_worldwide")
    )


def _subregions(series: DataFrame, country: str, on: str) -> DataFrame:
    return series.filter(
        (F.col("country_name") == country) & (F.col("date") == _date(on)) & F.col("subregion1_name").isNotNull()
    )


def regions_over_threshold(
    series: DataFrame, country: str = "United States of America", on: str = "2020-06-10", threshold: int = 250
) -> DataFrame:
    """Number of a country's subregions whose summed deaths on a date exceed ``threshold``."""
    per_region = _subregions(series, country, on).groupBy("subregion1_name").agg(
        F.sum("cumulative_deceased").alias("death_count")
    )
    return per_region.agg(F.count_if(F.col("death_count") > threshold).cast("long").alias("count_of_states"))


def regions_ranked(
    series: DataFrame, country: str = "United States of America", on: str = "2020-06-10", threshold: int = 2500
) -> DataFrame:
    """A country's subregions whose summed confirmed cases on a date exceed ``threshold``, largest first."""
    per_region = _subregions(series, country, on).groupBy(F.col("subregion1_name").alias("state")).agg(
        F.sum("cumulative_confirmed").alias("total_confirmed_cases")
    )
    return per_region.filter(F.col("total_confirmed_cases") > threshold).orderBy(
        F.col("total_confirmed_cases").desc(), "state"
    )


def fatality_ratio(
    series: DataFrame, country: str = "Italy", start: str = "2020-06-01", end: str = "2020-06-30"
) -> DataFrame:
    """Summed confirmed cases and deaths over a date range, and deaths as a percentage of cases."""
    totals = series.filter((F.col("country_name") == country) & F.col("date").between(_date(start), _date(end))).agg(
        F.sum("cumulative_confirmed").alias("total_confirmed_cases"),
        F.sum("cumulative_deceased").alias("total_deaths"),
    )
    return totals.withColumn(
        "case_fatality_ratio", F.try_divide(F.col("total_deaths"), F.col("total_confirmed_cases")) * 100
    )


def first_crossing(series: DataFrame, country: str = "Italy", threshold: int = 12000) -> DataFrame:
    """Earliest date on which a single row of ``country`` reports more deaths than ``threshold``; no row if never."""
    first = series.filter((F.col("country_name") == country) & (F.col("cumulative_deceased") > threshold)).agg(
        F.min("date").alias("date")
    )
    return first.filter(F.col("date").isNotNull())


def daily_totals(series: DataFrame, countries: list[str], start: str, end: str) -> DataFrame:
    """Per country and date present in the range: summed confirmed cases and the previous present date's sum."""
    per_day = (
        series.filter(F.col("country_name").isin(countries) & F.col("date").between(_date(start), _date(end)))
        .groupBy("country_name", "date")
        .agg(F.sum("cumulative_confirmed").alias("on_day"))
    )
    w = Window.partitionBy("country_name").orderBy("date")
    return per_day.withColumn("previous_day", F.lag("on_day").over(w))


def daily_growth(
    series: DataFrame, country: str = "United States of America", start: str = "2020-03-22", end: str = "2020-04-20"
) -> DataFrame:
    """A country's daily summed cases, the previous present date's sum, and the increase as a fraction."""
    t = daily_totals(series, [country], start, end)
    return t.select(
        F.col("date").alias("Date"),
        F.col("on_day").alias("Confirmed_Cases_On_Day"),
        F.col("previous_day").alias("Confirmed_Cases_Previous_Day"),
        F.try_divide(F.col("on_day") - F.col("previous_day"), F.col("previous_day")).cast("double")
        .alias("Percentage_Increase_In_Cases"),
    ).orderBy("Date")


def growth_spikes(
    series: DataFrame,
    country: str = "United States of America",
    start: str = "2020-03-22",
    end: str = "2020-04-20",
    percent: float = 15.0,
) -> DataFrame:
    """Dates whose summed cases grew by more than ``percent`` over the previous present date."""
    t = daily_totals(series, [country], start, end)
    pct = F.try_divide((F.col("on_day") - F.col("previous_day")) * 100, F.col("previous_day")).cast("double")
    return (
        t.select(
            F.col("date").alias("Date"),
            F.col("on_day").alias("Confirmed_Cases_On_Day"),
            F.col("previous_day").alias("Confirmed_Cases_Previous_Day"),
            pct.alias("Percentage_Increase_In_Cases"),
        )
        .filter(F.col("Percentage_Increase_In_Cases") > percent)
        .orderBy("Date")
    )


def recovery_rate_top(
    series: DataFrame, on: str = "2020-05-10", threshold: int = 50000, k: int = 15
) -> DataFrame:
    """The ``k`` countries with the highest recovered-to-confirmed percentage among those above ``threshold`` cases."""
    per_country = (
        series.filter(F.col("date") == _date(on))
        .groupBy(F.col("country_name").alias("country"))
        .agg(
            F.sum("cumulative_recovered").alias("recovered_cases"),
            F.sum("cumulative_confirmed").alias("confirmed_cases"),
        )
        .filter(F.col("confirmed_cases") > threshold)
    )
    rate = F.try_divide(F.col("recovered_cases") * 100, F.col("confirmed_cases")).cast("double")
    return (
        per_country.withColumn("recovery_rate", rate)
        .orderBy(F.col("recovery_rate").desc_nulls_last(), "country")
        .limit(k)
    )


def compound_growth(
    series: DataFrame, country: str = "France", first_day: str = "2020-01-24", last_day: str = "2020-06-10"
) -> DataFrame:
    """Compound daily growth rate of a country's summed cases between two dates."""
    d1, d2 = _date(first_day), _date(last_day)
    sums = series.filter((F.col("country_name") == country) & F.col("date").isin(d1, d2)).agg(
        F.sum(F.when(F.col("date") == d1, F.col("cumulative_confirmed"))).alias("first_day_cases"),
        F.sum(F.when(F.col("date") == d2, F.col("cumulative_confirmed"))).alias("last_day_cases"),
    )
    days = F.datediff(d2, d1)
    ratio = F.try_divide(F.col("last_day_cases"), F.col("first_day_cases"))
    return sums.select(
        "first_day_cases",
        "last_day_cases",
        days.cast("int").alias("days_diff"),
        (F.pow(ratio, F.lit(1.0) / days) - 1).alias("cdgr"),
    )


def _by_place(series: DataFrame) -> DataFrame:
    """Co-locate each place's rows once; every per-place step below reuses this partitioning."""
    return series.repartition("location_key")


def daily_new_cases(series: DataFrame) -> DataFrame:
    """Daily increments of each place's cumulative confirmed counter, corrections kept negative."""
    per_day = (
        _by_place(series.filter(F.col("cumulative_confirmed").isNotNull()))
        .groupBy("location_key", "date")
        .agg(F.max("cumulative_confirmed").alias("cumulative_confirmed"))
    )
    w = Window.partitionBy("location_key").orderBy("date")
    prev_value = F.lag("cumulative_confirmed").over(w)
    prev_date = F.lag("date").over(w)
    return per_day.select(
        "location_key",
        "date",
        "cumulative_confirmed",
        (F.col("cumulative_confirmed") - prev_value).alias("new_cases"),
        F.datediff(F.col("date"), prev_date).cast("int").alias("days_since_previous"),
    )


def series_corrections_audit(series: DataFrame) -> DataFrame:
    """Every (place, date, measure) where a cumulative counter is below its previous reported value."""
    stacked = ", ".join(f"'{m}', cumulative_{m}" for m in MEASURES)
    long = _by_place(series).select(
        "location_key", "date", F.expr(f"stack({len(MEASURES)}, {stacked}) AS (measure, value)")
    ).filter(F.col("value").isNotNull())
    per_day = long.groupBy("location_key", "measure", "date").agg(F.max("value").alias("value"))
    w = Window.partitionBy("location_key", "measure").orderBy("date")
    with_prev = per_day.select(
        "location_key", "date", "measure",
        F.lag("date").over(w).alias("previous_date"),
        F.lag("value").over(w).alias("previous_value"),
        "value",
    )
    return with_prev.filter(F.col("value") < F.col("previous_value"))


def series_gap_audit(series: DataFrame) -> DataFrame:
    """Per place: reporting span, days with a row, days missing inside the span, and repeated rows."""
    per_copy = (
        _by_place(series.select("location_key", "date", row_fingerprint(series).alias("_fp")))
        .groupBy("location_key", "date", "_fp")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_day = per_copy.groupBy("location_key", "date").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("distinct_n")
    )
    per_place = per_day.groupBy("location_key").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("present_days"),
        (F.sum("n") - F.sum("distinct_n")).alias("duplicate_rows"),
    )
    return per_place.select(
        "location_key",
        "first_date",
        "last_date",
        "present_days",
        (F.datediff("last_date", "first_date") + 1 - F.col("present_days")).cast("long").alias("missing_days"),
        F.col("duplicate_rows").cast("long"),
    )


def policy_vs_growth(policy: DataFrame, series: DataFrame) -> DataFrame:
    """Weekly national stringency next to weekly new confirmed cases, per country (weeks start Monday)."""
    stringency = (
        distinct_rows(
            policy.filter(F.col("region_name").isNull()),
            ["country_name", "date", "stringency_index"],
        )
        .groupBy("country_name", week_start("date").alias("week_start"))
        .agg(F.avg("stringency_index").alias("avg_stringency"))
    )
    cases = (
        distinct_rows(
            series.filter(F.col("subregion1_name").isNull()),
            ["country_name", "date", "new_confirmed"],
        )
        .groupBy("country_name", week_start("date").alias("week_start"))
        .agg(F.sum("new_confirmed").alias("new_confirmed"))
    )
    return stringency.join(cases, ["country_name", "week_start"], "full_outer").select(
        "country_name", "week_start", "avg_stringency", "new_confirmed"
    )


def seven_day_incidence(series: DataFrame, tracker: DataFrame) -> DataFrame:
    """New cases of seven calendar days per 100,000 inhabitants, for every country row.

    Missing days and missing counts add nothing; corrections count as they
    are.  The population is the largest the tracker knows for the country.
    """
    days = (
        series.filter(F.col("location_key") == F.col("country_code"))
        .groupBy("location_key", "date")
        .agg(F.max("country_name").alias("country_name"), F.max("new_confirmed").alias("new_confirmed"))
    )
    week = Window.partitionBy("location_key").orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    populations = tracker.groupBy("country_name").agg(F.max("population").alias("population"))
    return (
        days.withColumn("cases_7d", F.coalesce(F.sum("new_confirmed").over(week), F.lit(0)))
        .join(populations, "country_name", "left")
        .select(
            "location_key", "country_name", "date", "cases_7d", "population",
            F.try_divide(F.col("cases_7d") * 100_000, F.col("population")).alias("incidence"),
        )
    )


# ---------------------------------------------------------------- jobs of (spark, data_dir)


def total_on_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return total_on_date(series_table(spark, data_dir))


def regions_over_threshold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return regions_over_threshold(series_table(spark, data_dir))


def regions_ranked_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return regions_ranked(series_table(spark, data_dir))


def fatality_ratio_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fatality_ratio(series_table(spark, data_dir))


def first_crossing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_crossing(series_table(spark, data_dir))


def daily_growth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_growth(series_table(spark, data_dir))


def growth_spikes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return growth_spikes(series_table(spark, data_dir))


def recovery_rate_top_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return recovery_rate_top(series_table(spark, data_dir))


def compound_growth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return compound_growth(series_table(spark, data_dir))


def daily_new_cases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_new_cases(series_table(spark, data_dir))


def series_corrections_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_corrections_audit(series_table(spark, data_dir))


def series_gap_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_gap_audit(series_table(spark, data_dir))


def series_monotone_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_monotone(series_table(spark, data_dir))


def policy_vs_growth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return policy_vs_growth(read_table(spark, data_dir, "policy_tracker"), series_table(spark, data_dir))


def seven_day_incidence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return seven_day_incidence(series_table(spark, data_dir), read_table(spark, data_dir, "covid_tracker"))
