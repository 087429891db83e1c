"""UPDATE ... FROM over DataFrames.

Target rows whose keys match a source row take the assigned values, NULL
ones included; all other rows and columns are unchanged.  A match flag,
not a NULL test, tells matched rows apart, so an assignment of NULL
overwrites.  The result is a new DataFrame; storing it over the target goes
through :func:`tidewater.operators.tables.replace_table_staged`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MATCHED = "__matched"


class AmbiguousUpdate(ValueError):
    """Raised when one target row would be updated from several source rows."""


def assert_unique_keys(source: DataFrame, on: list[str]) -> None:
    """Fail if two source rows share a key; only one offending key is brought to the driver."""
    dup = source.groupBy(*on).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise AmbiguousUpdate(f"several source rows match the key {dup[0].asDict()}")


def update_from(
    target: DataFrame,
    source: DataFrame,
    on: dict[str, str],
    assignments: dict[str, Column],
    check_unique: bool = True,
) -> DataFrame:
    """Target rows with ``assignments`` applied where ``on`` (target column -> source column) matches.

    ``assignments`` maps target columns to expressions over the source's
    columns.  With ``check_unique`` the source keys are verified first;
    callers whose source is keyed by construction (a grouped aggregate) skip it.
    """
    if check_unique:
        assert_unique_keys(source, list(on.values()))
    marked = source.withColumn(MATCHED, F.lit(True))
    cond = None
    for t_col, s_col in on.items():
        eq = target[t_col] == marked[s_col]
        cond = eq if cond is None else cond & eq
    joined = target.join(marked, cond, "left")
    out = []
    for c in target.columns:
        if c in assignments:
            out.append(F.when(marked[MATCHED], assignments[c]).otherwise(target[c]).alias(c))
        else:
            out.append(target[c])
    return joined.select(*out)
