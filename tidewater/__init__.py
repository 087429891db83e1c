"""tidewater: analytics jobs for clickstreams, trips, daily series, logs and text on Spark.

Every job is a DataFrame-in, DataFrame-out function built from Spark SQL,
Structured Streaming and MLlib.  Jobs that store results write catalog
tables inside a :class:`~tidewater.operators.workspace.Workspace`.

Layout:

* ``sources``   - readers that turn raw files, lines, bytes and streams into typed DataFrames
* ``functions`` - column expressions (geography, dates, text, fingerprints)
* ``operators`` - reusable DataFrame steps: labels, table writes, snapshots, models
* ``plans``     - the jobs themselves, one module per subject area
* ``streaming`` - continuous versions of the ingestion jobs
"""

__version__ = "0.1.0"
