"""Where jobs keep the tables, models and folders they produce.

A workspace is one catalog database plus its storage location.  Jobs that
derive from the same input folder share a workspace, so a scoring job finds
the model its training job saved, and outputs derived from different inputs
never mix.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


class Workspace:
    """A catalog database and the folder beneath it."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = database
        self.location = location.rstrip("/")

    @classmethod
    def for_inputs(cls, spark: SparkSession, data_dir: str, prefix: str = "tidewater") -> "Workspace":
        """The workspace for jobs reading ``data_dir``, created on first use.

        With a persistent metastore the database, and everything in it, is
        found again by later applications.  With the in-memory catalog each
        application gets its own folder under the warehouse, so a new session
        never collides with files an earlier one left behind.
        """
        tag = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:10]
        database = f"{prefix}_{tag}"
        if spark.catalog.databaseExists(database):
            location = spark.catalog.getDatabase(database).locationUri
        else:
            warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
            app = spark.conf.get("spark.app.id", "app")
            location = f"{warehouse}/{database}/{app}"
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
            location = spark.catalog.getDatabase(database).locationUri
        return cls(spark, database, location)

    def table(self, name: str) -> str:
        """Qualified catalog name of table ``name``."""
        return f"{self.database}.{name}"

    def has_table(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.table(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.table(name))

    def path(self, *parts: str) -> str:
        """A folder inside the workspace, for models, archives and stream state."""
        return "/".join([self.location, *parts])

    def model_path(self, name: str) -> str:
        return self.path("_models", name)

    def checkpoint_path(self, name: str) -> str:
        return self.path("_checkpoints", name)
