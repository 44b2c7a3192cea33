"""Stages stored as whole runs.

Every run writes its stages into a new folder of its own.  When all are
finished, one appended row per stage makes the run the current one.  Readers go
by these rows, so they see a complete run or the one before, never a mixture, and
nothing of an earlier run (months, rejects, rows) shows in a later one.  Earlier
runs stay on storage until their owner removes them.

Layout: ``runs/<run>/<stage>`` and the register ``register``.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from podium.sources import store

REGISTER_SCHEMA = "run string, finished_at timestamp, stage string, schema string"


class StageRun:
    """One run that is being stored below the folder ``out``."""

    def __init__(self, spark: SparkSession, out: str):
        self.spark, self.out, self.run = spark, out.rstrip("/"), uuid.uuid4().hex
        self.schemas: dict[str, StructType] = {}

    def write(self, stage: str, rows: DataFrame, by_month: bool = False) -> DataFrame:
        """Store a stage, partitioned by year and month if asked, and return the stored rows."""
        path = f"{self.out}/runs/{self.run}/{stage}"
        if by_month:
            store.append_by_month(rows, path)
        else:
            rows.write.parquet(path)
        self.schemas[stage] = rows.schema
        return _read(self.spark, path, rows.schema)

    def publish(self) -> None:
        """Make this run the current one."""
        rows = [(self.run, stage, schema.json()) for stage, schema in self.schemas.items()]
        register = self.spark.createDataFrame(rows, "run string, stage string, schema string").select(
            "run", F.current_timestamp().alias("finished_at"), "stage", "schema")
        register.coalesce(1).write.mode("append").parquet(f"{self.out}/register")


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    # The schema is given, as a partitioned stage without rows has no file to tell it.
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def current_stages(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """Every stage of the current run below ``out`` by name; none before the first run."""
    register = store.read_stage(spark, f"{out.rstrip('/')}/register", REGISTER_SCHEMA)
    if register is None:
        return {}
    latest = register.agg(F.max(F.struct("finished_at", "run"))["run"]).first()[0]
    return {row.stage: _read(spark, f"{out.rstrip('/')}/runs/{row.run}/{row.stage}", StructType.fromJson(json.loads(row.schema)))
            for row in register.where(F.col("run") == latest).collect()}  # a handful of rows, one per stage
