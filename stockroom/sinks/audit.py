"""Append-only audit log, partitioned by event day.

Events are DataFrames with event_time, event_type, source and message; every
reject and milestone of a run becomes one row.  Events are written under their
run's commit id before its commit row and are read only once that row exists,
so a run has either its rows and all their events, or neither.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.sinks.warehouse import Warehouse

EVENT_SCHEMA = "event_time timestamp_ntz, event_type string, source string, message string"


def events(df: DataFrame, event_type: Column | str, source: Column, message: Column, when: dt.datetime,
           run_id: Column | None = None) -> DataFrame:
    """Events of the rows of `df`; ``run_id`` names each one's run where several runs are logged at once."""
    et = F.lit(event_type) if isinstance(event_type, str) else event_type
    return df.select(F.lit(when).cast("timestamp_ntz").alias("event_time"), et.alias("event_type"),
                     source.cast("string").alias("source"), message.cast("string").alias("message"),
                     *([run_id.alias("run_id")] if run_id is not None else []))


def event_rows(spark: SparkSession, rows: list[tuple[str, str, str]], when: dt.datetime) -> DataFrame:
    """Events from a short driver-side list of (event_type, source, message) milestones."""
    data = [(when, t, s, m) for t, s, m in rows]
    return spark.createDataFrame(data, EVENT_SCHEMA)


class AuditLog:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.path = root.rstrip("/") + "/_audit"

    def append(self, frames: list[DataFrame], run_id: str | None = None) -> None:
        """Write events of one run, or, without ``run_id``, of the run that each of them names."""
        if not frames:
            return
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        if run_id is not None:
            out = out.withColumn("run_id", F.lit(run_id))
        (out.withColumn("log_date", F.to_date("event_time"))
            .write.mode("append").partitionBy("log_date").parquet(self.path))

    def read(self) -> DataFrame:
        """Events of committed runs."""
        schema = EVENT_SCHEMA + ", run_id string, log_date date"
        try:
            log = self.spark.read.schema(schema).parquet(self.path)
        except Exception:
            return self.spark.createDataFrame([], schema)
        return log.where(F.col("run_id").isin(Warehouse(self.spark, self.root).committed_ids()))

    def counts(self, run_id: str | None = None) -> DataFrame:
        """Event counts by type and source, for one run or the whole log."""
        log = self.read()
        if run_id is not None:
            log = log.where(F.col("run_id") == run_id)
        return log.groupBy("event_type", "source").agg(F.count("*").alias("event_count"))
