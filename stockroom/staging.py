"""Intermediate tables that cut a plan's lineage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from stockroom.session import work_root


def saved(df: DataFrame) -> DataFrame:
    """Write `df` once to the shared work folder and read it back.

    The plan that follows starts at files which every executor reaches, so a lost executor costs
    only the tasks it ran, and the planner knows the table's real size.
    """
    path = f"{work_root(df.sparkSession, 'staged')}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    out = df.sparkSession.read.schema(df.schema).parquet(path)
    out.staged_at = path
    return out


def discard(df: DataFrame) -> None:
    """Delete what saved() wrote for `df`, once no plan reads it any more. Loops do so after each round."""
    path = df.sparkSession._jvm.org.apache.hadoop.fs.Path(df.staged_at)
    path.getFileSystem(df.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
