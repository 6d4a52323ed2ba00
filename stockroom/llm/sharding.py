"""Shards of near-equal size by sampled splitters."""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockroom.llm.common import table
from stockroom.staging import saved

#: Rows that one task sorts at a time, about.
RANGE_ROWS = 2_000_000
SAMPLES_PER_RANGE = 32


def _splitters(rows: DataFrame, total: int, ranges: int) -> list[tuple[int, int]]:
    """Keys that cut the rows into `ranges` ranges of about equal size.

    A row is drawn with a chance in proportion to its size; what would be drawn more than once weighs more.
    """
    share = F.col("size") * (ranges * SAMPLES_PER_RANGE / total)
    drawn = rows.where(F.pmod(F.xxhash64("k2", F.lit("draw")), F.lit(1 << 30)) < share * (1 << 30)).select("k1", "k2", F.greatest(share, F.lit(1.0)).alias("w"))
    sample = sorted(tuple(r) for r in drawn.collect())
    whole, cuts = sum(w for *_, w in sample), []
    for (k1, k2, _), up_to in zip(sample, accumulate(w for *_, w in sample)):
        if up_to * ranges >= whole * (len(cuts) + 1):
            cuts.append((k1, k2))
    return sorted(set(cuts))


def assign_shards(records: DataFrame, shards: int, size: str, key: str, tie: str) -> DataFrame:
    """Add `shard` (0 to shards - 1) and `slot` (0, 1, ... in each shard) so that all shards hold nearly equal sizes.

    Records are range-partitioned by the hash of `key`, then of `tie`, at splitters from a size-weighted
    sample. Each range's exact size places it on the line of all bytes; a range that holds more than is
    left of a shard is subdivided at the very record where the shard is full. Shards thus differ by one
    record's size at most, records of equal `key` lie side by side even when they fill several shards,
    and the outcome depends on the records alone. Null keys count as one key, null or negative sizes as 0;
    `tie` tells records of one key apart and should be unique. No records give no rows. Existing
    columns named shard or slot are replaced.
    """
    rows = saved(
        records.select(
            F.struct(*[F.col(f"`{c}`") for c in records.columns if c not in ("shard", "slot")]).alias("record"),
            F.greatest(F.coalesce(F.col(size).cast("long"), F.lit(0)), F.lit(0)).alias("size"),
            F.xxhash64(key).alias("k1"),
            F.xxhash64(tie).alias("k2"),
        )
    )
    total, n = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    cuts = _splitters(rows, total, max(4 * shards, n // RANGE_ROWS)) if total else []

    @F.pandas_udf("int")
    def range_of(k1: pd.Series, k2: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(cuts, x) for x in zip(k1, k2)], dtype="int32")

    ranged = saved(rows.withColumn("range", range_of("k1", "k2")))
    before, at = [], (0, 0)
    for r in sorted(ranged.groupBy("range").agg(F.sum("size"), F.count("*")).collect()):
        before.append((r[0], *at))
        at = (at[0] + r[1], at[1] + r[2])
    offsets = ranged.sparkSession.createDataFrame(before, "range int, bytes_before long, rows_before long")
    inside = Window.partitionBy("range").orderBy("k1", "k2")
    start = F.col("bytes_before") + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = saved(
        ranged.join(F.broadcast(offsets), "range")
        .withColumn("row", F.col("rows_before") + F.row_number().over(inside) - 1)
        .withColumn("start", start)
        .select("record", "row", F.expr(f"int(least({shards} - 1, (start + size / 2) * {shards} / {max(total, 1)}))").alias("shard"))
    )
    first = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return placed.join(F.broadcast(first), "shard").select("record.*", "shard", (F.col("row") - F.col("first")).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write what assign_shards() returns as one folder per shard, each file in slot order."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes, copies of a text side by side."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, folder, "documents").select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(rows, 40, "size", "text_crc32", "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
