"""From clean feed rows to order headers and lines, with surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.operators.feed import loadable_quantity

HEADER_KEY = ["order_number", "order_date", "reseller_id"]
ARRIVAL = ["file_name", "file_id", "row_number"]

# Bucket counts for key assignment are bounded, so the per-bucket offset table
# is small enough to broadcast whatever the data volume.
MIN_BUCKETS, MAX_BUCKETS = 16, 1 << 18
ROWS_PER_BUCKET = 1_000_000


def bucket_count(rows: int) -> int:
    """Buckets for key assignment, from a row count: about a million rows each."""
    return max(MIN_BUCKETS, min(MAX_BUCKETS, rows // ROWS_PER_BUCKET + 1))


def assign_keys(df: DataFrame, key_name: str, bucket_by: list[Column | str], order_by: list[Column | str],
                start: int, buckets: int = MIN_BUCKETS) -> DataFrame:
    """Give each row a unique key above ``start``, repeatable and independent of partitioning.

    Rows are hashed into ``buckets`` by ``bucket_by``; keys are ``start`` + the
    rows of earlier buckets + the row's rank inside its bucket by ``order_by``.
    Rows that share ``bucket_by`` values share a bucket, so their keys follow
    ``order_by``.
    """
    b = df.withColumn("_bucket", F.pmod(F.xxhash64(*bucket_by), F.lit(buckets)))
    counts = b.groupBy("_bucket").agg(F.count("*").alias("_n"))
    w = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    # At most ``buckets`` rows: the unpartitioned window and the broadcast are bounded.
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    rank = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order_by))
    keyed = b.join(F.broadcast(offsets), "_bucket").withColumn(
        key_name, (F.lit(start) + F.col("_offset") + rank).cast("long"))
    return keyed.drop("_bucket", "_offset")


def split_order_headers(clean: DataFrame, *also: str) -> DataFrame:
    """One header per distinct (order_number, order_date, reseller_id), with its first row.

    Columns: order_number, order_date, reseller_id, first_file_name, first_file_id,
    first_row_number, line_count, and ``also``, columns on which the lines of an order number agree.
    Partial aggregates; no window over rows. Lines are first counted per file, with numbers alone to keep,
    so that only files' shares of an order need sorting.
    """
    shares = clean.groupBy(*HEADER_KEY, *also, "file_name", "file_id").agg(
        F.min("row_number").alias("row_number"), F.count("*").alias("_lines"))
    g = shares.groupBy(*HEADER_KEY, *also).agg(
        F.min(F.struct(*ARRIVAL)).alias("_first"), F.sum("_lines").alias("line_count"))
    return g.select(
        *HEADER_KEY,
        F.col("_first.file_name").alias("first_file_name"),
        F.col("_first.file_id").alias("first_file_id"),
        F.col("_first.row_number").alias("first_row_number"),
        "line_count", *also,
    )


def key_headers(headers: DataFrame, start: int, buckets: int) -> DataFrame:
    """Add order_key; headers of one order number share a bucket so keys follow first arrival."""
    return assign_keys(headers, "order_key", ["order_number"],
                       ["order_number", "first_file_name", "first_file_id", "first_row_number"],
                       start, buckets)


def chosen_headers(headers: DataFrame) -> DataFrame:
    """Per order number, the header whose first row arrived last: the one its lines attach to."""
    arrival = F.struct("first_file_name", "first_file_id", "first_row_number")
    cols = [c for c in headers.columns if c != "order_number"]
    g = headers.groupBy("order_number").agg(
        F.max_by(F.struct(*cols), arrival).alias("_h"), F.count("*").alias("header_count"))
    return g.select("order_number", "header_count", *[F.col("_h")[c].alias(c) for c in cols])


def order_number_conflicts(headers: DataFrame) -> DataFrame:
    """Order numbers with two or more headers, their dates and resellers, and the kept header."""
    arrival = F.struct("first_file_name", "first_file_id", "first_row_number")
    g = headers.groupBy("order_number").agg(
        F.count("*").alias("header_count"),
        F.array_sort(F.collect_set("order_date")).alias("dates"),
        F.array_sort(F.collect_set("reseller_id")).alias("resellers"),
        F.max_by(F.struct("order_date", "reseller_id"), arrival).alias("_kept"),
    )
    return g.where("header_count > 1").select(
        "order_number", "header_count", "dates", "resellers",
        F.col("_kept.order_date").alias("kept_date"), F.col("_kept.reseller_id").alias("kept_reseller"))


def attach_lines(clean: DataFrame, chosen: DataFrame) -> DataFrame:
    """Each clean row with the order_date, reseller_id (and order_key if present) of its chosen header."""
    keep = ["order_number", "order_date", "reseller_id"] + (["order_key"] if "order_key" in chosen.columns else [])
    h = chosen.select(*[F.col(c).alias("h_" + c) if c != "order_number" else F.col(c) for c in keep])
    return clean.join(h, "order_number", "inner")


def split_order_lines(clean: DataFrame) -> DataFrame:
    """One line per clean row; quantity rounded half away from zero to an int."""
    return clean.select(
        "file_id", "row_number", "order_number", "product_id",
        loadable_quantity(F.col("quantity")).alias("quantity"), "unit_price")
