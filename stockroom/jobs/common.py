"""Shared plumbing of the jobs: reading a source folder and the warehouses they use.

A source folder holds one Parquet file per source table: the inbox listing
(feed_files), the inbox text (feed_lines) and the four master tables.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.contracts import CONSTRAINT_VIOLATION, MASTER_CONTRACTS
from stockroom.operators.feed import clean_feed
from stockroom.operators.master import clean_masters
from stockroom.plans.batch import BatchResult, run_batch
from stockroom.session import work_root
from stockroom.sinks.warehouse import Warehouse
from stockroom.sources.inbox import FeedScan, Inbox, read_inbox_tables, scan_inbox
from stockroom.sources.master import MasterScan, read_master_tables
from stockroom.staging import saved

# Run date of the standard batch: every date test is pinned to it, never to the clock.
DEFAULT_AS_OF = dt.date(2026, 1, 1)
# Fixed run time for exports written by the standard batch.
DEFAULT_RUN_TIME = dt.datetime(2026, 1, 1, 6, 0)
SOURCE_TABLES = ["feed_files", "feed_lines"] + [c.source for c in MASTER_CONTRACTS]
# Bump when the load logic changes, so a stored warehouse is rebuilt.
WAREHOUSE_VERSION = "7"


def source_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def inbox(spark: SparkSession, source_dir: str) -> Inbox:
    return read_inbox_tables(spark, source_path(source_dir, "feed_files"), source_path(source_dir, "feed_lines"))


def master_scan(spark: SparkSession, source_dir: str) -> MasterScan:
    """The master tables, and what to log of those that cannot be read."""
    return read_master_tables(spark, {c.source: source_path(source_dir, c.source) for c in MASTER_CONTRACTS})


def masters(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return master_scan(spark, source_dir).tables


_STAGED: dict[str, object] = {}


def once_per_input(spark: SparkSession, source_dir: str, label: str, build):
    """Build once per input and session; the result's frames are checkpointed, so later
    jobs over the same folder read the staged rows instead of re-parsing the inbox."""
    key = spark.sparkContext.applicationId + ":" + label + ":" + _fingerprint(spark, source_dir, label)
    if key not in _STAGED:
        _STAGED[key] = build()
    return _STAGED[key]


def scan(spark: SparkSession, source_dir: str) -> FeedScan:
    """The extract stage over the whole inbox, with manifest and rows checkpointed."""
    def build():
        sc = scan_inbox(inbox(spark, source_dir))
        return FeedScan(sc.manifest, saved(sc.rows))
    return once_per_input(spark, source_dir, "scan", build)


@dataclass
class CleanBatch:
    """The whole inbox and every master row judged against an empty warehouse."""

    scan: FeedScan
    judged: dict[str, DataFrame]   # warehouse table -> judged master rows
    tagged: DataFrame              # judged feed rows


def domains(judged: dict[str, DataFrame], storable: bool = True) -> dict[str, DataFrame]:
    """Accepted keys per domain: region, reseller, product; unless storable, also those that only break a storage limit."""
    good = F.col("reason").isNull() if storable else F.col("reason").isNull() | (F.col("reason") == CONSTRAINT_VIOLATION)
    out = {}
    for name, table, key in [("region", "regions", "region_id"), ("reseller", "resellers", "reseller_id"),
                             ("product", "products", "product_id")]:
        out[name] = judged[table].where(good).select(F.col(key).alias("key_value")).distinct()
    return out


def clean_batch(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> CleanBatch:
    """The whole inbox and all master rows judged against an empty warehouse, checkpointed."""
    def build():
        sc = scan(spark, source_dir)
        judged = {t: saved(df) for t, df in clean_masters(masters(spark, source_dir), as_of).items()}
        d = domains(judged)
        tagged = saved(clean_feed(sc.rows, as_of, d["reseller"], d["product"]))
        return CleanBatch(sc, judged, tagged)
    return once_per_input(spark, source_dir, f"clean:{as_of}", build)


def _fingerprint(spark: SparkSession, source_dir: str, extra: str) -> str:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    h = hashlib.sha1(extra.encode())
    for t in SOURCE_TABLES:
        p = jvm.org.apache.hadoop.fs.Path(source_path(source_dir, t))
        fs = p.getFileSystem(conf)
        if fs.exists(p):
            for s in fs.listStatus(p):
                h.update(f"{s.getPath().toString()}|{s.getLen()}|{s.getModificationTime()}".encode())
    return h.hexdigest()[:16]


@dataclass
class Loaded:
    warehouse: Warehouse
    result: BatchResult | None
    export_dir: str

    @property
    def tables(self) -> dict[str, DataFrame]:
        return self.warehouse.tables()


_LOADED: dict[str, Loaded] = {}


def loaded_warehouse(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> Loaded:
    """The warehouse after one standard batch over the whole folder, built once per input.

    The warehouse lives under the session's checkpoint folder, keyed by the
    input files and the run date; reports read its committed tables.
    """
    key = _fingerprint(spark, source_dir, f"{as_of}|{WAREHOUSE_VERSION}")
    cache_key = spark.sparkContext.applicationId + ":" + key
    if cache_key in _LOADED:
        return _LOADED[cache_key]
    root = work_root(spark, f"warehouse-{key}")
    wh = Warehouse(spark, root + "/wh")
    export_dir = root + "/export"
    result = None
    if not wh.exists():
        sources = master_scan(spark, source_dir)
        result = run_batch(spark, inbox(spark, source_dir), sources.tables, wh, as_of, DEFAULT_RUN_TIME, export_dir,
                           source_problems=sources.problems)
    loaded = Loaded(wh, result, export_dir)
    _LOADED[cache_key] = loaded
    return loaded


def fresh_warehouse(spark: SparkSession, label: str) -> tuple[Warehouse, str]:
    """A new, empty warehouse folder for a job that must start from nothing."""
    root = work_root(spark, f"{label}-{uuid.uuid4().hex[:12]}")
    return Warehouse(spark, root + "/wh"), root
