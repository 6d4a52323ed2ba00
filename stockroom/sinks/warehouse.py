"""A Parquet warehouse with one commit per batch.

Layout under ``root``::

    <table>/commit_id=<id>/part-*.parquet   the six warehouse tables
    marks/commit_id=<id>/                    high-water mark per master source table
    consumed_files/commit_id=<id>/           inbox files the batch consumed
    replaced_files/commit_id=<id>/           consumed files that a later version replaced
    kept_rows/commit_id=<id>/                feed rows kept aside until their reseller and product are known
    withdrawn_orders, released_rows          keys that hide orders and kept rows of earlier commits
    _commits/commit_id=<id>/                 one row per committed batch, written last

Each attempt writes under a fresh commit id and writes its commit row last.
Readers only see rows whose commit id has a commit row, so an attempt that
stopped before committing is invisible, and a retry writes under a new id
without touching what the stopped attempt left behind.  Files are never rewritten:
a commit takes rows away by listing their keys.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SCHEMAS = {
    "regions": "region_id bigint, region_name string",
    "resellers": "reseller_id bigint, reseller_name string, region_id bigint",
    "products": "product_key bigint, product_id bigint, product_name string, unit_cost decimal(18,4)",
    "production": "production_id bigint, product_key bigint, quantity int, production_date date",
    "order_headers": "order_key bigint, order_number string, order_date date, reseller_id bigint, "
                     "first_file_id bigint, first_row_number int",
    "order_lines": "line_key bigint, order_key bigint, product_key bigint, quantity int, "
                   "unit_price decimal(18,4), file_id bigint, row_number int",
    "marks": "source_table string, last_id bigint",
    "consumed_files": "file_id bigint, file_name string, size_bytes bigint, modified_at timestamp_ntz",
    "replaced_files": "file_id bigint",
    "kept_rows": "file_id bigint, file_name string, row_number int, order_number string, order_date date, "
                 "reseller_id bigint, product_id bigint, quantity decimal(18,4), unit_price decimal(18,4)",
    "withdrawn_orders": "order_key bigint",
    "released_rows": "file_id bigint, row_number int",
    "_commits": "batch_id bigint, committed_at timestamp_ntz, run_label string",
}

# Tables from which a later commit can take rows: the table that lists them, and its key.
HIDDEN_BY = {
    "order_headers": ("withdrawn_orders", ["order_key"]),
    "order_lines": ("withdrawn_orders", ["order_key"]),
    "kept_rows": ("released_rows", ["file_id", "row_number"]),
}

TABLES = ["regions", "resellers", "products", "production", "order_headers", "order_lines"]


def _schema(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name] + ", commit_id string")


@dataclass
class Attempt:
    """One batch attempt: its id, batch number and the tables it has written so far."""

    commit_id: str
    batch_id: int
    written: list


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ---- reading -------------------------------------------------------
    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _exists(self, name: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(self._path(name))
        return path.getFileSystem(conf).exists(path)

    def _empty(self, name: str) -> DataFrame:
        # The filter tells the planner that there are no rows, so that it leaves out joins with them.
        return self.spark.createDataFrame([], _schema(name)).where(F.lit(False))

    def _read_all(self, name: str) -> DataFrame:
        schema = _schema(name)
        if not self._exists(name):
            return self._empty(name)
        return self.spark.read.schema(schema).option("basePath", self._path(name)).parquet(self._path(name))

    def commits(self) -> DataFrame:
        """Committed batches: batch_id, committed_at, run_label, commit_id."""
        return self._read_all("_commits")

    def committed_ids(self) -> list[str]:
        # One row per committed batch: a short list.
        return [r.commit_id for r in self.commits().select("commit_id").collect()]

    def exists(self) -> bool:
        return bool(self.committed_ids())

    def by_commit(self, name: str, ids: list[str] | None = None) -> DataFrame:
        """Committed rows of a table with their commit_id, without those that a later commit took away."""
        ids = self.committed_ids() if ids is None else ids
        if not ids:
            return self._empty(name)
        rows = self._read_all(name).where(F.col("commit_id").isin(ids))
        listed, key = HIDDEN_BY.get(name, (None, []))
        if listed is None or not self._exists(listed):
            return rows
        # Commit ids sort by batch number, so a key hides only what was there before it.
        hidden = self._read_all(listed).where(F.col("commit_id").isin(ids)).groupBy(*[F.col(k).alias("_" + k) for k in key]).agg(
            F.max("commit_id").alias("_hidden_by"))
        same = [F.col(k) == F.col("_" + k) for k in key]
        return rows.join(hidden, reduce(and_, same, F.col("commit_id") < F.col("_hidden_by")), "left_anti")

    def table(self, name: str, ids: list[str] | None = None) -> DataFrame:
        """Committed rows of a table, without the commit column."""
        return self.by_commit(name, ids).drop("commit_id")

    def tables(self) -> dict[str, DataFrame]:
        ids = self.committed_ids()
        return {t: self.table(t, ids) for t in TABLES}

    def marks(self) -> dict[str, int]:
        """Current high-water mark per master source table (absent: never marked)."""
        rows = self.table("marks").groupBy("source_table").agg(F.max("last_id").alias("m")).collect()
        return {r.source_table: int(r.m) for r in rows}

    def consumed_files(self) -> DataFrame:
        return self.table("consumed_files")

    def next_batch_id(self) -> int:
        v = self.commits().agg(F.max("batch_id")).first()[0]
        return int(v or 0) + 1

    # ---- writing -------------------------------------------------------
    def bootstrap(self) -> bool:
        """Create the six tables empty, in a first commit, unless a committed warehouse exists.

        Marks and rows belong to the commit that wrote them, so what a lost or never committed
        warehouse left in the folder stays forgotten, and the next load reads every master row.
        Returns whether the warehouse was created.
        """
        if self.exists():
            return False
        attempt = self.begin()
        for name in SCHEMAS:
            if name != "_commits":
                self.write(attempt, name, self.spark.createDataFrame([], SCHEMAS[name]))
        self.commit(attempt, "bootstrap")
        return True

    def begin(self, after: Attempt | None = None) -> Attempt:
        """A new attempt, numbered after the committed batches or ``after`` another attempt."""
        batch = after.batch_id + 1 if after else self.next_batch_id()
        return Attempt(f"b{batch:08d}-{uuid.uuid4().hex[:12]}", batch, [])

    def write(self, attempt: Attempt, name: str, df: DataFrame) -> None:
        """Write a table's rows for this attempt; invisible until ``commit``."""
        cols = [f.name for f in _schema(name).fields if f.name != "commit_id"]
        out = df.select(*[F.col(f.name).cast(f.dataType) for f in _schema(name).fields if f.name in cols])
        out.write.mode("errorifexists").parquet(f"{self._path(name)}/commit_id={attempt.commit_id}")
        attempt.written.append(name)

    def write_runs(self, name: str, df: DataFrame) -> None:
        """Write a table's rows of several attempts at once, each to the attempt its commit_id names."""
        fields = _schema(name).fields
        out = df.select(*[F.col(f.name).cast(f.dataType) for f in fields])
        # A run's rows lie together, but a large run is split over tasks.
        out.hint("rebalance", "commit_id").write.mode("append").partitionBy("commit_id").parquet(self._path(name))

    def written(self, attempt: Attempt, name: str) -> DataFrame:
        """What this attempt wrote to a table."""
        schema = StructType.fromDDL(SCHEMAS[name])
        return self.spark.read.schema(schema).parquet(f"{self._path(name)}/commit_id={attempt.commit_id}")

    def commit(self, attempt: Attempt, run_label: str = "", when: dt.datetime | None = None) -> None:
        """Write the commit row last: from now on readers see every table of the attempt."""
        when = when or dt.datetime.now().replace(microsecond=0)
        row = self.spark.createDataFrame(
            [(attempt.batch_id, when, run_label)], SCHEMAS["_commits"])
        row.coalesce(1).write.mode("errorifexists").parquet(
            f"{self._path('_commits')}/commit_id={attempt.commit_id}")
