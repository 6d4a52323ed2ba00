"""One batch run: extract, clean, load under one commit, then refresh reports.

The run reads the committed warehouse state once (marks, consumed files,
loaded keys), judges the whole batch lazily, materialises the judged rows with
``saved()`` (every later count, event and load branches from them), writes
the six tables under a fresh commit id and writes the commit row last.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.contracts import (
    BAD_FORMAT, FEED_DATES, FEED_NUMERICS, FILE_READ, FILE_UNREADABLE, MASTER_CONTRACTS, NEGATIVE_STOCK, NO_INPUT, ORPHAN_KEY,
    SOURCE_READ, STAGE_DONE, STAGE_FAILED, VIEW_NAMES,
)
from stockroom.operators import reports
from stockroom.operators.feed import clean_feed, loadable_quantity
from stockroom.operators.master import bad_formats, clean_masters, conformity_events
from stockroom.operators.orders import assign_keys, bucket_count, key_headers, split_order_headers
from stockroom.sinks.audit import AuditLog, event_rows, events
from stockroom.sinks.export import export_name, write_locale_csv
from stockroom.sinks.warehouse import Warehouse
from stockroom.sources.inbox import BLOCK_LINES, Inbox, is_csv_name, scan_inbox
from stockroom.sources.master import above_marks
from stockroom.staging import saved

FEED_TABLE = "order_lines"
# Line keys with gaps stay below this, so that there is always room for keys without gaps.
LARGEST_KEY = 1 << 62
COUNT_TABLES = ["regions", "resellers", "products", "production", "order_lines"]


@dataclass
class BatchResult:
    commit_id: str | None
    batch_id: int
    committed: bool
    counts: dict[tuple[str, str], int]
    export_path: str | None = None
    stopped_early: bool = False
    stages: dict[str, DataFrame] = field(default_factory=dict)

    def counts_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(t, s, int(n)) for (t, s), n in sorted(self.counts.items())]
        return spark.createDataFrame(rows, "table_name string, stage string, row_count bigint")


class StopBeforeCommit(RuntimeError):
    """Raised by a run asked to stop after writing some tables, before its commit."""


def as_date(v) -> dt.date:
    if v is None:
        return dt.date.today()
    return v if isinstance(v, dt.date) else dt.date.fromisoformat(str(v))


def due_against(scanned: DataFrame, consumed: DataFrame) -> DataFrame:
    """Listing rows whose (file_name, size_bytes, modified_at) is not in the consumed set."""
    c = consumed.select("file_name", "size_bytes", "modified_at").distinct()
    return scanned.join(c, ["file_name", "size_bytes", "modified_at"], "left_anti")


def due_files(inbox: Inbox, wh: Warehouse) -> DataFrame:
    """Scanned (.csv) listing rows not yet consumed by a committed batch."""
    scanned = inbox.files.where(is_csv_name(F.col("file_name")))
    return due_against(scanned, wh.consumed_files())


def warehouse_keys(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {c.table: tables[c.table].select(F.col(c.key).alias("key_value")) for c in MASTER_CONTRACTS}


def key_domain(table: str, key: str, committed: dict[str, DataFrame], accepted: dict[str, DataFrame]) -> DataFrame:
    """Valid keys of a table: those in the warehouse and those accepted in this batch."""
    keys = committed[table].select(F.col(key).alias("key_value"))
    if table in accepted:
        keys = keys.unionByName(accepted[table].select(F.col(key).alias("key_value")))
    return keys.distinct()


def run_batch(spark: SparkSession, inbox: Inbox, masters: dict[str, DataFrame], wh: Warehouse,
              as_of=None, run_time: dt.datetime | None = None, export_dir: str | None = None,
              stop_after: str | None = None, read_masters: bool = True,
              source_problems: list[tuple[str, str, str]] | None = None, run_label: str = "batch",
              refresh: bool = True) -> BatchResult:
    """Run one batch against the warehouse and return row counts per table and stage.

    ``stop_after`` names a warehouse table after whose write the run stops
    before committing (used to exercise restarts).
    """
    as_of = as_date(as_of)
    now = (run_time or dt.datetime.now()).replace(microsecond=0)
    audit = AuditLog(spark, wh.root)
    attempt = wh.begin()
    milestones: list[tuple[str, str, str]] = list(source_problems or [])
    frames: list[DataFrame] = []

    ids = wh.committed_ids()
    committed = {t: wh.table(t, ids) for t in
                 ["regions", "resellers", "products", "production", "order_headers", "order_lines"]}
    marks = wh.marks()

    # ---- extract ----------------------------------------------------------
    due = due_files(inbox, wh)
    # A first batch takes every file, so its lines need no look-up.
    scan = scan_inbox(inbox.only_files(due) if ids else Inbox(due, inbox.lines))
    manifest = scan.manifest
    increments = above_marks(masters, marks) if read_masters else {}

    frames.append(file_events(manifest, now))
    milestones += conformity_events(increments)
    master_read = {}
    for c in MASTER_CONTRACTS:
        if c.source in increments:
            n = increments[c.source].count()
            master_read[c.table] = n
            milestones.append((SOURCE_READ, c.source, f"{n} rows"))
    feed_extracted = int(manifest.where("status = 'accepted'").agg(F.sum("data_rows")).first()[0] or 0)
    milestones.append((STAGE_DONE, "extract", f"{feed_extracted} feed rows"))

    counts: dict[tuple[str, str], int] = {}
    for t in COUNT_TABLES:
        n = feed_extracted if t == FEED_TABLE else master_read.get(t, 0)
        counts[(t, "extracted")] = n
    nothing = feed_extracted == 0 and sum(master_read.values()) == 0
    if nothing:
        milestones.append((NO_INPUT, "extract", "no rows in the inbox or the master increments"))
        return _finish_empty(spark, wh, attempt, due, {}, counts, milestones, frames, audit, now,
                             run_label=run_label)

    # ---- transform --------------------------------------------------------
    judged = clean_masters(increments, as_of, warehouse_keys(committed))
    judged = {t: saved(df) for t, df in judged.items()}
    batch_keys = {t: df.where(F.col("reason").isNull()) for t, df in judged.items()}

    loaded_orders = committed["order_headers"].select("order_number")
    tagged = saved(clean_feed(scan.rows, as_of, key_domain("resellers", "reseller_id", committed, batch_keys),
                              key_domain("products", "product_id", committed, batch_keys), loaded_orders))

    frames.append(feed_events(tagged, now))
    frames += master_events(increments, judged, now)
    milestones.append((STAGE_DONE, "transform", "batch judged"))

    feed_clean = tagged.where(F.col("reason").isNull())
    clean_counts = {t: df.count() for t, df in batch_keys.items()}
    feed_clean_n = feed_clean.count()
    marks_rows = new_marks(judged)
    wh.write(attempt, "kept_rows", tagged.where(F.col("reason") == ORPHAN_KEY))

    if feed_clean_n == 0 and sum(clean_counts.values()) == 0:
        for t in COUNT_TABLES:
            counts[(t, "rejected")] = counts[(t, "extracted")]
            counts[(t, "loaded")] = 0
        counts[("order_headers", "loaded")] = 0
        return _finish_empty(spark, wh, attempt, due, marks_rows, counts, milestones, frames, audit, now,
                             stages={"tagged": tagged, "manifest": manifest, **judged}, run_label=run_label)

    # ---- load -------------------------------------------------------------
    loaded = load_tables(wh, attempt, committed, batch_keys, feed_clean, stop_after)
    for t in COUNT_TABLES:
        counts[(t, "loaded")] = loaded[t]
        counts[(t, "rejected")] = counts[(t, "extracted")] - loaded[t]
    counts[("order_headers", "loaded")] = loaded["order_headers"]
    wh.write(attempt, "marks", spark.createDataFrame(marks_rows or [], "source_table string, last_id bigint"))
    wh.write(attempt, "consumed_files", due.select("file_id", "file_name", "size_bytes", "modified_at"))
    if stop_after == "commit":
        raise StopBeforeCommit("stopped before the commit row")
    milestones.append((STAGE_DONE, "load", f"commit {attempt.commit_id}"))
    audit.append([*frames, event_rows(spark, milestones, now)], attempt.commit_id)
    if stop_after == "audit":
        raise StopBeforeCommit("stopped after the events, before the commit row")
    wh.commit(attempt, run_label, now)

    # ---- post-load --------------------------------------------------------
    export_path = None
    if refresh:
        export_path, found = post_load_refresh(spark, wh, export_dir, now)
        audit.append([event_rows(spark, found, now)], attempt.commit_id)

    return BatchResult(attempt.commit_id, attempt.batch_id, True, counts, export_path,
                       stages={"tagged": tagged, "manifest": manifest, **judged})


def load_tables(wh: Warehouse, attempt, committed: dict[str, DataFrame], accepted: dict[str, DataFrame],
                feed_clean: DataFrame, stop_after: str | None = None) -> dict[str, int]:
    """Write the batch's rows into the six tables, parents first; returns rows written per table."""
    n, lookup = load_masters(wh, attempt, committed, accepted, stop_after)
    n.update(load_orders(wh, attempt, committed, feed_clean, lookup, stop_after))
    return n


_EMPTY_MASTERS = {
    "regions": "region_id bigint, region_name string",
    "resellers": "reseller_id bigint, reseller_name string, region_id bigint",
    "products": "product_id bigint, product_name string, unit_cost decimal(18,4)",
    "production": "production_id bigint, product_id bigint, quantity decimal(18,4), production_date date",
}


def _put(wh: Warehouse, attempt, name: str, df: DataFrame, n: dict, stop_after: str | None) -> DataFrame:
    wh.write(attempt, name, df)
    df = wh.written(attempt, name)
    n[name] = df.count()
    if stop_after == name:
        raise StopBeforeCommit(f"stopped after writing {name}")
    return df


def load_masters(wh: Warehouse, attempt, committed: dict[str, DataFrame], accepted: dict[str, DataFrame],
                 stop_after: str | None = None) -> tuple[dict[str, int], DataFrame]:
    """Write regions, resellers, products (new product keys) and production (keyed to products).

    Returns rows written per table and the product_id -> product_key lookup.
    """
    spark = wh.spark
    n: dict[str, int] = {}

    def batch(t: str) -> DataFrame:
        return accepted[t] if t in accepted else spark.createDataFrame([], _EMPTY_MASTERS[t])

    _put(wh, attempt, "regions", batch("regions").select("region_id", "region_name"), n, stop_after)
    _put(wh, attempt, "resellers", batch("resellers").select("reseller_id", "reseller_name", "region_id"), n,
         stop_after)
    new_products = batch("products").select("product_id", "product_name", "unit_cost")
    p_start = _max(committed["products"], "product_key")
    p_buckets = bucket_count(new_products.count())
    written = _put(wh, attempt, "products", assign_keys(
        new_products, "product_key", ["product_id"], ["product_id"], p_start, p_buckets).select(
        "product_key", "product_id", "product_name", "unit_cost"), n, stop_after)
    keys = committed["products"].select("product_key", "product_id").unionByName(
        written.select("product_key", "product_id"))
    lookup = keys.groupBy("product_id").agg(F.max("product_key").alias("product_key"))
    production = batch("production").join(lookup, "product_id")
    _put(wh, attempt, "production", production.select(
        "production_id", "product_key", loadable_quantity(F.col("quantity")).alias("quantity"),
        "production_date"), n, stop_after)
    return n, lookup


def load_orders(wh: Warehouse, attempt, committed: dict[str, DataFrame], feed_clean: DataFrame,
                lookup: DataFrame, stop_after: str | None = None) -> dict[str, int]:
    """Write order headers and lines; each line attaches to the last-arrived header of its number."""
    n: dict[str, int] = {}
    headers, lines = keyed_orders(committed, feed_clean, lookup)
    _put(wh, attempt, "order_headers", headers, n, stop_after)
    _put(wh, attempt, "order_lines", lines, n, stop_after)
    return n


def keyed_orders(committed: dict[str, DataFrame], feed_clean: DataFrame, lookup: DataFrame,
                 *also: str, known: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Headers and lines of clean rows as the warehouse stores them, with keys above those it holds.

    Both keep the columns ``also``, on which the rows of an order number agree. Lines of an order number in
    ``known`` (order_number, order_date, reseller_id, order_key) attach to that header and give no other.
    """
    size = feed_clean.agg(F.count("*").alias("rows"), F.min("file_id").alias("first"), F.max("file_id").alias("last"),
                          F.max("row_number").alias("longest")).first()
    buckets = bucket_count(size.rows)
    new = feed_clean if known is None else feed_clean.join(known.select("order_number"), "order_number", "left_anti")
    headers = saved(split_order_headers(new, *also))  # read twice to number them
    headers = key_headers(headers, _max(committed["order_headers"], "order_key"), buckets)
    headers = saved(headers)
    # Keys follow arrival among the headers of an order number, so the greatest is that of the header its lines attach to.
    chosen = headers.groupBy("order_number").agg(F.max("order_key").alias("order_key"))
    if known is not None:
        chosen = chosen.unionByName(known.select("order_number", "order_key"))
    lines = feed_clean.join(chosen, "order_number").join(lookup, "product_id").select(
        "file_id", "row_number", "order_key", "product_key", "quantity", "unit_price", *also)
    start = _max(committed["order_lines"], "line_key")
    if size.rows and start + (size.last - size.first + 1) * size.longest <= LARGEST_KEY:
        # A file's place among the ids and the row's place in it tell a line's key, so that no line has to move.
        lines = lines.withColumn("line_key", F.lit(start) + (F.col("file_id") - size.first) * size.longest + F.col("row_number"))
    else:
        lines = saved(lines)  # read twice to number them
        # Neighbouring lines share a bucket, and so most of their values: they take less room on the way.
        lines = assign_keys(lines, "line_key", ["file_id", F.floor(F.col("row_number") / BLOCK_LINES)],
                            ["file_id", "row_number"], start, buckets)
    return headers, lines.select(
        "line_key", "order_key", "product_key", loadable_quantity(F.col("quantity")).alias("quantity"), "unit_price",
        "file_id", "row_number", *also)


def _max(df: DataFrame, col: str) -> int:
    v = df.agg(F.max(col)).first()[0]
    return int(v or 0)


def new_marks(judged: dict[str, DataFrame]) -> list[tuple[str, int]]:
    """Greatest id per master table among rows passing the value and duplicate checks."""
    out = []
    for c in MASTER_CONTRACTS:
        if c.table in judged:
            v = judged[c.table].where("passed_values").agg(F.max(c.key)).first()[0]
            if v is not None:
                out.append((c.source, int(v)))
    return out


def _finish_empty(spark, wh, attempt, due, marks_rows, counts, milestones, frames, audit, now, stages=None,
                  run_label="empty"):
    """Commit consumed files and marks of a batch that loads nothing; no refresh, no export."""
    for t in COUNT_TABLES:
        counts.setdefault((t, "rejected"), counts[(t, "extracted")])
        counts.setdefault((t, "loaded"), 0)
    counts.setdefault(("order_headers", "loaded"), 0)
    wh.write(attempt, "marks", spark.createDataFrame(marks_rows or [], "source_table string, last_id bigint"))
    wh.write(attempt, "consumed_files", due.select("file_id", "file_name", "size_bytes", "modified_at"))
    audit.append([*frames, event_rows(spark, milestones, now)], attempt.commit_id)
    wh.commit(attempt, run_label, now)
    return BatchResult(attempt.commit_id, attempt.batch_id, True, counts, None, True, stages or {})


def file_events(manifest: DataFrame, now, run_id=None) -> DataFrame:
    status = F.col("status")
    etype = (F.when(status == "accepted", F.lit(FILE_READ))
             .when(status == "unreadable", F.lit(FILE_UNREADABLE))
             .otherwise(status))
    msg = (F.when(status == "accepted", F.concat(F.col("data_rows").cast("string"), F.lit(" rows")))
           .when(status == "unreadable", F.col("unreadable_reason"))
           .when(status == "missing_columns", F.array_join("missing", ","))
           .otherwise(F.array_join("doubled", ",")))
    return events(manifest.where(status != "ignored"), etype, F.col("file_name"), msg, now, run_id)


def feed_events(tagged: DataFrame, now, run_id: str | None = None) -> DataFrame:
    """A bad_format event per judged row and column that couldn't be parsed, and one per rejected row.

    ``run_id`` names the column that holds each row's run, where there are several.
    """
    also, run = ([run_id], F.col(run_id)) if run_id else ([], None)
    found = [F.when(F.col(c).isNull(), F.struct(F.lit(BAD_FORMAT).alias("event"), F.lit(c).alias("column")))
             for c in [*FEED_DATES, *FEED_NUMERICS]]
    found.append(F.when(F.col("reason").isNotNull(), F.struct(F.col("reason").alias("event"), F.lit(None).cast("string").alias("column"))))
    each = tagged.select("file_name", "row_number", *also, F.explode(F.array_compact(F.array(*found))).alias("found"))
    message = F.concat_ws(" ", F.lit("row"), F.col("row_number").cast("string"), F.col("found.column"))
    return events(each, F.col("found.event"), F.col("file_name"), message, now, run)


def master_events(increments: dict[str, DataFrame], judged: dict[str, DataFrame], now) -> list[DataFrame]:
    """An event per rejected master row, and one per row and column that can't be parsed."""
    out = []
    for c in MASTER_CONTRACTS:
        if c.table in judged:
            out.append(events(judged[c.table].where(F.col("reason").isNotNull()), F.col("reason"), F.lit(c.source),
                              F.concat_ws(" ", F.lit(c.key), F.col(c.key).cast("string")), now))
            out.append(events(bad_formats(increments[c.source], c), BAD_FORMAT, F.lit(c.source),
                              F.concat_ws(" ", F.lit(c.key), F.col("source_id").cast("string"), F.col("column_name")), now))
    return out


def post_load_refresh(spark: SparkSession, wh: Warehouse, export_dir: str | None,
                      now: dt.datetime) -> tuple[str | None, list[tuple[str, str, str]]]:
    """Publish the report views, look for negative stock and write the stock export.

    The load is committed by now, so a step that fails is logged and the others still run.
    Returns the export's path and the events.
    """
    tables = wh.tables()
    found: list[tuple[str, str, str]] = []

    def negative_stock() -> None:
        n = reports.stock(tables).where(F.col("stock") < 0).count()
        if n:
            found.append((NEGATIVE_STOCK, "stock", f"{n} products below zero"))

    steps = {"views": lambda: publish_views(spark, tables), "alert": negative_stock}
    if export_dir:
        steps["export"] = lambda: write_stock_export(reports.stock(tables), export_dir, now)
    results, failed = {}, []
    for name, step in steps.items():
        try:
            results[name] = step()
        except Exception as e:
            failed.append((STAGE_FAILED, "post_load", f"{name}: {(str(e).splitlines() or [type(e).__name__])[0]}"))
    found += failed or [(STAGE_DONE, "post_load", "refreshed " + ", ".join(steps))]
    return results.get("export"), found


STOCK_EXPORT_HEADER = ["id_produit", "nom_produit", "total_prod", "total_cmds", "stock"]


def write_stock_export(stock_df: DataFrame, export_dir: str, now: dt.datetime) -> str | None:
    out = stock_df.select(*[F.col(a).alias(b) for a, b in zip(
        ["product_id", "product_name", "produced", "ordered", "stock"], STOCK_EXPORT_HEADER)])
    return write_locale_csv(out, export_dir, export_name("etat_stocks", None, now))


def publish_views(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Create or replace the three report views."""
    reports.stock(tables).createOrReplaceTempView("stock")
    reports.orders_by_region(tables).createOrReplaceTempView("orders_by_region")
    reports.revenue_by_region(tables).createOrReplaceTempView("revenue_by_region")


class UnknownView(KeyError):
    pass


def read_view(wh: Warehouse, name: str) -> DataFrame:
    """A published view by name, over all batches committed so far; any other name is an error."""
    if name not in VIEW_NAMES or not wh.spark.catalog.tableExists(name):
        raise UnknownView(name)
    publish_views(wh.spark, wh.tables())  # a view keeps the files that its tables had when it was made
    return wh.spark.table(name)
