"""Jobs over loading: headers, lines, keys, the standard batch and its side effects."""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.contracts import (
    CONSTRAINT_VIOLATION, DOUBLED_COLUMNS, MASTER_BY_TABLE, MASTER_CONTRACTS, MISSING_COLUMNS, STAGE_DONE,
)
from stockroom.operators.constraints import split_by_constraints
from stockroom.operators.master import clean_masters, missing_columns, type_master, value_rule_failed
from stockroom.jobs.common import (
    DEFAULT_AS_OF, DEFAULT_RUN_TIME, clean_batch, fresh_warehouse, inbox, loaded_warehouse, masters, scan,
)
from stockroom.operators.orders import (
    assign_keys, attach_lines, bucket_count, chosen_headers, key_headers, order_number_conflicts, split_order_headers,
    split_order_lines,
)
from stockroom.operators.returns import returned_lines
from stockroom.plans.batch import BatchResult, StopBeforeCommit, load_masters, run_batch
from stockroom.plans.corrections import replace_corrected_files, retry_orphans
from stockroom.sinks.audit import AuditLog, event_rows, events
from stockroom.session import work_root
from stockroom.sinks.returns import write_returned_files
from stockroom.sinks.warehouse import SCHEMAS, TABLES, Warehouse
from stockroom.sources.inbox import Inbox, scanned_lines
from stockroom.staging import saved


def wh_schema(name: str) -> str:
    return SCHEMAS[name]


def _clean_rows(spark, source_dir):
    return clean_batch(spark, source_dir).tagged.where(F.col("reason").isNull())


def order_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    h = split_order_headers(_clean_rows(spark, source_dir))
    return h.select("order_number", "order_date", "reseller_id", "first_file_id", "first_row_number", "line_count")


def order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return split_order_lines(_clean_rows(spark, source_dir))


def keyed_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headers with order keys above the empty warehouse's maximum (0)."""
    headers = saved(split_order_headers(_clean_rows(spark, source_dir)))
    h = key_headers(headers, 0, bucket_count(headers.count()))
    return h.select("order_number", "order_date", "reseller_id", "order_key")


def production_product_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    cb = clean_batch(spark, source_dir)
    products = cb.judged["products"].where(F.col("reason").isNull()).select("product_id")
    keyed = assign_keys(products, "product_key", ["product_id"], ["product_id"], 0, bucket_count(products.count()))
    lookup = keyed.groupBy("product_id").agg(F.max("product_key").alias("product_key"))
    prod = cb.judged["production"].where(F.col("reason").isNull()).select("production_id", "product_id")
    return prod.join(lookup, "product_id").select("production_id", "product_id", "product_key")


def line_header_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = _clean_rows(spark, source_dir)
    chosen = chosen_headers(split_order_headers(clean))
    j = attach_lines(clean, chosen)
    return j.select("file_id", "row_number", "order_number",
                    F.col("h_order_date").alias("order_date"), F.col("h_reseller_id").alias("reseller_id"))


def header_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_number_conflicts(split_order_headers(_clean_rows(spark, source_dir)))


def rejects_by_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected feed rows per file name and reason, plus one per file skipped whole."""
    cb = clean_batch(spark, source_dir)
    rows = cb.tagged.where(F.col("reason").isNotNull()).groupBy("file_name", "reason").agg(
        F.count("*").alias("row_count"))
    m = cb.scan.manifest
    whole = m.where(F.col("status").isin("unreadable", MISSING_COLUMNS, DOUBLED_COLUMNS)).select(
        "file_name", F.when(F.col("status") == "unreadable", F.lit("file_unreadable"))
        .otherwise(F.col("status")).alias("reason"))
    whole = whole.groupBy("file_name", "reason").agg(F.count("*").alias("row_count"))
    return rows.unionByName(whole).groupBy("file_name", "reason").agg(F.sum("row_count").cast("bigint").alias("row_count"))


def lines_to_return(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every rejected line as it was sent, also written as one file per inbox file for its reseller."""
    cb = clean_batch(spark, source_dir)
    lines = saved(returned_lines(scanned_lines(inbox(spark, source_dir)), cb.scan.manifest, cb.scan.rows, cb.tagged))
    write_returned_files(lines, work_root(spark, f"returns-{uuid.uuid4().hex}"))
    return lines


def loaded_lines(tables: dict[str, DataFrame]) -> DataFrame:
    """Committed lines with their attached header and business product id."""
    h = tables["order_headers"].select("order_key", "order_number", "order_date", "reseller_id")
    p = tables["products"].select("product_key", "product_id")
    return tables["order_lines"].join(h, "order_key").join(p, "product_key").select(
        "file_id", "row_number", "order_number", "order_date", "reseller_id", "product_id", "quantity",
        "unit_price")


def warehouse_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return loaded_lines(loaded_warehouse(spark, source_dir).tables)


def batch_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts per table and stage of one batch over the whole folder, from an empty warehouse.

    The first call in a session builds the shared warehouse the reports read;
    later calls run the batch again into a fresh warehouse.
    """
    lw = loaded_warehouse(spark, source_dir)
    if lw.result is not None and not getattr(lw, "counted", False):
        lw.counted = True
        return lw.result.counts_frame(spark)
    wh, root = fresh_warehouse(spark, "etl")
    res = run_batch(spark, inbox(spark, source_dir), masters(spark, source_dir), wh, DEFAULT_AS_OF,
                    DEFAULT_RUN_TIME, root + "/export")
    return res.counts_frame(spark)


# What the first of two runs finds: files landed before this time, and master rows up to these ids.
FIRST_RUN_BEFORE = "2025-01-01"
FIRST_RUN_IDS = {"reseller_master": 40, "product_master": 220, "production_runs": 1000}


def _two_runs(spark: SparkSession, source_dir: str) -> tuple[Warehouse, str, list[BatchResult]]:
    """A new warehouse after two batches, the second over files and master rows that arrived in between."""
    wh, root = fresh_warehouse(spark, "two-runs")
    ib, ms = inbox(spark, source_dir), masters(spark, source_dir)
    early_files = ib.only_files(ib.files.where(F.col("modified_at").cast("timestamp_ntz") < F.lit(FIRST_RUN_BEFORE).cast("timestamp_ntz")))
    early_rows = {c.source: ms[c.source].where(F.col(c.key) <= FIRST_RUN_IDS[c.source]) if c.source in FIRST_RUN_IDS
                  else ms[c.source] for c in MASTER_CONTRACTS if c.source in ms}
    results = [run_batch(spark, files, tables, wh, DEFAULT_AS_OF, DEFAULT_RUN_TIME + dt.timedelta(days=day), root + "/export")
               for day, (files, tables) in enumerate([(early_files, early_rows), (ib, ms)])]
    return wh, root, results


def two_run_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts per run, table and stage when new files and master rows arrive between two batches."""
    _, _, results = _two_runs(spark, source_dir)
    rows = [(run, t, s, int(n)) for run, res in enumerate(results, 1) for (t, s), n in sorted(res.counts.items())]
    return spark.createDataFrame(rows, "run int, table_name string, stage string, row_count bigint")


def retried_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """What becomes of rows kept aside for unknown keys by two batches, once the second brought master rows."""
    wh, root, _ = _two_runs(spark, source_dir)
    return retry_orphans(wh, DEFAULT_RUN_TIME + dt.timedelta(days=2), root + "/export")


def corrected_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines in the warehouse after later versions of inbox files replaced the first ones, which a batch had loaded."""
    wh, root = fresh_warehouse(spark, "corrected")
    ib = inbox(spark, source_dir)
    accepted = scan(spark, source_dir).manifest.where("status = 'accepted'")
    first = accepted.groupBy("file_name").agg(F.min_by("file_id", F.struct("modified_at", "file_id")).alias("file_id"))
    later = accepted.select("file_id").join(first, "file_id", "left_anti")
    run_batch(spark, ib.only_files(ib.files.join(later, "file_id", "left_anti")), masters(spark, source_dir), wh, DEFAULT_AS_OF,
              DEFAULT_RUN_TIME, root + "/export")
    replace_corrected_files(ib, wh, DEFAULT_AS_OF, DEFAULT_RUN_TIME + dt.timedelta(days=1), root + "/export")
    return loaded_lines(wh.tables())


def audit_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    lw = loaded_warehouse(spark, source_dir)
    return AuditLog(spark, lw.warehouse.root).counts()


def batch_marks(spark: SparkSession, source_dir: str) -> DataFrame:
    lw = loaded_warehouse(spark, source_dir)
    return lw.warehouse.table("marks").groupBy("source_table").agg(F.max("last_id").alias("last_id"))


def file_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per accepted file: rows read, rejected and loaded by the standard batch."""
    cb = clean_batch(spark, source_dir)
    m = cb.scan.manifest.where(F.col("status") == "accepted").select("file_id", "file_name")
    per = cb.tagged.groupBy("file_id").agg(
        F.count("*").alias("rows_read"), F.count_if(F.col("reason").isNotNull()).alias("rows_rejected"))
    j = m.join(per, "file_id", "left")
    return j.select("file_id", "file_name",
                    F.coalesce("rows_read", F.lit(0)).cast("bigint").alias("rows_read"),
                    F.coalesce("rows_rejected", F.lit(0)).cast("bigint").alias("rows_rejected"),
                    (F.coalesce("rows_read", F.lit(0)) - F.coalesce("rows_rejected", F.lit(0))).cast("bigint")
                    .alias("rows_loaded"))


def restart_lines(spark: SparkSession, source_dir: str, stop_after: str = "order_headers") -> DataFrame:
    """Lines committed by a batch rerun after a first attempt stopped before its commit."""
    wh, root = fresh_warehouse(spark, "restart")
    ib, ms = inbox(spark, source_dir), masters(spark, source_dir)
    try:
        run_batch(spark, ib, ms, wh, DEFAULT_AS_OF, DEFAULT_RUN_TIME, root + "/export", stop_after=stop_after)
    except StopBeforeCommit:
        pass
    run_batch(spark, ib, ms, wh, DEFAULT_AS_OF, DEFAULT_RUN_TIME, root + "/export")
    return loaded_lines(wh.tables())


# Marks of the example master increment: none reads every row.
INCREMENT_MARKS = {"region_master": None, "reseller_master": 40, "product_master": 220, "production_runs": None}


def constrained_master_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows skipped when value-checked master rows are appended, parents first, to an empty warehouse."""
    sources = masters(spark, source_dir)
    rows = {c.table: type_master(sources[c.source], c).where(~value_rule_failed(c, DEFAULT_AS_OF))
            for c in MASTER_CONTRACTS if c.source in sources and not missing_columns(sources[c.source], c)}
    wh, _ = fresh_warehouse(spark, "append")
    return append_masters(wh, rows, DEFAULT_RUN_TIME)[1]


def append_masters(wh: Warehouse, rows: dict[str, DataFrame], when: dt.datetime) -> tuple[dict[str, int], DataFrame]:
    """Append typed master rows, parents first, as one batch, without those that break a table constraint.

    Returns the rows inserted per table, and the skipped rows as (table_name, source_id, constraint); each
    skipped row is logged as constraint_violation.
    """
    spark = wh.spark
    present = wh.tables()
    inserted: dict[str, DataFrame] = {}
    skipped = spark.createDataFrame([], "table_name string, source_id bigint, constraint string")
    for c in MASTER_CONTRACTS:
        if c.table not in rows:
            continue
        parents = None
        if c.parent is not None:
            key, table = MASTER_BY_TABLE[c.parent[1]].key, c.parent[1]
            parents = present[table].select(F.col(key).alias("key_value"))
            if table in inserted:
                parents = parents.union(inserted[table].select(key))
        fit, unfit = split_by_constraints(rows[c.table], c, present[c.table].select(F.col(c.key).alias("key_value")), parents)
        inserted[c.table] = saved(fit)
        skipped = skipped.union(unfit.select(F.lit(c.table), "source_id", "constraint"))
    skipped = saved(skipped)
    return commit_masters(wh, inserted, [], "append", when, skipped), skipped


def master_increment(spark: SparkSession, source_dir: str, marks: dict | None = None) -> DataFrame:
    """Append the master rows above each mark to a warehouse holding the accepted rows below it.

    The warehouse is seeded, as one committed batch, with the rows at or below
    each mark that a judgement of all master rows accepts; the increment batch
    then reads only rows above the marks and advances them.
    """
    marks = INCREMENT_MARKS if marks is None else marks
    ms = masters(spark, source_dir)
    wh, root = fresh_warehouse(spark, "increment")
    judged = clean_masters(ms, DEFAULT_AS_OF)
    seed = {}
    for c in MASTER_CONTRACTS:
        m = marks.get(c.source)
        acc = judged[c.table].where(F.col("reason").isNull())
        seed[c.table] = acc.where(F.col(c.key) <= F.lit(m)) if m is not None else acc.where(F.lit(False))
    seed_marks = [(s, int(m)) for s, m in marks.items() if m is not None]
    commit_masters(wh, seed, seed_marks, "seed")
    empty = inbox(spark, source_dir)
    empty = empty.only_files(empty.files.where(F.lit(False)))
    res = run_batch(spark, empty, ms, wh, DEFAULT_AS_OF, DEFAULT_RUN_TIME, root + "/export")
    new_marks = wh.marks()
    rows = []
    for c in MASTER_CONTRACTS:
        read = res.counts.get((c.table, "extracted"), 0)
        rows.append((c.source, read, res.counts.get((c.table, "loaded"), 0), new_marks.get(c.source)))
    return spark.createDataFrame(rows, "source_table string, rows_read bigint, rows_loaded bigint, new_mark bigint")


def bootstrapped_counts(wh: Warehouse, files: Inbox, sources: dict[str, DataFrame], as_of, when: dt.datetime) -> DataFrame:
    """Rows per warehouse table after creating the warehouse where it is absent and loading one batch."""
    wh.bootstrap()
    run_batch(wh.spark, files, sources, wh, as_of, when)
    tables = wh.tables()
    return reduce(DataFrame.unionByName, [
        tables[t].agg(F.count("*").alias("row_count")).select(F.lit(t).alias("table_name"), "row_count") for t in TABLES])


def commit_masters(wh: Warehouse, accepted: dict[str, DataFrame], marks_rows: list[tuple[str, int]],
                   label: str, when: dt.datetime = DEFAULT_RUN_TIME, skipped: DataFrame | None = None) -> dict[str, int]:
    """Commit accepted master rows and marks as one batch with no orders; returns the rows per table.

    ``skipped`` rows (table_name, source_id, constraint) are logged in the same commit.
    """
    spark = wh.spark
    attempt = wh.begin()
    committed = {t: wh.table(t) for t in ["products", "order_headers", "order_lines"]}
    counts, _ = load_masters(wh, attempt, committed, accepted)
    for name in ["order_headers", "order_lines", "consumed_files"]:
        wh.write(attempt, name, spark.createDataFrame([], wh_schema(name)))
    wh.write(attempt, "marks", spark.createDataFrame(marks_rows, wh_schema("marks")))
    log = [event_rows(spark, [(STAGE_DONE, t, f"{n} rows inserted") for t, n in counts.items()], when)]
    if skipped is not None:
        log.append(events(skipped, CONSTRAINT_VIOLATION, F.col("table_name"), F.concat_ws(" ", "source_id", "constraint"), when))
    AuditLog(spark, wh.root).append(log, attempt.commit_id)
    wh.commit(attempt, label)
    return counts
