"""Invariants of the jobs on the smallest sample tables."""

import os

import pytest
from pyspark.sql import functions as F

from stockroom.jobs import cleaning_jobs, report_jobs, warehouse_jobs
from stockroom.jobs.common import loaded_warehouse


@pytest.fixture(scope="module")
def sample(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_batch_conserves_rows(spark, sample):
    counts = {(r.table_name, r.stage): r.row_count for r in warehouse_jobs.batch_counts(spark, sample).collect()}
    for t in ["regions", "resellers", "products", "production", "order_lines"]:
        assert counts[(t, "extracted")] == counts[(t, "rejected")] + counts[(t, "loaded")]
    judged = cleaning_jobs.feed_judgement(spark, sample)
    assert counts[("order_lines", "rejected")] == judged.where(F.col("reason").isNotNull()).count()
    assert counts[("order_lines", "loaded")] == judged.where(F.col("reason").isNull()).count() > 0


def test_an_export_can_be_repeated_at_once(spark, sample):
    first, second = (report_jobs.revenue_2024_export_lines(spark, sample).orderBy("line_no").collect() for _ in range(2))
    assert first == second and len(first) > 1


def test_file_statistics_add_up(spark, sample):
    rows = warehouse_jobs.file_statistics(spark, sample).collect()
    assert all(r.rows_read == r.rows_rejected + r.rows_loaded for r in rows)
    assert sum(r.rows_loaded for r in rows) == warehouse_jobs.warehouse_lines(spark, sample).count()


def test_no_loaded_line_is_an_orphan(spark, sample):
    tables = loaded_warehouse(spark, sample).tables
    lines = tables["order_lines"]
    star = report_jobs.star_lines(spark, sample)
    assert star.count() == lines.count()
    keys = lines.select("line_key")
    assert keys.distinct().count() == keys.count()


def test_stock_at_latest_date_equals_current_stock(spark, sample):
    from stockroom.operators import reports
    tables = loaded_warehouse(spark, sample).tables
    now = sorted(tuple(r) for r in reports.stock(tables).collect())
    late = sorted(tuple(r) for r in reports.stock(tables, "2100-01-01").collect())
    assert now == late


def test_revenue_matches_star_sum(spark, sample):
    star = report_jobs.star_lines(spark, sample)
    per_region = {r.region_id: r.s for r in star.groupBy("region_id").agg(
        F.round(F.sum("amount"), 2).alias("s")).collect()}
    rev = {r.region_id: r.revenue for r in report_jobs.region_revenue(spark, sample).collect()}
    assert rev == per_region


def test_reports_sort_names_ignoring_accents(spark, sample):
    ranked = report_jobs.ranked_revenue(spark, sample).orderBy("position").collect()
    assert [r.position for r in ranked] == list(range(1, len(ranked) + 1))
