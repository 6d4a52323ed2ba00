"""Report jobs over the warehouse of the standard batch."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.contracts import VIEW_NAMES
from stockroom.jobs.common import DEFAULT_RUN_TIME, loaded_warehouse
from stockroom.operators import reports
from stockroom.plans.batch import publish_views, read_view
from stockroom.plans.requests import report_request
from stockroom.sinks.export import export_name, period_tag, read_lines, write_locale_csv
from stockroom.session import work_root

# Example periods of the period reports.
YEAR_2024 = ("2024-01-01", "2024-12-31")
STOCK_TARGET = "2024-06-30"
# Example period given with reversed bounds.
REVERSED_PERIOD = ("2025-06-30", "2025-01-01")


def _tables(spark, source_dir):
    return loaded_warehouse(spark, source_dir).tables


def current_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.stock(_tables(spark, source_dir))


def stock_on_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.stock(_tables(spark, source_dir), STOCK_TARGET)


def movements(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_movements(_tables(spark, source_dir))


def star_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_star(_tables(spark, source_dir))


def region_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.orders_by_region(_tables(spark, source_dir))


def region_orders_2024(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.orders_by_region(_tables(spark, source_dir), *YEAR_2024)


def region_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_by_region(_tables(spark, source_dir))


def region_revenue_2024(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_by_region_period(_tables(spark, source_dir), *YEAR_2024)


def region_revenue_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.order_count_by_region_approx(_tables(spark, source_dir))


def headers_in_reversed_period(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.period_headers(_tables(spark, source_dir), *REVERSED_PERIOD)


def daily_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.stock_ledger(_tables(spark, source_dir))


def orders_with_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.order_history(_tables(spark, source_dir))


def served_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """When production covers each loaded order line."""
    wh = loaded_warehouse(spark, source_dir).warehouse
    return reports.order_fulfilment(wh.tables(), wh.consumed_files())


def margins(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_margin_summary(_tables(spark, source_dir))


def negative_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.negative_stock(_tables(spark, source_dir))


def flagged_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.stock_flags(_tables(spark, source_dir))


def ranked_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.ranked(reports.revenue_by_region(_tables(spark, source_dir)), "region_name", "region_id")


def view_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the three views, then count each by reading it back by name."""
    wh = loaded_warehouse(spark, source_dir).warehouse
    publish_views(spark, wh.tables())
    out = None
    for name in VIEW_NAMES:
        part = read_view(wh, name).agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("view_name"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def stock_export_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of the stock file the standard batch exported after its load."""
    lw = loaded_warehouse(spark, source_dir)
    name = export_name("etat_stocks", None, DEFAULT_RUN_TIME)
    return read_lines(spark, f"{lw.export_dir}/{name}")


def revenue_2024_export_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the 2024 revenue-by-region report as a French-locale CSV and return its lines."""
    report = reports.revenue_by_region_period(_tables(spark, source_dir), *YEAR_2024)
    folder = work_root(spark, f"exports-{uuid.uuid4().hex}")  # names go by the minute
    when = dt.datetime.now().replace(second=0, microsecond=0)
    name = export_name("ca_region", period_tag(*YEAR_2024), when)
    path = write_locale_csv(report, folder, name)
    if path is None:
        return spark.createDataFrame([], "line_no int, line string")
    return read_lines(spark, path)


def requested_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report number 6, revenue by region over 2024, as the interactive entry point serves it."""
    return report_request(_tables(spark, source_dir), 6, *YEAR_2024)


def post_load_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stock rows the post-load refresh exports, with the negative flag."""
    return reports.stock_flags(_tables(spark, source_dir))
