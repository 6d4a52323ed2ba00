import os

import pytest
from pyspark.sql import functions as F

from stockroom.operators import reports
from stockroom.plans.requests import report_request
from stockroom.sinks.export import write_locale_csv


@pytest.fixture()
def warehouse(spark):
    return {
        "order_headers": spark.sql("select 1L order_key, 'c1' order_number, date'2024-05-01' order_date, 7L reseller_id"),
        "order_lines": spark.sql("select * from values (1L, 1L, 3, 2.50BD), (1L, 2L, 1, 1.25BD) t(order_key, product_key, quantity, unit_price)"),
        "resellers": spark.sql("select 7L reseller_id, 1L region_id"),
        "regions": spark.sql("select 1L region_id, 'North' region_name"),
        "products": spark.sql("select 1L product_key, 10L product_id, 'desk' product_name union all select 2L, 20L, 'lamp'"),
    }


def test_lines_are_served_in_order(spark):
    """Made-up queue: 5 units on May 2 and 4 on May 6 against orders of 3, 0, 4, 2 and 1."""
    wh = {
        "order_headers": spark.sql("select * from values (1L, 'a', date'2024-05-01'), (2L, 'b', date'2024-05-03'), (3L, 'c', date'2024-05-09') t(order_key, order_number, order_date)"),
        "order_lines": spark.sql("select * from values (1L, 1L, 3, 1L, 1), (1L, 1L, 0, 2L, 1), (2L, 1L, 4, 1L, 2), (3L, 1L, 2, 1L, 3), (3L, 1L, 1, 1L, 4), (1L, 2L, 0, 1L, 5), (2L, 2L, 1, 1L, 6) t(order_key, product_key, quantity, file_id, row_number)"),
        "production": spark.sql("select * from values (1L, 5, date'2024-05-02'), (1L, 4, date'2024-05-06') t(product_key, quantity, production_date)"),
        "products": spark.sql("select * from values (1L, 10L), (2L, 20L) t(product_key, product_id)"),
    }
    files = spark.sql("select * from values (1L, 'b.csv'), (2L, 'a.csv') t(file_id, file_name)")
    got = {(r.file_id, r.row_number): r.served_on and r.served_on.isoformat() for r in reports.order_fulfilment(wh, files).collect()}
    # The line of no units comes first by its file's name, when nothing is needed yet.
    assert got == {(2, 1): "2024-05-01", (1, 1): "2024-05-02", (1, 2): "2024-05-06", (1, 3): "2024-05-09", (1, 4): None, (1, 5): "2024-05-01", (1, 6): None}


def test_lines_meet_only_the_production_of_their_turn(spark):
    """Made-up queue: a unit made on each of 100 days, against orders of 2 units a day for 30 days, the last also of none."""
    made = spark.range(100).selectExpr("1L product_key", "1 quantity", "date_add(date'2024-01-01', cast(id as int)) production_date")
    lines = spark.range(30).selectExpr("1L product_key", "2 quantity", "date_add(date'2024-01-01', cast(id as int)) order_date")
    days = reports.days_in_queue(lines, made).collect()
    assert len(days) == 30 and max(len(d.supply) for d in days) == 3
    wh = {
        "order_headers": lines.selectExpr("datediff(order_date, date'2024-01-01') + 1L order_key", "'a' order_number", "order_date"),
        "order_lines": lines.selectExpr("datediff(order_date, date'2024-01-01') + 1L order_key", "1L product_key", "quantity", "1L file_id", "1 row_number")
        .union(spark.sql("select 30L, 1L, 0, 1L, 0")),
        "production": made, "products": spark.sql("select 1L product_key, 10L product_id"),
    }
    served = reports.order_fulfilment(wh, spark.sql("select 1L file_id, 'a.csv' file_name")).selectExpr(
        "datediff(order_date, date'2024-01-01') day", "quantity", "datediff(served_on, date'2024-01-01') served").collect()
    assert {tuple(r) for r in served} == {(d, 2, 2 * d + 1) for d in range(30)} | {(29, 0, 57)}


def test_margins_have_every_total(warehouse, spark):
    costs = spark.sql("select 1L product_key, 1.005BD unit_cost union all select 2L, 0.10BD")
    wh = warehouse | {"products": warehouse["products"].join(costs, "product_key")}
    got = {(r.month and r.month.isoformat(), r.region_id, r.product_id): tuple(map(str, r[3:])) for r in reports.sales_margin_summary(wh).collect()}
    desk, lamp, both = ("3", "7.50", "3.02", "4.49", "1"), ("1", "1.25", "0.10", "1.15", "1"), ("4", "8.75", "3.12", "5.64", "1")
    assert got == {(m, r, p): total for m in ("2024-05-01", None) for r in (1, None) for p, total in ((10, desk), (20, lamp), (None, both))}


def test_exports_use_a_decimal_comma(spark, scratch):
    path = write_locale_csv(spark.sql("select 1.50BD amount, 2 n, 'a;b' name"), scratch, "comma.csv")
    assert open(path.removeprefix("file:"), encoding="utf-8-sig").read() == 'amount;n;name\n1,50;2;"a;b"\n'


def test_revenue_needs_no_products(warehouse):
    revenue = reports.revenue_by_region(warehouse)
    assert [tuple(map(str, r)) for r in revenue.collect()] == [("1", "North", "8.75", "1")]
    assert "product_key" not in revenue._jdf.queryExecution().optimizedPlan().toString()


def test_periods_need_a_bound_and_may_be_reversed(warehouse):
    for number in (2, 4, 6):
        with pytest.raises(reports.PeriodError):
            report_request(warehouse, number)
    assert report_request(warehouse, 6, "2024-12-31", "2024-01-01").count() == 1


def test_an_export_never_replaces_a_file(spark, scratch):
    df = spark.range(2).select(F.col("id").alias("n"))
    path = write_locale_csv(df, scratch, "own.csv")
    before = open(path.removeprefix("file:"), encoding="utf-8").read()
    with pytest.raises(FileExistsError):
        write_locale_csv(df.union(df), scratch, "own.csv")
    assert open(path.removeprefix("file:"), encoding="utf-8").read() == before and "own.csv" in os.listdir(scratch)
