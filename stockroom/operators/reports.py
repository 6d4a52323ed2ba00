"""Reports over the committed warehouse: stock, orders and revenue by region.

Each report is a lazy DataFrame over the six warehouse tables.  Facts are
aggregated before they meet the product dimension, so production and order
lines never multiply each other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions.text import name_sort_key


class PeriodError(ValueError):
    """An invalid or empty reporting period."""


def parse_period(start=None, end=None) -> tuple[dt.date | None, dt.date | None]:
    """Validate ISO bounds; swap reversed bounds; neither bound is an error."""
    def one(v):
        if v is None or v == "":
            return None
        if isinstance(v, dt.date):
            return v
        try:
            return dt.date.fromisoformat(str(v).strip())
        except ValueError as e:
            raise PeriodError(f"not an ISO date: {v!r}") from e
    s, e = one(start), one(end)
    if s is None and e is None:
        raise PeriodError("a period needs a start or an end")
    if s is not None and e is not None and s > e:
        s, e = e, s
    return s, e


def in_period(c: Column, start: dt.date | None, end: dt.date | None) -> Column:
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= F.lit(start))
    if end is not None:
        cond = cond & (c <= F.lit(end))
    return cond


def period_headers(wh: dict[str, DataFrame], start=None, end=None) -> DataFrame:
    s, e = parse_period(start, end)
    h = wh["order_headers"]
    return h.where(in_period(F.col("order_date"), s, e)).select("order_number", "order_date", "reseller_id")


def sales_lines(wh: dict[str, DataFrame], start=None, end=None, products: bool = True) -> DataFrame:
    """Every loaded line with its header, reseller, region and, where asked for, product (inner joins)."""
    h = wh["order_headers"]
    if start is not None or end is not None:
        s, e = parse_period(start, end)
        h = h.where(in_period(F.col("order_date"), s, e))
    lines = wh["order_lines"].join(h.select("order_key", "order_number", "order_date", "reseller_id"), "order_key")
    lines = lines.join(wh["resellers"].select("reseller_id", "region_id"), "reseller_id")
    lines = lines.join(wh["regions"].select("region_id", "region_name"), "region_id")
    if not products:
        return lines
    lines = lines.join(wh["products"].select("product_key", "product_id", "product_name"), "product_key")
    return lines


def sales_star(wh: dict[str, DataFrame]) -> DataFrame:
    s = sales_lines(wh)
    return s.select(
        "file_id", "row_number", "order_number", "order_date", "reseller_id", "region_id", "region_name",
        "product_id", "product_name", "quantity", "unit_price",
        (F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")).cast("decimal(38,4)").alias("amount"))


def product_movements(wh: dict[str, DataFrame], target: dt.date | str | None = None) -> DataFrame:
    """Each product beside its separately summed production and ordered quantities."""
    prod = wh["production"]
    lines = wh["order_lines"]
    if target is not None:
        t = target if isinstance(target, dt.date) else dt.date.fromisoformat(str(target))
        prod = prod.where(F.col("production_date") <= F.lit(t))
        dated = wh["order_headers"].where(F.col("order_date") <= F.lit(t)).select("order_key")
        lines = lines.join(dated, "order_key", "left_semi")
    produced = prod.groupBy("product_key").agg(F.sum("quantity").alias("produced"))
    ordered = lines.groupBy("product_key").agg(F.sum("quantity").alias("ordered"))
    p = wh["products"].select("product_key", "product_id", "product_name")
    j = p.join(produced, "product_key", "left").join(ordered, "product_key", "left")
    return j.select(
        "product_id", "product_name",
        F.coalesce("produced", F.lit(0)).cast("bigint").alias("produced"),
        F.coalesce("ordered", F.lit(0)).cast("bigint").alias("ordered"))


def stock(wh: dict[str, DataFrame], target=None) -> DataFrame:
    """Produced, ordered and stock for every loaded product, by product_id."""
    m = product_movements(wh, target)
    return m.withColumn("stock", (F.col("produced") - F.col("ordered")).cast("bigint")).orderBy("product_id")


def stock_ledger(wh: dict[str, DataFrame]) -> DataFrame:
    """Per product and day with a movement: units produced and ordered that day, and the stock at its end.

    Movements are summed per day first, so the running sum sees one row per product and day.
    """
    none = F.lit(0).cast("bigint")
    made = wh["production"].select(
        "product_key", F.col("production_date").alias("movement_date"),
        F.col("quantity").cast("bigint").alias("produced"), none.alias("ordered"))
    sold = wh["order_lines"].join(wh["order_headers"].select("order_key", "order_date"), "order_key").select(
        "product_key", F.col("order_date").alias("movement_date"), none.alias("produced"),
        F.col("quantity").cast("bigint").alias("ordered"))
    days = made.unionByName(sold).groupBy("product_key", "movement_date").agg(
        F.sum("produced").alias("produced"), F.sum("ordered").alias("ordered"))
    so_far = Window.partitionBy("product_key").orderBy("movement_date").rowsBetween(Window.unboundedPreceding, 0)
    days = days.withColumn("stock", F.sum(F.col("produced") - F.col("ordered")).over(so_far))
    return days.join(wh["products"].select("product_key", "product_id"), "product_key").select(
        "product_id", "movement_date", "produced", "ordered", "stock")


def days_in_queue(lines: DataFrame, production: DataFrame) -> DataFrame:
    """Per product and order date: the units ordered earlier, and the days of production that can cover that date's lines.

    Columns: product_key, order_date, earlier, supply (structs of production_date, the total made by its end, and made).
    """
    before = Window.partitionBy("product_key").orderBy("order_date").rowsBetween(Window.unboundedPreceding, -1)
    days = lines.groupBy("product_key", "order_date").agg(F.sum("quantity").alias("wanted"))
    days = days.select("product_key", "order_date", "wanted", F.coalesce(F.sum("wanted").over(before), F.lit(0)).alias("earlier"))
    so_far = Window.partitionBy("product_key").orderBy("production_date").rowsBetween(Window.unboundedPreceding, 0)
    made = production.groupBy("product_key", "production_date").agg(F.sum("quantity").alias("made"))
    made = made.select("product_key", F.struct("production_date", F.sum("made").over(so_far).alias("total"), "made").alias("day"))
    # One entry per day with production, so the list is bounded by the calendar.
    supply = made.groupBy("product_key").agg(F.sort_array(F.collect_list("day")).alias("supply"))
    near = F.filter("supply", lambda d: (d["total"] >= F.col("earlier")) & (d["total"] - d["made"] < F.col("earlier") + F.col("wanted")))
    return days.join(supply, "product_key", "left").select("product_key", "order_date", "earlier", near.alias("supply"))


def order_fulfilment(wh: dict[str, DataFrame], files: DataFrame) -> DataFrame:
    """The first day on which production covers each line, when a product's lines are served in order.

    The queue goes by header date, file name, file id and row number. ``served_on`` is never before the order
    date, and null while the line still waits. ``files`` (file_id, file_name) names the lines' files. Sums are
    taken per day first and then inside each day, so that a product in high demand is spread over tasks.
    """
    lines = wh["order_lines"].join(wh["order_headers"].select("order_key", "order_number", "order_date"), "order_key")
    lines = lines.join(files.select("file_id", "file_name"), "file_id", "left")
    days = days_in_queue(lines, wh["production"])
    queue = Window.partitionBy("product_key", "order_date").orderBy("file_name", "file_id", "row_number").rowsBetween(
        Window.unboundedPreceding, 0)
    lines = lines.join(days, ["product_key", "order_date"]).withColumn("needed", F.col("earlier") + F.sum("quantity").over(queue))
    j = lines.join(wh["products"].select("product_key", "product_id"), "product_key")
    j = j.withColumn("covered", F.get(F.filter("supply", lambda d: d["total"] >= F.col("needed")), F.lit(0))["production_date"])
    served = F.when(F.col("needed") <= 0, F.col("order_date")).when(F.col("covered").isNotNull(), F.greatest("covered", "order_date"))
    return j.select("file_id", "row_number", "order_number", "order_date", "product_id", "quantity", served.alias("served_on"))


def sales_margin_summary(wh: dict[str, DataFrame]) -> DataFrame:
    """Units, revenue, cost, margin and orders by month, region and product, and every total (null: all).

    Lines are summed per order first; amounts are exact and rounded once.
    """
    lines = wh["order_lines"].join(wh["order_headers"].select("order_key", "order_number", "order_date", "reseller_id"), "order_key")
    lines = lines.join(wh["resellers"].select("reseller_id", "region_id"), "reseller_id")
    lines = lines.join(wh["products"].select("product_key", "product_id", "unit_cost"), "product_key")
    quantity = F.col("quantity").cast("decimal(10,0)")
    orders = lines.groupBy(F.trunc("order_date", "month").alias("month"), "region_id", "product_id", "order_number").agg(
        F.sum("quantity").alias("units"), F.sum(quantity * F.col("unit_price")).alias("revenue"),
        F.sum(quantity * F.col("unit_cost")).alias("cost"))

    def amount(c) -> Column:
        return F.round(c, 2).cast("decimal(38,2)")

    revenue, cost = F.sum("revenue"), F.sum("cost")
    return orders.cube("month", "region_id", "product_id").agg(
        F.sum("units").cast("bigint").alias("units"), amount(revenue).alias("revenue"), amount(cost).alias("cost"),
        amount(revenue - cost).alias("margin"), F.count_distinct("order_number").alias("order_count"))


def stock_flags(wh: dict[str, DataFrame]) -> DataFrame:
    return stock(wh).withColumn("is_negative", F.col("stock") < 0).orderBy("product_id")


def negative_stock(wh: dict[str, DataFrame]) -> DataFrame:
    return stock(wh).where(F.col("stock") < 0).select("product_id", "product_name", "stock").orderBy("product_id")


def orders_by_region(wh: dict[str, DataFrame], start=None, end=None) -> DataFrame:
    """Ordered quantity per region name (case and accents ignored) and product."""
    s = sales_lines(wh, start, end)
    g = s.groupBy(name_sort_key(F.col("region_name")).alias("_region"), "product_id", "product_name").agg(
        F.min("region_name").alias("region_name"), F.sum("quantity").cast("bigint").alias("ordered"))
    return g.orderBy("_region", "product_id").select("region_name", "product_id", "product_name", "ordered")


def _revenue(c_q: str = "quantity", c_p: str = "unit_price") -> Column:
    exact = F.sum(F.col(c_q).cast("decimal(10,0)") * F.col(c_p))
    return F.round(exact, 2).cast("decimal(38,2)")


def order_history(wh: dict[str, DataFrame]) -> DataFrame:
    """Every order header with its reseller, region, attached lines, units and amount (zeros without lines)."""
    lines = wh["order_lines"].groupBy("order_key").agg(
        F.count("*").alias("line_count"), F.sum("quantity").alias("quantity"), _revenue().alias("amount"))
    h = wh["order_headers"].join(lines, "order_key", "left")
    h = h.join(wh["resellers"].select("reseller_id", "reseller_name", "region_id"), "reseller_id", "left")
    h = h.join(wh["regions"].select("region_id", "region_name"), "region_id", "left")
    return h.select(
        "order_number", "order_date", "reseller_id", "reseller_name", "region_name",
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
        F.coalesce("quantity", F.lit(0)).cast("bigint").alias("quantity"),
        F.coalesce("amount", F.lit(0)).cast("decimal(38,2)").alias("amount"))


def revenue_by_region(wh: dict[str, DataFrame]) -> DataFrame:
    """Revenue and distinct orders per region id and name; same-name regions stay apart."""
    s = sales_lines(wh, products=False)
    g = s.groupBy("region_id", "region_name").agg(
        _revenue().alias("revenue"), F.count_distinct("order_number").alias("order_count"))
    return g.orderBy(name_sort_key(F.col("region_name")), "region_id").select(
        "region_id", "region_name", "revenue", "order_count")


def revenue_by_region_period(wh: dict[str, DataFrame], start=None, end=None) -> DataFrame:
    """Revenue and distinct orders per region name within a period; same-name regions merge."""
    s = sales_lines(wh, *parse_period(start, end), products=False)
    g = s.groupBy(name_sort_key(F.col("region_name")).alias("_region")).agg(
        F.min("region_name").alias("region_name"), _revenue().alias("revenue"),
        F.count_distinct("order_number").alias("order_count"))
    return g.orderBy("_region").select("region_name", "revenue", "order_count")


def order_count_by_region_approx(wh: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Exact revenue and an approximate distinct-order count per region (HyperLogLog++)."""
    s = sales_lines(wh, products=False)
    g = s.groupBy("region_id", "region_name").agg(
        _revenue().alias("revenue"),
        F.approx_count_distinct("order_number", rsd).cast("double").alias("approx_order_count"))
    return g.orderBy(name_sort_key(F.col("region_name")), "region_id")


def ranked(report: DataFrame, name_col: str, id_col: str) -> DataFrame:
    """Report rows with their 1-based position in report order (name ignoring case and accents, then id).

    Ranking a report is a sort of its (small) output rows; the window has no
    partition because a report has one row per region.
    """
    w = Window.orderBy(name_sort_key(F.col(name_col)), F.col(id_col))
    return report.withColumn("position", F.row_number().over(w).cast("int"))
