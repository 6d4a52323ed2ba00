import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from stockroom.operators import reports
from stockroom.operators.feed import clean_feed
from stockroom.operators.master import clean_masters
from stockroom.plans.batch import StopBeforeCommit, run_batch
from stockroom.sinks.audit import AuditLog
from stockroom.sinks.export import read_lines
from stockroom.sinks.warehouse import Warehouse
from stockroom.sources.inbox import Inbox, scan_inbox
from tests.inbox_fixture import FILES, make_inbox, make_masters

AS_OF = dt.date(2026, 1, 1)
RUN_AT = dt.datetime(2026, 1, 1, 6, 0)


def judged_masters(spark):
    return clean_masters(make_masters(spark), AS_OF)


def test_master_reasons(spark):
    j = judged_masters(spark)
    got = {(t, r[0]): r.reason for t, df in j.items()
           for r in df.select(df.columns[0], "reason").collect()}
    assert got[("regions", 4)] == "constraint_violation"
    assert got[("resellers", 4)] == "orphan_key" and got[("resellers", 5)] == "orphan_key"
    assert got[("resellers", 2)] is None
    assert got[("products", 103)] == "forbidden_value"
    assert got[("production", 3)] == "orphan_key" and got[("production", 5)] == "orphan_key"
    assert got[("production", 4)] == "forbidden_value" and got[("production", 6)] == "forbidden_value"
    assert got[("production", 2)] is None


def test_one_master_row_per_key_without_files(spark):
    """Rows that come from no file still keep one of each key."""
    twice = spark.createDataFrame([(1, "North"), (1, "South"), (2, "West")], "region_id bigint, region_name string")
    got = clean_masters({"region_master": twice}, AS_OF)["regions"]
    assert sorted((r.region_id, r.reason or "") for r in got.collect()) == [(1, ""), (1, "duplicate_key"), (2, "")]


def test_feed_reasons_and_conservation(spark):
    j = judged_masters(spark)
    res = j["resellers"].where("reason is null").select(F.col("reseller_id").alias("key_value"))
    prod = j["products"].where("reason is null").select(F.col("product_id").alias("key_value"))
    rows = scan_inbox(make_inbox(spark, FILES)).rows
    t = clean_feed(rows, AS_OF, res, prod)
    got = {(r.file_id, r.row_number): r.reason for r in t.collect()}
    assert len(got) == rows.count() == 13
    assert got[(1, 1)] is None and got[(1, 2)] is None and got[(2, 1)] is None
    assert got[(2, 2)] == got[(2, 3)] == got[(2, 4)] == "forbidden_value"
    assert got[(3, 1)] == "duplicate_row"
    assert got[(3, 2)] == "orphan_key" and got[(3, 3)] == "orphan_key"
    assert got[(3, 4)] == "forbidden_value" and got[(3, 5)] == "constraint_violation"
    dup = t.where("file_id = 3 and row_number = 1").first()
    assert (dup.first_file_id, dup.first_row_number) == (1, 1)
    orphans = {(r.file_id, r.row_number): r.failed_key for r in t.where("reason = 'orphan_key'").collect()}
    assert orphans == {(3, 2): "reseller_id", (3, 3): "product_id"}


def run(spark, scratch, inbox=None, **kw):
    wh = Warehouse(spark, scratch + "/wh")
    res = run_batch(spark, inbox or make_inbox(spark, FILES), make_masters(spark), wh, AS_OF, RUN_AT,
                    scratch + "/export", **kw)
    return wh, res


def test_batch_loads_reports_and_exports(spark, scratch):
    wh, res = run(spark, scratch)
    c = res.counts
    assert c[("order_lines", "extracted")] == 13 and c[("order_lines", "loaded")] == 5
    assert c[("order_headers", "loaded")] == 4
    for t in ["regions", "resellers", "products", "production", "order_lines"]:
        assert c[(t, "extracted")] == c[(t, "rejected")] + c[(t, "loaded")]
    tables = wh.tables()
    rev = [tuple(r) for r in reports.revenue_by_region(tables).collect()]
    assert rev == [(1, "côte-verte", Decimal("64.50"), 1), (2, "île-basse", Decimal("6.75"), 1),
                   (3, "ile-basse", Decimal("14.33"), 1)]
    merged = [tuple(r) for r in reports.revenue_by_region_period(tables, "2025-01-01", "2025-12-31").collect()]
    assert merged == [("côte-verte", Decimal("64.50"), 1), ("ile-basse", Decimal("21.08"), 2)]
    stock = [tuple(r) for r in reports.stock(tables).collect()]
    assert stock == [(101, "widget", 50, 12, 38), (102, "gadget", 80, 4, 76)]
    at = [tuple(r) for r in reports.stock(tables, "2025-07-10").collect()]
    assert at == [(101, "widget", 50, 5, 45), (102, "gadget", 80, 3, 77)]
    latest = [tuple(r) for r in reports.stock(tables, "2100-01-01").collect()]
    assert latest == stock
    ordered = [("côte-verte", 101, "widget", 5), ("côte-verte", 102, "gadget", 3), ("ile-basse", 101, "widget", 7), ("ile-basse", 102, "gadget", 1)]
    assert [tuple(r) for r in reports.orders_by_region(tables).collect()] == ordered
    late = [tuple(r) for r in reports.orders_by_region(tables, "2025-07-12").collect()]
    assert late == [("ile-basse", 101, "widget", 4), ("ile-basse", 102, "gadget", 1)]
    approx = {r.region_id: (r.revenue, r.approx_order_count) for r in reports.order_count_by_region_approx(tables).collect()}
    assert approx == {1: (Decimal("64.50"), 1.0), 2: (Decimal("6.75"), 1.0), 3: (Decimal("14.33"), 1.0)}
    # Marks pass rows that only lack a parent or break a storage limit.
    assert wh.marks() == {"region_master": 4, "reseller_master": 5, "product_master": 102, "production_runs": 5}
    # Every line of C13 attaches to the header whose first row arrived last.
    lines = tables["order_lines"].join(tables["order_headers"], "order_key").where("order_number = 'c13'")
    assert {(r.order_date, r.reseller_id) for r in lines.collect()} == {(dt.date(2025, 7, 14), 3)}
    # Stock by day ends at the current stock; a header without lines stays, with zeros.
    day = dt.date
    assert sorted(tuple(r) for r in reports.stock_ledger(tables).collect()) == [
        (101, day(2025, 7, 1), 50, 0, 50), (101, day(2025, 7, 10), 0, 5, 45), (101, day(2025, 7, 11), 0, 3, 42),
        (101, day(2025, 7, 14), 0, 4, 38), (102, day(2025, 7, 2), 80, 0, 80), (102, day(2025, 7, 10), 0, 3, 77),
        (102, day(2025, 7, 14), 0, 1, 76)]
    assert sorted(tuple(r) for r in reports.order_history(tables).collect()) == [
        ("c1", day(2025, 7, 10), 1, "alpha sarl", "côte-verte", 2, 8, Decimal("64.50")),
        ("c13", day(2025, 7, 13), 2, "beta", "île-basse", 0, 0, Decimal("0.00")),
        ("c13", day(2025, 7, 14), 3, "gamma", "ile-basse", 2, 5, Decimal("14.33")),
        ("c2", day(2025, 7, 11), 2, "beta", "île-basse", 1, 3, Decimal("6.75"))]
    export = read_lines(spark, res.export_path).orderBy("line_no").collect()
    assert [r.line_no for r in export] == [1, 2, 3]
    assert export[0].line == "id_produit;nom_produit;total_prod;total_cmds;stock"
    assert export[1].line == "101;widget;50;12;38"
    assert res.export_path.endswith("etat_stocks_2026-01-01_06-00.csv")


def test_rerun_loads_nothing(spark, scratch):
    wh, first = run(spark, scratch)
    ib = make_inbox(spark, FILES)
    again = Inbox(ib.files.withColumn("modified_at", F.col("modified_at") + F.expr("INTERVAL 7 DAYS"))
                  .withColumn("file_id", F.col("file_id") + 100),
                  ib.lines.withColumn("file_id", F.col("file_id") + 100))
    res = run_batch(spark, again, make_masters(spark), wh, AS_OF, RUN_AT, scratch + "/export2", read_masters=False)
    assert res.counts[("order_lines", "loaded")] == 0 and res.export_path is None
    reasons = {r.reason for r in res.stages["tagged"].select("reason").distinct().collect()}
    assert None not in reasons and "already_loaded" in reasons
    # The same files under the same landing times are not due at all.
    res3 = run_batch(spark, ib, make_masters(spark), wh, AS_OF, RUN_AT, scratch + "/export3", read_masters=False)
    assert res3.counts[("order_lines", "extracted")] == 0


def test_restart_after_stop_equals_one_run(spark, scratch):
    wh_a, _ = run(spark, scratch + "/a")
    wh_b = Warehouse(spark, scratch + "/b/wh")
    try:
        run_batch(spark, make_inbox(spark, FILES), make_masters(spark), wh_b, AS_OF, RUN_AT, None,
                  stop_after="audit")
    except StopBeforeCommit:
        pass
    assert wh_b.committed_ids() == [] and wh_b.marks() == {}
    assert AuditLog(spark, wh_b.root).read().isEmpty()  # events belong to their commit
    run_batch(spark, make_inbox(spark, FILES), make_masters(spark), wh_b, AS_OF, RUN_AT, None)

    def lines(wh):
        t = wh.tables()
        j = t["order_lines"].join(t["order_headers"], "order_key").join(t["products"], "product_key")
        return sorted(tuple(r) for r in j.select("file_id", "row_number", "order_number", "order_date",
                                                  "reseller_id", "product_id", "quantity", "unit_price").collect())
    assert lines(wh_a) == lines(wh_b)
    keys = wh_b.table("order_lines").select("line_key")
    assert keys.distinct().count() == keys.count()


def test_line_keys_follow_file_and_row(spark, scratch, monkeypatch):
    """Keys with gaps spare moving the lines; where file ids lie too far apart for them, keys have no gaps."""
    def keys(name):
        wh = Warehouse(spark, f"{scratch}/{name}")
        run_batch(spark, make_inbox(spark, FILES), make_masters(spark), wh, AS_OF, RUN_AT, None)
        return [(r.file_id, r.row_number, r.line_key) for r in wh.table("order_lines").orderBy("file_id", "row_number").collect()]

    near = [k for *_, k in keys("near")]
    assert near == sorted(set(near)) and near[0] > 0
    monkeypatch.setattr("stockroom.plans.batch.LARGEST_KEY", 0)
    far = [k for *_, k in keys("far")]
    assert sorted(far) == list(range(1, len(near) + 1))
