import datetime as dt

import pytest

from stockroom.contracts import MASTER_BY_TABLE
from stockroom.jobs.warehouse_jobs import append_masters
from stockroom.operators.master import type_master
from stockroom.plans import batch
from stockroom.sinks.audit import AuditLog
from stockroom.sinks.warehouse import SCHEMAS, TABLES, Warehouse
from tests.inbox_fixture import FILES, make_inbox, make_masters

RUN_AT = dt.datetime(2026, 1, 1, 6, 0)


def typed(spark, table, rows, schema):
    return type_master(spark.createDataFrame(rows, schema), MASTER_BY_TABLE[table])


def test_append_skips_logs_and_counts(spark, scratch):
    wh = Warehouse(spark, scratch + "/wh")
    regions = "region_id bigint, region_name string"
    resellers = "reseller_id bigint, reseller_name string, region_id bigint"
    counts, skipped = append_masters(wh, {
        "regions": typed(spark, "regions", [(1, "North"), (1, "South"), (2, "x" * 51), (2**31, "Far"), (3, None)], regions),
        "resellers": typed(spark, "resellers", [(7, "Alpha", 1), (8, "Beta", 2)], resellers)}, RUN_AT)
    assert (counts["regions"], counts["resellers"], counts["products"], counts["production"]) == (1, 1, 0, 0)
    want = [("regions", 1, "primary_key"), ("regions", 2, "length"), ("regions", 3, "not_null"),
            ("regions", 2**31, "range"), ("resellers", 8, "foreign_key")]
    assert sorted(tuple(r) for r in skipped.collect()) == sorted(want)
    assert [r.reseller_id for r in wh.table("resellers").collect()] == [7]
    log = AuditLog(spark, wh.root).read().where("event_type = 'constraint_violation'")
    assert sorted((r.source, r.message) for r in log.collect()) == sorted((t, f"{i} {c}") for t, i, c in want)
    # A later append finds the keys and parents that are there.
    counts, skipped = append_masters(wh, {
        "resellers": typed(spark, "resellers", [(7, "Alpha", 1), (9, "Gamma", 1)], resellers)}, RUN_AT)
    assert counts["resellers"] == 1 and [tuple(r) for r in skipped.collect()] == [("resellers", 7, "primary_key")]


def test_bootstrap_forgets_a_lost_warehouse(spark, scratch):
    wh = Warehouse(spark, scratch + "/wh")
    lost = wh.begin()
    wh.write(lost, "marks", spark.createDataFrame([("region_master", 12)], SCHEMAS["marks"]))
    assert wh.bootstrap() and not wh.bootstrap()
    assert wh.marks() == {} and all(df.isEmpty() for df in wh.tables().values())
    assert all(wh._exists(t) for t in TABLES) and len(wh.committed_ids()) == 1


def test_batch_logs_structure_and_goes_on_after_a_failed_step(spark, scratch, monkeypatch):
    def broken(*_):
        raise RuntimeError("no views today")

    masters = make_masters(spark)
    masters["production_runs"] = masters["production_runs"].drop("quantity")
    wh = Warehouse(spark, scratch + "/wh")
    with monkeypatch.context() as m:
        m.setattr(batch, "publish_views", broken)
        res = batch.run_batch(spark, make_inbox(spark, FILES), masters, wh, "2026-01-01", RUN_AT, scratch + "/export",
                              source_problems=[("source_unavailable", "elsewhere", "not found")])
    assert res.committed and res.export_path
    assert res.counts[("production", "rejected")] == 6 and res.counts[("production", "loaded")] == 0
    got = {(r.event_type, r.source): r.message for r in AuditLog(spark, wh.root).read().collect()}
    assert got[("missing_columns", "production_runs")] == "quantity"
    assert got[("table_renamed", "region_master")] == "regions"
    assert got[("columns_renamed", "region_master")] == "region_id to regions.region_id, region_name to regions.region_name"
    assert got[("source_unavailable", "elsewhere")] == "not found"
    assert got[("stage_failed", "post_load")] == "views: no views today"
    assert got[("negative_stock", "stock")] == "2 products below zero"


def test_views_show_later_batches(spark, scratch):
    wh = Warehouse(spark, scratch + "/wh")
    schema = "product_id bigint, product_name string, unit_cost double"
    append_masters(wh, {"products": typed(spark, "products", [(1, "Widget", 1.0)], schema)}, RUN_AT)
    batch.publish_views(spark, wh.tables())
    assert batch.read_view(wh, "stock").count() == 1
    append_masters(wh, {"products": typed(spark, "products", [(2, "Gadget", 1.0)], schema)}, RUN_AT)
    assert batch.read_view(wh, "stock").count() == 2
    with pytest.raises(batch.UnknownView):
        batch.read_view(wh, "secrets")
