from stockroom.operators.feed import tag_already_loaded
from stockroom.sinks.warehouse import Warehouse


def test_rows_are_not_joined_with_an_empty_warehouse(spark, scratch):
    rows = spark.range(3).selectExpr("cast(id as string) as order_number", "cast(null as string) as reason")
    judged = tag_already_loaded(rows, Warehouse(spark, scratch + "/wh").table("order_headers"))
    assert "Join" not in judged._jdf.queryExecution().optimizedPlan().toString()
    assert [r.reason for r in judged.collect()] == [None] * 3
