
from stockroom.sources.inbox import scan_inbox, scanned_lines
from tests.inbox_fixture import FILES, make_inbox


def test_manifest_statuses(spark):
    m = scan_inbox(make_inbox(spark, FILES)).manifest
    got = {r.file_id: (r.status, r.unreadable_reason) for r in m.collect()}
    assert got == {
        1: ("accepted", None), 2: ("accepted", None), 3: ("accepted", None),
        4: ("missing_columns", None), 5: ("unreadable", "too_many_fields"), 6: ("unreadable", "empty"),
        7: ("accepted", None), 8: ("doubled_columns", None), 9: ("ignored", None), 10: ("accepted", None),
    }
    doubled = m.where("file_id = 8").first()
    assert doubled.doubled == ["unit_price"] and doubled.missing == []
    header = m.where("file_id = 1").first().header
    assert header == "num_cmd,date,id_revendeur,id_pdt,quantite,prix_unitaire"


def test_rows_align_by_name_and_number_data_rows(spark):
    rows = scan_inbox(make_inbox(spark, FILES)).rows
    f2 = rows.where("file_id = 2").orderBy("row_number").collect()
    assert [r.row_number for r in f2] == [1, 2, 3, 4]
    first = f2[0]
    assert (first.order_number, first.order_date, first.reseller_id, first.product_id, first.quantity,
            first.unit_price) == ("C2", "2025-7-11", "0002", "101", "3", "2.25")
    assert first.extra == {"commentaire": 'quoted, with "quotes"'}
    assert f2[1].extra == {"commentaire": None}
    f1 = rows.where("file_id = 1").orderBy("row_number").collect()
    assert f1[0].order_number == "C1" and f1[0].unit_price == "10.50" and f1[0].region_id is None
    f10 = rows.where("file_id = 10").orderBy("row_number").collect()
    assert [r.region_id for r in f10] == ["2", "3"]
    assert rows.count() == 13


def test_row_numbers_do_not_depend_on_partitioning(spark):
    ib = make_inbox(spark, FILES)
    a = scan_inbox(ib).rows.select("file_id", "row_number", "order_number").collect()
    ib2 = type(ib)(ib.files.repartition(3), ib.lines.repartition(5))
    b = scan_inbox(ib2).rows.select("file_id", "row_number", "order_number").collect()
    assert sorted(a) == sorted(b)


def test_scanned_lines_strip_cr_and_bom(spark):
    lines = scanned_lines(make_inbox(spark, FILES)).where("file_id = 1").orderBy("line_no").collect()
    assert lines[0].line.startswith("num_cmd") and not lines[1].line.endswith("\r")
    names = {r.file_name for r in scanned_lines(make_inbox(spark, FILES)).select("file_name").distinct().collect()}
    assert "notes.txt" not in names and "_hidden.csv" in names and "b_orders.CSV" in names
