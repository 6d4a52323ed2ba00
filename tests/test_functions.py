import re

from pyspark.sql import functions as F

from stockroom.contracts import FEED_TARGETS, alias_pairs
from stockroom.functions.csv import split_cells, unquote_all
from stockroom.functions.parse import is_negative_text, parse_date, parse_decimal, parse_id
from stockroom.functions.text import fold_header, fold_header_py, normalize_text, null_if_token
from stockroom.operators.feed import tag_value_rules, type_feed
from stockroom.staging import saved


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_date_accepts_only_year_month_day(spark):
    got = one_col(spark, ["2024-3-7", " 2024-03-07 ", "2024-13-05", "05/03/2024", "2024-02-30",
                          "2025-05-07T08:30:00", "", None, "24-3-7"], parse_date)
    assert [str(x) if x else None for x in got] == ["2024-03-07", "2024-03-07", None, None, None, None, None,
                                                     None, None]


def test_parse_decimal_rounds_half_away_and_rejects_words(spark):
    got = one_col(spark, ["2", "-2", "2.5", "0", "12.340001", "1.00005", "-1.00005", "deux", "NaN", "inf",
                          "12,5", "€3", "1e3", ""], parse_decimal)
    assert [str(x) if x is not None else None for x in got] == [
        "2.0000", "-2.0000", "2.5000", "0.0000", "12.3400", "1.0001", "-1.0001",
        None, None, None, None, None, None, None]


def test_negative_sign_seen_before_rounding(spark):
    got = one_col(spark, ["-0.00001", "-0", "0", "-2", "2", "-x"], is_negative_text)
    assert got == [True, False, False, True, False, False]


def test_ids_allow_padding_and_zero_fraction(spark):
    got = one_col(spark, ["0007", "7.0", "7", "R-17", "7.5", "", " 12 "], parse_id)
    assert got == [7, 7, 7, None, None, None, 12]


def test_null_tokens_and_normalisation(spark):
    assert one_col(spark, [" NA ", "null", "x", "  Ab\t"], null_if_token) == [None, None, "x", "Ab"]
    got = one_col(spark, [" Île-Basse\t", "LITTORAL  Atlantique "], normalize_text)
    assert got == ["île-basse", "littoral  atlantique"]
    again = one_col(spark, got, normalize_text)
    assert again == got


def test_header_folding_matches_alias_list(spark):
    cells = ["Numéro de commande", "N° commande", "Qté", " NUM_CMD ", "﻿Prix unitaire", "unit cost"]
    got = one_col(spark, cells, fold_header)
    assert got == ["numero_de_commande", "ndeg_commande", "qte", "num_cmd", "prix_unitaire", "unit_cost"]
    assert got == [fold_header_py(c) for c in cells]
    targets = dict(alias_pairs())
    assert targets["ndeg_commande"] == "order_number" and targets["unit_cost"] == "unit_price"


def test_split_cells_honours_quotes(spark):
    long_comment = '"' + 'a, b ""c"" ; ' * 2000 + '"'
    df = spark.createDataFrame([('a,"b,c",,"d""e"',), ("x,",), ("1," + long_comment,)], "line string")
    rows = df.select(unquote_all(split_cells(F.col("line"))).alias("c")).collect()
    assert rows[0].c == ["a", "b,c", "", 'd"e']
    assert rows[1].c == ["x", ""]
    assert len(rows[2].c) == 2 and rows[2].c[1].startswith('a, b "c"')


def test_code_for_a_feed_row_stays_small_enough_to_compile(spark, capsys):
    """The JVM only interprets methods of more than 8,000 bytes, which makes a row many times slower."""
    cells = ", ".join(f"{c} string" for c in FEED_TARGETS)
    rows = saved(spark.createDataFrame(
        [], f"file_id long, file_name string, modified_at timestamp, row_number int, {cells}, extra map<string,string>"))
    tag_value_rules(type_feed(rows), "2026-01-01").drop("missing", "reasons").explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
