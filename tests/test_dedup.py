from stockroom.operators import dedup


def test_only_rows_near_a_copy_are_grouped(spark, monkeypatch):
    """Rows without copies are their own first and take no part in the grouping, which has to sort."""
    rows = [(f"n{i}", None, i) for i in range(500)]
    rows += [("n7", None, 900), ("x", "a", 901), ("x", None, 902), ("x", "a", 903), (None, "a", 904), ("a", None, 905), (None, "a", 906)]
    df = spark.createDataFrame(rows, "number string, note string, place int")
    grouped, group = [], dedup._first_of_copies

    def counted(some, *rest):
        grouped.append(some.count())
        return group(some, *rest)

    monkeypatch.setattr(dedup, "_first_of_copies", counted)
    got = {r.place: r.first_place for r in dedup.first_of_groups(df, ["number", "note"], ["place"]).collect()}
    assert got == {r[2]: r[2] for r in rows} | {900: 7, 903: 901, 906: 904}
    assert grouped[0] < 10


def test_rows_beside_a_copy_are_not_grouped(spark, monkeypatch):
    """One number with 200 different notes, two of them the same as an earlier one."""
    df = spark.range(202).selectExpr("'n' as number", "concat('note ', id % 200) as note", "cast(id as int) as place")
    grouped, group = [], dedup._first_of_copies

    def counted(some, *rest):
        grouped.append(some.count())
        return group(some, *rest)

    monkeypatch.setattr(dedup, "_first_of_copies", counted)
    got = {r.place: r.first_place for r in dedup.first_of_groups(df, ["number", "note"], ["place"]).collect()}
    assert got == {i: i % 200 for i in range(202)}
    assert 4 <= grouped[0] < 50
