import corpus_pipeline


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, scratch):
    # Invented texts; the personal data in them is made up for the test.
    clean = {i: " ".join(f"word{(i * 37 + k * k) % 997}" for k in range(80)) for i in range(60)}
    passage = " ".join(f"exam{k}" for k in range(20))
    docs = [(i, t) for i, t in clean.items()] + [(100, clean[3]), (101, clean[3] + " end"), (102, f"so {passage} then " + clean[5][:200]), (103, "write anna@example.org today"), (104, None), (105, "")]
    docs += [(200 + i, f"nitwit {t} blockhead") for i, t in clean.items()]
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in docs], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i >= 200)) for i, _ in docs if i % 3], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(got) == {*clean, 103, 104}
    assert got[103].text == "write [EMAIL] today" and got[103].n_chars == 19
    assert all(got[i].text == t for i, t in clean.items())
    assert all(r.restored for r in got.values()) and got[104].pieces is None


def test_clashing_columns_pass_through_and_empty_tables_stay_empty(spark, scratch):
    names = ["cuts", "cuts_", "_doc", "doc", "_gone", "decoded", "toxic", "component_id", "contaminated"]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or ""), *range(len(names))) for i, t in enumerate(["mail bob@example.org", None, "", "plain words"])], "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{n} int" for n in names))
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for folder, rows in [("some", docs), ("none", docs.limit(0))]:
        for name, df in [("documents", rows), ("labels", labels), ("benchmark", benchmark)]:
            df.write.parquet(f"{scratch}/{folder}/{name}.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, f"{scratch}/some").collect()}
    assert {i: r.text for i, r in got.items()} == {0: "mail [EMAIL]", 1: None, 3: "plain words"}  # null and empty texts are copies
    assert all([r[n] for n in names] == list(range(len(names))) and r.restored for r in got.values())
    none = corpus_pipeline.run(spark, f"{scratch}/none")
    assert none.columns == [*docs.columns, "pieces", "restored"] and none.collect() == []
