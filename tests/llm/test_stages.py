"""The stages of corpus cleaning, on small documents made up for the tests."""

from incidentflow.llm import stages


def test_near_duplicates_go_when_files_are_split_anew(spark, tmp_path):
    texts = [" ".join(f"w{k // 2}x{n}" for n in range(30)) for k in range(40)]
    path = str(tmp_path / "documents")
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartitionByRange(8, "doc_id").write.parquet(path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
        kept = stages.without_near_duplicates(spark, spark.read.parquet(path), "")
        # The stage's result is read after the session's splits have changed.
        spark.conf.set("spark.sql.files.maxPartitionBytes", "128m")
        got = [row.text for row in kept.collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(got) == sorted(set(texts))


def test_short_benchmark_items_remove_nothing(spark, tmp_path):
    item = "one two three four five six seven eight nine ten"
    spark.createDataFrame([(1, "Paris"), (2, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    documents = spark.createDataFrame([(1, "A day in Paris"), (2, f"They count {item} again")], "doc_id long, text string")
    assert [row.doc_id for row in stages.without_benchmark_passages(spark, documents, str(tmp_path)).collect()] == [1]


def test_documents_without_language_labels_stay(spark):
    rows = [(1, "Some words", None), (2, "é", None), (3, "12 !", None), (4, "", None), (5, None, "en")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(row.doc_id for row in stages.in_known_language(spark, documents, "").collect()) == [1, 2]


def test_other_columns_stay_whatever_their_names(spark):
    shared = " ".join(f"shared{k}" for k in range(60))
    texts = [f"Some words of the first text. {shared}", f"{shared} Other words stand in the second one.", "short"]
    names = ["kept", "lang_pred", "lang_score", "n_removed", "others", "rows", "block"]
    rows = [(k, text, "en", -1, *[f"{name}{k}" for name in names]) for k, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long, " + ", ".join(f"`{name}` string" for name in names))
    assert sorted(map(tuple, stages.in_known_language(spark, documents, "").collect())) == rows
    got = {row.doc_id: row for row in stages.without_repeated_passages(spark, documents, "").collect()}
    assert {k: row.text for k, row in got.items()} == {0: texts[0], 1: " Other words stand in the second one.", 2: "short"}
    assert all(tuple(row)[4:] == rows[k][4:] and row.n_chars == len(row.text) for k, row in got.items())
