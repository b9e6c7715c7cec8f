"""All stages in a row over small tables with odd rows. The texts are made up for the test."""

import random

import corpus_pipeline


def prose(seed, n):
    letters = random.Random(seed)
    return " ".join("".join(letters.choice("abcdefgh") for _ in range(letters.randint(2, 7))) for _ in range(n))


def write_tables(spark, folder, docs, extra):
    names = "doc_id long, text string, lang string, source string, n_chars long"
    if extra:
        names, docs = f"{names}, _id int, _text int, _key int, text_key int, toxicity double", [(*row, 1, 2, 3, 4, 0.5) for row in docs]
    spark.createDataFrame(docs, names).write.parquet(f"{folder}/documents.parquet")
    labels = [(row[0], 1, int("snark" in (row[1] or ""))) for row in docs if row[0] is not None]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, prose(500, 30)), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_stages_keep_clean_documents_and_all_columns(spark, scratch):
    # "snark" stands for a toxic word.
    docs = [(i, prose(i, 40), "en", "a", 1) for i in range(60)] + [(100 + i, f"{prose(i + 200, 20)} snark {prose(i + 300, 20)}", None, "b", 1) for i in range(30)]
    docs += [(200, prose(3, 40), "en", "a", None), (201, f"{prose(401, 50)} {prose(500, 30)}", "en", "a", 1), (None, prose(402, 40), None, None, None), (203, None, "en", "a", 0)]
    write_tables(spark, scratch, docs, extra=True)
    done = corpus_pipeline.run(spark, scratch)
    assert {"_id", "_text", "_key", "text_key", "token_ids", "decoded"} <= set(done.columns)
    rows = done.collect()
    assert {r.doc_id for r in rows} == {*range(60), None, 203} and {(r._id, r._text, r._key, r.text_key) for r in rows} == {(1, 2, 3, 4)}


def test_empty_tables(spark, scratch):
    write_tables(spark, scratch, [], extra=False)
    assert corpus_pipeline.run(spark, scratch).count() == 0
