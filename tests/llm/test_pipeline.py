"""The corpus pipeline over a few made-up documents."""

import pytest

import corpus_pipeline
from tablework.llm.bpe import decode, read_vocabulary


def test_stages(spark, tmp_path):
    words = "the quick brown fox jumps over the lazy dog and runs through a dark forest until night".split()
    texts = [" ".join(words[(i * k + k) % len(words)] for k in range(40)) for i in range(1, 13)]
    table = [(i, t, "en", "ab"[i % 2], len(t)) for i, t in enumerate(texts)]
    # a copy, a repeated row, one without words, nulls, and a made-up address
    table += [(50, texts[3], "en", "a", 1), table[4], (51, "...", None, None, 3), (52, None, None, None, None), (None, "mail jo@example.com or the other one", None, "a", 36)]
    spark.createDataFrame(table, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        new = stage(spark, docs, str(tmp_path))
        assert new.dtypes == docs.dtypes
        new.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept[name] = sorted((r.doc_id if r.doc_id is not None else -1, r.text) for r in docs.collect())
    assert [k for k, _ in kept["language"]] == [-1, *range(5), 4, *range(5, 12), 50]
    assert [k for k, _ in kept["near duplicates"]] == [-1, *range(12)]
    assert kept["personal data"] == [(-1, "mail <email> or the other one"), *enumerate(texts)]
    assert set(kept["mixing"]) <= set(kept["personal data"])
    ids = corpus_pipeline.run(spark, str(tmp_path))
    back = ids.select("doc_id", decode("ids", read_vocabulary("byte_bpe_50k.json")).alias("text")).collect()
    assert sorted((r.doc_id if r.doc_id is not None else -1, r.text) for r in back) == kept["mixing"]


@pytest.mark.parametrize("label", [None, "und"])
def test_texts_in_no_known_language_stay(spark, label):
    table = [(1, "some words", label), (2, "12 !?", label), (3, None, label), (4, "", label), (5, "7 слов", label)]
    docs = spark.createDataFrame(table, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_languages(spark, docs, "").collect()) == [1, 5]


def test_missing_labels_come_from_the_model(spark):
    # made-up texts; the last column can't be hashed
    english, french = "the thing with that which other and there", "les choses avec des autres et dans une maison"
    table = [(i, (english, french)[i % 2] + " x" * i, ("en", "fr")[i % 2], {"a": i}) for i in range(8)]
    table += [(20, english, None, None), (21, french, None, None), (22, "12 34", None, None)]
    docs = spark.createDataFrame(table, "doc_id long, text string, lang string, extra map<string,int>")
    kept = corpus_pipeline.keep_languages(spark, docs, "")
    assert {r.doc_id: r.lang for r in kept.collect()} == {**{i: ("en", "fr")[i % 2] for i in range(8)}, 20: "en", 21: "fr"}
    swapped = docs.replace({"en": "fr", "fr": "en"}, subset="lang")
    assert {r.doc_id: r.lang for r in corpus_pipeline.keep_languages(spark, swapped, "").where("doc_id >= 20").collect()} == {20: "fr", 21: "en"}
    assert corpus_pipeline.drop_near_duplicates(spark, kept, "").columns == docs.columns


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
