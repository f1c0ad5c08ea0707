"""Prepare the ``documents`` table for training a language model, stage by stage.

Every stage takes ``(spark, docs, data_dir)`` and returns the documents that go on, with the columns that they came
with; the last returns their token ids. ``run`` writes each stage as Parquet and reads it for the next, so that
a stage that fails can be repeated on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.llm.bpe import encode, read_vocabulary
from tablework.llm.language import detect, fit_language_model
from tablework.llm.mixing import mix_sources, word_count
from tablework.llm.pii import redact, train_tagger
from tablework.llm.simhash import near_duplicate_groups
from tablework.session import run_dir, ship_package


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, with underscores if the table has such a column."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def keep_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are in no language, those without a text or a letter, and fill in missing labels.

    The model learns from the documents that have a label. Without any, there are no languages to tell apart: letters
    alone decide, and the labels stay null.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    name = _unused(docs, "found")
    # exploded, so that each text is labelled once
    found = docs.select("*", F.explode(F.array(detect("text", model))).alias(name)).where(F.size(f"{name}.spans") > 0)
    label = F.coalesce("lang", F.col(f"{name}.lang").cast(docs.schema["lang"].dataType))
    return found.withColumn("lang", label).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, that with the smallest id; repeated rows count as duplicates."""
    key = _unused(docs, "key")
    # the hash tells rows apart that share an id or have none
    hashed = [f.name for f in docs.schema if "map" not in f.dataType.simpleString()]  # maps have no hash
    keyed = docs.withColumn(key, F.struct("doc_id", F.xxhash64(*hashed).alias("hash")))
    groups = near_duplicate_groups(keyed, key)
    first = groups.where(F.col(key) == F.col("component_id")).select(key)
    return keyed.join(first, key, "left_semi").dropDuplicates([key]).select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in all texts by its kind, and bring ``n_chars`` up to date; null texts stay null."""
    ship_package(spark)
    texts = docs.withColumn("text", redact("text", train_tagger()))
    return texts.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else texts


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mix the sources to their weights, in the order of the mix; a document is there each time that it is taken.

    Documents without a word, or without a text, are left out. Those without a source are a source of their own.
    """
    name = _unused(docs, "mix")
    mixed = mix_sources(docs, word_count("text"), weights=[3, 1, 2], budget=1.5, repeats=2, column=name)
    finish = _unused(docs, "finish")
    return mixed.select(*docs.columns, F.explode(f"{name}.finish").alias(finish)).orderBy(finish).select(docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document; a null text has none."""
    ship_package(spark)
    return docs.select("doc_id", "source", encode("text", read_vocabulary("byte_bpe_50k.json")).alias("ids"))


STAGES = [
    ("language", keep_languages),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("mixing", mix),
    ("tokens", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``data_dir``; returns the last one's result."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
