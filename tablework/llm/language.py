"""Language identification of whole texts, with the spans of mixed-language text.

Script ranges narrow the candidate languages of a word, letter trigrams score it under each of them, and
Viterbi decoding with a penalty for switching labels the words of a text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.llm.units import by_parts, split_units
from tablework.llm.viterbi import best_labels
from tablework.session import ship_package

UNDETERMINED = "und"
BUCKETS = 1 << 16
"""Number of hashed letter trigrams that a model tells apart; bounds its size whatever the corpus."""

#: First and last code point of the letters of each script; letters elsewhere form a group of their own.
SCRIPTS = {
    "latin": (0x41, 0x24F), "greek": (0x370, 0x3FF), "cyrillic": (0x400, 0x52F), "armenian": (0x530, 0x58F),
    "hebrew": (0x590, 0x5FF), "arabic": (0x600, 0x6FF), "devanagari": (0x900, 0x97F), "bengali": (0x980, 0x9FF),
    "tamil": (0xB80, 0xBFF), "telugu": (0xC00, 0xC7F), "thai": (0xE00, 0xE7F), "georgian": (0x10A0, 0x10FF),
    "ethiopic": (0x1200, 0x137F), "khmer": (0x1780, 0x17FF), "kana": (0x3040, 0x30FF), "han": (0x3400, 0x9FFF),
    "hangul": (0xAC00, 0xD7AF),
}
_FIRST, _LAST = np.array(list(SCRIPTS.values())).T

RESULT = "struct<lang string, score double, spans array<struct<start int, end int, lang string>>>"
_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # log probability of each trigram bucket under each language
    by_script: np.ndarray  # whether a language uses a script


def _letters(words: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every letter: its word, its script and the bucket of the trigram around it."""
    text = "".join(pc.utf8_lower(words).to_pylist())
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    owner = np.repeat(np.arange(len(words)), pc.utf8_length(pc.utf8_lower(words)).to_numpy(zero_copy_only=False))
    kinds, where = np.unique(points, return_inverse=True)
    letter = np.array([chr(c).isalpha() for c in kinds], bool)[where] if len(kinds) else np.zeros(0, bool)
    shown = np.where(letter, points, 0)
    before, after = np.zeros_like(shown), np.zeros_like(shown)
    before[1:] = np.where(owner[1:] == owner[:-1], shown[:-1], 0)
    after[:-1] = np.where(owner[1:] == owner[:-1], shown[1:], 0)
    bucket = ((before * 1_000_003 + shown) * 1_000_003 + after) * 0x9E3779B1 >> 13 & BUCKETS - 1
    at = np.clip(np.searchsorted(_FIRST, points, "right") - 1, 0, None)
    script = np.where((points >= _FIRST[at]) & (points <= _LAST[at]), at, len(SCRIPTS))
    return owner[letter], script[letter], bucket[letter]


def _parts(words: pa.StringArray, size: int = 1 << 16):
    """The words in slices, which bounds the memory for their letters."""
    return ((i, words.slice(i, size)) for i in range(0, len(words), size))


def fit_language_model(labelled: DataFrame, text: str = "text", lang: str = "lang", rows_per_language: int = 2000) -> LanguageModel:
    """Learn from rows that have both a text and a language.

    About ``rows_per_language`` different texts of each language are drawn by a hash of the text and read whole, each
    once however often it occurs; counts are made on the executors, and only a table of at most ``BUCKETS`` rows a
    language reaches the driver.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).where("lang is not null")
    different = F.count_distinct(F.when(F.col("text").isNotNull(), F.xxhash64("text")))
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(different.alias("n")).collect()}
    if not sizes:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros((len(SCRIPTS) + 1, 0), bool))
    share = F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, rows_per_language / max(n, 1)))))
    drawn = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000).dropDuplicates(["lang", "text"])

    def count(batches):
        for batch in batches:
            units = split_units(batch["text"])
            names, label = np.unique(batch["lang"].to_pylist(), return_inverse=True)
            times = np.zeros((len(names), len(units.words)), np.int64)
            np.add.at(times, (np.repeat(label, np.diff(units.firsts)), units.codes), 1)
            totals = [np.zeros((len(names), BUCKETS), np.int64), np.zeros((len(names), len(SCRIPTS) + 1), np.int64)]
            for at, words in _parts(units.words):
                owner, script, bucket = _letters(words)
                for total, of in zip(totals, (bucket, script)):
                    for i, n in enumerate(times):
                        total[i] += np.bincount(of, n[at + owner], total.shape[1]).astype(np.int64)
            for kind, by_name in enumerate(totals):
                for name, total in zip(names, by_name):
                    found = np.flatnonzero(total)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(found), pa.string()), pa.array(np.full(len(found), kind, np.int32)),
                         pa.array(found.astype(np.int32)), pa.array(total[found])], ["lang", "kind", "at", "n"])

    counts = drawn.mapInArrow(count, "lang string, kind int, at int, n long").groupBy("lang", "kind", "at").agg(F.sum("n").alias("n"))
    languages = sorted(sizes)
    table, scripts = np.zeros((BUCKETS, len(languages))), np.zeros((len(SCRIPTS) + 1, len(languages)))
    found = counts.toPandas()
    column = found["lang"].map({k: i for i, k in enumerate(languages)}).to_numpy(int)
    for kind, into in ((0, table), (1, scripts)):
        of = found["kind"].to_numpy() == kind
        into[found["at"].to_numpy()[of], column[of]] = found["n"].to_numpy()[of]
    weights = np.log((table + 0.1) / (table.sum(0) + 0.1 * BUCKETS))
    return LanguageModel(languages, weights.astype(np.float32), scripts >= 0.01 * np.maximum(scripts.sum(0), 1))


def _word_scores(words: pa.StringArray, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """The score of each word under each language, and its number of letters."""
    table, letters = np.zeros((len(words), len(model.languages)), np.float32), np.zeros(len(words), np.int64)
    for at, part in _parts(words):
        owner, script, bucket = _letters(part)
        count = np.bincount(owner, minlength=len(part))
        kinds = len(SCRIPTS) + 1
        usual = np.bincount(owner * kinds + script, minlength=len(part) * kinds).reshape(-1, kinds).argmax(1)  # that of most letters
        allowed = model.by_script[usual] & (count > 0)[:, None]
        sums = [np.bincount(owner, column[bucket], len(part)) for column in model.weights.T]
        if sums:
            table[at : at + len(part)] = np.where(allowed, np.stack(sums, 1), -1e4) * allowed.any(1)[:, None]
        letters[at : at + len(part)] = count
    return table, letters


def detect(text: str | Column, model: LanguageModel, switch_penalty: float = 12.0) -> Column:
    """The language of a text, a score from 0 to 1, and its spans by language (code points, end exclusive).

    The language holds most letters; the score is its share of them times the certainty about its words. A null text, or
    one without letters, is ``und`` with score 0 and has no spans. Words in a script that no learned language
    uses leave the choice to their neighbours.
    """
    k = len(model.languages)
    names = pa.array([*model.languages, UNDETERMINED])
    steps = np.full((k, k), -switch_penalty) + switch_penalty * np.eye(k)

    def label(texts: pa.Array) -> pa.Array:
        units = split_units(texts)
        n, sizes = len(texts), np.diff(units.firsts)
        table, letters = _word_scores(units.words, model)
        scores = table[units.codes]
        labels = best_labels(scores, units.firsts, steps) if k else np.zeros(len(units.codes), np.int8)
        text_of = np.repeat(np.arange(n), sizes)
        held = np.bincount(text_of * max(k, 1) + labels, letters[units.codes], n * max(k, 1)).reshape(n, max(k, 1))
        total = held.sum(1)
        best = held.argmax(1)
        # certainty: how the words of the chosen language compare under all languages
        chosen = labels == best[text_of]
        sums = np.stack([np.bincount(text_of[chosen], scores[chosen, i], n) for i in range(k)], 1) if k else np.zeros((n, 1))
        sure = 1 / np.exp(np.clip(sums - sums[np.arange(n), best][:, None], -700, 50)).sum(1)
        score = np.where(total > 0, held[np.arange(n), best] / np.maximum(total, 1) * sure, 0.0)
        best = np.where((total > 0) & (k > 0), best, k)
        # spans: runs of one label within a text that has letters
        chars = pc.utf8_length(units.words).to_numpy(zero_copy_only=False)[units.codes]
        ends = np.cumsum(chars)
        base = np.concatenate([[0], ends])[units.firsts[:-1]]
        opens = np.ones(len(labels), bool)
        opens[1:] = (labels[1:] != labels[:-1]) | (text_of[1:] != text_of[:-1])
        opens &= (best < k)[text_of]
        at = np.flatnonzero(opens)
        last = np.minimum(np.append(at[1:], len(labels)), units.firsts[1:][text_of[at]]) - 1 if len(at) else at
        spans = pa.StructArray.from_arrays([
            pa.array((ends[at] - chars[at] - base[text_of[at]]).astype(np.int32)),
            pa.array((ends[last] - base[text_of[at]]).astype(np.int32)), names.take(pa.array(labels[at]))], fields=list(_SPAN))
        begins = np.searchsorted(text_of[at], np.arange(n + 1)).astype(np.int32)
        return pa.StructArray.from_arrays(
            [names.take(pa.array(best)), pa.array(np.where(best < k, score, 0.0)), pa.ListArray.from_arrays(pa.array(begins), spans)],
            ["lang", "score", "spans"])

    return F.arrow_udf(lambda texts: by_parts(label, texts), RESULT)(F.col(text) if isinstance(text, str) else text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them.

    Documents whose ``crc32`` of the id leaves remainder 2 by 4 are held out, so that comparing ``lang_pred`` with
    their labels measures the accuracy.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = fit_language_model(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), detect("text", model).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"), F.col("found.spans").alias("spans"))
