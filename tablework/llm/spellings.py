"""Spelling variants of words, found with a trie over letter counts.

Words are arranged by how often each group of letters occurs in them, one group after the other. One edit changes these
counts by at most one surplus and one deficit, so a depth-first search from a word with a budget of one each reaches
all words that may differ from it by one edit; these are then compared letter by letter. The upper levels of
the trie deal the words to tasks, by the same search.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.session import ensure_checkpoint_dir, ship_package

LETTERS = "entiaosrhlcudmgépbf"
"""Letters with a count of their own, frequent ones first. The others up to U+00BF share one, and so do those beyond."""
LEVELS = len(LETTERS) + 2
_BITS = 3
SHARD_WORDS = 50_000
SHARD_LEVELS = 6
_AT_ONCE = 1 << 18


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words in a row, and where each word begins."""
    ends = np.cumsum(pc.utf8_length(words).to_numpy(zero_copy_only=False), dtype=np.int64)
    data = b"".join(part.encode("utf-32-le") for part in words.to_pylist())
    return np.frombuffer(data, np.uint32), np.concatenate([[0], ends])


def letter_counts(words: pa.Array) -> np.ndarray:
    """The counts of all groups of letters as one number per word, the first group in the highest bits.

    Counts above 7 are taken for 7, which never makes two words seem further apart.
    """
    letters, starts = _letters(words)
    groups = np.full(0xC1, LEVELS - 2)
    groups[0xC0] = LEVELS - 1
    of = groups[np.minimum(letters, 0xC0)]
    for i, letter in enumerate(LETTERS):
        of[letters == ord(letter)] = i
    row = np.repeat(np.arange(len(words)), np.diff(starts))
    counts = np.bincount(row * LEVELS + of, minlength=len(words) * LEVELS).reshape(-1, LEVELS)
    keys = np.zeros(len(words), np.int64)
    for level in range(LEVELS):
        keys = keys << _BITS | np.minimum(counts[:, level], (1 << _BITS) - 1)
    return keys


def search_trie(entries: np.ndarray, queries: np.ndarray, levels: int):
    """Yield arrays of query indexes and of entries at most one surplus and one deficit away.

    ``entries`` are distinct sorted counts of the first ``levels`` groups, ``queries`` such counts in any order. Only
    entries that aren't below the query are found, so two words find each other once.
    """
    nodes = [np.unique(entries >> _BITS * (levels - 1 - level)) for level in range(levels)]
    start = np.arange(len(queries))
    # blocks of searches on a stack: the deepest goes on first, so few are open at a time
    stack = [(0, q, np.zeros(len(q), np.int64), np.zeros(len(q), np.int8)) for q in np.split(start, range(_AT_ONCE, len(start), _AT_ONCE))]
    while stack:
        level, q, node, spent = stack.pop()
        if level == levels:
            yield q, node
            continue
        own, found = queries[q] >> _BITS * (levels - 1 - level) & (1 << _BITS) - 1, []
        for step, budget in (0, 0), (1, 1), (-1, 2):
            able = (spent & budget == 0) & (own + step >= 0) & (own + step < 1 << _BITS)
            if step < 0:
                able &= spent > 0
            at = np.flatnonzero(able)
            child = node[at] << _BITS | own[at] + step
            place = np.minimum(np.searchsorted(nodes[level], child), len(nodes[level]) - 1)
            there = nodes[level][place] == child
            found.append((q[at[there]], child[there], spent[at[there]] | budget))
        q, node, spent = (np.concatenate(x) for x in zip(*found))
        for i in range(0, len(q), _AT_ONCE):
            stack.append((level + 1, q[i : i + _AT_ONCE], node[i : i + _AT_ONCE], spent[i : i + _AT_ONCE]))


def one_edit_apart(letters: np.ndarray, starts: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the words ``a`` and ``b`` differ by one inserted, deleted or replaced letter."""
    sizes = np.diff(starts)
    short, long = np.minimum(sizes[a], sizes[b]), np.maximum(sizes[a], sizes[b])
    apart = np.zeros(len(a), bool)
    order = np.argsort(short, kind="stable")
    order = order[long[order] - short[order] <= 1]
    while len(order):
        # words of similar length together, a few million letters at a time
        some = order[: max(1, np.searchsorted(np.arange(1, len(order) + 1) * (short[order] + 1), 1 << 22))]
        order = order[len(some) :]
        size, columns = short[some], np.arange(short[some[-1]])
        inside, last = columns < size[:, None], len(letters) - 1
        x, y = a[some], b[some]
        ahead = letters[np.minimum(starts[x][:, None] + columns, last)] == letters[np.minimum(starts[y][:, None] + columns, last)]
        back = letters[np.maximum(starts[x + 1][:, None] - 1 - columns, 0)] == letters[np.maximum(starts[y + 1][:, None] - 1 - columns, 0)]
        # the letters that agree from the front and from the back
        agree = sum(np.where((same & inside).all(1), size, (~(same & inside)).argmax(1)) if len(columns) else 0 * size for same in (ahead, back))
        same = (agree >= 2 * size) & (long[some] == size)
        apart[some] = (agree >= long[some] - 1) & ~same
    return apart


def _pairs(letters: np.ndarray, starts: np.ndarray, keys: np.ndarray, entry: np.ndarray):
    """Pairs of words one edit apart, the second an ``entry``; two entries are paired once."""
    entries = np.flatnonzero(entry)
    entries = entries[np.argsort(keys[entries], kind="stable")]
    sorted_keys, last = keys[entries], len(letters) - 1
    # an edit leaves the first or the last letters of a word as they are: half of the shortest word's, rounded down
    ends = max(0, min(3, (int(np.diff(starts).min(initial=9)) - 1) // 2))
    first, final = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    for i in range(ends):
        first, final = first << 21 | letters[np.minimum(starts[:-1] + i, last)], final << 21 | letters[starts[1:] - 1 - i]
    for q, node in search_trie(np.unique(sorted_keys), keys, LEVELS):
        low = np.searchsorted(sorted_keys, node)
        many = np.searchsorted(sorted_keys, node, "right") - low
        total = np.cumsum(many)
        for part in np.split(np.arange(len(q)), np.searchsorted(total, np.arange(1 << 21, total[-1] if len(total) else 0, 1 << 21))):
            n = many[part]
            a = np.repeat(q[part], n)
            b = entries[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low[part], n)]
            keep = np.flatnonzero(((first[a] == first[b]) | (final[a] == final[b])) & ((keys[a] != keys[b]) | (a < b) | ~entry[a]))
            a, b = a[keep], b[keep]
            keep = one_edit_apart(letters, starts, a, b)
            yield a[keep], b[keep]


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` and ``best`` (``n`` and ``word``) of every word that has near ones.

    ``words`` has distinct words and their number ``n``. Words are near if they differ by exactly one inserted, deleted
    or replaced code point; ``best`` is the near word with the largest ``n``, the first in code-point order among equals.
    """
    ship_package(words.sparkSession)
    ensure_checkpoint_dir(words.sparkSession)
    keyed = words.select("word", "n", F.arrow_udf(lambda w: pa.array(letter_counts(w)), "long")("word").alias("key")).checkpoint()
    # how many words each node of the upper levels holds; there are at most 8 to the power of SHARD_LEVELS nodes
    upper = keyed.groupBy(F.shiftright("key", _BITS * (LEVELS - SHARD_LEVELS)).alias("node")).count().toPandas().sort_values("node")
    nodes, counts = upper["node"].to_numpy(np.int64), upper["count"].to_numpy(np.int64)
    levels = 1
    while levels < SHARD_LEVELS and np.bincount(np.unique(nodes >> _BITS * (SHARD_LEVELS - levels), return_inverse=True)[1], counts).max(initial=0) > SHARD_WORDS:
        levels += 1
    shards = np.unique(nodes >> _BITS * (SHARD_LEVELS - levels))
    shift = _BITS * (LEVELS - levels)

    def reach(keys: pa.Array) -> pa.Array:
        queries = keys.to_numpy() >> shift
        distinct, back = np.unique(queries, return_inverse=True)
        found = [np.concatenate(x) for x in zip(*search_trie(shards, distinct, levels))] or [np.zeros(0, np.int64)] * 2
        order = np.argsort(found[0], kind="stable")
        lists = np.split(found[1][order], np.searchsorted(found[0][order], np.arange(1, len(distinct))))
        return pa.array([lists[i] for i in back], pa.list_(pa.int64()))

    def link(table: pa.Table) -> pa.Table:
        table = table.take(pc.sort_indices(table, [("word", "ascending")])).combine_chunks()
        word, n, keys = table["word"].combine_chunks(), table["n"].to_numpy(), table["key"].to_numpy()
        letters, starts = _letters(word)
        pairs = list(_pairs(letters, starts, keys, keys >> shift == table["shard"].to_numpy()))
        a, b = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*pairs)) if pairs else (np.zeros(0, np.int64),) * 2
        a, b = np.concatenate([a, b]), np.concatenate([b, a])
        # words are numbered in code-point order
        order = np.lexsort((b, -n[b], a))
        a, b = a[order], b[order]
        at, first, many = np.unique(a, return_index=True, return_counts=True)
        return pa.table({"word": word.take(pa.array(at)), "near": many, "less": -n[b[first]], "form": word.take(pa.array(b[first]))})

    dealt = keyed.withColumn("shard", F.explode(F.arrow_udf(reach, "array<long>")("key")))
    found = dealt.groupBy("shard").applyInArrow(link, "word string, near long, less long, form string")
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), F.min(F.struct("less", "form")).alias("first")).select(
        "word", "n_near", F.struct((-F.col("first.less")).alias("n"), F.col("first.form").alias("word")).alias("best"))


def spelling_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """``word``, ``n``, ``n_near``, ``form``, ``form_n`` and ``root`` of every word.

    ``words`` has distinct words and how often each occurs, ``n``. A word's ``form`` is its most frequent near word, if
    that is at least ``times`` as frequent. ``root`` is where the forms lead to: the word itself if it has none.
    Words that are null take no part; a table without words gives an empty result.
    """
    ensure_checkpoint_dir(words.sparkSession)
    words = words.select("word", "n").where("word is not null").checkpoint()
    best = F.when(F.col("best.n") >= times * F.col("n"), F.col("best"))
    known = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), best["word"].alias("form"), best["n"].alias("form_n")).checkpoint()
    # every step doubles how many forms have been followed; each form is more frequent, so there are few
    ahead = known.where("form is not null").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = ahead.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        ahead = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return known.join(ahead, "word", "left").withColumn("root", F.coalesce("root", "word"))


def long_words(docs: DataFrame, shortest: int = 7) -> DataFrame:
    """``doc_id`` and ``word`` of every run of at least ``shortest`` Latin letters, with A to Z in lower case."""
    run = F.explode(F.regexp_extract_all("text", F.lit(f"[A-Za-zÀ-ÿ]{{{shortest},}}"), F.lit(0)))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return docs.select("doc_id", run.alias("word")).withColumn("word", F.translate("word", upper, upper.lower()))


def count_words(words: DataFrame, shortest: int = 7, least: int = 2) -> DataFrame:
    """``word`` and ``n`` of the words of at least ``shortest`` letters that occur ``least`` times or more."""
    return words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)


def document_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spelling variants of the longer words in all documents."""
    return spelling_variants(count_words(long_words(spark.read.parquet(f"{data_dir}/documents.parquet"))))
