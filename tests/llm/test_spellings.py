"""Spelling variants against comparing all pairs of words."""

import itertools
import random

import numpy as np
import pyarrow as pa

from tablework.llm import spellings


def near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def made_up_words(seed, count, letters, sizes):
    rng = random.Random(seed)
    return sorted({"".join(rng.choice(letters) for _ in range(rng.choice(sizes))) for _ in range(count)})


def plain(words, times):
    rows = {}
    for word, n in words.items():
        close = sorted((-words[o], o) for o in words if near(word, o))
        best = close[0] if close and -close[0][0] >= times * n else (None, None)
        rows[word] = [n, len(close), best[1], best[0] and -best[0]]
    for word in rows:
        root = word
        while rows[root][2]:
            root = rows[root][2]
        rows[word].append(root)
    return {(word, *row) for word, row in rows.items()}


def variants(spark, words, times=10):
    # a column that the operator doesn't know, with a name that it uses itself
    table = spark.createDataFrame([(w, n, 1) for w, n in words], "word string, n long, form int")
    return {tuple(r) for r in spellings.spelling_variants(table, times).select("word", "n", "n_near", "form", "form_n", "root").collect()}


def test_variants(spark):
    rng = random.Random(4)
    words = made_up_words(1, 900, "aebÿ", [4, 5, 6]) + made_up_words(2, 100, "xyzé\U0001f600Ω", [3, 4])
    words += ["e" * 9, "e" * 10, "e" * 11, "e" * 30_000, "e" * 30_001, "zzzzy" * 4000]
    counts = {w: rng.choice([1, 2, 30, 30, 500, 9000]) for w in words}
    assert variants(spark, [*counts.items(), (None, 4)], 10) == plain(counts, 10)
    assert variants(spark, []) == set() and variants(spark, [("", 2), ("a", 30)]) == {("", 2, 1, "a", 30, "a"), ("a", 30, 1, None, None, "a")}


def test_shards_lose_no_pair(spark, monkeypatch):
    monkeypatch.setattr(spellings, "SHARD_WORDS", 20)
    counts = {w: 1 + i % 50 for i, w in enumerate(made_up_words(3, 1500, "enti", [5, 6, 7]))}
    assert variants(spark, counts.items(), 3) == plain(counts, 3)


def test_search_finds_every_pair_within_the_budget_once():
    words = made_up_words(5, 250, "enti", [3, 4, 5])
    keys = np.unique(spellings.letter_counts(pa.array(words)))
    found = [(keys[a], b) for q, e in spellings.search_trie(keys, keys, spellings.LEVELS) for a, b in zip(q, e)]
    levels = {k: [int(k) >> 3 * i & 7 for i in range(spellings.LEVELS)] for k in keys}
    want = {(a, b) for a, b in itertools.combinations_with_replacement(keys, 2)
            if sum(max(0, x - y) for x, y in zip(levels[a], levels[b])) <= 1 and sum(max(0, y - x) for x, y in zip(levels[a], levels[b])) <= 1}
    assert len(found) == len(set(found)) and set(found) == want


def test_words_of_documents(spark):
    # made up for the test
    docs = [(1, "Überall, ÜBERALL überall!"), (2, "x" * 50_000 + "1abcdefg"), (3, None), (4, ""), (5, "short abcdefg_abcdefG")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    assert {tuple(r) for r in spellings.count_words(spellings.long_words(table)).collect()} == {("abcdefg", 3), ("Überall", 2)}
