"""Operators on texts against plain versions of what they compute, on rows made up for the tests."""

import hashlib
import re
import textwrap
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablework.llm import bpe, language, licences, mixing, pii, sharding, simhash, token_files

SCHEMA = "doc_id long, text string, lang string, source string, size string, place int"
WORDS = {"en": "the thing with that which other", "fr": "le château près français où élève", "ru": "это слово привет когда мир"}


def rows():
    """Texts in three languages, with nulls, empty and long texts, repeated rows and columns named like the operators' own."""
    out = []
    for i in range(120):
        lang = ["en", "fr", "ru"][i % 3]
        words = WORDS[lang].split()
        text = " ".join(words[(i * 7 + j * j) % len(words)] for j in range(5 + i % 40))
        out.append((i, text, lang, "abc"[i % 3] if i % 5 else "a", "x", 1))
    out += [(200, None, "en", None, None, None), (201, "", None, "b", "x", 2), (None, "the thing", "en", "b", "x", 2), (202, "12 34 !!", None, "c", "", 0)]
    return out + [(203, "that with " * 20_000, "en", "a", "x", 3)] + out[:2]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_languages(docs, empty):
    model = language.fit_language_model(docs)
    found = docs.select("doc_id", "text", "lang", language.detect("text", model).alias("f")).collect()
    for r in found:
        if r.text is None or not re.search(r"[^\W\d_]", r.text):
            assert (r.f.lang, r.f.score, r.f.spans) == ("und", 0.0, [])
        else:
            assert r.f.lang == r.lang and 0 < r.f.score <= 1
    mixed = docs.limit(1).select(language.detect(F.lit("привет мир это слово the thing with that which other"), model).alias("f")).first().f
    assert [(s.start, s.end, s.lang) for s in mixed.spans] == [(0, 20, "ru"), (20, 52, "en")]
    assert docs.select(language.detect("text", language.fit_language_model(empty))["lang"]).distinct().collect()[0][0] == "und"


def test_a_foreign_name_leaves_the_language(spark):
    texts = {"zh": "今天 天气 很好 我们 去 公园 散步 手机 新的", "en": WORDS["en"], "ru": WORDS["ru"]}
    model = language.fit_language_model(spark.createDataFrame([(v, k) for k, v in texts.items()], "text string, lang string"))
    mixed = spark.createDataFrame([("今天我们去公园散步天气很好新的手机iPhone",), ("привет-мир-это-слово-WiFi",)], "text string")
    assert [r[0] for r in mixed.select(language.detect("text", model)["lang"]).collect()] == ["zh", "ru"]


def test_languages_are_learned_from_different_texts(spark):
    texts = [f"{w} {v}" for w in WORDS["en"].split() for v in WORDS["fr"].split()]
    once = spark.createDataFrame([(t, "en") for t in texts], "text string, lang string")
    often = once.union(spark.range(9000).selectExpr("'the château'", "'en'"))
    assert np.array_equal(language.fit_language_model(often).weights, language.fit_language_model(once).weights)


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(docs, empty):
    found = simhash.near_duplicate_groups(docs).collect()
    prints = [(r[0], plain_fingerprint(r[1])) for r in rows()]
    assert sorted((str(r.doc_id), r.fingerprint % 2**64) for r in found) == sorted((str(a), b) for a, b in prints)
    group = {p: {p} for _, p in prints}
    for a in list(group):
        for b in list(group):
            if (a ^ b).bit_count() <= 2 and group[a] is not group[b]:
                group[a] |= group[b]
                for x in group[b]:
                    group[x] = group[a]
    smallest = {p: min((k for k, q in prints if k is not None and q in g), default=None) for p, g in group.items()}
    assert all(r.component_id == smallest[r.fingerprint % 2**64] for r in found)
    assert simhash.near_duplicate_groups(empty).count() == 0


def test_links_over_many_fingerprints(monkeypatch):
    rng = np.random.default_rng(5)
    points = rng.integers(-(2**63), 2**63 - 1, 3000)
    near = points[:900] ^ (1 << rng.integers(0, 63, 900)) ^ (1 << rng.integers(0, 63, 900))
    points = np.unique(np.concatenate([points, near]))
    roots = np.arange(len(points))
    for i in range(len(points)):
        for j in np.flatnonzero(np.bitwise_count((points ^ points[i]).view(np.uint64)) <= 2):
            a, b = sorted((roots[i], roots[j]))
            roots[roots == b] = a
    assert (simhash.link_within(points, 2) == roots).all()
    monkeypatch.setattr(simhash, "SHARD_ROWS", 500)
    tree, leaves = simhash.vantage_tree(points, len(points), 2)
    at, leaf = simhash._deal(tree, points, 2)
    homes = {}
    for i, x in zip(at.tolist(), leaf.tolist()):
        homes.setdefault(i, set()).add(x)
    assert leaves > 4
    assert all(homes[i] & homes[j] for i in range(0, len(points), 7) for j in np.flatnonzero(np.bitwise_count((points ^ points[i]).view(np.uint64)) <= 2))


def test_shards_of_fingerprints_are_of_bounded_size(monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_ROWS", 2000)
    rng = np.random.default_rng(6)
    points = np.unique(rng.integers(-(2**63), 2**63 - 1, 60_000))
    tree, shards = simhash.vantage_tree(points[::4], len(points), 2)
    assert np.bincount(simhash._deal(tree, points, 2)[1], minlength=shards).max() < 1.3 * 2000
    # fingerprints that all differ in two bits at most can't be parted by their distance
    bits = [1 << i for i in range(63)]
    dense = np.array([0, *bits, *(a | b for a in bits for b in bits if a < b)])
    monkeypatch.setattr(simhash, "SHARD_ROWS", 200)
    tree, shards = simhash.vantage_tree(dense, len(dense), 4)
    at, shard = simhash._deal(tree, dense, 4)
    assert np.bincount(shard, minlength=shards).max() < 1.5 * 200
    meets = np.zeros((len(dense), shards), np.int32)
    meets[at, shard] = 1
    assert (meets @ meets.T > 0).all()


ODD_TEXTS = [None, "", "  a  b\n\n c", "don't I'LL we'll", "<|endoftext|> foo<|endoftext|>bar  <|endoftext|>", "日本語 テスト。漢字", "a" * 3000,
             " " * 300 + "x" + " " * 7, "a  　 b\x85", "Ünï ©²½ ªº 12a_b", "🙂🙂 👩‍👩‍👧", "x\t\t y\r\n", "the theater thereafter " * 50]


def test_encoding_equals_the_library():
    content = bpe.read_vocabulary("byte_bpe_50k.json")
    encoder, library = bpe.BytePairEncoder(content), Tokenizer.from_str(content)
    ids = encoder.encode(pa.array(ODD_TEXTS))
    want = [library.encode(t or "", add_special_tokens=False).ids for t in ODD_TEXTS]
    assert ids.to_pylist() == want
    assert encoder.decode(ids).to_pylist() == [library.decode(x, skip_special_tokens=False) for x in want] == [t or "" for t in ODD_TEXTS]


def test_token_files_round_trip(spark, empty, tmp_path):
    content = bpe.read_vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_str(content)
    keys = [7, 3, None, 3, *range(20, 20 + len(ODD_TEXTS) - 4)]
    table = spark.createDataFrame(list(zip(keys, ODD_TEXTS)), "doc_id long, text string")
    files = token_files.write_token_files(table, content, f"{tmp_path}/a")
    found = token_files.token_rows(spark, f"{tmp_path}/a", files).collect()
    want = [(k, library.encode(t or "", add_special_tokens=False).ids + [2]) for k, t in zip(keys, ODD_TEXTS)]
    assert sorted(map(repr, ((r.key, r.ids) for r in found))) == sorted(map(repr, want))
    files = token_files.write_token_files(empty, content, f"{tmp_path}/b")
    assert files.count() == 0


def test_packed_numbers():
    numbers = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 5])
    for n in range(len(numbers) + 1):
        control, data = token_files.pack(numbers[:n])
        assert (token_files.unpack(np.frombuffer(control, np.uint8), np.frombuffer(data, np.uint8), n) == numbers[:n]).all()


def test_licences(spark, empty):
    mit = licences.TEXTS["MIT"]
    table = spark.createDataFrame([
        (1, "MIT Licence\n\nCopyright (c) 2020 Some One\n\n" + mit.upper().replace(",", " ,")), (2, "Some words.\nReleased under the M.I.T. licence"),
        (3, "Some words.\nreleased  under the MIT LICENCE!"), (4, None), (5, ""), (6, mit + " and more"), (None, "Licensed under CC BY 4.0.")], "doc_id long, text string")
    known = licences.known_licences(spark)
    found = {tuple(r) for r in licences.scan_licences(table, known).collect()}
    assert found == {(1, 0, "MIT", "text"), (3, 2, "MIT", "notice"), (None, 0, "CC-BY-4.0", "notice")}
    assert licences.scan_licences(empty, known).count() == 0


def test_owners_named_over_several_lines(spark):
    owners = "Copyright (c) 1998, 2001 The Board of Trustees of\n  Some University and\n  its contributors. All rights reserved."
    table = [(name, f"{owners}\n\n{licences.TEXTS[name]}") for name in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause")]
    table += [("none", f"{owners}\n\nSome other words."), ("none", owners)]
    found = licences.scan_licences(spark.createDataFrame(table, "doc_id string, text string"), licences.known_licences(spark))
    assert sorted(tuple(r) for r in found.collect()) == sorted((name, 0, name, "text") for name, _ in table if name != "none")


def wrapped(text, width):
    """The text in lines of another width; paragraphs with a line for an owner stay as they are."""
    parts = re.split(r"\n\s*\n", text)
    return "\n\n".join(p if re.search(r"(?m)^\s*Copyright ([(\[]|\d)", p) else textwrap.fill(p, width, break_on_hyphens=False, break_long_words=False) for p in parts)


def test_licences_in_lines_of_any_width(spark):
    table = [(f"{name} {width}", wrapped(text, width)) for name, text in licences.TEXTS.items() for width in (50, 60, 66, 72, 79, 100, 10**6)]
    found = licences.scan_licences(spark.createDataFrame(table, "doc_id string, text string"), licences.known_licences(spark)).where("line = 0")
    assert {k for k, _ in table} - {r.doc_id for r in found.collect() if r.doc_id.split()[0] == r.licence and r.kind == "text"} == set()


def test_whole_texts_of_common_licences(spark):
    names = {"Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "CC0-1.0", "CC-BY-4.0", "CC-BY-SA-4.0"}
    assert names <= set(licences.TEXTS)
    bsd = "BSD 3-Clause License\n\nCopyright 2020 The Some Authors\n\n" + re.sub(r"(?m)^\d\.", "*", licences.TEXTS["BSD-3-Clause"])
    apache = licences.TEXTS["Apache-2.0"].split("   END OF TERMS")[0]
    table = spark.createDataFrame([(1, bsd), (2, apache)], "doc_id long, text string")
    found = licences.scan_licences(table, licences.known_licences(spark)).where("line = 0")
    assert {tuple(r) for r in found.collect()} == {(1, 0, "BSD-3-Clause", "text"), (2, 0, "Apache-2.0", "text")}


def test_shards(docs, empty):
    found = sharding.assign_shards(docs.where("coalesce(doc_id, 0) != 203"), 5).collect()
    assert sorted(repr((r.doc_id, r.size, r.text_crc32)) for r in found) == sorted(
        repr((r[0], 16 + len((r[1] or "").encode()), None if r[1] is None else zlib.crc32(r[1].encode()))) for r in rows() if r[0] != 203)
    by_shard = {}
    for r in found:
        by_shard.setdefault(r.shard, []).append(r)
    assert sorted(by_shard) == list(range(5))
    sizes = [sum(r.size for r in rs) for rs in by_shard.values()]
    assert max(sizes) - min(sizes) <= 2 * max(r.size for r in found)
    assert all(sorted(r.slot for r in rs) == list(range(len(rs))) for rs in by_shard.values())
    assert sharding.assign_shards(empty, 5).count() == 0


def test_a_text_larger_than_a_shard_is_divided(spark):
    table = spark.range(1000).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 700, "same").otherwise(F.col("id").cast("string")).alias("text"))
    sizes = [r[1] for r in sharding.assign_shards(table, 10).groupBy("shard").agg(F.sum("size")).collect()]
    assert len(sizes) == 10 and max(sizes) - min(sizes) <= 2 * 20  # two rows


def test_equal_texts_stay_together_over_many_ranges(spark, monkeypatch):
    monkeypatch.setattr(sharding, "RANGE_ROWS", 20)
    # each of 40 texts fills several ranges, but less than a tenth of a shard
    table = spark.range(6000).select(F.col("id").alias("doc_id"), F.format_string("text %02d", F.col("id") % 40).alias("text"))
    placed = sharding.assign_shards(table, 3).groupBy("text_crc32").agg(F.count_distinct("shard").alias("shards"), F.count("*").alias("n")).collect()
    assert [(r.shards, r.n) for r in placed] == [(1, 150)] * 40


def plain_queue(offers, targets, budget, repeats=2):
    """Which documents the mix takes, and when: ``offers`` are source, hash, size and id of each document."""
    queue = []
    for source, (size, target) in targets.items():
        offered = 0
        for _, n, i in sorted(o[1:] for o in offers if o[0] == source):
            offered += n
            queue += [((offered + turn * size) / target, _, n, i) for turn in range(repeats) if n]
    taken, spent = {}, 0
    for finish, _, n, i in sorted(queue):
        spent += n
        if spent > budget:
            break
        taken.setdefault(i, []).append(finish)
    return taken


def test_mix(docs, empty):
    hashed = docs.select("*", F.xxhash64(F.lit(11), *docs.columns).alias("hash"))
    place = {(r.doc_id, r.text): r.hash for r in hashed.collect()}
    mixed = mixing.mix_sources(docs, mixing.word_count("text"), [3, 1, 2]).select("doc_id", "source", "text", "mix.*").collect()
    words = [len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows()]
    assert sorted(r.size for r in mixed) == sorted(words)
    targets = {r.source: (r.source_size, r.target) for r in mixed}
    assert sum(t for _, t in targets.values()) == pytest.approx(1.5 * sum(words)) and all(t <= 2 * s for s, t in targets.values())
    for source, (_, target) in targets.items():
        own = [r for r in mixed if r.source == source]
        assert abs(sum(r.size * len(r.finish) for r in own) - target) <= max(r.size for r in own)
    offers = [(r.source, place[r.doc_id, r.text], r.size, i) for i, r in enumerate(mixed)]
    taken = plain_queue(offers, targets, 1.5 * sum(words))
    alike = lambda finishes: sorted((place[mixed[i].doc_id, mixed[i].text], f) for i, f in finishes)
    assert alike((i, f) for i, r in enumerate(mixed) for f in r.finish) == alike((i, f) for i, of in taken.items() for f in of)
    assert mixing.mix_sources(empty, mixing.word_count("text"), [3, 1, 2]).count() == 0


def plain_patterns(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m.group().split("."))]
    return sorted(found)


def test_personal_data(docs):
    # made-up addresses and numbers
    texts = ["a@b@c.d, a@b.c@d.e x@ @y.z a.b+c@d-e.f.g.", "1.2.3.4.5.6.7.8 999.1.1.1 01.002.3.4", "4111 1111 1111 1111 and 4111 1111 1111 1112",
             "+1 (988) 555-2485 or (988) 555-2486", "write to jane at example dot com today", "version 3. of 4.0. in 2021", "", None, "9" * 5000, "a" * 5000 + "@"]
    tagger = pii.train_tagger()
    found = pii.find_spans(pa.array(texts, pa.string()), tagger).to_pylist()
    for text, spans in zip(texts, found):
        fixed = [(s["start"], pii.KINDS.index(s["kind"]), s["end"]) for s in spans if s["pattern"]]
        assert [s for s in fixed if s[1] < 2] == plain_patterns(text or "")
    cut = [[(s["kind"], t[s["start"] : s["end"]], s["pattern"]) for s in spans] for t, spans in zip(texts, found)]
    assert cut[2] == [("card", "4111 1111 1111 1111", True)]
    assert cut[3] == [("phone", "+1 (988) 555-2485", True), ("phone", "(988) 555-2486", False)]
    assert cut[4] == [("email", "jane at example dot com", False)] and cut[5:9] == [[], [], [], []]
    clean = docs.select("text", pii.redact("text", tagger).alias("new")).collect()
    assert all(r.text == r.new for r in clean)


def test_personal_data_in_a_text_full_of_it():
    part = "+1 (988) 555-2485 and a@b.co or (988) 555-2486, then 10.0.0.1. "  # made up
    tagger = pii.train_tagger()
    once, often = (pii.find_spans(pa.array(["é " + part * n]), tagger)[0].as_py() for n in (4, 20_000))
    a_part = [s for s in once if 2 + len(part) <= s["start"] < 2 + 2 * len(part)]
    assert len(a_part) == 4
    middle = [s for s in often if 2 + len(part) <= s["start"] < 2 + 19_999 * len(part)]
    assert middle == [{**s, "start": s["start"] + i * len(part), "end": s["end"] + i * len(part)} for i in range(19_998) for s in a_part]


def test_personal_data_of_documents(spark, tmp_path):
    text = "+1 (988) 555-2485 and é a@b.co or 10.0.0.1 and (988) 555-2486"  # made up
    spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in pii.document_personal_data(spark, str(tmp_path)).collect()}
    fixed = "phone:0:17,email:24:30,ip:34:42"
    assert tuple(found[1]) == (1, 1, 1, 0, 1, hashlib.sha256(fixed.encode()).hexdigest(), fixed + ",phone:47:61")
    assert tuple(found[2]) == (2, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")
