"""Files of token ids for training: ids by rank of frequency, in one to four bytes each.

The most frequent ids get the smallest ranks and so the fewest bytes. The lengths of four ranks share a control byte,
kept apart from the data bytes, so that numpy decodes a whole file by table lookup. A file holds::

    magic, rows, ids, ranks       8 bytes and three unsigned 64-bit integers
    id of each rank               unsigned 32-bit
    key of each row               signed 64-bit
    1 where a row has a key       unsigned 8-bit
    ids of each row               unsigned 32-bit
    control bytes                 one for every four ids
    data bytes

All numbers are little-endian. Files in the order of their names hold the rows by key.
"""

from __future__ import annotations

import os
import zlib
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablework.llm.bpe import byte_alphabet, read_vocabulary
from tablework.llm.units import gather, split_units
from tablework.session import ensure_checkpoint_dir, run_dir, ship_package, store_file

MAGIC = b"RANKIDS1"
IDS_PER_FILE = 1 << 22
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + np.uint8(1)


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    ranks = ranks.astype("<u4")
    more = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    fours = np.zeros(-len(ranks) % 4 + len(ranks), np.uint8)
    fours[: len(ranks)] = more
    control = (fours.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    return control.tobytes(), ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= more[:, None]].tobytes()


def unpack(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` numbers that ``pack`` stored."""
    lengths = _LENGTHS[control].ravel()[:count]
    ends = np.cumsum(lengths, dtype=np.int64)
    values = np.zeros(count, np.uint32)
    for byte in range(4):
        has = np.flatnonzero(lengths > byte)
        values[has] |= data[ends[has] - lengths[has] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return values


def build_file(keys: list[int | None], sizes: np.ndarray, ids: np.ndarray, by_rank: np.ndarray) -> bytes:
    ranks = np.zeros(int(by_rank.max(initial=0)) + 1, np.uint32)
    ranks[by_rank] = np.arange(len(by_rank))
    head = np.array([len(keys), len(ids), len(by_rank)], "<u8").tobytes()
    known = np.array([k is not None for k in keys], np.uint8)
    return b"".join([
        MAGIC, head, by_rank.astype("<u4").tobytes(), np.array([k or 0 for k in keys], "<i8").tobytes(), known.tobytes(),
        sizes.astype("<u4").tobytes(), *pack(ranks[ids])])


def parse_file(content: bytes) -> tuple[list[int | None], np.ndarray, np.ndarray]:
    """Keys, numbers of ids, and all ids of a file's rows."""
    if content[:8] != MAGIC:
        raise ValueError("not a file of token ids")
    rows, count, table = np.frombuffer(content, "<u8", 3, 8).astype(int)
    at, parts = 32, []
    for kind, n in (("<u4", table), ("<i8", rows), ("u1", rows), ("<u4", rows), ("u1", -(-count // 4))):
        parts.append(np.frombuffer(content, kind, n, at))
        at += parts[-1].nbytes
    by_rank, keys, known, sizes, control = parts
    ids = by_rank[unpack(control, np.frombuffer(content, np.uint8, offset=at), count)] if count else np.zeros(0, np.uint32)
    return [k if has else None for k, has in zip(keys.tolist(), known)], sizes, ids


#: Units of Latin letters and ASCII signs are their own normal form, and ``_PARTS`` splits them as the vocabulary does.
_LATIN = "^[\x20-;=-~¡-įı-˿]+$"
_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
REMEMBERED_WORDS = 1_000_000


class WordTokenizer:
    """A vocabulary of the tokenizers library for lower-case words, whose tokens never cross white space.

    Each distinct word of a batch is encoded once; the first ``REMEMBERED_WORDS`` are kept for later batches.
    """

    def __init__(self, content: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # every core has a task of its own
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenize = self.tokenizer.model.tokenize
        self.letters = {b: c for c, b in byte_alphabet().items()}
        self.words, self.ids, self.firsts = pa.array([], pa.string()), np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _encode_part(self, part: str) -> bytes:
        if not part.isascii():
            part = part.encode().decode("latin-1").translate(self.letters)
        return array("i", [t.id for t in self.tokenize(part)]).tobytes()

    def _encode_new(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        latin = pc.match_substring_regex(words, _LATIN)
        known, found = {}, []  # ids are held as bytes, which take less memory than lists
        others = iter(self.tokenizer.encode_batch_fast(words.filter(pc.invert(latin)).to_pylist(), add_special_tokens=False))
        for word, simple in zip(pc.ascii_trim_whitespace(pc.utf8_lower(words)).to_pylist(), latin.to_pylist()):
            if not simple:
                found.append(array("i", next(others).ids).tobytes())
            elif word.isalpha():
                found.append(self._encode_part(word))
            else:
                parts = _PARTS.findall(word)
                for part in parts:
                    if part not in known:
                        known[part] = self._encode_part(part)
                found.append(b"".join([known[part] for part in parts]))
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        return np.frombuffer(b"".join(found), np.int32), np.concatenate([[0], np.cumsum(sizes)])

    def encode_words(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and where each word's begin."""
        at = pc.index_in(words, value_set=self.words)
        new = words.filter(at.is_null())
        ids, firsts = self._encode_new(new)
        where = at.fill_null(0).to_numpy().astype(np.int64)
        where[at.is_null().to_numpy(zero_copy_only=False)] = len(self.words) + np.arange(len(new))
        ids, firsts = np.concatenate([self.ids, ids]), np.concatenate([self.firsts, self.firsts[-1] + firsts[1:]])
        if kept := min(len(new), REMEMBERED_WORDS - len(self.words)):
            self.words = pa.concat_arrays([self.words, new.slice(0, kept)])
            self.ids, self.firsts = ids[: firsts[len(self.words)]].copy(), firsts[: len(self.words) + 1].copy()
        return gather(ids, firsts, where)


@lru_cache(2)
def tokenizer_of(content: str) -> WordTokenizer:
    return WordTokenizer(content)


def encode_texts(texts: DataFrame, vocabulary: str, folder: str, end_id: int) -> tuple[DataFrame, str]:
    """Encode ``text`` of each ``key`` once and write the ids to ``folder``; returns the written table and its number type.

    ``ids`` holds the ids of a text and ``end_id``; ``hash`` orders rows with equal keys.
    """
    kind = "<u2" if Tokenizer.from_str(vocabulary).get_vocab_size() <= 1 << 16 else "<u4"

    def encode(batches):
        for batch in batches:
            units = split_units(batch["text"])
            ids, firsts = tokenizer_of(vocabulary).encode_words(units.words)
            ids, end = ids.astype(kind), np.array([end_id], kind).tobytes()
            each = [gather(ids, firsts, units.codes[a:b])[0].tobytes() + end for a, b in zip(units.firsts, units.firsts[1:])]
            yield pa.RecordBatch.from_arrays([batch["key"], batch["hash"], pa.array(each, pa.binary())], ["key", "hash", "ids"])

    texts.mapInArrow(encode, "key long, hash long, ids binary").write.option("compression", "zstd").parquet(folder)
    return texts.sparkSession.read.parquet(folder), kind


def id_counts(encoded: DataFrame, kind: str) -> DataFrame:
    """``id`` and ``n``: how often each token id occurs in all rows."""

    def count(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            new = np.bincount(np.frombuffer(b"".join(batch["ids"].to_pylist()), kind), minlength=len(total))
            new[: len(total)] += total
            total = new
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["id", "n"])

    return encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(docs: DataFrame, vocabulary: str, folder: str, key: str = "doc_id", text: str = "text", end_id: int = 2) -> DataFrame:
    """Encode whole texts, end each with ``end_id``, and write all ids to ``folder`` in the order of the keys.

    ``key`` is an integer; rows without one come first, rows with equal keys are ordered by a hash of their text, and a null
    text is an empty one. The ids are first written in the order of the input, to a folder within. Returns ``name``, ``rows``, ``ids`` and ``start`` (ids in earlier files) of every file. A task that
    is run again writes the same files under the same names.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    rows = docs.select(F.col(key).cast("long").alias("key"), F.xxhash64(text).alias("hash"), F.col(text).alias("text"))
    encoded, kind = encode_texts(rows, vocabulary, f"{folder}/encoded", end_id)
    counts = id_counts(encoded, kind).orderBy(F.desc("n"), "id").toPandas()["id"]
    by_rank = counts.to_numpy(np.int64)  # at most one for each id of the vocabulary
    
    def write(batches):
        part, chunk = TaskContext.get().partitionId(), 0
        keys, sizes, ids, held = [], [], [], 0

        def flush():
            nonlocal keys, sizes, ids, held, chunk
            name = f"part-{part:06d}-{chunk:06d}.ids"
            store_file(folder, name, build_file(keys, np.array(sizes), np.concatenate(ids), by_rank))
            done = pa.RecordBatch.from_pydict({"name": [name], "rows": [len(keys)], "ids": [held]})
            keys, sizes, ids, held, chunk = [], [], [], 0, chunk + 1
            return done

        for batch in batches:
            for name, some in zip(batch["key"].to_pylist(), batch["ids"]):
                some = np.frombuffer(some.as_buffer(), kind)
                keys.append(name)
                sizes.append(len(some))
                ids.append(some)
                held += len(some)
                if held >= IDS_PER_FILE:
                    yield flush()
        if keys:
            yield flush()

    ordered = encoded.repartitionByRange("key", "hash").sortWithinPartitions("key", "hash")
    written = ordered.select("key", "ids").mapInArrow(write, "name string, rows long, ids long").checkpoint()
    earlier = Window.orderBy("name").rowsBetween(Window.unboundedPreceding, -1)  # one row a file
    return written.withColumn("start", F.coalesce(F.sum("ids").over(earlier), F.lit(0)))


def read_token_files(spark: SparkSession, folder: str, files: DataFrame, summarise, schema: str) -> DataFrame:
    """Read files back: ``summarise(keys, starts, sizes, ids)`` gives the columns of ``schema`` for a file's rows."""
    contents = spark.read.format("binaryFile").option("pathGlobFilter", "*.ids").load(folder)
    named = contents.select(F.element_at(F.split("path", "/"), -1).alias("name"), "content").join(F.broadcast(files.select("name", "start")), "name")

    def read(batches):
        for batch in batches:
            for content, start in zip(batch["content"], batch["start"].to_pylist()):
                keys, sizes, ids = parse_file(content.as_py())
                yield pa.RecordBatch.from_pydict(summarise(keys, start + np.cumsum(sizes, dtype=np.int64) - sizes.astype(np.int64), sizes, ids))

    return named.select("content", "start").mapInArrow(read, schema)


def token_rows(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """``key`` and ``ids`` (array of int) of every row in the files."""
    return read_token_files(spark, folder, files, lambda keys, starts, sizes, ids: {
        "key": pa.array(keys, pa.int64()),
        "ids": pa.ListArray.from_arrays(pa.array([0, *np.cumsum(sizes).tolist()], pa.int32()), pa.array(ids.astype(np.int32)))},
        "key long, ids array<int>")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all documents to files, and report from these where each document lies and its checksum."""
    folder = run_dir(spark, "token_files")
    files = write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), read_vocabulary("word_bpe_49k.json"), folder)

    def describe(keys, starts, sizes, ids):
        ids, ends = ids.astype("<u4"), [0, *np.cumsum(sizes).tolist()]
        return {"doc_id": pa.array(keys, pa.int64()), "start": pa.array(starts.astype(np.int64)), "n_tokens": pa.array(sizes.astype(np.int64)),
                "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())}

    return read_token_files(spark, folder, files, describe, "doc_id long, start long, n_tokens long, ids_crc32 long")
