"""Byte-level BPE encoding and decoding by speculation and verification.

Greedy longest matches propose the tokens of every distinct word. A proposal is the exact encoding if every
pair of neighbours is compatible, that is, if encoding the two tokens' joint bytes gives the same two tokens;
this is tested for all distinct pairs at once. Only words with an incompatible pair are merged step by step.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from tablework.llm.units import by_parts, gather, split_units
from tablework.session import ship_package

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Beyond these characters, libraries differ in which code points they know as letters.
_NEWER = regex.compile("[՘-\U0010ffff]")
_NEVER = 1 << 40


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files: printable Latin-1 for itself, others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairEncoder:
    """A byte-level BPE vocabulary in the JSON format of the tokenizers library."""

    def __init__(self, content: str):
        spec = json.loads(content)
        alphabet = byte_alphabet()
        names = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.size = 1 + max([*names.values(), *self.special.values()])
        self.bytes = np.full(self.size, b"", object)
        for name, i in names.items():
            self.bytes[i] = bytes(alphabet[c] for c in name) if name not in self.special else name.encode()
        for name, i in self.special.items():
            self.bytes[i] = name.encode()
        self.of_byte = [names.get(c) for c, _ in sorted(alphabet.items(), key=lambda x: x[1])]
        self.ranks, self.merged = {}, []
        # how each token comes about: its parts and the rank of their merge
        self.left, self.right = np.full((2, self.size), -1, np.int64)
        self.made = np.full(self.size, -1, np.int64)
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            self.ranks[names[a], names[b]] = rank
            self.merged.append(whole := names[a + b])
            if self.made[whole] < 0:
                self.left[whole], self.right[whole], self.made[whole] = names[a], names[b], rank
        codes = np.array([a * self.size + b for a, b in self.ranks] or [-1])
        order = np.argsort(codes)
        self.codes, self.code_ranks = codes[order], np.array([*self.ranks.values()] or [_NEVER])[order]
        # tokens that are the encoding of their own bytes, the only ones that a proposal may hold
        self.known = {t: i for i in names.values() if (t := self.bytes[i]) and names.get(t.decode("utf-8", "ignore")) not in self.special.values() and self.merge(t) == [i]}
        # the longest token by its first four bytes
        self.reach = {}
        for token in self.known:
            self.reach[token[:4]] = max(self.reach.get(token[:4], 0), len(token))
        special = "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
        self.split_special = regex.compile(f"({special})") if special else None
        self.letters = alphabet

    def merge(self, word: bytes) -> list[int]:
        """The exact encoding: merge the neighbours of lowest rank, the leftmost first, until none can be."""
        ids = [self.of_byte[b] for b in word]
        if len(ids) > 100:
            return self._merge_long(ids)
        get, merged = self.ranks.get, self.merged
        ranks = [get(p, _NEVER) for p in zip(ids, ids[1:])]
        while ranks and (low := min(ranks)) < _NEVER:
            i = ranks.index(low)
            ids[i : i + 2] = [merged[low]]
            del ranks[i]
            if i:
                ranks[i - 1] = get((ids[i - 1], ids[i]), _NEVER)
            if i < len(ranks):
                ranks[i] = get((ids[i], ids[i + 1]), _NEVER)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same with a queue of candidate merges, in proportion to the length."""
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        queue = [(r, i, a, b) for i, (a, b) in enumerate(zip(ids, ids[1:])) if (r := self.ranks.get((a, b))) is not None]
        heapq.heapify(queue)
        while queue:
            rank, i, a, b = heapq.heappop(queue)
            j = after[i]
            if j < 0 or ids[i] != a or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = self.merged[rank], -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for x in (before[i], i):
                if x >= 0 and after[x] >= 0 and (r := self.ranks.get((ids[x], ids[after[x]]))) is not None:
                    heapq.heappush(queue, (r, x, ids[x], ids[after[x]]))
        return [x for x in ids if x >= 0]

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the joint bytes of tokens ``a[i]`` and ``b[i]`` are encoded as these two.

        They aren't if a part at the end of the first token merges with a part at the start of the second
        before either is merged within its own token. The parts are walked back in time, latest merge first.
        """
        fine = np.ones(len(a), bool)
        at, x, y = np.arange(len(a)), a.copy(), b.copy()
        x_until, y_until = np.full((2, len(a)), _NEVER)
        while len(at):
            code = x * self.size + y
            place = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
            rank = np.where(self.codes[place] == code, self.code_ranks[place], _NEVER)
            merges = (rank < x_until) & (rank <= y_until) & (rank < _NEVER)
            fine[at[merges]] = False
            going = ~merges & ((self.made[x] >= 0) | (self.made[y] >= 0))
            at, x, y, x_until, y_until = (v[going] for v in (at, x, y, x_until, y_until))
            first = self.made[x] > self.made[y]
            x_until, y_until = np.where(first, self.made[x], x_until), np.where(first, y_until, self.made[y])
            x, y = np.where(first, self.right[x], x), np.where(first, y, self.left[y])
        return fine

    def _propose(self, words: list[bytes | int]) -> tuple[np.ndarray, np.ndarray]:
        known, reach, ids, firsts = self.known, self.reach.get, [], [0]
        for word in words:
            if word in known:
                ids.append(known[word])
            elif isinstance(word, int):
                ids.append(word)
            else:
                i, n = 0, len(word)
                while i < n:
                    j = min(n, i + reach(word[i : i + 4], 3))
                    while (token := known.get(word[i:j])) is None:
                        j -= 1
                    ids.append(token)
                    i = j
            firsts.append(len(ids))
        return np.array(ids, np.int64), np.array(firsts)

    def encode_words(self, words: list[bytes | int]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and where each word's begin. A number stands for itself."""
        ids, firsts = self._propose(words)
        inner = np.ones(len(ids), bool)
        inner[firsts[:-1]] = False
        at = np.flatnonzero(inner)
        pairs, which = np.unique(ids[at - 1] * self.size + ids[at], return_inverse=True)
        wrong = np.unique(np.searchsorted(firsts, at[~self.compatible(pairs // self.size, pairs % self.size)[which]], "right") - 1)
        if len(wrong):
            exact = [self.merge(words[i]) for i in wrong]
            sizes = np.diff(firsts)
            other = np.repeat(np.isin(np.arange(len(words)), wrong), sizes)
            sizes[wrong] = [len(x) for x in exact]
            renewed = np.zeros(len(words), bool)
            renewed[wrong] = True
            kept, ids = ids[~other], np.empty(sizes.sum(), np.int64)
            into = np.repeat(renewed, sizes)
            ids[into], ids[~into] = [t for x in exact for t in x], kept
            firsts = np.concatenate([[0], np.cumsum(sizes)])
        return ids, firsts

    def _words(self, unit: str) -> list[bytes | int]:
        if self.split_special and "<" in unit and len(parts := self.split_special.split(unit)) > 1:
            return [w for i, p in enumerate(parts) for w in ([self.special[p]] if i % 2 else self._words(p) if p else [])]
        if _NEWER.search(unit):
            split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str(unit)
            return [bytes(self.letters[c] for c in w) for w, _ in split]
        return [w.encode() for w in WORDS.findall(unit)]

    def encode(self, texts: pa.Array, part_bytes: int = 1 << 24) -> pa.ListArray:
        """The token ids of every text; none for a null one. Smaller parts take less memory and more time."""
        return by_parts(self._encode, texts, part_bytes)

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        units = split_units(texts)
        words, first_word = [], [0]
        for unit in units.words.to_pylist():
            words += self._words(unit)
            first_word.append(len(words))
        ids, firsts = self.encode_words(words)
        firsts = firsts[first_word]
        sizes = np.diff(firsts)
        ends = np.concatenate([[0], np.cumsum(sizes[units.codes])])
        out, step = np.empty(ends[-1], np.int32), 1 << 18
        for i in range(0, len(units.codes), step):
            codes = units.codes[i : i + step]
            out[ends[i] : ends[i + len(codes)]] = gather(ids, firsts, codes)[0]
        return pa.ListArray.from_arrays(pa.array(ends[units.firsts].astype(np.int32)), pa.array(out))

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """The text of every list of ids; bytes that aren't UTF-8 become replacement characters."""
        flat, bounds = ids.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum([len(x) if x.is_valid else 0 for x in ids])]).astype(int)
        return pa.array([b"".join(self.bytes[flat[a:b]]).decode("utf-8", "replace") for a, b in zip(bounds, bounds[1:])], pa.string())


@lru_cache(2)
def encoder_of(content: str) -> BytePairEncoder:
    """The encoder of a vocabulary file's content, kept for the next batch."""
    return BytePairEncoder(content)


def encode(text: str | Column, vocabulary: str) -> Column:
    """The token ids (array of int) of a text; ``vocabulary`` is the content of the vocabulary file."""
    return F.arrow_udf(lambda texts: encoder_of(vocabulary).encode(texts, 1 << 22), "array<int>")(F.col(text) if isinstance(text, str) else text)


def decode(ids: str | Column, vocabulary: str) -> Column:
    """The text of an array of token ids."""
    return F.arrow_udf(lambda lists: encoder_of(vocabulary).decode(lists), "string")(F.col(ids) if isinstance(ids, str) else ids)


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """The content of a vocabulary file; the folder defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document: the number of tokens, and digests of the ids and of the decoded text."""
    ship_package(spark)
    vocabulary = read_vocabulary("byte_bpe_50k.json")

    def digest(texts: pa.Array) -> pa.Array:
        encoder = encoder_of(vocabulary)
        ids = encoder.encode(texts)
        flat, bounds = ids.flatten().to_numpy().astype("<u4"), ids.offsets.to_numpy()
        return pa.StructArray.from_arrays([
            pa.array(np.diff(bounds).astype(np.int64)),
            pa.array([hashlib.sha256(flat[a:b]).hexdigest() for a, b in zip(bounds, bounds[1:])], pa.string()),
            pa.array([hashlib.sha256(t.as_py().encode()).hexdigest() for t in encoder.decode(ids)], pa.string()),
        ], ["n_tokens", "ids_sha256", "decoded_sha256"])

    digests = F.arrow_udf(digest, "struct<n_tokens long, ids_sha256 string, decoded_sha256 string>")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return docs.select("doc_id", digests("text").alias("found")).select("doc_id", "found.*")
