"""Personal data in texts: fixed patterns, and a conditional random field for what is written in other ways.

The patterns find e-mail addresses, IP addresses, card numbers and international phone numbers. A linear-chain
conditional random field over word shapes, trained from the small table of labelled lines below, labels every word
by Viterbi decoding and adds what the patterns miss, such as local phone numbers or spelled-out addresses.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.llm.units import Units, by_parts, split_units
from tablework.llm.viterbi import best_labels
from tablework.session import ship_package

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind string, start int, end int, pattern boolean>>"
_SPAN = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("pattern", pa.bool_())]))

_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# a number is only tried from its first digit, as no later start can match if that one doesn't
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

#: An address with words in place of its signs.
_SPELLED = re.compile(r"(?i)[\w.+-]+ *(@|[(\[]at[)\]]| at ) *[\w-]+(( *[(\[]dot[)\]] *| dot |\.)[\w-]+)+")

#: Made-up lines; what stands in brackets after a kind's name is personal data of that kind.
LABELLED_LINES = """
call me at {phone (212) 555-0147} after six
phone: {phone 212-555-0188} or write
tel {phone 020 7946 0958} office hours
my number is {phone (030) 901820-12} thanks
fax {phone 555-0134-22} for orders
ring {phone (415) 555 0199} and ask for help
telephone {phone 01 42 68 53 00} in paris
mobile {phone 0171 5550 123} in the evening
the office {phone (988) 555-2485} is open
write to {email jane at example dot com} for details
mail {email bob.lee at mail dot example dot org} today
contact {email info[at]example.com} with questions
email {email sales (at) example (dot) net} now
reach {email jo@example.com} any time
ask {email amy[at]example.net} about it
and {email tom(at)mail.example.com} as well
send it to {email a.b@mail.example.org} please
server {ip 10.0.0.1} is down
from {ip 192.168.4.20} at noon
host {ip 10[.]20[.]30[.]40} was blocked
card {card 4111 1111 1111 1111} expires soon
pay with {card 5500-0000-0000-0004} online
visa {card 4012888888881881} was charged
number {card 378282246310005} on file
licensed under version 2.0 of the terms
version 3. of the work
released in 2019 and again in 2021
we sold 1500 books at 12.50 each
the meeting at noon dot the i
look at the dot on the map
he was at home and she was at work
born on 12-05-1987 in a small town
from 10 to 12 people at least
page 212 of 555 in the book
order 20210455 was sent on 2021-04-05
pages 12-18 and 20-25 are missing
it costs 1,299.00 or 1 299 in total
chapter 4.2.1 and section 10.3 explain it
the score was 3-2 at half time
at. at. at. at. dot. dot. dot. the the the
at 10 30 the train leaves from track 4
token 1eb9c654e721b4f812088970e66a6345 is secret
key AKIA2345 was found
a table with 12 34 56 and 78 as values
in 1914 1918 1939 and 1945 there was war
see the map (1) and the list (2) below
the room is 12 by 14 feet
plain words follow each other here and there
this line has no data of any kind at all
the dog sat at the door and looked
isbn 978-3-16-148410-0 is a book
temperatures of 20 21 22 and 19 degrees
call the function at 0x1234 with two values
"""

#: Words that hint at what follows or precedes them, group by group.
CUES = (
    "tel|phone|telephone|mobile|fax|call|ring|number", "mail|email|write|contact|send|reach|to", "card|visa|pay", "server|host|from|ip",
    "com|org|net|edu|io|de|fr|es|uk", "page|pages|order|version|chapter|isbn|token|key|born|room", "at", "dot",
)

#: What a word may look like; a word's features are those that match, and a neighbour's count as well.
SHAPES = tuple(map(re.compile, (
    r"\A[^\W\d]", r"@", r"\d", r"\A\D*\d{1,2}\D*\Z", r"\A\D*\d{3}\D*\Z", r"\A\D*\d{4}\D*\Z", r"\A\D*\d{5,6}\D*\Z",
    r"\A\D*\d{7,13}\D*\Z", r"\A\D*\d{14,19}\D*\Z", r"\A\+", r"\A\(\d+\)\W*\Z", r"\A\d{2,4}-\d{3,4}\W*\Z", r"\A\d{3,4}-\d{3,4}-\d{2,4}\W*\Z",
    r"\A\d+(\W*\.\W*\d+){3}\W*\Z", r"\A\d{4}-\d{4}-\d{4}-\d{4}\W*\Z", r"(?i)\w[(\[]at[)\]]\w+\.\w", r"\w\.[^\W\d]", r"\A[(\[]",
    r"[^\W\d]\W*\d|\d\W*[^\W\d]", r"\A0\d", *(rf"(?i)\A\W*({words})\W*\Z" for words in CUES),
)))
#: Words that have the first of these features only.
_PLAIN, _CUE = r"^\s*\pL+[.,;:!?]*\s*$", rf"(?i)^\s*({'|'.join(CUES)})[.,;:!?]*\s*$"


def word_features(word: str) -> np.ndarray:
    return np.array([1, *(bool(shape.search(word)) for shape in SHAPES)], float)


@dataclass
class ShapeTagger:
    """Weights of a conditional random field: of a word's own features, its neighbours' and label changes."""

    own: np.ndarray
    before: np.ndarray
    after: np.ndarray
    steps: np.ndarray

    def scores(self, kinds: np.ndarray, features: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Label scores of words, of which ``kinds`` gives the row in ``features``."""
        own, before, after = (features @ w for w in (self.own, self.before, self.after))
        scores = own[kinds]
        begins = np.zeros(len(kinds) + 1, bool)
        begins[firsts] = True
        inner = np.flatnonzero(~begins[1:-1]) + 1
        # most words are plain, so only others' effects on their neighbours are added one by one
        scores += before[0] + after[0]
        edge = np.flatnonzero(begins[:-1])
        scores[edge] -= before[0]
        scores[np.flatnonzero(begins[1:])] -= after[0]
        shown = inner[kinds[inner - 1] > 0]
        scores[shown] += before[kinds[shown - 1]] - before[0]
        shown = inner[kinds[inner] > 0]
        scores[shown - 1] += after[kinds[shown]] - after[0]
        return scores


def _sum_exp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def train_tagger(lines: str = LABELLED_LINES, rounds: int = 250, rate: float = 0.3, decay: float = 0.002) -> ShapeTagger:
    """Fit the weights by gradient ascent on the likelihood of the labelled lines."""
    texts, labels = [], []
    for line in filter(None, map(str.strip, lines.splitlines())):
        words, tags = [], []
        for kind, inside, outside in re.findall(r"\{(\w+) ([^}]*)\}|(\S+)", line):
            new = inside.split() if kind else [outside]
            words += new
            tags += [1 + KINDS.index(kind) if kind else 0] * len(new)
        texts.append(words)
        labels.append(tags)
    n, longest, k = len(texts), max(map(len, texts)), 1 + len(KINDS)
    x = np.zeros((n, longest + 2, 1 + len(SHAPES)))
    y, real = np.zeros((n, longest), int), np.zeros((n, longest), bool)
    for i, (words, tags) in enumerate(zip(texts, labels)):
        x[i, 1 : len(words) + 1] = [word_features(w) for w in words]
        y[i, : len(tags)], real[i, : len(tags)] = tags, True
    x = np.concatenate([x[:, 1:-1], x[:, :-2], x[:, 2:]], 2)
    weights, steps = np.zeros((x.shape[2], k)), np.zeros((k, k))
    truth = np.eye(k)[y] * real[..., None]
    pairs = real[:, 1:, None, None]
    true_steps = (truth[:, :-1, :, None] * truth[:, 1:, None, :]).sum((0, 1))
    speed, step_speed = np.zeros_like(weights), np.zeros_like(steps)
    for _ in range(rounds):
        scores = x @ weights * real[..., None]
        ahead, behind = scores.copy(), np.zeros_like(scores)
        for t in range(1, longest):
            new = _sum_exp(ahead[:, t - 1, :, None] + steps, 1) + scores[:, t]
            ahead[:, t] = np.where(real[:, t, None], new, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            new = _sum_exp(steps + (scores[:, t + 1] + behind[:, t + 1])[:, None], 2)
            behind[:, t] = np.where(real[:, t + 1, None], new, 0)
        total = _sum_exp(ahead[:, -1], 1)[:, None, None]
        likely = np.exp(ahead + behind - total) * real[..., None]
        both = np.exp(ahead[:, :-1, :, None] + steps + (scores + behind)[:, 1:, None] - total[..., None]) * pairs
        speed = 0.9 * speed + np.einsum("ntf,ntk->fk", x, truth - likely) / n - decay * weights
        step_speed = 0.9 * step_speed + (true_steps - both.sum((0, 1))) / n - decay * steps
        weights, steps = weights + rate * speed, steps + rate * step_speed
    return ShapeTagger(*np.split(weights, 3), steps)


def _luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str):
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            last = domain.end()
            yield start, last
        at = text.find("@", max(at + 1, last))


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, place in ``KINDS`` and end of what the fixed patterns find, in that order."""
    found = [(a, 0, b) for a, b in _emails(text)]
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in m.group().split("."))]
    found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if 14 <= len(d := _digits(m.group())) <= 19 and _luhn(d)]
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m.group())) <= 15]
    return sorted(found)


def _plausible(kind: int, text: str) -> bool:
    digits = _digits(text)
    if kind == 0:
        return _SPELLED.fullmatch(text) is not None
    if kind == 1:
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and all(len(p) <= 3 and int(p) <= 255 for p in parts)
    if kind == 2:
        return 14 <= len(digits) <= 19 and _luhn(digits)
    return 7 <= len(digits) <= 15 and not re.search(r"[^\W\d]", text)


def _tagged(units: Units, tagger: ShapeTagger) -> list[tuple[int, int, int, int]]:
    """Text, label, start and end (in characters) of each run of words that the tagger takes for personal data."""
    # plain words look alike to the tagger
    looks, kinds = [word_features("word")], np.zeros(len(units.words), np.int32)
    special = pc.or_(pc.invert(pc.match_substring_regex(units.words, _PLAIN)), pc.match_substring_regex(units.words, _CUE))
    at, seen = np.flatnonzero(special.to_numpy(zero_copy_only=False)), {}
    for i, word in zip(at.tolist(), units.words.take(pa.array(at)).to_pylist()):
        look = word_features(word.strip())
        if (key := look.tobytes()) not in seen:
            seen[key] = len(looks)
            looks.append(look)
        kinds[i] = seen[key]
    looks, chars = np.array(looks), pc.utf8_length(units.words).to_numpy(zero_copy_only=False)
    found, n = [], len(units.firsts) - 1
    first = 0
    while first < n:  # in slices of texts, which bounds the memory
        last = max(first + 1, int(np.searchsorted(units.firsts, units.firsts[first] + (1 << 21), "right")) - 1)
        firsts = units.firsts[first : last + 1] - units.firsts[first]
        codes = units.codes[units.firsts[first] : units.firsts[last]]
        labels = best_labels(tagger.scores(kinds[codes], looks, firsts).astype(np.float32) if len(codes) else np.zeros((0, 1)), firsts, tagger.steps)
        hits = np.flatnonzero(labels)
        texts = np.searchsorted(firsts, hits, "right") - 1
        new = np.ones(len(hits), bool)
        new[1:] = (np.diff(hits) > 1) | (labels[hits[1:]] != labels[hits[:-1]]) | (np.diff(texts) > 0)
        opens = np.flatnonzero(new)
        ends = np.concatenate([[0], np.cumsum(chars[codes], dtype=np.int64)])  # characters before each word
        for a, b in zip(opens.tolist(), [*opens[1:].tolist(), len(hits)]):
            begin, end = hits[a], hits[b - 1] + 1
            base = ends[firsts[texts[a]]]
            found.append((first + int(texts[a]), int(labels[begin]) - 1, int(ends[begin] - base), int(ends[end] - base)))
        first = last
    return found


def find_spans(texts: pa.Array, tagger: ShapeTagger) -> pa.Array:
    """The personal data of every text, as ``SPANS``."""
    return by_parts(lambda part: _find_spans(part, tagger), texts)


def _find_spans(texts: pa.Array, tagger: ShapeTagger) -> pa.Array:
    units, strings = split_units(texts), [t or "" for t in texts.to_pylist()]
    spans = [[(a, k, b, True) for a, k, b in pattern_spans(t)] for t in strings]
    # where the patterns' spans start, in order, and the farthest end up to each; tagged words never overlap each other
    starts = [[a for a, *_ in found] for found in spans]
    reached = [list(accumulate((b for _, _, b, _ in found), max)) for found in spans]
    for text, kind, start, end in _tagged(units, tagger):
        held = strings[text][start:end]
        start += len(held) - len(held.lstrip(" \t\r\n.,;:!?\"'"))
        end -= len(held) - len(held.rstrip(" \t\r\n.,;:!?\"'"))
        before = bisect_left(starts[text], end)
        if start < end and (not before or reached[text][before - 1] <= start) and _plausible(kind, strings[text][start:end]):
            spans[text].append((start, kind, end, False))
    return pa.array([[{"kind": KINDS[k], "start": a, "end": b, "pattern": p} for a, k, b, p in sorted(found)] for found in spans], _SPAN)


def personal_data(text: str | Column, tagger: ShapeTagger) -> Column:
    """Personal data in a text: kind, start and end (code points, end exclusive), and whether a fixed pattern found it.

    Spans are in order of their start, then of ``KINDS``. Those of different kinds may overlap if patterns found them; what
    the tagger adds overlaps nothing. A null or empty text has none.
    """
    return F.arrow_udf(lambda texts: find_spans(texts, tagger), SPANS)(F.col(text) if isinstance(text, str) else text)


def redact(text: str | Column, tagger: ShapeTagger) -> Column:
    """The text with personal data replaced by its kind in angle brackets, such as ``<email>``; null stays null."""

    def of(texts: pa.Array) -> pa.Array:
        out = []
        for text, spans in zip(texts.to_pylist(), find_spans(texts, tagger).to_pylist()):
            parts, last = [], 0
            for span in spans:
                if span["start"] >= last:
                    parts += [text[last : span["start"]], f"<{span['kind']}>"]
                last = max(last, span["end"])
            out.append("".join([*parts, text[last:]]) if spans else text)
        return pa.array(out, pa.string())

    return F.arrow_udf(of, "string")(F.col(text) if isinstance(text, str) else text)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what the fixed patterns find, and all spans."""
    ship_package(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    # a frame of its own, so that the spans are found once for all columns that use them
    found = docs.select("doc_id", F.explode(F.array(personal_data("text", train_tagger()))).alias("spans"))
    fixed = F.filter("spans", lambda s: s["pattern"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = F.transform(fixed, lambda s: s["kind"])
    counts = [(F.size(of_kind) - F.size(F.array_remove(of_kind, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
