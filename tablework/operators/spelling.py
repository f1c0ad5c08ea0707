"""Close spellings: pairs of texts at most a few edits apart, without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _piece(text: Column, length: Column, i: Column, pieces: int, shift: Column) -> Column:
    """Piece ``i`` of a text of ``length`` characters, as ``text`` holds it ``shift`` places later."""
    start = F.floor(length * i / pieces)
    size = F.floor(length * (i + 1) / pieces) - start
    at = start + shift
    inside = (at >= 0) & (at + size <= F.char_length(text))
    return F.when(inside, F.struct(length.alias("length"), i.alias("i"),
                                   text.substr((at + 1).cast("int"), size.cast("int")).alias("piece")))


def close_spellings(texts: DataFrame, names: DataFrame, text: str, name: str, group: str,
                    max_edits: int = 2) -> DataFrame:
    """Pairs of ``text`` and ``name`` within ``group`` that are at most ``max_edits`` edits apart.

    An edit inserts, deletes or replaces one character. A name is cut into one piece more than the
    edits allowed, so at least one piece is untouched and stands in the text, moved by at most
    ``max_edits`` places. Only texts and names that share such a piece are compared. Returns both
    sides' columns and ``edits``. The sides share no column but ``group``.
    """
    pieces = max_edits + 1
    every = F.sequence(F.lit(0), F.lit(max_edits))
    length = F.char_length(name)
    cut = F.transform(every, lambda i: _piece(F.col(name), length, i, pieces, F.lit(0)))

    own = F.char_length(text)
    lengths = F.sequence(F.greatest(own - max_edits, F.lit(0)), own + max_edits)
    shifts = F.sequence(F.lit(-max_edits), F.lit(max_edits))
    found = F.flatten(F.transform(lengths, lambda n: F.flatten(F.transform(
        every, lambda i: F.transform(shifts, lambda s: _piece(F.col(text), n, i, pieces, s))))))

    left = texts.withColumn("_key", F.explode(F.array_distinct(F.array_compact(found))))
    right = names.withColumn("_key", F.explode(cut))
    edits = F.levenshtein(text, name, max_edits)
    pairs = left.join(right, [group, "_key"]).withColumn("edits", edits).where(F.col("edits") >= 0)
    return pairs.drop("_key").distinct()
