"""Text normalisation for matching names written in different ways."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql import types as T
from pyspark.sql.types import StringType


@pandas_udf(StringType())
def _strip_accents(s: pd.Series) -> pd.Series:
    def fold(v):
        if v is None:
            return None
        decomposed = unicodedata.normalize("NFKD", v)
        return "".join(ch for ch in decomposed if not unicodedata.combining(ch))

    return s.map(fold)


def normalize_text(col: Column | str) -> Column:
    """Fold accents (NFKD, combining marks removed), lower-case, trim and collapse spaces.

    Spark has no Unicode decomposition built in, so only the accent folding runs as an
    Arrow-batched pandas function; case and spacing stay JVM-side.
    """
    c = F.col(col) if isinstance(col, str) else col
    folded = F.lower(_strip_accents(c))
    return F.trim(F.regexp_replace(folded, r"\s+", " "))


def with_normalized(df, columns: dict[str, str]):
    """Add columns holding :func:`normalize_text` of source columns, in one Python pass.

    ``columns`` maps each new column to its source column. The accents of all sources are
    folded by one Arrow-batched function returning a struct, which is kept as a column so the
    function runs once per row however many fields are read from it.
    """
    fields = [f"c{i}" for i in range(len(columns))]
    schema = T.StructType([T.StructField(f, T.StringType()) for f in fields])

    def fold(v):
        if v is None:
            return None
        decomposed = unicodedata.normalize("NFKD", v)
        return "".join(ch for ch in decomposed if not unicodedata.combining(ch))

    @pandas_udf(schema)
    def fold_all(*series: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({f: s.map(fold) for f, s in zip(fields, series)})

    folded = df.withColumn("_folded", fold_all(*[F.col(c) for c in columns.values()]))
    tidy = {
        out: F.trim(F.regexp_replace(F.lower(F.col("_folded")[f]), r"\s+", " "))
        for out, f in zip(columns, fields)
    }
    return folded.withColumns(tidy).drop("_folded")


def strip_brackets(col: Column | str) -> Column:
    """Remove square brackets: ``'x [k]'`` gives ``'x k'``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"[\[\]]", "")
