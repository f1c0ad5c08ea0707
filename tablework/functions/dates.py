"""Dates read from file names and from text birth dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_token(file_name: Column | str, token: Column | int, sep: str = "_") -> Column:
    """Date from the ``token``-th (0-based) ``sep``-separated part of a file name.

    The first eight characters of the part are read as ``yyyyMMdd``; anything else gives null.
    """
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    part = F.get(F.split(c, sep), token)
    digits = F.substring(part, 1, 8)
    return F.when(digits.rlike(r"^[0-9]{8}$"), F.try_to_date(digits, "yyyyMMdd"))


def birth_year(dob: Column | str, strict: bool = True) -> Column:
    """Year of a ``dd/MM/yyyy`` text birth date.

    With ``strict`` the text must have exactly three ``/`` fields and a four-digit third field;
    otherwise the third field only has to read as an integer. Anything else gives null.
    """
    c = F.col(dob) if isinstance(dob, str) else dob
    parts = F.split(c, "/")
    third = F.get(parts, 2)
    if strict:
        ok = (F.size(parts) == 3) & third.rlike(r"^[0-9]{4}$")
        return F.when(ok, third.cast("int"))
    return F.when(third.rlike(r"^\s*[+-]?[0-9]{1,9}\s*$"), F.trim(third).cast("int"))
