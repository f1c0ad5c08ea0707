"""Plain-Python versions of jobs that SQL cannot state easily, for brute-force comparison."""

from __future__ import annotations

import decimal
import math

import pandas as pd

YEARS = list(range(1995, 2016))
YC = [f"y{y}" for y in YEARS]


def jvm_double_text(v: float) -> str:
    """Shortest round-trip digits, JVM layout: plain between 1e-3 and 1e7, else d.dddEn."""
    if v == 0:
        return "-0.0" if math.copysign(1, v) < 0 else "0.0"
    r = repr(float(v))
    d = decimal.Decimal(r)
    sign, digits, exp = d.as_tuple()
    digits = "".join(map(str, digits)).rstrip("0") or "0"
    # value = 0.digits * 10**point
    point = len(d.as_tuple().digits) + exp
    neg = "-" if sign else ""
    a = abs(v)
    if 1e-3 <= a < 1e7:
        if point <= 0:
            return f"{neg}0.{'0' * -point}{digits}"
        if point >= len(digits):
            return f"{neg}{digits}{'0' * (point - len(digits))}.0"
        return f"{neg}{digits[:point]}.{digits[point:]}"
    mant = digits[0] + "." + (digits[1:] or "0")
    return f"{neg}{mant}E{point - 1}"


def round_half_up_text(v: float, scale: int) -> float:
    q = decimal.Decimal(repr(float(v))).quantize(
        decimal.Decimal(1).scaleb(-scale), rounding=decimal.ROUND_HALF_UP
    )
    return float(q)


def combined(sheets: pd.DataFrame) -> pd.DataFrame:
    ok = sheets.dropna(subset=["label", *YC]).sort_values(["workbook", "sheet", "row_ord"])
    ok = ok.copy()
    ok["combined_ord"] = ok.groupby("workbook").cumcount()
    return ok
