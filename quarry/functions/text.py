"""Text helpers: inventory-number decoding and short person names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.numeric import col_of

# Inventory-number type codes and their labels.
TYPE_LABELS = {
    "CRT": "mine car",
    "LHD": "loader",
    "SKP": "skip hoist",
    "TRK": "truck",
}


def split_part(c, sep: str, part: int) -> Column:
    """The ``part``-th piece (1-based) of ``c`` split on ``sep``; '' past the end."""
    return F.split_part(col_of(c), F.lit(sep), F.lit(part))


def digits_to_long(c) -> Column:
    """Text of digits as a bigint; NULL for anything else and for numbers beyond a bigint."""
    t = col_of(c)
    return F.when(t.rlike("^[0-9]+$"), t.try_cast("bigint"))


def type_label(code, labels: dict[str, str] = TYPE_LABELS, default: str = "unknown") -> Column:
    c = col_of(code)
    expr = None
    for k, v in labels.items():
        expr = F.when(c == k, v) if expr is None else expr.when(c == k, v)
    return expr.otherwise(default)


def short_name(last, first, middle) -> Column:
    """'Last F.M.' with the middle initial only when there is one."""
    initial = lambda c: F.when(F.length(col_of(c)) > 0, F.concat(F.left(col_of(c), F.lit(1)), F.lit(".")))
    return F.concat_ws("", col_of(last), F.lit(" "), initial(first), initial(middle))
