"""Ordered validation rules: the first failing rule names the error.

Spark cannot catch an error per row, so each rule is a boolean column that
is true when the row *fails*; the chain of ``when`` clauses gives the label
of the first failure, or NULL for a row that passes them all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_failure(rules: Sequence[tuple[str, Column]]) -> Column:
    """Label of the first rule whose failure condition is true; NULL if none.

    A NULL condition is treated as passing.
    """
    expr = None
    for label, failed in rules:
        cond = F.coalesce(failed, F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def first_failure_struct(rules: Sequence[tuple[dict, Column]]) -> Column:
    """Like ``first_failure`` but yields a struct of several fields per rule."""
    expr = None
    for fields, failed in rules:
        value = F.struct(*[(v if isinstance(v, Column) else F.lit(v)).alias(k) for k, v in fields.items()])
        cond = F.coalesce(failed, F.lit(False))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr
