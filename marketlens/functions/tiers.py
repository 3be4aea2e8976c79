"""Label ladders: the first matching rung wins and NULL falls to the last label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def ladder(rungs: Sequence[tuple[Column, str]], otherwise: str) -> Column:
    """``CASE WHEN c1 THEN l1 WHEN c2 THEN l2 ... ELSE otherwise END``.

    A NULL comparison matches no rung, so NULL input takes ``otherwise``.
    """
    expr = None
    for cond, label in rungs:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(otherwise) if expr is None else expr.otherwise(F.lit(otherwise))
