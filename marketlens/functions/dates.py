"""Calendar helpers over zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_label(ts: Column | str) -> Column:
    """The calendar month of a timestamp as ``yyyy-MM``; NULL for NULL."""
    return F.date_format(ts, "yyyy-MM")


def month_index(ts: Column | str) -> Column:
    """``12 * year + month``: differences count calendar months (31 Dec to 1 Jan is 1)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.year(ts) * 12 + F.month(ts)


def label_month_index(label: Column | str) -> Column:
    """``12 * year + month`` of a ``yyyy-MM`` label."""
    label = F.col(label) if isinstance(label, str) else label
    return F.substring(label, 1, 4).cast("int") * 12 + F.substring(label, 6, 2).cast("int")


def quarter_index(ts: Column | str) -> Column:
    """``4 * year + quarter - 1``: consecutive calendar quarters differ by 1."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.year(ts) * 4 + F.quarter(ts) - 1


def quarter_label(index: Column | str) -> Column:
    """The ``yyyy-Qn`` label of a ``quarter_index`` value; NULL for NULL."""
    index = F.col(index) if isinstance(index, str) else index
    return F.format_string("%d-Q%d", F.floor(index / 4), index % 4 + 1)


def calendar_days(end: Column | str, start: Column | str) -> Column:
    """Whole calendar days from ``start`` to ``end``, time of day ignored."""
    return F.datediff(F.to_date(end), F.to_date(start))
