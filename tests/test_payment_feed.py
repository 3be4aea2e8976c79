"""Payment export parsing, quarantine and upsert against a plain-Python reading of the same rules."""

from __future__ import annotations

import csv
import re
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens.sources.payment_feed import (
    classify_feed_lines,
    ingest_payment_feed,
    merge_into_table,
    merge_payment_feed,
    payment_feed_rejects,
    write_feed_outcome,
)
from marketlens.sources.schemas import PAYMENT_FEED_HEADER, SCHEMAS
from marketlens.sources.tables import read_table
from tests.compare import normalize, spark_rows
from tests.conftest import data_dir


def by_hand(line: str):
    """The acceptance rules, written directly with Python's csv module."""
    if line == PAYMENT_FEED_HEADER or re.fullmatch(r"\s*", line):
        return ("skipped",)
    fields = next(csv.reader([line], quotechar='"', doublequote=True, strict=False), [])
    if len(fields) != 5:
        return ("rejected",)
    order_id, seq, ptype, inst, value = fields

    def int_ok(x):
        return x == "" or (re.fullmatch(r"[+-]?[0-9]+", x) and -(2**31) <= int(x) < 2**31)

    if order_id == "" or not int_ok(seq) or not int_ok(inst):
        return ("rejected",)
    if not (value == "" or re.fullmatch(r"-?[0-9]{1,8}(\.[0-9]{1,2})?", value)):
        return ("rejected",)
    return (
        "accepted",
        order_id,
        int(seq) if seq else None,
        ptype or None,
        int(inst) if inst else None,
        Decimal(value).quantize(Decimal("0.01")) if value else None,
    )


# Made-up export lines exercising every rule.
LINES = [
    PAYMENT_FEED_HEADER,
    "",
    "   ",
    "\t",
    "a1,1,credit_card,3,10.50",
    'a2,2,"card, gift ""promo""",1,94.89',
    'a3,"3",boleto,"1","7.5"',
    "a4,+5,voucher,-2147483648,-0.01",
    "a5,2147483648,voucher,1,1.00",
    "a6,1,voucher,1,12345678.99",
    "a7,1,voucher,1,123456789",
    "a8,1,boleto,1,1,5",
    'a9,1,boleto,1,"1,5"',
    ",1,boleto,1,5.00",
    '"",1,boleto,1,5.00',
    "b1,1,,1,",
    "b2,1,cartão 💳,,",
    "b3, 5,boleto,1,5.00",
    "b4,1,boleto,1",
    'b5,1,"boleto,1,5.00',
    "b6,1,boleto,1,5.",
    "b7,1,boleto,1,.5",
    "b8,,boleto,,0",
    "c3,1,bo\x001leto\x00,1,5.00",
]


@pytest.fixture(scope="module")
def made_up(spark):
    rows = [("feed_a.csv", i + 1, line) for i, line in enumerate(LINES)]
    return spark.createDataFrame(rows, SCHEMAS["payment_feed_lines"])


def _check_against_hand(lines):
    got = {
        (r.feed_file, r.line_no): (r.outcome, r.order_id, r.payment_sequential, r.payment_type,
                                   r.payment_installments, r.payment_value)
        for r in classify_feed_lines(lines).collect()
    }
    for r in lines.collect():
        want = by_hand(r.line)
        have = got[(r.feed_file, r.line_no)]
        assert have[0] == want[0], r.line
        if want[0] == "accepted":
            assert have == want, r.line


def test_made_up_lines_follow_the_rules(made_up):
    _check_against_hand(made_up)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_export_lines_follow_the_rules(spark, scale):
    _check_against_hand(read_table(spark, data_dir(scale), "payment_feed_lines"))


def test_every_line_is_skipped_accepted_or_rejected_once(spark):
    lines = read_table(spark, data_dir("sf0.01"), "payment_feed_lines")
    accepted = ingest_payment_feed(lines).count()
    rejected = payment_feed_rejects(lines).count()
    skipped = classify_feed_lines(lines).where(F.col("outcome") == "skipped").count()
    assert accepted + rejected + skipped == lines.count()
    reasons = Counter(r.reason for r in payment_feed_rejects(lines).collect())
    assert all(reasons)


def merge_by_hand(payments, accepted):
    latest = {}
    for row in sorted(accepted, key=lambda r: (r[0], r[1])):
        latest[(row[2], row[3])] = row[2:]
    kept = [p for p in payments if (p[0], p[1]) not in latest]
    return kept + list(latest.values())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_merge_matches_hand_merge_and_is_idempotent(spark, scale):
    root = data_dir(scale)
    payments = read_table(spark, root, "order_payments")
    lines = read_table(spark, root, "payment_feed_lines")
    merged = merge_payment_feed(payments, lines)
    want = merge_by_hand([tuple(r) for r in payments.collect()], [tuple(r) for r in ingest_payment_feed(lines).collect()])
    assert spark_rows(merged) == normalize(want)
    again = merge_payment_feed(spark.createDataFrame(merged.collect(), SCHEMAS["order_payments"]), lines)
    assert spark_rows(again) == spark_rows(merged)


def test_line_breaks_are_not_trimmed(spark):
    # Made-up lines whose last or inner field ends in a line break.
    rows = [("f", 1, "c1,1,boleto,1,5.00\r"), ("f", 2, "c2,1,boleto,1,5.00\n"), ("f", 3, "c3,1,boleto,1\n,5.00")]
    got = classify_feed_lines(spark.createDataFrame(rows, SCHEMAS["payment_feed_lines"])).collect()
    assert {r.outcome for r in got} == {"rejected"}


def test_very_many_quotes(spark):
    # Made-up damaged lines: an even and an odd number of quotes.
    rows = [("f", 1, "q1,1," + '"' * 100_000 + ",1,5.00"), ("f", 2, "q2,1," + '"' * 100_001 + ",1,5.00")]
    got = classify_feed_lines(spark.createDataFrame(rows, SCHEMAS["payment_feed_lines"])).collect()
    assert [r.outcome for r in sorted(got, key=lambda r: r.line_no)] == ["accepted", "rejected"]


def test_stored_tables_survive_a_stop_and_a_repeated_feed(spark, made_up, tmp_path):
    payments = read_table(spark, data_dir("odd"), "order_payments")
    accepted, quarantine = write_feed_outcome(made_up, str(tmp_path / "feed"))
    # A stop between the two writes leaves one table missing; the same call completes it.
    (tmp_path / "half").mkdir()
    (tmp_path / "feed" / "accepted").rename(tmp_path / "half" / "accepted")
    again = write_feed_outcome(made_up, str(tmp_path / "half"))
    assert spark_rows(again[0]) == spark_rows(ingest_payment_feed(made_up))
    assert spark_rows(again[1]) == spark_rows(quarantine) == spark_rows(payment_feed_rejects(made_up))
    target = str(tmp_path / "payments")
    first = spark_rows(merge_into_table(payments, made_up, target, 0))
    assert first == spark_rows(merge_payment_feed(payments, made_up))
    assert spark_rows(merge_into_table(payments, made_up, target, 0)) == first
    assert spark_rows(merge_into_table(payments, made_up, target, 1)) == first
