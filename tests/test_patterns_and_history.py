"""Churn patterns against a plain search, the history of terms against SQL, and offers by their laws."""

import math
from fractions import Fraction
from itertools import combinations

import pytest

from churnscope.operators import cleaning, features
from churnscope.operators.patterns import churn_patterns
from churnscope.plans import history, reports
from churnscope.plans.views import full
from churnscope.session import cut_lineage
from oracle import assert_same, duck


def plain_patterns(rows, columns, min_share, min_gain):
    def rate(traits):
        held = [r["target"] for r in rows if all(r[c] == v for c, v in traits)]
        return (len(held), Fraction(sum(held), len(held))) if held else (0, None)

    traits = sorted({(c, r[c]) for r in rows for c in columns if r[c] is not None})
    traits = [t for t in traits if rate([t])[0] >= Fraction(min_share) * len(rows)]
    found = {}
    for size in (1, 2, 3):
        for p in combinations(traits, size):
            if len({c for c, _ in p}) < size:
                continue
            n, churn = rate(p)
            if n and n >= Fraction(min_share) * len(rows):
                gain = churn - max(rate(part)[1] for part in combinations(p, size - 1))
                if gain >= Fraction(min_gain):
                    found[" & ".join(f"{c}={v}" for c, v in p)] = (size, n, float(churn), float(gain))
    return found


def check_patterns(df, want):
    got = {r.pattern: tuple(r)[1:] for r in df.collect()}
    assert got.keys() == want.keys()
    assert all(a[:2] == b[:2] and math.isclose(a[2], b[2]) and math.isclose(a[3], b[3], abs_tol=1e-12)
               for a, b in ((got[k], want[k]) for k in want))


def test_patterns_equal_a_plain_search(spark, small_dir):
    rows = cut_lineage(cleaning.prepare_features(full(spark, small_dir)))
    columns = ["contract", "payment_method", "offer", "senior", "internet_type"]
    want = plain_patterns(rows.collect(), columns, "0.05", "0.05")
    assert want
    check_patterns(churn_patterns(rows, columns), want)
    every = {r.pattern for r in reports.churn_patterns(spark, small_dir).collect()}
    assert want.keys() <= every and not any("city=" in p or "customer_id=" in p for p in every)


def test_patterns_at_the_bounds(spark):
    # Made-up rows: 'x' holds a fifth of them and leaves exactly 0.2 more often than all.
    rows = [("x" if i < 4 else None, "p" if i % 2 else "q", "s" if i % 4 < 2 else "t", int(i % 4 == 1 or i == 2)) for i in range(20)]
    frame = spark.createDataFrame(rows, "b string, a string, c string, target int")
    plain = [r.asDict() for r in frame.collect()]
    for share, gain in (("0.2", "0.2"), ("0.05", "0"), ("0.21", "0.1")):
        check_patterns(churn_patterns(frame, ["b", "a", "c"], min_share=float(share), min_gain=float(gain)),
                       plain_patterns(plain, ["b", "a", "c"], share, gain))
    assert churn_patterns(frame.where("target > 1"), ["a", "b"]).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_matches_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(history.service_history(spark, data_dir), duck(data_dir), history.SERVICE_HISTORY_SQL)


def test_late_rows_correct_past_periods(spark):
    # Made-up terms of one customer; the last row arrives late, for a day in the middle.
    rows = [("c", "2026-01-01", "1", "f", "A"), ("c", "2026-01-02", "2", "f", None), ("c", "2026-01-05", "5", "f", "B"),
            ("c", "2026-01-05", "5", "g", "A"), ("c", "2026-01-07", "7", "f", "B"), ("c", "2026-01-03", "9", "f", "C")]
    periods = lambda part: sorted(map(tuple, history.dated_periods(spark.createDataFrame(
        part, "customer_id string, business_day string, arrived_at string, source_file string, plan string"), ["plan"]).collect()))
    assert periods(rows[:-1]) == [("c", "2026-01-01", "2026-01-07", "A"), ("c", "2026-01-07", None, "B")]
    assert periods(rows[::-1]) == [("c", "2026-01-01", "2026-01-03", "A"), ("c", "2026-01-03", "2026-01-05", "C"),
                                   ("c", "2026-01-05", "2026-01-07", "A"), ("c", "2026-01-07", None, "B")]
