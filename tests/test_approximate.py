"""Approximate quantiles return values of the group whose rank is within the promised tolerance."""

import bisect
import collections
import datetime as dt

from tidewell.plans import orders, sensor


def within(sorted_values, value, q):
    n = len(sorted_values)
    lo, hi = bisect.bisect_left(sorted_values, value) + 1, bisect.bisect_right(sorted_values, value)
    if lo > hi:
        return False
    best = min(max(round(q * n), lo), hi)
    return abs(best - q * n) <= 0.01 * n + 1


def test_device_quantiles(spark, sf001):
    values = collections.defaultdict(list)
    for r in sensor.valid(spark, sf001).select("device_id", "reading_value").collect():
        values[r.device_id].append(r.reading_value)
    rows = sensor.approx_device_quantiles(spark, sf001).collect()
    assert len(rows) == len(values)
    for r in rows:
        sv = sorted(values[r.device_id])
        assert r.readings == len(sv) and within(sv, r.p50, 0.5) and within(sv, r.p95, 0.95)


def month_of(text):
    head = (text or "")[:10]
    try:
        return dt.date.fromisoformat(head).replace(day=1) if len(head) == 10 and head[4] == "-" and head[7] == "-" else None
    except ValueError:
        return None


def test_order_amount_quantiles(spark, sf001):
    amounts = collections.defaultdict(list)
    for r in orders.cleaned_orders(spark, sf001).collect():
        amounts[month_of(r.order_date)].append(r.amount)
    rows = orders.approx_order_amount_quantiles(spark, sf001).collect()
    assert len(rows) == len(amounts)
    for r in rows:
        sv = sorted(amounts[r.order_month])
        assert r.orders == len(sv)
        assert all(within(sv, getattr(r, k), q) for k, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)))
