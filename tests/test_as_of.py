"""Totals of what was known before a moment."""

from __future__ import annotations

from ratewise.operators.as_of import DAY, totals_before


def test_only_days_with_moments_are_ordered_by_the_second(spark):
    # Made-up events: repeats, several days, an event at a moment itself, a key without moments.
    events = [(k, day * DAY + s, v) for k in (1, 2, 4) for day in (-1, 0, 3, 9) for s, v in ((5, 1.0), (5, 2.0), (70, 4.5))]
    moments = [(1, 3 * DAY + 5), (1, 3 * DAY + 70), (1, 3 * DAY + 70), (1, 5 * DAY), (2, -DAY), (2, 10 * DAY), (3, DAY)]
    found = totals_before(spark.createDataFrame(events, "k long, second long, v double"),
                          spark.createDataFrame(moments, "k long, second long"), "k", "v")
    want = {}
    for k, second in moments:
        values = [v for key, s, v in events if key == k and s < second]
        want[k, second] = (len(values), sum(values) if values else None)
    rows = found.collect()
    assert {(r.k, r.second): (r.n, r.total) for r in rows} == want and len(rows) == len(want)
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()
