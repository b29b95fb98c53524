"""Outages of a venue against a count of each day."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from barkit.operators.outages import venue_outages

SCHEMA = "exchange string, name string, date date"
START = dt.date(2020, 1, 1)


def counted(bars: set[tuple[str, str, dt.date]], share: float, least: int) -> list[tuple]:
    """Every venue and trading day in turn."""
    days = sorted({b[2] for b in bars})
    found = []
    for venue in sorted({b[0] for b in bars}):
        spans = {}
        for _, name, date in sorted(b for b in bars if b[0] == venue):
            spans[name] = (spans.get(name, (date,))[0], date)
        run: list[tuple[dt.date, int]] = []
        for day in [*days, None]:
            listed = [n for n, (first, last) in spans.items() if day and first <= day <= last]
            stopped = sum((venue, n, day) not in bars for n in listed)
            if day and stopped >= least and stopped >= share * len(listed):
                run.append((day, stopped))
            elif run:
                counts = [n for _, n in run]
                found.append((venue, run[0][0], run[-1][0], len(run), max(counts), sum(counts)))
                run = []
    return found


@pytest.mark.parametrize("seed,share,least", [(1, 0.5, 2), (2, 0.3, 1), (3, 0.75, 3)])
def test_equals_counting_each_day(spark, seed, share, least):
    rng = random.Random(seed)
    bars = set()
    for venue in "ABC":
        out = {rng.randrange(40) for _ in range(3)}
        for ticker in range(rng.randrange(1, 9)):
            first = rng.randrange(20)
            for day in range(first, rng.randrange(first, 45) + 1):
                if rng.random() > (0.8 if {day, day - 1} & out else 0.15):
                    bars.add((venue, f"t{ticker}", START + dt.timedelta(2 * day)))
    expected = counted(bars, share, least)
    result = venue_outages(spark.createDataFrame(sorted(bars), SCHEMA).repartition(5), share, least)
    assert expected and sorted(tuple(r) for r in result.collect()) == expected


def test_no_bars_and_no_outage(spark):
    assert venue_outages(spark.createDataFrame([], SCHEMA)).collect() == []
    steady = [("A", name, START + dt.timedelta(day)) for name in "xyz" for day in range(5)]
    assert venue_outages(spark.createDataFrame(steady, SCHEMA)).collect() == []
