"""Late-bar alerts for any division of the feed into batches, and for batches that run again."""

from __future__ import annotations

import datetime as dt

import pytest

from barkit.streaming import feed_stream, late_bars
from barkit.workspace import fresh_dir


def _at(day: int, hour: int) -> dt.datetime:
    return dt.datetime(2020, 1, day, hour)


#: Made up: B misses the 3rd and comes late; C stops; nobody has a bar for the 4th in time; D is punctual by a second.
FEED = [
    (1, 2, "A", _at(2, 20)), (2, 2, "B", _at(2, 21)), (3, 2, "C", _at(2, 21)), (3, 2, "C", _at(2, 21)),
    (4, 3, "A", _at(3, 20)), (5, 3, "D", dt.datetime(2020, 1, 3, 23, 59, 59)), (6, 3, "B", _at(4, 0)),
    (7, 4, "A", _at(5, 1)), (8, 5, "A", _at(5, 20)), (9, 5, "B", _at(6, 3)), (10, 6, None, _at(7, 0)), (11, 6, "A", _at(6, 20)),
]
EXPECTED = [("B", 3, 2), ("B", 5, 3), ("C", 3, 2), ("D", 5, 3)]


@pytest.mark.parametrize("ends", [[12], [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12], [4, 7, 12]])
def test_alerts_do_not_depend_on_batches(spark, ends):
    work, start = fresh_dir(spark, "late"), 0
    for end in ends:
        rows = [(i, dt.date(2020, 1, d), 1.0, 1.0, 1.0, 1.0, 1, n, "X", at) for i, d, n, at in FEED[start:end]]
        spark.createDataFrame(rows, feed_stream.STORED_FEED).coalesce(1).write.mode("append").parquet(f"{work}/landing")
        late_bars.late_bar_stream(spark, f"{work}/landing", f"{work}/out", f"{work}/checkpoint").awaitTermination()
        start = end
    got = late_bars.read_alerts(spark, f"{work}/out").collect()
    assert sorted((r["name"], r["date"].day, r["previous_date"].day) for r in got) == EXPECTED


def test_one_query_over_many_files_keeps_only_what_it_needs(spark):
    """The batches of a single run; the state of all but the last two is removed."""
    work = fresh_dir(spark, "late")
    for i, d, n, at in FEED:
        rows = [(i, dt.date(2020, 1, d), 1.0, 1.0, 1.0, 1.0, 1, n, "X", at)]
        spark.createDataFrame(rows, feed_stream.STORED_FEED).coalesce(1).write.mode("append").parquet(f"{work}/landing")
    late_bars.late_bar_stream(spark, f"{work}/landing", f"{work}/out", f"{work}/checkpoint", files_per_batch=3).awaitTermination()
    got = late_bars.read_alerts(spark, f"{work}/out").collect()
    assert sorted((r["name"], r["date"].day, r["previous_date"].day) for r in got) == EXPECTED
    assert len(late_bars.child_names(spark, f"{work}/out/arrivals")) == 2
