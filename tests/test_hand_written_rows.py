"""Results written out by hand: calendar days, and complaints that the feed no longer returns (made up)."""

from __future__ import annotations

import datetime as dt

from complaintlake.operators.dimensions import date_dimension
from complaintlake.operators.feed_history import withdrawn


def test_calendar_days(spark):
    days = {r.date_key: tuple(r)[2:] for r in date_dimension(spark, dt.date(2024, 12, 30)).collect()}
    assert len(days) == 1826
    assert days[20200101] == (2020, 1, 1, "January", 1, False, False)
    assert days[20200229] == (2020, 1, 2, "February", 9, False, False)
    assert days[20200301] == (2020, 1, 3, "March", 9, True, False)
    assert days[20210103] == (2021, 1, 1, "January", 53, True, False)
    assert days[20210630][5:] == (True, False) and days[20210701][5:] == (False, False)
    assert days[20220301] == (2022, 1, 3, "March", 9, False, True)
    assert days[20230731][5:] == (False, True) and days[20230801][5:] == (False, False)
    assert days[20241230] == (2024, 4, 12, "December", 1, False, False)


def test_withdrawn_complaints(spark):
    day = lambda n: dt.date(2026, 6, n)
    seen = [("1", 10, day(1)), (" 2 ", 10, day(2)), ("2", 11, day(3)), ("3", 10, day(2)), ("3", 12, day(1)), ("3", 12, day(2))]
    records = spark.createDataFrame(seen, "complaint_id string, run_id long, fetch_day date")
    final = spark.createDataFrame([("1 ",), ("9",)], "complaint_id string")
    assert sorted(map(tuple, withdrawn(records, final).collect())) == [("2", 11, day(3)), ("3", 12, day(2))]
