"""Themes planted in made-up narratives are found, counted by month and independent of how rows are spread."""

from __future__ import annotations

import datetime as dt
import random

from complaintlake.operators.themes import narrative_themes

SCHEMA = "consumer_complaint_narrative string, issue string, sub_issue string, date_received date"


def narratives():
    rng = random.Random(4)
    filler = ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(3000)]
    rows = []
    for i in range(300):
        words = rng.sample(filler, 20)
        if i % 3 == 0:
            words[5:5] = ["they", "LOST", "my", "xx/xx/2024", "letter"]
        if i % 5 == 0:
            words[2:2] = "wrong amount owed".split()
        rows.append((" ".join(words), "Wrong amount owed", None, None if i % 50 == 49 else dt.date(2024, 1 + 2 * (i % 2), 5)))
    return rows + [("", "x", "y", None), (None, None, None, dt.date(2020, 1, 1)), ("two words", "x", None, dt.date(2024, 1, 9))]


def test_planted_theme_by_month(spark):
    rows = narratives()
    got = [tuple(r) for r in narrative_themes(spark.createDataFrame(rows, SCHEMA), least_share=0.1).orderBy("rank", "month").collect()]
    assert {r[1] for r in got} <= {"they lost my", "lost my letter"} and {r[0] for r in got} == {1}
    expected = {}
    for text, _, _, day in rows:
        if text and day:
            month = expected.setdefault(day.month, [0, 0])
            month[0] += "LOST" in text
            month[1] += 1
    shares = [expected[1][0] / expected[1][1], 0.0, expected[3][0] / expected[3][1]]
    assert [(r[2].month, r[3]) for r in got] == [(1, expected[1][0]), (2, 0), (3, expected[3][0])]
    assert [r[4] for r in got] == shares and [r[5] for r in got] == [None, shares[1] - shares[0], shares[2] - shares[1]]
    again = [tuple(r) for r in narrative_themes(spark.createDataFrame(rows[::-1], SCHEMA).repartition(7), least_share=0.1).orderBy("rank", "month").collect()]
    assert again == got


def test_no_narratives(spark):
    assert narrative_themes(spark.createDataFrame([], SCHEMA)).count() == 0
