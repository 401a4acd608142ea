"""A history loaded piece by piece equals one loaded at once, wherever the pieces are cut."""

from __future__ import annotations

import datetime as dt

import pytest

from tidemark.plans import pieces
from tidemark.plans.windows import GRANTS_SPEC

DAY = dt.date(2025, 1, 1)


def test_pieces_keep_both_limits():
    day = lambda n: DAY + dt.timedelta(days=n)
    counts = {day(0): 5, day(1): 50, day(2): 5, day(3): 5, day(30): 1}
    cut = pieces.cut_days(counts, DAY, day(31), 7, 10)
    assert cut[:4] == [(1, day(0), day(0)), (2, day(1), day(1)), (3, day(2), day(8)), (4, day(9), day(15))]
    assert [p[1] for p in cut[1:]] == [p[2] + dt.timedelta(days=1) for p in cut[:-1]] and cut[-1][2] == day(31)
    assert pieces.cut_days({}, DAY, DAY, 7, 0) == [(1, DAY, DAY)]


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)
