"""Sessions built in slices of time, against one pass over each key's events in order."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from farebox.operators.sessions import sessions

START = dt.datetime(2020, 10, 1)


def in_one_pass(events, gap):
    found = []
    for key in {key for key, _ in events}:
        times = sorted(second for k, second in events if k == key and second is not None)
        for i, second in enumerate(times):
            if i and second - times[i - 1] <= gap:
                found[-1][2:] = [second + gap, found[-1][3] + 1]
            else:
                found.append([key, second, second + gap, 1])
    return sorted(map(tuple, found), key=str)


@pytest.mark.parametrize("gap,size", [(10, 60), (10, 10), (90, 60), (7, 3600)])
def test_slices_change_nothing(spark, gap, size):
    draw = random.Random(gap * size)
    events = [(draw.choice(["busy", "busy", "calm", None]), draw.randrange(0, 3000)) for _ in range(400)]
    events += [("border", 50), ("border", 60), ("border", 70), ("whole", 59), ("whole", 59), ("no time", None)]
    rows = [(key, None if second is None else START + dt.timedelta(seconds=second)) for key, second in events]
    got = sessions(spark.createDataFrame(rows, "key string, at timestamp"), ["key"], "at", gap, size).collect()
    since = lambda time: int((time - START).total_seconds())
    assert sorted(((r["key"], since(r["session_start"]), since(r["session_end"]), r["num_events"]) for r in got), key=str) == in_one_pass(events, gap)


def test_no_events(spark):
    assert sessions(spark.createDataFrame([], "key string, at timestamp"), ["key"], "at", 5).isEmpty()
