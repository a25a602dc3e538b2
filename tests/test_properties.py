"""Generated inputs checked against brute-force Python versions of the same rules."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from farebox.jobs.streams import lateness
from farebox.streaming import topic
from farebox.streaming.windows import session_count

BASE = dt.datetime(2020, 10, 1)
GAP = 300  # seconds


def brute_sessions(events):
    out = []
    by_zone = {}
    for zone, sec in events:
        by_zone.setdefault(zone, []).append(sec)
    for zone, secs in by_zone.items():
        secs.sort()
        start = prev = secs[0]
        n = 1
        for s in secs[1:]:
            if s - prev > GAP:
                out.append((start, prev + GAP, zone, n))
                start, n = s, 0
            prev = s
            n += 1
        out.append((start, prev + GAP, zone, n))
    return sorted(out)


events_strategy = st.lists(st.tuples(st.sampled_from([1, 2]),
                                     st.sampled_from([0, 60, 299, 300, 301, 600, 900, 1500, 1800, 2400])),
                           min_size=1, max_size=12)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events=events_strategy)
def test_sessions_match_brute_force(spark, events):
    df = spark.createDataFrame([(BASE + dt.timedelta(seconds=s), z) for z, s in events],
                               "event_time timestamp, PULocationID int")
    got = sorted((int((r["session_start"] - BASE).total_seconds()), int((r["session_end"] - BASE).total_seconds()),
                  r["PULocationID"], r["num_trips"]) for r in session_count(df).collect())
    assert got == brute_sessions(events)


offsets_strategy = st.lists(st.integers(min_value=0, max_value=40), min_size=1, max_size=25)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seconds=offsets_strategy, chunk=st.sampled_from([1, 3, 1000]))
def test_lateness_matches_brute_force(spark, seconds, chunk):
    rows = []
    for off, s in enumerate(seconds):
        # Made-up messages for the test; every fifth one is unreadable.
        t = (BASE + dt.timedelta(seconds=s)).strftime("%Y-%m-%d %H:%M:%S")
        value = b"{broken" if off % 5 == 4 else ('{"lpep_pickup_datetime":"%s"}' % t).encode()
        rows.append((0, off, None, None, value))
    msgs = spark.createDataFrame(rows, topic.TOPIC_SCHEMA)
    got = {r["topic_offset"]: r["late"] for r in lateness(msgs, 5.0, chunk).collect()}
    best = None
    for off, s in enumerate(seconds):
        readable = off % 5 != 4
        expect = readable and best is not None and best - s > 5
        assert got[off] == expect, (off, seconds)
        if readable:
            best = s if best is None else max(best, s)


rows_strategy = st.lists(
    st.tuples(st.sampled_from(["k1", "k2", None]),
              st.one_of(st.none(), st.sampled_from([0.5, 1.0, 2.0])),
              st.one_of(st.none(), st.sampled_from(["a", "b"])),
              st.one_of(st.none(), st.integers(min_value=-2, max_value=2))),
    min_size=1, max_size=20)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_combined_dedupe_equals_window(spark, rows):
    from pyspark.sql import functions as F

    from farebox.operators.ranking import first_per_key, first_per_key_combined
    df = spark.createDataFrame(rows, "k string, amount double, tag string, code int")
    combined = first_per_key_combined(df, ["k"], [("amount", "asc"), ("tag", "asc"), ("code", "desc")])
    window = first_per_key(df, ["k"], [F.col("amount").asc_nulls_last(), F.col("tag").asc_nulls_last(),
                                       F.col("code").desc_nulls_last()])
    assert sorted(map(tuple, combined.collect()), key=str) == sorted(map(tuple, window.collect()), key=str)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.one_of(st.none(), st.sampled_from(["1", "12", "", "\\N"])),
                               st.one_of(st.none(), st.sampled_from([1, 2, 23])),
                               st.one_of(st.none(), st.sampled_from([dt.datetime(2020, 1, 1),
                                                                     dt.datetime(2020, 1, 1, 0, 0, 0, 1)]))),
                     min_size=2, max_size=12))
def test_surrogate_key_equal_exactly_when_values_equal(spark, rows):
    from farebox.functions.keys import surrogate_key
    df = spark.createDataFrame(rows, "a string, b int, c timestamp")
    keyed = df.select("a", "b", "c", surrogate_key(df.schema, ["a", "b", "c"]).alias("k")).collect()
    for x in keyed:
        for y in keyed:
            same_values = (x["a"], x["b"], x["c"]) == (y["a"], y["b"], y["c"])
            assert (x["k"] == y["k"]) == same_values, (x, y)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(feeds=st.dictionaries(st.sampled_from(["f1", "f2", "f3"]),
                             st.lists(st.sampled_from(["[]", " [ ] ", '[{"a":1}]', '[{"a":2},{"a":3}]']),
                                      min_size=1, max_size=6),
                             min_size=1, max_size=3))
def test_pages_stop_at_first_empty_page(spark, feeds):
    from farebox.sources.pages import pages_until_first_empty
    rows = [(f, n + 1, body) for f, bodies in feeds.items() for n, body in enumerate(bodies)]
    # Pages are shuffled on purpose: order must come from page numbers, not arrival.
    df = spark.createDataFrame(list(reversed(rows)), "feed string, page_number int, body string")
    got = sorted((r["feed"], r["page_number"]) for r in pages_until_first_empty(df).collect())
    want = []
    for f, bodies in feeds.items():
        for n, body in enumerate(bodies):
            if body.replace(" ", "") == "[]":
                break
            want.append((f, n + 1))
    assert got == sorted(want)


@given(start=st.dates(min_value=dt.date(2018, 11, 1), max_value=dt.date(2020, 2, 28)),
       days=st.integers(min_value=-40, max_value=400))
def test_month_starts_cover_exactly_the_overlapping_months(start, days):
    from farebox.functions.timefns import month_starts
    end = start + dt.timedelta(days=days)
    got = month_starts(start.isoformat(), end.isoformat())
    want = sorted({(start + dt.timedelta(days=i)).replace(day=1) for i in range(max(days, 0))})
    assert got == want


field_choices = {
    "base": ["B00001", '"B00002"', "", '""'],
    "time": ["2019-01-01 10:00:00", "2019-02-30 25:61:00", "", "yesterday"],
    "int": ["1", "265", "", "x1"],
}


def _expected(line):
    header = ("dispatching_base_num,pickup_datetime,dropOff_datetime,PUlocationID,DOlocationID,"
              "SR_Flag,Affiliated_base_number")
    if line == header:
        return "header", None
    if line == "":
        return "empty", None
    parts = line.split(",")
    if len(parts) != 7:
        return "malformed", None
    values, bad = [], False
    for text, kind in zip(parts, ["text", "time", "time", "int", "int", "int", "text"]):
        if len(text) >= 2 and text.startswith('"') and text.endswith('"'):
            text = text[1:-1]
        if text == "":
            values.append(None)
            continue
        if kind == "time":
            try:
                values.append(dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S"))
            except ValueError:
                values.append(None)
                bad = True
        elif kind == "int":
            values.append(int(text) if text.isdigit() else None)
            bad = bad or not text.isdigit()
        else:
            values.append(text)
    return ("bad_value" if bad else "ok"), values


line_strategy = st.one_of(
    st.just(""),
    st.just("dispatching_base_num,pickup_datetime,dropOff_datetime,PUlocationID,DOlocationID,"
            "SR_Flag,Affiliated_base_number"),
    st.tuples(st.sampled_from(field_choices["base"]), st.sampled_from(field_choices["time"]),
              st.sampled_from(field_choices["time"]), st.sampled_from(field_choices["int"]),
              st.sampled_from(field_choices["int"]), st.sampled_from(field_choices["int"]),
              st.sampled_from(field_choices["base"]), st.integers(min_value=-1, max_value=1))
    .map(lambda t: ",".join(t[:7][: 7 + t[7]] if t[7] <= 0 else list(t[:7]) + ["extra"])),
)
