"""Click stream parsing, sessions by inactivity (against a brute force) and the streaming job."""

import datetime as dt
import json
import random
import tempfile

import pytest

from basketlake.contracts import CLICK_EVENTS
from basketlake.operators import clickstream as clicks

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def deliveries(spark, payloads):
    rows = [(i + 1, 0, T0 + dt.timedelta(seconds=i), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, CLICK_EVENTS.schema)


def ev(eid="e1", user=1, session="s1", etype="view", ts="2026-03-01T00:00:00.000Z", **extra):
    d = {"event_id": eid, "user_id": user, "session_id": session, "event_type": etype, "ts": ts}
    d.update(extra)
    return json.dumps(d)


def test_validity_checks_and_first_reason(spark):
    # Payloads made up for the test, covering each rejection reason in order.
    payloads = [
        ev(product_id=5),
        '{"event_id": "e2", "user_id": 1',
        "[1, 2]",
        ev(eid=7),
        ev(eid="e4", user="12"),
        ev(eid="e5", user="x1"),
        ev(eid="e6", session=None),
        ev(eid="e7", etype="View"),
        ev(eid="e8", etype=" view"),
        ev(eid="e9", ts=1772323200000),
        ev(eid="e10", ts="yesterday"),
        json.dumps({"event_id": "e11", "user_id": 1, "session_id": "s", "event_type": "search"}),
        ev(eid="e12", user=None, etype="bogus"),
    ]
    got = {r.seq_no: (r.reject_reason, r.user_id, r.event_ts) for r in
           clicks.parse_click_events(deliveries(spark, payloads)).collect()}
    reasons = [got[i + 1][0] for i in range(len(payloads))]
    assert reasons == [None, "malformed_json", "malformed_json", "bad_event_id", None, "bad_user_id",
                       "bad_session_id", "bad_event_type", "bad_event_type", None, "bad_ts", "bad_ts",
                       "bad_user_id"]
    assert got[5][1] == 12
    assert got[10][2].replace(tzinfo=None) == dt.datetime(2026, 3, 1)


def test_redeliveries_count_once_lowest_seq_no(spark):
    p = ev(eid="a")
    out = clicks.valid_events(clicks.parse_click_events(deliveries(spark, [p, ev(eid="b"), p]))).collect()
    assert sorted((r.event_id, r.arrival_ts.second if r.arrival_ts else None) for r in out) == [("a", 0), ("b", 1)]


def brute_force_sessions(events, gap):
    by_user = {}
    for user, ts in events:
        by_user.setdefault(user, []).append(ts)
    out = set()
    for user, times in by_user.items():
        times.sort()
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if t - prev > gap:
                out.add((user, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        out.add((user, start, prev, n))
    return out


def test_sessions_by_gap_match_brute_force(spark):
    rng = random.Random(3)
    base = dt.datetime(2026, 3, 1)
    events = []
    for user in range(6):
        t = base + dt.timedelta(minutes=rng.randint(0, 300))
        for _ in range(rng.randint(1, 60)):
            step = rng.choice([0, 1, 5, 29, 30, 30, 31, 45, 59, 61, 200]) * 60 + rng.choice([0, 0, 1])
            t = t + dt.timedelta(seconds=step)
            events.append((user, t))
    df = spark.createDataFrame(events, "user_id long, event_ts timestamp")
    got = {(r.user_id, r.session_start, r.session_end, r.events) for r in
           clicks.sessions_by_gap(df, gap_seconds=1800, bucket_seconds=3600).collect()}
    assert got == brute_force_sessions(events, dt.timedelta(minutes=30))
    small_buckets = {(r.user_id, r.session_start, r.session_end, r.events) for r in
                     clicks.sessions_by_gap(df, gap_seconds=1800, bucket_seconds=600).collect()}
    assert small_buckets == got
