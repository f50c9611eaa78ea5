"""Rate limiters and alert rules against brute-force replays on built rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from churnlens.operators import alerts
from churnlens.operators.throttle import _ordered, quota_audit, throttle_bucket, throttle_window

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)


def _requests(spark, seed=5, n=400):
    """Request rows with a hot client, bursts, equal timestamps and blocked keys (made up for the test)."""
    rng = random.Random(seed)
    rows = []
    t = T0
    for i in range(n):
        t = t + dt.timedelta(milliseconds=rng.choice([0, 50, 300, 900, 4000, 30000]))
        client = "hot" if i % 2 == 0 else f"c{rng.randint(0, 6)}"
        tier = {"hot": "free", "c1": "premium"}.get(client, "free")
        rows.append((f"r{i:05d}", client, t, tier, client == "c2" and i % 3 == 0))
    return spark.createDataFrame(rows, "request_id string, client_id string, logged_at timestamp, "
                                       "tier string, blocked boolean"), rows


def _by_client(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        out.setdefault(r[1], []).append(r)
    return out


def _window_replay(rows, limit, seconds):
    res = {}
    for reqs in _by_client(rows).values():
        kept = []
        for rid, _, t, *_ in reqs:
            inside = [k for k in kept if t - dt.timedelta(seconds=seconds) <= k <= t]
            ok = len(inside) < limit
            if ok:
                kept.append(t)
                inside.append(t)
            res[rid] = (ok, max(0, limit - len(inside)),
                        min(inside) + dt.timedelta(seconds=seconds) if inside else None)
    return res


def _bucket_replay(rows, capacity, rate):
    res = {}
    for reqs in _by_client(rows).values():
        tokens, last = float(capacity), None
        for rid, _, t, *_ in reqs:
            if last is not None:
                tokens = min(capacity, tokens + (t - last).total_seconds() * rate)
            last = t
            ok = tokens >= 1
            if ok:
                tokens -= 1
            res[rid] = (ok, tokens)
    return res


@pytest.mark.parametrize("limit,seconds", [(3, 1), (5, 60), (60, 60)])
def test_sliding_window_matches_replay(spark, limit, seconds):
    df, rows = _requests(spark)
    want = _window_replay(rows, limit, seconds)
    for r in throttle_window(df, limit, seconds).collect():
        ok, remaining, reset = want[r["request_id"]]
        assert (r["allowed"], r["remaining"]) == (ok, remaining)
        got_reset = r["reset_at"].replace(tzinfo=UTC) if r["reset_at"] else None
        assert got_reset == reset


def test_token_bucket_matches_replay(spark):
    df, rows = _requests(spark)
    want = _bucket_replay(rows, 4, 0.5)
    for r in throttle_bucket(df, 4, 0.5).collect():
        ok, tokens = want[r["request_id"]]
        assert r["allowed"] == ok and r["tokens_after"] == pytest.approx(tokens, abs=1e-9)


def test_quota_audit_charges_each_limiter_apart(spark):
    df, rows = _requests(spark)
    limits = {"free": (4, 30, 3), "premium": (8, 60, 5)}
    out = {r["request_id"]: r for r in quota_audit(df, limits).collect()}
    for reqs in _by_client(rows).values():
        tier = reqs[0][3]
        per_min, per_hour, burst = limits[tier]
        live = [r for r in reqs if not r[4]]
        m = _window_replay(live, per_min, 60)
        h = _window_replay(live, per_hour, 3600)
        b = _bucket_replay(live, burst, per_min / 60)
        for rid, _, _, _, blocked in reqs:
            got = out[rid]
            assert got["tier"] == tier and got["blocked"] == blocked
            if blocked:
                assert not got["allowed"]
                continue
            assert (got["minute_ok"], got["hour_ok"], got["burst_ok"]) == (m[rid][0], h[rid][0], b[rid][0])
            assert got["allowed"] == (m[rid][0] and h[rid][0] and b[rid][0])


def _runs(ticks, holds, hold):
    """Maximal runs of ticks where the condition held at the tick and the hold before it."""
    firing = [all(holds[k] for k in range(i - hold, i + 1)) if i >= hold else False
              for i in range(len(ticks))]
    runs, start = [], None
    for i, f in enumerate(firing + [False]):
        if f and start is None:
            start = i
        if not f and start is not None:
            runs.append((ticks[start], ticks[i - 1], i - start))
            start = None
    return runs


def _ticks(start, end):
    n = int((end - start).total_seconds() // 60)
    return [start + dt.timedelta(minutes=i) for i in range(n + 1)]


def test_error_rate_alert_matches_tick_replay(spark):
    rng = random.Random(2)
    start, end = T0 + dt.timedelta(minutes=5), T0 + dt.timedelta(hours=3)
    rows = []
    for i in range(900):
        burst = 40 <= i % 300 < 120
        t = T0 + dt.timedelta(seconds=i * 12 + rng.random()) if not burst else \
            T0 + dt.timedelta(seconds=(i // 300) * 3600 + 1800 + (i % 300) * 2.5)
        status = 500 if burst or rng.random() < 0.05 else 200
        rows.append((f"r{i}", t, "/predict/{customer_id}", "POST", status))
    rows.append(("edge", start, "/predict/{customer_id}", "POST", 503))
    df = spark.createDataFrame(rows, "request_id string, logged_at timestamp, endpoint string, "
                                     "http_method string, status_code int")
    got = alerts.error_rate_alert(df, threshold=0.1, start=start, end=end).collect()
    ticks = _ticks(start, end)
    want = []
    for status in sorted({r[4] for r in rows if r[4] >= 300}):
        ev = [r[1] for r in rows if r[4] == status]
        holds = [sum(1 for e in ev if t - dt.timedelta(minutes=5) < e <= t) / 300 > 0.1 for t in ticks]
        want += [(status, *run) for run in _runs(ticks, holds, 1)]
    assert sorted((r["status_code"], r["started_at"].replace(tzinfo=UTC), r["ended_at"].replace(tzinfo=UTC),
                   r["ticks"]) for r in got) == sorted(want)
    assert want, "the built rows should fire the rule"


def test_no_feedback_alert_matches_tick_replay(spark):
    start, end = T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=4)
    times = [T0 + dt.timedelta(hours=h) for h in (1, 2, 30, 31)] + [T0 + dt.timedelta(days=3, hours=5)]
    df = spark.createDataFrame([(t,) for t in times], "logged_at timestamp")
    got = alerts.no_feedback_alert(df, start=start, end=end).collect()
    ticks = _ticks(start, end)
    holds = [not any(t - dt.timedelta(hours=24) < e <= t for e in times) for t in ticks]
    want = _runs(ticks, holds, 60)
    assert sorted((r[0].replace(tzinfo=UTC), r[1].replace(tzinfo=UTC), r[2]) for r in got) == want
    assert want


def test_high_latency_alert_matches_tick_replay(spark):
    rng = random.Random(4)
    start, end = T0 + dt.timedelta(minutes=5), T0 + dt.timedelta(hours=2)
    rows = []
    for i in range(600):
        t = T0 + dt.timedelta(seconds=i * 11 + rng.random())
        slow = 2400 <= i * 11 <= 3300
        rows.append((f"r{i}", t, "/batch_predict" if i % 2 else "/health",
                     rng.uniform(2500, 4000) if slow else rng.uniform(10, 300)))
    df = spark.createDataFrame(rows, "request_id string, logged_at timestamp, endpoint string, duration_ms double")
    got = alerts.high_latency_alert(df, start=start, end=end).collect()
    ticks = _ticks(start, end)

    def p95(vals):
        vals = sorted(vals)
        pos = (len(vals) - 1) * 0.95
        lo = int(pos)
        return vals[lo] + (vals[min(lo + 1, len(vals) - 1)] - vals[lo]) * (pos - lo)

    holds = []
    for t in ticks:
        vals = [r[3] for r in rows if r[2] == "/batch_predict" and t - dt.timedelta(minutes=5) < r[1] <= t]
        holds.append(bool(vals) and p95(vals) > 2000)
    want = _runs(ticks, holds, 2)
    assert sorted((r[0].replace(tzinfo=UTC), r[1].replace(tzinfo=UTC), r[2]) for r in got) == want
    assert want


def test_a_busy_client_is_judged_in_several_parts(spark):
    """Ten bursts with pauses, made up for the test: each is dealt by its own key."""
    rows = [(f"r{i:04d}", "hot", T0 + dt.timedelta(seconds=100 * (i // 50) + i % 50 / 10), "free", False) for i in range(500)]
    df = spark.createDataFrame(rows, "request_id string, client_id string, logged_at timestamp, tier string, blocked boolean")
    parts = _ordered(df, [], 60_000_000).groupBy("client_id", "_spell").count().collect()
    assert len(parts) == 10 and {r["count"] for r in parts} == {50}
    want = _window_replay(rows, 7, 60)
    assert all((r["allowed"], r["remaining"]) == want[r["request_id"]][:2] for r in throttle_window(df, 7, 60).collect())
