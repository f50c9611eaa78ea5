"""Per-client rate limiting replayed over the request log.

Admission depends on earlier admissions, so each client's requests are
judged in order (logged_at, then request_id). But once a client has been idle
for long enough, its window is empty and its bucket full, as if it had never
sent anything. Requests are cut there into busy spells, and the spells of one
client are judged in parallel. ``mapInPandas`` streams them in order and keeps
only the current limiter state: the admitted times inside the trailing window
(at most ``limit`` of them) or a token balance. Memory per task is bounded by
the batch size and the limit, however many requests one client sends.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Quotas per tier: requests per minute, per hour, and burst size.
TIER_LIMITS = {
    "free": (60, 1_000, 10),
    "premium": (300, 10_000, 50),
    "enterprise": (1_000, 50_000, 200),
}


class SlidingWindow:
    """Admit when fewer than ``limit`` admitted requests lie in [t - window, t]."""

    def __init__(self, limit: int, window_us: int):
        self.limit = limit
        self.window_us = window_us
        self.admitted: deque[int] = deque()

    def offer(self, t: int) -> tuple[bool, int, int | None]:
        while self.admitted and self.admitted[0] < t - self.window_us:
            self.admitted.popleft()
        allowed = len(self.admitted) < self.limit
        if allowed:
            self.admitted.append(t)
        remaining = max(0, self.limit - len(self.admitted))
        reset = self.admitted[0] + self.window_us if self.admitted else None
        return allowed, remaining, reset


class TokenBucket:
    """Starts full; refills ``rate`` tokens per second up to ``capacity``; admission spends one."""

    def __init__(self, capacity: float, rate_per_s: float):
        self.capacity = float(capacity)
        self.rate = float(rate_per_s)
        self.tokens = float(capacity)
        self.last: int | None = None

    def offer(self, t: int) -> tuple[bool, float]:
        if self.last is not None:
            self.tokens = min(self.capacity, self.tokens + (t - self.last) / 1e6 * self.rate)
        self.last = t
        allowed = self.tokens >= 1.0
        if allowed:
            self.tokens -= 1.0
        return allowed, self.tokens


def _ordered(requests: DataFrame, cols: list[str], idle_us: int) -> DataFrame:
    """Rows dealt by client and busy spell (``_spell``) and sorted for a sequential replay.

    A spell ends where no request follows for more than ``idle_us``. To find the
    spells, a client's requests are first folded to one row per interval of
    that length, inside which no such pause fits. ``_first`` is the client's
    first request, with ``cols``.
    """
    base = requests.select("request_id", "client_id", F.unix_micros("logged_at").alias("_t"), *cols)
    interval = F.floor(F.col("_t") / idle_us)
    busy = base.groupBy("client_id", interval.alias("_interval")).agg(
        F.min("_t").alias("_from"), F.max("_t").alias("_to"), F.min(F.struct("_t", "request_id", *cols)).alias("_first"))
    of_client = Window.partitionBy("client_id").orderBy("_interval")
    paused = F.col("_from") - F.lag("_to").over(of_client) > idle_us
    spells = busy.withColumn("_start", F.when(paused, 1).otherwise(0)).select(
        F.col("client_id").alias("_client"), "_interval", F.sum("_start").over(of_client).alias("_spell"),
        F.first("_first").over(of_client).alias("_first"))
    return (base.join(spells, (F.col("client_id") == F.col("_client")) & (interval == F.col("_interval")))
                .select(*base.columns, "_spell", "_first").repartition("client_id", "_spell")
                .sortWithinPartitions("client_id", "_spell", "_t", "request_id"))


def throttle_window(requests: DataFrame, limit: int = 60, seconds: int = 60) -> DataFrame:
    """Sliding-window decision, remaining quota and reset time per request.

    ``requests`` has request_id, client_id and logged_at, one row per request.
    """
    window_us = seconds * 1_000_000

    def replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        spell, lim = None, None
        for pdf in batches:
            n = len(pdf)
            allowed = np.zeros(n, dtype=bool)
            remaining = np.zeros(n, dtype=np.int32)
            reset = np.zeros(n, dtype=np.int64)
            has_reset = np.zeros(n, dtype=bool)
            for i, (*s, t) in enumerate(zip(pdf["client_id"], pdf["_spell"], pdf["_t"])):
                if s != spell:
                    spell, lim = s, SlidingWindow(limit, window_us)
                a, r, z = lim.offer(int(t))
                allowed[i], remaining[i] = a, r
                if z is not None:
                    reset[i], has_reset[i] = z, True
            reset_at = pd.Series(reset, dtype="Int64")
            reset_at[~has_reset] = pd.NA
            yield pd.DataFrame({
                "request_id": pdf["request_id"], "client_id": pdf["client_id"],
                "_t": pdf["_t"], "allowed": allowed, "remaining": remaining,
                "_reset": reset_at.to_numpy()})

    schema = "request_id string, client_id string, _t long, allowed boolean, remaining int, _reset long"
    out = _ordered(requests, [], window_us).drop("_first").mapInPandas(replay, schema)
    return out.select("request_id", "client_id", F.timestamp_micros("_t").alias("logged_at"),
                      "allowed", "remaining", F.timestamp_micros("_reset").alias("reset_at"))


def throttle_bucket(requests: DataFrame, capacity: float = 10, rate: float = 1.0) -> DataFrame:
    """Token-bucket decision and balance after it per request."""

    def replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        spell, bucket = None, None
        for pdf in batches:
            n = len(pdf)
            allowed = np.zeros(n, dtype=bool)
            tokens = np.zeros(n, dtype=np.float64)
            for i, (*s, t) in enumerate(zip(pdf["client_id"], pdf["_spell"], pdf["_t"])):
                if s != spell:
                    spell, bucket = s, TokenBucket(capacity, rate)
                allowed[i], tokens[i] = bucket.offer(int(t))
            yield pd.DataFrame({"request_id": pdf["request_id"], "client_id": pdf["client_id"],
                                "_t": pdf["_t"], "allowed": allowed, "tokens_after": tokens})

    schema = "request_id string, client_id string, _t long, allowed boolean, tokens_after double"
    # Without a refill no pause ever fills the bucket again.
    full_again = int(capacity / rate * 1e6) + 1 if rate > 0 else 1 << 60
    out = _ordered(requests, [], full_again).drop("_first").mapInPandas(replay, schema)
    return out.select("request_id", "client_id", F.timestamp_micros("_t").alias("logged_at"),
                      "allowed", "tokens_after")


def quota_audit(requests: DataFrame, limits: dict[str, tuple[int, int, int]] = TIER_LIMITS) -> DataFrame:
    """Minute, hour and burst quotas per client tier, blocked keys refused first.

    ``requests`` has request_id, client_id, logged_at, tier and blocked. A
    client keeps the tier of its first request; each limiter is charged
    only by the requests it admits, and blocked requests charge nothing.
    """
    default = limits.get("free")

    def replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        spell = None
        tier = None
        minute = hour = burst = None
        for pdf in batches:
            n = len(pdf)
            out_tier = np.empty(n, dtype=object)
            m_ok = np.zeros(n, dtype=bool)
            h_ok = np.zeros(n, dtype=bool)
            b_ok = np.zeros(n, dtype=bool)
            blocked = pdf["blocked"].to_numpy(dtype=bool)
            tiers = pdf["first_tier"].to_numpy()
            for i, (*s, t) in enumerate(zip(pdf["client_id"], pdf["_spell"], pdf["_t"])):
                if s != spell:
                    spell, tier = s, tiers[i]
                    per_min, per_hour, size = limits.get(tier, default)
                    minute = SlidingWindow(per_min, 60_000_000)
                    hour = SlidingWindow(per_hour, 3_600_000_000)
                    burst = TokenBucket(size, per_min / 60.0)
                out_tier[i] = tier
                if blocked[i]:
                    continue
                m_ok[i] = minute.offer(int(t))[0]
                h_ok[i] = hour.offer(int(t))[0]
                b_ok[i] = burst.offer(int(t))[0]
            yield pd.DataFrame({
                "request_id": pdf["request_id"], "client_id": pdf["client_id"],
                "tier": out_tier, "blocked": blocked, "minute_ok": m_ok, "hour_ok": h_ok,
                "burst_ok": b_ok, "allowed": ~blocked & m_ok & h_ok & b_ok})

    schema = ("request_id string, client_id string, tier string, blocked boolean, "
              "minute_ok boolean, hour_ok boolean, burst_ok boolean, allowed boolean")
    idle = max(3_600_000_000, *(int(size / per_min * 60e6) + 1 for per_min, _, size in limits.values()))
    rows = _ordered(requests, ["tier", "blocked"], idle).withColumn("first_tier", F.col("_first.tier")).drop("_first")
    return rows.mapInPandas(replay, schema)
