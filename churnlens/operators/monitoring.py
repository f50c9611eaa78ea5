"""Batch and streaming-compatible views of the scoring service's logs.

Every windowed operator here takes a batch or a streaming DataFrame: window
starts are plain column arithmetic from a fixed origin, so the same
expression serves ``groupBy`` on a table and a stateful stream aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.columns import count_if, ratio
from churnlens.functions.quantiles import exact_quantiles
from churnlens.functions.ranking import running_totals
from churnlens.operators.quality import feedback_outcome

ORIGIN = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def window_start(ts: str | Column, seconds: int, origin: dt.datetime = ORIGIN) -> Column:
    """Start of the tumbling window of ``seconds`` holding ts, aligned to ``origin``."""
    col = F.col(ts) if isinstance(ts, str) else ts
    o = int(origin.timestamp())
    micros = F.unix_micros(col) - F.lit(o * 1_000_000)
    size = seconds * 1_000_000
    return F.timestamp_micros(F.floor(micros / F.lit(size)).cast("bigint") * F.lit(size)
                              + F.lit(o * 1_000_000))


def classify_feedback(feedback: DataFrame) -> DataFrame:
    """Outcome from predicted vs actual churn, and whether the submitted type disagrees."""
    outcome = feedback_outcome(F.col("predicted_churn"), F.col("actual_churn"))
    ftype = F.col("feedback_type")
    disagrees = (ftype.isin("correct_prediction", "incorrect_prediction") & outcome.isNotNull()
                 & (ftype != outcome))
    return feedback.select("logged_at", "customer_id", "predicted_churn", "actual_churn",
                           "feedback_type", outcome.alias("outcome"),
                           F.coalesce(disagrees, F.lit(False)).alias("type_disagrees"))


def band(p: Column) -> Column:
    return F.when(p > 0.7, "High").when(p > 0.3, "Medium").otherwise("Low")


def action(p: Column) -> Column:
    return F.when(p > 0.5, "intervene").when(p > 0.3, "engage").otherwise("stable")


def risk_band(predictions: DataFrame) -> DataFrame:
    p = F.col("churn_probability")
    return predictions.select("request_id", "churn_probability", band(p).alias("risk_band"),
                              action(p).alias("action"))


def scoring_summary(predictions: DataFrame) -> DataFrame:
    return predictions.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("predictions"),
        F.count_distinct("customer_id").alias("customers"),
        count_if(F.col("churn_probability") > 0.7).alias("high_risk"),
        F.avg("churn_probability").alias("avg_probability"))


def prediction_mix(predictions: DataFrame, seconds: int = 3600) -> DataFrame:
    """Volume, rate and predicted-churn share per window and model version."""
    w = window_start("logged_at", seconds)
    agg = predictions.groupBy(w.alias("window_start"), "model_version").agg(
        F.count(F.lit(1)).alias("predictions"),
        count_if(F.col("will_churn")).alias("churn_predictions"))
    return agg.select(
        "window_start",
        (F.col("window_start") + F.expr(f"INTERVAL {seconds} SECONDS")).alias("window_end"),
        "model_version", "predictions",
        (F.col("predictions") / F.lit(float(seconds))).alias("rate"),
        "churn_predictions",
        ratio(F.col("churn_predictions"), F.col("predictions")).alias("churn_share"))


def request_stats(requests: DataFrame, seconds: int = 300) -> DataFrame:
    """Per window: rate, share answered 200 and non-2xx rate, per endpoint and ALL."""
    status = F.col("status_code")
    rows = requests.select(
        window_start("logged_at", seconds).alias("window_start"),
        F.explode(F.array(F.col("endpoint"), F.lit("ALL"))).alias("endpoint"),
        (status == 200).alias("_ok"),
        (status.isNotNull() & ((status < 200) | (status > 299))).alias("_bad"))
    agg = rows.groupBy("window_start", "endpoint").agg(
        F.count(F.lit(1)).alias("requests"), count_if(F.col("_ok")).alias("_oks"),
        count_if(F.col("_bad")).alias("_bads"))
    return agg.select("window_start", "endpoint", "requests",
                      (F.col("requests") / F.lit(float(seconds))).alias("request_rate"),
                      ratio(F.col("_oks"), F.col("requests")).alias("ok_share"),
                      (F.col("_bads") / F.lit(float(seconds))).alias("non_2xx_rate"))


def latency_quantiles(requests: DataFrame, seconds: int = 300, exact: bool = True,
                      accuracy: int = 10_000) -> DataFrame:
    """Mean and p50 / p95 / p99 of duration_ms per window.

    ``exact`` takes order statistics (linear interpolation at (n-1)q); otherwise
    ``percentile_approx`` with the given accuracy, whose rank error is at
    most n / accuracy, usable on a stream.
    """
    qs = [0.5, 0.95, 0.99]
    d = F.col("duration_ms")
    rows = requests.select(window_start("logged_at", seconds).alias("window_start"), d)
    measures = [F.count(F.lit(1)).alias("requests"), F.avg(d).alias("mean_ms")]
    if exact:
        found = exact_quantiles(rows, "window_start", "duration_ms", qs, "_q").withColumnRenamed("window_start", "_w")
        agg = rows.groupBy("window_start").agg(*measures).join(
            found, F.col("window_start").eqNullSafe(F.col("_w")), "left")
    else:
        agg = rows.groupBy("window_start").agg(
            *measures, F.percentile_approx(d, F.array(*[F.lit(q) for q in qs]), accuracy).alias("_q"))
    return agg.select("window_start", "requests", "mean_ms",
                      F.col("_q")[0].cast("double").alias("p50_ms"),
                      F.col("_q")[1].cast("double").alias("p95_ms"),
                      F.col("_q")[2].cast("double").alias("p99_ms"))


def feedback_accuracy(feedback: DataFrame, seconds: int = 3600) -> DataFrame:
    outcome = feedback_outcome(F.col("predicted_churn"), F.col("actual_churn"))
    agg = feedback.groupBy(window_start("logged_at", seconds).alias("window_start")).agg(
        F.count(F.lit(1)).alias("feedback"),
        count_if(outcome == "correct_prediction").alias("correct"),
        count_if(outcome == "incorrect_prediction").alias("incorrect"))
    return agg.select("window_start", "feedback", "correct", "incorrect",
                      (F.col("feedback") / F.lit(float(seconds))).alias("feedback_rate"),
                      ratio(F.col("correct"), F.col("correct") + F.col("incorrect")).alias("accuracy"))


# ---------------------------------------------------------------------------
# Clients and keys
# ---------------------------------------------------------------------------

def client_id() -> Column:
    """First forwarded address, else real IP, else peer address, else unknown."""
    fwd, real, peer = F.col("forwarded_for"), F.col("real_ip"), F.col("peer_ip")
    first = F.trim(F.substring_index(fwd, ",", 1))
    return (F.when(fwd.isNotNull() & (fwd != ""), first)
             .when(real.isNotNull() & (real != ""), real)
             .when(peer.isNotNull(), peer)
             .otherwise(F.lit("unknown")))


def resolve_clients(requests: DataFrame, api_keys: DataFrame) -> DataFrame:
    """Client address, tier and blocked flag of every request.

    The key table is folded to one row per key with its versions sorted by
    issue time; each request picks the latest version issued at or before
    it with array functions. Spark broadcasts the folded table while it is
    small, so the request log is not shuffled.
    """
    versions = api_keys.groupBy("api_key").agg(
        F.array_sort(F.collect_list(F.struct("issued_at", "tier", "is_blocked"))).alias("_versions"))
    j = requests.join(versions, "api_key", "left")
    usable = F.filter(F.coalesce(F.col("_versions"), F.array().cast(versions.schema["_versions"].dataType)),
                      lambda v: v["issued_at"] <= F.col("logged_at"))
    chosen = F.when(F.size(usable) > 0, F.element_at(usable, -1))
    return j.select("request_id", "logged_at", client_id().alias("client_id"),
                    F.coalesce(chosen["tier"], F.lit("free")).alias("tier"),
                    F.coalesce(chosen["is_blocked"], F.lit(False)).alias("blocked"))


# ---------------------------------------------------------------------------
# Late events
# ---------------------------------------------------------------------------

def late_event_audit(logs: dict[str, DataFrame], delay_seconds: int = 600) -> DataFrame:
    """Rows, late rows and largest lag per log, against a trailing watermark.

    A row's lag is the newest event time among rows that arrived before it
    (arrival order: ingested_at, then logged_at) minus its own event time.
    The running maximum uses the partitioned global-order helper.
    """
    parts = []
    for name, df in logs.items():
        base = df.select("ingested_at", "logged_at",
                         F.xxhash64(*[F.col(c) for c in df.columns]).alias("_tie"),
                         F.unix_micros("logged_at").alias("_ev"))
        ranked = running_totals(base, ["ingested_at", "logged_at", "_tie"],
                                maxes_before={"_newest_before": F.col("_ev")})
        lag = F.greatest(F.coalesce(F.col("_newest_before") - F.col("_ev"), F.lit(0)), F.lit(0))
        parts.append(ranked.select(F.lit(name).alias("log_name"), (lag / 1e6).alias("_lag")))
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    return allp.groupBy("log_name").agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(F.col("_lag") > delay_seconds).alias("late_rows"),
        F.coalesce(F.max("_lag"), F.lit(0.0)).cast("double").alias("max_lag_seconds"))



def score_drift(predictions: DataFrame, bins: int = 10, floor: float = 1e-4) -> DataFrame:
    """Probability distribution per model version and its drift from the first version.

    Logged probabilities fall in ``bins`` equal-width bins over [0, 1] (1.0
    in the last). ``share`` is a bin's part of its version's predictions;
    ``psi`` is the population stability index of the version against the
    lowest version string, sum((s - r) ln(s / r)) with shares floored at
    ``floor``. Every table here has one row per (version, bin).
    """
    p = F.col("churn_probability")
    b = F.least(F.floor(p * bins).cast("int") + 1, F.lit(bins))
    counts = (predictions.filter(p.isNotNull())
              .groupBy("model_version", b.alias("bin")).agg(F.count(F.lit(1)).alias("predictions")))
    versions = predictions.select("model_version").distinct()
    grid = versions.select("model_version", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    full = grid.join(counts, ["model_version", "bin"], "left").withColumn(
        "predictions", F.coalesce("predictions", F.lit(0)).cast("bigint"))
    per_version = Window.partitionBy("model_version")
    shares = full.withColumn("share", ratio(F.col("predictions"), F.sum("predictions").over(per_version)))
    ref_version = versions.agg(F.min("model_version").alias("_ref"))
    ref = (shares.join(F.broadcast(ref_version), F.col("model_version") == F.col("_ref"))
           .select("bin", F.col("share").alias("_ref_share")))
    j = shares.join(F.broadcast(ref), "bin", "left")
    s = F.greatest(F.coalesce("share", F.lit(0.0)), F.lit(floor))
    r = F.greatest(F.coalesce("_ref_share", F.lit(0.0)), F.lit(floor))
    j = j.withColumn("_term", (s - r) * F.log(s / r))
    return j.select(
        "model_version", F.col("bin").cast("int").alias("bin"),
        ((F.col("bin") - 1) / F.lit(float(bins))).alias("bin_start"),
        (F.col("bin") / F.lit(float(bins))).alias("bin_end"),
        "predictions", "share", F.sum("_term").over(per_version).alias("psi"))
