"""Alert rules over the service logs, evaluated at one-minute ticks.

A rule's condition is judged at every tick t over the events with event
time in (t - range, t]. An event at time ts falls in the window of tick t
exactly when its ceiling minute c satisfies t - range < c <= t, so events
are first counted per (series, ceiling minute) and each minute bucket is
spread over the ticks whose window holds it. The work is proportional to
the number of occupied minutes times the range in minutes, never to the
number of events times the number of ticks.

A rule fires at t when its condition has held at t and at the ``hold``
ticks before it; each maximal run of firing ticks becomes one row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.columns import count_if, minute_ceiling
from churnlens.functions.quantiles import exact_quantiles

UTC = dt.timezone.utc
END = dt.datetime(2024, 4, 1, tzinfo=UTC)


def _minute_index(ts: Column, start: dt.datetime) -> Column:
    return ((F.unix_seconds(ts) - F.lit(int(start.timestamp()))) / 60).cast("bigint")


def _tick(index: Column, start: dt.datetime) -> Column:
    return F.timestamp_seconds(F.lit(int(start.timestamp())) + index * 60)


def spread_minutes(buckets: DataFrame, range_minutes: int, start: dt.datetime,
                   end: dt.datetime, groups: list[str], sums: list[str]) -> DataFrame:
    """Sum per-minute counts into each tick whose trailing window holds the minute.

    ``buckets`` has ``groups``, ``_minute`` (ceiling minute) and the ``sums``
    columns. Returns (groups, _idx, sums) for ticks in [start, end] that
    have at least one event in their window.
    """
    last = int((end - start).total_seconds() // 60)
    spread = buckets.select(
        *groups, *sums,
        F.explode(F.sequence(F.lit(0), F.lit(range_minutes - 1))).alias("_k"),
        _minute_index(F.col("_minute"), start).alias("_m"))
    spread = spread.withColumn("_idx", F.col("_m") + F.col("_k"))
    spread = spread.filter((F.col("_idx") >= 0) & (F.col("_idx") <= last))
    return spread.groupBy(*groups, "_idx").agg(*[F.sum(c).alias(c) for c in sums])


def firing_runs(holding: DataFrame, groups: list[str], hold: int, start: dt.datetime,
                peak: Column | None = None) -> DataFrame:
    """Maximal runs of firing ticks from the ticks where a condition holds.

    ``holding`` has ``groups`` and ``_idx`` (tick number from ``start``) for
    each tick where the condition holds. Consecutive holding ticks form a
    run [s, e]; its firing ticks are [s + hold, e]. ``peak`` is aggregated
    over the firing ticks only.
    """
    order = Window.partitionBy(*groups).orderBy("_idx")
    runs = holding.withColumn("_run", F.col("_idx") - F.row_number().over(order))
    runs = runs.withColumn("_first", F.min("_idx").over(Window.partitionBy(*groups, "_run")))
    firing = runs.filter(F.col("_idx") >= F.col("_first") + hold)
    aggs = [F.min("_idx").alias("_s"), F.max("_idx").alias("_e"), F.count(F.lit(1)).alias("ticks")]
    if peak is not None:
        aggs.append(F.max(peak).alias("_peak"))
    out = firing.groupBy(*groups, "_run").agg(*aggs)
    cols = [*groups, _tick(F.col("_s"), start).alias("started_at"),
            _tick(F.col("_e"), start).alias("ended_at"), "ticks"]
    if peak is not None:
        cols.append("_peak")
    return out.select(*cols)


def _buckets(events: DataFrame, groups: list[str], sums: dict[str, Column]) -> DataFrame:
    return events.groupBy(*groups, minute_ceiling("logged_at").alias("_minute")).agg(
        *[expr.alias(name) for name, expr in sums.items()])


def no_feedback_alert(feedback: DataFrame, hours: int = 24, hold: int = 60,
                      start: dt.datetime = dt.datetime(2024, 1, 2, tzinfo=UTC),
                      end: dt.datetime = END) -> DataFrame:
    """Runs of ticks with no feedback in the trailing ``hours``, held ``hold`` ticks.

    Silence cannot be counted from rows, so the holding ticks are the gaps
    between occupied minutes: after an event minute c the condition holds
    from c + range until the next event minute. The ordered pass runs over
    distinct occupied minutes, a set bounded by the calendar.
    """
    rng = hours * 60
    last = int((end - start).total_seconds() // 60)
    minutes = (feedback.select(_minute_index(minute_ceiling("logged_at"), start).alias("_m"))
               .distinct())
    w = Window.orderBy("_m")
    gaps = minutes.select((F.col("_m") + rng).alias("_from"),
                          (F.lead("_m").over(w) - 1).alias("_to"))
    first = minutes.agg(F.min("_m").alias("_m0"))
    head = first.select(F.lit(0).cast("bigint").alias("_from"), (F.col("_m0") - 1).alias("_to"))
    spans = gaps.unionByName(head).select(
        F.greatest(F.col("_from"), F.lit(0)).alias("_from"),
        F.least(F.coalesce(F.col("_to"), F.lit(last)), F.lit(last)).alias("_to"))
    spans = spans.filter(F.col("_from") <= F.col("_to"))
    # With no feedback at all every tick holds.
    everything = feedback.sparkSession.createDataFrame([(0, last)], "_from bigint, _to bigint")
    empty = minutes.limit(1).count() == 0
    spans = everything if empty else spans
    firing = spans.select((F.col("_from") + hold).alias("_s"), F.col("_to").alias("_e"))
    firing = firing.filter(F.col("_s") <= F.col("_e"))
    return firing.select(_tick(F.col("_s"), start).alias("started_at"),
                         _tick(F.col("_e"), start).alias("ended_at"),
                         (F.col("_e") - F.col("_s") + 1).cast("bigint").alias("ticks"))


def error_rate_alert(requests: DataFrame, threshold: float = 0.1, range_minutes: int = 5,
                     hold: int = 1, start: dt.datetime = dt.datetime(2024, 1, 1, 0, 5, tzinfo=UTC),
                     end: dt.datetime = END) -> DataFrame:
    """Per (endpoint, method, status): non-2xx errors per second over the range above threshold."""
    status = F.col("status_code")
    errors = requests.filter(status.isNotNull() & ((status < 200) | (status > 299)))
    groups = ["endpoint", "http_method", "status_code"]
    b = _buckets(errors, groups, {"_n": F.count(F.lit(1))})
    per_tick = spread_minutes(b, range_minutes, start, end, groups, ["_n"])
    seconds = range_minutes * 60.0
    holding = per_tick.withColumn("_rate", F.col("_n") / seconds).filter(F.col("_rate") > threshold)
    runs = firing_runs(holding, groups, hold, start, F.col("_rate"))
    return runs.select(*groups, "started_at", "ended_at", "ticks",
                       F.col("_peak").alias("peak_rate"))


def unbalanced_predictions_alert(predictions: DataFrame, high: float = 0.8, low: float = 0.1,
                                 range_minutes: int = 60, hold: int = 5,
                                 start: dt.datetime = dt.datetime(2024, 1, 1, 1, 0, tzinfo=UTC),
                                 end: dt.datetime = END) -> DataFrame:
    b = _buckets(predictions, [], {"_n": F.count(F.lit(1)), "_churn": count_if(F.col("will_churn"))})
    per_tick = spread_minutes(b, range_minutes, start, end, [], ["_n", "_churn"])
    share = F.col("_churn") / F.col("_n")
    holding = per_tick.filter((F.col("_n") > 0) & ((share > high) | (share < low)))
    return firing_runs(holding, [], hold, start)


def low_volume_alert(predictions: DataFrame, threshold: float = 0.1, range_minutes: int = 5,
                     hold: int = 5, start: dt.datetime = dt.datetime(2024, 1, 1, 0, 5, tzinfo=UTC),
                     end: dt.datetime = END) -> DataFrame:
    """Per (model_version, will_churn) series: predictions per second below threshold.

    Low volume includes silence, so each series gets its full tick range
    (from its first prediction's minute) generated with ``sequence``; the
    number of series is small and the range is bounded by the calendar.
    """
    groups = ["model_version", "will_churn"]
    last = int((end - start).total_seconds() // 60)
    b = _buckets(predictions, groups, {"_n": F.count(F.lit(1))})
    per_tick = spread_minutes(b, range_minutes, start, end, groups, ["_n"])
    series = b.groupBy(*groups).agg(F.min("_minute").alias("_born"))
    series = series.filter(_minute_index(F.col("_born"), start) <= last)
    spine = series.select(
        *groups,
        F.explode(F.sequence(F.greatest(_minute_index(F.col("_born"), start), F.lit(0).cast("bigint")),
                             F.lit(last).cast("bigint"))).alias("_idx"))
    j = spine.join(per_tick, [*groups, "_idx"], "left")
    holding = j.filter(F.coalesce(F.col("_n"), F.lit(0)) / (range_minutes * 60.0) < threshold)
    return firing_runs(holding, groups, hold, start)


def model_drift_alert(feedback: DataFrame, threshold: int = 10, range_minutes: int = 60,
                      hold: int = 1, start: dt.datetime = dt.datetime(2024, 1, 1, 1, 0, tzinfo=UTC),
                      end: dt.datetime = END) -> DataFrame:
    wrong = feedback.filter(F.col("predicted_churn") != F.col("actual_churn"))
    b = _buckets(wrong, [], {"_n": F.count(F.lit(1))})
    per_tick = spread_minutes(b, range_minutes, start, end, [], ["_n"])
    holding = per_tick.filter(F.col("_n") > threshold)
    runs = firing_runs(holding, [], hold, start, F.col("_n"))
    return runs.select("started_at", "ended_at", "ticks", F.col("_peak").cast("bigint").alias("peak"))


PREDICT_ENDPOINTS = ["/predict/{customer_id}", "/batch_predict"]


def high_latency_alert(requests: DataFrame, threshold_ms: float = 2000.0, quantile: float = 0.95,
                       range_minutes: int = 5, hold: int = 2,
                       start: dt.datetime = dt.datetime(2024, 1, 1, 0, 5, tzinfo=UTC),
                       end: dt.datetime = END, endpoints: list[str] = PREDICT_ENDPOINTS) -> DataFrame:
    """Exact windowed p95 of prediction latency above the threshold.

    The quantile can only exceed the threshold in windows holding at least
    one slower request, so only the minutes feeding such candidate ticks
    are spread over their ticks before the exact percentile is taken.
    """
    last = int((end - start).total_seconds() // 60)
    req = (requests.filter(F.col("endpoint").isin(*endpoints))
                   .select("duration_ms", _minute_index(minute_ceiling("logged_at"), start).alias("_m")))
    slow = req.filter(F.col("duration_ms") > threshold_ms).select("_m").distinct()

    def shifted(df: DataFrame, col: str, sign: int, out: str) -> DataFrame:
        k = df.select("*", F.explode(F.sequence(F.lit(0), F.lit(range_minutes - 1))).alias("_k"))
        return k.withColumn(out, F.col(col) + F.col("_k") * sign).drop("_k")

    candidate_ticks = shifted(slow, "_m", 1, "_idx").select("_idx").distinct()
    candidate_minutes = shifted(candidate_ticks, "_idx", -1, "_m").select("_m").distinct()
    # Both candidate sets are bounded by the number of minutes in the range.
    feeding = req.join(F.broadcast(candidate_minutes), "_m", "left_semi")
    spread = shifted(feeding, "_m", 1, "_idx").select("duration_ms", "_idx")
    spread = spread.filter((F.col("_idx") >= 0) & (F.col("_idx") <= last))
    spread = spread.join(F.broadcast(candidate_ticks), "_idx", "left_semi")
    per_tick = (exact_quantiles(spread, "_idx", "duration_ms", [quantile], "_p")
                .withColumn("_p", F.col("_p")[0]))
    holding = per_tick.filter(F.col("_p") > threshold_ms)
    runs = firing_runs(holding, [], hold, start, F.col("_p"))
    return runs.select("started_at", "ended_at", "ticks", F.col("_peak").alias("peak_p95_ms"))


def model_alerts(predictions: DataFrame, feedback: DataFrame, requests: DataFrame) -> DataFrame:
    """All six rules as one table of firing episodes.

    ``series`` names the rule's grouping values (empty for global rules);
    ``peak`` is the rule's largest value within the episode where it has one.
    """
    def tag(df: DataFrame, alert: str, series: Column, peak: Column | None) -> DataFrame:
        return df.select(F.lit(alert).alias("alert"), series.alias("series"), "started_at",
                         "ended_at", "ticks",
                         (peak if peak is not None else F.lit(None)).cast("double").alias("peak"))

    none = F.lit("")
    return (tag(unbalanced_predictions_alert(predictions), "unbalanced_predictions", none, None)
            .unionByName(tag(low_volume_alert(predictions), "low_volume",
                             F.concat_ws("/", "model_version", F.col("will_churn").cast("string")), None))
            .unionByName(tag(model_drift_alert(feedback), "model_drift", none, F.col("peak")))
            .unionByName(tag(no_feedback_alert(feedback), "no_feedback", none, None))
            .unionByName(tag(high_latency_alert(requests), "high_latency", none, F.col("peak_p95_ms")))
            .unionByName(tag(error_rate_alert(requests), "error_rate",
                             F.concat_ws(" ", "endpoint", "http_method",
                                         F.col("status_code").cast("string")),
                             F.col("peak_rate"))))
