"""Binary classification metrics over any (label, score) table.

``scored`` has a boolean ``actual`` and a double ``score``. Curves and AUC
are built from per-distinct-score counts and running sums in descending
score order (``running_totals``), so no window runs in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.columns import count_if
from churnlens.functions.ranking import running_totals


def _safe(num: Column, den: Column) -> Column:
    """num / den, 0 when den is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def _counts(scored: DataFrame, threshold: float) -> DataFrame:
    pred = F.col("score") > threshold
    act = F.col("actual")
    return scored.agg(count_if(act & pred).alias("tp"), count_if(~act & pred).alias("fp"),
                      count_if(~act & ~pred).alias("tn"), count_if(act & ~pred).alias("fn"))


def binary_metrics(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """tp, fp, tn, fn, accuracy, precision, recall and F1 of the churn class."""
    c = _counts(scored, threshold)
    tp, fp, tn, fn = (F.col(n) for n in ("tp", "fp", "tn", "fn"))
    precision = _safe(tp, tp + fp)
    recall = _safe(tp, tp + fn)
    return c.select(
        "tp", "fp", "tn", "fn",
        _safe(tp + tn, tp + fp + tn + fn).alias("accuracy"),
        precision.alias("precision"), recall.alias("recall"),
        _safe(2 * precision * recall, precision + recall).alias("f1"))


def confusion_matrix(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Four (actual, predicted) cells with counts, zero cells included."""
    c = _counts(scored, threshold)
    cells = F.array(
        F.struct(F.lit(True).alias("actual"), F.lit(True).alias("predicted"), F.col("tp").alias("count")),
        F.struct(F.lit(False).alias("actual"), F.lit(True).alias("predicted"), F.col("fp").alias("count")),
        F.struct(F.lit(False).alias("actual"), F.lit(False).alias("predicted"), F.col("tn").alias("count")),
        F.struct(F.lit(True).alias("actual"), F.lit(False).alias("predicted"), F.col("fn").alias("count")))
    return c.select(F.inline(cells))


def classification_report(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per-class precision, recall, F1 and support with macro and weighted means."""
    c = _counts(scored, threshold)
    tp, fp, tn, fn = (F.col(n) for n in ("tp", "fp", "tn", "fn"))
    n = tp + fp + tn + fn
    p1, r1 = _safe(tp, tp + fp), _safe(tp, tp + fn)
    p0, r0 = _safe(tn, tn + fn), _safe(tn, tn + fp)
    f1_1, f1_0 = _safe(2 * p1 * r1, p1 + r1), _safe(2 * p0 * r0, p0 + r0)
    s1, s0 = tp + fn, tn + fp
    acc = _safe(tp + tn, n)

    def row(label: str, p: Column, r: Column, f: Column, s: Column) -> Column:
        return F.struct(F.lit(label).alias("class_label"), p.alias("precision"),
                        r.alias("recall"), f.alias("f1"), s.cast("bigint").alias("support"))

    def weighted(a: Column, b: Column) -> Column:
        return _safe(a * s0 + b * s1, n)

    rows = F.array(
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", acc, acc, acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f1_0, f1_1), n))
    return c.select(F.inline(rows))


def score_counts(scored: DataFrame) -> DataFrame:
    """Per distinct score (descending order): positives and negatives, with running sums."""
    per = scored.groupBy("score").agg(count_if(F.col("actual")).alias("pos"),
                                      count_if(~F.col("actual")).alias("neg"))
    return running_totals(per, [F.col("score").desc()],
                          sums={"cum_pos": F.col("pos"), "cum_neg": F.col("neg")},
                          position="_rank", totals=True)


def roc_curve(scored: DataFrame) -> DataFrame:
    """fpr and tpr at each distinct score s, counting rows with score >= s as churn."""
    r = score_counts(scored)
    return r.select(F.col("score").alias("threshold"),
                    _safe(F.col("cum_neg"), F.col("cum_neg_total")).alias("fpr"),
                    _safe(F.col("cum_pos"), F.col("cum_pos_total")).alias("tpr"))


def pr_curve(scored: DataFrame) -> DataFrame:
    """Precision and recall at each distinct score."""
    r = score_counts(scored)
    return r.select(F.col("score").alias("threshold"),
                    _safe(F.col("cum_pos"), F.col("cum_pos") + F.col("cum_neg")).alias("precision"),
                    _safe(F.col("cum_pos"), F.col("cum_pos_total")).alias("recall"))


def roc_auc(scored: DataFrame) -> DataFrame:
    """P(random churner scores above a random non-churner), ties counting half.

    Per distinct score s: neg(s) x (churners scoring above s + pos(s) / 2),
    summed and divided by positives x negatives.
    """
    r = score_counts(scored)
    above = F.col("cum_pos") - F.col("pos")
    row = r.agg(F.sum(F.col("neg").cast("double") * (above + F.col("pos") / 2.0)).alias("_w"),
                F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"))
    return row.select(
        F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("bigint").alias("negatives"),
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("_w") / (F.col("positives") * F.col("negatives"))).alias("auc"))


def roc_auc_by(scored: DataFrame, by: str) -> DataFrame:
    """Positives, negatives and AUC of every group of ``by``, all from one running total."""
    per = scored.groupBy(by, "score").agg(count_if(F.col("actual")).alias("pos"), count_if(~F.col("actual")).alias("neg"))
    ranked = running_totals(per, [F.col(by), F.col("score").desc()], sums={"cum_pos": F.col("pos")}, position="_rank")
    above = F.col("cum_pos") - F.col("pos")  # the groups before this one included
    found = ranked.groupBy(by).agg(F.sum(F.col("neg").cast("double") * (above + F.col("pos") / 2.0)).alias("_w"), F.min(above).alias("_before"),
                                   F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"))
    return found.select(by, "positives", "negatives", F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0),
        (F.col("_w") - F.col("_before") * F.col("negatives")) / (F.col("positives") * F.col("negatives"))).alias("auc"))


def auc_of(scored: DataFrame) -> float | None:
    """The AUC as a Python number (one aggregate row)."""
    return roc_auc(scored).first()["auc"]
