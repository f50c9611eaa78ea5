"""What the served predictions were worth: accuracy against reported outcomes, revenue at risk, campaign value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.asof import latest_before
from churnlens.functions.columns import count_if, dec_sum, ratio
from churnlens.functions.ranking import running_totals


def latest_prediction(predictions: DataFrame) -> DataFrame:
    """Per customer, the churn probability logged last (ties: greatest request_id)."""
    return predictions.groupBy("customer_id").agg(
        F.max(F.struct("logged_at", "request_id", "churn_probability")).alias("_last")).select(
        "customer_id", F.col("_last.churn_probability").alias("churn_probability"))


def grouped_auc(scored: DataFrame, group: str) -> DataFrame:
    """AUC per group of rows (group, actual, score), ties counting half; null where a class is missing.

    Scores are folded to counts, and one running total over all groups tells how
    many negatives lie below each score.
    """
    folded = scored.groupBy(group, "score").agg(count_if(F.col("actual")).alias("_churners"), count_if(~F.col("actual")).alias("_others"))
    placed = running_totals(folded, [group, "score"], sums={"_through": F.col("_others")})
    below = F.col("_through") - F.col("_others")
    sums = placed.groupBy(group).agg(
        F.sum("_churners").alias("_p"), F.sum("_others").alias("_n"), F.min(below).alias("_start"),
        F.sum(F.col("_churners") * (below + F.col("_others") / 2.0)).alias("_won"))
    return sums.select(group, ratio(F.col("_won") - F.col("_start") * F.col("_p"), F.col("_p") * F.col("_n")).alias("auc"))


def evaluate_served_predictions(predictions: DataFrame, feedback: DataFrame) -> DataFrame:
    """Per model version: predictions served, and how they fared against the outcomes reported later.

    Every outcome judges the customer's latest prediction at or before it.
    """
    values = ["model_version", "churn_probability", "will_churn"]
    outcomes = feedback.filter(F.col("actual_churn").isNotNull()).select("customer_id", "logged_at", "actual_churn")
    judged = latest_before(outcomes, predictions, "customer_id", "logged_at", "request_id", values).filter(
        F.col("matched").isNotNull()).select(F.col("actual_churn").alias("actual"), "matched.*").checkpoint()
    said, true = F.col("will_churn"), F.col("actual")
    tp, fp, fn = count_if(said & true), count_if(said & ~true), count_if(~said & true)

    def share(part, whole):
        return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))

    measures = judged.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("outcomes"), F.avg((said == true).cast("double")).alias("accuracy"),
        share(tp, tp + fp).alias("precision"), share(tp, tp + fn).alias("recall"), share(2 * tp, 2 * tp + fp + fn).alias("f1"),
        F.avg("churn_probability").alias("mean_probability"), F.avg(true.cast("double")).alias("churn_share"))
    auc = grouped_auc(judged.select("model_version", "actual", F.col("churn_probability").alias("score")), "model_version")
    served = predictions.groupBy("model_version").agg(F.count(F.lit(1)).alias("predictions"))
    return served.join(measures, "model_version", "left").join(auc, "model_version", "left").select(
        "model_version", "predictions", F.coalesce("outcomes", F.lit(0)).cast("bigint").alias("outcomes"),
        "accuracy", "precision", "recall", "f1", "auc", "mean_probability", "churn_share")


def revenue_at_risk(customers: DataFrame, predictions: DataFrame) -> DataFrame:
    """Monthly revenue and the part expected to churn: in total, by province, plan and risk level."""
    p, charge = F.col("churn_probability"), F.coalesce("monthly_charges", F.lit(0))
    level = F.when(p > 0.7, "high").when(p > 0.3, "medium").when(p.isNotNull(), "low").otherwise("unscored")
    rows = customers.select("customer_id", "province", "subscription_type", charge.alias("_charge")).join(
        latest_prediction(predictions), "customer_id", "left")
    # Every customer counts once in each dimension.
    views = F.array(*[F.struct(F.lit(name).alias("dimension"), value.alias("value")) for name, value in {
        "all": F.lit("all"), "province": F.col("province"), "subscription_type": F.col("subscription_type"),
        "risk_level": level}.items()])
    total = rows.select(F.inline(views), "_charge", p).groupBy("dimension", "value").agg(
        F.count(F.lit(1)).alias("customers"), dec_sum(F.col("_charge")).alias("monthly_revenue"),
        F.coalesce(F.sum(p * F.col("_charge").cast("double")), F.lit(0.0)).alias("expected_loss"))
    return total.withColumn("loss_share", ratio(F.col("expected_loss"), F.col("monthly_revenue")))


def campaign_value(predictions: DataFrame, labels: DataFrame, contact_cost: float = 50.0, customer_value: float = 1200.0,
                   stay_share: float = 0.6) -> DataFrame:
    """Cost and gain of contacting every customer above a churn probability, for thresholds 0.1 to 0.9."""
    thresholds = [i / 10 for i in range(1, 10)]
    rows = latest_prediction(predictions).join(labels.select("customer_id", "is_churned"), "customer_id")
    p, churned = F.col("churn_probability"), F.col("is_churned")
    counts = rows.agg(F.array(*[F.struct(
        F.lit(t).alias("threshold"), count_if(p > t).alias("contacted"), count_if((p > t) & churned).alias("churners_contacted"),
        count_if(churned & ~(p > t)).alias("churners_missed")) for t in thresholds]).alias("_rows"))
    valued = counts.select(F.inline("_rows")).withColumns({
        "cost": F.col("contacted") * contact_cost,
        "saved_value": F.col("churners_contacted") * F.lit(customer_value * stay_share)}).withColumn(
        "net_value", F.col("saved_value") - F.col("cost"))
    best = valued.agg(F.max(F.struct("net_value", "threshold"))["threshold"].alias("_best"))
    return valued.crossJoin(F.broadcast(best)).withColumn("is_best", F.col("threshold") == F.col("_best")).drop("_best")
