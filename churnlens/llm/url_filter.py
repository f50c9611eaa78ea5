"""URL filters: rules by host and path, and character models for the URLs that no rule covers.

Two Markov models of variable order learn how accepted and rejected URLs are
spelled. Each n-gram carries by how much its last character changes the log
ratio of the two models compared with the next shorter context, so a URL's ratio
is the plain sum over its n-grams of all lengths: a join with the table of all
n-grams seen. Divided by length, it is held against a threshold set on URLs that the
models did not see. Everything here is DataFrame operations.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.scratch import Scratch

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """Fits a host and its subdomains where the path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


def host_of(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?` or `#`, with A-Z lowered; empty without `://`."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 2)


def spelling_of(url: Column) -> Column:
    """The whole URL, with A-Z lowered up to the end of its host, where case means nothing."""
    url = F.coalesce(url, F.lit(""))
    start = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0)
    return F.concat(F.translate(start, UPPER, LOWER), F.substr(url, F.length(start) + 1))


def first_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of rule and verdict; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def grams(text: Column, order: int) -> Column:
    """All n-grams of 1 to `order` characters; `order - 1` marks in front stand for the beginning."""
    padded = F.concat(F.lit("\u0002" * (order - 1)), text, F.lit("\u0003"))
    ends = F.sequence(F.lit(order), F.length(padded))
    return F.flatten(F.transform(ends, lambda end: F.transform(
        F.sequence(F.lit(1), F.lit(order)), lambda n: F.substring(padded, end - n + 1, n))))


def url_model(urls: DataFrame, order: int = 5, trust: float = 4.0) -> DataFrame:
    """Columns gram, change and n (how often it occurs) for a table of text and accepted (boolean).

    A model's estimate for a character mixes what followed the context with the
    estimate for the context less its first character; `trust` is the weight of
    the latter in characters.
    """
    scratch = Scratch(urls.sparkSession, "url-model")
    spread = urls.repartition(urls.sparkSession.sparkContext.defaultParallelism)
    rows = spread.select("accepted", F.explode(grams(F.col("text"), order)).alias("gram"))
    counted = rows.groupBy("gram").agg(F.count_if("accepted").alias("a"), F.count_if(~F.col("accepted")).alias("b"))
    kept = scratch.save(counted.withColumn("n", F.col("a") + F.col("b")), "grams")
    single = kept.where(F.length("gram") == 1)
    total = single.agg(F.sum("a").alias("na"), F.sum("b").alias("nb"), F.count(F.lit(1)).alias("kinds"))
    level = single.join(F.broadcast(total)).select("gram", "n", *[
        ((F.col(c) + 0.5) / (F.col(f"n{c}") + 0.5 * F.col("kinds"))).alias(f"p{c}") for c in "ab"])
    level = level.withColumn("change", F.log(F.col("pa") / F.col("pb")))
    levels = [level]
    for n in range(2, order + 1):
        own = kept.where(F.length("gram") == n).withColumns({
            "context": F.substring("gram", 1, n - 1), "shorter": F.substring("gram", 2, n - 1)})
        contexts = own.groupBy("context").agg(F.sum("a").alias("ca"), F.sum("b").alias("cb"))
        below = levels[-1].select(F.col("gram").alias("shorter"), F.col("pa").alias("qa"), F.col("pb").alias("qb"))
        level = own.join(contexts, "context").join(below, "shorter").select("gram", "n", *[
            ((F.col(c) + trust * F.col(f"q{c}")) / (F.col(f"c{c}") + trust)).alias(f"p{c}") for c in "ab"], "qa", "qb")
        level = level.select("gram", "n", "pa", "pb", F.log(F.col("pa") / F.col("pb") * F.col("qb") / F.col("qa")).alias("change"))
        levels.append(scratch.save(level, f"order{n}"))
    out = levels[0].select("gram", "change", "n")
    for level in levels[1:]:
        out = out.unionByName(level.select("gram", "change", "n"))
    return scratch.save(out, "model")


def url_scores(urls: DataFrame, model: DataFrame, order: int = 5, frequent: int = 50_000) -> DataFrame:
    """Distinct text and its mean log ratio per character (above 0: spelled like accepted URLs).

    The `frequent` commonest n-grams are added up where the URLs lie, so no key of
    the shuffle that joins all others with the model is crowded by them.
    """
    scratch = Scratch(urls.sparkSession, "url-scores")
    texts = scratch.save(urls.select("text").distinct(), "texts")
    common = F.broadcast(scratch.save(model.orderBy(F.desc("n"), "gram").limit(frequent), "common").select("gram", "change"))
    # A URL has dozens of n-grams, so the small table of texts is dealt to all cores before it grows.
    rows = texts.repartition(texts.sparkSession.sparkContext.defaultParallelism).withColumn(
        "gram", F.explode(grams(F.col("text"), order)))
    near = rows.join(common, "gram").groupBy("text").agg(F.sum("change").alias("change"))
    far = rows.join(common, "gram", "left_anti").join(model, "gram").groupBy("text").agg(F.sum("change").alias("change"))
    parts = texts.withColumn("change", F.lit(0.0)).unionByName(near).unionByName(far)
    return parts.groupBy("text").agg(F.sum("change").alias("change")).select(
        "text", (F.col("change") / (F.length("text") + 1)).alias("ratio"))


def filter_urls(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url", order: int = 5) -> DataFrame:
    """id, host, path, rule, verdict (allow or block) and ratio per row.

    URLs that a rule covers get its verdict and are the examples for the others:
    four fifths train the models, and the threshold lies between the mean ratios
    of the other fifth's accepted and rejected URLs, nearer the one that spreads
    less. URLs without `://` have an empty host and path, but are judged by their spelling, too. If the rules accept none or
    reject none, there is nothing to compare and the models allow all.
    """
    scratch = Scratch(pages.sparkSession, "urls")
    host, path = host_of(F.col(url_col)), path_of(F.col(url_col))
    rows = pages.select(F.col(id_col).alias("_id"), host.alias("host"), path.alias("path"),
                        spelling_of(F.col(url_col)).alias("text")).withColumn("_rule", first_rule(rules, F.col("host"), F.col("path")))
    known = rows.where(F.col("_rule").isNotNull()).select("text", (F.col("_rule.verdict") == "allow").alias("accepted")).distinct()
    fold = F.pmod(F.xxhash64("text"), F.lit(5))
    model = url_model(known.where(fold != 0), order)
    scores = scratch.save(url_scores(rows, model, order), "scores")
    unseen = known.where(fold == 0).join(scores, "text")
    of = lambda f, accepted: f(F.when(F.col("accepted") == accepted, F.col("ratio")))
    spread = lambda accepted: F.coalesce(of(F.stddev_pop, accepted), F.lit(0.0)) + 1e-6
    threshold = unseen.agg(((of(F.avg, True) * spread(False) + of(F.avg, False) * spread(True)) / (spread(True) + spread(False)))
                           .alias("_threshold"))
    judged = F.when(F.col("ratio") < F.col("_threshold"), "block").otherwise("allow")
    return rows.join(scores, "text", "left").join(F.broadcast(threshold)).select(
        F.col("_id").alias(id_col), "host", "path", F.col("_rule.rule").alias("rule"),
        F.coalesce("_rule.verdict", judged).alias("verdict"), "ratio")
