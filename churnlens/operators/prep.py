"""Model preparation: imputation, encoding, scaling, splitting and alignment.

Fitted state (a vocabulary, medians, means and deviations) is computed with
distributed aggregates over the training rows and returned to the driver: its size
is set by the number of columns and categories, never by the row count.
Applying it is pure column arithmetic, so scoring stays inside whole-stage
codegen.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.quantiles import column_quantiles
from churnlens.functions.ranking import running_totals

UNKNOWN = "Unknown"


def fill_category(col: str) -> Column:
    return F.coalesce(F.col(col), F.lit(UNKNOWN))


def fit_vocabulary(df: DataFrame, columns: list[str]) -> dict[str, list[str]]:
    """Distinct levels per column (null read as Unknown), sorted by code point."""
    row = df.agg(*[F.array_sort(F.collect_set(fill_category(c))).alias(c) for c in columns]).first()
    # Spark orders strings by UTF-8 bytes, which is code-point order; sort in
    # Python by code point as well so both sides agree.
    return {c: sorted(row[c]) for c in columns}


def one_hot_columns(vocab: dict[str, list[str]], drop_first: bool = True) -> list[tuple[str, str, str]]:
    """(indicator name, source column, level) for every kept level."""
    out = []
    for col, levels in vocab.items():
        kept = levels[1:] if drop_first else levels
        out += [(f"{col}_{level}", col, level) for level in kept]
    return out


def one_hot_long(df: DataFrame, vocab: dict[str, list[str]], key: str = "request_id") -> DataFrame:
    """Long one-hot form: one row per (key, indicator) with value 0/1."""
    cols = one_hot_columns(vocab)
    items = F.array(*[F.struct(F.lit(name).alias("indicator"),
                               F.when(fill_category(col) == F.lit(level), 1).otherwise(0)
                               .alias("value"))
                      for name, col, level in cols])
    return df.select(key, F.inline(items))


def label_codes(df: DataFrame, vocab: dict[str, list[str]], key: str = "request_id") -> DataFrame:
    """Integer code of each category in its sorted vocabulary (0-based)."""
    return df.select(key, *[
        (F.array_position(F.array(*[F.lit(v) for v in levels]), fill_category(col)) - 1)
        .cast("int").alias(f"{col}_code")
        for col, levels in vocab.items()])


def fit_medians(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Exact interpolated median of each column's non-null values."""
    return {c: q and q[0] for c, q in column_quantiles(df, columns, [0.5]).items()}


def impute(df: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast("double"))
                           for c, v in medians.items()})


def fit_scaler(df: DataFrame, columns: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population deviation of each column's non-null values."""
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in columns],
                 *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in columns]).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in columns}


def scale(df: DataFrame, stats: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    """(x - mean) / deviation; 0 for a constant column; nulls stay null."""
    out = {}
    for c, (mean, dev) in stats.items():
        x = F.col(c).cast("double")
        if dev is None or dev == 0 or mean is None:
            out[c] = F.when(x.isNotNull(), F.lit(0.0))
        else:
            out[c] = (x - F.lit(mean)) / F.lit(dev)
    return df.withColumns(out)


def split_hash(seed: int, key: str) -> Column:
    """Pseudo-random order that depends only on the seed and the key value."""
    return F.xxhash64(F.lit(seed), F.col(key))


def _class_starts(df: DataFrame, label: str) -> DataFrame:
    """Rows per class and the number of rows of the classes ordered before it.

    One row per class value, so the window over it is tiny.
    """
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_class_n"))
    before = Window.orderBy(F.col(label).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(label, "_class_n",
                         F.coalesce(F.sum("_class_n").over(before), F.lit(0)).alias("_class_start"))


def stratified_split(df: DataFrame, label: str = "is_churned", key: str = "customer_id",
                     test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split``: within each class exactly ceil(test_fraction * n) rows are test.

    Rows are ordered by (class, hash(seed, key), key) with the global-order
    helper, so a two-valued class never forces a single-task window.
    """
    h = "_split_h"
    staged = df.withColumn(h, split_hash(seed, key))
    ranked = running_totals(staged, [F.col(label), F.col(h), F.col(key)], position="_split_pos")
    starts = _class_starts(df, label)
    j = ranked.join(F.broadcast(starts), [label])
    in_class = F.col("_split_pos") - F.col("_class_start")
    quota = F.ceil(F.col("_class_n") * F.lit(test_fraction))
    return (j.withColumn("split", F.when(in_class < quota, "test").otherwise("train"))
             .drop(h, "_split_pos", "_class_n", "_class_start"))


def stratified_folds(df: DataFrame, k: int = 5, label: str = "is_churned",
                     key: str = "customer_id", seed: int = 42) -> DataFrame:
    """Add ``fold`` in 0..k-1: within each class, fold sizes differ by at most one."""
    h = "_fold_h"
    staged = df.withColumn(h, split_hash(seed + 1, key))
    ranked = running_totals(staged, [F.col(label), F.col(h), F.col(key)], position="_fold_pos")
    smaller = _class_starts(df, label)
    j = ranked.join(F.broadcast(smaller), [label])
    pos = F.col("_fold_pos") - F.col("_class_start")
    return j.withColumn("fold", (pos % k).cast("int")).drop(h, "_fold_pos", "_class_n", "_class_start")


@dataclass
class FeatureSpec:
    """Ordered model inputs: numeric columns then one-hot indicators."""
    numeric: list[str]
    vocab: dict[str, list[str]] = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return self.numeric + [n for n, _, _ in one_hot_columns(self.vocab)]

    @property
    def internal(self) -> list[str]:
        """Positional column names of the inputs.

        Level names such as ``province_ON`` and ``province_on`` collide under
        case-insensitive resolution, so frames carry the inputs as
        ``_x0, _x1, ...`` and ``names`` labels them.
        """
        return [f"_x{i}" for i in range(len(self.names))]

    def columns(self) -> list[Column]:
        """Expressions for every model input (missing numbers 0), named by ``internal``."""
        exprs = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in self.numeric]
        for _, col, level in one_hot_columns(self.vocab):
            exprs.append(F.when(F.col(col) == F.lit(level), 1.0).otherwise(0.0))
        return [e.alias(n) for e, n in zip(exprs, self.internal)]

    def to_json(self) -> dict:
        return {"numeric": self.numeric, "vocab": self.vocab}

    @staticmethod
    def from_json(obj: dict) -> "FeatureSpec":
        return FeatureSpec(list(obj["numeric"]), {k: list(v) for k, v in obj["vocab"].items()})


def align_long(df: DataFrame, names: list[str], vocab_columns: list[str],
               key: str = "request_id") -> DataFrame:
    """Long aligned vector: (key, position, feature, value) for every model input name.

    A numeric name takes the field's value (0 when null or absent); an
    indicator ``column_level`` is 1 when the category equals the level
    exactly, so unseen and null categories give zeros.
    """
    present = set(df.columns)
    items = []
    for i, name in enumerate(names, start=1):
        value = None
        if name in present:
            value = F.coalesce(F.col(name).cast("double"), F.lit(0.0))
        else:
            for col in vocab_columns:
                prefix = f"{col}_"
                if name.startswith(prefix) and col in present:
                    level = name[len(prefix):]
                    value = F.when(F.col(col) == F.lit(level), 1.0).otherwise(0.0)
                    break
        if value is None:
            value = F.lit(0.0)
        items.append(F.struct(F.lit(i).alias("position"), F.lit(name).alias("feature"),
                              value.alias("value")))
    return df.select(key, F.inline(F.array(*items)))
