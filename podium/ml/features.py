"""Feature transforms of the model table, fitted on Spark aggregates.

Fitting a transform reads its statistics (means, deviations, levels) with
one aggregation; applying it is a list of column expressions, so transformed
features stay in generated code and are computed next to the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The twelve numeric model features, in reporting order.
NUMERIC_FEATURES = ["n", "points_before", "finals_before", "first_in_class", "avg_points", "avg_finals",
                    "participations", "days_in_class", "days_since_first", "prev_participations",
                    "days_in_prev_class", "avg_rank"]
# The label and the numeric features, as profiled together.
PROFILED_VARIABLES = ["label"] + NUMERIC_FEATURES
# The 0/1 flag among the features; it is never logged or squared.
FLAG_FEATURES = ["first_in_class"]
# Numeric features that are logged and expanded.
CONTINUOUS_FEATURES = [c for c in NUMERIC_FEATURES if c not in FLAG_FEATURES]
CATEGORICAL_FEATURES = ["club", "country"]


def log1p(x: Column) -> Column:
    """ln(x + 1); null for null and for x <= -1."""
    return F.when(x > -1, F.log1p(x.cast("double")))


def log_and_square(df: DataFrame, columns: list[str] = NUMERIC_FEATURES) -> DataFrame:
    """(variable, value, log_value, square, log_square) per row and feature, in long form."""
    cells = []
    for c in columns:
        v = F.col(c).cast("double")
        lv = log1p(v)
        cells.append(F.struct(F.lit(c).alias("variable"), v.alias("value"), lv.alias("log_value"),
                              (v * v).alias("square"), (lv * lv).alias("log_square")))
    return df.select(F.inline(F.array(*cells)))


@dataclass
class Standardizer:
    """Means and population deviations of named terms, fitted on training rows."""

    terms: list[str]
    means: dict
    deviations: dict

    def column(self, name: str, expr: Column) -> Column:
        """The standardized term; a constant term is only centred."""
        mean, dev = self.means[name], self.deviations[name]
        centred = expr - F.lit(mean if mean is not None else 0.0)
        return centred / F.lit(dev) if dev else centred

    def report(self, spark) -> DataFrame:
        rows = [(t, self.means[t], self.deviations[t]) for t in self.terms]
        return spark.createDataFrame(rows, "term string, mean double, deviation double")


def fit_standardizer(df: DataFrame, terms: dict[str, Column]) -> Standardizer:
    """Mean and population deviation of each term over its non-null values, in one pass."""
    aggs = []
    for i, (_, e) in enumerate(terms.items()):
        aggs += [F.avg(e).alias(f"m{i}"), F.stddev_pop(e).alias(f"s{i}")]
    row = df.agg(*aggs).collect()[0]
    names = list(terms)
    return Standardizer(names, {n: row[f"m{i}"] for i, n in enumerate(names)},
                        {n: row[f"s{i}"] for i, n in enumerate(names)})


def raw_terms(columns: list[str] = NUMERIC_FEATURES) -> dict[str, Column]:
    return {c: F.col(c).cast("double") for c in columns}


def polynomial_terms(columns: list[str] = CONTINUOUS_FEATURES, logged: bool = True) -> dict[str, Column]:
    """Degree-2 terms without a constant: each feature, its square, and each pairwise product.

    Named 'a', 'a^2' and 'a*b' with a before b in the given order; features
    are taken as ln(x + 1) when ``logged``.
    """
    base = {c: (log1p(F.col(c)) if logged else F.col(c).cast("double")) for c in columns}
    terms = dict(base)
    for c in columns:
        terms[f"{c}^2"] = base[c] * base[c]
    for i, a in enumerate(columns):
        for b in columns[i + 1:]:
            terms[f"{a}*{b}"] = base[a] * base[b]
    return terms


def levels(df: DataFrame, column: str) -> list[str]:
    """Distinct non-null values of a categorical column in code-point order.

    One row per level reaches the driver: the levels are the parameters of
    the encoding, so their number is the width of the design matrix.
    """
    return sorted(r[0] for r in df.select(column).filter(F.col(column).isNotNull()).distinct().collect())


def indicator_terms(column: str, kept_levels: list[str], prefix: str | None = None) -> dict[str, Column]:
    """0/1 columns, one per level; null and unseen values are all zeros."""
    prefix = column if prefix is None else prefix
    return {f"{prefix}_{lv}": F.coalesce((F.col(column) == F.lit(lv)).cast("double"), F.lit(0.0))
            for lv in kept_levels}


def one_hot_report(df: DataFrame, columns: list[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """(column, level, value, rows): model rows per indicator value of each fitted level.

    One grouped count per column gives the rows of each level; the rows with
    indicator 0 are the rest of the table.  Values that no row takes are not
    listed.
    """
    parts = []
    for c in columns:
        counts = df.groupBy(F.col(c).alias("level")).agg(F.count("*").alias("ones"))
        with_total = counts.withColumn("total", F.sum("ones").over(Window.partitionBy()))
        fitted = with_total.filter(F.col("level").isNotNull())
        parts.append(fitted.select(F.lit(c).alias("column"), "level", F.inline(F.array(
            F.struct(F.lit(1).alias("value"), F.col("ones").alias("rows")),
            F.struct(F.lit(0).alias("value"), (F.col("total") - F.col("ones")).alias("rows"))))))
    return _union(parts).filter(F.col("rows") > 0)


def dummy_report(df: DataFrame, columns: list[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """(column, level, ones) for every level but the first in code-point order."""
    parts = []
    for c in columns:
        counts = df.filter(F.col(c).isNotNull()).groupBy(F.col(c).alias("level")).agg(F.count("*").alias("ones"))
        first = F.min("level").over(Window.partitionBy())
        kept = counts.withColumn("_first", first).filter(F.col("level") != F.col("_first"))
        parts.append(kept.select(F.lit(c).alias("column"), "level", "ones"))
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def train_test_split(df: DataFrame, test_share: float = 0.2, seed: int = 123,
                     columns: list[str] | None = None) -> DataFrame:
    """Add ``split`` ('train' or 'test') from a seeded hash of the row's values.

    The assignment depends only on the row and the seed, never on row order
    or partitioning.  The label is not hashed, so the split ignores it.
    """
    cols = columns or [c for c in df.columns if c != "label"]
    u = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), F.lit(1_000_000_007)) / F.lit(1_000_000_007.0)
    return df.withColumn("split", F.when(u < test_share, "test").otherwise("train"))
