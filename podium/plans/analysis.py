"""Profiling, feature and inference jobs over the modelling table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.ml import features as X
from podium.ml.logit import fit_logit
from podium.ml.metrics import auc_by_group, residual_metrics
from podium.operators import cleaning, profiling
from podium.plans import pipeline
from podium.sources.tables import Tables

# Columns summarised as numbers: all model columns but the two categoricals.
SUMMARISED = [c for c in cleaning.MODEL_COLUMNS if c not in X.CATEGORICAL_FEATURES]
# Columns whose most frequent values are reported.
TOP_VALUE_COLUMNS = ["club", "country", "first_in_class"]
# Largest p-value of a term reported as significant.
SIGNIFICANCE = 0.05


def model_table(spark: SparkSession, base: str) -> DataFrame:
    """The modelling table, stored once, as most reports read it several times."""
    return pipeline.reused(pipeline.model_table(Tables(spark, base)))


def dataset_shape(spark: SparkSession, base: str) -> DataFrame:
    """Row and column counts of the model table."""
    return profiling.dataset_shape(model_table(spark, base))


def null_fractions(spark: SparkSession, base: str) -> DataFrame:
    """Share of missing values in each model-table column."""
    return profiling.null_fractions(model_table(spark, base))


def describe_numeric(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, deviation, extremes and quartiles of each numeric model column."""
    return profiling.describe_numeric(model_table(spark, base), SUMMARISED)


def class_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Shares of rows with and without a final credit."""
    return profiling.class_distribution(model_table(spark, base))


def target_rate_by_club(spark: SparkSession, base: str) -> DataFrame:
    """Final-credit rate and rows per club."""
    return profiling.target_rate_by_group(model_table(spark, base), "club")


def target_rate_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Final-credit rate and rows per recoded country."""
    return profiling.target_rate_by_group(model_table(spark, base), "country")


def correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlations of the label and the numeric features, all ordered pairs."""
    return profiling.correlation_matrix(model_table(spark, base), X.PROFILED_VARIABLES)


def histogram_numeric(spark: SparkSession, base: str) -> DataFrame:
    """Ten-bin histograms of the label and numeric features, raw and logged."""
    return profiling.histogram(model_table(spark, base), X.PROFILED_VARIABLES)


def top_values(spark: SparkSession, base: str) -> DataFrame:
    """The five most frequent values of club, country and the first-in-class flag."""
    return profiling.top_values(model_table(spark, base), TOP_VALUE_COLUMNS)


def preview_rows(spark: SparkSession, base: str) -> DataFrame:
    """The first five model rows in column order."""
    return profiling.preview_rows(model_table(spark, base))


def profile_model_table(spark: SparkSession, base: str) -> DataFrame:
    """Shape, null shares, numeric summaries and label shares in one long report."""
    return profiling.profile(model_table(spark, base), SUMMARISED)


def log_and_square(spark: SparkSession, base: str) -> DataFrame:
    """ln(x + 1) and squared terms of each numeric feature, in long form."""
    return X.log_and_square(model_table(spark, base))


def standardize_features(spark: SparkSession, base: str) -> DataFrame:
    """Mean and population deviation of each numeric feature over the table."""
    fitted = X.fit_standardizer(model_table(spark, base), X.raw_terms())
    return fitted.report(spark).withColumnRenamed("term", "variable")


def polynomial_features(spark: SparkSession, base: str) -> DataFrame:
    """Mean and population deviation of every degree-2 term of the logged features."""
    return X.fit_standardizer(model_table(spark, base), X.polynomial_terms()).report(spark)


def one_hot_encode(spark: SparkSession, base: str) -> DataFrame:
    """Rows per indicator value of each club and country level."""
    return X.one_hot_report(model_table(spark, base))


def dummy_encode(spark: SparkSession, base: str) -> DataFrame:
    """Rows per kept dummy level of club and country, the first level dropped."""
    return X.dummy_report(model_table(spark, base))


def feature_auc(spark: SparkSession, base: str) -> DataFrame:
    """ROC AUC of each numeric feature used as a score for the final credit."""
    table = model_table(spark, base)
    cells = [F.struct(F.lit(c).alias("variable"), F.col(c).cast("double").alias("value")) for c in X.NUMERIC_FEATURES]
    long = table.select("label", F.inline(F.array(*cells)))
    return auc_by_group(long, "value", "label", ["variable"]).select("variable", "auc")


def train_test_split(spark: SparkSession, base: str) -> DataFrame:
    """Every model row with a repeatable 80/20 training or test assignment."""
    return X.train_test_split(model_table(spark, base))


def holdout_competition_split(spark: SparkSession, base: str, title: str | None = None,
                              age_group: str | None = None, skill_class: str | None = None,
                              discipline: str | None = None) -> DataFrame:
    """Model rows of one competition, by title and category parts, against all others.

    Without parameters the competition with the most model rows is held out;
    it is chosen with one aggregation over the rows.  Rows that the model table
    would leave out are part of the split too.
    """
    rows = pipeline.model_rows(Tables(spark, base), "title", "age_group")
    if title is None:
        top = (rows.groupBy("title", "age_group", "skill_class", "discipline").count()
               .orderBy(F.desc("count"), "title", "age_group", "skill_class", "discipline").first())
        title, age_group, skill_class, discipline = top[0], top[1], top[2], top[3]
    held = ((F.col("title") == F.lit(title)) & (F.col("age_group") == F.lit(age_group))
            & (F.col("skill_class") == F.lit(skill_class)) & (F.col("discipline") == F.lit(discipline)))
    return rows.select("competition_id", "row_pos",
                       F.when(F.coalesce(held, F.lit(False)), "held_out").otherwise("rest").alias("part"))


def model_rows_with_ids(spark: SparkSession, base: str) -> DataFrame:
    """Model rows before identifiers are dropped, filtered like the model table."""
    t = Tables(spark, base)
    return cleaning.filter_valid_rows(pipeline.model_rows(t))


def logit_terms(table: DataFrame, log: bool) -> dict:
    """Regressors of the all-feature logit: numerics (logged or not), the flag, dummies."""
    terms = {}
    for c in X.CONTINUOUS_FEATURES:
        terms[c] = X.log1p(F.col(c)) if log else F.col(c).cast("double")
    terms["first_in_class"] = F.col("first_in_class").cast("double")
    for c in X.CATEGORICAL_FEATURES:
        lv = X.levels(table, c)
        terms.update(X.indicator_terms(c, lv[1:]))
    return terms


def robust_logit(spark: SparkSession, base: str, log: bool = False):
    table = model_table(spark, base).persist()
    terms = logit_terms(table, log)
    fit = fit_logit(table, terms, "label", cov="hc0")
    return table, terms, fit


def robust_logit_inference(spark: SparkSession, base: str, log: bool = False) -> DataFrame:
    """Coefficients, HC0 errors and p-values of the all-feature logit."""
    table, _, fit = robust_logit(spark, base, log)
    table.unpersist()
    return fit.table(spark)


def significant_terms(spark: SparkSession, base: str) -> DataFrame:
    """Terms of the unlogged logit with p <= 0.05: other, club and positive club views."""
    coefs = robust_logit_inference(spark, base, False)
    sig = coefs.filter(F.col("p_value") <= SIGNIFICANCE)
    club = F.col("term").startswith("club_")
    views = (sig.select(F.when(club, "club").otherwise("other").alias("view"), "term", "coefficient", "p_value")
             .unionByName(sig.filter(club & (F.col("coefficient") > 0))
                          .select(F.lit("club_positive").alias("view"), "term", "coefficient", "p_value")))
    w = Window.partitionBy("view").orderBy("p_value", "term")
    return views.withColumn("rank", F.row_number().over(w))


def logit_fit_metrics(spark: SparkSession, base: str) -> DataFrame:
    """AUC, squared mean residual, MSE and pseudo-R² of the all-row logits, unlogged and logged.

    The fitted probabilities are column expressions of the coefficients; the
    metrics are aggregations over the rows used in each fit, and only the
    figures reach the driver.
    """
    rows = []
    for log in (False, True):
        table, terms, fit = robust_logit(spark, base, log)
        complete = F.lit(True)
        for e in terms.values():
            complete = complete & e.isNotNull()
        scored = table.filter(complete).select("label", fit.probability(terms).alias("p"))
        auc = auc_by_group(scored, "p", "label").first()
        res = residual_metrics(scored, "p", "label").first()
        rows.append((log, auc["auc"] if auc else None, res["squared_bias"], res["mse"], fit.pseudo_r2))
        table.unpersist()
    return spark.createDataFrame(rows, "log boolean, auc double, squared_bias double, mse double, "
                                       "pseudo_r2 double")
