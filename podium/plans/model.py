"""History-feature and model-table jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.functions import text as T
from podium.operators import cleaning, history
from podium.plans import pipeline
from podium.sources.tables import Tables

KEY = ["competition_id", "row_pos"]


def _features(spark: SparkSession, base: str, *more: str) -> DataFrame:
    """Results with their history features and the columns ``more``."""
    t = Tables(spark, base)
    return history.add_history_features(pipeline.history_input(t, *history.INPUT_COLUMNS, *more))


def lag_previous_results(spark: SparkSession, base: str) -> DataFrame:
    """Points, credited final and rank of the previous result in the same history."""
    return _features(spark, base).select(*KEY, "prev_points", "prev_final", "prev_rank")


def first_in_class(spark: SparkSession, base: str) -> DataFrame:
    """Flag of a couple's first result in a class and discipline."""
    return _features(spark, base).select(*KEY, "first_in_class")


def expanding_mean_prior(spark: SparkSession, base: str) -> DataFrame:
    """Mean of earlier points and finals in the history, the filled-in zero counted."""
    return _features(spark, base).select(*KEY, "avg_points", "avg_finals")


def expanding_mean_rank(spark: SparkSession, base: str) -> DataFrame:
    """Mean of earlier ranks in the history, the filled-in zero counted."""
    return _features(spark, base).select(*KEY, "avg_rank")


def prior_count(spark: SparkSession, base: str) -> DataFrame:
    """Number of earlier results in the history."""
    return _features(spark, base).select(*KEY, "participations")


def days_in_class(spark: SparkSession, base: str) -> DataFrame:
    """Days since the first result of the history."""
    return _features(spark, base).select(*KEY, "days_in_class")


def days_since_first(spark: SparkSession, base: str) -> DataFrame:
    """Days since the couple's first result in the discipline, any class."""
    return _features(spark, base).select(*KEY, "days_since_first")


def sorted_history(spark: SparkSession, base: str) -> DataFrame:
    """History rows numbered in history order, sorted for export."""
    out = _features(spark, base).select(*KEY, "couple", "skill_class", "discipline", "event_date", "seq")
    return out.orderBy(F.asc_nulls_last("couple"), F.asc_nulls_last("skill_class"),
                       F.asc_nulls_last("discipline"), "event_date", "competition_id", "row_pos")


def last_day_per_class(spark: SparkSession, base: str) -> DataFrame:
    """The first result of each history's last competition day."""
    return history.last_day_per_class(_features(spark, base))


def previous_class_stats(spark: SparkSession, base: str) -> DataFrame:
    """Participations and days in the class directly below, from its last day."""
    return pipeline.with_history(Tables(spark, base)).select(*KEY, "prev_participations", "days_in_prev_class")


def previous_level(spark: SparkSession, base: str) -> DataFrame:
    """The class directly below each class that occurs in the results."""
    t = Tables(spark, base)
    cats = pipeline.validated(t)[0].select("category").distinct()
    classes = cats.select(T.split_category(F.col("category"))["skill_class"].alias("skill_class")).distinct()
    return classes.filter(F.col("skill_class").isNotNull()).select(
        "skill_class", T.previous_level(F.col("skill_class")).alias("prev_class"))


def drop_duplicate_model_rows(spark: SparkSession, base: str) -> DataFrame:
    """Distinct model rows with the number of rows each stands for."""
    return pipeline.model_table_before_filter(Tables(spark, base))


def filter_valid_model_rows(spark: SparkSession, base: str) -> DataFrame:
    """Distinct model rows with non-negative prior points and more than two entries."""
    distinct = pipeline.model_table_before_filter(Tables(spark, base))
    return cleaning.filter_valid_rows(distinct).select(*cleaning.MODEL_COLUMNS)


def build_model_table(spark: SparkSession, base: str) -> DataFrame:
    """The 15-column modelling table."""
    return pipeline.model_table(Tables(spark, base))


def final_rate_by_experience(spark: SparkSession, base: str) -> DataFrame:
    """Rate of rule-based final credits by class and number of earlier results.

    Answers how the chance of a final changes with experience in a class:
    one row per (skill_class, participations) with the credit rate and the
    number of history rows behind it, over rows that pass the model-table
    validity filter.
    """
    rows = cleaning.filter_valid_rows(_features(spark, base, "label", "n", "points_before"))
    return rows.groupBy("skill_class", "participations").agg(
        F.avg("label").alias("rate"), F.count("*").alias("rows"))


def class_progression(spark: SparkSession, base: str) -> DataFrame:
    """Each couple's classes in a discipline with first and last dates, results and order of entry.

    One row per (couple, discipline, skill_class) over compiled results with
    a couple and a date: first_date and last_date of the class, the number
    of results in it, and step, the position of the class when the couple's
    classes in the discipline are ordered by first date (then class name).
    The per-class figures are a partial aggregate; the ordering window sees
    at most the five classes of one couple and discipline.
    """
    rows = history.history_rows(pipeline.compiled(Tables(spark, base))[0])
    per_class = rows.groupBy("couple", "discipline", "skill_class").agg(
        F.min("event_date").alias("first_date"), F.max("event_date").alias("last_date"),
        F.count("*").alias("results"))
    order = Window.partitionBy("couple", "discipline").orderBy("first_date", F.asc_nulls_last("skill_class"))
    return per_class.withColumn("step", F.row_number().over(order)).select(
        "couple", "discipline", "skill_class", "step", "first_date", "last_date", "results")
