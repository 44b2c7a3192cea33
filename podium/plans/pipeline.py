"""The results pipeline as one lazy plan per stage.

raw tables -> validated rows -> compiled results -> history features -> model
table.  Each function takes the stored tables and returns DataFrames; nothing
is computed until a caller writes or collects, so Catalyst sees the whole
chain and prunes columns and pushes filters down to the Parquet scans.  The
jobs in ``podium.plans.jobs`` write each stage as a table, which cuts lineage
for long runs and lets a rerun start from the last finished stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.operators import cleaning, history, publications, results
from podium.session import scratch_location, shuffles_freed
from podium.sources import pages
from podium.sources.tables import Tables

# Columns of compiled results that the modelling table is worked out from.
MODEL_INPUT = [*history.INPUT_COLUMNS, "label", "n", "country", "club", "points_before", "finals_before"]


def reused(df: DataFrame) -> DataFrame:
    """A stage that several later branches read, written once below the shared checkpoint folder.

    The later branches (club counts per event, last day per history, club
    counts for bucketing) would otherwise each recompute the stage from the
    raw tables.  Every call writes anew, so a later run sees tables that have
    changed, and a lost executor takes nothing with it.  The copy is columnar, as
    that is smaller than whole rows and lets each branch read only its columns.
    """
    path = scratch_location(df.sparkSession, "stage")
    with shuffles_freed(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def validated(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Validated result rows and rejected tables."""
    return publications.validate_result_tables(t.raw_tables, t.category_map)


def compiled(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Full typed results and the rejects of rows that do not convert."""
    rows, _ = validated(t)
    return results.compile_results(results.parse_cells(rows), t.rule_bands)


def history_input(t: Tables, *columns: str) -> DataFrame:
    """Compiled results that belong to a history, without the columns that only describe the competition.

    With ``columns`` given, only these are worked out and stored.
    The cells are parsed before the first shuffle, as figures are smaller than whole tables of text.
    """
    parsed = results.parse_cells(publications.accepted_rows(t.raw_tables, t.category_map)).drop(*results.RAW_CELLS)
    full = results.compile_rows(publications.published_once(parsed, t.raw_tables, t.category_map), t.rule_bands)
    kept = [c for c in results.RESULT_COLUMNS if c not in results.NARROW_DROP]
    return reused(history.history_rows(full).select(*(columns or kept)))


def with_history(t: Tables) -> DataFrame:
    """History rows with every history feature, previous-class figures included."""
    return history.add_all_features(history_input(t, *history.INPUT_COLUMNS))


def modelled(rows: DataFrame) -> DataFrame:
    """History rows with all features, recoded countries and bucketed clubs, identifiers kept."""
    return history.add_all_features(cleaning.bucket_rare_values(cleaning.recode_countries(rows), "club"))


def model_rows(t: Tables, *columns: str) -> DataFrame:
    """The modelled history rows of the stored tables; with ``columns``, only with these and what modelling adds."""
    needed = [*history.INPUT_COLUMNS, "country", "club", *columns] if columns else []
    return modelled(history_input(t, *needed))


def distinct_model_rows(rows: DataFrame, distinct: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``distinct`` makes of the model columns of history rows.

    Clubs are numbers while the rows are shuffled, as their names would take up much of the room.
    The features are stored before equal rows are brought together, so that the shuffle
    of the histories is gone from disk by then.
    """
    clubs = reused(cleaning.numbered_values(rows, "club"))
    numbered = cleaning.number_values(cleaning.recode_countries(rows), "club", clubs)
    features = reused(cleaning.model_columns(history.add_all_features(numbered)))
    return cleaning.name_values(distinct(features), "club", clubs)


def model_table_before_filter(t: Tables) -> DataFrame:
    """Distinct model rows with their multiplicity, before the validity filter."""
    return distinct_model_rows(history_input(t, *MODEL_INPUT), cleaning.drop_duplicate_rows)


def model_table(t: Tables) -> DataFrame:
    """The 15-column modelling table: distinct rows that pass the validity filter."""
    return model_table_of(history_input(t, *MODEL_INPUT))


def model_table_of(full: DataFrame) -> DataFrame:
    """The modelling table from compiled results, for example a stored copy of them."""
    return cleaning.filter_valid_rows(distinct_model_rows(history.history_rows(full), DataFrame.distinct))


def reject_rows(t: Tables, tables: DataFrame, rows: DataFrame) -> DataFrame:
    """The rejected pages of ``t`` together with the rejected ``tables`` and ``rows``."""
    log = pages.listing_rejects(t.listing_pages).select(*publications.REJECT_COLUMNS)
    for more in (pages.page_rejects(t.result_pages), tables, rows):
        log = log.unionByName(more.select(*publications.REJECT_COLUMNS))
    return log.withColumns({c: F.col(c).cast("int") for c in ("year", "month")})


def rejects(t: Tables) -> DataFrame:
    """Every rejected page, table and row of ingestion and compilation."""
    return reject_rows(t, validated(t)[1], compiled(t)[1])
