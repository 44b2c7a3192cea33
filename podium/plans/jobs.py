"""End-to-end jobs that store every stage of the results pipeline.

Each stage is written before the next one starts, and the next one reads
the stored copy.  That cuts the lineage between stages (a lost executor
costs at most the current stage) and lets an operator inspect any stage.
A run replaces the one before as a whole, see ``podium.sources.runs``.

Stages of a full run:

- ``links`` and ``curated_links``: competition links of the listing pages,
  all and kept by the curated categories, partitioned by year and month;
- ``link_audit``: kept and total links per listing month;
- ``page_tables``: the tables of the fetched result pages;
- ``validated``: validated result rows, partitioned by year and month;
- ``rejects``: every rejected page, table and row;
- ``results`` and ``narrow_results``: compiled results, with and without the
  columns that only describe the competition;
- ``model``: the modelling table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.operators import links, publications, results
from podium.plans import pipeline
from podium.session import scratch_location
from podium.sources import pages, store
from podium.sources.runs import StageRun, current_stages
from podium.sources.tables import Tables

REPORTED = ["links", "curated_links", "page_tables", "validated", "rejects", "results", "narrow_results", "model"]


def run_all(spark: SparkSession, base: str, out: str) -> dict[str, DataFrame]:
    """Store every stage from the pages and tables in ``base`` below ``out``; returns the stored stages."""
    t, run = Tables(spark, base), StageRun(spark, out)
    found = run.write("links", pages.extract_listing_links(t.listing_pages), by_month=True)
    run.write("curated_links", links.filter_curated_links(found, t.category_map), by_month=True)
    run.write("link_audit", links.filter_audit(found, t.category_map))
    run.write("page_tables", pages.extract_result_tables(t.result_pages))
    checked = pipeline.reused(publications.check_tables(t.raw_tables, t.category_map))
    rows, tables = publications.split_checked(checked, t.raw_tables)
    parsed = pipeline.reused(results.parse_cells(run.write("validated", rows, by_month=True)))
    full, unparsed = results.compile_results(parsed, t.rule_bands)
    full = run.write("results", full.select(*results.RESULT_COLUMNS))
    run.write("rejects", pipeline.reject_rows(t, tables, unparsed))
    run.write("narrow_results", full.drop(*results.NARROW_DROP))
    run.write("model", pipeline.model_table_of(full))
    run.publish()
    return current_stages(spark, out)


def stage_report(stages: dict[str, DataFrame]) -> DataFrame:
    """(stage, year, month, rows, columns): what each stored stage holds, and the validated rows per listing month."""
    def counted(stage: str, *months: str) -> DataFrame:
        rows = stages[stage].groupBy(*months) if months else stages[stage]
        month = [F.col(x).cast("int") if months else F.lit(None).cast("int").alias(x) for x in store.MONTH_COLUMNS]
        return rows.agg(F.count("*").alias("rows")).select(
            F.lit(stage).alias("stage"), *month, "rows", F.lit(len(stages[stage].columns)).cast("bigint").alias("columns"))

    report = counted("validated", *store.MONTH_COLUMNS)
    for stage in REPORTED:
        report = report.unionByName(counted(stage))
    return report


def stored_stage_report(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Run and store all stages, then report them.

    Without ``out`` a new folder under the session's checkpoint folder is used.
    """
    return stage_report(run_all(spark, base, out or scratch_location(spark, "stages")))


def export_named_dataset(spark: SparkSession, base: str, name: str = "model_table", root: str | None = None,
                         overwrite: bool = False) -> DataFrame:
    """Export the modelling table of ``base`` as the named data set ``name``.

    Without ``root`` a new folder under the session's checkpoint folder is
    used.  Returns the rows read back from the data set's location; an
    existing copy is kept, and returned, unless ``overwrite`` is set.
    """
    root = root or scratch_location(spark, "export")
    stored, _ = store.export_dataset(pipeline.model_table(Tables(spark, base)), root, name, overwrite)
    return stored
