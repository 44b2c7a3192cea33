"""Stored stages: incremental month loads, the validation stream and named exports.

Each job is checked against the batch validation over the same input, after
runs that are stopped, resumed and fed in several pieces.
"""

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from podium.operators import publications
from podium.plans import compile as compile_jobs
from podium.plans import incremental, ingest, jobs, model
from podium.sources import runs
from podium.sources.tables import TABLE_NAMES, Tables


def rows_of(df):
    return sorted(repr(tuple(r)) for r in df.select(*publications.VALIDATED_COLUMNS).collect())


def fresh(prefix):
    return tempfile.mkdtemp(prefix=f"run-{prefix}-", dir="/tmp")


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    return Tables(spark, f"{data_dir}/odd")


@pytest.fixture(scope="module")
def expected(odd):
    rows, _ = publications.validate_result_tables(odd.raw_tables, odd.category_map)
    return rows_of(rows)


def test_incremental_load_equals_batch_validation(spark, odd, expected):
    root = fresh("months")
    first = incremental.load_pending_months(odd.raw_tables, odd.category_map, root)
    assert first.months
    assert rows_of(incremental.stored_validated(spark, root)) == expected
    again = incremental.load_pending_months(odd.raw_tables, odd.category_map, root)
    assert again.months == []
    assert rows_of(incremental.stored_validated(spark, root)) == expected


def test_incremental_load_keeps_months_stored_before(spark, odd):
    raw = odd.raw_tables
    root = fresh("months")
    early = raw.filter(F.col("year") < 2012)
    incremental.load_pending_months(early, odd.category_map, root)
    before = rows_of(incremental.stored_validated(spark, root))
    # The early months change after they were stored: their rows must not move.
    changed = raw.filter(F.col("year") >= 2012).unionByName(early.filter(F.col("link_pos") % 2 == 0))
    incremental.load_pending_months(changed, odd.category_map, root)
    stored = incremental.stored_validated(spark, root)
    assert rows_of(stored.filter(F.col("year") < 2012)) == before
    late, _ = publications.validate_result_tables(raw.filter(F.col("year") >= 2012), odd.category_map)
    assert rows_of(stored.filter(F.col("year") >= 2012)) == rows_of(late)
    keys = stored.groupBy("competition_id", "row_pos").count()
    assert keys.filter("count > 1").count() == 0


def _land(df, folder, name):
    """Write one arriving file of scraped tables into the landing folder."""
    out = fresh("part")
    df.coalesce(1).write.mode("overwrite").parquet(out)
    (part,) = glob.glob(f"{out}/part-*.parquet")
    os.link(part, f"{folder}/{name}.parquet")


EXPORT_SCHEMA = "name string, note string, points bigint, share double"


def test_export_named_model_table_round_trips(spark, small):
    from podium.plans import pipeline
    table = pipeline.model_table(Tables(spark, small))
    back = jobs.export_named_dataset(spark, small, root=fresh("export"))
    assert back.schema.simpleString() == table.schema.simpleString()
    assert sorted(map(repr, map(tuple, back.collect()))) == sorted(map(repr, map(tuple, table.collect())))


def test_run_all_stores_every_stage(spark, small):
    stages = jobs.run_all(spark, small, fresh("stages"))
    report = {(r.stage, r.year, r.month): (r.rows, r.columns) for r in jobs.stage_report(stages).collect()}
    jobs_of = {"links": ingest.extract_listing_links, "curated_links": ingest.filter_curated_links,
               "page_tables": ingest.extract_result_tables, "validated": ingest.validate_result_tables,
               "rejects": ingest.reject_log, "results": compile_jobs.compile_results_dataset, "model": model.build_model_table}
    want = {}
    for stage, job in jobs_of.items():
        rows = job(spark, small)
        want[stage, None, None] = rows.count(), len(rows.columns)
        assert stages[stage].columns == rows.columns
    want["narrow_results", None, None] = want["results", None, None][0], want["results", None, None][1] - 4
    want |= {("validated", r.year, r.month): (r.rows, 13) for r in ingest.rows_per_month(spark, small).collect()}
    assert report == want
    reasons = {r.stage for r in stages["rejects"].select("stage").distinct().collect()}
    listing_failed = Tables(spark, small).listing_pages.filter("status <> 200").count() > 0
    assert {"table", "page"} <= reasons and ("listing" in reasons) == listing_failed


def test_a_run_leaves_nothing_of_the_one_before(spark, data_dir, small):
    less, out = fresh("input"), fresh("stages")
    for name in TABLE_NAMES:
        rows = spark.read.parquet(f"{small}/{name}.parquet")
        if name == "listing_pages":
            rows = rows.where("status = 200 and year = 2020")
        elif name == "result_pages":
            rows = rows.limit(0)
        elif name == "raw_tables":
            rows = rows.where("year = 2020 and month = 3 and header[0] <> 'x'")
        rows.write.parquet(f"{less}/{name}.parquet")
    jobs.run_all(spark, small, out)
    stages = jobs.run_all(spark, less, out)
    alone = jobs.stored_stage_report(spark, less, fresh("stages"))
    assert sorted(map(repr, jobs.stage_report(stages).collect())) == sorted(map(repr, alone.collect()))
    assert stages["page_tables"].count() == 0
    assert {r.month for r in stages["validated"].select("month").distinct().collect()} <= {3}
    assert runs.current_stages(spark, fresh("none")) == {}
