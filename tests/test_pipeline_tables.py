"""The results pipeline against reference SQL, on the smallest tables and the odd copy.

The odd copy has nulls, repeated rows and repeated keys.
"""

import duckdb
import pandas as pd
import pytest

from podium.plans import analysis, ingest, model, reference_sql
from podium.plans import compile as compile_jobs

PAIRS = [(ingest.validate_result_tables, "validated_rows"),
         (compile_jobs.compile_results_dataset, "compiled_results"),
         (model.build_model_table, "model_table"),
         (ingest.rows_per_month, "rows_per_month"),
         (ingest.validate_table_headers, "header_reasons"),
         (ingest.filter_valid_ranks, "ranked_rows"),
         (ingest.field_size, "field_sizes"),
         (ingest.map_categories, "mapped_categories"),
         (ingest.attach_competition_info, "competition_judges"),
         (ingest.pending_months, "listing_months"),
         (compile_jobs.split_event, "event_parts"),
         (compile_jobs.parse_event_date, "event_dates"),
         (compile_jobs.split_category, "category_parts"),
         (compile_jobs.distinct_clubs_per_category, "clubs_per_category"),
         (compile_jobs.label_by_rule_bands, "rule_band_labels"),
         (compile_jobs.recode_countries, "recoded_countries"),
         (compile_jobs.bucket_rare_clubs, "bucketed_clubs"),
         (model.lag_previous_results, "previous_results"),
         (model.first_in_class, "first_results"),
         (model.expanding_mean_prior, "prior_means"),
         (model.expanding_mean_rank, "prior_mean_ranks"),
         (model.prior_count, "prior_counts"),
         (model.days_in_class, "days_in_history"),
         (model.days_since_first, "days_in_discipline"),
         (model.sorted_history, "history_order"),
         (model.last_day_per_class, "last_days"),
         (model.previous_class_stats, "previous_class_figures"),
         (model.drop_duplicate_model_rows, "distinct_model_rows"),
         (model.filter_valid_model_rows, "model_table"),
         (analysis.dataset_shape, "model_shape"),
         (analysis.null_fractions, "model_null_shares"),
         (analysis.describe_numeric, "numeric_summaries"),
         (analysis.class_distribution, "label_shares"),
         (analysis.target_rate_by_club, "club_rates"),
         (analysis.target_rate_by_country, "country_rates"),
         (analysis.correlation_matrix, "correlations"),
         (analysis.top_values, "frequent_values"),
         (analysis.one_hot_encode, "level_indicators"),
         (analysis.dummy_encode, "dummy_levels"),
         (analysis.standardize_features, "feature_scales"),
         (ingest.publication_lag, "publication_lags"),
         (model.class_progression, "class_steps")]


def duck(folder):
    con = duckdb.connect()
    for t in ["raw_tables", "category_map", "rule_bands"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _text(v):
    if v is None or v is pd.NaT or v != v:
        return None
    if isinstance(v, pd.Timestamp):
        return str(v.date())
    return str(v)


def canonical(df):
    df = df.copy()
    for c in df.columns:
        if df[c].dtype.kind == "f":
            df[c] = df[c].round(9)
        df[c] = df[c].map(_text)
    return sorted(map(tuple, df.astype(object).where(df.notna(), None).values.tolist()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[1] for p in PAIRS])
def test_matches_reference_sql(spark, data_dir, folder, job, sql):
    base = f"{data_dir}/{folder}"
    expected = duck(base).execute(reference_sql.load(sql)).df()
    got = job(spark, base).toPandas()
    assert list(got.columns) == list(expected.columns)
    assert len(got) == len(expected)
    assert canonical(got) == canonical(expected)


def test_rerun_is_stable(spark, small):
    a = model.build_model_table(spark, small).toPandas()
    b = model.build_model_table(spark, small).toPandas()
    assert canonical(a) == canonical(b)
