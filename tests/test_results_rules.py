"""Finalist inference, rule bands and history features on hand-made rows."""

import datetime as dt
import time

import pyarrow.parquet as pq
import pytest

from podium.operators import bands, cleaning, finalists, history, results
from podium.plans import pipeline
from podium.sources.tables import Tables


def competition(spark, ranks, gained, cid=1):
    rows = []
    for pos, (rank, g) in enumerate(zip(ranks, gained), start=1):
        final = 1 if g.endswith("(F)") else 0
        rows.append((cid, pos, rank, int(g.replace("(F)", "")), final))
    return spark.createDataFrame(rows, "competition_id long, row_pos int, rank long, obtained_points long, "
                                       "obtained_final int")


def infer(df):
    out = finalists.mark_finalists(finalists.count_following_ties(df))
    return [(r.ties, r.finalist) for r in out.orderBy("competition_id", "row_pos").collect()]


def test_ties_and_finalists(spark):
    df = competition(spark, [1, 2, 3, 4, 5, 5, 7, 8], ["24(F)", "23(F)", "22", "21", "19", "19", "8", "7"])
    assert infer(df) == [(0, 1), (0, 1), (0, 1), (0, 1), (1, 1), (0, 1), (0, 0), (0, 0)]


def test_seed_restarts_chain(spark):
    df = competition(spark, list(range(1, 9)), ["24(F)", "23(F)", "22", "21", "19", "18(F)", "17", "7"])
    assert [f for _, f in infer(df)] == [1, 1, 1, 1, 0, 1, 1, 0]


def test_ties_stop_at_competition_end(spark):
    a = competition(spark, [5, 5], ["10", "10"], cid=1)
    b = competition(spark, [5, 6], ["10", "9"], cid=2)
    assert infer(a.unionByName(b)) == [(1, 0), (0, 0), (0, 0), (0, 0)]


def test_recurrence_matches_loop(spark):
    """The window form equals the row-by-row recurrence on many random tables."""
    import random
    rng = random.Random(7)
    tables, expected = [], []
    for cid in range(60):
        size = rng.randint(1, 12)
        ranks = sorted(rng.randint(1, size) for _ in range(size))
        points = sorted((rng.randint(0, 40) for _ in range(size)), reverse=True)
        fin = [rng.random() < 0.2 for _ in range(size)]
        rows = [(cid, i + 1, ranks[i], points[i], int(fin[i])) for i in range(size)]
        tables += rows
        ties = []
        for i in range(size):
            k = 0
            while i + k + 1 < size and ranks[i + k + 1] == ranks[i]:
                k += 1
            ties.append(k)
        f = []
        for i in range(size):
            seed = fin[i] or ranks[i] in (1, 2, 3, 4)
            link = i > 0 and points[i - 1] - points[i] <= ties[i] + 1
            f.append(int(seed or (link and f[i - 1] == 1)))
        expected += list(zip(ties, f))
    df = spark.createDataFrame(tables, "competition_id long, row_pos int, rank long, obtained_points long, "
                                       "obtained_final int").repartition(3)
    assert infer(df) == expected


def band_table(spark):
    return spark.createDataFrame(
        [(1, 1, 2, 0, 1), (2, 3, 5, 1, 2), (3, 6, 10, 2, 3), (4, 11, 15, 3, 3), (5, 16, 20, 4, 3),
         (6, 21, 25, 5, 3), (7, 25, None, None, 3)],
        "priority int, min_n long, max_n long, max_rank long, min_clubs long")


CASES = [(2, 1, 2, 1, 0), (3, 1, 2, 1, 1), (3, 1, 1, 1, 0), (5, 2, 3, 1, 0), (6, 2, 3, 1, 1), (6, 2, 2, 1, 0),
         (11, 3, 3, 1, 1), (16, 4, 3, 1, 1), (21, 5, 3, 1, 1), (25, 6, 3, 1, 0), (26, 6, 3, 1, 1), (26, 6, 3, 0, 0),
         (25, 5, 3, 1, 1), (0, 1, 9, 1, 0)]


def test_rule_bands(spark):
    df = spark.createDataFrame([(i, *c[:4]) for i, c in enumerate(CASES)],
                               "id int, n long, rank long, unique_clubs long, finalist int")
    got = [r.label for r in bands.label_by_rule_bands(df, band_table(spark)).orderBy("id").collect()]
    assert got == [c[4] for c in CASES]


def test_rule_bands_join_path_agrees(spark, monkeypatch):
    df = spark.createDataFrame([(i, *c[:4]) for i, c in enumerate(CASES)],
                               "id int, n long, rank long, unique_clubs long, finalist int")
    monkeypatch.setattr(bands, "MAX_INLINE_BANDS", 2)
    got = [r.label for r in bands.label_by_rule_bands(df, band_table(spark)).orderBy("id").collect()]
    assert got == [c[4] for c in CASES]


def test_history_features(spark):
    d = dt.date
    raw = [("E", d(2020, 1, 1), 10, 1, 1), ("E", d(2020, 1, 11), 20, 0, 3), ("E", d(2020, 1, 31), 6, 0, 5),
           ("E", d(2020, 1, 31), 4, 0, 2), ("D", d(2020, 3, 1), 8, 0, 4), ("D", d(2020, 3, 8), 2, 0, 6),
           ("B", d(2020, 6, 1), 1, 0, 9)]
    rows = [(i + 1, 1, "Pár A - Pár B", c, "LAT", day, p, f, r) for i, (c, day, p, f, r) in enumerate(raw)]
    df = spark.createDataFrame(rows, "competition_id long, row_pos int, couple string, skill_class string, "
                                     "discipline string, event_date date, obtained_points long, "
                                     "obtained_final int, rank long")
    out = history.previous_class_stats(history.add_history_features(df))
    got = [(r.first_in_class, r.avg_points, r.avg_finals, r.avg_rank, r.participations, r.days_in_class,
            r.days_since_first, r.prev_participations, r.days_in_prev_class)
           for r in out.orderBy("competition_id").collect()]
    expected = [(1, 0, 0, 0, 0, 0, 0, 0, 0), (0, 5, 1 / 2, 1 / 2, 1, 10, 10, 0, 0),
                (0, 10, 1 / 3, 4 / 3, 2, 30, 30, 0, 0), (0, 9, 1 / 4, 9 / 4, 3, 30, 30, 0, 0),
                (1, 0, 0, 0, 0, 0, 60, 2, 30), (0, 4, 0, 2, 1, 7, 67, 2, 30), (1, 0, 0, 0, 0, 0, 152, 0, 0)]
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert g == tuple(e) or all(abs(a - b) < 1e-12 for a, b in zip(g, e))


def test_cleaning(spark):
    rows = [("big", 1)] * 100 + [("small", 1)] * 99 + [(None, 1)] * 3
    df = spark.createDataFrame(rows, "club string, x int")
    got = {r["club"]: r["count"] for r in cleaning.bucket_rare_values(df, "club").groupBy("club").count().collect()}
    assert got == {"big": 100, "Other": 102}
    m = spark.createDataFrame([(0, 2, 0), (1, 3, 0), (1, 3, -1)], "label int, n long, points_before long")
    assert [(r.n, r.points_before) for r in cleaning.filter_valid_rows(m).collect()] == [(3, 0)]


@pytest.mark.parametrize("ranges", [1, 2, 7])
def test_history_features_do_not_depend_on_ranges(spark, data_dir, ranges):
    from podium.plans import pipeline
    from podium.sources.tables import Tables
    rows = pipeline.history_input(Tables(spark, f"{data_dir}/odd"))
    cols = ["competition_id", "row_pos", "seq", "prev_points", "prev_final", "prev_rank", "first_in_class",
            "avg_points", "avg_finals", "avg_rank", "participations", "days_in_class", "days_since_first"]
    split = {tuple(r) for r in history.add_history_features(rows, ranges=ranges).select(*cols).collect()}
    whole = {tuple(r) for r in history.add_history_features(rows, ranges=64).select(*cols).collect()}
    assert split == whole


def test_null_class_keeps_its_history(spark):
    """Rows whose category names no class form a history of their own."""
    day = dt.date(2020, 1, 1)
    rows = [("A - B", None, None, day + dt.timedelta(days=30 * i), i, 1, 10 + i, 0, 3) for i in range(3)]
    df = spark.createDataFrame(rows, "couple string, skill_class string, discipline string, event_date date, "
                                     "competition_id long, row_pos int, obtained_points long, obtained_final int, rank long")
    found = history.add_history_features(df, ranges=2).orderBy("event_date").collect()
    assert [(r.participations, r.prev_points, r.days_in_class) for r in found] == [(0, 0, 0), (1, 10, 30), (2, 11, 60)]


def _careers(spark):
    """Made-up results of three couples that climb from class E to B, with two results on some days."""
    start, rows = dt.date(2020, 1, 1), []
    for couple, results in (("long", 60), ("short", 9), ("single", 1)):
        for i in range(results):
            rows.append((couple, "EDCB"[4 * i // results], "LAT" if i % 3 else "STT", start + dt.timedelta(days=i // 2 * 5),
                         i, 1, 7 * i % 23, i % 2, i % 6 + 1))
    return spark.createDataFrame(rows, "couple string, skill_class string, discipline string, event_date date, "
                                       "competition_id long, row_pos int, obtained_points long, obtained_final int, rank long")


def test_long_histories_equal_whole_ones(spark):
    """Couples that are cut into date ranges get the same features as those handled whole."""
    rows = _careers(spark)
    whole = history.add_all_features(rows)
    mixed = history.add_all_features(rows, long_rows=10).select(*whole.columns)
    ranged = history.previous_class_stats(history.add_history_features(rows, ranges=5)).select(*whole.columns)
    expected = sorted(map(tuple, whole.collect()))
    assert len(expected) == 70
    assert sorted(map(tuple, mixed.collect())) == expected == sorted(map(tuple, ranged.collect()))


def test_model_features_shuffle_rows_once(spark, tmp_path):
    """All history features come from one shuffle of the rows."""
    _careers(spark).write.parquet(str(tmp_path / "rows"))
    features = history.add_all_features(spark.read.parquet(str(tmp_path / "rows")))
    plan = features._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan


def test_compiling_shuffles_rows_once(spark):
    """Finalists, clubs and credits are worked out on one layout of the rows."""
    parsed = spark.createDataFrame(
        [(1, pos, f"c{pos}", 4, "k", "e", f"club {pos % 3}", "CZE", 5, 0, 10, 0, pos, True) for pos in range(1, 5)],
        "competition_id long, row_pos int, couple string, n long, category string, event string, club string, "
        "country string, obtained_points long, obtained_final int, points_after long, finals_after long, rank long, "
        "_ok boolean")
    out = results.compile_rows(parsed, band_table(spark))
    assert [(r.unique_clubs, r.label) for r in out.orderBy("row_pos").collect()] == [(3, 1), (3, 0), (3, 0), (3, 0)]
    assert out._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def test_compiling_sorts_rows_twice(spark):
    """One order serves copies and clubs, one the runs of shared places and the finalists."""
    parsed = spark.createDataFrame([], "competition_id long, row_pos int, couple string, n long, category string, event string, "
                                       "club string, country string, obtained_points long, obtained_final int, "
                                       "points_after long, finals_after long, rank long, _ok boolean")
    parsed = parsed.unionByName(parsed)
    plan = results.compile_rows(parsed, band_table(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("- Sort [") == 2


def test_history_input_stores_only_the_asked_columns(spark, small):
    rows = pipeline.history_input(Tables(spark, small), "competition_id", "row_pos", "couple")
    assert rows.columns == ["competition_id", "row_pos", "couple"]
    assert set(pq.read_schema(rows.inputFiles()[0].removeprefix("file://")).names) == set(rows.columns)


def test_model_rows_are_shuffled_without_club_names(spark, tmp_path):
    """Rare clubs, a club called Other and a frequent missing club keep their meaning."""
    clubs = ["big"] * 100 + ["small"] * 3 + ["Other"] * 100 + [None] * 100
    day = dt.date(2020, 1, 1)
    rows = [(f"c{i}", "E", "LAT", day, i, 1, 5, 0, 1, 0, 9, "CZE", club, 0, 0) for i, club in enumerate(clubs)]
    spark.createDataFrame(
        rows, "couple string, skill_class string, discipline string, event_date date, competition_id long, row_pos int, "
              "obtained_points long, obtained_final int, rank long, label int, n long, country string, club string, "
              "points_before long, finals_before long").write.parquet(str(tmp_path / "rows"))
    types = []

    def distinct(rows):
        types.append(rows.schema["club"].dataType.simpleString())
        return rows.distinct()

    table = pipeline.distinct_model_rows(spark.read.parquet(str(tmp_path / "rows")), distinct)
    assert table.columns == cleaning.MODEL_COLUMNS and types == ["bigint"]
    assert sorted(r.club or "" for r in table.collect()) == ["", "Other", "big"]


def test_stored_stage_frees_its_shuffle(spark):
    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {f for f in files.mkString("\n").splitlines() if "shuffle_" in f and f.endswith(".data")}

    before = shuffled()
    stored = pipeline.reused(spark.range(1000).repartition(3, "id"))
    for _ in range(50):
        if not shuffled() - before:
            break
        time.sleep(0.1)
    assert not shuffled() - before and stored.count() == 1000
