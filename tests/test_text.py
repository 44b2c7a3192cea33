"""Cell parsers on hand-made cells, odd ones included."""

from pyspark.sql import functions as F

from podium.functions import text as T


def rows(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_club_country(spark):
    df = rows(spark, ["TK Alfa (CZE)", "TK Alfa", "TK (Brno) Sever (CZE)", None, "X (", "Y (SK) "])
    got = [tuple(r) for r in df.select(T.parse_club_country(F.col("v")).alias("c")).select("c.*").collect()]
    assert got == [("TK Alfa", "CZE"), (None, None), ("TK (Brno) Sever", "Brno) Sever (CZE"), (None, None),
                   ("X", None), ("Y", "SK")]


def test_gained_totals_balance(spark):
    df = spark.createDataFrame([("24(F)", "120(F3)"), ("8", "5(F0)"), ("24", "120"), (" 7 ", " 9(F1) "),
                                (None, None), ("x", "(F2)")], "g string, t string")
    g = T.parse_gained(F.col("g"))
    t = T.parse_totals(F.col("t"))
    got = df.select(g["obtained_points"], g["obtained_final"], g["ok"], t["points_after"], t["finals_after"],
                    t["ok"]).collect()
    assert [tuple(r) for r in got] == [
        (24, 1, True, 120, 3, True), (8, 0, True, 5, 0, True), (24, 0, True, None, None, False),
        (7, 0, True, 9, 1, True), (None, None, False, None, None, False), (None, None, False, None, None, False)]


def test_rank_cells(spark):
    df = rows(spark, ["7", "5 - 6", "5-6", "Semifinále", "Finále", "", None, " 3 "])
    got = df.select(T.is_rank_cell(F.col("v")).alias("valid"), T.parse_rank(F.col("v")).alias("r")).collect()
    assert [r.valid for r in got] == [True, True, True, False, False, False, False, False]
    assert [r.r.rank for r in got] == [7, 5, None, None, None, None, None, 3]


def test_category_event_date(spark):
    df = spark.createDataFrame([("Dospělí-D-LAT", "4.2.2023 - Cup - Town"), ("a-b", "04.02.2023"),
                                ("a-b-c-d", "??.5.2010 - X"), ("x-y-", "31.2.2020 - Y")], "c string, e string")
    cat = T.split_category(F.col("c"))
    ev = T.split_event(F.col("e"))
    got = df.select(cat["age_group"], cat["skill_class"], cat["discipline"], ev["date_text"], ev["title"],
                    T.parse_event_date(ev["date_text"]).cast("string")).collect()
    assert [tuple(r) for r in got] == [
        ("Dospělí", "D", "LAT", "4.2.2023", "Cup - Town", "2023-02-04"),
        (None, None, None, "04.02.2023", None, "2023-02-04"),
        (None, None, None, "??.5.2010", "X", None),
        ("x", "y", "", "31.2.2020", "Y", None)]


def test_previous_level_and_countries(spark):
    df = rows(spark, ["E", "D", "C", "B", "A", "d", None])
    assert [r[0] for r in df.select(T.previous_level(F.col("v"))).collect()] == [None, "E", "D", "C", "B", None,
                                                                                   None]
    c = rows(spark, ["SK", "D", "UKR", "CZE", None, "PL"])
    assert [r[0] for r in c.select(T.recode_country(F.col("v"))).collect()] == ["SVK", "GER", "Other", "CZE",
                                                                                  None, "POL"]
