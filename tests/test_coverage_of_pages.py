"""Jobs over fetched pages, listing months, category keys and spellings, on hand-made rows."""

import pytest

from podium.operators import categories, couples, coverage, publications
from podium.plans import ingest
from podium.sources.tables import Tables, in_months

HEADER = ["Umístění", "Číslo páru", "Taneční pár", "Klub(stát)", "Body a finále získané v soutěži",
          "Body a finále po soutěži", "Nově získaná třída", "Pozn."]
SITE = "https://vysledky.example.org"


def result_page(event, *ranks, header=HEADER):
    rows = "".join(f"<tr><td>{rank}</td><td>1</td><td>Nov&aacute;k Jan - {rank}</td><td></td>{'<td>2</td>' * 4}</tr>" for rank in ranks)
    return (f"<h2>{event}</h2>" * bool(event) + f"<table><tr>{''.join(f'<th>{h}</th>' for h in header)}</tr>{rows}</table>"
            "<table><tr><th>Údaj</th><th>Hodnota</th></tr><tr><td>Porota</td><td>A, B</td></tr></table>")


def listing(*links):
    return "<div></div>" * 9 + f"<div>měsíc: {len(links)}</div>" + "".join(
        f"<em><a href='/soutez?id={i}'>{category}</a></em>" for i, category in links)


@pytest.fixture(scope="module")
def site(spark):
    """A site made up for the tests: two listing pages of one month, one of the next, and result pages."""
    address = f"{SITE}/vysledky?rok=2020&mesic=%d&strana=%d"
    listings = [(address % (5, 10), 2020, 5, listing((2, "a-C-LAT"), (9, "a-C-LAT")), 200),
                (address % (5, 9), 2020, 5, listing((1, "a-C-LAT"), (3, "b-C-LAT"), (4, "Hobby")), 200),
                (address % (6, 1), 2020, 6, listing((3, "b-C-LAT"), (5, "b-C-LAT"), (6, "b-C-LAT")), 200),
                (address % (8, 1), 2020, 8, "", 500)]
    results = [(1, result_page("1.5.2020 - Cup", 1, 2), 200), (2, result_page("1.5.2020 - Cup", 1, "Finále", "2 - 3"), 200),
               (3, result_page(None, 1), 200), (4, result_page("x", 1), 200), (5, result_page("y", 1, header=HEADER[:7]), 200),
               (6, "gone", 404), (7, result_page("z", 1), 200)]
    return (spark.createDataFrame(listings, "url string, year int, month int, html string, status int"),
            spark.createDataFrame([(f"{SITE}/soutez?id={i}", html, status, 1) for i, html, status in results],
                                  "url string, html string, status int, fetched_at int"),
            spark.createDataFrame([("a-C-LAT", "A-C-LAT"), ("b-C-LAT", "B-C-LAT")], "category_raw string, category string"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pages_and_scraped_tables_agree(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    rows = ingest.results_from_pages(spark, base)
    assert rows.columns == publications.VALIDATED_COLUMNS and rows.count() > 50
    cells = ["competition_id", "row_pos", "rank_raw", "n", "category", "event"]
    assert rows.select(*cells).exceptAll(rows.select(*cells).distinct()).count() == 0
    raw = Tables(spark, base).raw_tables.select("competition_id", "event").distinct()
    assert rows.select("competition_id", "event").distinct().exceptAll(raw).count() == 0


def test_every_month_of_a_range_is_covered(spark, site):
    listings, _, category_map = site
    table = lambda i, month, header, *ranks: (i, 2020, month, 1, "1.1.2020 - x", f"a-C-LAT", 0, header, [[r] * 8 for r in ranks])
    raw = spark.createDataFrame(
        [table(1, 5, HEADER, "1"), table(3, 7, HEADER, "1"), table(8, 7, HEADER[:5], "1"), table(10, 6, HEADER, "Finále")],
        "competition_id long, year int, month int, link_pos int, event string, category_raw string, table_pos int, "
        "header array<string>, rows array<array<string>>")
    raw = raw.unionByName(raw)
    month = lambda first, last: {(r.year, r.month): tuple(r)[2:] for r in coverage.listing_month_coverage(
        listings, raw, category_map, first, last).collect()}
    wide = month("2019-12", "2020-08")
    assert wide == {(2019, 12): (0,) * 8, **{(2020, m): (0,) * 8 for m in range(1, 5)}, (2020, 5): (2, 0, 5, 5, 4, 2, 1, 1),
                    (2020, 6): (1, 0, 3, 3, 3, 2, 1, 0), (2020, 7): (0, 0, 0, 0, 0, 0, 2, 1), (2020, 8): (1, 1, 0, 0, 0, 0, 0, 0)}
    assert month("2020-05", "2020-06") == {k: v for k, v in wide.items() if k in {(2020, 5), (2020, 6)}}


def test_month_range_reaches_the_scan(spark, small):
    raw = in_months(Tables(spark, small).raw_tables, "2019-11", "2020-02")
    assert {(r.year, r.month) for r in raw.select("year", "month").distinct().collect()} <= {
        (2019, 11), (2019, 12), (2020, 1), (2020, 2)}
    assert "GreaterThanOrEqual(year,2019)" in raw._jdf.queryExecution().toString()


def test_every_status_of_a_category_key(spark):
    keys = [("ok", "x"), ("twice", "x"), ("twice", "x"), ("split", "x"), ("split", "y"), ("idle", "x"), ("Junioři ", "x"),
            ("JUNIOŘI", "x"), ("only danced", "x")]
    links = [("ok",), ("ok",), ("twice",), ("split",), ("new",), ("junioři",), (None,)]
    raw = [("only danced", 1), ("only danced", 1), ("only danced", 2), ("new", 3)]
    found = categories.category_map_check(
        spark.createDataFrame(keys, "category_raw string, category string"), spark.createDataFrame(links, "category_raw string"),
        spark.createDataFrame(raw, "category_raw string, competition_id long")).collect()
    assert {r.category_raw: tuple(r)[1:] for r in found} == {
        "ok": ("ok", 1, 2, 0, None), "twice": ("doubled", 2, 1, 0, None), "split": ("conflict", 2, 1, 0, None),
        "idle": ("unused", 1, 0, 0, None), "only danced": ("ok", 1, 0, 2, None), "new": ("missing", 0, 1, 1, None),
        "junioři": ("missing", 0, 1, 0, "JUNIOŘI"), "Junioři ": ("unused", 1, 0, 0, "JUNIOŘI"),
        "JUNIOŘI": ("unused", 1, 0, 0, "Junioři ")}


def test_spellings_of_one_couple_meet(spark):
    # Names made up for the test.
    seen = {"Dvořák A - Malá B": 2, "DVOŘÁK A - MALÁ B": 3, "Dvořák  A - Malá B ": 3, "Dvorak A - Mala B": 1,
            "Malá B - Dvořák A": 1, "Dvořák A - Malá B (host)": 1}
    rows = spark.createDataFrame([(name,) for name, n in seen.items() for _ in range(n)] + [(None,)], "couple string")
    first, *others = ["DVOŘÁK A - MALÁ B", "Dvorak A - Mala B", "Malá B - Dvořák A", "Dvořák A - Malá B (host)"]
    assert {tuple(r) for r in couples.couple_identities(rows).collect()} == {
        (name, name if name in others else first, n, 1 if name in others else 3) for name, n in seen.items()}
