"""MinHash groups against a comparison of all pairs."""

import random

import pytest

from podium.llm import minhash
from tests.llm.test_text_operators import near_groups


def check(spark, rows, words, percent):
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words, percent).collect()
    want = near_groups(rows, words, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    return want


@pytest.mark.parametrize("words,percent", [(3, 85), (5, 80)])
def test_groups_match_all_pairs(spark, texts, words, percent):
    groups = check(spark, texts, words, percent)
    assert len({group for _, group in groups.values()}) < len(groups)


def test_many_near_copies_of_one_text(spark):
    # Made up: copies with one to nine changed words; about half of the pairs are similar enough.
    draw = random.Random(4)
    base = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(60):
        own = list(base)
        for at in draw.sample(range(150), 1 + i % 9):
            own[at] = f"x{draw.randrange(10 ** 6)}"
        rows.append((i, " ".join(own)))
    groups = {group for _, group in check(spark, rows, 3, 85).values()}
    assert 1 < len(groups) < 60


def test_rows_without_id_or_with_a_repeated_one(spark, no_docs):
    text, other = " ".join(f"w{i}" for i in range(30)), "quite another text of seven words"
    rows = [(None, text), (5, text), (7, text), (None, other), (9, "one"), (9, "two"), (None, None), (3, "")]
    table = spark.createDataFrame([(*row, "old") for row in rows], "doc_id long, text string, node string")
    found = minhash.near_duplicates(table, 3, 85).collect()
    assert sorted(((r.doc_id or 0, r.n_shingles, r.component_id or 0, r.kept) for r in found)) == sorted(
        [(0, 28, 5, False), (5, 28, 5, True), (7, 28, 5, False), (0, 4, 0, True), (9, 1, 9, True), (9, 1, 9, True),
         (0, 0, 0, True), (3, 0, 3, True)])
    assert minhash.near_duplicates(no_docs).count() == 0
