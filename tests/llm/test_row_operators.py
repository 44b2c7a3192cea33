"""Sharding, tool-call linking, top-k search and connected components on small rows."""

import json
import random

from pyspark.sql import functions as F

from podium.llm import sharding, tool_calls, topk
from podium.llm.components import connected


def test_a_new_shard_takes_rows_only_into_itself(spark):
    rows = spark.range(4000).selectExpr("case when id % 3 = 0 then null else id end as doc_id", "'x' as slot")
    placed = sharding.place(sharding.place(rows, "doc_id", sharding.topology(8)), "doc_id", sharding.topology(9), "grown")
    found = sharding.number_slots(placed).collect()
    assert len(found) == 4000 and all(r.grown in (r.shard, 8) for r in found)
    assert {r.shard for r in found} == set(range(8)) and any(r.grown == 8 for r in found)
    for shard in range(8):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_weights_move_rows_only_in_their_subtree(spark):
    before = {"a": {"a1": {0: 1.0, 1: 1.0}, "a2": {2: 1.0}}, "b": {"b1": {3: 2.0}}}
    after = {"a": {"a1": {0: 1.5, 1: 0.5}, "a2": {2: 1.0}}, "b": {"b1": {3: 2.0}}}
    found = sharding.place(sharding.place(spark.range(3000), "id", before), "id", after, "then").collect()
    assert all(r.shard == r.then or {r.shard, r.then} == {0, 1} for r in found)
    assert sharding.place(spark.range(0), "id", before).count() == 0


def test_calls_are_ordered_checked_and_canonical(spark):
    # Calls made up for the test.
    schemas = {"add": {"x": ("integer", True), "note": ("string", False)}}
    calls = [(1, 9, "c", "add", '{"x": 1, "b": 2}', "b"), (1, 5, "a", "add", '{"note":"n", "x": 1}', None),
             (1, 5, "a", "add", '{"note":"n", "x": 1}', None), (1, 7, "b", "add", '{"x": "1"}', "a"),
             (2, 1, "p", "add", "{}", "q"), (2, 2, "q", "sub", "[1]", "p"), (None, 1, "z", "add", "oops", None)]
    results = [(1, "a", "two"), (3, "lost", "x"), (1, None, "y")]
    found = tool_calls.link(spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, "
                                                         "arguments string, after string"),
                            spark.createDataFrame(results, "conv_id long, call_id string, content string"), schemas)
    rows = {(r.conv_id, r.call_id): r for r in found.collect()}
    assert len(rows) == 8
    assert [rows[1, x].step for x in "abc"] == [0, 1, 2] and rows[2, "p"].step is None
    assert rows[1, "b"].problems == ["x is not of type integer"] and rows[1, "c"].problems == ["b is not a parameter"]
    assert rows[2, "p"].problems == ["x is missing"] and rows[3, "lost"].problems == ["result without a call"]
    assert rows[1, "a"].message == json.dumps(json.loads(rows[1, "a"].message), sort_keys=True, separators=(",", ":"))
    assert json.loads(rows[1, "a"].message)["arguments"] == {"note": "n", "x": 1}


def test_nearest_match_brute_force(spark):
    draw = random.Random(5)
    rows = [(i % 40, [draw.choice([0.5, -0.25, 1.0, 0.1]) for _ in range(3)]) for i in range(60)]
    rows += [(None, [1.0] * 3), (100, None), (101, [1.0, None, 1.0]), (102, [float("nan")] * 3)]
    vectors = topk.quantised(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v")
    found = topk.nearest(vectors, F.col("vec_id") % 10 == 0)
    whole = [(i, [int(x * 256 // 1) for x in v]) for i, v in rows[:60]]
    want = []
    for a, (key, v) in enumerate(whole):
        if key % 10 == 0:
            best = sorted((-sum(x * y for x, y in zip(v, w)), i) for b, (i, w) in enumerate(whole) if b != a)[:5]
            want += [(key, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert topk.nearest(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 120)] + [(7, 7), (3, 2)]
    found = {r.node: r.component for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(31)}, **{i: 100 for i in range(100, 120)}}
    assert connected(spark.createDataFrame([], "a long, b long")).count() == 0
