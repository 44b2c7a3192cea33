"""Corpus operators against brute-force versions, round trips and held-out labels."""

import collections
import itertools
import os
import math
import random
import re

import pytest

from podium.llm import decontamination, language_id, piece_encoding, shingles, suffix_dedup, toxicity


def test_repeats_match_brute_force(docs, texts, no_docs):
    length = 400
    data = [(i, (t or "").encode()) for i, t in texts]
    seen = collections.Counter(b[i:i + length] for _, b in data for i in range(len(b) - length + 1))
    want = {}
    for key, b in data:
        gone = [False] * len(b)
        for i in range(len(b) - length + 1):
            if seen[b[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        want[key] = (bytes(x for x, g in zip(b, gone) if not g), len(b), sum(gone), spans)
    found = suffix_dedup.remove_repeats(docs).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in found} == want
    assert sum(w[2] > 0 for w in want.values()) >= 6 and found[0].score == "old"
    assert suffix_dedup.remove_repeats(no_docs).count() == 0


def test_repeats_of_enough_words_in_rows_without_distinct_ids(spark):
    # Made up: a passage of 60 words and a line of 20 longer ones, shared by rows of odd ids.
    passage, line = " ".join(f"p{i}" for i in range(60)), " ".join(f"longer-word-{i}" for i in range(20))
    texts = [(1, f"one {passage} end"), (1, f"two {passage} stop {line}"), (None, f"three {line}"), (None, f"{passage}"), (2, None)]
    rows = spark.createDataFrame([(i, t, "old", 7) for i, t in texts], "doc_id long, text string, row string, spans int")
    found = suffix_dedup.remove_repeats(rows, 150, words=50).collect()
    assert sorted((bytes(r.kept).decode(), r.n_spans, r.row) for r in found) == sorted(
        [("oneend", 1, "old"), (f"twostop {line}", 1, "old"), (f"three {line}", 0, "old"), ("", 1, "old"), ("", 0, "old")])
    both = {bytes(r.kept).decode().strip() for r in suffix_dedup.remove_repeats(rows, 150).collect()}
    assert all("longer-word-9" not in text for text in both)


def test_suffix_order_is_sorted():
    draw = random.Random(7)
    for size in (1, 2, 50, 400):
        text = bytes(draw.choice(b"aab") for _ in range(size)) + b"\xff"
        order = suffix_dedup.suffix_order(text, len(text)).tolist()
        assert order == sorted(range(len(text)), key=lambda i: text[i:])


def near_groups(texts, words, percent):
    """Set size and group of every text, by comparing all pairs."""
    sets = {}
    for key, text in texts:
        own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(own[i:i + words]) for i in range(max(1, len(own) - words + 1))} if own else set()
    group = {key: key for key in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return {k: (len(sets[k]), group[k]) for k in sets}


@pytest.mark.parametrize("words,percent", [(4, 85), (5, 80)])
def test_near_duplicates_match_brute_force(docs, texts, no_docs, words, percent):
    groups = near_groups(texts, words, percent)
    found = shingles.near_duplicates(docs, words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups
    assert len({group for _, group in groups.values()}) < len(groups)
    assert shingles.near_duplicates(no_docs).count() == 0


def test_near_copies_that_share_a_passage_with_an_earlier_text(spark):
    texts = []
    for at in range(14):  # texts made up for the test: a passage, then two near copies that hold it
        own = [f"w{at}x{i}" for i in range(23)]
        texts += [" ".join(own[at:at + 10]), " ".join(own), " ".join(own[:-1] + ["changed"])]
    texts = list(enumerate(texts))
    found = shingles.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), 4, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == near_groups(texts, 4, 85)


def test_pieces_round_trip(docs, texts, no_docs):
    pieces = piece_encoding.Pieces.load(piece_encoding.model_path())
    coded = piece_encoding.encode(docs, pieces)
    back = piece_encoding.decode(coded, pieces).collect()
    assert {r.doc_id: r.text for r in back} == dict(texts)
    assert all(r.exact for r in back if r.text is not None) and coded.columns.count("pieces") == 1
    assert piece_encoding.encode(no_docs, pieces).count() == 0


def test_segmentation_has_the_best_score():
    pieces = piece_encoding.Pieces.load(piece_encoding.model_path())
    words = sorted({"▁reading", "▁reader", "▁re", "▁readers", "▁unbelievable", "▁▁two", "▁straße"})
    score = {number: value for value, number in pieces.scores.values()}
    for word, ids in zip(words, piece_encoding.segment(words, pieces, pieces.trie())):
        best = [0.0] + [float("-inf")] * len(word)
        for end in range(1, len(word) + 1):
            best[end] = max([best[a] + pieces.scores[word[a:end]][0] for a in range(end) if word[a:end] in pieces.scores],
                            default=float("-inf"))
        assert sum(score[i] for i in ids) == pytest.approx(best[-1])


def test_language_of_held_out_texts(spark, small, docs, no_docs):
    found = language_id.document_languages(spark, small).join(
        spark.read.parquet(os.path.join(small, "documents.parquet")).select("doc_id", "lang"), "doc_id")
    known = found.where("held_out and lang_pred <> 'und'").collect()
    assert sum(r.lang == r.lang_pred for r in known) >= 0.95 * len(known) > 20
    none = language_id.fit(no_docs.selectExpr("doc_id", "text", "score as lang"))
    assert {r.lang_pred for r in language_id.identify(docs, none).collect()} == {"und"}
    models = language_id.fit(docs.selectExpr("doc_id", "text", "score as lang"))
    unknown = {r.doc_id for r in language_id.identify(docs, models).where("lang_pred = 'und'").collect()}
    assert unknown == {4, 5, 6} and language_id.identify(no_docs, models).count() == 0


def test_benchmark_passages_with_substitutions(spark, docs, texts, no_docs):
    passage = texts[11][1].split()
    changed = [w if i % 9 else "other" for i, w in enumerate(passage)]
    items = spark.createDataFrame([(1, " ".join(changed)), (2, None), (3, "too short"), (4, " ".join(changed[::-1]))],
                                  "item_id long, text string")
    found = decontamination.overlaps(docs, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(10, 1), (11, 1), (12, 1)}
    assert decontamination.overlaps(no_docs, items).count() == decontamination.overlaps(docs, items.limit(0)).count() == 0


def test_every_arrangement_of_changed_words_leaves_a_seed():
    ignored = [{k for k, bit in enumerate(mask) if bit == "0"} for mask in decontamination.MASKS]
    for length in range(8, decontamination.OVERLAP + 1):
        for changed in itertools.combinations(range(length), int(length * (1 - decontamination.SHARE))):
            windows = [{x - at for x in changed if at <= x < at + 8} for at in range(length - 7)]
            assert any(window <= mask for window in windows for mask in ignored), (length, changed)


def test_benchmark_passage_with_every_fourth_word_replaced(spark, texts):
    passage = texts[11][1].split()
    changed = " ".join(w if i % 4 else f"other{i}" for i, w in enumerate(passage))
    found = decontamination.overlaps(spark.createDataFrame([(1, changed)], "doc_id long, text string"),
                                     spark.createDataFrame([(7, " ".join(passage))], "item_id long, text string"))
    assert [(r.doc_id, r.item_id, r.matched, r.compared) for r in found.collect()] == [(1, 7, 12, 16)]


@pytest.fixture(scope="module")
def toxicity_model(spark):
    # Made up: "grumblefish" stands for a toxic word.
    draw = random.Random(3)
    plain = lambda: " ".join(draw.choice(["calm", "river", "stone", "light", "paper", "garden"]) for _ in range(12))
    rows = [(i, plain() + (" grumblefish " + plain() if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(300)]
    return toxicity.fit(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))


def test_hidden_words_at_the_edges_of_neighbouring_texts(spark, toxicity_model):
    texts = ["calm river end.", "gr.umblefish", "stone", "9rumblefish calm", "", "river gr.umblefish", "paper"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    assert {r.doc_id for r in toxicity.score(rows, toxicity_model).collect() if r.predicted} == {1, 3, 5}


def test_long_hidden_words_are_restored_whole(spark, toxicity_model):
    texts = ["gr" + "u" * 50 + "mblefish", "g" + "." * 60 + "r.umblefish", "9" * 60 + "rumblefish", "c" + "a" * 50 + "lm"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in toxicity.score(rows, toxicity_model).collect() if r.predicted} == {0, 1, 2}
    assert len(toxicity.restore("m0r.n" * 20_000, toxicity_model.characters)) > 50_000


def test_hidden_words_are_restored_and_scored(spark, no_docs, toxicity_model):
    model = toxicity_model
    tests = {1: "calm gr0mblef1sh".replace("0", "u") + " river", 2: "g r u m b l e f i s h", 3: "grumblefiiiiish", 4: "calm river",
             5: None, 6: "", 7: "gru.mble.fish stone"}
    found = toxicity.score(spark.createDataFrame(list(tests.items()), "doc_id long, text string"), model).collect()
    assert {r.doc_id for r in found if r.predicted} == {1, 2, 3, 7} and all(0 <= r.score <= 1 for r in found)
    empty = toxicity.fit(no_docs.selectExpr("doc_id", "text", "1 as toxic"))
    assert {r.predicted for r in toxicity.score(spark.createDataFrame(list(tests.items()), "doc_id long, text string"),
                                                empty).collect()} == {0}


def test_toxicity_learns_from_every_label(spark, tmp_path):
    """A made-up word that marks twelve texts among very many labelled ones is learned."""
    docs = spark.range(60_000).selectExpr("id as doc_id", "concat('calm river ', id, if(id % 15000 < 3, ' grumblefish', '')) as text")
    labels = docs.selectExpr("doc_id", "cast(text like '%fish' as int) as toxic")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert toxicity.labelled_texts(docs, labels).count() == 60_000
    found = toxicity.document_toxicity(spark, str(tmp_path)).where("predicted = 1").count()
    assert found == 12
