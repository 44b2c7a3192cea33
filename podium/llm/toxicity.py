"""Toxicity scores for texts whose writers hide words from filters.

A hidden word is read as the output of a noisy channel: letters were replaced
by look-alikes (``m0r0n``), spaced out (``m o r o n``), cut by marks
(``mo.ron``) or repeated (``moroooon``).  The lattice of possible letters is
decoded by Viterbi search under a character language model, and the restored
word is scored like any other.

The score looks at words and their beginnings.  Each that labelled texts show
to be a sign of toxicity has a probability, and a text gets that of its
strongest sign.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from podium.llm import textarrays as ta
from podium.llm.language_id import Letters, grams, held_out, kneser_ney
from podium.session import scratch_location
from podium.sources.tables import read_table

THRESHOLD = 0.3
# Labelled texts of average toxicity that a sign's own texts are weighed against.
PRIOR_TEXTS = 20.0
# Share of a sign's texts in which no other may be stronger by more than the second number.
OWN_SHARE, CLOSE = 0.05, 0.03
# Lengths in bytes of the word beginnings that can be signs, besides whole words.
BEGINNINGS = (4, 5, 6, 8)
# Letters that a look-alike can stand for.
LOOK_ALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
               "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e"}
_VOWELS = "aeiou"
_MARKS = ".-_*~'"
# Log-probability of a replaced, added or dropped character in the channel.
_CHANGE = -1.5
_BEAM = 24
_SPACES = " \t\n\x0b\x0c\r"
_HIDDEN = re.compile(
    r"(?<![^\s(\"'])(?:(?:[^\W\d_][ .\-_*]){3,}[^\W\d_](?![^\s.,;:!?)\"'])"
    r"|(?=[^\s(\"']*?[^\W\d_])[^\s(\"']*?(?:[^\W\d_][0-9@$!|+€.\-_*~']+[^\W\d_]|([^\W\d_])\1\1|(?<!\S)[0-9@$!|+€]+[^\W\d_])\S*)",
    re.IGNORECASE)


class CharacterModel:
    """Log-probability of a letter after two others, from an interpolated Kneser-Ney model."""

    def __init__(self, model: dict):
        self.logs = {order: dict(zip(model[order][0].tolist(), model[order][1].tolist())) for order in (1, 2, 3)}
        self.weights = {order: dict(zip(model[order][2].tolist(), model[order][3].tolist())) for order in (1, 2, 3)}
        self.unseen = model["unseen"]

    def log(self, before: str, letter: str) -> float:
        total = 0.0
        key = ord(before[-2]) << 32 | ord(before[-1]) << 16 | ord(letter)
        for order in (3, 2, 1):
            found = self.logs[order].get(key)
            if found is not None:
                return total + found
            if order > 1:
                total += self.weights[order].get(key >> 16, 0.0)
                key &= (1 << 16 * (order - 1)) - 1
        return total + self.unseen


def restore(word: str, model: CharacterModel) -> str:
    """The likeliest plain word behind a hidden one, in time that grows linearly with its length."""
    paths: dict[str, tuple] = {"  ": (0.0, None)}  # score, and the letters as a chain of (before, last)
    word = word.lower().strip(_MARKS + " ,;:?")
    spaced = " " in word
    for run in re.finditer(r"(.)\1*", word, re.DOTALL):
        char, length = run[1], len(run[0])
        if char.isalpha():
            options = [(char * n, 0.0 if n == length else _CHANGE) for n in range(1, min(length, 2) + 1)]
        elif char == " " and spaced:
            options = [("", 0.0)]
        else:
            options = [(x * n, _CHANGE) for x in LOOK_ALIKES.get(char, "") for n in range(1, min(length, 2) + 1)]
            if char in _MARKS or not options:
                options.append(("", _CHANGE))
            if char == "*":
                options += [(x, 2 * _CHANGE) for x in _VOWELS]
        reached: dict[str, tuple] = {}
        for state, (score, chain) in paths.items():
            for letters, cost in options:
                end, total = state, score + cost
                for letter in letters:
                    total += model.log(end, letter)
                    end = end[-1] + letter
                if end not in reached or reached[end][0] < total:
                    reached[end] = total, (chain, letters) if letters else chain
        paths = dict(sorted(reached.items(), key=lambda x: -x[1][0])[:_BEAM])
    chain = max(((score + model.log(end, " "), chain) for end, (score, chain) in paths.items()), key=lambda x: x[0])[1]
    parts = []
    while chain:
        chain, letters = chain
        parts.append(letters)
    return "".join(reversed(parts))


def _is_break() -> np.ndarray:
    letters = np.zeros(256, bool)
    letters[65:91] = letters[97:123] = letters[128:] = True
    return ~letters


class Signs:
    """Hashes of the words of texts and of their beginnings, hidden words restored."""

    def __init__(self, model: CharacterModel):
        self.model, self.breaks, self.codes = model, _is_break(), ta.byte_codes(fold_case=True)
        self.powers, self.known = ta.Powers(), {}

    def plain(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes and the row of each."""
        starts, ends, first = ta.word_bounds(data, offsets, self.breaks)
        rows = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        hashes = [ta.word_hashes(data, starts, ends, self.powers, self.codes)]
        owners = [rows]
        for length in BEGINNINGS:
            longer = np.flatnonzero(ends - starts > length)
            cut = ta.word_hashes(data, starts[longer], starts[longer] + length, self.powers, self.codes)
            hashes.append(cut ^ np.uint64(length))
            owners.append(rows[longer])
        return np.concatenate(hashes), np.concatenate(owners)

    def of(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes, rows = self.plain(data, offsets)
        raw, bounds = data.tobytes(), offsets.tolist()
        # Each text is searched on its own, as a hidden word never reaches into the next one.
        hidden = [(row, m[0]) for row, (a, b) in enumerate(zip(bounds, bounds[1:]))
                  for m in _HIDDEN.finditer(raw[a:b].decode("utf-8", "replace"))]
        if not hidden:
            return hashes, rows
        words = []
        for _, word in hidden:
            if word not in self.known:
                if len(self.known) > 200_000:
                    self.known.clear()
                self.known[word] = restore(word, self.model).encode()
            words.append(self.known[word])
        owner = np.array([row for row, _ in hidden])
        more, which = self.plain(np.frombuffer(b"".join(words), np.uint8), np.cumsum([0, *map(len, words)]))
        return np.concatenate([hashes, more]), np.concatenate([rows, owner[which]])


def _fit_characters(texts: DataFrame) -> CharacterModel:
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = Letters()
        for batch in batches:
            for _, _, data, offsets in ta.blocks(batch.column(0)):
                seen, n = np.unique(grams(letters.stream(data, offsets)[0]), return_counts=True)
                yield pa.record_batch([pa.array(seen.view(np.int64)), pa.array(n.astype(np.int64))], ["gram", "n"])
    table = texts.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    keys = table.column("gram").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return CharacterModel(kneser_ney(keys[order], table.column("n").to_numpy()[order])) if len(keys) else None


class ToxicityModel:
    """The character model and the probability of every sign, in a sorted hash array."""

    def __init__(self, characters: CharacterModel | None, hashes: np.ndarray, chances: np.ndarray, usual: float):
        rank = np.argsort(hashes)
        self.characters, self.hashes, self.chances, self.usual = (
            characters, ta.SortedHashes(hashes[rank]), np.append(chances[rank], 0.0), usual)


def fit(labelled: DataFrame) -> ToxicityModel:
    """Learn signs of toxicity from every row of ``labelled`` (doc_id, text, toxic 0 or 1).

    The distinct texts are stored once below the checkpoint folder.  A sign's
    probability is its share of toxic texts, weighed against ``PRIOR_TEXTS`` texts
    of average toxicity.  Only signs above average are kept that are the strongest
    sign of some of their toxic texts.  Repeated texts count once, and rows with a
    null text or label are left out.  Without labelled rows every score is 0.
    """
    known = labelled.where("text is not null and toxic is not null").select("text", "toxic").dropDuplicates(["text"])
    path = scratch_location(labelled.sparkSession, "labelled")
    known.write.option("compression", "zstd").parquet(path)
    texts = labelled.sparkSession.read.schema(known.schema).parquet(path)
    characters = _fit_characters(texts)
    if characters is None:
        return ToxicityModel(None, np.zeros(0, np.uint64), np.zeros(0), 0.0)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signs = Signs(characters)
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(bool)
            for first, end, data, offsets in ta.blocks(batch.column("text")):
                hashes, rows = signs.of(data, offsets)
                order = np.lexsort([rows, hashes])
                hashes, rows = hashes[order], rows[order]
                new = np.ones(len(rows), bool)  # a text counts once for each of its signs
                new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
                hashes, bad = hashes[new], toxic[first:end][rows[new]]
                if len(hashes):
                    starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
                    yield pa.record_batch([
                        pa.array(hashes[starts].view(np.int64)), pa.array(np.diff(np.append(starts, len(hashes)))),
                        pa.array(np.add.reduceat(bad.astype(np.int64), starts))], ["sign", "n", "bad"])

    usual = texts.agg(F.avg("toxic")).first()[0]
    chance = (F.sum("bad") + PRIOR_TEXTS * usual) / (F.sum("n") + PRIOR_TEXTS)
    found = texts.mapInArrow(count, "sign long, n long, bad long").groupBy("sign").agg(
        F.sum("n").alias("n"), F.sum("bad").alias("bad"), chance.alias("chance")).where((F.col("chance") > 1.5 * usual) & (F.col("bad") > 2))
    table = found.select("sign", "chance", "n").toArrow()
    hashes, chances = table.column("sign").to_numpy().view(np.uint64), table.column("chance").to_numpy()
    model = ToxicityModel(characters, hashes, chances, usual)

    def strongest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signs = Signs(characters)
        for batch in batches:
            for _, _, data, offsets in ta.blocks(batch.column(0)):
                hashes, rows = signs.of(data, offsets)
                at = model.hashes.find(hashes)
                known = np.flatnonzero(at >= 0)
                best = np.zeros(len(offsets))
                np.maximum.at(best, rows[known], model.chances[at[known]])
                strong = known[model.chances[at[known]] >= best[rows[known]] - CLOSE]
                yield pa.record_batch([pa.array(hashes[strong].view(np.int64))], ["sign"])

    # Words that only stand beside a stronger sign, as in copies of one toxic text, say nothing themselves.
    credited = texts.where("toxic = 1").select("text").mapInArrow(strongest, "sign long").groupBy("sign").count().toArrow()
    credit = dict(zip(credited.column("sign").to_pylist(), credited.column("count").to_pylist()))
    credit = np.array([credit.get(x, 0) for x in table.column("sign").to_pylist()])
    own = credit >= np.maximum(3, OWN_SHARE * table.column("n").to_numpy())
    return ToxicityModel(characters, hashes[own], chances[own], usual)


def score(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text",
          threshold: float = THRESHOLD) -> DataFrame:
    """``key``, score (0 to 1) and predicted (1 from ``threshold`` on) of every whole text.

    A text without any sign, also a null or empty one, gets half the average
    toxicity, at most half the threshold.
    """
    least = min(model.usual, threshold) / 2

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signs = Signs(model.characters)
        for batch in batches:
            for first, end, data, offsets in ta.blocks(batch.column(1)):
                best = np.full(end - first, least)
                if model.characters is not None and len(data):
                    hashes, rows = signs.of(data, offsets)
                    at = model.hashes.find(hashes)
                    known = np.flatnonzero(at >= 0)
                    np.maximum.at(best, rows[known], model.chances[at[known]])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:end], pa.array(best), pa.array((best >= threshold).astype(np.int32))],
                    [key, "score", "predicted"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(scored, f"`{key}` {kind}, score double, predicted int")


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The text of every labelled document with its label."""
    return docs.select("doc_id", "text").join(labels.where("toxic is not null").select("doc_id", "toxic"), "doc_id")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every stored document, learned from the labels of those not held out."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~held_out())
    model = fit(labelled_texts(docs.where(~held_out()), labels))
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
