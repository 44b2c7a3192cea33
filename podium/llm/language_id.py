"""Language identification with character language models.

Every language gets an interpolated Kneser-Ney model of letter 4-grams.  The
models of all languages share sorted hash arrays: one array per order holds
the n-grams seen in any language, beside a row of log-probabilities with one
column per language.  A text goes to the language with the lowest
cross-entropy per character.  Calibration texts and the same texts with their
letters scrambled give, for each language, the cross-entropy halfway between
language and noise; a text that its best language explains worse is rejected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from podium.llm import textarrays as ta
from podium.sources.tables import read_table

ORDER = 4
UNKNOWN = "und"
# Labelled texts a language is learned from, about; the fit never sees more, however large the table.
FIT_TEXTS = 1500
# Extra cross-entropy that a text of n letters may have, times the square root of n.
SHORT_TEXT_ALLOWANCE = 2.0
_SCALES = 1 << 20
_BREAK = 32


class Letters:
    """Folds characters: letters to lower case, everything else to one break character."""

    def __init__(self) -> None:
        self.table = np.array([self.fold(c) for c in range(1 << 16)], np.uint32)

    @staticmethod
    def fold(code: int) -> int:
        letter = chr(code)
        if not letter.isalpha():
            return _BREAK
        lower = letter.lower()
        return ord(lower) if len(lower) == 1 else code

    def stream(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Folded characters of all rows with single breaks, and where each row starts.

        Each row begins with ORDER - 1 breaks, the context of its first letter.
        """
        lead = (data & 0xC0) != 0x80
        bounds = np.concatenate([[0], np.cumsum(lead)])[offsets]
        codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        high = np.flatnonzero(codes >= 1 << 16)
        folded = self.table[codes & 0xFFFF]
        if len(high):
            values, back = np.unique(codes[high], return_inverse=True)
            folded[high] = np.array([self.fold(int(c)) for c in values], np.uint32)[back]
        keep = folded != _BREAK
        keep[1:] |= folded[:-1] != _BREAK
        pad = np.full((len(bounds) - 1, ORDER - 1), 0)
        before = np.concatenate([[0], np.cumsum(keep)])[bounds]
        out = np.insert(folded[keep], np.repeat(before[:-1], ORDER - 1), _BREAK + pad.ravel())
        return out, before + (ORDER - 1) * np.arange(len(bounds))


def grams(stream: np.ndarray, order: int = ORDER) -> np.ndarray:
    """The n-gram that ends at each character from ORDER - 1 on, 16 bits a character."""
    codes = stream.astype(np.uint64) & np.uint64(0xFFFF)
    keys = np.zeros(max(0, len(codes) - ORDER + 1), np.uint64)
    for back in range(order):
        end = len(codes) - back
        keys |= codes[ORDER - 1 - back:end] << np.uint64(16 * back)
    return keys


def kneser_ney(keys: np.ndarray, counts: np.ndarray) -> dict:
    """Log-probability of every n-gram seen and log weight of every context, for each order.

    ``keys`` are sorted distinct n-grams of the highest order.  Lower orders use
    continuation counts: how many different characters came before.
    """
    levels = []
    for order in range(ORDER, 0, -1):
        levels.append((order, keys, counts))
        keys, counts = np.unique(keys & np.uint64((1 << 16 * (order - 1)) - 1), return_counts=True)
    model, lower_keys, lower = {}, None, None
    for order, keys, counts in reversed(levels):
        once, twice = (counts == 1).sum(), (counts == 2).sum()
        discount = min(0.95, max(0.05, once / max(1, once + 2 * twice)))
        contexts, first, kinds = np.unique(keys >> np.uint64(16), return_index=True, return_counts=True)
        totals = np.add.reduceat(counts, first)
        which = np.repeat(np.arange(len(contexts)), kinds)
        weight = discount * kinds / totals
        if order == 1:
            base = np.full(len(keys), 1.0 / (len(keys) + 1))
            model["unseen"] = float(np.log(weight[0] / (len(keys) + 1)))
        else:
            base = lower[np.searchsorted(lower_keys, keys & np.uint64((1 << 16 * (order - 1)) - 1))]
        lower_keys, lower = keys, (counts - discount) / totals[which] + weight[which] * base
        model[order] = (keys, np.log(lower), contexts, np.log(weight))
    return model


@dataclass
class LanguageModels:
    """Models of several languages over shared sorted hash arrays."""

    languages: list[str]
    unseen: np.ndarray
    tables: dict
    limits: np.ndarray

    @classmethod
    def merge(cls, models: dict[str, dict]) -> "LanguageModels":
        languages = sorted(models)
        out = cls(languages, np.array([models[x]["unseen"] for x in languages], np.float32), {},
                  np.full(len(languages), np.inf))
        if not languages:
            return out
        for order in range(1, ORDER + 1):
            seen = np.unique(np.concatenate([models[x][order][0] for x in languages]))
            contexts = np.unique(np.concatenate([models[x][order][2] for x in languages]))
            weights = np.zeros((len(contexts), len(languages)), np.float32)
            for k, x in enumerate(languages):
                weights[np.searchsorted(contexts, models[x][order][2]), k] = models[x][order][3]
            own = ta.mix(contexts.copy())
            rank = np.argsort(own)
            backoff = (ta.SortedHashes(own[rank]), weights[rank])
            out.tables[order] = (None, None, *backoff)
            logs = out._backed_off(order, seen)
            for k, x in enumerate(languages):
                logs[np.searchsorted(seen, models[x][order][0]), k] = models[x][order][1]
            own = ta.mix(seen.copy())
            rank = np.argsort(own)
            out.tables[order] = (ta.SortedHashes(own[rank]), logs[rank], *backoff)
        return out

    def _backed_off(self, order: int, keys: np.ndarray) -> np.ndarray:
        """Log-probabilities of n-grams that the order itself has not seen."""
        _, _, contexts, weights = self.tables[order]
        if order == 1:
            return np.repeat(self.unseen[None, :], len(keys), axis=0)
        at = contexts.find(ta.mix(keys >> np.uint64(16)))
        logs = self.score(keys & np.uint64((1 << 16 * (order - 1)) - 1), order - 1)
        logs[at >= 0] += weights[at[at >= 0]]
        return logs

    def score(self, keys: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Log-probability of each n-gram's last character, one column per language."""
        hashes, logs, _, _ = self.tables[order]
        at = hashes.find(ta.mix(keys.copy()))
        out = logs[at]
        missing = np.flatnonzero(at < 0)
        if len(missing):
            out[missing] = self._backed_off(order, keys[missing])
        return out

    def entropies(self, data: np.ndarray, offsets: np.ndarray, letters: Letters) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character of each row in each language, and the characters scored."""
        stream, bounds = letters.stream(data, offsets)
        logs = self.score(grams(stream))
        sums = np.zeros((len(logs) + 1, len(self.languages)))
        np.cumsum(logs, axis=0, dtype=np.float64, out=sums[1:])
        lengths = np.maximum(np.diff(bounds) - (ORDER - 1), 0)
        ends = np.minimum(bounds[:-1] + lengths, len(logs))
        text = sums[ends] - sums[np.minimum(bounds[:-1], len(logs))]
        has_letter = np.add.reduceat(np.append(stream != _BREAK, False), bounds[:-1]) if len(bounds) > 1 else lengths
        lengths = np.where(has_letter > 0, lengths, 0)
        return -text / np.maximum(lengths, 1)[:, None], lengths


def _count_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    letters = Letters()
    for batch in batches:
        labels = np.array(batch.column("lang").to_pylist(), dtype=object)
        for first, end, data, offsets in ta.blocks(batch.column("text")):
            stream, bounds = letters.stream(data, offsets)
            keys = grams(stream)
            for language in sorted(set(labels[first:end])):
                parts = [keys[bounds[r]:max(bounds[r], bounds[r + 1] - ORDER + 1)]
                         for r in np.flatnonzero(labels[first:end] == language)]
                seen, counts = np.unique(np.concatenate(parts), return_counts=True)
                yield pa.record_batch([pa.array([language] * len(seen)), pa.array(seen.view(np.int64)),
                                       pa.array(counts.astype(np.int64))], ["lang", "gram", "n"])


def fit(labelled: DataFrame, texts_per_language: int = FIT_TEXTS) -> LanguageModels:
    """Learn a model for every language of ``labelled`` (doc_id, text, lang).

    About ``texts_per_language`` whole texts a language are used, chosen by a hash
    of doc_id; a tenth of them only calibrates the rejection limit.  Rows with a
    null text or language are left out.  The n-gram counts are summed by Spark;
    the driver gets the distinct n-grams of that bounded sample.  Without any
    labelled text the models know no language.
    """
    rows = labelled.where("text is not null and lang is not null")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModels.merge({})
    shares = F.create_map(*[F.lit(x) for k, n in sizes.items()
                            for x in (k, int(_SCALES * min(1.0, texts_per_language / n)))])
    draw = F.xxhash64(F.col("doc_id"), F.lit("language sample"))
    sample = rows.where(F.pmod(draw, F.lit(_SCALES)) < shares[F.col("lang")]).select("doc_id", "text", "lang")
    held = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("calibration")), F.lit(10)) == 0
    counted = sample.where(~held).select("text", "lang").mapInArrow(_count_grams, "lang string, gram long, n long")
    table = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    models = {}
    for language, part in table.groupby("lang"):
        keys = part["gram"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        models[language] = kneser_ney(keys[order], part["n"].to_numpy()[order])
    merged = LanguageModels.merge(models)
    if not models:
        return merged
    scrambled = F.array_join(F.shuffle(F.split("text", ""), 1), "")
    tests = sample.where(held).select(F.explode(F.array(
        F.struct("text", F.lit(False).alias("noise")), F.struct(scrambled.alias("text"), F.lit(True).alias("noise")))))
    means = identify(tests.select("col.*"), merged, carry=["noise"]).where("lang_pred <> 'und'").groupBy(
        "lang_pred", "noise").agg(F.avg("cross_entropy").alias("mean")).collect()
    means = {(r["lang_pred"], r["noise"]): r["mean"] for r in means}
    for k, x in enumerate(merged.languages):
        if (x, False) in means:
            noise = means.get((x, True), np.log(len(merged.tables[1][0].hashes)))
            merged.limits[k] = (means[x, False] + noise) / 2
    return merged


def identify(docs: DataFrame, models: LanguageModels, text: str = "text",
             carry: list[str] | None = None) -> DataFrame:
    """The columns ``carry`` of every row (default: all) with its predicted language.

    Adds ``lang_pred``, ``score`` (0 to 1: the best language's share after a
    softmax over cross-entropies), ``cross_entropy`` (nats per character) and
    ``rejected``; columns of these names in ``docs`` are replaced.  A null text
    or one without letters gets the language 'und', score 0 and is rejected.
    Whole texts are scored, in blocks of bounded size.
    """
    added = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
                          T.StructField("cross_entropy", T.DoubleType()), T.StructField("rejected", T.BooleanType())])
    carry = [c for c in (docs.columns if carry is None else carry) if c not in added.names]
    if not models.languages:
        return docs.select(*carry, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(None).cast("double").alias("cross_entropy"), F.lit(True).alias("rejected"))
    source = docs.select(F.col(text).alias("__text"), *carry)
    schema = T.StructType([source.schema[c] for c in carry] + added.fields)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters, names = Letters(), np.array([*models.languages, UNKNOWN], dtype=object)
        for batch in batches:
            found = [models.entropies(data, offsets, letters) for _, _, data, offsets in ta.blocks(batch.column(0))]
            if not found:
                continue
            entropy, length = (np.concatenate(x) for x in zip(*found))
            best, known = entropy.argmin(axis=1), length > 0
            lowest = entropy.min(axis=1)
            limits = models.limits[best] + SHORT_TEXT_ALLOWANCE / np.sqrt(np.maximum(length, 1))
            share = 1.0 / np.exp(-20.0 * (entropy - lowest[:, None])).sum(axis=1)
            columns = [pa.array(names[np.where(known, best, -1)], pa.string()), pa.array(np.where(known, share, 0.0)),
                       pa.array(np.where(known, lowest, 0.0), mask=~known), pa.array(~known | (lowest > limits))]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *columns], [*carry, *added.names])

    return source.mapInArrow(predict, schema)


def held_out() -> "F.Column":
    """True for the quarter of documents that no model here learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every stored document, learned from those not held out."""
    docs = read_table(spark, folder, "documents")
    models = fit(docs.where(~held_out()))
    found = identify(docs.select("doc_id", "text"), models, carry=["doc_id"])
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "cross_entropy", "rejected")
