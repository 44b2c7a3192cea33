"""Aligns the tokens that two tokenizers give the same text.

Byte offsets at which tokens of both end cut a text into groups.  They are found
by divide and conquer: the common end next to the middle of an interval is
located by bisection in both lists of ends, and both halves are searched in turn
until an interval has no common end inside.  All intervals of a block of texts
take each step together.

Two tokens that end together are linked.  One is then a suffix of the other, so
the vocabularies alone say which pairs can be linked.  The table of these pairs
is numbered once, and counts of links have a size that no corpus exceeds.
"""

from __future__ import annotations

import itertools
import json
import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from podium.llm import textarrays as ta
from podium.session import scratch_location
from podium.sources.tables import read_table

# How byte-level vocabularies of this family cut a text before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@dataclass
class BytePairs:
    """A byte-level vocabulary: the id of each token's bytes, which is also its merge order."""

    ids: dict[bytes, int]

    @classmethod
    def load(cls, path: str) -> "BytePairs":
        """Read a tokenizer file; its special tokens are left out, so their strings are plain text."""
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        # Bytes that print stand for themselves, the others for the letters from U+0100 on.
        printing = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printing]
        byte = {chr(b): b for b in printing} | {chr(256 + i): b for i, b in enumerate(others)}
        special = {token["content"] for token in stored.get("added_tokens", ())}
        return cls({bytes(byte[c] for c in token): i for token, i in stored["model"]["vocab"].items() if token not in special})

    def tokens(self) -> list[bytes]:
        out = [b""] * (max(self.ids.values()) + 1)
        for token, i in self.ids.items():
            out[i] = token
        return out

    def encoder(self):
        """A function from texts to lists of ids."""
        import tiktoken
        coding = tiktoken.Encoding("pairs", pat_str=WORDS, mergeable_ranks=self.ids, special_tokens={})
        return lambda texts: [coding.encode_ordinary(" " + text) for text in texts]


@dataclass
class WordPieces:
    """A SentencePiece model, which puts a space before the text itself."""

    model: bytes

    @classmethod
    def load(cls, path: str) -> "WordPieces":
        with open(path, "rb") as file:
            return cls(file.read())

    def tokens(self) -> list[bytes]:
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_proto=self.model)
        return [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
                else b"" if model.is_control(i) or model.is_unknown(i)
                else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())]

    def encoder(self):
        """A function from texts to lists of ids."""
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_proto=self.model)
        return lambda texts: model.encode(texts, num_threads=1)


class TokenBytes:
    """The bytes of every token of a vocabulary in one array."""

    def __init__(self, tokens: list[bytes]):
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.array([len(x) for x in tokens], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def joined(self, ids: np.ndarray) -> np.ndarray:
        return self.data[ta.ranges(self.starts[ids], self.lengths[ids])]


@dataclass
class TokenizerPair:
    """Two tokenizers and the numbered table of the id pairs that can end together."""

    a: BytePairs
    b: WordPieces
    left: np.ndarray = field(init=False)
    right: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        named = [defaultdict(list), defaultdict(list)]
        for names, tokens in zip(named, (self.a.tokens(), self.b.tokens())):
            for i, token in enumerate(tokens):
                if token:
                    names[token].append(i)
        pairs = {(i, j) for token, own in named[0].items() for k in range(len(token))
                 for j in named[1].get(token[k:], ()) for i in own}
        pairs |= {(i, j) for token, own in named[1].items() for k in range(len(token))
                  for i in named[0].get(token[k:], ()) for j in own}
        self.left, self.right = np.array(sorted(pairs), np.int64).reshape(-1, 2).T


def common_ends(a: np.ndarray, b: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """All common values of two ascending arrays within the intervals, in order.

    The bounds of each interval are common values, or 0; those at the stops are returned too.
    """
    a, b = np.concatenate([[0], a]), np.concatenate([[0], b])
    found = [stops]
    while len(starts):
        middle = (starts + stops) // 2
        above = np.maximum(middle, starts + 1)
        open_ = np.arange(len(above))
        while len(open_):  # up from the middle to the first common end
            other = b[np.searchsorted(b, above[open_])]
            above[open_] = a[np.searchsorted(a, other)]
            open_ = open_[above[open_] != other]
        found.append(above[above < stops])
        # Where the upper half has none, down from the middle; what lies above that end is done.
        bare = np.flatnonzero(above == stops)
        below, open_ = middle[bare], np.arange(len(bare))
        while len(open_):
            other = b[np.searchsorted(b, below[open_], "right") - 1]
            below[open_] = a[np.searchsorted(a, other, "right") - 1]
            open_ = open_[below[open_] != other]
        inside = below > starts[bare]
        found.append(below[inside])
        split = np.flatnonzero(above < stops)
        starts, stops = (np.concatenate(x) for x in (
            [starts[split], above[split], starts[bare][inside]], [above[split], stops[split], below[inside]]))
        wide = stops - starts > 1
        order = np.argsort(starts[wide], kind="stable")  # near intervals meet the same part of the lists
        starts, stops = starts[wide][order], stops[wide][order]
    return np.sort(np.concatenate(found))


class Aligner:
    """Aligns blocks of texts inside a task."""

    def __init__(self, pair: TokenizerPair):
        self.encoders = pair.a.encoder(), pair.b.encoder()
        tokens = pair.a.tokens(), pair.b.tokens()
        self.bytes = [TokenBytes(x) for x in tokens]
        self.size = len(tokens[1])
        self.codes = pair.left * self.size + pair.right
        numerals = [str(i).encode() for i in range(max(map(len, tokens)))]
        self.width = len(numerals[-1])
        self.numerals = np.frombuffer(b"".join(x.ljust(self.width + 1) for x in numerals), np.uint8).reshape(len(numerals), -1)
        self.numeral_lengths = np.array([len(x) for x in numerals])

    def _tokens(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
        """Ids of both tokenizers, their number in each text, and each text's size in bytes with its space."""
        spaced = [b" " + text.encode() if text else b"" for text in texts]
        sizes, want = np.array([len(x) for x in spaced]), np.frombuffer(b"".join(spaced), np.uint8)
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        ids, counts, same = [], [], np.ones(len(texts), bool)
        for encode, table in zip(self.encoders, self.bytes):
            lists = encode(texts)
            lists = [own if text else [] for own, text in zip(lists, texts)]
            counts.append(np.array([len(x) for x in lists], np.int64))
            ids.append(np.fromiter(itertools.chain.from_iterable(lists), np.int64, counts[-1].sum()))
            got = table.joined(ids[-1])
            if not np.array_equal(got, want):
                ends = np.concatenate([[0], np.cumsum(table.lengths[ids[-1]])])[np.concatenate([[0], np.cumsum(counts[-1])])]
                same &= [np.array_equal(got[i:j], want[k:m]) for i, j, k, m in zip(ends[:-1], ends[1:], bounds[:-1], bounds[1:])]
        if not same.all():
            ids = [own[np.repeat(same, n)] for own, n in zip(ids, counts)]
            counts, sizes = [n * same for n in counts], sizes * same
        return ids, counts, sizes

    def _notation(self, ids, cuts, last) -> tuple[np.ndarray, np.ndarray]:
        """The groups of all texts as bytes, and the offset behind each token in them."""
        sizes = [np.diff(cut, prepend=0) for cut in cuts]
        place = [np.arange(len(own)) + np.repeat(cut, size) for own, cut, size in
                 zip(ids, (cuts[1] - sizes[1], cuts[0]), sizes)]
        order, mark = np.empty(sum(map(len, ids)), np.int64), np.full(sum(map(len, ids)), ord(","), np.uint8)
        order[place[0]], order[place[1]] = ids
        mark[place[0][cuts[0] - 1]], mark[place[1][cuts[1] - 1]] = ord("|"), ord(";")
        lengths = self.numeral_lengths[order]
        cells = self.numerals[order]
        cells[np.arange(len(order)), lengths] = mark
        lengths = lengths + 1
        lengths[place[1][last]] -= 1  # nothing follows the last group of a text
        return cells[np.arange(self.width + 1) < lengths[:, None]], np.cumsum(lengths)

    def align(self, texts: list[str]) -> list[pa.Array]:
        """For each text: tokens of both, groups, the groups written out, and the numbers of the linked pairs."""
        ids, counts, sizes = self._tokens(texts)
        ends = [np.cumsum(table.lengths[own]) for own, table in zip(ids, self.bytes)]
        stops = np.cumsum(sizes)
        full = sizes > 0
        common = common_ends(*ends, (stops - sizes)[full], stops[full])
        cuts = [np.searchsorted(own, common) + 1 for own in ends]
        bounds = np.concatenate([[0], np.searchsorted(common, stops, "right")])
        links = np.searchsorted(self.codes, ids[0][cuts[0] - 1] * self.size + ids[1][cuts[1] - 1])
        written, behind = self._notation(ids, cuts, np.cumsum(counts[1])[full] - 1)
        offsets = np.concatenate([[0], behind])[np.concatenate([[0], np.cumsum(counts[0] + counts[1])])]
        return [pa.array(counts[0]), pa.array(counts[1]), pa.array(np.diff(bounds)),
                pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(written)
                                                 ).cast(pa.string()),
                pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(links.astype(np.int32)))]


def align(docs: DataFrame, pair: TokenizerPair, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The aligned tokens of every row's whole text.

    Returns ``key``, the numbers of tokens n_a and n_b and of groups n_groups,
    ``groups`` (ids as ``a1,a2|b1;a3|b2,b3``: groups in order, ids of each
    tokenizer in order) and ``links`` (the number of each linked pair in the table
    of ``pair``).  A null or empty text has no tokens, and neither has one that a
    tokenizer does not give back byte by byte.  Other columns are ignored.
    """
    names = ["n_a", "n_b", "n_groups", "groups", "links"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(pair)
        for batch in batches:
            for a, b, _, _ in ta.blocks(batch.column(1)):
                found = aligner.align(pc.fill_null(batch.column(1)[a:b], "").to_pylist())
                yield pa.record_batch([batch.column(0)[a:b], *found], [key, *names])

    rows = docs.select(F.col(key), F.col(text).cast("string").alias("__text"))
    missing = [F.lit(None).cast(kind).alias(name) for name, kind in zip(names, ["long"] * 3 + ["string", "array<int>"])]
    return rows.mapInArrow(run, rows.select(key, *missing).schema)


def link_counts(links: DataFrame, pair: TokenizerPair) -> np.ndarray:
    """How often each pair of the table of ``pair`` is linked in all rows of ``links``."""
    size = len(pair.left)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            counts += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        seen = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(seen), pa.array(counts[seen])], ["pair", "n"])

    found = links.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size, np.int64)
    counts[found.column("pair").to_numpy()] = found.column("n").to_numpy()
    return counts


def score_links(aligned: DataFrame, pair: TokenizerPair, counts: np.ndarray) -> DataFrame:
    """The rows with ``links`` replaced by n_links, n_best and count_sum.

    ``n_best`` counts the links whose pair is the most frequent one, or as frequent,
    of its second id; ``count_sum`` adds up the counts of all links.
    """
    highest = np.zeros(pair.right.max(initial=0) + 1, np.int64)
    np.maximum.at(highest, pair.right, counts)
    best = counts == highest[pair.right]
    carry = [c for c in aligned.columns if c != "links"]
    names = ["n_links", "n_best", "count_sum"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(len(carry))
            links, bounds = lists.flatten().to_numpy(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
            sums = [np.diff(np.concatenate([[0], np.cumsum(x[links])])[bounds]) for x in (best, counts)]
            yield pa.record_batch([*batch.columns[:-1], pa.array(np.diff(bounds).astype(np.int64)), *map(pa.array, sums)],
                                  [*carry, *names])

    schema = aligned.select(*carry, *[F.lit(None).cast("long").alias(name) for name in names]).schema
    return aligned.select(*carry, "links").mapInArrow(run, schema)


def load_pair(folder: str | None = None) -> TokenizerPair:
    """The byte-level and the SentencePiece vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return TokenizerPair(BytePairs.load(os.path.join(folder, "byte_bpe_50k.json")),
                         WordPieces.load(os.path.join(folder, "piece_bpe_32k.model")))


def document_alignment(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """How the tokens of every stored document align, with a digest of its groups."""
    pair = load_pair(tokenizer_folder)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = align(read_table(spark, folder, "documents"), pair).withColumn("groups_sha256", digest).drop("groups")
    place = scratch_location(spark, "alignment")
    aligned.write.parquet(place)
    stored = spark.read.parquet(place)
    return score_links(stored, pair, link_counts(stored, pair)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
