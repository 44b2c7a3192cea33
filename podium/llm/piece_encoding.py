"""Encodes and decodes text with the pieces of a SentencePiece model.

The best segmentation of a text is the one with the highest sum of piece
scores.  Pieces never reach over the start of a word, so each distinct word of
a block of texts is segmented once.  The distinct words are sorted, which makes
them a trie walked depth-first: a word keeps the forward scores of the letters
it shares with the word before and continues from there.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from podium.llm import textarrays as ta
from podium.sources.tables import read_table

MARK = "▁"
_UNKNOWN_PENALTY = 10.0
_SPACE_RUN = re.compile(" ( +)")


@dataclass
class Pieces:
    """The vocabulary: text, score and id of every usable piece, and the ids of the 256 bytes."""

    scores: dict[str, tuple[float, int]]
    byte_ids: list[int]
    texts: list[bytes]

    @classmethod
    def load(cls, path: str) -> "Pieces":
        """Read a model file that has byte pieces; raises ValueError for one without."""
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=path)
        scores, byte_ids, texts = {}, [-1] * 256, []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                byte_ids[int(piece[3:5], 16)] = i
                texts.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                texts.append(b"")
            else:
                scores[piece] = model.get_score(i), i
                texts.append(piece.replace(MARK, " ").encode())
        if -1 in byte_ids:
            raise ValueError(f"{path} has no byte pieces")
        if any(MARK in piece.lstrip(MARK) for piece in scores):
            raise ValueError(f"{path} has pieces that reach over the start of a word")
        return cls(scores, byte_ids, texts)

    def trie(self) -> list:
        """Nested nodes [children by letter, (score, id) of the piece that ends here or None]."""
        root: list = [{}, None]
        for piece, end in self.scores.items():
            node = root
            for letter in piece:
                node = node[0].setdefault(letter, [{}, None])
            node[1] = end
        return root


def segment(words: list[str], pieces: Pieces, root: list) -> Iterator[list[int]]:
    """Piece ids of each of the sorted distinct ``words``, by Viterbi search along their trie."""
    unknown = min((s for s, _ in pieces.scores.values()), default=0.0) - _UNKNOWN_PENALTY
    # Per letter of the current path: best score up to it, where its last piece starts, that piece's id,
    # and the trie nodes of pieces that may go on.
    best, start, last, open_at = [0.0], [0], [0], [[]]
    before = ""
    for word in words:
        shared, most = 0, min(len(before), len(word))
        while shared < most and before[shared] == word[shared]:
            shared += 1
        del best[shared + 1:], start[shared + 1:], last[shared + 1:], open_at[shared + 1:]
        for i in range(shared, len(word)):
            letter, going = word[i], []
            top, came, piece = best[i] + unknown, i, -1
            single = root[0].get(letter)
            if single is not None:
                going.append((i, single))
                if single[1] is not None:
                    top, piece = best[i] + single[1][0], single[1][1]
            for j, node in open_at[i]:
                node = node[0].get(letter)
                if node is not None:
                    going.append((j, node))
                    end = node[1]
                    if end is not None and best[j] + end[0] > top:
                        top, came, piece = best[j] + end[0], j, end[1]
            best.append(top)
            start.append(came)
            last.append(piece)
            open_at.append(going)
        before, found, i = word, [], len(word)
        while i > 0:
            if last[i] >= 0:
                found.append(last[i])
            else:
                found.extend(pieces.byte_ids[b] for b in reversed(word[i - 1].encode()))
            i = start[i]
        found.reverse()
        yield found


def _marked_words(texts: pa.Array) -> pa.ListArray:
    """The words of each text without their first space; further spaces of a run are marks."""
    if pc.any(pc.match_substring_regex(texts, f"^ |  |{MARK}")).as_py():
        marked = [_SPACE_RUN.sub(lambda m: " " + MARK * len(m[1]), " " + x.replace(MARK, " "))[1:]
                  for x in texts.to_pylist()]
        texts = pa.array(marked, pa.large_string())
    return pc.split_pattern(texts, " ")


class Codec:
    """Encodes and decodes blocks of texts inside a task."""

    def __init__(self, pieces: Pieces):
        self.pieces, self.root = pieces, pieces.trie()
        self.piece_bytes = np.frombuffer(b"".join(pieces.texts), np.uint8)
        self.piece_lengths = np.array([len(x) for x in pieces.texts], np.int64)
        self.piece_starts = np.cumsum(self.piece_lengths) - self.piece_lengths

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts, one after the other, and the offset of each text."""
        lists = _marked_words(texts.cast(pa.large_string()))
        coded = pc.dictionary_encode(lists.flatten())
        distinct = coded.dictionary.to_pylist()
        order = sorted(range(len(distinct)), key=distinct.__getitem__)
        lengths, ids = np.zeros(len(distinct), np.int64), []
        for k, found in zip(order, segment([MARK + distinct[k] for k in order], self.pieces, self.root)):
            lengths[k] = len(found)
            ids += found
        starts = np.zeros(len(distinct), np.int64)
        starts[order] = np.cumsum(lengths[order]) - lengths[order]
        which = coded.indices.to_numpy(zero_copy_only=False)
        words = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        sizes = lengths[which]
        sizes[words[:-1][pc.equal(texts, "").to_numpy(zero_copy_only=False)]] = 0
        return np.array(ids, np.int32)[ta.ranges(starts[which], sizes)], np.concatenate([[0], np.cumsum(sizes)])[words]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 bytes of all texts and the offset of each, without the space before the first word."""
        lengths = self.piece_lengths[ids]
        data = self.piece_bytes[ta.ranges(self.piece_starts[ids], lengths)]
        bounds = np.concatenate([[0], np.cumsum(lengths)])[offsets]
        keep = np.ones(len(data), bool)
        keep[bounds[:-1][np.diff(bounds) > 0]] = False
        return data[keep], np.concatenate([[0], np.cumsum(keep)])[bounds]


def encode(docs: DataFrame, pieces: Pieces, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """The columns ``carry`` of every row (default: all) with the piece ids of its whole text.

    Adds ``pieces`` (array of int), ``n_pieces`` and ``exact``: whether decoding
    gives the text back, which fails only for texts that contain the mark U+2581.
    A null text has null pieces, an empty one none.  Columns of
    these names in ``docs`` are replaced.
    """
    added = ["pieces", "n_pieces", "exact"]
    carry = [c for c in (docs.columns if carry is None else carry) if c not in added]
    schema = docs.select(F.col(text).alias("__text"), *carry).select(
        *carry, F.lit(None).cast("array<int>").alias("pieces"), F.lit(None).cast("long").alias("n_pieces"),
        F.lit(None).cast("boolean").alias("exact")).schema

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(pieces)
        for batch in batches:
            for first, end, _, _ in ta.blocks(batch.column(0), 1 << 22):
                texts = batch.column(0)[first:end]
                missing = texts.is_null().to_numpy(zero_copy_only=False)
                ids, bounds = codec.encode(pc.fill_null(texts, ""))
                same = np.ones(end - first, bool)
                for a, b, data, offsets in ta.blocks(texts):
                    back, starts = codec.decode(ids[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a])
                    if not np.array_equal(back, data):
                        same[a:b] = [back[i:j].tobytes() == data[k:m].tobytes() for i, j, k, m in
                                     zip(starts[:-1], starts[1:], offsets[:-1], offsets[1:])]
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32), mask=np.append(missing, False)), pa.array(ids))
                yield pa.RecordBatch.from_arrays(
                    [*(c[first:end] for c in batch.columns[1:]), lists, pa.array(np.diff(bounds), mask=missing),
                     pa.array(same, mask=missing)], [*carry, *added])

    return docs.select(F.col(text).alias("__text"), *carry).mapInArrow(run, schema)


def decode(coded: DataFrame, pieces: Pieces, column: str = "pieces", into: str = "text") -> DataFrame:
    """Add the text of every list of piece ids; null for a null list."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(pieces)
        for batch in batches:
            lists = batch.column(0)
            ids = lists.flatten().to_numpy(zero_copy_only=False)
            sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            data, bounds = codec.decode(ids, np.concatenate([[0], np.cumsum(sizes)]))
            texts = pa.array([None if not x.is_valid else data[a:b].tobytes().decode("utf-8", "replace")
                              for x, a, b in zip(lists, bounds[:-1], bounds[1:])], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], texts], [*carry, into])

    carry = [c for c in coded.columns if c != into]
    schema = coded.select(*carry, F.lit(None).cast("string").alias(into)).schema
    return coded.select(F.col(column).alias("__ids"), *carry).mapInArrow(run, schema)


def model_path(folder: str | None = None) -> str:
    """The model file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Piece ids of every stored document."""
    docs = read_table(spark, folder, "documents")
    return encode(docs.select("doc_id", "text"), Pieces.load(model_path(tokenizer_folder)), carry=["doc_id"])
