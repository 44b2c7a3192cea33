"""Removes long passages that occur more than once in a corpus, found with suffix arrays.

Every window of the given length gets a key from its own bytes, the smallest
hash of its shorter substrings, so equal windows have equal keys wherever they
start.  Stretches of windows whose key occurs once are dropped.  The others are
sorted key by key in suffix arrays of bounded size, and adjacent suffixes with a
common prefix of the full length are repeats.

Keys that very many stretches share, such as those of a common line, are
replaced by keys of longer substrings, so no task has to sort a hot key alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from podium.llm import textarrays as ta
from podium.llm.bit_table import bit_tables, held
from podium.session import checkpoint_root
from podium.sources.tables import read_table

LENGTH = 400
# Stretches from which a key counts as hot.
HOT = 500
# Bytes that are sorted in one suffix array, about.
_SORTED_BYTES = 1 << 17
# Bytes of text whose windows are worked out at a time; each takes about a hundred bytes of memory.
_WINDOW_BYTES = 1 << 17
_END = 0xFF  # never a byte of UTF-8 text


def suffix_order(text: bytes, depth: int) -> np.ndarray:
    """Starts of all suffixes in the order of their first ``depth`` bytes, by two-stage sorting.

    Only suffixes smaller than their successor are compared directly.  The rest is
    induced: in a scan of the buckets of first bytes in ascending order, each
    suffix puts the larger one that starts a byte earlier into its bucket.
    """
    s = np.frombuffer(text, np.uint8)
    n = len(s)
    if not n:
        return np.zeros(0, np.int64)
    last = np.append(np.flatnonzero(s[1:] != s[:-1]), n - 1)  # ends of runs of one byte
    smaller = np.append(s[last[:-1]] < s[last[:-1] + 1], False)
    smaller = np.repeat(smaller, np.diff(np.append(-1, last)))
    direct = np.flatnonzero(smaller).tolist()
    direct.sort(key=lambda i: text[i:i + depth])
    direct = np.array(direct, np.int64)
    buckets = np.searchsorted(s[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[s[-1]].append(np.array([n - 1]))
    order = []
    for byte in range(256):
        larger = induced[byte]
        new = np.concatenate(larger) if larger else np.zeros(0, np.int64)
        larger = [new]
        while len(new):  # runs of the byte itself
            new = new[new > 0] - 1
            new = new[s[new] == byte]
            larger.append(new)
        bucket = np.concatenate([*larger, direct[buckets[byte]:buckets[byte + 1]]])
        order.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[s[before] > byte]
        if len(before):
            before = before[np.argsort(s[before], kind="stable")]
            cuts = np.flatnonzero(np.diff(s[before])) + 1
            for part in np.split(before, cuts):
                induced[s[part[0]]].append(part)
    return np.concatenate(order)


def repeated_windows(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """For each piece, which of its windows occur elsewhere in the pieces."""
    text = b"".join(piece + bytes([_END]) for piece in pieces)
    sizes = np.array([len(piece) for piece in pieces])
    starts = np.cumsum(sizes + 1) - sizes - 1
    full = np.zeros(len(text), bool)
    for a, size in zip(starts, sizes):
        full[a:a + size - length + 1] = True
    order = suffix_order(text, length)
    order = order[full[order]]
    data, powers = np.frombuffer(text, np.uint8), ta.Powers()
    sums = ta.prefix_sums(data, powers, ta.byte_codes(fold_case=False))
    prefix = (sums[order + length] - sums[order]) * powers.upto(len(data) + 1)[1][order]
    same = prefix[1:] == prefix[:-1]  # adjacent common prefixes of the full length
    repeated = np.zeros(len(text), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    return [repeated[a:a + size - length + 1] for a, size in zip(starts, sizes)]


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of true values."""
    edges = np.diff(np.concatenate([[0], flags.astype(np.int8), [0]]))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1


class Windows:
    """Keys of all windows of a block of texts."""

    def __init__(self, length: int):
        self.length, self.powers, self.codes = length, ta.Powers(), ta.byte_codes(fold_case=False)

    def inside(self, offsets: np.ndarray) -> np.ndarray:
        """Which bytes of the block start a full window of their text."""
        room = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])
        return room >= self.length

    def keys(self, data: np.ndarray, part: int) -> tuple[np.ndarray, np.ndarray]:
        """The smallest hash of the substrings of ``part`` bytes in the window from each byte on, and all hashes."""
        count = len(data) - self.length + 1
        if count <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        sums = ta.prefix_sums(data, self.powers, self.codes)
        hashes = ta.mix((sums[part:] - sums[:-part]) * self.powers.upto(len(data) + 1)[1][:len(data) - part + 1])
        span = self.length - part + 1
        padded = np.full(-(-len(hashes) // span) * span, np.uint64(0xFFFFFFFFFFFFFFFF))
        padded[:len(hashes)] = hashes
        grid = padded.reshape(-1, span)
        ahead = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].ravel()
        behind = np.minimum.accumulate(grid, axis=1).ravel()
        return np.minimum(ahead[:count], behind[span - 1:span - 1 + count]), hashes

    def doubled(self, first: np.ndarray, last: np.ndarray, keys: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Whether a stretch holds the substring of its key twice, so that its own windows may be equal."""
        more = len(hashes) - len(keys)
        found = np.zeros(len(first), np.int64)
        for a in range(0, len(first), 1 << 12):
            begin, size = first[a:a + (1 << 12)], (last - first)[a:a + (1 << 12)] + more + 1
            same = hashes[ta.ranges(begin, size)] == np.repeat(keys[begin], size)
            found[a:a + len(begin)] = np.add.reduceat(same, np.cumsum(size) - size, dtype=np.int64)
        return found > 1

    def stretches(self, keys: np.ndarray, inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last start of each run of windows of one text with one key."""
        inside = inside[:len(keys)]
        new = np.ones(len(keys) + 1, bool)
        new[1:-1] = (keys[1:] != keys[:-1]) | (inside[1:] != inside[:-1])
        new[offsets[offsets < len(keys)]] = True
        first = np.flatnonzero(new)
        last = first[1:] - 1
        keep = inside[first[:-1]]
        return first[:-1][keep], last[keep]


def _key_filters(docs: DataFrame, length: int) -> list[np.ndarray]:
    """Bit tables: keys of more than one stretch, and hot keys."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(length)
        for batch in batches:
            for _, _, data, offsets in ta.blocks(batch.column(0), _WINDOW_BYTES):
                keys, hashes = windows.keys(data, length // 2)
                first, last = windows.stretches(keys, windows.inside(offsets), offsets)
                again = first[windows.doubled(first, last, keys, hashes)]
                yield pa.record_batch([pa.array(keys[np.append(first, again)].view(np.int64))], ["key"])
    often = docs.select("text").mapInArrow(count, "key long").groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    return bit_tables(often, "key", F.col("n") > 1, F.col("n") >= HOT)


_STRETCHES = "row binary, start long, key long, print long, size long, loops boolean"


def _stretches(texts: DataFrame, length: int, repeated: np.ndarray, hot: np.ndarray) -> DataFrame:
    """Place, key and fingerprint of every stretch whose key may occur again."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(length)
        for batch in batches:
            for a, _, data, offsets in ta.blocks(batch.column(1), _WINDOW_BYTES):
                keys, hashes = windows.keys(data, length // 2)
                inside = windows.inside(offsets)[:len(keys)] & held(repeated, keys)
                common = inside & held(hot, keys)
                first, last = windows.stretches(keys, inside & ~common, offsets)
                loops = windows.doubled(first, last, keys, hashes)
                if common.any():
                    longer, hashes = windows.keys(data, length * 5 // 6)
                    more = windows.stretches(longer, common, offsets)
                    loops = np.append(loops, windows.doubled(*more, longer, hashes))
                    first, last = np.append(first, more[0]), np.append(last, more[1])
                    keys = np.where(common, longer, keys)
                ends = last + length
                prints = ta.word_hashes(data, first, ends, windows.powers, windows.codes).view(np.int64)
                owner = np.searchsorted(offsets, first, side="right") - 1
                yield pa.record_batch([
                    batch.column(0).take(pa.array(a + owner)), pa.array(first - offsets[owner]),
                    pa.array(keys[first].view(np.int64)), pa.array(prints), pa.array(ends - first), pa.array(loops)],
                    ["row", "start", "key", "print", "size", "loops"])
    return texts.mapInArrow(cut, _STRETCHES)


def _among(rows: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``row`` may be in ``ids``, and the others, which are not.

    A bit table of fixed size decides while the rows are read, so that only the
    first part has to be shuffled for a join.
    """
    slot, names = F.xxhash64("row"), rows.columns
    table, = bit_tables(ids.select(slot.alias("key")), "key", F.lit(True))

    def part(wanted: bool) -> DataFrame:
        def pick(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = held(table, batch.column(0).to_numpy().view(np.uint64))
                yield batch.select(names).filter(pa.array(found == wanted))
        return rows.select(slot.alias("slot"), *names).mapInArrow(pick, rows.schema)
    return part(True), part(False)


def _sorted_repeats(classes: DataFrame, length: int) -> DataFrame:
    """For each distinct stretch, the runs of windows that occur in others of its key."""
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple] = []
        size = 0

        def flush() -> pa.RecordBatch:
            out: list[tuple] = []
            for (_, own, _), flags in zip(waiting, repeated_windows([piece for _, _, piece in waiting], length)):
                out += [(own, int(a), int(b)) for a, b in zip(*_runs(flags))]
            return pa.record_batch([pa.array([x[i] for x in out], pa.int64()) for i in range(3)], ["print", "first", "last"])

        for batch in batches:
            for key, own, piece in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if size > _SORTED_BYTES and key != waiting[-1][0]:
                    yield flush()
                    waiting.clear()
                    size = 0
                waiting.append((key, own, piece))
                size += len(piece)
        if waiting:
            yield flush()
    return classes.select("key", "print", "piece").repartition("key").sortWithinPartitions("key").mapInArrow(
        search, "print long, first long, last long")


def repeated_spans(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Stretches of bytes covered by strings of ``length`` bytes that also start elsewhere.

    ``texts`` has row (bytes that name it) and text; rows of one name have one text.  Returns row and spans, an
    array of (begin, end) that may overlap, for texts that have any.
    """
    repeated, hot = _key_filters(texts, length)
    found = _stretches(texts.select("row", "text"), length, repeated, hot).checkpoint()
    classes = found.groupBy("key", "print").agg(F.count("*").alias("n"), F.max("size").alias("size"), F.max("loops").alias("loops"),
                                                F.min(F.struct("row", "start")).alias("place")).checkpoint()
    kinds = classes.groupBy("key").agg(((F.min("print") < F.max("print")) | F.max("loops")).alias("open")).where(
        "open").select("key")
    copies = classes.where("n > 1").select("print", F.lit(0).cast("long").alias("first"), (F.col("size") - length).alias("last"))
    # Only where stretches of one key differ do their bytes matter; each is cut out of one text that has it.
    apart = classes.join(kinds, "key").select("key", "print", "size", "place.row", "place.start").checkpoint()
    pieces = _among(texts.select("row", "text"), apart.select("row"))[0].join(apart, "row").select(
        "key", "print", F.substring(F.col("text").cast("binary"), F.col("start") + 1, F.col("size")).alias("piece"))
    parts = _sorted_repeats(pieces, length).unionByName(copies)
    spans = found.select("row", "start", "print").join(parts, "print").select("row", F.struct(
        (F.col("start") + F.col("first")).alias("begin"), (F.col("start") + F.col("last") + length).alias("end")).alias("span"))
    return spans.groupBy("row").agg(F.collect_list("span").alias("spans"))


def _merged(begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs that the spans (begin, end) cover together."""
    order = np.argsort(begins)
    begins, ends = begins[order], np.maximum.accumulate(ends[order])
    new = np.append(True, begins[1:] > ends[:-1])
    return begins[new], ends[np.append(new[1:], True)]


def _touched_words(own: np.ndarray) -> int:
    """Words of which at least one byte is in ``own``."""
    return len(_runs(~np.isin(own, np.frombuffer(b" \t\n\v\f\r", np.uint8)))[0])


def remove_repeats(docs: DataFrame, length: int = LENGTH, text: str = "text", key: str = "doc_id",
                   carry: list[str] | None = None, words: int = 0) -> DataFrame:
    """Every row with the repeated passages of its text removed.

    A byte goes if a string of ``length`` bytes that covers it also starts anywhere
    else, in the same text or another; all occurrences go.  Removed runs that touch
    fewer than ``words`` words stay.  Returns the columns ``carry`` (default: all but
    the text) and kept (the remaining bytes), n_bytes, n_removed and n_spans (maximal
    removed runs); columns of these names are replaced.  ``key`` may be null or repeat.
    A null text counts as empty, and texts shorter than ``length`` keep all their bytes.
    """
    checkpoint_root(docs.sparkSession)
    added = T.StructType([T.StructField("kept", T.BinaryType()), T.StructField("n_bytes", T.LongType()),
                          T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType())])
    carry = [c for c in (docs.columns if carry is None else carry) if c not in [*added.names, text]]
    # A row is named by its key and text together; other columns travel under names of their own.
    known = F.concat_ws("\n", F.coalesce(F.col(key).cast("string"), F.lit("null")), F.coalesce(text, F.lit("")))
    whole = docs.select(F.unhex(F.md5(known)).alias("row"), F.col(text).alias("text"),
                        *[F.col(c).alias(f"carried_{i}") for i, c in enumerate(carry)])
    spans = repeated_spans(whole.select("row", "text"), length).checkpoint()
    some, others = _among(whole, spans.select("row"))
    schema = T.StructType([T.StructField(c, docs.schema[c].dataType) for c in carry] + added.fields)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in ta.blocks(batch.column("text")):
                rows = []
                for i, found in enumerate(batch.column("spans").slice(a, b - a)):
                    own = data[offsets[i]:offsets[i + 1]]
                    runs = list(zip(*_merged(*(x.to_numpy() for x in found.values.flatten())))) if found.is_valid else []
                    runs = [(x, y) for x, y in runs if not words or _touched_words(own[x:y]) >= words]
                    left = zip([0, *(y for _, y in runs)], [*(x for x, _ in runs), len(own)])
                    rows.append((b"".join(own[x:y].tobytes() for x, y in left), len(own),
                                 int(sum(y - x for x, y in runs)), len(runs)))
                new = [pa.array([x[i] for x in rows], kind) for i, kind in enumerate([pa.binary()] + [pa.int64()] * 3)]
                old = [batch.column(f"carried_{i}").slice(a, b - a) for i in range(len(carry))]
                yield pa.RecordBatch.from_arrays([*old, *new], schema.names)

    # Texts without repeats stay as they are and need no second pass through Python.
    own = F.coalesce("text", F.lit("")).cast("binary")
    unchanged = others.select(*[F.col(f"carried_{i}").alias(c) for i, c in enumerate(carry)], own.alias("kept"),
                              F.octet_length(own).cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
                              F.lit(0).cast("long").alias("n_spans"))
    return some.join(spans, "row", "left").drop("row").mapInArrow(cut, schema).union(unchanged)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every stored document without its repeated passages, as digest and counts."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
