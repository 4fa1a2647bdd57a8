"""Removing passages that occur more than once in a corpus, found with suffix arrays.

Every byte covered by a string of `length` bytes that also starts anywhere else
is removed.  The steps:

1. Anchors.  In each window of `length` bytes, the place whose next GRAM bytes
   have the smallest hash is an anchor, so equal windows have equal anchors at
   the same distance.  Only anchors whose GRAM bytes occur again matter.
2. Contexts.  All windows that an anchor can stand for lie within its context.
   Equal contexts count as one.  If an anchor has one context only, all its
   windows repeat.
3. Suffix arrays.  The different contexts of an anchor meet in one task, which
   sorts their suffixes, cut into words of WORD bytes, by a suffix array.
   Suffixes that share `length` bytes are neighbours in it; windows that start
   up to WORD-1 bytes before a word boundary are grouped from there.
4. The repeated windows of each document are joined and cut out of its text.

Anchors with more than `most_contexts` different contexts don't meet in one
task; for them, all windows are counted by their hashes, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ringlake.llm import common
from ringlake.llm.suffix_array import suffix_array

LENGTH = 200
GRAM = 32
WORD = 32
BATCH_BYTES = 4 << 20
BUCKET_CONTEXTS = 16384
MOST_CONTEXTS = 65536
COMPARED_ROWS = 1 << 14
_ODD = 0x9E3779B97F4A7C15


def _reach(length: int) -> tuple[int, int, int]:
    """Bytes before an anchor that its windows can cover, and the context's words before and after the anchor."""
    back = length - GRAM
    return back, -(-back // WORD) + 1, -(-length // WORD)


def anchors(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the anchors of texts that lie one after the other in data."""
    places = len(data) - GRAM + 1
    if len(data) < length:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    hashes, width = data.astype(np.uint64), 1
    hashes *= np.uint64(_ODD)
    hashes ^= hashes >> np.uint64(32)
    while width < GRAM:
        hashes = hashes[:-width] * np.uint64((_ODD * (2 * width + 1)) % (1 << 64)) + hashes[width:]
        hashes ^= hashes >> np.uint64(29)
        width *= 2
    small = (hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)

    def slide(values: np.ndarray, best) -> np.ndarray:
        """The best of each length - GRAM + 1 neighbouring values."""
        span, size = length - GRAM + 1, 1
        while 2 * size <= span:
            values = best(values[:-size], values[size:])
            size *= 2
        return best(values[:len(values) - (span - size)], values[span - size:]) if span > size else values

    least = slide(small, np.minimum)
    inside = np.zeros(len(least) + 1, np.int32)
    fits = ends - starts >= length
    np.add.at(inside, starts[fits], 1)
    np.add.at(inside, ends[fits] - length + 1, -1)
    least[np.cumsum(inside[:-1]) == 0] = 0
    margin = np.zeros(length - GRAM, np.uint32)
    found = np.flatnonzero(slide(np.concatenate((margin, least, margin)), np.maximum)[:places] == small)
    return found, hashes[found]


def _texts(batch: pa.RecordBatch) -> tuple[np.ndarray, bytes, np.ndarray, np.ndarray]:
    coded = [t.encode() for t in common.texts_of(batch, "text")]
    sizes = np.fromiter(map(len, coded), np.int64, len(coded))
    data = b"".join(coded)
    ends = np.cumsum(sizes)
    return np.frombuffer(data, np.uint8), data, ends - sizes, ends


def _anchor_rows(length: int):
    back, _, _ = _reach(length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in common.by_bytes(batches, "text", BATCH_BYTES):
            values, data, starts, ends = _texts(batch)
            places, hashes = anchors(values, starts, ends, length)
            text = np.searchsorted(ends, places, "right")
            low, high = np.maximum(places - back, starts[text]), np.minimum(places + length, ends[text])
            contexts = [xxhash.xxh64_intdigest(data[a:b], c) for a, b, c in zip(low.tolist(), high.tolist(), (places - low).tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array(np.array(contexts, np.uint64).view(np.int64)),
                 batch.column(0).take(pa.array(text)), pa.array((places - starts[text]).astype(np.int32)),
                 *map(pa.array, _dealt(hashes))],
                names=["anchor", "context", "row", "place", "seen", "salt"])

    return run


def _dealt(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which anchors are known to occur again, as the batch holds another, and where each is to go.

    Only the first of equal anchors has to meet those of other batches (salt 0);
    the rest are spread out, so that a very common anchor burdens no single task.
    """
    _, first, which, times = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    seen = times[which] > 1
    salt = np.arange(1, len(hashes) + 1) % 997 + 1
    salt[first] = 0
    return seen, salt.astype(np.int32)


def _repeated_anchors(rows: DataFrame) -> DataFrame:
    """The rows whose anchor occurs again.  They stream by in order of anchor; none are held."""
    ordered = rows.repartition("anchor", "salt").sortWithinPartitions("anchor").drop("salt")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            batch = pa.concat_batches([last, batch]) if last is not None else batch
            anchor = batch.column(0).to_numpy()
            same = anchor[1:] == anchor[:-1]
            again = np.concatenate((same, [False])) | np.concatenate(([False], same))
            # The last row waits for the next batch; "seen" says that it belongs to the anchor before it.
            seen = batch.column(4).to_numpy(zero_copy_only=False)
            again |= seen
            yield batch.filter(pa.array(np.concatenate((again[:-1], [False]))))
            rest = [batch.column(i).slice(len(batch) - 1) for i in range(4)]
            last = pa.RecordBatch.from_arrays([*rest, pa.array([bool(again[-1])])], schema=batch.schema)
        if last is not None:
            yield last.filter(last.column(4))

    return ordered.mapInArrow(run, ordered.schema).drop("seen")


def _context_rows(length: int):
    _, before, after = _reach(length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in common.by_bytes(batches, "text", BATCH_BYTES):
            columns: list[list] = [[], [], [], [], []]
            for text, wanted in zip(common.texts_of(batch, "text"), batch.column(1).to_pylist()):
                data = text.encode()
                padded = b"\0" * (before * WORD) + data + b"\0" * (after * WORD)
                for one in wanted:
                    place = one["place"]
                    row = (one["anchor"], one["context"], padded[place:place + (before + after) * WORD],
                           max(0, before * WORD - place), min((before + after) * WORD, before * WORD + len(data) - place))
                    for column, value in zip(columns, row):
                        column.append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int32()))],
                names=["anchor", "context", "bytes", "low", "high"])

    return run


def _ranks(words: np.ndarray) -> np.ndarray:
    """Ranks of words, given as big-endian integers of 8 bytes, in the order of their bytes; from 1."""
    ranks = np.unique(words[..., 0], return_inverse=True)[1].astype(np.int64)
    for i in range(1, words.shape[-1]):
        part = np.unique(words[..., i], return_inverse=True)[1].astype(np.int64)
        ranks = np.unique(ranks * (int(part.max()) + 1) + part, return_inverse=True)[1].astype(np.int64)
    return ranks + 1


def _in_common(rows: np.ndarray, order: np.ndarray) -> np.ndarray:
    """How many first bytes each row has in common with the one before it, for rows taken in the given order."""
    shared = np.zeros(len(order), np.int64)
    for at in range(1, len(order), COMPARED_ROWS):
        part = rows[order[at - 1:at + COMPARED_ROWS]]
        differs = part[1:] != part[:-1]
        shared[at:at + COMPARED_ROWS] = np.where(differs.any(axis=1), differs.argmax(axis=1), rows.shape[1])
    return shared


def repeated_windows(anchor: np.ndarray, texts: np.ndarray, low: np.ndarray, high: np.ndarray, length: int) -> np.ndarray:
    """For contexts (rows of texts, whose bytes low to high are real), which windows another context of the
    same anchor holds at the same distance; column i stands for the window i bytes before the anchor."""
    back, before, after = _reach(length)
    count, width = texts.shape
    words = texts.view(">u8").astype(np.uint64).reshape(count, -1, WORD // 8)
    # The first word only lends its bytes to windows that start within it.
    symbols = np.zeros((count, before + after), np.int64)
    symbols[:, :-1] = _ranks(words[:, 1:])
    order = suffix_array(symbols.reshape(-1))
    context, word = order // (before + after), order % (before + after) + 1
    begins = word <= before
    context, word = context[begins], word[begins]
    places = word * WORD
    stretches = np.lib.stride_tricks.sliding_window_view(np.ascontiguousarray(texts).reshape(-1), length)
    shared = _in_common(stretches, context * width + places)
    real = np.minimum(high[context] - places, length)
    # Bytes beyond a text's end are no part of it.
    kind = np.unique(anchor, return_inverse=True)[1].astype(np.int64)[context] * (before + 1) + word
    # The words before, in the order of their bytes from last to first, so that equal endings are neighbours.
    left = np.ascontiguousarray(texts.reshape(count, -1, WORD)[context, word - 1, ::-1])
    by_ending = np.lexsort(left.view(">u8").astype(np.uint64).T[::-1])
    endings = _in_common(left, by_ending)
    found, ending = np.zeros((count, back + 1), bool), np.zeros(len(context), np.int64)
    for t in range(WORD):
        distance = before * WORD - places + t
        near = shared >= length - t
        fits = np.flatnonzero((distance <= back) & (distance >= 0) & (places - t >= low[context]) & (real >= length - t)
                              & (near | np.append(near[1:], False)))
        ending[by_ending] = np.cumsum(endings < t)
        keys = ((np.cumsum(~near) * (int(kind.max()) + 1) + kind) * (len(context) + 1) + ending)[fits]
        ranked = np.argsort(keys)
        same = np.diff(keys[ranked]) == 0
        at = fits[ranked[np.append(same, False) | np.append(False, same)]] if len(fits) else fits
        found[context[at], distance[at]] = True
    return found


def _by_suffix_arrays(contexts: DataFrame, length: int) -> DataFrame:
    buckets = max(1, -(-contexts.count() // BUCKET_CONTEXTS))
    dealt = contexts.withColumn("bucket", F.pmod(F.xxhash64("anchor"), F.lit(buckets)))

    def run(rows: pa.Table) -> pa.Table:
        texts = np.frombuffer(b"".join(rows.column("bytes").to_pylist()), np.uint8).reshape(len(rows), -1)
        found = repeated_windows(*(rows.column("anchor").to_numpy(), texts, rows.column("low").to_numpy(), rows.column("high").to_numpy()), length)
        some = np.flatnonzero(found.any(axis=1))
        return pa.table({"anchor": rows.column("anchor").take(some), "context": rows.column("context").take(some),
                         "windows": pa.array([row.tobytes() for row in np.packbits(found[some], axis=1)], pa.binary())})

    return dealt.groupBy("bucket").applyInArrow(run, "anchor long, context long, windows binary")


def _by_hashes(contexts: DataFrame, length: int) -> DataFrame:
    """The same for anchors of very many contexts: windows counted by 128-bit hashes."""
    back, before, _ = _reach(length)

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, context, data, low, high in zip(*(c.to_pylist() for c in batch.columns)):
                at = [d for d in range(back + 1) if low <= before * WORD - d and before * WORD - d + length <= high]
                found = [xxhash.xxh3_128_digest(data[before * WORD - d:][:length]) for d in at]
                yield pa.RecordBatch.from_arrays([pa.array([anchor] * len(at), pa.int64()), pa.array([context] * len(at), pa.int64()),
                                                  pa.array(at, pa.int32()), pa.array(found, pa.binary())],
                                                 names=["anchor", "context", "distance", "window"])

    windows = contexts.select("anchor", "context", "bytes", "low", "high").mapInArrow(hashes, "anchor long, context long, distance int, window binary")
    again = windows.groupBy("anchor", "distance", "window").count().where("count > 1").drop("count")
    kept = windows.join(again, ["anchor", "distance", "window"]).groupBy("anchor", "context").agg(F.collect_set("distance").alias("at"))
    bits = F.transform(F.sequence(F.lit(0), F.lit(-(-(back + 1) // 8) * 8 - 1)), lambda i: F.when(F.array_contains("at", i.cast("int")), "1").otherwise("0"))
    digits = F.transform(F.sequence(F.lit(0), F.lit(-(-(back + 1) // 8) - 1)),
                         lambda i: F.lpad(F.conv(F.array_join(F.slice(bits, i * 8 + 1, 8), ""), 2, 16), 2, "0"))
    return kept.select("anchor", "context", F.unhex(F.array_join(digits, "")).alias("windows"))


def _cut_rows(length: int, names: list[str], text: str, as_text: bool):
    back, _, _ = _reach(length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in common.by_bytes(batches, text, BATCH_BYTES):
            kept, removed, spans = [], [], []
            for value, marks in zip(common.texts_of(batch, text), batch.column(batch.schema.get_field_index("_marks")).to_pylist()):
                data = value.encode()
                if marks:
                    change = np.zeros(len(data) + 1, np.int32)
                    for mark in marks:
                        distance = (np.arange(back + 1) if mark["windows"] is None else
                                    np.flatnonzero(np.unpackbits(np.frombuffer(mark["windows"], np.uint8))[:back + 1]))
                        starts = mark["place"] - distance
                        starts = starts[(starts >= 0) & (starts + length <= len(data))]
                        change[starts] += 1
                        change[starts + length] -= 1
                    covered = np.cumsum(change[:-1]) > 0
                    removed.append(int(covered.sum()))
                    spans.append(int((np.diff(covered.astype(np.int8), prepend=0) == 1).sum()))
                    data = np.frombuffer(data, np.uint8)[~covered].tobytes()
                else:
                    removed.append(0)
                    spans.append(0)
                kept.append(data)
            left = {text: pa.array([k.decode(errors="ignore") for k in kept])} if as_text else {"kept": pa.array(kept, pa.binary())}
            yield common.with_columns(batch, names, {**left, "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64())})

    return run


def remove_repeated(docs: DataFrame, text: str = "text", length: int = LENGTH, most_contexts: int = MOST_CONTEXTS,
                    as_text: bool = False) -> DataFrame:
    """docs with its text column replaced by kept (binary: what remains of the text's UTF-8 bytes), n_removed
    and n_spans (maximal removed runs).  With as_text, the text column itself holds what remains, without
    characters of which only a part does.

    Strings never reach from one text into another, and are judged on the input.
    A null text counts as empty.  Every row is a text of its own, whatever its
    other columns hold, so equal rows lose all that they share.  Texts shorter
    than `length` stay as they are.
    """
    keyed = common.numbered(docs, "_row")
    rows = keyed.select(F.col("_row").alias("row"), F.col(text).alias("text"))
    found = rows.mapInArrow(_anchor_rows(length), T.StructType.fromDDL("anchor long, context long").add(rows.schema["row"])
                            .add("place", "integer").add("seen", "boolean").add("salt", "integer"))
    repeated = common.saved(_repeated_anchors(found), "repeated-anchors")
    equal = common.saved(repeated.groupBy("anchor", "context").agg(
        F.count("*").alias("times"), F.min(F.struct("row", "place")).alias("at")), "contexts")
    spread = equal.groupBy("anchor").agg(F.count("*").alias("contexts"))
    different = equal.join(spread.where("contexts > 1"), "anchor")
    wanted = different.groupBy("at.row").agg(F.collect_list(F.struct("anchor", "context", F.col("at.place").alias("place"))).alias("wanted"))
    texts = rows.join(wanted, "row").select("text", "wanted").mapInArrow(
        _context_rows(length), "anchor long, context long, bytes binary, low int, high int")
    contexts = common.saved(texts, "context-texts")
    many = spread.where(F.col("contexts") > most_contexts).select("anchor")
    partial = common.saved(_by_suffix_arrays(contexts.join(many, "anchor", "left_anti"), length).unionByName(
        _by_hashes(contexts.join(many, "anchor", "left_semi"), length)), "repeated-windows")
    whole = equal.where("times > 1").select("anchor", "context", F.lit(None).cast("binary").alias("windows"))
    several = partial.join(whole.select("anchor", "context"), ["anchor", "context"], "left_anti")
    marks = repeated.join(whole.unionByName(several), ["anchor", "context"]).groupBy("row").agg(
        F.collect_list(F.struct("place", "windows")).alias("_marks"))
    marked = keyed.join(marks.withColumnRenamed("row", "_row"), "_row", "left").drop("_row")
    left = f"`{text}` string" if as_text else "kept binary"
    schema = common.with_fields(docs.schema, f"{left}, n_removed long, n_spans long", drop=[text])
    return marked.mapInArrow(_cut_rows(length, schema.names, text, as_text), schema)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without passages of 200 bytes that occur elsewhere."""
    docs = common.table(spark, data_dir, "documents").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return remove_repeated(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
