"""Token ids in binary files, compressed by canonical length-limited Huffman codes.

A file holds a range of documents in ascending order of id:

    8 bytes   magic "RLTOKEN1"
    8 bytes   length of the JSON header
    header    documents, tokens, tokens of all documents before the file, symbols, tokens a block, longest code
    arrays    document ids, tokens per document (int64), the bit at which each block starts (int64),
              code length per symbol (uint8, zlib)
    bits      the codes, highest bit first

Code lengths come from the counts of all ids in the corpus.  Blocks have a fixed
number of tokens and a known first bit, so they can be decoded on their own;
the reader decodes all blocks of a file side by side, one token of each at a time.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlake.llm import common
from ringlake.llm.encoders import encoder, forget_encoders
from ringlake.session import new_work_dir

MAGIC = b"RLTOKEN1"
BLOCK_TOKENS = 1024
LONGEST_CODE = 16
BATCH_BYTES = 4 << 20
FILE_TEXT_BYTES = 32 << 20
IDS_A_ROUND = 1 << 16
# Stands for a missing document id in a file.
NO_ID = -(1 << 63)


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Optimal code lengths of at most `longest` bits by package-merge; 0 for symbols that don't occur."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} symbols don't fit codes of {longest} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[used].astype(np.float64)
    rows, levels = leaves, [np.ones(len(leaves), bool)]
    for _ in range(longest - 1):
        packages = rows[:len(rows) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate((leaves, packages))
        order = np.argsort(merged, kind="stable")
        rows = merged[order]
        levels.append(order < len(leaves))
    need = 2 * len(leaves) - 2
    for is_leaf in reversed(levels):
        chosen = int(is_leaf[:need].sum())
        lengths[used[:chosen]] += 1
        need = 2 * (need - chosen)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The code of each symbol: codes ascend by length, then by symbol."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    longest = int(lengths.max(initial=1))
    spans = np.int64(1) << (longest - lengths[order].astype(np.int64))
    codes = np.zeros(len(lengths), np.int64)
    codes[order] = (np.cumsum(spans) - spans) >> (longest - lengths[order].astype(np.int64))
    return codes


def packed_bits(ids: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The codes of ids one after the other, and the bit at which each block of BLOCK_TOKENS starts."""
    codes, used = canonical_codes(lengths).astype(np.uint64), lengths[ids]
    total, at = int(used.sum(dtype=np.int64)), 0
    words = np.zeros(total // 32 + 2, np.uint32)
    for first in range(0, len(ids), IDS_A_ROUND):
        sizes = used[first:first + IDS_A_ROUND].astype(np.int64)
        starts = at + np.cumsum(sizes) - sizes
        # Each code lies within two words of 32 bits.  No two codes share a bit, so sums put them together.
        codes_in_place = codes[ids[first:first + IDS_A_ROUND]] << (64 - (starts & 31) - sizes).astype(np.uint64)
        word = (starts >> 5) - (at >> 5)
        count = int(word[-1]) + 2
        filled = np.bincount(word, codes_in_place >> np.uint64(32), count) + np.bincount(word + 1, codes_in_place & np.uint64(0xFFFFFFFF), count)
        words[at >> 5:(at >> 5) + count] |= filled.astype(np.uint32)
        at = int(starts[-1] + sizes[-1])
    blocks = np.add.reduceat(used, np.arange(0, len(ids), BLOCK_TOKENS), dtype=np.int64) if len(ids) else np.zeros(0, np.int64)
    return words.astype(">u4").tobytes()[:-(-total // 8)], np.cumsum(blocks) - blocks


def unpacked(data: bytes, starts: np.ndarray, lengths: np.ndarray, count: int) -> np.ndarray:
    """The ids that packed_bits has coded; one table lookup gives a token of every block."""
    longest = int(lengths.max(initial=1))
    codes, used = canonical_codes(lengths), np.flatnonzero(lengths)
    order = used[np.lexsort((used, lengths[used]))]
    spans = np.int64(1) << (longest - lengths[order].astype(np.int64))
    table = np.zeros(1 << longest, np.int64)
    table[:spans.sum()] = np.repeat(order, spans)
    assert not len(order) or codes[order[0]] == 0
    raw = np.frombuffer(data + b"\0" * 8, np.uint8).astype(np.uint32)
    words = (raw[:-3] << 24) | (raw[1:-2] << 16) | (raw[2:-1] << 8) | raw[3:]
    ids, at = np.zeros((len(starts), BLOCK_TOKENS), np.uint32), starts.copy()
    last = len(words) - 1
    for i in range(min(BLOCK_TOKENS, count)):
        window = (words[np.minimum(at >> 3, last)] << (at & 7).astype(np.uint32)) >> np.uint32(32 - longest)
        found = table[window]
        ids[:, i] = found
        at += lengths[found]
    return ids.reshape(-1)[:count]


def file_bytes(doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray, start: int, lengths: np.ndarray) -> bytes:
    bits, starts = packed_bits(ids, lengths)
    symbols = zlib.compress(lengths.astype(np.uint8).tobytes())
    header = json.dumps({"documents": len(doc_ids), "tokens": len(ids), "before": start, "block": BLOCK_TOKENS,
                         "blocks": len(starts), "symbols": len(symbols)}).encode()
    return b"".join([MAGIC, np.int64(len(header)).tobytes(), header, doc_ids.astype("<i8").tobytes(),
                     counts.astype("<i8").tobytes(), starts.astype("<i8").tobytes(), symbols, bits])


def parsed(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Document ids, tokens per document, ids, and tokens of all documents before the file."""
    if data[:8] != MAGIC:
        raise ValueError("not a token file")
    at = 16 + int(np.frombuffer(data, "<i8", 1, 8)[0])
    header = json.loads(data[16:at])
    arrays = []
    for count in (header["documents"], header["documents"], header["blocks"]):
        arrays.append(np.frombuffer(data, "<i8", count, at))
        at += 8 * count
    lengths = np.frombuffer(zlib.decompress(data[at:at + header["symbols"]]), np.uint8)
    ids = unpacked(data[at + header["symbols"]:], arrays[2], lengths, header["tokens"])
    return arrays[0], arrays[1], ids, header["before"]


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, id_column: str = "doc_id", text: str = "text",
                      text_bytes: int = FILE_TEXT_BYTES) -> DataFrame:
    """Encode texts, end each with end_id, and write them in ascending order of id; returns each file's address.

    A null text counts as empty.  Rows may repeat.  Rows without an id come first.
    """
    spark = docs.sparkSession
    bounds = common.id_bounds(docs, id_column, common.blocks(docs, text, text_bytes))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(tokenizer_file)
        for batch in common.by_bytes(batches, "text", BATCH_BYTES):
            doc_ids = batch.column(0).to_numpy()
            ids, ends = model.ids(common.texts_of(batch, "text"))
            ids = np.insert(ids, ends, end_id)
            ends = ends + np.arange(1, len(ends) + 1)
            wide = bool((ids > 0xFFFF).any())
            columns = [np.searchsorted(bounds, doc_ids, "right").astype(np.int32), doc_ids, np.diff(ends, prepend=0)]
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, columns), common.binaries(ids.astype(np.uint32 if wide else np.uint16), ends)],
                names=["part", "doc_id", "n", "ids"])

    rows = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col(text).alias("text"))
    coded = common.saved(rows.mapInArrow(encode, "part int, doc_id long, n long, ids binary"), "token-ids")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(_ids(batch)[0])
            total = np.pad(total, (0, max(0, len(found) - len(total))))
            total[:len(found)] += found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "times"])

    # One row per id of the vocabulary, and one per file.
    times = coded.select("n", "ids").mapInArrow(count, "id long, times long").groupBy("id").agg(F.sum("times").alias("times")).toPandas()
    totals = coded.groupBy("part").agg(F.sum("n").alias("n")).toPandas().sort_values("part")
    counts = np.zeros(int(times["id"].max()) + 1 if len(times) else 1, np.int64)
    counts[times["id"]] = times["times"]
    lengths = code_lengths(counts, max(LONGEST_CODE, int(len(times)).bit_length()))
    before = dict(zip(totals["part"].tolist(), (totals["n"].cumsum() - totals["n"]).tolist()))
    folder = f"{new_work_dir(spark, 'tokens')}/files"

    def write(rows: pa.Table) -> pa.Table:
        # The worker may still hold the words that it has encoded.
        forget_encoders()
        rows = rows.sort_by("doc_id").combine_chunks()
        part, batch = rows.column("part")[0].as_py(), rows.to_batches()[0]
        ids, sizes = _ids(batch)
        data = file_bytes(rows.column("doc_id").to_numpy(), sizes, ids, before[part], lengths)
        return pa.table({"address": [common.write_file(folder, f"tokens-{part:06d}", data)]})

    return common.saved(coded.groupBy("part").applyInArrow(write, "address string"), "token-files")


def _ids(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a batch with columns n and ids, and the number of each row's."""
    counts = batch.column(batch.schema.get_field_index("n")).to_numpy()
    values = batch.column(batch.schema.get_field_index("ids")).to_pylist()
    if all(len(v) == 2 * n for v, n in zip(values, counts)):
        return np.frombuffer(b"".join(values), np.uint16), counts
    parts = [np.frombuffer(v, np.uint16 if len(v) == 2 * n else np.uint32) for v, n in zip(values, counts)]
    return np.concatenate(parts, dtype=np.uint32), counts


def read_token_files(files: DataFrame) -> DataFrame:
    """(doc_id, start, token_ids) of every document in the files: start counts the ids of all documents
    before it, token_ids are little-endian 32-bit integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for address in batch.column(0).to_pylist():
                with common.open_file(address) as file:
                    doc_ids, counts, ids, before = parsed(file.read())
                ends = np.cumsum(counts)
                rows = pa.RecordBatch.from_arrays([pa.array(doc_ids), pa.array(before + ends - counts), common.binaries(ids, ends)],
                                                  names=["doc_id", "start", "token_ids"])
                for at in range(0, len(doc_ids), 4096):
                    yield rows.slice(at, 4096)

    read = common.spread(files.select("address")).mapInArrow(run, "doc_id long, start long, token_ids binary")
    return read.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents written to token files, each ended by id 1, and read back: place, length and checksum."""
    docs = common.table(spark, data_dir, "documents")
    files = write_token_files(docs, common.tokenizer_path("word_bpe_49k.json"), end_id=1)
    return read_token_files(files).select("doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                                          F.crc32("token_ids").alias("ids_crc32"))
