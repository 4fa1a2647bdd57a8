"""Byte-level BPE: encoding by ranked merges, decoding by joining pieces.

Texts are cut into words by the tokenizer's split pattern.  Each task encodes
its texts where they are, and each distinct word once.  The merges of many words
run side by side: in each round, every word joins its leftmost pair of the
lowest rank.  Long words keep their pairs in a heap instead, so that their time
grows little faster than their length.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlake.llm import common
from ringlake.llm.encoders import PieceEncoder

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PART_BYTES = 1 << 20
# Words of up to so many bytes are merged side by side, together with others of about their length.
WIDTHS = (4, 8, 12, 16, 24, 32, 64)
SIDE_BY_SIDE = 1 << 14
NO_RANK = 2**31 - 1


def read_ranks(path: str) -> dict[bytes, int]:
    """Pieces and their ranks from a file of lines "base64 rank"."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


class Merges:
    """The ranked merges of a vocabulary: which two pieces, given by their ranks, join into which."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        joins = {ranks[piece[:i]] << 32 | ranks[piece[i:]]: rank for piece, rank in ranks.items()
                 for i in range(1, len(piece)) if piece[:i] in ranks and piece[i:] in ranks}
        # A last key above all others is what a search for a missing pair may find.
        self.pairs = np.array([*sorted(joins), 2**63 - 1], np.int64)
        self.joined = np.array([*(joins[pair] for pair in self.pairs[:-1].tolist()), NO_RANK], np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ranks of joined pairs; places without a piece hold -1 and join with nothing."""
        pairs = np.where((left < 0) | (right < 0), -1, left << 32 | right)
        at = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[at] == pairs, self.joined[at], NO_RANK)

    def _side_by_side(self, words: list[bytes], width: int) -> list[list[int]]:
        data = np.frombuffer(b"".join(word.ljust(width, b"\0") for word in words), np.uint8).reshape(-1, width)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        pieces = np.full((len(words), width + 1), -1)
        pieces[:, :-1] = np.where(np.arange(width) < sizes[:, None], self.bytes[data], -1)
        done, active = pieces.copy(), np.arange(len(words))
        ranks = self._rank(pieces[:, :-1], pieces[:, 1:])
        while len(active):
            at = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(at)), at]
            more = lowest < NO_RANK
            done[active[~more]] = pieces[~more]
            active, pieces, ranks, at, lowest = active[more], pieces[more], ranks[more], at[more], lowest[more]
            rows, columns = np.arange(len(at)), np.arange(width)
            # What follows the pair moves up by one place.
            pieces[:, :-1] = np.where(columns > at[:, None], pieces[:, 1:], pieces[:, :-1])
            ranks[:, :-1] = np.where(columns[:-1] > at[:, None], ranks[:, 1:], ranks[:, :-1])
            pieces[rows, at] = lowest
            ranks[rows, at] = self._rank(lowest, pieces[rows, at + 1])
            inner = np.flatnonzero(at)
            ranks[inner, at[inner] - 1] = self._rank(pieces[inner, at[inner] - 1], lowest[inner])
        return [row[:n] for row, n in zip(done.tolist(), (done >= 0).sum(axis=1).tolist())]

    def _long(self, word: bytes) -> list[int]:
        pieces = self.bytes[np.frombuffer(word, np.uint8)]
        first = self._rank(pieces[:-1], pieces[1:])
        heap = [(rank, i) for i, rank in enumerate(first.tolist()) if rank < NO_RANK]
        heapq.heapify(heap)
        ranks, pieces = [*first.tolist(), NO_RANK], pieces.tolist()
        ends, before = list(range(1, len(word) + 1)), list(range(-1, len(word)))

        def renew(at: int) -> None:
            """The rank of the pair that starts at a piece; older entries of the heap no longer count."""
            ranks[at] = self.ranks.get(word[at:ends[ends[at]]], NO_RANK) if ends[at] < len(word) else NO_RANK
            if ranks[at] < NO_RANK:
                heapq.heappush(heap, (ranks[at], at))

        while heap:
            rank, at = heapq.heappop(heap)
            if ranks[at] != rank:
                continue
            gone = ends[at]
            pieces[at], pieces[gone], ranks[gone] = rank, -1, NO_RANK
            ends[at] = ends[gone]
            before[ends[at]] = at
            renew(at)
            if before[at] >= 0:
                renew(before[at])
        return [piece for piece in pieces if piece >= 0]

    def encode(self, words: list[str]) -> list[list[int]]:
        """The ids of each word."""
        coded = [word.encode() for word in words]
        found = [[self.ranks[word]] if word in self.ranks else [] for word in coded]
        left = np.array([i for i, ids in enumerate(found) if not ids and coded[i]], np.int64)
        width = np.searchsorted(WIDTHS, np.fromiter((len(coded[i]) for i in left), np.int64, len(left)))
        for i in left[width == len(WIDTHS)].tolist():
            found[i] = self._long(coded[i])
        for w, most in enumerate(WIDTHS):
            alike = left[width == w].tolist()
            for at in range(0, len(alike), SIDE_BY_SIDE):
                part = alike[at:at + SIDE_BY_SIDE]
                for i, ids in zip(part, self._side_by_side([coded[i] for i in part], most)):
                    found[i] = ids
        return found


def encode(docs: DataFrame, rank_file: str, text: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """docs with its text column replaced by token_ids, the text's ids as little-endian 32-bit integers.

    A null or empty text has no ids (an empty value, not null).  Rows may
    repeat; other columns pass through, but for one named token_ids, which is
    replaced.  No special tokens are recognised or added.
    """
    merges = docs.sparkSession.sparkContext.broadcast(Merges(read_ranks(rank_file)))
    schema = common.with_fields(docs.schema, "token_ids binary", drop=[text])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(regex.compile(pattern).findall, merges.value.encode)
        for batch in common.by_bytes(batches, text, PART_BYTES):
            ids, ends = encoder.ids(common.texts_of(batch, text))
            yield common.with_columns(batch, schema.names, {"token_ids": common.binaries(ids, ends)})

    return docs.mapInArrow(run, schema)


def decode(encoded: DataFrame, rank_file: str, ids: str = "token_ids") -> DataFrame:
    """encoded with a column decoded: the bytes that the ids stand for; null ids give null."""
    pieces = {rank: piece for piece, rank in read_ranks(rank_file).items()}
    schema = common.with_fields(encoded.schema, "decoded binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = pieces.__getitem__
        for batch in common.by_bytes(batches, ids, PART_BYTES):
            values = batch.column(batch.schema.get_field_index(ids)).to_pylist()
            texts = [None if v is None else b"".join(map(piece, np.frombuffer(v, np.uint32).tolist())) for v in values]
            yield common.with_columns(batch, schema.names, {"decoded": pa.array(texts, pa.binary())})

    return encoded.mapInArrow(run, schema)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again: token count and the digests of ids and decoded bytes."""
    ranks = common.tokenizer_path("byte_bpe_multi_50k.tiktoken")
    encoded = common.saved(encode(common.table(spark, data_dir, "documents").select("doc_id", "text"), ranks), "token-ids")
    return decode(encoded, ranks).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
