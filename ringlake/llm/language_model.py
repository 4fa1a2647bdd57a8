"""Language-model scoring: log probabilities of whole texts by self-attention and by word counts of the corpus.

Texts count as words, A-Z in lower case, followed by one end.

1. Each task writes its texts to files, block by block, as numbers of words and
   the subwords of each distinct word, and hands on how often each word occurs.
2. Spark adds up the counts of all words over all texts to learn from, and
   brings them back to the blocks that hold the words.
3. The attention model (see `attention`) reads a word as one id, that of its last
   subword: a word that is a subword of its own has its own id, others share the
   id of their ending.  It first learns from windows of a few blocks in one task.
   Then every task carries on with its share of the windows of all blocks, and
   the results are averaged.
4. An id's probability in its context, times the word's share of all words with
   that id, is the word's probability.  Words that were never counted get theirs
   from their subwords (see `Spelling`).  The result is mixed with the word's
   share of all words counted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringlake.llm import attention, common
from ringlake.llm.attention import BATCH_WINDOWS, GROUP, Learner, Weights, Windows
from ringlake.llm.byte_pairs import read_ranks
from ringlake.session import new_work_dir

# The tokenizer's first ranks are a vocabulary of their own.
RANKS = 2048
BLOCK_BYTES = 24 << 20
BATCH_BYTES = 1 << 20
# Words that are scored at a time.
PART_WORDS = 1 << 19
COUNT_SHARE = 0.25
SMOOTHING = 0.1
# Taken off each word's count in favour of words never counted.
DISCOUNT = 0.75
# How many words a subword's general frequency counts for beside the pairs it was seen in.
PAIR_WEIGHT = 20
# Stands for the end of a text among the words; no word holds white space.
TEXT_END = b"\n"

FIRST_BLOCKS = 16
FIRST_STEPS = 1000
FIRST_RATE = 0.02
LATER_RATE = 0.001
LEARNED_WINDOWS = 64


class Subwords:
    """The first ranks of a byte-level vocabulary, numbered for the attention model.

    Id 0 ends a text.  Subwords that begin a word follow, then, from a new group on, all others.
    """

    def __init__(self, rank_file: str, most: int = RANKS):
        ranks = {piece: rank for piece, rank in read_ranks(rank_file).items() if rank < most}
        starts = sorted(rank for piece, rank in ranks.items() if piece[:1] == b" ")
        others = sorted(rank for piece, rank in ranks.items() if piece[:1] != b" ")
        self.first_groups = -(-(len(starts) + 1) // GROUP)
        self.groups = self.first_groups + -(-len(others) // GROUP)
        self.numbers = np.zeros(most, np.uint16)
        self.numbers[starts] = np.arange(1, len(starts) + 1)
        self.numbers[others] = self.first_groups * GROUP + np.arange(len(others))
        self._encoding = tiktoken.Encoding("subwords", pat_str=" [^ ]+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The id of each word, the subwords of all words, and how many each has."""
        subwords, lengths = self.spell(words)
        return subwords[np.cumsum(lengths) - 1], subwords, lengths

    def spell(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The subwords of all words, and how many each has."""
        ids = self.numbers[self._encoding.encode_ordinary((b" " + b" ".join(words)).decode())] if words else self.numbers[:0]
        starts = np.flatnonzero(ids < self.first_groups * GROUP)
        return ids, np.diff(starts, append=len(ids))


class Spelling:
    """What share each word has of all words with its id, by counts and, for words never counted, by subwords.

    A word is spelled from its end: each subword depends on the one after it, and
    one that begins a word completes it.
    """

    def __init__(self, pairs: np.ndarray, times: np.ndarray, distinct: np.ndarray):
        """pairs[a, b]: in how many distinct words a stands before b; times, distinct: all and distinct words of each id."""
        before = pairs.sum(axis=1, dtype=np.float64) + SMOOTHING
        general = (before / before.sum() * PAIR_WEIGHT).astype(np.float32)
        self.pairs = np.log((pairs + general[:, None]) / (pairs.sum(axis=0, dtype=np.float32) + np.float32(PAIR_WEIGHT)))
        self.times, self.distinct = times, distinct

    def shares(self, counts: np.ndarray, subwords: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Natural logarithm of each word's share of its id."""
        last = np.cumsum(lengths) - 1
        spelled = np.append(self.pairs[subwords[:-1], subwords[1:]], 0).astype(np.float64)
        spelled[last] = 0
        times, distinct = self.times[subwords[last]], self.distinct[subwords[last]]
        with np.errstate(divide="ignore"):
            counted = np.log(np.where(times > 0, np.maximum(counts - DISCOUNT, 0), 0) / np.maximum(times, 1))
            rest = np.log(np.where(times > 0, DISCOUNT * distinct / np.maximum(times, 1), 1))
        return np.logaddexp(counted, rest + np.add.reduceat(spelled, last - lengths + 1))


def learn_spelling(known: DataFrame, subwords: Subwords) -> Spelling:
    """The spelling of all words counted, given as (word, count)."""
    size = subwords.groups * GROUP
    shared = known.sparkSession.sparkContext.broadcast(subwords)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The pairs of subwords, then all words of each id, then the distinct ones.
        total = np.zeros(size * (size + 2), np.int64)
        for batch in batches:
            ids, found, lengths = shared.value.encode(batch.column(0).to_pylist())
            inner = np.ones(len(found), bool)
            inner[np.cumsum(lengths) - 1] = False
            at = np.flatnonzero(inner)
            np.add.at(total, found[at].astype(np.int64) * size + found[at + 1], 1)
            np.add.at(total, size * size + ids.astype(np.int64), batch.column(1).to_numpy())
            np.add.at(total, size * (size + 1) + ids.astype(np.int64), 1)
        used = np.flatnonzero(total)
        for at in range(0, len(used), 1 << 16):
            part = used[at:at + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(total[part])], names=["place", "times"])

    # At most one row per pair of subwords, however many words there are.
    found = (known.where(F.col("word") != F.lit(TEXT_END)).select("word", "count").mapInArrow(run, "place long, times long")
             .groupBy("place").agg(F.sum("times").alias("times")).toArrow())
    total = np.zeros(size * (size + 2), np.float32)
    total[found["place"].to_numpy()] = found["times"].to_numpy()
    return Spelling(total[:size * size].reshape(size, size), *total[size * size:].reshape(2, size).astype(np.float64))


def words_of(text: str) -> list[bytes]:
    return text.encode().lower().split()


class _Numbers(dict):
    """Words in order of appearance; number 0 is the end of a text."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self) + 1
        return number


def _write_blocks(docs: DataFrame, text: str, learned: str, subwords: Subwords, block_bytes: int) -> DataFrame:
    """Write blocks of encoded texts; returns (block, place, word, times) of their distinct words.

    The row of a block's end has the block's address as well.
    """
    folder = f"{new_work_dir(docs.sparkSession, 'encoded-texts')}/blocks"
    shared = docs.sparkSession.sparkContext.broadcast(subwords)

    def rows_of(number: int, rows: list, numbers: _Numbers, refs: list, sizes: list, keep: list) -> Iterator[pa.RecordBatch]:
        words, all_refs, ends = list(numbers), np.concatenate(refs), np.cumsum(np.concatenate(sizes))
        known = np.concatenate(keep)
        times = np.bincount(all_refs, np.repeat(known, np.diff(ends, prepend=0)), len(words) + 1).astype(np.int64)
        ids, lengths = shared.value.spell(words)
        table = pa.Table.from_batches(rows).drop_columns([text]).replace_schema_metadata({})
        arrays = [all_refs, ends, known, np.append(np.uint16(0), ids), np.append(1, lengths).astype(np.int32)]
        address = common.write_file(folder, f"block-{number}", _packed(table, arrays))
        for at in range(0, len(times), 1 << 16):
            part = slice(at, min(at + (1 << 16), len(times)))
            n = part.stop - at
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(n, number)), pa.array(np.arange(at, part.stop, dtype=np.int32)),
                pa.array(([TEXT_END] + words[:part.stop - 1]) if at == 0 else words[at - 1:part.stop - 1], pa.binary()),
                pa.array(times[part]), pa.array([address if at == 0 and i == 0 else None for i in range(n)], pa.string())],
                names=["block", "place", "word", "times", "address"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        rows, numbers, refs, sizes, keep, size = [], _Numbers(), [], [], [], 0
        for batch in common.by_bytes(batches, text, BATCH_BYTES):
            found = [words_of(t) for t in common.texts_of(batch, text)]
            sizes.append(np.fromiter(map(len, found), np.int64, len(found)) + 1)
            refs += [np.fromiter((*map(numbers.__getitem__, words), 0), np.int32, len(words) + 1) for words in found]
            keep.append(batch.column(batch.schema.names.index(learned)).to_numpy(zero_copy_only=False).astype(bool))
            rows.append(batch)
            size += sum(map(len, found)) * 8
            if size >= block_bytes:
                yield from rows_of(number, rows, numbers, refs, sizes, keep)
                number += 1
                rows, numbers, refs, sizes, keep, size = [], _Numbers(), [], [], [], 0
        if rows:
            yield from rows_of(number, rows, numbers, refs, sizes, keep)

    return docs.mapInArrow(run, "block long, place int, word binary, times long, address string")


def _packed(table: pa.Table, arrays: list[np.ndarray]) -> bytes:
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, table.schema) as stream:
        stream.write_table(table)
    for array in arrays:
        pa.ipc.write_tensor(pa.Tensor.from_numpy(np.ascontiguousarray(array)), out)
    return out.getvalue().to_pybytes()


class Block:
    """A file of encoded texts: their other columns, the words of each, and the subwords of each distinct word."""

    def __init__(self, address: str):
        with common.open_file(address) as file:
            source = pa.BufferReader(file.read())
        self.rows = pa.ipc.open_stream(source).read_all()
        self.words, self.ends, self.learned, self.subwords, self.lengths = (pa.ipc.read_tensor(source).to_numpy() for _ in range(5))
        self.ids = self.subwords[np.cumsum(self.lengths) - 1].astype(np.int32)

    def texts(self, chosen: slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of some texts: their words with the ends, the id of each, and where each text ends."""
        bounds = np.concatenate(([0], self.ends))[chosen.start:chosen.stop + 1]
        words = self.words[bounds[0]:bounds[-1]]
        return words, self.ids[words], bounds[1:] - bounds[0]

    def parts(self, most: int = PART_WORDS) -> Iterator[slice]:
        """Texts in parts of about `most` words."""
        ends, at = self.ends, 0
        while at < len(ends):
            end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + most, "right")))
            yield slice(at, end)
            at = end

    def windows(self, step: int = 1) -> Iterator[Windows]:
        """The windows of the texts to learn from, or one in `step` of them, each with the window before it."""
        offset = 0
        for part in self.parts():
            _, ids, ends = self.texts(part)
            windows = attention.windows_of(ids, ends)
            usable = self.learned[part][windows.text]
            places = np.arange(len(usable)) + offset
            offset += len(usable)
            # Windows are taken in pairs, so that the second has the first as context.
            chosen = np.flatnonzero(usable & (places % (2 * step) < 2))
            if len(chosen):
                yield windows.part(chosen)


def _batches(windows: Windows, size: int) -> list[Windows]:
    return [windows.part(slice(at, at + size)) for at in range(0, len(windows.text), size)]


def _joined(parts: list[Windows]) -> Windows:
    """Windows of several parts; texts of different parts stay apart."""
    shift = np.cumsum([0, *(int(p.text[-1]) + 1 for p in parts)])
    moved = [p._replace(text=p.text + s) for p, s in zip(parts, shift)]
    return Windows(*(np.concatenate(columns) for columns in zip(*moved)))


def _first_weights(files: DataFrame, groups: int, steps: int) -> Weights:
    """What one task learns from windows of at most FIRST_BLOCKS blocks, in a fixed number of steps."""
    names = list(attention.new_weights(1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        addresses = [a for batch in batches for a in batch.column(0).to_pylist()]
        parts = [w for a in addresses for w in Block(a).windows(max(1, len(addresses)))]
        learner, draw = Learner(attention.new_weights(groups), FIRST_RATE), np.random.default_rng(5)
        ready = _batches(_joined(parts), LEARNED_WINDOWS) if parts else []
        order = np.concatenate([draw.permutation(len(ready)) for _ in range(1 + steps // len(ready))]) if ready else []
        for i, at in enumerate(order[:steps]):
            learner.step(ready[at], min(1.0, (i + 1) / 30) * (1 - 0.95 * i / steps))
        yield pa.RecordBatch.from_pydict({name: pa.array([learner.weights[name].tobytes()], pa.binary()) for name in names})

    chosen = files.orderBy(F.xxhash64("block")).limit(FIRST_BLOCKS).select("address").repartition(1)
    learned = chosen.mapInArrow(run, ", ".join(f"{name} binary" for name in names)).first()
    fresh = attention.new_weights(groups)
    return {n: np.frombuffer(learned[n], np.float32).reshape(fresh[n].shape) if learned else fresh[n] for n in names}


def train(files: DataFrame, groups: int, steps: int = FIRST_STEPS) -> Weights:
    """Weights learned from every window of the blocks' texts to learn from.

    One task makes a start on some blocks; from there, all tasks go through all
    windows at once, and their results are averaged.
    """
    first = _first_weights(files, groups, steps)
    names = list(first)
    start = files.sparkSession.sparkContext.broadcast(first)

    def summed(rows: Iterator[tuple[float, np.ndarray]]) -> pa.RecordBatch:
        total, weight = np.zeros(sum(v.size for v in start.value.values())), 0.0
        for n, values in rows:
            total, weight = total + n * values, weight + n
        return pa.RecordBatch.from_pydict({"n": [weight], "values": pa.array([(total / max(weight, 1)).astype(np.float32).tobytes()], pa.binary())})

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner = Learner(start.value, LATER_RATE)
        for batch in batches:
            for address in batch.column(0).to_pylist():
                for windows in Block(address).windows():
                    for part in _batches(windows, BATCH_WINDOWS):
                        learner.step(part, min(1.0, (learner.steps + 1) / 20))
        yield summed(iter([(float(learner.steps), np.concatenate([learner.weights[n].ravel() for n in names]))]))

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield summed((n, np.frombuffer(v, np.float32)) for b in batches for n, v in zip(*(c.to_pylist() for c in b.columns)))

    # Each task's weights are of a fixed size; they are averaged in two steps, the last one of at most 32 rows.
    learned = common.spread(files.select("address")).mapInArrow(learn, "n double, values binary")
    found = learned.repartition(32).mapInArrow(average, "n double, values binary").where("n > 0").collect()
    weight = sum(r["n"] for r in found)
    if not weight:
        return first
    flat = sum(r["n"] / weight * np.frombuffer(r["values"], np.float32) for r in found).astype(np.float32)
    cuts = np.cumsum([first[n].size for n in names])[:-1]
    return {n: part.reshape(first[n].shape) for n, part in zip(names, np.split(flat, cuts))}


def id_scores(ids: np.ndarray, ends: np.ndarray, weights: Weights, first_groups: int) -> np.ndarray:
    """Natural logarithm of the probability of each word's id in its context."""
    windows = attention.windows_of(ids, ends)
    return np.concatenate([attention.log_probabilities(weights, part, first_groups)[0] for part in _batches(windows, BATCH_WINDOWS)])


def score(docs: DataFrame, learned: Column, rank_file: str, text: str = "text", steps: int = FIRST_STEPS,
          block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """docs without their text, with n_tokens, n_known, train_tokens, base_score and score.

    A model is learned from the rows where `learned` is true, and all are
    scored.  n_tokens counts a text's words and its end, n_known those that
    occur in what was learned from, train_tokens all that was learned from.
    base_score is the base-10 logarithm of the text's probability by smoothed
    word counts, score that by the language model.

    A null text is empty and has only its end.  Rows may repeat.  Columns pass
    through, but for those with the names of the results, which are replaced.
    """
    spark = docs.sparkSession
    subwords = Subwords(rank_file)
    schema = common.with_fields(docs.schema, "n_tokens long, n_known long, train_tokens long, base_score double, score double", drop=[text])
    marked = docs.withColumn("_learned", F.coalesce(learned, F.lit(False)))
    words = common.saved(_write_blocks(marked, text, "_learned", subwords, block_bytes), "block-words")
    counts = words.where("times > 0").groupBy("word").agg(F.sum("times").alias("count"))
    known = common.saved(counts, "word-counts")
    total, distinct = known.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.lit(1))).first()
    files = common.saved(words.where("address IS NOT NULL").select("block", "address"), "blocks")
    weights = spark.sparkContext.broadcast(train(files, subwords.groups, steps))
    spelling = spark.sparkContext.broadcast(learn_spelling(known, subwords))
    first_groups = subwords.first_groups

    def run(rows: pa.Table) -> pa.Table:
        place = rows["place"].to_numpy()
        count = np.zeros(len(place), np.int64)
        count[place] = rows["count"].fill_null(0).to_numpy()
        block = Block(rows["address"].drop_null()[0].as_py())
        base = np.log10((count + SMOOTHING) / (total + SMOOTHING * (distinct + 1)))
        with np.errstate(divide="ignore"):
            share = np.log(count / max(total, 1)) + math.log(COUNT_SHARE)
        spelled = spelling.value.shares(count, block.subwords, block.lengths) + math.log(1 - COUNT_SHARE)
        found = {name: [] for name in ("n_tokens", "n_known", "base_score", "score")}
        for part in block.parts():
            words, ids, ends = block.texts(part)
            bounds = np.concatenate(([0], block.ends))[part.start:part.stop]
            bounds = bounds - bounds[0]
            in_context = id_scores(ids, ends, weights.value, first_groups) + spelled[words]
            found["n_tokens"].append(np.diff(bounds, append=len(words)))
            found["n_known"].append(np.add.reduceat((count > 0)[words].astype(np.int64), bounds))
            found["base_score"].append(np.add.reduceat(base[words], bounds))
            found["score"].append(np.add.reduceat(np.logaddexp(in_context, share[words]), bounds) / math.log(10))
        columns = {name: pa.array(np.concatenate(parts)) for name, parts in found.items()}
        columns["train_tokens"] = pa.array(np.full(block.rows.num_rows, total))
        return common.with_columns(block.rows.drop_columns(["_learned"]), schema.names, columns)

    counted = words.select("block", "place", "word", "address").join(known, "word", "left").drop("word")
    return counted.repartition(max(1, min(files.count(), 20_000)), "block").groupBy("block").applyInArrow(run, schema)


def held_out(id_column: str = "doc_id") -> Column:
    """A tenth of all ids, never learned from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 10 == 0, F.lit(False))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log probability by a model learned from nine tenths of all documents."""
    docs = common.table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score(docs, ~held_out(), common.tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    return scored.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
