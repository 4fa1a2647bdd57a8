"""A keyed log kept in files, read as a stream by offset.

The log is a folder with one subfolder per log partition; its Parquet files
hold ranges of offsets.  A stream over it remembers the next offset of each
partition, not file names: files may be rewritten, merged or expire between two
runs, and reading carries on with the first record at or after that offset.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from ringlake.contract import LOG_SCHEMA

TASK_BYTES = 64 << 20
BATCH_ROWS = 8192
ARROW_SCHEMA = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("partition", pa.int32()),
                          ("offset", pa.int64()), ("log_time", pa.timestamp("us", "UTC"))])


@dataclass(frozen=True)
class Piece:
    """One row group of a file and the offsets it holds."""

    path: str
    group: int
    partition: int
    first: int
    last: int
    size: int


@dataclass
class Share(InputPartition):
    """What one task reads: pieces, each with the offsets wanted from it (the end excluded)."""

    pieces: list[tuple[Piece, int, int]]


def store_log(records: DataFrame, path: str) -> None:
    """Append records to a stored log; each file holds a range of one partition's offsets."""
    ordered = records.select(*LOG_SCHEMA.names).repartitionByRange("partition", "offset")
    ordered.sortWithinPartitions("partition", "offset").write.mode("append").partitionBy("partition").parquet(path)


class StoredLogReader(DataSourceStreamReader):
    """Offsets are {partition: next offset}; a partition without one is read from its oldest record."""

    def __init__(self, path: str, starting: dict[str, int]):
        self.path, self.starting = path, starting
        self.known: dict[str, list[Piece]] = {}

    def _pieces(self) -> list[Piece]:
        """The row groups of all files.  Files never change, so only new ones are opened, and only their footers."""
        fs, root = pyarrow.fs.FileSystem.from_uri(self.path)
        files = fs.get_file_info(pyarrow.fs.FileSelector(root, recursive=True, allow_not_found=True))
        paths = [f.path for f in files if f.is_file and f.path.endswith(".parquet") and not f.base_name.startswith(("_", "."))
                 and "/_temporary/" not in f.path]
        self.known = {p: self.known[p] if p in self.known else self._groups(fs, p) for p in paths}
        return [piece for pieces in self.known.values() for piece in pieces]

    def _groups(self, fs: pyarrow.fs.FileSystem, path: str) -> list[Piece]:
        partition = int(path.rsplit("/", 2)[-2].removeprefix("partition="))
        with fs.open_input_file(path) as source:
            footer = pq.read_metadata(source)
        column = footer.schema.names.index("offset")
        groups = [footer.row_group(i) for i in range(footer.num_row_groups)]
        return [Piece(path, i, partition, g.column(column).statistics.min, g.column(column).statistics.max, g.total_byte_size)
                for i, g in enumerate(groups) if g.num_rows]

    def initialOffset(self) -> dict:
        return self.starting

    def latestOffset(self) -> dict:
        latest = dict(self.starting)
        for piece in self._pieces():
            name = str(piece.partition)
            latest[name] = max(latest.get(name, 0), piece.last + 1)
        return latest

    def partitions(self, start: dict, end: dict) -> list[Share]:
        shares, size = [], TASK_BYTES
        for piece in self._pieces():
            name = str(piece.partition)
            first, stop = start.get(name, 0), end.get(name, 0)
            if piece.last < first or piece.first >= stop:
                continue
            if size + piece.size > TASK_BYTES:
                shares.append(Share([]))
                size = 0
            shares[-1].pieces.append((piece, first, stop))
            size += piece.size
        return shares

    def read(self, partition: Share) -> Iterator[pa.RecordBatch]:
        fs, _ = pyarrow.fs.FileSystem.from_uri(self.path)
        for piece, first, stop in partition.pieces:
            with fs.open_input_file(piece.path) as source:
                columns = [n for n in ARROW_SCHEMA.names if n != "partition"]
                for rows in pq.ParquetFile(source).iter_batches(BATCH_ROWS, row_groups=[piece.group], columns=columns):
                    offsets = rows.column("offset")
                    rows = rows.filter(pc.and_(pc.greater_equal(offsets, first), pc.less(offsets, stop)))
                    number = pa.repeat(pa.scalar(piece.partition, pa.int32()), rows.num_rows)
                    yield pa.RecordBatch.from_arrays(
                        [number if f.name == "partition" else rows.column(f.name).cast(f.type, safe=False) for f in ARROW_SCHEMA],
                        schema=ARROW_SCHEMA)


class StoredLog(DataSource):
    """Options: path, and startingOffsets as JSON, such as {"0": 1200}, for the first run of a checkpoint."""

    @classmethod
    def name(cls) -> str:
        return "stored_log"

    def schema(self) -> StructType:
        return LOG_SCHEMA

    def streamReader(self, schema: StructType) -> StoredLogReader:
        return StoredLogReader(self.options["path"], json.loads(self.options.get("startingOffsets", "{}")))


def read_stored_log(spark: SparkSession, path: str, starting: dict[int, int] | None = None) -> DataFrame:
    """The stored log as a stream.

    Without a checkpoint, a partition starts at its offset in `starting`, else
    at its oldest record.  With one, it goes on at the next offset, or at the
    oldest record left if that one has expired.
    """
    spark.dataSource.register(StoredLog)
    offsets = json.dumps({str(p): o for p, o in (starting or {}).items()})
    return spark.readStream.format("stored_log").option("startingOffsets", offsets).load(path)
