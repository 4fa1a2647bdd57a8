"""Helpers shared by the corpus operators: Arrow batches, saved tables and shared files."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ringlake.session import new_work_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """df written once to the shared work folder and read back, which cuts its lineage."""
    path = f"{new_work_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, name: str) -> DataFrame:
    """df with a number of its own for each row.  It is written once, so every later read sees the same numbers."""
    return saved(df.withColumn(name, F.monotonically_increasing_id()), "numbered-rows")


def with_fields(schema: T.StructType, fields: str, drop: Iterable[str] = ()) -> T.StructType:
    """schema without the dropped columns, followed by fields; a column of the same name is replaced."""
    added = T.StructType.fromDDL(fields)
    gone = {name.lower() for name in (*added.names, *drop)}
    return T.StructType([f for f in schema if f.name.lower() not in gone] + list(added))


def with_columns(rows: pa.Table | pa.RecordBatch, names: list[str], columns: dict) -> pa.RecordBatch | pa.Table:
    """rows with columns added, in the order of names."""
    kept = {n: rows.column(i) for i, n in enumerate(rows.schema.names)}
    arrays = [columns[n] if n in columns else kept[n] for n in names]
    return type(rows).from_arrays(arrays, names=names)


def texts_of(rows: pa.Table | pa.RecordBatch, name: str) -> list[str]:
    """The texts of a column; null counts as empty."""
    return rows.column(rows.schema.get_field_index(name)).fill_null("").to_pylist()


def by_bytes(batches: Iterable[pa.RecordBatch], name: str, most: int) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each part's texts hold about `most` bytes; a longer text stands alone."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(batch.schema.get_field_index(name))).fill_null(0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < len(ends):
            before = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(at, end - at)
            at = end


def binaries(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A binary column: value i is the bytes of data[ends[i-1]:ends[i]]."""
    width = data.dtype.itemsize
    offsets = np.concatenate(([0], ends)).astype(np.int64) * width
    values = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [
        None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(np.ascontiguousarray(data).tobytes())])
    return values.cast(pa.binary())


def gathered(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions starts[i], starts[i]+1, ... of runs with the given lengths, one run after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


def blocks(df: DataFrame, column: str, most: int) -> int:
    """How many parts of about `most` bytes a text column makes."""
    size = df.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return max(1, -(-size // most))


def spread(work: DataFrame, most: int = 20_000) -> DataFrame:
    """Small rows that each stand for much work, dealt over tasks that adaptive execution does not merge."""
    return work.repartition(max(1, min(work.count(), most)))


def id_bounds(df: DataFrame, column: str, parts: int) -> np.ndarray:
    """Ascending ids that cut df into about equal ranges: range i holds ids from bounds[i-1] up to bounds[i]."""
    if parts < 2:
        return np.empty(0, np.int64)
    cuts = df.approxQuantile(column, [i / parts for i in range(1, parts)], 0.2 / parts)
    return np.unique(np.asarray(cuts, dtype=np.float64).astype(np.int64))


def write_file(folder: str, name: str, data: bytes) -> str:
    """Write one file to a folder that all executors share and return its address.

    Each attempt of a task writes a name of its own, so a repeated attempt never
    overwrites a file that another one has reported.
    """
    fs, path = pyarrow.fs.FileSystem.from_uri(folder)
    fs.create_dir(path, recursive=True)
    own = f"{name}-{uuid.uuid4().hex[:12]}"
    with fs.open_output_stream(f"{path}/{own}", compression=None) as out:
        out.write(data)
    return f"{folder}/{own}"


def open_file(address: str) -> pyarrow.fs.FileSystem:
    fs, path = pyarrow.fs.FileSystem.from_uri(address)
    return fs.open_input_file(path)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
