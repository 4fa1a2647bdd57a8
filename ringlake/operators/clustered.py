"""A table laid out so that looking up one value of either of two columns reads few files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Each column is cut into 2 ** CURVE_BITS ranges of about equal row counts.
CURVE_BITS = 4


def curve_cells(bits: int) -> list[tuple[int, int]]:
    """The cells of a square with 2 ** bits cells a side, in the order of a Hilbert curve: neighbours on it share an edge."""
    if bits == 0:
        return [(0, 0)]
    half, inner = 1 << (bits - 1), curve_cells(bits - 1)
    return ([(y, x) for x, y in inner] + [(x, y + half) for x, y in inner] + [(x + half, y + half) for x, y in inner]
            + [(2 * half - 1 - y, half - 1 - x) for x, y in inner])


def cut_points(df: DataFrame, column: str, ranges: int) -> list:
    """Ascending smallest values of at most `ranges` ranges of a column that hold about equal numbers of rows.

    Rows are counted per value first, so a value that most rows share weighs
    as much as it should without meeting in one task.  Nulls are left out.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    counts = counts.repartitionByRange("value").withColumn("slice", F.spark_partition_id()).checkpoint(eager=True)
    every = Window.orderBy("slice")
    slices = counts.groupBy("slice").agg(F.sum("rows").alias("size")).select(
        "slice", (F.sum("size").over(every) - F.col("size")).alias("before"),
        F.sum("size").over(every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("total"))
    inside = F.sum("rows").over(Window.partitionBy("slice").orderBy("value")) - F.col("rows")
    placed = counts.withColumn("inside", inside).join(slices, "slice")
    number = F.floor((F.col("before") + F.col("inside")) * ranges / F.col("total"))
    return sorted(r.value for r in placed.groupBy(number).agg(F.min("value").alias("value")).collect())


def _range_number(column: str, cuts: list) -> Column:
    """Number of the range a value lies in; null lies in the first."""
    return sum(((F.col(column) >= F.lit(cut)).cast("int") for cut in cuts[1:]), F.lit(0))


def cluster_table(rows: DataFrame, path: str, first: str, second: str, n_files: int) -> DataFrame:
    """Write rows to a new table of at most n_files files, ordered along a curve over both columns.

    Every file then holds a small rectangle of values, so the files' smallest
    and largest values rule most files out for a lookup of either column.
    Rows of one cell are ordered by `first`, then by a hash of the row: a hot
    value is spread over several files.  All rows stay as they are, repeats and
    nulls included.
    """
    side = 1 << CURVE_BITS
    order = {x * side + y: place for place, (x, y) in enumerate(curve_cells(CURVE_BITS))}
    x, y = (F.coalesce(_range_number(c, cut_points(rows, c, side)), F.lit(0)) for c in (first, second))
    placed = rows.withColumn("_place", F.get(F.lit([order[cell] for cell in range(side * side)]), x * side + y))
    spread = placed.repartitionByRange(n_files, "_place", first, F.xxhash64(*rows.columns))
    spread.sortWithinPartitions("_place", first).drop("_place").write.mode("errorifexists").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def lookup_files(table: DataFrame, lookups: dict[str, str]) -> DataFrame:
    """For each value of the given columns: its rows, and the files whose smallest and largest value enclose it.

    `lookups` maps the name of a lookup to its column.  A row per file reaches
    the driver, so the table should have been written with a set number of
    files.  Nulls are not looked up.  Columns: lookup, value, rows, files.
    """
    bounds = [f(F.col(c).cast("string")).alias(f"{f.__name__}_{name}") for name, c in lookups.items() for f in (F.min, F.max)]
    files = table.groupBy(F.col("_metadata.file_path")).agg(*bounds).collect()
    found = None
    for name, column in lookups.items():
        ranges = [F.struct(F.lit(r[f"min_{name}"]).alias("least"), F.lit(r[f"max_{name}"]).alias("most"))
                  for r in files if r[f"min_{name}"] is not None]
        enclosing = F.filter(F.array(*ranges).cast("array<struct<least:string,most:string>>"),
                             lambda r: F.col("value").between(r["least"], r["most"]))
        values = (table.where(F.col(column).isNotNull()).groupBy(F.col(column).cast("string").alias("value"))
                  .agg(F.count(F.lit(1)).alias("rows"))
                  .select(F.lit(name).alias("lookup"), "value", "rows", F.size(enclosing).cast("long").alias("files")))
        found = values if found is None else found.unionByName(values)
    return found
