"""A clustered table keeps its rows, and lookups of either column read few of its files."""

import tempfile
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq

from ringlake.operators.clustered import cluster_table, curve_cells, cut_points, lookup_files
from ringlake.plans import batch


def _fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"


def test_curve_visits_every_cell_once_in_single_steps():
    cells = curve_cells(4)
    assert set(cells) == {(x, y) for x in range(16) for y in range(16)} and len(cells) == 256
    assert all(abs(a - c) + abs(b - d) == 1 for (a, b), (c, d) in zip(cells, cells[1:]))


def test_cut_points_follow_row_counts(spark):
    rows = spark.createDataFrame([(v,) for v in [None] * 5 + ["a", "b"] * 10 + ["hot"] * 60 + ["x", "y"] * 10], "v string")
    assert cut_points(rows, "v", 5) == ["a", "hot", "x"]
    assert cut_points(rows.where("v is null"), "v", 5) == []


def test_rows_survive_and_file_counts_equal_the_files(spark):
    rows = [(f"p{i % 37:02}" if i % 3 else "hot", i % 11 if i % 7 else None, "same") for i in range(3000)]
    table = spark.createDataFrame(rows + rows[:50] + [(None, None, None)], "player string, day int, note string")
    path = _fresh()
    written = cluster_table(table, path, "player", "day", 9)
    assert Counter(map(tuple, written.collect())) == Counter(map(tuple, table.collect()))
    files = [pq.read_table(f).to_pydict() for f in Path(path).glob("*.parquet")]
    assert 1 < len(files) <= 9
    got = {(r.lookup, r.value): (r.rows, r.files) for r in lookup_files(written, {"player": "player", "note": "note"}).collect()}
    want = {}
    for column in ("player", "note"):
        held = [[v for v in f[column] if v is not None] for f in files]
        for value, n in Counter(v for values in held for v in values).items():
            want[column, value] = (n, sum(bool(h) and min(h) <= value <= max(h) for h in held))
    assert got == want


def test_lookups_of_events_skip_most_files(spark, sf001):
    found = batch.cluster_event_table(spark, sf001).collect()
    for lookup in ("player", "day"):
        files = [r.files for r in found if r.lookup == lookup]
        assert min(files) >= 1 and sum(files) / len(files) <= 8
    assert sum(r.rows for r in found if r.lookup == "player") == spark.read.parquet(f"{sf001}/game_events.parquet").count()


def test_empty_table(spark):
    written = cluster_table(spark.createDataFrame([], "player string, day int"), _fresh(), "player", "day", 4)
    assert lookup_files(written, {"player": "player", "day": "day"}).collect() == []
