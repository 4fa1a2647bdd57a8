"""Archive lines: classification, loading, reconciliation with the log."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import brute
from ringlake.plans import batch


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def _status(line):
    text = line[:-1] if line.endswith("\r") else line
    if text.strip(" \t\n\r\f\v") == "":
        return "blank", None
    ev = brute.parse_value(text)
    if ev is not None:
        return "kept", ev
    return brute.drop_reason(text), None


def test_bad_lines_and_loaded_events(spark, data):
    lines = spark.read.parquet(f"{data}/archive_lines.parquet").collect()
    want_bad, want_kept = Counter(), Counter()
    for r in lines:
        status, ev = _status(r.line)
        if status == "kept":
            want_kept[(r.drain_id,) + ev] += 1
        else:
            want_bad[(r.drain_id, r.line, status)] += 1
    assert Counter(tuple(r) for r in batch.archive_bad_lines(spark, data).collect()) == want_bad
    assert Counter(tuple(r) for r in batch.load_archive_to_table(spark, data).collect()) == want_kept


def test_reconcile(spark, data):
    archive = Counter()
    for r in spark.read.parquet(f"{data}/archive_lines.parquet").collect():
        status, ev = _status(r.line)
        if status == "kept":
            archive[ev] += 1
    log = Counter()
    for r in spark.read.parquet(f"{data}/event_log.parquet").collect():
        ev = brute.parse_value(None if r.value is None else bytes(r.value).decode("utf-8", "replace"))
        if ev is not None:
            log[ev] += 1
    want = Counter({k + (archive[k], log[k]): 1 for k in set(archive) | set(log) if archive[k] != log[k]})
    assert Counter(tuple(r) for r in batch.reconcile_archive_with_log(spark, data).collect()) == want


def test_iso_timestamp(spark):
    from ringlake.functions.codec import iso_timestamp
    df = spark.createDataFrame([("2024-01-01T00:00:07.179Z",), ("2026-03-02T23:59:59.001+02:00",)], "t string")
    got = [r.s for r in df.select(iso_timestamp(F.to_timestamp("t")).alias("s")).collect()]
    assert got == ["2024-01-01T00:00:07.179Z", "2026-03-02T21:59:59.001Z"]


def test_iso_timestamp_ignores_session_time_zone(spark):
    from ringlake.functions.codec import iso_timestamp
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("1969-12-31T23:59:59.999Z",), ("2026-03-02T05:00:00.5Z",)], "t string")
        got = [r.s for r in df.select(iso_timestamp(F.to_timestamp("t")).alias("s")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == ["1969-12-31T23:59:59.999Z", "2026-03-02T05:00:00.500Z"]
