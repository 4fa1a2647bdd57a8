"""Typed parsing of log records and the quarantine of dropped records."""

from collections import Counter

import pytest

import brute
from ringlake.functions.codec import parse_records
from ringlake.operators import logs as L
from ringlake.session import use_ingress_json_rules

BASE = ('{"playerId":"p8","timestamp":"2024-01-01T00:00:07.179Z","gameTitle":"demo","character":"c3",'
        '"zone":"z0","ringsCollected":69,"currentScore":690,"eventType":"GAME_OVER"}')


def _log(spark, values):
    return spark.createDataFrame(
        [(None, None if v is None else v.encode("utf-8"), 0, i, None) for i, v in enumerate(values)],
        "key binary, value binary, partition int, offset long, log_time timestamp")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_matches_plain_rules(spark, folder, sf001, odd):
    d = sf001 if folder == "sf0.01" else odd
    log = spark.read.parquet(f"{d}/event_log.parquet")
    want = Counter()
    for r in log.select("partition", "offset", "value").collect():
        ev = brute.parse_value(None if r.value is None else bytes(r.value).decode("utf-8", "replace"))
        if ev is not None:
            want[(r.partition, r.offset) + ev] += 1
    got = Counter(tuple(r) for r in L.parse_log_records(log).collect())
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantine_is_the_complement(spark, folder, sf001, odd):
    use_ingress_json_rules(spark)
    d = sf001 if folder == "sf0.01" else odd
    log = spark.read.parquet(f"{d}/event_log.parquet")
    q = L.quarantine_bad_records(log)
    assert L.parse_log_records(log).count() + q.count() == log.count()
    for r in q.collect():
        assert r.reason == brute.drop_reason(r.value), r.value


def test_payload_edge_cases(spark):
    # Made-up payloads for the test; expected typed values follow the ingest's rules.
    cases = [
        (BASE, ("p8", "2024-01-01T00:00:07.179Z", "demo", "c3", "z0", 69, 690, "GAME_OVER")),
        ('{"playerId":"p","eventType":"E"}', ("p", None, None, None, None, None, None, "E")),
        (BASE.replace('"playerId":"p8",', ""), None),
        (BASE.replace(',"eventType":"GAME_OVER"', ""), None),
        (BASE.replace('"p8"', "7"), ("7",) + ("2024-01-01T00:00:07.179Z", "demo", "c3", "z0", 69, 690, "GAME_OVER")),
        (BASE.replace('"p8"', "null"), None),
        (BASE.replace('"ringsCollected":69', '"ringsCollected":-1'), ("p8", "2024-01-01T00:00:07.179Z", "demo", "c3", "z0", -1, 690, "GAME_OVER")),
        (BASE.replace('"ringsCollected":69', '"ringsCollected":"5"'), ("p8", "2024-01-01T00:00:07.179Z", "demo", "c3", "z0", None, 690, "GAME_OVER")),
        (BASE.replace('"ringsCollected":69', '"ringsCollected":1.0'), ("p8", "2024-01-01T00:00:07.179Z", "demo", "c3", "z0", None, 690, "GAME_OVER")),
        (BASE.replace('"ringsCollected":69', '"ringsCollected":1e3'), ("p8", "2024-01-01T00:00:07.179Z", "demo", "c3", "z0", None, 690, "GAME_OVER")),
        (BASE.replace("\"currentScore\":690", "\"currentScore\":3000000000"), ("p8", "2024-01-01T00:00:07.179Z", "demo", "c3", "z0", 69, None,
                                               "GAME_OVER")),
        (BASE.replace('"playerId":"p8"', '"playerId":"p8","playerId":"p9"'),
         ("p9", "2024-01-01T00:00:07.179Z", "demo", "c3", "z0", 69, 690, "GAME_OVER")),
        (BASE + " trailing", ("p8", "2024-01-01T00:00:07.179Z", "demo", "c3", "z0", 69, 690, "GAME_OVER")),
        (BASE[:-1], None),
        ("[" + BASE + "]", None),
        ("", None),
        ("{'playerId':'p','eventType':'E'}", None),
        ('{"playerId":"p","eventType":"E","currentScore":5,"current\\u0053core":1.5}',
         ("p", None, None, None, None, None, None, "E")),
        ('{"playerId":"p","eventType":"E","currentScore":1.5,"currentScore":5}',
         ("p", None, None, None, None, None, 5, "E")),
        ('{"playerId":"","eventType":"E","zone":"Sky\u00a0Tram "}', ("", None, None, None, "Sky\u00a0Tram ", None,
                                                                     None, "E")),
        ('{"playerId":1e3,"eventType":1.50,"zone":-2.5E-1,"character":12345678901234567890,"gameTitle":1.0}',
         ("1e3", None, "1.0", "12345678901234567890", "-2.5E-1", None, None, "1.50")),
        ('{"playerId":"p","x":{"zone":1e3},"zone":"1000.0","eventType":7.0,"eventType" : 7.00 }',
         ("p", None, None, None, "1000.0", None, None, "7.00")),
    ]
    got = {r.offset: tuple(r)[1:] for r in parse_records(_log(spark, [c for c, _ in cases]), ["offset"]).collect()}
    for i, (text, want) in enumerate(cases):
        assert got.get(i) == want, text
        assert brute.parse_value(text) == want, text
