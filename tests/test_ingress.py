"""Ingress jobs: gate laws, the published log, the archive drain, the report."""

import json
from collections import Counter, defaultdict

import pytest

import brute
from ringlake.plans import batch, ingress


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def test_gate_laws(spark, data):
    posts = {r.post_id: r for r in spark.read.parquet(f"{data}/ingress_posts.parquet").collect()}
    gate = ingress.gate_and_publish_posts(spark, data).collect()
    assert len(gate) == len(posts)
    part_of = {}
    per_part = defaultdict(list)
    for g in gate:
        body = posts[g.post_id].body
        reason = brute.reject_reason(body)
        assert g.reject_reason == reason
        if reason is not None:
            assert g.verdict == "rejected" and g.key is None and g.partition is None and g.offset is None
            continue
        assert g.verdict == "accepted"
        obj = json.loads(body)
        assert bytes(g.key).decode() == obj["playerId"]
        assert json.loads(bytes(g.value).decode()) == obj
        assert part_of.setdefault(obj["playerId"], g.partition) == g.partition
        assert 0 <= g.partition <= 2
        per_part[g.partition].append((posts[g.post_id].received_at, g.post_id, g.offset))
    for recs in per_part.values():
        recs.sort()
        assert [o for _, _, o in recs] == list(range(len(recs)))


def _report(rows):
    """daily_telemetry_report over typed event tuples, by its definition."""
    out = [("total_events", 1, None, len(rows))]
    sections = [("events_by_type", 7, None), ("top_players", 0, 6), ("events_per_zone", 4, None),
                ("rings_by_character", 3, 5)]
    for name, key, measure in sections:
        agg = {}
        for r in rows:
            k = r[key]
            if measure is None:
                agg[k] = agg.get(k, 0) + 1
            else:
                cur = agg.get(k)
                agg[k] = cur if r[measure] is None else (r[measure] if cur is None else cur + r[measure])
        ordered = sorted(agg.items(), key=lambda kv: (kv[1] is None, -(kv[1] or 0), kv[0] is None, kv[0] or ""))
        if name == "top_players":
            ordered = ordered[:10]
        out += [(name, i + 1, k, v) for i, (k, v) in enumerate(ordered)]
    return Counter(out)


def test_daily_report_matches_its_definition(spark, data):
    rows = [tuple(r) for r in spark.read.parquet(f"{data}/game_events.parquet").collect()]
    assert Counter(tuple(r) for r in batch.daily_telemetry_report(spark, data).collect()) == _report(rows)


def test_command_line_gate_and_compact(spark, sf001, capsys):
    import tempfile
    from ringlake.__main__ import main
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    main(["gate", f"{sf001}/ingress_posts.parquet", f"{root}/gate"])
    assert "log:" in capsys.readouterr().out
    posts = spark.read.parquet(f"{sf001}/ingress_posts.parquet")
    accepted = sum(brute.reject_reason(r.body) is None for r in posts.collect())
    assert spark.read.parquet(f"{root}/gate/log").count() == accepted
    main(["compact", f"{sf001}/game_events.parquet", f"{root}/compact", "2"])
    out = spark.read.parquet(f"{root}/compact")
    assert len(out.inputFiles()) <= 2 and out.count() == spark.read.parquet(f"{sf001}/game_events.parquet").count()
