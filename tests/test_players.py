"""Per-player analytics over the log against plain-Python statements of the rules."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

import brute
from ringlake.operators import players as P
from ringlake.operators.totals import merge_days, read_merges, read_totals
from ringlake.plans import batch


def _parsed_rows(spark, data_dir):
    out = []
    for r in spark.read.parquet(f"{data_dir}/event_log.parquet").collect():
        ev = brute.parse_value(None if r.value is None else bytes(r.value).decode("utf-8", "replace"))
        if ev is not None:
            out.append(((r.log_time, r.partition, r.offset), dict(zip(brute.EVENT_FIELDS, ev))))
    return sorted(out, key=lambda x: x[0])


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, sf001, odd):
    d = sf001 if request.param == "sf0.01" else odd
    return d, _parsed_rows(spark, d)


def test_rebuild_running_score(spark, case):
    d, rows = case
    score = defaultdict(int)
    want = {}
    for (t, p, o), ev in rows:
        score[ev["playerId"]] += 10 * (ev["ringsCollected"] or 0)
        want[(p, o)] = (ev["playerId"], score[ev["playerId"]])
    got = {(r.partition, r.offset): (r.playerId, r.running_score) for r in batch.rebuild_running_score(spark, d).collect()}
    assert got == want


def test_carry_forward_zone(spark, case):
    d, rows = case
    last = {}
    want = {}
    for (t, p, o), ev in rows:
        if ev["zone"] is not None:
            last[ev["playerId"]] = ev["zone"]
        want[(p, o)] = last.get(ev["playerId"])
    got = {(r.partition, r.offset): r.zone for r in batch.carry_forward_zone(spark, d).collect()}
    assert got == want


def test_zone_transitions_and_score_regressions(spark, case):
    d, rows = case
    prev_zone, prev_score = {}, {}
    moves, regress = Counter(), {}
    for (t, p, o), ev in rows:
        pl = ev["playerId"]
        if ev["zone"] is not None:
            if pl in prev_zone and prev_zone[pl] != ev["zone"]:
                moves[(prev_zone[pl], ev["zone"])] += 1
            prev_zone[pl] = ev["zone"]
        if ev["currentScore"] is not None:
            if pl in prev_score and ev["currentScore"] < prev_score[pl]:
                regress[(p, o)] = (pl, prev_score[pl], ev["currentScore"])
            prev_score[pl] = ev["currentScore"]
    got_moves = Counter({(r.from_zone, r.to_zone): r.transitions for r in batch.zone_transition_counts(spark, d).collect()})
    assert got_moves == moves
    got_reg = {(r.partition, r.offset): (r.playerId, r.previous_score, r.currentScore)
               for r in batch.score_regressions(spark, d).collect()}
    assert got_reg == regress


def _instant(text):
    import re
    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})", text):
        return None
    try:
        return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(dt.timezone.utc).replace(tzinfo=None)
    except ValueError:
        return None


def test_late_event_profile(spark, case):
    d, rows = case
    agg = defaultdict(lambda: [0, 0, 0, None])
    for (t, p, o), ev in rows:
        et = _instant(ev["timestamp"])
        if et is None:
            continue
        late = (t - et) // dt.timedelta(milliseconds=1)
        a = agg[t.date()]
        a[0] += 1
        a[1] += late > 3_600_000
        a[2] += late < 0
        a[3] = late if a[3] is None else max(a[3], late)
    got = {r.arrival_day: [r.records, r.late, r.future, r.max_lateness_ms] for r in batch.late_event_profile(spark, d).collect()}
    assert got == dict(agg)


def test_incremental_totals_equal_one_pass(spark, case):
    d, rows = case
    want = {}
    for (t, p, o), ev in rows:
        w = want.setdefault(ev["playerId"], [0, None, None, None])
        w[0] += 1
        if ev["ringsCollected"] is not None:
            w[1] = (w[1] or 0) + ev["ringsCollected"]
        if ev["currentScore"] is not None:
            w[2] = ev["currentScore"] if w[2] is None else max(w[2], ev["currentScore"])
        w[3] = t if w[3] is None else max(w[3], t)
    got = {r.playerId: [r.events, r.rings, r.best_score, r.last_log_time]
           for r in batch.incremental_player_totals(spark, d).collect()}
    assert got == want


def test_totals_table_outlives_a_session(spark, tmp_path):
    # Made-up records of three days.
    rows = [("a", 1, 5, dt.datetime(2024, 1, 1, 1)), ("a", None, 9, dt.datetime(2024, 1, 2, 1)),
            ("b", 2, None, dt.datetime(2024, 1, 2, 2)), ("a", 3, 7, dt.datetime(2024, 1, 3, 1))]
    schema = "playerId string, ringsCollected int, currentScore int, log_time timestamp"
    table = f"{tmp_path}/totals"
    merge_days(spark.createDataFrame(rows[:1], schema), table)
    again = spark.newSession()
    merge_days(again.createDataFrame(rows[:3], schema), table)
    merge_days(again.createDataFrame(rows, schema), table)
    merge_days(spark.createDataFrame(rows, schema), table)
    got = {r.playerId: (r.events, r.rings, r.best_score) for r in read_totals(spark, table).collect()}
    assert got == {"a": (3, 4, 9), "b": (1, 2, None)}


def test_each_day_is_merged_into_the_totals_before_it(spark, tmp_path):
    # Made-up records of three days, not in order.
    rows = [("a", 3, 7, dt.datetime(2024, 1, 3, 1)), ("a", 1, 5, dt.datetime(2024, 1, 1, 1)), ("b", 2, None, dt.datetime(2024, 1, 2, 2))]
    table = f"{tmp_path}/totals"
    merge_days(spark.createDataFrame(rows, "playerId string, ringsCollected int, currentScore int, log_time timestamp"), table)
    merges = read_merges(spark, table).orderBy("version").collect()
    assert [m.batch_day.day for m in merges] == [1, 2, 3]
    after = [{r.playerId: r.events for r in spark.read.parquet(f"{table}/{m.totals}").collect()} for m in merges]
    assert after == [{"a": 1}, {"a": 1, "b": 1}, {"a": 2, "b": 1}]


def test_cumulative_score_is_summed(spark):
    # A made-up player with rings 1, 2, 3 in that order.
    df = spark.createDataFrame([("p", "2026-03-02T00:00:0%dZ" % i, r, s, i, i)
                                for i, (r, s) in enumerate([(1, 10), (2, 30), (3, 60)])],
                               "playerId string, timestamp string, ringsCollected int, currentScore int, "
                               "partition int, offset long")
    df = P.with_event_time(df).withColumnRenamed("event_time", "log_time")
    scores = [r.running_score for r in P.running_score(df, ["log_time", "partition", "offset"], "log_time")
              .orderBy("offset").collect()]
    assert scores == [10, 30, 60]
    from ringlake.operators.reports import score_by_player
    assert score_by_player(df).first().total_score == 100


def test_event_time_rules(spark):
    texts = ["2026-03-02T00:17:43.964Z", "2026-03-02T00:17:43Z", "2026-02-30T00:00:00Z", "soon", "", None,
             "2026-03-02T02:17:43.964+02:00", "2026-03-02 00:17:43Z", "2026-03-02T00:17:43.964z",
             "2026-13-45T99:00:00Z", " 2026-03-02T00:17:43Z"]
    df = spark.createDataFrame([(t,) for t in texts], "timestamp string")
    got = [r.event_time for r in P.with_event_time(df).collect()]
    assert got == [_instant(t) for t in texts]


def test_sessions_with_repeated_rows_and_fine_slices(spark):
    # Made-up events: repeated rows at the same instant, gaps below, at and above 30 minutes.
    base = dt.datetime(2026, 3, 2, 0, 0, 0)
    minutes = [0, 0, 10, 40, 40, 70, 100.5, 100.5, 200]
    rows = [("p", (base + dt.timedelta(minutes=m)).strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z", 1) for m in minutes]
    rows += [("q", "2026-03-02T00:00:00Z", None), ("q", "2026-03-02T00:30:00Z", None), ("q", "soon", 5)]
    df = spark.createDataFrame(rows, "playerId string, timestamp string, ringsCollected int")
    for width in (1, 60, 3600):
        got = {(r.playerId, r.session_start, r.session_end, r.events, r.rings)
               for r in P.player_sessions(df, chunk_seconds=width).collect()}
        t = lambda m: base + dt.timedelta(minutes=m)
        assert got == {("p", t(0), t(70), 6, 6), ("p", t(100.5), t(100.5), 2, 2), ("p", t(200), t(200), 1, 1),
                       ("q", t(0), t(30), 2, None)}


def test_session_length_distribution(spark, sf001):
    from ringlake.plans import batch as B
    sessions = B.player_sessions(spark, sf001)
    dist = {r.day: r for r in B.session_length_distribution(spark, sf001).collect()}
    per_day = Counter(r.session_start.date() for r in sessions.collect())
    assert {d: r.sessions for d, r in dist.items()} == dict(per_day)
    assert all(r.p50_seconds <= r.p90_seconds and r.p50_events <= r.p90_events for r in dist.values())
