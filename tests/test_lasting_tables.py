"""Tables that outlive a run: report history, clean events, erased players; and the peak of players online."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ringlake.operators.clean import build_clean_table, read_clean_table
from ringlake.operators.erasure import HOLDERS, erase_players
from ringlake.operators.players import peak_concurrent, player_sessions
from ringlake.operators.report_history import extend_history, read_runs
from ringlake.operators.reports import telemetry_report
from ringlake.plans import batch
from ringlake.session import new_work_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _peaks(intervals):
    """(day, peak, earliest instant of the peak) by counting who is online at every start and midnight."""
    best = {}
    points = {s for s, _ in intervals}
    for s, e in intervals:
        points |= {dt.datetime.combine(s.date() + dt.timedelta(days=n), dt.time()) for n in range(1, (e.date() - s.date()).days + 1)}
    for at in sorted(points):
        online = sum(s <= at <= e for s, e in intervals)
        if online > best.get(at.date(), (0, None))[0]:
            best[at.date()] = (online, at)
    return {(day, online, at) for day, (online, at) in best.items()}


def test_peak_of_made_up_sessions(spark):
    t = dt.datetime.fromisoformat
    sessions = [(t(a), t(b)) for a, b in [
        ("2024-05-01T10:00:00", "2024-05-01T11:00:00"), ("2024-05-01T11:00:00", "2024-05-01T12:00:00"),
        ("2024-05-01T11:00:00", "2024-05-01T11:00:00"), ("2024-05-01T23:50:00", "2024-05-04T00:00:00"),
        ("2024-05-01T23:59:59.999999", "2024-05-01T23:59:59.999999"), ("2024-05-02T23:00:00", "2024-05-03T01:00:00"),
        ("2024-05-07T08:00:00", "2024-05-07T08:00:00")]]
    table = spark.createDataFrame(sessions, "session_start timestamp, session_end timestamp")
    assert {tuple(r) for r in peak_concurrent(table).collect()} == _peaks(sessions)


def test_peak_concurrent_players(spark, data):
    found = {tuple(r) for r in batch.peak_concurrent_players(spark, data).collect()}
    events = spark.read.parquet(f"{data}/game_events.parquet")
    assert found == _peaks([(r.session_start, r.session_end) for r in player_sessions(events).collect()])
    twice = peak_concurrent(player_sessions(events.unionByName(events)))
    assert {tuple(r) for r in twice.collect()} == found


def test_report_history(spark, data):
    history = batch.daily_report_history(spark, data)
    assert history.columns == ["report_day", "section", "position", "label", "metric"]
    got = _rows(history)
    assert max(got.values()) == 1
    records = batch._parsed(spark, data, with_log_time=True)
    first, last = records.agg(F.min(F.to_date("log_time")), F.max(F.to_date("log_time"))).first()
    assert {r[0] for r in got} == {first + dt.timedelta(days=n) for n in range((last - first).days + 1)}
    for day in (first, first + dt.timedelta(days=4), last):
        until = records.where(F.to_date("log_time") <= F.lit(day))
        assert Counter({r[1:]: n for r, n in got.items() if r[0] == day}) == _rows(telemetry_report(until))


def test_report_history_grows_by_days(spark):
    rows = [("a", "Z", None, "START", 5, 1, "2024-01-01 10:00"), ("b", None, "Bolt", "START", None, 2, "2024-01-01 23:59:59"),
            ("a", "Z", "Bolt", "END", 7, None, "2024-01-04 00:00"), (None, "Y", "Bolt", "END", 1, 1, "2024-02-01 00:00")]
    records = spark.createDataFrame(rows, "playerId string, zone string, character string, eventType string, currentScore int, "
                                          "ringsCollected int, t string").withColumn("log_time", F.to_timestamp("t"))
    history = f"{new_work_dir(spark, 'test')}/history"
    early = _rows(extend_history(records.where("log_time < '2024-01-04'"), history))
    both = _rows(extend_history(records.where("log_time < '2024-01-05'"), history))
    whole = _rows(extend_history(records, history))
    assert early <= both <= whole and whole == _rows(extend_history(records, history))
    assert read_runs(spark, history).count() == 4
    assert len({r[0] for r in whole}) == 32
    for day in ("2024-01-03", "2024-01-04", "2024-01-31", "2024-02-01"):
        until = records.where(F.to_date("log_time") <= day)
        assert Counter({r[1:]: n for r, n in whole.items() if str(r[0]) == day}) == _rows(telemetry_report(until))
    assert extend_history(records.limit(0), f"{history}-none").count() == 0


def test_clean_event_table(spark, data):
    clean = batch.build_clean_event_table(spark, data)
    events = spark.read.parquet(f"{data}/game_events.parquet")
    spellings = {}
    for column in ("zone", "eventType"):
        counts, like = Counter(r[0] for r in events.select(column).collect() if r[0] is not None), defaultdict(list)
        for value, n in counts.items():
            like[" ".join(value.replace(" ", " ").split()).lower()].append((-n, value))
        spellings[column] = {value: min(group)[1] for group in like.values() for _, value in group}
    timed = events.distinct().withColumn("t", F.expr("try_to_timestamp(timestamp)")).where("timestamp RLIKE 'T.*(Z|[+-][0-9]{2}:[0-9]{2})$'")
    want = Counter()
    for r in timed.where("t IS NOT NULL").collect():
        if (r.ringsCollected or 0) >= 0 and (r.currentScore or 0) >= 0:
            want[(r.playerId, r.t, r.t.date(), r.gameTitle, r.character, spellings["zone"].get(r.zone), r.ringsCollected,
                  r.currentScore, spellings["eventType"][r.eventType])] += 1
    assert _rows(clean) == want


def test_clean_table_is_replaced(spark, sf001):
    events = spark.read.parquet(f"{sf001}/game_events.parquet")
    store = new_work_dir(spark, "test")
    old = build_clean_table(events, store)
    build_clean_table(events, store)
    kept, aside = read_clean_table(spark, store).count(), read_clean_table(spark, store, "set_aside").count()
    assert kept + aside == events.distinct().count()
    assert spark.read.parquet(old["events"]).count() == kept
    assert {r.reason for r in read_clean_table(spark, store, "set_aside").select("reason").distinct().collect()} == {"no_time", "negative"}


def _names(row, holder, ids):
    values = row.asDict()
    player = values.get(holder.player)
    text = values.get(holder.text)
    player = bytes(player).decode() if isinstance(player, (bytes, bytearray)) else player
    text = bytes(text).decode() if isinstance(text, (bytes, bytearray)) else text
    return player in ids or text is not None and any(f'"{i}"' in text for i in ids)


def test_erase_players(spark, data):
    hot = {r.player for r in batch.hot_players(spark, data).collect()}
    found = {r.store: tuple(r)[1:] for r in batch.erase_players(spark, data).collect()}
    for name, holder in HOLDERS.items():
        rows = spark.read.parquet(f"{data}/{name}.parquet").collect()
        gone = sum(_names(r, holder, hot) for r in rows)
        assert found[name] == (len(rows), gone, len(rows) - gone)
