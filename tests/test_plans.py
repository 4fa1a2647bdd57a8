"""Physical-plan properties: top-k without a full sort, no Python in the hot
paths, pruned scans, shared shuffles in chunked scans."""

from ringlake.operators import logs as L
from ringlake.operators import reports as R
from ringlake.plans import batch


def _plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_players_is_a_top_k(spark, sf001):
    plan = _plan(R.top_players(spark.read.parquet(f"{sf001}/game_events.parquet")))
    assert "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<playerId:string,currentScore:int>" in plan


def test_parse_and_report_stay_in_the_jvm(spark, sf001):
    for df in (batch.parse_log_records(spark, sf001), batch.daily_telemetry_report(spark, sf001),
               batch.rebuild_running_score(spark, sf001)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_parse_reads_only_needed_columns(spark, sf001):
    plan = _plan(batch.parse_log_records(spark, sf001))
    assert "ReadSchema: struct<value:binary,partition:int,offset:bigint>" in plan
    assert plan.count("from_json(") == 1


def test_chunked_scan_shuffles_its_input_once(spark, sf001):
    for df in (batch.rebuild_running_score(spark, sf001), batch.carry_forward_zone(spark, sf001),
               batch.score_regressions(spark, sf001)):
        assert "ReusedExchange" in _plan(df)


def test_hot_player_total_is_a_scalar_subquery(spark, sf001):
    plan = _plan(L.hot_players(spark.read.parquet(f"{sf001}/event_log.parquet")))
    assert "Subquery" in plan and "NestedLoop" not in plan and "Cartesian" not in plan
