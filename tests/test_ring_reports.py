"""Ring reports on a few made-up hands, with answers worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from railbird.operators import feed as FD
from railbird.operators import ring as R
from railbird.plans import reports
from railbird.schemas import FACT_COLUMNS, FACT_SCHEMA, SHOWDOWN, FLAGS


def _facts(spark, rows):
    """Facts from (hand, minutes after midnight, player, net, vpip); the rest is one fixed stake and no flags."""
    day = dt.datetime(2024, 6, 30)
    full = []
    for hand, minutes, player, net, vpip in rows:
        values = dict.fromkeys(SHOWDOWN + FLAGS, 0) | {
            "hand_id": hand, "played_at": day + dt.timedelta(minutes=minutes), "small_blind": Decimal(1), "big_blind": Decimal(2),
            "limit_type": "NL", "game_type": "HE", "seat_type": "6max", "player": player, "seat": 1, "net": Decimal(net), "vpip": vpip,
            "op_vpip": 1}
        full.append(tuple(values[c] for c in FACT_COLUMNS))
    return spark.createDataFrame(full, FACT_SCHEMA)


HANDS = [(1, 0, "ann", 4, 1), (1, 0, "bob", -4, 1), (1, 0, "bob", -4, 1), (2, 30, "ann", -2, 0), (2, 30, "bob", 2, 1),
         (3, 61, "ann", 6, 1), (3, 61, "Bob", -6, 1)]


def test_sessions_split_after_the_gap(spark):
    found = R.player_sessions(R.distinct_facts(_facts(spark, HANDS))).orderBy("player", "started_at").collect()
    assert [(r["player"], r["started_at"].minute, r["hands"], r["net"], r["net_bb"]) for r in found] == [
        ("Bob", 1, 1, -6, -3.0), ("ann", 0, 2, 2, 1.0), ("ann", 1, 1, 6, 3.0), ("bob", 0, 2, -2, -1.0)]


def test_head_to_head_counts_contested_hands(spark):
    found = R.head_to_head(R.distinct_facts(_facts(spark, HANDS))).orderBy("player_a", "player_b").collect()
    assert [tuple(r) for r in found] == [("Bob", "ann", 1, 1, -6, 6), ("ann", "bob", 2, 1, 4, -4)]


def test_hud_and_leaderboard_count_repeats_once(spark):
    rows = R.fact_rows(_facts(spark, HANDS))
    found = {r["player"]: (r["hands"], r["net"]) for r in R.hud(rows).collect()}
    assert found == {"ann": (3, 8), "bob": (2, -2), "Bob": (1, -6)}
    board = R.ring_leaderboard(rows, as_of="2024-07-01", k=1).where("period = 'week'").collect()
    assert {(r["side"], r["player"], r["net"]) for r in board} == {("winners", "ann", 8), ("losers", "Bob", -6)}


def test_time_filters_reach_the_scan(spark, small_tables):
    for report in (reports.hud(spark, small_tables, start="2024-06-01", end="2024-06-02"), reports.ring_leaderboard(spark, small_tables)):
        plan = report._jdf.queryExecution().executedPlan().toString()
        assert "GreaterThanOrEqual(played_at" in plan[plan.index("PushedFilters"):]


def test_an_eleventh_name_is_an_error(spark):
    names = [f"p{i}" for i in range(11)]
    assert len(R.parse_player_list(names[:10] + [" ", None])) == 10
    with pytest.raises(ValueError):
        R.hud(R.fact_rows(_facts(spark, HANDS)), players=names)


def test_feed_coverage_ranks_the_worst_first(spark):
    at = lambda hour: dt.datetime(2024, 6, 30, hour, 5)
    packets = spark.createDataFrame([
        (1, at(20), "History", {"Table": "A", "Text": "x"}), (2, at(21), "History", {"Table": "A", "Text": "y"}),
        (2, at(21), "History", {"Table": "A", "Text": "y"}), (3, at(22), "History", {"Table": "B", "Text": "z"}),
        (4, at(22), "RingGameLobby", {"Count": "1", "ID1": "C", "Players1": "0"})],
        "seq long, received_at timestamp, command string, fields map<string,string>")
    found = FD.feed_coverage(packets, "2024-07-01 00:30:00").orderBy("place").collect()
    assert [tuple(r) for r in found] == [("C", 4, 0, 0.0, 1), ("B", 4, 1, 25.0, 2), ("A", 4, 2, 50.0, 3)]
