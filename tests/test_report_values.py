"""Reports and feed views on a few made-up rows, with answers worked out by hand."""

import datetime as dt
import random
import statistics
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from railbird.functions.columns import game_codes
from railbird.operators import feed as FD
from railbird.operators import ring as R
from railbird.operators import site as S
from railbird.operators import tournaments as T
from railbird.sources import packets as P
from tests.test_ring_reports import HANDS, _facts

DAY = dt.datetime(2024, 6, 30)
LATER = DAY + dt.timedelta(hours=1)
STAKE = "NLHE 6max 1/2"
RESULTS = ("tourney_name string, ended_at timestamp, player string, rank int, prize decimal(18,2), field_size int, buy_in decimal(18,2), "
           "fee decimal(18,2), seats int, limit_type string, game_type string, sng boolean, scheduled boolean, mtt boolean, gtd boolean")


@pytest.fixture(scope="module")
def facts(spark):
    return R.distinct_facts(_facts(spark, HANDS)).cache()


@pytest.fixture(scope="module")
def entries(spark):
    def row(name, ended, player, rank, prize, buy_in):
        return (name, ended, player, rank, None if prize is None else Decimal(prize), 2, Decimal(buy_in), Decimal(0), 9, "NL", "HE", False, buy_in > 0, False, False)
    first, second, free = DAY.replace(hour=10), DAY.replace(day=29, hour=10), DAY.replace(day=1, hour=10)
    rows = [row("Daily #1", first, "ann", 1, 20, 10), row("Daily #1", first, "bob", 2, 0, 10), row("Daily #1", first, "bob", 2, 0, 10),
            row("Daily #2", second, "bob", 1, 20, 10), row("Daily #2", second, "ann", 2, 0, 10),
            row("Free", free, "ann", 1, None, 0), row("Free", free, "cy", 2, None, 0)]
    return T.tournament_entries(spark.createDataFrame(rows, RESULTS)).cache()


def _tuples(df, *cols):
    return [tuple(r) for r in df.select(*cols).collect()]


def test_stakes_and_curve(facts):
    rows = R.fact_rows(facts)
    assert _tuples(R.stake_hours(rows), "player", "hour", "stake", "hands", "net") == [
        ("Bob", LATER, STAKE, 1, -6), ("ann", LATER, STAKE, 1, 6), ("ann", DAY, STAKE, 2, 2), ("bob", DAY, STAKE, 2, -2)]
    assert _tuples(R.stake_summary(rows), "player", "hands", "net", "net_bb", "last_hour", F.round("bb_per_100", 2)) == [
        ("ann", 3, 8, 4.0, LATER, 133.33), ("Bob", 1, -6, -3.0, LATER, -300.0), ("bob", 2, -2, -1.0, DAY, -50.0)]
    assert _tuples(R.ring_curve(rows).where("player = 'ann'").orderBy("point_no"), "point_no", "hour", "cum_net", "cum_bb", "cum_hands") == [
        (1, DAY, 2, 1.0, 2), (2, LATER, 8, 4.0, 3)]


def test_variant_subtotals(facts):
    rows = R.fact_rows(facts).withColumn("limit_type", F.when(F.col("hand_id") == 3, "PL").otherwise("NL"))
    found = R.variant_summary(rows).where("player = 'ann'")
    assert sorted(_tuples(found, "level", F.coalesce("variant", F.lit("")), F.coalesce("stake", F.lit("")), "hands", "net")) == [
        ("player", "", "", 3, 8), ("stake", "NLHE", STAKE, 2, 2), ("stake", "PLHE", "PLHE 6max 1/2", 1, 6),
        ("variant", "NLHE", "", 2, 2), ("variant", "PLHE", "", 1, 6)]


def test_recent_hud_starts_after_the_first_hour(facts):
    rows = R.fact_rows(facts)
    assert _tuples(R.recent_hud(rows, "day", "2024-07-01", n=1, big_blinds=[2]), "player", "hands", "net") == [("Bob", 1, -6)]
    assert R.recent_hud(rows, "day", "2024-07-01", game_types=["O"]).count() == 0


def test_labels_and_names(spark, facts, entries):
    labels = spark.createDataFrame([("limit", "NL", "No Limit"), ("limit", "NL", "No Limit"), ("seats", "NL", "wrong")],
                                   "domain string, code string, label string")
    labelled = S.attach_labels(R.hourly_summary(facts), labels)
    assert set(_tuples(labelled, "limit_label", "game_label", "seat_label")) == {("No Limit", None, None)}
    assert labelled.count() == R.hourly_summary(facts).count()
    found = S.find_players(" ann,BOB ,x!y,,zoe", facts, entries)
    assert sorted(_tuples(found, "query", "player")) == [("BOB", "Bob"), ("BOB", "bob"), ("ann", "ann")]


def test_facets_and_coverage(facts, entries):
    assert sorted(_tuples(S.facets(facts, entries), "kind", "item_no", "value", "amount")) == [
        ("buy_in", 1, "0", 0), ("buy_in", 2, "10", 10), ("series", 1, "Daily", 10), ("stake", 1, "1/2", 2)]
    series = S.coverage_series(facts, entries.where("name = 'Daily #1'"), "2024-06-30 12:30:00")
    assert series.count() == 24
    assert sorted(_tuples(series.where("covered = 1"), "feed", F.hour("hour"))) == [("ring", 0), ("ring", 1), ("tournament", 10)]
    assert sorted(_tuples(S.uptime(series), "feed", F.round("uptime_pct", 2), "start_date")) == [
        ("ring", 16.67, DAY.date()), ("tournament", 8.33, DAY.date())]


def test_participants(entries):
    names = lambda df: sorted(r["name"] for r in df.collect())
    assert names(T.with_all(entries, "ANN, bob,Ann")) == ["Daily #1", "Daily #2"]
    assert names(T.with_any(entries, "cy,nobody")) == ["Free"]
    assert names(T.with_none(entries, "cy")) == ["Daily #1", "Daily #2"]
    assert names(T.with_not_all(entries, "ann,bob")) == ["Free"]
    found = T.search_tournaments(entries, end="2024-06-01 10:00", players="cy").collect()
    assert [(r["name"], [tuple(s) for s in r["standings"]]) for r in found] == [("Free", [("ann", 1, 0, 0), ("cy", 2, 0, 0)])]


def test_tournament_scores_and_curve(entries):
    score = lambda metric: {r["player"]: (r["games"], float(r["score"])) for r in T.tournament_scores(entries, metric, min_n=1).collect()}
    assert score("net") == {"ann": (3, 0), "bob": (2, 0), "cy": (1, 0)}
    assert score("itm") == {"ann": (3, 33.33), "bob": (2, 50), "cy": (1, 0)}
    assert set(T.tournament_scores(entries, "net", min_n=2, max_n=2).toPandas()["player"]) == {"bob"}
    board = T.tournament_leaderboard(entries, "percentile", min_n=1, k=1, as_of="2024-07-01").where("period = 'day'")
    assert sorted(_tuples(board, "side", "player", "games", "score")) == [("losers", "bob", 1, 75), ("winners", "ann", 1, 25)]
    assert _tuples(T.tournament_curve(entries).where("player = 'ann'").orderBy("point_no"), "name", "cum_net", "cum_games", F.round("cum_roi", 2)) == [
        ("Free", 0, 1, 0.0), ("Daily #2", -10, 2, -100.0), ("Daily #1", 0, 3, 0.0)]
    assert sorted(_tuples(T.recent_tournaments(entries, k=1), "player", "n", "name", "roi_pct")) == [
        ("ann", 1, "Daily #1", 100), ("bob", 1, "Daily #1", -100), ("cy", 1, "Free", 0)]


def test_feed_views(spark):
    raw = [(1, "Command=LobbyChat&Player=ann&Text=hi+there%21&Text=again&Color=&bad=%zz&x"),
           (1, "Command=LobbyChat&Player=ann&Text=hi+there%21&Text=again&Color=&bad=%zz&x"), (2, ""),
           (3, "Command=Logins&Count=2&LI1=ann%7C3&LI2=bob%7C1"), (4, "Command=Logins&LO1=ann%7C3"), (5, "Command=Logins&LI1=cy%7C1&LO2=cy%7C1"),
           (6, "Command=TournamentLobby&Count=3&ID1=A&Starts1=Playing%3A+2&ID2=B&Starts2=Starting&ID3=C&Starts3=Tomorrow")]
    packets = P.read_packets(spark.createDataFrame(raw, "seq long, payload string").withColumn("received_at", F.lit(DAY)))
    assert packets.where("seq = 1").select("fields").collect()[0][0] == {"Command": "LobbyChat", "Player": "ann", "Text": "hi there!"}
    assert packets.count() == 5
    assert _tuples(FD.chat_log(packets), "seq", "date", "player", "text", "color") == [(1, DAY.date(), "ann", "hi there!", None)]
    assert _tuples(FD.online_players(packets), "player", "since_seq") == [("bob", 3)]
    items = P.packet_rows(packets.where("seq = 6")).orderBy("idx")
    assert _tuples(items, "idx", "item")[0] == (1, {"ID": "A", "Starts": "Playing: 2"}) and items.count() == 3
    finishes = spark.createDataFrame([("A", 7), ("B", 5)], "name string, finish_seq long")
    assert _tuples(FD.active_tournaments(packets, finishes), "name", "activated_seq") == [("B", 6)]


def test_game_words(spark):
    words = ["NL Hold'em", "PL Omaha Hi-Lo", "Limit Omaha", "No Limit Hold'em", "Pot Limit Omaha", "Chess"]
    rows = spark.createDataFrame([(i, w) for i, w in enumerate(words)], "i int, words string").orderBy("i").select(*game_codes("words"))
    assert [tuple(r) for r in rows.collect()] == [("NL", "HE"), ("PL", "O8"), ("L", "O"), ("NL", "HE"), ("PL", "O"), (None, None)]


def _swing(hands):
    """The largest fall of one player's running net by comparing every two points."""
    heights = [0]
    for _, _, net in hands:
        heights.append(heights[-1] + net)
    size = max(heights[a] - heights[b] for b in range(len(heights)) for a in range(b + 1))
    if not size:
        return len(hands), 0, None, None, 0, None
    end = next(b for b in range(len(heights)) if max(heights[:b + 1]) - heights[b] == size)
    top = max(a for a in range(end) if heights[a] == max(heights[:end]))
    return len(hands), size, hands[top][0], hands[end - 1][0], end - top, max(heights[end:]) >= heights[top]


def test_swings_equal_all_pairs_of_points(spark):
    rng = random.Random(4)
    hands = {player: sorted((DAY + dt.timedelta(hours=rng.randrange(120)), i, rng.randint(-4, 4 + lift)) for i in range(count))
             for player, count, lift in (("ann", 80, 0), ("bob", 80, 2), ("cy", 7, 0), ("dee", 1, 0), ("eve", 60, -1))}
    hands["flo"] = [(DAY, 1, 5), (LATER, 2, 0)]  # never falls
    rows = [(p, i, at, Decimal(net), Decimal(2 if p != "cy" else 0)) for p, own in hands.items() for at, i, net in own]
    facts = spark.createDataFrame(rows, "player string, hand_id long, played_at timestamp, net decimal(18,2), big_blind decimal(18,2)")
    found = {r.player: r for r in S.player_swings(facts).collect()}
    assert {p: (r.hands, r.downswing, r.started_at, r.ended_at, r.swing_hands, r.recovered) for p, r in found.items()} == {
        p: _swing(own) for p, own in hands.items()}
    assert found["dee"].sd_100 is None and found["cy"].sd_100 == 0
    assert abs(found["ann"].sd_100 - 10 * statistics.stdev(net / 2 for _, _, net in hands["ann"])) < 1e-9
    assert S.player_swings(facts.limit(0)).count() == 0
