"""Ring-game reports over per-hand facts or the hourly rollup.

Every report here accepts *rollup rows*: rows with an ``hour``, a player, the
stake columns, ``num_hands``, ``net`` and the flag sums. The hourly rollup is
such a table, and :func:`fact_rows` presents per-hand facts the same way
(one hand per row) without aggregating, so a report can run on whichever is
cheaper. All aggregates are partial-then-final hash aggregations; windows run
only over bounded per-player point series or behind a top-k limit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railbird.functions.columns import (
    PERIODS, ascii_upper, hour_of, period_start, stake_label, ts_literal, variant)
from railbird.schemas import CHIPS, FLAGS, HOURLY_COLUMNS, HOURLY_KEY, HOURLY_SUMS, STAKE_COLUMNS

# Offset added to rate denominators so that an empty denominator gives 0.
EPSILON = 0.001

# The measures a HUD can show, in their default display order.
HUD_RATES = ["vpip", "pfr", "pf3b", "cbet", "f_pf3b", "c_pf3b", "r_pf3b",
             "f_cbet", "c_cbet", "r_cbet", "wtsd", "wsd"]
HUD_MEASURES = ["hands", "net"] + HUD_RATES
DEFAULT_HUD_STATS = ["hands", "net", "vpip", "pfr", "pf3b", "cbet", "wtsd", "wsd"]
MAX_LISTED_PLAYERS = 10


# ---------------------------------------------------------------------------
# Facts and the rollup
# ---------------------------------------------------------------------------

def distinct_facts(facts: DataFrame) -> DataFrame:
    """Exact repeats of a fact count once. Repeats share (hand_id, player), so
    that narrower key is hashed instead of every column."""
    return facts.dropDuplicates(["hand_id", "player"])


def fact_rows(facts: DataFrame) -> DataFrame:
    """Per-hand facts shaped as rollup rows (one hand each), keeping ``played_at``
    so that time predicates still reach the scan."""
    return facts.select(
        "hand_id", hour_of("played_at").alias("hour"), "played_at", "player", *STAKE_COLUMNS,
        F.lit(1).cast("bigint").alias("num_hands"), "net", *HOURLY_SUMS)


def counted_once(rows: DataFrame) -> DataFrame:
    """Rows of per-hand facts without repeats; rollup rows as they are.

    Reports call this after their filters: repeats are equal in every column,
    so the answer is the same, and the filters reach the scan.
    """
    return distinct_facts(rows) if "hand_id" in rows.columns else rows


def hourly_summary(facts: DataFrame) -> DataFrame:
    """One row per UTC hour, player (case kept) and stake with the hand count and sums.
    ``wd`` is not carried."""
    return (facts
            .groupBy(hour_of("played_at").alias("hour"), "player", *STAKE_COLUMNS)
            .agg(F.count(F.lit(1)).alias("num_hands"),
                 F.sum("net").cast(CHIPS).alias("net"),
                 *[F.sum(c).cast("bigint").alias(c) for c in HOURLY_SUMS])
            .select(*HOURLY_COLUMNS))


# ---------------------------------------------------------------------------
# Predicates
# ---------------------------------------------------------------------------

def _to_minute(value) -> dt.datetime:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return value.replace(second=0, microsecond=0, tzinfo=None)


def filter_ring(rows: DataFrame, min_bb=None, max_bb=None, limit_type=None,
                game_type=None, seat_type=None) -> DataFrame:
    """Inclusive big-blind range and equality on the three codes; None skips a predicate."""
    cond = F.lit(True)
    if min_bb is not None:
        cond &= F.col("big_blind") >= F.lit(min_bb).cast(CHIPS)
    if max_bb is not None:
        cond &= F.col("big_blind") <= F.lit(max_bb).cast(CHIPS)
    for name, value in (("limit_type", limit_type), ("game_type", game_type), ("seat_type", seat_type)):
        if value is not None:
            cond &= F.col(name) == value
    return rows.where(cond)


def filter_hours(rows: DataFrame, start=None, end=None) -> DataFrame:
    """Keep rows whose hour lies between start and end (each truncated to the
    minute), both inclusive. With ``played_at`` present, equivalent bounds on it
    are added so the scan can skip data."""
    cond = F.lit(True)
    has_time = "played_at" in rows.columns
    if start is not None:
        s = _to_minute(start)
        cond &= F.col("hour") >= ts_literal(s)
        if has_time:
            first_hour = s if (s.minute == 0) else s.replace(minute=0) + dt.timedelta(hours=1)
            cond &= F.col("played_at") >= ts_literal(first_hour)
    if end is not None:
        e = _to_minute(end)
        cond &= F.col("hour") <= ts_literal(e)
        if has_time:
            cond &= F.col("played_at") < ts_literal(e.replace(minute=0) + dt.timedelta(hours=1))
    return rows.where(cond)


def filter_since(rows: DataFrame, boundary: dt.datetime, hour_col: str = "hour") -> DataFrame:
    """Rows whose hour is strictly later than ``boundary`` (an hour boundary)."""
    cond = F.col(hour_col) > ts_literal(boundary)
    if "played_at" in rows.columns:
        cond &= F.col("played_at") >= ts_literal(boundary + dt.timedelta(hours=1))
    return rows.where(cond)


def parse_player_list(players) -> list[str]:
    """The trimmed, non-empty names of a list or comma string; an error if there are more than ten."""
    names = listed_names(players)
    if len(names) > MAX_LISTED_PLAYERS:
        raise ValueError(f"at most {MAX_LISTED_PLAYERS} players can be listed, not {len(names)}")
    return names


def listed_names(players) -> list[str]:
    items = players.split(",") if isinstance(players, str) else list(players or [])
    return [i.strip() for i in items if i is not None and i.strip()]


def filter_players(rows: DataFrame, players, col: str = "player") -> DataFrame:
    """Keep rows of the listed players, matched ignoring ASCII case."""
    names = sorted({n.upper() for n in parse_player_list(players)})
    return rows.where(ascii_upper(col).isin(names))


# ---------------------------------------------------------------------------
# HUD
# ---------------------------------------------------------------------------

def _ratio(num: Column, den: Column, eps: bool = True) -> Column:
    d = den.cast("double") + (F.lit(EPSILON) if eps else F.lit(0.0))
    return F.when(d == 0, F.lit(None).cast("double")).otherwise(num.cast("double") / d)


def hud_sums(rows: DataFrame) -> DataFrame:
    """Per player: hands, net and the flag sums of the given rollup rows."""
    return rows.groupBy("player").agg(
        F.sum("num_hands").cast("bigint").alias("hands"),
        F.sum("net").cast(CHIPS).alias("net"),
        *[F.sum(c).cast("bigint").alias(c) for c in HOURLY_SUMS])


def hud_rates(sums: DataFrame, *keep: str) -> DataFrame:
    """The HUD measures from per-player sums: ratios of sums, never means of ratios."""
    c = F.col
    pf3b_resp = c("f_pf3b") + c("c_pf3b") + c("r_pf3b")
    cbet_resp = c("f_cbet") + c("c_cbet") + c("r_cbet")
    return sums.select(
        "player", *keep, "hands", "net",
        _ratio(c("vpip"), c("op_vpip")).alias("vpip"),
        _ratio(c("pfr") + c("pf3b") + c("r_pf3b"),
               c("op_pfr") + c("op_pf3b") + pf3b_resp).alias("pfr"),
        _ratio(c("pf3b"), c("op_pf3b")).alias("pf3b"),
        _ratio(c("cbet"), c("op_cbet")).alias("cbet"),
        _ratio(c("f_pf3b"), pf3b_resp).alias("f_pf3b"),
        _ratio(c("c_pf3b"), pf3b_resp).alias("c_pf3b"),
        _ratio(c("r_pf3b"), pf3b_resp).alias("r_pf3b"),
        _ratio(c("f_cbet"), cbet_resp).alias("f_cbet"),
        _ratio(c("c_cbet"), cbet_resp).alias("c_cbet"),
        _ratio(c("r_cbet"), cbet_resp).alias("r_cbet"),
        _ratio(c("wtsd"), c("hands"), eps=False).alias("wtsd"),
        _ratio(c("wsd"), c("wtsd")).alias("wsd"),
    )


def hud(rows: DataFrame, start=None, end=None, min_bb=None, max_bb=None,
        limit_type=None, game_type=None, seat_type=None, players=None) -> DataFrame:
    """Playing-style rates, net and hands per stored player name over a time range
    and stake filters."""
    rows = filter_hours(rows, start, end)
    rows = filter_ring(rows, min_bb, max_bb, limit_type, game_type, seat_type)
    if players is not None:
        rows = filter_players(rows, players)
    return hud_rates(hud_sums(counted_once(rows)))


def recent_hud(rows: DataFrame, period: str = "week", as_of="2024-07-01", n: int = 100,
               limit_types=None, game_types=None, seat_types=None, big_blinds=None) -> DataFrame:
    """HUD over a trailing period with lists of allowed codes and big blinds; the
    first ``n`` players by name."""
    rows = filter_since(rows, period_start(period, as_of))
    for name, values in (("limit_type", limit_types), ("game_type", game_types),
                         ("seat_type", seat_types)):
        if values is not None:
            rows = rows.where(F.col(name).isin(list(values)))
    if big_blinds is not None:
        rows = rows.where(F.col("big_blind").isin([F.lit(b).cast(CHIPS) for b in big_blinds]))
    return hud_rates(hud_sums(counted_once(rows))).orderBy("player").limit(n)


def select_hud_stats(hud_df: DataFrame, stats=None) -> DataFrame:
    """Player first, then the chosen measures in order; rates shown as percents."""
    stats = list(stats) if stats is not None else DEFAULT_HUD_STATS
    unknown = [s for s in stats if s not in HUD_MEASURES]
    if unknown:
        raise ValueError(f"unknown HUD measures: {unknown}; choose from {HUD_MEASURES}")
    cols = [F.col(s) if s in ("hands", "net") else (F.col(s) * 100).alias(s) for s in stats]
    return hud_df.select("player", *cols)


# ---------------------------------------------------------------------------
# Profile building blocks
# ---------------------------------------------------------------------------

def stake_hours(rows: DataFrame) -> DataFrame:
    """Hands and net per player, hour and stake label, newest first."""
    return (rows.groupBy("player", "hour", stake_label().alias("stake"), "big_blind")
            .agg(F.sum("num_hands").cast("bigint").alias("hands"),
                 F.sum("net").cast(CHIPS).alias("net"))
            .select("player", "hour", "stake", "big_blind", "hands", "net")
            .orderBy(F.col("hour").desc(), "stake", "player"))


def stake_summary(rows: DataFrame) -> DataFrame:
    """Per player and stake: hands, net, net in big blinds, last hour, bb per 100 hands."""
    agg = (rows.groupBy("player", stake_label().alias("stake"), "big_blind")
           .agg(F.sum("num_hands").cast("bigint").alias("hands"),
                F.sum("net").cast(CHIPS).alias("net"),
                F.max("hour").alias("last_hour")))
    net_bb = F.col("net").cast("double") / F.col("big_blind").cast("double")
    return (agg.select("player", "stake", "hands", "net",
                       net_bb.alias("net_bb"), "last_hour",
                       (F.lit(100.0) * net_bb / F.col("hands")).alias("bb_per_100"))
            .orderBy(F.col("last_hour").desc(), F.col("net").desc(), "stake", "player"))


def variant_summary(rows: DataFrame) -> DataFrame:
    """Net and hands per player, subtotalled by variant and stake, with a player total.
    One rollup (a single shuffle), without the all-players row."""
    agg = (rows.select("player", variant().alias("variant"), stake_label().alias("stake"),
                       "num_hands", "net")
           .rollup("player", "variant", "stake")
           .agg(F.sum("num_hands").cast("bigint").alias("hands"),
                F.sum("net").cast(CHIPS).alias("net"),
                F.grouping_id().alias("_g")))
    level = (F.when(F.col("_g") == 0, F.lit("stake"))
             .when(F.col("_g") == 1, F.lit("variant"))
             .when(F.col("_g") == 3, F.lit("player")))
    return (agg.where(F.col("_g") < 7)
            .select("player", level.alias("level"), "variant", "stake", "hands", "net"))


def _running(order: list, part: str = "player") -> Window:
    return (Window.partitionBy(part).orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))


def ring_curve(rows: DataFrame) -> DataFrame:
    """Running profit per player in chips, big blinds and hands, one point per hour
    and stake. A player's series is bounded by hours x stakes played, so the
    per-player window stays small however many hands the player logs."""
    points = (rows.groupBy("player", "hour", stake_label().alias("stake"), "big_blind")
              .agg(F.sum("num_hands").cast("bigint").alias("hands"),
                   F.sum("net").cast(CHIPS).alias("net")))
    w = _running(["hour", "stake"])
    return points.select(
        "player",
        F.row_number().over(w).cast("bigint").alias("point_no"),
        "hour", "stake",
        F.sum("net").over(w).cast(CHIPS).alias("cum_net"),
        F.sum(F.col("net").cast("double") / F.col("big_blind").cast("double")).over(w).alias("cum_bb"),
        F.sum("hands").over(w).cast("bigint").alias("cum_hands"))


# ---------------------------------------------------------------------------
# Leaderboard
# ---------------------------------------------------------------------------

def top_and_bottom(scores: DataFrame, k: int, group_cols: list[str],
                   winners_order: list[Column], losers_order: list[Column]) -> DataFrame:
    """Number rows from 1 per group and side and keep place <= k.

    ``row_number() <= k`` is planned with a per-partition group limit before the
    shuffle, so only k rows per group and side leave each task.
    """
    sides = []
    for side, order in (("winners", winners_order), ("losers", losers_order)):
        w = Window.partitionBy(*group_cols).orderBy(*order)
        sides.append(scores.withColumn("side", F.lit(side))
                     .withColumn("place", F.row_number().over(w).cast("int"))
                     .where(F.col("place") <= k))
    return sides[0].unionByName(sides[1])


def ring_leaderboard(rows: DataFrame, as_of="2024-07-01", k: int = 20, min_bb=None, max_bb=None,
                     limit_type=None, game_type=None, seat_type=None) -> DataFrame:
    """Top and bottom k players by ring net for each of the past day, week, month
    and year. One scan computes the four periods' sums together."""
    rows = filter_ring(rows, min_bb, max_bb, limit_type, game_type, seat_type)
    bounds = {p: period_start(p, as_of) for p in PERIODS}
    rows = counted_once(filter_since(rows, bounds["year"]))
    aggs = []
    for p in PERIODS:
        inside = F.col("hour") > ts_literal(bounds[p])
        aggs.append(F.struct(F.lit(p).alias("period"),
                             F.max(inside).alias("seen"),
                             F.sum(F.when(inside, F.col("net"))).cast(CHIPS).alias("net")).alias(p))
    per_player = rows.groupBy("player").agg(*aggs)
    scores = (per_player.select("player", F.explode(F.array(*PERIODS)).alias("s"))
              .where(F.col("s.seen"))
              .select(F.col("s.period").alias("period"), "player", F.col("s.net").alias("net")))
    board = top_and_bottom(
        scores, k, ["period"],
        winners_order=[F.col("net").desc(), F.col("player")],
        losers_order=[F.col("net").asc(), F.col("player")])
    return board.select("period", "side", "place", "player", "net")


def stake_labels(facts: DataFrame) -> DataFrame:
    """The display label of every distinct stake."""
    return (facts.select("limit_type", "game_type", "seat_type", "small_blind", "big_blind")
            .distinct()
            .withColumn("stake", stake_label()))


def player_sessions(facts: DataFrame, gap_minutes: float = 30) -> DataFrame:
    """Each player's play split where a hand comes more than the gap after the one before.

    Hands are joined within each day first and the day's stretches across days
    after that, so no task holds all hands of a busy player.
    """
    def joined(stretches: DataFrame, *within: str) -> DataFrame:
        by_time = Window.partitionBy(*within).orderBy("started_at", "ended_at")
        pause = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(by_time))
        opened = F.coalesce((pause > int(gap_minutes * 60_000_000)).cast("int"), F.lit(0))
        return (stretches.withColumn("opened", opened).withColumn("session", F.sum("opened").over(by_time))
                .groupBy(*within, "session")
                .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("hands").alias("hands"),
                     F.sum("net").cast(CHIPS).alias("net"), F.sum("net_bb").alias("net_bb"))
                .drop("session"))

    in_blinds = F.when(F.col("big_blind") == 0, 0.0).otherwise(F.col("net").cast("double") / F.col("big_blind").cast("double"))
    hands = facts.select("player", F.to_date("played_at").alias("day"), F.col("played_at").alias("started_at"),
                         F.col("played_at").alias("ended_at"), F.lit(1).cast("long").alias("hands"), "net", in_blinds.alias("net_bb"))
    return joined(joined(hands, "player", "day").drop("day"), "player")


def head_to_head(facts: DataFrame) -> DataFrame:
    """For every two players who shared a hand: hands, contested hands and what each won in those.

    A hand seats at most ten players, so pairing them within each hand grows with the hands.
    """
    seats = facts.select("hand_id", "player", (F.col("vpip") == 1).alias("played"), "net")
    side = lambda name: seats.select("hand_id", *[F.col(c).alias(f"{c}_{name}") for c in ("player", "played", "net")])
    contested = F.col("played_a") & F.col("played_b")
    won = lambda net: F.sum(F.when(contested, F.col(net)).otherwise(F.lit(0).cast(CHIPS))).cast(CHIPS).alias(net)
    return (side("a").join(side("b"), "hand_id").where(F.col("player_a") < F.col("player_b"))
            .groupBy("player_a", "player_b")
            .agg(F.count("*").alias("hands"), F.count_if(contested).alias("contested"), won("net_a"), won("net_b")))
