"""Tournament results: parsing result blocks, deriving entries, and the reports.

An *entry* is one finisher of one tournament, keyed by (name, ended_at, player).
A tournament is identified by the pair (name, ended_at), never by its name
alone, because series reuse names.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railbird.functions.columns import (
    PERIODS, ascii_upper, cents, half_even_hundredths, is_krill, is_turbo, period_start, series_name,
    ts_literal)
from railbird.operators.ring import parse_player_list, top_and_bottom
from railbird.schemas import CHIPS

# The fourteen labelled header lines of a result block, in their required order.
HEADER_LABELS = ["Name", "Trunc_name", "Date", "Seats", "Limit", "Game", "Buyin", "Rake",
                 "SNG", "Scheduled", "MTT", "GTD", "Krill", "Turbo"]

RESULT_BLOCK = ("^" + "".join(f"{label}: ([^\\n]*);\\n" for label in HEADER_LABELS)
                + r"Player: (.*;);\s*$")
ITEM = r"([^,;]*),(-?\d+),([0-9.]*);"

# Weighted-ROI offsets: the buy-in summary and the running curve use different ones.
SUMMARY_ROI_OFFSET = 0.0001
CURVE_ROI_OFFSET = 0.00001
METRICS = ["net", "roi", "itm", "percentile"]
KIND_FLAGS = ["sng", "scheduled", "mtt", "krill", "turbo"]


def parse_result_blocks(records: DataFrame) -> DataFrame:
    """Tournament records ``(path, record_no, text)`` to one row per block with the
    fourteen fields and the list of finishers; ``ok`` is false for blocks whose
    header lines are not all present in order or that list no player."""
    def field(i: int) -> Column:
        return F.regexp_extract("text", RESULT_BLOCK, i)

    def flag(i: int) -> Column:
        return field(i) == "1"

    items = F.regexp_extract_all(field(15), F.lit(ITEM), 0)
    parsed = records.select(
        "path", "record_no", "text",
        F.col("text").rlike(RESULT_BLOCK).alias("matched"), (F.regexp_replace(field(15), ITEM, "") == "").alias("whole"),
        field(1).alias("name"), field(2).alias("series"),
        F.try_to_timestamp(field(3), F.lit("yyyy-MM-dd HH:mm")).alias("ended_at"),
        field(4).try_cast("int").alias("seats"),
        field(5).alias("limit_type"), field(6).alias("game_type"),
        field(7).try_cast(CHIPS).alias("buy_in"), field(8).try_cast(CHIPS).alias("fee"),
        flag(9).alias("sng"), flag(10).alias("scheduled"), flag(11).alias("mtt"),
        flag(12).alias("gtd"), flag(13).alias("krill"), flag(14).alias("turbo"),
        F.transform(items, lambda it: F.struct(
            F.regexp_extract(it, ITEM, 1).alias("player"),
            F.regexp_extract(it, ITEM, 2).try_cast("int").alias("rank"),
            F.regexp_extract(it, ITEM, 3).try_cast(CHIPS).alias("prize"))).alias("finishers"),
    )
    # The list is items from end to end; anything between them makes the block unusable.
    ok = (F.col("matched") & F.col("whole") & F.col("ended_at").isNotNull() & (F.size("finishers") > 0)
          & F.col("buy_in").isNotNull())
    return parsed.withColumn("ok", ok)


def tournament_results(records: DataFrame) -> DataFrame:
    """One row per finisher of every well-formed result block."""
    return finishers(parse_result_blocks(records))


def finishers(blocks: DataFrame) -> DataFrame:
    """One row per finisher of the parsed blocks that are well formed."""
    return (blocks.where("ok").select(
        "path", "record_no", "name", "series", "ended_at", "seats", "limit_type", "game_type",
        "buy_in", "fee", "sng", "scheduled", "mtt", "gtd", "krill", "turbo",
        F.size("finishers").cast("int").alias("field_size"), F.inline("finishers"))
        .select("path", "record_no", "name", "series", "ended_at", "seats", "limit_type",
                "game_type", "buy_in", "fee", "sng", "scheduled", "mtt", "gtd", "krill",
                "turbo", "player", "rank", "prize", "field_size"))


def first_records(rows: DataFrame, key: list[str]) -> DataFrame:
    """Keep, per key, the row from the smallest path, then the earliest record."""
    w = Window.partitionBy(*key).orderBy("path", "record_no")
    return rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def name_features(results: DataFrame, name_col: str = "tourney_name") -> DataFrame:
    """Series name and krill and turbo flags of every distinct tournament name."""
    names = results.select(F.col(name_col).alias("name")).distinct()
    return names.select("name", series_name("name").alias("series"),
                        is_krill("name").alias("krill"), is_turbo("name").alias("turbo"))


def derive_entry_columns(df: DataFrame) -> DataFrame:
    """Net, percentile, ROI and money flag from name, rank, prize, buy-in and field size.

    Percentile and ROI are exact decimals rounded half to even; ROI of a free
    entry is 0.
    """
    prize = F.coalesce(F.col("prize"), F.lit(0).cast(CHIPS))
    net = (prize - F.col("buy_in")).cast(CHIPS)
    # percentile = 100 * (rank - 0.5) / field_size = (2 * rank - 1) * 50 / field_size
    pct = half_even_hundredths((F.col("rank") * 2 - 1) * 50, F.col("field_size"))
    roi = F.when(F.col("buy_in") == 0, F.lit(0).cast("decimal(18,2)")).otherwise(
        half_even_hundredths(cents(net), cents(F.col("buy_in"))))
    return df.withColumns({
        "net": net, "percentile": pct, "roi": roi, "itm": prize > 0,
        "series": series_name("name"), "krill": is_krill("name"), "turbo": is_turbo("name"),
    })


ENTRY_COLUMNS = ["name", "series", "ended_at", "player", "rank", "field_size", "seats",
                 "limit_type", "game_type", "buy_in", "fee", "net", "percentile", "roi",
                 "sng", "scheduled", "mtt", "gtd", "krill", "turbo", "itm", "prize"]
ENTRY_SCHEMA = ("name string, series string, ended_at timestamp, player string, rank int, field_size int, seats int, "
                "limit_type string, game_type string, buy_in decimal(18,2), fee decimal(18,2), net decimal(18,2), "
                "percentile decimal(18,2), roi decimal(18,2), sng boolean, scheduled boolean, mtt boolean, gtd boolean, "
                "krill boolean, turbo boolean, itm boolean, prize decimal(18,2)")


def tournament_entries(results: DataFrame) -> DataFrame:
    """Entries from stored tournament results: one row per (name, ended_at, player),
    keeping the smallest rank when a key repeats."""
    w = Window.partitionBy("tourney_name", "ended_at", "player").orderBy(
        "rank", F.col("prize").desc_nulls_last(), "field_size")
    first = (results.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
             .withColumnRenamed("tourney_name", "name"))
    return derive_entry_columns(first).select(*ENTRY_COLUMNS)


# ---------------------------------------------------------------------------
# Filters
# ---------------------------------------------------------------------------

def filter_tournaments(entries: DataFrame, min_buy_in=None, max_buy_in=None, limit_type=None,
                       game_type=None, seats=None, kind=None, name=None, series=None) -> DataFrame:
    """Inclusive buy-in range, code equality, one type flag being true, exact name
    or series; None skips a predicate."""
    cond = F.lit(True)
    if min_buy_in is not None:
        cond &= F.col("buy_in") >= F.lit(min_buy_in).cast(CHIPS)
    if max_buy_in is not None:
        cond &= F.col("buy_in") <= F.lit(max_buy_in).cast(CHIPS)
    for col, value in (("limit_type", limit_type), ("game_type", game_type), ("seats", seats),
                       ("name", name), ("series", series)):
        if value is not None:
            cond &= F.col(col) == value
    if kind is not None:
        if kind not in KIND_FLAGS:
            raise ValueError(f"unknown tournament kind {kind!r}; expected one of {KIND_FLAGS}")
        cond &= F.col(kind)
    return entries.where(cond)


def filter_ended_between(entries: DataFrame, start=None, end=None) -> DataFrame:
    """ended_at truncated to the minute between start and end, both inclusive,
    written as a half-open range on the raw column so it reaches the scan."""
    def minute(v):
        v = dt.datetime.fromisoformat(v) if isinstance(v, str) else v
        return v.replace(second=0, microsecond=0, tzinfo=None)
    if start is not None:
        entries = entries.where(F.col("ended_at") >= ts_literal(minute(start)))
    if end is not None:
        entries = entries.where(F.col("ended_at") < ts_literal(minute(end) + dt.timedelta(minutes=1)))
    return entries


# ---------------------------------------------------------------------------
# Reports
# ---------------------------------------------------------------------------

def _weighted_roi(offset: float) -> Column:
    return (F.sum(F.col("roi").cast("double") * F.col("buy_in").cast("double"))
            / (F.lit(offset) + F.sum(F.col("buy_in").cast("double"))))


def buy_in_summary(entries: DataFrame) -> DataFrame:
    """Per player and buy-in: games, net, weighted ROI, ITM share, mean percentile."""
    return (entries.groupBy("player", "buy_in")
            .agg(F.count(F.lit(1)).alias("games"),
                 F.sum("net").cast(CHIPS).alias("net"),
                 _weighted_roi(SUMMARY_ROI_OFFSET).alias("roi"),
                 (F.sum(F.col("itm").cast("int")) / F.count(F.lit(1))).alias("itm_share"),
                 F.avg(F.col("percentile").cast("double")).alias("mean_percentile"))
            .orderBy("player", "buy_in"))


def _score(metric: str) -> Column:
    if metric == "net":
        return F.sum("net").cast(CHIPS)
    if metric == "roi":
        return F.round(F.lit(100.0) * _weighted_roi(SUMMARY_ROI_OFFSET), 2).cast(CHIPS)
    if metric == "itm":
        return F.round(F.lit(100.0) * F.sum(F.col("itm").cast("int")) / F.count(F.lit(1)), 2).cast(CHIPS)
    if metric == "percentile":
        return F.round(F.avg(F.col("percentile").cast("double")), 2).cast(CHIPS)
    raise ValueError(f"unknown metric {metric!r}; expected one of {METRICS}")


def tournament_scores(entries: DataFrame, metric: str = "net", min_n: int = 5,
                      max_n: int = 1000, group_cols: list[str] | None = None) -> DataFrame:
    """Per player (and optional extra groups): games and the chosen score, keeping
    players whose game count lies in [min_n, max_n]."""
    group_cols = group_cols or []
    return (entries.groupBy(*group_cols, "player")
            .agg(F.count(F.lit(1)).alias("games"), _score(metric).alias("score"))
            .where(F.col("games").between(min_n, max_n)))


def tournament_leaderboard(entries: DataFrame, metric: str = "net", min_n: int = 5,
                           max_n: int = 1000, k: int = 20, as_of="2024-07-01", **filters) -> DataFrame:
    """Best and worst k players by a metric for each trailing period.

    Each entry is tagged with every period it falls in (at most four copies),
    then one aggregation scores all periods at once.
    """
    entries = filter_tournaments(entries, **filters)
    bounds = {p: period_start(p, as_of) for p in PERIODS}
    entries = entries.where(F.col("ended_at") > ts_literal(bounds["year"]))
    periods = F.filter(F.array(*[F.lit(p) for p in PERIODS]),
                       lambda p: F.col("ended_at") > F.when(p == "day", ts_literal(bounds["day"]))
                       .when(p == "week", ts_literal(bounds["week"]))
                       .when(p == "month", ts_literal(bounds["month"]))
                       .otherwise(ts_literal(bounds["year"])))
    tagged = entries.select("*", F.explode(periods).alias("period"))
    scores = tournament_scores(tagged, metric, min_n, max_n, group_cols=["period"])
    high = [F.col("score").desc(), F.col("games").asc(), F.col("player")]
    low = [F.col("score").asc(), F.col("games").desc(), F.col("player")]
    winners, losers = (low, high) if metric == "percentile" else (high, low)
    board = top_and_bottom(scores, k, ["period"], winners_order=winners, losers_order=losers)
    return board.select("period", "side", "place", "player", "games", "score")


def running_totals(df: DataFrame, order: list[str], bucket: Column, sums: dict[str, Column]) -> DataFrame:
    """Per player running sums in ``order``, safe for players with huge histories.

    A player's rows are first summed per ``bucket`` (a coarse, time-based
    prefix of the order); the bucket totals are prefix-summed over the player's
    buckets, and the running sums within each (player, bucket) are added on
    top. No task ever holds more than one bucket of one player's rows, and the
    per-player series of bucket totals is bounded by the number of buckets.
    ``point_no`` numbers the rows from 1 per player.
    """
    names = list(sums)
    rows = df.withColumn("_bucket", bucket).select(
        "*", *[v.alias(f"_v_{k}") for k, v in sums.items()])
    totals = rows.groupBy("player", "_bucket").agg(
        F.count(F.lit(1)).alias("_t_rows"), *[F.sum(f"_v_{k}").alias(f"_t_{k}") for k in names])
    before = (Window.partitionBy("player").orderBy("_bucket")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(
        "player", "_bucket",
        *[F.coalesce(F.sum(f"_t_{k}").over(before), F.lit(0)).alias(f"_o_{k}")
          for k in ["rows"] + names])
    within = (Window.partitionBy("player", "_bucket").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = rows.select("*", F.row_number().over(within).alias("_l_rows"),
                        *[F.sum(f"_v_{k}").over(within).alias(f"_l_{k}") for k in names])
    joined = local.join(offsets, ["player", "_bucket"])
    return joined.select(
        *df.columns,
        (F.col("_o_rows") + F.col("_l_rows")).cast("bigint").alias("point_no"),
        *[(F.col(f"_o_{k}") + F.col(f"_l_{k}")).alias(k) for k in names])


def tournament_curve(entries: DataFrame) -> DataFrame:
    """Running net, games and ROI per player in order of end time, then name."""
    run = running_totals(
        entries.select("player", "ended_at", "name", "net", "roi", "buy_in"),
        order=["ended_at", "name"],
        bucket=F.date_trunc("day", "ended_at"),
        sums={"cum_net": F.col("net"),
              "cum_games": F.lit(1).cast("bigint"),
              "_w": F.col("roi").cast("double") * F.col("buy_in").cast("double"),
              "_b": F.col("buy_in").cast("double")})
    return run.select(
        "player", "point_no", "ended_at", "name",
        F.col("cum_net").cast(CHIPS).alias("cum_net"),
        F.col("cum_games").cast("bigint").alias("cum_games"),
        (F.lit(100.0) * F.col("_w") / (F.lit(CURVE_ROI_OFFSET) + F.col("_b"))).alias("cum_roi"))


def recent_tournaments(entries: DataFrame, k: int = 10) -> DataFrame:
    """Each player's latest k entries, numbered from 1 (a per-task group limit
    runs before the shuffle)."""
    w = Window.partitionBy("player").orderBy(F.col("ended_at").desc(), F.col("name"))
    return (entries.withColumn("n", F.row_number().over(w).cast("int")).where(F.col("n") <= k)
            .select("player", "n", "name", "ended_at", "field_size", "buy_in", "net", "rank",
                    (F.col("roi") * 100).cast(CHIPS).alias("roi_pct")))


# ---------------------------------------------------------------------------
# Participant search
# ---------------------------------------------------------------------------

def _keys(entries: DataFrame) -> DataFrame:
    return entries.select("name", "ended_at").distinct()


def _matches(entries: DataFrame, players) -> tuple[DataFrame, int]:
    names = sorted({p.upper() for p in parse_player_list(players)})
    hits = (entries.where(ascii_upper("player").isin(names))
            .select("name", "ended_at", ascii_upper("player").alias("_who")))
    return hits, len(names)


def with_all(entries: DataFrame, players) -> DataFrame:
    """Tournaments that every listed player entered (one pass: distinct matched
    names per tournament equal the list size)."""
    hits, n = _matches(entries, players)
    if n == 0:
        return hits.select("name", "ended_at").limit(0)
    return (hits.groupBy("name", "ended_at").agg(F.count_distinct("_who").alias("_n"))
            .where(F.col("_n") == n).select("name", "ended_at"))


def with_any(entries: DataFrame, players) -> DataFrame:
    """Tournaments that at least one listed player entered."""
    hits, _ = _matches(entries, players)
    return hits.select("name", "ended_at").distinct()


def with_none(entries: DataFrame, players) -> DataFrame:
    """Tournaments none of the listed players entered."""
    return _keys(entries).join(with_any(entries, players), ["name", "ended_at"], "left_anti")


def with_not_all(entries: DataFrame, players) -> DataFrame:
    """Tournaments at least one listed player did not enter."""
    return _keys(entries).join(with_all(entries, players), ["name", "ended_at"], "left_anti")


PARTICIPANT_MODES = {"all": with_all, "any": with_any, "none": with_none, "not_all": with_not_all}


def search_tournaments(entries: DataFrame, start=None, end=None, players=None, mode: str = "any",
                       **filters) -> DataFrame:
    """Tournaments by time, type and participants, each with its full standings."""
    if mode not in PARTICIPANT_MODES:
        raise ValueError(f"unknown mode {mode!r}; expected one of {sorted(PARTICIPANT_MODES)}")
    in_time = filter_ended_between(entries, start, end)
    chosen = in_time
    if filters:
        chosen = chosen.join(_keys(filter_tournaments(in_time, **filters)), ["name", "ended_at"], "left_semi")
    if players is not None:
        chosen = chosen.join(PARTICIPANT_MODES[mode](in_time, players), ["name", "ended_at"], "left_semi")
    standing = F.struct(F.col("rank").alias("rank"), F.col("player").alias("player"),
                        F.coalesce("prize", F.lit(0).cast(CHIPS)).alias("prize"),
                        F.col("net").alias("net"))
    grouped = (chosen.groupBy("name", "ended_at")
               .agg(F.max("field_size").alias("field_size"), F.max("buy_in").alias("buy_in"),
                    F.array_sort(F.collect_list(standing)).alias("_s")))
    return (grouped.select(
        "name", "ended_at", "field_size", "buy_in",
        F.transform("_s", lambda s: F.struct(s["player"].alias("player"), s["rank"].alias("rank"),
                                             s["prize"].alias("prize"), s["net"].alias("net")))
        .alias("standings"))
        .orderBy(F.col("ended_at").desc(), "name"))
