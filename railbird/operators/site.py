"""Site-wide reports and dimensions: facets, totals, coverage, players and labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railbird.functions.columns import ascii_upper, plain_amount, stake_text, ts_literal
from railbird.operators import ring as R
from railbird.operators import tournaments as T
from railbird.schemas import CHIPS

def player_dimension(*name_sources: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Every distinct exact player name, each with the hex MD5 of its UTF-8 bytes as a
    stable id. With ``existing``, only unseen names are added and old ids stay."""
    names = None
    for src in name_sources:
        part = src.select("player").where(F.col("player").isNotNull())
        names = part if names is None else names.unionByName(part)
    names = names.distinct()
    new = names.select(F.md5(F.encode("player", "UTF-8")).alias("player_id"), "player")
    if existing is None:
        return new
    unseen = new.join(existing.select("player"), "player", "left_anti")
    return existing.select("player_id", "player").unionByName(unseen.select("player_id", "player"))


def find_players(names, *name_sources: DataFrame) -> DataFrame:
    """Resolve a typed, comma-separated list to stored spellings, ignoring ASCII case.

    Items are trimmed, empties dropped and only the first ten kept; an item with
    characters other than ASCII letters, digits, '_' and '-' is invalid.
    """
    items = [i for i in R.listed_names(names)[:R.MAX_LISTED_PLAYERS] if all(
        c.isascii() and (c.isalnum() or c in "_-") for c in i)]
    stored = None
    for src in name_sources:
        part = src.select("player")
        stored = part if stored is None else stored.unionByName(part)
    stored = stored.distinct().withColumn("_key", ascii_upper("player"))
    spark = stored.sparkSession
    queries = spark.createDataFrame([(i, i.upper()) for i in items] or [("", "\u0000")],
                                    "query string, _key string")
    if not items:
        queries = queries.limit(0)
    return (stored.join(F.broadcast(queries), "_key")
            .select("query", "player").distinct())


def attach_labels(rollup: DataFrame, code_labels: DataFrame) -> DataFrame:
    """Labels for the limit, game and seat codes of each rollup row; a missing code
    gives a null label and rows are never dropped or repeated."""
    labels = code_labels.dropDuplicates(["domain", "code"])
    out = rollup
    for domain, col, name in (("limit", "limit_type", "limit_label"),
                              ("game", "game_type", "game_label"),
                              ("seats", "seat_type", "seat_label")):
        lk = labels.where(F.col("domain") == domain).select(
            F.col("code").alias(col), F.col("label").alias(name))
        out = out.join(lk, col, "left")
    return out


def facets(facts: DataFrame, entries: DataFrame) -> DataFrame:
    """Menu values: ring stakes, buy-ins and scheduled series, numbered within each kind."""
    stakes = (facts.select("small_blind", "big_blind").distinct()
              .select(F.lit("stake").alias("kind"), stake_text("small_blind", "big_blind").alias("value"),
                      F.col("big_blind").alias("amount"), F.lit(None).cast("boolean").alias("krill"),
                      F.col("big_blind").alias("_o1"), F.col("small_blind").alias("_o2"),
                      F.lit(None).cast("boolean").alias("_o3"), F.lit(None).cast("string").alias("_o4")))
    buy_ins = (entries.select("buy_in").distinct()
               .select(F.lit("buy_in").alias("kind"), plain_amount("buy_in").alias("value"),
                       F.col("buy_in").alias("amount"), F.lit(None).cast("boolean").alias("krill"),
                       F.col("buy_in").alias("_o1"), F.lit(None).cast(CHIPS).alias("_o2"),
                       F.lit(None).cast("boolean").alias("_o3"), F.lit(None).cast("string").alias("_o4")))
    series = (entries.where(F.col("scheduled")).select("series", "buy_in", "krill").distinct()
              .select(F.lit("series").alias("kind"), F.col("series").alias("value"),
                      F.col("buy_in").alias("amount"), "krill",
                      F.col("buy_in").alias("_o1"), F.lit(None).cast(CHIPS).alias("_o2"),
                      F.col("krill").alias("_o3"), F.col("series").alias("_o4")))
    allk = stakes.unionByName(buy_ins).unionByName(series)
    w = Window.partitionBy("kind").orderBy("_o1", "_o2", "_o3", "_o4")
    return allk.select("kind", F.row_number().over(w).cast("int").alias("item_no"),
                       "value", "amount", "krill")


def site_totals(facts: DataFrame, results: DataFrame, name_col: str = "tourney_name") -> DataFrame:
    """Distinct ring hands, distinct (name, end) tournaments and distinct exact player
    names, counted in one aggregation over both tables."""
    ring = facts.select("hand_id", F.lit(None).cast("string").alias("_name"),
                        F.lit(None).cast("timestamp").alias("_ended"), "player")
    tour = results.select(F.lit(None).cast("bigint").alias("hand_id"), F.col(name_col).alias("_name"),
                          F.col("ended_at").alias("_ended"), "player")
    return ring.unionByName(tour).agg(
        F.count_distinct("hand_id").cast("bigint").alias("hands"),
        F.count_distinct("_name", "_ended").cast("bigint").alias("tournaments"),
        F.count_distinct("player").cast("bigint").alias("players"))


def _as_of(value) -> dt.datetime:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return value.replace(tzinfo=None)


def coverage_series(facts: DataFrame, results: DataFrame, as_of="2024-07-01 00:00:00",
                    ring_time: str = "played_at", tourney_time: str = "ended_at") -> DataFrame:
    """Per feed, 1 or 0 for every hour from the earliest hour of either feed up to
    but excluding ``as_of`` truncated to the hour.

    The hour grid grows with the time span, not with the data: each feed's data
    is first reduced to its distinct hours, and the grid is exploded from one
    row per feed.
    """
    now = _as_of(as_of).replace(minute=0, second=0, microsecond=0)
    limit = ts_literal(now)
    ring = (facts.where(F.col(ring_time) < limit)
            .select(F.lit("ring").alias("feed"), F.date_trunc("hour", ring_time).alias("hour")))
    tour = (results.where(F.col(tourney_time) < limit)
            .select(F.lit("tournament").alias("feed"), F.date_trunc("hour", tourney_time).alias("hour")))
    seen = ring.unionByName(tour).distinct()
    first = seen.agg(F.min("hour").alias("first"))
    last = limit - F.expr("INTERVAL 1 HOUR")
    grid = (first.where(F.col("first") <= last)
            .select("first", F.explode(F.array(F.lit("ring"), F.lit("tournament"))).alias("feed"))
            .select("feed", F.explode(F.sequence("first", last, F.expr("INTERVAL 1 HOUR"))).alias("hour")))
    return (grid.join(seen.withColumn("_hit", F.lit(1)), ["feed", "hour"], "left")
            .select("feed", "hour", F.coalesce("_hit", F.lit(0)).cast("int").alias("covered")))


def uptime(coverage: DataFrame) -> DataFrame:
    """Per feed: percent of hours with data and the date of the series' first hour."""
    return coverage.groupBy("feed").agg(
        (F.lit(100.0) * F.avg(F.col("covered").cast("double"))).alias("uptime_pct"),
        F.to_date(F.min("hour")).alias("start_date"))


def player_totals(facts: DataFrame, entries: DataFrame) -> DataFrame:
    """Ring and tournament totals per exact player name; either side may be missing."""
    ring = facts.groupBy("player").agg(F.count(F.lit(1)).alias("ring_hands"),
                                       F.sum("net").cast(CHIPS).alias("ring_net"))
    tour = entries.groupBy("player").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("net").cast(CHIPS).alias("tourney_net"),
        (F.lit(100.0) * F.sum(F.col("roi").cast("double") * F.col("buy_in").cast("double"))
         / (F.lit(T.CURVE_ROI_OFFSET) + F.sum(F.col("buy_in").cast("double")))).alias("tourney_roi"))
    both = ring.join(tour, "player", "full_outer")
    zero = F.lit(0).cast(CHIPS)
    return both.select(
        "player",
        F.coalesce("ring_hands", F.lit(0)).cast("bigint").alias("ring_hands"),
        F.coalesce("ring_net", zero).alias("ring_net"),
        F.coalesce("games", F.lit(0)).cast("bigint").alias("games"),
        F.coalesce("tourney_net", zero).alias("tourney_net"),
        "tourney_roi",
        (F.coalesce("ring_net", zero) + F.coalesce("tourney_net", zero)).cast(CHIPS).alias("total_net"))


def player_profile(facts: DataFrame, entries: DataFrame, player: str, k: int = 10) -> DataFrame:
    """One player's whole profile as tagged rows: stake rows, variant subtotals,
    totals, ring and tournament curve points, buy-in rows and recent tournaments.

    The player is chosen case-insensitively; the filter is applied before any
    aggregation so only that player's rows are read past the scan.
    """
    key = player.strip().upper()
    mine = facts.where(ascii_upper("player") == key)
    mine_t = entries.where(ascii_upper("player") == key)
    rows = R.fact_rows(mine)

    def tag(df: DataFrame, section: str, label, order, values: dict) -> DataFrame:
        return df.select(
            F.lit(section).alias("section"), "player",
            label.cast("string").alias("label"), order.cast("string").alias("sort_key"),
            F.to_json(F.struct(*[v.alias(k) for k, v in values.items()])).alias("values"))

    stakes = R.stake_summary(rows)
    variants = R.variant_summary(rows)
    totals = player_totals(mine, mine_t)
    rcurve = R.ring_curve(rows)
    tcurve = T.tournament_curve(mine_t)
    buyins = T.buy_in_summary(mine_t)
    recent = T.recent_tournaments(mine_t, k)
    c = F.col
    parts = [
        tag(stakes, "stake", c("stake"), F.date_format("last_hour", "yyyy-MM-dd HH:mm"),
            {"hands": c("hands"), "net": c("net"), "net_bb": c("net_bb"), "bb_per_100": c("bb_per_100"),
             "last_hour": c("last_hour")}),
        tag(variants, "variant", F.concat_ws(" ", "level", "variant", "stake"), c("level"),
            {"hands": c("hands"), "net": c("net")}),
        tag(totals, "totals", F.lit("totals"), F.lit(""),
            {"ring_hands": c("ring_hands"), "ring_net": c("ring_net"), "games": c("games"),
             "tourney_net": c("tourney_net"), "tourney_roi": c("tourney_roi"), "total_net": c("total_net")}),
        tag(rcurve, "ring_curve", c("stake"), F.lpad(c("point_no").cast("string"), 12, "0"),
            {"hour": c("hour"), "cum_net": c("cum_net"), "cum_bb": c("cum_bb"), "cum_hands": c("cum_hands")}),
        tag(tcurve, "tournament_curve", c("name"), F.lpad(c("point_no").cast("string"), 12, "0"),
            {"ended_at": c("ended_at"), "cum_net": c("cum_net"), "cum_games": c("cum_games"),
             "cum_roi": c("cum_roi")}),
        tag(buyins, "buy_in", plain_amount("buy_in"), F.lpad(c("buy_in").cast("string"), 20, "0"),
            {"games": c("games"), "net": c("net"), "roi": c("roi"), "itm_share": c("itm_share"),
             "mean_percentile": c("mean_percentile")}),
        tag(recent, "recent", c("name"), F.lpad(c("n").cast("string"), 4, "0"),
            {"ended_at": c("ended_at"), "field_size": c("field_size"), "buy_in": c("buy_in"),
             "net": c("net"), "rank": c("rank"), "roi_pct": c("roi_pct")}),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def format_report(facts: DataFrame, entries: DataFrame) -> DataFrame:
    """Display text for report values, one text line per row: player totals with
    thousands separators and up to two decimals, and every tournament curve point
    as a comma-separated line (long date, running net, games, ROI). Curves are
    rendered point by point, never gathered into one value per player."""
    totals = player_totals(facts, entries)
    last = entries.groupBy("player").agg(F.max("ended_at").alias("_last"))
    total_text = totals.join(last, "player", "left").select(
        F.lit("totals").alias("section"), "player", F.lit(0).cast("bigint").alias("point_no"),
        F.concat_ws(", ",
                    F.concat(F.lit("ring net "), F.format_number("ring_net", 2)),
                    F.concat(F.lit("hands "), F.format_number(F.col("ring_hands").cast("double"), 0)),
                    F.concat(F.lit("tournament net "), F.format_number("tourney_net", 2)),
                    F.concat(F.lit("total net "), F.format_number("total_net", 2)),
                    F.concat(F.lit("last tournament "),
                             F.coalesce(F.date_format("_last", "EEEE dd. MMMM yyyy"), F.lit("-")))
                    ).alias("text"))
    curve = T.tournament_curve(entries)
    point_text = curve.select(
        F.lit("tournament_curve").alias("section"), "player", "point_no",
        F.concat_ws(",", F.date_format("ended_at", "EEEE dd. MMMM yyyy"),
                    F.format_number("cum_net", 2), F.col("cum_games").cast("string"),
                    F.format_number(F.col("cum_roi"), 2)).alias("text"))
    return total_text.unionByName(point_text)


def fees_paid(rake_shares: DataFrame, entries: DataFrame) -> DataFrame:
    """What each player paid per month: shares of ring rake and fees of tournament entries."""
    ring = rake_shares.select("player", F.col("played_at").alias("at"), F.lit(1).alias("hand"), "rake",
                              F.lit(0).alias("entry"), F.lit(0).cast(CHIPS).alias("fee"))
    tournaments = entries.select("player", F.col("ended_at").alias("at"), F.lit(0).alias("hand"), F.lit(0.0).alias("rake"),
                                 F.lit(1).alias("entry"), "fee")
    return (ring.union(tournaments).groupBy("player", F.trunc("at", "month").alias("month"))
            .agg(F.sum("hand").alias("hands"), F.sum("rake").alias("rake"), F.sum("entry").alias("tournaments"),
                 F.coalesce(F.sum("fee"), F.lit(0)).cast(CHIPS).alias("fees"))
            .withColumn("total", F.col("rake") + F.col("fees").cast("double")))


def player_swings(facts: DataFrame) -> DataFrame:
    """Per player, the spread of ring results per 100 hands and the largest fall of the running net.

    ``sd_100`` is in big blinds. The fall is the first of its size and starts
    after the latest of the highest points before it. Running values are found
    within each day and carried over from day to day, so no task holds all
    hands of a busy player.
    """
    in_blinds = F.when(F.col("big_blind") == 0, 0.0).otherwise(F.col("net").cast("double") / F.col("big_blind").cast("double"))
    hands = facts.select("player", "hand_id", "played_at", F.to_date("played_at").alias("day"), in_blinds.alias("blinds"),
                         F.col("net").alias("won"))
    points = (T.running_totals(hands, ["played_at", "hand_id"], F.col("day"), {"running": F.col("won")})
              .withColumn("point", F.struct(F.col("running").cast(CHIPS).alias("height"), F.col("point_no").alias("no"))))

    earlier_days = Window.partitionBy("player").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (points.groupBy("player", "day").agg(F.max("point").alias("top"))
               .select("player", "day", F.max("top").over(earlier_days).alias("earlier_top")))
    so_far = Window.partitionBy("player", "day").orderBy("point_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.struct(F.lit(0).cast(CHIPS).alias("height"), F.lit(0).cast("long").alias("no"))
    falls = (points.withColumn("day_top", F.max("point").over(so_far)).join(earlier, ["player", "day"])
             .withColumn("top", F.greatest(start, "earlier_top", "day_top"))
             .withColumn("fall", (F.col("top.height") - F.col("point.height")).cast(CHIPS)))
    worst = falls.groupBy("player").agg(
        F.count("*").alias("hands"), (10 * F.stddev_samp("blinds")).alias("sd_100"),
        F.max(F.struct("fall", (-F.col("point_no")).alias("minus_no"), "top", "played_at")).alias("w"))

    number, last = F.col("point_no"), -F.col("w.minus_no")
    fell = F.col("w.fall") > 0
    return (points.select("player", "point_no", "played_at", "point").join(worst, "player")
            .groupBy("player", "hands", "sd_100", "w")
            .agg(F.max(F.when(number == F.col("w.top.no") + 1, F.col("played_at"))).alias("first_at"),
                 F.max((number > last) & (F.col("point.height") >= F.col("w.top.height"))).alias("back"))
            .select("player", "hands", "sd_100", F.col("w.fall").alias("downswing"), F.when(fell, F.col("first_at")).alias("started_at"),
                    F.when(fell, F.col("w.played_at")).alias("ended_at"),
                    F.when(fell, last - F.col("w.top.no")).otherwise(0).cast("long").alias("swing_hands"),
                    F.when(fell, F.col("back")).alias("recovered")))
