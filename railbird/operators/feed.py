"""The recorded feed, batch forms: hands, tournaments, tables, logins, chat and stalls.

Packets arrive interleaved across tables and tournaments and carry an explicit
``seq``; every ordering here is on ``seq``. Two patterns recur:

* *Carry forward* ("the latest marker at or before this row") is computed in
  two levels, within fixed ``seq`` chunks and then across chunk summaries, so
  one busy table or the global info-line order never lands in one task.
* A tournament finish is the first complete standings list after each
  activation of its name, so it is a grouped minimum once every list carries
  its latest activation. The streaming capture reuses the same function.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railbird.functions.columns import game_codes, is_krill, is_turbo, plain_amount, series_name, split_buy_in
from railbird.schemas import CHIPS
from railbird.sources.archive import write_text_files
from railbird.sources.packets import packet_rows

# Rows per carry-forward chunk, in seq units.
SEQ_CHUNK = 1 << 16
# A finish less than this many seconds after the previous finish of the same name is a repeat.
DUPLICATE_FINISH_SECONDS = 30
# Players at a ring table from which on it counts as active.
ACTIVE_FROM = 2
HAND_START = "Hand #"
HAND_END = "Rake ("
NO_RAKE_LINE = "Rake (0)"
NAME_LINE = "Tournament name:"
TOURNAMENT_COMMANDS = ["PlayerInfo", "TableInfo", "TournamentLobby"]


def carry_forward(df: DataFrame, part: list[str], order: list[str], value: str, out: str,
                  chunk: int = SEQ_CHUNK) -> DataFrame:
    """``out`` = max of ``value`` over rows of the same ``part`` at or before this row.

    ``value`` is null on ordinary rows and an increasing key (or a struct led by
    one) on marker rows, so the max is the latest marker. Computed within
    ``seq // chunk`` chunks, then completed with the running max of earlier
    chunks' maxima, a table of one row per (part, chunk).
    """
    d = df.withColumn("_chunk", F.floor(F.col("seq") / F.lit(chunk)))
    local = Window.partitionBy(*part, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_local", F.max(value).over(local))
    per_chunk = d.groupBy(*part, "_chunk").agg(F.max(value).alias("_cm"))
    earlier = Window.partitionBy(*part).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prev = per_chunk.select(*part, "_chunk", F.max("_cm").over(earlier).alias("_prev"))
    return (d.join(prev, [*part, "_chunk"], "left")
            .withColumn(out, F.greatest("_local", "_prev"))
            .drop("_chunk", "_local", "_prev"))


# ---------------------------------------------------------------------------
# Ring hands
# ---------------------------------------------------------------------------

def history_lines(packets: DataFrame) -> DataFrame:
    """(seq, received_at, table, line) of History packets with a table and a line."""
    f = F.col("fields")
    return (packets.where(F.col("command") == "History")
            .select("seq", "received_at", f["Table"].alias("table"), f["Text"].alias("line"))
            .where(F.col("table").isNotNull() & F.col("line").isNotNull()))


def assemble(packets: DataFrame, rakeless: DataFrame, only_rakeless: bool = False) -> DataFrame:
    """Complete hands per table from interleaved history lines.

    A 'Hand #' line starts a hand and discards an unfinished one; a 'Rake (' line
    ends it; lines outside a hand are dropped. On listed no-rake tables the next
    header ends the hand instead, 'Rake (0)' is appended and the table name is
    replaced by its alias. Hands still open at the end give no row.
    """
    lines = history_lines(packets)
    aliases = rakeless.select(F.col("table_name").alias("table"), "alias")
    lines = lines.join(aliases, "table", "inner" if only_rakeless else "left")
    lines = lines.withColumn("_start", F.when(F.col("line").startswith(HAND_START), F.col("seq")))
    lines = carry_forward(lines, ["table"], ["seq"], "_start", "first_seq").where(F.col("first_seq").isNotNull())
    sessions = lines.groupBy("table", "first_seq").agg(
        F.first("alias", ignorenulls=True).alias("alias"),
        F.min(F.when(F.col("line").startswith(HAND_END), F.col("seq"))).alias("_rake"),
        F.collect_list(F.struct("seq", "line")).alias("_lines"))
    last_start = lines.where(F.col("_start").isNotNull()).groupBy("table").agg(F.max("seq").alias("_last"))
    sessions = sessions.join(last_start, "table", "left")
    ordered = F.array_sort("_lines")
    normal_text = F.array_join(F.transform(F.filter(ordered, lambda x: x["seq"] <= F.col("_rake")),
                                           lambda x: x["line"]), "\n")
    rakeless_text = F.replace(
        F.concat(F.array_join(F.transform(ordered, lambda x: x["line"]), "\n"), F.lit("\n" + NO_RAKE_LINE)),
        F.col("table"), F.col("alias"))
    is_rakeless = F.col("alias").isNotNull()
    done = F.when(is_rakeless, F.col("first_seq") < F.col("_last")).otherwise(F.col("_rake").isNotNull())
    return (sessions.where(done)
            .select("table", "first_seq", F.when(is_rakeless, rakeless_text).otherwise(normal_text).alias("text")))


def first_line_times(packets: DataFrame, hands: DataFrame) -> DataFrame:
    """Capture time of each assembled hand's first line."""
    return hands.join(packets.select(F.col("seq").alias("first_seq"), "received_at"), "first_seq")


def export_file_name(table: Column) -> Column:
    """Table name keeping only ASCII letters, digits, space and '.#-', plus '.txt'."""
    return F.concat(F.regexp_replace(table, r"[^A-Za-z0-9 .#-]", ""), F.lit(".txt"))


def export_hands(packets: DataFrame, hands: DataFrame) -> DataFrame:
    """One row per capture date and file: that file's hands in order, each followed
    by one blank line. A file holds one table's hands of one day."""
    timed = first_line_times(packets, hands).select(
        F.to_date("received_at").alias("date"), export_file_name(F.col("table")).alias("file_name"),
        "first_seq", "text")
    grouped = timed.groupBy("date", "file_name").agg(
        F.array_sort(F.collect_list(F.struct("first_seq", "text"))).alias("_h"))
    return grouped.select("date", "file_name", F.array_join(
        F.transform("_h", lambda h: F.concat(h["text"], F.lit("\n\n"))), "").alias("text"))


def write_hand_files(packets: DataFrame, hands: DataFrame, root: str) -> None:
    """Append captured hands as text, filed in folders by capture date and file name.
    Each record is one hand followed by a blank line."""
    file_hands(first_line_times(packets, hands), root)


def file_hands(hands: DataFrame, root: str) -> None:
    """Append hands whose first line has a capture time as text files."""
    timed = hands.select(
        F.to_date("received_at").cast("string").alias("date"),
        export_file_name(F.col("table")).alias("file_name"),
        "first_seq", F.concat("text", F.lit("\n")).alias("value"))
    write_text_files(timed, root, ["date", "file_name"], ["first_seq"])


# ---------------------------------------------------------------------------
# Chat, logins, tables, server time, stalls
# ---------------------------------------------------------------------------

CHAT_SCHEMA = "seq long, received_at timestamp, player string, text string, color string, date date"


def chat_log(packets: DataFrame) -> DataFrame:
    f = F.col("fields")
    return (packets.where(F.col("command") == "LobbyChat")
            .select("seq", "received_at", F.to_date("received_at").alias("date"),
                    f["Player"].alias("player"), f["Text"].alias("text"), f["Color"].alias("color")))


def online_players(packets: DataFrame) -> DataFrame:
    """Names whose last login event is a login; a logout wins within one packet."""
    entries = (packets.where(F.col("command") == "Logins")
               .select("seq", F.explode(F.map_entries("fields")).alias("e"))
               .where(F.col("e.key").startswith("LI") | F.col("e.key").startswith("LO"))
               .select("seq", F.substring_index("e.value", "|", 1).alias("player"),
                       F.col("e.key").startswith("LO").alias("logout")))
    last = entries.groupBy("player").agg(F.max(F.struct("seq", "logout")).alias("last"))
    return last.where(~F.col("last.logout")).select("player", F.col("last.seq").alias("since_seq"))


def active_tables(packets: DataFrame) -> DataFrame:
    """Open and close events from lobby player counts; tables start inactive and
    unlisted tables keep their state."""
    items = (packet_rows(packets.where(F.col("command") == "RingGameLobby"))
             .select("seq", "idx", F.col("item")["ID"].alias("table"),
                     F.col("item")["Players"].try_cast("int").alias("players"))
             .where(F.col("table").isNotNull() & F.col("players").isNotNull()))
    w = Window.partitionBy("table").orderBy("seq", "idx")
    active = F.col("players") >= ACTIVE_FROM
    prev = F.coalesce(F.lag(active).over(w), F.lit(False))
    return (items.select("table", "seq", active.alias("active"), prev.alias("prev"))
            .where(F.col("active") != F.col("prev"))
            .select("table", "seq", F.when(F.col("active"), F.lit("open")).otherwise(F.lit("close")).alias("event")))


def estimate_server_offset(packets: DataFrame) -> Column:
    """Median of (hand header time - capture time) over history header lines, in seconds."""
    headers = history_lines(packets).where(F.col("line").startswith(HAND_START))
    header_ts = F.try_to_timestamp(F.regexp_extract("line", r"(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})$", 1),
                                   F.lit("yyyy-MM-dd HH:mm:ss"))
    return headers.select(F.percentile_approx(
        F.unix_seconds(header_ts) - F.unix_seconds("received_at"), 0.5).alias("offset_seconds"))


def server_time(packets: DataFrame, offset_seconds: float | None = None) -> DataFrame:
    """Capture times shifted by the server-minus-local clock offset. Without an
    offset, it is measured from the feed's own hand headers."""
    if offset_seconds is None:
        measured = estimate_server_offset(packets).first()
        offset_seconds = float(measured[0]) if measured and measured[0] is not None else 0.0
    shifted = packets.withColumn("offset_seconds", F.lit(float(offset_seconds)))
    micros = (F.col("offset_seconds").cast("double") * 1_000_000).cast("long")
    return shifted.select("seq", "received_at", "command",
                          F.col("offset_seconds").cast("double").alias("offset_seconds"),
                          F.timestamp_micros(F.unix_micros("received_at") + micros).alias("server_at"))


FEED_OF_COMMAND = {"History": "ring", "TournamentLobby": "tournament", "PlayerInfo": "tournament",
                   "TableInfo": "tournament"}


def feed_coverage(packets: DataFrame, as_of="2024-07-01 00:00:00", start: dt.datetime | None = None) -> DataFrame:
    """For each ring table the share of hours with play, from the feed's first hour up to ``as_of``; worst first.

    ``start`` is when the feed began, if ``packets`` are only a part of it.
    """
    hour = F.date_trunc("hour", "received_at")
    end = F.date_trunc("hour", F.lit(as_of).cast("timestamp"))
    packets = packets.where(F.col("received_at") < end)
    fields = F.col("fields")
    played = packets.where(F.col("command") == "History").select(
        fields["Table"].alias("table"), F.when(fields["Text"].isNotNull(), hour).alias("hour"))
    listed = packet_rows(packets.where(F.col("command") == "RingGameLobby")).select(
        F.col("item")["ID"].alias("table"), F.lit(None).cast("timestamp").alias("hour"))
    if start is None:
        start = packets.agg(F.min("received_at")).first()[0]
    begin = F.date_trunc("hour", F.lit(start).cast("timestamp"))
    hours = ((F.unix_seconds(end) - F.unix_seconds(begin)) / 3600).cast("long")
    tables = (played.union(listed).where(F.col("table").isNotNull()).groupBy("table")
              .agg(F.count_distinct("hour").alias("covered_hours"))
              .select("table", hours.alias("hours"), "covered_hours", (100 * F.col("covered_hours") / hours).alias("coverage_pct")))
    # One row per table of the site, so one window over all of them stays small.
    return tables.withColumn("place", F.row_number().over(Window.orderBy("coverage_pct", "table")).cast("int"))


def feed_of(payload: Column) -> Column:
    """Which feed a packet belongs to; null for others."""
    command = F.regexp_extract(payload, r"(?:^|&)Command=([^&]*)", 1)
    return F.create_map(*[F.lit(x) for pair in FEED_OF_COMMAND.items() for x in pair])[command]


def feed_stalls(raw_packets: DataFrame, gap_seconds: int = 120, bucket: str = "minute") -> DataFrame:
    """Intervals longer than ``gap_seconds`` in which a feed produced nothing.

    Gaps inside a time bucket come from a window per (feed, bucket); a gap that
    spans buckets pairs each bucket's first arrival with the latest arrival of
    all earlier buckets, from a small table of one row per (feed, bucket).
    """
    times = (raw_packets.select(feed_of(F.col("payload")).alias("feed"), "received_at").where(F.col("feed").isNotNull())
             .withColumn("_b", F.date_trunc(bucket, "received_at")))
    w = Window.partitionBy("feed", "_b").orderBy("received_at")
    inner = times.select("feed", F.lag("received_at").over(w).alias("stall_start"),
                         F.col("received_at").alias("stall_end")).where(F.col("stall_start").isNotNull())
    per_bucket = times.groupBy("feed", "_b").agg(F.min("received_at").alias("_first"),
                                                F.max("received_at").alias("_last"))
    earlier = Window.partitionBy("feed").orderBy("_b")
    across = per_bucket.select("feed", F.lag("_last").over(earlier).alias("stall_start"),
                               F.col("_first").alias("stall_end")).where(F.col("stall_start").isNotNull())
    gap = F.unix_micros("stall_end") - F.unix_micros("stall_start") > F.lit(gap_seconds * 1_000_000)
    return inner.unionByName(across).where(gap).select("feed", "stall_start", "stall_end")


# ---------------------------------------------------------------------------
# Tournaments
# ---------------------------------------------------------------------------

def lobby_activations(packets: DataFrame) -> DataFrame:
    """(name, seq) of lobby items announcing a tournament as playing or starting."""
    items = packet_rows(packets.where(F.col("command") == "TournamentLobby"))
    status = F.col("item")["Starts"]
    return (items.where(status.contains("Playing") | status.contains("Starting"))
            .select(F.col("item")["ID"].alias("name"), "seq", "idx").where(F.col("name").isNotNull()))


def info_lines(packets: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """TableInfo lines with the tournament name of the latest preceding name line.

    ``earlier`` has lines (seq, idx, line) from before the packets.
    """
    items = (packet_rows(packets.where((F.col("command") == "TableInfo")
                                       & (F.col("fields")["Type"] == "T")))
             .select("seq", "idx", F.col("item")["Line"].alias("line")).where(F.col("line").isNotNull()))
    if earlier is not None:
        items = items.unionByName(earlier)
    name_at = F.when(F.col("line").startswith(NAME_LINE),
                     F.struct("seq", "idx", F.regexp_extract("line", r"(?s)^Tournament name: ?(.*)$", 1).alias("n")))
    items = items.withColumn("_name", name_at)
    marked = carry_forward(items, [], ["seq", "idx"], "_name", "_owner")
    return marked.select(F.col("_owner.n").alias("name"), "seq", "idx", "line").where(F.col("name").isNotNull())


def _after(label: str) -> Column:
    return F.trim(F.regexp_extract("line", r"^" + label + r":\s*(.*)$", 1))


ATTRIBUTES = ["gtd", "mtt", "sng", "scheduled", "seats", "limit_type", "game_type", "buy_in", "fee"]


def attribute_values(lines: DataFrame) -> DataFrame:
    """Info lines with a column per attribute, null where the line doesn't tell it."""
    limit, game = game_codes(_after("Game"))
    buy_in, fee = split_buy_in(_after("Buy in"))
    def is_line(label: str) -> Column:
        return F.col("line").startswith(label + ":")

    return lines.select(
        "*",
        F.when(is_line("Prize bonus"), F.col("line").contains("guaranteed")).alias("gtd"),
        F.when(is_line("Tables"), _after("Tables").try_cast("int") > 1).alias("mtt"),
        F.when(is_line("Start when full"), _after("Start when full") == "Yes").alias("sng"),
        F.when(is_line("Start at time"), _after("Start at time") == "Yes").alias("scheduled"),
        F.when(is_line("Seats per table"), _after("Seats per table").try_cast("int")).alias("seats"),
        F.when(is_line("Game"), limit).alias("limit_type"),
        F.when(is_line("Game"), game).alias("game_type"),
        F.when(is_line("Buy in"), buy_in).alias("buy_in"),
        F.when(is_line("Buy in"), fee).alias("fee"),
    )


def latest_attributes(lines: DataFrame, *key: str) -> DataFrame:
    """The latest value of each attribute per ``key``."""
    return attribute_values(lines).groupBy(*key).agg(*[
        F.max_by(c, F.when(F.col(c).isNotNull(), F.struct("seq", "idx"))).alias(c) for c in ATTRIBUTES])


def telling_lines(lines: DataFrame) -> DataFrame:
    """Per name, only the lines that tell the latest value of some attribute."""
    values = attribute_values(lines)
    latest = values.groupBy("name").agg(F.array(*[
        F.max(F.when(F.col(c).isNotNull(), F.struct("seq", "idx", "line"))) for c in ATTRIBUTES]).alias("told"))
    return latest.select("name", F.inline(F.array_distinct(F.filter("told", lambda line: line.isNotNull()))))


def tournament_attributes(packets: DataFrame) -> DataFrame:
    """Latest known attributes per tournament name from lobby info lines."""
    lines = info_lines(packets)
    latest = latest_attributes(lines, "name")
    prizes = prize_lines(lines).groupBy("name", "rank").agg(
        F.max_by("amount", F.struct("seq", "idx")).alias("amount"))
    prize_map = prizes.groupBy("name").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("rank", "amount")))).alias("prizes"))
    return latest.join(prize_map, "name", "left").select("name", *ATTRIBUTES, "prizes")


PLACE = r"^Place #(\d+):\s*([0-9.]+)"


def prize_lines(lines: DataFrame) -> DataFrame:
    """The rank and amount of every readable prize line."""
    return (lines.where(F.col("line").rlike(PLACE))
            .select("name", "seq", "idx",
                    F.regexp_extract("line", PLACE, 1).try_cast("int").alias("rank"),
                    F.regexp_extract("line", PLACE, 2).try_cast(CHIPS).alias("amount"))
            .where(F.col("rank").isNotNull() & F.col("amount").isNotNull()))


def complete_standings(packets: DataFrame) -> DataFrame:
    """Standings packets that list somebody and only finished players: name, seq,
    capture time and the (player, rank) list sorted by rank."""
    lists = packets.where((F.col("command") == "PlayerInfo") & (F.col("fields")["Type"] == "T")).select(
        F.col("fields")["Table"].alias("name"), "seq", "command", "received_at", "fields").where(F.col("name").isNotNull())
    ranked = F.array_sort(F.filter(F.collect_list(F.struct(
        F.col("item")["Rank"].try_cast("int").alias("rank"),
        F.col("item")["Player"].alias("player"))), lambda p: p["player"].isNotNull()))
    return (packet_rows(lists, keep=("name", "received_at")).groupBy("name", "seq", "received_at")
            .agg(F.bool_and(F.coalesce(F.col("item")["Chips"] == "Finished", F.lit(False))).alias("all_finished"),
                 ranked.alias("ranked"))
            .where("all_finished")
            .select("name", "seq", "received_at", F.transform("ranked", lambda p: F.struct(
                p["player"].alias("player"), p["rank"].alias("rank"))).alias("players")))


def find_finishes(activations: DataFrame, prizes: DataFrame, complete: DataFrame) -> DataFrame:
    """The first complete standings after each activation of a name, once a prize of it is known.

    ``prizes`` maps the ranks of the listed players to their prizes as known at the finish.
    """
    known = prizes.groupBy("name").agg(F.min("seq").alias("known_from"))
    eligible = complete.join(known, "name").where(F.col("seq") > F.col("known_from")).drop("known_from")
    marks = activations.select("name", "seq", F.col("seq").alias("mark"))
    activated = carry_forward(eligible.unionByName(marks, allowMissingColumns=True), ["name"], ["seq"], "mark", "activated")
    finishes = (activated.where(F.col("players").isNotNull() & F.col("activated").isNotNull())
                .groupBy("name", "activated").agg(F.min_by(F.struct("seq", "received_at", "players"), "seq").alias("f"))
                .select("name", F.col("f.seq").alias("finish_seq"), "f.received_at",
                        F.date_trunc("minute", "f.received_at").alias("finished_at"), "f.players"))

    places = finishes.select("name", F.col("finish_seq").alias("seq"),
                             F.explode(F.array_distinct(F.col("players.rank"))).alias("rank")).where(F.col("rank").isNotNull())
    amounts = prizes.select("name", "rank", "seq", F.struct("seq", "idx", "amount").alias("mark"))
    paid = (carry_forward(places.unionByName(amounts, allowMissingColumns=True), ["name", "rank"], ["seq"], "mark", "latest")
            .where(F.col("mark").isNull() & F.col("latest").isNotNull())
            .groupBy("name", F.col("seq").alias("finish_seq"))
            .agg(F.map_from_entries(F.collect_list(F.struct("rank", "latest.amount"))).alias("prizes")))
    return finishes.join(paid, ["name", "finish_seq"], "left")


def finished_tournaments(packets: DataFrame) -> DataFrame:
    """Every finish of every tournament name with its standings and known prizes."""
    return find_finishes(lobby_activations(packets), prize_lines(info_lines(packets)), complete_standings(packets))


def dedupe_finishes(finishes: DataFrame) -> DataFrame:
    """Drop a finish under 30 seconds after the previous finish of the same name,
    kept or dropped (a dropped one restarts the timer)."""
    w = Window.partitionBy("name").orderBy("finish_seq")
    prev = F.lag("received_at").over(w)
    gap = F.unix_micros("received_at") - F.unix_micros(prev)
    return (finishes.withColumn("_gap", gap)
            .where(F.col("_gap").isNull() | (F.col("_gap") >= DUPLICATE_FINISH_SECONDS * 1_000_000))
            .drop("_gap"))


def finish_rows(kept: DataFrame) -> DataFrame:
    """One row per listed player of each kept finish, with the prize of their rank."""
    return (kept.select("name", "finished_at", "prizes", F.explode("players").alias("p"))
            .select("name", "finished_at", F.col("p.player").alias("player"), F.col("p.rank").alias("rank"),
                    F.coalesce(F.try_element_at("prizes", F.col("p.rank")), F.lit(0).cast(CHIPS)).alias("prize")))


def active_tournaments(packets: DataFrame, kept_finishes: DataFrame) -> DataFrame:
    """Names whose latest activation is later than their latest kept finish."""
    acts = lobby_activations(packets).groupBy("name").agg(F.max("seq").alias("activated_seq"))
    done = kept_finishes.groupBy("name").agg(F.max("finish_seq").alias("_fin"))
    return (acts.join(done, "name", "left")
            .where(F.col("_fin").isNull() | (F.col("activated_seq") > F.col("_fin")))
            .select("name", "activated_seq"))


def result_text(kept: DataFrame, attributes: DataFrame) -> DataFrame:
    """Render each kept finish as a result block in the archive's format.

    ``attributes`` are per name, or per name and ``finish_seq``.
    """
    j = kept.join(attributes.drop("prizes"), [c for c in ("name", "finish_seq") if c in attributes.columns], "left")

    def flag(c: str) -> Column:
        return F.when(F.coalesce(F.col(c), F.lit(False)), F.lit("1")).otherwise(F.lit("0"))

    def line(label: str, value: Column) -> Column:
        return F.concat(F.lit(label + ": "), F.coalesce(value.cast("string"), F.lit("")), F.lit(";"))

    players = F.array_join(F.transform("players", lambda p: F.concat(
        p["player"], F.lit(","), p["rank"].cast("string"), F.lit(","),
        plain_amount(F.coalesce(F.try_element_at("prizes", p["rank"]), F.lit(0).cast(CHIPS))), F.lit(";"))), "")
    text = F.concat_ws("\n",
                       line("Name", F.col("name")), line("Trunc_name", series_name("name")),
                       line("Date", F.date_format("finished_at", "yyyy-MM-dd HH:mm")),
                       line("Seats", F.col("seats")), line("Limit", F.col("limit_type")),
                       line("Game", F.col("game_type")),
                       line("Buyin", plain_amount(F.coalesce("buy_in", F.lit(0).cast(CHIPS)))),
                       line("Rake", plain_amount(F.coalesce("fee", F.lit(0).cast(CHIPS)))),
                       line("SNG", flag("sng")), line("Scheduled", flag("scheduled")),
                       line("MTT", flag("mtt")), line("GTD", flag("gtd")),
                       line("Krill", F.when(is_krill("name"), "1").otherwise("0")),
                       line("Turbo", F.when(is_turbo("name"), "1").otherwise("0")),
                       F.concat(F.lit("Player: "), players, F.lit(";")))
    date = F.to_date("finished_at")
    return j.select(date.alias("date"),
                    F.concat(F.lit("TH"), F.date_format("finished_at", "yyyy-MM-dd"), F.lit(".txt")).alias("file_name"),
                    "name", "finished_at", text.alias("text"))


def write_result_files(blocks: DataFrame, root: str) -> None:
    """Append result blocks, each followed by a blank line, filed by date and file name."""
    filed = blocks.select(F.col("date").cast("string").alias("date"), "file_name", "finished_at", "name",
                          F.concat("text", F.lit("\n")).alias("value"))
    write_text_files(filed, root, ["date", "file_name"], ["finished_at", "name"])

