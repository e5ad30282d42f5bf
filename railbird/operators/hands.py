"""Ring hand records to typed hands, and the per-player facts derived from them.

Every hand is small and bounded, so a record is parsed into one nested row
(seats, blind posts, actions, payouts and cards as arrays of structs) with
built-in array functions only. Nothing here shuffles except
:func:`accepted_hands`, which keeps the first record of each hand id.
All views (headers, seats, actions, flags, nets) are projections of that row.

The rules for the style flags:

* ``r1``/``r2`` are the positions of the first and second preflop raise.
* vpip: any preflop call or raise; op_vpip: any preflop call, raise or fold.
* pfr: the actor at r1; op_pfr: actors at or before r1 (all actors if no raise).
* pf3b: the actor at r2; op_pf3b: actors after r1 up to and including r2
  (to the end of preflop without r2; nobody without r1).
* 3-bet responses, over the preflop actions after r2: the first action that is
  not a call credits f_pf3b if it is a fold; the first that is not a fold
  credits c_pf3b if it is a call; the first that is neither credits r_pf3b if
  it is a raise. Each flag marks at most one seat per hand.
* The seat of the last preflop bet or raise has the initiative. op_cbet: its
  first flop action is a check or bet; cbet: it is a bet. The c-bet responses
  apply the 3-bet response rule to the flop actions after the c-bet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railbird.functions.columns import settle
from railbird.operators.ring import hud_rates
from railbird.schemas import CHIPS, CHIPS_SQL, FLAGS, HAND_COLUMNS, HOURLY_SUMS

PLAYER = r"[A-Za-z0-9_-]+"

HEADER = r"^Hand #\d+-\d+ - \d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
HEADER_TIME = r"^Hand #\d+-\d+ - (\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})$"
HAND_ID = r"^Hand #(\d+)-"
BUY_IN_RANGE = r"(?m)^Game:[^\n]*?\(([0-9.]+) - ([0-9.]+)\)"
TABLE_CODES = r"(?m)^Table: (NL|PL|L)(O8|O|HE) (HU|6max|9max)"
SEAT_LINE = r"^Seat (\d): (" + PLAYER + r") \(([0-9.]+)\)"
DEALER = r"(?m)^(" + PLAYER + r") has the dealer button$"
POST = r"^(" + PLAYER + r") posts (small & big|small|big) blind ([0-9.]+)"
HOLE = r"^\*\* Hole Cards \*\*"
FLOP = r"^\*\* Flop \*\*"
TURN = r"^\*\* Turn \*\*"
RIVER = r"^\*\* River \*\*"
SHOWDOWN = r"^\*\*[ \w]* Show Down \*\*"
RAKE = r"^Rake \(([0-9.]+)\)"
RAKE_START = r"^Rake \("
ACTION = (r"^(" + PLAYER + r") (folds|checks|calls|bets|raises)((?: [A-Za-z]+)*)"
          r"(?: ([0-9.]+))?(?: \(All-in\))?\s*$")
WIN = r"^(" + PLAYER + r") (wins|splits) ((?:\S+ )*?Pot(?: \S+)*?) \(([0-9.]+)\)"
REFUND = r"^(" + PLAYER + r") refunded ([0-9.]+)"
CARDS = r"\[([^\]]*)\]"
DEALT = r"^Dealt to (" + PLAYER + r") " + CARDS
SHOWN = r"^(" + PLAYER + r") shows " + CARDS

# Action words and the letters of the compact action string.
VERB_LETTERS = {"folds": "F", "checks": "X", "calls": "C", "bets": "B", "raises": "R"}
STREETS = ["preflop", "flop", "turn", "river"]
POST_KINDS = {"small": "sb", "big": "bb", "small & big": "sbbb"}

# Accepted hands as stored: one nested row per hand, with the file it came from.
HAND_SCHEMA = (
    "path string, record_no int, hand_id long, played_at timestamp, small_blind decimal(18,2), big_blind decimal(18,2), "
    "limit_type string, game_type string, seat_type string, dealer_seat int, min_buy_in decimal(18,2), "
    "max_buy_in decimal(18,2), rake decimal(18,2), seats array<struct<seat: int, player: string, stack: decimal(18,2)>>, "
    "posts array<struct<seat: int, player: string, kind: string, amount: decimal(18,2)>>, "
    "actions array<struct<street: string, pos: int, seat: int, player: string, verb: string, amount: decimal(18,2)>>, "
    "payouts array<struct<seat: int, player: string, kind: string, pot: string, amount: decimal(18,2)>>, "
    "cards array<struct<kind: string, seat: int, cards: array<string>>>, shown array<string>, has_showdown boolean")


def _num(col: Column) -> Column:
    return col.try_cast(CHIPS)


def _zero() -> Column:
    return F.lit(0).cast(CHIPS)


def _first_index(lines: Column, pattern: str) -> Column:
    """1-based index of the first line matching ``pattern``, 0 if none."""
    hits = F.transform(F.filter(lines, lambda x: x["l"].rlike(pattern)), lambda x: x["i"])
    return F.coalesce(F.get(hits, 0), F.lit(0))


def _code(mapping: dict[str, str], col: Column) -> Column:
    expr = None
    for word, code in mapping.items():
        expr = F.when(col == word, F.lit(code)) if expr is None else expr.when(col == word, F.lit(code))
    return expr


def _card_list(text: Column) -> Column:
    return F.filter(F.split(F.trim(text), " +"), lambda c: c != "")


def _seat_of(seats: Column, player: Column) -> Column:
    return F.get(F.filter(seats, lambda s: s["player"] == player), 0)["seat"]


def parse_records(records: DataFrame) -> DataFrame:
    """Parse ring records ``(path, record_no, text)`` into nested hand rows.

    Every record gives one row; ``reason`` is null for a usable hand and
    otherwise names the first failed validation rule.
    """
    lines = F.transform(F.split(F.col("text"), "\n"),
                        lambda l, i: F.struct((i + 1).alias("i"), l.alias("l")))
    base = records.select(
        "path", "record_no", "text", lines.alias("lines"))

    header = F.get(F.col("lines"), 0)["l"]
    seat_rows = F.transform(
        F.filter("lines", lambda x: x["l"].rlike(SEAT_LINE)),
        lambda x: F.struct(
            F.regexp_extract(x["l"], SEAT_LINE, 1).cast("int").alias("seat"),
            F.regexp_extract(x["l"], SEAT_LINE, 2).alias("player"),
            _num(F.regexp_extract(x["l"], SEAT_LINE, 3)).alias("stack")))
    post_rows = F.transform(
        F.filter("lines", lambda x: x["l"].rlike(POST)),
        lambda x: F.struct(
            F.regexp_extract(x["l"], POST, 1).alias("player"),
            _code(POST_KINDS, F.regexp_extract(x["l"], POST, 2)).alias("kind"),
            _num(F.regexp_extract(x["l"], POST, 3)).alias("amount")))
    pay_rows = F.transform(
        F.filter("lines", lambda x: x["l"].rlike(WIN) | x["l"].rlike(REFUND)),
        lambda x: F.when(
            x["l"].rlike(WIN),
            F.struct(
                F.regexp_extract(x["l"], WIN, 1).alias("player"),
                F.when(F.regexp_extract(x["l"], WIN, 2) == "wins", F.lit("win"))
                .otherwise(F.lit("split")).alias("kind"),
                F.regexp_extract(x["l"], WIN, 3).alias("pot"),
                _num(F.regexp_extract(x["l"], WIN, 4)).alias("amount")))
        .otherwise(
            F.struct(
                F.regexp_extract(x["l"], REFUND, 1).alias("player"),
                F.lit("refund").alias("kind"),
                F.lit(None).cast("string").alias("pot"),
                _num(F.regexp_extract(x["l"], REFUND, 2)).alias("amount"))))

    step1 = base.select(
        "path", "record_no", "text", "lines",
        F.regexp_extract("text", HAND_ID, 1).try_cast("bigint").alias("hand_id"),
        header.rlike(HEADER).alias("header_ok"),
        F.try_to_timestamp(F.regexp_extract(header, HEADER_TIME, 1),
                           F.lit("yyyy-MM-dd HH:mm:ss")).alias("played_at"),
        _num(F.regexp_extract("text", BUY_IN_RANGE, 1)).alias("min_buy_in"),
        _num(F.regexp_extract("text", BUY_IN_RANGE, 2)).alias("max_buy_in"),
        F.regexp_extract("text", TABLE_CODES, 1).alias("limit_type"),
        F.regexp_extract("text", TABLE_CODES, 2).alias("game_type"),
        F.regexp_extract("text", TABLE_CODES, 3).alias("seat_type"),
        seat_rows.alias("seats"),
        F.regexp_extract("text", DEALER, 1).alias("dealer"),
        post_rows.alias("post_rows"),
        pay_rows.alias("pay_rows"),
        _first_index(F.col("lines"), HOLE).alias("hole_at"),
        _first_index(F.col("lines"), FLOP).alias("flop_at"),
        _first_index(F.col("lines"), TURN).alias("turn_at"),
        _first_index(F.col("lines"), RIVER).alias("river_at"),
        _first_index(F.col("lines"), SHOWDOWN).alias("showdown_at"),
        _first_index(F.col("lines"), RAKE_START).alias("rake_at"),
        _num(F.regexp_extract("text", "(?m)" + RAKE, 1)).alias("rake"),
    )

    def street_of(i: Column) -> Column:
        hole, flop, turn, river, rake = (F.col(c) for c in
                                         ("hole_at", "flop_at", "turn_at", "river_at", "rake_at"))
        inside = (hole > 0) & (i > hole) & ((rake == 0) | (i < rake))
        return (F.when(~inside, F.lit(None).cast("string"))
                .when((river > 0) & (i > river), F.lit("river"))
                .when((turn > 0) & (i > turn), F.lit("turn"))
                .when((flop > 0) & (i > flop), F.lit("flop"))
                .otherwise(F.lit("preflop")))

    raw_actions = F.transform(
        F.filter("lines", lambda x: x["l"].rlike(ACTION) & street_of(x["i"]).isNotNull()),
        lambda x: F.struct(
            street_of(x["i"]).alias("street"),
            F.regexp_extract(x["l"], ACTION, 1).alias("player"),
            _code(VERB_LETTERS, F.regexp_extract(x["l"], ACTION, 2)).alias("verb"),
            F.coalesce(_num(F.nullif(F.regexp_extract(x["l"], ACTION, 4), F.lit(""))),
                       _zero()).alias("amount")))

    def numbered(street: str) -> Column:
        return F.transform(
            F.filter("raw_actions", lambda a: a["street"] == street),
            lambda a, k: F.struct(
                a["street"].alias("street"), (k + 1).alias("pos"),
                _seat_of(F.col("seats"), a["player"]).alias("seat"),
                a["player"].alias("player"), a["verb"].alias("verb"),
                a["amount"].alias("amount")))

    shown_ok = F.col("showdown_at") > 0
    card_rows = F.concat(
        F.transform(F.filter("lines", lambda x: x["l"].rlike(FLOP + " " + CARDS)),
                    lambda x: F.struct(F.lit("flop").alias("kind"), F.lit(None).cast("int").alias("seat"),
                                       _card_list(F.regexp_extract(x["l"], CARDS, 1)).alias("cards"))),
        F.transform(F.filter("lines", lambda x: x["l"].rlike(TURN + " " + CARDS)),
                    lambda x: F.struct(F.lit("turn").alias("kind"), F.lit(None).cast("int").alias("seat"),
                                       _card_list(F.regexp_extract(x["l"], CARDS, 1)).alias("cards"))),
        F.transform(F.filter("lines", lambda x: x["l"].rlike(RIVER + " " + CARDS)),
                    lambda x: F.struct(F.lit("river").alias("kind"), F.lit(None).cast("int").alias("seat"),
                                       _card_list(F.regexp_extract(x["l"], CARDS, 1)).alias("cards"))),
        F.transform(F.filter("lines", lambda x: x["l"].rlike(SHOWDOWN + " " + CARDS)),
                    lambda x: F.struct(F.lit("board").alias("kind"), F.lit(None).cast("int").alias("seat"),
                                       _card_list(F.regexp_extract(x["l"], CARDS, 1)).alias("cards"))),
        F.transform(F.filter("lines", lambda x: x["l"].rlike(DEALT)),
                    lambda x: F.struct(F.lit("dealt").alias("kind"),
                                       _seat_of(F.col("seats"), F.regexp_extract(x["l"], DEALT, 1)).alias("seat"),
                                       _card_list(F.regexp_extract(x["l"], DEALT, 2)).alias("cards"))),
        F.transform(F.filter("lines", lambda x: x["l"].rlike(SHOWN) & shown_ok),
                    lambda x: F.struct(F.lit("shown").alias("kind"),
                                       _seat_of(F.col("seats"), F.regexp_extract(x["l"], SHOWN, 1)).alias("seat"),
                                       _card_list(F.regexp_extract(x["l"], SHOWN, 2)).alias("cards"))),
    )
    shown_players = F.transform(
        F.filter("lines", lambda x: x["l"].rlike(SHOWN)),
        lambda x: F.regexp_extract(x["l"], SHOWN, 1))

    step1 = settle(step1)
    step2 = settle(step1.select(
        "*",
        raw_actions.alias("raw_actions"),
    )).select(
        *[c for c in step1.columns if c not in ("post_rows", "pay_rows")],
        F.transform("post_rows", lambda p: F.struct(
            _seat_of(F.col("seats"), p["player"]).alias("seat"), p["player"].alias("player"),
            p["kind"].alias("kind"), p["amount"].alias("amount"))).alias("posts"),
        F.transform("pay_rows", lambda p: F.struct(
            _seat_of(F.col("seats"), p["player"]).alias("seat"), p["player"].alias("player"),
            p["kind"].alias("kind"), p["pot"].alias("pot"), p["amount"].alias("amount"))).alias("payouts"),
        F.concat(*[numbered(s) for s in STREETS]).alias("actions"),
        card_rows.alias("cards"),
        F.when(shown_ok, shown_players).otherwise(F.array().cast("array<string>")).alias("shown"),
        _seat_of(F.col("seats"), F.col("dealer")).alias("dealer_seat"),
    )
    step2 = settle(step2)

    sb = F.get(F.filter("posts", lambda p: p["kind"] == "sb"), 0)["amount"]
    bb = F.get(F.filter("posts", lambda p: p["kind"] == "bb"), 0)["amount"]
    has_winner = F.exists("payouts", lambda p: p["kind"].isin("win", "split"))
    flop, turn, river, sd = (F.col(c) > 0 for c in ("flop_at", "turn_at", "river_at", "showdown_at"))
    reason = (
        F.when(~F.col("header_ok") | F.col("played_at").isNull(), F.lit("bad_header"))
        .when(F.col("min_buy_in").isNull() | F.col("max_buy_in").isNull(), F.lit("no_buy_in"))
        .when(F.col("limit_type") == "", F.lit("unknown_table"))
        .when(F.size("seats") == 0, F.lit("no_seats"))
        .when(F.col("dealer_seat").isNull(), F.lit("no_dealer"))
        .when(sb.isNull(), F.lit("no_small_blind"))
        .when(bb.isNull(), F.lit("no_big_blind"))
        .when(F.col("hole_at") == 0, F.lit("no_hole_cards"))
        .when(F.col("rake").isNull(), F.lit("no_rake"))
        .when(~has_winner, F.lit("no_winner"))
        .when(turn & ~flop, F.lit("turn_without_flop"))
        .when(river & ~(flop & turn), F.lit("river_without_turn"))
        .when(sd & ~(flop & turn & river), F.lit("showdown_without_river"))
        .when(F.exists("actions", lambda a: a["seat"].isNull()), F.lit("unseated_actor"))
    )
    return step2.select(
        "path", "record_no", "text", "hand_id", "played_at",
        sb.alias("small_blind"), bb.alias("big_blind"),
        "limit_type", "game_type", "seat_type", "dealer_seat",
        "min_buy_in", "max_buy_in", "rake",
        "seats", "posts", "actions", "payouts", "cards", "shown",
        (F.col("showdown_at") > 0).alias("has_showdown"),
        reason.alias("reason"),
    )


def validate_hands(parsed: DataFrame) -> DataFrame:
    """Accepted or rejected, with the first failed rule, for every ring record."""
    return parsed.select(
        "path", "record_no", "hand_id",
        F.col("reason").isNull().alias("accepted"), "reason")


def quarantine(parsed: DataFrame) -> DataFrame:
    """Rejected records with their text and reason."""
    return (parsed.where(F.col("reason").isNotNull())
            .select("path", "record_no", "hand_id", "reason", "text"))


# The rule behind each rejection, as counted in reports.
RULES = {"bad_header": "header", "no_buy_in": "game", "unknown_table": "table", "no_seats": "seats", "no_dealer": "dealer",
         "no_small_blind": "blinds", "no_big_blind": "blinds", "no_hole_cards": "hole_cards", "no_rake": "rake",
         "no_winner": "winner", "turn_without_flop": "streets", "river_without_turn": "streets",
         "showdown_without_river": "streets", "unseated_actor": "unseated"}


def rejects_by_reason(parsed: DataFrame) -> DataFrame:
    """Rejected records per capture date (the file's folder) and broken rule, with all records of the date.

    A folder that isn't named by a date counts under a null date.
    """
    folder = F.regexp_extract("path", r"(?:^|/)(\d{4}-\d{2}-\d{2})/[^/]*$", 1)
    rule = F.create_map(*[F.lit(x) for pair in RULES.items() for x in pair])[F.col("reason")]
    counts = parsed.groupBy(F.try_to_timestamp(folder, F.lit("yyyy-MM-dd")).cast("date").alias("capture_date"),
                            rule.alias("reason")).agg(F.count("*").alias("rejects"))
    of_date = F.sum("rejects").over(Window.partitionBy("capture_date"))
    return counts.withColumn("date_records", of_date).where(F.col("reason").isNotNull())


def position_results(hands: DataFrame) -> DataFrame:
    """Per player, number of seats and position (0 is the dealer, then by rising seat): hands, net and style rates."""
    occupied = F.array_sort(F.transform("seats", lambda s: s["seat"]))
    own = player_hands(hands.withColumn("occupied", occupied), keep=("dealer_seat", "occupied"))
    players = F.size("occupied")
    place = F.pmod(F.array_position("occupied", F.col("seat")) - F.array_position("occupied", F.col("dealer_seat")), players)
    in_blinds = F.when(F.col("big_blind") == 0, 0.0).otherwise(F.col("net").cast("double") / F.col("big_blind").cast("double"))
    sums = (own.groupBy("player", players.cast("int").alias("players"), place.cast("int").alias("position"))
            .agg(F.count("*").alias("hands"), F.sum("net").cast(CHIPS).alias("net"), F.sum(in_blinds).alias("blinds"),
                 *[F.sum(c).cast("long").alias(c) for c in HOURLY_SUMS]))
    return (hud_rates(sums, "players", "position", "blinds")
            .select("player", "players", "position", "hands", "net", (100 * F.col("blinds") / F.col("hands")).alias("bb_per_100"),
                    "vpip", "pfr"))


RANKS = "AKQJT98765432"


def shown_ranges(hands: DataFrame) -> DataFrame:
    """Hold'em starting hands that each player showed after raising, calling or neither preflop.

    ``share`` is the part that a starting hand has in all that the player
    showed on that line. Works on the nested hand, so only counts are shuffled.
    """
    def of_player(group: Column) -> Column:
        player = F.get(F.filter("seats", lambda s: s["seat"] == group["seat"]), 0)["player"]
        def acted(verb: str) -> Column:
            return F.exists("actions", lambda a: (a["street"] == "preflop") & (a["seat"] == group["seat"]) & (a["verb"] == verb))
        cards = F.array_sort(F.transform(group["cards"], lambda c: F.struct(
            F.position(F.substring(c, 1, 1), F.lit(RANKS)).alias("place"), F.substring(c, 2, 1).alias("suit"))))
        high, low = F.get(cards, 0), F.get(cards, 1)
        kind = F.when(high["place"] == low["place"], "").when(high["suit"] == low["suit"], "s").otherwise("o")
        return F.struct(
            player.alias("player"), F.when(acted("R"), "raise").when(acted("C"), "call").otherwise("none").alias("line"),
            F.concat(F.substring(F.lit(RANKS), high["place"], F.lit(1)), F.substring(F.lit(RANKS), low["place"], F.lit(1)),
                     kind).alias("combo"),
            F.exists("payouts", lambda p: (p["player"] == player) & (p["kind"] != "refund")).alias("won"))

    groups = F.filter("cards", lambda c: (c["kind"] == "shown") & (F.size(c["cards"]) == 2) & c["seat"].isNotNull())
    shown = (hands.where(F.col("game_type") == "HE")
             .select(F.inline(F.array_distinct(F.transform(groups, of_player)))))
    counts = shown.groupBy("player", "line", "combo").agg(
        F.count("*").alias("shown"), F.count_if("won").alias("won"))
    of_line = F.sum("shown").over(Window.partitionBy("player", "line"))
    return counts.withColumn("share", F.col("shown") / of_line)


def accepted_hands(parsed: DataFrame) -> DataFrame:
    """Usable hands, one per hand id: the record of the smallest path, then the earliest.

    The only shuffle of the load, hashed on the hand id, which spreads evenly.
    """
    first = Window.partitionBy("hand_id").orderBy("path", "record_no")
    return (parsed.where(F.col("reason").isNull())
            .drop("text")
            .withColumn("_rn", F.row_number().over(first))
            .where(F.col("_rn") == 1)
            .drop("_rn"))


# ---------------------------------------------------------------------------
# Views of accepted hands
# ---------------------------------------------------------------------------

def hand_headers(hands: DataFrame) -> DataFrame:
    return hands.select(
        "hand_id", "played_at", "small_blind", "big_blind", "limit_type",
        "game_type", "seat_type", "dealer_seat", "min_buy_in", "max_buy_in", "rake")


def hand_seats(hands: DataFrame) -> DataFrame:
    return (hands.select("hand_id", F.inline("seats"))
            .select("hand_id", "seat", "player", "stack"))


def blind_posts(hands: DataFrame) -> DataFrame:
    return (hands.select("hand_id", F.posexplode("posts").alias("k", "p"))
            .select("hand_id", (F.col("k") + 1).cast("int").alias("post_no"),
                    "p.seat", "p.player", "p.kind", "p.amount"))


def hand_actions(hands: DataFrame) -> DataFrame:
    return (hands.select("hand_id", F.inline("actions"))
            .select("hand_id", "street", F.col("pos").cast("int").alias("pos"),
                    "seat", "player", "verb", "amount"))


def hand_cards(hands: DataFrame) -> DataFrame:
    return (hands.select("hand_id", F.inline("cards"))
            .select("hand_id", "kind", "seat", "cards"))


def hand_payouts(hands: DataFrame) -> DataFrame:
    return (hands.select("hand_id", F.posexplode("payouts").alias("k", "p"))
            .select("hand_id", (F.col("k") + 1).cast("int").alias("payout_no"),
                    "p.seat", "p.player", "p.kind", "p.pot", "p.amount"))


def action_lines(hands: DataFrame) -> DataFrame:
    """Compact strings: seat + verb letter + amount with two decimals, per street."""
    def joined(arr: Column, fmt) -> Column:
        return F.array_join(F.transform(arr, fmt), "")

    def street(s: str) -> Column:
        return joined(F.filter("actions", lambda a: a["street"] == s),
                      lambda a: F.concat(a["seat"].cast("string"), a["verb"],
                                         a["amount"].cast("string"))).alias(s)

    blinds = joined(F.col("posts"), lambda p: F.concat(
        p["seat"].cast("string"), F.upper(p["kind"]), p["amount"].cast("string")))
    winners = joined(F.filter("payouts", lambda p: p["kind"] != "refund"),
                     lambda p: F.concat(p["seat"].cast("string"), F.lit("W"),
                                        p["amount"].cast("string")))
    refunds = joined(F.filter("payouts", lambda p: p["kind"] == "refund"),
                     lambda p: F.concat(p["seat"].cast("string"), F.lit("U"),
                                        p["amount"].cast("string")))
    return hands.select("hand_id", *[street(s) for s in STREETS],
                        blinds.alias("blinds"), winners.alias("winners"),
                        refunds.alias("refunds"))


def hand_replay(hands: DataFrame) -> DataFrame:
    """Every post and action in text order, with the chips it puts in and pot, stack and price to call before it.

    One fold over the steps of a hand carries the pot and, for each seat, the
    stack and what its player has paid on the street. Of a combined post only
    the part up to the big blind counts towards the street.
    """
    def named(value: Column, use) -> Column:
        """``use(value)``, with the value worked out once."""
        return F.get(F.transform(F.array(value), use), 0)

    posts = F.transform("posts", lambda p: F.struct(
        F.lit("blinds").alias("street"), p["seat"].alias("seat"), p["player"].alias("player"), F.lit("P").alias("verb"),
        p["amount"].alias("amount"),
        F.when(p["kind"] == "sbbb", F.least(p["amount"], F.col("big_blind"))).otherwise(p["amount"]).cast(CHIPS).alias("live")))
    actions = F.transform("actions", lambda a: F.struct(
        a["street"].alias("street"), a["seat"].alias("seat"), a["player"].alias("player"), a["verb"].alias("verb"),
        a["amount"].alias("amount"), a["amount"].cast(CHIPS).alias("live")))
    steps = settle(hands.select("hand_id", "seats", F.concat(posts, actions).alias("steps")))

    def seat_state(player: Column, stack: Column, street_total: Column) -> Column:
        return F.struct(player.alias("player"), stack.cast(CHIPS).alias("stack"), street_total.cast(CHIPS).alias("street_total"))

    def seats_before(state: Column, step: Column) -> Column:
        goes_on = (step["street"] == state["street"]) | step["street"].isin("blinds", "preflop")
        return F.transform(state["seats"], lambda s: seat_state(
            s["player"], s["stack"], F.when(goes_on, s["street_total"]).otherwise(_zero())))

    def played(state: Column, step: Column, seats: Column, own: Column, paid: Column) -> Column:
        total = F.when(step["verb"] == "R", step["amount"]).otherwise(
            own["street_total"] + F.when(step["verb"].isin("P", "C", "B"), step["live"]).otherwise(_zero()))
        highest = F.array_max(F.transform(seats, lambda s: s["street_total"]))
        row = F.struct(
            step["street"].alias("street"), step["seat"].cast("int").alias("seat"), step["player"].alias("player"),
            step["verb"].alias("verb"), paid.alias("paid"), state["pot"].alias("pot"), own["stack"].alias("stack"),
            F.when(step["verb"] == "P", _zero()).otherwise(highest - own["street_total"]).cast(CHIPS).alias("to_call"))
        return F.struct(
            step["street"].alias("street"), (state["pot"] + paid).cast(CHIPS).alias("pot"),
            F.transform(seats, lambda s: F.when(
                s["player"] == step["player"], seat_state(s["player"], s["stack"] - paid, total)).otherwise(s)).alias("seats"),
            F.concat(state["rows"], F.array(row)).alias("rows"))

    def play(state: Column, step: Column) -> Column:
        def paid(own: Column) -> Column:
            return (F.when(step["verb"] == "R", step["amount"] - own["street_total"])
                    .when(step["verb"].isin("P", "C", "B"), step["amount"]).otherwise(_zero()).cast(CHIPS))
        return named(seats_before(state, step), lambda seats: named(
            F.get(F.filter(seats, lambda s: s["player"] == step["player"]), 0), lambda own: named(
                paid(own), lambda chips: played(state, step, seats, own, chips))))

    row_type = (f"array<struct<street:string,seat:int,player:string,verb:string,paid:{CHIPS_SQL},pot:{CHIPS_SQL},"
                f"stack:{CHIPS_SQL},to_call:{CHIPS_SQL}>>")
    start = F.struct(F.lit("blinds").alias("street"), _zero().alias("pot"),
                     F.transform("seats", lambda s: seat_state(s["player"], s["stack"], _zero())).alias("seats"),
                     F.array().cast(row_type).alias("rows"))
    rows = F.aggregate("steps", start, play, lambda state: state["rows"])
    return (steps.select("hand_id", F.posexplode(rows).alias("k", "r"))
            .select("hand_id", (F.col("k") + 1).cast("int").alias("step"), "r.*"))


def rake_shares(hands: DataFrame) -> DataFrame:
    """``player``, ``played_at`` and ``rake`` per seat line: the hand's rake in proportion to what each put into the pot.

    What a player put in is what they won less their net. The rake of a hand
    into which nobody put anything belongs to no one.
    """
    won = F.aggregate(F.filter("pots_won", lambda p: p["player"] == F.col("player")),
                      _zero(), lambda acc, p: (acc + p["amount"]).cast(CHIPS))
    pots_won = F.filter("payouts", lambda p: p["kind"] != "refund")
    seats = (player_hands(hands.withColumn("pots_won", pots_won), keep=("pots_won", "rake"))
             .select("hand_id", "player", "played_at", "rake", F.greatest(won - F.col("net"), _zero()).cast("double").alias("put_in")))
    all_in_hand = F.sum("put_in").over(Window.partitionBy("hand_id"))
    return seats.select("player", "played_at", F.coalesce(
        F.try_divide(F.col("rake").cast("double") * F.col("put_in"), all_in_hand), F.lit(0.0)).alias("rake"))


def _wager(actions: Column, seat: Column, street) -> Column:
    """Chips one seat committed on one street: calls and bets add, a raise sets the total."""
    mine = F.filter(actions, lambda a: (a["seat"] == seat) & (a["street"] == street))
    return F.aggregate(
        mine, _zero(),
        lambda acc, a: F.when(a["verb"] == "R", a["amount"])
        .when(a["verb"].isin("C", "B"), acc + a["amount"])
        .otherwise(acc).cast(CHIPS))


def street_wagers(hands: DataFrame) -> DataFrame:
    """Per hand, seat and street with a call, bet or raise: the chips committed."""
    keys = hands.select(
        "hand_id", "actions",
        F.explode(F.array_distinct(F.transform(
            F.filter("actions", lambda a: a["verb"].isin("C", "B", "R")),
            lambda a: F.struct(a["seat"].alias("seat"), a["street"].alias("street"))))).alias("k"))
    return keys.select(
        "hand_id", F.col("k.seat").alias("seat"), F.col("k.street").alias("street"),
        _wager(F.col("actions"), F.col("k.seat"), F.col("k.street")).alias("wager"))


def _response_seat(tail: Column, skip: str, want: str) -> Column:
    """Seat of the first action in ``tail`` whose verb is not ``skip``, if its verb is ``want``."""
    first = F.get(F.filter(tail, lambda a: a["verb"] != skip), 0)
    return F.when(first["verb"] == want, first["seat"])


def _raise_response_seat(tail: Column) -> Column:
    first = F.get(F.filter(tail, lambda a: ~a["verb"].isin("F", "C")), 0)
    return F.when(first["verb"] == "R", first["seat"])


def player_hands(hands: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One fact row per seat line of every hand: net, showdown flags and the 14 flags, and the hand's columns ``keep``."""
    pre = F.filter("actions", lambda a: a["street"] == "preflop")
    raise_pos = F.transform(F.filter(pre, lambda a: a["verb"] == "R"), lambda a: a["pos"])
    anchors = settle(hands.select(
        *HAND_COLUMNS, *keep, "seats", "posts", "actions", "payouts", "shown", "has_showdown",
        F.get(raise_pos, 0).alias("r1"), F.get(raise_pos, 1).alias("r2"),
    ))
    pre = F.filter("actions", lambda a: a["street"] == "preflop")
    flop = F.filter("actions", lambda a: a["street"] == "flop")
    r1, r2 = F.col("r1"), F.col("r2")
    tail3 = F.filter(pre, lambda a: r2.isNotNull() & (a["pos"] > r2))
    initiative = F.get(F.reverse(F.filter(pre, lambda a: a["verb"].isin("R", "B"))), 0)["seat"]
    anchors = anchors.select(
        "*",
        F.get(F.filter(pre, lambda a: a["pos"] == r1), 0)["seat"].alias("pfr_seat"),
        F.get(F.filter(pre, lambda a: a["pos"] == r2), 0)["seat"].alias("pf3b_seat"),
        _response_seat(tail3, "C", "F").alias("f_pf3b_seat"),
        _response_seat(tail3, "F", "C").alias("c_pf3b_seat"),
        _raise_response_seat(tail3).alias("r_pf3b_seat"),
        initiative.alias("init_seat"),
    )
    anchors = settle(anchors)
    cb_first = F.get(F.filter(flop, lambda a: a["seat"] == F.col("init_seat")), 0)
    anchors = anchors.select(
        "*",
        F.when(cb_first["verb"].isin("X", "B"), F.col("init_seat")).alias("op_cbet_seat"),
        F.when(cb_first["verb"] == "B", F.col("init_seat")).alias("cbet_seat"),
        F.when(cb_first["verb"] == "B", cb_first["pos"]).alias("cbet_pos"),
    )
    anchors = settle(anchors)
    tailc = F.filter(flop, lambda a: F.col("cbet_pos").isNotNull() & (a["pos"] > F.col("cbet_pos")))
    anchors = anchors.select(
        "*",
        _response_seat(tailc, "C", "F").alias("f_cbet_seat"),
        _response_seat(tailc, "F", "C").alias("c_cbet_seat"),
        _raise_response_seat(tailc).alias("r_cbet_seat"),
    )
    anchors = settle(anchors)

    rows = anchors.select("*", F.inline("seats")).drop("seats")
    seat, player = F.col("seat"), F.col("player")
    mine_pre = F.filter(pre, lambda a: a["seat"] == seat)
    raised_pf = F.exists(mine_pre, lambda a: a["verb"] == "R")

    def flag(cond: Column) -> Column:
        return F.when(cond, 1).otherwise(0)

    def is_seat(c: str) -> Column:
        return F.coalesce(F.col(c) == seat, F.lit(False))

    won = F.aggregate(F.filter("payouts", lambda p: (p["player"] == player) & (p["kind"] != "refund")),
                      _zero(), lambda acc, p: (acc + p["amount"]).cast(CHIPS))
    refunded = F.aggregate(F.filter("payouts", lambda p: (p["player"] == player) & (p["kind"] == "refund")),
                           _zero(), lambda acc, p: (acc + p["amount"]).cast(CHIPS))
    blinds = F.aggregate(
        F.filter("posts", lambda p: p["player"] == player), _zero(),
        lambda acc, p: (acc + F.when(~raised_pf, p["amount"])
                        .when(p["kind"] == "sbbb", F.greatest(p["amount"] - F.col("big_blind"), _zero()))
                        .otherwise(_zero())).cast(CHIPS))
    wagers = None
    for s in STREETS:
        w = _wager(F.col("actions"), seat, s)
        wagers = w if wagers is None else wagers + w
    net = (won + refunded - wagers - blinds).cast(CHIPS)

    wtsd = F.col("has_showdown") & F.array_contains("shown", player)
    wd = F.exists("payouts", lambda p: (p["player"] == player) & (p["kind"] != "refund"))
    return rows.select(
        *HAND_COLUMNS, "player", seat.cast("int").alias("seat"),
        net.alias("net"),
        flag(wtsd).alias("wtsd"), flag(wd).alias("wd"), flag(wtsd & wd).alias("wsd"),
        flag(F.exists(mine_pre, lambda a: a["verb"].isin("C", "R"))).alias("vpip"),
        flag(F.exists(mine_pre, lambda a: a["verb"].isin("C", "R", "F"))).alias("op_vpip"),
        flag(is_seat("pfr_seat")).alias("pfr"),
        flag(F.exists(mine_pre, lambda a: r1.isNull() | (a["pos"] <= r1))).alias("op_pfr"),
        flag(is_seat("pf3b_seat")).alias("pf3b"),
        flag(r1.isNotNull() & F.exists(
            mine_pre, lambda a: (a["pos"] > r1) & (r2.isNull() | (a["pos"] <= r2)))).alias("op_pf3b"),
        flag(is_seat("f_pf3b_seat")).alias("f_pf3b"),
        flag(is_seat("c_pf3b_seat")).alias("c_pf3b"),
        flag(is_seat("r_pf3b_seat")).alias("r_pf3b"),
        flag(is_seat("cbet_seat")).alias("cbet"),
        flag(is_seat("op_cbet_seat")).alias("op_cbet"),
        flag(is_seat("f_cbet_seat")).alias("f_cbet"),
        flag(is_seat("c_cbet_seat")).alias("c_cbet"),
        flag(is_seat("r_cbet_seat")).alias("r_cbet"),
        *keep,
    )


def net_results(facts: DataFrame) -> DataFrame:
    return facts.select("hand_id", "seat", "player", "net")


def showdown_flags(facts: DataFrame) -> DataFrame:
    return facts.select("hand_id", "seat", "wtsd", "wd", "wsd")


def flag_view(facts: DataFrame, *flags: str) -> DataFrame:
    """Per hand and seat, the chosen flags (a projection of the fact rows)."""
    unknown = [f for f in flags if f not in FLAGS]
    if unknown:
        raise ValueError(f"unknown flags: {unknown}")
    return facts.select("hand_id", "seat", *flags)
