"""Report jobs over the loaded warehouse tables.

Each job takes a session and the folder holding the tables
(``seat_results``, ``tourney_results``, ``code_labels`` as
``<folder>/<name>.parquet``) and returns a lazy DataFrame. Parameters default
to the site's usual view; every job passes them through to its operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railbird.operators import ring as R
from railbird.operators import site as S
from railbird.operators import tournaments as T
from railbird.schemas import read_table
from railbird.session import use_utc

AS_OF = "2024-07-01"


def facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-hand facts with exact repeats counted once."""
    use_utc(spark)
    return R.distinct_facts(read_table(spark, tables_dir, "seat_results"))


def rollup_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.fact_rows(facts(spark, tables_dir))


def unfiltered_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored facts with their repeats, for reports that drop these after filtering."""
    use_utc(spark)
    return R.fact_rows(read_table(spark, tables_dir, "seat_results"))


def tourney_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "tourney_results")


def entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.tournament_entries(tourney_results(spark, tables_dir))


# --- ring ------------------------------------------------------------------

def hourly_summary(spark, tables_dir):
    return R.hourly_summary(facts(spark, tables_dir))


def hud(spark, tables_dir, **params):
    return R.hud(unfiltered_rows(spark, tables_dir), **params)


def recent_hud(spark, tables_dir, period="year", as_of=AS_OF, n=100, **lists):
    return R.recent_hud(unfiltered_rows(spark, tables_dir), period=period, as_of=as_of, n=n, **lists)


def select_hud_stats(spark, tables_dir, stats=None, **params):
    return R.select_hud_stats(hud(spark, tables_dir, **params), stats)


def stake_hours(spark, tables_dir):
    return R.stake_hours(rollup_rows(spark, tables_dir))


def stake_summary(spark, tables_dir):
    return R.stake_summary(rollup_rows(spark, tables_dir))


def variant_summary(spark, tables_dir):
    return R.variant_summary(rollup_rows(spark, tables_dir))


def ring_curve(spark, tables_dir):
    return R.ring_curve(rollup_rows(spark, tables_dir))


def ring_leaderboard(spark, tables_dir, as_of=AS_OF, k=20, **filters):
    return R.ring_leaderboard(unfiltered_rows(spark, tables_dir), as_of=as_of, k=k, **filters)


def player_sessions(spark, tables_dir, gap_minutes: float = 30):
    return R.player_sessions(facts(spark, tables_dir), gap_minutes)


def player_swings(spark, tables_dir):
    """How hard each player's ring results swing, to size a bankroll."""
    return S.player_swings(facts(spark, tables_dir))


def head_to_head(spark, tables_dir):
    return R.head_to_head(facts(spark, tables_dir))


def stake_labels(spark, tables_dir):
    return R.stake_labels(facts(spark, tables_dir))


def attach_labels(spark, tables_dir):
    labels = read_table(spark, tables_dir, "code_labels")
    rollup = R.hourly_summary(facts(spark, tables_dir)).select(
        "hour", "player", "small_blind", "big_blind", "limit_type", "game_type", "seat_type",
        "num_hands", "net")
    return S.attach_labels(rollup, labels).select(
        "hour", "player", "small_blind", "big_blind", "limit_type", "game_type", "seat_type",
        "num_hands", "net", "limit_label", "game_label", "seat_label")


# --- players and site ----------------------------------------------------------

def player_dimension(spark, tables_dir):
    return S.player_dimension(read_table(spark, tables_dir, "seat_results"),
                              tourney_results(spark, tables_dir))


def find_players(spark, tables_dir, names="Rivermoth, lofalix0,PELO-2, bad name!, nobody"):
    return S.find_players(names, read_table(spark, tables_dir, "seat_results"),
                          tourney_results(spark, tables_dir))


def player_totals(spark, tables_dir):
    return S.player_totals(facts(spark, tables_dir), entries(spark, tables_dir))


def facets(spark, tables_dir):
    return S.facets(read_table(spark, tables_dir, "seat_results"), entries(spark, tables_dir))


def site_totals(spark, tables_dir):
    return S.site_totals(read_table(spark, tables_dir, "seat_results"), tourney_results(spark, tables_dir))


def coverage_series(spark, tables_dir, as_of="2024-07-01 00:00:00"):
    return S.coverage_series(read_table(spark, tables_dir, "seat_results"),
                             tourney_results(spark, tables_dir), as_of=as_of)


def uptime(spark, tables_dir, as_of="2024-07-01 00:00:00"):
    return S.uptime(coverage_series(spark, tables_dir, as_of))


def player_profile(spark, tables_dir, player="Rivermoth"):
    return S.player_profile(facts(spark, tables_dir), entries(spark, tables_dir), player)


def format_report(spark, tables_dir):
    return S.format_report(facts(spark, tables_dir), entries(spark, tables_dir))


# --- tournaments ---------------------------------------------------------------

def tournament_entries(spark, tables_dir):
    return entries(spark, tables_dir).select(
        "name", "ended_at", "player", "series", "rank", "field_size", "buy_in", "fee", "net",
        "percentile", "roi", "itm", "krill", "turbo")


def tournament_name_features(spark, tables_dir):
    return T.name_features(tourney_results(spark, tables_dir))


def buy_in_summary(spark, tables_dir):
    return T.buy_in_summary(entries(spark, tables_dir))


def tournament_scores(spark, tables_dir, metric="roi", min_n=5, max_n=1000, **filters):
    chosen = T.filter_tournaments(entries(spark, tables_dir), **filters)
    return T.tournament_scores(chosen, metric, min_n, max_n).select("player", "games", "score")


def tournament_curve(spark, tables_dir):
    return T.tournament_curve(entries(spark, tables_dir))


def tournament_leaderboard(spark, tables_dir, metric="net", min_n=5, max_n=1000, k=20,
                           as_of=AS_OF, **filters):
    return T.tournament_leaderboard(entries(spark, tables_dir), metric, min_n, max_n, k, as_of, **filters)


def recent_tournaments(spark, tables_dir, k=10):
    return T.recent_tournaments(entries(spark, tables_dir), k)


SAMPLE_PLAYERS = "rivermoth, LOFALIX0"


def search_tournaments(spark, tables_dir, start=None, end=None, players=None, mode="any", **filters):
    return T.search_tournaments(entries(spark, tables_dir), start, end, players, mode, **filters)


def _finishers(spark, tables_dir):
    """Who entered what: (name, ended_at, player) straight from the results table."""
    return tourney_results(spark, tables_dir).selectExpr("tourney_name AS name", "ended_at", "player")


def tournaments_with_all(spark, tables_dir, players=SAMPLE_PLAYERS):
    return T.with_all(_finishers(spark, tables_dir), players)


def tournaments_with_any(spark, tables_dir, players=SAMPLE_PLAYERS):
    return T.with_any(_finishers(spark, tables_dir), players)


def tournaments_with_none(spark, tables_dir, players=SAMPLE_PLAYERS):
    return T.with_none(_finishers(spark, tables_dir), players)


def tournaments_with_not_all(spark, tables_dir, players=SAMPLE_PLAYERS):
    return T.with_not_all(_finishers(spark, tables_dir), players)
