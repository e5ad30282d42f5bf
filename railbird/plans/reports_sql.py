"""What some report jobs return, stated as plain SQL over the input tables.

Each constant is a complete query over the tables registered as views under
their own names (``seat_results``, ``tourney_results``). They are written for
DuckDB and serve as an independent statement of the report: the tests run
both and compare the rows. Rounding of ratios to two decimals is done in
integer hundredths, half to even, exactly as the Spark jobs do it.
"""

from railbird.schemas import FLAGS


def _half_even_hundredths(num: str, den: str) -> str:
    """SQL for num / den (integers, den > 0) rounded half to even to two decimals."""
    a = f"(abs({num}) * 100)"
    q = f"({a} // ({den}))"
    r = f"({a} % ({den}))"
    up = f"(CASE WHEN 2 * {r} > ({den}) OR (2 * {r} = ({den}) AND {q} % 2 = 1) THEN 1 ELSE 0 END)"
    return f"CAST(sign({num}) * ({q} + {up}) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2))"


_SUMS = ",\n    ".join(f"CAST(sum({c}) AS BIGINT) AS {c}" for c in ["wtsd", "wsd", *FLAGS])

# One row per UTC hour, player and stake over the distinct fact rows.
HOURLY_ROLLUP_SQL = f"""
WITH facts AS (SELECT DISTINCT * FROM seat_results)
SELECT date_trunc('hour', played_at) AS hour, player, small_blind, big_blind,
    limit_type, game_type, seat_type,
    CAST(count(*) AS BIGINT) AS num_hands,
    CAST(sum(net) AS DECIMAL(18,2)) AS net,
    {_SUMS}
FROM facts
GROUP BY ALL
"""

# Distinct hands, distinct (name, end) tournaments, distinct exact names in either table.
SITE_TOTALS_SQL = """
SELECT
    (SELECT CAST(count(DISTINCT hand_id) AS BIGINT) FROM seat_results) AS hands,
    (SELECT CAST(count(*) AS BIGINT)
       FROM (SELECT DISTINCT tourney_name, ended_at FROM tourney_results)) AS tournaments,
    (SELECT CAST(count(*) AS BIGINT)
       FROM (SELECT player FROM seat_results UNION SELECT player FROM tourney_results)) AS players
"""

_NET = "(coalesce(prize, 0) - buy_in)"

# One row per finisher (smallest rank when a key repeats) with derived columns.
TOURNAMENT_ENTRIES_SQL = f"""
WITH first AS (
    SELECT * FROM tourney_results
    QUALIFY row_number() OVER (PARTITION BY tourney_name, ended_at, player
                               ORDER BY rank, prize DESC NULLS LAST, field_size) = 1
)
SELECT tourney_name AS name, ended_at, player,
    CASE WHEN strpos(tourney_name, '#') > 1
         THEN trim(split_part(tourney_name, '#', 1)) ELSE tourney_name END AS series,
    rank, field_size, buy_in, fee,
    CAST({_NET} AS DECIMAL(18,2)) AS net,
    {_half_even_hundredths("((2 * CAST(rank AS BIGINT) - 1) * 50)", "CAST(field_size AS BIGINT)")} AS percentile,
    CASE WHEN buy_in = 0 THEN CAST(0 AS DECIMAL(18,2))
         ELSE {_half_even_hundredths(f"CAST({_NET} * 100 AS BIGINT)", "CAST(buy_in * 100 AS BIGINT)")}
    END AS roi,
    coalesce(prize, 0) > 0 AS itm,
    contains(lower(tourney_name), 'krill') AS krill,
    contains(lower(tourney_name), 'turbo') AS turbo
FROM first
"""

# Per player and buy-in over the entries above.
BUY_IN_SUMMARY_SQL = f"""
WITH entries AS ({TOURNAMENT_ENTRIES_SQL})
SELECT player, buy_in,
    CAST(count(*) AS BIGINT) AS games,
    CAST(sum(net) AS DECIMAL(18,2)) AS net,
    sum(CAST(roi AS DOUBLE) * CAST(buy_in AS DOUBLE)) / (0.0001 + sum(CAST(buy_in AS DOUBLE))) AS roi,
    sum(CASE WHEN itm THEN 1 ELSE 0 END) / count(*) AS itm_share,
    avg(CAST(percentile AS DOUBLE)) AS mean_percentile
FROM entries
GROUP BY player, buy_in
ORDER BY player, buy_in
"""

# Series name and flags of every distinct tournament name.
TOURNAMENT_NAME_FEATURES_SQL = """
SELECT DISTINCT tourney_name AS name,
    CASE WHEN strpos(tourney_name, '#') > 1
         THEN trim(split_part(tourney_name, '#', 1)) ELSE tourney_name END AS series,
    contains(lower(tourney_name), 'krill') AS krill,
    contains(lower(tourney_name), 'turbo') AS turbo
FROM tourney_results
"""


def _rate(num: str, den: str) -> str:
    return f"CAST({num} AS DOUBLE) / (0.001 + CAST({den} AS DOUBLE))"


# Style rates per stored player name over all distinct fact rows (no filters).
HUD_SQL = f"""
WITH facts AS (SELECT DISTINCT * FROM seat_results),
sums AS (
    SELECT player, count(*) AS hands, sum(net) AS net,
        {", ".join(f"sum({c}) AS {c}" for c in ["wtsd", "wsd", *FLAGS])}
    FROM facts GROUP BY player
)
SELECT player, CAST(hands AS BIGINT) AS hands, CAST(net AS DECIMAL(18,2)) AS net,
    {_rate("vpip", "op_vpip")} AS vpip,
    {_rate("pfr + pf3b + r_pf3b", "op_pfr + op_pf3b + f_pf3b + c_pf3b + r_pf3b")} AS pfr,
    {_rate("pf3b", "op_pf3b")} AS pf3b,
    {_rate("cbet", "op_cbet")} AS cbet,
    {_rate("f_pf3b", "f_pf3b + c_pf3b + r_pf3b")} AS f_pf3b,
    {_rate("c_pf3b", "f_pf3b + c_pf3b + r_pf3b")} AS c_pf3b,
    {_rate("r_pf3b", "f_pf3b + c_pf3b + r_pf3b")} AS r_pf3b,
    {_rate("f_cbet", "f_cbet + c_cbet + r_cbet")} AS f_cbet,
    {_rate("c_cbet", "f_cbet + c_cbet + r_cbet")} AS c_cbet,
    {_rate("r_cbet", "f_cbet + c_cbet + r_cbet")} AS r_cbet,
    CAST(wtsd AS DOUBLE) / CAST(hands AS DOUBLE) AS wtsd,
    {_rate("wsd", "wtsd")} AS wsd
FROM sums
"""

# Ring and tournament totals per exact name; either side may be missing.
PLAYER_TOTALS_SQL = f"""
WITH ring AS (
    SELECT player, count(*) AS ring_hands, sum(net) AS ring_net
    FROM (SELECT DISTINCT * FROM seat_results) GROUP BY player
),
tour AS (
    SELECT player, count(*) AS games, sum(net) AS tourney_net,
        100 * sum(CAST(roi AS DOUBLE) * CAST(buy_in AS DOUBLE))
            / (0.00001 + sum(CAST(buy_in AS DOUBLE))) AS tourney_roi
    FROM ({TOURNAMENT_ENTRIES_SQL}) GROUP BY player
)
SELECT coalesce(ring.player, tour.player) AS player,
    CAST(coalesce(ring_hands, 0) AS BIGINT) AS ring_hands,
    CAST(coalesce(ring_net, 0) AS DECIMAL(18,2)) AS ring_net,
    CAST(coalesce(games, 0) AS BIGINT) AS games,
    CAST(coalesce(tourney_net, 0) AS DECIMAL(18,2)) AS tourney_net,
    tourney_roi,
    CAST(coalesce(ring_net, 0) + coalesce(tourney_net, 0) AS DECIMAL(18,2)) AS total_net
FROM ring FULL OUTER JOIN tour ON ring.player = tour.player
"""
