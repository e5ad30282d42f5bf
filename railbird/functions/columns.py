"""Reusable column expressions: labels, tournament name features, buy-ins, times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railbird.schemas import CHIPS

_LOWER = "abcdefghijklmnopqrstuvwxyz"
_UPPER = _LOWER.upper()


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_upper(c) -> Column:
    """Upper-case ASCII letters only, so matching ignores ASCII case and nothing else."""
    return F.translate(_col(c), _LOWER, _UPPER)


def plain_amount(c) -> Column:
    """Chip amount as text without trailing zeros or point: 0.50 -> '0.5', 1.00 -> '1'."""
    text = _col(c).cast(CHIPS).cast("string")
    return F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")


def stake_text(small_blind, big_blind) -> Column:
    """'sb/bb' with plain amounts, e.g. '0.5/1'."""
    return F.concat(plain_amount(small_blind), F.lit("/"), plain_amount(big_blind))


def stake_label(limit_type="limit_type", game_type="game_type", seat_type="seat_type",
                small_blind="small_blind", big_blind="big_blind") -> Column:
    """Display label of a ring stake, e.g. 'NLHE 6max 0.5/1'."""
    return F.concat(_col(limit_type), _col(game_type), F.lit(" "), _col(seat_type),
                    F.lit(" "), stake_text(small_blind, big_blind))


def variant(limit_type="limit_type", game_type="game_type") -> Column:
    """Limit and game codes together, e.g. 'NLHE'."""
    return F.concat(_col(limit_type), _col(game_type))


def half_even_hundredths(num, den) -> Column:
    """num / den rounded half to even to two decimals, exactly, as decimal(18,2).

    ``num`` and ``den`` are integer columns with den > 0. The quotient is taken
    in integer hundredths, so no binary or intermediate decimal rounding can
    move a tie: 3.125 gives 3.12 and 2.675 gives 2.68.
    """
    n, d = _col(num).cast("long"), _col(den).cast("long")
    a = F.abs(n) * 100
    r = a % d
    q = ((a - r) / d).cast("long")
    up = F.when(r * 2 > d, 1).when((r * 2 == d) & (q % 2 == 1), 1).otherwise(0)
    hundredths = F.signum(n).cast("long") * (q + up)
    return (hundredths.cast("decimal(18,0)") * F.lit(0.01).cast("decimal(3,2)")).cast(CHIPS)


def cents(amount) -> Column:
    """A chip amount as a whole number of hundredths."""
    return (_col(amount) * 100).cast("long")


def series_name(name="name") -> Column:
    """Tournament series: trimmed text before the first '#' when '#' occurs after the
    first character; otherwise the name unchanged."""
    n = _col(name)
    at = F.instr(n, "#")
    return F.when(at > 1, F.trim(F.substring_index(n, "#", 1))).otherwise(n)


def is_krill(name="name") -> Column:
    return F.lower(_col(name)).contains("krill")


def is_turbo(name="name") -> Column:
    return F.lower(_col(name)).contains("turbo")


def split_buy_in(text) -> tuple[Column, Column]:
    """'10+1' gives buy-in 11 and fee 1; a buy-in without '+' has fee 0."""
    t = F.trim(_col(text))
    parts = F.split(t, r"\+")
    amounts = F.transform(parts, lambda p: F.trim(p).try_cast(CHIPS))
    total = F.aggregate(amounts, F.lit(0).cast(CHIPS), lambda acc, a: (acc + a).cast(CHIPS))
    fee = F.when(F.size(parts) > 1, F.element_at(amounts, -1)).otherwise(F.lit(0).cast(CHIPS))
    return total, fee


def game_codes(words) -> tuple[Column, Column]:
    """Game names such as "No Limit Hold'em" or "PL Omaha" to limit and game codes; Hi-Lo is tested before plain Omaha."""
    w = F.lower(_col(words))
    limit = (F.when(w.rlike(r"\bno limit\b|\bnl\b"), F.lit("NL"))
             .when(w.rlike(r"\bpot limit\b|\bpl\b"), F.lit("PL"))
             .when(w.contains("limit"), F.lit("L")))
    game = (F.when(w.contains("hi-lo") | w.contains("hi/lo") | w.contains("hi lo"), F.lit("O8"))
            .when(w.contains("omaha"), F.lit("O"))
            .when(w.contains("hold"), F.lit("HE")))
    return limit, game


def hour_of(ts="played_at") -> Column:
    return F.date_trunc("hour", _col(ts))


# ---------------------------------------------------------------------------
# Trailing periods
# ---------------------------------------------------------------------------

PERIODS = ["day", "week", "month", "year"]


def _as_date(as_of) -> dt.date:
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    if isinstance(as_of, dt.date):
        return as_of
    return dt.date.fromisoformat(str(as_of)[:10])


def _minus_months(d: dt.date, months: int) -> dt.date:
    y, m = divmod(d.year * 12 + d.month - 1 - months, 12)
    m += 1
    last = [31, 29 if (y % 4 == 0 and (y % 100 != 0 or y % 400 == 0)) else 28,
            31, 30, 31, 30, 31, 31, 30, 31, 30, 31][m - 1]
    return dt.date(y, m, min(d.day, last))


def period_start(period: str, as_of) -> dt.datetime:
    """Midnight of ``as_of`` minus one day, week, month or year (rows must be strictly later)."""
    d = _as_date(as_of)
    if period == "day":
        s = d - dt.timedelta(days=1)
    elif period == "week":
        s = d - dt.timedelta(days=7)
    elif period == "month":
        s = _minus_months(d, 1)
    elif period == "year":
        s = _minus_months(d, 12)
    else:
        raise ValueError(f"unknown period {period!r}; expected one of {PERIODS}")
    return dt.datetime(s.year, s.month, s.day)


def ts_literal(value: dt.datetime) -> Column:
    """A UTC timestamp literal independent of the session time zone."""
    return F.to_timestamp(F.lit(value.strftime("%Y-%m-%d %H:%M:%S")))


def settle(df: DataFrame) -> DataFrame:
    """Fix the columns computed so far, so later steps read them instead of re-deriving them.

    Catalyst merges consecutive projections and would substitute a column's
    whole expression wherever it is used, including inside per-element array
    lambdas (the seat list re-parsed for every action, say). A one-row
    ``inline`` is a narrow step that projections are not merged through, so
    each array is built once per hand. No shuffle and no extra stage.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
