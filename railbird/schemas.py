"""Types, column lists and table readers shared by every job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Chips are exact decimals so that sums never depend on partition order.
CHIPS = DecimalType(18, 2)
CHIPS_SQL = "decimal(18,2)"

# The fourteen per-hand style flags, in the order the warehouse stores them.
# The op_ prefix is the opportunity; f_, c_, r_ fold, call, raise in response.
FLAGS = [
    "vpip", "op_vpip", "pfr", "op_pfr", "pf3b", "op_pf3b", "f_pf3b",
    "c_pf3b", "r_pf3b", "cbet", "op_cbet", "f_cbet", "c_cbet", "r_cbet",
]

SHOWDOWN = ["wtsd", "wd", "wsd"]

# Hand attributes carried on every per-player fact row.
HAND_COLUMNS = [
    "hand_id", "played_at", "small_blind", "big_blind",
    "limit_type", "game_type", "seat_type",
]

# Columns of one per-player hand fact (the loaded player_hands table).
FACT_COLUMNS = HAND_COLUMNS + ["player", "seat", "net"] + SHOWDOWN + FLAGS

# Grouping key of the hourly rollup: hour, player and stake.
STAKE_COLUMNS = ["small_blind", "big_blind", "limit_type", "game_type", "seat_type"]
HOURLY_KEY = ["hour", "player"] + STAKE_COLUMNS

# Sums carried by the hourly rollup (wd is deliberately not carried).
HOURLY_SUMS = ["wtsd", "wsd"] + FLAGS

HOURLY_COLUMNS = HOURLY_KEY + ["num_hands", "net"] + HOURLY_SUMS


FACT_SCHEMA = ("hand_id long, played_at timestamp, small_blind decimal(18,2), big_blind decimal(18,2), limit_type string, "
               "game_type string, seat_type string, player string, seat int, net decimal(18,2), "
               + ", ".join(f"{c} int" for c in SHOWDOWN + FLAGS))
HOURLY_SCHEMA = ("hour timestamp, player string, small_blind decimal(18,2), big_blind decimal(18,2), limit_type string, "
                 "game_type string, seat_type string, num_hands long, net decimal(18,2), "
                 + ", ".join(f"{c} long" for c in HOURLY_SUMS))


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def stream_path(tables_dir: str, name: str) -> str:
    """A path from which a stream reads a table, be it one file or a folder of part files.

    A file stream lists folders; the pattern matches just this one name and
    stands for both.
    """
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the warehouse input tables stored as ``<dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def chips(col) -> "F.Column":
    """Cast a column or SQL expression to the chip type."""
    if isinstance(col, str):
        col = F.expr(col)
    return col.cast(CHIPS)
