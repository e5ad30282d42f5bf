"""Feed jobs: turning the recorded packet feed into hands, results and feed reports.

Each job takes a session and the folder holding ``feed_packets`` and
``rakeless_tables`` (as ``<folder>/<name>.parquet``). Jobs that file text or
chat write under a fresh folder inside the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railbird.operators import feed as FD
from railbird.plans.warehouse import Warehouse
from railbird.schemas import read_table, stream_path
from railbird.session import fresh_dir, shared_dir, use_utc
from railbird.sources import packets as P
from railbird.streaming import capture as SC
from railbird.streaming import live, watch


def raw_packets(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "feed_packets")


def packets(spark, tables_dir) -> DataFrame:
    return P.read_packets(raw_packets(spark, tables_dir))


def tournament_packets(spark, tables_dir) -> DataFrame:
    """Decoded tournament packets, written once to the shared folder.

    The finish, attribute and activation views all branch off these rows;
    checkpointing them decodes each payload once per job instead of once per
    branch, and cuts the lineage before the per-tournament state step.
    """
    shared_dir(spark)
    return P.read_packets(raw_packets(spark, tables_dir), FD.TOURNAMENT_COMMANDS).checkpoint(eager=True)


def history_packets(spark, tables_dir, tables: DataFrame | None = None) -> DataFrame:
    """Packets with lines of hands, of ``tables`` (by ``table_name``) only if given, written once to the shared folder: their readers branch."""
    shared_dir(spark)
    raw = raw_packets(spark, tables_dir)
    if tables is not None:
        raw = P.of_commands(raw, ["History"]).join(tables, P.field("Table") == F.col("table_name"), "left_semi")
    return P.history_packets(raw).dropDuplicates(["seq"]).checkpoint(eager=True)


def rakeless(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "rakeless_tables")


def read_packets(spark, tables_dir):
    return packets(spark, tables_dir)


def packet_rows(spark, tables_dir):
    return P.packet_rows(packets(spark, tables_dir))


def chat_log(spark, tables_dir):
    """Every lobby chat message, appended to a chat sink partitioned by date."""
    shared_dir(spark)
    sink = fresh_dir(spark, "chat")
    FD.chat_log(packets(spark, tables_dir)).write.mode("append").partitionBy("date").parquet(sink)
    return spark.read.schema(FD.CHAT_SCHEMA).parquet(sink).select("seq", "received_at", F.col("date").cast("date"),
                                           "player", "text", "color")


def assemble_hands(spark, tables_dir):
    return FD.assemble(history_packets(spark, tables_dir), rakeless(spark, tables_dir))


def assemble_rakeless(spark, tables_dir):
    listed = rakeless(spark, tables_dir)
    return FD.assemble(history_packets(spark, tables_dir, listed), listed, only_rakeless=True)


def export_hands(spark, tables_dir, folder: str | None = None):
    """Captured hands added to text files by capture date and table in ``folder``; returns one row per file of this run."""
    pk = history_packets(spark, tables_dir)
    hands = FD.assemble(pk, rakeless(spark, tables_dir)).checkpoint(eager=True)
    FD.write_hand_files(pk, hands, folder or fresh_dir(spark, "hand-files"))
    return FD.export_hands(pk, hands)


def tournament_attributes(spark, tables_dir):
    return FD.tournament_attributes(tournament_packets(spark, tables_dir))


def finished_tournaments(spark, tables_dir):
    return FD.finished_tournaments(tournament_packets(spark, tables_dir)).select(
        "name", "finish_seq", "finished_at", "players")


def dedupe_finishes(spark, tables_dir):
    return FD.dedupe_finishes(FD.finished_tournaments(tournament_packets(spark, tables_dir))).select(
        "name", "finish_seq", "received_at")


def capture_tournament_finishes(spark, tables_dir):
    """One row per finisher of each kept finish, with prizes; result blocks are
    also written as daily files."""
    pk = tournament_packets(spark, tables_dir)
    kept = FD.dedupe_finishes(FD.finished_tournaments(pk)).checkpoint(eager=True)
    FD.write_result_files(FD.result_text(kept, FD.tournament_attributes(pk)), fresh_dir(spark, "result-files"))
    return FD.finish_rows(kept)


def export_tournaments(spark, tables_dir, folder: str | None = None):
    """Captured results rendered in the archive's result format and added to daily files in ``folder``."""
    pk = tournament_packets(spark, tables_dir)
    kept = FD.dedupe_finishes(FD.finished_tournaments(pk)).checkpoint(eager=True)
    blocks = FD.result_text(kept, FD.tournament_attributes(pk)).checkpoint(eager=True)
    FD.write_result_files(blocks, folder or fresh_dir(spark, "result-files"))
    return blocks


def active_tables(spark, tables_dir):
    """Open and close events of ring tables, from the packet table read as a stream that keeps the active set as state."""
    use_utc(spark)
    run = fresh_dir(spark, "tables")
    return watch.run_table_events(spark, stream_path(tables_dir, "feed_packets"), f"{run}/events", f"{run}/checkpoint")


def online_players(spark, tables_dir):
    return FD.online_players(packets(spark, tables_dir))


def active_tournaments(spark, tables_dir):
    pk = tournament_packets(spark, tables_dir)
    return FD.active_tournaments(pk, FD.dedupe_finishes(FD.finished_tournaments(pk)))


def feed_stalls(spark, tables_dir, gap_seconds: int = 120):
    return FD.feed_stalls(raw_packets(spark, tables_dir), gap_seconds)


def feed_coverage(spark, tables_dir, as_of="2024-07-01 00:00:00"):
    shared_dir(spark)
    raw = raw_packets(spark, tables_dir)
    start = raw.where(F.col("payload") != "").agg(F.min("received_at")).first()[0]
    lobby = P.read_packets(raw, ["RingGameLobby"]).withColumn("command", F.lit("RingGameLobby"))
    return FD.feed_coverage(P.history_packets(raw).unionByName(lobby), as_of, start).checkpoint(eager=True)


def server_time(spark, tables_dir, offset_seconds=None):
    return FD.server_time(packets(spark, tables_dir), offset_seconds)


def capture_ring_hands(spark, tables_dir):
    """Ring hands captured by the streaming form: the packet table is read as a
    file stream, hands are appended to a sink and per-table state is kept in a
    checkpoint under the shared folder."""
    shared_dir(spark)
    run = fresh_dir(spark, "capture")
    SC.run_capture(spark, stream_path(tables_dir, "feed_packets"), rakeless(spark, tables_dir), f"{run}/hands",
                   f"{run}/checkpoint")
    return spark.read.schema(SC.HAND_SCHEMA).parquet(f"{run}/hands")


def live_feed_load(spark, tables_dir, warehouse: str | None = None, checkpoint: str | None = None):
    """The packet feed loaded as it arrives; returns the facts of its ring hands.

    With the warehouse and checkpoint folders of an earlier call, it goes on where that one ended.
    """
    use_utc(spark)
    shared_dir(spark)
    root = warehouse or fresh_dir(spark, "warehouse")
    live.run_feed(spark, stream_path(tables_dir, "feed_packets"), rakeless(spark, tables_dir), root,
                  checkpoint or fresh_dir(spark, "feed"))
    return live.feed_facts(Warehouse(spark, root))
