"""Archive jobs: parsing the captured text archive and loading the warehouse.

Each job takes a session and the folder holding ``archive_files``,
``load_manifest`` and ``seat_results`` (as ``<folder>/<name>.parquet``).
Jobs that load take the folder of a lasting warehouse; without one they load
into a fresh folder under the session's shared folder (``spark.checkpoint.dir``).
They return written tables, so a result's lineage starts at the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railbird.operators import hands as H
from railbird.operators import ring as R
from railbird.operators import site as S
from railbird.operators import tournaments as T
from railbird.plans import warehouse as W
from railbird.schemas import FACT_COLUMNS, read_table, stream_path
from railbird.session import fresh_dir, shared_dir, use_utc
from railbird.sources import archive as A
from railbird.sources import manifest as M
from railbird.streaming import load as SL

# Facts played before this instant form the "already loaded" part of the merge example.
MERGE_SPLIT = "2024-04-01 00:00:00"


def archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "archive_files")


def records(spark, tables_dir) -> DataFrame:
    return A.split_records(archive(spark, tables_dir))


def parsed(spark, tables_dir) -> DataFrame:
    return H.parse_records(records(spark, tables_dir).where(F.col("kind") == "ring"))


def hands(spark, tables_dir) -> DataFrame:
    return H.accepted_hands(parsed(spark, tables_dir))


# --- views of the parse ----------------------------------------------------------

def scan_histories(spark, tables_dir):
    return A.scan_histories(archive(spark, tables_dir))


def split_records(spark, tables_dir):
    return records(spark, tables_dir)


def validate_hands(spark, tables_dir, warehouse: str | None = None):
    """The verdict on every ring record; rejected ones are written to the quarantine table."""
    step = open_warehouse(spark, warehouse).begin()
    every = H.parse_records(records(spark, tables_dir).where(F.col("kind") == "ring")).checkpoint()
    step.write("quarantine", H.quarantine(every))
    step.commit()
    return H.validate_hands(every)


def hand_rejects_by_reason(spark, tables_dir):
    """Rejected ring records per capture date and reason, beside all records of the date."""
    return H.rejects_by_reason(parsed(spark, tables_dir))


def position_results(spark, tables_dir):
    """Net, win rate and preflop style of each player by seats from the dealer button."""
    return H.position_results(hands(spark, tables_dir))


def hand_replay(spark, tables_dir):
    """Every hand step by step, with pot, stack and price to call before each decision."""
    return H.hand_replay(hands(spark, tables_dir))


def fees_paid(spark, tables_dir):
    """Ring rake and tournament fees of each player and month, for rakeback claims."""
    finished = T.tournament_results(records(spark, tables_dir).where(F.col("kind") == "tournament"))
    return S.fees_paid(H.rake_shares(hands(spark, tables_dir)), T.first_records(finished, ["name", "ended_at", "player"]))


def shown_ranges(spark, tables_dir):
    """Starting hands that each player showed after raising, calling or neither."""
    return H.shown_ranges(hands(spark, tables_dir))


def hand_headers(spark, tables_dir):
    return H.hand_headers(hands(spark, tables_dir))


def hand_seats(spark, tables_dir):
    return H.hand_seats(hands(spark, tables_dir))


def blind_posts(spark, tables_dir):
    return H.blind_posts(hands(spark, tables_dir))


def hand_actions(spark, tables_dir):
    return H.hand_actions(hands(spark, tables_dir))


def hand_cards(spark, tables_dir):
    return H.hand_cards(hands(spark, tables_dir))


def hand_payouts(spark, tables_dir):
    return H.hand_payouts(hands(spark, tables_dir))


def action_lines(spark, tables_dir):
    return H.action_lines(hands(spark, tables_dir))


def street_wagers(spark, tables_dir):
    return H.street_wagers(hands(spark, tables_dir))


def _facts(spark, tables_dir):
    return H.player_hands(hands(spark, tables_dir))


def net_results(spark, tables_dir):
    return H.net_results(_facts(spark, tables_dir))


def showdown_flags(spark, tables_dir):
    return H.showdown_flags(_facts(spark, tables_dir))


def vpip_flags(spark, tables_dir):
    return H.flag_view(_facts(spark, tables_dir), "vpip", "op_vpip")


def open_raise_flags(spark, tables_dir):
    return H.flag_view(_facts(spark, tables_dir), "pfr", "op_pfr")


def three_bet_flags(spark, tables_dir):
    return H.flag_view(_facts(spark, tables_dir), "pf3b", "op_pf3b")


def three_bet_responses(spark, tables_dir):
    return H.flag_view(_facts(spark, tables_dir), "f_pf3b", "c_pf3b", "r_pf3b")


def cbet_flags(spark, tables_dir):
    return H.flag_view(_facts(spark, tables_dir), "cbet", "op_cbet")


def cbet_responses(spark, tables_dir):
    return H.flag_view(_facts(spark, tables_dir), "f_cbet", "c_cbet", "r_cbet")


def tournament_results(spark, tables_dir):
    recs = records(spark, tables_dir).where(F.col("kind") == "tournament")
    return T.tournament_results(recs).drop("path", "record_no")


def open_warehouse(spark: SparkSession, warehouse: str | None) -> W.Warehouse:
    """The warehouse in the given folder, or a new one in the session's shared folder."""
    use_utc(spark)
    shared_dir(spark)
    return W.Warehouse(spark, warehouse or fresh_dir(spark, "warehouse"))


# --- loads -------------------------------------------------------------------------

def load_ring_archive(spark, tables_dir, warehouse: str | None = None):
    """Load every ring hand of the archive with its facts, players, rejects and rollup; returns the facts."""
    home = open_warehouse(spark, warehouse)
    W.load_archive(home, records(spark, tables_dir), kinds=("ring",))
    return home.read("player_hands")


def load_tournament_archive(spark, tables_dir, warehouse: str | None = None):
    """Load every tournament result file with its players and rejected blocks; returns the entries."""
    home = open_warehouse(spark, warehouse)
    W.load_archive(home, records(spark, tables_dir), kinds=("tournament",))
    return home.read("entries").drop("prize", "path")


def rebuild_warehouse(spark, tables_dir, warehouse: str | None = None):
    """Full reload that replaces every table at once; returns the hourly rollup."""
    home = open_warehouse(spark, warehouse)
    archived = archive(spark, tables_dir)
    manifest = M.update_manifest(archived, read_table(spark, tables_dir, "load_manifest"))
    W.load_archive(home, A.split_records(archived), read_by(manifest), whole=True)
    return home.read("hourly")


def detect_archive_changes(spark, tables_dir):
    changes = M.detect_changes(archive(spark, tables_dir), read_table(spark, tables_dir, "load_manifest"))
    return changes.select("path", "status", "text", "size")


def update_manifest(spark, tables_dir, warehouse: str | None = None):
    """Load what the warehouse lacks, then return its manifest, which covers just the text whose facts are stored."""
    home = open_warehouse(spark, warehouse)
    load_changes(home, archive(spark, tables_dir), read_table(spark, tables_dir, "load_manifest"))
    return home.read("manifest").select("path", "md5", "pos")


def split_loaded_and_new(changes: DataFrame) -> DataFrame:
    """Records of every file, each marked ``loaded`` (inside the bytes a previous load
    read) or not. A record cut by the read position belongs to the new part: a
    block of the read prefix is old only if the whole file has the same block at
    that position."""
    content = F.col("content")
    cut = M.character_cut(M.content_bytes(), F.col("loaded_pos"))
    prefix = F.decode(F.substring(M.content_bytes(), F.lit(1), cut.cast("int")), "UTF-8")
    full = A.blocks(content)
    head = A.blocks(prefix)
    n_head = F.size(head)
    last_same = F.when(n_head == 0, F.lit(True)).otherwise(
        F.get(head, n_head - 1) == F.get(full, n_head - 1))
    complete = F.when(last_same, n_head).otherwise(n_head - 1)
    old_blocks = (F.when(F.col("status") == "unchanged", F.size(full))
                  .when(F.col("status") == "appended", complete)
                  .otherwise(F.lit(0)))
    files = changes.select("path", A.file_kind(F.col("path")).alias("kind"),
                           full.alias("blocks"), old_blocks.alias("old_blocks"))
    recs = A.record_rows(files, keep=("old_blocks",))
    return recs.withColumn("loaded", F.col("block_no") < F.col("old_blocks")).drop("old_blocks")


def read_by(manifest: DataFrame) -> DataFrame:
    return manifest.withColumn("modified_at", F.lit(None).cast("timestamp"))


def load_vouched(home: W.Warehouse, archived: DataFrame, manifest: DataFrame, kinds: tuple[str, ...]) -> None:
    """One pass over the text that a manifest from elsewhere says was read; a rewritten file stays for a later pass."""
    changes = M.detect_changes(archived, manifest)
    rewritten = changes.where("status = 'rewritten'").select("path")
    read = split_loaded_and_new(changes.where(F.col("status").isin("unchanged", "appended"))).where("loaded")
    W.load_archive(home, read, read_by(manifest.join(rewritten, "path", "left_anti")), kinds=kinds)


def load_changes(home: W.Warehouse, archived: DataFrame, manifest: DataFrame, kinds: tuple[str, ...] = ("ring", "tournament")) -> W.Pass:
    """One pass over the text that the warehouse hasn't read. Into an empty one, what ``manifest`` vouches for goes first."""
    if not home.runs():
        load_vouched(home, archived, manifest, kinds)
    changes = M.detect_changes(archived, home.read("manifest")).where("status != 'unchanged'")
    new = split_loaded_and_new(changes).where("not loaded")
    read = changes.where(A.file_kind(F.col("path")).isin("ignored", *kinds)).select(
        "path", F.md5(M.content_bytes()).alias("md5"), F.col("size").alias("pos"))
    return W.load_archive(home, new, read_by(read), kinds=kinds)


def incremental_ring_load(spark, tables_dir, warehouse: str | None = None):
    """One incremental pass over ring files; returns the facts it added.

    The warehouse's own manifest says what it has read. An empty warehouse
    first gets the text that the input manifest vouches for, so that it ends
    equal to a rebuild.
    """
    home = open_warehouse(spark, warehouse)
    return load_changes(home, archive(spark, tables_dir), read_table(spark, tables_dir, "load_manifest"), ("ring",)).read("player_hands")


REPORTED = ["hands", "player_hands", "entries", "players", "hourly"]


def update_warehouse(spark, tables_dir, warehouse: str | None = None):
    """Bring a warehouse up to date with a grown archive; what each pass added to each table, and the rows in all.

    An empty warehouse takes two passes: the text that the input manifest
    vouches for, then the rest. Each further call is one pass over what is new.
    """
    home = open_warehouse(spark, warehouse)
    load_changes(home, archive(spark, tables_dir), read_table(spark, tables_dir, "load_manifest"))
    return home.commits().select("pass", "added", F.explode("total").alias("table_name", "total")).where(
        F.col("table_name").isin(REPORTED)).select(
        "pass", "table_name", F.coalesce(F.col("added")[F.col("table_name")], F.lit(0)).alias("added"), "total")


def load_history_folder(spark, folder: str, warehouse: str | None = None):
    """Load a folder tree of text files: per file its records, those accepted and rejected, and the rows it gave.

    Files whose size and time are as the warehouse last read them are not
    opened again and are not reported.
    """
    home = open_warehouse(spark, warehouse)
    known = home.read("manifest").select(F.col("path").alias("file"), F.col("pos").alias("size"), "modified_at",
                                          F.lit(True).alias("known"))
    changed = A.list_dir(spark, folder).join(known, ["file", "size", "modified_at"], "left").where("known is null").drop("known").checkpoint()
    step = home.begin("folder")
    read = A.read_records_dir(spark, folder, changed, A.MOST_NAMED if step.before else 0)
    parsed, blocks = step.load_ring(read), step.load_tournaments(read)
    step.add_players(step.read("player_hands"), step.read("entries"))
    step.write("manifest", changed.select(F.col("file").alias("path"), F.lit(None).cast("string").alias("md5"),
                                          F.col("size").alias("pos"), "modified_at"))
    step.commit()

    judged = parsed.select("path", F.col("reason").isNull().alias("ok")).union(blocks.select("path", "ok"))
    counts = judged.groupBy("path").agg(F.count("*").alias("records"), F.count_if("ok").alias("accepted"))
    rows = (step.read("hands").select("path", F.size("seats").alias("n")).union(step.read("entries").select("path", F.lit(1)))
            .groupBy("path").agg(F.sum("n").alias("rows_loaded")))
    files = changed.select("path", A.file_kind(F.col("path")).alias("kind")).distinct()
    return (files.join(counts, "path", "left").join(rows, "path", "left").fillna(0)
            .select("path", "kind", "records", "accepted", (F.col("records") - F.col("accepted")).alias("rejected"), "rows_loaded"))


def append_new_facts(spark, tables_dir, warehouse: str | None = None):
    """Stored facts plus the incoming keys they lack (seat_results is the batch)."""
    home = open_warehouse(spark, warehouse)
    W.append_facts(home, read_table(spark, tables_dir, "seat_results"))
    return home.read("player_hands").select(
        "hand_id", "player", "played_at", "small_blind", "big_blind", "limit_type", "game_type",
        "seat_type", "seat", "net", "wtsd", "wd", "wsd", *[c for c in FACT_COLUMNS if c in R.FLAGS])


def merge_hourly(spark, tables_dir, split_at: str = MERGE_SPLIT):
    """Fold the facts played from ``split_at`` on into a warehouse holding the
    earlier ones; returns the whole hourly rollup, equal to a rebuild."""
    home = open_warehouse(spark, None)
    facts = read_table(spark, tables_dir, "seat_results")
    cut = F.to_timestamp(F.lit(split_at))
    W.append_facts(home, facts.where(F.col("played_at") < cut))
    W.append_facts(home, facts.where(F.col("played_at") >= cut))
    return home.read("hourly")


def continuous_ring_load(spark, tables_dir):
    """The archive read as a file stream and folded into a warehouse batch by
    batch; returns the hourly rollup once every file has been processed."""
    use_utc(spark)
    run = fresh_dir(spark, "continuous")
    SL.run_load(spark, stream_path(tables_dir, "archive_files"), f"{run}/warehouse", f"{run}/checkpoint")
    return W.Warehouse(spark, f"{run}/warehouse").read("hourly")
