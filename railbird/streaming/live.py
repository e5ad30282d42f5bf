"""The live feed carried into the warehouse: ring hands as facts, finished tournaments as entries.

Two captures run one after the other over the same packets, each with its own
state and checkpoint. Every batch is one pass of the warehouse, stored whole or
not at all under its number, so a batch that runs again adds nothing. A hand id
that is captured again keeps the hand whose first packet came first, in
whatever order they end. The captured text is also filed like any archive; a
repeated batch may file a hand twice, which loading such an archive ignores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railbird.operators import feed as FD
from railbird.plans import warehouse as W
from railbird.schemas import FACT_COLUMNS
from railbird.sources.archive import RING_SPAN
from railbird.streaming import tournaments as ST
from railbird.streaming.capture import assemble_stream, packet_stream
from railbird.streaming.load import QUERY_ID

BLANK_LINE = r"(?m)^[\s&&[^\n]]*$"


def load_hands(root: str, captured: DataFrame, batch_id: int) -> None:
    """One batch of captured hands as a pass; a hand with a blank line would fall apart in an archive and is left out."""
    home = W.Warehouse(captured.sparkSession, root)
    query = captured.sparkSession.sparkContext.getLocalProperty(QUERY_ID)
    if home.has_batch(query, batch_id):
        return
    hands = captured.withColumn("received_at", F.timestamp_micros("first_at")).checkpoint()
    FD.file_hands(hands, f"{root}/text")
    # Paths that sort like the packets make the earliest hand of an id the first.
    place = F.lpad(F.col("first_seq").cast("string"), 20, "0")
    whole = hands.where(~F.col("text").rlike(BLANK_LINE)).withColumn("path", F.concat(F.lit("feed/"), place, F.lit("/"), "table"))
    step = home.begin(query, batch_id)
    step.load_ring(whole.select("path", F.lit(1).alias("record_no"), F.lit("ring").alias("kind"),
                                F.regexp_extract("text", RING_SPAN, 1).alias("text")), smallest_path=True)
    step.write("feed_hands", step.read("hands").select("hand_id", "path").join(whole, "path"))
    step.add_players(step.read("player_hands"))
    step.commit()


def load_finishes(root: str, blocks: DataFrame, batch_id: int) -> None:
    """One batch of captured tournament results as a pass."""
    home = W.Warehouse(blocks.sparkSession, root)
    query = blocks.sparkSession.sparkContext.getLocalProperty(QUERY_ID)
    if home.has_batch(query, batch_id):
        return
    blocks = blocks.checkpoint()
    FD.write_result_files(blocks, f"{root}/text")
    step = home.begin(query, batch_id)
    step.load_tournaments(blocks.select(F.concat(F.lit("feed/"), "file_name").alias("path"), F.lit(1).alias("record_no"),
                                        F.lit("tournament").alias("kind"), "text"))
    step.add_players(step.read("entries"))
    step.commit()


def run_feed(spark: SparkSession, source: str, rakeless: DataFrame, root: str, checkpoint: str,
             files_per_batch: int | None = None, glob: str | None = None) -> None:
    """Load every packet file now under ``source`` into the warehouse at ``root``; call again to go on."""
    hands = assemble_stream(packet_stream(spark, source, files_per_batch, glob), rakeless)
    (hands.writeStream.foreachBatch(lambda batch, batch_id: load_hands(root, batch, batch_id))
     .option("checkpointLocation", f"{checkpoint}/hands").trigger(availableNow=True).start().awaitTermination())
    ST.run_capture(spark, source, f"{checkpoint}/finishes", f"{checkpoint}/tournaments", files_per_batch, glob,
                   lambda blocks, batch_id: load_finishes(root, blocks, batch_id))


def feed_facts(home: W.Warehouse) -> DataFrame:
    """The facts of hands captured from the feed, with the table's own name and the hand's first packet."""
    runs = home.runs()
    return (home.read("player_hands", runs).join(home.read("feed_hands", runs), "hand_id")
            .select("table", "first_seq", *FACT_COLUMNS))
