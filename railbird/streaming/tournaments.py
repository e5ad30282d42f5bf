"""Tournament results captured from the packet feed as it arrives.

Each micro-batch runs the finish rule of :mod:`railbird.operators.feed` over
its own packets and over what earlier batches left behind: the last
tournament name line, activations that no finish has answered yet, the latest
prizes and attributes, and each name's last finish. These leftovers are a small table, one
per batch, next to the results. A batch that is run again after a stop reads
the same leftovers and overwrites its own results, so nothing is lost or
counted twice. Packets must arrive in ``seq`` order from batch to batch;
re-deliveries of earlier packets are set aside.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railbird.operators import feed as FD
from railbird.sources.packets import read_packets
from railbird.streaming.capture import packet_stream

LEFT_SCHEMA = "kind string, name string, seq long, idx long, received_at timestamp, rank int, amount decimal(18,2), line string"
RESULT_SCHEMA = "name string, finished_at timestamp, player string, rank int, prize decimal(18,2)"


def step_batch(raw: DataFrame, left: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The finishes that a batch of raw packets adds, their attributes, and what it leaves for the next one."""
    def of(kind: str) -> DataFrame:
        return left.where(F.col("kind") == kind)

    last_seq = of("last").agg(F.max("seq")).first()[0]
    packets = read_packets(raw if last_seq is None else raw.where(F.col("seq") > last_seq), FD.TOURNAMENT_COMMANDS).checkpoint()
    owner = of("owner").select("seq", "idx", F.concat(F.lit(FD.NAME_LINE + " "), "name").alias("line"))
    lines = FD.info_lines(packets, owner).checkpoint()
    prizes = FD.prize_lines(lines).unionByName(of("prize").select("name", "seq", "idx", "rank", "amount"))
    activations = FD.lobby_activations(packets).select("name", "seq").unionByName(of("active").select("name", "seq"))
    found = FD.find_finishes(activations, prizes, FD.complete_standings(packets)).checkpoint()
    finishes = found.unionByName(of("finish").select("name", F.col("seq").alias("finish_seq"), "received_at"),
                                 allowMissingColumns=True)
    kept = FD.dedupe_finishes(finishes).where(F.col("players").isNotNull())
    told = lines.unionByName(of("line").select("name", "seq", "idx", "line"))
    # What was known of a tournament when it finished, whatever batch that was in.
    known = told.join(kept.select("name", "finish_seq"), "name").where("seq < finish_seq")

    latest = finishes.groupBy("name").agg(F.max("finish_seq").alias("seq"),
                                          F.max_by("received_at", "finish_seq").alias("received_at"))
    unanswered = (activations.groupBy("name").agg(F.max("seq").alias("seq"))
                  .join(latest.select("name", F.col("seq").alias("finish_seq")), "name", "left")
                  .where(F.col("finish_seq").isNull() | (F.col("seq") > F.col("finish_seq"))))
    newest = prizes.groupBy("name", "rank").agg(F.max(F.struct("seq", "idx", "amount")).alias("p")).select("name", "rank", "p.*")
    name_line = lines.agg(F.max(F.struct("seq", "idx", "name")).alias("o")).where(F.col("o").isNotNull()).select("o.*")
    end = raw.agg(F.greatest(F.max("seq"), F.lit(last_seq).cast("long")).alias("seq"))
    parts = {"last": end, "owner": name_line, "active": unanswered.select("name", "seq"), "prize": newest, "finish": latest,
             "line": FD.telling_lines(told)}
    empty = left.limit(0)
    left_now = empty
    for kind, part in parts.items():
        left_now = left_now.unionByName(empty.drop("kind").unionByName(part, allowMissingColumns=True)
                                        .withColumn("kind", F.lit(kind)))
    return kept, FD.latest_attributes(known, "name", "finish_seq"), left_now


def run_capture(spark: SparkSession, source: str, root: str, checkpoint: str, files_per_batch: int | None = None,
                glob: str | None = None, deliver: Callable[[DataFrame, int], None] | None = None) -> DataFrame:
    """Process every packet file now under ``source`` and return all results captured in ``root`` so far.

    Calling this again with the same folders resumes after the last finished
    batch. ``deliver`` also gets each batch's result blocks and its number.
    """
    def capture(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        left = (session.read.schema(LEFT_SCHEMA).parquet(f"{root}/left/{batch_id - 1}") if batch_id
                else session.createDataFrame([], LEFT_SCHEMA))
        kept, attributes, left_now = step_batch(batch, left)
        FD.finish_rows(kept).write.mode("overwrite").parquet(f"{root}/results/batch={batch_id}")
        if deliver:
            deliver(FD.result_text(kept, attributes), batch_id)
        left_now.write.mode("overwrite").parquet(f"{root}/left/{batch_id}")

    (packet_stream(spark, source, files_per_batch, glob).writeStream.foreachBatch(capture).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema(RESULT_SCHEMA).parquet(f"{root}/results").select("name", "finished_at", "player", "rank", "prize")
