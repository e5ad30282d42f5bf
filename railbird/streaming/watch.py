"""Watching the feed as it arrives: which ring tables open and close, and when a feed falls silent.

Both keep a few values per table or feed between batches and emit changes
only. Packets must arrive in order from batch to batch; re-deliveries of
earlier packets are set aside, so a restart or another cut into batches gives
the same events.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from railbird.functions.columns import settle
from railbird.operators.feed import ACTIVE_FROM, feed_of
from railbird.sources.packets import decode_pairs, first_of_each_key
from railbird.streaming.capture import packet_stream

EVENT_SCHEMA = "table string, seq long, event string"
STALL_SCHEMA = "feed string, stall_start timestamp, stall_end timestamp"


def lobby_counts(raw: DataFrame) -> DataFrame:
    """(table, seq, idx, players) of every table that a lobby packet lists with a player count."""
    pairs = settle(raw.where(F.col("payload").contains("RingGameLobby")).select("seq", decode_pairs(F.col("payload")).alias("pairs")))
    fields = settle(pairs.select("seq", F.map_from_entries(F.transform(
        first_of_each_key("pairs"), lambda p: F.struct(p["k"], p["v"]))).alias("fields")))
    listed = (fields.where(F.col("fields")["Command"] == "RingGameLobby")
              .select("seq", "fields", F.explode(F.filter(F.map_keys("fields"), lambda k: k.rlike("^ID[1-9][0-9]*$"))).alias("key")))
    number = F.substring("key", 3, 10)
    return (listed.select(F.col("fields")[F.col("key")].alias("table"), "seq", number.try_cast("long").alias("idx"),
                          F.col("fields")[F.concat(F.lit("Players"), number)].try_cast("int").alias("players"))
            .where(F.col("players").isNotNull()))


def _table_events(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    last, active = state.get if state.exists else (-1, False)
    counts = pd.concat(list(parts)).sort_values(["seq", "idx"], kind="stable").drop_duplicates(["seq", "idx"])
    events = []
    for seq, players in counts.loc[counts["seq"] > last, ["seq", "players"]].itertuples(index=False):
        if (players >= ACTIVE_FROM) != active:
            active = not active
            events.append((key[0], seq, "open" if active else "close"))
    state.update((max(last, int(counts["seq"].max())), active))
    yield pd.DataFrame(events, columns=["table", "seq", "event"])


def table_events(raw: DataFrame) -> DataFrame:
    """Open and close events of ring tables from a stream of raw packets; the active set is kept as state."""
    return lobby_counts(raw).groupBy("table").applyInPandasWithState(
        _table_events, EVENT_SCHEMA, "last long, active boolean", "append", GroupStateTimeout.NoTimeout)


def stalls(raw: DataFrame, gap_seconds: float = 120) -> DataFrame:
    """Intervals longer than the gap in which a feed produced nothing, from a stream of raw packets.

    A stall that is still going on is reported once the gap has passed without
    a packet, with a null ``stall_end``, and again with its end when it is over.
    Since silence counts, a query over it runs until it is stopped; a trigger
    that ends once all packets are read doesn't end it.
    """
    gap = int(gap_seconds * 1_000_000)

    def watch(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last = state.get[0] if state.exists else None
        if state.hasTimedOut:
            found = [(last, None)]
            state.update((last,))
        else:
            times = np.unique(np.concatenate([part["at"].to_numpy() for part in parts]))
            times = times if last is None else np.append(last, times[times > last])
            long = np.flatnonzero(np.diff(times) > gap)
            found = list(zip(times[long], times[long + 1]))
            state.update((int(times[-1]),))
            state.setTimeoutDuration(max(1, gap // 1000))
        ends = [pd.to_datetime([row[i] for row in found], unit="us") for i in (0, 1)]
        yield pd.DataFrame({"feed": [key[0]] * len(found), "stall_start": ends[0], "stall_end": ends[1]})

    arrivals = raw.select(feed_of(F.col("payload")).alias("feed"), F.unix_micros("received_at").alias("at")).where("feed is not null")
    return arrivals.groupBy("feed").applyInPandasWithState(
        watch, STALL_SCHEMA, "last long", "append", GroupStateTimeout.ProcessingTimeTimeout)


def run_table_events(spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_batch: int | None = None,
                     glob: str | None = None) -> DataFrame:
    """Process every packet file now under ``source``; returns all events in ``sink``. Call again to go on."""
    (table_events(packet_stream(spark, source, files_per_batch, glob)).writeStream.format("parquet")
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(sink).awaitTermination())
    return spark.read.schema(EVENT_SCHEMA).parquet(sink)
