"""Continuous archive load: facts and the hourly rollup kept current as files arrive.

Archive files (one row per file: path, content, modified_at) are read as a
file stream. Each micro-batch is one pass of the warehouse: facts of hands
whose id is not stored yet are added, with what they add to the rollup. There
is no watermark: a late hand adds to its own old hour. A pass is stored whole
or not at all, under the number of its batch, so a batch that runs again after
a stop is not counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railbird.plans import warehouse as W
from railbird.sources.archive import split_records

ARCHIVE_SCHEMA = "path string, content string, modified_at timestamp"
# The setting under which Spark names the query whose batch is being processed; it outlasts restarts.
QUERY_ID = "sql.streaming.queryId"


def fold_batch(root: str, files: DataFrame, batch_id: int) -> None:
    """Load one batch of archive files into the warehouse at ``root``, unless it is stored already."""
    home = W.Warehouse(files.sparkSession, root)
    query = files.sparkSession.sparkContext.getLocalProperty(QUERY_ID)
    if not home.has_batch(query, batch_id):
        W.load_archive(home, split_records(files), source=query, batch=batch_id, kinds=("ring",))


def run_load(spark: SparkSession, source: str, root: str, checkpoint: str,
             files_per_batch: int | None = None, glob: str | None = None) -> None:
    """Load every archive file now under ``source`` into ``root`` and stop.

    Progress is kept in ``checkpoint``; calling again resumes after the last
    committed batch.
    """
    reader = spark.readStream.schema(ARCHIVE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    stream = reader.parquet(source)
    query = (stream.writeStream
             .foreachBatch(lambda batch, batch_id: fold_batch(root, batch, batch_id))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
