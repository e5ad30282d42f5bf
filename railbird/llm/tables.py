"""Small results kept as tables in the shared folder, and texts sent to Python in small batches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from railbird.session import fresh_dir

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
SPARK_BATCH_ROWS = "10000"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back.

    Its size is then known when a join with it is planned, so Spark sends a
    small one to every task instead of shuffling the large side, and shuffles
    both if it isn't small.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_small_batches(texts: DataFrame) -> DataFrame:
    """``texts`` as they are, for a function that runs in Python.

    Whole texts are long rows, so a batch holds 1,000 of them instead of
    Spark's 10,000, unless the session has a limit of its own.
    """
    conf = texts.sparkSession.conf
    if conf.get(BATCH_ROWS, SPARK_BATCH_ROWS) == SPARK_BATCH_ROWS:
        conf.set(BATCH_ROWS, "1000")
    return texts
