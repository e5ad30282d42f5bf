"""The captured text archive: routing files by name and splitting them into records.

An archive is a DataFrame of ``(path, content[, modified_at])``, one row per
file, or a folder tree of text files. Files in a folder are split where lines
are blank while they are read, so many tasks share a huge one.

This library files text by columns: ``date=2024-01-05/file_name=Table 7.txt/``
holds the parts of one file. Such a file's path is ``2024-01-05/Table 7.txt``.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from itertools import groupby
from urllib.parse import urlparse

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railbird.session import shared_dir

# A tournament result file is 'TH' followed at once by a date yyyy?mm?dd.
TOURNAMENT_FILE = r"^TH\d{4}\D\d{2}\D\d{2}"

# Ring records run from the first hand header line to the first rake line after it.
RING_SPAN = r"(?sm)^(Hand #.*?^Rake \([^\n]*)"


def decoded(escaped: Column) -> Column:
    """Text with %XX escapes; unlike in a query string, a plus stays a plus."""
    return F.url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B")))


def path_below(root: str) -> Column:
    """The path of the file being read, from ``root`` on, as this library's users know it."""
    folder = urlparse(root).path.rstrip("/") + "/"
    whole = decoded(F.col("_metadata.file_path"))
    inner = F.substring(whole, F.instr(whole, folder) + len(folder), F.length(whole))
    folders = F.split(F.regexp_replace(inner, "/[^/]*$", ""), "/")
    filed = F.array_join(F.transform(folders, lambda f: decoded(F.regexp_replace(f, "^[^=]*=", ""))), "/")
    return F.when(inner.rlike("(^|/)file_name=[^/]*/[^/]*$"), filed).otherwise(inner)


# The characters that Spark escapes in the names of folders that stand for a column's value.
ESCAPED = r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]"""


# Work that goes by the number of files is dealt to so many tasks for each core, however few bytes it has.
TASKS_PER_CORE = 4


def column_folder(column: str, value: str | None) -> str:
    """The folder in which Spark keeps rows with this value of a column."""
    return f"{column}=" + (re.sub(ESCAPED, lambda c: f"%{ord(c[0]):02X}", value) if value else "__HIVE_DEFAULT_PARTITION__")


def write_text_files(rows: DataFrame, root: str, columns: list[str], order: list[str]) -> None:
    """Append each row's ``value`` as a line to text files under ``root``, filed by ``columns``, in ``order`` within a file.

    On a mounted disk the tasks write the files themselves. Hadoop starts a
    process there for every permission it sets, several per file, which takes
    far longer than writing many small files.
    """
    tasks = TASKS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism
    placed = rows.repartition(tasks, *columns).sortWithinPartitions(*columns, *order).select(*columns, "value")
    folder = rows.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    store = folder.getFileSystem(rows.sparkSession.sparkContext._jsc.hadoopConfiguration())
    if store.getUri().getScheme() != "file":
        placed.write.mode("append").partitionBy(*columns).text(root)
        return
    disk, part = store.makeQualified(folder).toUri().getPath(), f"part-{uuid.uuid4()}.txt"

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lines = (row for frame in frames for row in frame.itertuples(index=False, name=None))
        for place, group in groupby(lines, key=lambda row: row[:-1]):
            inner = os.path.join(disk, *map(column_folder, columns, place))
            os.makedirs(inner, exist_ok=True)
            # Readers pass over hidden files, so a task that stops halfway or runs twice leaves no part of a file.
            draft = os.path.join(inner, f".{uuid.uuid4()}")
            with open(draft, "w", encoding="utf-8", newline="") as out:
                out.writelines(f"{row[-1] or ''}\n" for row in group)
            os.replace(draft, os.path.join(inner, part))
        yield pd.DataFrame({"done": [True]})

    placed.mapInPandas(write, "done boolean").count()


def read_archive_dir(spark: SparkSession, root: str) -> DataFrame:
    """Read every file under ``root`` (recursively) as one archive row per file."""
    df = spark.read.text(root, wholetext=True, recursiveFileLookup=True)
    return df.select(path_below(root).alias("path"), F.col("value").alias("content"),
                     F.col("_metadata.file_modification_time").alias("modified_at"))


def list_dir(spark: SparkSession, root: str) -> DataFrame:
    """``path``, ``file``, ``size`` and ``modified_at`` of every text file under ``root``; none is opened.

    ``file`` is the part that lies in storage; only files filed by this library have several.
    """
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.txt").load(root)
    return (found.select(path_below(root).alias("path"), F.col("_metadata.file_path").alias("file"), F.col("length").alias("size"),
                         F.col("modificationTime").alias("modified_at")).where(F.col("path").endswith(".txt"))
            .coalesce(TASKS_PER_CORE * spark.sparkContext.defaultParallelism))


# So many files are opened by name; beyond that, the whole folder is read and other files' rows are dropped.
MOST_NAMED = 10_000
# What one task reads at most, of small files and of large ones. Spark's own tasks take some 30 small files each.
FILES_PER_TASK = 500
BYTES_PER_TASK = 64 << 20


def read_records_dir(spark: SparkSession, root: str, files: DataFrame | None = None, most_named: int = MOST_NAMED) -> DataFrame:
    """Records of the text files under ``root``, as :func:`split_records` gives them; of ``files`` only, if given.

    Naming files spares opening the others, but each name is looked up by a
    task of its own: pass 0 as ``most_named`` if ``files`` are about all there are.
    """
    paths, tasks = [root], None
    if files is not None:
        n_files, size = files.agg(F.count("*"), F.sum("size")).first()
        if not n_files:
            return spark.createDataFrame([], "path string, record_no int, kind string, text string")
        tasks = n_files // FILES_PER_TASK + size // BYTES_PER_TASK + spark.sparkContext.defaultParallelism
        if n_files <= most_named:
            named = [row["file"] for row in files.select(decoded(F.col("file")).alias("file")).collect()]
            paths, files = [re.sub(r"([][{}*?\\])", r"\\\1", name) for name in named], None
    text = spark.read.text(paths, lineSep="\n\n", recursiveFileLookup=True, pathGlobFilter="*.txt").where("value != ''")
    # Pieces of a file are in order within a split, and splits by where they start.
    pieces = text.select(path_below(root).alias("path"), F.col("_metadata.file_path").alias("file"),
                         F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("at"), "value")
    if tasks:
        pieces = pieces.coalesce(tasks)
    if files is not None:
        pieces = pieces.join(files.select("file"), "file")  # a semi-join would move in front of the coalescing
    kind = file_kind(F.col("path"))
    shared_dir(spark)
    # Written once: the places of the records and the records themselves are both told from it.
    kept = (pieces.select("path", "file", "split", "at", kind.alias("kind"), F.posexplode(blocks(F.col("value"))).alias("pos", "text"))
            .withColumn("text", F.when(F.col("kind") == "ring", F.regexp_extract("text", RING_SPAN, 1)).otherwise(F.col("text")))
            .where("text != '' and kind != 'ignored'").checkpoint())
    place = ["path", "file", "split"]
    earlier = Window.partitionBy("path").orderBy("file", "split").rowsBetween(Window.unboundedPreceding, -1)
    before = kept.groupBy(*place).count().select(*place, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    number = F.row_number().over(Window.partitionBy(*place).orderBy("at", "pos"))
    return kept.withColumn("n", number).join(before, place).select(
        "path", (F.col("before") + F.col("n")).cast("int").alias("record_no"), "kind", "text")


def file_name(path) -> "F.Column":
    """The last part of a path."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def file_kind(path) -> "F.Column":
    """'tournament', 'ring' or 'ignored' from the file name alone (folders play no part)."""
    name = file_name(path)
    return (F.when(~name.endswith(".txt"), F.lit("ignored"))
            .when(name.rlike(TOURNAMENT_FILE), F.lit("tournament"))
            .otherwise(F.lit("ring")))


def scan_histories(archive: DataFrame) -> DataFrame:
    """Route every archive file to ring, tournament or ignored by its file name."""
    return archive.select(
        "path",
        file_name(F.col("path")).alias("file_name"),
        file_kind(F.col("path")).alias("kind"),
    )


def blocks(content) -> "F.Column":
    """Maximal runs of non-empty lines; a line of only white space counts as empty."""
    unix = F.regexp_replace(content, r"\r(?=\n|$)", "")
    blanked = F.regexp_replace(unix, r"(?m)^[\s&&[^\n]]+$", "")
    parts = F.split(blanked, r"\n{2,}")
    trimmed = F.transform(parts, lambda b: F.regexp_replace(b, r"^\n+|\n+$", ""))
    return F.filter(trimmed, lambda b: b != "")


def record_rows(files: DataFrame, blocks_col: str = "blocks", keep: tuple[str, ...] = ()) -> DataFrame:
    """Files with a ``kind`` and an array of blocks to one row per kept record.

    Ring blocks are kept only with a hand header and a later rake line, trimmed
    to that span; tournament blocks pass whole. ``block_no`` is the 0-based
    position of the block in the file and ``record_no`` the 1-based position
    among the file's kept records.
    """
    indexed = F.transform(F.col(blocks_col), lambda b, i: F.struct(
        i.alias("block_no"),
        F.when(F.col("kind") == "ring", F.regexp_extract(b, RING_SPAN, 1)).otherwise(b).alias("text")))
    kept = F.filter(indexed, lambda r: r["text"] != "")
    return (files.where(F.col("kind") != "ignored")
            .select("path", "kind", *keep, F.posexplode(kept).alias("pos", "r"))
            .select("path", (F.col("pos") + 1).cast("int").alias("record_no"), "kind",
                    F.col("r.text").alias("text"), F.col("r.block_no").alias("block_no"), *keep))


def split_records(archive: DataFrame, content_col: str = "content") -> DataFrame:
    """Split ring and tournament files into records on blank lines.

    Ring records are kept only if they hold a hand header and a later rake line,
    and are trimmed to run from that header to that rake line. Tournament
    records pass whole. ``record_no`` is the 1-based position among kept
    records of the file. Ignored files give nothing.
    """
    files = archive.select("path", file_kind(F.col("path")).alias("kind"),
                           blocks(F.col(content_col)).alias("blocks"))
    return record_rows(files).drop("block_no")
