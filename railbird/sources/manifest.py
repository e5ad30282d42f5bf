"""The load manifest: which bytes of each archive file a previous load has read.

A manifest row is ``(path, md5, pos)``: the hex MD5 of the first ``pos`` bytes
read from the file. Comparing it with the current content tells whether a file
is new, unchanged, grown by appending, or rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def content_bytes(content="content") -> Column:
    c = F.col(content) if isinstance(content, str) else content
    return F.encode(c, "UTF-8")


def character_cut(content: Column, pos: Column) -> Column:
    """``pos``, or if that lies inside a multi-byte character of the UTF-8 bytes, the position before it."""
    def inside(back: int) -> Column:
        return F.hex(F.substring(content, (pos + 1 - back).cast("int"), F.lit(1))).between("80", "BF")
    return (F.when(~F.coalesce(inside(0), F.lit(False)), pos).when(~inside(1), pos - 1).when(~inside(2), pos - 2)
            .otherwise(pos - 3))


def detect_changes(archive: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per archive file: status new, unchanged, appended or rewritten, the text not
    yet loaded, and the byte size. Manifest rows of vanished files give nothing."""
    m = manifest.select("path", F.col("md5").alias("_old_md5"), F.col("pos").alias("_old_pos"))
    joined = archive.join(m, "path", "left")
    b = content_bytes()
    size = F.octet_length("content").cast("bigint")
    digest = F.md5(b)
    prefix = F.substring(b, F.lit(1), F.col("_old_pos").cast("int"))
    tail = F.decode(F.substring(b, (character_cut(b, F.col("_old_pos")) + 1).cast("int"), F.lit(2147483647)), "UTF-8")
    status = (F.when(F.col("_old_md5").isNull(), F.lit("new"))
              .when(F.col("_old_md5") == digest, F.lit("unchanged"))
              .when((F.col("_old_pos") < size) & (F.col("_old_md5") == F.md5(prefix)), F.lit("appended"))
              .otherwise(F.lit("rewritten")))
    text = (F.when(status == "unchanged", F.lit(None).cast("string"))
            .when(status == "appended", tail)
            .otherwise(F.col("content")))
    return joined.select("path", status.alias("status"), text.alias("text"), size.alias("size"),
                         "content", F.col("_old_pos").alias("loaded_pos"))


def update_manifest(archive: DataFrame, manifest: DataFrame) -> DataFrame:
    """One digest and byte length per path of either table; archive files take
    their current digest, vanished files keep their old row."""
    current = archive.select("path", F.md5(content_bytes()).alias("md5"),
                             F.octet_length("content").cast("bigint").alias("pos"))
    old = manifest.select("path", F.col("md5").alias("_md5"), F.col("pos").alias("_pos"))
    both = current.join(old, "path", "full_outer")
    return both.select("path", F.coalesce("md5", "_md5").alias("md5"),
                       F.coalesce("pos", "_pos").cast("bigint").alias("pos"))
