"""Near-duplicate documents by an inverted join of MinHash signatures.

Texts with equal shingle sets form a class, and one document stands for each.
A representative is posted under each coordinate and value of its signature.
Two sets of at least the wanted similarity agree in at least ``least_matches``
of the coordinates, but for about one pair in 100,000. So each document may
skip its ``least_matches - 1`` most frequent postings and still meet all its
partners under those that are left: the values of a passage that a thousand
documents share are skipped, the rare ones are merged.

Meetings are not turned into all pairs of a posting list. First each document
is compared with one leader: of all it shares a posting with, the document
whose own postings are the longest, or that document's own leader. In a group
of near copies this is about the text they stem from. That joins most of a group. Then only documents are paired
that share a posting but lie in different components; no link between
components is missed by that. Two followers of a leader have in common at most
what each has in common with the leader, plus what they share of the shingles
that the leader lacks; where that is too little they aren't paired.
Pairs whose signatures agree often enough are confirmed on the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railbird.llm.components import connected_components
from railbird.llm.shingles import random_words, shingle_sets
from railbird.llm.tables import in_small_batches
from railbird.session import shared_dir

COORDINATES = 64
MISS_DEVIATIONS = 4.2
ROWS_PER_OUTPUT = 512
# Longer lists of shingles that a leader lacks are carried as their length only, which bounds as safely but less closely.
CARRIED_SHINGLES = 64


def least_matches(percent: int, coordinates: int = COORDINATES) -> int:
    """The number of equal coordinates that sets of ``percent`` similarity stay below once in about 100,000 pairs."""
    share = percent / 100
    return max(1, math.floor(coordinates * share - MISS_DEVIATIONS * math.sqrt(coordinates * share * (1 - share))))


def signature(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """One number per coordinate: its place in the upper half, the set's smallest hash in the lower."""
    lowest = np.full(len(factors), np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 4096):
        lowest = np.minimum(lowest, (shingles[start:start + 4096, None] * factors).min(0))
    return ((lowest >> np.uint64(32)) | (np.arange(len(factors), dtype=np.uint64) << np.uint64(32))).astype(np.int64)


def sign_texts(texts: DataFrame, width: int) -> DataFrame:
    """``id``, ``size`` of the shingle set, two hashes of the set, and its signature as ``postings``."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = random_words(COORDINATES, 5)
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_PER_OUTPUT):
                batch = whole.slice(start, ROWS_PER_OUTPUT)
                sizes, first, second, postings = [], [], [], []
                for found in shingle_sets(batch.column(1), width):
                    sizes.append(len(found))
                    first.append(found.sum(dtype=np.uint64).astype(np.int64))
                    second.append((found * (found >> np.uint64(32))).sum(dtype=np.uint64).astype(np.int64))
                    postings.append(signature(found, factors) if len(found) else None)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(sizes, pa.int64()), pa.array(first, pa.int64()), pa.array(second, pa.int64()),
                     pa.array(postings, pa.list_(pa.int64()))], names=["id", "size", "first", "second", "postings"])

    return in_small_batches(texts).mapInArrow(sign, "id long, size long, first long, second long, postings array<long>")


def full_sets(texts: DataFrame, width: int) -> DataFrame:
    """``id`` and the whole shingle set of each text."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_PER_OUTPUT):
                batch = whole.slice(start, ROWS_PER_OUTPUT)
                found = [s.astype(np.int64) for s in shingle_sets(batch.column(1), width)]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], names=["id", "shingles"])

    return in_small_batches(texts).mapInArrow(build, "id long, shingles array<long>")


def similar(common: Column, size_a: Column, size_b: Column, percent: int) -> Column:
    return 100 * common >= percent * (size_a + size_b - common)


def group_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                          percent: int = 80) -> DataFrame:
    """``id``, ``size`` and ``component`` of every row of ``docs`` with an id.

    Two documents are linked if their shingle sets have at least ``percent``
    of their union in common; ``component`` is the smallest id reachable over
    links. Null and empty texts have no shingles and are linked with nothing.
    Rows that share an id count as one document with all their texts. Other
    columns are ignored; an empty table gives an empty result.
    """
    shared_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where(F.col("id").isNotNull())
    signed = sign_texts(texts, width).checkpoint()
    classes = signed.where(F.col("size") > 0).groupBy("first", "second").agg(
        F.min("id").alias("id"), F.min_by("postings", "id").alias("postings"), F.min("size").alias("size"))
    least = least_matches(percent)

    posted = classes.select("id", "size", F.explode("postings").alias("posting"))
    lengths = posted.groupBy("posting").count().where(F.col("count") > 1)
    # What stands in one signature only can't match; it is merged first and finds nobody.
    met = (posted.join(lengths, "posting").groupBy("id", "size")
           .agg(F.sort_array(F.collect_list(F.struct("count", "posting")))["posting"].alias("postings"), F.sum("count").alias("reach"))
           .where(F.size("postings") >= least).checkpoint())
    kept = F.slice("postings", 1, F.size("postings") - least + 1)
    lists = met.select("id", "size", "reach", F.explode(kept).alias("posting"))
    sets = full_sets(texts.join(met.select("id").distinct(), "id", "left_semi"), width).checkpoint()
    side = lambda df, name: df.select(*[F.col(c).alias(f"{c}_{name}" if c != "id" else name) for c in df.columns])

    leaders = lists.groupBy("posting").agg(F.max(F.struct("reach", (-F.col("id")).alias("id"))).alias("first"))
    led = lists.join(leaders, "posting").groupBy("id").agg((-F.max("first")["id"]).alias("leader")).checkpoint()
    for _ in range(2):  # a leader may follow another; the group is compared with the last
        above = led.select(F.col("id").alias("leader"), F.col("leader").alias("above"))
        led = led.join(above, "leader").select("id", F.col("above").alias("leader"))
    followers = (led.join(sets, "id").join(side(sets, "leader"), "leader")
                 .select("id", "leader", F.size(F.array_intersect("shingles", "shingles_leader")).alias("common"),
                         F.size("shingles").alias("own"), F.size("shingles_leader").alias("other"),
                         F.array_except("shingles", "shingles_leader").alias("new")).checkpoint())
    stars = followers.where((F.col("id") != F.col("leader")) & similar(F.col("common"), F.col("own"), F.col("other"), percent)).select(
        F.col("id").alias("a"), F.col("leader").alias("b"))
    new = followers.select("id", "leader", F.explode("new").alias("shingle"))
    shared = new.groupBy("leader", "shingle").count().where(F.col("count") > 1)
    bounds = (followers.groupBy("id", "leader").agg(F.max("common").alias("common"))
              .join(new.join(shared, ["leader", "shingle"]).groupBy("id").agg(F.collect_set("shingle").alias("new")), "id", "left")
              .withColumn("new", F.coalesce("new", F.array().cast("array<long>")))
              .select("id", "leader", "common", F.size("new").alias("more"),
                      F.when(F.size("new") <= CARRIED_SHINGLES, F.col("new")).alias("new")))

    grouped = (lists.drop("reach").join(bounds, "id").join(connected_components(stars), "id", "left")
               .withColumn("component", F.coalesce("component", "id")))
    mixed = grouped.groupBy("posting").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    apart = grouped.join(mixed.select("posting"), "posting", "left_semi").checkpoint()
    size_a, size_b = F.col("size_a"), F.col("size_b")
    both_new = F.when(F.col("new_a").isNotNull() & F.col("new_b").isNotNull(), F.size(F.array_intersect("new_a", "new_b")))
    most = F.when(F.col("leader_a") == F.col("leader_b"),
                  F.least("common_a", "common_b") + F.coalesce(both_new, F.least("more_a", "more_b")))
    most = F.least(most, size_a, size_b)
    across = (side(apart, "a").withColumnRenamed("posting_a", "posting")
              .join(side(apart, "b").withColumnRenamed("posting_b", "posting"), "posting")
              .where((F.col("component_a") < F.col("component_b")) & similar(most, size_a, size_b, percent))
              .select("a", "b").distinct())
    agreeing = (across.join(side(met, "a"), "a").join(side(met, "b"), "b")
                .where(F.size(F.array_intersect("postings_a", "postings_b")) >= least).select("a", "b").distinct())
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    links = (agreeing.join(side(sets, "a"), "a").join(side(sets, "b"), "b")
             .where(similar(common, F.size("shingles_a"), F.size("shingles_b"), percent)).select("a", "b"))
    components = connected_components(stars.union(links))

    of_class = classes.select("first", "second", F.col("id").alias("representative"))
    return (signed.join(of_class, ["first", "second"], "left").alias("d")
             .join(components.alias("c"), F.col("representative") == F.col("c.id"), "left")
             .select("d.id", "size", F.coalesce("component", "representative", "d.id").alias("component")))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                     percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the smallest id.

    Of rows that share an id one is kept. Rows with a null id can't be told
    apart and all stay.
    """
    found = group_near_duplicates(docs, id_col, text_col, width, percent).groupBy("id").agg(
        F.min("component").alias("component"), F.count("*").alias("rows")).checkpoint()
    gone = found.where(F.col("component") < F.col("id")).select(F.col("id").alias("gone"))
    own = F.col(id_col).cast("long")
    kept = docs.join(gone, own == F.col("gone"), "left_anti")
    repeated = found.where((F.col("component") == F.col("id")) & (F.col("rows") > 1)).select(F.col("id").alias("repeated"))
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, own == F.col("repeated"), "left_semi").dropDuplicates([id_col])
    return kept.join(repeated, own == F.col("repeated"), "left_anti").union(once)
