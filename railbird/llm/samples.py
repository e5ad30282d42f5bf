"""Bounded, repeatable samples of labelled rows for fitting classifiers.

A row belongs to a sample by a hash of its id, so the choice doesn't depend on
partitions, and the same filter can be put on either side of a join before
anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def share_of(id_col: Column, salt: int = 0) -> Column:
    """A number from 0 up to 1 that looks random but depends on the id alone."""
    return F.pmod(F.xxhash64(id_col, F.lit(salt)), F.lit(1_000_003)) / 1_000_003.0


def class_fractions(labelled: DataFrame, label_col: str, most_per_class: int) -> dict:
    """For each value of a label with few values, the share of its rows that about fills the bound."""
    counts = labelled.where(F.col(label_col).isNotNull()).groupBy(label_col).count().collect()
    return {row[0]: min(1.0, most_per_class / row[1]) for row in counts}


def fraction_of(label: Column, fractions: dict) -> Column:
    """The fraction that belongs to a row's label; null for a label that has none."""
    if not fractions:
        return F.lit(None).cast("double")
    pairs = [F.lit(x) for item in fractions.items() for x in item]
    return F.create_map(*pairs)[label]


def id_remainder(id_col: Column, divisor: int) -> Column:
    """The remainder that keeps held-out rows apart: of the CRC-32 of the id's decimal text."""
    return F.crc32(id_col.cast("string")) % divisor


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, most_per_class: int,
                    id_col: str = "doc_id", text_col: str = "text", more: dict[str, Column] | None = None) -> DataFrame:
    """``id``, ``text``, ``label`` and ``weight`` of about ``most_per_class`` rows of each label value.

    ``weight`` restores the share that each value has among all labels.
    ``more`` names further columns to take from the rows of ``labels``. The
    bound holds for the chosen labels too, so they are sent to the texts and
    no text is shuffled.
    """
    fractions = class_fractions(labels, label_col, most_per_class)
    own, fraction = F.col(id_col), fraction_of(F.col(label_col), fractions)
    chosen = (labels.where(share_of(own) < fraction)
              .select(own.alias("id"), F.col(label_col).cast("int").alias("label"), (1 / fraction).alias("weight"),
                      *[value.alias(name) for name, value in (more or {}).items()]))
    texts = (docs.where(share_of(own) < max(fractions.values(), default=0.0))
             .select(own.alias("id"), F.col(text_col).alias("text")))
    return texts.join(F.broadcast(chosen), "id")
