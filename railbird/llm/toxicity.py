"""Toxicity categories by a classifier chain.

Each category has a linear model over the words of a text. The models form a
chain: a later one also sees the probabilities that the earlier ones gave. In
training these are out-of-fold predictions, so a later model learns how far
the earlier ones can be trusted on texts they haven't seen.

The words that tell the last category apart are picked by their document
counts in the sample. Word beginnings count as words too, so that inflected
and joined forms of a known word are met as well.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railbird.llm.samples import share_of
from railbird.llm.tables import in_small_batches

VOCABULARY = 600
LEAST_TEXTS = 3
PREFIX_CHARS = 5
FOLDS = 3
RIDGE = 1e-5
STEPS = 100
ROWS_PER_BLOCK = 1024
MOST_PER_LABEL = 5_000
_WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> Counter:
    """How often each word, and each beginning of longer words (marked ``*``), stands in a text."""
    words = Counter(_WORD.findall((text or "").lower()))
    starts: Counter = Counter()
    for word, n in words.items():
        if len(word) > PREFIX_CHARS:
            starts[word[:PREFIX_CHARS] + "*"] += n
    words.update(starts)
    return words


class ToxicityModel(NamedTuple):
    categories: list[str]
    vocabulary: dict[str, int]
    weights: list[np.ndarray]  # of each category: words, constant, earlier categories


def logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -35, 35)))


def fit_logistic(rows: np.ndarray, labels: np.ndarray, weights: np.ndarray, constant: int) -> np.ndarray:
    """Ridge logistic regression by Newton steps with a fixed upper bound of the curvature.

    Rows of weight 0 take no part, so folds need no copies of ``rows``. The
    column ``constant`` is penalised less than the others.
    """
    weights = weights / max(weights.sum(), 1e-12)
    penalty = np.full(rows.shape[1], RIDGE)
    penalty[constant] = RIDGE / 10
    curvature = np.diag(penalty)
    for start in range(0, len(rows), ROWS_PER_BLOCK):
        block = rows[start:start + ROWS_PER_BLOCK]
        curvature += (block * weights[start:start + ROWS_PER_BLOCK, None]).T @ block / 4
    curvature = np.linalg.inv(curvature)
    found = before = np.zeros(rows.shape[1])
    for step in range(STEPS):
        ahead = found + step / (step + 3) * (found - before)
        before, found = found, ahead - curvature @ (rows.T @ (weights * (logistic(rows @ ahead) - labels)) + penalty * ahead)
    return found


def choose_words(sample: DataFrame, label_col: str) -> list[str]:
    """The words whose document counts differ most, in standard errors, between labels 1 and 0."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: tuple[Counter, Counter] = (Counter(), Counter())
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen[label].update(words_of(text).keys())
            words = list(seen[0].keys() | seen[1].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.string()), *(pa.array([s[w] for w in words], pa.int64()) for s in seen)],
                names=["word", "good", "bad"])

    known = sample.where(F.col(label_col).isNotNull()).select("text", F.col(label_col).cast("int").alias("label"))
    sizes = {int(r["label"]): r["count"] for r in known.groupBy("label").count().collect()}
    good_texts, bad_texts = max(sizes.get(0, 0), 1), max(sizes.get(1, 0), 1)
    rate = (F.col("good") + F.col("bad") + 1) / (good_texts + bad_texts + 2)
    error = F.sqrt(rate * (1 - rate) * (1 / good_texts + 1 / bad_texts))
    counts = in_small_batches(known).mapInArrow(count, "word string, good long, bad long").groupBy("word").agg(
        F.sum("good").alias("good"), F.sum("bad").alias("bad")).where(F.col("good") + F.col("bad") >= LEAST_TEXTS)
    best = counts.orderBy(F.desc(F.abs(F.col("bad") / bad_texts - F.col("good") / good_texts) / error), "word")
    return [row["word"] for row in best.limit(VOCABULARY).collect()]


def word_rows(texts: list[str | None], vocabulary: dict[str, int]) -> np.ndarray:
    """Logarithmic counts of the vocabulary's words in each text."""
    rows = np.zeros((len(texts), len(vocabulary)), dtype=np.float32)
    for i, text in enumerate(texts):
        for word, n in words_of(text).items():
            at = vocabulary.get(word)
            if at is not None:
                rows[i, at] = n
    return np.log1p(rows)


def inputs_of(rows: np.ndarray, categories: int) -> np.ndarray:
    """Word counts, a constant and room for the probabilities of all categories, side by side."""
    return np.column_stack([rows, np.ones(len(rows)), np.zeros((len(rows), categories))])


def fit_toxicity(sample: DataFrame, categories: list[str]) -> ToxicityModel:
    """Learn a chain over 0/1 label columns, in their order, from a bounded sample.

    ``sample`` has ``id``, ``text``, ``weight`` and the label columns, at most
    about ``MOST_PER_LABEL`` rows for each value of the last one. A row with a
    null label is left out of that category's model. If no row has the last
    label nothing is known to be toxic, and every probability will be about 0.
    """
    sample = sample.checkpoint()
    vocabulary = {word: i for i, word in enumerate(choose_words(sample, categories[-1]))}
    names = [f"label_{i}" for i in range(len(categories))]

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = word_rows(batch["text"].to_list(), vocabulary)
            places = [np.flatnonzero(row) for row in rows]
            yield batch.drop(columns="text").assign(places=places, counts=[row[p] for row, p in zip(rows, places)])

    labels = [F.col(c).cast("double").alias(n) for c, n in zip(categories, names)]
    fold = F.floor(share_of(F.col("id"), 2) * FOLDS).cast("int").alias("fold")
    layout = ", ".join([*[f"{n} double" for n in names], "weight double, fold int, places array<int>, counts array<float>"])
    coded = sample.select("text", *labels, "weight", fold).mapInPandas(encode, layout).toArrow().combine_chunks()
    column = lambda name: coded[name].to_numpy(zero_copy_only=False)
    if coded[names[-1]].null_count == len(coded):
        return ToxicityModel(categories, {}, [np.array([-35.0] + [0.0] * at) for at in range(len(categories))])
    inputs = inputs_of(np.zeros((len(coded), len(vocabulary))), len(names))
    lengths = pc.list_value_length(coded["places"]).to_numpy()
    inputs[np.repeat(np.arange(len(coded)), lengths), pc.list_flatten(coded["places"]).to_numpy()] = pc.list_flatten(coded["counts"]).to_numpy()
    weight, folds = column("weight"), column("fold")
    constant = len(vocabulary)
    models = []
    for at, name in enumerate(names, constant + 1):
        label = column(name).astype(float)
        known = np.where(np.isnan(label), 0.0, weight)
        label = np.nan_to_num(label)
        seen = inputs[:, :at]  # a view: words, constant and the categories before this one
        models.append(fit_logistic(seen, label, known, constant))
        for held in range(FOLDS):
            fit, out = np.where(folds == held, 0.0, known), folds == held
            model = fit_logistic(seen, label, fit, constant) if fit.any() else models[-1]
            inputs[out, at] = logistic(seen @ model)[out]
    return ToxicityModel(categories, vocabulary, models)


def toxicity_scores(texts: list[str | None], model: ToxicityModel) -> list[np.ndarray]:
    """The probability of each category, one array per category."""
    inputs = inputs_of(word_rows(texts, model.vocabulary), len(model.categories))
    for weights in model.weights:
        inputs[:, len(weights)] = logistic(inputs[:, :len(weights)] @ weights)
    return list(inputs[:, -len(model.categories):].T.copy())


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` plus a probability ``p_<category>`` for each category.

    A null or empty text gets the probabilities of a text without known
    words. Input columns named like the new ones are replaced. Repeated rows
    are scored each on their own; an empty table stays empty.
    """
    new = [f"p_{c}" for c in model.categories]
    kept = docs.drop(*new)
    names = kept.columns
    at = names.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 512):
                batch = whole.slice(start, 512)
                found = toxicity_scores(batch.column(at).to_pylist(), shared.value)
                yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, found)], names=[*names, *new])

    added = StructType.fromDDL(", ".join(f"`{c}` double" for c in new))
    return in_small_batches(kept).mapInArrow(score, StructType(kept.schema.fields + added.fields))
