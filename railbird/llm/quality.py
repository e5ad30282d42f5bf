"""Quality scores from document statistics: a kernel ridge model made of random Fourier features.

A few statistics describe how a text is written: case, punctuation, repeats,
word and line lengths. Cosines of random projections of them approximate a
Gaussian kernel, so a linear ridge model on the cosines fits curved
boundaries. Its normal equations are sums over rows: every partition sums its
own and Spark adds them up, one matrix row at a time. The ridge outputs are
turned into probabilities by isotonic regression on predictions for rows that
the predicting model hadn't seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railbird.llm.samples import share_of
from railbird.llm.tables import in_small_batches

FEATURES = 256
KERNEL_WIDTH = 3.0
RIDGE = 1e-3
MOST_PER_LABEL = 10_000
FOLDS = 2
STATISTICS = [
    "log_chars", "log_words", "lower", "upper", "digits", "spaces", "marks", "symbols", "distinct_words", "repeats_in_a_row",
    "word_length", "short_words", "odd_word_ends", "lone_marks", "log_line_words", "distinct_lines",
]
_SENTENCE_MARKS = set(".,;:!?'\"()-’“”«»")


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """The kind of each code point: 0 lower case or caseless letter, 1 upper case, 2 digit, 3 space, 4 mark, 5 symbol."""
    def kind(c: str) -> int:
        if c.isalpha():
            return int(c.isupper())
        return 2 if c.isdigit() else 3 if c.isspace() else 4 if c in _SENTENCE_MARKS else 5
    return np.fromiter((kind(chr(i)) for i in range(0x110000)), dtype=np.uint8, count=0x110000)


def text_statistics(text: str | None) -> np.ndarray:
    """The values of ``STATISTICS`` for one whole text; all zero for a null or empty one."""
    text = text or ""
    words = text.split()
    if not words:
        return np.zeros(len(STATISTICS))
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)
    kinds = np.bincount(_kinds()[codes], minlength=6) / len(codes)
    lines = [line for line in text.split("\n") if line.strip()]
    n = len(words)
    ends = [w[-2:] for w in words]
    odd = sum(not e[-1].isalnum() and (e[-1] not in _SENTENCE_MARKS or len(e) > 1 and e[0] == e[1]) for e in ends)
    return np.array([
        np.log1p(len(text)), np.log1p(n), *kinds, len(set(words)) / n, sum(map(str.__eq__, words, words[1:])) / n,
        min(len(text) / n, 50) / 10, sum(len(w) < 3 for w in words) / n, odd / n,
        sum(len(w) == 1 and not w.isalnum() for w in words) / n, np.log1p(n / len(lines)), len(set(lines)) / len(lines),
    ])


class QualityModel(NamedTuple):
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    raw: np.ndarray  # ridge outputs, ascending, and
    calibrated: np.ndarray  # the probabilities they stand for


def fourier_features(statistics: np.ndarray, centre: np.ndarray, scale: np.ndarray, seed: int = 11) -> np.ndarray:
    """Random Fourier features of standardised rows, with a constant column."""
    rng = np.random.default_rng(seed)
    directions = rng.standard_normal((len(STATISTICS), FEATURES)) / KERNEL_WIDTH
    phases = rng.uniform(0, 2 * np.pi, FEATURES)
    waves = np.cos(np.clip((statistics - centre) / scale, -8, 8) @ directions + phases) * np.sqrt(2 / FEATURES)
    return np.hstack([waves, np.ones((len(statistics), 1))])


def isotonic(scores: np.ndarray, labels: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing step fit of labels over scores, as the centre and the height of each step.

    Only the proportions of ``weights`` matter; without them all rows count alike.
    """
    weights = np.ones(len(scores)) if weights is None else weights / weights.mean()
    order = np.argsort(scores, kind="stable")
    steps: list[list[float]] = []  # weighted label sum, weight, weighted score sum
    for score, label, weight in zip(scores[order], labels[order], weights[order]):
        steps.append([label * weight, weight, score * weight])
        while len(steps) > 1 and steps[-2][0] * steps[-1][1] >= steps[-1][0] * steps[-2][1]:
            last = steps.pop()
            steps[-1] = [a + b for a, b in zip(steps[-1], last)]
    # Half a row of each label on top keeps a step of few rows away from 0 and 1.
    return np.array([s / n for _, n, s in steps]), np.array([(y + 0.5) / (n + 1) for y, n, _ in steps])


def fit_quality(sample: DataFrame) -> QualityModel:
    """Learn from the ``text``, 0/1 ``label``, ``weight`` and ``id`` of a bounded sample.

    ``labelled_sample`` draws one of at most about ``MOST_PER_LABEL`` rows per
    label. If it is empty nothing is known, and every text will score 0.5.
    """
    sample = sample.select("text", F.col("label").cast("double").alias("label"), "weight",
                           F.floor(share_of(F.col("id"), 1) * FOLDS).cast("int").alias("fold"))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(statistics=[text_statistics(t) for t in batch["text"]]).drop(columns="text")

    rows = in_small_batches(sample).mapInPandas(measure, "label double, weight double, fold int, statistics array<double>").checkpoint()
    moments = (rows.select(F.posexplode("statistics").alias("at", "x")).groupBy("at")
               .agg(F.avg("x").alias("centre"), F.stddev_pop("x").alias("scale")).orderBy("at").collect())
    if not moments:
        return QualityModel(np.zeros(len(STATISTICS)), np.ones(len(STATISTICS)), np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    centre = np.array([m["centre"] for m in moments])
    scale = np.maximum([m["scale"] for m in moments], 1e-6)

    def sum_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((FOLDS, FEATURES + 1, FEATURES + 2))
        for batch in batches:
            waves = fourier_features(np.stack(batch["statistics"].to_list()), centre, scale)
            both = np.hstack([waves, batch[["label"]].to_numpy()])
            weighted = waves * batch[["weight"]].to_numpy()
            for fold in range(FOLDS):
                own = (batch["fold"] == fold).to_numpy()
                sums[fold] += weighted[own].T @ both[own]
        for fold in range(FOLDS):
            yield pd.DataFrame({"fold": fold, "at": range(FEATURES + 1), "sums": list(sums[fold])})

    def add_up(parts: pd.DataFrame) -> pd.DataFrame:
        return parts.head(1).assign(sums=[np.sum(parts["sums"].to_list(), axis=0)])

    layout = "fold int, at int, sums array<double>"
    equations = rows.mapInPandas(sum_partition, layout).groupBy("fold", "at").applyInPandas(add_up, layout).toPandas()
    by_fold = [np.stack(equations[equations["fold"] == f].sort_values("at")["sums"].to_list()) for f in range(FOLDS)]

    def solve(sums: np.ndarray) -> np.ndarray:
        penalty = RIDGE * np.trace(sums[:, :-1]) / len(sums)
        return np.linalg.solve(sums[:, :-1] + penalty * np.eye(len(sums)), sums[:, -1])

    whole = sum(by_fold)
    unseen = [solve(whole - own) if np.any(whole - own) else solve(whole) for own in by_fold]

    def predict_unseen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            waves = fourier_features(np.stack(batch["statistics"].to_list()), centre, scale)
            yield pd.DataFrame({"raw": (waves * np.stack(unseen)[batch["fold"]]).sum(1), "label": batch["label"],
                                "weight": batch["weight"]})

    predicted = rows.mapInPandas(predict_unseen, "raw double, label double, weight double").toPandas()
    return QualityModel(centre, scale, solve(whole), *isotonic(*(predicted[c].to_numpy() for c in ("raw", "label", "weight"))))


def quality_scores(texts: list[str | None], model: QualityModel) -> np.ndarray:
    statistics = np.stack([text_statistics(t) for t in texts])
    raw = fourier_features(statistics, model.centre, model.scale) @ model.weights
    return np.interp(raw, model.raw, model.calibrated)


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` plus ``quality_score``, the chance from 0 to 1 that the text is good.

    Null and empty texts are scored as texts without words. An input column
    of the new one's name is replaced. Repeated rows are scored each on their
    own; an empty table stays empty.
    """
    kept = docs.drop("quality_score")
    names = kept.columns
    at = names.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                scores = quality_scores(batch.column(at).to_pylist(), shared.value)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*names, "quality_score"])

    return in_small_batches(kept).mapInArrow(score, StructType(kept.schema.fields + StructType.fromDDL("quality_score double").fields))
