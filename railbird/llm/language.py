"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed letter n-grams (one to three letters, word
ends marked), weighted by inverse document frequency and scaled to length 1.
Each language is described by a few centroids, found by clustering its sample
texts on the sphere, so that short notes, plain prose and tables of the same
language need not share one. A text takes the language of the centroid with
the highest cosine. It is rejected if it lies farther from that centroid than
nearly all sample texts of its length do. Short texts have few n-grams and lie
far from every centroid, so limits for them come from snippets of the samples.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railbird.llm.samples import class_fractions, fraction_of, share_of
from railbird.llm.tables import in_small_batches

DIMENSIONS = 2048
CLUSTERS = 4
MOST_PER_LANGUAGE = 2000
UNDETERMINED = "und"
SNIPPET_WORDS = (1, 2, 4, 8, 16, 32)
# A limit lies by this share below the cosine that all but the outliers among the samples reach.
MARGIN, OUTLIERS = 0.08, 0.01
LEAST_SAMPLES = 10
LENGTHS = 12


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def ngram_counts(text: str) -> np.ndarray:
    """Square roots of the counts of a text's hashed letter n-grams."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    codes = np.concatenate(([0], np.where(_letters()[codes], codes, 0), [0])).astype(np.uint32)
    a, b, c = codes[:-2], codes[1:-1], codes[2:]
    middle = b != 0
    mixed = [(b * np.uint32(2654435761))[middle],
             (a * np.uint32(2246822519) + b * np.uint32(3266489917) + np.uint32(1))[middle],
             (a * np.uint32(668265263) + b * np.uint32(374761393) + c * np.uint32(2869860233) + np.uint32(2))[middle]]
    slots = np.concatenate(mixed)
    slots ^= slots >> np.uint32(15)
    slots *= np.uint32(2246822519)
    return np.sqrt(np.bincount(slots >> np.uint32(32 - 11), minlength=DIMENSIONS)).astype(np.float32)


def snippet(text: str) -> str:
    """A few words from the middle of a text; how many depends on the text alone."""
    words = text.split()
    count = SNIPPET_WORDS[crc32(text.encode("utf-8", "replace")) % len(SNIPPET_WORDS)]
    start = max(len(words) - count, 0) // 2
    return " ".join(words[start:start + count])


def length_classes(vectors: np.ndarray) -> np.ndarray:
    """The binary logarithm of the number of letters behind each row of ``ngram_counts``, below ``LENGTHS``."""
    letters = np.square(vectors).sum(1) / 3
    return np.clip(np.log2(np.maximum(letters, 1) + 0.01), 0, LENGTHS - 1).astype(int)


def lowest_cosines(closeness: np.ndarray, lengths: np.ndarray, clusters: int) -> np.ndarray:
    """The limit of each centroid for each length class, from the cosines of samples (rows) with all centroids.

    Where a centroid has too few samples of a length, those of the whole
    language count, and where these are too few, the limit of shorter texts.
    No limit is higher than that of longer texts.
    """
    nearest, best = closeness.argmax(1), closeness.max(1)
    limits = np.zeros((clusters, LENGTHS))
    for length in range(LENGTHS):
        alike = best[lengths == length]
        for cluster in range(clusters):
            own = best[(lengths == length) & (nearest == cluster)]
            known = own if len(own) >= LEAST_SAMPLES else alike
            if len(known) >= LEAST_SAMPLES:
                limits[cluster, length] = (1 - MARGIN) * np.quantile(known, OUTLIERS)
            elif length:
                limits[cluster, length] = limits[cluster, length - 1]
    return np.minimum.accumulate(limits[:, ::-1], axis=1)[:, ::-1]


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def cluster_on_sphere(vectors: np.ndarray, clusters: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Unit centroids of unit vectors, and the centroid number of each vector."""
    centroids = vectors[:1]
    while len(centroids) < min(clusters, len(vectors)):
        farthest = (vectors @ centroids.T).max(1).argmin()
        centroids = np.vstack([centroids, vectors[farthest]])
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(1)
        used = [i for i in range(len(centroids)) if (nearest == i).any()]
        centroids = unit_rows(np.stack([vectors[nearest == i].mean(0) for i in used]))
    return centroids, (vectors @ centroids.T).argmax(1)


class LanguageModel(NamedTuple):
    languages: list[str]  # of each centroid
    centroids: np.ndarray
    weights: np.ndarray  # inverse document frequencies
    limits: np.ndarray  # of each centroid and length class: the lowest cosine that it accepts


def fit_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  clusters: int = CLUSTERS, most_per_language: int = MOST_PER_LANGUAGE) -> LanguageModel:
    """Learn centroids from about ``most_per_language`` rows of each language, chosen by a hash of their ids.

    Rows with a null language or without a letter are not used. If no row is
    left there is no language to tell texts apart by: all will be ``und`` with
    score 0, and only those without a letter rejected.
    """
    fractions = class_fractions(labelled, lang_col, most_per_language)
    sample = (labelled.where(share_of(F.col(id_col)) < fraction_of(F.col(lang_col), fractions))
              .select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")))

    def vectorise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[batch["text"].map(has_letter)]
            for whole in (True, False):
                texts = batch["text"] if whole else batch["text"].map(snippet)
                lettered = texts.map(has_letter).astype(bool)
                yield pd.DataFrame({"lang": batch["lang"][lettered], "whole": whole,
                                    "vector": [ngram_counts(t).tobytes() for t in texts[lettered]]})

    vectors = in_small_batches(sample).mapInPandas(vectorise, "lang string, whole boolean, vector binary").checkpoint()

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, rows = np.zeros(DIMENSIONS), 0
        for batch in batches:
            for vector in batch["vector"]:
                seen += np.frombuffer(vector, dtype=np.float32) > 0
            rows += len(batch)
        yield pd.DataFrame({"rows": [rows], "seen": [seen.tolist()]})

    total = (vectors.where("whole").select("vector").mapInPandas(frequencies, "rows long, seen array<double>")
             .select("rows", F.posexplode("seen").alias("at", "n")).groupBy("at")
             .agg(F.sum("n").alias("n"), F.sum("rows").alias("rows")).orderBy("at").collect())
    if not total or not total[0]["rows"]:
        nothing = np.zeros((1, DIMENSIONS), dtype=np.float32)
        return LanguageModel([UNDETERMINED], nothing, nothing[0], np.zeros((1, LENGTHS)))
    weights = np.array([np.log((1 + r["rows"]) / (1 + r["n"])) + 1 for r in total], dtype=np.float32)

    def centroids(group: pd.DataFrame) -> pd.DataFrame:
        counts = np.stack([np.frombuffer(v, dtype=np.float32) for v in group["vector"]])
        lengths = length_classes(counts)
        points = unit_rows(counts * weights)
        centres, _ = cluster_on_sphere(points[group["whole"].to_numpy()], clusters)
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centre": [c.astype(np.float32).tobytes() for c in centres],
                             "limits": lowest_cosines(points @ centres.T, lengths, len(centres)).tolist()})

    found = (vectors.groupBy("lang").applyInPandas(centroids, "lang string, centre binary, limits array<double>")
             .orderBy("lang", "centre").collect())
    return LanguageModel([r["lang"] for r in found], np.stack([np.frombuffer(r["centre"], dtype=np.float32) for r in found]),
                         weights, np.array([r["limits"] for r in found]))


def identify(texts: list[str | None], model: LanguageModel) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Language, cosine with its nearest centroid, and whether that is too far, of each text."""
    lettered = np.array([has_letter(t) for t in texts], dtype=bool)
    vectors = np.zeros((len(texts), DIMENSIONS), dtype=np.float32)
    for i in np.flatnonzero(lettered):
        vectors[i] = ngram_counts(texts[i])
    closeness = unit_rows(vectors * model.weights) @ model.centroids.T
    best = closeness.argmax(1)
    scores = np.where(lettered, np.clip(closeness[np.arange(len(texts)), best], 0.0, 1.0), 0.0).astype(float)
    languages = [model.languages[b] if known else UNDETERMINED for b, known in zip(best, lettered)]
    return languages, scores, ~lettered | (scores < model.limits[best, length_classes(vectors)])


def predict_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` plus ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_rejected``.

    A null text, or one without a letter, is ``und`` with score 0 and
    rejected. Input columns named like the new ones are replaced. Repeated
    rows are judged each on their own; an empty table stays empty.
    """
    new = ["lang_pred", "lang_score", "lang_rejected"]
    kept = docs.drop(*new)
    names = kept.columns
    at = names.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                batch = whole.slice(start, 256)
                found = identify(batch.column(at).to_pylist(), shared.value)
                yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, found)], names=[*names, *new])

    added = StructType.fromDDL("lang_pred string, lang_score double, lang_rejected boolean")
    return in_small_batches(kept).mapInArrow(predict, StructType(kept.schema.fields + added.fields))
