"""Language identification by nearest centroid.

Texts become TF-IDF vectors of hashed letter n-grams (2 to 4 bytes of UTF-8, with
word ends), scaled to length one.  Each language keeps several centroids, found by
spherical k-means, because one language holds texts of many kinds.  A text gets
the language of the centroid with the largest cosine.  It is marked ``rejected``
when it lies farther from that centroid than nearly all of the centroid's own
training texts.

Document frequencies are counted over all training texts; only the clustering
works on a bounded sample per language.

Defined cases: a text that is null or has no letter is ``und`` with score 0;
training rows without a language are not learnt from; ties go to the language
that sorts first; without training rows every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arbor.llm.segments import steps
from arbor.llm.storage import read_table

BUCKETS = 4096
CLUSTERS = 4
# Texts clustered per language, at most.
SAMPLE_PER_LANGUAGE = 1000
# Share of a centroid's training texts that may lie beyond its rejection distance.
REJECTED_SHARE = 0.01
UNKNOWN = "und"

_IS_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])
_STEP_BYTES = 1 << 19


class Centroids(NamedTuple):
    """Unit vectors with their language and rejection cosine, and the term weights."""
    languages: np.ndarray
    vectors: np.ndarray
    reach: np.ndarray
    weights: np.ndarray


def ngram_counts(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, rows x BUCKETS counts) of the texts' letter n-grams."""
    for first, data, offsets in steps(pc.utf8_lower(column.cast(pa.large_string())), _STEP_BYTES):
        rows = len(offsets) - 1
        letters = np.where(_IS_LETTER[data], data, 32).astype(np.uint32)
        # A run of other characters counts as one word end.
        keep = np.ones(len(letters), bool)
        keep[1:] = (letters[1:] != 32) | (letters[:-1] != 32)
        row = np.repeat(np.arange(rows), np.diff(offsets))[keep]
        letters = letters[keep]
        counts = np.zeros(rows * BUCKETS, np.int64)
        code = letters.copy()
        for size in range(2, 5):
            code = code[:-1] | letters[size - 1:] << np.uint32(8 * (size - 1))
            if not len(code):
                break
            bucket = (code + np.uint32(size)) * np.uint32(2654435761) >> np.uint32(20)
            inside = row[:len(code)] == row[size - 1:]
            counts += np.bincount((row[:len(code)] * BUCKETS + bucket)[inside], minlength=len(counts))
        for at in range(0, rows, 256):
            yield first + at, counts.reshape(rows, BUCKETS)[at:at + 256]


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return _unit(np.log1p(counts.astype(np.float32)) * weights)


def term_weights(training: DataFrame, text_col: str) -> np.ndarray:
    """Inverse document frequency of every bucket over all training texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, texts = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for _, counts in ngram_counts(batch.column(0)):
                seen += (counts > 0).sum(axis=0)
                texts += len(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, BUCKETS)), pa.array([texts, *seen])],
                                         names=["bucket", "n"])

    held = (training.select(text_col).mapInArrow(run, "bucket bigint, n bigint")
                    .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas().set_index("bucket")["n"])
    held = held.reindex(range(-1, BUCKETS), fill_value=0).to_numpy()
    return np.log((1 + held[0]) / (1 + held[1:])).astype(np.float32) + 0.1


def _cluster(vectors: np.ndarray, clusters: int) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means from far-apart starts: (centroids, owner of each vector)."""
    centres = [_unit(vectors.mean(axis=0, keepdims=True))[0]]
    while len(centres) < min(clusters, len(vectors)):
        centres.append(vectors[(vectors @ np.stack(centres).T).max(axis=1).argmin()])
    centres = np.stack(centres)
    for _ in range(10):
        owner = (vectors @ centres.T).argmax(axis=1)
        centres = np.stack([_unit(vectors[owner == k].mean(axis=0, keepdims=True))[0] if (owner == k).any() else c
                            for k, c in enumerate(centres)])
    return centres, (vectors @ centres.T).argmax(axis=1)


def train(training: DataFrame, text_col: str = "text", lang_col: str = "lang", order: Column | None = None) -> Centroids:
    """Learn centroids from all rows of ``training`` with a language."""
    training = training.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    weights = term_weights(training, text_col)
    order = F.xxhash64(text_col) if order is None else order

    # A hash threshold thins large languages evenly before the exact cut.  There is one
    # size per language, as in the model, so they are broadcast and only the sample moves.
    sizes = F.broadcast(training.groupBy(lang_col).agg(F.count("*").alias("_n")))
    chance = (F.shiftrightunsigned(order, 11) / F.lit(float(1 << 53)))
    thinned = (training.select(lang_col, text_col, order.alias("_order"), chance.alias("_chance"))
                       .join(sizes, lang_col).where(F.col("_chance") * F.col("_n") < 2 * SAMPLE_PER_LANGUAGE))

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.nsmallest(SAMPLE_PER_LANGUAGE, "_order")
        vectors = np.concatenate([_vectors(c, weights) for _, c in ngram_counts(pa.array(group[text_col]))])
        vectors = vectors[np.linalg.norm(vectors, axis=1) > 0]
        if not len(vectors):
            return pd.DataFrame({"lang": [], "centre": [], "reach": []})
        centres, owner = _cluster(vectors, CLUSTERS)
        cosine = (vectors * centres[owner]).sum(axis=1)
        used = [k for k in range(len(centres)) if (owner == k).any()]
        return pd.DataFrame({"lang": group[lang_col].iloc[0], "centre": [centres[k].tolist() for k in used],
                             "reach": [float(np.quantile(cosine[owner == k], REJECTED_SHARE)) for k in used]})

    found = (thinned.groupBy(lang_col).applyInPandas(fit, "lang string, centre array<float>, reach double")
                    .toPandas().sort_values(["lang", "reach"]))
    vectors = np.array(found["centre"].tolist(), np.float32).reshape(-1, BUCKETS)
    return Centroids(found["lang"].to_numpy(), vectors, found["reach"].to_numpy(), weights)


def identify(docs: DataFrame, model: Centroids, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected``."""
    schema = T.StructType([docs.schema[id_col], T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType()), T.StructField("rejected", T.BooleanType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            for first, counts in ngram_counts(texts):
                known = lettered[first:first + len(counts)]
                if len(model.languages):
                    cosine = _vectors(counts, model.weights) @ model.vectors.T
                    best = cosine.argmax(axis=1)
                    score = np.clip(cosine[np.arange(len(best)), best], 0, 1).astype(float)
                    lang, far = model.languages[best], score < model.reach[best]
                else:
                    score, known = np.zeros(len(counts)), np.zeros(len(counts), bool)
                    lang, far = np.full(len(counts), UNKNOWN), known
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(counts)), pa.array(np.where(known, lang, UNKNOWN), pa.string()),
                     pa.array(np.where(known, score, 0.0)), pa.array(far | ~known)], names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(run, schema)


def held_out(id_col: str = "doc_id") -> Column:
    """The fixed quarter of documents that is kept out of training."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language from the documents outside the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    model = train(docs.where(~held_out()), order=F.xxhash64("doc_id"))
    return identify(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
