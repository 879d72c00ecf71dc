"""Quality rules: hard limits, then gradient-boosted trees over document statistics.

The trees are learnt from labelled documents and flattened into numpy node arrays,
so a batch of documents is scored in a few array operations per level.  Features
listed in ``FALLING`` can only lower a score: a split that would let more symbols,
capitals or repetition raise it is not taken.

Defined cases: a null or empty text has no words and fails the base limits; labels
that are null, or whose document is missing, are not learnt from; without any
usable label only the base limits apply.  Columns named like a result are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arbor.llm.segments import ASCII_SPACES, running_hash, range_hash, segments, steps, windows
from arbor.llm.storage import read_table

# Labelled documents learnt from, at most; chosen by a hash of their id.
TRAINING_ROWS = 20_000
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
KEEP_FROM = 0.5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FEATURES = ["log_words", "chars_per_word", "symbols", "duplicate_lines", "repeated_words", "capitals", "digits",
            "punctuation", "bars", "exclamations"]
FALLING = ["symbols", "duplicate_lines", "repeated_words", "capitals", "bars", "exclamations"]


def _bytes(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_CONTINUATION = np.arange(256) & 0xC0 == 0x80
_SYMBOLS, _BARS, _EXCLAMATIONS = _bytes("#*$%&|<>"), _bytes("|"), _bytes("!")
_CAPITALS, _DIGITS = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _bytes("0123456789")
_PUNCTUATION = _bytes(".,;:!?()[]{}\"'-_/\\")
_WINDOW = 5


def _repeated(hashes: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    _, group, count = np.unique(hashes, return_inverse=True, return_counts=True)
    return count[group] > 1


def statistics(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(counts, features) of each text, in the order of COUNTS and FEATURES."""
    rows = len(offsets) - 1
    words = segments(data, offsets, ASCII_SPACES)
    n_words = np.bincount(words.row, minlength=rows)

    def per_row(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return total[offsets[1:]] - total[offsets[:-1]]

    inside = ~ASCII_SPACES[data]
    word_chars = per_row(inside & ~_CONTINUATION[data])

    breaks = np.flatnonzero(data == 10)
    start = np.union1d(offsets[:-1][np.diff(offsets) > 0], breaks + 1)
    start = start[start < len(data)]
    end = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, start)],
                     offsets[np.searchsorted(offsets, start, "right")])
    lines = range_hash(running_hash(data), start, end)
    total = np.concatenate([[0], np.cumsum(inside)])
    has_word = total[end] > total[start]
    start, lines = start[has_word], lines[has_word]
    line_row = np.searchsorted(offsets, start, "right") - 1
    n_lines = np.bincount(line_row, minlength=rows)

    duplicate_lines, repeat_words = np.zeros(rows, np.int64), np.zeros(rows, np.int64)
    grams = windows(words.hash, _WINDOW)
    first_word, first_line = (np.concatenate([[0], np.cumsum(n)]) for n in (n_words, n_lines))
    for r in range(rows):
        if n_lines[r] > 1:
            duplicate_lines[r] = n_lines[r] - len(np.unique(lines[first_line[r]:first_line[r + 1]]))
        if n_words[r] > _WINDOW:
            twice = _repeated(grams[first_word[r]:first_word[r + 1] - _WINDOW + 1])
            if twice.any():
                covered = np.convolve(twice, np.ones(_WINDOW, np.int64))
                repeat_words[r] = np.count_nonzero(covered)

    counts = np.stack([n_words, word_chars, per_row(_SYMBOLS[data]), duplicate_lines, repeat_words], axis=1)
    chars, some = np.maximum(word_chars, 1), np.maximum(n_words, 1)
    features = np.stack([
        np.log1p(n_words), word_chars / some, counts[:, 2] / chars, duplicate_lines / np.maximum(n_lines, 1),
        repeat_words / some, *(per_row(kind[data]) / chars for kind in (
            _CAPITALS, _DIGITS, _PUNCTUATION, _BARS, _EXCLAMATIONS))], axis=1)
    return counts, features


class Trees(NamedTuple):
    """All trees' nodes in one run of arrays; a leaf points to itself."""
    feature: np.ndarray
    threshold: np.ndarray
    below: np.ndarray
    above: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    start: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row."""
        rows = np.arange(len(features))[:, None]
        node = np.broadcast_to(self.roots, (len(features), len(self.roots)))
        for _ in range(self.depth):
            node = np.where(features[rows, self.feature[node]] <= self.threshold[node], self.below[node], self.above[node])
        return 1 / (1 + np.exp(-self.start - self.value[node].sum(axis=1)))


def fit_trees(features: np.ndarray, good: np.ndarray, falling: list[int], trees: int = 40, depth: int = 3,
              rate: float = 0.3, bins: int = 64, least_rows: int = 20, smoothing: float = 1.0) -> Trees:
    """Boosted trees for the logistic loss, split on quantile bins.

    A feature in ``falling`` never raises the score: its split needs the lower
    side's value to be at least the upper side's, and both sides' later values
    are held to their side of the middle.
    """
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in features.T]
    binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, features.T)], axis=1)
    share = np.clip(good.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    total = np.full(len(good), start)
    nodes, roots = [], []

    def grow(rows: np.ndarray, slope: np.ndarray, bend: np.ndarray, left: int, low: float, high: float) -> int:
        g, h = slope[rows].sum(), bend[rows].sum()
        here = len(nodes)
        nodes.append([0, np.inf, here, here, rate * float(np.clip(g / (h + smoothing), low, high))])
        best = (1e-6, None)
        for f in range(features.shape[1]) if left else ():
            size = len(cuts[f]) + 1
            gs, hs, ns = (np.bincount(binned[rows, f], weights, size).cumsum()[:-1] for weights in (slope[rows], bend[rows], None))
            down, up = gs / (hs + smoothing), (g - gs) / (h - hs + smoothing)
            gain = gs * down + (g - gs) * up - g * g / (h + smoothing)
            allowed = (ns >= least_rows) & (len(rows) - ns >= least_rows)
            if f in falling:
                allowed &= down >= up
            gain = np.where(allowed, gain, 0)
            if len(gain) and gain.max() > best[0]:
                at = int(gain.argmax())
                best = (gain[at], (f, at, float(np.clip((down[at] + up[at]) / 2, low, high))))
        if best[1]:
            f, at, middle = best[1]
            lower = binned[rows, f] <= at
            bounds = ((middle, high), (low, middle)) if f in falling else ((low, high),) * 2
            nodes[here][:2] = f, cuts[f][at]
            nodes[here][2] = grow(rows[lower], slope, bend, left - 1, *bounds[0])
            nodes[here][3] = grow(rows[~lower], slope, bend, left - 1, *bounds[1])
        return here

    def flat(first: list[int]) -> Trees:
        return Trees(*(np.array(x) for x in zip(*nodes)), np.array(first), depth, start)

    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        roots.append(grow(np.arange(len(good)), good - chance, chance * (1 - chance), depth, -np.inf, np.inf))
        one = flat(roots[-1:]).score(features)
        total += np.log(one / (1 - one)) - start
    return flat(roots)


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", rows: int = TRAINING_ROWS) -> Trees | None:
    """Learn from at most ``rows`` labelled documents; None without both kinds of label."""
    # The chosen ids are bounded by ``rows``, so they may be broadcast.
    chosen = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
                    .groupBy(id_col).agg(F.min(F.col(label_col).cast("bigint")).alias("_good"))
                    .orderBy(F.xxhash64(id_col), id_col).limit(rows))
    known = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in steps(batch.column(1)):
                _, features = statistics(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(2).slice(first, len(features)), pa.array(list(features), pa.list_(pa.float64()))],
                    names=["good", "features"])

    found = known.mapInArrow(run, "good bigint, features array<double>").toPandas()
    if found["good"].nunique() < 2:
        return None
    # Spark returns rows in any order; a fixed order gives a repeatable model.
    features, good = np.stack(found["features"]), found["good"].to_numpy() > 0
    order = np.lexsort((good, *features.T))
    return fit_trees(features[order], good[order].astype(float), [FEATURES.index(f) for f in FALLING])


def apply_rules(docs: DataFrame, trees: Trees | None, text_col: str = "text") -> DataFrame:
    """``docs`` with the counts, ``base_failed``, ``quality_score`` and ``kept``."""
    added = [*COUNTS, "base_failed", "quality_score", "kept"]
    docs = docs.drop(*added)
    kinds = [T.LongType()] * len(COUNTS) + [T.BooleanType(), T.DoubleType(), T.BooleanType()]
    schema = T.StructType([*docs.schema.fields, *(T.StructField(n, k) for n, k in zip(added, kinds))])
    text_at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in steps(batch.column(text_at)):
                counts, features = statistics(data, offsets)
                failed = (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEAT_PERCENT * counts[:, 0])
                score = trees.score(features) if trees else np.ones(len(features))
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(first, len(counts)).columns, *(pa.array(c) for c in counts.T.astype(np.int64)),
                     pa.array(failed), pa.array(score), pa.array(~failed & (score >= KEEP_FROM))], names=schema.names)

    return docs.mapInArrow(run, schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by the base limits and the learnt trees."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return apply_rules(docs, train(docs, read_table(spark, data_dir, "labels"))).drop("text")
