"""Find benchmark passages inside training documents by winnowing.

A *window* is 10 consecutive words of a benchmark item, or the whole item when it
is shorter.  Both sides are fingerprinted: of the hashes of all 5-word grams the
smallest of every 6 consecutive ones is kept, so any 10 shared words keep at least
one fingerprint in common.  Items shorter than a window keep the hash of their
whole sequence, and documents keep every gram of those lengths.  Fingerprints are
joined, and every hit is extended word by word over the windows around it, so a
reported window is a full match.

Documents first drop fingerprints that no benchmark item has, by a bitmap of fixed
size (1 MB); it only spares the shuffle rows that could not join.

Words are runs of letters, digits and non-ASCII characters, lower-cased A-Z.
Defined cases: null texts have no words and are clean; items without words have no
windows; repeated items each count by their item id; an empty benchmark leaves
every document clean.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbor.llm.bitmap import hash_bitmap, possible
from arbor.llm.segments import LOWER, segments, steps, windows
from arbor.llm.storage import read_table, stored

WINDOW_WORDS = 10
GRAM_WORDS = 5
_SPREAD = WINDOW_WORDS - GRAM_WORDS

_NOT_WORD = np.isin(np.arange(256), [*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

_PRINTS = "n_words bigint, prints array<struct<print: bigint, at: int, size: int, around: array<bigint>>>"


def _winnowed(hashes: np.ndarray) -> np.ndarray:
    """Positions of the smallest hash of every ``_SPREAD + 1`` consecutive ones."""
    if len(hashes) <= _SPREAD:
        return np.zeros(0, np.int64)
    view = np.lib.stride_tricks.sliding_window_view(hashes, _SPREAD + 1)
    return np.unique(view.argmin(axis=1) + np.arange(len(view)))


def _prints(words: np.ndarray, pad: int, short: list[int]) -> Iterator[tuple[np.ndarray, ...]]:
    """(fingerprints, positions, words around each) per window length of one text."""
    grams = windows(words, GRAM_WORDS)
    at = _winnowed(grams)
    padded = np.concatenate([np.full(_SPREAD, pad, np.uint64), words, np.full(_SPREAD, pad, np.uint64)])
    yield WINDOW_WORDS, grams[at], at, padded
    for size in short:
        if len(words) >= size:
            hashes = windows(words, size)
            yield size, hashes ^ np.uint64(size), np.arange(len(hashes)), words


def _fingerprint(sizes: list[int] | None, bitmap: np.ndarray | None) -> Callable:
    """Fingerprints per row; ``sizes`` None means items, which choose their own window."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in steps(batch.column(1)):
                rows = len(offsets) - 1
                words = segments(LOWER[data], offsets, _NOT_WORD)
                count = np.bincount(words.row, minlength=rows)
                ends = np.cumsum(count)
                out = []
                for n, end in zip(count, ends):
                    own, found = words.hash[end - n:end], []
                    item = sizes is None
                    short = ([int(n)] if 0 < n < WINDOW_WORDS else []) if item else sizes
                    for size, prints, at, text in _prints(own, 1 if item else 0, short):
                        if bitmap is not None:
                            hit = possible(bitmap, prints)
                            prints, at = prints[hit], at[hit]
                        span = WINDOW_WORDS + _SPREAD if size == WINDOW_WORDS else size
                        found += [{"print": int(p), "at": int(a), "size": size, "around": text[a:a + span].view(np.int64)}
                                  for p, a in zip(prints.view(np.int64), at)]
                    out.append(found)
                kind = pa.list_(pa.struct([("print", pa.int64()), ("at", pa.int32()), ("size", pa.int32()),
                                           ("around", pa.list_(pa.int64()))]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, rows), pa.array(count.astype(np.int64)), pa.array(out, kind)],
                    names=["id", "n_words", "prints"])
    return run


def _exploded(prints: DataFrame) -> DataFrame:
    return prints.select("id", F.explode("prints").alias("p")).select("id", "p.*")


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Per document: words, words hit, items found and ``contaminated``.

    Returns the id, ``n_words``, ``n_hit`` (words inside any matched window),
    ``items`` (ids of the matched items as sorted strings) and ``contaminated``.
    """
    item_kind, id_kind = benchmark.schema[item_col].dataType.simpleString(), docs.schema[id_col].dataType.simpleString()
    items = stored(_exploded(benchmark.select(item_col, item_text_col)
                             .mapInArrow(_fingerprint(None, None), f"id {item_kind}, {_PRINTS}")), "item-prints")
    short = sorted(r[0] for r in items.where(F.col("size") < WINDOW_WORDS).select("size").distinct().collect())
    marked = stored(docs.select(id_col, text_col)
                        .mapInArrow(_fingerprint(short, hash_bitmap(items, "print")), f"id {id_kind}, {_PRINTS}"), "document-prints")

    # Equal items meet a document once; their ids are told apart at the end.
    seeds = (items.withColumn("passage", F.xxhash64("size", "around"))
                  .groupBy("print", "size", "around", "passage").agg(F.lit(1).alias("one")).drop("one")
                  .withColumnRenamed("around", "item_around"))
    whole = F.col("size") < WINDOW_WORDS
    starts = F.when(whole, F.when(F.col("around") == F.col("item_around"), F.array(F.lit(0)))).otherwise(
        F.filter(F.sequence(F.lit(0), F.lit(_SPREAD)),
                 lambda o: F.slice("around", o + 1, WINDOW_WORDS) == F.slice("item_around", o + 1, WINDOW_WORDS)))
    hits = (_exploded(marked).join(seeds, ["print", "size"])
                             .withColumn("starts", starts).where(F.size("starts") > 0))
    hits = stored(hits.select("id", "passage", "size", F.explode("starts").alias("o"), "at")
                      .select("id", "passage", "size",
                              (F.col("at") + F.when(whole, 0).otherwise(F.col("o") - _SPREAD)).alias("start"))
                      .distinct(), "hits")

    # Windows in order; each adds the words that the ones before did not cover.
    spans = F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("size")).alias("end"))))
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("to")), lambda s, x: F.struct(
        (s["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(x["start"], s["to"]))).alias("n"),
        F.greatest(s["to"], x["end"]).alias("to")), lambda s: s["n"])
    hit_words = hits.groupBy("id").agg(spans.alias("spans")).select("id", covered.cast("bigint").alias("n_hit"))
    owners = items.select(F.xxhash64("size", "around").alias("passage"), F.col("id").cast("string").alias("item")).distinct()
    found = (hits.select("id", "passage").distinct().join(owners, "passage")
                 .groupBy("id").agg(F.array_sort(F.collect_set("item")).alias("items")))
    return (marked.select("id", "n_words").join(hit_words, "id", "left").join(found, "id", "left")
                  .select(F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                          F.coalesce("items", F.array().cast("array<string>")).alias("items"))
                  .withColumn("contaminated", F.col("n_hit") > 0))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold benchmark passages, how much of them, and from which items."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")
