"""Groups of similar shingle sets, from candidates to confirmed links.

Operators that join documents by the similarity of their shingle sets differ in how they
find candidates.  What follows is the same for all: equal sets are folded into one class,
candidates are confirmed on full sets, and connected classes form a group.

*Stars.*  Candidates that share a bucket are given as a star: every class of the bucket with
one common hub.  Comparing each class with its hub settles groups of near copies in linear
work.  Where a hub's classes still belong to several groups, all of them are compared with
each other.  Small stars do so pair by pair; larger ones are dealt into cells of bounded
size so that every two classes meet in one, and a cell counts the common shingles of all
its pairs at once.  Nothing is capped or skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arbor.llm.bitmap import hash_bitmap, possible
from arbor.llm.components import connected_components
from arbor.llm.segments import ASCII_SPACES, LOWER, mix, segments, shingles, steps
from arbor.llm.storage import stored

SHINGLE_WORDS = 5
SAME_SET = ["set_a", "set_b", "n_shingles"]
# Stars up to this size are compared pair by pair.
SMALL_STAR = 8
# Larger ones are cut into cells of about this many shingles, each class adding
# CLASS_WEIGHT for its row in the table of pairs.
CELL_WEIGHT = 1 << 20
CLASS_WEIGHT = 512
# Shingles in up to this many sets of a cell are counted pair by pair.
FEW_SETS = 16
_COLUMNS = 4096


def text_shingles(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, rows, distinct shingle hashes of each row in order, row offsets) in steps."""
    for first, data, offsets in steps(texts):
        rows = len(offsets) - 1
        yield first, rows, *shingles(segments(LOWER[data], offsets, ASCII_SPACES), rows, SHINGLE_WORDS)


def set_hashes(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Two 64-bit hashes of each row's whole set."""
    full = np.flatnonzero(np.diff(at))
    sums = np.zeros((2, len(at) - 1), np.uint64)
    if len(full):
        sums[0, full] = np.add.reduceat(hashes, at[full])
        sums[1, full] = np.add.reduceat(mix(hashes), at[full])
    return sums.view(np.int64)


def hashed_sets(docs: DataFrame, id_col: str, text_col: str, signature: Callable | None = None, width: int = 0) -> DataFrame:
    """Per document: shingle count, a 128-bit hash of its shingle set and its ``signature``.

    ``signature`` maps (hashes, row starts) of non-empty sets to ``width`` values a row or, where
    no width is given, to all values and the number of each row's.
    """
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType),
                           *T.StructType.fromDDL("n_shingles bigint, set_a bigint, set_b bigint, signature array<bigint>").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, rows, hashes, at in text_shingles(batch.column(1)):
                full = np.flatnonzero(np.diff(at))
                values, held = np.zeros((rows, width), np.uint64), np.full(rows, width)
                if width and len(full):
                    values[full] = signature(hashes, at[full])
                elif signature and len(full):
                    values, held[full] = signature(hashes, at[full])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, rows), pa.array(np.diff(at)), *map(pa.array, set_hashes(hashes, at)),
                    pa.ListArray.from_arrays(np.cumsum([0, *held], dtype=np.int32), pa.array(values.view(np.int64).ravel())),
                ], names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(run, schema)


def shingle_sets(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The full set of shingle hashes of each document."""
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("shingles", T.ArrayType(T.LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, rows, hashes, at in text_shingles(batch.column(1)):
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, rows),
                    pa.ListArray.from_arrays(at.astype(np.int32), pa.array(hashes.view(np.int64)))], names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(run, schema)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b): the pairs (id, hub) whose full sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [(c.offsets.to_numpy(), c.values.to_numpy()) for c in batch.columns[2:]]
            similar = []
            for row in range(batch.num_rows):
                own, other = (values[at[row]:at[row + 1]] for at, values in sides)
                both = len(np.intersect1d(own, other, assume_unique=True))
                similar.append(100 * both >= percent * (len(own) + len(other) - both))
            linked = pa.array(np.flatnonzero(similar))
            yield pa.RecordBatch.from_arrays([c.take(linked) for c in batch.columns[:2]], names=["a", "b"])

    kind = pairs.schema["id"].dataType.simpleString()
    return (pairs.join(sets.withColumnRenamed("shingles", "own"), "id")
                 .join(sets.select(F.col("id").alias("hub"), F.col("shingles").alias("other")), "hub")
                 .select("id", "hub", "own", "other").mapInArrow(run, f"a {kind}, b {kind}"))


def _mixed(stars: DataFrame) -> DataFrame:
    """The rows of stars that hold more than one group, with the star's size and weight.

    Of stars with the same classes one is enough.
    """
    held = (stars.groupBy("hub")
                 .agg(F.count("*").alias("size"), F.sum(F.col("n_shingles") + CLASS_WEIGHT).alias("weight"),
                      F.min("label").alias("low"), F.max("label").alias("high"),
                      F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("classes"))
                 .where("low < high")
                 .groupBy("size", "weight", "classes").agg(F.min("hub").alias("hub")).drop("classes"))
    return stars.join(held, "hub")


def _cells(rows: DataFrame) -> DataFrame:
    """Deal each star's rows into cells so that every pair of its classes meets in one."""
    parts = F.when(F.col("weight") <= CELL_WEIGHT, 1).otherwise(F.ceil(2 * F.col("weight") / CELL_WEIGHT)).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda n: (n != F.col("part")) | (F.col("parts") == 1))
    return (rows.withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
                .select("hub", "id", "part", F.explode(others).alias("other"))
                .select("hub", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "id"))


def common_values(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many values each two of the sets share, which lie in ``values`` one after the other."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    _, code, times = np.unique(values, return_inverse=True, return_counts=True)
    both = np.zeros((len(sizes), len(sizes)), np.float32)
    often = times > FEW_SETS
    column = (np.cumsum(often) - 1)[code]
    often = often[code]
    for first in range(0, int(column.max(initial=-1)) + 1, _COLUMNS):
        here = np.flatnonzero(often & (column >= first) & (column < first + _COLUMNS))
        held = np.zeros((len(sizes), _COLUMNS), np.float32)
        held[owner[here], column[here] - first] = 1
        both += held @ held.T
    rare = np.flatnonzero(~often)
    rare = rare[np.argsort(code[rare], kind="stable")]
    for step in range(1, FEW_SETS):
        same = np.flatnonzero(code[rare[step:]] == code[rare[:-step]])
        one, two = owner[rare[same]], owner[rare[same + step]]
        np.add.at(both, (one, two), 1)
        np.add.at(both, (two, one), 1)
    return both.astype(np.int32)


def _linked(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Links that join each class of a cell to the first one of its group."""
    def run(cell: pa.Table) -> pa.Table:
        sets = cell["shingles"].combine_chunks()
        sizes = np.asarray(sets.value_lengths()).astype(np.int64)
        both = common_values(np.asarray(sets.flatten()), sizes)
        similar = np.eye(len(sizes), dtype=bool)
        for row, common in enumerate(both):
            similar[row] |= 100 * common >= percent * (sizes[row] + sizes - common)
        place = np.arange(len(sizes))
        first = place
        while True:
            nearer = np.array([first[row].min() for row in similar])
            nearer = nearer[nearer]
            if (nearer == first).all():
                break
            first = nearer
        moved = np.flatnonzero(first != place)
        return pa.table({"a": cell["id"].take(pa.array(moved)), "b": cell["id"].take(pa.array(first[moved]))})
    return run


def _texts_of(docs: DataFrame, wanted: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Ids and texts of the wanted documents.

    A bitmap of fixed size first drops texts that cannot be wanted, which spares their shuffle.
    """
    code = F.xxhash64(id_col).alias("code")
    flags = hash_bitmap(wanted.select(code), "code")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select([0, 1]).take(pa.array(possible(flags, batch.column(2).to_numpy().view(np.uint64))))

    texts = docs.select(id_col, text_col)
    return docs.select(id_col, text_col, code).mapInArrow(run, texts.schema).join(wanted, id_col, "left_semi")


def similar_links(stars: DataFrame, docs: DataFrame, id_col: str, text_col: str, percent: int, pairs: DataFrame | None = None) -> DataFrame:
    """Confirmed links (a, b) that connect all similar classes among the candidates.

    ``stars`` has distinct rows (id, hub); every two classes with a common hub are candidates,
    and each with its hub.  ``pairs`` has further single candidates under the same names.
    """
    pairs = stars.limit(0) if pairs is None else pairs
    every = stars.union(pairs)
    wanted = stored(every.select("id").union(every.select("hub")).select(F.col("id").alias(id_col)).distinct(), "wanted")
    sets = stored(shingle_sets(_texts_of(docs, wanted, id_col, text_col), id_col, text_col), "shingle-sets")

    nearest = pairs.groupBy("id").agg(F.min("hub").alias("hub"))
    links = stored(_confirmed(stars.union(nearest).distinct(), sets, percent), "links")
    label = connected_components(links)
    named = F.coalesce("component", "id").alias("label")
    labels = sets.select("id", F.size("shingles").alias("n_shingles")).join(label, "id", "left").select("id", "n_shingles", named)

    mixed = stored(_mixed(stars.join(labels, "id")), "mixed-stars")
    small = mixed.where(F.col("size") <= SMALL_STAR).select("hub", "id", "label")
    apart = small.join(small.select("hub", F.col("id").alias("other"), F.col("label").alias("other_label")), "hub")
    apart = apart.where("label < other_label").select("id", F.col("other").alias("hub"))
    other = labels.select(F.col("id").alias("hub"), F.col("label").alias("other_label"))
    single = pairs.join(labels, "id").join(other, "hub").where("label != other_label").select("id", "hub")
    apart = apart.union(single).select(F.greatest("id", "hub").alias("id"), F.least("id", "hub").alias("hub")).distinct()

    kind = sets.schema["id"].dataType.simpleString()
    cells = _cells(mixed.where(F.col("size") > SMALL_STAR)).join(sets, "id")
    return (links.union(_confirmed(apart, sets, percent))
                 .union(cells.groupBy("hub", "low", "high").applyInArrow(_linked(percent), f"a {kind}, b {kind}")))


def with_groups(hashed: DataFrame, classes: DataFrame, links: DataFrame, id_col: str) -> DataFrame:
    """Per document: ``n_shingles`` and ``component_id``, the smallest id of its group."""
    member_of = (classes.join(connected_components(links), "id", "left")
                        .select(*SAME_SET, F.coalesce("component", "id").alias("component_id")))
    return (hashed.join(member_of, SAME_SET, "left")
                  .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")))
