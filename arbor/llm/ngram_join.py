"""Exact similarity join of documents on word n-grams, by prefixes of token combinations.

Two documents link when their sets of five-word shingles (the tokens) have a Jaccard
similarity of at least 0.8.  Documents, their links and the groups these form are returned
for all of them: nothing is sampled and no link is left to chance.

*Prefixes.*  All sets are put into one order, rare tokens first.  Two sets of n and m
tokens that are similar enough share at least 0.8 n and 0.8 m of them, so their first common
token lies among the first 0.2 n + 1 of one and the first 0.2 m + 1 of the other.  Only
these prefixes are indexed.

*Token classes.*  A token in fewer than ``FREQUENT`` documents is indexed alone: its few
documents are paired at once, unless their sizes or the token's places rule a link out.
A frequent token says little about a short document, so there pairs of frequent tokens are
indexed, and prefixes are one token longer for it: two common tokens are then in both, and
either one is rare or both make a common pair.  A long document whose prefix reaches
frequent tokens belongs to a large family of near copies; these are indexed alone too.

*Order without a table of tokens.*  Tokens in the lower half of the hash range are counted,
in packed arrays; a bitmap of fixed size marks the frequent ones, and the upper half counts
as frequent.  Any order that is the same everywhere gives exact results; this one merely
keeps buckets small.

*Sketches.*  Most single candidates share a rare token and little else.  A set's sketch holds
a bit or two per token: whether an odd number of tokens falls on the bit.  Two sets differ
in at least as many tokens as their sketches in bits, so pairs that differ in too many are
dropped before any full set is moved, and no link is lost.

Candidates are confirmed on full sets (see ``linking``).  Defined cases: null, empty or
wordless texts have no tokens and link with nothing; fewer than five words are one token;
rows that repeat an id are one document; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arbor.llm.bitmap import hash_bitmap, possible
from arbor.llm.linking import SAME_SET, hashed_sets, set_hashes, similar_links, text_shingles, with_groups
from arbor.llm.segments import mix
from arbor.llm.storage import read_table, stored

SIMILARITY_PERCENT = 80
FREQUENT = 32
# Sets up to this size index pairs of frequent tokens.
SHORT_SET = 64
# Tokens that a task packs at once, and those that meet in one group.
PACKED = 1 << 19
GROUPED = 1 << 20
# Sets that a task remembers, to leave out their copies.
REMEMBERED = 1 << 17

_HALF = np.uint64(1 << 63)
_LOW = np.uint64(32)


def _distinct_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(set hash, tokens, offsets) of the sets in runs of about PACKED tokens, most copies left out."""
    seen: set[int] = set()
    names, parts, held = [], [], 0
    for batch in batches:
        for _, rows, hashes, at in text_shingles(batch.column(0)):
            codes = set_hashes(hashes, at)[0].tolist()
            for row in range(rows):
                if at[row] < at[row + 1] and codes[row] not in seen:
                    seen.add(codes[row])
                    names.append(codes[row])
                    parts.append(hashes[at[row]:at[row + 1]])
                    held += len(parts[-1])
            if held >= PACKED:
                yield np.array(names), np.concatenate(parts), np.cumsum([0, *map(len, parts)])
                names, parts, held = [], [], 0
            if len(seen) >= REMEMBERED:
                seen.clear()
    if parts:
        yield np.array(names), np.concatenate(parts), np.cumsum([0, *map(len, parts)])


def _packed(tokens: np.ndarray, groups: int) -> Iterator[tuple[int, slice]]:
    """The runs of sorted tokens that go to each group."""
    group = (tokens >> _LOW) * np.uint64(groups) >> np.uint64(31)  # only the lower half occurs
    at = np.flatnonzero(np.diff(group, prepend=np.uint64(groups), append=np.uint64(groups)))
    for start, end in zip(at[:-1], at[1:]):
        yield int(group[start]), slice(start, end)


def frequent_tokens(docs: DataFrame, text_col: str, groups: int) -> np.ndarray:
    """A bitmap of the counted tokens that occur in FREQUENT or more different sets."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, tokens, _ in _distinct_sets(batches):
            tokens, times = np.unique(tokens[tokens < _HALF], return_counts=True)
            rows = [(g, tokens[s].astype(np.uint32).tobytes(), np.minimum(times[s], FREQUENT).astype(np.uint8).tobytes())
                    for g, s in _packed(tokens, groups)]
            yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], t) for n, t in enumerate((pa.int32(), pa.binary(), pa.binary()))],
                                             names=["bucket", "tokens", "times"])

    def counted(table: pa.Table) -> pa.Table:
        tokens = np.frombuffer(b"".join(table["tokens"].to_pylist()), np.uint32)
        times = np.frombuffer(b"".join(table["times"].to_pylist()), np.uint8)
        tokens, place = np.unique(tokens, return_inverse=True)
        often = tokens[np.bincount(place, times, len(tokens)) >= FREQUENT]
        return pa.table({"token": pa.array((often.astype(np.uint64) << _LOW).view(np.int64))})

    often = (docs.select(text_col).mapInArrow(packed, "bucket int, tokens binary, times binary")
                 .groupBy("bucket").applyInArrow(counted, "token bigint"))
    return hash_bitmap(stored(often, "frequent-tokens"), "token")


def prefix_length(size: int) -> int:
    """Among so many first tokens lies one of every similar set."""
    return size - -(-SIMILARITY_PERCENT * size // 100) + 1


def _prefixes(batches: Iterator[pa.RecordBatch], frequent: np.ndarray):
    """Per run of sets: their hashes and sizes, and (rare, frequent) tokens of each prefix."""
    for names, tokens, at in _distinct_sets(batches):
        later = tokens >= _HALF
        later[possible(frequent, tokens << _LOW)] = True
        sizes = np.diff(at)
        rare, often = [], []
        for start, end, size in zip(at[:-1], at[1:], sizes.tolist()):
            own, late = tokens[start:end], later[start:end]
            length = prefix_length(size) + (size <= SHORT_SET)
            rare.append(own[~late][:length])
            often.append(own[late][:length - len(rare[-1])])
        yield names, sizes, rare, often


def _rare_pairs(docs: DataFrame, text_col: str, frequent: np.ndarray, groups: int) -> DataFrame:
    """(a, b): hashes of sets that share a rare token of their prefixes and may be similar."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, sizes, rare, _ in _prefixes(batches, frequent):
            count = np.array([len(x) for x in rare])
            tokens = np.concatenate(rare)
            order = np.argsort(tokens, kind="stable")
            owner = np.repeat(np.arange(len(names)), count)[order]
            place = (np.arange(len(tokens)) - np.repeat(np.cumsum(count) - count, count))[order].astype(np.uint32)
            columns = tokens[order], names[owner], sizes[owner].astype(np.uint32), place
            rows = [(g, *(c[s].tobytes() for c in columns)) for g, s in _packed(columns[0], groups)]
            yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], pa.binary() if n else pa.int32()) for n in range(5)],
                                             names=["bucket", "tokens", "sets", "sizes", "places"])

    def paired(table: pa.Table) -> pa.Table:
        tokens, sets, sizes, places = (np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in (
            ("tokens", np.uint64), ("sets", np.int64), ("sizes", np.uint32), ("places", np.uint32)))
        order = np.lexsort((sets, tokens))
        tokens, sets, sizes, places = tokens[order], sets[order], sizes[order].astype(np.int64), places[order].astype(np.int64)
        found, step = [np.zeros((2, 0), np.int64)], 1
        one = np.flatnonzero(tokens[1:] == tokens[:-1])
        while len(one):
            two = one + step
            # If this is their first common token, no more than what follows it can be common too.
            common = np.minimum(sizes[one] - places[one], sizes[two] - places[two])
            near = (100 + SIMILARITY_PERCENT) * common >= SIMILARITY_PERCENT * (sizes[one] + sizes[two])
            near &= sets[one] != sets[two]
            found.append(np.unique(np.stack([sets[one[near]], sets[two[near]]]), axis=1))
            step += 1
            one = one[one + step < len(tokens)]
            one = one[tokens[one] == tokens[one + step]]
        a, b = np.unique(np.concatenate(found, axis=1), axis=1)
        return pa.table({"a": pa.array(a), "b": pa.array(b)})

    return (docs.select(text_col).mapInArrow(packed, "bucket int, tokens binary, sets binary, sizes binary, places binary")
                .groupBy("bucket").applyInArrow(paired, "a bigint, b bigint").distinct())


def _frequent_stars(docs: DataFrame, text_col: str, frequent: np.ndarray) -> DataFrame:
    """(a, b): hashes of sets that share frequent tokens of their prefixes, each with the least one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, sizes, rare, often in _prefixes(batches, frequent):
            owners, keys = [], []
            for name, size, first, tokens in zip(names.tolist(), sizes.tolist(), rare, often):
                own = []
                if size <= SHORT_SET and len(tokens) > 1:
                    one, two = np.triu_indices(len(tokens), 1)
                    own.append(mix(tokens[one] + mix(tokens[two])))
                if 100 * size >= SIMILARITY_PERCENT * SHORT_SET:
                    own.append(tokens[:max(prefix_length(size) - len(first), 0)])
                for part in own:
                    owners += [name] * len(part)
                    keys.append(part)
            yield pa.RecordBatch.from_arrays([pa.array(owners, pa.int64()), pa.array(np.concatenate([*keys, names[:0].view(np.uint64)]).view(np.int64))],
                                             names=["a", "key"])

    rows = stored(docs.select(text_col).mapInArrow(run, "a bigint, key bigint"), "frequent-keys")
    hubs = rows.groupBy("key").agg(F.min("a").alias("b"), F.max("a").alias("last")).where("b < last").drop("last")
    return rows.join(hubs, "key").where("a > b").select("a", "b").distinct()


def sketches(tokens: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sketches of non-empty sets, which lie in ``tokens`` one after the other, and the 64-bit words of each.

    The number of words is a power of two, so the halves of a sketch combine into one half as long.
    """
    sizes = np.diff(starts, append=len(tokens))
    words = np.exp2(np.ceil(np.log2(np.maximum(sizes / 64, 1)))).astype(np.int64)
    place = np.repeat(np.cumsum(words) - words, sizes) + ((tokens >> np.uint64(6)).astype(np.int64) & np.repeat(words - 1, sizes))
    bits = np.zeros(words.sum(), np.uint64)
    np.bitwise_xor.at(bits, place, np.uint64(1) << (tokens & np.uint64(63)))
    return bits, words


def _may_be_similar() -> Column:
    """Whether the sizes and sketches of two sets, columns ``one`` and ``two``, leave room for a link."""
    def combined(a: Column, b: Column) -> Column:
        return F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y))

    def short(own: str, other: str) -> Column:
        sketch, words = F.col(f"{own}.sketch"), F.size(f"{other}.sketch")
        return F.when(F.size(sketch) > words, combined(F.slice(sketch, 1, words), F.slice(sketch, words + 1, words))).otherwise(sketch)

    one, two = F.col("one.n_shingles"), F.col("two.n_shingles")
    differing = F.aggregate(combined(short("one", "two"), short("two", "one")), F.lit(0), lambda total, x: total + F.bit_count(x))
    # Sizes this close make one sketch at most twice as long as the other.
    close = 100 * F.least(one, two) >= SIMILARITY_PERCENT * F.greatest(one, two)
    return F.when(close, (100 + SIMILARITY_PERCENT) * differing <= (100 - SIMILARITY_PERCENT) * (one + two)).otherwise(F.lit(False))


def joined(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``n_shingles`` and ``component_id``, the smallest id that links lead to."""
    hashed = stored(hashed_sets(docs, id_col, text_col, sketches), "hashed-sets")
    classes = stored(hashed.where("n_shingles > 0").groupBy(*SAME_SET)
                           .agg(F.min("id").alias("id"), F.any_value("signature").alias("sketch")), "classes")
    tokens = hashed.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    groups = 1 + tokens // 2 // GROUPED
    frequent = frequent_tokens(docs, text_col, groups)

    def named(pairs: DataFrame) -> DataFrame:
        one, two = (classes.select(F.col("set_a").alias(c), F.struct("id", "n_shingles", "sketch").alias(n)) for c, n in (("a", "one"), ("b", "two")))
        near = pairs.join(one, "a").join(two, "b").where(_may_be_similar())
        return near.select(F.greatest("one.id", "two.id").alias("id"), F.least("one.id", "two.id").alias("hub")).distinct()

    def star(pairs: DataFrame) -> DataFrame:
        one, two = (classes.select(F.col("set_a").alias(c), F.col("id").alias(n)) for c, n in (("a", "id"), ("b", "hub")))
        return pairs.join(one, "a").join(two, "b").select("id", "hub")

    pairs = stored(named(_rare_pairs(docs, text_col, frequent, groups)), "pairs")
    stars = stored(star(_frequent_stars(docs, text_col, frequent)), "stars")
    return with_groups(hashed.drop("signature"), classes, similar_links(stars, docs, id_col, text_col, SIMILARITY_PERCENT, pairs), id_col)


def document_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents that share most of their word sequences."""
    return joined(read_table(spark, data_dir, "documents"))
