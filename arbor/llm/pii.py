"""Find and remove personal data, including terms that give a person away.

*Direct identifiers* are found by shape: e-mail addresses, IP addresses, payment
card numbers (Luhn-checked) and international phone numbers.

*Revealing terms* are found by information content.  A value such as an e-mail
address occurs with probability p; a term that stands near it in the corpus raises
that to P(value | term).  The share of the value's information the term gives away is

    PMI(value; term) / -log2 p  =  1 + log2 P(value | term) / -log2 p

Terms that give away ``GENERALISE_FROM`` of a value are replaced by a general word
wherever they stand, those from ``REMOVE_FROM`` on are removed.  Copies of one passage
count as a single piece of evidence, and ``MIN_EVIDENCE`` passages are needed, so
the ordinary words around a value that occurs once stay.

Defined cases: a null text counts as empty; matches of a kind never overlap, those
of different kinds may; an address, number or term in several documents is removed
in each of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arbor.llm.bitmap import hash_bitmap, possible
from arbor.llm.segments import LOWER, segments, steps
from arbor.llm.storage import read_table, stored

KINDS = ["email", "ip", "card", "phone", "term"]
TERM = KINDS.index("term")
NEAR_WORDS = 5
NEAR_CHARS = 200
MIN_EVIDENCE = 3
# Distinct terms that a task counts before it sends the counts on.
HELD_TERMS = 1 << 18
GENERALISE_FROM = 0.9
REMOVE_FROM = 0.97

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number is tried from its first digit only; later starts could not match either.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TERM = re.compile(r"[A-Za-z\x80-\U0010FFFF]{3,}")
_NOT_TERM = ~np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])


def _luhn(digits: str) -> bool:
    total = 0
    for n, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + n % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0
    for domain in _DOMAIN.finditer(text):
        at = domain.start()
        before = text[max(free, text.rfind("@", free, at) + 1):at]
        start = len(before.rstrip(_LOCAL_PART)) - len(before) + at
        free = at
        if start < at:
            free = domain.end()
            yield start, free


def direct_identifiers(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every identifier found by shape, in order."""
    found = [(start, 0, end) for start, end in _emails(text)] if "@" in text else []
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= sum(map(str.isdecimal, m[0])) <= 15]
    return sorted(found)


def _near(text: str, spans: list[tuple[int, int, int]], start: int, end: int) -> list[dict]:
    """The terms next to a value, without other identifiers."""
    low, high = max(0, start - NEAR_CHARS), end + NEAR_CHARS
    before = [(m.start() + low, m.end() + low) for m in _TERM.finditer(text[low:start])][-NEAR_WORDS:]
    after = [(m.start() + end, m.end() + end) for m in _TERM.finditer(text[end:high])][:NEAR_WORDS]
    return [{"start": s, "end": e} for s, e in before + after if not any(a < e and s < b for a, _, b in spans)]


_FOUND = ("spans array<struct<start: int, kind: int, end: int>>, "
          "near array<struct<value: string, passage: string, terms: array<struct<start: int, end: int, term: bigint>>>>")


def find_identifiers(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per document: direct identifiers, and each one's value with the terms near it."""
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), *T.StructType.fromDDL(_FOUND).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
        term = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("term", pa.int64())])
        near = pa.struct([("value", pa.string()), ("passage", pa.string()), ("terms", pa.list_(term))])
        for batch in batches:
            all_spans, all_near, terms, names = [], [], [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                spans = direct_identifiers(text)
                around = []
                for start, kind, end in spans:
                    held = _near(text, spans, start, end)
                    words = [text[t["start"]:t["end"]] for t in held]
                    terms += held
                    names += words
                    around.append({"value": re.sub(r"[ ().-]", "", text[start:end]) if kind > 1 else text[start:end].lower(),
                                   "passage": " ".join(words), "terms": held})
                all_spans.append([{"start": s, "kind": k, "end": e} for s, k, e in spans])
                all_near.append(around)
            for first, data, offsets in steps(pa.array(names, pa.string())):
                for held, code in zip(terms[first:], segments(LOWER[data], offsets, _NOT_TERM).hash.view(np.int64)):
                    held["term"] = int(code)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(all_spans, pa.list_(span)),
                                              pa.array(all_near, pa.list_(near))], names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(run, schema)


def _term_documents(docs: DataFrame, text_col: str, wanted: np.ndarray) -> DataFrame:
    """In how many documents each possibly revealing term occurs.

    Each task adds up its documents first, so common terms send one row per task.
    """
    def counted(terms: np.ndarray, docs_with: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(terms), pa.array(docs_with)], names=["term", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, docs_with = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for _, data, offsets in steps(batch.column(0)):
                words = segments(LOWER[data], offsets, _NOT_TERM)
                hit = possible(wanted, words.hash)
                pairs = np.unique(np.stack([words.row[hit].astype(np.int64), words.hash[hit].view(np.int64)]), axis=1)
                more = np.concatenate([docs_with, np.ones(pairs.shape[1], np.int64)])
                terms, place = np.unique(np.concatenate([terms, pairs[1]]), return_inverse=True)
                docs_with = np.bincount(place, more, len(terms)).astype(np.int64)
                if len(terms) > HELD_TERMS:
                    yield counted(terms, docs_with)
                    terms, docs_with = terms[:0], docs_with[:0]
        yield counted(terms, docs_with)

    return docs.select(text_col).mapInArrow(run, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("term_docs"))


def revealing_terms(found: DataFrame, docs: DataFrame, text_col: str) -> DataFrame:
    """(value, term, share): how much of each value's information a term near it gives away."""
    near = found.select("id", F.explode("near").alias("n")).select("id", "n.*")
    # One row per distinct passage, so copies add no evidence; shares are counted in documents.
    evidence = near.groupBy("value", "passage").agg(F.first("terms.term").alias("terms"), F.count_distinct("id").alias("docs"))
    pairs = stored(evidence.select("value", "docs", F.explode(F.array_distinct("terms")).alias("term"))
                           .groupBy("value", "term").agg(F.count("*").alias("passages"), F.sum("docs").alias("together"))
                           .where(F.col("passages") >= MIN_EVIDENCE), "value-terms")
    values = near.groupBy("value").agg(F.count_distinct("id").alias("value_docs"))
    total = F.lit(float(max(found.count(), 2)))
    information = F.greatest(-F.log2(F.col("value_docs") / total), F.lit(1e-9))
    chance = F.least(F.col("together") / F.col("term_docs"), F.lit(1.0))
    return (pairs.join(_term_documents(docs, text_col, hash_bitmap(pairs, "term")), "term").join(values, "value")
                 .select("value", "term", (1 + F.log2(chance) / information).alias("share"))
                 .where(F.col("share") >= GENERALISE_FROM))


def _term_places(docs: DataFrame, id_col: str, text_col: str, wanted: np.ndarray) -> DataFrame:
    """Where each possibly revealing term stands, other than inside a direct identifier."""
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType),
                           *T.StructType.fromDDL("term bigint, start int, end int").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in steps(batch.column(1)):
                words = segments(LOWER[data], offsets, _NOT_TERM)
                hit = possible(wanted, words.hash)
                rows = words.row[hit]
                # Characters before each byte; continuation bytes start none.
                chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                start, end = (chars[at[hit]] - chars[offsets[rows]] for at in (words.start, words.end))
                free = np.ones(len(hit), bool)
                for row in np.unique(rows):
                    text = data[offsets[row]:offsets[row + 1]].tobytes().decode()
                    inside = np.zeros(len(text) + 1, np.int64)
                    for low, _, high in direct_identifiers(text):
                        inside[low + 1:high + 1] = 1
                    inside = np.cumsum(inside)
                    own = slice(*np.searchsorted(rows, [row, row + 1]))
                    free[own] = inside[end[own]] == inside[start[own]]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(first + rows[free])), pa.array(words.hash[hit][free].view(np.int64)),
                    pa.array(start[free].astype(np.int32)), pa.array(end[free].astype(np.int32))], names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(run, schema)


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``spans`` of (start, kind, end, removed), in order.

    ``kind`` indexes KINDS; ``removed`` is false where a general word is enough.
    """
    found = stored(find_identifiers(docs, id_col, text_col), "identifiers")
    shares = stored(revealing_terms(found, docs, text_col).groupBy("term").agg(F.max("share").alias("share")), "revealing-terms")
    revealed = (_term_places(docs, id_col, text_col, hash_bitmap(shares, "term")).join(shares, "term")
                     .groupBy("id", "start", "end").agg(F.max("share").alias("share"))
                     .groupBy("id").agg(F.collect_list(F.struct(
                         "start", F.lit(TERM).alias("kind"), "end", (F.col("share") >= REMOVE_FROM).alias("removed"))).alias("more")))
    direct = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"),
                                                     s["end"].alias("end"), F.lit(True).alias("removed")))
    return (found.select("id", direct.alias("spans")).join(revealed, "id", "left")
                 .select(F.col("id").alias(id_col), F.array_sort(F.when(F.col("more").isNull(), F.col("spans"))
                                                                  .otherwise(F.concat("spans", "more"))).alias("spans")))


def sanitise(docs: DataFrame, found: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every span replaced: identifiers by their kind, terms by a general word or nothing."""
    def clean(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, held in zip(texts.to_pylist(), spans.to_pylist()):
            parts, free = [], 0
            for s in held or []:
                if s["start"] >= free and text is not None:
                    word = f"<{KINDS[s['kind']]}>" if s["kind"] != TERM else "" if s["removed"] else "someone"
                    parts += [text[free:s["start"]], word]
                    free = s["end"]
            out.append(None if text is None else "".join(parts) + text[free:])
        return pa.array(out, pa.string())

    return (docs.join(found.select(id_col, F.col("spans").alias("_spans")), id_col, "left")
                .withColumn(text_col, F.arrow_udf(clean, "string")(text_col, "_spans")).select(docs.columns))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the personal data of every document."""
    found = personal_data(read_table(spark, data_dir, "documents"))
    names = F.array(*[F.lit(k) for k in KINDS])

    def written(s: Column) -> Column:
        return F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])

    def of_kind(kind: int) -> Column:
        return F.filter("spans", lambda s: s["kind"] == kind)

    direct = F.filter("spans", lambda s: s["kind"] != TERM)
    counts = [F.size(of_kind(k)).cast("bigint").alias(f"n_{name}") for k, name in enumerate(KINDS[:TERM])]
    return found.select("doc_id", *counts, F.sha2(F.array_join(F.transform(direct, written), ","), 256).alias("base_sha256"),
                        F.array_join(F.transform("spans", written), ",").alias("spans"))
