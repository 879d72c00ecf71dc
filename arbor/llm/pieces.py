"""SentencePiece encoding with the N best segmentations, and exact decoding.

A text is cut into vocabulary pieces with the highest total log probability.  The
piece lattice of all distinct words of a batch is built and solved at once: the
forward (Viterbi) pass gives the best score of every position.

For the alternatives a backward A* search runs over the lattice.  The forward scores
are the exact cost still to come, so it only ever follows paths that end up among the
N best.  Words are independent in the lattice, and the N best texts can only differ
in the N - 1 words with the closest second choice, so only those are searched.

A model of merge ranks has no probabilities; its pieces get those of the
rank-frequency law, 1 / (rank + 2.7), so frequent pieces stay whole.

Every text decodes to itself: characters without a piece are written as bytes, and so
is a literal U+2581, the mark that pieces use for a space.  Defined cases: null and
empty texts have no pieces and decode to an empty text; equal scores prefer the piece
that starts earlier.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from arbor.llm.segments import range_hash, running_hash, steps
from arbor.llm.storage import read_table

N_BEST = 4
MODEL_FILE = "piece_bpe_32k.model"
_STEP_BYTES = 1 << 22
# The lattice takes some hundred times the memory of its words, so it covers about this many bytes at once.
_LATTICE_BYTES = 1 << 18
_UNIT = 1_000_000  # scores are whole millionths, so sums compare exactly
_SPACE, _NEWLINE = 32, 10
_FILTER_BITS = 22
_WORDS_KEPT = 30_000


def _ragged(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """start[0], start[0]+1, ... (length[0] of them), start[1], ..."""
    ends = np.cumsum(length)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + length, length)


class Vocabulary:
    """Pieces as bytes, with scores and the ids of the 256 byte pieces."""

    def __init__(self, pieces: list[bytes], scores: np.ndarray, usable: np.ndarray, byte_ids: np.ndarray):
        self.pieces, self.byte_ids = pieces, byte_ids
        self.by_bytes = {pieces[i]: (int(i), int(scores[i])) for i in np.flatnonzero(usable)[::-1]}
        self.byte_score = int(scores[usable].min()) - 10 * _UNIT
        self.longest = max(map(len, self.by_bytes))
        self.lengths = sorted(set(map(len, self.by_bytes)))
        flat = np.frombuffer(b"".join(self.by_bytes), np.uint8)
        ends = np.cumsum([len(p) for p in self.by_bytes])
        hashes = range_hash(running_hash(flat), np.concatenate([[0], ends[:-1]]), ends)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.ids, self.scores = np.array(list(self.by_bytes.values()))[order].T
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.hashes >> np.uint64(64 - _FILTER_BITS)] = True
        # Texts may be cut where no piece reaches across.
        if any(b" " in p.lstrip(b" ") or b"\n" in p for p in self.by_bytes):
            raise ValueError("pieces that reach across words are not supported")


def load_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model file; the pieces then travel with the tasks."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    is_byte = np.array([model.is_byte(i) for i in ids])
    usable = ~is_byte & ~np.array([model.is_control(i) or model.is_unknown(i) for i in ids])
    pieces = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if is_byte[i]
              else model.id_to_piece(i).replace("▁", " ").encode() if usable[i] else b"" for i in ids]
    scores = np.array([model.get_score(i) for i in ids])
    if np.array_equal(scores, np.round(scores)):
        rank = np.cumsum(usable) + 1.7
        scores = -np.log(rank) - np.log(np.sum(1 / rank[usable]))
    byte_ids = np.zeros(256, np.int64)
    byte_ids[[pieces[i][0] for i in np.flatnonzero(is_byte)]] = np.flatnonzero(is_byte)
    return Vocabulary(pieces, np.round(scores * _UNIT).astype(np.int64), usable, byte_ids)


class Best(NamedTuple):
    """Best pieces of a run of words, in order, and each word's loss with its second choice."""
    ids: np.ndarray
    count: np.ndarray
    score: np.ndarray
    gap: np.ndarray


def _lattice(data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, ...]:
    """Every piece in every word: (start, end, id, score)."""
    running = running_hash(data)
    room = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    lead = data & 0xC0 != 0x80
    at = np.flatnonzero(lead)
    width = np.diff(np.append(at, len(data)))
    own_piece = np.zeros(len(data), bool)
    char_end = np.zeros(len(data), np.int64)
    char_end[at] = at + width
    parts = []
    for length in vocabulary.lengths:
        at = at[room[at] >= length]
        if not len(at):
            break
        hashes = range_hash(running, at, at + length)
        hit = np.flatnonzero(vocabulary.filter[hashes >> np.uint64(64 - _FILTER_BITS)])
        place = np.minimum(np.searchsorted(vocabulary.hashes, hashes[hit]), len(vocabulary.hashes) - 1)
        same = vocabulary.hashes[place] == hashes[hit]
        start, place = at[hit[same]], place[same]
        own_piece[start[char_end[start] == start + length]] = True
        parts.append((start, start + length, vocabulary.ids[place], vocabulary.scores[place]))
    char = np.cumsum(lead) - 1
    bare = np.flatnonzero(~own_piece[np.flatnonzero(lead)][char])
    parts.append((bare, bare + 1, vocabulary.byte_ids[data[bare]], np.full(len(bare), vocabulary.byte_score)))
    return tuple(np.concatenate(x) for x in zip(*parts))


def best_pieces(data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary) -> Best:
    """Forward pass over all words at once, position by position."""
    size, words = len(data), len(offsets) - 1
    start, end, ids, scores = _lattice(data, offsets, vocabulary)
    # Positions that no piece crosses cut the lattice into short independent parts.
    crossing = np.bincount(start + 1, minlength=size + 2)[:size + 1] - np.bincount(end, minlength=size + 1)
    cut = np.cumsum(crossing) == 0
    part = np.maximum.accumulate(np.where(cut, np.arange(size + 1), 0))
    depth = end - part[start]
    order = np.lexsort((start, end, depth))
    start, end, ids, scores, depth = (x[order] for x in (start, end, ids, scores, depth))

    reach, back = np.zeros(size + 1, np.int64), np.zeros(size + 1, np.int64)
    second = np.full(size + 1, np.iinfo(np.int64).max)
    steps_at = np.append(np.flatnonzero(np.diff(depth, prepend=0)), len(depth))
    for low, high in zip(steps_at[:-1], steps_at[1:]):
        total = reach[start[low:high]] * ~cut[start[low:high]] + scores[low:high]
        group = np.flatnonzero(np.diff(end[low:high], prepend=-1))
        node, best = end[low:high][group], np.maximum.reduceat(total, group)
        each = np.repeat(np.arange(len(group)), np.diff(np.append(group, high - low)))
        winner = np.flatnonzero(total == best[each])
        winner = winner[np.flatnonzero(np.diff(each[winner], prepend=-1))]
        reach[node], back[node] = best, winner + low
        total[winner] = np.iinfo(np.int64).min // 2
        runner = np.maximum.reduceat(total, group)
        second[node] = np.where(runner > np.iinfo(np.int64).min // 4, best - runner, second[node])

    used, loss, score = np.full(size, -1), np.full(size, np.iinfo(np.int64).max), np.zeros(size, np.int64)
    node = np.flatnonzero(cut)[1:]
    while len(node):
        edge = back[node]
        used[start[edge]], loss[start[edge]], score[start[edge]] = ids[edge], second[node], scores[edge]
        node = start[edge]
        node = node[~cut[node]]
    taken = np.concatenate([[0], np.cumsum(used >= 0)])
    return Best(used[used >= 0], taken[offsets[1:]] - taken[offsets[:-1]],
                np.add.reduceat(score, offsets[:-1]) if words else score,
                np.minimum.reduceat(loss, offsets[:-1]) if words else loss)


def best_in_runs(data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary) -> Best:
    """``best_pieces`` of run after run of words, so that memory does not grow with their number."""
    ends = np.unique(np.searchsorted(offsets, np.append(np.arange(0, len(data), _LATTICE_BYTES), len(data))))
    runs = [best_pieces(data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low], vocabulary)
            for low, high in zip(ends[:-1], ends[1:])]
    return Best(*map(np.concatenate, zip(*runs))) if runs else best_pieces(data, offsets, vocabulary)


def n_best(word: bytes, vocabulary: Vocabulary, n: int) -> list[tuple[int, list[int]]]:
    """The ``n`` best segmentations of one word: (score, piece ids), best first."""
    forward, arriving = [0] + [None] * len(word), [[] for _ in range(len(word) + 1)]
    for at in range(len(word)):
        if forward[at] is None:
            continue
        width = next((k for k in range(1, 5) if at + k >= len(word) or word[at + k] & 0xC0 != 0x80), 4)
        pieces = [(k, vocabulary.by_bytes.get(word[at:at + k])) for k in range(1, min(vocabulary.longest, len(word) - at) + 1)]
        pieces = [(k, p) for k, p in pieces if p] if word[at] & 0xC0 != 0x80 else []
        if all(k != width for k, _ in pieces) and word[at:at + width] not in vocabulary.by_bytes:
            pieces.append((1, (int(vocabulary.byte_ids[word[at]]), vocabulary.byte_score)))
        for k, (piece, score) in pieces:
            arriving[at + k].append((at, piece, score))
            forward[at + k] = max(forward[at] + score, forward[at + k] if forward[at + k] is not None else forward[at] + score)
    found, tick = [], 0
    queue = [(-forward[-1], 0, len(word), 0, None)]
    while queue and len(found) < n:
        cost, _, at, done, tail = heapq.heappop(queue)
        if at == 0:
            ids = []
            while tail:
                piece, tail = tail
                ids.append(piece)
            found.append((-cost, ids))
        for before, piece, score in arriving[at]:
            tick -= 1  # of equal paths the newest goes on, so that the search does not spread over all of them
            heapq.heappush(queue, (-(forward[before] + done + score), tick, before, done + score, (piece, tail)))
    return found


def encode(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text", n: int = N_BEST) -> DataFrame:
    """Per document: ``ids``, ``score``, ``alternatives`` and ``exact``.

    ``ids`` is the best segmentation and ``score`` its log probability.  Each of the up
    to ``n`` - 1 ``alternatives`` has its ``loss`` against the best and the ``changes``
    that turn the best into it: from piece ``at`` on, ``length`` pieces become ``ids``.
    ``exact`` says that decoding ``ids`` gives the text again.
    """
    change = "array<struct<at: int, length: int, ids: array<int>>>"
    schema = T.StructType([docs.schema[id_col], *T.StructType.fromDDL(
        f"ids array<int>, score double, alternatives array<struct<loss: double, changes: {change}>>, exact boolean").fields])
    arrow_change = pa.list_(pa.struct([("at", pa.int32()), ("length", pa.int32()), ("ids", pa.list_(pa.int32()))]))
    arrow_alternatives = pa.list_(pa.struct([("loss", pa.float64()), ("changes", arrow_change)]))

    def alternatives(places: np.ndarray, words: list[bytes], first_piece: np.ndarray, known: dict) -> list[dict]:
        choices = []
        for word in words:
            if word not in known:
                if len(known) >= _WORDS_KEPT:
                    known.clear()
                known[word] = n_best(word, vocabulary, n)
            choices.append(known[word])
        ranked = sorted((sum(c[0][0] - c[k][0] for c, k in zip(choices, pick)), pick)
                        for pick in product(*(range(len(c)) for c in choices)))
        return [{"loss": loss / _UNIT, "changes": [
            {"at": int(first_piece[p]), "length": int(first_piece[p + 1] - first_piece[p]), "ids": c[k][1]}
            for p, c, k in zip(places, choices, pick) if k]} for loss, pick in ranked[1:n]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, list] = {}
        for batch in batches:
            for first, data, offsets in steps(batch.column(1), _STEP_BYTES):
                rows, full = len(offsets) - 1, np.diff(offsets) > 0
                # Every text starts with a space, so its first word is like any other.
                text = np.insert(data, offsets[:-1][full], _SPACE)
                at = offsets + np.concatenate([[0], np.cumsum(full)])
                opens = np.zeros(len(text), bool)
                opens[1:] = ((text[1:] == _SPACE) & (text[:-1] != _SPACE)) | (text[1:] == _NEWLINE) | (text[:-1] == _NEWLINE)
                opens[at[:-1][full]] = True
                word_at = np.append(np.flatnonzero(opens), len(text))
                hashes = range_hash(running_hash(text), word_at[:-1], word_at[1:])
                hashes, sample, group = np.unique(hashes, return_index=True, return_inverse=True)
                length = np.diff(word_at)[sample]
                distinct = text[_ragged(word_at[sample], length)]
                best = best_in_runs(distinct, np.concatenate([[0], np.cumsum(length)]), vocabulary)

                count = best.count[group]
                ids = best.ids[_ragged((np.cumsum(best.count) - best.count)[group], count)]
                piece_at = np.concatenate([[0], np.cumsum(count)])
                score_at = np.concatenate([[0], np.cumsum(best.score[group])])
                words = np.searchsorted(word_at, at)
                others, gap = [], best.gap[group]
                for r in range(rows):
                    own = gap[words[r]:words[r + 1]]
                    places = np.argpartition(own, n - 2)[:n - 1] if len(own) >= n > 1 else np.arange(len(own) if n > 1 else 0)
                    places = np.sort(places[own[places] < np.iinfo(np.int64).max])
                    held = [text[word_at[words[r] + p]:word_at[words[r] + p + 1]].tobytes() for p in places]
                    others.append(alternatives(places, held, piece_at[words[r]:words[r + 1] + 1] - piece_at[words[r]], known)
                                  if held else [])
                lists = pa.ListArray.from_arrays(piece_at[words].astype(np.int32), pa.array(ids.astype(np.int32)))
                back, size = _piece_bytes(best.ids, vocabulary)
                back_at = np.concatenate([[0], np.cumsum(size)])[np.concatenate([[0], np.cumsum(best.count)])]
                same = range_hash(running_hash(back), back_at[:-1], back_at[1:]) == hashes
                wrong = np.concatenate([[0], np.cumsum(~same[group])])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, rows), lists, pa.array((score_at[words[1:]] - score_at[words[:-1]]) / _UNIT),
                    pa.array(others, arrow_alternatives),
                    pa.array(wrong[words[1:]] == wrong[words[:-1]]),
                ], names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(run, schema)


def _piece_bytes(pieces: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all pieces one after the other, and how many each has."""
    size = np.array([len(p) for p in vocabulary.pieces])
    flat = np.frombuffer(b"".join(vocabulary.pieces), np.uint8)
    return flat[_ragged((np.cumsum(size) - size)[pieces], size[pieces])], size[pieces]


def decoded_bytes(ids: pa.ListArray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and row offsets of the texts that lists of piece ids stand for."""
    at = ids.offsets.to_numpy()
    out, size = _piece_bytes(ids.values.to_numpy()[at[0]:at[-1]], vocabulary)
    ends = np.concatenate([[0], np.cumsum(size)])[at - at[0]]
    full = np.diff(ends) > 0
    return np.delete(out, ends[:-1][full]), ends - np.concatenate([[0], np.cumsum(full)])


def decode(encoded: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Turn lists of piece ids back into ``text``."""
    schema = T.StructType([encoded.schema[id_col], T.StructField("text", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(1).fill_null([]) if batch.column(1).null_count else batch.column(1)
            data, offsets = decoded_bytes(ids, vocabulary)
            text = [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(text, pa.string())], names=schema.names)

    return encoded.select(id_col, ids_col).mapInArrow(run, schema)


def default_vocabulary() -> Vocabulary:
    return load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document into its best segmentation and the closest alternatives."""
    return encode(read_table(spark, data_dir, "documents"), default_vocabulary())
