"""The text operators on small made-up tables, against plain Python versions."""

from __future__ import annotations

import random
import re
import time
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from arbor.llm import decontaminate, language, licences, line_dedup, linking, near_dedup, pieces, pii, quality, quotes, warc
from arbor.llm.components import connected_components

DOCS = "doc_id bigint, text string, source string, kept string"


def words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefgh", k=4)) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: null, empty, blank, one word, very long, copies; ``kept`` clashes with a result."""
    base = words(1, 120)
    near = [*base[:60], "changed", *base[61:]]
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, "word"), (5, " ".join(base)), (6, " ".join(base).upper()),
            (7, " ".join(near)), (8, " ".join(words(2, 30_000))), (9, "four words only here"), (10, "four words only here"),
            (11, " ".join(base[:50] + words(3, 70)))]
    return spark.createDataFrame([(i, t, f"site{i % 3}", "x") for i, t in rows], DOCS).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def shingle_set(text: str | None) -> set[tuple[str, ...]]:
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()


def test_near_duplicates_match_all_pairs(docs, no_docs):
    sets = {r.doc_id: shingle_set(r.text) for r in docs.collect()}
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 75 * len(sets[a] | sets[b]):
            group = {i: min(group[a], group[b]) if g in (group[a], group[b]) else g for i, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs).collect()}
    assert found == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert group[6] == 5 and group[7] == 5 and group[11] == 11
    assert near_dedup.near_duplicates(no_docs).count() == 0


def test_copies_far_from_the_hub_are_linked_with_each_other(spark):
    base = words(4, 400)
    rows = [(0, base)]
    for n in range(1, 60):  # each drifts from the first text in its own way
        draw = random.Random(n)
        rows.append((n, [draw.choice("xyz") * 5 + str(n) if draw.random() < 0.09 else w for w in base]))
    rows += [(1000 + n, [*w[:200], "added", *w[200:]]) for n, w in rows]
    frame = spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id bigint, text string")
    group = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(frame).collect()}
    assert all(group[n] == group[1000 + n] for n, _ in rows[:60])


def test_independent_edits_of_one_template_match_all_pairs(spark, monkeypatch):
    base = words(12, 304)
    rows = []
    for n in range(500):
        draw = random.Random(n)
        rows.append((n, " ".join(f"edit{n}x{k}" if draw.random() < 0.03 else w for k, w in enumerate(base))))
    sets = [shingle_set(text) for _, text in rows]
    links = [(a, b) for a, b in combinations(range(500), 2) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    group = {n: n for n in range(500)} | dict(connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    for weight in (linking.CELL_WEIGHT, 1 << 16):  # whole buckets, and buckets cut into cells
        monkeypatch.setattr(linking, "CELL_WEIGHT", weight)
        assert {r.doc_id: r.component_id for r in near_dedup.near_duplicates(frame).collect()} == group


def test_components_of_a_chain_and_a_star(spark):
    links = [(n, n + 1) for n in range(1, 40)] + [(100, 100 + n) for n in range(1, 30)]
    found = dict(connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert found == {**{n: 1 for n in range(1, 41)}, **{n: 100 for n in range(100, 130)}}


def test_every_benchmark_window_is_found(spark, docs, no_docs):
    passage = words(7, 14)
    texts = [" ".join(words(8, 40) + passage[2:12] + words(9, 5)), " ".join(passage[:9]), "Tiny, ITEM!", None, " ".join(passage * 3)]
    mine = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    bench = spark.createDataFrame([(1, " ".join(passage)), (2, "tiny item"), (3, None), (4, ""), (5, " ".join(passage))],
                                  "item_id bigint, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontaminate.contamination(mine, bench).collect()}
    assert found == {0: (55, 10, ["1", "5"]), 1: (9, 0, []), 2: (2, 2, ["2"]), 3: (0, 0, []), 4: (42, 42, ["1", "5"])}
    clean = decontaminate.contamination(docs, bench.limit(0))
    assert clean.count() == 11 and clean.where("contaminated").count() == 0
    assert decontaminate.contamination(no_docs, bench).count() == 0


def test_statistics_and_quality_of_odd_rows(spark, docs, no_docs):
    rows = {r.doc_id: r for r in quality.apply_rules(docs, None).collect()}
    assert (rows[1].n_words, rows[1].base_failed, rows[3].n_words, rows[8].n_words) == (0, True, 0, 30_000)
    text = "a | b\na | b\n\n\nsame five words come here same five words come here é"
    one = quality.apply_rules(spark.createDataFrame([(text,)], "text string"), None).first()
    assert (one.n_words, one.word_chars, one.n_symbols, one.n_dup_lines, one.n_repeat_words) == (17, 49, 2, 1, 10)
    assert quality.apply_rules(no_docs, None).count() == 0
    assert quality.train(docs, spark.createDataFrame([(5, 1)], "doc_id bigint, quality int")) is None


def test_trees_learn_and_keep_falling_features_falling():
    draw = np.random.default_rng(3)
    x = draw.random((3000, 3))
    good = ((x[:, 0] < 0.6) & (x[:, 1] > 0.3) ^ (draw.random(3000) < 0.05)).astype(float)
    trees = quality.fit_trees(x[:2000], good[:2000], falling=[0])
    assert ((trees.score(x[2000:]) > 0.5) == (good[2000:] > 0)).mean() > 0.9
    line = np.repeat(x[:50], 40, axis=0)
    line[:, 0] = np.tile(np.linspace(0, 1, 40), 50)
    assert (np.diff(trees.score(line).reshape(50, 40), axis=1) <= 1e-12).all()


def test_languages_of_held_out_texts(spark, docs, no_docs):
    draw = random.Random(5)
    kinds = {"aa": ["the", "and", "ing", "tion"], "bb": ["der", "und", "sch", "keit"]}
    rows = [(n, " ".join("".join(draw.choices(kinds[k], k=2)) for _ in range(12)), k) for n in range(120) for k in kinds]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = language.train(frame.where("doc_id < 90"))
    found = language.identify(frame.where("doc_id >= 90"), model).join(frame.select("doc_id").distinct(), "doc_id")
    assert found.groupBy("lang_pred").count().collect().__len__() == 2
    held = frame.where("doc_id >= 90").withColumn("doc_id", F.monotonically_increasing_id())
    assert held.join(language.identify(held, model), "doc_id").where("lang = lang_pred").count() == held.count()
    odd = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert [odd[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and all(0 <= r.score <= 1 for r in odd.values())
    nothing = language.train(frame.limit(0))
    assert {r.lang_pred for r in language.identify(docs, nothing).collect()} == {"und"}


def test_shared_lines_go_and_copied_documents_stay(spark, docs, no_docs):
    rows = [(n, "\n".join([" ".join(words(n, 9)), "Share this page", " ".join(words(n + 500, 8))]), f"s{n % 15}") for n in range(45)]
    copied = "\n".join(" ".join(words(900 + k, 9)) for k in range(3))
    rows += [(100 + n, copied, f"s{n % 15}") for n in range(30)] + [(200, None, None), (201, "Share this page", "s1")]
    cut = {r.doc_id: r for r in line_dedup.remove_boilerplate(
        spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()}
    assert all("Share" not in cut[n].text and cut[n].text.count("\n") == 1 for n in range(45))
    assert all(cut[100 + n].text == copied for n in range(30))
    assert cut[200].text is None and (cut[201].text, cut[201].lines_removed) == ("", 1)
    assert line_dedup.remove_boilerplate(no_docs).count() == 0
    assert line_dedup.remove_boilerplate(docs).columns == [*docs.columns, "lines_removed"]


def test_sites_near_the_threshold_are_counted_exactly(spark):
    rows = [(n, f"{' '.join(words(n, 9))}\n{line}", f"s{n % sites}") for line, sites, base in (("ten sites", 10, 0), ("nine sites", 9, 1000))
            for n in range(base, base + 90)]
    lines = line_dedup.document_lines(spark.createDataFrame(rows, "i bigint, t string, s string"), "i", "t", "s")
    found = [r.line for r in line_dedup.boilerplate_lines(lines).collect()]
    assert found == [spark.range(1).select(F.xxhash64(F.lit("ten sites"))).first()[0]]


def test_whole_footers_go_from_pages_and_from_their_copies(spark):
    # Made-up pages: a footer longer than the page's own text, and one page copied more often than all others together.
    footer = "Copyright Example Corp, all rights reserved everywhere\nShare this page"
    rows = [(n, f"{' '.join(words(n, 5))}\n{footer}", f"s{n % 20}") for n in range(100)]
    rows += [(1000 + n, f"{' '.join(words(999, 5))}\n{footer}", f"s{n % 20}") for n in range(300)]
    article = [" ".join(words(2000 + k, 12)) for k in range(4)]
    rows += [(2000 + n, "\n".join(article), f"s{n % 20}") for n in range(40)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    cut = {r.doc_id: (r.text, r.lines_removed) for r in line_dedup.remove_boilerplate(frame).collect()}
    assert cut == {i: (text, 0) if i >= 2000 else (text.split("\n")[0], 2) for i, text, _ in rows}


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.default_vocabulary()


def test_pieces_decode_to_the_text(spark, docs, no_docs, vocabulary):
    odd = spark.createDataFrame([(20, "▁ literal mark"), (21, "  two  spaces \n\n门 😀 é\x00"), (22, "x" * 3000), (23, None)],
                                "doc_id bigint, text string").union(docs.select("doc_id", "text"))
    encoded = pieces.encode(odd, vocabulary).cache()
    assert encoded.where("not exact").count() == 0
    texts = dict(odd.collect())
    assert {r.doc_id: r.text for r in pieces.decode(encoded, vocabulary).collect()} == {i: t or "" for i, t in texts.items()}
    assert pieces.encode(no_docs, vocabulary).count() == 0


def test_n_best_matches_all_segmentations(spark, vocabulary):
    def every(word: bytes) -> list[int]:
        found = {0: [0]}
        for end in range(1, len(word) + 1):
            found[end] = [t + vocabulary.by_bytes[word[a:end]][1] for a in range(end) if word[a:end] in vocabulary.by_bytes for t in found[a]]
        return sorted(found[len(word)], reverse=True)

    for word in (b" there", b" tion", b" a", b" onthering"):
        assert [s for s, _ in pieces.n_best(word, vocabulary, 5)] == every(word)[:5]
    text = "there was nothing"
    row = pieces.encode(spark.createDataFrame([(1, text)], "doc_id bigint, text string"), vocabulary, n=4).first()
    scores = [every(b" " + w.encode()) for w in text.split()]
    total = sorted((a + b + c for a in scores[0][:4] for b in scores[1][:4] for c in scores[2][:4]), reverse=True)
    assert [round(row.score - a.loss, 5) for a in row.alternatives] == [round(t / 1e6, 5) for t in total[1:4]]


def test_direct_identifiers_follow_the_patterns():
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"]
    draw = random.Random(6)
    for _ in range(5000):
        text = "".join(draw.choices("a.@1 2+-(9", k=draw.randint(0, 40)))
        found = pii.direct_identifiers(text)
        assert [(s, e) for s, k, e in found if k == 0] == [m.span() for m in re.finditer(patterns[0], text)]
        assert [(s, e) for s, k, e in found if k == 1] == [m.span() for m in re.finditer(patterns[1], text)
                                                           if all(int(p) <= 255 for p in m[0].split("."))]


def test_terms_that_reveal_a_person_are_found(spark, docs, no_docs):
    # Made-up addresses and names.
    rows = [(n, f"{' '.join(words(n, 4))} write to Quillon at q.tester@example.com for {' '.join(words(n + 50, 4))}") for n in range(6)]
    rows += [(100 + n, f"write to nobody at all for {' '.join(words(n + 99, 6))}") for n in range(80)]
    rows += [(300 + n, "copied text near copy.tester@example.org stays") for n in range(9)] + [(400, None)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = pii.personal_data(frame).cache()
    texts = dict(rows)
    terms = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.spans if s.kind == pii.TERM] for r in found.collect()}
    assert all("Quillon" in terms[n] for n in range(6)) and not any(terms[n] for n in terms if n >= 100)
    clean = dict(pii.sanitise(frame, found).collect())
    assert "Quillon" not in clean[0] and "<email>" in clean[0] and clean[100] == texts[100] and clean[400] is None
    assert pii.personal_data(no_docs).count() == 0 and pii.personal_data(docs).count() == 11


def test_revealing_terms_are_found_wherever_they_stand(spark):
    # Made-up addresses and names.
    rows = [(n, f"{' '.join(words(n, 4))} write to Quillon at q.tester@example.com for {' '.join(words(n + 50, 4))}") for n in range(12)]
    rows += [(20, f"é Quillon {' '.join(words(70, 30))} q.tester@example.com"), (21, "Only quillon, and quillon@example.net")]
    rows += [(100 + n, f"write to nobody at all for {' '.join(words(n + 99, 6))}") for n in range(300)]
    texts = dict(rows)
    found = pii.personal_data(spark.createDataFrame(rows, "doc_id bigint, text string"))
    terms = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.spans if s.kind == pii.TERM] for r in found.collect()}
    assert (terms[20], terms[21]) == (["Quillon"], ["quillon"]) and "Quillon" in terms[0]


def test_archives_round_trip_and_do_not_depend_on_partitions(spark, out_dir):
    rows = [(n, f"http://example.com/{n}", "<p>" + " ".join(words(n % 40, 50))) for n in range(90)]
    rows += [(200, None, None), (201, "http://example.com/a b", ""), (202, "http://example.com/é", "é" * 70_000)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    for name, parts in (("one", 1), ("many", 7)):
        warc.write_archives(pages.repartition(parts), f"{out_dir}/{name}", file_bytes=5000)
    held = [spark.read.format("binaryFile").load(f"{out_dir}/{n}/*.gz").select(F.substring_index("path", "/", -1), F.sha1("content"))
            for n in ("one", "many")]
    assert sorted(held[0].collect()) == sorted(held[1].collect()) and held[0].count() > 3
    back = {r.id: r for r in warc.read_archives(spark, f"{out_dir}/one").collect()}
    payloads = {i: (html or "").encode() for i, _, html in rows}
    last = {p: i for i, p in sorted(payloads.items())}
    for i, payload in payloads.items():
        first = last[payload] == i
        assert (back[i].record_type, back[i].refers_to) == (("response", None) if first else ("revisit", last[payload]))
        assert back[i].payload_bytes == len(payload) and back[i].payload == (payload if first else None)
    warc.write_archives(pages.limit(0), f"{out_dir}/none")
    assert warc.read_archives(spark, f"{out_dir}/none").count() == 0


def test_replies_are_linked_through_quotes(spark):
    # Made-up mails.
    rows = [(1, 1, "a", "Shall we meet on Monday?\nI have time."), (2, 2, "b", "> Shall we meet on Monday?\nYes."),
            (3, 3, "a", "> > Shall we meet on Monday?\n> Yes.\nGood."), (4, 4, "c", ">> I have time.\n> a mail that is lost\nMe too."),
            (5, 5, "d", None), (6, 6, "e", "> Nobody wrote this\nHello"), (7, 0, "f", "> Good.\nearlier than its quote")]
    frame = spark.createDataFrame(rows, "message_id bigint, sent int, role string, text string")
    found = {r.message_id: (r.conversation, r.reply_to, r.depth, r.position, r.text) for r in quotes.conversations(frame).collect()}
    assert found == {1: (1, None, 0, 1, rows[0][3]), 2: (1, 1, 1, 2, "Yes."), 3: (1, 2, 2, 3, "Good."), 4: (1, 1, 1, 4, "Me too."),
                     5: (5, None, 0, 1, None), 6: (6, None, 0, 1, "Hello"), 7: (7, None, 0, 1, "earlier than its quote")}
    assert quotes.conversations(frame.limit(0)).count() == 0


def test_replies_to_repeated_texts_find_the_right_message(spark):
    # Made-up mails; "Yes." is written by many, and each reply to it also carries the question before it.
    rows = []
    for n in range(40):
        question = f"Is part {n} done?"
        rows += [(10 * n, n, "a", question), (10 * n + 1, 100 + n, "b", f"> {question}\nYes."),
                 (10 * n + 2, 200 + n, "a", f"> > {question}\n> Yes.\nThanks.")]
    rows += [(1000, 150, "c", "> Yes.\nWhich one?"), (1001, 120, "c", "> Yes.\nSo soon?")]
    frame = spark.createDataFrame(rows, "message_id bigint, sent int, role string, text string")
    parent = {r.message_id: r.reply_to for r in quotes.conversations(frame).collect()}
    want = {i: None if i % 10 == 0 else i - 1 for i, *_ in rows[:120]} | {1000: 391, 1001: 201}
    assert parent == want


def test_licences_are_read_and_inherited(spark):
    rows = [(1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/x.txt", "nothing"), (3, "a/b/c/COPYING", "Licensed under the "
            "Apache License, Version 2.0"), (4, "a/b/c/d/y.txt", None), (5, "z.txt", "text"), (6, None, "All rights reserved."),
            (7, "a/q.txt", "This line talks about a licence at length, but it is not a notice of any kind at all")]
    frame = spark.createDataFrame(rows, "file_id bigint, path string, text string")
    found = {r.file_id: (r.licence, r.origin) for r in licences.scan_licences(frame).collect()}
    assert found == {1: ("MIT", "notice"), 2: ("MIT", "a"), 3: ("Apache-2.0", "notice"), 4: ("Apache-2.0", "a/b/c"), 5: (None, None),
                     6: ("All-Rights-Reserved", "notice"), 7: ("MIT", "a")}
    assert licences.scan_licences(frame.limit(0)).count() == 0


def test_licence_variants_are_told_apart(spark):
    full = dict(licences.templates()[-12:])
    gnu = licences.GNU_HEADER.format(name="GNU General Public License", version="2")
    # Made-up copyright holders.
    cases = [("MIT", "MIT License"), ("GPL-2.0", "GNU General Public License, version 2"), ("CC-BY-SA-4.0", "CC BY-SA 4.0"),
             ("All-Rights-Reserved", "Copyright 2021 Example Corp. All rights reserved."), ("LGPL-3.0", "// SPDX-License-Identifier: LGPL-3.0-only"),
             ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."), ("ISC", "License: ISC"),
             ("GPL-2.0", "# parser.py - reads things\n# Copyright (C) 2020 A. Nobody\n#\n# " + "\n# ".join(re.findall(".{1,70}(?: |$)", gnu)) + "\n\ncode"),
             ("BSD-2-Clause", "Copyright (c) 2019, Example Corp.\n" + full["BSD-2-Clause"].split("\n", 2)[2]), ("BSD-3-Clause", full["BSD-3-Clause"]),
             *[(n, full[n].replace("\n", "\n   ")) for n in ("AGPL-3.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "Apache-2.0", "ISC")]]
    rows = [(n, f"{n}/{'LICENSE' if text.count(chr(10)) > 15 else 'x.py'}", text) for n, (_, text) in enumerate(cases)]
    rows += [(100 + n, f"{n}/y.txt", " ".join(words(n, 40)) + " of the 2 or 3") for n in range(50)]
    frame = spark.createDataFrame(rows, "file_id bigint, path string, text string")
    found = {r.file_id: r.licence for r in licences.scan_licences(frame).collect()}
    assert [found[n] for n in range(len(cases))] == [licence for licence, _ in cases]
    assert all(any(h in text.lower() for h in licences.HINTS) for _, text in licences.templates())


def test_a_licence_does_not_depend_on_the_number_of_files(spark):
    texts = ["This article is licensed under CC BY 4.0."] + [f"this article is number {n}" for n in range(19)]
    cosines = []
    for copies in (5, 500):
        rows = [(n * 20 + k, f"{n}/{k}.txt", t) for n in range(copies) for k, t in enumerate(texts)]
        found = licences.scan_licences(spark.createDataFrame(rows, "file_id bigint, path string, text string"))
        cosines.append(found.where("file_id = 0 and licence = 'CC-BY-4.0'").first().cosine)
    assert abs(cosines[0] - cosines[1]) < 0.02


def test_pipeline_keeps_columns_and_clean_documents(spark, small_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{small_dir}/documents.parquet").withColumn("n_words", F.lit("mine"))
    odd = docs.limit(3).withColumns({"doc_id": F.col("doc_id") + 10**9, "text": F.lit(None).cast("string"), "lang": F.lit(None).cast("string")})
    held, counts = docs.union(odd), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, held, small_dir).cache()
        assert after.columns == docs.columns
        assert after.where("n_words = 'mine'").count() == after.count() <= held.count()
        counts.append(after.count())
        held = after
    assert counts[-1] > 0.6 * docs.count()
    assert corpus_pipeline.encode_pieces(spark, held, small_dir).where("exact").count() == counts[-1]


def test_long_runs_of_one_character_are_searched_quickly(vocabulary):
    start = time.process_time()
    found = pieces.n_best(b"-" * 10_000, vocabulary, 3)
    assert len(found) == 3 and found[0][0] >= found[1][0] >= found[2][0]
    assert time.process_time() - start < 5


def test_words_are_cut_into_runs_without_changing_their_pieces(vocabulary, monkeypatch):
    words = [b" " + w for w in ("the quick brown fox jumps over ünïcödé and " + "-" * 300 + " ▁ end").encode().split(b" ")]
    data, offsets = np.frombuffer(b"".join(words), np.uint8), np.cumsum([0, *map(len, words)])
    whole = pieces.best_pieces(data, offsets, vocabulary)
    for size in (1, 7, 64, 1 << 20):
        monkeypatch.setattr(pieces, "_LATTICE_BYTES", size)
        assert all(np.array_equal(a, b) for a, b in zip(pieces.best_in_runs(data, offsets, vocabulary), whole))
