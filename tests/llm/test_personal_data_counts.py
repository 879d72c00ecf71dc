"""The personal data query against a plain version of its patterns."""

from __future__ import annotations

import re
from hashlib import sha256

from arbor.llm import pii

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + n % 2) for n, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def valid(kind: str, found: str) -> bool:
    digits = re.sub("[^0-9]", "", found)
    return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in found.split(".")),
            "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]


def test_counts_and_digests_of_every_document(spark, small_dir):
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()}
    total = 0
    for row in pii.document_personal_data(spark, small_dir).collect():
        spans = [(m.start(), n, kind, m.end()) for n, (kind, p) in enumerate(PATTERNS.items())
                 for m in re.finditer(p, docs[row.doc_id]) if valid(kind, m[0])]
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(sum(s[2] == k for s in spans) for k in PATTERNS)
        written = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans))
        assert row.base_sha256 == sha256(written.encode()).hexdigest()
        total += len(spans)
    assert total > 5


def test_copied_passages_do_not_hide_a_name(spark):
    # Made-up addresses and names.
    rows = [(n, f"passage {'abcd'[n % 4] * 5} write to Quillon at q.tester@example.com") for n in range(200)]
    rows += [(1000 + n, f"nothing of that kind {n}") for n in range(2000)]
    found = pii.personal_data(spark.createDataFrame(rows, "doc_id bigint, text string")).where("doc_id < 200").collect()
    assert all(any(rows[r.doc_id][1][s.start:s.end] == "Quillon" for s in r.spans) for r in found)
