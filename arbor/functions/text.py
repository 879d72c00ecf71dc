"""Text normalisation helpers for matching member names.

Spark SQL has no Unicode compatibility normalisation (NFKC) or full case
folding, so the name key is computed in a vectorised pandas UDF.  The UDF is
built by a factory from a nested function that imports what it needs itself,
so executors can run it without this package being installed there.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def name_key_text(name: str | None) -> str | None:
    """Spelling-insensitive form of a name: NFKC, case-folded, single spaces, trimmed."""
    if name is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", name).casefold().split())


def name_key_udf():
    """A pandas UDF computing ``name_key_text`` over a column of names."""

    def name_key(names):
        import unicodedata as ud

        def one(value):
            return " ".join(ud.normalize("NFKC", value).casefold().split())

        return names.map(one, na_action="ignore")

    return pandas_udf(name_key, T.StringType())
