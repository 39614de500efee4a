"""Unicode canonical forms of key text, for spotting keys that split by spelling.

Spark has no NFC normalisation, so this is a vectorised pandas UDF; callers apply it
to distinct values only. The UDF body is built inside a function so that it is
shipped to the Python workers by value and needs no package installed there.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def canonical_text(texts: Column) -> Column:
    """NFC, outer white space trimmed, inner runs made one space, then lower case; null stays null."""

    def canonical(values):
        import unicodedata as ud

        return values.map(lambda t: None if t is None else " ".join(ud.normalize("NFC", t).split()).lower())

    return F.pandas_udf(canonical, T.StringType())(texts)
