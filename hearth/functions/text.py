"""Label forms: Unicode NFC and the canonical spelling of a category label.

Spark has no built-in Unicode normalization, so NFC runs in a vectorised
pandas UDF.  Callers apply it to distinct labels, not to every row.  The UDF
bodies are built inside factories so that they travel to executors by value
and need no installed copy of this package there.
"""

from __future__ import annotations


import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _nfc_udf():
    import unicodedata as ud

    def nfc_labels(labels: pd.Series) -> pd.Series:
        return labels.map(lambda s: ud.normalize("NFC", s), na_action="ignore")

    return F.pandas_udf(nfc_labels, T.StringType())


def _canonical_udf():
    import unicodedata as ud

    def canonical_labels(labels: pd.Series) -> pd.Series:
        return labels.map(lambda s: ud.normalize("NFC", s).strip().lower(), na_action="ignore")

    return F.pandas_udf(canonical_labels, T.StringType())


# Unicode NFC form of each label.
nfc = _nfc_udf()
# NFC form, outer white space trimmed, lower-cased.
canonical_label = _canonical_udf()