"""Small per-value text helpers that Spark has no built-in for."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def folded(text: str | None) -> str | None:
    """NFKC-normalized, stripped of surrounding white space, lower-cased."""
    if text is None:
        return None
    return unicodedata.normalize("NFKC", text).strip().lower()


@F.pandas_udf(T.StringType())
def nfkc_fold(texts: pd.Series) -> pd.Series:
    """Vectorized ``folded`` over an Arrow batch (Spark has no NFKC function)."""
    return texts.map(folded, na_action="ignore")
