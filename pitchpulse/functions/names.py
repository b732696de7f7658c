"""Name normalisation that Spark SQL lacks: Unicode composition and decomposition.

Spark has no built-in Unicode normalisation, so these steps run as an
Arrow-batched pandas UDF: a vectorised call per batch, no per-row Python
round trip through the JVM.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _name_key(s: str | None) -> str | None:
    if s is None:
        return None
    return unicodedata.normalize("NFC", s).strip().lower()


def _name_keys(names: pd.Series) -> pd.Series:
    return names.map(_name_key, na_action="ignore")


def person_key(c: Column | str) -> Column:
    """NFC form, edge white space stripped, lower-cased (Python ``str`` semantics).

    Unlike :func:`pitchpulse.functions.keys.match_key`, NFC and NFD spellings of
    a name get the same key; accents still separate names.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.pandas_udf(_name_keys, T.StringType())(c)


def _strip_marks(names: pd.Series) -> pd.Series:
    decomposed = names.str.normalize("NFD")
    return decomposed.map(lambda s: "".join(c for c in s if not unicodedata.category(c).startswith("M")), na_action="ignore")


def without_marks(c: Column | str) -> Column:
    """NFD form less all combining marks, so that an accented letter equals the plain one."""
    c = F.col(c) if isinstance(c, str) else c
    return F.pandas_udf(_strip_marks, T.StringType())(c)
