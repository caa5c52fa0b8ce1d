"""Text normalization as JVM-side column expressions."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Functions of this module run inside Python workers; ship them by value so executors need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# White space as Python's str.strip/str.split see it: Unicode white space plus the four
# information separators U+001C..U+001F.
_WS = r"[\s\x{1c}-\x{1f}]"
_EDGE_WS = rf"(?U)^{_WS}+|{_WS}+$"
_INNER_WS = rf"(?U){_WS}+"


def strip_ws(c: Column) -> Column:
    """Remove white space (Unicode, not only spaces) at both ends."""
    return F.regexp_replace(c, _EDGE_WS, "")


def normalize_text(c: Column) -> Column:
    """Lower case with white space stripped at both ends."""
    return F.lower(strip_ws(c))


def collapse_ws(c: Column) -> Column:
    """Trim both ends and turn every inner run of white space into one space."""
    return strip_ws(F.regexp_replace(c, _INNER_WS, " "))


def is_blank(c: Column) -> Column:
    """True for null or for text made only of white space."""
    return c.isNull() | (strip_ws(c) == "")


def strip_accents(c: Column) -> Column:
    """Canonical decomposition (NFD) with combining marks removed.

    Spark has no Unicode normalization expression, so this one step runs as an
    Arrow-batched pandas UDF over the column; everything around it stays in the JVM.
    """
    return _strip_accents_udf(c)


@F.pandas_udf(T.StringType())
def _strip_accents_udf(s: pd.Series) -> pd.Series:
    def one(v):
        if v is None:
            return None
        return "".join(ch for ch in unicodedata.normalize("NFD", v) if not unicodedata.category(ch).startswith("M"))

    return s.map(one, na_action="ignore")
