"""Text normalization helpers.

Spark SQL has no Unicode normalization function, so NFC and name folding are
small vectorized pandas UDFs; everything else (case, white space) stays in
built-in expressions.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's UDF code with each task, so Python workers need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Characters treated as an apostrophe when folding names: apostrophe, grave
# accent, acute accent, left and right single quotation marks, single high-
# reversed-9 quotation mark, prime, modifier letter apostrophe, modifier
# letter turned comma, fullwidth apostrophe.
APOSTROPHES = "'`´‘’‛′ʼʻ＇"

# Runs of white space, including no-break and other Unicode space separators.
WHITESPACE_RUN = r"[\s\p{Z}]+"


def _nfc(s: str | None) -> str | None:
    return None if s is None else unicodedata.normalize("NFC", s)


@F.pandas_udf(T.StringType())
def nfc(texts: pd.Series) -> pd.Series:
    """Unicode NFC form of each text (NULL stays NULL)."""
    return texts.map(_nfc, na_action="ignore")


def fold_name_py(s: str | None) -> str | None:
    """Fold a name for loose matching: NFKD without combining marks, lower case, one apostrophe."""
    if s is None:
        return None
    for a in APOSTROPHES:
        s = s.replace(a, "'")
    decomposed = unicodedata.normalize("NFKD", s)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return stripped.lower()


@F.pandas_udf(T.StringType())
def fold_name(names: pd.Series) -> pd.Series:
    """Vectorized :func:`fold_name_py`."""
    return names.map(fold_name_py, na_action="ignore")


def normalized_body(text: str | Column) -> Column:
    """NFC, lower case, every white-space run as one blank, trimmed."""
    col = F.col(text) if isinstance(text, str) else text
    return F.trim(F.regexp_replace(F.lower(nfc(col)), WHITESPACE_RUN, " "))


# Letters whose lower case still differs from that of the capital they share with another letter:
# final sigma, long s, dotless i, micro sign, the Greek symbols for beta, theta, phi, pi, kappa, rho and
# epsilon, long s with dot, and iota written below.
FOLDED_LETTERS = "ςſıµϐϑϕϖϰϱϵẛι", "σsiμβθφπκρεṡι"


def fold_case(text: Column) -> Column:
    """``text`` with equal letters where a case-insensitive expression sees equal letters."""
    return F.translate(F.lower(F.translate(text, "İ", "i")), *FOLDED_LETTERS)
