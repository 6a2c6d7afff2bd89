"""Operator text normalisation: collation folding and identity keys."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def collation_fold(col: str = "operator") -> Column:
    """The key a case-insensitive, pad-space collation sees.

    Trailing U+0020 spaces are dropped and the text is lower-cased; leading
    blanks, tabs and Unicode composition still count.
    """
    return F.lower(F.rtrim(F.col(col)))


def operator_identity(col: Column) -> Column:
    """Operator text without surrounding white space, in NFC form, case-folded.

    Spark has no Unicode normalisation function, so this runs as an
    Arrow-batched Pandas UDF; callers apply it to distinct operator texts
    only, never to every change.  The function is built here, not at module
    level, so executors receive it by value and need no copy of this package.
    """
    def identity(texts: pd.Series) -> pd.Series:
        import unicodedata

        def one(text):
            if text is None:
                return None
            return unicodedata.normalize("NFC", text.strip()).casefold()

        return texts.map(one)

    return F.pandas_udf(identity, T.StringType())(col)
