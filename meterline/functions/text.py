"""Text keys that need Unicode rules Spark's built-ins do not offer."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _fold(names: pd.Series) -> pd.Series:
    return names.str.strip().str.casefold()


def folded_key(c: Column | str) -> Column:
    """The text with surrounding white space removed and Unicode case
    folding applied (``'Straße'`` and ``'STRASSE '`` give ``'strasse'``).

    Spark's ``lower`` does not fold (it keeps ``ß``), so this runs as an
    Arrow-batched pandas function; use it on lookup-sized columns.
    """
    return _fold(F.col(c) if isinstance(c, str) else c)
