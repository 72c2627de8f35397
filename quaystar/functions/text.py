"""Unicode normalisation of names. Spark has no NFC or full case folding built in, so
this is one small vectorised pandas UDF; callers apply it to distinct values only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normal_name(col: Column | str) -> Column:
    """NFC form, outer white space removed, then full Unicode case folding."""

    def normalise(names):
        import unicodedata

        return names.map(lambda s: unicodedata.normalize("NFC", s).strip().casefold(), na_action="ignore")

    udf = F.pandas_udf(normalise, T.StringType())
    return udf(F.col(col) if isinstance(col, str) else col)
