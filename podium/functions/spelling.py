"""Keys under which different spellings of one name meet."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def spelling_key(name: Column) -> Column:
    """The name in lower case and composed Unicode form, with single blanks between words and none around.

    Accents, brackets and the order of words still tell names apart.
    """
    def composed(names: pd.Series) -> pd.Series:
        return names.map(lambda x: unicodedata.normalize("NFC", unicodedata.normalize("NFC", x).lower()), na_action="ignore")

    blanks = F.regexp_replace(name, r"(?U)\s+", " ")
    return F.pandas_udf(composed, "string")(F.trim(blanks))
