"""Station-name normalisation for finding spellings of one name.

Spark has no Unicode normalisation function, so this is a vectorised pandas
UDF; it is applied to distinct names only, after aggregation.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's functions to Python workers by value, so executors need
# only pandas, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _normalize(s: str | None) -> str | None:
    if s is None:
        return None
    return unicodedata.normalize("NFC", s).strip().lower()


@F.pandas_udf(T.StringType())
def normalize_name(names: pd.Series) -> pd.Series:
    """NFC form, surrounding white space removed, lower case."""
    return names.map(_normalize, na_action="ignore")
