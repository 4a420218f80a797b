"""Python UDF versions of two column expressions.

The built-in expressions in ``columns`` are the fast path and what the jobs
use by default.  These exist for callers who need Python logic: a
row-at-a-time UDF and an Arrow-batched pandas UDF with the same results.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from strata.functions.columns import PREMIUM_PRICE, TAX_RATE


def _label(price):
    if price is None:
        return None
    return "Premium" if price > PREMIUM_PRICE else "Standard"


price_label_udf = F.udf(_label, StringType())


@F.pandas_udf(DoubleType())
def with_tax_pandas(price: pd.Series) -> pd.Series:
    return price * TAX_RATE


@F.pandas_udf(StringType())
def price_label_pandas(price: pd.Series) -> pd.Series:
    out = pd.Series(["Standard"] * len(price), index=price.index, dtype=object)
    out[price > PREMIUM_PRICE] = "Premium"
    out[price.isna()] = None
    return out
