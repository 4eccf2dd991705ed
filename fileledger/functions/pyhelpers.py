"""The library's few per-row Python helpers, as vectorised pandas UDFs.

They cover what Spark's built-in functions cannot state: reading JSON members
in text order, and Unicode NFKC normalisation. This module is pickled by
value, so executors run the UDFs without the package being installed there.
"""

from __future__ import annotations

import json
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BODY_ID = T.StructType([
    T.StructField("id", T.StringType(), True),
    T.StructField("is_valid", T.BooleanType(), False),
])


class _Members(list):
    """The members of a JSON object in text order, as (name, value) pairs; a type
    of its own, so that JSON arrays are not taken for objects."""


def _reject_constant(name):
    raise ValueError(name)


def body_id(body: str | None) -> str | None:
    """The requested id of one request body: the last string among the members
    named ``id`` in any letter case, unless it is empty. A null member changes
    nothing, one of any other type makes the request invalid."""
    if body is None:
        return None
    try:
        pairs = json.loads(body, object_pairs_hook=_Members,
                           parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None
    if not isinstance(pairs, _Members):
        return None
    value = None
    for key, item in pairs:
        if key.lower() == "id" and item is not None:
            if not isinstance(item, str):
                return None
            value = item
    # Half of a surrogate pair is no character and has no UTF-8 form.
    return value.encode("utf-16", "surrogatepass").decode("utf-16", "replace") if value else None


def normalise_company_name(name: str | None) -> str | None:
    """NFKC, lower case, no commas or periods, single spaces, trimmed."""
    if name is None:
        return None
    text = unicodedata.normalize("NFKC", name).lower().replace(",", "").replace(".", "")
    return " ".join(text.split())


@F.pandas_udf(BODY_ID)
def parse_bodies(bodies: pd.Series) -> pd.DataFrame:
    ids = [body_id(b) for b in bodies]
    return pd.DataFrame({"id": ids, "is_valid": [i is not None for i in ids]})


@F.pandas_udf(T.StringType())
def company_name_key(names: pd.Series) -> pd.Series:
    return names.map(normalise_company_name)
