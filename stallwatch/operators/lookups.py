"""Filter or replace rows by key using null-safe joins. `keys` is a DataFrame containing only the key columns.

If `keys` is materialized, Spark knows its size and broadcasts it when small; otherwise both sides are shuffled.
"""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def semi_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose key is in `keys`."""
    return _join_on_keys(df, keys, "semi")


def anti_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose key is not in `keys`."""
    return _join_on_keys(df, keys, "anti")


def replace_rows_by_key(
    existing: DataFrame, keys: DataFrame, replacements: DataFrame
) -> DataFrame:
    """Return `existing` with the rows matching `keys` removed and `replacements` appended."""
    return anti_join_keys(existing, keys).unionByName(replacements)


def _join_on_keys(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    aliased_keys = keys.toDF(*(f"_listed_{name}" for name in keys.columns))
    join_condition = reduce(
        and_, (col(name).eqNullSafe(col(f"_listed_{name}")) for name in keys.columns)
    )
    return df.join(aliased_keys, join_condition, how)
