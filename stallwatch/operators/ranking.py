"""Top-N row selection per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, pmod, row_number, xxhash64

from stallwatch.functions import ColumnOrName

# Up to this threshold, Spark applies the per-key limit map-side, before the shuffle.
MAP_SIDE_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `limit` rows per key by `order_by`, with a 1-based rank in `rank_col`.

    Even for a skewed key, the task that ranks it receives at most `limit` rows from each upstream
    task. Spark ensures this for limits of up to 1,000 (a partial WindowGroupLimit in the plan); a
    larger limit is first applied to salted shards of the key. Null keys form a group.
    """

    def rank_and_limit(input_df: DataFrame, *partition_cols: ColumnOrName) -> DataFrame:
        ranked_df = input_df.withColumn(
            rank_col,
            row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by)),
        )
        return ranked_df.filter(col(rank_col) <= limit)

    conf = df.sparkSession.conf
    if limit > int(conf.get(MAP_SIDE_LIMIT_SETTING)):
        num_shards = int(conf.get("spark.sql.shuffle.partitions"))
        df = rank_and_limit(df, *keys, pmod(xxhash64(*df.columns), lit(num_shards)))
    return rank_and_limit(df, *keys)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key by `order_by`. Values from different rows are never mixed."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")
