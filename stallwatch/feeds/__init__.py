"""Search interest, news and video feeds, built from polled responses that may overlap or arrive late."""

from pyspark.sql import Column
from pyspark.sql.functions import desc, desc_nulls_last


def newest_poll_first() -> list[Column]:
    """Return sort expressions for latest poll first. `poll_id` only breaks ties; rows without a poll sort last."""
    return [desc_nulls_last("polled_at"), desc("poll_id")]
