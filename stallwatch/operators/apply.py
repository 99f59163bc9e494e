"""Apply a user-supplied Python function to a text column."""

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from stallwatch.functions.text import has_text


def apply_text_function(
    df: DataFrame,
    column: str,
    func: Callable[[str], Any],
    result_type: str,
    result_col: str = "result",
    tolerated: tuple[type[Exception], ...] = (),
) -> DataFrame:
    """Apply `func` to each text, adding its return value as `result_col` along with a `status` column.

    The status is 'missing' if the row has no text, 'tolerated' if the function raised one of the
    `tolerated` exceptions, and 'ok' otherwise. Any other exception fails the job. Texts are sent to
    Python in Arrow batches; the other columns stay in the JVM.
    """
    output_type = DataType.fromDDL(f"value {result_type}, status string")
    arrow_type = to_arrow_type(output_type)

    def apply_to_text(text: str | None) -> tuple[Any, str]:
        if text is None:
            return None, "missing"
        try:
            return func(text), "ok"
        except tolerated:
            return None, "tolerated"

    @arrow_udf(output_type)
    def apply_to_batch(texts: pa.Array) -> pa.Array:
        return pa.array([apply_to_text(text) for text in texts.to_pylist()], arrow_type)

    result = df.withColumn(
        "_outcome", apply_to_batch(when(has_text(column), col(column)))
    )
    return result.withColumns(
        {result_col: col("_outcome.value"), "status": col("_outcome.status")}
    ).drop("_outcome")
