"""CSV tables with a header row, whose values round-trip losslessly.

Null is written as an empty cell and the empty string as a pair of quotes, so no string is reserved as a
null marker. (In a single-column sheet, a null would be a blank line and is omitted.) A large sheet spans
several files, each with a header; the file names determine the row order.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.types import StructType

from stallwatch.sources.tables import Table

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXXXX]",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


class Sheet(Table):
    """A table stored as CSV. Replacing it leaves no stale rows from the previous version."""

    def _save(self, df: DataFrame, path: str) -> None:
        df.write.options(**CSV_OPTIONS, lineSep="\n").csv(path)

    def _load(self, paths: list[str], schema: StructType) -> DataFrame:
        return _csv_reader(self.spark).option("lineSep", "\n").schema(schema).csv(paths)


def read_exported_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read a spreadsheet's CSV export as string columns named by its header, plus `row_no`.

    `row_no` follows line order unless the file already has a column of that name.
    """
    df = _csv_reader(spark).csv(path)
    row_no = (
        col("row_no").try_cast("bigint")
        if "row_no" in df.columns
        else monotonically_increasing_id()
    )
    return df.withColumn("row_no", row_no)


def _csv_reader(spark: SparkSession):
    # Spark reads both empty cells and strings equal to nullValue (default "") as null, so use a random sentinel.
    return spark.read.options(**CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex)
