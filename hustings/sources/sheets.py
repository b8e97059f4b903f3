"""Reading and writing manually maintained sheets as spreadsheet-compatible CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

CATALOG_HEADER = ("No", "Name", "Search")
LABELLED_HEADER = ("row_ord", "text", "correct sentiment", "note")

# Quotes are escaped by doubling them, and leading and trailing whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# By default, the reader treats NUL as a second escape character and drops it next to a quote.
_CSV_READ_OPTIONS = {"multiLine": True, "charToEscapeQuoteEscaping": '"'}


def read_sheet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a sheet's leading columns by position, ignoring header names.

    Extra columns are ignored, and empty cells are null. Multiline support makes files
    unsplittable, so a large sheet should be a folder of files.
    """
    sheet = (
        spark.read.options(**_CSV_OPTIONS, **_CSV_READ_OPTIONS).schema(schema).csv(path)
    )
    return sheet.replace("", None)


def write_catalog_sheet(catalog: DataFrame, path: str) -> None:
    """Export the catalog to a new folder of CSV files."""
    _write(
        catalog.select("query_ord", "candidate", "query_text").toDF(*CATALOG_HEADER),
        path,
    )


def write_labelled_sheet(labelled_posts: DataFrame, path: str) -> None:
    """Export labelled posts to a new folder of CSV files, including ``note`` if present."""
    note = col("note") if "note" in labelled_posts.columns else lit(None).cast("string")
    _write(
        labelled_posts.select("row_ord", "text", "label", note).toDF(*LABELLED_HEADER),
        path,
    )


def _write(sheet: DataFrame, path: str) -> None:
    sheet.write.options(quoteAll=True, **_CSV_OPTIONS).csv(path)
