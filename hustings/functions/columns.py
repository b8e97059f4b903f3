"""Helpers for generating column names and accepting either a Column or a column name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name based on ``base_name``, unused in ``dfs`` (ignoring case)."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name += "_"
    return name
