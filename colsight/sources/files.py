"""Parse dataset and column names from file names."""

from pyspark.sql import DataFrame


def with_column_key(df: DataFrame) -> DataFrame:
    """Add uppercase `dataset` and `column_name` parsed from a `<dataset>.<column>[.ext]` file name.

    `column_name` is null if the file name has no dot.
    """
    return df.selectExpr(
        "*",
        "upper(split_part(file_name, '.', 1)) AS dataset",
        "IF(contains(file_name, '.'), upper(split_part(file_name, '.', 2)), NULL) AS column_name",
    )
