"""CSV reports meant to be opened in a spreadsheet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Standard CSV: escape quotes by doubling them, and preserve leading and trailing whitespace.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Write `df` as CSV files to a new directory."""
    df.write.csv(path, header=header, **CSV_DIALECT)


def write_term_lists(term_lists: DataFrame, output_dir: str) -> None:
    """Write CSVs partitioned by `dict_name` to a new directory, as `read_term_lists` expects."""
    output_df = term_lists.withColumn("dict_name", F.concat("dict_name", F.lit(".csv")))
    output_df.write.partitionBy("dict_name").csv(output_dir, header=True, **CSV_DIALECT)


def write_evaluation(
    label_slots: DataFrame, scores: DataFrame, output_dir: str
) -> None:
    """Write `comparison` (no header, keyed by DATASET.COLUMN) and `scores` under `output_dir`."""
    column_id = F.concat_ws(".", "dataset", "column_name")
    comparison = label_slots.select(
        column_id, "true1", "true2", "predicted1", "predicted2"
    )
    write_csv(comparison, f"{output_dir}/comparison", header=False)
    write_csv(scores, f"{output_dir}/scores")
