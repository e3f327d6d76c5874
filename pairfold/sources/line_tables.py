"""Restore text files archived as a table of `file_name`, `line_no` and `line_text`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def restore_csv_files(
    lines_df: DataFrame, path: str, lines_per_file: int = 250_000
) -> str:
    """Write the archived lines as CSV files under `path` and return that path.

    Large files are split into chunks, each with the header, to spread the write across tasks.
    """
    chunk_id = F.floor((F.col("line_no") - 1) / lines_per_file).alias("piece")
    chunked_df = lines_df.select("file_name", chunk_id, "line_no", "line_text")
    headerless_chunks_df = (
        chunked_df.where(F.col("piece") > 0).select("file_name", "piece").distinct()
    )
    headers_df = lines_df.where(F.col("line_no") == 1).hint("merge")
    chunk_headers_df = headerless_chunks_df.join(headers_df, "file_name")
    (
        chunked_df.unionByName(chunk_headers_df)
        .repartition("file_name", "piece")
        .sortWithinPartitions("file_name", "piece", "line_no")
        .drop("line_no")
        .write.partitionBy("file_name", "piece")
        .option("maxRecordsPerFile", 0)
        .text(path)
    )
    return path
