"""Read and write lossless CSV files partitioned by fold. The fold is stored only in the path.

Strings keep leading and trailing spaces, quotes, backslashes and line breaks, and timestamps keep
microsecond precision. All missing values are written as empty fields, so NaN reads back as null.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Sequence

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pairfold.functions.columns import quoted, select_named, without_nan
from pairfold.functions.packing import is_numeric
from pairfold.roles import FOLD

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}

# A sentinel `nullValue` lets Spark distinguish a quoted empty field from an unquoted one.
_READ_OPTIONS = {"lineSep": "\n", "nullValue": "\x00null"}

# The default gzip level is several times slower and compresses only slightly better.
GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "THREE"}
# Hadoop's Zstandard codec needs a library that Spark lacks, and Airlift's compresses much worse
# after a file's first few megabytes. Parquet's codec ships with Spark and suits any file size.
ZSTANDARD_OPTIONS = {"compression": "org.apache.parquet.hadoop.codec.ZstandardCodec"}


def fold_csv_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a CSV writer that partitions by `fold`, preserving row order within each task."""
    writer = without_nan(rows).write.partitionBy(FOLD).format("csv")
    return writer.options(**_DIALECT, **_WRITE_OPTIONS)


def can_write_unquoted(schema: StructType) -> bool:
    """Return whether `record_writer` supports the schema: all numeric, with a one-line header."""
    return all(
        is_numeric(field.dataType) and field.name.isprintable() for field in schema
    )


def record_writer(
    rows: DataFrame, record: Column, names: Sequence[str]
) -> DataFrameWriter:
    """Return a writer for pre-serialized CSV records, with `names` as the header.

    Spark writes them as a single unquoted column whose name is the header line.
    """
    header = io.StringIO()
    csv.writer(header, lineterminator="").writerow(names)
    writer = fold_csv_writer(rows.select(FOLD, record.alias(header.getvalue())))
    return writer.options(sep="\x01", quote="", escape="", escapeQuotes=False)


def write_fold_csv(
    rows: DataFrame, path: str, max_rows_per_file: int = 1_000_000
) -> None:
    """Write rows to `path/fold=<n>/`, partitioned by `fold`, without a shuffle.

    Empty strings are written as nulls. File size is capped because a multiline CSV file is not
    splittable and must be read by a single task.
    """
    fold_csv_writer(rows).save(path, emptyValue="", maxRecordsPerFile=max_rows_per_file)


def _build_parse_options(schema: StructType) -> dict[str, object]:
    options = {
        "multiLine": True,
        "enforceSchema": False,
        "maxColumns": len(schema) + 20_480,
    }
    return _DIALECT | options


def _csv_reader(spark: SparkSession, schema: StructType) -> DataFrameReader:
    return spark.read.schema(schema).options(**_build_parse_options(schema))


def read_fold_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all `fold=<n>` partitions under `path` as one DataFrame; `schema` must include `fold`.

    Filtering on `fold` enables partition pruning.
    """
    return select_named(
        _csv_reader(spark, schema).options(**_READ_OPTIONS).csv(path), schema.names
    )


def parse_record(record: Column, schema: StructType) -> Column:
    """Parse a CSV record into a struct, with the same values that `read_fold_csv` would return."""
    options = {
        name: str(value)
        for name, value in (_build_parse_options(schema) | _READ_OPTIONS).items()
    }
    schema_ddl = ", ".join(
        f"{quoted(f.name)} {f.dataType.simpleString()}" for f in schema
    )
    return F.from_csv(record, schema_ddl, options)


def read_numbered_csv(
    spark: SparkSession, pattern: str, schema: StructType
) -> DataFrame:
    """Read externally written CSV files, one per fold, such as `out/meta_p*.csv`.

    The last number in a file's name is its `fold`; `schema` describes the columns in the files.
    """
    fold_number = F.regexp_extract("_metadata.file_name", r"([0-9]+)[^0-9]*$", 1)
    return (
        _csv_reader(spark, schema)
        .csv(pattern)
        .withColumn(FOLD, fold_number.cast("int"))
    )
