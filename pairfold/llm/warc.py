"""Write web pages to sharded WARC files and read them back. Output is byte-deterministic."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairfold.functions.columns import column
from pairfold.llm.frames import document_key, text_of
from pairfold.llm.ranges import Ranges
from pairfold.llm.shards import (
    MAX_FILE_BYTES,
    ShardedDataset,
    open_file,
    split_into_files,
    write_file_atomically,
)
from pairfold.llm.skew import salted_join
from pairfold.llm.tasks import Batches, Record, map_partitions, records
from pairfold.llm.warc_records import (
    Capture,
    build_info_record,
    build_page_record,
    read_pages,
)
from pairfold.runtime.workspace import materialize_as_table

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

_INFO_RECORD_BYTES = 400
_PAGE_FIELDS = (
    "page_id bigint, url string, record_type string, record_id string, refers_to bigint, "
    "refers_to_record string, payload_bytes bigint, payload_digest string, payload binary, "
    "file string"
)


@dataclass(frozen=True)
class _WarcWriter:
    date: str
    max_file_bytes: int

    def __call__(self, folder_uri: str, batches: Batches) -> Iterator[Record]:
        available_bytes = self.max_file_bytes - _INFO_RECORD_BYTES
        for file_name, members in split_into_files(
            self._members(batches), len, available_bytes, ".warc.gz"
        ):
            stats = {"n_records": 0}
            yield write_file_atomically(
                folder_uri, file_name, self._content(file_name, members, stats)
            ) | stats

    def _content(
        self, file_name: str, members: Iterator[bytes], stats: Record
    ) -> Iterator[bytes]:
        yield build_info_record(file_name, self.date)
        for member in members:
            stats["n_records"] += 1
            yield member

    def _members(self, batches: Batches) -> Iterator[bytes]:
        """Yield one gzip member per page.

        Pages with a duplicated payload directly follow a marker row identifying the `original`.
        """
        for key, rows in groupby(records(batches), itemgetter("key")):
            original, copy_index = None, 0
            for row in rows:
                if row["original"]:
                    original = Capture(row["original"]["id"], row["original"]["url"])
                    continue
                capture = Capture(key["id"], row["url"], copy_index)
                copy_index = copy_index + 1
                refers_to = None if capture == original else original
                yield build_page_record(capture, row["payload"], self.date, refers_to)


def _find_original_pages(index_df: DataFrame) -> DataFrame:
    """Map each `key` with a duplicated payload to the `original` page for that payload."""
    pages_df = index_df.withColumn("content", F.col("key.content"))
    original = F.min(F.struct("key.unnamed", "key.id", "url")).alias("original")
    duplicates_df = (
        pages_df.groupBy("content")
        .agg(original, F.count("*").alias("n"))
        .where("n > 1")
    )
    return salted_join(pages_df, duplicates_df, "content").select("key", "original")


def write_warc(
    pages_df: DataFrame,
    path: str,
    captured_at: datetime = EPOCH,
    min_revisit_bytes: int = 0,
    n_ranges: int | None = None,
    max_file_bytes: int = MAX_FILE_BYTES,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Write one record per page, sorted by the integer `page_id`, and return the manifest.

    Pages are range-partitioned into `n_ranges` ranges, by default one per shuffle partition. Each
    range rolls over to a new file when the next compressed record would exceed `max_file_bytes`.
    Headers, record ids and digests are derived from the page and `captured_at`, so the output is
    independent of wall-clock time and input partitioning. Payloads are shuffled once.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id (then
    URL) is written as a response and the rest as revisits of it, even if they share its id. Null
    html becomes an empty payload. Null ids sort last. A null or empty URL reads back as null, and
    spaces and control characters in a URL are percent-encoded. An oversized record gets its own
    file, and an empty table produces no files. Other columns are ignored.
    """
    if captured_at.tzinfo is None:
        raise ValueError("captured_at needs a time zone")
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = text_of(html).cast("binary")
    key = F.col("key")
    keyed_df = pages_df.select(
        document_key(column(page_id).cast("bigint"), F.sha2(payload, 256)).alias("key"),
        text_of(url).alias("url"),
        payload.alias("payload"),
    )
    index_df = materialize_as_table(
        keyed_df.select("key", "url", F.length("payload").alias("size"))
    ).frame
    originals_df = _find_original_pages(
        index_df.where(F.col("size") >= min_revisit_bytes)
    )
    combined_df = keyed_df.unionByName(originals_df, allowMissingColumns=True)
    sorted_df = Ranges.of(index_df, key, n_ranges).sort(
        combined_df, key, F.asc_nulls_first("url")
    )
    writer = _WarcWriter(date, max_file_bytes)
    return ShardedDataset.write(
        sorted_df, path, writer, "n_records bigint", {"date": date}
    ).manifest


def _read(folder_uri: str, batches: Batches) -> Iterator[Record]:
    for entry in records(batches):
        with open_file(folder_uri, entry["file"]) as file:
            if file.size() != entry["n_bytes"]:
                raise ValueError(
                    f"{entry['file']} is damaged: the manifest has another size"
                )
            yield from read_pages(file, entry["file"])


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset committed by `write_warc`, with one row per record and one task per file.

    `payload_bytes` and `payload_digest` (base32 SHA-1) describe the full payload. A revisit has a
    null `payload` and references its response in `refers_to` and `refers_to_record`. Corrupt files
    fail the job.
    """
    dataset = ShardedDataset.open(spark, path)
    files_df = dataset.manifest.select("file", "n_bytes")
    partitioned_df = files_df.repartitionByRange(max(dataset.n_files, 1), "file")
    return map_partitions(partitioned_df, partial(_read, dataset.uri), _PAGE_FIELDS)
