"""Queries that run the corpus operators with production settings on `documents` and `pages`.

Each query takes a SparkSession and a data directory. Where DuckDB can reproduce the result, or its
leading columns, the reference SQL follows the query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairfold.llm import bpe, mixing, pieces, pii, secret_scan
from pairfold.llm.html_text import extract_main_text
from pairfold.llm.minhash import MinHash
from pairfold.llm.mix_weights import tempered_weights
from pairfold.llm.near_duplicates import near_duplicate_groups
from pairfold.llm.quality import evaluate_quality
from pairfold.llm.spans import span_report
from pairfold.llm.token_store import read_tokens, write_tokens
from pairfold.llm.warc import read_warc, write_warc
from pairfold.runtime.workspace import create_scratch_dir
from pairfold.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
RANK_FILE = "byte_bpe_50k.tiktoken"
PIECE_FILE = "piece_bpe_32k.model"
END_ID = 2


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids, read them back, and return their positions and checksums."""
    path = create_scratch_dir(spark)
    write_tokens(read_table(spark, data_dir, "documents"), path, TOKENIZER_FILE, END_ID)
    tokens_df = read_tokens(spark, path, as_bytes=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def fertility_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, tokenizer fertility and quality check results."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return evaluate_quality(docs_df).drop("text", "lang")


WORD_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(
            string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
        ) AS lines
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), triples AS (
    SELECT doc_id, place,
        word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS triple
    FROM places WINDOW text AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM triples WHERE triple IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeated)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC files, read them back, and return each record's metadata."""
    path = create_scratch_dir(spark)
    write_warc(read_table(spark, data_dir, "pages"), path)
    metadata_columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return read_warc(spark, path).select(*metadata_columns)


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS digest,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(list_transform(range(32), lambda i: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
        1 + ((('0x' || substr(digest, 1 + 5 * (i // 4), 5))::BIGINT >> (15 - 5 * (i % 4))) & 31)
    ]), '') AS payload_digest,
    if(page_id = first_id, 'response', 'revisit') AS record_type,
    nullif(first_id, page_id) AS refers_to
FROM payloads
"""


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans detected in each document."""
    spans_df = pii.find_pii(read_table(spark, data_dir, "documents"))
    return spans_df.select("doc_id", *span_report(F.col("spans"), pii.PATTERN_KINDS))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the likely credentials detected in each document."""
    spans_df = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    return spans_df.select(
        "doc_id", *span_report(F.col("spans"), secret_scan.PATTERN_KINDS)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages_df.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.8 over four-word shingles."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), MinHash(shingle_words=4)
    )


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 2, 2)), lambda i: array_to_string(words[i:i + 3], ' ')
    )) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM common
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common.n >= 80 * (a.n + b.n - common.n)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM texts
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n
"""


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule documents in a mix that weights each source by the square root of its character count.

    Exhausted sources are skipped, so every document gets a slot.
    """
    docs_df = read_table(spark, data_dir, "documents")
    mix_config = mixing.MixConfig(
        tempered_weights(docs_df, size="n_chars"), mixing.SKIP
    )
    return mixing.schedule_sources(docs_df.select("doc_id", "source"), mix_config).drop(
        "in_mix", "epoch"
    )


def bpe_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through BPE, and return digests of its ids and decoded bytes."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    token_ids = F.col("ids")
    return bpe.round_trip(docs_df, RANK_FILE).select(
        "doc_id",
        F.size(token_ids).cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(token_ids.cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through SentencePiece, and return digests of its ids and decoded text."""
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    token_ids = F.col("ids")
    return pieces.round_trip(docs_df, PIECE_FILE).select(
        "doc_id",
        F.size(token_ids).cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(token_ids.cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
