"""Pipeline from raw documents to token ids: filter, deduplicate, mask, mix and encode.

Each stage takes a Spark session, the previous stage's output and the data directory. Every stage
except the last preserves its input columns, regardless of their names. All stages accept an empty
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairfold.llm import bpe, mixing
from pairfold.llm.frames import eager_shuffle_cleanup, text_of
from pairfold.llm.mix_weights import capped_weights
from pairfold.llm.near_duplicates import drop_near_duplicates
from pairfold.llm.pii import mask_pii
from pairfold.llm.quality import filter_by_quality
from pairfold.llm.queries import RANK_FILE
from pairfold.llm.secret_scan import SecretScanner
from pairfold.runtime.workspace import materialize_as_table
from pairfold.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short or repetitive, or that do not tokenise like prose.

    Documents with no language are evaluated based on their writing script.
    """
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (five-word shingles, similarity 0.8).

    Exact duplicate rows are reduced to one, and null ids sort last.
    """
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and credentials with type placeholders, and recompute `n_chars`.

    Null text stays null, and duplicate rows are masked identically.
    """
    return mask_pii(docs, secrets=SecretScanner()).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources, capping each at an equal share.

    Documents with no source are grouped as one source. Sources within the cap are kept in full.
    """
    return mixing.mix_sources(docs, mixing.MixConfig(capped_weights(docs)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `position` in the mix, its token `ids` and a round-trip check.

    Null text yields no tokens. Duplicate rows get distinct positions. Extra columns are dropped.
    """
    positioned_df = mixing.add_storage_position(
        docs.select("doc_id", "lang", "source", "text")
    )
    return bpe.round_trip(positioned_df, RANK_FILE).select(
        "doc_id",
        "lang",
        "source",
        "position",
        F.size("ids").cast("bigint").alias("n_tokens"),
        (F.col("decoded") == text_of("text").cast("binary")).alias("round_trips"),
        "ids",
    )


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("pii", mask_personal_data),
    ("mix", mix),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing each result to shared storage as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with eager_shuffle_cleanup(spark):
        for _, stage in STAGES:
            docs = materialize_as_table(stage(spark, docs, sf_dir)).frame
    return docs
