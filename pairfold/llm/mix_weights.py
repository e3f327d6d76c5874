"""Target weights for mixing sources, either set explicitly or derived from source sizes."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from fractions import Fraction
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairfold.functions.columns import column, literal_array
from pairfold.llm.pfair import WIDE_INTEGER, WIDE_LIMIT
from pairfold.runtime.workspace import SizedFrame, materialize

# Maps each source to its weight. The None key covers null and all unlisted sources.
Weights = Mapping[str | None, float | Fraction]

BLOCK_SIZE = 4


class WeightTable(Mapping[str | None, int]):
    """DataFrame-backed integer weights for any number of sources.

    `table` has `name` and `weight` columns, and is collected only when read as a mapping.
    """

    def __init__(self, table: SizedFrame):
        self.table = table

    @cached_property
    def _collected(self) -> dict[str | None, int]:
        return dict(self.table.frame.collect())

    def __getitem__(self, name: str | None) -> int:
        return self._collected[name]

    def __iter__(self) -> Iterator[str | None]:
        return iter(self._collected)

    def __len__(self) -> int:
        return self.table.n_rows


class BlockCounts(WeightTable):
    """Weights that are also quotas: a mix takes exactly that many blocks from each source."""


def to_integer_weights(weights: Weights) -> dict[str | None, int]:
    """Scale the weights to the smallest integers with exactly the same ratios.

    Floats are parsed from their decimal representation, so 0.45 is exactly 45/100.
    """
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    exact_weights = [Fraction(str(weight)) for weight in weights.values()]
    scale = math.lcm(*(weight.denominator for weight in exact_weights))
    scaled = [int(weight * scale) for weight in exact_weights]
    divisor = math.gcd(*scaled) or 1
    if sum(scaled) // divisor >= WIDE_LIMIT:
        raise ValueError(
            "the weights have too many digits to be scheduled exactly; round them"
        )
    return {name: weight // divisor for name, weight in zip(weights, scaled)}


def weights_to_dataframe(spark: SparkSession, weights: Weights) -> DataFrame:
    """Convert weights to a DataFrame with `name` and integer `weight` columns."""
    if isinstance(weights, WeightTable):
        return weights.table.frame.withColumn(
            "weight", F.col("weight").cast(WIDE_INTEGER)
        )
    entries = (
        {"name": name, "weight": n} for name, n in to_integer_weights(weights).items()
    )
    entries_array = literal_array(
        entries, f"struct<name string, weight {WIDE_INTEGER}>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(entries_array))


def size_in_units(size: str | None) -> Column:
    """Return the units a row counts towards its source's share: its `size`, and at least 1."""
    one = F.lit(1).cast("bigint")
    return F.greatest(column(size).try_cast("bigint"), one) if size else one


def _source_sizes(docs: DataFrame, source: str, size: str | None) -> SizedFrame:
    rows = docs.select(
        column(source).cast("string").alias("name"), size_in_units(size).alias("units")
    )
    return materialize(rows.groupBy("name").agg(F.sum("units").alias("count")))


def capped_weights(
    docs: DataFrame,
    cap: float = 1.0,
    block_size: int = BLOCK_SIZE,
    source: str = "source",
    size: str | None = None,
) -> BlockCounts:
    """Compute quotas that take each source in full, up to `cap` times an equal share.

    A source's weight is its exact block count after capping, and null is a separate source. When
    computing the equal share only, null and all sources smaller than a block count as one source.
    An empty input yields no weights. `block_size` and `size` must match those of the mix.
    """
    if not cap >= 0:
        raise ValueError("cap must not be negative")
    sizes = _source_sizes(docs, source, size)
    count = F.col("count")
    has_share = F.col("name").isNotNull() & (count >= block_size)
    total, n_shares = sizes.frame.agg(F.sum(count), F.count_if(has_share)).first()
    max_units = cap * (total or 0) / max(n_shares + (n_shares < sizes.n_rows), 1)
    weight = F.ceil(F.least(count, F.lit(max_units)) / block_size)
    return BlockCounts(sizes.derive(sizes.frame.select("name", weight.alias("weight"))))


def tempered_weights(
    docs: DataFrame,
    exponent: float = 0.5,
    source: str = "source",
    size: str | None = None,
) -> WeightTable:
    """Compute temperature-scaled weights: each source's size raised to `exponent`, rounded up.

    An exponent of 1 keeps the original proportions, and 0 gives uniform weights. Null is a separate
    source, and an empty input yields no weights.
    """
    if not 0 <= exponent <= 1:
        raise ValueError("exponent must lie between 0 and 1")
    sizes = _source_sizes(docs, source, size)
    weight = F.ceil(F.pow("count", F.lit(exponent)))
    return WeightTable(sizes.derive(sizes.frame.select("name", weight.alias("weight"))))
