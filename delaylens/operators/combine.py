"""Schema alignment, tagging, unions, block stacking and the lookup join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def common_columns(order_from: DataFrame, *others: DataFrame) -> list[str]:
    """Names present in every frame, in ``order_from``'s order (case-sensitive)."""
    shared = [set(o.columns) for o in others]
    return [c for c in order_from.columns if all(c in s for s in shared)]


def source_tag(df: DataFrame, value: str, name: str = "service_type") -> DataFrame:
    """Add a constant tag column as the last column."""
    return df.withColumn(name, F.lit(value))


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Bag union by column name; duplicates stay."""
    return reduce(DataFrame.unionByName, frames)


def align_and_tag(tagged: list[tuple[DataFrame, str]], order_from: DataFrame,
                  tag_name: str = "service_type") -> DataFrame:
    """Project each frame onto the shared columns, tag it, and union them all."""
    cols = common_columns(order_from, *[df for df, _ in tagged])
    return union_all([source_tag(df.select(*cols), tag, tag_name) for df, tag in tagged])


def stack_column_blocks(df: DataFrame, blocks: list[list[str]], names: list[str]) -> DataFrame:
    """Turn side-by-side column blocks into one long table, in a single scan.

    Each row yields one output row per block; block ``i``'s columns are
    renamed to ``names``.
    """
    structs = [F.struct(*[F.col(c).alias(n) for c, n in zip(block, names)]) for block in blocks]
    return df.select(F.inline(F.array(*structs)))


def lookup_join(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                how: str = "inner", drop_fact_key: bool = True) -> DataFrame:
    """Equi-join a fact table to a code dimension, exact key match.

    Unknown and NULL keys vanish in an inner join and a key listed twice in
    the dimension multiplies its fact rows.  No join strategy is forced: the
    optimizer broadcasts the dimension when its estimated size is under the
    broadcast threshold and falls back to a shuffle join otherwise, and
    adaptive execution re-checks that choice with runtime sizes.
    """
    joined = fact.join(dim, fact[fact_key] == dim[dim_key], how)
    return joined.drop(fact[fact_key]) if drop_fact_key else joined
