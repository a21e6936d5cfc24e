"""Skew-aware cogrouping of two DataFrames by cell, in tiles that each fit in one task."""

from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, explode, greatest, lit, sequence, xxhash64

from tallymeans.functions.randomness import DEFAULT_SEED, random_below
from tallymeans.llm.scratch import store_step
from tallymeans.operators.joins import lookup_join

TILE_KEYS = ("cell", "left_slice", "right_slice")


class JoinSide(NamedTuple):
    """One side of a tiled join on the ``cell`` column.

    ``identity`` is the row key, and ``share`` is the fraction of a tile's capacity each row uses.
    """

    rows: DataFrame
    identity: Column
    share: Column


def assign_tiles(left: JoinSide, right: JoinSide) -> tuple[DataFrame, DataFrame]:
    """Add ``TILE_KEYS`` columns so each left-right row pair in a cell shares exactly one tile.

    Most cells fit in one tile. An oversized side is salted into slices, and the cell's rows on the
    other side are replicated to each slice. Both sides are read twice, so materialize them first.
    """
    weights = left.rows.select("cell", left.share.alias("left")).unionByName(
        right.rows.select("cell", right.share.alias("right")), allowMissingColumns=True
    )
    slice_counts = weights.groupBy("cell").agg(
        *(ceil(F.sum(name)).alias(f"{name}_slices") for name in ("left", "right"))
    )
    skewed_cells = store_step(
        slice_counts.filter("left_slices > 1 OR right_slices > 1")
    )

    def salt_and_replicate(
        side: JoinSide, side_name: str, other_name: str
    ) -> DataFrame:
        df = side.rows.withColumn("identity", xxhash64(side.identity))
        side_slices, other_slices = (
            greatest(f"{name}_slices", lit(1)) for name in (side_name, other_name)
        )
        df = lookup_join(df, skewed_cells, "cell", "identity").select(
            *side.rows.columns,
            random_below(side_slices, DEFAULT_SEED, "identity").alias(
                f"{side_name}_slice"
            ),
            explode(sequence(lit(0), other_slices - 1)).alias(f"{other_name}_slice"),
        )
        # Both sides may come from the same table. Re-alias to avoid ambiguous self-join columns.
        return df.toDF(*df.columns)

    return salt_and_replicate(left, "left", "right"), salt_and_replicate(
        right, "right", "left"
    )


def map_tiles(
    left: JoinSide,
    right: JoinSide,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the cogrouped left and right rows of each tile. One side may be empty."""
    left_grouped, right_grouped = (
        df.groupBy(*TILE_KEYS) for df in assign_tiles(left, right)
    )
    return left_grouped.cogroup(right_grouped).applyInArrow(
        lambda lhs, rhs: func(lhs, rhs), schema
    )
