"""Connected components within groups of any size, without materializing all candidate pairs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from cinelake.llm.arrays import segment_sums
from cinelake.llm.batches import Columns, map_batches, rebatch_by_group
from cinelake.llm.components import connected_components
from cinelake.operators.joins import broadcast_if_small
from cinelake.sources.storage import stage


@dataclass(frozen=True)
class Tiles:
    """A batch of tiles, where tile ``i`` compares rows ``starts[i]:middles[i]`` with rows ``middles[i]:ends[i]``.

    If the second range is empty, the rows in the first range are compared with each other.
    """

    rows: pa.RecordBatch
    starts: np.ndarray
    middles: np.ndarray
    ends: np.ndarray

    def partners(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and count of the subsequent rows that each row is compared with."""
        row_indices = np.arange(self.rows.num_rows)
        middle, end = (
            np.repeat(boundary, self.ends - self.starts)
            for boundary in (self.middles, self.ends)
        )
        first = np.where(
            middle == end, row_indices + 1, np.where(row_indices < middle, middle, end)
        )
        return first, end - first


# Labels each row of the tiles with the smallest row index in its connected component.
TileLabeller = Callable[[Tiles], np.ndarray]


def _spanning_edges(tiled_df: DataFrame, labeller: TileLabeller) -> DataFrame:
    """Compare the rows of each ``tile`` across its two ``side``s, and return at most one edge per row."""

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for rows, offsets in rebatch_by_group(batches, "tile"):
            middles = offsets[1:] - segment_sums(rows["side"].to_numpy(), offsets)
            nodes = rows["node"].to_numpy()
            roots = nodes[labeller(Tiles(rows, offsets[:-1], middles, offsets[1:]))]
            yield nodes[nodes != roots], roots[nodes != roots]

    return map_batches(
        tiled_df.repartition("tile").sortWithinPartitions("tile", "side"),
        emit_edges,
        "node long, other long",
    )


def _block_id(n_blocks_column: str, seed: int = 0) -> Column:
    return pmod(xxhash64("node", "group", lit(seed)), col(n_blocks_column))


def _within_block_tiles(
    entries: DataFrame, large_groups: DataFrame, payload_columns: list[str]
) -> DataFrame:
    """Assign one tile per small group. Split large groups into blocks with two hash seeds, so the blocks overlap."""
    block_tiles = [
        xxhash64("group", lit(seed), _block_id("n_blocks", seed)) for seed in (0, 1)
    ]
    tiles = when(col("n_blocks").isNull(), array("group")).otherwise(
        array(*block_tiles)
    )
    return entries.join(large_groups, "group", "left").select(
        *payload_columns, lit(0).alias("side"), explode(tiles).alias("tile")
    )


def _core_components(large_entries: DataFrame, block_weight: int) -> DataFrame:
    """Return the core (heaviest) component and the core and non-core block counts of each multi-component group."""
    weights = large_entries.groupBy("group", "component").agg(
        F.sum("weight").alias("weight")
    )
    cores = weights.groupBy("group").agg(
        max_by("component", "weight").alias("core"),
        ceil(F.max("weight") / block_weight).alias("core_blocks"),
        ceil((F.sum("weight") - F.max("weight")) / block_weight).alias("stray_blocks"),
    )
    return cores.filter("stray_blocks > 0")


def _cross_block_tiles(
    large_entries: DataFrame, cores: DataFrame, payload_columns: list[str]
) -> DataFrame:
    """Build tiles that pair each non-core block with every block in its group, skipping core-to-core pairs."""
    is_non_core = col("component") != col("core")
    n_non_core = col("stray_blocks")
    block_id = when(is_non_core, _block_id("stray_blocks")).otherwise(
        n_non_core + _block_id("core_blocks")
    )
    paired_blocks = sequence(
        lit(0),
        when(is_non_core, n_non_core + col("core_blocks")).otherwise(n_non_core) - 1,
    )
    block_pairs = large_entries.join(cores, "group").select(
        *payload_columns,
        "group",
        block_id.alias("own"),
        explode(paired_blocks).alias("met"),
    )
    tile = xxhash64("group", least("own", "met"), greatest("own", "met"))
    return block_pairs.select(
        *payload_columns,
        (col("own") > col("met")).cast("int").alias("side"),
        tile.alias("tile"),
    )


def connect_within_groups(
    members: DataFrame, labeller: TileLabeller, block_weight: int
) -> DataFrame:
    """Return ``(node, component)`` for linked nodes, equivalent to an all-pairs comparison within each group.

    ``members`` is a materialized table with a unique ``node``, an array of its ``groups``, an integer ``weight``
    and any columns ``labeller`` reads. No task holds more than two blocks of about ``block_weight`` at once.

    Large groups are first compared only within blocks, which connects a cluster of near-duplicates in linear time.
    Further pairs inside that cluster are redundant, so only the members outside it are then compared with all others.
    """
    payload_columns = [
        name for name in members.columns if name not in ("groups", "weight")
    ]
    entries = members.select(
        *payload_columns, "weight", explode("groups").alias("group")
    )
    block_counts = entries.groupBy("group").agg(
        ceil(F.sum("weight") / block_weight).alias("n_blocks")
    )
    large_groups = broadcast_if_small(
        stage(block_counts.filter("n_blocks > 1"), "large-groups")
    )
    components = connected_components(
        _spanning_edges(
            _within_block_tiles(entries, large_groups, payload_columns), labeller
        )
    )
    if large_groups.isEmpty():
        return components

    large_entries = entries.join(large_groups, "group", "left_semi").join(
        broadcast_if_small(components), "node", "left"
    )
    large_entries = large_entries.withColumn("component", coalesce("component", "node"))
    cores = stage(_core_components(large_entries, block_weight), "cores")
    if cores.isEmpty():
        return components
    cross_edges = _spanning_edges(
        _cross_block_tiles(large_entries, broadcast_if_small(cores), payload_columns),
        labeller,
    )
    return connected_components(
        cross_edges.unionByName(components.withColumnRenamed("component", "other"))
    )
