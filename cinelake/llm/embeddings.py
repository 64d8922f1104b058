"""Near-duplicate vector detection using cross-polytope LSH.

1. Identical vectors with the same label are deduplicated into one node with a row count.
2. Only bucket keys are shuffled to find the buckets that contain candidate pairs; most contain none.
3. Vectors are joined to those buckets, which are split into tiles of bounded size, and cosine similarity is computed
   in double precision. A pair may collide in several tables but counts only in the first, found from its bucket keys.
4. Each tile emits a count and one spanning edge per node instead of all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    exists,
    floor,
    forall,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from cinelake.llm.arrays import run_offsets, segment_sums, slices_by_weight
from cinelake.llm.batches import (
    Columns,
    lists_to_matrix,
    map_batches,
    matrix_to_lists,
    rebatch_by_group,
)
from cinelake.llm.components import connected_components, merge_labels
from cinelake.llm.cross_polytope import CrossPolytopeHash, probes_home_bucket
from cinelake.sources.storage import stage

VECTORS_PER_BLOCK = 512

_VALUES_PER_BATCH = 1 << 16
_PAIRS_PER_BATCH = 1 << 18
_TILE_KEYS = ("scope", "table", "bucket", "tile")


def _rescale_vectors(vectors: pa.Array) -> np.ndarray:
    """Rescale vectors of equal dimension by powers of two to avoid overflow without changing cosine similarity."""
    matrix = lists_to_matrix(vectors).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _add_scope_and_fingerprint(
    vectors: DataFrame, id_column: str, vector_column: str, label_column: str | None
) -> DataFrame:
    """Add the ``scope`` blocking key (label and dimension) and a ``fingerprint`` that is null for invalid rows."""
    label = col(label_column).cast("string") if label_column else lit("")
    rows = vectors.select(
        col(id_column).alias("id"),
        col(vector_column).alias("vector"),
        label.alias("label"),
    )
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("label").isNotNull()
        & is_finite
        & exists("vector", lambda value: value != 0)
    )
    hashes = [F.hex(xxhash64(lit(seed), "label", "vector")) for seed in (1, 2)]
    scope = xxhash64("label", size("vector")).alias("scope")
    return rows.select(
        "id",
        "vector",
        scope,
        when(is_valid, concat_ws(":", *hashes)).alias("fingerprint"),
    )


def _add_lsh_buckets(nodes: DataFrame, family: CrossPolytopeHash) -> DataFrame:
    inputs = nodes.select("node", "scope", "n_rows", "vector")

    def add_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            dimensions = pc.list_value_length(batch["vector"]).to_numpy()
            for dimension in np.unique(dimensions):
                dimension_batch = batch.filter(dimensions == dimension)
                for chunk in slices_by_weight(
                    np.full(dimension_batch.num_rows, dimension), _VALUES_PER_BATCH
                ):
                    rows = dimension_batch[chunk]
                    buckets = family.buckets(
                        _rescale_vectors(rows["vector"]), rows["scope"].to_numpy()
                    )
                    yield *rows.columns, matrix_to_lists(
                        buckets.reshape(rows.num_rows, -1)
                    )

    return map_batches(
        inputs, add_buckets, f"{inputs.schema.toDDL()}, buckets array<long>"
    )


def _assign_tiles(hashed: DataFrame, n_probes: int) -> DataFrame:
    """Assign each node to tiles: as an indexed vector in its home buckets, and as a query in every bucket it probes."""
    entries = hashed.select("node", posexplode("buckets").alias("slot", "bucket"))
    is_home_bucket = col("slot") % n_probes == 0
    sizes = entries.groupBy("bucket").agg(
        count_if(is_home_bucket).alias("hosts"), count("*").alias("guests")
    )
    block_counts = [
        ceil(col(side) / VECTORS_PER_BLOCK).alias(side) for side in ("hosts", "guests")
    ]
    shared_buckets = stage(
        sizes.filter("hosts > 0 AND guests > 1").select("bucket", *block_counts),
        "shared-buckets",
    )

    def assign_tile(
        indexed_block: Column, query_block: Column, is_query: int
    ) -> Column:
        return struct(
            (indexed_block * col("guests") + query_block).alias("tile"),
            lit(is_query).alias("is_guest"),
        )

    block_ids = {
        side: pmod(xxhash64("node"), col(side)) for side in ("hosts", "guests")
    }
    query_tiles = transform(
        sequence(lit(0), col("hosts") - 1),
        lambda block: assign_tile(block, block_ids["guests"], 1),
    )
    indexed_tiles = transform(
        sequence(lit(0), col("guests") - 1),
        lambda block: assign_tile(block_ids["hosts"], block, 0),
    )
    assignments = when(is_home_bucket, concat(indexed_tiles, query_tiles)).otherwise(
        query_tiles
    )
    table = floor(col("slot") / n_probes).alias("table")
    return entries.join(shared_buckets, "bucket").select(
        "node", "bucket", table, inline(assignments)
    )


def _find_similar_pairs(
    rows: pa.RecordBatch, offsets: np.ndarray, threshold: float
) -> Iterator[np.ndarray]:
    """Yield row indices of (indexed, query) pairs with cosine similarity >= ``threshold``, in batches of tiles."""
    middles = offsets[1:] - segment_sums(rows["is_guest"].to_numpy(), offsets)
    all_tiles = np.stack([offsets[:-1], middles, offsets[1:]], axis=1)
    for first, last in pairwise(run_offsets(rows["scope"].to_numpy()[offsets[:-1]])):
        base = offsets[first]
        tiles = all_tiles[first:last] - offsets[first]
        vectors = _rescale_vectors(rows["vector"][base : offsets[last]])
        sq_norms = np.einsum("ij,ij->i", vectors, vectors)
        for chunk in slices_by_weight(np.diff(tiles).prod(axis=1), _PAIRS_PER_BATCH):
            matches = []
            for start, middle, end in tiles[chunk].tolist():
                indexed = slice(start, middle)
                queries = slice(middle, end)
                cosines = (
                    vectors[indexed]
                    @ vectors[queries].T
                    / np.sqrt(sq_norms[indexed, None] * sq_norms[queries])
                )
                matches.append(
                    np.argwhere(cosines >= threshold) + (base + start, base + middle)
                )
            yield np.concatenate(matches).T


def _deduplicate_pairs(
    pairs: np.ndarray, nodes: np.ndarray, tables: np.ndarray, buckets: np.ndarray
) -> np.ndarray:
    """Keep each node pair once: in the first table where it collides, preferring the lower node on the indexed side."""
    indexed, queries = pairs
    is_mutual = probes_home_bucket(
        buckets[indexed, tables[indexed]], buckets[queries, tables[indexed]]
    )
    pairs = pairs.compress(~is_mutual | (nodes[indexed] < nodes[queries]), axis=1)
    for table in range(buckets.shape[1] - 1):
        left = buckets[pairs[0], table]
        right = buckets[pairs[1], table]
        is_duplicate = (table < tables[pairs[0]]) & (
            probes_home_bucket(left, right) | probes_home_bucket(right, left)
        )
        pairs = pairs.compress(~is_duplicate, axis=1)
    return pairs


def _verify_candidates(
    family: CrossPolytopeHash, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for rows, offsets in rebatch_by_group(batches, *_TILE_KEYS):
        nodes, tables, weights = (
            rows[name].to_numpy() for name in ("node", "table", "n_rows")
        )
        buckets = lists_to_matrix(rows["buckets"]).reshape(
            len(nodes), family.n_tables, family.n_probes
        )
        labels = np.arange(len(nodes))
        n_links = np.zeros(len(nodes), np.int64)
        for pairs in _find_similar_pairs(rows, offsets, threshold):
            indexed, queries = _deduplicate_pairs(pairs, nodes, tables, buckets)
            np.add.at(n_links, indexed, weights[queries])
            np.add.at(n_links, queries, weights[indexed])
            labels = merge_labels(labels, indexed, queries)
        has_links = n_links > 0
        yield nodes[has_links], nodes[labels[has_links]], n_links[has_links]


def _build_edges(
    nodes: DataFrame, family: CrossPolytopeHash, threshold: float
) -> DataFrame:
    """Materialize ``(node, other, n_links)`` edges that span the components. Sum ``n_links`` per node for its total."""
    hashed = stage(_add_lsh_buckets(nodes, family), "hashed-vectors")
    tiled_vectors = _assign_tiles(hashed, family.n_probes).join(hashed, "node")
    tiles = tiled_vectors.repartition(*_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "is_guest"
    )
    verify = partial(_verify_candidates, family, threshold)
    return stage(
        map_batches(tiles, verify, "node long, other long, n_links long"),
        "vector-links",
    )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
    miss_rate: float = 1e-4,
    n_probes: int = 4,
) -> DataFrame:
    """Link vectors with the same label whose cosine similarity is at least ``threshold``; other columns are ignored.

    Returns one row per input row: the ID, ``n_links`` (the number of other rows linked directly), ``component_id``
    (the smallest ID in the connected component) and ``kept`` (whether that ID is the row's own). There are no false
    positives. At any table size, a pair exactly at the threshold is missed with a probability of about
    ``miss_rate``, and more similar pairs far less often.

    A row has no links if its label is null, or its vector is null, empty, all zeros or contains a null or
    non-finite value. Vectors of different dimensions are never linked. Every row counts as a vector, so duplicate
    rows are linked with each other and get identical results. Rows with a null ID are linked like any other; a
    component of only such rows has a null ``component_id``. Empty input produces an empty result.
    """
    rows = _add_scope_and_fingerprint(vectors, id_column, vector_column, label_column)
    grouped = rows.filter(col("fingerprint").isNotNull()).groupBy(
        "fingerprint", "scope"
    )
    deduplicated = grouped.agg(
        count("*").alias("n_rows"),
        F.min("id").alias("first_id"),
        F.first("vector").alias("vector"),
    )
    nodes = stage(
        deduplicated.withColumn("node", monotonically_increasing_id()),
        "distinct-vectors",
    )
    max_scope_size = nodes.groupBy("scope").count().agg(F.max("count")).first()[0] or 0
    edges = _build_edges(
        nodes,
        CrossPolytopeHash.tuned(max_scope_size, threshold, miss_rate, n_probes),
        threshold,
    )

    components = connected_components(
        edges.select("node", "other").filter("node != other")
    )
    min_ids = (
        components.join(nodes, "node")
        .groupBy("component")
        .agg(F.min("first_id").alias("smallest_id"))
    )
    degrees = edges.groupBy("node").agg(F.sum("n_links").alias("outward"))
    linked_nodes = components.join(stage(min_ids, "component-ids"), "component").join(
        degrees, "node"
    )
    by_fingerprint = nodes.join(linked_nodes, "node", "left").select(
        "fingerprint",
        (col("n_rows") - 1 + coalesce("outward", lit(0))).alias("n_links"),
        coalesce("smallest_id", "first_id").alias("component_id"),
    )
    component_id = coalesce("component_id", "id")
    return rows.join(by_fingerprint, "fingerprint", "left").select(
        col("id").alias(id_column),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        col("id").eqNullSafe(component_id).alias("kept"),
    )
