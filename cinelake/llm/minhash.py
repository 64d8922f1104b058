"""Near-duplicate detection with bottom-k MinHash.

1. A single hash function maps each word shingle to 63 bits; a text's sketch is its ``k`` smallest hashes.
2. Texts with identical shingle sets are deduplicated into one node.
3. Prefix filtering: each node is indexed under its rarest sketch hashes, just enough of them that two similar nodes
   must share a posting list. This largely avoids boilerplate phrases, whose posting lists would be huge.
4. Nodes that share a posting list are filtered by the Jaccard estimate from their union sketch. Those that pass are
   stored as candidate clusters rather than as pairs.
5. Only candidates are shingled again, and every edge is verified by the exact Jaccard similarity of the full sets.

There are no false positives. A true edge is missed only if its estimate is far off, which happens with probability
at most ``miss_rate``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    log2,
    min_by,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from cinelake.llm.arrays import (
    count_values,
    lengths_to_offsets,
    segment_ids,
    ranges,
    run_offsets,
    slices_by_weight,
)
from cinelake.llm.batches import (
    Columns,
    add_text_columns,
    document_key,
    list_array,
    unique_column_name,
)
from cinelake.llm.blocking import Tiles, connect_within_groups
from cinelake.llm.components import merge_labels
from cinelake.llm.words import hash_strings, split_words, window_hashes
from cinelake.operators.joins import broadcast_if_small
from cinelake.sources.storage import stage

# Nodes per block. When full sets are compared, a node has one unit of weight per _SHINGLES_PER_WEIGHT shingles.
SKETCHES_PER_BLOCK = 1024
SETS_PER_BLOCK = 512
_SHINGLES_PER_WEIGHT = 1000

_PAIRS_PER_BATCH = 1 << 16
_SHINGLES_PER_BATCH = 4096
_BITMAP_BITS = 256
_PADDING_VALUE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class MinHashSettings:
    """Texts match if their sets of ``shingle_words``-word shingles have Jaccard similarity >= ``threshold``."""

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 64
    miss_rate: float = 1e-7

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.sketch_size) < 1:
            raise ValueError(
                "the threshold must be in (0, 1], and shingles and sketches need a positive size"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer numerator and denominator, so that comparisons at the boundary are exact."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    @property
    def max_unshared(self) -> int:
        """The maximum number of hashes in a candidate pair's union sketch that may belong to only one text."""
        k, tail_prob = self.sketch_size, 0.0
        for unshared in range(k, 0, -1):
            tail_prob += (
                math.comb(k, unshared)
                * (1 - self.threshold) ** unshared
                * self.threshold ** (k - unshared)
            )
            if tail_prob > self.miss_rate:
                return unshared
        return 0


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text in ascending order."""
    words = split_words(pc.ascii_lower(texts))
    hashes = hash_strings(words.vocabulary)[words.ids]
    shingles = (
        window_hashes(hashes[start:end], min(width, end - start))
        for start, end in pairwise(words.offsets)
    )
    return [count_values((values >> 1).view(np.int64))[0] for values in shingles]


def _to_list_array(sets: list[np.ndarray]) -> pa.Array:
    return list_array(
        np.concatenate(sets), lengths_to_offsets([len(values) for values in sets])
    )


def _compute_sketches(docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> Columns:
        sets = _shingle_sets(texts, settings.shingle_words)
        sketches = _to_list_array([values[: settings.sketch_size] for values in sets])
        return (
            [len(values) for values in sets],
            [xxhash.xxh3_128_digest(values) for values in sets],
            sketches,
        )

    keyed = docs.select("doc_id", "text", document_key().alias("key"))
    return add_text_columns(
        keyed, sketch_batch, "n_shingles long, fingerprint binary, sketch array<long>"
    ).drop("text")


def _deduplicate_shingle_sets(rows: DataFrame) -> DataFrame:
    """Return one node with a unique ID per distinct non-empty shingle set; ``leader`` is its lowest-ID row."""
    representative = F.min(
        struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
    ).alias("leader")
    grouped = rows.filter("n_shingles > 0").groupBy("fingerprint", "n_shingles")
    return grouped.agg(representative, first("sketch").alias("sketch")).withColumn(
        "node", monotonically_increasing_id()
    )


def _max_missing_values(settings: MinHashSettings) -> Column:
    """Return the maximum number of a node's sketch hashes that can be missing from a similar node's sketch."""
    numer, denom = settings.ratio
    sketch_length = size("sketch")
    small_union_bound = floor(sketch_length * (denom - numer) / denom)
    unshared = least(
        floor(col("n_shingles") * (denom - numer) / numer), lit(settings.max_unshared)
    )
    return greatest(
        small_union_bound, unshared - (settings.sketch_size - sketch_length)
    ).cast("int")


def _build_inverted_index(nodes: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return nodes with their posting list keys and their sketches quantised to order-preserving 16-bit codes.

    A similar node shares at least one of any ``slack + 1`` hashes. All nodes rank hashes in the same order, so both
    are indexed under their rarest common hash. Hashes unique to one node count towards this prefix but need no
    posting list.
    """
    postings = nodes.select("node", explode("sketch").alias("value"))
    repeated_hashes = stage(
        postings.groupBy("value").count().filter("count > 1"), "repeated-values"
    )
    by_frequency = sort_array(collect_list(struct("count", "value")))["value"].alias(
        "repeated"
    )
    ranked = postings.join(repeated_hashes, "value").groupBy("node").agg(by_frequency)

    codes = transform(
        "sketch",
        lambda value: (floor(log2(value + 1.0) * 1024) - 32768).cast("smallint"),
    )
    quantised = nodes.select(
        "node",
        "n_shingles",
        _max_missing_values(settings).alias("slack"),
        codes.alias("codes"),
    )
    n_lists = col("slack") + 1 - (size("codes") - size("repeated"))
    indexed = quantised.join(ranked, "node").filter(n_lists > 0)
    return indexed.withColumns(
        {"groups": F.slice("repeated", 1, n_lists), "weight": lit(1)}
    ).drop("repeated")


def _count_sketch_mismatches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each pair of padded sketches, count the bottom-``k`` values of their union that occur in only one."""
    merged = np.sort(np.hstack([left, right]), axis=1)
    boundaries = np.ones((len(merged), merged.shape[1] + 1), bool)
    boundaries[:, 1:-1] = merged[:, 1:] != merged[:, :-1]
    in_union_sketch = boundaries[:, :-1].cumsum(axis=1, dtype=np.int16) <= left.shape[1]
    return (
        boundaries[:, :-1]
        & boundaries[:, 1:]
        & in_union_sketch
        & (merged != _PADDING_VALUE)
    ).sum(axis=1)


def _padded_sketches(
    codes: pa.Array, sketch_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return fixed-width sketches, and bitmaps whose Hamming distance is a lower bound on their differing values.

    Colliding codes within a sketch are numbered so that each keeps its own slot in a union sketch, which therefore
    never extends past the end of a full sketch. As a result, collisions can only overestimate similarity.
    """
    lengths = pc.list_value_length(codes).to_numpy()
    values = codes.flatten().to_numpy()
    collision_idx = ranges(0, np.diff(run_offsets(segment_ids(lengths), values)))
    sketches = np.full((len(codes), sketch_size), _PADDING_VALUE, np.int32)
    sketches[np.arange(sketch_size) < lengths[:, None]] = (
        values.astype(np.int32) << 16
    ) + collision_idx
    bits = np.zeros((len(codes), _BITMAP_BITS), bool)
    bits[segment_ids(lengths), values & (_BITMAP_BITS - 1)] = True
    return sketches, np.packbits(bits, axis=1).view(np.uint64).T.copy()


def _label_by_estimated_jaccard(settings: MinHashSettings, tiles: Tiles) -> np.ndarray:
    """Label connected components in each posting list, linking pairs that pass the size and union sketch filters."""
    (numer, denom), max_unshared = settings.ratio, settings.max_unshared
    sizes = tiles.rows["n_shingles"].to_numpy()
    slack = tiles.rows["slack"].to_numpy()
    sketches, bitmaps = _padded_sketches(tiles.rows["codes"], settings.sketch_size)
    first_candidate, n_candidates = tiles.partners()
    labels = np.arange(len(sizes))
    for batch in slices_by_weight(n_candidates, _PAIRS_PER_BATCH):
        pairs = np.stack(
            [
                segment_ids(n_candidates[batch]) + batch.start,
                ranges(first_candidate[batch], n_candidates[batch]),
            ]
        )
        left, right = pairs = pairs.compress(
            labels[pairs[0]] != labels[pairs[1]], axis=1
        )
        hamming_distance = sum(
            np.bitwise_count(word[left] ^ word[right]).astype(np.int16)
            for word in bitmaps
        )
        size_mask = denom * np.minimum(sizes[left], sizes[right]) >= numer * np.maximum(
            sizes[left], sizes[right]
        )
        pairs = pairs.compress(
            size_mask & (hamming_distance <= slack[left] + slack[right]), axis=1
        )
        # Check a sample first: a few pairs can connect a cluster of near-duplicates, so the rest need no estimate.
        for stride in (16, 1):
            left, right = pairs[:, ::stride]
            max_mismatches = np.minimum(
                (sizes[left] + sizes[right]) * (denom - numer) // (denom + numer),
                max_unshared,
            )
            passed = (
                _count_sketch_mismatches(sketches[left], sketches[right])
                <= max_mismatches
            )
            labels = merge_labels(labels, left[passed], right[passed])
            pairs = pairs.compress(labels[pairs[0]] != labels[pairs[1]], axis=1)
    return labels


def _intersection_sizes(sets: pa.Array, left: slice, right: slice) -> np.ndarray:
    """Return pairwise intersection sizes of the ``left`` and ``right`` sets. Not valid for a set paired with itself."""
    values = sets.flatten().to_numpy()
    order = np.argsort(values)
    doc_freqs = np.diff(run_offsets(values[order]))
    rows = segment_ids(pc.list_value_length(sets).to_numpy())[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    offsets = lengths_to_offsets(doc_freqs)
    overlap = np.zeros((len(sets[left]), len(sets[right])), np.int64)
    for start in range(0, len(doc_freqs), _SHINGLES_PER_BATCH):
        end = min(start + _SHINGLES_PER_BATCH, len(doc_freqs))
        incidence = np.zeros((len(sets), end - start), np.float32)
        incidence[
            rows[offsets[start] : offsets[end]], segment_ids(doc_freqs[start:end])
        ] = 1
        overlap += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlap


def _label_by_jaccard(settings: MinHashSettings, tiles: Tiles) -> np.ndarray:
    """Label connected components in each tile, linking pairs whose exact Jaccard similarity meets the threshold."""
    numer, denom = settings.ratio
    labels = np.arange(tiles.rows.num_rows)
    for start, middle, end in zip(tiles.starts, tiles.middles, tiles.ends):
        sets = tiles.rows["shingles"][start:end]
        sizes = pc.list_value_length(sets).to_numpy().astype(np.int64)
        left = slice(0, middle - start)
        right = slice(middle - start if middle < end else 0, None)
        overlap = _intersection_sizes(sets, left, right)
        rows, columns = np.nonzero(
            denom * overlap >= numer * (sizes[left, None] + sizes[right] - overlap)
        )
        labels[start:end] = start + merge_labels(
            np.arange(end - start), rows, right.start + columns
        )
    return labels


def _candidate_shingle_sets(
    docs: DataFrame, nodes: DataFrame, clusters: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return the full shingle set of each candidate, with its cluster as its only blocking key."""
    candidates = stage(
        nodes.select("node", "leader.key").join(broadcast_if_small(clusters), "node"),
        "candidates",
    )
    texts = docs.select("text", document_key().alias("key")).join(
        broadcast_if_small(candidates), "key"
    )

    def shingle_batch(batch: pa.Array) -> Columns:
        return [_to_list_array(_shingle_sets(batch, settings.shingle_words))]

    shingled = add_text_columns(
        texts.dropDuplicates(["node"]), shingle_batch, "shingles array<long>"
    )
    weight = least(
        ceil(size("shingles") / _SHINGLES_PER_WEIGHT), lit(SETS_PER_BLOCK // 2)
    )
    return shingled.select(
        "node", "shingles", array("component").alias("groups"), weight.alias("weight")
    )


def _assign_representatives(docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return each row's ``doc_id``, ``key`` and ``n_shingles`` with its group's ``component_id`` and ``leader_key``."""
    sketches = stage(_compute_sketches(docs, settings), "sketches")
    nodes = stage(_deduplicate_shingle_sets(sketches), "distinct-sets")
    indexed = stage(_build_inverted_index(nodes, settings), "list-members")
    clusters = connect_within_groups(
        indexed, partial(_label_by_estimated_jaccard, settings), SKETCHES_PER_BLOCK
    )
    candidates = stage(
        _candidate_shingle_sets(docs, nodes, clusters, settings), "candidate-sets"
    )
    components = connect_within_groups(
        candidates, partial(_label_by_jaccard, settings), SETS_PER_BLOCK
    )

    linked_nodes = nodes.join(broadcast_if_small(components), "node")
    representatives = stage(
        linked_nodes.groupBy("component").agg(F.min("leader").alias("group_leader")),
        "leaders",
    )
    assignments = nodes.join(
        components.join(representatives, "component"), "node", "left"
    )
    assignments = assignments.select(
        "fingerprint", coalesce("group_leader", "leader").alias("leader")
    )
    return sketches.join(assignments, "fingerprint", "left").select(
        "doc_id",
        "key",
        "n_shingles",
        coalesce("leader.doc_id", "doc_id").alias("component_id"),
        coalesce("leader.key", "key").alias("leader_key"),
    )


def near_duplicate_groups(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row; other columns are ignored.

    ``component_id`` is the smallest ID in the row's connected component, and ``kept`` is true if it is the row's own
    ID. Only ASCII letters are lower-cased. A text shorter than a shingle is one shingle; a null text or one without
    words has none and matches nothing. Rows are grouped by text alone: duplicate rows get identical results, an ID
    with two texts can appear in two groups, and a group whose IDs are all null has a null ``component_id``.
    """
    is_kept = col("doc_id").eqNullSafe(col("component_id")).alias("kept")
    return _assign_representatives(docs, settings).select(
        "doc_id", "n_shingles", "component_id", is_kept
    )


def near_duplicate_clusters(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Map each distinct document ``key`` to its ``component_id`` from :func:`near_duplicate_groups`.

    Texts without words are excluded. A group whose IDs are all null is identified by a hash instead of null.
    """
    component_id = coalesce("component_id", xxhash64("leader_key")).alias(
        "component_id"
    )
    return (
        _assign_representatives(docs, settings)
        .filter("n_shingles > 0")
        .select("key", component_id)
        .distinct()
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group of :func:`near_duplicate_groups`.

    The row with the smallest ID is kept; ties, such as duplicate rows, are broken by a hash of the row contents.
    """
    by_key = _assign_representatives(docs, settings).groupBy(
        "key", (col("key") == col("leader_key")).alias("leads")
    )
    duplicate_keys = stage(
        by_key.count().filter("NOT leads OR count > 1").drop("count"), "contested"
    )
    key_col = unique_column_name(docs, "key")
    row_col = unique_column_name(docs, "row")
    keyed = docs.select(document_key().alias(key_col), struct("*").alias(row_col))

    def select_join_keys(rows: DataFrame) -> DataFrame:
        return broadcast_if_small(rows.select(col("key").alias(key_col)))

    deduped = keyed.join(select_join_keys(duplicate_keys), key_col, "left_anti")
    tied_keys = duplicate_keys.filter("leads")
    if not tied_keys.isEmpty():
        min_hash_row = min_by(row_col, xxhash64(col(row_col).cast("string"))).alias(
            row_col
        )
        deduped = deduped.union(
            keyed.join(select_join_keys(tied_keys), key_col, "left_semi")
            .groupBy(key_col)
            .agg(min_hash_row)
        )
    return deduped.select(f"{row_col}.*")
