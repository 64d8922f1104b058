"""Pack documents into training sequences using best-fit decreasing with conflict constraints.

A document longer than a sequence is split into full-length pieces and a remainder; no other document is split (Ding
et al., 2024). Pieces are hash-partitioned into shards of bounded size, so a hot source or cluster is spread across all
shards, and each shard is packed longest piece first. Only lengths are shuffled until :func:`assemble_sequences` is
called.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from cinelake.llm.batches import (
    BATCH_BYTES,
    Columns,
    add_text_columns,
    document_key,
    map_batches,
    rebatch_by_group,
)
from cinelake.llm.subwords import Subwords
from cinelake.sources.storage import stage

_COPIES_AT_ONCE = 10_000
_PIECE_COLUMNS = (
    "doc_id",
    "key",
    "source",
    "cluster",
    "copy_no",
    "token_start",
    "n_tokens",
)


@dataclass(frozen=True)
class PackingConstraints:
    """A bin holds at most ``capacity`` tokens, ``max_per_source`` pieces per source and one piece per cluster."""

    capacity: int = 2048
    max_per_source: int = 1
    pieces_per_shard: int = 4096

    def __post_init__(self) -> None:
        if min(self.capacity, self.max_per_source, self.pieces_per_shard) < 1:
            raise ValueError("all packing limits must be positive")


@dataclass
class _Bin:
    """``closed_sources`` and ``clusters`` are bitmasks of the sources and clusters at their limit in this bin."""

    closed_sources: int = 0
    clusters: int = 0
    sources: list[int] = field(default_factory=list)


def pack_best_fit(
    lengths: Sequence[int],
    source_masks: Sequence[int],
    cluster_masks: Sequence[int],
    rules: PackingConstraints,
) -> Iterator[tuple[int, int]]:
    """Yield each piece's bin index and offset. Each mask has a single bit set, or is 0 for no constraint.

    Open bins are sorted by remaining capacity. The search starts at the tightest fit and continues until it finds a
    bin without a conflict; ties go to the older bin.
    """
    bins, open_bins = [], []
    for length, source_mask, cluster_mask in zip(lengths, source_masks, cluster_masks):
        for pos in range(bisect_left(open_bins, (length, 0)), len(open_bins)):
            target_bin = bins[open_bins[pos][1]]
            if not (
                target_bin.closed_sources & source_mask
                or target_bin.clusters & cluster_mask
            ):
                remaining, bin_idx = open_bins.pop(pos)
                break
        else:
            remaining = rules.capacity
            bin_idx = len(bins)
            target_bin = _Bin()
            bins.append(target_bin)
        target_bin.clusters |= cluster_mask
        target_bin.sources.append(source_mask)
        if target_bin.sources.count(source_mask) >= rules.max_per_source:
            target_bin.closed_sources |= source_mask
        if remaining > length:
            insort(open_bins, (remaining - length, bin_idx))
        yield bin_idx, rules.capacity - remaining


def _to_bitmasks(values: pa.Array) -> list[int]:
    return [
        0 if code is None else 1 << code
        for code in values.dictionary_encode().indices.to_pylist()
    ]


def _pack_shards(
    rules: PackingConstraints, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch, offsets in rebatch_by_group(batches, "shard"):
        for shard in (batch[start:end] for start, end in pairwise(offsets)):
            placements = pack_best_fit(
                shard["n_tokens"].to_pylist(),
                _to_bitmasks(shard["source"]),
                _to_bitmasks(shard["cluster"]),
                rules,
            )
            bin_indices, bin_offsets = np.array(list(placements)).T
            yield *shard.select(_PIECE_COLUMNS).columns, shard[
                "shard"
            ].to_numpy() << 32 | bin_indices, bin_offsets


def _split_into_pieces(doc_counts: DataFrame, capacity: int) -> DataFrame:
    """Return one row per piece of each copy. Copies are exploded in blocks to spread a hot document across tasks."""
    blocks = doc_counts.withColumn(
        "block", explode(sequence(lit(0), col("count") - 1, lit(_COPIES_AT_ONCE)))
    )
    last_copy = least(col("block") + _COPIES_AT_ONCE, "count") - 1
    copies = blocks.repartition("key", "block").withColumn(
        "copy_no", explode(sequence("block", last_copy))
    )
    pieces = copies.withColumn(
        "token_start", explode(sequence(lit(0), col("n_tokens") - 1, lit(capacity)))
    )
    return pieces.withColumn(
        "n_tokens", least(col("n_tokens") - col("token_start"), lit(capacity))
    )


def document_lengths(
    docs: DataFrame, tokenizer: Subwords, cluster: str | Column | None = None
) -> DataFrame:
    """Return per-document token counts as input for :func:`pack_lengths`; see :func:`pack_documents`."""
    cluster = (
        xxhash64("text")
        if cluster is None
        else col(cluster) if isinstance(cluster, str) else cluster
    )
    keyed = docs.select(
        "doc_id",
        "text",
        document_key().alias("key"),
        "source",
        cluster.alias("cluster"),
    )

    def count_tokens(texts: pa.Array) -> Columns:
        return [tokenizer.count(texts) + 1]

    return add_text_columns(
        keyed, count_tokens, "n_tokens long", chunk_bytes=BATCH_BYTES
    ).drop("text")


def pack_lengths(
    doc_lengths: DataFrame, rules: PackingConstraints = PackingConstraints()
) -> DataFrame:
    """Pack rows of ``doc_id``, ``key``, ``source``, ``cluster`` and ``n_tokens``; see :func:`pack_documents`.

    Rows whose ``n_tokens`` is null or not positive are dropped.
    """
    non_empty = doc_lengths.filter("n_tokens > 0").withColumn(
        "n_tokens", col("n_tokens").cast("long")
    )
    doc_counts = stage(
        non_empty.groupBy("doc_id", "key", "source", "cluster", "n_tokens").count(),
        "lengths",
    )
    n_pieces = (
        doc_counts.agg(
            F.sum(col("count") * ceil(col("n_tokens") / rules.capacity))
        ).first()[0]
        or 1
    )
    pieces = _split_into_pieces(doc_counts, rules.capacity).select(*_PIECE_COLUMNS)
    piece_hash = xxhash64(*_PIECE_COLUMNS)
    sharded = pieces.withColumn(
        "shard", pmod(piece_hash, lit(-(-n_pieces // rules.pieces_per_shard)))
    )
    ordered = sharded.repartition("shard").sortWithinPartitions(
        "shard", desc("n_tokens"), piece_hash
    )
    return map_batches(
        ordered,
        partial(_pack_shards, rules),
        f"{pieces.schema.toDDL()}, bin_id long, bin_offset long",
    )


def pack_documents(
    docs: DataFrame,
    tokenizer: Subwords,
    rules: PackingConstraints = PackingConstraints(),
    cluster: str | Column | None = None,
) -> DataFrame:
    """Return one row per piece, mapping a document's ``token_start`` and ``n_tokens`` to ``bin_id`` and ``bin_offset``.

    Every token of every row is packed once, including an end-of-text token, so a null or empty text has one token.
    ``cluster`` identifies a document's duplicate group, such as a ``component_id``; it defaults to a hash of the text.
    A null source or cluster never conflicts. Duplicate rows are distinguished by ``copy_no`` and share a cluster, and
    ``key`` distinguishes different texts with the same or a null ID. Pieces of equal length are ordered by a hash.
    Other columns are ignored, and empty input produces no pieces.
    """
    return pack_lengths(document_lengths(docs, tokenizer, cluster), rules)


def assemble_sequences(
    pieces: DataFrame, docs: DataFrame, tokenizer: Subwords, capacity: int
) -> DataFrame:
    """Return one row per :func:`pack_documents` bin, with ``token_ids`` and its pieces' ``doc_ids`` and ``offsets``."""

    def tokenize_and_split(texts: pa.Array) -> Columns:
        encoded = (
            np.append(tokenizer.encode(text), np.int32(tokenizer.end_of_text))
            for text in texts.to_pylist()
        )
        return [[np.split(ids, range(capacity, len(ids), capacity)) for ids in encoded]]

    texts = docs.select("text", document_key().alias("key")).dropDuplicates(["key"])
    parts = add_text_columns(
        texts, tokenize_and_split, "parts array<array<int>>"
    ).select("key", posexplode("parts").alias("part", "ids"))
    parts = stage(
        parts.select(
            "key", (col("part").cast("long") * capacity).alias("token_start"), "ids"
        ),
        "token-ids",
    )
    sorted_pieces = sort_array(
        collect_list(struct("bin_offset", "doc_id", "ids"))
    ).alias("pieces")
    bins = (
        pieces.join(parts, ["key", "token_start"]).groupBy("bin_id").agg(sorted_pieces)
    )
    return bins.select(
        "bin_id",
        flatten("pieces.ids").alias("token_ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.bin_offset").alias("offsets"),
    )
