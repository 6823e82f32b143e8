"""Near-duplicate search over 64-bit fingerprints using an inverted index of positional bytes.

Fingerprints within Hamming distance d have the same byte in at least 8 - d of the 8 positions. An
inverted index from (position, byte) to fingerprints counts those matches for each pair. Candidate
pairs that reach the threshold are verified by their Hamming distance.

In a single global index, each posting list would hold 1/256 of the corpus. The index is therefore
sharded, with each shard holding the fingerprints that agree on some fixed positions. If the free
positions are split into d + 1 blocks, a near-duplicate pair agrees on at least one whole block, so
both fingerprints land in a shard that fixes that block.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import Lookup
from tillroll.workspace import materialize

POSITIONS = 8

_ENTRIES_PER_INDEX = 4096
_MATCHES_PER_BATCH = 1 << 20


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return edges (``node``, ``other``) that connect distinct near-duplicate fingerprints.

    Each task emits a spanning forest of the pairs it finds rather than the pairs themselves. The
    connected components are the same as for all pairs within ``max_distance``.
    """
    entries = _shard_fingerprints(fingerprints, max_distance, shard_size)
    return (
        entries.repartition("fixed", "shared")
        .sortWithinPartitions("fixed", "shared", "fingerprint")
        .mapInArrow(
            partial(_find_shard_edges, max_distance), "node bigint, other bigint"
        )
    )


def _free_positions(fixed_mask: int) -> list[int]:
    """Return the byte positions not covered by ``fixed_mask``."""
    return [
        position for position in range(POSITIONS) if not fixed_mask >> 8 * position & 1
    ]


def _refine_mask(fixed_mask: int, max_distance: int) -> list[int]:
    """Return one extended mask per block of free positions, or none if too few remain to split."""
    free = _free_positions(fixed_mask)
    if len(free) <= max_distance:
        return []
    blocks = [free[offset :: max_distance + 1] for offset in range(max_distance + 1)]
    masks = [
        bytes(0xFF * (pos in block) for pos in range(POSITIONS)) for block in blocks
    ]
    return [fixed_mask | int.from_bytes(mask, "little", signed=True) for mask in masks]


def _shard_fingerprints(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return one row per fingerprint and shard, keyed by mask (``fixed``) and bytes (``shared``).

    Shards larger than ``shard_size`` are split into sub-shards without losing any pair. Splitting
    stops when d positions are free, at which point a shard holds at most 256^d fingerprints.
    """
    pending = fingerprints.select("fingerprint", F.lit(0).cast("bigint").alias("fixed"))
    masks, completed = {0}, []
    while True:
        child_masks = {mask: _refine_mask(mask, max_distance) for mask in sorted(masks)}
        masks_col = F.coalesce(
            *(
                F.when(F.col("fixed") == mask, F.lit(children))
                for mask, children in child_masks.items()
            )
        )
        entries = pending.withColumn(
            "fixed", F.explode(masks_col.cast("array<bigint>"))
        ).selectExpr("fixed", "fingerprint & fixed as shared", "fingerprint")
        if completed:
            entries = materialize(entries.distinct())
        masks = {
            m
            for children in child_masks.values()
            for m in children
            if _refine_mask(m, max_distance)
        }
        if not masks:
            break
        sizes = (
            entries.filter(F.col("fixed").isin(*masks))
            .groupBy("fixed", "shared")
            .count()
        )
        oversized = Lookup(
            sizes.filter(F.col("count") > shard_size),
            "fixed",
            "shared",
            rows_per_key="count",
        )
        if not oversized.row_count:
            break
        completed.append(
            oversized.attach(entries, "left").filter("count is null").drop("count")
        )
        pending = oversized.attach(entries)
    for part in completed:
        entries = entries.unionByName(part)
    return entries


def _find_shard_edges(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for fixed_mask, fingerprints in _iter_complete_shards(batches):
        roots = np.arange(len(fingerprints))
        for left, right in count_filter(
            fingerprints, fixed_mask, POSITIONS - max_distance
        ):
            diff_bits = (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
            is_close = np.bitwise_count(diff_bits) <= max_distance
            roots = _union_roots(roots, left[is_close], right[is_close])
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        yield pa.record_batch(
            {"node": fingerprints[non_roots], "other": fingerprints[roots[non_roots]]}
        )


def _iter_complete_shards(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    """Regroup sorted entries into (mask, fingerprints) chunks that contain only complete shards."""

    def group_by_mask(entries: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        for fixed_mask in np.unique(entries[:, 0]).tolist():
            yield fixed_mask, np.unique(entries[entries[:, 0] == fixed_mask, 2])

    buffer = np.empty((0, 3), np.int64)
    for batch in batches:
        entries = np.column_stack(
            [batch[name] for name in ("fixed", "shared", "fingerprint")]
        )
        for start in range(0, len(entries), _ENTRIES_PER_INDEX):
            buffer = np.concatenate(
                [buffer, entries[start : start + _ENTRIES_PER_INDEX]]
            )
            in_last_shard = (buffer[:, :2] == buffer[-1, :2]).all(axis=1)
            yield from group_by_mask(buffer[~in_last_shard])
            buffer = buffer[in_last_shard]
    yield from group_by_mask(buffer)


def count_filter(
    fingerprints: np.ndarray, fixed_mask: int, min_matches: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of same-shard index pairs sharing at least ``min_matches`` positional bytes.

    A shard's fixed positions count as matches without a lookup. If they alone reach the
    threshold, one of them is still indexed so that every such pair is counted.
    """
    size = len(fingerprints)
    free = _free_positions(fixed_mask)
    prematched = [position for position in range(POSITIONS) if position not in free][
        : min_matches - 1
    ]
    indexed = [position for position in range(POSITIONS) if position not in prematched]

    # Posting lists for all positions are stored contiguously. Each entry is paired with the
    # entries after it in its list.
    postings, starts, counts = (
        np.empty((len(indexed), size), np.int64) for _ in range(3)
    )
    for row, position in enumerate(indexed):
        terms = fingerprints.view(np.uint64) & np.uint64(
            (fixed_mask | 0xFF << 8 * position) % 2**64
        )
        postings[row] = order = np.argsort(terms, kind="stable")
        next_offsets = np.arange(1, size + 1)
        starts[row, order] = row * size + next_offsets
        counts[row, order] = (
            np.searchsorted(terms[order], terms[order], "right") - next_offsets
        )

    batch_ids = np.cumsum(counts.sum(axis=0)) // _MATCHES_PER_BATCH
    for probes in np.split(np.arange(size), np.flatnonzero(np.diff(batch_ids)) + 1):
        start = starts[:, probes].ravel()
        count = counts[:, probes].ravel()
        hits = np.repeat(start - (np.cumsum(count) - count), count) + np.arange(
            count.sum()
        )
        matches = (
            np.repeat(np.tile(probes, len(indexed)), count) * size
            + postings.ravel()[hits]
        )
        pairs, match_counts = np.unique(matches, return_counts=True)
        yield np.divmod(pairs[match_counts + len(prematched) >= min_matches], size)


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's union-find trees under their smallest member and return the new roots."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
