"""Set similarity join within a tile: prune pairs with a bitmap filter, then verify the candidates exactly.

Each set is hashed into a bitmap. A bit set in only one of two bitmaps implies an element present in only
one of the sets, so the Hamming distance gives an upper bound on the overlap (Sandes, Teodoro and Melo,
"Bitmap filter: speeding up exact set similarity joins with bitwise operations", 2020).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from blotter.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    reduce_lists,
)
from blotter.llm.tasks import Batches

# Minimum bitmap bits per element. At this size, the bitmaps detect about 80% of the differing elements.
BITS_PER_ELEMENT = 4

TILE_KEY = ("anchor", "low_block", "high_block")
LINKS_SCHEMA = "key bigint, root bigint, links bigint"
OUTPUT_ROWS = 10_000


class TileMember(NamedTuple):
    """A distinct text in a tile, with its block, its row count, and the anchors that take precedence for its pairs."""

    tile: tuple[int, int, int]
    block: int
    key: int
    copies: int
    shingles: np.ndarray
    elsewhere: np.ndarray


def build_bitmaps(
    positions: np.ndarray, offsets: np.ndarray, num_bits: int
) -> np.ndarray:
    """Build one bitmap per list as a row of 64-bit words, with the bits at the list's positions set."""
    flags = np.zeros((len(offsets) - 1, -(-num_bits // 64) * 64), bool)
    flags[parent_indices(offsets), positions] = True
    return np.packbits(flags, axis=1).view(np.uint64)


def overlap_bounds(
    signature: np.ndarray,
    size: int,
    other_signatures: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Return an upper bound on the intersection size between one set and each of the other sets."""
    hamming_distances = np.bitwise_count(other_signatures ^ signature).sum(
        axis=1, dtype=np.int64
    )
    return np.minimum(
        (size + other_sizes - hamming_distances) // 2, np.minimum(size, other_sizes)
    )


def find_similar_rows(
    members: Sequence[TileMember], similarity: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield low-block row indices with the later high-block rows they match. Low-block members must come first.

    Pairs that share an anchor in ``elsewhere`` are skipped, so each pair is compared only once.
    """
    _, low_block, high_block = members[0].tile
    num_low_rows = sum(member.block == low_block for member in members)
    sizes = np.array([len(member.shingles) for member in members])
    shingles = np.concatenate([member.shingles for member in members])
    offsets = lengths_to_offsets(sizes)
    num_bits = 1 << int(BITS_PER_ELEMENT * sizes.max() - 1).bit_length()
    signatures = build_bitmaps(shingles & (num_bits - 1), offsets, num_bits)
    anchors, positions = np.unique(
        np.concatenate([member.elsewhere for member in members]), return_inverse=True
    )
    anchor_bitmaps = build_bitmaps(
        positions,
        lengths_to_offsets([len(member.elsewhere) for member in members]),
        len(anchors) + 1,
    )

    for row in range(num_low_rows - (low_block == high_block)):
        start = row + 1 if low_block == high_block else num_low_rows
        min_overlap = -(
            -similarity.numerator
            * (sizes[row] + sizes)
            // (similarity.numerator + similarity.denominator)
        )
        bounds = overlap_bounds(
            signatures[row], sizes[row], signatures[start:], sizes[start:]
        )
        candidates = start + np.flatnonzero(
            (bounds >= min_overlap[start:])
            & ~(anchor_bitmaps[start:] & anchor_bitmaps[row]).any(axis=1)
        )
        if len(candidates):
            row_shingles = members[row].shingles
            candidate_shingles = shingles[
                concat_ranges(offsets[candidates], sizes[candidates])
            ]
            is_shared = (
                row_shingles.take(
                    row_shingles.searchsorted(candidate_shingles), mode="clip"
                )
                == candidate_shingles
            )
            yield row, candidates[
                reduce_lists(
                    is_shared, lengths_to_offsets(sizes[candidates]), dtype=np.int32
                )
                >= min_overlap[candidates]
            ]


def link_tiles(batches: Batches, similarity: Fraction) -> Batches:
    """Yield each matched member's count of matching rows and its connected component ``root``, per tile.

    Input must be sorted by tile and block. Pairs are not emitted, since the roots preserve their connectivity.
    """
    output_rows = []
    for _, tile in groupby(_iter_members(batches), key=lambda member: member.tile):
        members = list(tile)
        keys, copies = np.array([(member.key, member.copies) for member in members]).T
        roots = keys.copy()
        link_counts = np.zeros_like(keys)
        for row, matches in find_similar_rows(members, similarity):
            link_counts[row] += copies[matches].sum()
            link_counts[matches] += copies[row]
            merged_roots = np.append(roots[matches], roots[row])
            roots[np.isin(roots, merged_roots[merged_roots != merged_roots.min()])] = (
                merged_roots.min()
            )
        output_rows += np.column_stack([keys, roots, link_counts])[
            link_counts > 0
        ].tolist()
        if len(output_rows) >= OUTPUT_ROWS:
            yield _to_record_batch(output_rows)
            output_rows = []
    yield _to_record_batch(output_rows)


def _iter_members(batches: Batches) -> Iterator[TileMember]:
    def split_list_column(column: pa.Array) -> list[np.ndarray]:
        values, offsets = from_lists(column)
        return np.split(values, offsets[1:-1])

    for batch in batches:
        tiles = zip(*(batch[name].to_pylist() for name in TILE_KEY))
        scalars = (batch[name].to_pylist() for name in ("block", "key", "copies"))
        yield from map(
            TileMember,
            tiles,
            *scalars,
            split_list_column(batch["shingles"]),
            split_list_column(batch["elsewhere"]),
        )


def _to_record_batch(rows: list[list[int]]) -> pa.RecordBatch:
    return pa.record_batch(
        list(np.array(rows, np.int64).reshape(-1, 3).T), ["key", "root", "links"]
    )
