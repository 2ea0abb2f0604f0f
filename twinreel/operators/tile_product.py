"""The executor-side step of :mod:`twinreel.operators.overlap`: a sparse matrix product for one tile."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PRODUCTS_PER_CHUNK = 4_000_000


def multiply_tile(
    tile: pa.Table, moments: Mapping[str, str], min_common: int
) -> pa.Table:
    """Aggregate a tile's users by movie pair and return the pairs with at least ``min_common`` users.

    Each row of ``tile`` holds one user's entries in the ``left`` and ``right`` movie blocks, as an array of movie ids
    and an optional array of values. Diagonal tiles supply their block only once, as ``left``. ``moments`` maps each
    additional sum's name to the factors of its terms: ``x`` for the left value and ``y`` for the right value.
    """
    is_diagonal = tile["left_block"][0] == tile["right_block"][0]
    left_ids, left_index, left_values, left_lengths = left_side = _entries(tile["left"])
    right_ids, right_index, right_values, right_lengths = (
        left_side if is_diagonal else _entries(tile["right"])
    )
    n_cells = len(left_ids) * len(right_ids)
    counts = np.zeros(n_cells, dtype=np.int64)
    sums = {name: np.zeros(n_cells) for name in moments}
    for left_pos, right_pos in _iter_product_indices(left_lengths, right_lengths):
        cells = left_index[left_pos] * len(right_ids) + right_index[right_pos]
        counts += np.bincount(cells, minlength=n_cells)
        if moments:
            factors = {"x": left_values[left_pos], "y": right_values[right_pos]}
            for name, term in moments.items():
                sums[name] += np.bincount(
                    cells,
                    reduce(np.multiply, map(factors.get, term)),
                    minlength=n_cells,
                )

    mask = counts >= min_common
    if is_diagonal:
        mask &= np.less.outer(left_ids, right_ids).ravel()
    cells = np.flatnonzero(mask)
    rows, columns = np.divmod(cells, len(right_ids))
    pairs = {
        "movie_id": left_ids[rows],
        "other_movie_id": right_ids[columns],
        "n_common": counts[cells],
    }
    return pa.table({**pairs, **{name: total[cells] for name, total in sums.items()}})


def _entries(
    side: pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray | None, np.ndarray]:
    """Unpack one side into distinct movie ids, each entry's index into them, entry values and per-user entry counts."""
    fields = side.combine_chunks().flatten()
    movies, *values = (field.flatten().to_numpy() for field in fields)
    ids, index = np.unique(movies, return_inverse=True)
    return (
        ids,
        index,
        values[0].astype(np.float64) if values else None,
        fields[0].value_lengths().to_numpy(),
    )


def _iter_product_indices(
    left_lengths: np.ndarray, right_lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the left and right entry indices of every non-zero product, in chunks of bounded size."""
    pair_counts = np.repeat(right_lengths, left_lengths)
    right_starts = np.repeat(np.cumsum(right_lengths) - right_lengths, left_lengths)
    cumulative_counts = np.cumsum(pair_counts)
    boundaries = np.searchsorted(
        cumulative_counts,
        np.arange(_PRODUCTS_PER_CHUNK, cumulative_counts[-1], _PRODUCTS_PER_CHUNK),
    )
    for left_indices in np.split(np.arange(len(pair_counts)), boundaries):
        repeats = pair_counts[left_indices]
        offsets = right_starts[left_indices] - (np.cumsum(repeats) - repeats)
        yield np.repeat(left_indices, repeats), np.repeat(offsets, repeats) + np.arange(
            repeats.sum()
        )
