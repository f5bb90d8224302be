"""Pairwise set intersection sizes, computed as a product of sparse incidence matrices."""

import numpy as np

from voltledger.llm.arrays import RaggedArray, parent_indices, concat_ranges

_SPARSE_COLUMN_THRESHOLD = 8
_PANEL_COLUMNS = 2048


def intersection_sizes(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Return the intersection size of each set in ``left`` with each set in ``right``.

    With a row per set and a column per value, this is ``left`` times the transpose of ``right``.
    Sparse columns are accumulated entry by entry, and the rest are multiplied in dense panels.
    """
    n_left = len(left.offsets) - 1
    n_right = len(right.offsets) - 1
    order = np.argsort(right.values)
    right_values = right.values[order]
    right_rows = parent_indices(right.offsets)[order]
    left_rows = parent_indices(left.offsets)
    starts = np.searchsorted(right_values, left.values)
    counts = np.searchsorted(right_values, left.values, "right") - starts

    is_sparse = counts <= _SPARSE_COLUMN_THRESHOLD
    flat_idx = np.repeat(left_rows[is_sparse] * n_right, counts[is_sparse])
    flat_idx += right_rows[concat_ranges(starts[is_sparse], counts[is_sparse])]
    product = np.bincount(flat_idx, minlength=n_left * n_right).reshape(n_left, n_right)
    if is_sparse.all():
        return product

    dense, first_idx, column = np.unique(
        starts[~is_sparse], return_index=True, return_inverse=True
    )
    left_rows = left_rows[~is_sparse]
    counts = counts[~is_sparse][first_idx]
    for offset in range(0, len(dense), _PANEL_COLUMNS):
        panel = np.arange(offset, min(offset + _PANEL_COLUMNS, len(dense)))
        in_panel = (column >= offset) & (column <= panel[-1])
        left_panel = np.zeros((n_left, len(panel)), np.float32)
        left_panel[left_rows[in_panel], column[in_panel] - offset] = 1
        right_panel = np.zeros((len(panel), n_right), np.float32)
        matching_rows = right_rows[concat_ranges(dense[panel], counts[panel])]
        right_panel[np.repeat(panel - offset, counts[panel]), matching_rows] = 1
        product += (left_panel @ right_panel).astype(np.int64)
    return product
