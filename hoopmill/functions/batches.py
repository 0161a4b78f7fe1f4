"""Conversions between Arrow batches and NumPy arrays, for functions that run on executors."""

import numpy as np
import pyarrow as pa


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix with one row per array."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy()
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def flatten_map_entries(maps: pa.MapArray) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Return the row index, key and value of each entry in an Arrow map column."""
    offsets = maps.offsets.to_numpy()
    entry_slice = slice(offsets[0], offsets[-1])
    return (
        np.repeat(np.arange(len(maps)), np.diff(offsets)),
        maps.keys[entry_slice],
        maps.items[entry_slice],
    )


def build_map_array(
    row_indices: np.ndarray, keys: pa.Array, values: pa.Array, is_null: np.ndarray
) -> pa.MapArray:
    """Invert ``flatten_map_entries``. ``is_null`` marks the rows whose map is null."""
    offsets = row_indices.searchsorted(np.arange(len(is_null) + 1)).astype(np.int32)
    return pa.MapArray.from_arrays(
        pa.array(offsets, mask=np.append(is_null, False)), keys, values
    )
