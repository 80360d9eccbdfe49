"""NumPy and Arrow helpers for code that runs on the executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting the values at the offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def positions_in_runs(offsets: np.ndarray) -> np.ndarray:
    """Return each value's zero-based index within its run."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values with the bijective SplitMix64 mixing function."""
    values = values.astype(np.uint64) + 0x9E3779B97F4A7C15
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a hash for each sliding window of ``window_size`` consecutive hashes."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    combined = hashes[:num_windows].copy()
    for offset in range(1, window_size):
        combined *= 0xD1342543DE82EF95
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)


def utf8_buffers(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' UTF-8 bytes and each string's offset into it."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_object_array(strings: pa.Array) -> np.ndarray:
    """Convert Arrow strings or binaries to a NumPy object array; several times faster than ``to_pylist``."""
    return strings.to_numpy(zero_copy_only=False)


def bounded_slices(
    sizes: pa.Array, max_size: int, max_rows: int = 10_000
) -> Iterator[slice]:
    """Yield row slices bounded by total size and row count. An oversized row gets its own slice."""
    offsets = lengths_to_offsets(sizes.fill_null(0).to_numpy())
    start = 0
    while start < len(sizes):
        size_limited_end = (
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        )
        end = min(max(size_limited_end, start + 1), start + max_rows)
        yield slice(start, end)
        start = end


def iter_text_blocks(
    batches: Iterable[pa.Array], max_bytes: int
) -> Iterator[pa.StringArray]:
    """Yield texts in size-bounded blocks to limit task memory, replacing nulls with empty strings."""
    for texts in batches:
        for block_slice in bounded_slices(pc.binary_length(texts), max_bytes):
            # Arrow's pool would retain memory freed by earlier blocks and tasks, so NumPy couldn't reuse it.
            pa.default_memory_pool().release_unused()
            yield texts[block_slice].fill_null("").cast(pa.string())
