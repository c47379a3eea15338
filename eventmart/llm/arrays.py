"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of whole rows with about `chunk_bytes` of `text` each, to bound memory use."""
    for batch in batches:
        byte_offsets = sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1]
        _, start_rows, row_counts = np.unique(
            byte_offsets // chunk_bytes, return_index=True, return_counts=True
        )
        yield from map(batch.slice, start_rows.tolist(), row_counts.tolist())


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def flatten_list_array(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the size of each list."""
    sizes = pc.list_value_length(list_array).fill_null(0)
    return np.asarray(pc.list_flatten(list_array)), np.asarray(sizes, np.int64)


def bytes_of(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string array's bytes and the string offsets into it."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `bytes_of`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the text offsets into them."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return code_points, sizes_to_offsets(
        np.array([len(text) for text in texts], np.int64)
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """View each 8-byte sliding window as a big-endian uint64, preserving lexicographic order."""
    return np.ndarray(max(len(data) - 7, 0), ">u8", data, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_ngrams(code_points: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a 32-bit hash of each n-gram of `ngram_size` code points."""
    hashes = np.full(
        max(len(code_points) - ngram_size + 1, 0), ngram_size << 24, np.uint32
    )
    for offset in range(ngram_size):
        hashes ^= code_points[offset : offset + len(hashes)]
        hashes *= np.uint32(0x9E3779B1)
        hashes ^= hashes >> 15
    return hashes


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values, in log(width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
