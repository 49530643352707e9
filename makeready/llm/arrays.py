"""Shared Arrow and NumPy helpers that run inside executor tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def rechunk_batches(
    batches: Iterable[pa.RecordBatch],
    column: str,
    chunk_bytes: int,
    row_bytes: int = 64,
) -> Iterator[pa.RecordBatch]:
    """Rechunk batches by size, ending each chunk with the row that reaches ``chunk_bytes``.

    A row's size is its byte length in ``column`` plus ``row_bytes``, which caps rows per chunk.
    """
    buffered, remaining_bytes = [], chunk_bytes
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        end_offsets = np.cumsum(sizes.astype(np.int64) + row_bytes)
        while len(end_offsets) and end_offsets[-1] >= remaining_bytes:
            num_rows = int(np.searchsorted(end_offsets, remaining_bytes)) + 1
            yield pa.concat_batches([*buffered, batch[:num_rows]])
            batch = batch[num_rows:]
            end_offsets = end_offsets[num_rows:] - end_offsets[num_rows - 1]
            buffered, remaining_bytes = [], chunk_bytes
        if len(end_offsets):
            buffered.append(batch)
            remaining_bytes -= end_offsets[-1]
    if buffered:
        yield pa.concat_batches(buffered)
    # Python workers outlive their tasks and would otherwise hold this memory while the JVM runs.
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace; return the vocabulary and each word's id and row index."""
    return encode_words(pc.ascii_split_whitespace(texts.fill_null("")))


def encode_words(word_lists: pa.ListArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode words; return the vocabulary and each non-empty word's id and row index."""
    encoded = word_lists.flatten().dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    row_indices = np.repeat(
        np.arange(len(word_lists), dtype=np.int32),
        word_lists.value_lengths().to_numpy(),
    )
    is_non_empty = word_ids != pc.index(encoded.dictionary, "").as_py()
    return encoded.dictionary, word_ids[is_non_empty], row_indices[is_non_empty]


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into a single array."""
    indices = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    indices += np.arange(len(indices))
    return indices
