"""Helpers for processing Arrow batches in Python workers."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 2 << 20
_CACHE_BYTES = 32 << 20
_SPACE_BYTE = 0x20
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of whole texts, a few megabytes each, to bound the size of derived arrays."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    slice_starts = np.unique(byte_offsets // _SLICE_BYTES, return_index=True)[
        1
    ].tolist()
    for start, end in zip(slice_starts, [*slice_starts[1:], len(texts)]):
        yield texts[start:end]


class ChunkEncoder:
    """Encodes texts as integer codes, calling the underlying encoder only for uncached chunks.

    Texts are split before each space that follows a visible character, so the encoder's tokens must
    never span such a boundary. Most chunks repeat, so most of the work is a cache lookup in Arrow.
    """

    def __init__(self, encode: Callable[[list[str]], Sequence[Sequence[int]]]):
        self._encode = encode
        self._chunks = pa.array([], pa.large_string())
        self._codes = pa.array([], pa.list_(pa.uint32()))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened codes and their per-text offsets. `texts` must not contain nulls."""
        chunks, chunk_offsets = _split_into_chunks(texts)
        chunks = chunks.dictionary_encode()
        codes = self._look_up(chunks.dictionary).take(chunks.indices)
        offsets = lengths_to_offsets(pc.list_value_length(codes).to_numpy())
        return codes.flatten().to_numpy(), offsets[chunk_offsets]

    def _look_up(self, unique_chunks: pa.Array) -> pa.Array:
        # Use the cache as the probe side, so the hash table is built from the smaller array.
        match_indices = (
            pc.index_in(self._chunks, value_set=unique_chunks).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(unique_chunks), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        misses = unique_chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(len(misses))
        encoded = pa.array(self._encode(misses.to_pylist()), self._codes.type)
        codes = pa.concat_arrays([self._codes, encoded])
        if self._chunks.nbytes + self._codes.nbytes < _CACHE_BYTES:
            self._chunks, self._codes = pa.concat_arrays([self._chunks, misses]), codes
        return codes.take(cache_indices)


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into zero-copy chunks, and return the chunks and their per-text offsets."""
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    data = data.slice(offsets[0], offsets[-1] - offsets[0])
    offsets = offsets - offsets[0]
    content = np.frombuffer(data, np.uint8)
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[2:-1] = (content[2:] == _SPACE_BYTE) & (content[1:-1] > _SPACE_BYTE)
    after_multibyte = 2 + np.flatnonzero(is_boundary[2:-1] & (content[1:-1] >= 0x80))
    is_boundary[
        after_multibyte[np.isin(content[after_multibyte - 2], _WIDE_SPACE_BYTES)]
    ] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data
    )
    return chunks, np.searchsorted(boundaries, offsets)
