"""Word-level caching that runs the tokenizer only on cache misses.

A tokenizer never merges certain adjacent bytes. Splitting a text between those bytes, encoding each
word and concatenating the token IDs gives exactly the IDs of the full text, at a tenth of the cost.
"""

from collections.abc import Callable
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadcast.llm.arrays import (
    ArrowColumn,
    flatten_bytes,
    sizes_to_offsets,
    unflatten_bytes,
)

ID_TYPE = np.dtype("<u4")
MAX_WORDS = 400_000
MAX_WORD_BYTES = 40

# Each tokenizer call has the overhead of encoding several words, so uncached words are concatenated into chunks.
_WORDS_PER_CHAIN = 64


class WordCache:
    """A caching wrapper around ``encode``, a lossless batch tokenizer.

    ``token_sizes`` holds the byte length of each token. ``can_split[left, right]`` is true if a
    text can be split between those two byte values.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], list[list[int]]],
        token_sizes: np.ndarray,
        can_split: np.ndarray,
    ):
        self._encode = encode
        self._token_sizes = token_sizes
        self._can_cut = can_split
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
        """Encode valid UTF-8 texts into flattened token IDs and per-text offsets ending with the total count."""
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._can_cut.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = unflatten_bytes(data, word_offsets).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            ids.view(ID_TYPE),
            id_offsets[np.searchsorted(word_offsets, offsets)] // ID_TYPE.itemsize,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        cached_ids = pa.array(
            list(map(self._known.get, words.to_numpy(zero_copy_only=False))),
            pa.large_binary(),
        )
        if not cached_ids.null_count:
            return cached_ids
        new_words = words.filter(cached_ids.is_null())
        new_ids = self._tokenize(new_words)
        self._remember(new_words, new_ids)
        return pc.replace_with_mask(cached_ids, cached_ids.is_null(), new_ids)

    def _tokenize(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(words)
        is_chunk_boundary = np.arange(len(offsets)) % _WORDS_PER_CHAIN == 0
        is_chunk_boundary[1:-1] |= ~self._can_cut[
            data[offsets[1:-1] - 1], data[offsets[1:-1]]
        ]
        is_chunk_boundary[-1] = True
        chunks = (
            unflatten_bytes(data, offsets[is_chunk_boundary])
            .cast(pa.large_string())
            .to_pylist()
        )
        ids = np.fromiter(chain.from_iterable(self._encode(chunks)), ID_TYPE)
        id_offsets = np.searchsorted(sizes_to_offsets(self._token_sizes[ids]), offsets)
        return unflatten_bytes(ids.view(np.uint8), id_offsets * ID_TYPE.itemsize)

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        """Cache short words. A full cache evicts its newest entries, since frequent words tend to appear early."""
        is_cacheable = pc.less_equal(pc.binary_length(words), MAX_WORD_BYTES)
        entries = zip(
            *(
                column.filter(is_cacheable).to_numpy(zero_copy_only=False)
                for column in (words, ids)
            ),
            strict=True,
        )
        if len(self._known) >= MAX_WORDS:
            for _ in range(MAX_WORDS // 4):
                self._known.popitem()
        self._known.update(islice(entries, MAX_WORDS - len(self._known)))
