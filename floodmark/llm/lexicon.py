"""Token id cache that encodes each distinct word once per task.

Throughout the package, token ids are stored as binary values of little-endian unsigned 32-bit
integers, the format that a training data loader memory-maps.
"""

import os
from collections.abc import Callable
from itertools import repeat

import numpy as np
import pyarrow as pa

from floodmark.llm.arrays import to_bytes_list

TOKEN_ID_DTYPE = np.dtype("<u4")


def resolve_vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


class WordEncodingCache:
    """Cache of ``encode`` results that is cleared after it grows beyond ``limit`` words."""

    def __init__(
        self, encode: Callable[[list[bytes]], pa.Array], limit: int = 1_300_000
    ):
        self._encode, self._limit = encode, limit
        self._forget()

    def ids_of(self, words: pa.DictionaryArray) -> pa.Array:
        """Return the packed token ids for each word."""
        if len(self._slots) > self._limit:
            self._forget()
        distinct_words = to_bytes_list(words.dictionary)
        slots = np.fromiter(
            map(self._slots.get, distinct_words, repeat(-1)),
            np.int64,
            len(distinct_words),
        )
        cache_misses = np.flatnonzero(slots < 0)
        if len(cache_misses):
            new_words = [distinct_words[index] for index in cache_misses.tolist()]
            slots[cache_misses] = len(self._ids) + np.arange(len(new_words))
            self._ids = pa.concat_arrays([self._ids, self._encode(new_words)])
            self._slots.update(zip(new_words, slots[cache_misses].tolist()))
        return self._ids.take(slots).take(words.indices)

    def _forget(self) -> None:
        self._slots: dict[bytes, int] = {}
        self._ids = pa.array([], pa.binary())
