"""Build a shard's suffix array (SA-IS) and permuted longest common prefix (PLCP) array.

SA-IS follows Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure
Induced-Sorting" (2009). PLCP follows Kärkkäinen, Manzini and Puglisi, "Permuted
Longest-Common-Prefix Array" (2009). A text is an array of symbols ending in a unique zero sentinel.
"""

import numpy as np

from floodmark.llm.arrays import lengths_to_offsets, rank_in_run

_EMPTY = -1


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of the suffixes of ``text`` in lexicographic order."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms).astype(np.int32)
    bucket_sizes = _bucket_sizes(text, is_s_type)

    initial_order = _induced_sort(
        text,
        is_s_type,
        bucket_sizes,
        lms_positions[_stable_argsort(text[lms_positions])],
    )
    lms_order = (np.cumsum(is_lms, dtype=np.int32) - 1)[
        initial_order[is_lms[initial_order]]
    ]
    del initial_order
    names = _name_lms_substrings(text, lms_positions, lms_order)
    if names.max() + 1 < len(names):
        lms_order = suffix_array(names)
    return _induced_sort(text, is_s_type, bucket_sizes, lms_positions[lms_order])


def permuted_lcp_array(
    text: np.ndarray, suffix_order: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's predecessor in the suffix array and the length of their common prefix.

    If both suffixes are preceded by the same symbol, the length is one less than at the previous
    position, so only the remaining (irreducible) positions are compared.
    """
    previous = np.empty_like(suffix_order)
    previous[suffix_order] = np.roll(suffix_order, 1)
    irreducible = np.flatnonzero(np.roll(text, 1) != text[previous - 1]).astype(
        np.int32
    )
    match_ends = np.arange(len(text), dtype=np.int32)
    limit = len(text) - 1 - np.maximum(irreducible, previous[irreducible])
    match_ends[irreducible] += _match_lengths(
        text, irreducible, previous[irreducible], limit
    )
    return previous, np.maximum.accumulate(match_ends) - np.arange(
        len(text), dtype=np.int32
    )


def _classify(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes (smaller than the next). A run of equal symbols takes the type of its last."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    run_is_s_type = np.append(text[run_ends] < text[run_ends + 1], True)
    return np.repeat(run_is_s_type, np.diff(run_ends, prepend=-1, append=len(text) - 1))


def _bucket_sizes(text: np.ndarray, is_s_type: np.ndarray) -> np.ndarray:
    """Count the L-type and S-type suffixes that start with each symbol."""
    return np.bincount(
        2 * text.astype(np.int32) + is_s_type, minlength=2 * int(text.max()) + 2
    ).reshape(-1, 2)


def _name_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Dense-rank the sorted leftmost S-type (LMS) substrings and return the ranks in text order."""
    starts = lms_positions[lms_order]
    lengths = np.diff(lms_positions, append=np.int32(len(text) - 1))[lms_order] + 1
    is_equal = lengths[1:] == lengths[:-1]
    candidates = np.flatnonzero(is_equal)
    is_equal[candidates] = (
        _match_lengths(
            text, starts[candidates], starts[candidates + 1], lengths[candidates]
        )
        == lengths[candidates]
    )
    names = np.zeros(len(lms_order), np.int32)
    names[lms_order[1:]] = np.cumsum(~is_equal)
    return names


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, bucket_sizes: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Induce L-type suffixes from the seeds in a forward scan, then S-type suffixes from those in a backward scan."""
    symbols = text.astype(np.int32)
    l_suffixes = _scan(symbols, ~is_s_type, bucket_sizes[:, 0], seeds)
    reversed_s_sizes = bucket_sizes[::-1, 1].copy()
    reversed_s_sizes[-1] = 0  # The sentinel is never induced and always sorts first.
    l_seeds = l_suffixes[is_s_type[l_suffixes - 1] & (l_suffixes > 0)]
    s_suffixes = _scan(
        len(bucket_sizes) - 1 - symbols, is_s_type, reversed_s_sizes, l_seeds[::-1]
    )

    is_l_slot = np.repeat(
        np.tile([True, False], len(bucket_sizes)), bucket_sizes.ravel()
    )
    suffix_order = np.empty(len(text), np.int32)
    suffix_order[is_l_slot] = l_suffixes
    suffix_order[~is_l_slot] = np.append(np.int32(len(text) - 1), s_suffixes[::-1])
    return suffix_order


def _scan(
    symbols: np.ndarray,
    type_mask: np.ndarray,
    bucket_sizes: np.ndarray,
    seeds: np.ndarray,
) -> np.ndarray:
    """Sort the suffixes in ``type_mask``, appending each to its bucket when the scan reaches its successor.

    All entries before the first empty slot are final, so they are processed in one vectorised step.
    """
    seed_counts = np.bincount(symbols[seeds], minlength=len(bucket_sizes))
    heads = lengths_to_offsets(bucket_sizes + seed_counts)[:-1]
    is_output_slot = np.repeat(
        np.tile([True, False], len(bucket_sizes)),
        np.column_stack([bucket_sizes, seed_counts]).ravel(),
    )
    queue = np.full(len(is_output_slot), _EMPTY, np.int32)
    queue[~is_output_slot] = seeds
    preceding = np.append(
        np.int32(_EMPTY), np.where(type_mask[:-1], symbols[:-1], np.int32(_EMPTY))
    )

    position, look_ahead = 0, 64
    while position < len(queue):
        block = queue[position : position + look_ahead]
        if block[first_empty := block.argmin()] == _EMPTY:
            block = block[:first_empty]
        position = position + len(block)
        look_ahead = min(64 + 4 * len(block), 1 << 15)
        buckets = preceding.take(block)
        inducing = (buckets != _EMPTY).nonzero()[0]
        if len(inducing):
            inducing = inducing[_stable_argsort(buckets[inducing])]
            buckets = buckets[inducing].astype(np.intp)
            slots = heads[buckets] + rank_in_run(buckets)
            queue[slots] = block[inducing] - 1
            np.add.at(heads, buckets, 1)
    return queue[is_output_slot]


def _stable_argsort(symbols: np.ndarray) -> np.ndarray:
    """Compute a stable argsort by sorting packed (symbol, index) keys, which is several times faster."""
    keys = (symbols.astype(np.int64) << 32) | np.arange(len(symbols))
    keys.sort()
    return keys & 0xFFFFFFFF


def _match_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limit: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of each position pair, up to ``limit``, comparing 8 bytes at a time."""
    symbols_per_word = 8 // text.itemsize
    symbol_bits = 8 * text.itemsize
    padded = np.append(text, np.zeros(symbols_per_word, text.dtype))
    words = np.ndarray(len(text), "<u8", padded, strides=text.itemsize)
    lengths = limit.copy()
    pending = np.arange(len(left))
    offset = 0
    while len(pending):
        difference = words[left[pending] + offset] ^ words[right[pending] + offset]
        matching_bits = np.bitwise_count(
            ~difference & (difference - np.uint64(1))
        ).astype(np.int32)
        lengths[pending] = offset + matching_bits // symbol_bits
        offset += symbols_per_word
        pending = pending[(difference == 0) & (limit[pending] > offset)]
    return np.minimum(lengths, limit)
