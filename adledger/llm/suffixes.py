"""Repeated strings of a given length, found in the sorted suffixes of a block of text.

The block's Burrows-Wheeler transform is extended backwards, one character a round and all
intervals at once, which yields the common prefixes of neighbouring suffixes by increasing
length.  After ``length`` rounds the suffixes between two cuts share at least ``length``
bytes, and nothing longer is worked out.
"""

from __future__ import annotations

import numpy as np

# Never part of UTF-8 text.  Each occurrence counts as a character of its own.
SEPARATOR = 255


# What is sorted is packed into whole numbers of this many bits if it fits; that is faster.
PACKED_BITS = 63
# Bytes compared in the first sort.
FIRST_BYTES = 5


def _group_starts(places: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The first place of each place's group; ``first`` marks where groups begin."""
    numbers = np.arange(len(places), dtype=np.int32)
    return places[np.maximum.accumulate(np.where(first, numbers, 0))]


def _sorted(suffix: np.ndarray, bits: int, first_bits: int, *ranks: np.ndarray):
    """``suffix`` sorted by its ranks, then by itself, and where the ranks change.

    The first rank takes ``first_bits`` bits, the others and ``suffix`` take ``bits``.
    """
    if first_bits + len(ranks) * bits <= PACKED_BITS:
        packed = ranks[0].astype(np.int64)
        for part in (*ranks[1:], suffix):
            packed = (packed << bits) | part
        packed.sort()
        return (packed & ((1 << bits) - 1)).astype(np.int32), np.diff(packed >> bits, prepend=-1) != 0
    order = np.lexsort((suffix, *reversed(ranks)))
    return suffix[order], np.any([np.diff(rank[order], prepend=-1) != 0 for rank in ranks], axis=0)


def sorted_suffixes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(order, rank, shared) of all suffixes of ``text``, which must end with a separator.

    Prefixes of 5, 10, 20, ... bytes are compared, each round only where shorter ones tie.
    ``shared`` counts the bytes that each suffix has in common with the one before it, up
    to FIRST_BYTES.
    """
    size, bits = len(text), len(text).bit_length()
    places = np.arange(size, dtype=np.int32)
    stops = np.where(text == SEPARATOR, places, np.int32(size))
    left = np.minimum.accumulate(stops[::-1])[::-1] - places  # bytes before the separator
    padded = np.concatenate([text, np.zeros(FIRST_BYTES, np.uint8)]).astype(np.int64)
    key = np.zeros(size, np.int64)
    for byte in range(FIRST_BYTES):
        # What follows a separator does not count.
        key = (key << 8) | np.where(left >= byte, padded[byte : byte + size], 0)
    order, _ = _sorted(places, bits, 8 * FIRST_BYTES, key)
    key = key[order]
    shared = np.zeros(size, np.int32)
    unlike = key[1:] ^ key[:-1]
    for byte in range(FIRST_BYTES):
        shared[1:] += unlike < 1 << 8 * byte
    shared = np.minimum(shared, left[order])  # separators differ from each other
    first = shared < FIRST_BYTES
    tied, rank, known = places, np.empty(size, np.int32), FIRST_BYTES
    rank[order] = starts = _group_starts(places, first)
    while True:
        together = np.flatnonzero(~(first & np.append(first[1:], True)))
        if not len(together):
            return order, rank, shared
        tied, starts = tied[together], starts[together]
        suffix = order[tied]
        # Suffixes that have reached their separators tie for good: their position decides.
        second = np.where(left[suffix] < known, suffix, rank[np.minimum(suffix + known, size - 1)])
        suffix, first = _sorted(suffix, bits, bits, starts, second)
        order[tied] = suffix
        rank[suffix] = starts = _group_starts(tied, first)
        known *= 2


def shared_prefix_cuts(
    text: np.ndarray, order: np.ndarray, rank: np.ndarray, shared: np.ndarray, length: int
) -> np.ndarray:
    """Places in ``order`` whose suffix shares fewer than ``length`` bytes with the one before."""
    size = len(text)
    before = order - 1  # the first suffix is preceded by the last separator
    letter, target = text[before], rank[before]
    by_letter = np.argsort(letter, kind="stable")
    last_same = np.full(size, -1, np.int32)
    same = letter[by_letter[1:]] == letter[by_letter[:-1]]
    last_same[by_letter[1:][same]] = by_letter[:-1][same]
    # Only the first of a run of equal letters can be the first behind a cut.
    heads = np.flatnonzero(np.diff(letter, prepend=letter[:1]))
    heads_before = np.searchsorted(heads, np.arange(size + 1), "right")
    # The first sort has told the shortest common prefixes.
    start = min(FIRST_BYTES, length) - 1
    cut = np.append(shared < start, True)
    new = np.flatnonzero(shared == start)
    for common in range(start, length):
        if not len(new):
            break
        cut[new] = True
        if common < 4 * FIRST_BYTES or common % 8 == 0:
            # Intervals may have been cut since; then some places are visited twice.
            edges = np.flatnonzero(cut)
        skipped = heads_before[new]
        sizes = heads_before[edges[np.searchsorted(edges, new, "right")] - 1] - skipped
        upto = np.cumsum(sizes)
        behind = heads[np.arange(upto[-1]) + np.repeat(skipped - upto + sizes, sizes)]
        # The first of each letter behind a cut starts a new interval one byte deeper.
        behind = behind[last_same[behind] < np.repeat(new, sizes)]
        found = np.concatenate([target[new], target[behind]])
        new = np.sort(found[~cut[found]])
        new = new[np.diff(new, prepend=-1) > 0]
    return np.flatnonzero(cut[:size])


def repeated_windows(pieces: list[bytes], copies: list[int], length: int) -> list[np.ndarray]:
    """For each piece, whether the ``length`` bytes from each position occur elsewhere too.

    A piece stands for ``copies`` equal ones.  Only positions with ``length`` bytes before
    the piece's end are reported.
    """
    mark = bytes([SEPARATOR])
    text = np.frombuffer(mark.join([*pieces, b""]), np.uint8)
    sizes = np.array([max(len(piece) - length + 1, 0) for piece in pieces])
    ends = np.cumsum([len(piece) + 1 for piece in pieces])
    weight = np.zeros(len(text), np.int64)
    for piece, end, windows, count in zip(pieces, ends, sizes, copies):
        begin = end - 1 - len(piece)
        weight[begin : begin + windows] = count
    order, rank, shared = sorted_suffixes(text)
    edges = shared_prefix_cuts(text, order, rank, shared, length)
    total = np.add.reduceat(weight[order], edges)
    often = np.zeros(len(text), bool)
    often[order] = np.repeat(total > 1, np.diff(np.append(edges, len(text))))
    return [
        often[end - 1 - len(piece) :][:windows] for piece, end, windows in zip(pieces, ends, sizes)
    ]
