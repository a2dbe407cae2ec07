"""Byte-pair merging with a heap of pairs over a linked list of symbols."""

from __future__ import annotations

from heapq import heapify, heappop, heappush

GONE = -1


def merge_pairs(symbols: list[int], rank: dict[tuple[int, int], int], merged: list[int]) -> int:
    """Merges adjacent symbols in place until no known pair is left; returns the number of merges.

    Of all adjacent pairs, the one with the lowest rank goes first, and of equal
    ones the leftmost.  ``rank`` tells a pair's rank, and ``merged`` the symbol
    that stands for the pair of each rank.  The right symbol of a merged pair
    becomes ``GONE``.  The time grows with n log n for n symbols, so that one
    endless word does no harm; the memory is about 150 bytes for each symbol.
    """
    size = len(symbols)
    before, after = list(range(-1, size - 1)), list(range(1, size + 1))
    # An entry holds a pair's rank and, below it, the place of its left symbol.
    heap = [
        found * size + at for at, pair in enumerate(zip(symbols, symbols[1:])) if (found := rank.get(pair)) is not None
    ]
    heapify(heap)
    merges = 0
    while heap:
        lowest, at = divmod(heappop(heap), size)
        right = after[at]
        # The symbols of an old entry may have been merged with others since.
        if right == size or rank.get((symbols[at], symbols[right])) != lowest:
            continue
        symbols[at], symbols[right] = merged[lowest], GONE
        merges += 1
        after[at] = beyond = after[right]
        if beyond < size:
            before[beyond] = at
            if (found := rank.get((symbols[at], symbols[beyond]))) is not None:
                heappush(heap, found * size + at)
        if (left := before[at]) >= 0 and (found := rank.get((symbols[left], symbols[at]))) is not None:
            heappush(heap, found * size + left)
    return merges
