"""Hashes of the words and word shingles of many texts at once, computed on Arrow's own buffers."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of a 64-bit value over the whole value."""
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        h = (h ^ (h >> np.uint64(33))) * np.uint64(factor)
    return h ^ (h >> np.uint64(33))


# What each byte adds to a word's hash; A-Z count as a-z.
BYTES = mix(np.arange(1, 257, dtype=np.uint64))
BYTES[ord("A") : ord("Z") + 1] = BYTES[ord("a") : ord("z") + 1]
BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


@lru_cache(maxsize=4)
def _powers(base: np.uint64, count: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(count - 1, base)]))


def pieces(batch: pa.RecordBatch, column: str = "text", most: int = 1 << 20):
    """Cuts a batch into runs of whole rows with about ``most`` bytes of text each, to bound memory."""
    if not len(batch):
        return
    texts = batch.column(column)
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    cuts = np.flatnonzero(np.diff((ends[1:] - ends[0]) // most)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(batch)]):
        yield batch.slice(int(start), int(end - start))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text begins (with the end as last item)."""
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if ends[-1] == ends[0]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]], ends - ends[0]


def word_spans(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of ``text_bytes`` begins and ends."""
    inside = np.concatenate([[False], ~BLANK[data], [False]])
    new_text = np.zeros(len(data) + 1, bool)
    new_text[ends] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | new_text))
    return starts, np.flatnonzero(inside[:-1] & (~inside[1:] | new_text))


def windows(texts: pa.Array, most: int = 1 << 22) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """The texts, with the number of each; a single long text in parts of about ``most`` bytes, each ending with a blank."""
    data, ends = text_bytes(texts)
    if len(texts) > 1 or len(data) <= most:
        yield texts, np.arange(len(texts))
        return
    blanks, cuts = np.flatnonzero(BLANK[data]), [0]
    while len(data) - cuts[-1] > most and (at := np.searchsorted(blanks, cuts[-1] + most)) < len(blanks):
        cuts.append(int(blanks[at]))
    for start, end in zip(cuts, [*cuts[1:], len(data)]):
        yield pa.array([data[start:end].tobytes() + b" "], pa.binary()).cast(pa.string()), np.zeros(1, np.int64)


def span_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, most: int = 1 << 22) -> np.ndarray:
    """The hashes of spans of bytes, such as words; A-Z count as a-z.

    The spans come in order and don't overlap.  Long data are worked on in parts
    of about ``most`` bytes, as the sums need many times their size.
    """
    if len(data) > most and len(starts) > 1:
        cuts = np.unique(np.searchsorted(starts, np.arange(0, len(data), most)))
        cuts = [*cuts[cuts < len(starts)].tolist(), len(starts)]
        parts = [(a, b, starts[a], stops[b - 1]) for a, b in zip(cuts, cuts[1:])]
        return np.concatenate(
            [span_hashes(data[low:high], starts[a:b] - low, stops[a:b] - low, len(data)) for a, b, low, high in parts]
        )
    size = 1 << int(len(data)).bit_length()
    sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTES[data] * _powers(BASE, size)[: len(data)])])
    return mix((sums[stops] - sums[starts]) * _powers(INVERSE, size)[starts])


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of all texts, and where each text's words begin (with the end as last item).

    Words are runs without blanks, compared without the case of A-Z.  Null
    texts have no words.
    """
    data, ends = text_bytes(texts)
    starts, stops = word_spans(data, ends)
    return span_hashes(data, starts, stops), np.searchsorted(starts, ends)


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Each text's distinct shingles of ``words`` words, sorted.

    A text with fewer words has its whole sequence as its only shingle, and a
    text without words has none.
    """
    hashes, begins = word_hashes(texts)
    whole = hashes.copy()
    for step in range(1, words):
        whole[:-step] = mix(whole[:-step]) + hashes[step:]
    sets = []
    for start, end in zip(begins[:-1].tolist(), begins[1:].tolist()):
        if end - start >= words:
            sets.append(np.unique(whole[start : end - words + 1]))
        else:
            only = hashes[start : min(start + 1, end)].copy()
            for at in range(start + 1, end):
                only = mix(only) + hashes[at]
            sets.append(only)
    return sets
