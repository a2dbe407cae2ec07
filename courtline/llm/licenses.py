"""Finds the licence notices in texts by comparing them with templates.

Texts and templates are reduced to their words: letters and digits, without
case or punctuation.  Stretches of a text, of every length that can reach the
limit, are compared with a template by the Dice coefficient of their word pairs,
twice the common pairs divided by all pairs.  So notices are found inside longer
texts, wrapped over lines, shortened or slightly changed.  Templates that share
too few pairs with all of a text are ruled out before.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from courtline.llm.license_templates import TEMPLATES
from courtline.llm.shingles import mix, pieces, span_hashes, text_bytes, word_spans

SPACE = ord(" ")
# Each byte, or a blank for ASCII signs.
PLAIN = np.array([b if b >= 128 or chr(b).isalnum() else SPACE for b in range(256)], np.uint8)


class Match(NamedTuple):
    """A stretch of a text that resembles a template: pairs in common less pairs without match, coefficient, first word and end."""

    gain: float
    dice: float
    first: int
    end: int
    license: str


def without_signs(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with blanks in place of ASCII and Latin-1 signs, dashes and typographic quotes."""
    plain = PLAIN[data]
    latin = np.flatnonzero(data == 0xC2)
    general = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))
    for start, length in ((latin, 2), (general, 3)):
        for step in range(length):
            plain[start + step] = SPACE
    return plain


def word_pairs(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words paired with the next one, where each text's words begin, and each word's first byte and end.

    The last word of a text has the next text's first word in its pair.
    """
    plain = without_signs(data)
    starts, stops = word_spans(plain, ends)
    hashes = span_hashes(plain, starts, stops)
    return mix(hashes) + np.append(hashes[1:], np.uint64(0)), np.searchsorted(starts, ends), starts, stops


class TemplateIndex:
    """Licence templates by their word pairs."""

    def __init__(self, templates: list[tuple[str, str]], least: float):
        self.licenses, self.least = [license for license, _ in templates], least
        pairs, begins, *_ = word_pairs(*text_bytes(pa.array([wording for _, wording in templates], pa.string())))
        own = [pairs[start : end - 1] for start, end in zip(begins[:-1], begins[1:])]
        self.keys = np.unique(np.concatenate(own))
        # How often each template (column) has each pair (row).
        self.counts = np.stack([np.bincount(np.searchsorted(self.keys, o), minlength=len(self.keys)) for o in own], 1)
        self.sizes = self.counts.sum(0)

    def known(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The places of all pairs that some template has, and their rows in ``counts``."""
        rows = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        places = np.flatnonzero(self.keys[rows] == pairs)
        return places, rows[places]

    def matches(self, places: np.ndarray, rows: np.ndarray, size: int) -> list[Match]:
        """The notices in a text of ``size`` pairs, strongest first; none overlaps a stronger one."""
        present, times = np.unique(rows, return_counts=True)
        shared = np.minimum(times[:, None], self.counts[present]).sum(0)
        # A stretch has at least as many pairs as it shares, so fewer common ones can't reach the limit.
        fewest = self.least * self.sizes / (2 - self.least) - 1e-9
        queue = []
        for template in np.flatnonzero(shared >= fewest).tolist():
            stretches = Stretches(self, template, places, rows)
            for start in stretches.starts(fewest[template]).tolist():
                if match := stretches.best(start, size + 1):
                    queue.append((-match.gain, -match.dice, match.first, match.license, template, start, match, stretches))
        heapq.heapify(queue)
        taken, kept = np.zeros(size + 1, bool), []
        while queue:
            *_, template, start, match, stretches = heapq.heappop(queue)
            held = np.flatnonzero(taken[match.first : match.end])
            if not len(held):
                taken[match.first : match.end] = True
                kept.append(match)
            elif held[0] and (match := stretches.best(start, match.first + int(held[0]))):
                # What lies before the stronger notice may still be one.
                heapq.heappush(queue, (-match.gain, -match.dice, match.first, match.license, template, start, match, stretches))
        return kept


class Stretches:
    """The stretches of a text that begin and end with a word pair of one template."""

    def __init__(self, index: TemplateIndex, template: int, places: np.ndarray, rows: np.ndarray):
        self.license, self.least, self.size = index.licenses[template], index.least, int(index.sizes[template])
        self.longest = self.size * (2 - self.least) / self.least + 1e-9
        counts = index.counts[:, template]
        own = np.flatnonzero(counts[rows])
        by_row = own[np.argsort(rows[own], kind="stable")]
        place, row = places[by_row], rows[by_row]
        # A pair counts only as often as the template has it, so not where that many equal ones precede it in the stretch.
        back = np.arange(len(by_row)) - counts[row]
        before = np.where((back >= 0) & (row[back] == row), place[back], -1)
        order = np.argsort(place)
        self.places, self.before = place[order], before[order]

    def starts(self, fewest: float) -> np.ndarray:
        """Where in ``places`` a stretch with at least ``fewest`` common pairs can begin."""
        ends = np.searchsorted(self.places, self.places + self.longest, "left")
        return np.flatnonzero(ends - np.arange(len(ends)) >= fewest)

    def best(self, start: int, end: int) -> Match | None:
        """The strongest stretch from the given start whose words lie before ``end``, if one reaches the limit."""
        first = int(self.places[start])
        stop = int(np.searchsorted(self.places, min(first + self.longest, end - 1), "left"))
        if stop <= start:
            return None
        common = np.cumsum(self.before[start:stop] < first)
        total = self.places[start:stop] - first + 1 + self.size
        gain = np.where(2 * common >= self.least * total - 1e-9, 2 * common - total / 2, -np.inf)
        last = int(np.argmax(gain))
        if gain[last] == -np.inf:
            return None
        dice = 2 * int(common[last]) / int(total[last])
        return Match(float(gain[last]), dice, first, int(self.places[start + last]) + 2, self.license)


def find_licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """Find the licence notices of every text.

    ``docs`` has doc_id (a number) and text; other columns are ignored.
    ``templates`` has pairs of a licence and its wording, of two words at least;
    a notice is a stretch with a Dice coefficient of ``least`` or more.  Returns
    one row per row of ``docs``: doc_id and notices, an array of license, dice
    and excerpt (the words of the text), strongest first: the one with
    most word pairs in common, less half of all others.  Of equally strong notices
    the earlier one comes first, and of licences with the same wording the first
    by name counts.  Texts that are null, empty or without a notice have an empty
    array.  Repeated rows are scanned alike, and an empty table gives an empty
    result.  Whole texts are scanned, however long.
    """
    index = TemplateIndex(templates, least)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                data, ends = text_bytes(piece.column("text"))
                pairs, begins, starts, stops = word_pairs(data, ends)
                places, rows = index.known(pairs)
                notices = []
                for start, end in zip(begins[:-1].tolist(), begins[1:].tolist()):
                    low, high = np.searchsorted(places, [start, end - 1]) if end > start else (0, 0)
                    found = index.matches(places[low:high] - start, rows[low:high], end - start - 1) if high > low else []
                    notices.append(
                        [
                            {
                                "license": m.license,
                                "dice": m.dice,
                                "excerpt": data[starts[start + m.first] : stops[start + m.end - 1]].tobytes().decode(),
                            }
                            for m in found
                        ]
                    )
                kind = pa.list_(pa.struct([("license", pa.string()), ("dice", pa.float64()), ("excerpt", pa.string())]))
                yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(notices, kind)], ["doc_id", "notices"])

    schema = "doc_id long, notices array<struct<license string, dice double, excerpt string>>"
    return docs.select("doc_id", "text").mapInArrow(scan, schema)
