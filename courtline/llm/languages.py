"""Telling the language of texts, word by word, with a linear-chain conditional random field.

Every word gets a score per language from its character trigrams, its affixes
and a lexicon of words that belong to one language.  Learned transitions say how
readily a text changes its language from one word to the next, and the
forward-backward algorithm gives each word's probabilities in its context.  So
code-switched texts are labelled word by word; a document's language is the one
with the largest share.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.samples import bounded_sample
from courtline.llm.shingles import BLANK, pieces, text_bytes, windows, word_hashes, word_spans

UNKNOWN = "und"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Sequences have at most so many words; longer texts are cut into several.
LENGTH = 64
# So many sequences are trained on at a time, to bound memory.
BATCH = 2048
# Trigrams, prefixes and suffixes are hashed into tables of this size.
BITS = 16

LETTERS = np.arange(256, dtype=np.uint32)
LETTERS[ord("A") : ord("Z") + 1] += 32
LETTERS[BLANK] = 0


@dataclass
class Lexicon:
    """Words that belong to one language: their sorted hashes and languages."""

    words: np.ndarray
    language: np.ndarray

    @classmethod
    def learn(cls, hashes: np.ndarray, labels: np.ndarray, languages: int, least: int = 3, share: float = 0.8) -> Lexicon:
        words, at = np.unique(hashes, return_inverse=True)
        counts = np.bincount(at * languages + labels, minlength=len(words) * languages).reshape(-1, languages)
        total = counts.sum(1)
        clear = (total >= least) & (counts.max(1, initial=0) >= share * total)
        return cls(words[clear], counts[clear].argmax(1))

    def find(self, hashes: np.ndarray, languages: int) -> np.ndarray:
        """Each word's language, or ``languages`` if the lexicon doesn't hold it."""
        if not len(self.words):
            return np.full(len(hashes), languages)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, self.language[at], languages)


def word_features(texts: pa.Array, lexicon: Lexicon, languages: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers, the word that each belongs to, and where each text's words begin.

    Every text must end with a blank, so that no trigram spans two texts.
    """
    data, ends = text_bytes(texts)
    starts, stops = word_spans(data, ends)
    hashes, begins = word_hashes(texts)
    letters = np.concatenate([[np.uint32(0)], LETTERS[data], [np.uint32(0)]])
    trigrams = ((letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
    inside = np.flatnonzero(~BLANK[data])
    lengths, words = stops - starts, np.arange(len(starts))
    features = [
        trigrams[inside],
        trigrams[np.minimum(starts + 1, stops - 1)] + (1 << BITS),
        trigrams[np.maximum(stops - 2, starts)] + (2 << BITS),
        lexicon.find(hashes, languages) + (3 << BITS),
    ]
    return np.concatenate(features).astype(np.int64), np.concatenate([np.repeat(words, lengths), words, words, words]), begins


def sequences(begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cuts the texts' words into sequences: the word at each place, and whether there is one."""
    per_text = -(-np.diff(begins) // LENGTH)
    number = np.arange(per_text.sum()) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    first = np.repeat(begins[:-1], per_text) + LENGTH * number
    places = first[:, None] + np.arange(LENGTH)
    return places, places < np.repeat(begins[1:], per_text)[:, None]


@dataclass
class LanguageModel:
    """Weights per feature and language, and of each change from one language to another."""

    languages: list[str]
    lexicon: Lexicon
    weights: np.ndarray
    changes: np.ndarray

    def scores(self, features: np.ndarray, word_of: np.ndarray, words: int) -> np.ndarray:
        by_language = [np.bincount(word_of, self.weights[features, i], words) for i in range(len(self.languages))]
        return np.stack(by_language, 1)

    def forward_backward(
        self, scores: np.ndarray, places: np.ndarray, there: np.ndarray, count_changes: bool = False
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Each word's probabilities, and if asked for the expected number of changes between languages."""
        likely = np.exp(scores - scores.max(1, keepdims=True))
        own = np.where(there[:, :, None], likely[np.where(there, places, 0)], 1.0)
        change = np.exp(self.changes)
        forward, backward = np.empty_like(own), np.ones_like(own)
        forward[:, 0] = own[:, 0]
        for at in range(1, LENGTH):
            step = (forward[:, at - 1] @ change) * own[:, at]
            forward[:, at] = step / step.sum(1, keepdims=True)
        for at in range(LENGTH - 2, -1, -1):
            step = (own[:, at + 1] * backward[:, at + 1]) @ change.T
            # Places after the last word say nothing about it.
            backward[:, at] = np.where(there[:, at + 1, None], step / step.sum(1, keepdims=True), 1.0)
        both = forward * backward
        found = np.empty_like(scores)
        found[places[there]] = (both / both.sum(2, keepdims=True))[there]
        if not count_changes:
            return found, None
        before, after = forward[:, :-1], (own * backward)[:, 1:]
        mass = np.einsum("nti,ij,ntj->nt", before, change, after, optimize=True)
        weight = np.where(there[:, 1:], 1 / np.maximum(mass, 1e-300), 0)
        return found, change * np.einsum("nti,ntj->ij", before * weight[:, :, None], after, optimize=True)

    def label(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The probabilities of every word of all texts, and where each text's words begin."""
        features, word_of, begins = word_features(texts, self.lexicon, len(self.languages))
        if not begins[-1]:
            return np.empty((0, len(self.languages))), begins
        scores = self.scores(features, word_of, begins[-1])
        found = np.empty_like(scores)
        places, there = sequences(begins)
        for start in range(0, len(places), 4096):
            part = slice(start, start + 4096)
            inside = places[part][there[part]]
            first, end = inside[0], inside[-1] + 1
            found[first:end] = self.forward_backward(scores[first:end], places[part] - first, there[part])[0]
        return found, begins

    def shares(self, texts: pa.Array) -> np.ndarray:
        """The share of each language in each text; zeros for texts without words."""
        sums, words = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for part, text_of in windows(texts):
            found, begins = self.label(part)
            np.add.at(words, text_of, np.diff(begins))
            owner = np.repeat(text_of, np.diff(begins))
            sums += np.stack([np.bincount(owner, column, len(texts)) for column in found.T], 1)
        return sums / np.maximum(words, 1)[:, None]

    @classmethod
    def learn(cls, texts: list[str], labels: list[str], rounds: int = 80) -> LanguageModel:
        """Fit to code-switched sequences that are put together from runs of words of the given texts."""
        languages = sorted(set(labels))
        numbers = [languages.index(label) for label in labels]
        batch = pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})
        hashes, begins = zip(*(word_hashes(piece.column("text")) for piece in pieces(batch)))
        sizes = np.concatenate([np.diff(b) for b in begins])
        lexicon = Lexicon.learn(np.concatenate(hashes), np.repeat(numbers, sizes), len(languages))

        rng = np.random.default_rng(0)
        words: list[str] = []
        truth: list[int] = []
        for at in rng.permutation(len(texts)):
            found = WORD.findall(texts[at])
            start = rng.integers(max(1, len(found) - 8))
            run = found[start : start + rng.integers(4, 48)]
            words += run
            truth += [numbers[at]] * len(run)
        truth = np.array(truth)
        parts = []
        for start in range(0, len(words), step := BATCH * LENGTH):
            own = words[start : start + step]
            whole = pa.array([" ".join(own[i : i + LENGTH]) + " " for i in range(0, len(own), LENGTH)], pa.string())
            features, word_of, begins = word_features(whole, lexicon, len(languages))
            parts.append((features, word_of, *sequences(begins), truth[start : start + step]))
        seen = np.zeros((len(languages),) * 2)
        inner = np.arange(1, len(words))[np.arange(1, len(words)) % LENGTH > 0]
        np.add.at(seen, (truth[inner - 1], truth[inner]), 1)

        model = cls(languages, lexicon, np.zeros(((3 << BITS) + len(languages) + 1, len(languages))), np.zeros_like(seen))
        squares = [np.full_like(model.weights, 1e-8), np.full_like(seen, 1e-8)]
        for _ in range(rounds):
            slope, changes = np.zeros_like(model.weights), np.zeros_like(seen)
            for features, word_of, places, there, own in parts:
                missed, changed = model.forward_backward(model.scores(features, word_of, len(own)), places, there, True)
                missed = -missed
                missed[np.arange(len(own)), own] += 1
                changes += changed
                for language, column in enumerate(missed.T):
                    slope[:, language] += np.bincount(features, column[word_of], len(slope))
            for weights, slopes, square in zip(
                (model.weights, model.changes), (slope / len(words) - 1e-6 * model.weights, (seen - changes) / len(words)), squares
            ):
                square += slopes * slopes
                weights += 0.3 * slopes / np.sqrt(square)
        return model


def learn_languages(labelled: DataFrame, most_docs: int, max_chars: int) -> LanguageModel | None:
    """A model learned from text and lang of at most about ``most_docs`` texts; None without any."""
    sound = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & (F.length("text") <= max_chars))
    rows = bounded_sample(sound.select("doc_id", "text", "lang"), most_docs, "lang").toArrow().combine_chunks()
    rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return LanguageModel.learn(rows["text"].to_pylist(), rows["lang"].to_pylist()) if len(rows) else None


def tell_languages(
    spark: SparkSession, docs: DataFrame, labelled: DataFrame, most_docs: int = 4000, max_chars: int = 20_000
) -> DataFrame:
    """Adds lang_pred and lang_share to ``docs``: the main language of each text and its share of the words.

    ``docs`` has text and keeps all its columns but those two names.
    ``labelled`` has doc_id, text and lang.  The model is fitted on about
    ``most_docs`` texts of up to ``max_chars`` characters, as many of each
    language; every word of every text is labelled.  Texts that are null or have
    no letter get ``und`` and 0, and so do all if nothing is labelled; of equal
    shares the first language by name counts.  Long texts are labelled window by
    window.  Repeated rows are labelled alike.  An empty table gives an empty
    result.
    """
    docs = docs.drop("lang_pred", "lang_share")
    model = learn_languages(labelled, most_docs, max_chars)
    if model is None:
        return docs.select("*", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("lang_share"))
    shared = spark.sparkContext.broadcast(model)
    names = ["lang_pred", "lang_share"]
    spaced = "_".join(["text", *docs.columns])  # a name that no column has

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(shared.value.languages, pa.string())
        for batch in batches:
            for piece in pieces(batch, spaced):
                shares = shared.value.shares(piece.column(spaced))
                columns = [*piece.drop_columns([spaced]).columns, known.take(pa.array(shares.argmax(1))), pa.array(shares.max(1))]
                yield pa.RecordBatch.from_arrays(columns, [*docs_names, *names])

    docs_names = docs.columns
    ready = docs.withColumn(spaced, F.concat(F.coalesce("text", F.lit("")), F.lit(" ")))
    schema = docs.select("*", F.lit("").alias(names[0]), F.lit(0.0).alias(names[1])).schema
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return ready.mapInArrow(tell, schema).withColumns(
        {
            "lang_pred": F.when(lettered, F.col("lang_pred")).otherwise(UNKNOWN),
            "lang_share": F.when(lettered, F.col("lang_share")).otherwise(0.0),
        }
    )
