"""Encoding texts with a byte-pair vocabulary, and decoding them again, on every executor.

Words are counted over the whole corpus.  The most frequent ones are encoded
once and compiled into a minimal acyclic automaton: words share their
beginnings and their endings, and the numbers along a word's path add up to the
place of its ids.  Spark hands the automaton's file to the executors, whose
Python workers memory-map it, so they share one copy.  Words it does not hold
are merged pair by pair, exactly as the vocabulary prescribes.
"""

from __future__ import annotations

import json
import os
import struct
import unicodedata
import uuid
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.pair_merging import GONE, merge_pairs
from courtline.session import new_work_folder

SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD_END = "</w>"
# Texts are worked on in pieces of this many rows, so that results of long texts don't pile up.
ROWS = 256


def byte_characters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else one from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Vocabulary:
    """The ids, merges and text rules of a tokenizer file with word ends and byte-level BPE."""

    def __init__(self, definition: dict):
        model = definition["model"]
        ids = model["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.rank = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [ids[a + b] for a, b in pairs]
        characters = byte_characters()
        self.inner = [ids[c] for c in characters]
        self.last = [ids[c + WORD_END] for c in characters]
        self.special = {t["content"]: t["id"] for t in definition["added_tokens"]}
        tokens = {i: token for token, i in {**ids, **self.special}.items()}
        self.tokens = [tokens.get(i, "") for i in range(max(tokens) + 1)]
        (self.pattern,) = [
            p["pattern"]["Regex"] for p in definition["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"
        ]

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as file:
            return cls(json.load(file))

    def symbols(self, word: bytes) -> list[int]:
        """The ids of a word's single bytes, before any merge."""
        return [self.inner[b] for b in word[:-1]] + [self.last[word[-1]]]

    def merge(self, word: bytes) -> bytes:
        """The ids of one word, as little-endian 32-bit numbers: of all adjacent pairs, the one learned first is merged, until none is left."""
        ids = self.symbols(word)
        if merge_pairs(ids, self.rank, self.merged):
            ids = [i for i in ids if i != GONE]
        return struct.pack(f"<{len(ids)}I", *ids)


class Lexicon:
    """A minimal acyclic automaton from words to id sequences, read from a memory-mapped file."""

    SECTIONS = {"arcs": np.int64, "target": np.int32, "skipped": np.int32, "final": np.int32, "offsets": np.int32}

    def __init__(self, path: str):
        sizes = np.fromfile(path, np.int64, len(self.SECTIONS) + 1)
        at = sizes.nbytes
        for (name, kind), size in zip([*self.SECTIONS.items(), ("ids", np.uint8)], map(int, sizes)):
            setattr(self, name, np.memmap(path, kind, "r", at, size))
            at += size * np.dtype(kind).itemsize

    @classmethod
    def write(cls, path: str, entries: dict[bytes, bytes]) -> None:
        """Adds the words in byte order; a state that can get no more arcs is replaced by an equal one, if there is one."""
        words = sorted(entries)
        # A state is written as 1 if a word ends there, else 0, then 256 * next state + byte for each arc.
        states: dict[bytes, int] = {}
        counts = array("q")  # of each state: how many words continue from it

        def freeze(node: list[int]) -> int:
            key = struct.pack(f"<{len(node)}q", *node)
            if key not in states:
                states[key] = len(states)
                counts.append(node[0] + sum(counts[arc >> 8] for arc in node[1:]))
            return states[key]

        path_nodes = [[0]]
        before = b""
        for word in [*words, b""]:
            shared = len(os.path.commonprefix([before, word]))
            while len(path_nodes) > shared + 1:
                state = freeze(path_nodes.pop())
                path_nodes[-1].append(256 * state + before[len(path_nodes) - 1])
            path_nodes += [[0] for _ in word[shared:]]
            if word:
                path_nodes[-1][0] = 1
            before = word
        root = freeze(path_nodes[0])

        sizes = np.fromiter((len(key) // 8 for key in states), np.int64, len(states))
        flat = np.frombuffer(b"".join(states), "<i8")
        heads = np.cumsum(sizes) - sizes
        arcs = np.ones(len(flat), bool)
        arcs[heads] = False
        # The words that are passed on the way to an arc: the one that ends at its state, and those of the arcs before.
        passed = np.where(arcs, np.frombuffer(counts, np.int64)[flat >> 8], flat)
        passed = np.cumsum(passed) - passed
        passed -= np.repeat(passed[heads], sizes)
        sections = {
            "arcs": (256 * np.repeat(np.arange(len(sizes)), sizes) + (flat & 255))[arcs],
            "target": np.append((flat >> 8)[arcs], root),
            "skipped": passed[arcs],
            "final": flat[heads],
        }
        ids = [entries[word] for word in words]
        sections["offsets"] = np.cumsum([0, *map(len, ids)])
        with open(path, "wb") as file:
            file.write(np.array([*(len(sections[n]) for n in cls.SECTIONS), sum(map(len, ids))], np.int64).tobytes())
            file.writelines(sections[name].astype(kind).tobytes() for name, kind in cls.SECTIONS.items())
            file.writelines(ids)

    def find(self, words: list[bytes]) -> list[bytes | None]:
        """The ids of each word, or None where the lexicon does not hold it; all words take each step together."""
        if not words or not len(self.arcs):
            return [None] * len(words)
        letters = np.array(words, np.bytes_)
        letters = letters.view(np.uint8).reshape(len(words), -1)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        state = np.full(len(words), self.target[-1], np.int64)
        place = np.zeros(len(words), np.int64)
        alive = np.arange(len(words))
        for at in range(letters.shape[1]):
            alive = alive[lengths[alive] > at]
            wanted = 256 * state[alive] + letters[alive, at]
            arc = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
            known = self.arcs[arc] == wanted
            state[alive[~known]] = -1
            alive, arc = alive[known], arc[known]
            place[alive] += self.skipped[arc]
            state[alive] = self.target[arc]
        held = (state >= 0) & (self.final[state] == 1)
        start, end = self.offsets[place * held], self.offsets[place * held + 1]
        ids = self.ids.data
        return [bytes(ids[a:b]) if ok else None for ok, a, b in zip(held.tolist(), start.tolist(), end.tolist())]


class TextSplitter:
    """Cuts texts into the runs of characters between spaces, and runs into the words of a vocabulary."""

    # So many different runs are remembered or counted at a time.
    LIMIT = 500_000

    def __init__(self, vocabulary: Vocabulary):
        self.in_run = regex.compile(vocabulary.pattern).findall
        self.spaces = regex.compile(f"[{SPACES}]+")
        self.specials = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")")

    def runs(self, text: str) -> list[str]:
        """The runs of a text between spaces, composed and lower-cased character by character."""
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        if regex.search(r"[\x1c-\x1f]", text):  # str.split() would take these for spaces
            return [run for run in self.spaces.split(text) if run]
        return text.split()

    def words(self, run: str) -> list[str]:
        return [run] if run.isalpha() else self.in_run(run)

    def parts(self, text: str) -> list[str]:
        """A text's runs, with the special tokens written in it, which no run can equal, in their places."""
        if "<|" not in text:
            return self.runs(text)
        pieces = enumerate(self.specials.split(text))
        return [part for at, piece in pieces for part in ([f" {piece}"] if at % 2 else self.runs(piece))]


class Encoder(TextSplitter):
    """Encodes texts; remembers the ids of the runs that it has met lately, up to about ``MOST_BYTES``."""

    MOST_BYTES = 100_000_000

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon | None = None, longest: int = 64):
        super().__init__(vocabulary)
        self.vocabulary, self.lexicon, self.longest = vocabulary, lexicon, longest
        self.known: dict[str, bytes] = {}
        self.held = 0

    def learn(self, runs: set[str]) -> None:
        """Look up or merge the words of new runs."""
        if self.held > self.MOST_BYTES:
            self.known.clear()
            self.held = 0
        words = {run: self.words(run) for run in runs - self.known.keys() if run[0] != " "}
        new = {word: word.encode() for found in words.values() for word in found}
        short = sorted(word for word in new.values() if len(word) <= self.longest) if self.lexicon else []
        held = dict(zip(short, self.lexicon.find(short))) if short else {}
        ids = {word: held.get(data) or self.vocabulary.merge(data) for word, data in new.items()}
        encoded = {run: b"".join([ids[word] for word in found]) for run, found in words.items()}
        # A string, a bytes object and their entry take about 150 bytes beside what they hold.
        self.held += sum(150 + len(run) + len(found) for run, found in encoded.items())
        self.known.update(encoded)
        self.known.update((f" {token}", struct.pack("<I", i)) for token, i in self.vocabulary.special.items())

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit numbers."""
        parts = [self.parts(text) for text in texts]
        self.learn(set().union(*parts))
        return [b"".join(map(self.known.__getitem__, found)) for found in parts]


@lru_cache(maxsize=1)
def _lexicon(name: str) -> Lexicon:
    return Lexicon(SparkFiles.get(name))


def row_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            yield batch.slice(start, ROWS)


def word_counts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """word and n: how often each word occurs in all texts of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter, runs = TextSplitter(shared.value), Counter()

        def words() -> pa.RecordBatch:
            found: Counter = Counter()
            for run, n in runs.items():
                for word in splitter.words(run):
                    found[word] += n
            runs.clear()
            return pa.RecordBatch.from_pydict({"word": pa.array(found, pa.string()), "n": pa.array(found.values(), pa.int64())})

        for batch in row_pieces(batches):
            for text in batch.column("text").drop_null().to_pylist():
                runs.update(splitter.runs(text))
            if len(runs) > splitter.LIMIT:
                yield words()
        yield words()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def compile_lexicon(spark: SparkSession, docs: DataFrame, vocabulary: Vocabulary, size: int, max_bytes: int) -> str:
    """Build the lexicon of up to ``size`` most frequent words and hand it to the executors; returns its file's name."""
    # Words that occur once gain nothing from the lexicon.
    path = new_work_folder(spark, "word-counts")
    word_counts(docs, vocabulary).where((F.col("n") > 1) & (F.octet_length("word") <= max_bytes)).write.parquet(path)
    counts = spark.read.parquet(path).withColumn("bin", F.floor(16 * F.log2("n")))
    # At most 1,024 bins tell from which frequency on all words fit.
    least, total = None, 0
    for row in sorted(counts.groupBy("bin").count().collect(), reverse=True):
        total += row["count"]
        if total > size:
            break
        least = row["bin"]
    frequent = counts.where(F.col("bin") >= F.lit(least)).select("word").toArrow()["word"]
    # Spark removes this folder with the application; until then it serves the file to new executors too.
    source = os.path.join(SparkFiles.getRootDirectory(), "lexicon-source")
    os.makedirs(source, exist_ok=True)
    name = f"lexicon-{uuid.uuid4().hex}"
    Lexicon.write(os.path.join(source, name), {word: vocabulary.merge(word) for word in (w.as_py().encode() for w in frequent)})
    spark.sparkContext.addFile(os.path.join(source, name))
    return name


def encode_texts(
    spark: SparkSession, docs: DataFrame, tokenizer_file: str, lexicon_size: int = 262144, lexicon_word_bytes: int = 64
) -> DataFrame:
    """Encode every text: the columns of ``docs`` but text, and ids (binary, little-endian 32-bit numbers).

    ``docs`` has text, and is read twice: to count words and to encode.  The
    ids are those that the tokenizer file defines, without added special
    tokens; special tokens written out in a text get their own id.  A null text
    counts as empty and has no ids.  Repeated rows are encoded each, and an
    empty table gives an empty result.  A text of any length is encoded as a
    whole; a worker needs about ten times its size in memory, and about 150
    bytes for each letter of its longest word.
    ``lexicon_size`` and ``lexicon_word_bytes`` bound the lexicon's memory and
    never change the ids.  An existing column named ids is replaced.
    """
    vocabulary = Vocabulary.read(tokenizer_file)
    name = compile_lexicon(spark, docs, vocabulary, lexicon_size, lexicon_word_bytes)
    shared = spark.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value, _lexicon(name), lexicon_word_bytes)
        for batch in row_pieces(batches):
            ids = encoder.encode([text or "" for text in batch.column("text").to_pylist()])
            rest = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(ids, pa.binary())], [*rest.schema.names, "ids"])

    docs = docs.drop("ids")
    schema = docs.drop("text").withColumn("ids", F.lit(b"")).schema
    return docs.mapInArrow(encode, schema)


def decode_ids(spark: SparkSession, encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Adds text to ``encoded``: the tokens of each row's ids, joined by spaces.

    The tokens are written as in the vocabulary, with their word ends.  Null or
    empty ids give an empty text; an existing column named text is replaced.
    Repeated rows are decoded each, and an empty table gives an empty result.
    """
    shared = spark.sparkContext.broadcast(Vocabulary.read(tokenizer_file).tokens)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(shared.value, pa.string())
        for batch in row_pieces(batches):
            ids = [x or b"" for x in batch.column("ids").to_pylist()]
            ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
            found = tokens.take(pa.array(np.frombuffer(b"".join(ids), "<u4")))
            text = pc.binary_join(pa.ListArray.from_arrays(ends, found), " ")
            yield pa.RecordBatch.from_arrays([*batch.columns, text], [*batch.schema.names, "text"])

    encoded = encoded.drop("text")
    return encoded.mapInArrow(decode, encoded.withColumn("text", F.lit("")).schema)
