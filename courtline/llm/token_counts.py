"""Counting the tokens of texts without encoding them.

A word's bytes begin as one symbol each.  The pair with the lowest rank is taken
from a heap and merged in a linked list of symbols, again and again, until no
pair of the vocabulary is left.  The word then has as many tokens as it had
symbols, less one for each merge.  No ids are put out; each worker remembers the
counts of the words that it has met lately.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.pair_merging import merge_pairs
from courtline.llm.tokens import TextSplitter, Vocabulary, row_pieces

# Longer texts are counted in windows of about this many characters.
WINDOW = 1 << 20
# Longer runs are counted afresh each time, so that the memory stays bounded.
LONGEST = 64


class RunCounts(dict):
    """The number of tokens of each run of characters between spaces, counted when it is first asked for."""

    def __init__(self, vocabulary: Vocabulary, splitter: TextSplitter):
        super().__init__()
        self.vocabulary, self.splitter = vocabulary, splitter

    def __missing__(self, run: str) -> int:
        if run[0] == " ":  # a special token
            return 1
        count = 0
        for word in self.splitter.words(run):
            symbols = self.vocabulary.symbols(word.encode())
            count += len(symbols) - merge_pairs(symbols, self.vocabulary.rank, self.vocabulary.merged)
        if len(run) <= LONGEST:
            if len(self) >= self.splitter.LIMIT:
                self.clear()
            self[run] = count
        return count


def windows(text: str) -> Iterator[str]:
    """Cuts a long text before spaces, where no token and no composed character can span the cut."""
    start, space = 0, re.compile("[ \n]")
    while len(text) - start > WINDOW and (cut := space.search(text, start + WINDOW)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:] if start else text


def count_tokens(spark: SparkSession, docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Adds n_tokens to ``docs``: how many tokens the vocabulary gives each text.

    ``docs`` has text and keeps all its other columns; text is left out, and an
    existing column named n_tokens is replaced.  No special tokens are added;
    those written out in a text count as one token each.  Null and empty texts
    have none.  Repeated rows are counted each, and an empty table gives an
    empty result.  Long texts are counted window by window; a worker needs about
    150 bytes of memory for each letter of the longest word.
    """
    docs = docs.drop("n_tokens")
    shared = spark.sparkContext.broadcast(Vocabulary.read(tokenizer_file))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = TextSplitter(shared.value)
        in_run = RunCounts(shared.value, splitter).__getitem__
        for batch in row_pieces(batches):
            found = [
                sum(sum(map(in_run, splitter.parts(window))) for window in windows(text)) if text else 0
                for text in batch.column("text").to_pylist()
            ]
            rest = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(found, pa.int64())], [*rest.schema.names, "n_tokens"])

    return docs.mapInArrow(count, docs.drop("text").withColumn("n_tokens", F.lit(0).cast("long")).schema)
