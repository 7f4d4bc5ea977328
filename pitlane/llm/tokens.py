"""Token counts: a shared table of frequent pieces, worker caches for the rest."""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

#: How byte-level BPE vocabularies split a text of ``PLAIN`` characters before merging:
#: words, short endings behind an apostrophe, numbers, other signs and white space.
NUMBER = "0-9²³¹¼½¾"
PIECES = re.compile(
    rf" ?[^\W_{NUMBER}]+|'(?:[stmd]|re|ve|ll)| ?[{NUMBER}]+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"
)
#: Texts with other characters go to the tokenizer whole: libraries differ in what
#: they take for a letter or a space there.
PLAIN = re.compile(r"[\x00-\x1B\x20-\x84\x86-ɏͰ-ͳΑ-ΡΣ-ώЀ-ҁ‐-‧‰-⁞₠-₿]*")


class TokenCounter:
    """Counts the tokens of texts as ``tokenizer`` gives them, without special tokens.

    Only for byte-level BPE, where each piece of a text is merged on its own. The
    lengths of frequent pieces are given; others are encoded once and kept, up to
    ``memory`` of them.
    """

    def __init__(self, tokenizer: Tokenizer, frequent: dict[str, int], memory: int = 400_000):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer, self.frequent, self.memory = tokenizer, frequent, memory
        self.lengths = dict(frequent)
        added: list[AddedToken] = list(tokenizer.get_added_tokens_decoder().values())
        self.special = re.compile("|".join(re.escape(t.content) for t in added)) if added else None

    def count(self, text: str) -> int:
        if PLAIN.fullmatch(text) is None:
            return self.lengths_of([text])[0]
        if self.special is None or not (parts := self.special.split(text))[1:]:
            return self._plain(text)
        return len(parts) - 1 + sum(map(self._plain, parts))

    def _plain(self, text: str) -> int:
        total = 0
        for pieces in in_blocks(text):
            found = list(map(self.lengths.get, pieces))
            if None in found:
                new = list({p for p, n in zip(pieces, found) if n is None})
                if len(self.lengths) > len(self.frequent) + self.memory:
                    self.lengths = dict(self.frequent)
                self.lengths.update(zip(new, self.lengths_of(new)))
                found = [self.lengths[p] if n is None else n for p, n in zip(pieces, found)]
            total += sum(found)
        return total

    def lengths_of(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def in_blocks(text: str, block: int = 1 << 16) -> Iterator[list[str]]:
    """The pieces of a text, some at a time, so that a long text needs little memory."""
    if len(text) < 8 * block:
        yield PIECES.findall(text)
        return
    pieces: list[str] = []
    for match in PIECES.finditer(text):
        pieces.append(match[0])
        if len(pieces) == block:
            yield pieces
            pieces = []
    yield pieces


def frequent_pieces(docs: DataFrame, text_col: str = "text", sampled: int = 4_000, most: int = 50_000) -> list[str]:
    """The ``most`` frequent pieces of about ``sampled`` documents.

    They only save work: a piece that is missing here is encoded by the worker that
    meets it. Each task sums up its own part of the sample and passes on its
    ``most`` frequent pieces.
    """
    rows = docs.select(F.col(text_col).alias("text")).where("text is not null")
    share = sampled / max(rows.count(), 1)
    rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                for pieces in in_blocks(text):
                    seen.update(pieces)
        top = seen.most_common(most)
        yield pa.RecordBatch.from_arrays(
            [pa.array([p for p, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], ["piece", "n"]
        )

    counts = rows.mapInArrow(count, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    return [r["piece"] for r in counts.orderBy(F.desc("n"), "piece").limit(most).collect()]


def token_count(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> Column:
    """The number of tokens of each whole text, without added special tokens.

    The tokenizer file is read once and sent to the workers with a table of frequent
    pieces and their lengths; no piece is ever shuffled. Strings of special tokens
    inside a text count as the tokenizer has them. Null and empty texts have none.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    pieces = frequent_pieces(docs, text_col)
    lengths = TokenCounter(Tokenizer.from_str(definition), {}).lengths_of(pieces)
    shared = docs.sparkSession.sparkContext.broadcast((definition, dict(zip(pieces, lengths))))
    counter: list[TokenCounter] = []

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        if not counter:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker for each core
            definition, frequent = shared.value
            counter.append(TokenCounter(Tokenizer.from_str(definition), frequent))
        return pa.array([counter[0].count(t) if t else 0 for t in texts.to_pylist()], pa.int64())

    return count(docs[text_col])
