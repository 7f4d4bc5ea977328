"""Byte-level BPE: texts to packed token ids and back.

Texts are cut into words, and each worker remembers the ids of the words it has met. The
tokenizers library merges all new words of many texts in one call.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from pitlane.llm.tokens import PLAIN, in_blocks

#: Words whose tokens are looked up together.
GROUP = 1 << 16
#: Stands between words that are merged in one call; UTF-8 never has this byte.
BETWEEN = b"\xff"


def byte_signs() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary: printable
    Latin-1 characters for themselves, the rest in order from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class BytePairs:
    """Encodes and decodes with the byte-level BPE of a tokenizer file.

    Words of up to ``longest`` characters are remembered, at most ``memory`` of them.
    Truncation and padding in the file are ignored; strings of its added tokens
    inside a text become these tokens.
    """

    def __init__(self, definition: str, memory: int = 800_000, longest: int = 64):
        parts = json.loads(definition)
        model, splitter = parts["model"], parts["pre_tokenizer"] or {}
        unusual = ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")
        if (
            parts["normalizer"]
            or splitter.get("type") != "ByteLevel"
            or splitter["add_prefix_space"]
            or not splitter.get("use_regex", True)
            or any(model.get(k) for k in unusual)
        ):
            raise ValueError("only plain byte-level BPE is supported")
        tokenizer = Tokenizer.from_str(definition)
        self.split = tokenizer.pre_tokenizer
        #: Merges words written in byte signs, none of which is white space.
        self.merger = Tokenizer(tokenizer.model)
        self.merger.pre_tokenizer = WhitespaceSplit()
        self.sign_of = dict(enumerate(byte_signs())) | {ord(BETWEEN.decode("latin-1")): " "}
        bytes_of = str.maketrans({sign: chr(b) for b, sign in enumerate(byte_signs())})
        ids = {entry.translate(bytes_of).encode("latin-1"): i for entry, i in model["vocab"].items()}
        if any(bytes([b]) not in ids for b in range(256)):
            raise ValueError("the vocabulary must hold every byte")
        self.added = {t["content"]: t["id"] for t in parts["added_tokens"]}
        if any(t[k] for t in parts["added_tokens"] for k in ("single_word", "lstrip", "rstrip")):
            raise ValueError("added tokens that depend on their surroundings are not supported")
        longest_first = sorted(self.added, key=len, reverse=True)
        self.borders = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if self.added else None
        texts = {i: b for b, i in ids.items()} | {i: t.encode() for t, i in self.added.items()}
        entries = [texts.get(i, b"") for i in range(1 + max(texts))]
        self.no_text = np.array([i not in texts for i in range(len(entries))])
        self.text_bytes = np.frombuffer(b"".join(entries), np.uint8)
        self.text_sizes = np.array(list(map(len, entries)))
        self.text_starts = np.cumsum(self.text_sizes) - self.text_sizes
        self.always = {t: i.to_bytes(4, "little") for t, i in self.added.items()}
        self.known, self.older = dict(self.always), {}
        self.memory, self.longest = memory, longest

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """The packed ids of each word."""
        signs = BETWEEN.join(words).decode("latin-1").translate(self.sign_of)
        ids = np.array(self.merger.encode_batch_fast([signs])[0].ids, "<u4")
        ends = np.searchsorted(np.cumsum(self.text_sizes[ids]), np.cumsum(list(map(len, words)))) + 1
        packed, ends = ids.tobytes(), (ends * ids.itemsize).tolist()
        return [packed[start:end] for start, end in zip([0, *ends], ends)]

    def _words(self, text: str) -> Iterator[list[str]]:
        """The words that are merged on their own, some at a time."""
        if PLAIN.fullmatch(text):
            return in_blocks(text)
        return iter([[text[start:stop] for _, (start, stop) in self.split.pre_tokenize_str(text)]])

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """The ids of each text, packed as little-endian unsigned 32-bit integers."""
        out: list[list[bytes]] = []
        waiting: list[tuple[int, list[str]]] = []
        new: set[str] = set()
        size = 0
        for row, text in enumerate(texts):
            out.append([])
            for part in self.borders.split(text) if self.borders else [text]:
                for words in [[part]] if part in self.added else self._words(part):
                    waiting.append((row, words))
                    new |= set(words).difference(self.known)
                    size += len(words)
                    if size >= GROUP:
                        self._look_up(waiting, new, out)
                        waiting, new, size = [], set(), 0
        self._look_up(waiting, new, out)
        return [b"".join(parts) for parts in out]

    def _look_up(self, waiting: list[tuple[int, list[str]]], new: set[str], out: list[list[bytes]]) -> None:
        """Add the ids of the waiting words to their texts; encode only ``new`` ones."""
        self.known.update((w, self.older[w]) for w in new & self.older.keys())
        missing = list(new - self.older.keys())
        self.known.update(zip(missing, self.encode_words([w.encode() for w in missing])))
        for row, words in waiting:
            out[row].append(b"".join(map(self.known.__getitem__, words)))
        for word in missing:
            if len(word) > self.longest:
                del self.known[word]
        if len(self.known) > self.memory // 2:  # words that are still in use come back from there
            self.known, self.older = dict(self.always), self.known

    def decode(self, ids: bytes) -> str:
        """The text of packed ids; bytes that are no UTF-8 become U+FFFD."""
        entries = np.frombuffer(ids, "<u4")
        if self.no_text[entries].any():
            raise KeyError("an id that is not in the vocabulary")
        sizes = self.text_sizes[entries]
        ends = np.cumsum(sizes)
        places = np.repeat(self.text_starts[entries] - ends + sizes, sizes) + np.arange(sizes.sum())
        return self.text_bytes[places].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _codec(definition: str) -> BytePairs:
    """One codec for all tasks of a worker, with the words it remembers."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker for each core
    return BytePairs(definition)


def byte_pair_codec(docs: DataFrame, tokenizer_file: str) -> tuple[Callable, Callable, Callable]:
    """Three functions from column to column, ``encode``, ``decode`` and ``round_trip``.

    ``encode`` gives the token ids of a text, packed as little-endian unsigned 32-bit
    integers, ``decode`` the text of such ids. Null and empty texts have no ids; null
    ids give an empty text. ``round_trip`` gives a struct of the ``ids`` of a text and the
    ``text`` that they decode to; where both are wanted, Spark would repeat ``encode``
    for ``decode``. The tokenizer file is read once and sent to the workers.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def ids_of(texts: pa.Array) -> pa.Array:
        return pa.array(_codec(shared.value).encode(t.as_py() or "" for t in texts), pa.binary())

    def text_of(ids: pa.Array) -> pa.Array:
        codec = _codec(shared.value)
        return pa.array((codec.decode(i.as_py() or b"") for i in ids), pa.string())

    @F.arrow_udf("ids binary, text string")
    def round_trip(texts: pa.Array) -> pa.Array:
        ids = ids_of(texts)
        return pa.StructArray.from_arrays([ids, text_of(ids)], ["ids", "text"])

    return F.arrow_udf(ids_of, "binary"), F.arrow_udf(text_of, "string"), round_trip
