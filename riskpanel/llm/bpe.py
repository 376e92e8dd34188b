"""Byte-pair encoding and decoding with a published vocabulary file.

A word's symbols form a doubly linked list.  A priority queue holds the merges of neighbouring
symbols by rank; entries whose symbols have changed since are skipped.  Decoding joins the
vocabulary's strings.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskpanel.llm.arrow import row_slices, utf8_buffer
from riskpanel.session import ship_package

#: Distinct words whose ids each Python worker remembers in each of two generations.
CACHED_WORDS = 200_000


def byte_symbols() -> list[str]:
    """The character that stands for each byte: itself if printable, else one from U+0100 on."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(others)) for b in range(256)]


class Recent(dict):
    """A bounded cache: calls ``make`` for missing keys and forgets those not used lately.

    When it is full it becomes the older generation, from which keys in use come back.
    """

    def __init__(self, make, size: int):
        super().__init__()
        self._make, self._size, self._older = make, size, {}

    def __missing__(self, key):
        value = self._older.get(key)
        if value is None:
            value = self._make(key)
        if len(key) <= 64:
            if len(self) >= self._size:
                self._older = dict(self)
                self.clear()
            self[key] = value
        return value


class Tokenizer:
    """Encodes texts to ids, as little-endian unsigned 32-bit integers, and decodes them.

    ``spec`` is the text of a ``tokenizer.json`` file whose model is byte-level BPE over the
    matches of a split pattern, with optional lower-casing and an end-of-word suffix.  With
    ``by_library`` the tokenizers library merges each word's symbols.
    """

    def __init__(self, spec: str, by_library: bool = False):
        spec_dict = json.loads(spec)
        model = spec_dict["model"]
        vocab = model["vocab"]
        self._spec = spec
        self._suffix = model.get("end_of_word_suffix") or ""
        steps = spec_dict["pre_tokenizer"]["pretokenizers"]
        self._pattern = regex.compile(next(s["pattern"]["Regex"] for s in steps
                                           if s["type"] == "Split"))
        self._common = _COMMON.get(self._pattern.pattern, self._pattern)
        self._lower = any(s["type"] == "Lowercase"
                          for s in spec_dict["normalizer"]["normalizers"])
        symbols = byte_symbols()
        self._first = [vocab[s] for s in symbols]
        self._last = [vocab[s + self._suffix] for s in symbols]
        self._ranks = [{} for _ in range(max(vocab.values()) + 1)]  # by left and right symbol
        for rank, (a, b) in enumerate(model["merges"]):
            self._ranks[vocab[a]][vocab[b]] = rank
        self._merged = [vocab[a + b] for a, b in model["merges"]]
        merged = self._library_merged if by_library else self.merged
        self._words = Recent(lambda word: array("I", merged(word.encode())).tobytes(),
                             CACHED_WORDS)
        self._symbols = str.maketrans({chr(b): s for b, s in enumerate(symbols)})
        special = {t["content"]: t["id"] for t in spec_dict["added_tokens"]}
        self._special = {s: np.uint32(i).tobytes() for s, i in special.items()}
        self._split_special = re.compile("(" + "|".join(map(re.escape, special)) + ")") \
            if special else None
        self.strings = [b""] * (max([*vocab.values(), *special.values()]) + 1)
        for s, i in [*vocab.items(), *special.items()]:
            self.strings[i] = s.encode()

    def merged(self, data: bytes) -> list[int]:
        """Ids of one word's bytes after all merges."""
        ids = [self._first[b] for b in data]
        ids[-1] = self._last[data[-1]]
        size = len(ids)
        after, before = [*range(1, size + 1)], [*range(-1, size - 1)]
        ranks, new, push = self._ranks, self._merged, heapq.heappush
        queue = []  # rank and place of each possible merge, in one integer
        for i in range(size - 1):
            rank = ranks[ids[i]].get(ids[i + 1])
            if rank is not None:
                queue.append(rank * size + i)
        heapq.heapify(queue)
        while queue:
            rank, i = divmod(heapq.heappop(queue), size)
            j = after[i]
            if j == size or ids[i] < 0 or ranks[ids[i]].get(ids[j]) != rank:
                continue  # one of its symbols has been merged meanwhile
            ids[i] = symbol = new[rank]
            ids[j] = -1
            after[i] = right = after[j]
            if right < size:
                before[right] = i
                rank = ranks[symbol].get(ids[right])
                if rank is not None:
                    push(queue, rank * size + i)
            left = before[i]
            if left >= 0:
                rank = ranks[ids[left]].get(symbol)
                if rank is not None:
                    push(queue, rank * size + left)
        return [i for i in ids if i >= 0]

    @cached_property
    def _library(self):
        import tokenizers
        return tokenizers.Tokenizer.from_str(self._spec)

    @cached_property
    def _library_model(self):
        return self._library.model  # a copy, so taken once

    def _library_merged(self, data: bytes) -> list[int]:
        word = data.decode("latin-1").translate(self._symbols)
        return [token.id for token in self._library_model.tokenize(word)]

    def encode(self, text: str) -> bytes:
        """Ids of a whole text; special tokens written out in it count as such."""
        if self._split_special and "<|" in text:
            return b"".join(self._special.get(part) or self._plain(part)
                            for part in self._split_special.split(text))
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        if not text.isascii():
            if _RARE.search(text) and any(unicodedata.category(c) == "Cn" for c in set(text)):
                return self._library_plain(text)  # newer than this Python's character tables
            text = unicodedata.normalize("NFC", text)
            if self._lower:
                text = text.replace("Σ", "σ")  # a final sigma is no special case here
        if self._lower:
            text = text.lower()
        pattern = self._pattern if _UNCOMMON.search(text) else self._common
        return b"".join(map(self._words.__getitem__, pattern.findall(text)))

    def _library_plain(self, text: str) -> bytes:
        normal = self._library.normalizer.normalize_str(text)
        data = {s: i for i, s in enumerate(byte_symbols())}
        return b"".join(array("I", self.merged(bytes(data[c] for c in word))).tobytes()
                        for word, _ in self._library.pre_tokenizer.pre_tokenize_str(normal))

    def decode(self, ids: bytes) -> bytes:
        """The vocabulary's strings joined by spaces, in UTF-8, as for files without a decoder."""
        return b" ".join(map(self.strings.__getitem__, np.frombuffer(ids, np.uint32).tolist()))


#: Lower-case western texts hold no other characters than these, apart from rare ones.
_UNCOMMON = re.compile("[^\x00-@\\[-\xa9\xab-\xb1\xb4\xb6-\xb8\xbb\xbf\xd7\xdf-\xff\u2010-\u2027]")
#: A faster pattern with the same matches on such texts, by the vocabulary's pattern.
_COMMON = {
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+": re.compile(
        r"[a-zß-öø-ÿ]+|'(?:[stmd]|re|ve|ll)|[0-9]|[^\t-\r \x85\xa0a-zß-öø-ÿ0-9]+"),
}
#: Characters beyond the Latin, Greek, Cyrillic and Armenian blocks and common punctuation.
_RARE = re.compile("[^\u0000-\u0557\u2010-\u2027]")


@lru_cache(maxsize=1)
def loaded(spec: str, by_library: bool = False) -> Tokenizer:
    """The tokenizer of a file's text, kept by each Python worker for its next tasks."""
    return Tokenizer(spec, by_library)


def encode_documents(docs: DataFrame, tokenizer_path: str, decoded: bool = True) -> DataFrame:
    """Encode each row's whole ``text`` and decode the ids again.

    ``tokenizer_path`` is a file on the driver; its text is sent to the executors.  Returns one
    row per input row: ``doc_id``, ``ids`` (little-endian unsigned 32-bit integers) and, if
    wanted, ``decoded``.  Null and empty texts give no ids and an empty text.  Other columns of
    ``docs`` are ignored, repeated rows each return a row, and an empty table returns none.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as f:
        spec = spark.sparkContext.broadcast(f.read())  # a vocabulary: a few MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = loaded(spec.value)
        for batch in batches:
            _, offsets = utf8_buffer(batch.column("text"))
            for a, b in row_slices(offsets):
                part = batch.slice(a, b - a)
                ids = [tokenizer.encode(t) if t else b"" for t in part.column("text").to_pylist()]
                columns = [part.column("doc_id"), pa.array(ids, pa.binary())]
                if decoded:
                    columns.append(pa.array([tokenizer.decode(i) for i in ids], pa.binary())
                                   .cast(pa.string()))
                yield pa.RecordBatch.from_arrays(
                    columns, names=["doc_id", "ids", "decoded"][:len(columns)])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, ids binary" + ", decoded string" * decoded)
