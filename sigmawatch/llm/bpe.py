"""Byte-level byte-pair encoding of whole texts, and decoding back to text.

A word's symbols form a doubly linked list. A priority queue holds every mergeable neighbour pair
by merge rank and place; an entry whose symbols have meanwhile changed is stale and skipped. Words
repeat, so each task remembers the ids of recent words, up to a fixed number.
"""

from __future__ import annotations

import gc
import json
import os
import re
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from sigmawatch.session import join_path

#: Word split of the byte-level vocabularies: contractions, letters, digits, other marks, spaces.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
TWO_SPACES = re.compile(r"\s\s")
REMEMBERED_WORDS = 400_000
ROWS_PER_BATCH = 500


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: visible Latin-1 characters stand
    for themselves, the other bytes in order for the letters from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class Memory(dict):
    """Remembers what ``make`` returns for a key. When it is full, the older half goes, except for
    keys that are asked for again."""

    def __init__(self, make):
        self.make, self.older = make, {}

    def __missing__(self, key):
        if len(self) >= REMEMBERED_WORDS // 2:
            self.older = dict(self)
            self.clear()
        value = self.older.get(key)
        self[key] = value = self.make(key) if value is None else value
        return value

    def forget(self):
        self.older = {}
        self.clear()


class Codec:
    """Encoder and decoder of one vocabulary file in the ``tokenizers`` JSON format."""

    def __init__(self, source: str):
        self.source = source
        spec = json.loads(source)
        letters = byte_letters()
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", ())}
        self.bytes = {i: bytes(letters[c] for c in token) for token, i in vocab.items()
                      if token not in self.special}
        self.bytes |= {i: token.encode() for token, i in self.special.items()}
        self.single = [vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])]
        self.size = 1 + max(self.bytes)
        self.strings = pa.array([self.bytes.get(i) for i in range(self.size)], pa.binary())
        self.merges, self.merged = {}, []
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.merges[vocab[left] * self.size + vocab[right]] = rank
            self.merged.append(vocab[left + right])
        self.specials = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))
                                   or r"(?!)")
        self.words = Memory(self.merge)
        self.spaced = Memory(self.part)

    def __reduce__(self):
        return codec, (self.source,)

    def forget(self) -> None:
        """Give the memory of remembered words back; a worker outlives the task that needs them."""
        self.words.forget()
        self.spaced.forget()

    def merge(self, word: str) -> tuple[int, ...]:
        """Ids of one word, merged in order of rank and, for equal ranks, from the left."""
        ids: list[int] = [*map(self.single.__getitem__, word.encode("utf-8", "replace"))]
        n = len(ids)
        size, rank_of, merged, push, pop = self.size, self.merges.get, self.merged, heappush, heappop
        ranks = [rank_of(a * size + b, -1) for a, b in zip(ids, ids[1:])]
        queue = [rank * n + i for i, rank in enumerate(ranks) if rank >= 0]
        if not queue:
            return tuple(ids)
        ranks.append(-1)
        before, after = [*range(-1, n - 1)], [*range(1, n + 1)]
        heapify(queue)
        while queue:
            rank, i = divmod(pop(queue), n)
            if ranks[i] != rank:
                continue  # stale: one of the two symbols has been merged since
            j = after[i]
            ids[i] = symbol = merged[rank]
            ids[j] = ranks[j] = ranks[i] = -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                ranks[i] = new = rank_of(symbol * size + ids[k], -1)
                if new >= 0:
                    push(queue, new * n + i)
            h = before[i]
            if h >= 0:
                ranks[h] = new = rank_of(ids[h] * size + symbol, -1)
                if new >= 0:
                    push(queue, new * n + h)
        return tuple([i for i in ids if i >= 0])

    def part(self, text: str) -> tuple[int, ...]:
        """Ids of a space and the text after it; a single word needn't be remembered twice."""
        found = SPLIT.findall(" " + text)
        return self.merge(found[0]) if len(found) == 1 else self.joined(found)

    def joined(self, found: list[str]) -> tuple[int, ...]:
        return tuple(chain.from_iterable(map(self.words.__getitem__, found)))

    def plain(self, text: str) -> Iterable[int]:
        """Ids of text without special tokens. Where no two white-space characters meet, no word
        reaches over a space, so what stands between spaces can be remembered as a whole."""
        if TWO_SPACES.search(text):
            return chain.from_iterable(map(self.words.__getitem__, SPLIT.findall(text)))
        first, *rest = text.split(" ")
        return chain(self.joined(SPLIT.findall(first)), chain.from_iterable(map(self.spaced.__getitem__, rest)))

    def encode(self, text: str) -> list[int]:
        """Ids of a text; the vocabulary's special tokens are recognised in it."""
        out: list[int] = []
        start = 0
        for found in self.specials.finditer(text):
            out += self.plain(text[start : found.start()])
            out.append(self.special[found[0]])
            start = found.end()
        out += self.plain(text[start:] if start else text)
        return out

    def decode(self, ids: Iterable[int]) -> str:
        """The vocabulary strings of the ids, joined; bytes that aren't UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")

    def decode_all(self, lists: pa.Array) -> pa.Array:
        """``decode`` for a column of id lists, without a Python object for each id."""
        ends = pc.cumulative_sum(pc.fill_null(pc.list_value_length(lists), 0))
        offsets = pa.concat_arrays([pa.array([0], pa.int32()), ends.cast(pa.int32())])
        strings = pa.ListArray.from_arrays(offsets, self.strings.take(lists.flatten()))
        joined = pc.binary_join(strings, b"")
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:  # some ids don't end where a character does
            return pa.array([x.decode("utf-8", "replace") for x in joined.to_pylist()], pa.string())


_CODECS: dict[str, Codec] = {}


def codec(source: str) -> Codec:
    """The codec of a vocabulary file's content, made once in each process."""
    if source not in _CODECS:
        _CODECS[source] = Codec(source)
    return _CODECS[source]


def load_codec(path: str) -> Codec:
    with open(path, encoding="utf-8") as f:
        return codec(f.read())


def _with(docs: DataFrame, made: dict, rows, coder: Codec) -> DataFrame:
    """``docs`` with new columns that ``rows`` computes with the coder from slices of Arrow batches."""
    kept = [f for f in docs.schema.fields if f.name not in made]
    schema = StructType(kept + [StructField(name, kind, True) for name, kind in made.items()])
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gc.disable()  # remembered words are many small tuples, none of them in a cycle
        try:
            for batch in batches:
                for at in range(0, batch.num_rows, ROWS_PER_BATCH):
                    part = batch.slice(at, ROWS_PER_BATCH)
                    columns = [part.column(part.schema.get_field_index(n)) for n in names]
                    yield pa.RecordBatch.from_arrays(columns + rows(part), names=names + list(made))
        finally:
            coder.forget()
            gc.enable()

    return docs.mapInArrow(run, schema)


def encode(docs: DataFrame, coder: Codec, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the token ids of the whole text; a null or empty text has none."""
    def rows(part: pa.RecordBatch) -> list[pa.Array]:
        texts = part.column(part.schema.get_field_index(text)).to_pylist()
        return [pa.array([coder.encode(t or "") for t in texts], pa.list_(pa.int32()))]

    return _with(docs, {ids: ArrayType(IntegerType(), True)}, rows, coder)


def decode(docs: DataFrame, coder: Codec, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text of its token ids; null ids give an empty text."""
    def rows(part: pa.RecordBatch) -> list[pa.Array]:
        return [coder.decode_all(part.column(part.schema.get_field_index(ids)))]

    return _with(docs, {text: StringType()}, rows, coder)


def token_digests(docs: DataFrame, coder: Codec) -> DataFrame:
    """Token count of each document and digests of its ids and of the text decoded from them."""
    coded = decode(encode(docs.select("doc_id", "text"), coder).drop("text"), coder)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def byte_bpe_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's tokens under ``byte_bpe_50k.json``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(join_path(tables_dir, "documents.parquet"))
    return token_digests(docs, load_codec(os.path.join(folder, "byte_bpe_50k.json")))


def tokenize_corpus(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The last step of the corpus pipeline: the documents with their token ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encode(docs, load_codec(path))
