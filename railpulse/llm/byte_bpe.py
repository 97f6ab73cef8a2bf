"""Byte-level BPE encoding and decoding over Arrow batches.

A text is split into pre-tokens, whose bytes are mapped to printable characters
for the BPE model of the tokenizers library.  Corpora repeat most of their
pre-tokens, so a batch hands each distinct one to the model once and gathers
the ids by index.  Decoding looks up each id's bytes; a character that was
split between tokens is whole again once their bytes are joined.
"""

from __future__ import annotations

import base64
import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers.models import BPE

from railpulse.llm.tables import documents

MULTI_RANKS = "byte_bpe_multi_50k.tiktoken"
#: Bytes of text that are encoded at a time, which bounds a worker's memory.
SLICE_BYTES = 2 << 20
#: Distinct pre-tokens whose ids a worker remembers before it starts afresh.
MEMORY = 400_000
LETTER, NUMBER, OTHER, SPACE = range(4)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
WHITE_SPACE = "\t\n\v\f\r \x85\xa0  -     　"


@lru_cache(1)
def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


@lru_cache(1)
def character_classes() -> np.ndarray:
    """Class of every code point: letter, number, white space or other."""
    every = "".join(map(chr, [*range(0xD800), *[0xFFFD] * 0x800, *range(0xE000, 0x110000)]))
    classes = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, f"[{WHITE_SPACE}]+")):
        for run in regex.finditer(pattern, every):
            classes[run.start():run.end()] = kind
    return classes


def pre_token_starts(chars: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Mark the characters at which a pre-token starts.

    ``chars`` are code points of texts laid end to end, ``first`` marks where a
    text begins.  Runs of letters, of numbers and of other signs are pre-tokens,
    with one blank before them if there is one; English contractions are their
    own.  Of white space before a word, the last character stands apart.
    """
    kind = character_classes()[chars]
    space = kind == SPACE
    last = np.append(first[1:], True)
    before = np.concatenate(([SPACE], kind[:-1]))
    blank_before = np.concatenate(([False], chars[:-1] == 32)) & ~first
    word_next = np.append(~space[1:], False) & ~last
    start = np.where(space, (before != SPACE) | word_next, np.where(before == SPACE, ~blank_before, kind != before)) | first

    for at in np.flatnonzero((chars == 39) & start):
        if at and blank_before[at]:
            continue
        tail = chars[at + 1:at + 3].tolist()
        ends = np.flatnonzero(first[at + 1:at + 3])
        tail = "".join(map(chr, tail[:ends[0]] if len(ends) else tail))
        for short in CONTRACTIONS:
            if tail.startswith(short):
                start[at + 1:at + 1 + len(short)] = False
                start[at + 1 + len(short):at + 2 + len(short)] |= ~space[at + 1 + len(short):at + 2 + len(short)]
                break
    return start


def pre_tokens(data: bytes, ends: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Pre-tokens of texts laid end to end in ``data``, and how many lie before each text's end."""
    chars = np.frombuffer(data.decode().encode("utf-32-le"), "<u4")
    at = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)  # the byte at which each character starts
    first = np.zeros(len(data) + 1, bool)
    first[0] = True
    first[ends] = True
    cuts = at[pre_token_starts(chars, first[at])] if data else at
    offsets = np.append(cuts, len(data)).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(cuts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return words.dictionary_encode(), np.searchsorted(cuts, ends)


class WordIds(dict):
    """Numbers of the pre-tokens seen so far; their ids lie end to end in ``ids``."""

    def __init__(self, model: BPE):
        super().__init__()
        self.model, self.characters = model, "".join(byte_characters())
        self.ids, self.ends = array("i"), array("i", [0])

    def __missing__(self, word: bytes) -> int:
        self.ids.extend([t.id for t in self.model.tokenize(word.decode("latin-1").translate(self.characters))])
        self.ends.append(len(self.ids))
        number = self[word] = len(self)
        return number


class Codec:
    """Encodes and decodes with one byte-level BPE vocabulary."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.model = BPE(vocab=vocabulary, merges=merges, cache_capacity=0)
        code = {c: b for b, c in enumerate(byte_characters())}
        table = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            if all(c in code for c in token):
                table[number] = bytes(code[c] for c in token)
        self.bytes_of = pa.array(table, pa.binary())
        self.known = WordIds(self.model)

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> Codec:
        """From merge ranks: any two tokens that together are a token may merge, lowest rank first."""
        name = byte_characters()
        text = {token: "".join(name[b] for b in token) for token in ranks}
        merges = [(text[token[:cut]], text[token[cut:]])
                  for token in sorted(ranks, key=ranks.get)
                  for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks]
        return cls({text[token]: rank for token, rank in ranks.items()}, merges)

    def encode(self, data: bytes, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts laid end to end in ``data``, and where each text's ids end."""
        words, stops = pre_tokens(data, ends)
        if len(self.known) >= MEMORY:
            self.known = WordIds(self.model)
        distinct = words.dictionary.to_pylist()
        numbers = np.fromiter(map(self.known.__getitem__, distinct), np.int32, len(distinct))
        known = pa.ListArray.from_arrays(*(pa.array(np.array(x, np.int32)) for x in (self.known.ends, self.known.ids)))
        ids = known.take(pa.array(numbers[words.indices.to_numpy()]))
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[stops].astype(np.int64)

    def decode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Bytes of ids laid end to end, and where each id's bytes begin and end."""
        found = self.bytes_of.take(pa.array(ids, pa.int32()))
        if not len(found):
            return b"", np.zeros(1, np.int64)
        offsets = np.frombuffer(found.buffers()[1], np.int32)[:len(found) + 1].astype(np.int64)
        return found.buffers()[2].to_pybytes()[:offsets[-1]] if found.buffers()[2] else b"", offsets


@lru_cache(4)
def load_codec(content: bytes) -> Codec:
    """Codec of a vocabulary file's content: a tokenizer's JSON, or base-64 tokens with ranks."""
    if content.lstrip()[:1] == b"{":
        model = json.loads(content)["model"]
        return Codec(model["vocab"], [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]])
    return Codec.from_ranks({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())})


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary file in ``folder``, by default that of TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes], bool]]:
    """Texts of a batch in slices of about ``most`` bytes.

    Yields the index of the first text, the slice's texts, and whether the last
    one ends here.  A longer text is cut between a sign and a blank, where a
    pre-token starts in any context.  Bytes that are not UTF-8 become U+FFFD.
    """
    first, held, size = 0, [], 0
    for n, value in enumerate(texts):
        text = value.as_py() or b""
        try:
            text.decode()
        except UnicodeDecodeError:
            text = text.decode("utf-8", "replace").encode()
        while len(text) > most and (cut := re.compile(rb"[!-~] ").search(text, most)):
            yield first, [*held, text[:cut.start() + 1]], False
            first, held, size, text = n, [], 0, text[cut.start() + 1:]
        held.append(text)
        size += len(text)
        if size >= most:
            yield first, held, True
            first, held, size = n + 1, [], 0
    if held:
        yield first, held, True


def encode_texts(texts: pa.Array, codec: Codec) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Ids of binary texts, a slice at a time: first row, ids, and each row's end among them."""
    first, ids, ends = None, [], []
    for row, held, whole in text_slices(texts):
        found, stops = codec.encode(b"".join(held), np.cumsum([len(t) for t in held]))
        first = row if first is None else first
        base = sum(map(len, ids))
        ends += (stops + base).tolist()[:len(held) if whole else -1]
        ids.append(found)
        if whole:
            yield first, np.concatenate(ids), np.array(ends, np.int64)
            first, ids, ends = None, [], []


def encode_documents(docs: DataFrame, vocabulary: bytes, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Encode and decode every text of ``docs``.

    Returns the columns ``keep`` with ``token_ids``, ``token_starts`` (the
    character in which each token begins) and ``decoded`` (the bytes that the
    ids stand for).  Null and empty texts have no tokens.  Repeated rows are
    encoded one by one.  Texts may have any length.
    """
    ids_type = T.ArrayType(T.IntegerType(), False)
    schema = T.StructType([docs.schema[c] for c in keep] + [
        T.StructField("token_ids", ids_type), T.StructField("token_starts", ids_type), T.StructField("decoded", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(vocabulary)
        for batch in batches:
            for first, ids, ends in encode_texts(batch.column("_text"), codec):
                data, offsets = codec.decode(ids)
                lead = np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
                bounds = np.append(0, ends)
                base = np.append(0, lead)[offsets[bounds[:-1]]]
                starts = lead[offsets[:-1]] - 1 - np.repeat(base, np.diff(bounds)) if len(ids) else ids
                rows = batch.slice(first, len(ends))
                texts = pa.Array.from_buffers(pa.binary(), len(ends), [
                    None, pa.py_buffer(offsets[bounds].astype(np.int32)), pa.py_buffer(data)])
                cuts = pa.array(bounds, pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*[rows.column(c) for c in keep], pa.ListArray.from_arrays(cuts, pa.array(ids, pa.int32())),
                     pa.ListArray.from_arrays(cuts, pa.array(starts, pa.int32())), texts],
                    names=schema.names)

    return docs.select(*keep, F.col(text).cast("binary").alias("_text")).mapInArrow(run, schema)


def _digests(encoded: DataFrame) -> DataFrame:
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encoded.select("doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
                          F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def encoding_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    return _digests(encode_documents(documents(spark, source_dir), read_vocabulary(MULTI_RANKS)))


def tokenize_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document."""
    encoded = encode_documents(docs, read_vocabulary(MULTI_RANKS), keep=("doc_id", "source"))
    return encoded.select("doc_id", "source", F.size("token_ids").cast("bigint").alias("n_tokens"), "token_ids")
