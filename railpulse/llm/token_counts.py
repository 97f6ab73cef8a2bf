"""Token counts under a unigram model, scored in a trie of pre-tokens.

The unigram model splits a pre-token into the tokens with the highest total
log-probability.  The best split of a prefix does not depend on what follows,
so a trie node holds its prefix's best score and token count: pre-tokens that
begin alike share that work, and the count of a whole pre-token is stored where
it ends.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railpulse.llm.byte_bpe import MULTI_RANKS, pre_tokens, read_vocabulary, text_slices
from railpulse.llm.tables import documents

#: Nodes that a worker's trie may hold before it starts afresh.
MOST_NODES = 300_000
#: Bytes of a pre-token that get nodes of their own; the rest is scored without storing it.
DEPTH = 64


def zipf_scores(ranks: dict[bytes, int]) -> dict[bytes, float]:
    """Log-probabilities by Zipf's law: a token's probability falls as one over its rank."""
    norm = math.log(sum(1 / (r + 1) for r in ranks.values()))
    return {token: -math.log(rank + 1) - norm for token, rank in ranks.items()}


class TokenTrie:
    """Counts the tokens of pre-tokens, which must consist of known tokens."""

    def __init__(self, scores: dict[bytes, float]):
        # every ending of a token, with the score of those that are tokens
        self.endings: dict[bytes, float | None] = {t[i:]: None for t in scores for i in range(1, len(t))}
        self.endings.update(scores)
        self.clear()

    def clear(self) -> None:
        self.root, self.nodes = ({}, 0.0, 0), 0

    def _extend(self, word: bytes, end: int, path: list[tuple]) -> tuple:
        """Node of ``word[:end]``: of its last tokens, the one with the best total (the shorter in a tie)."""
        best, count = -math.inf, 0
        for start in range(end - 1, -1, -1):
            ending = word[start:end]
            if ending not in self.endings:
                break
            score = self.endings[ending]
            if score is not None and path[start][1] + score > best:
                best, count = path[start][1] + score, path[start][2] + 1
        return {}, best, count

    def count(self, word: bytes) -> int:
        path = [self.root]
        for end in range(1, len(word) + 1):
            node = path[-1][0].get(word[end - 1])
            if node is None:
                node = self._extend(word, end, path)
                if end <= DEPTH:
                    path[-1][0][word[end - 1]] = node
                    self.nodes += 1
            path.append(node)
        return path[-1][2]


@lru_cache(2)
def load_trie(content: bytes) -> TokenTrie:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
    return TokenTrie(zipf_scores(ranks))


def count_tokens(docs: DataFrame, vocabulary: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows ``key, n_pre_tokens, n_tokens`` for every row of ``docs``.

    ``vocabulary`` is the content of a file of base-64 tokens with ranks that
    holds every single byte.  Null and empty texts have no tokens; repeated rows
    are counted one by one.
    """
    schema = T.StructType([docs.schema[key], T.StructField("n_pre_tokens", T.LongType()), T.StructField("n_tokens", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = load_trie(vocabulary)
        for batch in batches:
            totals = np.zeros((2, batch.num_rows), np.int64)
            for row, texts, _ in text_slices(batch.column("_text")):
                words, stops = pre_tokens(b"".join(texts), np.cumsum([len(t) for t in texts]))
                if trie.nodes > MOST_NODES:
                    trie.clear()
                counts = np.array([trie.count(w) for w in words.dictionary.to_pylist()], np.int64)
                before = np.append(0, np.cumsum(counts[words.indices.to_numpy()]))
                totals[0, row:row + len(texts)] += np.diff(stops, prepend=0)
                totals[1, row:row + len(texts)] += np.diff(before[stops], prepend=0)
            yield pa.RecordBatch.from_arrays([batch.column(key), *map(pa.array, totals)], names=schema.names)

    return docs.select(key, F.col(text).cast("binary").alias("_text")).mapInArrow(run, schema)


def token_count_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count of every document."""
    return count_tokens(documents(spark, source_dir), read_vocabulary(MULTI_RANKS))
