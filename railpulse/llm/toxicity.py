"""Toxicity scores from the nearest labelled examples.

All words of the examples span a TF-IDF space, in which words and beginnings of
words that separate toxic from clean examples weigh more.  The nearest examples by
exact cosine come from an inverted index.  Similar examples stand together in
blocks, and the index knows each frequent term's largest weight in every block.
That bounds the similarity of a whole block, so only blocks that can hold one of
the nearest examples are compared in full.  The neighbours vote with their squared similarity, held back by the
share of toxic texts among the examples, which gives the score its scale.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.llm.tables import documents, settle
from railpulse.sources.tables import read_table

#: Labelled examples of each class that are learned from.
EXAMPLES = 2500
PREFIXES = (4, 5, 6)
#: How much more such words and such beginnings weigh.
TELLING_WORD, TELLING_BEGINNING = 12.0, 4.0
#: Such a term must occur in so many toxic examples, and in this share of them: rarer ones are chance.
MIN_TEXTS = 5
MIN_SHARE = 0.02
MIN_LOG_ODDS = 2.0
NEIGHBOURS = 10
#: Terms in more than this share of the examples are bounded by block; the postings of rarer ones are short and read whole.
COMMON_SHARE = 0.125
#: Examples in a block, and blocks that every document is compared with first.
BLOCK = 16
FIRST_BLOCKS = 4
#: Documents that are compared at once.
BATCH = 64
#: Votes that the share among the examples counts for.
PRIOR_VOTES = 0.5
FOLDS = 5
WORD = re.compile(r"[^\W\d_]+")
#: Distinct words whose terms a worker remembers before it starts afresh.
MEMORY = 500_000


def terms_of(word: str) -> list[str]:
    """A word and its beginnings, which end in a star."""
    return [word, *[word[:n] + "*" for n in PREFIXES if len(word) >= n]]


@dataclass
class Neighbours:
    """Examples in TF-IDF space: blocks of them with bounds for common terms, and postings of the others."""

    terms: dict[str, int]
    idf: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    prior: float
    #: Each term's row in the table, or -1; where its postings begin, and how many there are.
    column: np.ndarray
    begin: np.ndarray
    size: np.ndarray
    #: Weights of common terms by example, block after block; where blocks start, their largest weights, and each example's place.
    table: np.ndarray
    starts: np.ndarray
    peaks: np.ndarray
    place: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    #: Words met so far, and the beginnings in ``terms`` of those that have any.
    met: set[str] = field(default_factory=set)
    beginnings: dict[str, list[str]] = field(default_factory=dict)

    @classmethod
    def build(cls, idf: dict[str, float], examples: Iterable[tuple[int, int, dict[str, int]]], prior: float) -> Neighbours:
        """``examples`` are rows of id, label and term counts, which are not kept."""
        number = {term: n for n, term in enumerate(idf)}
        coded = []
        for doc_id, toxic, counts in examples:
            weighed = weigh(counts, idf)
            coded.append((doc_id, toxic, np.fromiter(map(number.get, weighed), np.int64, len(weighed)),
                          np.fromiter(weighed.values(), float, len(weighed))))
        examples = sorted(coded, key=lambda e: e[:2])
        rows = np.repeat(np.arange(len(examples)), np.array([len(e[2]) for e in examples], np.int64))
        term = np.concatenate([np.empty(0, np.int64), *[e[2] for e in examples]])
        weight = np.concatenate([np.empty(0), *[e[3] for e in examples]])
        size = np.bincount(term, minlength=len(idf))
        common = size > COMMON_SHARE * len(examples)
        column = np.where(common, np.cumsum(common) - 1, -1)
        table, dense = np.zeros((int(common.sum()), len(examples))), common[term]
        table[column[term[dense]], rows[dense]] = weight[dense]
        blocks = blocks_of(table, np.arange(len(examples)))
        starts, order = np.cumsum([0, *map(len, blocks)])[:-1], np.concatenate(blocks)
        place = np.argsort(order)
        table, rows = np.ascontiguousarray(table[:, order]), place[rows]
        peaks = np.maximum.reduceat(table, starts, axis=1) if len(examples) else table
        order, size = np.argsort(term[~dense], kind="stable"), np.where(common, 0, size)
        return cls(
            number, np.fromiter(idf.values(), float, len(idf)), np.array([e[0] for e in examples], np.int64),
            np.array([e[1] for e in examples], np.int64), prior, column, np.cumsum(size) - size, size, table,
            starts, peaks, place, rows[~dense][order], weight[~dense][order])

    def counts(self, text: str | None) -> dict[str, int]:
        words = Counter(WORD.findall((text or "").lower()))
        if len(self.met) >= MEMORY:
            self.met.clear()
            self.beginnings.clear()
        for word in words.keys() - self.met:
            if some := [t for t in terms_of(word)[1:] if t in self.terms]:
                self.beginnings[word] = some
        self.met.update(words)
        found = {word: n for word, n in words.items() if word in self.terms}
        for word in words.keys() & self.beginnings.keys():
            for term in self.beginnings[word]:
                found[term] = found.get(term, 0) + words[word]
        return found

    def similarities(self, documents: list[dict[str, int]], k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """Cosine of every document, given by its term counts, with the examples, and which blocks were compared.

        The ``k`` highest of each document are exact; others can be too low.
        """
        common, found = np.zeros((len(documents), len(self.table))), np.zeros((len(documents), len(self.ids)))
        for n, counts in enumerate(documents):
            if not counts:
                continue
            terms = np.fromiter(map(self.terms.__getitem__, counts), np.int64, len(counts))
            weights = (1 + np.log(np.fromiter(counts.values(), float, len(counts)))) * self.idf[terms]
            weights /= math.sqrt(weights @ weights)
            column, size = self.column[terms], self.size[terms]
            common[n, column[column >= 0]] = weights[column >= 0]
            at = np.repeat(self.begin[terms] - np.cumsum(size) + size, size) + np.arange(size.sum())
            found[n] = np.bincount(self.rows[at], self.weights[at] * np.repeat(weights, size), len(self.ids))
        if not len(self.ids):
            return found, np.zeros(found.shape, bool)
        bounds = common @ self.peaks + np.maximum.reduceat(found, self.starts, axis=1)
        ends = np.append(self.starts[1:], len(self.ids))

        def compare(chosen: np.ndarray) -> None:
            for block in np.flatnonzero(chosen.any(0)):
                who, part = np.flatnonzero(chosen[:, block]), slice(self.starts[block], ends[block])
                found[who, part] += common[who] @ self.table[:, part]

        first = bounds >= np.partition(bounds, -min(FIRST_BLOCKS, bounds.shape[1]), axis=1)[:, [-min(FIRST_BLOCKS, bounds.shape[1])]]
        compare(first)
        kth = np.partition(found, -min(k, found.shape[1]), axis=1)[:, [-min(k, found.shape[1])]]
        rest = (bounds >= kth - 1e-9) & ~first
        compare(rest)
        return found[:, self.place], first | rest

    def nearest(self, counts: dict[str, int], k: int = NEIGHBOURS) -> list[tuple[float, int]]:
        """The ``k`` most similar examples as similarity and row; earlier rows first in a tie."""
        return closest(self.similarities([counts], k)[0][0], k)

    def judge(self, near: list[tuple[float, int]]) -> tuple[float, list[dict]]:
        """Score from 0 to 1, and the neighbours that it rests on."""
        votes = sum(s * s for s, _ in near)
        score = (sum(s * s * self.toxic[n] for s, n in near) + PRIOR_VOTES * self.prior) / (votes + PRIOR_VOTES)
        return float(score), [{"doc_id": int(self.ids[n]), "similarity": s, "toxic": int(self.toxic[n])} for s, n in near]

    def scores(self, texts: Iterable[str | None]) -> Iterator[tuple[float, list[dict]]]:
        """Score and neighbours of each text."""
        for some in batched(texts, BATCH):
            for row in self.similarities([self.counts(text) for text in some])[0]:
                yield self.judge(closest(row))

    def score(self, text: str | None) -> tuple[float, list[dict]]:
        return next(self.scores([text]))


def blocks_of(table: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Split the examples ``rows`` at the median of the term that varies most, until they fit a block."""
    if len(rows) <= BLOCK or not len(table):
        return [rows[i:i + BLOCK] for i in range(0, max(1, len(rows)), BLOCK)]
    widest = table[:, rows].var(axis=1).argmax()
    order, half = rows[np.argsort(table[widest, rows], kind="stable")], len(rows) // 2
    return blocks_of(table, order[:half]) + blocks_of(table, order[half:])


def closest(similarities: np.ndarray, k: int = NEIGHBOURS) -> list[tuple[float, int]]:
    """The ``k`` highest similarities above 0 with their places; digits that only rounding made do not break ties."""
    least = np.partition(similarities, -k)[-k] - 1e-9 if len(similarities) > k else 0.0
    at = np.flatnonzero(similarities > max(least, 0.0))
    values = similarities[at].round(12)
    order = np.lexsort((at, -values))[:k]
    return list(zip(values[order].tolist(), at[order].tolist()))


def weigh(counts: dict[str, int], idf: dict[str, float]) -> dict[str, float]:
    """TF-IDF weights of unit length."""
    weights = {t: (1 + math.log(n)) * idf[t] for t, n in counts.items() if t in idf}
    norm = math.sqrt(sum(w * w for w in weights.values()))
    return {t: w / norm for t, w in weights.items()}


def learn(examples: DataFrame) -> Neighbours:
    """Build the index from ``doc_id, text, toxic`` rows, which must be few enough for one machine.

    Spark counts the examples that hold each term; every word is kept, and
    beginnings of words only where they tell toxic from clean.  Equal texts are
    one example, which is toxic if any of them is.  Without examples, every text
    gets score 0.
    """
    texts = examples.groupBy(F.coalesce("text", F.lit("")).alias("text")).agg(
        F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))

    @F.pandas_udf("array<string>")
    def distinct_terms(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([sorted({t for w in set(WORD.findall(x.lower())) for t in terms_of(w)}) for x in batch], dtype=object)

    sizes = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    odds = lambda n, of: F.log((F.col(n) + 0.5) / (of - F.col(n) + 0.5))
    terms = (
        texts.select("toxic", F.explode(distinct_terms("text")).alias("term"))
        .groupBy("term").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
        .withColumn("gain", odds("bad", n_toxic) - odds("good", n_clean))
        .withColumn("telling", (F.col("bad") >= max(MIN_TEXTS, MIN_SHARE * n_toxic)) & (F.col("gain") >= MIN_LOG_ODDS))
        .filter(F.col("telling") | ~F.col("term").endswith("*")).toArrow().to_pandas())
    telling = terms[terms.telling]
    heavy = {t: TELLING_BEGINNING if t.endswith("*") else TELLING_WORD for t in telling.term}
    idf = {term: (1 + math.log((1 + n_toxic + n_clean) / (1 + n))) * heavy.get(term, 1.0)
           for term, n in sorted(zip(terms.term, terms.bad + terms.good)) if term in heavy or not term.endswith("*")}
    counter = Neighbours.build(idf, [], 0.0)

    @F.pandas_udf("map<string,int>")
    def count(batch: pd.Series) -> pd.Series:
        return pd.Series([dict(counter.counts(x)) for x in batch], dtype=object)

    del terms, telling
    rows = texts.select("doc_id", "toxic", count("text").alias("terms")).toLocalIterator()
    return Neighbours.build(idf, rows, (n_toxic + 0.5) / (n_toxic + n_clean + 1) if sizes else 0.0)


def pick_examples(docs: DataFrame, labels: DataFrame, most: int = EXAMPLES) -> DataFrame:
    """Up to ``most`` labelled documents of each class, picked by a hash of their id."""
    ids = labels.filter("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    few = [ids.filter(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for c in (0, 1)]
    return docs.select("doc_id", "text").join(F.broadcast(few[0].union(few[1])), "doc_id")


def score_toxicity(docs: DataFrame, model: Neighbours, text: str = "text") -> DataFrame:
    """Add ``score`` and ``evidence`` to every row; texts without any known word get the prior."""

    @F.pandas_udf("struct<score:double,evidence:array<struct<doc_id:long,similarity:double,toxic:int>>>")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(model.scores(batch), columns=["score", "evidence"])

    return docs.withColumn("_judged", judge(text)).select(*docs.columns, "_judged.score", "_judged.evidence")


def held_out(key: str = "doc_id"):
    """Every fifth document by checksum, whose label is never learned from; a document without an id is not one."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % FOLDS == 0, F.lit(False))


def toxicity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = documents(spark, source_dir)
    model = learn(settle(pick_examples(docs, read_table(spark, source_dir, "labels").filter(~held_out()))))
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
