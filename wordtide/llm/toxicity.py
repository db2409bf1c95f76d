"""Toxicity scores from the nearest labelled examples.

Every word of the examples is a term.  Terms are weighed by TF-IDF, and more the more surely they
go with toxic examples.  A document is compared with the labelled examples by exact cosine over
all these terms, and the nearest vote, each with the square of its similarity.  The score is the
share of toxic votes, drawn a little towards the share of toxic examples.

The examples are searched through an inverted index whose postings are cut into blocks.  A block
knows its largest weight for every term, and with it the highest cosine that it can hold; blocks
are read in that order until none can improve the nearest found.  The most frequent terms would
fill every block; their share of the cosines is computed for many documents at once, as a matrix product.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtide.llm.chosen_path import sampled_shingles
from wordtide.llm.corpus import read_corpus, text_of
from wordtide.llm.shingles import shingle_set
from wordtide.session import stored

# The model is fitted on at most so many labelled documents.
MOST_EXAMPLES = 8000
NEAREST = 15
BLOCK = 64
# So many of the most frequent terms are kept as a matrix, and so many documents are multiplied with it at once.
FREQUENT_TERMS = 512
TOGETHER = 256
# Blocks that are read before the first look at what was found; each later look comes after twice as many.
FIRST_BLOCKS = 8
# What one unit of the log-likelihood ratio between a term and toxic examples adds to its weight.
EMPHASIS = 0.1

_WORD = re.compile(r"\w+")


def _marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``mark``, two shingles drawn from the whole text: copies mostly share it, also where words were changed."""
    for batch in batches:
        marks = [sampled_shingles(shingle_set(t.as_py()))[:2].tobytes() for t in batch.column("text")]
        yield pa.record_batch({**dict(zip(batch.schema.names, batch.columns)), "mark": pa.array(marks, pa.binary())})


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Labelled documents that hold each term, by label."""
    counts: tuple[Counter, Counter] = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch.column("text"), batch.column("toxic")):
            counts[toxic.as_py()].update(set(_WORD.findall(text.as_py().lower())))
    for toxic, found in enumerate(counts):
        yield pa.record_batch({"term": pa.array(found.keys(), pa.string()), "n": pa.array(found.values(), pa.int64()),
                               "toxic": pa.array(np.full(len(found), toxic, np.int32))})


def weighed_terms(examples: DataFrame) -> tuple[list[str], np.ndarray]:
    """All terms of the examples, in order, and how much each counts beside its TF-IDF.

    A term that toxic examples hold no more often than others counts 1.  The rest gain by their
    log-likelihood ratio.  The vocabulary comes to the driver, like the examples themselves.
    """
    totals = dict(examples.groupBy("toxic").count().collect())
    rate = totals.get(1, 0) / max(1, sum(totals.values()))
    counts = (
        examples.select("text", "toxic").mapInArrow(_term_counts, "term string, n long, toxic int")
        .groupBy("term").agg(F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("a"),
                             F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("b")))

    def surprise(seen: Column, share: float) -> Column:
        return F.when(seen > 0, seen * F.log(seen / ((F.col("a") + F.col("b")) * share))).otherwise(0.0)

    ratio = 2 * (surprise(F.col("a"), rate) + surprise(F.col("b"), 1 - rate))
    more_often = F.col("a") > (F.col("a") + F.col("b")) * rate
    table = counts.select("term", F.when(more_often, 1 + EMPHASIS * ratio).otherwise(1.0).alias("weight")).orderBy("term").toArrow()
    return table.column("term").to_pylist(), table.column("weight").to_numpy()


def _vectors(terms: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replace the column ``text`` by the numbers of its known terms and how often each occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {t: i for i, t in enumerate(terms)}
        for batch in batches:
            ids, counts = [], []
            for text in batch.column("text"):
                found = Counter(_WORD.findall(text.as_py().lower()))
                known = sorted((number[w], n) for w, n in found.items() if w in number)
                ids.append([i for i, _ in known])
                counts.append([n for _, n in known])
            rest = {name: batch.column(name) for name in batch.schema.names if name != "text"}
            yield pa.record_batch({**rest, "terms": pa.array(ids, pa.list_(pa.int32())),
                                   "counts": pa.array(counts, pa.list_(pa.int32()))})
    return run


def _spans(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """All numbers of the ranges ``start[i]`` to ``stop[i]``, one range after the other."""
    sizes = stop - start
    return np.repeat(stop - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


class ExampleIndex:
    """Labelled examples in a block-max inverted index.

    Postings are ordered by term and example.  Those of one term in one block of examples form an
    entry, which knows its largest weight.
    """

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]], toxic: list[int], names: list[int], idf: np.ndarray):
        self.idf = idf
        self.rate = (sum(toxic) + 0.5) / (len(toxic) + 1) if toxic else 0.0
        self.toxic, self.names = np.array(toxic, np.float64), names
        self.blocks = -(-len(vectors) // BLOCK)
        sizes = [len(terms) for terms, _ in vectors]
        term = np.concatenate([np.zeros(0, np.int64), *[terms for terms, _ in vectors]]).astype(np.int64)
        weight = np.concatenate([np.zeros(0), *[self.weights(*v) for v in vectors]])
        held = np.bincount(term, minlength=len(idf))
        frequent = np.argsort(-held, kind="stable")[:FREQUENT_TERMS]
        self.row = np.full(len(idf), -1)
        self.row[frequent] = np.arange(len(frequent))
        self.frequent = np.zeros((len(frequent), len(vectors)), np.float32)
        example, row = np.repeat(np.arange(len(vectors)), sizes), self.row[term]
        self.frequent[row[row >= 0], example[row >= 0]] = weight[row >= 0]
        term, weight, example = term[row < 0], weight[row < 0], example[row < 0]
        order = np.argsort(term, kind="stable")
        self.at, self.weight = example[order].astype(np.int32), weight[order]
        entry = term[order] * max(1, self.blocks) + self.at // BLOCK
        first = np.flatnonzero(np.diff(entry, prepend=-1))
        self.first = np.append(first, len(entry))
        self.block = (self.at[first] // BLOCK).astype(np.int32)
        self.most = np.maximum.reduceat(self.weight, first) if len(first) else np.zeros(0)
        self.entries = np.searchsorted(term[order][first], np.arange(len(idf) + 1))

    def weights(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The TF-IDF vector of a document at unit length."""
        w = (1 + np.log(np.asarray(counts, np.float64))) * self.idf[np.asarray(terms, np.int64)]
        return w / np.sqrt((w * w).sum()) if len(w) else w

    def frequent_part(self, documents: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """What the frequent terms add to the cosine of each document with each example."""
        own = np.zeros((len(documents), len(self.frequent)), np.float32)
        for line, (terms, counts) in zip(own, documents):
            row = self.row[terms]
            line[row[row >= 0]] = self.weights(terms, counts)[row >= 0]
        return own @ self.frequent

    def nearest(self, terms: np.ndarray, counts: np.ndarray, k: int = NEAREST,
                known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples of the highest cosine and their cosines; of equals the earlier ones.

        ``known`` is the document's line of ``frequent_part``, if that was computed before.
        """
        ids, cosines, step = np.zeros(0, np.int64), np.zeros(0), FIRST_BLOCKS
        if not self.blocks:
            return ids, cosines
        terms = np.asarray(terms, np.int64)
        known = self.frequent_part([(terms, counts)])[0] if known is None else known
        start, stop = self.entries[terms], self.entries[terms + 1]
        entries, own = _spans(start, stop), np.repeat(self.weights(terms, counts), stop - start)
        blocks = self.block[entries]
        bounds = np.bincount(blocks, own * self.most[entries], self.blocks)
        bounds = bounds + np.maximum.reduceat(known, np.arange(0, len(known), BLOCK))
        order = np.argsort(-bounds, kind="stable")
        while len(order):
            # A little slack: the bound and the cosine add up in different order.
            least = cosines[-1] - 1e-6 if len(ids) == k else 0.0
            order = order[(bounds[order] > 0) & (bounds[order] >= least)]
            chosen = np.zeros(self.blocks, bool)
            chosen[order[:step]] = True
            order, step = order[step:], 2 * step
            here = np.flatnonzero(chosen[blocks])
            start, stop = self.first[entries[here]], self.first[entries[here] + 1]
            postings = _spans(start, stop)
            scores = np.bincount(self.at[postings], np.repeat(own[here], stop - start) * self.weight[postings], len(known))
            scores = np.where(np.repeat(chosen, BLOCK)[:len(known)], scores + known, 0.0)
            hit = np.flatnonzero(scores > least)
            ids, cosines = np.r_[ids, hit], np.r_[cosines, scores[hit]]
            best = np.lexsort((ids, -np.round(cosines, 6)))[:k]
            ids, cosines = ids[best], cosines[best]
        return ids, cosines

    def scores(self, documents: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[float, list[dict]]]:
        """For each document the probability that it is toxic, and the three nearest examples."""
        for at in range(0, len(documents), TOGETHER):
            part = documents[at:at + TOGETHER]
            for document, known in zip(part, self.frequent_part(part)):
                yield self._vote(*self.nearest(*document, known=known))

    def _vote(self, ids: np.ndarray, cosines: np.ndarray) -> tuple[float, list[dict]]:
        if not len(ids):
            return self.rate, []
        votes = cosines**2
        # The share of toxic examples has one average vote.
        score = float(votes @ self.toxic[ids] + votes.mean() * self.rate) / float(votes.sum() + votes.mean())
        return score, [{"example": self.names[i], "cosine": float(c), "toxic": int(self.toxic[i])}
                       for i, c in zip(ids[:3], cosines[:3])]


def _scores(index: ExampleIndex) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        evidence = pa.list_(pa.struct([("example", pa.int64()), ("cosine", pa.float64()), ("toxic", pa.int32())]))
        for batch in batches:
            found = list(index.scores([(t.values.to_numpy(), n.values.to_numpy())
                                       for t, n in zip(batch.column("terms"), batch.column("counts"))]))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "version": batch.column("version"),
                                   "score": pa.array([s for s, _ in found], pa.float64()),
                                   "evidence": pa.array([e for _, e in found], evidence)})
    return run


def score_toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Score every document by its nearest labelled examples.

    ``docs`` has ``doc_id`` and ``text``, ``labelled`` has ``doc_id`` and ``toxic`` (0 or 1) of some of them;
    other columns are ignored, and so are labels that are null or conflict.  Returns one row per row of
    ``docs``: ``doc_id``, ``version`` (a hash of the text), ``score`` from 0 to 1, and ``evidence``, the nearest
    examples with their cosines and labels.  Only the text decides a score.  Null and empty texts, and
    those without a word of any example, get the share of toxic examples, and 0 if there are none.

    The model is fitted on at most ``MOST_EXAMPLES`` labelled documents, drawn by a hash of their
    identifiers; document frequencies come from all documents.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"))
    labels = (
        labelled.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id")
        .agg(F.min("toxic").cast("int").alias("toxic"), F.max("toxic").alias("other")).where("toxic = other").drop("other")
    )
    drawn = stored(labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_EXAMPLES), "drawn-labels")
    examples = texts.join(F.broadcast(drawn), "doc_id").select("doc_id", "text", "toxic")
    # Copies of one text, exact or changed, count once.
    marked = examples.dropDuplicates(["doc_id"]).mapInArrow(_marked, "doc_id long, text string, toxic int, mark binary")
    examples = stored(marked.dropDuplicates(["mark"]).drop("mark"), "toxicity-examples")
    terms, emphasis = weighed_terms(examples)
    vectors = "doc_id long, {}, terms array<int>, counts array<int>"
    fitted = examples.select("doc_id", "toxic", "text").mapInArrow(_vectors(terms), vectors.format("toxic int"))
    fitted = fitted.orderBy("doc_id").toArrow()
    rows = texts.select("doc_id", F.xxhash64("text").alias("version"), "text")
    rows = stored(rows.mapInArrow(_vectors(terms), vectors.format("version long")), "toxicity-vectors")
    holding = rows.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    frequency = np.zeros(len(terms))
    frequency[holding.column("term").to_numpy()] = holding.column("count").to_numpy()
    idf = np.log((rows.count() + 1) / (frequency + 1)) + 1
    examples_at = [(t.values.to_numpy(), n.values.to_numpy()) for t, n in zip(fitted.column("terms"), fitted.column("counts"))]
    index = ExampleIndex(examples_at, fitted.column("toxic").to_pylist(), fitted.column("doc_id").to_pylist(), idf * emphasis)
    return rows.mapInArrow(_scores(index), "doc_id long, version long, score double, "
                                           "evidence array<struct<example:long,cosine:double,toxic:int>>")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept from the model: one in five, by checksum of the identifier."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def _scored(docs: DataFrame, labels: DataFrame) -> DataFrame:
    return score_toxicity(docs, labels.where(~held_out()))


def without_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """The documents that score below ``limit``, with their columns; rows that repeat stay repeated."""
    toxic = _scored(docs, labels).where(F.col("score") >= limit)
    toxic = toxic.select(F.col("doc_id").alias("toxic_id"), F.col("version").alias("toxic_version")).distinct()
    return docs.join(toxic, docs["doc_id"].eqNullSafe(toxic["toxic_id"])
                     & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == toxic["toxic_version"]), "left_anti")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity score of every document of the corpus."""
    scored = _scored(read_corpus(spark, root), read_corpus(spark, root, "labels"))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
