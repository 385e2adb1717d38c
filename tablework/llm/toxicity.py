"""Toxicity by the nearest labelled examples.

Texts are compared by the beginnings of their words, which also matches
inflected forms. All labelled training texts are counted, equal ones once, to
find the terms that occur in toxic texts far more often than chance allows, and
the rarity of each. A text is then a TF-IDF vector over all of these terms that
an example holds; others bring no text nearer to one. A bounded sample of the
labelled texts is kept as examples in an inverted index whose postings are cut
into blocks with their largest weights, so that whole blocks are skipped when
they cannot hold a nearer example; the neighbours found are exact.

The neighbours vote by their cosine. Examples that were set aside turn the
vote into a calibrated score, and the nearest neighbours are returned as
evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.llm.text import broadcast_ids, documents, mix, text_runs, words
from tablework.runtime import freeze

BEGINNINGS = (4, 5)  # bytes of a word
LEAST_DEVIATION = 6.0  # standard deviations above the expected number of toxic texts
EXAMPLES = 4_000  # about so many of each label
NEIGHBOURS = 15
EVIDENCE = 3
BLOCK = 64
NOT_LETTER = np.zeros(256, bool)
NOT_LETTER[[b for b in range(128) if not chr(b).isalpha()]] = True


class Terms(NamedTuple):
    """Hashes of the chosen terms in order, and their rarity weights."""

    hashes: np.ndarray
    weight: np.ndarray


def occurrences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and count of every different term of a run."""
    rows, hashes = [], []
    for longest in BEGINNINGS:
        found = words(data, offsets, NOT_LETTER, longest)
        new = found.end - found.start == longest if longest > BEGINNINGS[0] else slice(None)
        rows.append(found.row[new])
        hashes.append(found.hash[new])
    row, value = np.concatenate(rows), np.concatenate(hashes)
    order = np.argsort(value)
    order = order[np.argsort(row[order].astype(np.uint32), kind="stable")]
    row, value = row[order], value[order]
    first = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (value[1:] != value[:-1])])) if len(row) else np.empty(0, np.int64)
    return row[first], value[first], np.diff(np.append(first, len(row)))


def vectors(data: np.ndarray, offsets: np.ndarray, terms: Terms) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term number and weight of the normalised TF-IDF vectors of a run."""
    row, value, count = occurrences(data, offsets)
    at = np.minimum(np.searchsorted(terms.hashes, value), max(len(terms.hashes) - 1, 0))
    known = terms.hashes[at] == value if len(terms.hashes) else np.zeros(len(value), bool)
    row, at = row[known], at[known]
    weight = (1 + np.log(count[known])) * terms.weight[at]
    norm = np.sqrt(np.bincount(row, weight**2, minlength=len(offsets) - 1))
    return row, at, weight / norm[row]


class BlockMaxIndex:
    """Examples by term, in blocks of postings with the largest weight of each."""

    def __init__(self, row: np.ndarray, term: np.ndarray, value: np.ndarray, rows: int):
        """Normalised vectors of ``rows`` examples: the weight of each term that a row has."""
        first = np.lexsort((term, -value, row))
        first = first[np.flatnonzero(np.diff(row[first], prepend=-1))]
        strongest = np.zeros(rows, np.int64)
        strongest[row[first]] = term[first]
        self.order = np.lexsort((np.arange(rows), strongest))
        self.blocks = -(-rows // BLOCK)
        place = np.empty(rows, np.int64)
        place[self.order] = np.arange(rows)
        keys, cell = np.unique(term * self.blocks + place[row] // BLOCK, return_inverse=True)
        self.keys = np.append(keys, np.iinfo(np.int64).max)
        self.weights = np.zeros((len(self.keys), BLOCK), np.float32)  # the last line stands for all missing blocks
        self.weights[cell, place[row] % BLOCK] = value
        self.largest = self.weights.max(axis=1)

    def _cells(self, terms: np.ndarray, block: np.ndarray) -> np.ndarray:
        """Lines of ``weights`` for terms and blocks."""
        key = terms * self.blocks + block
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, at, len(self.keys) - 1)

    def nearest(self, terms: np.ndarray, values: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` nearest examples of each query and their cosines; -1 where fewer share a term.

        A query is a line of term numbers and values, filled up with zero
        values. Equally near examples are taken in their order.
        """
        bound = np.zeros((len(terms), self.blocks))
        for term, value in zip(terms.T, values.T):
            bound += value[:, None] * self.largest[self._cells(term[:, None], np.arange(self.blocks))]
        visit = np.argsort(-bound, axis=1)
        best, who = np.zeros((len(terms), k)), np.full((len(terms), k), -1)
        position = np.append(self.order, np.full(self.blocks * BLOCK - len(self.order), -1)).reshape(-1, BLOCK)
        for step in range(bound.shape[1]):
            block = visit[:, step]
            limit = bound[np.arange(len(terms)), block]
            open_ = np.flatnonzero((limit > 0) & (limit >= best[:, -1] - 1e-6))
            if not len(open_):
                break
            block = block[open_]
            score = np.einsum("qm,qmj->qj", values[open_], self.weights[self._cells(terms[open_], block[:, None])])
            score = np.concatenate([best[open_], np.round(score, 6)], axis=1)
            number = np.concatenate([who[open_], position[block]], axis=1)
            number = np.where(score > 0, number, -1)
            order = np.lexsort((np.where(number < 0, np.iinfo(np.int64).max, number), -score), axis=1)[:, :k]
            best[open_] = np.take_along_axis(score, order, axis=1)
            who[open_] = np.take_along_axis(number, order, axis=1)
        return who, best


class Model(NamedTuple):
    terms: Terms
    index: BlockMaxIndex
    toxic: np.ndarray  # label of each example
    weight: np.ndarray  # texts that each example stands for
    doc_id: np.ndarray
    prior: float  # share of toxic texts among those without any term
    slope: float
    shift: float


def votes(model: Model, rows: int, row: np.ndarray, term: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Share of the neighbours' votes for toxic, with the neighbours and their cosines."""
    who, near = np.full((rows, NEIGHBOURS), -1), np.zeros((rows, NEIGHBOURS))
    count = np.bincount(row, minlength=rows)
    asked = np.flatnonzero(count)
    for low in range(0, len(asked), 256):
        some = asked[low : low + 256]
        place = np.arange(count[some].max())[None, :]
        at = np.minimum(np.searchsorted(row, some)[:, None] + place, len(row) - 1)
        inside = place < count[some][:, None]
        who[some], near[some] = model.index.nearest(term[at], np.where(inside, value[at], 0), NEIGHBOURS)
    vote = np.where(who >= 0, near * model.weight[who], 0) if len(model.weight) else near
    least = 0.1  # weight of the prior, which decides where no neighbour does
    total = vote.sum(axis=1)
    scale = np.maximum(vote.max(axis=1), 1e-9)
    toxic = (vote * model.toxic[who]).sum(axis=1) if len(model.toxic) else total
    return np.where(total > 0, (toxic / scale + least * model.prior) / (total / scale + least), model.prior), who, near


def _with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, text, toxic`` of every different text that has a label; copies count once."""
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    labelled = docs.join(broadcast_ids(known), "doc_id").groupBy(F.xxhash64("text").alias("content"))
    return labelled.agg(F.min("doc_id").alias("doc_id"), F.first("text").alias("text"), F.max("toxic").alias("toxic")).drop("content")


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic = batch.column(1).to_numpy()
        for start, offsets, data in text_runs(batch.column(0)):
            row, value, _ = occurrences(data, offsets)
            value, at = np.unique(value, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(value.view(np.int64)),
                    pa.array(np.bincount(at, minlength=len(value)), pa.int64()),
                    pa.array(np.bincount(at, toxic[row + start], minlength=len(value)).astype(np.int64)),
                ],
                ["term", "n", "toxic"],
            )


def train(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> Model:
    """Learn from the rows of ``docs`` whose ``doc_id`` has a ``toxic`` label of 0 or 1."""
    texts = freeze(_with_labels(docs, labels))
    total, toxic = texts.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    rate = (toxic + 1) / (total + 2)
    share = [min(1.0, examples / max(n, 1)) for n in (total - toxic, toxic)]
    draw = F.pmod(F.xxhash64("text", "doc_id"), F.lit(1_000_000)) / 1_000_000
    drawn = texts.where(draw < F.when(F.col("toxic") == 1, share[1]).otherwise(share[0]))

    def counted(some: DataFrame) -> DataFrame:
        return some.select("text", "toxic").mapInArrow(_term_counts, "term long, n long, toxic long").groupBy("term").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))

    deviation = (F.col("toxic") - F.col("n") * rate) / F.sqrt(F.col("n") * rate * (1 - rate))
    chosen = counted(texts).where(deviation >= LEAST_DEVIATION).join(counted(drawn).select("term"), "term", "left_semi").toArrow()
    hashes = chosen.column("term").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    terms = Terms(hashes[order], np.log((total + 1) / (chosen.column("n").to_numpy()[order] + 1)) + 1)
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, offsets, data in text_runs(batch.column(2)):
                row, term, value = vectors(data, offsets, shared.value)
                edges = pa.array(np.searchsorted(row, np.arange(len(offsets))), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(offsets) - 1), batch.column(1).slice(start, len(offsets) - 1),
                     pa.ListArray.from_arrays(edges, pa.array(term, pa.int32())), pa.ListArray.from_arrays(edges, pa.array(value))],
                    ["doc_id", "toxic", "terms", "weights"],
                )

    sample = (
        drawn.select(F.col("doc_id").cast("long"), "toxic", "text")
        .mapInArrow(sampled, "doc_id long, toxic int, terms array<int>, weights array<double>").toArrow().sort_by("doc_id")
    )
    ids, label = sample.column("doc_id").to_numpy(), sample.column("toxic").to_numpy()
    length = np.array([len(x) for x in sample.column("terms")], np.int64)
    row = np.repeat(np.arange(len(ids)), length)
    term, value = (np.concatenate([x.values.to_numpy() for x in sample.column(name)] or [np.empty(0)]) for name in ("terms", "weights"))
    stands_for = np.where(label == 1, 1 / share[1], 1 / share[0])
    empty = length == 0
    prior = float((stands_for * label)[empty].sum() + rate) / float(stands_for[empty].sum() + 1)

    aside = mix(ids.astype(np.uint64)) % np.uint64(5) == 0  # for the calibration
    kept = np.flatnonzero(~aside & ~empty)
    term, in_kept = term.astype(np.int64), np.isin(row, kept)
    index = BlockMaxIndex(np.searchsorted(kept, row[in_kept]), term[in_kept], value[in_kept], len(kept))
    model = Model(terms, index, label[kept], stands_for[kept], ids[kept], prior, 1.0, 0.0)

    vote, _, _ = votes(model, len(ids), row, term, value)
    slope, shift = calibrated(vote[aside], label[aside], stands_for[aside])
    return model._replace(slope=slope, shift=shift)


def log_odds(share: np.ndarray) -> np.ndarray:
    share = np.clip(share, 0.001, 0.999)
    return np.log(share / (1 - share))


def calibrated(vote: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve from votes to the share of toxic texts, by Newton's method."""
    if len(set(label.tolist())) < 2:
        return 1.0, 0.0
    x = np.stack([log_odds(vote), np.ones(len(vote))], axis=1)
    weight = weight / weight.mean()
    start = np.array([1.0, 0.0])
    found = start.copy()
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ found))
        gradient = x.T @ (weight * (p - label)) + (found - start)  # a weak pull to the identity keeps small samples stable
        found = found - np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + np.eye(2), gradient)
    return float(found[0]), float(found[1])


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score, predicted, evidence`` for every row of ``docs``.

    ``score`` estimates the probability that the text is labelled toxic and
    ``predicted`` is 1 from 0.5 on. ``evidence`` lists the nearest labelled
    documents with their cosine. A text that shares no term with an example,
    such as an empty or missing one, gets the score usual for such texts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for start, offsets, data in text_runs(batch.column(1)):
                rows = len(offsets) - 1
                vote, who, near = votes(model, rows, *vectors(data, offsets, model.terms))
                score = 1 / (1 + np.exp(-(model.slope * log_odds(vote) + model.shift)))
                evidence = [
                    [{"doc_id": int(model.doc_id[i]), "cosine": float(c)} for i, c in zip(w[:EVIDENCE], n) if i >= 0] for w, n in zip(who, near)
                ]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, rows), pa.array(score), pa.array((score >= 0.5).astype(np.int32)),
                     pa.array(evidence, pa.list_(pa.struct([("doc_id", pa.int64()), ("cosine", pa.float64())])))],
                    ["doc_id", "score", "predicted", "evidence"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scored, "doc_id long, score double, predicted int, evidence array<struct<doc_id: long, cosine: double>>"
    )


def _held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    docs = documents(spark, base)
    model = train(docs.where(~_held_out(F.col("doc_id"))), spark.read.parquet(f"{base}/labels.parquet"))
    return score_toxicity(docs, model).select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score", "predicted", "evidence")
