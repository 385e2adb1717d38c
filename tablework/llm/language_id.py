"""Language identification from averaged embeddings of hashed subwords.

A text is the average of the embeddings of its byte grams, and a softmax over
the average names its language. Both are trained together by stochastic
gradient descent on a bounded sample of labelled texts. For prediction the two
layers are multiplied out, so that each gram adds one number per language;
every text is read in full.

A part of the sample is held back to calibrate the scores: a temperature makes
a score the share of right answers to expect, and the model accepts an answer
only above the score from which on the held-back answers are right often
enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.llm.text import IS_SPACE, LOWER, documents, text_runs

UNKNOWN = "und"
BUCKET_BITS = 14
GRAM_SIZES = (1, 2, 3)
DIMENSIONS = 16
SAMPLE_TEXTS = 3_000  # about so many labelled texts are used for training, shared evenly among languages
PRECISION = 0.98  # of the accepted answers
PLAIN = LOWER.copy()
PLAIN[IS_SPACE] = 32


class Model(NamedTuple):
    """What each gram adds to each language, the languages' own shares, and the calibration."""

    languages: list[str]
    grams: np.ndarray
    bias: np.ndarray
    temperature: float
    accept: float


def grams(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row and bucket of every gram, one gram size at a time. A gram may begin or end with white space but not span it."""
    text = PLAIN[data].astype(np.uint32)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    space = text == 32
    for size in GRAM_SIZES:
        count = max(len(text) - size + 1, 0)
        value = np.full(count, size, np.uint32)
        for k in range(size):
            value = value * np.uint32(0x01000193) + text[k : k + count]
        keep = row[:count] == row[size - 1 : size - 1 + count]
        if size == 1:
            keep &= ~space
        for k in range(1, size - 1):
            keep &= ~space[k : k + count]
        value = value[keep] * np.uint32(0x9E3779B1)
        yield row[:count][keep], (value >> np.uint32(32 - BUCKET_BITS)).astype(np.int64)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, offsets, data in text_runs(batch.column(1)):
            rows = len(offsets) - 1
            keys = np.concatenate([(row << BUCKET_BITS) + bucket for row, bucket in grams(data, offsets)])
            keys, count = np.unique(keys, return_counts=True)
            edges = np.searchsorted(keys >> BUCKET_BITS, np.arange(rows + 1))
            total = np.maximum(np.bincount(keys >> BUCKET_BITS, count, minlength=rows), 1)
            share = count / total[keys >> BUCKET_BITS]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(start, rows),
                    pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(keys & ((1 << BUCKET_BITS) - 1), pa.int32())),
                    pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(share, pa.float32())),
                ],
                ["lang", "buckets", "shares"],
            )


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def fit(buckets: list[np.ndarray], shares: list[np.ndarray], labels: np.ndarray, languages: list[str], epochs: int = 8, rate: float = 4.0) -> Model:
    """Train on four fifths of the texts and calibrate on the rest."""
    random = np.random.default_rng(0)
    order = random.permutation(len(labels))
    held, train = order[: len(order) // 5], order[len(order) // 5 :]
    embedding = random.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS))
    output, bias = random.normal(0, 0.1, (DIMENSIONS, len(languages))), np.zeros(len(languages))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        random.shuffle(train)
        for low in range(0, len(train), 16):
            chosen = train[low : low + 16]
            index, share = np.concatenate([buckets[i] for i in chosen]), np.concatenate([shares[i] for i in chosen])
            row = np.repeat(np.arange(len(chosen)), [len(buckets[i]) for i in chosen])
            average = np.stack([np.bincount(row, share * embedding[index, d], minlength=len(chosen)) for d in range(DIMENSIONS)], axis=1)
            error = softmax(average @ output + bias)
            error[np.arange(len(chosen)), labels[chosen]] -= 1
            back = error @ output.T
            output -= step / len(chosen) * average.T @ error
            bias -= step / len(chosen) * error.sum(axis=0)
            # Rare grams have small shares; the larger step makes up for it.
            np.add.at(embedding, index, -step * 8 / len(chosen) * share[:, None] * back[row])
    joint = embedding @ output
    logits = np.array([shares[i] @ joint[buckets[i]] + bias for i in held]).reshape(-1, len(languages))
    truth = labels[held]
    temperatures = np.geomspace(0.05, 20, 60)
    loss = [-np.log(np.maximum(softmax(logits / t)[np.arange(len(held)), truth], 1e-9)).mean() if len(held) else 0.0 for t in temperatures]
    temperature = float(temperatures[int(np.argmin(loss))]) if len(held) else 1.0
    accept = 0.0
    if len(held):
        score = softmax(logits / temperature)
        best, right = score.max(axis=1), score.argmax(axis=1) == truth
        order = np.argsort(-best)
        enough = np.flatnonzero(np.cumsum(right[order]) >= PRECISION * np.arange(1, len(held) + 1))
        accept = float(best[order[enough[-1]]]) if len(enough) else 1.0
    return Model(languages, joint.astype(np.float32), bias, temperature, accept)


def train(docs: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> Model | None:
    """Fit a model to the rows of ``docs`` that have a ``lang``; None if there are none."""
    labelled = docs.where("lang is not null")
    counts = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        return None
    share = F.lit(0.0)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, min(1.0, sample_texts / len(counts) / n)).otherwise(share)
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) / 1_000_000
    sample = labelled.where(draw < share).select("lang", "text").mapInArrow(_features, "lang string, buckets array<int>, shares array<float>").toArrow()
    languages = sorted(set(sample.column("lang").to_pylist()))
    if not languages:
        return None
    labels = np.array([languages.index(x) for x in sample.column("lang").to_pylist()])
    buckets, shares = ([x.values.to_numpy() for x in sample.column(name)] for name in ("buckets", "shares"))
    order = sorted(range(len(labels)), key=lambda i: (labels[i], len(buckets[i]), buckets[i].tobytes(), shares[i].tobytes()))
    return fit([buckets[i] for i in order], [shares[i] for i in order], labels[order], languages)


def identify_languages(docs: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id, lang_pred, score, accepted`` for every row of ``docs``.

    ``lang_pred`` is a language of the training texts, or ``und`` with a score
    of 0 for a text that is missing or has no letter, and for every text if
    there is no model. ``accepted`` is false where the calibrated score is too
    low to rely on.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for start, offsets, data in text_runs(batch.column(1)):
                rows = len(offsets) - 1
                names, best = np.full(rows, UNKNOWN, object), np.zeros(rows)
                if model is not None:
                    total, count = np.zeros((rows, len(model.languages))), np.zeros(rows)
                    for row, bucket in grams(data, offsets):
                        count += np.bincount(row, minlength=rows)
                        for k in range(len(model.languages)):
                            total[:, k] += np.bincount(row, model.grams[bucket, k], minlength=rows)
                    score = softmax((total / np.maximum(count, 1)[:, None] + model.bias) / model.temperature)
                    letters = batch.column(2).slice(start, rows).to_numpy(zero_copy_only=False).astype(bool)
                    names[letters] = np.array(model.languages, object)[score.argmax(axis=1)][letters]
                    best[letters] = score.max(axis=1)[letters]
                accepted = (names != UNKNOWN) & (best >= (model.accept if model else 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, rows), pa.array(names, pa.string()), pa.array(best), pa.array(accepted, pa.bool_())],
                    ["doc_id", "lang_pred", "score", "accepted"],
                )

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select(F.col("doc_id").cast("long"), "text", has_letter.alias("has_letter")).mapInArrow(
        predict, "doc_id long, lang_pred string, score double, accepted boolean"
    )


def _held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = documents(spark, base)
    model = train(docs.where(~_held_out(F.col("doc_id"))))
    found = identify_languages(docs, model)
    return found.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")
