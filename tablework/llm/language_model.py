"""Scoring texts with a smoothed n-gram model of the corpus.

Every n-gram of the training texts is counted and kept, however rare, so the
model grows with the corpus. It is never held in one place. The texts are cut
into units of some hundred thousand tokens. Each unit sends its distinct
n-grams to the shards of the model, every shard adds up what all units have
counted, and the totals go back to the units that asked, where the texts are
scored.

An n-gram is a context and the word that follows it. The most frequent words are
numbered by frequency, so that most contexts and followers are small numbers, which
take few bytes on their way. Rarer words and longer contexts are known by hashes. The
shards are ranges of this pair, with limits drawn from the texts, so that a
context with very many followers is spread over several shards. Each of these
returns its part of the context's totals.

Probabilities are smoothed by absolute discounting: what an n-gram's count is
cut by goes to the shorter context. Single words have add-one probabilities.
Each text ends with an end token.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.llm.text import BASE, RowNumbers, documents, mix, text_runs, words
from tablework.runtime import freeze

ORDER = 3
DISCOUNT = 0.75
UNIT_BYTES = 3 << 20
PART_BYTES = 1 << 19
SHARD = 1_000_000  # n-grams of the texts for each shard, repeated ones included
SAMPLED_UNITS = 64
SAMPLE = 2_000  # n-grams of each sampled unit
NUMBER_BITS = 20  # of a frequent word's number; their list takes 12 MB in every task at most
NUMBERED = np.uint64(NUMBER_BITS + 1)
HASHED_CONTEXT = np.uint64(1 << 62)  # marks contexts that are known by a hash of 62 bits
HASHED_WORD = np.uint64(1 << 40)  # marks followers that are known by a hash of 40 bits
FOLLOWER_BITS = 41
END = mix(np.array([0xE4D], np.uint64))[0]
UNIT = "unit long, doc_id array<long>, held_out array<boolean>, sizes array<int>, vocabulary binary, often binary, codes binary"
LIGHT_UNIT = "unit long, doc_id array<long>, held_out array<boolean>, sizes array<int>, often binary, codes binary, vocabulary binary, frequent binary"
ASKED = "shard int, unit long, contexts binary, fans binary, followers binary, counts binary"
ANSWER = "shard int, unit long, totals binary, fans binary, counts binary"
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every token of a run, each text followed by its end token."""
    found = words(data, offsets)
    rows = len(offsets) - 1
    place = np.arange(len(found.row)) + found.row
    hashes = np.full(len(found.row) + rows, END, np.uint64)
    hashes[place] = found.hash
    count = np.bincount(found.row, minlength=rows) + 1
    return np.repeat(np.arange(rows), count), hashes


def tokens_of_unit(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``tokens`` of a long run, worked out in parts of whole texts to save memory."""
    cuts = np.unique(np.append(np.searchsorted(offsets, np.arange(0, len(data), PART_BYTES)), len(offsets) - 1))
    cuts = np.unique(np.append(0, cuts))
    parts = [tokens(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in zip(cuts[:-1], cuts[1:])]
    return np.concatenate([row + first for (row, _), first in zip(parts, cuts)]), np.concatenate([hashes for _, hashes in parts])


def packed(values: np.ndarray) -> bytes:
    """64-bit integers, compressed with bytes of the same rank side by side."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpacked(data: bytes, kind: type = np.int64) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(kind).ravel()


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    numbers = RowNumbers()
    for batch in batches:
        for start, offsets, data in text_runs(batch.column(2), UNIT_BYTES):
            row, hashes = tokens_of_unit(data, offsets)
            vocabulary, codes, often = np.unique(hashes, return_inverse=True, return_counts=True)
            place = np.empty(len(vocabulary), np.int64)
            place[np.argsort(-often, kind="stable")] = np.arange(len(vocabulary))  # small codes for words that are frequent here
            rows = len(offsets) - 1
            lists = [batch.column(0).slice(start, rows), batch.column(1).slice(start, rows), pa.array(np.bincount(row, minlength=rows), pa.int32())]
            yield pa.RecordBatch.from_arrays(
                [numbers.take(1), *[pa.ListArray.from_arrays(pa.array([0, rows], pa.int32()), x) for x in lists],
                 *[pa.array([packed(x)], pa.binary()) for x in (np.diff(vocabulary, prepend=np.uint64(0)), often, place[codes])]],
                ["unit", "doc_id", "held_out", "sizes", "vocabulary", "often", "codes"],
            )


class Numbers(NamedTuple):
    """The frequent words: their hashes in order, and each one's place by frequency from 1 on."""

    words: np.ndarray
    number: np.ndarray

    def of(self, vocabulary: np.ndarray) -> np.ndarray:
        """The number of each word, 0 for rare ones."""
        if not len(self.words):
            return np.zeros(len(vocabulary), np.uint64)
        at = np.minimum(np.searchsorted(self.words, vocabulary), len(self.words) - 1)
        return np.where(self.words[at] == vocabulary, self.number[at], 0).astype(np.uint64)

    def named(self, number: np.ndarray) -> np.ndarray:
        """The hashes of the words with these numbers."""
        words = np.empty(len(self.words) + 1, np.uint64)
        words[self.number] = self.words
        return words[number]


def sequence(unit: dict, numbers: Numbers | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The sorted hashes of a unit's words, and all its tokens as places among them."""
    vocabulary = np.cumsum(unpacked(unit["vocabulary"], np.uint64))
    if "frequent" in unit:
        vocabulary = np.sort(np.append(vocabulary, numbers.named(np.cumsum(unpacked(unit["frequent"])))))
    order = np.argsort(-unpacked(unit["often"]), kind="stable")
    return vocabulary, order[unpacked(unit["codes"])]


def _lightened(numbers):
    """Units with numbers in place of the hashes of frequent words."""

    def lightened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n, stored in enumerate(batch.column("vocabulary")):
                vocabulary = np.cumsum(unpacked(stored.as_py(), np.uint64))
                number = numbers.value.of(vocabulary)
                rare, frequent = (np.diff(x, prepend=np.uint64(0)) for x in (vocabulary[number == 0], np.sort(number[number > 0])))
                light = batch.slice(n, 1).drop_columns("vocabulary")
                yield light.append_column("vocabulary", pa.array([packed(rare)], pa.binary())).append_column("frequent", pa.array([packed(frequent)], pa.binary()))

    return lightened


def frequent_words(counted: DataFrame) -> Numbers:
    """Numbers for the most frequent of the words in ``counted``, fewer than ``2**NUMBER_BITS``."""
    level = F.floor(F.log2("n") * 4)
    left, least = (1 << NUMBER_BITS) - 1, None
    for r in counted.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        left -= r["count"]
        if left < 0:
            break
        least = r.level
    if least is None:
        return Numbers(np.empty(0, np.uint64), np.empty(0, np.uint32))
    rows = counted.where(level >= least).toArrow()
    words, n = rows.column("word").to_numpy().view(np.uint64), rows.column("n").to_numpy()
    order = np.argsort(words)
    number = np.empty(len(words), np.uint32)
    number[np.lexsort((words, -n))] = np.arange(1, len(words) + 1)
    return Numbers(words[order], number[order])


class Grams(NamedTuple):
    """The distinct n-grams of a unit, sorted by context and follower."""

    contexts: np.ndarray  # distinct names
    context: np.ndarray  # of each n-gram, as a place in ``contexts``
    follower: np.ndarray
    count: np.ndarray  # in training texts
    places: list[tuple[np.ndarray, np.ndarray, np.ndarray]]  # by length of context: its last token, place in ``contexts``, n-gram


def grams(unit: dict, order: int, numbers: Numbers) -> Grams:
    """Contexts of one word up to ``order - 1`` words with their followers.

    The end token is followed by nothing, which counts as a follower of the
    single word only. The total of a word's followers is thus its own count.
    """
    vocabulary, codes = sequence(unit, numbers)
    number = numbers.of(vocabulary)
    names = np.where(number > 0, number, HASHED_WORD | (vocabulary >> np.uint64(24)))
    by_name = np.argsort(names)
    rank = np.empty(len(names), np.int64)
    rank[by_name] = np.arange(1, len(names) + 1)
    sizes = np.array(unit["sizes"], np.int64)
    train = np.repeat(~np.array(unit["held_out"], bool), sizes)
    place = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    last = place == np.repeat(sizes, sizes) - 1
    follower = np.where(last, 0, np.append(rank[codes[1:]], 0))
    word, numbered = vocabulary[codes], number[codes]
    context, ends, found = word, [], []
    for length in range(1, max(order, 2)):
        if length > 1:
            context = np.concatenate([context[:1], context[:-1]]) * BASE + word
        at = np.flatnonzero((place >= length - 1) & ~(last & (length > 1)))
        name = HASHED_CONTEXT | (mix(context[at] + np.uint64(length)) >> np.uint64(2))
        if length <= 2:
            first, second = (numbered[at], np.zeros(len(at), np.uint64)) if length == 1 else (numbered[at - 1], numbered[at])
            short = (first > 0) & ((length == 1) | (second > 0))
            name = np.where(short, (first << NUMBERED) | second, name)
        ends.append(at)
        found.append(name)
    at = np.concatenate(ends)
    contexts, context = np.unique(np.concatenate(found), return_inverse=True)
    fan = len(vocabulary) + 1
    keys, gram = np.unique(context * fan + follower[at], return_inverse=True)
    cuts = np.cumsum([len(x) for x in ends])[:-1]
    names = np.concatenate([np.zeros(1, np.uint64), names[by_name]])
    return Grams(
        contexts, keys // fan, names[keys % fan], np.bincount(gram, train[at], minlength=len(keys)).astype(np.int64),
        list(zip(ends, np.split(context, cuts), np.split(gram, cuts))),
    )


def pieces(found: Grams, limits: np.ndarray) -> Iterator[tuple[int, slice, slice]]:
    """Each shard with the unit's contexts and n-grams that concern it.

    ``limits`` has a line of context and follower for each border between
    shards. A context that lies on a border concerns the shards on both sides.
    """
    low, high = (np.searchsorted(found.contexts, limits[:, 0], side) for side in ("left", "right"))
    first, end = np.searchsorted(found.context, low), np.searchsorted(found.context, high)
    border = [a + int(np.searchsorted(found.follower[a:b], w)) for a, b, w in zip(first, end, limits[:, 1])]
    for shard, (a, b, c, d) in enumerate(zip([0, *low], [*high, len(found.contexts)], [0, *border], [*border, len(found.context)])):
        if a < b:
            yield shard, slice(a, b), slice(c, d)


def _sample(order: int, numbers):
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for unit in batch.to_pylist():
                found = grams(unit, order, numbers.value)
                at = np.random.default_rng(unit["unit"]).integers(0, len(found.context), SAMPLE)
                yield pa.RecordBatch.from_arrays([pa.array(x[at].view(np.int64)) for x in (found.contexts[found.context], found.follower)], ["context", "follower"])

    return sample


def shard_limits(units: DataFrame, number: int, asked: int, order: int, numbers) -> np.ndarray:
    """Borders that deal the n-grams of all ``number`` units, ``asked`` in all, evenly to shards."""
    shards = -(-asked // SHARD)
    if shards < 2:
        return np.empty((0, 2), np.uint64)
    some = units.where(F.pmod(F.xxhash64("unit"), F.lit(-(-number // SAMPLED_UNITS))) == 0)
    drawn = some.mapInArrow(_sample(order, numbers), "context long, follower long").toArrow()
    pairs = np.stack([drawn.column(k).to_numpy().view(np.uint64) for k in range(2)], axis=1)
    pairs = pairs[np.lexsort((pairs[:, 1], pairs[:, 0]))]
    return np.unique(pairs[np.arange(1, shards) * len(pairs) // shards], axis=0) if len(pairs) else pairs


def _added_up(asked: pa.Table) -> pa.Table:
    """Answers of one shard to all units: totals and different followers of the contexts, counts of the n-grams.

    A unit gets what all others have counted, which is nothing for most rare n-grams.
    """
    contexts, fans, followers, counts = ([unpacked(x.as_py(), kind) for x in asked.column(name)] for name, kind in (
        ("contexts", np.uint64), ("fans", np.int64), ("followers", np.uint64), ("counts", np.int64)))
    edges = [np.cumsum([len(x) for x in parts])[:-1] for parts in (contexts, counts)]
    known, context = np.unique(np.concatenate([np.cumsum(x) for x in contexts]), return_inverse=True)
    asks = np.repeat(np.arange(len(context)), np.concatenate(fans))
    of = context[asks].astype(np.uint64)
    keys, gram = np.unique((of << np.uint64(FOLLOWER_BITS)) | np.concatenate(followers), return_inverse=True)
    own = np.concatenate(counts)
    count = np.bincount(gram, own, minlength=len(keys)).astype(np.int64)
    of = (keys >> np.uint64(FOLLOWER_BITS)).astype(np.int64)
    total, different = (np.bincount(of, x, minlength=len(known)).astype(np.int64) for x in (count, count > 0))
    own_total, own_different = (np.bincount(asks, x, minlength=len(context)).astype(np.int64) for x in (own, own > 0))
    answers = [np.split(total[context] - own_total, edges[0]), np.split(different[context] - own_different, edges[0]), np.split(count[gram] - own, edges[1])]
    return pa.table([asked.column("shard"), asked.column("unit"), *[pa.array([packed(x) for x in parts], pa.binary()) for parts in answers]],
                    ["shard", "unit", "totals", "fans", "counts"])


def score_texts(docs: DataFrame, training: Column, order: int = ORDER) -> DataFrame:
    """Score every row of ``docs`` with a model of the rows that ``training`` selects.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``. ``base_score`` is the add-one log10 probability of the text's
    words on their own, ``score`` that of the n-gram model. ``n_known`` counts
    the tokens seen in training. A missing text is empty and has its end token
    only; without any training text all words are unknown and equally likely.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), (~F.coalesce(training, F.lit(False))).alias("held_out"), "text")
    units = freeze(texts.mapInArrow(_units, UNIT))
    sizes = F.aggregate("sizes", F.lit(0).cast("long"), lambda n, x: n + x)
    trained = F.aggregate(F.arrays_zip("sizes", "held_out"), F.lit(0).cast("long"), lambda n, x: n + F.when(x.held_out, 0).otherwise(x.sizes))
    number, size, total = units.agg(F.count(F.lit(1)), *[F.coalesce(F.sum(x), F.lit(0)) for x in (sizes, trained)]).first()

    def trained_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for unit in batch.to_pylist():
                train = np.repeat(~np.array(unit["held_out"], bool), unit["sizes"])
                vocabulary, codes = sequence(unit)
                count = np.bincount(codes, train).astype(np.int64)
                seen = count > 0
                yield pa.RecordBatch.from_arrays([pa.array(vocabulary[seen].view(np.int64)), pa.array(count[seen])], ["word", "n"])

    counted = freeze(units.mapInArrow(trained_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    distinct = counted.count()
    numbers = spark.sparkContext.broadcast(frequent_words(counted))
    limits = spark.sparkContext.broadcast(shard_limits(units, number, size * (max(order, 2) - 1), order, numbers))

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for unit in batch.to_pylist():
                found = grams(unit, order, numbers.value)
                fans = np.bincount(found.context, minlength=len(found.contexts))
                rows = []
                for shard, c, g in pieces(found, limits.value):
                    inside = np.bincount(found.context[g] - c.start, minlength=c.stop - c.start) if g.stop > g.start else np.zeros_like(fans[c])
                    steps = np.diff(found.contexts[c], prepend=np.uint64(0))  # small ones, as the names are sorted
                    rows.append((shard, unit["unit"], *map(packed, (steps, inside, found.follower[g], found.count[g]))))
                kinds = [pa.int32(), pa.int64(), *[pa.binary()] * 4]
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], ["shard", "unit", "contexts", "fans", "followers", "counts"])

    def scored(unit: pa.Table, answers: pa.Table) -> pa.Table:
        unit = unit.to_pylist()[0]
        found = grams(unit, order, numbers.value)
        totals, fans = (np.bincount(found.context, x, minlength=len(found.contexts)) for x in (found.count, found.count > 0))
        counts = found.count.copy()
        answer = {x["shard"]: x for x in answers.to_pylist()}
        for shard, c, g in pieces(found, limits.value):
            totals[c] += unpacked(answer[shard]["totals"])
            fans[c] += unpacked(answer[shard]["fans"])
            counts[g] += unpacked(answer[shard]["counts"])
        single = totals[found.places[0][1]]
        chance = (single + 1) / (total + distinct + 1)
        base = np.log10(chance)
        last = np.zeros(len(chance), bool)
        last[np.cumsum(unit["sizes"]) - 1] = True
        for end, context, gram in found.places[: order - 1]:
            use = (totals[context] > 0) & ~last[end]
            end, context, gram = end[use], context[use], gram[use]
            chance[end + 1] = (np.maximum(counts[gram] - DISCOUNT, 0) + DISCOUNT * fans[context] * chance[end + 1]) / totals[context]
        rows = len(unit["sizes"])
        row = np.repeat(np.arange(rows), unit["sizes"])
        return pa.table(
            [pa.array(unit["doc_id"], pa.int64()), pa.array(unit["held_out"], pa.bool_()), pa.array(unit["sizes"], pa.int64()),
             pa.array(np.bincount(row, single > 0, minlength=rows).astype(np.int64)), pa.array(np.bincount(row, base, minlength=rows)),
             pa.array(np.bincount(row, np.log10(chance), minlength=rows))],
            ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"],
        )

    answers = units.mapInArrow(asked, ASKED).groupBy("shard").applyInArrow(_added_up, ANSWER)
    light = units.mapInArrow(_lightened(numbers), LIGHT_UNIT)
    scores = light.groupBy("unit").cogroup(answers.groupBy("unit")).applyInArrow(scored, SCORES)
    return scores.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(int(total)).cast("long").alias("train_tokens"), "base_score", "score")


def language_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """Log-probability of every document under a model of six sevenths of them."""
    part = F.crc32(F.col("doc_id").cast("string")) % 7
    return score_texts(documents(spark, base), training=part != 2)
