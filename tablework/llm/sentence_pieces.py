"""Encoding and decoding with a SentencePiece model, for whole batches of texts.

Texts are cut before each run of spaces, as no piece of a model has a space
after another character. Every distinct word is segmented once per worker:
words of equal length advance together as lines of a matrix, hashes of their
parts are looked up among the sorted keys of the model's pieces, and a
vectorised maximum takes the next step of all words at once.

The steps depend on the kind of model. A unigram model takes the segmentation
with the largest sum of scores (Viterbi, with back-pointers). A byte-pair
model joins the best neighbours again and again, which no sum of scores can
express. Both give the ids that the SentencePiece library gives. Very long
words of a byte-pair model, such as encoded data or text without spaces, are
joined one by one with a queue of pairs, so that time grows with length and
not with its square.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tablework.llm.pieces import PieceMemory
from tablework.llm.text import BASE, BYTE_HASH, RangeHash, documents, mix, text_runs

SPACE = "▁"  # stands for a space in pieces
NONE = np.int64(-1)
LONG_WORD = 500  # characters from which a word is joined with a queue


class Pieces(NamedTuple):
    """A model: its pieces in order of their ids, with scores and kinds."""

    texts: list[str]
    scores: np.ndarray
    usable: np.ndarray  # pieces that text can become; not control, unknown or byte pieces
    first_byte: int  # id of the piece for byte 0
    unknown: int
    unigram: bool


def load_pieces(path: str, unigram: bool = False) -> Pieces:
    """Read a model file. ``unigram`` tells its kind, as the library does not."""
    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    usable = [not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)) for i in ids]
    return Pieces(
        [model.id_to_piece(i) for i in ids], np.array([model.get_score(i) for i in ids]), np.array(usable), model.piece_to_id("<0x00>"), model.unk_id(), unigram
    )


def _points(texts: list[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64)


class Segmenter:
    """Splits words into pieces, many at a time."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        ids = np.flatnonzero(pieces.usable)
        if any(" " in x.lstrip(" ") for x in (pieces.texts[i].replace(SPACE, " ") for i in ids)):
            raise ValueError("a piece has a space after another character")
        keys = np.array([self._key(pieces.texts[i]) for i in ids], np.uint64)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], ids[order]
        self.longest = max(len(pieces.texts[i]) for i in ids)
        number = {pieces.texts[i]: i for i in ids}
        pairs = {}
        if not pieces.unigram:
            for text, i in number.items():
                for cut in range(1, len(text)):
                    left, right = number.get(text[:cut]), number.get(text[cut:])
                    if left is not None and right is not None:
                        pairs[left * len(pieces.texts) + right] = i
        self.joins = {int(pair): int(i) for pair, i in pairs.items()}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.joined = np.array([pairs[x] for x in self.pairs.tolist()], np.int64)

    @staticmethod
    def _key(text: str) -> int:
        value = 0
        for point in mix(_points([text])).tolist():
            value = (value * int(BASE) + point) & 0xFFFFFFFFFFFFFFFF
        return value

    def _piece(self, key: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ids[at], NONE)

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = np.where((left < 0) | (right < 0), NONE, left * len(self.pieces.texts) + right)
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.joined[at], NONE)

    def _best_sum(self, points: np.ndarray) -> list[np.ndarray]:
        """Viterbi over lines of equally long words: the last piece of the best way to each place."""
        words, length = points.shape
        unknown = self.pieces.scores[self.pieces.usable].min() - 10
        best, last, size = np.full((words, length + 1), -np.inf), np.full((words, length + 1), NONE), np.ones((words, length + 1), np.int64)
        best[:, 0] = 0
        for end in range(1, length + 1):
            key, step = np.zeros(words, np.uint64), 1
            for n in range(1, min(end, self.longest) + 1):
                key = key + points[:, end - n] * np.uint64(step)
                step = step * int(BASE) & 0xFFFFFFFFFFFFFFFF
                piece = self._piece(key)
                score = best[:, end - n] + np.where(piece >= 0, self.pieces.scores[piece], unknown if n == 1 else -np.inf)
                better = score > best[:, end]
                best[better, end], last[better, end], size[better, end] = score[better], piece[better], n
        found = []
        for word in range(words):
            at, ids = length, []
            while at:
                ids.append(last[word, at])
                at -= size[word, at]
            found.append(np.array(ids[::-1]))
        return found

    def _best_pairs(self, points: np.ndarray) -> list[np.ndarray]:
        """Join the best pair of neighbours, the first of equals, in every line until none is left."""
        found: list[np.ndarray] = [np.empty(0, np.int64)] * len(points)
        line, now = np.arange(len(points)), self._piece(points.ravel()).reshape(points.shape)
        joined = self._join(now[:, :-1], now[:, 1:])
        while len(line):
            score = np.where(joined >= 0, self.pieces.scores[joined], -np.inf)
            at = score.argmax(axis=1) if score.shape[1] else np.zeros(len(line), np.int64)
            done = joined[np.arange(len(line)), at] < 0 if score.shape[1] else np.ones(len(line), bool)
            for i in np.flatnonzero(done):
                found[line[i]] = now[i]
            line, now, joined, at = line[~done], now[~done], joined[~done], at[~done]
            if not len(line):
                break
            row = np.arange(len(line))
            now[row, at] = joined[row, at]
            place = np.arange(now.shape[1] - 1)
            now = np.take_along_axis(now, place + (place > at[:, None]), axis=1)
            place = place[:-1]
            joined = np.take_along_axis(joined, place + (place >= at[:, None]), axis=1)
            for side in (-1, 0):
                inside = np.flatnonzero((at + side >= 0) & (at + side < joined.shape[1]))
                left = at[inside] + side
                joined[inside, left] = self._join(now[inside, left], now[inside, left + 1])
        return found

    def _queued_pairs(self, points: np.ndarray) -> np.ndarray:
        """As ``_best_pairs``, for one word: pairs wait in a queue, the best first and the first of equals."""
        now = self._piece(points)
        joined = self._join(now[:-1], now[1:])
        some = np.flatnonzero(joined >= 0)
        ids, scores, size = now.tolist(), self.pieces.scores.tolist(), len(self.pieces.texts)
        # Score, places of both neighbours, their ids and the id they become.
        queue = [(-scores[new], i, i + 1, ids[i], ids[i + 1], new) for i, new in zip(some.tolist(), joined[some].tolist())]
        heapify(queue)
        before, after = list(range(-1, len(ids) - 1)), [*range(1, len(ids)), -1]
        gone = -2
        while queue:
            _, left, right, left_id, right_id, new = heappop(queue)
            if ids[left] != left_id or ids[right] != right_id or after[left] != right:
                continue
            ids[left], ids[right] = new, gone
            after[left] = after[right]
            if after[right] >= 0:
                before[after[right]] = left
            for a, b in ((before[left], left), (left, after[left])):
                if a >= 0 and b >= 0 and ids[a] >= 0 and ids[b] >= 0:
                    both = self.joins.get(ids[a] * size + ids[b])
                    if both is not None:
                        heappush(queue, (-scores[both], a, b, ids[a], ids[b], both))
        return np.array([i for i in ids if i != gone], np.int64)

    def _split(self, points: np.ndarray) -> list[np.ndarray]:
        if self.pieces.unigram:
            return self._best_sum(points)
        return self._best_pairs(points) if points.shape[1] < LONG_WORD else [self._queued_pairs(line) for line in points]

    def __call__(self, words: list[str]) -> list[list[int]]:
        """Piece ids of every word; characters without a piece become their bytes, or the unknown piece."""
        words = [x.replace(" ", SPACE) for x in words]
        groups = defaultdict(list)
        for i, word in enumerate(words):
            groups[len(word)].append(i)
        out: list[list[int]] = [[] for _ in words]
        for length, members in groups.items():
            for low in range(0, len(members), max(1, 1_000_000 // max(length, 1))):
                some = members[low : low + max(1, 1_000_000 // max(length, 1))]
                points = mix(_points([words[i] for i in some])).reshape(-1, length)
                for i, ids in zip(some, self._split(points)):
                    out[i] = ids.tolist() if (ids >= 0).all() else self._spelled(words[i], ids.tolist())
        return out

    def _spelled(self, word: str, ids: list[int]) -> list[int]:
        out, at = [], 0
        for i in ids:
            if i >= 0:
                out.append(i)
                at += len(self.pieces.texts[i])
            else:
                out += [self.pieces.first_byte + b for b in word[at].encode()] if self.pieces.first_byte != self.pieces.unknown else [self.pieces.unknown]
                at += 1
        return out


class Codec:
    """Encodes and decodes runs of texts."""

    _of: dict[int, Codec] = {}

    def __init__(self, pieces: Pieces):
        self._memory = PieceMemory(Segmenter(pieces))
        content = [x.replace(SPACE, " ").encode() if usable else b"" for x, usable in zip(pieces.texts, pieces.usable)]
        if pieces.first_byte != pieces.unknown:
            content[pieces.first_byte : pieces.first_byte + 256] = [bytes([b]) for b in range(256)]
        content[pieces.unknown] = " ⁇ ".encode()
        self._size = np.array([len(x) for x in content])
        self._first = np.cumsum(self._size) - self._size
        self._bytes = np.frombuffer(b"".join(content), np.uint8)

    @classmethod
    def shared(cls, pieces: Pieces) -> Codec:
        """The codec of this worker process."""
        key = zlib.crc32("\0".join(pieces.texts).encode())
        if key not in cls._of:
            cls._of[key] = cls(pieces)
        return cls._of[key]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts of a run and how many each has. Each text starts with an added space, unless it is empty."""
        space = data == 32
        cut = space.copy()
        cut[1:] &= ~space[:-1]
        begin = offsets[:-1][np.diff(offsets) > 0]
        cut[begin] = True
        start = np.flatnonzero(cut)
        end = np.append(start[1:], len(data))
        leads = np.isin(start, begin)
        raw = data.tobytes()
        hashes = RangeHash(BYTE_HASH[data])(start, end) ^ (leads * np.uint64(0x6C6561645F5F5F5F))
        ids, count = self._memory.ids(hashes, lambda at: [" " * int(leads[i]) + raw[start[i] : end[i]].decode() for i in at])
        row = np.searchsorted(offsets, start, side="right") - 1
        return ids, np.bincount(row, count, minlength=len(offsets) - 1).astype(np.int64)

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> list[bytes]:
        """The texts, as bytes, of consecutive groups of ids."""
        size = self._size[ids]
        place = np.cumsum(size) - size
        raw = self._bytes[np.repeat(self._first[ids] - place, size) + np.arange(size.sum())].tobytes()
        edges = np.concatenate([[0], np.cumsum(size)])[np.concatenate([[0], np.cumsum(lengths)])]
        texts = (raw[a:b] for a, b in zip(edges[:-1], edges[1:]))
        return [x[1:] if x[:1] == b" " else x for x in texts]


def encode_texts(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """``doc_id, ids, decoded`` for every row: the piece ids of its text and the text decoded from them.

    A missing or empty text has no ids and is decoded as an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec.shared(shared.value)
        for batch in batches:
            for start, offsets, data in text_runs(batch.column(1)):
                ids, lengths = codec.encode(data, offsets)
                edges = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
                decoded = pa.array([x.decode("utf-8", "replace") for x in codec.decode(ids, lengths)], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(lengths)), pa.ListArray.from_arrays(edges, pa.array(ids.astype(np.int32))), decoded],
                    ["row", "ids", "decoded"],
                )

    row = F.struct(*[F.col(c) for c in docs.columns])
    kind = docs.select(row.alias("row")).schema["row"].dataType.simpleString()
    return docs.select(row.alias("row"), "text").mapInArrow(encoded, f"row {kind}, ids array<int>, decoded string")


def model_file(tokenizer_dir: str | None = None) -> str:
    """The byte-pair model in ``tokenizer_dir``, by default the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The piece ids of every document, and whether they decode to its exact text."""
    docs = documents(spark, base).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = encode_texts(docs, load_pieces(model_file(tokenizer_dir)))
    return found.select(
        "row.doc_id", "ids", F.size("ids").cast("long").alias("n_pieces"), (F.col("decoded") == F.coalesce("row.text", F.lit(""))).alias("round_trip")
    )
