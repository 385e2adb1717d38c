"""Near-duplicates, repeated spans and lines against brute force."""

import hashlib
import re
from collections import Counter

import pytest

from tablework.llm.components import connected_components
from tablework.llm.line_dedup import drop_repeated_lines
from tablework.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tablework.llm.repeated_spans import remove_repeated_spans
from tests.llm.conftest import prose

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingle_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_match_all_pairs(docs, rows, size):
    sets = {r[0]: shingle_set(r[1], size) for r in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = near_duplicate_groups(docs, size).collect()
    assert len(got) == len(rows)
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == {(i, len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_rows_without_an_id_are_never_duplicates(spark, empty):
    frame = spark.createDataFrame([(None, "a b c d e f"), (None, "a b c d e f"), (4, "a b c d e f")], "doc_id long, text string")
    assert drop_near_duplicates(frame).count() == 3
    assert near_duplicate_groups(empty).count() == 0


def test_rows_that_share_an_id_are_grouped_by_their_own_texts(spark):
    one, other = ("".join(f"{word}{n} " for n in range(60)) for word in "wv")
    rows = [(1, one), (5, one + "more"), (5, other), (5, other), (7, other + "more")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept)) == [(1, one), (5, other), (5, other)]


def test_components_of_long_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 10 for i in range(10, 41)}, **{i: 100 for i in range(100, 120)}}


def test_repeated_spans_match_counting_every_string(docs, rows, empty):
    texts = [(r[1] or "").encode() for r in rows]
    seen = Counter(t[p : p + 400] for t in texts for p in range(len(t) - 399))
    want = []
    for row, text in zip(rows, texts):
        gone = bytearray(len(text))
        for p in range(len(text) - 399):
            if seen[text[p : p + 400]] > 1:
                gone[p : p + 400] = b"\1" * 400
        rest = bytes(b for b, g in zip(text, gone) if not g)
        spans = sum(g and not before for g, before in zip(gone, b"\0" + gone))
        want.append((row[0], len(text), len(text) - len(rest), spans, hashlib.sha256(rest).hexdigest()))
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in remove_repeated_spans(docs).collect()]
    assert sorted(got) == sorted(want)
    assert remove_repeated_spans(empty).count() == 0


def test_lines_stay_in_their_first_document(docs, rows, empty):
    def key(line):
        return line.strip(" \t\n\x0b\f\r").translate(FOLD)

    first = {}
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            first[key(line)] = min(first.get(key(line), i), i)
    want = [(i, t and "\n".join(x for x in t.split("\n") if len(key(x)) < 10 or first[key(x)] == i)) for i, t, *_ in rows]
    got = drop_repeated_lines(docs)
    assert got.columns == docs.columns
    assert sorted(map(str, ((r.doc_id, r.text) for r in got.collect()))) == sorted(map(str, want))
    assert drop_repeated_lines(empty).count() == 0


def test_planted_passages_are_cut_out_and_nothing_else(spark):
    passage = prose(77, 90)  # over 400 bytes, in every fifth document
    texts = [prose(200 + n, 60) + (passage if n % 5 == 0 else "") + prose(300 + n, 60) for n in range(30)]
    got = {r.doc_id: r for r in remove_repeated_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    size = len(passage.encode())
    assert size > 400
    for n in range(30):
        assert got[n].n_bytes == len(texts[n].encode())
        assert size <= got[n].n_removed <= size + 12 if n % 5 == 0 else got[n].n_removed == 0
