"""Tokens, scores and rules of single texts."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablework.llm import language_id, language_model, toxicity
from tablework.llm.addressable import Codes
from tablework.llm.decontamination import contained_items, drop_contaminated
from tablework.llm.elias_fano import EliasFano
from tablework.llm.language_model import score_texts
from tablework.llm.quality_rules import apply_quality_rules, boilerplate_lines, judged
from tablework.llm.sentence_pieces import Pieces, Segmenter, encode_texts, load_pieces, model_file
from tablework.llm.token_files import read_documents, tokens_between, write_token_files
from tests.llm.conftest import prose


def test_addressable_codes_give_any_number():
    values = np.random.default_rng(0).choice([0, 3, 255, 256, 50_000, 70_000, 2**32 - 1], 1000)
    codes = Codes.from_parts(Codes.of(values).parts())
    at = np.random.default_rng(1).integers(0, 1000, 300)
    assert (codes.all() == values).all() and (codes.at(at) == values[at]).all()
    assert len(Codes.of(np.empty(0, int)).all()) == 0


@pytest.mark.parametrize("bits, size", [(64, 500), (20, 3000), (13, 5000), (5, 0), (3, 7)])
def test_elias_fano_search(bits, size):
    draw = np.random.default_rng(bits)
    values = np.unique(draw.integers(0, 2**bits, size, dtype=np.uint64))
    asked = np.concatenate([values, draw.integers(0, 2**bits, 200, dtype=np.uint64)])
    rank, found = EliasFano(values, bits).rank(asked)
    assert (rank == np.searchsorted(values, asked)).all() and (found == np.isin(asked, values)).all()


def test_token_files_hold_the_tokenizer_s_ids(spark, docs, rows, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        write_token_files(docs, file.read(), f"{tmp_path}/files")
    tokenizer = Tokenizer.from_file(path)
    want = {r[0]: [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 0] for r in rows}
    got = read_documents(spark, f"{tmp_path}/files").orderBy("start").collect()
    assert [r.doc_id for r in got] == sorted(r[0] for r in rows)
    assert all(r.ids == want[r.doc_id] for r in got)
    whole = [i for r in got for i in r.ids]
    assert tokens_between(spark, f"{tmp_path}/files", 700, 900).tolist() == whole[700:900]


def test_pieces_equal_the_library_s_and_decode(docs, rows):
    library = sentencepiece.SentencePieceProcessor(model_file=model_file())
    for r in encode_texts(docs, load_pieces(model_file())).collect():
        assert r.ids == library.encode(r.row.text or "") and r.decoded == (r.row.text or "")


@pytest.mark.parametrize("letters", ["ab", "the", "aeiounrst0123+/", "的一是不了人é\U0001f600"])
def test_long_words_equal_the_library_s(letters):
    library = sentencepiece.SentencePieceProcessor(model_file=model_file())
    draw = random.Random(letters)
    words = ["".join(draw.choices(letters, k=size)) for size in (498, 499, 500, 501, 5000, 200_000)]
    assert Segmenter(load_pieces(model_file()))([" " + word for word in words]) == [library.encode(word) for word in words]


def test_pieces_of_no_documents(empty):
    assert encode_texts(empty, load_pieces(model_file())).count() == 0


def test_unigram_pieces_have_the_best_sum():
    # A made-up model.
    scores = {"▁": -2.0, "a": -3.0, "b": -3.5, "ab": -4.0, "ba": -5.5, "▁a": -4.2, "aba": -6.9, "bb": -7.5}
    pieces = Pieces(["<unk>", *scores], np.array([0, *scores.values()]), np.array([False] + [True] * len(scores)), 0, 0, True)

    def best(text):
        ways = {0: (0.0, ())}
        for end in range(1, len(text) + 1):
            ways[end] = max((ways[k][0] + scores[text[k:end]], (*ways[k][1], text[k:end])) for k in range(end) if text[k:end] in scores)
        return ways[len(text)][0]

    words = [" " + "".join("ab"[n >> k & 1] for k in range(size)) for size in range(1, 8) for n in range(1 << size)]
    for word, ids in zip(words, Segmenter(pieces)(words)):
        chosen = [pieces.texts[i] for i in ids]
        assert "".join(chosen) == word.replace(" ", "▁") and math.isclose(sum(scores[x] for x in chosen), best(word.replace(" ", "▁")))


def test_language_model_counts_are_exact(docs, rows, empty):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = [(r[0], [*re.findall(r"[^\x20\x09-\x0D]+", (r[1] or "").translate(fold)), None]) for r in rows]
    count = Counter(w for i, words in tokens for w in words if i % 3)
    total, distinct = sum(count.values()), len(count)
    want = sorted((i, len(w), sum(count[x] > 0 for x in w), round(sum(math.log10((count[x] + 1) / (total + distinct + 1)) for x in w), 4)) for i, w in tokens)
    got = score_texts(docs, F.col("doc_id") % 3 != 0).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in got) == want
    assert {r.train_tokens for r in got} == {total} and sum(r.score for r in got) > sum(r.base_score for r in got)
    assert score_texts(empty, F.lit(True)).count() == 0


def test_language_model_keeps_rare_ngrams(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SHARD", 5_000)
    texts = [(n, prose(n % 50, 300) + " the".join(prose(n, 300).split(" "))) for n in range(60)]
    count, followers = Counter(), {}
    for i, text in texts:
        sequence = [*re.sub("[A-Z]", lambda m: m[0].lower(), text).split(), None]
        for size in (1, 2, 3) if i % 3 else ():
            for k in range(len(sequence) - size + 1):
                gram = tuple(sequence[k : k + size])
                count[gram] += 1
                followers.setdefault(gram[:-1], set()).add(gram[-1])
    total, distinct = sum(n for gram, n in count.items() if len(gram) == 1), len(followers[()])

    def chance(gram):
        if len(gram) == 1:
            return (count[gram] + 1) / (total + distinct + 1)
        context = gram[:-1]
        if not count[context]:
            return chance(gram[1:])
        return (max(count[gram] - 0.75, 0) + 0.75 * len(followers[context]) * chance(gram[1:])) / count[context]

    got = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(texts, "doc_id long, text string"), F.col("doc_id") % 3 != 0).collect()}
    for i, text in texts:
        sequence = [*re.sub("[A-Z]", lambda m: m[0].lower(), text).split(), None]
        assert math.isclose(got[i], sum(math.log10(chance(tuple(sequence[max(0, k - 2) : k + 1]))) for k in range(len(sequence))), rel_tol=1e-6)


def test_languages_are_told_apart(spark, empty):
    # Two invented languages with different endings.
    texts = [(n, " ".join(w + ("o" if n % 2 else "en") for w in prose(n, 30).split()), "one" if n % 2 else "two") for n in range(200)]
    model = language_id.train(spark.createDataFrame(texts[:150], "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([t[:2] for t in texts[150:]] + [(900, None), (901, "12 %")], "doc_id long, text string")
    got = {r.doc_id: r for r in language_id.identify_languages(asked, model).collect()}
    assert sum(got[i].lang_pred == lang for i, _, lang in texts[150:]) >= 48
    assert got[900].lang_pred == got[901].lang_pred == "und" and not got[900].accepted
    assert language_id.train(empty) is None
    assert {r.lang_pred for r in language_id.identify_languages(asked, None).collect()} == {"und"}


def test_toxic_words_are_learned(spark, empty):
    # "grobian" stands for an insult.
    texts = [(n, prose(n, 30) + ("Grobian! " if n % 5 == 0 else "")) for n in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(n, int(n % 5 == 0)) for n in range(300)] + [(301, None)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, toxicity.train(docs.where("doc_id < 300"), labels)).collect()}
    assert all(got[n].predicted == (n % 5 == 0) for n in range(300, 400))
    assert got[305].evidence and got[305].evidence[0].doc_id % 5 == 0
    blank = toxicity.score_toxicity(docs.limit(2), toxicity.train(empty, labels)).collect()
    assert all(0 <= r.score <= 1 for r in blank)


def test_copies_of_a_toxic_text_hide_no_other_insult(spark):
    # Made-up texts; "grobian" stands for an insult. One long toxic text has many copies.
    copied = " ".join(f"{chr(97 + n // 26)}{chr(97 + n % 26)}xq" for n in range(650))
    texts = [(n, prose(n, 30) + ("Grobian! " if n % 5 == 0 else "")) for n in range(400)] + [(n, copied) for n in range(1000, 1300)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    labels = spark.createDataFrame([(n, int(n % 5 == 0 or n >= 1000)) for n, _ in texts], "doc_id long, toxic int")
    model = toxicity.train(docs.where("doc_id < 300 or doc_id >= 1000"), labels)
    got = {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs.where("doc_id >= 300"), model).collect()}
    assert all(got[n] == (n % 5 == 0) for n in range(300, 400))


def test_index_finds_the_nearest():
    draw = np.random.default_rng(3)
    lines = draw.random((500, 20)) * (draw.random((500, 20)) < 0.2)
    lines /= np.maximum(np.linalg.norm(lines, axis=1, keepdims=True), 1e-9)
    row, term = np.nonzero(lines)
    _, near = toxicity.BlockMaxIndex(row, term, lines[row, term], len(lines)).nearest(np.tile(np.arange(20), (60, 1)), lines[:60], 7)
    assert np.allclose(near, -np.sort(-(lines[:60] @ lines.T), axis=1)[:, :7], atol=1e-5)


def test_quality_measures_match_plain_counting(docs, rows, empty):
    want = set()
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        covered = {k + n for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for n in range(5)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want.add((i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)))
    got = judged(docs, boilerplate_lines(docs)).collect()
    assert {(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got} == want
    assert apply_quality_rules(empty).count() == 0


def test_boilerplate_goes_and_depleted_documents_with_it(spark):
    menu = "Home About us Contact Shop Help Legal notice and all that follows here"
    texts = [(n, menu + "\n" + prose(n, 30), "a") for n in range(120)] + [(500, menu + f"\nOnly {500} left", "a"), (501, menu + "\n" + prose(501, 30), "b")]
    got = {r.doc_id: r.text for r in apply_quality_rules(spark.createDataFrame(texts, "doc_id long, text string, source string")).collect()}
    assert set(got) == {*range(120), 501} and menu not in got[5] and got[501].startswith(menu)


def test_boilerplate_is_a_share_of_the_different_texts(spark):
    menu = "Home About us Contact Shop Help"
    texts = [(n, menu + "\n" + prose(n, 30), "small") for n in range(8)] + [(n, prose(99, 30), "small") for n in range(100, 1000)]
    got = {r.doc_id: r.text for r in apply_quality_rules(spark.createDataFrame(texts, "doc_id long, text string, source string")).collect()}
    assert len(got) == len(texts) and not any(menu in text for text in got.values())


def test_contained_items_match_brute_force(spark, docs, rows, empty):
    items = [(1, prose(2, 120)), (2, prose(2, 120)), (3, prose(77, 30)), (4, "One"), (5, None), (6, prose(1, 60) + prose(78, 8)), (7, prose(1, 60) + prose(79, 30))]
    frame = spark.createDataFrame(items, "item_id long, text string")

    def shingles(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(words[k : k + 5]) for k in range(len(words) - 4)}

    want = {(r[0], i) for r in rows for i, t in items if i != 2 and shingles(t) and 100 * len(shingles(t) & shingles(r[1])) >= 80 * len(shingles(t))}
    assert {(r.doc_id, r.item_id) for r in contained_items(docs, frame).collect()} == want and want
    kept = drop_contaminated(docs, frame)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {r[0] for r in rows} - {i for i, _ in want}
    assert contained_items(empty, frame).count() == contained_items(docs, frame.limit(0)).count() == 0
