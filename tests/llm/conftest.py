"""Invented documents with the odd cases that every operator must handle."""

import random

import pytest

SYLLABLES = ["ka", "lo", "mi", "ter", "sun", "dra", "vel", "on", "ess", "É", "ß"]


def prose(seed: int, words: int) -> str:
    """Made-up words in sentences and lines."""
    draw = random.Random(seed)
    text = ""
    for n in range(words):
        text += "".join(draw.choice(SYLLABLES) for _ in range(draw.randint(1, 3))) + (".\n" if n % 12 == 11 else " ")
    return text


@pytest.fixture(scope="session")
def rows():
    """``doc_id, text, lang, source`` and columns whose names operators might use themselves."""
    long, passage = prose(1, 9000), prose(2, 120)
    texts = [prose(100 + n, 40 + n) for n in range(12)]
    edited = texts[0].split(" ")
    edited[5] = "changed"
    texts += [texts[0], " ".join(edited), None, "", " \n\t ", "One", "one", "Two words", long, long + " End", "\n\n" + passage + "x\n\n"]
    texts += [texts[3] + passage, texts[4] + "\n" + passage.upper(), "ab " * 300, "a" * 1500, "%$ # 12"]
    out = [(n * 7 % 31, t, "xx", "host", n, "r", n) for n, t in enumerate(texts)]
    return [*out, out[1]]  # a repeated row


@pytest.fixture(scope="session")
def docs(spark, rows):
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, id int, row string, copy int")
    frame = frame.repartition(3)
    return frame


@pytest.fixture(scope="session")
def empty(docs):
    return docs.limit(0)
