"""Quality rules for web documents, with boilerplate found across documents.

Each text is measured on its own first. Then lines are compared across the
documents of a host: a line in a notable share of its different texts, such as
a menu or a notice, is boilerplate and is removed, on small hosts as on large
ones. A document of which too little remains is rejected.

Exact copies of a document count once, so that a much copied text isn't taken
for boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.llm.lines import SPACE, line_bitmaps, replace_text, with_marks
from tablework.llm.text import broadcast_ids, documents
from tablework.runtime import freeze

BETWEEN_WORDS = r"[\x20\x09-\x0D]+"
LEAST_WORDS = 10
MOST_REPEATED = 20  # per cent of the words
WINDOW = 5
# A line is boilerplate on a host if more than this share of the host's different texts have it,
MOST_SHARE = 0.01
LEAST_TEXTS = 5  # and at least so many, as fewer may share a line by chance.
LEAST_LEFT = 0.2  # of the words


def word_list(text: Column) -> Column:
    """The words of a text in order."""
    return F.array_remove(F.split(text, BETWEEN_WORDS), "")


def measures(texts: DataFrame) -> DataFrame:
    """Add the measures of each ``text`` on its own: words, characters, symbols and repeats.

    ``n_repeat_words`` counts the words in five-word windows that occur at
    least twice in the text.
    """
    listed = texts.withColumn("words", word_list(F.col("text"))).withColumn(
        "windows",
        F.expr(f"if(size(words) >= {WINDOW}, transform(sequence(1, size(words) - {WINDOW - 1}), i -> xxhash64(slice(words, i, {WINDOW}))), array())"),
    )
    # Equal windows are neighbours once sorted by hash. Their places, sorted again, cover up to
    # five words each. A one-element array stands for a name, so that nothing is computed twice.
    by_hash = "sort_array(transform(windows, (h, i) -> struct(h, i)))"
    places = f"transform(array({by_hash}), s -> flatten(zip_with(s, slice(s, 2, size(s)), (a, b) -> if(a.h = b.h, array(a.i, b.i), array()))))"
    in_order = f"transform({places}, q -> array_sort(array_distinct(q)))"
    reach = f"zip_with(q, slice(q, 2, size(q)), (a, b) -> least({WINDOW}, coalesce(b - a, {WINDOW})))"
    covered = f"""if(size(array_distinct(windows)) = size(windows), 0L,
        transform({in_order}, q -> aggregate({reach}, 0L, (total, x) -> total + x))[0])"""
    lines = F.filter(F.split("text", "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (
        listed.withColumn("n_words", F.size("words").cast("long"))
        .withColumn("word_chars", F.char_length(F.regexp_replace("text", BETWEEN_WORDS, "")).cast("long"))
        .withColumn("n_symbols", F.char_length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long"))
        .withColumn("n_dup_lines", F.aggregate(F.array(lines), F.lit(0).cast("long"), lambda n, x: n + F.size(x) - F.size(F.array_distinct(x))))
        .withColumn("n_repeat_words", F.expr(covered))
        .drop("words", "windows")
        .withColumn("base_failed", F.expr(f"n_words < {LEAST_WORDS} or 100 * n_repeat_words > {MOST_REPEATED} * n_words"))
    )


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("id"),
        F.xxhash64("doc_id", "text").alias("copy"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("host"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def boilerplate_lines(docs: DataFrame) -> DataFrame:
    """``id, copy, place, words`` of every line that is boilerplate on its host.

    Lines are compared in lower case without white space at their ends. Rows
    without ``source`` are taken as one host.
    """
    texts = _texts(docs)
    lines = texts.select(
        "host", "id", "copy", F.xxhash64("text").alias("content"), F.posexplode(F.split("text", "\n", -1)).alias("place", "line")
    ).withColumn("line", F.lower(F.btrim("line", F.lit(SPACE)))).where("line <> ''")
    hosts = texts.select("host", F.xxhash64("text").alias("content")).distinct().groupBy("host").agg(F.count(F.lit(1)).alias("texts"))
    seen = lines.select("host", F.xxhash64("line").alias("key"), "content").distinct().groupBy("host", "key").agg(F.count(F.lit(1)).alias("n"))
    common = freeze(seen.where(F.col("n") >= LEAST_TEXTS).join(hosts, "host").where(F.col("n") > MOST_SHARE * F.col("texts")).select("host", "key"))
    return lines.select("host", F.xxhash64("line").alias("key"), "id", "copy", "place", F.size(word_list(F.col("line"))).alias("words")).join(
        broadcast_ids(common), ["host", "key"]
    ).groupBy("id", "copy", "place").agg(F.min("words").alias("words"))


def judged(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """``doc_id, id, copy``, the measures and ``kept`` for every row of ``docs``."""
    lost = removed.groupBy("id", "copy").agg(F.sum("words").alias("lost"))
    left = F.col("n_words") - F.coalesce("lost", F.lit(0))
    enough = (left >= LEAST_WORDS) & (left >= LEAST_LEFT * F.col("n_words"))
    return measures(_texts(docs).drop("host")).drop("text").join(lost, ["id", "copy"], "left").withColumn("kept", ~F.col("base_failed") & enough).drop("lost")


def apply_quality_rules(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, without their boilerplate lines."""
    removed = freeze(boilerplate_lines(docs))
    failed = freeze(judged(docs, removed).where("not kept").select("id", "copy").distinct())
    named = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("id"), F.xxhash64("doc_id", "text").alias("copy"))
    passed = named.join(broadcast_ids(failed), ["id", "copy"], "left_anti").select("row.*")
    return replace_text(with_marks(passed, line_bitmaps(removed)), docs.columns)


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    docs = documents(spark, base)
    return judged(docs, boilerplate_lines(docs)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
