"""From raw documents to the piece ids of a clean corpus.

Each stage takes the documents that the stage before kept and returns
documents; the last adds their piece ids. ``run`` writes every stage's result
as Parquet below the shared folder before the next one reads it, so a lost
executor never costs more than the stage at work.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.llm.decontamination import drop_contaminated
from tablework.llm.line_dedup import drop_repeated_lines
from tablework.llm.near_duplicates import drop_near_duplicates
from tablework.llm.quality_rules import apply_quality_rules
from tablework.llm.sentence_pieces import encode_texts, load_pieces, model_file
from tablework.runtime import run_folder


def quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that pass the quality rules, without boilerplate lines."""
    return apply_quality_rules(docs)


def lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without the lines that an earlier document holds; those left without a word go."""
    return drop_repeated_lines(docs).where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))


def near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def benchmark(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that contain no item of the ``benchmark`` table."""
    return drop_contaminated(docs, spark.read.parquet(f"{base}/benchmark.parquet"))


def pieces(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents with the piece ids of their texts as ``ids``, in place of a column of that name."""
    encoded = encode_texts(docs, load_pieces(model_file()))
    return encoded.select(*[encoded.row[c].alias(c) for c in docs.columns if c != "ids"], "ids")


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("near-duplicates", near_duplicates),
    ("benchmark decontamination", benchmark),
    ("pieces", pieces),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``base``."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    folder = run_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
