"""The whole pipeline on made-up documents with planted copies and benchmark items."""

import pytest

import corpus_pipeline
from tests.llm.conftest import prose

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def run(spark, folder, texts, items):
    rows = [(i, t, "xx", f"host {i % 3}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, str(folder))


def test_copies_benchmark_items_and_missing_texts_go(spark, tmp_path):
    clean = [prose(500 + n, 120) for n in range(20)]
    item = prose(900, 40).replace("\n", " ")
    copies = [clean[0], clean[1].replace(".\n", ". ")]  # an exact copy, and one whose lines all differ
    leaked = [prose(700, 80).replace("\n", " ") + item + prose(701, 80).replace("\n", " ")]
    texts = [*clean, *copies, *leaked, None, "", "too short"]
    out = run(spark, tmp_path, texts, [item])
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "ids"]
    kept = {r.doc_id: r for r in out.collect()}
    assert set(kept) == set(range(20))
    assert all(kept[i].text == clean[i] and kept[i].ids for i in kept)


@pytest.mark.parametrize("texts", [[], [None, None]])
def test_nothing_to_keep(spark, tmp_path, texts):
    assert run(spark, tmp_path, texts, ["an item"]).count() == 0


def test_order_of_the_stages():
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality rules", "line dedup", "near-duplicates", "benchmark decontamination", "pieces"]
