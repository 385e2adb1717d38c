"""Jump hashing moves rows only to a new shard; slots number each shard without gaps."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tablework.llm.sharding import shard_of, sharded_documents, write_shards
from tablework.runtime import run_folder


@pytest.mark.parametrize("shards", [1, 2, 8, 70, 300])
def test_one_more_shard_takes_its_share_and_nothing_else_moves(spark, shards):
    keys = 60_000
    moves = spark.range(keys).groupBy(shard_of("id", shards).alias("old"), shard_of("id", shards + 1).alias("new")).count().collect()
    assert all(r.new in (r.old, shards) for r in moves)
    size = Counter()
    for r in moves:
        size[r.new] += r["count"]
    assert set(size) == set(range(shards + 1))
    fair = keys / (shards + 1)
    assert all(abs(n - fair) < 6 * fair**0.5 for n in size.values())


def test_shards_hold_every_row_once(spark, docs, rows, empty):
    wide = docs.withColumn("shard", F.lit("theirs"))
    got = write_shards(wide, run_folder(spark, "test"), 3)
    assert got.columns == [*docs.columns, "shard", "slot"]
    slots = defaultdict(list)
    for r in got.collect():
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert Counter(tuple(r)[:-2] for r in got.collect()) == Counter(map(tuple, rows))
    assert write_shards(empty, run_folder(spark, "test"), 3).count() == 0


def test_missing_keys_share_a_shard(spark):
    frame = spark.createDataFrame([(None,), (None,), (1,)], "doc_id long")
    assert frame.where("doc_id is null").select(shard_of("doc_id", 1000)).distinct().count() == 1


def test_sizes_and_checksums(spark, small):
    import zlib

    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    got = sharded_documents(spark, small).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in got} == {i: (len(t) + 1, zlib.crc32(t)) for i, t in texts.items()}
    assert len(got) == len(texts) and all(r.grown_shard in (r.shard, 8) for r in got)
