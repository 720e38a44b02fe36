import random
import zlib
from collections import Counter
from functools import cache
from itertools import accumulate

import pytest

from riskloom.llm import queries, sharding
from riskloom.llm.sharding import plan_shards, shard_documents, write_shards
from tests.llm.corpora import documents, row_counts, read_texts
from tests.support import to_pandas, make_df


def brute_force_min_largest_shard(sizes: list[int], n_shards: int) -> int:
    """Return the minimum possible size of the largest shard by trying every split point."""
    prefix_sums = list(accumulate(sizes, initial=0))

    @cache
    def min_largest_shard(end: int, shard_count: int) -> int:
        if shard_count == 1:
            return prefix_sums[end]
        return min(
            max(
                min_largest_shard(split, shard_count - 1),
                prefix_sums[end] - prefix_sums[split],
            )
            for split in range(end + 1)
        )

    return min_largest_shard(len(sizes), n_shards)


def test_every_document_gets_a_slot_and_duplicate_texts_share_a_shard(
    spark, corpus_dir
):
    result = queries.balanced_shards(spark, corpus_dir)
    encoded = [
        (doc_id, (text or "").encode()) for doc_id, text in read_texts(corpus_dir)
    ]
    expected = Counter(
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes", None)
        for doc_id, text in encoded
    )
    assert row_counts(result.drop("shard", "slot")) == expected

    rows = to_pandas(result)
    assert (rows.groupby("text_crc32")["shard"].nunique() == 1).all()
    assert sorted(rows["shard"].unique()) == list(
        range(min(24, rows["text_crc32"].nunique()))
    )
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in rows.groupby("shard")["slot"]
    )


@pytest.mark.parametrize(
    ("sizes", "n_shards"),
    [
        (
            [
                int(random.Random(seed).lognormvariate(4, 1.3)) + 1
                for seed in range(300)
            ],
            7,
        ),
        ([10] * 25, 24),
        ([5] * 100 + [3000] + [5] * 100, 6),
        ([4, 9], 1),
    ],
    ids=["uneven", "ties", "one huge group", "one shard"],
)
def test_plan_minimizes_largest_shard_size(spark, monkeypatch, sizes, n_shards):
    monkeypatch.setattr(sharding, "FAN_OUT", 8)
    shards = plan_shards(
        make_df(spark, key=[i**3 - 999 for i in range(len(sizes))], size=sizes),
        n_shards,
    )
    assert len(shards) == n_shards and sum(shard.size for shard in shards) == sum(sizes)
    assert max(shard.size for shard in shards) == brute_force_min_largest_shard(
        sizes, n_shards
    )


def test_skewed_key_does_not_unbalance_other_shards(spark):
    shards = plan_shards(
        make_df(spark, key=range(201), size=[5] * 100 + [3000] + [5] * 100), 5
    )
    assert [shard.size for shard in shards] == [250, 250, 3000, 250, 250]


def test_sharding_by_id_assigns_contiguous_ranges_and_writes_matching_partitions(
    spark, tmp_path
):
    docs = documents(spark, ((doc_id, "x" * (doc_id % 7)) for doc_id in range(100)))
    assigned_df = shard_documents(docs, 4, group_key="doc_id")
    assert to_pandas(assigned_df, ["shard", "slot"])["doc_id"].tolist() == list(
        range(100)
    )
    write_shards(docs, f"{tmp_path}/shards", 4, group_key="doc_id")
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert row_counts(written_df.select("doc_id", "shard")) == row_counts(
        assigned_df.select("doc_id", "shard")
    )
