import hashlib
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from riskloom.llm import queries
from riskloom.llm.exact_dedup import (
    DigestIndex,
    deduplicate,
    drop_exact_duplicates,
    find_new_digests,
)
from riskloom.sources.files import HadoopFileSystem
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    run_reference_sql,
    documents,
    row_counts,
    read_texts,
)
from tests.support import physical_plan, make_df


def run_dedup(
    spark, index: DigestIndex, texts: dict[int, str]
) -> dict[int, tuple[int, bool]]:
    result = deduplicate(documents(spark, texts.items()), index)
    return {row["doc_id"]: (row["keep_id"], row["kept"]) for row in result.collect()}


def test_query_matches_reference_sql(spark, corpus_dir):
    assert row_counts(queries.exact_duplicates(spark, corpus_dir)) == run_reference_sql(
        queries.exact_duplicates, corpus_dir
    )
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("digest_index")
    ]


def test_query_matches_python_group_by_text(spark, corpus_dir):
    ids_by_text = defaultdict(list)
    expected = Counter()
    for doc_id, text in read_texts(corpus_dir):
        ids_by_text[ascii_lower(text)].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.update(
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        )
    assert row_counts(queries.exact_duplicates(spark, corpus_dir)) == expected


def test_incremental_dedup_survives_failure_replay_and_compaction(
    spark, tmp_path, monkeypatch
):
    def fail_create_text(fs: HadoopFileSystem, path: str, text: str) -> None:
        raise OSError("the machine is gone")

    index = DigestIndex(spark, str(tmp_path), n_buckets=3)
    assert run_dedup(spark, index, {1: "a", 2: "A", 3: "b"}) == {
        1: (2, False),
        2: (2, True),
        3: (3, True),
    }
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(HadoopFileSystem, "create_text", fail_create_text)
        run_dedup(spark, index, {4: "c"})
    reopened_index = DigestIndex(spark, str(tmp_path))
    for _ in range(2):
        assert run_dedup(spark, reopened_index, {5: "B", 6: "c"}) == {
            5: (3, False),
            6: (6, True),
        }
        reopened_index.compact()
    with reopened_index.opened() as entries:
        assert sorted(row["keep_id"] for row in entries.collect()) == [2, 3, 6]


def test_index_is_bucketed_sorted_and_not_shuffled_on_join(spark, tmp_path):
    digests = make_df(
        spark,
        doc_id=range(200),
        digest=[hashlib.sha256(bytes([n])).digest() for n in range(200)],
    )
    index = DigestIndex(spark, str(tmp_path))
    index.add(digests)
    buckets = [
        pq.read_table(part_file)["digest"].to_pylist()
        for part_file in Path(tmp_path).glob("v*/*.parquet")
    ]
    assert len(buckets) == 8 and all(bucket == sorted(bucket) for bucket in buckets)
    with index.opened() as entries:
        plan = physical_plan(find_new_digests(digests, entries))
    assert (
        "SortMergeJoin" in plan
        and "LeftAnti" in plan
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )


def test_drop_exact_duplicates_keeps_one_full_row_per_text(
    spark, odd_docs, tmp_path, as_if_huge
):
    deduplicated_df = drop_exact_duplicates(odd_docs, DigestIndex(spark, str(tmp_path)))
    assert deduplicated_df.dtypes == odd_docs.dtypes and row_counts(
        deduplicated_df
    ) <= row_counts(odd_docs)
    sorted_by_id = sorted(EDGE_CASE_TEXTS, key=lambda row: (row[0] is not None, row[0]))
    expected = {ascii_lower(text): doc_id for doc_id, text in sorted_by_id}
    assert Counter(
        (ascii_lower(row["text"]), row["doc_id"]) for row in deduplicated_df.collect()
    ) == Counter(expected.items())
