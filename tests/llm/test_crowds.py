"""Test skew handling on tables dominated by one duplicated row or one hot id."""

import pytest
from pyspark.sql.functions import spark_partition_id

from panelrisk.llm.arrays import lengths_to_offsets
from panelrisk.llm.census import partition_into_blocks
from panelrisk.llm.crowds import collapse_hot_duplicates, explode_copies
from panelrisk.llm.decontamination import drop_contaminated
from panelrisk.llm.execution import ROW_BYTES, select_ids_and_texts, select_keyed_texts
from panelrisk.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from panelrisk.llm.packing import pack_documents
from panelrisk.llm.phrase_dedup import remove_repeated_passages
from panelrisk.llm.token_files import read_token_files, write_token_files
from panelrisk.llm.tokens import load_encoder
from panelrisk.runtime import create_local_df
from tests.llm.samples import corpus, generate_prose
from tests.llm.test_packing import assert_contiguous
from tests.support import (
    assert_same_rows,
    executed_plan,
    force_multi_partition_shuffles,
)

TEXT = generate_prose(1, 300)
OTHER = generate_prose(2, 300)
ROWS = [
    (1, TEXT),
    *[(2, TEXT)] * 1_000,
    *[(None, OTHER)] * 900,
    *[(2**63 - 1, OTHER)] * 2,
]


@pytest.fixture(scope="module")
def docs(spark):
    return corpus(spark, ROWS)


def test_hot_duplicates_are_collapsed_then_exploded_across_partitions(spark, docs):
    collapsed_df, n_bytes = collapse_hot_duplicates(select_ids_and_texts(docs))
    expected = [
        (1, TEXT, 1),
        (2, TEXT, 1_000),
        (None, OTHER, 900),
        *[(2**63 - 1, OTHER, 1)] * 2,
    ]
    assert_same_rows(collapsed_df.collect(), expected)
    assert n_bytes == sum(len(text) + ROW_BYTES for _, text, _ in expected)

    actual = (
        explode_copies(collapsed_df).withColumn("task", spark_partition_id()).collect()
    )
    assert_same_rows(
        [row[:3] for row in actual],
        [
            (*row, copy_index)
            for *row, n_copies in expected
            for copy_index in range(n_copies)
        ],
    )
    assert len({row.task for row in actual if row.doc_id == 2}) >= min(
        spark.sparkContext.defaultParallelism, 4
    )


def test_no_shuffle_without_hot_duplicates(spark):
    df = spark.range(100).selectExpr("id % 50 AS doc_id", "'same' AS text")
    assert "Exchange" not in executed_plan(
        explode_copies(collapse_hot_duplicates(df).rows)
    )


def test_block_partitioning_collapses_hot_duplicates(docs):
    assert partition_into_blocks(select_keyed_texts(docs)).rows.count() == 5


def test_assigns_component_id_to_every_duplicate(docs):
    actual = group_near_duplicates(docs).select("doc_id", "component_id").collect()
    assert_same_rows(
        actual, [(doc_id, 1 if doc_id == 2 else doc_id) for doc_id, _ in ROWS]
    )


def test_ids_are_partially_deduplicated_before_shuffle(docs):
    deduplicated_df = drop_near_duplicates(docs)
    assert "row_number(), 1, Partial" in executed_plan(deduplicated_df)
    assert_same_rows(
        [row[:2] for row in deduplicated_df.collect()],
        [(1, TEXT), (2**63 - 1, OTHER), *[(None, OTHER)] * 900],
    )


def test_removes_repeated_passages_from_every_duplicate(docs):
    actual = remove_repeated_passages(docs).select("doc_id", "n_removed").collect()
    assert_same_rows(
        actual, [(doc_id, 300 if doc_id == 2 else 0) for doc_id, _ in ROWS]
    )


def test_drops_every_contaminated_duplicate_without_broadcast_join(spark, docs):
    benchmark_df = create_local_df(
        spark, [(0, OTHER[:200])], "item_id long, text string"
    )
    with force_multi_partition_shuffles(spark):
        clean_df = drop_contaminated(
            docs.selectExpr("*", "map('a', n_chars) AS overlap"), benchmark_df
        )
        assert_same_rows(
            [row[:2] for row in clean_df.collect()],
            [row for row in ROWS if row[1] == TEXT],
        )


def test_packs_every_duplicate(spark, docs):
    pieces = pack_documents(docs, load_encoder(spark, end_id=0)).drop("ids").collect()
    assert_same_rows([row[:1] for row in pieces], [row[:1] for row in ROWS])
    assert_contiguous(pieces, 2048)


def test_hot_id_is_split_across_shards_preserving_order(spark, docs, tmp_path):
    write_token_files(docs, str(tmp_path), load_encoder(spark, end_id=2))
    actual = (
        read_token_files(spark, str(tmp_path)).drop("ids").orderBy("start").collect()
    )
    assert [row.doc_id for row in actual] == [
        1,
        *[2] * 1_000,
        *[2**63 - 1] * 2,
        *[None] * 900,
    ]
    assert [row.start for row in actual] == lengths_to_offsets(
        [row.n_tokens for row in actual]
    )[:-1].tolist()
    shard_sizes = (
        spark.read.parquet(f"{tmp_path}/shards").groupBy("shard").count().collect()
    )
    assert (
        max(n_rows for _, n_rows in shard_sizes)
        < 2.5 * len(ROWS) / spark.sparkContext.defaultParallelism
    )
