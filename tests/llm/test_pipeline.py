"""Test the corpus pipeline on synthetic documents, with one injected case for each stage."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from panelrisk.llm.tokens import default_vocabulary
from panelrisk.runtime import create_local_df, materialize
from tests.llm.samples import corpus, make_edge_case_rows, generate_prose

BENCHMARK_ITEM = generate_prose(100, 30)
INJECTED_ROWS = [
    (30, f"{generate_prose(101, 50)} {BENCHMARK_ITEM}"),
    (31, f"{generate_prose(102, 50)} jo [at] example [dot] org"),
    (32, "4 8 15 16"),
]


@pytest.fixture
def folder(spark, tmp_path):
    create_local_df(
        spark, [(0, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_drops_or_modifies_only_expected_rows(spark, folder):
    docs = corpus(spark, make_edge_case_rows() + INJECTED_ROWS)
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.PIPELINE_STAGES
    dropped_ids_by_stage = {}
    for name, stage in cleaning_stages:
        input_df, docs = docs, materialize(stage(spark, docs, folder))
        assert docs.dtypes == input_df.dtypes
        dropped_ids_by_stage[name] = {
            doc_id
            for (doc_id,) in input_df.select("doc_id")
            .exceptAll(docs.select("doc_id"))
            .collect()
        }
    assert dropped_ids_by_stage == {
        "language_id": {5, 6, 7, 32, None},
        "near_duplicates": {9, 2**63 - 1, 11, 12, 13, 14, 19, 23},
        "decontamination": {30},
        "personal_data": set(),
    }
    assert docs.filter("n_chars != length(text)").isEmpty()
    [piece] = packing_stage(spark, docs, folder).filter("doc_id = 31").collect()
    text = Tokenizer.from_file(default_vocabulary()).decode(
        np.frombuffer(piece.ids, "<u2")[:-1]
    )
    assert text == f"{generate_prose(102, 50)} [EMAIL]"


@pytest.mark.parametrize(
    ("rows", "kept"),
    [([*INJECTED_ROWS, (33, INJECTED_ROWS[1][1])], [31]), ([], [])],
    ids=["planted", "none"],
)
def test_run_packs_documents_that_pass_all_stages(spark, folder, rows, kept):
    corpus(spark, rows).write.parquet(f"{folder}/documents.parquet")
    assert [row.doc_id for row in corpus_pipeline.run(spark, folder).collect()] == kept
