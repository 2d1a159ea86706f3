"""Test task serialization, batching and cleanup of intermediate tables in shared storage."""

import subprocess
import sys
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark import cloudpickle

from panelrisk.llm import (
    decontamination,
    huffman,
    language,
    personal_data,
    quality_features,
    repeats,
    tokens,
)
from panelrisk.llm.execution import select_ids_and_texts, map_batches, stored, workspace
from tests.llm.samples import corpus


def test_task_code_unpickles_without_package_installed(tmp_path):
    task_callables = [
        decontamination.BenchmarkIndex,
        huffman.HuffmanCode,
        language.LanguageModel,
        personal_data.find_spans,
        quality_features.text_features,
        repeats.DuplicateWindowSearch,
        tokens.TextEncoder,
    ]
    unpickle_script = "import pickle, sys; pickle.load(sys.stdin.buffer); assert 'panelrisk' not in sys.modules"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(task_callables),
        cwd=tmp_path,
        check=True,
    )


def test_batches_are_bounded_by_bytes_without_splitting_texts(spark):
    texts_df = select_ids_and_texts(
        corpus(
            spark,
            [(doc_id, "x" * 500) for doc_id in range(100)] + [(100, "y" * 50_000)],
        )
    )
    batches_df = map_batches(
        texts_df,
        lambda batch: [[batch["text"].to_pylist()]],
        "texts array<string>",
        batch_bytes=2_000,
    )
    lengths_by_batch = [list(map(len, row.texts)) for row in batches_df.collect()]
    assert (
        sum(map(sum, lengths_by_batch)) == 100_000
        and max(sum(lengths[:-1]) for lengths in lengths_by_batch) < 2_000
    )


def test_workspace_cleans_up_only_its_own_tables_on_error(spark):
    persisted_df = stored(spark.range(3))
    with pytest.raises(ZeroDivisionError), workspace(spark) as store:
        temp_file = Path(urlparse(store(spark.range(5)).inputFiles()[0]).path)
        assert temp_file.exists()
        raise ZeroDivisionError
    assert not temp_file.exists() and persisted_df.count() == 3
