"""Read and write a tokenized corpus as Huffman-coded shards sorted by document id.

The folder contains ``manifest.json`` and ``shards/shard=N``, range-partitioned by document id. Each shard is a
Parquet file with one row per document: ``doc_id``, ``n_tokens``, ``offset`` (the token offset within the shard),
the encoded ``data`` and its ``checkpoints``. The manifest stores the code lengths, which define the canonical
Huffman code, and each shard's starting token offset. It is written last, so a folder without it is incomplete.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    lit,
    percentile_approx,
    pmod,
    xxhash64,
)

from panelrisk.errors import ConfigurationError, WriteRejectedError
from panelrisk.llm.arrays import Ragged, lengths_to_offsets
from panelrisk.llm.crowds import collapse_hot_duplicates, explode_copies
from panelrisk.llm.execution import (
    Columns,
    select_ids_and_texts,
    map_batches,
    map_partitions,
    estimate_num_tasks,
    workspace,
)
from panelrisk.llm.huffman import HuffmanCode, compute_code_lengths
from panelrisk.llm.tokens import TOKENIZER_BATCH_BYTES, TextEncoder
from panelrisk.sources.files import Folder

_MANIFEST_FILENAME = "manifest.json"
_ENCODED_SCHEMA = (
    "doc_id long, n_tokens long, data binary, checkpoints array<long>, shard int"
)
_MAX_DOC_ID = 2**63 - 1
_TIEBREAKER_BITS = 31


def write_token_files(
    docs: DataFrame,
    path: str,
    encoder: TextEncoder,
    max_code_bits: int = 18,
    block_tokens: int = 256,
) -> None:
    """Tokenize the documents, fit one Huffman code to the token counts, and write a new folder at ``path``.

    Null or empty text encodes to just the end token. All rows are written, including duplicates: ties on
    ``doc_id`` are broken by a row hash, and null ids sort last. Other columns are ignored. Empty input produces
    a folder with no shards.
    """
    spark = docs.sparkSession
    folder = Folder(docs.sparkSession, path)
    if block_tokens < 1:
        raise ConfigurationError("a block must hold at least one id")
    if any(folder.entries()):
        raise WriteRejectedError(f"{path} is not empty")

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        return batch["doc_id"], encoder.encode(batch["text"]).to_arrow()

    with workspace(spark) as materialize:
        texts_df = select_ids_and_texts(docs)
        tokens_df = materialize(
            map_batches(
                texts_df,
                tokenize_batch,
                "doc_id long, ids binary",
                batch_bytes=TOKENIZER_BATCH_BYTES,
            )
        )
        token_counts = _count_token_ids(tokens_df, encoder.dtype, encoder.n_ids)
        codec = HuffmanCode(
            compute_code_lengths(token_counts, max_code_bits), block_tokens
        )
        n_shards = estimate_num_tasks(spark, int(token_counts @ codec.lengths) // 8)
        numbered_df = explode_copies(collapse_hot_duplicates(tokens_df, "ids").rows)
        salted_df = numbered_df.withColumn(
            "tie", pmod(xxhash64("ids", "copy"), lit(2**_TIEBREAKER_BITS))
        )
        sort_cols = asc_nulls_last("doc_id"), "tie", "data"
        shard_window = Window.partitionBy("shard").orderBy(*sort_cols)
        running_total = F.sum("n_tokens").over(
            shard_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        (
            _encode(
                salted_df,
                encoder.dtype,
                codec,
                _estimate_shard_boundaries(tokens_df, n_shards),
            )
            .repartitionById(n_shards, "shard")
            .withColumn("offset", running_total - col("n_tokens"))
            .sortWithinPartitions("shard", *sort_cols)
            .drop("tie")
            .write.option("parquet.block.size", 8 * 2**20)
            .parquet(f"{folder.path}/shards", partitionBy="shard", compression="none")
        )

    tokens_per_shard = dict(
        _read_shards(spark, folder).groupBy("shard").sum("n_tokens").collect()
    )
    manifest = {
        "code_lengths": codec.lengths.tolist(),
        "block_tokens": block_tokens,
        "end_id": encoder.end_id,
        "shard_starts": lengths_to_offsets(
            [tokens_per_shard.get(shard, 0) for shard in range(n_shards)]
        ).tolist(),
    }
    folder.publish_json(_MANIFEST_FILENAME, manifest)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read and decode the tokenized corpus at ``path``.

    Returns ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and little-endian 32-bit ``ids``.
    """
    folder = Folder(spark, path)
    manifest = folder.read_json(_MANIFEST_FILENAME)
    codec = HuffmanCode(
        np.array(manifest["code_lengths"], np.uint8), manifest["block_tokens"]
    )
    shard_starts = np.array(manifest["shard_starts"])

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        n_tokens = batch["n_tokens"].to_numpy()
        token_ids = codec.decode(
            Ragged.from_arrow(batch["data"]),
            batch["checkpoints"].flatten().to_numpy(),
            n_tokens,
        )
        starts = shard_starts[batch["shard"].to_numpy()] + batch["offset"].to_numpy()
        return batch["doc_id"], starts, n_tokens, token_ids.to_arrow()

    return map_batches(
        _read_shards(spark, folder),
        decode_batch,
        "doc_id long, start long, n_tokens long, ids binary",
        "data",
    )


def _read_shards(spark: SparkSession, folder: Folder) -> DataFrame:
    return spark.read.schema(f"offset long, {_ENCODED_SCHEMA}").parquet(
        f"{folder.path}/shards"
    )


def _count_token_ids(tokens_df: DataFrame, dtype: str, vocab_size: int) -> np.ndarray:
    def count_partition_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partial_counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            partial_counts += np.bincount(
                Ragged.from_arrow(batch["ids"], dtype).values, minlength=vocab_size
            )
        yield np.flatnonzero(partial_counts), partial_counts[partial_counts > 0]

    totals = (
        map_partitions(
            tokens_df.select("ids"), count_partition_tokens, "id long, n long", "ids"
        )
        .groupBy("id")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _estimate_shard_boundaries(tokens_df: DataFrame, n_shards: int) -> np.ndarray:
    """Estimate the upper ``doc_id`` bound of all but the last shard. Errors affect shard sizes, never row order."""
    quantiles = [shard / n_shards for shard in range(1, n_shards)]
    sort_key = coalesce("doc_id", lit(_MAX_DOC_ID))
    boundaries = (
        tokens_df.agg(percentile_approx(sort_key, quantiles, 10 * n_shards)).first()[0]
        if quantiles
        else None
    )
    return np.array(boundaries or [], np.int64)


def _assign_shards(
    doc_ids: pa.Array, tiebreakers: np.ndarray, shard_boundaries: np.ndarray
) -> np.ndarray:
    """Assign each row to a shard. Rows on a boundary are spread over the adjoining shards in tiebreaker order."""
    sort_keys = doc_ids.fill_null(_MAX_DOC_ID).to_numpy()
    first_shard, last_shard = (
        np.searchsorted(shard_boundaries, sort_keys, side) for side in ("left", "right")
    )
    # _MAX_DOC_ID shares its sort key with null ids, but must sort before all of them.
    tiebreakers = np.where(
        doc_ids.fill_null(0).to_numpy() == _MAX_DOC_ID, 0, tiebreakers
    )
    return first_shard + (
        tiebreakers * (last_shard - first_shard + 1) >> _TIEBREAKER_BITS
    )


def _encode(
    tokens_df: DataFrame, dtype: str, codec: HuffmanCode, shard_boundaries: np.ndarray
) -> DataFrame:
    def encode_batch(batch: pa.RecordBatch) -> Columns:
        token_ids = Ragged.from_arrow(batch["ids"], dtype)
        data, checkpoints = codec.encode(token_ids)
        shards = _assign_shards(
            batch["doc_id"], batch["tie"].to_numpy(), shard_boundaries
        )
        checkpoint_lists = pa.ListArray.from_arrays(
            checkpoints.bounds, checkpoints.values
        )
        return (
            batch["doc_id"],
            token_ids.lengths,
            data.to_arrow(),
            checkpoint_lists,
            shards,
            batch["tie"],
        )

    return map_batches(
        tokens_df,
        encode_batch,
        f"{_ENCODED_SCHEMA}, tie long",
        "ids",
        batch_bytes=2**17,
    )
