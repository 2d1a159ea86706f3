"""Predefined queries that apply each operator to the documents in a data directory and return per-row results."""

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, crc32, expr, lit

from panelrisk.llm.arrays import Ragged
from panelrisk.llm.decontamination import flag_contaminated
from panelrisk.llm.execution import select_ids_and_texts
from panelrisk.llm.language import fit_language_model, identify_languages
from panelrisk.llm.near_duplicates import group_near_duplicates
from panelrisk.llm.packing import pack_documents
from panelrisk.llm.personal_data import DETECTORS, detect_pii
from panelrisk.llm.phrase_dedup import remove_repeated_passages
from panelrisk.llm.quality_ranking import rank_by_labels
from panelrisk.llm.quality_rules import apply_quality_rules
from panelrisk.llm.suffix_dedup import remove_repeated_bytes
from panelrisk.llm.token_files import read_token_files, write_token_files
from panelrisk.llm.tokens import load_encoder
from panelrisk.runtime import make_scratch_path


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<name>.parquet`` from a data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def huffman_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and return each document's offset and checksum."""
    path = make_scratch_path(spark, "token_files")
    write_token_files(read_table(spark, data_dir), path, load_encoder(spark, end_id=2))
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 token ids, and return each piece's position and checksum."""
    encoder = load_encoder(spark, end_id=0)
    dtype = encoder.dtype

    @arrow_udf("long")
    def checksum(ids: pa.Array) -> pa.Array:
        return pa.array(
            [zlib.crc32(row.astype("<u4")) for row in Ragged.from_arrow(ids, dtype)],
            pa.int64(),
        )

    return pack_documents(read_table(spark, data_dir), encoder).select(
        "doc_id",
        "piece",
        "start",
        "length",
        checksum("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in earlier documents, and return counts and a hash of what remains."""
    return remove_repeated_bytes(read_table(spark, data_dir), min_bytes=50).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that occur in earlier documents, and return counts and a hash of what remains."""
    return remove_repeated_passages(
        read_table(spark, data_dir), min_words=50
    ).selectExpr("doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents, linking those whose four-word shingles have a Jaccard similarity of at least 0.85."""
    return group_near_duplicates(read_table(spark, data_dir), width=4, percent=85)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated by an item in the benchmark table, and report the matching item."""
    return flag_contaminated(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a ranker trained on the labels of four fifths of the ids."""
    held_out = _is_held_out(n_folds=5, fold=0)
    ranked_df = rank_by_labels(
        read_table(spark, data_dir),
        read_table(spark, data_dir, "labels").filter(~held_out),
    )
    predicted = (col("score") >= 0.3).cast("int").alias("predicted")
    return ranked_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "strength", "kept"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of unobfuscated PII spans, plus all spans including obfuscated ones."""

    def format_spans(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    return (
        detect_pii(select_ids_and_texts(read_table(spark, data_dir)))
        .withColumn("plain", expr("filter(pii_spans, span -> NOT span.disguised)"))
        .selectExpr(
            "doc_id",
            *(
                f"bigint(size(filter(plain, span -> span.kind = '{kind}'))) AS n_{kind}"
                for kind in DETECTORS
            ),
            f"sha2({format_spans('plain')}, 256) AS base_sha256",
            f"{format_spans('pii_spans')} AS spans",
        )
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base rules and the robust outlier test."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return apply_quality_rules(read_table(spark, data_dir)).select(
        "doc_id", *count_cols, "base_failed", "kept", "distance"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a network trained on two thirds of the ids."""
    docs = read_table(spark, data_dir)
    held_out = _is_held_out(n_folds=3, fold=1)
    predictions = identify_languages(
        select_ids_and_texts(docs), fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether a row is held out from training, based on its id's CRC32. Null ids are always held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == fold, lit(True))
