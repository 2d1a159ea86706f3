"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Every stage except
the last preserves its input columns, including extra ones. All stages accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from panelrisk.llm.decontamination import drop_contaminated
from panelrisk.llm.execution import stored, workspace
from panelrisk.llm.language import fit_language_model, filter_by_language_score
from panelrisk.llm.near_duplicates import drop_near_duplicates
from panelrisk.llm.packing import pack_documents
from panelrisk.llm.personal_data import mask_pii
from panelrisk.llm.queries import read_table
from panelrisk.llm.tokens import load_encoder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on ``lang`` and drop texts that are null, have no letters or match no known language.

    Each row is scored independently on its full text, including duplicates and rows with a null ID or language.
    If no row has a language label, all rows are dropped.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Rows are also deduplicated by ID. Rows with a null ID, null text or no words never match another row.
    """
    return drop_near_duplicates(docs, width=5, percent=80)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text contains any item from the benchmark table in ``sf_dir``.

    Null and empty texts are kept. Rows with a null or duplicate ID are checked independently.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``.

    All rows are kept, including duplicates. Null text stays null and gets a null ``n_chars``.
    """
    return mask_pii(docs).withColumn("n_chars", length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return its chunks with their token IDs and positions in 2,048-token sequences.

    Null or empty text yields only the EOS token. Duplicate rows are all packed, and length ties are broken by hash.
    """
    return pack_documents(docs, load_encoder(spark, end_id=0))


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_identifiers),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    *cleaning_stages, (_, final_stage) = PIPELINE_STAGES
    docs = read_table(spark, sf_dir)
    with workspace(spark) as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))
