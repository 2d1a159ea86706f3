"""Prepare the company registry and company index, and join scores to them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from panelrisk.functions.missing import fill_missing_category
from panelrisk.functions.months import Months
from panelrisk.operators.joins import find_hot_keys, salted_join
from panelrisk.schema import COMPANY_MONTH_KEY, REGISTRY_JOIN_KEY

# Length in UTF-8 bytes of a well-formed registration number.
ID_BYTES = 10


def build_company_index(master: DataFrame, months: Months) -> DataFrame:
    """Map each well-formed registration number to its minimum workplace index."""
    return (
        master.filter(months.holds())
        .filter(f"octet_length(company_id) = {ID_BYTES}")
        .groupBy("company_id")
        .agg(F.min("workplace_idx").alias("company_idx"))
    )


def clean_registry(registry: DataFrame, months: Months) -> DataFrame:
    """Filter the registry to the given months and replace null or empty industries with ``-``."""
    return registry.filter(months.holds()).withColumn(
        "industry", fill_missing_category("industry", also_empty=True)
    )


def attach_company_index(df: DataFrame, company_index: DataFrame) -> DataFrame:
    """Add ``company_idx`` as the first column; it is null for companies missing from the index."""
    indexed = salted_join(
        df, company_index, ["company_id"], "left", find_hot_keys(df, ["company_id"])
    )
    return indexed.select("company_idx", *df.columns)


def load_registry(registry: DataFrame, master: DataFrame, year: int) -> DataFrame:
    """Return the cleaned registry for the target and previous year, with each company's index."""
    months = Months.with_history(year)
    return attach_company_index(
        clean_registry(registry, months), build_company_index(master, months)
    )


def enrich_with_registry(
    scores: DataFrame, registry: DataFrame, company_index: DataFrame | None = None
) -> DataFrame:
    """Inner join scores to the cleaned registry on company, month and industry. Duplicate keys fan out.

    If ``company_index`` is provided, the result also includes ``company_idx``.
    """
    hot_score_keys = find_hot_keys(scores, COMPANY_MONTH_KEY)
    hot_registry_keys = find_hot_keys(registry, COMPANY_MONTH_KEY)
    if company_index is not None:
        registry = attach_company_index(registry, company_index)
    return salted_join(
        scores, registry, REGISTRY_JOIN_KEY, "inner", hot_score_keys, hot_registry_keys
    )


def aggregate_registry_keys(registry: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate the cleaned registry by join key into a row count, maximum headcount and ``extra_aggs``."""
    return registry.groupBy(*REGISTRY_JOIN_KEY).agg(
        count("*").alias("registry_rows"),
        F.max("headcount").alias("headcount"),
        *extra_aggs,
    )


def count_matches(scores: DataFrame, registry_keys: DataFrame) -> DataFrame:
    """Count the rows :func:`enrich_with_registry` would produce per join key and score, as ``n_rows``.

    Ranks and trends need only these counts. Both sides are pre-aggregated, so each key contributes
    at most one row per distinct score to the join, regardless of duplicates.
    """
    return (
        scores.groupBy(*REGISTRY_JOIN_KEY, "final_score")
        .agg(count("*").alias("score_rows"))
        .join(registry_keys, list(REGISTRY_JOIN_KEY))
        .withColumn("n_rows", expr("score_rows * registry_rows"))
    )


def summarize_match_outcomes(scorable: DataFrame, registry: DataFrame) -> DataFrame:
    """Count scorable rows and companies by month and outcome: a cleaned registry match, or the mismatch reason."""
    combined = scorable.selectExpr(
        *REGISTRY_JOIN_KEY, "1L AS n_rows", "false AS registered"
    ).unionByName(
        registry.filter("company_id IS NOT NULL").selectExpr(
            *REGISTRY_JOIN_KEY, "0L AS n_rows", "true AS registered"
        )
    )
    key_counts = combined.groupBy(*REGISTRY_JOIN_KEY).agg(
        F.sum("n_rows").alias("n_rows"), F.max("registered").alias("registered")
    )
    outcome = (
        when(col("registered"), "matched")
        .when(
            F.max("registered").over(Window.partitionBy(*COMPANY_MONTH_KEY)),
            "industry_differs",
        )
        .when(
            F.max("registered").over(Window.partitionBy("company_id")), "month_missing"
        )
        .otherwise("company_missing")
    )
    # Repartition by company so both windows and the distinct company count share one shuffle.
    return (
        key_counts.repartition("company_id")
        .withColumn("outcome", outcome)
        .filter("n_rows > 0")
        .groupBy(*COMPANY_MONTH_KEY, "outcome")
        .agg(F.sum("n_rows").alias("n_rows"))
        .groupBy("ym", "outcome")
        .agg(F.sum("n_rows").alias("n_rows"), count("*").alias("n_companies"))
    )
