"""The eleven company-month features, derived from the registry and the workplace master."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, avg, count, count_distinct, lit, nullif

from panelrisk.functions.missing import fill_missing_category
from panelrisk.functions.months import month_index, year_of
from panelrisk.operators.joins import Lookup
from panelrisk.schema import COMPANY_MONTH_KEY, REGISTRY_JOIN_KEY, MODEL_FEATURES

_MEASURE_COLUMNS = ("headcount", "hires", "exits", "amount")
_LEVEL_FEATURES = {
    "flux_vol": "hires + exits",
    "flux_net": "(hires - exits) / site_count",
    "amt_rate": "try_divide(amount, headcount)",
    "rel_size": "try_divide(headcount, mean_headcount)",
}
# Feature name -> (SQL expression, lag in calendar months).
_CHANGE_FEATURES = {
    "exits_yoy": ("exits / site_count", 12),
    "hires_yoy": ("hires / site_count", 12),
    "site_count_yoy": ("site_count", 12),
    "headcount_mom": ("headcount / site_count", 1),
    "amt_mom": ("amount / site_count", 1),
    "flux_net_mom": ("flux_net", 1),
}


def aggregate_company_months(registry: DataFrame, master: DataFrame) -> DataFrame:
    """Aggregate the registry by company-month, taking each measure's maximum, and left join workplace counts."""
    industry = F.min(nullif("industry", lit(""))).alias("industry")
    measures = [F.max(name).cast("double").alias(name) for name in _MEASURE_COLUMNS]
    sites = master.groupBy(*COMPANY_MONTH_KEY).agg(
        count_distinct("workplace_idx").cast("double").alias("site_count")
    )
    return (
        registry.filter("company_id != ''")
        .groupBy(*COMPANY_MONTH_KEY)
        .agg(industry, *measures)
        .withColumn("industry", fill_missing_category("industry"))
        .join(sites, list(COMPANY_MONTH_KEY), "left")
    )


def derive_features(monthly_df: DataFrame) -> DataFrame:
    """Derive features for :func:`aggregate_company_months` rows that have workplaces. Undefined values are null."""
    monthly_df = monthly_df.filter("site_count IS NOT NULL")
    industry_means = Lookup.of(
        monthly_df.groupBy("ym", "industry").agg(
            avg("headcount").alias("mean_headcount")
        )
    )
    return (
        industry_means.attach(monthly_df, ["ym", "industry"])
        .withColumns(
            {
                "month_no": month_index(),
                **{name: F.expr(expr) for name, expr in _LEVEL_FEATURES.items()},
            }
        )
        .withColumns(
            {
                name: _arctan_change(F.expr(expr), lag)
                for name, (expr, lag) in _CHANGE_FEATURES.items()
            }
        )
        .select(*REGISTRY_JOIN_KEY, *MODEL_FEATURES)
    )


def _arctan_change(current: Column, lag: int) -> Column:
    """Return the arctangent of the relative change over exactly ``lag`` months. A change from 0 gives +/- pi/2."""
    previous = F.max(current).over(
        Window.partitionBy("company_id").orderBy("month_no").rangeBetween(-lag, -lag)
    )
    return atan2(current - previous, F.abs(previous))


def count_unlisted_companies(monthly_df: DataFrame) -> DataFrame:
    """Count the registry's companies per year, and those with no workplace in any month of that year."""
    return (
        monthly_df.groupBy(year_of().alias("yr"), "company_id")
        .agg(count("site_count").alias("listed_months"))
        .groupBy("yr")
        .agg(
            count("*").alias("n_companies"),
            F.expr("count_if(listed_months = 0) AS n_not_in_master"),
        )
    )
