"""Plain SQL equivalents of the queries in :mod:`panelrisk.queries.standing`."""

from panelrisk.queries.scorecard_sql import SCORECARD_STEPS

_DESCRIPTOR = """CASE trend || '/' || volatility
    WHEN 'up/high' THEN 'indicative only' WHEN 'up/low' THEN 'stable'
    WHEN 'down/high' THEN 'special caution' WHEN 'down/low' THEN 'caution' END AS descriptor"""


def _fractional_rank_sql(partition_by: str, value: str) -> str:
    window = f"(PARTITION BY {partition_by} ORDER BY {value} NULLS LAST)"
    return f"(rank() OVER {window} + count(*) OVER {window}) / 2 / count({value}) OVER (PARTITION BY {partition_by})"


def _build_descriptor_sql(partition_by: str) -> str:
    return f"""
    SELECT *, {_DESCRIPTOR} FROM (
        SELECT *, CASE WHEN rolling_std IS NOT NULL
                       THEN {_fractional_rank_sql(partition_by, "round(rolling_std * rolling_std * 30)")} END AS std_fraction,
               CASE WHEN std_fraction >= 0.5 THEN 'high' WHEN std_fraction < 0.5 THEN 'low' END AS volatility
        FROM trends
    )"""


def build_standing_ctes(year: int) -> str:
    """Build the CTEs from the scorecard through ``ranked`` and ``described`` for a target year."""
    month_filter = f"ym BETWEEN {year - 1}01 AND {year}12"
    return f"""
    {SCORECARD_STEPS}, company_index AS (
        SELECT company_id, min(workplace_idx) AS company_idx FROM workplace_master
        WHERE {month_filter} AND strlen(company_id) = 10 GROUP BY company_id
    ), registry AS (
        SELECT company_idx, company_registry.* REPLACE (coalesce(nullif(industry, ''), '-') AS industry)
        FROM company_registry LEFT JOIN company_index USING (company_id) WHERE {month_filter}
    ), enriched AS (
        SELECT * FROM scores JOIN registry USING (company_id, ym, industry)
    ), ranked AS (
        SELECT *, count(*) OVER (PARTITION BY ym, industry) AS peer_count,
               {_fractional_rank_sql("ym, industry", "final_score")} AS peer_fraction,
               trunc(peer_fraction * 100)::INT AS peer_percentile,
               (rank() OVER (PARTITION BY ym, industry ORDER BY final_score DESC))::INT AS peer_rank
        FROM enriched
    ), changes AS (
        SELECT company_id, ym, min(industry) AS industry,
               CASE WHEN max(headcount) <= 9 THEN 'small' WHEN max(headcount) <= 49 THEN 'medium'
                    WHEN max(headcount) > 49 THEN 'large' ELSE 'unknown' END AS size_band,
               min(final_score) - lag(min(final_score)) OVER (PARTITION BY company_id ORDER BY ym) AS score_delta,
               min(final_score) AS final_score
        FROM enriched GROUP BY company_id, ym
    ), trends AS (
        SELECT *, CASE count(score_delta) OVER six WHEN 6 THEN avg(score_delta) OVER six END AS rolling_mean,
               CASE count(score_delta) OVER six WHEN 6 THEN stddev_samp(score_delta) OVER six END AS rolling_std,
               CASE WHEN rolling_mean > 0 THEN 'up' WHEN rolling_mean <= 0 THEN 'down' END AS trend
        FROM changes WINDOW six AS (PARTITION BY company_id ORDER BY ym ROWS 5 PRECEDING)
    ), described AS (
        {_build_descriptor_sql("ym")}
    )"""


STANDING_STEPS = build_standing_ctes(2024)

CANONICAL_COMPANY_INDEX = f"WITH {STANDING_STEPS} SELECT * FROM company_index"

LOAD_REGISTRY = f"WITH {STANDING_STEPS} SELECT * FROM registry"

ENRICH_SCORES = f"""
WITH {STANDING_STEPS}
SELECT company_id, ym, industry, final_score, company_idx, company_name, status_code,
       headcount, hires, exits, amount
FROM enriched
"""

PEER_RANK = f"""
WITH {STANDING_STEPS}
SELECT company_id, ym, industry, final_score, peer_count, peer_fraction, peer_percentile, peer_rank FROM ranked
"""

SCORE_TREND = f"""
WITH {STANDING_STEPS}
SELECT company_id, ym, final_score, score_delta, rolling_mean, rolling_std, trend FROM trends
"""

STABILITY_DESCRIPTOR = f"""
WITH {STANDING_STEPS}
SELECT company_id, ym, rolling_std, trend, std_fraction, volatility, descriptor FROM described
"""

DESCRIPTOR_BY_INDUSTRY = f"""
WITH {STANDING_STEPS}
SELECT company_id, ym, industry, rolling_std, trend, volatility, descriptor
FROM ({_build_descriptor_sql("ym, industry")}) WHERE rolling_std IS NOT NULL
"""

DESCRIPTOR_BY_SIZE = f"""
WITH {STANDING_STEPS}
SELECT company_id, ym, size_band, rolling_std, trend, volatility, descriptor
FROM ({_build_descriptor_sql("ym, size_band")}) WHERE rolling_std IS NOT NULL
"""

DESCRIPTOR_FIXED_THRESHOLD = f"""
WITH {STANDING_STEPS}, judged AS (
    SELECT company_id, ym, rolling_std, trend, descriptor AS published,
           CASE WHEN rolling_std >= 6.5 THEN 'high' ELSE 'low' END AS volatility
    FROM described WHERE rolling_std IS NOT NULL
)
SELECT company_id, ym, rolling_std, trend, volatility, {_DESCRIPTOR}, descriptor != published AS differs
FROM judged
"""
