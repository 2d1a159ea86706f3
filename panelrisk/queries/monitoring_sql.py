"""SQL equivalents of the queries in :mod:`panelrisk.queries.monitoring`."""

from panelrisk.operators.monitoring import INDUSTRY_LEVELS
from panelrisk.queries import standing_sql
from panelrisk.queries.mart_sql import SCORE_MART
from panelrisk.queries.panel_sql import each
from panelrisk.queries.scorecard_sql import SCORE_YEAR

SCORE_MIGRATION = f"""
WITH months AS (
    SELECT company_id, ym, min(final_score) AS score, max(is_closed) AS closed,
           CASE WHEN score <= 30 THEN 'low' WHEN score <= 60 THEN 'mid' ELSE 'high' END AS band
    FROM ({SCORE_YEAR}) GROUP BY company_id, ym
), moves AS (
    SELECT start.ym, start.band AS from_band,
           CASE WHEN start.closed = 1 THEN 'closed' ELSE coalesce(later.band, 'unscored') END AS to_state,
           CASE WHEN start.closed = 0 THEN later.score - start.score END AS change
    FROM months AS start LEFT JOIN months AS later ON later.company_id = start.company_id AND later.ym = start.ym + 100
    WHERE start.ym + 100 IN (SELECT ym FROM months)
)
SELECT ym, from_band, to_state, count(*) AS n_companies,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY ym, from_band) AS pct, avg(change) AS mean_change
FROM moves GROUP BY ym, from_band, to_state
"""

DESCRIPTOR_REVIEW = f"""
WITH judged AS (
    SELECT 'month' AS basis, company_id, ym, descriptor FROM ({standing_sql.STABILITY_DESCRIPTOR})
    WHERE descriptor IS NOT NULL
    UNION ALL SELECT 'industry', company_id, ym, descriptor FROM ({standing_sql.DESCRIPTOR_BY_INDUSTRY})
    UNION ALL SELECT 'size', company_id, ym, descriptor FROM ({standing_sql.DESCRIPTOR_BY_SIZE})
    UNION ALL SELECT 'threshold', company_id, ym, descriptor FROM ({standing_sql.DESCRIPTOR_FIXED_THRESHOLD})
), closures AS (
    SELECT company_id, ym, max(is_closed) AS closed FROM ({SCORE_YEAR}) GROUP BY ALL
)
SELECT own.basis, own.descriptor, count(*) AS n_rows, sum(closed)::BIGINT AS n_closed, avg(closed) AS closure_rate,
       avg(closed) / nullif(sum(sum(closed)) OVER whole / sum(count(*)) OVER whole, 0) AS lift,
       count(later.ym) AS n_followed, count(*) FILTER (later.descriptor != own.descriptor) AS n_flipped
FROM judged AS own JOIN closures USING (company_id, ym)
LEFT JOIN judged AS later ON later.basis = own.basis AND later.company_id = own.company_id
                         AND later.ym = own.ym + if(own.ym % 100 = 12, 89, 1)
GROUP BY own.basis, own.descriptor WINDOW whole AS (PARTITION BY own.basis)
"""

MART_ROLLUP = f"""
SELECT ym, industry_level, coalesce(nullif(industry_value, ''), '-') AS industry_code,
       area_level, coalesce(nullif(area_value, ''), '-') AS area_code,
       count(*) AS n_rows, count(DISTINCT company_id) AS n_companies,
       avg(final_score) AS mean_score, median(final_score) AS median_score,
       count(*) FILTER (descriptor = 'special caution') AS n_special_caution,
       coalesce(sum(headcount) FILTER (descriptor = 'special caution'), 0)::BIGINT AS staff_special_caution
FROM (
    SELECT *, unnest(['all', 'province']) AS area_level, unnest(['all', province_code]) AS area_value
    FROM (
        SELECT *, unnest(['all', {each("'{0}'", INDUSTRY_LEVELS)}]) AS industry_level,
               unnest(['all', {each("{0}_code", INDUSTRY_LEVELS)}]) AS industry_value
        FROM ({SCORE_MART})
    )
) GROUP BY ALL
"""
