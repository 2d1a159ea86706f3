"""SQL equivalents of the queries in :mod:`panelrisk.queries.checks`."""

from panelrisk.queries.panel_sql import NUMBER_PATTERN, each
from panelrisk.queries.standing_sql import STANDING_STEPS
from panelrisk.schema import MODEL_FEATURES

STATUS_TEXT_CHECK = f"""
WITH judged AS (
    SELECT column_name, text, CASE
        WHEN coalesce(trim(text, ' '), '') = '' THEN 'missing'
        WHEN regexp_full_match(trim(text, ' '), '{NUMBER_PATTERN}') THEN 'number'
        ELSE 'bad' END AS kind
    FROM feature_panel_rebuilt UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS('^y_')))
)
SELECT column_name,
       count(*) FILTER (kind = 'missing') AS n_missing,
       count(*) FILTER (kind = 'number') AS n_numeric,
       count(*) FILTER (kind = 'bad') AS n_bad,
       count(*) FILTER (kind = 'number' AND try_cast(text AS DOUBLE) IN (7, 8)) AS n_recoded,
       min(text) FILTER (kind = 'bad') AS first_bad
FROM judged GROUP BY column_name
"""

PANEL_VERSION_CHECK = """
WITH stacked AS (
    SELECT company_id, ym, false AS is_new FROM feature_panel
    UNION ALL SELECT company_id, ym, true FROM feature_panel_rebuilt
), spans AS (
    SELECT *, unnest([ym::VARCHAR, '2024']) AS span FROM stacked WHERE ym // 100 = 2024
)
SELECT span, count(*) FILTER (NOT is_new) AS old_rows, count(*) FILTER (is_new) AS new_rows,
       count(DISTINCT company_id) FILTER (NOT is_new) AS old_companies,
       count(DISTINCT company_id) FILTER (is_new) AS new_companies,
       count(DISTINCT company_id) - new_companies AS lost,
       count(DISTINCT company_id) - old_companies AS gained
FROM spans GROUP BY span
"""

_WORKPLACES = """
SELECT company_id, list_sort(list(DISTINCT workplace_idx)) AS held FROM {0}
WHERE company_id IS NOT NULL GROUP BY company_id
"""

MASTER_VERSION_CHANGES = f"""
WITH before AS ({_WORKPLACES.format("workplace_master")}),
     after AS ({_WORKPLACES.format("workplace_master_rebuilt")}),
     panel AS (SELECT company_id, count(*) AS n FROM feature_panel GROUP BY company_id)
SELECT company_id,
       CASE WHEN after.held IS NULL THEN 'dropped' WHEN before.held IS NULL THEN 'added'
            ELSE 'reindexed' END AS outcome,
       coalesce(len(before.held), 0) AS old_workplaces, coalesce(len(after.held), 0) AS new_workplaces,
       before.held[1] AS old_idx, after.held[1] AS new_idx, coalesce(n, 0) AS panel_rows
FROM before FULL JOIN after USING (company_id) LEFT JOIN panel USING (company_id)
WHERE before.held IS DISTINCT FROM after.held
"""

_REPEATED_KEYS = """
SELECT '{table}' AS table_name, company_id, ym, count(*) AS n_rows, count(DISTINCT version) AS n_versions
FROM (SELECT * REPLACE ({floats}) FROM {table}) AS version
WHERE company_id IS NOT NULL GROUP BY company_id, ym HAVING count(*) > 1
"""
_WITHOUT_NAN = "CASE WHEN NOT isnan({0}) THEN {0} END AS {0}"
_REGISTRY_FLOATS = ("staff_flux_vol", "staff_flux_net", "amount_per_head")

DUPLICATE_KEY_CHECK = f"""
{_REPEATED_KEYS.format(table="feature_panel", floats=each(_WITHOUT_NAN, MODEL_FEATURES))}
UNION ALL
{_REPEATED_KEYS.format(table="company_registry", floats=each(_WITHOUT_NAN, _REGISTRY_FLOATS))}
"""

NARROW_TYPES_CHECK = """
SELECT company_id, ym, column_name,
       CASE WHEN raw_value IS NULL THEN 'missing' ELSE 'overflow' END AS problem, raw_value
FROM company_registry UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (headcount, hires, exits, amount))
WHERE CASE column_name WHEN 'headcount' THEN try_cast(raw_value AS INT) WHEN 'amount' THEN raw_value
           ELSE try_cast(raw_value AS SMALLINT) END IS NULL
"""

REGISTRY_MATCH_CHECK = f"""
WITH {STANDING_STEPS}
SELECT ym, CASE
    WHEN EXISTS (FROM registry r WHERE r.company_id = s.company_id AND r.ym = s.ym AND r.industry = s.industry)
        THEN 'matched'
    WHEN EXISTS (FROM registry r WHERE r.company_id = s.company_id AND r.ym = s.ym) THEN 'industry_differs'
    WHEN EXISTS (FROM registry r WHERE r.company_id = s.company_id) THEN 'month_missing'
    ELSE 'company_missing' END AS outcome,
    count(*) AS n_rows, count(DISTINCT company_id) AS n_companies
FROM scores s WHERE yr IN (2023, 2024) GROUP BY ym, outcome
"""

_STEP_COUNTS = """
count(*) FILTER (step = '{0}') AS {0}_rows, count(DISTINCT company_id) FILTER (step = '{0}') AS {0}_companies"""

PUBLICATION_FUNNEL = f"""
WITH {STANDING_STEPS}, steps AS (
    SELECT 'scored' AS step, company_id, ym FROM scores
    UNION ALL SELECT 'matched', company_id, ym FROM enriched
    UNION ALL SELECT 'publishable', company_id, ym FROM enriched JOIN described USING (company_id, ym)
    WHERE descriptor IS NOT NULL
)
SELECT ym, {each(_STEP_COUNTS, ("scored", "matched", "publishable"))} FROM steps WHERE ym // 100 = 2024 GROUP BY ym
"""
