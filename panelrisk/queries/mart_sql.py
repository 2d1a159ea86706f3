"""SQL equivalents of the queries in :mod:`panelrisk.queries.mart`."""

from panelrisk.queries.panel_sql import INGEST_REBUILT_PANEL, each
from panelrisk.queries.standing_sql import build_standing_ctes
from panelrisk.schema import mart_schema


def build_mart_sql(year: int) -> str:
    """Build the SQL query that returns the mart rows for a target year."""
    return f"""
    WITH {build_standing_ctes(year)}, published AS (
        SELECT ranked.* REPLACE (
            try_cast(headcount AS INT) AS headcount,
            try_cast(hires AS SMALLINT) AS hires,
            try_cast(exits AS SMALLINT) AS exits
        ), descriptor
        FROM ranked JOIN described USING (company_id, ym) WHERE yr = {year} AND descriptor IS NOT NULL
    )
    SELECT {each("{0}", mart_schema().names)} FROM published
    """


SCORE_MART = build_mart_sql(2024)

SCORE_MART_REPUBLISH = f"""
WITH ingested AS ({INGEST_REBUILT_PANEL}), rescored AS (
    WITH feature_panel AS (SELECT * FROM ingested), workplace_master AS (SELECT * FROM workplace_master_rebuilt)
    SELECT * FROM ({SCORE_MART})
), before AS (
    SELECT company_id, ym, list(version ORDER BY version) AS held, count(*) AS n, min(final_score) AS score
    FROM ({SCORE_MART}) AS version GROUP BY company_id, ym
), after AS (
    SELECT company_id, ym, list(version ORDER BY version) AS held, count(*) AS n, min(final_score) AS score
    FROM rescored AS version GROUP BY company_id, ym
)
SELECT company_id, ym,
       CASE WHEN before.n IS NULL THEN 'inserted' WHEN after.n IS NULL THEN 'deleted'
            WHEN before.held IS NOT DISTINCT FROM after.held THEN 'unchanged' ELSE 'updated' END AS outcome,
       coalesce(before.n, 0) AS old_rows, coalesce(after.n, 0) AS new_rows,
       before.score AS old_score, after.score AS new_score
FROM before FULL JOIN after USING (company_id, ym)
"""

SINK_BATCHED_APPEND = f"""
SELECT run_no, 'trial' AS database_name, 'score_mart' AS table_name,
       n AS inserted_rows, run_no * n AS total_rows, 46 AS column_count
FROM (SELECT unnest([1, 2]) AS run_no, count(*) AS n FROM ({SCORE_MART}))
"""
