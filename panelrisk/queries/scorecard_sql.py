"""Plain SQL equivalents of the queries in :mod:`panelrisk.queries.scorecard`."""

from collections.abc import Sequence

from panelrisk.queries.panel_sql import INGEST_REBUILT_PANEL, SCORING_DATASET, each
from panelrisk.schema import MODEL_FEATURES, SCORING_FEATURES


def _build_edges_sql(source_sql: str, n_bins: int) -> str:
    """Build SQL for the inner bin edges per year and feature from a query with ``yr``, ``feature`` and ``value``."""
    return f"""
    WITH sorted AS (
        SELECT yr, feature, list(value ORDER BY value) AS v, count(*) AS n FROM ({source_sql}) GROUP BY ALL
    ), positions AS (
        SELECT *, (n - 1) * k // {n_bins} + 1 AS low, (n - 1) * k % {n_bins} / {n_bins} AS share
        FROM (SELECT *, unnest(range({n_bins} + 1)) AS k FROM sorted)
    ), cuts AS (
        SELECT DISTINCT yr, feature, n, round(v[low] + (v[least(low + 1, n)] - v[low]) * share, 9) AS edge
        FROM positions
    )
    SELECT yr, feature, (row_number() OVER (PARTITION BY yr, feature ORDER BY edge) - 1)::INT AS edge_no,
           edge, n AS n_values
    FROM cuts QUALIFY edge_no BETWEEN 1 AND count(*) OVER (PARTITION BY yr, feature) - 2
    """


def _build_scorecard_ctes(features: Sequence[str], n_bins: int, raw_graded: str) -> str:
    """Build the CTEs from ``eligible`` through ``scores``."""
    return f"""
    eligible AS MATERIALIZED (
        SELECT row_number() OVER () AS row_id, ym // 100 AS yr, * FROM ({SCORING_DATASET})
        WHERE {each("isfinite({0})", features, " AND ")}
    ), cells AS (
        SELECT row_id, yr, ym, is_closed, feature, value,
               company_id IS NOT NULL AND credit_grade IS NOT NULL AS scorable
        FROM eligible UNPIVOT (value FOR feature IN ({each("{0}", features)}))
    ), edges AS (
        {_build_edges_sql("SELECT * FROM cells WHERE ym BETWEEN 202201 AND 202203", n_bins)}
    ), graded AS (
        SELECT *, 1 + (
            SELECT count(*) FROM edges WHERE edges.feature = cells.feature AND edge < round(cells.value, 9)
        )::INT AS grade
        FROM cells
    ), rates AS (
        SELECT yr, feature, CASE WHEN feature = '{raw_graded}' THEN trunc(value)::INT ELSE grade END AS grade,
               count(*) AS n_rows, sum(is_closed)::BIGINT AS n_closed, n_closed / n_rows AS closure_rate
        FROM graded WHERE ym % 100 <= 3 GROUP BY 1, 2, 3
    ), ends AS (
        SELECT yr, feature, count(*)::INT AS n_grades,
               arg_min(closure_rate, grade) AS first_rate, arg_max(closure_rate, grade) AS last_rate
        FROM rates GROUP BY ALL
    ), points AS (
        SELECT yr, feature, grade, ({n_bins} // n_grades * row_number() OVER (
            PARTITION BY yr, feature ORDER BY CASE WHEN first_rate < last_rate THEN -grade ELSE grade END
        ))::INT AS points
        FROM rates JOIN ends USING (yr, feature)
    ), earned AS (
        SELECT row_id, coalesce(sum(points), 0)::INT AS final_score,
               {each("max(grade) FILTER (feature = '{0}') AS {0}_grade", features)},
               {each("coalesce(max(points) FILTER (feature = '{0}'), 0) AS {0}_points", features)}
        FROM graded LEFT JOIN points USING (yr, feature, grade) WHERE scorable GROUP BY row_id
    ), scores AS (
        SELECT * FROM eligible JOIN earned USING (row_id)
    )"""


SCORECARD_STEPS = _build_scorecard_ctes(SCORING_FEATURES, 10, "site_count")
_GRADE = "1 + (SELECT count(*) FROM edges WHERE feature = '{0}' AND edge < round({0}, 9))::INT"
_POINTS = "coalesce((SELECT points FROM points WHERE yr = 2024 AND feature = '{0}' AND grade = {0}_grade), 0)"

FIT_BASE_EDGES = f"WITH {SCORECARD_STEPS} SELECT feature, edge_no, edge FROM edges"

QUANTILE_EDGES = _build_edges_sql(
    f"""SELECT ym // 100 AS yr, feature, value
    FROM feature_panel UNPIVOT (value FOR feature IN ({each("{0}", MODEL_FEATURES)})) WHERE isfinite(value)""",
    10,
)

GRADE_DISTRIBUTION = f"""
WITH {SCORECARD_STEPS}
SELECT ym, feature, grade, count(*) AS n_rows,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY ym, feature) AS pct
FROM graded GROUP BY ym, feature, grade
"""

CALIBRATION_SAMPLE = f"""
WITH {SCORECARD_STEPS}
SELECT yr, company_id, ym, {each("{0}_grade", SCORING_FEATURES)}, is_closed
FROM (
    SELECT * REPLACE (trunc(site_count)::INT AS site_count_grade)
    FROM (SELECT *, {each(_GRADE + " AS {0}_grade", SCORING_FEATURES)} FROM eligible WHERE ym % 100 <= 3)
)
"""

GRADE_EVENT_RATE = f"WITH {SCORECARD_STEPS} SELECT * FROM rates"

GRADE_POINTS = f"WITH {SCORECARD_STEPS} SELECT * FROM points"

SCORECARD_CHECK = f"""
WITH {SCORECARD_STEPS}, unseen AS (
    SELECT yr, feature, count(*) AS n FROM graded ANTI JOIN rates USING (yr, feature, grade)
    WHERE scorable GROUP BY ALL
)
SELECT ends.*,
       CASE sign(first_rate - last_rate) WHEN 1 THEN 'rising' WHEN -1 THEN 'falling' ELSE 'tie' END AS direction,
       coalesce(n, 0) AS unseen_rows, first_rate != last_rate AND n IS NULL AS passes
FROM ends LEFT JOIN unseen USING (yr, feature)
"""

SCORE_YEAR = f"""
WITH {SCORECARD_STEPS}
SELECT company_id, ym, industry, credit_grade, credit_class, is_closed,
       {each("{0}_grade", SCORING_FEATURES)}, final_score
FROM scores
"""

SCORE_BREAKDOWN = f"""
WITH {SCORECARD_STEPS} SELECT company_id, ym, {each("{0}_points", SCORING_FEATURES)}, final_score FROM scores
"""

SCORE_CUSTOM_FEATURES = f"""
WITH {_build_scorecard_ctes(MODEL_FEATURES, 9, "")} SELECT company_id, ym, final_score FROM scores
"""

SCORE_WITH_SAVED_SCORECARD = f"""
WITH {SCORECARD_STEPS}, rebuilt AS (
    SELECT *, {each(_GRADE + " AS {0}_grade", SCORING_FEATURES)} FROM ({INGEST_REBUILT_PANEL})
    WHERE origin = 'rebuilt' AND ym // 100 = 2024 AND y_1 IS DISTINCT FROM 9
      AND company_id IS NOT NULL AND credit_grade IS NOT NULL AND credit_class IS NOT NULL
      AND {each("isfinite({0})", SCORING_FEATURES, " AND ")}
)
SELECT company_id, ym, coalesce(industry, '-') AS industry, {each(_POINTS, SCORING_FEATURES, " + ")} AS final_score
FROM rebuilt
"""

SCORE_BAND_DISTRIBUTION = f"""
WITH {SCORECARD_STEPS}, banded AS (
    SELECT yr, CASE WHEN final_score <= 30 THEN 'low' WHEN final_score <= 60 THEN 'mid' ELSE 'high' END AS band,
           is_closed, count(*) AS n_rows
    FROM scores GROUP BY ALL
)
SELECT *, (sum(n_rows) OVER (PARTITION BY yr, band))::BIGINT AS group_rows, 100 * n_rows / group_rows AS pct
FROM banded
"""

CLASSIFICATION_METRICS = f"""
WITH {SCORECARD_STEPS}, outcomes AS (
    SELECT DISTINCT yr, final_score AS cutoff,
           (sum(is_closed) OVER flagged)::BIGINT AS tp,
           (sum(1 - is_closed) OVER flagged)::BIGINT AS fp,
           (sum(is_closed) OVER (PARTITION BY yr))::BIGINT - tp AS fn,
           (sum(1 - is_closed) OVER (PARTITION BY yr))::BIGINT - fp AS tn
    FROM scores WINDOW flagged AS (PARTITION BY yr ORDER BY final_score RANGE UNBOUNDED PRECEDING)
)
SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(tp / nullif(tp + fp, 0), 0) AS prec,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM outcomes
"""

ROC_AUC = f"""
WITH {SCORECARD_STEPS}, predictors AS (
    SELECT yr, feature AS predictor, value, is_closed FROM cells WHERE scorable
    UNION ALL SELECT yr, 'final_score', final_score, is_closed FROM scores
), ranked AS (
    SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 AS mean_rank
    FROM predictors WINDOW ascending AS (PARTITION BY yr, predictor ORDER BY value)
)
SELECT yr, predictor, sum(is_closed)::BIGINT AS n_closed, sum(1 - is_closed)::BIGINT AS n_open,
       coalesce(
           (sum(mean_rank) FILTER (is_closed = 0) - n_open * (n_open + 1) / 2) / nullif(n_closed * n_open, 0), 0
       ) AS auc
FROM ranked GROUP BY yr, predictor
"""
