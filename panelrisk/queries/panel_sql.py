"""SQL equivalents of the queries in :mod:`panelrisk.queries.panel`, plus shared SQL fragments."""

from collections.abc import Iterable

from panelrisk.schema import MODEL_FEATURES, SCORING_FEATURES, STATUS_COLUMNS


def each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Format ``template`` with each name as ``{0}`` and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


NUMBER_PATTERN = r"[+-]?[0-9]+(\.[0-9]+)?"
_FEATURES = each("CASE WHEN NOT isnan({0}) THEN {0} END AS {0}", MODEL_FEATURES)
_RECODED = "CASE WHEN {0} IN (7, 8) THEN 0 ELSE {0} END AS {0}"
_LABEL = f"({each('CASE WHEN {0} NOT IN (7, 8) THEN {0} ELSE 0 END', STATUS_COLUMNS, ' + ')} > 0)::INT"
_ALL_STATUSES = (*STATUS_COLUMNS, "y_x")

SCAN_YEARLY_PANEL = f"""
SELECT ym // 100 AS yr, company_id, ym, industry, credit_grade, credit_class,
       {each("{0}", STATUS_COLUMNS)}, {_FEATURES}
FROM feature_panel WHERE ym // 100 IN (2022, 2023, 2024)
"""

_READABLE = "regexp_full_match(coalesce({0}, ''), ' *(" + NUMBER_PATTERN + ")? *')"

INGEST_REBUILT_PANEL = f"""
WITH stacked AS (
    SELECT 'rebuilt' AS origin, * REPLACE ({each("try_cast({0} AS DOUBLE) AS {0}", _ALL_STATUSES)})
    FROM feature_panel_rebuilt WHERE {each(_READABLE, _ALL_STATUSES, " AND ")}
    UNION ALL BY NAME
    SELECT 'original' AS origin, * FROM feature_panel
    WHERE ym // 100 NOT IN (SELECT ym // 100 FROM feature_panel_rebuilt)
)
SELECT origin, company_id, ym, industry, credit_grade, credit_class,
       {each(_RECODED, _ALL_STATUSES)}, {_FEATURES}, {_LABEL} AS is_closed
FROM stacked
"""

CLOSURE_LABEL = f"""
SELECT company_id, ym, {each(_RECODED, STATUS_COLUMNS)}, {_LABEL} AS is_closed FROM feature_panel
"""

SCORING_DATASET = f"""
SELECT company_id, ym, coalesce(industry, '-') AS industry, credit_grade, credit_class,
       {each(_RECODED, STATUS_COLUMNS)}, {_FEATURES}, {_LABEL} AS is_closed
FROM feature_panel WHERE credit_class IS NOT NULL AND y_1 IS DISTINCT FROM 9
"""

ELIGIBILITY_FUNNEL = f"""
WITH judged AS (
    SELECT ym, CASE
        WHEN y_1 = 9 THEN 'untraced'
        WHEN credit_class IS NULL THEN 'no_class'
        WHEN ({each("isfinite({0})", SCORING_FEATURES, " AND ")}) IS NOT TRUE THEN 'incomplete'
        WHEN company_id IS NULL THEN 'no_id'
        WHEN credit_grade IS NULL THEN 'no_grade'
        ELSE 'scorable' END AS reason
    FROM feature_panel
)
SELECT ym, count(*) AS n_rows,
       count(*) FILTER (reason = 'untraced') AS n_untraced,
       count(*) FILTER (reason = 'no_class') AS n_no_class,
       count(*) FILTER (reason = 'incomplete') AS n_incomplete,
       count(*) FILTER (reason = 'no_id') AS n_no_id,
       count(*) FILTER (reason = 'no_grade') AS n_no_grade,
       count(*) FILTER (reason = 'scorable') AS n_scorable,
       count(*) FILTER (reason IN ('no_id', 'no_grade', 'scorable') AND ym % 100 <= 3) AS n_calibration
FROM judged GROUP BY ym
"""

MODEL_DATASET = f"""
SELECT company_id, ym, coalesce(industry, '-') AS industry, credit_class, {_FEATURES}, {_LABEL} AS is_closed
FROM feature_panel WHERE y_1 IS DISTINCT FROM 9
"""

TIME_SPLIT = f"""
SELECT CASE WHEN ym <= 202203 THEN 'train' ELSE 'test' END AS split, company_id, ym,
       make_date(ym // 100, ym % 100, 1) AS month_start, * EXCLUDE (company_id, ym)
FROM ({MODEL_DATASET})
WHERE ym // 100 = 2022 AND company_id IS NOT NULL AND credit_class IS NOT NULL
  AND {each("isfinite({0})", MODEL_FEATURES, " AND ")}
"""

SPLIT_PROFILE = f"""
SELECT split, min(ym) AS first_ym, max(ym) AS last_ym, count(*) AS n_rows, sum(is_closed)::BIGINT AS n_closed
FROM ({TIME_SPLIT}) GROUP BY split
"""

SORT_PANEL = """
SELECT row_number() OVER (ORDER BY company_id NULLS LAST, ym) - 1 AS row_no, company_id, ym FROM feature_panel
"""

GROUP_DISTRIBUTION = f"""
SELECT credit_class, is_closed, count(*) AS n_rows,
       (sum(count(*)) OVER (PARTITION BY credit_class))::BIGINT AS group_rows,
       100 * n_rows / group_rows AS pct
FROM ({MODEL_DATASET}) WHERE credit_class IS NOT NULL GROUP BY credit_class, is_closed
"""


def _arctan_change_sql(prev_alias: str, column: str) -> str:
    curr = f"own.{column}"
    prev = f"{prev_alias}.{column}"
    return f"CASE WHEN {prev} = 0 THEN sign({curr}) * pi() / 2 ELSE atan(({curr} - {prev}) / abs({prev})) END"


BUILD_FEATURE_PANEL = f"""
WITH sites AS (
    SELECT company_id, ym, count(DISTINCT workplace_idx)::DOUBLE AS n FROM workplace_master_rebuilt GROUP BY ALL
), levels AS (
    SELECT company_id, ym, n, coalesce(min(nullif(industry, '')), '-') AS industry, max(headcount)::DOUBLE AS staff,
           {each("max({0}) / n AS mean_{0}", ("headcount", "hires", "exits", "amount"))},
           (max(hires) - max(exits)) / n AS flux_net, (max(hires) + max(exits))::DOUBLE AS flux_vol,
           max(amount) / nullif(max(headcount), 0) AS amt_rate
    FROM company_registry JOIN sites USING (company_id, ym) WHERE company_id != '' GROUP BY company_id, ym, n
)
SELECT own.company_id, own.ym, own.industry, {_arctan_change_sql("last_year", "mean_exits")} AS exits_yoy, own.n AS site_count,
       {_arctan_change_sql("last_year", "n")} AS site_count_yoy, {_arctan_change_sql("last_year", "mean_hires")} AS hires_yoy,
       own.flux_net, own.flux_vol, {_arctan_change_sql("last_month", "mean_headcount")} AS headcount_mom, own.amt_rate,
       own.staff / nullif(avg(own.staff) OVER (PARTITION BY own.ym, own.industry), 0) AS rel_size,
       {_arctan_change_sql("last_month", "mean_amount")} AS amt_mom, {_arctan_change_sql("last_month", "flux_net")} AS flux_net_mom
FROM levels AS own
LEFT JOIN levels AS last_year ON last_year.company_id = own.company_id AND last_year.ym = own.ym - 100
LEFT JOIN levels AS last_month
       ON last_month.company_id = own.company_id AND last_month.ym = own.ym - if(own.ym % 100 = 1, 89, 1)
"""
