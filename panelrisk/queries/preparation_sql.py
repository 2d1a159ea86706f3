"""SQL equivalents of the queries in :mod:`panelrisk.queries.preparation` that do not use random sampling."""

from itertools import combinations

from panelrisk.queries.panel_sql import MODEL_DATASET, TIME_SPLIT, each
from panelrisk.schema import LABEL, MODEL_FEATURES

_FEATURES = each("{0}", MODEL_FEATURES)
TRAIN_STEPS = (
    f"usable AS ({TIME_SPLIT}), train AS (SELECT * FROM usable WHERE split = 'train')"
)
DISTANCE = f"sqrt({each('(a.{0} - b.{0}) * (a.{0} - b.{0})', MODEL_FEATURES, ' + ')})"

_FILLED = """CASE WHEN isfinite({0}) THEN {0}
    ELSE (SELECT avg({0}) FROM base WHERE ym <= 202203 AND isfinite({0})) END AS {0}"""

IMPUTE_SIMPLE = f"""
WITH base AS (SELECT * FROM ({MODEL_DATASET}) WHERE ym // 100 = 2022), commonest AS (
    SELECT credit_class FROM base WHERE ym <= 202203 AND credit_class IS NOT NULL
    GROUP BY credit_class ORDER BY count(*) DESC, credit_class LIMIT 1
)
SELECT CASE WHEN ym <= 202203 THEN 'train' ELSE 'test' END AS split, company_id, ym,
       coalesce(credit_class, (FROM commonest)) AS credit_class, {each(_FILLED, MODEL_FEATURES)},
       (credit_class IS NULL)::INT + {each("(isfinite({0}) IS NOT TRUE)::INT", MODEL_FEATURES, " + ")}
           AS n_missing
FROM base
"""

ENCODE_CATEGORIES = f"""
WITH {TRAIN_STEPS}, cells AS (
    SELECT * FROM usable UNPIVOT (category FOR column_name IN (industry, credit_class))
), levels AS (
    SELECT column_name, category, avg(is_closed) AS rate,
           (row_number() OVER (PARTITION BY column_name ORDER BY category))::INT AS position
    FROM cells WHERE split = 'train' GROUP BY column_name, category
), wide AS (
    SELECT column_name, avg(is_closed) AS overall FROM cells WHERE split = 'train'
    GROUP BY column_name HAVING count(DISTINCT category) > 25
)
SELECT split, company_id, ym, column_name, category,
       CASE WHEN overall IS NULL THEN 'one_hot' ELSE 'target' END AS scheme,
       CASE WHEN overall IS NULL THEN position END AS slot,
       CASE WHEN overall IS NULL THEN (position IS NOT NULL)::DOUBLE ELSE coalesce(rate, overall) END AS encoded
FROM cells LEFT JOIN levels USING (column_name, category) LEFT JOIN wide USING (column_name)
"""

_PAIR = """
SELECT '{0[0]}' AS column_a, '{0[1]}' AS column_b,
       CASE WHEN min({0[0]}) < max({0[0]}) AND min({0[1]}) < max({0[1]}) THEN corr({0[0]}, {0[1]}) END
           AS correlation,
       count(*) AS n_rows
FROM train"""

FEATURE_CORRELATIONS = f"""
WITH {TRAIN_STEPS} {" UNION ALL ".join(map(_PAIR.format, combinations([*MODEL_FEATURES, LABEL], 2)))}
"""

DROP_COLLINEAR = f"""
WITH strengths AS (
    SELECT column_a, column_b, coalesce(abs(correlation), 0) AS strength FROM ({FEATURE_CORRELATIONS})
), features AS (
    SELECT column_a AS feature, strength AS target_corr,
           list_position([{each("'{0}'", MODEL_FEATURES)}], column_a) AS position
    FROM strengths WHERE column_b = 'is_closed'
), members AS (
    SELECT unnest([column_a, column_b]) AS owner, unnest([column_b, column_a]) AS feature
    FROM strengths WHERE strength >= 0.75 AND column_b != 'is_closed'
    UNION ALL SELECT feature, feature FROM features
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY owner ORDER BY target_corr DESC, position) AS place
    FROM members JOIN features USING (feature)
)
SELECT feature, target_corr, count(*)::INT AS group_size, max(place) = 1 AS kept FROM placed GROUP BY ALL
"""

MINORITY_NEIGHBOURS = f"""
WITH {TRAIN_STEPS}, minority AS (
    SELECT row_number() OVER (ORDER BY company_id, ym, {_FEATURES}) AS row_no, * FROM train
    WHERE is_closed = (SELECT (2 * sum(is_closed) <= count(*))::INT FROM train)
)
SELECT a.row_no, a.company_id, a.ym,
       (row_number() OVER (PARTITION BY a.row_no ORDER BY {DISTANCE}, b.row_no))::INT AS place,
       b.row_no AS neighbour_no, {DISTANCE} AS distance
FROM minority a JOIN minority b ON a.row_no != b.row_no QUALIFY place <= 5
"""

STRATIFIED_FOLDS = f"""
WITH {TRAIN_STEPS}
SELECT company_id, ym, is_closed,
       (ntile(4) OVER (PARTITION BY is_closed ORDER BY company_id, ym, {_FEATURES}))::INT AS fold
FROM train
"""

PLAIN_FOLDS = f"""
WITH {TRAIN_STEPS}
SELECT company_id, ym, is_closed, (ntile(4) OVER (ORDER BY company_id, ym, is_closed, {_FEATURES}))::INT AS fold
FROM train
"""
