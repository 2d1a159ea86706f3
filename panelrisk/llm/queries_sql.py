"""The deduplication queries of :mod:`panelrisk.llm.queries` in plain SQL."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_CASE = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def _duplicate_window_ctes(symbols: str) -> str:
    """Build CTEs ending in ``judged``, which flags each symbol covered by a window seen in an earlier document."""
    return f"""
    texts AS (
        SELECT doc_id, {symbols} AS symbols FROM documents
    ), placed AS (
        SELECT doc_id, unnest(symbols) AS symbol, generate_subscripts(symbols, 1) AS place, len(symbols) AS n FROM texts
    ), windows AS (
        SELECT *, CASE WHEN place + 49 <= n THEN string_agg(symbol, ' ') OVER ahead END AS content FROM placed
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    ), copies AS (
        SELECT *, content IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY content) AS is_copy FROM windows
    ), judged AS (
        SELECT *, bool_or(is_copy) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone FROM copies
    )"""


REPEATED_BYTES = f"""
WITH {_duplicate_window_ctes("regexp_extract_all(hex(encode(coalesce(text, ''))), '..')")}, runs AS (
    SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM judged
)
SELECT doc_id, count(symbol) AS n_bytes, count(*) FILTER (gone) AS n_removed, count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(symbol, '' ORDER BY place) FILTER (NOT gone), ''))) AS kept_sha256
FROM documents LEFT JOIN runs USING (doc_id) GROUP BY doc_id
"""

REPEATED_PASSAGES = f"""
WITH {_duplicate_window_ctes(_WORDS.format("text"))}
SELECT doc_id, count(symbol) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(symbol, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, last + 1)]) AS shingle
    FROM (SELECT doc_id, {_WORDS.format(_LOWER_CASE)} AS words, greatest(len(words) - 3, 1) AS last FROM documents)
    WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS partner FROM sized AS a JOIN sized AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))
), reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION SELECT partner, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
       min(origin) AS component_id
FROM reached GROUP BY doc_id
"""
