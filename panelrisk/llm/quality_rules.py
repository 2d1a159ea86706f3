"""Rule-based filtering: fixed thresholds, then robust multivariate outlier detection per language and source.

Only built-in SQL functions are used, so no Python runs on the executors.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from panelrisk.llm.execution import stored
from panelrisk.llm.robust import (
    chi_square_quantile,
    fit_robust_estimates,
    with_mahalanobis_distance,
)
from panelrisk.session import apply_tuning_defaults

REPEAT_WINDOW = 8
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

# Maps each statistic, transformed to be roughly normal, to a scale floor below which differences are just noise.
_OUTLIER_FEATURE_FLOORS = {
    "ln(n_words)": 0.75,
    "ln(word_chars / n_words)": 0.06,
    "sqrt(n_symbols / word_chars)": 0.03,
    "sqrt(n_capitals / word_chars)": 0.04,
    "sqrt(n_dup_lines / n_lines)": 0.15,
    "sqrt(n_repeat_words / n_words)": 0.15,
}
_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"
_OWN_GROUP = "to_json(array(lang, source))"
_LANGUAGE_GROUP = "to_json(array(lang))"


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source`` and the :data:`STATISTICS` of each full text, without a shuffle.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts the words in
    windows of :data:`REPEAT_WINDOW` words that occur more than once in the text, including the first occurrence.
    """
    keys = ["doc_id", "lang", "source"]
    width = REPEAT_WINDOW
    # Index each word directly: inside a lambda, slice would copy the whole array for every window.
    window_words = ", ".join(f"words[i + {offset}]" for offset in range(width))
    windows_expr = f"transform(sequence(0, size(words) - {width}), i -> concat_ws(' ', {window_words}))"
    is_duplicate = (
        "(one, i) -> one.words IN (get(sorted, i - 1).words, get(sorted, i + 1).words)"
    )
    newly_covered = (
        f"transform(starts, (start, i) -> least({width}, start - get(starts, i - 1)))"
    )
    return (
        docs.selectExpr(
            "bigint(doc_id)",
            "string(lang)",
            "string(source)",
            "coalesce(string(text), '') AS text",
        )
        .selectExpr(
            "*",
            f"regexp_extract_all(text, r'{_NON_WHITESPACE_PATTERN}+', 0) AS words",
            rf"filter(split(text, '\n'), line -> line RLIKE r'{_NON_WHITESPACE_PATTERN}') AS lines",
        )
        .selectExpr(
            "*", f"if(size(words) < {width}, array(), {windows_expr}) AS windows"
        )
        .selectExpr(
            "*",
            "if(size(array_distinct(windows)) = size(windows), array(), "
            "sort_array(transform(windows, (one, i) -> named_struct('words', one, 'start', i)))) AS sorted",
        )
        .selectExpr("*", f"sort_array(filter(sorted, {is_duplicate}).start) AS starts")
        .selectExpr(
            *keys,
            "bigint(size(words)) AS n_words",
            "bigint(length(concat_ws('', words))) AS word_chars",
            "bigint(regexp_count(text, '[#*$%&|<>]')) AS n_symbols",
            "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
            f"aggregate({newly_covered}, 0L, (total, n) -> total + n) AS n_repeat_words",
            "bigint(size(lines)) AS n_lines",
            r"bigint(regexp_count(text, r'\p{Lu}')) AS n_capitals",
        )
    )


def apply_quality_rules(
    docs: DataFrame,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    tail_prob: float = 1e-5,
    min_group_size: int = 30,
) -> DataFrame:
    """Return :func:`compute_text_statistics` plus ``base_failed``, the squared robust ``distance`` and ``kept``.

    A text fails the base rules if it is too short or too repetitive. The rest are grouped by language and source,
    and rejected as outliers if their tail probability under a normal distribution is below ``tail_prob``.
    A source with fewer than ``min_group_size`` such texts falls back to its language group. If that is also too
    small, its texts are kept with a null distance.

    Null text has no words and fails. A null language or source is treated as a regular value. Every row is counted
    and returned, even if its id is null or duplicated, and identical rows get the same result. Other columns are
    ignored.
    """
    apply_tuning_defaults(docs.sparkSession)
    fail_expr = f"n_words < {max(min_words, 1):d} OR 100 * n_repeat_words > {max_repeat_percent:d} * n_words"
    stats_df = stored(compute_text_statistics(docs)).selectExpr(
        "*",
        f"{fail_expr} AS base_failed",
        f"if(base_failed, NULL, array({', '.join(_OUTLIER_FEATURE_FLOORS)})) AS point",
    )
    explode_groups_expr = f"explode(array({_OWN_GROUP}, {_LANGUAGE_GROUP})) AS group"
    points = stats_df.filter("NOT base_failed").selectExpr(explode_groups_expr, "point")
    estimates = fit_robust_estimates(points, list(_OUTLIER_FEATURE_FLOORS.values()))
    estimates = estimates._replace(
        rows=estimates.rows.filter(col("n_rows") >= min_group_size)
    )

    grouped_df = (
        estimates._replace(rows=estimates.rows.selectExpr("group", "true AS is_large"))
        .attach(stats_df.withColumn("group", expr(_OWN_GROUP)), ["group"], "left")
        .withColumn("group", expr(f"if(is_large, group, {_LANGUAGE_GROUP})"))
    )
    is_outlier = col("distance") > chi_square_quantile(
        1 - tail_prob, len(_OUTLIER_FEATURE_FLOORS)
    )
    passes_rules = ~col("base_failed") & ~coalesce(is_outlier, lit(False))
    return with_mahalanobis_distance(
        grouped_df, estimates, len(_OUTLIER_FEATURE_FLOORS)
    ).select(
        "doc_id",
        "lang",
        "source",
        *STATISTICS,
        "base_failed",
        "distance",
        passes_rules.alias("kept"),
    )
