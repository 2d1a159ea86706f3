"""Builders for test tables. All data is synthetic."""

import math
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from panelrisk.runtime import create_local_df

TABLES = (
    "feature_panel",
    "feature_panel_rebuilt",
    "company_registry",
    "workplace_master",
    "workplace_master_rebuilt",
)

# Synthetic, deliberately corrupted values.
_EDGE_CASE_VALUES = {
    "company_id": [None, "", " ", "０１２", "가나다0"],
    "industry": [None, "", "-", "é"],
    "credit_grade": [None, ""],
    "credit_class": [None, "", "\U0001f600", "￮"],
    "company_name": [None, "", "'; -- \n" * 5000],
    "site_count": [None, 0.0, 2.5, -1.5],
    "flux_net": [math.nan, math.inf, -0.0],
    "amt_mom": [-math.inf, None],
    "staff_flux_net": [math.nan, math.inf],
    "headcount": [None, 2**31, -(2**31)],
    "hires": [32767, 32768],
    "exits": [-32768, -32769],
}
_EDGE_CASE_STATUSES = {
    pa.int32(): [None, 7, 9, -1],
    pa.string(): [" +7.00 ", "7.", "1\n", "\t0", "", "1e0", "-1"],
}


def write_edge_case_tables(source: Path, target: Path) -> None:
    """Copy the sample tables, adding edge-case values, out-of-range years, and conflicting and exact duplicates."""
    rng = np.random.default_rng(7)
    for name in TABLES:
        table = pq.read_table(source / f"{name}.parquet")
        rows = table.to_pylist()
        edge_cases = {
            column: values
            for column, values in _EDGE_CASE_VALUES.items()
            if column in table.schema.names
        }
        edge_cases |= {
            field.name: _EDGE_CASE_STATUSES[field.type]
            for field in table.schema
            if field.name in ("y_1", "y_5")
        }
        edge_cases["ym"] = [202102, 202112, 202507]
        mutated_rows = [
            {**rows[i], column: value}
            for column, values in edge_cases.items()
            for value in values
            for i in rng.integers(len(rows), size=15)
        ]
        duplicates = [
            rows[i] for i in (len(rows) // 30, len(rows) * 5 // 6) for _ in range(150)
        ]
        augmented = pa.Table.from_pylist(rows + mutated_rows + duplicates, table.schema)
        pq.write_table(
            augmented.take(rng.permutation(len(augmented))), target / f"{name}.parquet"
        )


FEATURES = ("signal", "echo", "noise", "flat")


def make_labelled_rows(spark: SparkSession, n_rows: int, seed: int) -> DataFrame:
    """Build a dataset where ``signal`` drives the label, ``echo`` is a noisy copy, and the rest are uninformative.

    The last ten rows are duplicates of the first.
    """
    rng = np.random.default_rng(seed)
    signal, jitter, noise, label_noise = rng.normal(size=(4, n_rows - 10))
    rows = [
        (f"{i // 3:010d}", 202201 + i % 3, f"I{i % 30}", "abc"[i % 7 % 3])
        + (
            signal[i],
            signal[i] + 0.5 * jitter[i],
            round(noise[i]),
            0.1,
            int(signal[i] + label_noise[i] / 2 > 1),
        )
        for i in range(n_rows - 10)
    ]
    feature_ddl = ", ".join(f"{name} double" for name in FEATURES)
    schema = f"company_id string, ym int, industry string, credit_class string, {feature_ddl}, is_closed int"
    return create_local_df(spark, rows + rows[:1] * 10, schema).coalesce(2)
