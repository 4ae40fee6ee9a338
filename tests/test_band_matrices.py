from itertools import product

import numpy as np
import pandas as pd

from carepanel.columns import PANEL_KEY, RATE
from carepanel.functions.bands import CITY_SIZE_BANDS, RATE_BANDS
from carepanel.operators.correlation import correlate_with_categories
from carepanel.plans import profiles
from carepanel.plans.features_sql import PANEL_BUCKETS_SQL, ROLLING_RATE_MEANS_SQL
from carepanel.plans.panel_sql import PANEL_SQL
from carepanel.session import create_local_dataframe
from tests.support import FLOAT_TOLERANCES, assert_rows, fetch_sql_dataframe

MEASURES = [
    RATE,
    "growth_pct",
    "time_index",
    "lag1",
    "rolling3",
    "rolling6",
    "rolling12",
    "rolling24",
]


def dense_correlation_matrix(
    pdf: pd.DataFrame, measure_cols: list[str], category_col: str, labels
) -> list[tuple]:
    """One-hot encode the category column and compute the reference correlation matrix with pandas."""
    encoded_pdf = (
        pdf[measure_cols]
        .assign(**{f"bucket_{label}": pdf[category_col] == label for label in labels})
        .astype(float)
    )
    pearson = encoded_pdf.corr()
    non_null = encoded_pdf.notna().astype(int)
    pair_counts = non_null.T @ non_null
    return [
        (
            category_col,
            a,
            b,
            int(pair_counts.at[a, b]),
            None if np.isnan(pearson.at[a, b]) else float(pearson.at[a, b]),
        )
        for a, b in product(encoded_pdf.columns, repeat=2)
    ]


def test_correlation_matrices_match_dense_one_hot_reference(spark, data_dir):
    growth_pdf = fetch_sql_dataframe(
        f"SELECT {', '.join(PANEL_KEY)}, growth_pct FROM ({PANEL_SQL})", data_dir
    )
    pdf = (
        fetch_sql_dataframe(ROLLING_RATE_MEANS_SQL, data_dir)
        .merge(fetch_sql_dataframe(PANEL_BUCKETS_SQL, data_dir))
        .merge(growth_pdf)
    )
    pdf = pdf.query(f"20000 <= populacao < 200000 and 0 < {RATE} < 0.5")
    expected = dense_correlation_matrix(
        pdf, MEASURES, "pop_bucket", CITY_SIZE_BANDS.labels
    )
    expected += dense_correlation_matrix(
        pdf, MEASURES, "prof_bucket", RATE_BANDS.labels
    )
    assert len(pdf) and len(expected) == 22**2 + 59**2
    assert_rows(
        profiles.mid_city_band_correlations(spark, data_dir),
        expected,
        **FLOAT_TOLERANCES,
    )


def test_handles_null_unknown_unused_and_constant_labels_and_empty_input(spark):
    edge_case_rows = [
        (1.0, "a", "a"),
        (2.0, "b", "a"),
        (None, "b", "a"),
        (4.0, None, "a"),
        (3.0, "other", "a"),
    ]
    categories = {"mixed": "abc", "single": "ab"}
    for rows in (edge_case_rows, []):
        pdf = pd.DataFrame(rows, columns=["x", *categories])
        expected = [
            cell
            for name, labels in categories.items()
            for cell in dense_correlation_matrix(pdf, ["x"], name, labels)
        ]
        df = create_local_dataframe(
            spark, rows, "x double, mixed string, single string"
        )
        assert_rows(
            correlate_with_categories(df, ["x"], categories, "bucket_"), expected
        )
