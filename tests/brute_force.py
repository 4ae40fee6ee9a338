"""Brute-force reference implementations of logic that SQL cannot express. Intended for small inputs."""

import codecs
import csv
import io
import zipfile
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from carepanel.columns import PANEL_KEY, RATE
from carepanel.plans.features import RATE_FACTORS, RATE_FEATURES
from carepanel.plans.features_sql import PANEL_BUCKETS_SQL
from carepanel.plans.panel_sql import ORDINARY_CITIES_SQL
from carepanel.sources.tables import SNAPSHOTS
from tests.support import fetch_sql_dataframe

NULL_TOKENS = {"", "NA", "N/A", "NULL", "null", "NaN", "nan"}


class ArchiveMember(NamedTuple):
    yyyymm: str
    file_name: str
    name: str
    archive_id: int
    content: bytes


def get_effective_members(data_dir: str) -> list[ArchiveMember]:
    volumes = {}
    archives = pq.read_table(f"{data_dir}/landed_archives.parquet").to_pylist()
    for row in sorted(archives, key=lambda row: (row["landed_at"], row["archive_id"])):
        if zipfile.is_zipfile(io.BytesIO(row["content"])):
            archive, volume = zipfile.ZipFile(io.BytesIO(row["content"])), (
                row["yyyymm"],
                row["file_name"],
            )
            paths = [
                path for path in archive.namelist() if path.lower().endswith(".csv")
            ]
            volumes[volume] = [
                ArchiveMember(
                    *volume, p.split("/")[-1], row["archive_id"], archive.read(p)
                )
                for p in paths
            ]
    return [member for members in volumes.values() for member in members]


def decode(content: bytes) -> tuple[str, str]:
    if content.startswith(codecs.BOM_UTF8):
        return "utf-8-sig", content.decode("utf-8-sig", "replace")
    text = "".join(
        bytes([byte]).decode("cp1252", "ignore") or chr(byte) for byte in content
    )
    return (
        "cp1252" if any(0x80 <= byte <= 0x9F for byte in content) else "latin-1"
    ), text


def parse_source_files(
    data_dir: str,
) -> list[tuple[ArchiveMember, str, list[str], list[list[str]]]]:
    """Parse each snapshot CSV in the archives into a tuple of (member, snapshot name, header, records)."""
    files = []
    for member in get_effective_members(data_dir):
        for name, snapshot in SNAPSHOTS.items():
            if member.name[:-4] == snapshot.file_stem + member.yyyymm:
                text = io.StringIO(decode(member.content)[1], newline="")
                header, *records = filter(None, csv.reader(text, delimiter=";"))
                files.append((member, name, header, records))
    return files


def get_accepted_rows(data_dir: str, table: str) -> list[tuple]:
    rows = []
    for member, name, header, records in parse_source_files(data_dir):
        for record in records:
            if name == table and len(record) <= len(header):
                fields = {
                    column: value
                    for column, value in zip(header, record)
                    if value not in NULL_TOKENS
                }
                values = (
                    fields.get(column.upper()) for column in SNAPSHOTS[name].columns
                )
                rows.append((member.yyyymm, member.file_name, *values))
    return rows


def build_feature_rows(
    data_dir: str, condition: str, past_only: bool = False
) -> pd.DataFrame:
    """Compute features in pandas for ``ORDINARY_CITIES_SQL`` rows matching ``condition``, dropping incomplete rows."""
    join_key = ", ".join(PANEL_KEY)
    bucketed_sql = f"FROM ({ORDINARY_CITIES_SQL}) JOIN (SELECT {join_key}, pop_bucket FROM ({PANEL_BUCKETS_SQL})) USING ({join_key})"
    df = fetch_sql_dataframe(
        f"{bucketed_sql} WHERE {condition} ORDER BY month_start", data_dir
    )
    rates = df.groupby(list(PANEL_KEY[:2]))[RATE]
    rolling3 = sum(rates.shift(lag + past_only) for lag in range(3)) / 3
    df = df.assign(
        time_index=rates.cumcount() + 1, lag1=rates.shift(), rolling3=rolling3
    )
    return df.dropna(subset=[*RATE_FACTORS, *RATE_FEATURES])


def fit_least_squares(train_df: pd.DataFrame, target: str, features, factors):
    """Fit minimum-norm least squares with one-hot encoded factors and return a prediction function.

    Narrow design matrices are solved in exact rational arithmetic as ridge regression with a negligible penalty.
    Wide ones are solved with NumPy.
    """
    levels = [
        (factor, level) for factor in factors for level in train_df[factor].unique()
    ]

    def build_design_matrix(df: pd.DataFrame) -> np.ndarray:
        return np.column_stack(
            [
                df[list(features)].to_numpy(float),
                *(df[f] == level for f, level in levels),
            ]
        )

    x = build_design_matrix(train_df)
    y = train_df[target].to_numpy(float)
    if x.shape[1] > 16:
        coefficients = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=1e-14)[0]
    else:
        scale = 2**120
        scaled_ints = np.array(
            [[int(value * scale) for value in row] for row in np.column_stack([x, y])],
            dtype=object,
        )
        centred = len(x) * scaled_ints - scaled_ints.sum(axis=0)
        system = (centred.T @ centred)[:-1] * Fraction(1)
        for row in range(len(system)):
            system[row, row] += 1
        for row in range(len(system)):
            pivot = system[row] / system[row, row]
            system -= np.outer(system[:, row], pivot)
            system[row] = pivot
        coefficients = system[:, -1].astype(float)
    return (
        lambda df: y.mean() + (build_design_matrix(df) - x.mean(axis=0)) @ coefficients
    )


def compute_regression_metrics(actual, predicted) -> tuple[float, float, float]:
    """Return MAE, RMSE and R2."""
    actual, error = np.asarray(actual), np.asarray(predicted) - np.asarray(actual)
    r2 = (
        1 - (error**2).mean() / actual.var()
        if np.ptp(actual)
        else float(np.abs(error).max() < 1e-13)
    )
    return np.abs(error).mean(), np.sqrt((error**2).mean()), r2


def ridge(z: np.ndarray, y: np.ndarray, alpha: float):
    centred = z - z.mean(axis=0)
    coefficients = np.linalg.solve(
        centred.T @ centred + alpha * np.eye(z.shape[1]), centred.T @ y
    )
    return lambda rows: y.mean() + (rows - z.mean(axis=0)) @ coefficients


def leave_one_out_error(z: np.ndarray, y: np.ndarray, alpha: float) -> float:
    predictions = (
        ridge(np.delete(z, row, 0), np.delete(y, row), alpha)(z[row])
        for row in range(len(y))
    )
    return float(np.mean((np.fromiter(predictions, float) - y) ** 2))


def roc_auc(labels, scores) -> float:
    """Compute ROC AUC, where higher scores indicate the positive class."""
    labels = np.asarray(labels, bool)
    scores = np.asarray(scores)
    return float(
        (np.sign(np.subtract.outer(scores[labels], scores[~labels])).mean() + 1) / 2
    )


def predict_with_full_tree(x: np.ndarray, y: np.ndarray, point: np.ndarray) -> float:
    """Predict with a fully grown regression tree, evaluating every candidate split of every feature."""
    splits = []
    for feature, column in enumerate(x.T):
        values = np.unique(column)
        for threshold in (values[:-1] + values[1:]) / 2:
            left = column <= threshold
            splits.append(
                (
                    y[left].var() * left.sum() + y[~left].var() * (~left).sum(),
                    feature,
                    threshold,
                )
            )
    if not splits or not np.ptp(y):
        return y.mean()
    _, feature, threshold = min(splits)
    branch_mask = (x[:, feature] <= threshold) == (point[feature] <= threshold)
    return predict_with_full_tree(x[branch_mask], y[branch_mask], point)
