"""Test feature engineering, imputation and new-release scoring against pandas."""

import math

import numpy as np
import pandas as pd
import pytest

from tabforge.queries import assembly_sql, cleaning, features
from tabforge.queries.domain import FEATURES, MEASUREMENTS

RATIO = "excess_readmission_ratio"


def frequency_encode(column: pd.Series, fit_values: pd.Series) -> pd.Series:
    return column.map(fit_values.value_counts()).fillna(0)


def get_clinical_rows(data, year=2024) -> pd.DataFrame:
    rows = data.sql(assembly_sql.CLINICAL_ROWS.replace("2024/", f"{year}/")).to_pandas()
    return rows.set_index("row_id").sort_index().drop(columns="facility_key")


def assert_feature_matrix(
    cells: pd.DataFrame, expected: pd.DataFrame, train_fraction: float
) -> None:
    matrix = cells.pivot(index="row_id", columns="column_name", values="cell_value")
    pd.testing.assert_frame_equal(
        matrix, expected, check_like=True, check_names=False, atol=1e-7
    )
    split_counts = (
        cells[["row_id", "split_name"]].drop_duplicates().split_name.value_counts()
    )
    n_test = math.ceil((1 - train_fraction) * len(expected))
    assert split_counts.to_dict() == {"train": len(expected) - n_test, "test": n_test}


def get_gene_batches(data):
    """Yield each batch without its mostly null measurements, plus the retained measurement names."""
    for _, batch in (
        data.table("gene_expression").set_index("row_id").groupby("source_file")
    ):
        retained_columns = [
            name for name in MEASUREMENTS if batch[name].isna().mean() <= 0.5
        ]
        yield batch[
            ["gene_id", "tissue", *retained_columns, "expression_level"]
        ], retained_columns


def test_split_has_exact_size_and_is_balanced_across_sources(data):
    labelled = data.table("gene_expression").dropna(subset="expression_level")
    split = data.frame(features.train_test_split, "row_id")
    assert split.index.tolist() == labelled.row_id.tolist()
    is_test = split.split_name == "test"
    assert (
        set(split.n_test) == {is_test.sum()} == {math.ceil((1 - 0.8) * len(labelled))}
    )
    for _, flags in is_test.groupby(split.source_file):
        assert abs(flags.mean() - 0.2) < 4 * math.sqrt(0.2 * 0.8 / len(flags))
