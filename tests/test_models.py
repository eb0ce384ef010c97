"""Tests for the ML models: accuracy on held-out contracts, data leakage and degenerate inputs."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from loadcast.models import load_shapes
from loadcast.models.load_shapes import (
    LOAD_SHAPE_CLUSTERS,
    SHARE_COLUMNS,
    cluster_load_shapes,
)
from loadcast.models.predictions import (
    DEFAULT_TRAINING_END,
    predict_annual_usage,
    predict_early_drop,
)
from loadcast.sources.warehouse import Warehouse
from tests.books import contract, profile
from tests.comparison import assert_same_rows, run_sql, values


def read_table_rows(folder: str | Path, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


@pytest.mark.parametrize(("scale", "least_area"), [("sf0.01", 0.55), ("sf0.1", 0.65)])
def test_early_drop_model_auc_beats_random_baseline(
    spark, data_folder, scale, least_area
):
    predictions = (
        predict_early_drop(spark, str(data_folder / scale)).toArrow().to_pandas()
    )
    assert predictions.drop_probability.between(0, 1).all()
    labelled = predictions.dropna()
    positive_ranks = labelled.drop_probability.rank()[labelled.dropped == 1]
    roc_auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        labelled.dropped == 0
    ).sum()
    assert roc_auc >= least_area


def test_held_out_labels_do_not_leak_into_early_drop_model(spark, awkward_books, books):
    relabelled_contracts = [
        (
            row | {"dropdate": row["startdate"]}
            if row["startdate"] and row["startdate"] >= DEFAULT_TRAINING_END
            else row
        )
        for row in read_table_rows(awkward_books, "contracts")
    ]
    folders = (awkward_books, books(contracts=relabelled_contracts))
    assert_same_rows(
        *(predict_early_drop(spark, folder).drop("dropped") for folder in folders)
    )


def test_early_drops_are_labelled_without_training_data(spark, books):
    annual_term = {"startdate": "2015-01-01 12:00", "enddate": "2016-01-01"}
    contracts = [
        contract(1, **annual_term, dropdate="2015-06-30 23:59"),
        contract(2, **annual_term, dropdate="2015-07-01"),
        contract(3, **annual_term, dropdate=None, campaign=None, rate_code=None),
        contract(4, startdate="2015-12-30 23:59", dropdate="2015-01-01"),
        contract(5, startdate="2015-12-31", dropdate="2016-01-05"),
        contract(6, startdate=None),
    ]
    result_df = predict_early_drop(spark, books(contracts=contracts))
    assert values(result_df, *result_df.columns) == [
        (1, 1, 0.5),
        (2, 0, 0.5),
        (3, 0, 0.5),
        (4, 1, 0.5),
        (5, None, 0.5),
    ]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_usage_model_beats_median_baseline(spark, data_folder, scale):
    predictions = (
        predict_annual_usage(spark, str(data_folder / scale)).toArrow().to_pandas()
    )
    assert np.isfinite(predictions.predicted_kwh).all()
    train, test = (
        predictions[predictions.split_name == name] for name in ("train", "test")
    )
    baseline_error = (test.actual_kwh - train.actual_kwh.median()).abs().median()
    assert (
        test.actual_kwh - test.predicted_kwh
    ).abs().median() <= 0.85 * baseline_error


def test_held_out_usage_does_not_leak_into_usage_model(spark, data_folder, books):
    folder = data_folder / "sf0.001"
    contracts = read_table_rows(folder, "contracts")
    test_ids = {row["row_id"] for row in contracts if row["acct_prod_id"] % 5 == 0}
    altered_usage = [
        row | {"kwh": 9e9} if row["row_id"] in test_ids else row
        for row in read_table_rows(folder, "usage_profile")
    ]
    folders = (str(folder), books(contracts=contracts, usage_profile=altered_usage))
    assert_same_rows(
        *(
            predict_annual_usage(spark, path).select("acct_prod_id", "predicted_kwh")
            for path in folders
        )
    )


def test_usage_label_requires_exactly_one_reading_per_month(spark, books):
    profiles = [
        *profile(1, range(14)),
        *profile(2, [1, *range(1, 13)]),
        *profile(3, [1, *range(1, 12)]),
        *profile(4, range(1, 12)),
        *profile(4, [12], kwh=None),
        *profile(-5, kwh=-1.0),
    ]
    folder = books(
        contracts=[contract(contract_id) for contract_id in (-5, 1, 2, 3, 4, 6)],
        usage_profile=profiles,
    )
    assert values(
        predict_annual_usage(spark, folder),
        "acct_prod_id",
        "split_name",
        "actual_kwh",
        "predicted_kwh",
    ) == [
        (-5, "test", -12, 12000),
        (1, "train", 12000, 12000),
        *((contract_id, "unlabelled", None, 12000) for contract_id in (2, 3, 4, 6)),
    ]


def test_usage_model_fits_negative_usage_from_net_exporters(spark, books):
    folder = books(
        contracts=[contract(1), contract(2)], usage_profile=profile(1, kwh=-10.0)
    )
    assert values(predict_annual_usage(spark, folder), "predicted_kwh") == [
        (-120,),
        (-120,),
    ]


def test_clustering_raises_when_not_converged(spark, sample_books, monkeypatch):
    monkeypatch.setattr(load_shapes, "MAX_STEPS", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        cluster_load_shapes(spark, sample_books)


@pytest.mark.parametrize("source", ["sample_books", "awkward_books"])
def test_clusters_fit_at_least_as_well_as_peak_season_baseline(
    spark, request, output, source
):
    folder = request.getfixturevalue(source)
    usage_totals = run_sql(
        folder, "SELECT row_id, mo, sum(kwh) AS kwh FROM usage_profile GROUP BY ALL"
    ).drop_null()
    monthly_kwh = usage_totals.to_pandas().pivot(
        index="row_id", columns="mo", values="kwh"
    )[list(range(1, 13))]
    monthly_kwh = monthly_kwh[
        (monthly_kwh >= 0).all(axis=1) & (monthly_kwh.sum(axis=1) > 0)
    ]
    shapes = monthly_kwh.div(monthly_kwh.sum(axis=1), axis=0)

    def compute_squared_distances(labels):
        return ((shapes - shapes.groupby(labels).transform("mean")) ** 2).sum(axis=1)

    assignments = (
        cluster_load_shapes(spark, folder, output)
        .toArrow()
        .to_pandas()
        .set_index("row_id")
        .sort_index()
    )
    assert list(assignments.index) == list(shapes.index)
    np.testing.assert_allclose(assignments.annual_kwh, monthly_kwh.sum(axis=1))
    np.testing.assert_allclose(
        assignments.sq_distance,
        compute_squared_distances(assignments.cluster_no),
        atol=1e-15,
    )
    assert (
        assignments.sq_distance.sum()
        <= compute_squared_distances(shapes.idxmax(axis=1) % 12 // 3).sum()
    )

    clusters = (
        Warehouse(spark, output)
        .read(LOAD_SHAPE_CLUSTERS)
        .toArrow()
        .to_pandas()
        .sort_values("cluster_no")
    )
    assert list(clusters.cluster_no) == [0, 1, 2, 3]
    assert list(clusters.n_contracts) == list(assignments.groupby("cluster_no").size())
    np.testing.assert_allclose(
        clusters[list(SHARE_COLUMNS)], shapes.groupby(assignments.cluster_no).mean()
    )


@pytest.mark.parametrize("n_shapes", [0, 1, 3, 4])
def test_distinct_shapes_with_same_peak_season_get_separate_clusters(
    spark, books, n_shapes
):
    meters = [
        row
        for shape in range(1, n_shapes + 1)
        for size in (1, 2, 4)
        for row in profile(10 * shape + size, kwh=3.0 * size)
        + profile(10 * shape + size, [7], kwh=1.0 * shape * size)
    ]
    actual = values(
        cluster_load_shapes(spark, books(usage_profile=meters)),
        "row_id",
        "cluster_no",
        "sq_distance",
    )
    assert len(actual) == 3 * n_shapes
    assert (
        len({(row_id // 10, cluster) for row_id, cluster, _ in actual})
        == len({row[1] for row in actual})
        == n_shapes
    )
    assert all(distance == 0 for *_, distance in actual)
