"""Tests for held-out accuracy, label leakage and persistence of the trained models."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearthline.operators import valuation
from hearthline.operators.effects import fit_effects, with_prediction
from hearthline.operators.folds import assign_fold
from hearthline.operators.learned_extractor import (
    extract_attributes,
    fit_extractor,
    extract_page_pieces,
)
from hearthline.operators.segments import with_segment
from hearthline.plans import attributes, learning
from hearthline.plans.inputs import read_detail_pages, read_listing_facts
from hearthline.schemas import ATTRIBUTES
from tests.brute_force import crawl, pages, topic
from tests.brute_force.common import price
from tests.odd_rows import START_TIME, make_detail_page, response
from tests.support import load_tables, collect_rows, settings, write_tables

JOBS = [
    learning.price_estimates,
    learning.tax_band_imputation,
    learning.price_cut_risk,
    learning.market_segments,
    attributes.attributes_by_trained_extractor,
]


def test_effects_match_out_of_fold_dense_ridge_regression(spark):
    rng = np.random.default_rng(3)
    a, b, fold = rng.integers(0, [[6], [3], [5]], (3, 200))
    label = a * 0.5 - b + rng.integers(-100, 100, 200) / 100
    rows = zip(range(200), a.tolist(), b.tolist(), fold.tolist(), label.tolist())
    df = spark.createDataFrame(
        list(rows), "id int, a int, b int, fold int, label double"
    )
    features = {"a": F.col("a"), "b": F.col("b")}
    effects = fit_effects(df, features, F.col("label"), shrinkage=2)
    predictions = (
        with_prediction(df, features, effects, "guess")
        .orderBy("id")
        .toArrow()["guess"]
        .to_numpy()
    )
    design_matrix = np.hstack([np.eye(6)[a], np.eye(3)[b]])
    for held_out in range(5):
        x_train = design_matrix[fold != held_out]
        y_train = label[fold != held_out]
        weights = np.linalg.solve(
            x_train.T @ x_train + 2 * np.eye(9), x_train.T @ (y_train - y_train.mean())
        )
        assert predictions[fold == held_out] == pytest.approx(
            design_matrix[fold == held_out] @ weights + y_train.mean(), abs=1e-6
        )


def test_price_estimates_beat_median_baseline(spark, sample_dir, odd_dir, tmp_path):
    listings = (
        learning.price_estimates(spark, sample_dir, str(tmp_path)).toArrow().to_pandas()
    )
    assert len(listings) == len(load_tables(sample_dir)["stored_listings"])
    median_log_error = np.log(listings.estimate_gbp / listings.price_gbp).abs().median()
    assert (
        median_log_error
        <= 0.4 * np.log(listings.price_gbp.median() / listings.price_gbp).abs().median()
    )
    model_df = spark.read.parquet(f"{tmp_path}/models/value")
    unseen_predictions_df = valuation.with_price_estimate(
        read_listing_facts(spark, odd_dir, *valuation.VALUATION_INPUT_COLUMNS), model_df
    )
    assert all(
        1e4 < row["estimate_gbp"] < 1e7 for row in collect_rows(unseen_predictions_df)
    )


def test_tax_band_predictions_beat_majority_class_baseline(
    spark, sample_dir, odd_dir, tmp_path
):
    listings = collect_rows(
        learning.tax_band_imputation(spark, sample_dir, str(tmp_path)).dropna(
            subset="tax_band"
        )
    )
    band_errors = np.array(
        [
            abs(ord(listing["predicted_band"]) - ord(listing["tax_band"]))
            for listing in listings
        ]
    )
    assert (band_errors == 0).mean() >= max(
        Counter(listing["tax_band"] for listing in listings).values()
    ) / len(listings) + 0.25
    assert (band_errors <= 1).mean() >= 0.95
    model_df = spark.read.parquet(f"{tmp_path}/models/tax_band")
    unseen_predictions_df = valuation.with_predicted_band(
        read_listing_facts(spark, odd_dir, *valuation.TAX_BAND_INPUT_COLUMNS), model_df
    )
    assert {
        row["predicted_band"] for row in collect_rows(unseen_predictions_df)
    } <= set("ABCDEFGH")


def test_price_cut_risk_ranks_reduced_listings_higher_and_is_calibrated(
    spark, large_sample_dir, tmp_path
):
    predictions = (
        learning.price_cut_risk(spark, large_sample_dir, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    num_positive = predictions.was_cut.sum()
    num_negative = (~predictions.was_cut).sum()
    assert (
        predictions.risk.rank()[predictions.was_cut].sum()
        - num_positive * (num_positive + 1) / 2
    ) / (num_positive * num_negative) >= 0.65
    assert predictions.risk.mean() == pytest.approx(
        predictions.was_cut.mean(), abs=0.02
    )

    # The saved model has no date features, so it can score listings from any later period.
    feature_rows = [(90, 100, 10), (130, 100, 10), (130, 100, 0)]
    unseen_df = spark.createDataFrame(
        feature_rows, "price_gbp long, estimate_gbp long, weeks_watched long"
    )
    scored_df = valuation.with_price_cut_risk(
        unseen_df, spark.read.parquet(f"{tmp_path}/models/cut_risk")
    )
    underpriced_risk, overpriced_risk, new_listing_risk = (
        {row[:3]: row.risk for row in scored_df.collect()}[features]
        for features in feature_rows
    )
    assert overpriced_risk > max(underpriced_risk, new_listing_risk)


def test_every_priced_link_gets_label_and_risk_score(spark, data_dir):
    expected = {}
    for link, history in topic.get_priced_histories(load_tables(data_dir)).items():
        first_price, *later_prices = map(price, history)
        expected[link] = first_price, any(
            first_price / 2 <= amount < first_price for amount in later_prices
        )
    predictions = collect_rows(learning.price_cut_risk(spark, data_dir))
    assert sorted(
        (row["link"], (row["first_gbp"], row["was_cut"])) for row in predictions
    ) == sorted(expected.items())
    assert all(0 <= row["risk"] <= 1 for row in predictions)


def test_every_edge_case_listing_gets_price_estimate_and_tax_band(spark, odd_dir):
    listing_count = len(load_tables(odd_dir)["stored_listings"])
    assert (
        sum(
            0 < row["estimate_gbp"] < 1e12
            for row in collect_rows(learning.price_estimates(spark, odd_dir))
        )
        == listing_count
    )
    assert (
        learning.tax_band_imputation(spark, odd_dir)
        .where("predicted_band RLIKE '^[A-H]$'")
        .count()
        == listing_count
    )


def test_segments_are_compact_converged_and_ordered_by_price(
    spark, sample_dir, tmp_path
):
    listings = (
        learning.market_segments(spark, sample_dir, str(tmp_path)).toArrow().to_pandas()
    )
    points = np.column_stack(
        [np.log(listings.price_gbp), listings.beds, listings.baths]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[listings.segment == segment].mean(axis=0) for segment in range(1, 9)]
    )
    assert (np.diff(centroids[:, 0]) > 0).all()
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) + 1
        == listings.segment
    ).mean() >= 0.99
    assert ((points - centroids[listings.segment - 1]) ** 2).sum() <= 0.25 * (
        points**2
    ).sum()
    listing_df = spark.createDataFrame(listings[["price_gbp", "beds", "baths"]].head(1))
    assert (
        with_segment(listing_df, spark.read.parquet(f"{tmp_path}/models/segments"))
        .first()
        .segment
        == listings.segment[0]
    )


def test_identical_listings_form_single_segment(spark, tmp_path):
    listings = [
        {"link": link, "price": "£100,000", "bedrooms": "2", "bathrooms": "1"}
        for link in "abc"
    ]
    segments_df = learning.market_segments(
        spark, write_tables(tmp_path, stored_listings=listings)
    )
    assert [row["segment"] for row in collect_rows(segments_df)] == [1, 1, 1]


def test_extractor_reproduces_most_labels(spark, sample_dir):
    tables = load_tables(sample_dir)
    labels = {
        row["detail_id"]: row
        for row in crawl.model_attributes(tables)
        if row["outcome"] == "ok"
    }
    predictions = collect_rows(
        attributes.attributes_by_trained_extractor(spark, sample_dir)
    )
    ids_with_block = [
        page["detail_id"] for page in tables["detail_pages"] if pages.block(page)
    ]
    assert {row["detail_id"]: row["labelled"] for row in predictions} == {
        detail_id: detail_id in labels for detail_id in ids_with_block
    }
    label_prediction_pairs = [
        (labels[row["detail_id"]][name], row[name])
        for row in predictions
        if row["labelled"]
        for name in ATTRIBUTES
    ]
    assert (
        np.mean(
            [
                label == prediction
                for label, prediction in label_prediction_pairs
                if label
            ]
        )
        >= 0.9
    )
    assert (
        np.mean(
            [
                label == prediction
                for label, prediction in label_prediction_pairs
                if label == ""
            ]
        )
        >= 0.9
    )


def test_extractor_learns_layout_not_covered_by_rules(spark, tmp_path):
    def make_page(detail_id):
        facts_html = f"<h4>{detail_id} €</h4><i>{detail_id % 7} Zimmer</i><i>Besitz: Art {detail_id}</i>"
        block = f'<div class="_14bi3x331">{facts_html}</div>'
        return dict(
            detail_id=detail_id,
            run_id=1,
            url=str(detail_id),
            fetched_at=START_TIME,
            html=make_detail_page(block=block),
        )

    def make_labels(detail_id):
        populated_labels = {
            "price": f"{detail_id} €",
            "bedrooms": str(detail_id % 7),
            "tenure": f"Art {detail_id}",
        }
        return dict.fromkeys(ATTRIBUTES, "") | populated_labels

    replies = [
        dict(
            detail_id=n,
            attempt=1,
            sent_at=START_TIME,
            http_status=200,
            body=response(make_labels(n)),
        )
        for n in range(30)
    ]
    train_dir = write_tables(
        tmp_path / "old",
        detail_pages=list(map(make_page, range(30))),
        model_replies=replies,
    )
    attributes.attributes_by_trained_extractor(spark, train_dir, str(tmp_path))
    unseen_df = read_detail_pages(
        spark, write_tables(tmp_path / "new", detail_pages=[make_page(999)])
    )
    predictions_df = extract_attributes(
        extract_page_pieces(unseen_df),
        spark.read.parquet(f"{tmp_path}/models/extractor"),
    )
    assert collect_rows(predictions_df) == [
        {"detail_id": 999, "url": "999"} | make_labels(999)
    ]


@pytest.mark.parametrize(
    ("job", "change", "output"),
    [
        (learning.price_estimates, {"price": "£9,000,000"}, "estimate_gbp"),
        (learning.tax_band_imputation, {"council_tax_band": "A"}, "predicted_band"),
    ],
)
def test_listing_label_does_not_leak_into_its_prediction(
    spark, odd_dir, tmp_path, job, change, output
):
    first_listing, *other_listings = load_tables(odd_dir)["stored_listings"]
    modified_dir = write_tables(
        tmp_path, stored_listings=[first_listing | change, *other_listings]
    )
    before, after = (
        job(spark, data_dir).where(F.col("link") == first_listing["link"]).first()
        for data_dir in (odd_dir, modified_dir)
    )
    assert before != after
    assert before[output] == after[output]


@pytest.mark.parametrize("job", JOBS)
def test_model_is_independent_of_row_order_and_partitioning(
    spark, odd_dir, tmp_path, job
):
    reversed_dir = write_tables(
        tmp_path, **{name: rows[::-1] for name, rows in load_tables(odd_dir).items()}
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        actual = job(spark, reversed_dir).collect()
    assert Counter(actual) == Counter(job(spark, odd_dir).collect())


@pytest.mark.parametrize("job", JOBS)
def test_empty_training_data_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_extractor_learns_rare_label_among_many_frequent_addresses(spark):
    def make_piece(text, tag):
        return F.struct(text.alias("text"), F.lit(tag).alias("tag"))

    address = F.translate(
        (F.col("id") % 1_200).cast("string"), "0123456789", "abcdefghij"
    )
    rent = F.when(F.col("id") % 3_001 == 0, F.concat(F.lit("£"), "id")).otherwise("")
    rent_piece = F.when(
        rent != "", make_piece(F.concat(F.lit("Ground rent: "), rent), "li")
    )
    labels = dict.fromkeys(ATTRIBUTES, F.lit("")) | {
        "address": address,
        "ground_rent": rent,
    }
    pieces = F.array_compact(F.array(make_piece(address, "address"), rent_piece))
    examples_df = spark.range(24_000).withColumns(
        {"pieces": pieces, "fold": assign_fold("id"), **labels}
    )
    blocks_df = examples_df.select(F.col("id").alias("detail_id"), "pieces", "fold")
    extractor_df = fit_extractor(examples_df).checkpoint()
    predictions_df = extract_attributes(blocks_df, extractor_df).checkpoint()
    rents = dict(
        predictions_df.where("ground_rent <> ''")
        .select("detail_id", "ground_rent")
        .collect()
    )
    assert rents == {
        detail_id: f"£{detail_id}" for detail_id in range(0, 24_000, 3_001)
    }
    assert (
        predictions_df.select("detail_id", "address")
        .exceptAll(examples_df.select("id", "address"))
        .isEmpty()
    )
    assert extractor_df.select("cue").distinct().count() == 2
