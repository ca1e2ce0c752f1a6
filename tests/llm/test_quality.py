import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearthline.llm.quality import (
    fit_text_model,
    pool_evidence,
    score_quality,
    parse_host_and_path,
)
from hearthline.llm.queries import read_corpus
from hearthline.session import BROADCAST_ROWS, SLICE_ROWS
from tests.llm.support import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows, settings


def score_by_source(docs_df, model):
    return score_quality(docs_df, model, host=F.col("source"), path=F.col("lang"))


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_classifies_held_out_documents(spark, large_sample_dir):
    docs_df, labels_df = (
        read_corpus(spark, large_sample_dir, name) for name in ("documents", "labels")
    )
    model = fit_text_model(docs_df, labels_df.where("doc_id % 2 = 0"), max_rows=1_500)
    scored_df = score_by_source(docs_df, model).join(
        labels_df.where("doc_id % 2 = 1"), "doc_id"
    )
    keep_rate_by_label = dict(
        scored_df.groupBy("quality").agg(F.avg(F.col("keep").cast("int"))).collect()
    )
    assert keep_rate_by_label[1] >= 0.99 and keep_rate_by_label[0] <= 0.05


@pytest.fixture(scope="module")
def evidence(spark):
    """Build document logits for sites of widely varying quality. Negative keys mark neutral documents (logit 0)."""
    rng, rows = random.Random(0), []
    for host in range(40):
        host_rate = rng.betavariate(2, 2)
        for path in "abcd":
            path_rate = rng.betavariate(8 * host_rate, 8 - 8 * host_rate)
            rows += [
                (f"host{host}", path, 5.0 if rng.random() < path_rate else -5.0)
                for _ in range(30)
            ]
    rows += (
        [("spam", "a", -5.0)] * 200 + [("sparse", "a", -5.0)] + [(None, "a", -5.0)] * 50
    )
    rows += [("mixed", "wiki", 5.0), ("mixed", None, -5.0)] * 100 + [
        ("mixed", "wiki", None)
    ]
    neutral_doc_sites = [
        ("spam", "a"),
        ("spam", "new"),
        ("sparse", "a"),
        ("new", "a"),
        (None, "a"),
        ("mixed", "wiki"),
    ]
    keyed_rows = [
        (-1 - key, *site, 0.0)
        for key, site in enumerate([*neutral_doc_sites, ("mixed", None)])
    ]
    keyed_rows += [(key, *row) for key, row in enumerate(rows)]
    return spark.createDataFrame(
        keyed_rows, "key long, host string, path string, logit double"
    )


@pytest.fixture(scope="module")
def pooled(evidence):
    return collect_rows(pool_evidence(evidence, prior_logit=0.0))


def test_site_evidence_is_weighted_by_sample_size(pooled):
    global_mean = np.mean(
        [
            1 / (1 + math.exp(-row["logit"]))
            for row in pooled
            if row["logit"] is not None
        ]
    )
    scores = {
        (row["host"], row["path"]): row["score"] for row in pooled if row["key"] < 0
    }
    assert scores["new", "a"] == pytest.approx(global_mean) == scores[None, "a"]
    assert (
        max(scores["spam", "a"], scores["spam", "new"])
        < 0.05
        < 0.2
        < scores["sparse", "a"]
        < global_mean
    )
    assert scores["mixed", None] < 0.1 and scores["mixed", "wiki"] > 0.9


def test_score_combines_text_logit_with_path_prior(pooled):
    for row in pooled:
        odds = (
            0
            if row["logit"] is None
            else math.exp(row["logit"])
            * row["path_quality"]
            / (1 - row["path_quality"])
        )
        assert row["score"] == pytest.approx(odds / (1 + odds))


def test_salting_large_sites_preserves_results(spark, evidence, pooled):
    with settings(spark, {BROADCAST_ROWS.key: 0, SLICE_ROWS.key: 3}):
        assert_same_rows(collect_rows(pool_evidence(evidence, prior_logit=0.0)), pooled)


def test_handles_edge_case_documents_and_labels(spark):
    good_rows = [(doc_id, generate_text(doc_id, 80), None, "s") for doc_id in range(40)]
    spam_rows = [(doc_id, "BUY $$$ " * doc_id, None, "s") for doc_id in range(40, 80)]
    edge_case_rows = [
        (80, None),
        (81, " "),
        (82, generate_text(82, 100_000)),
        (None, generate_text(83, 80)),
        good_rows[0],
    ]
    labels = [(doc_id, int(doc_id < 40)) for doc_id in range(82)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 0),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, good_rows + spam_rows + edge_case_rows)
    )
    actual = collect_rows(
        score_by_source(
            docs_df,
            fit_text_model(
                docs_df, with_conflicting_columns(create_labels_df(spark, labels))
            ),
        )
    )
    assert len(actual) == 85 and all(0 <= row["score"] <= 1 for row in actual)
    assert {row["doc_id"] for row in actual if row["keep"]} - {82} == {*range(40), None}
    assert {row["score"] for row in actual if row["doc_id"] in (80, 81)} == {0}


def test_score_is_neutral_without_labels(spark):
    empty_df = create_documents_df(spark, [])
    model = fit_text_model(empty_df, create_labels_df(spark, []))
    assert collect_rows(score_by_source(empty_df, model)) == []
    assert [
        row["score"]
        for row in collect_rows(
            score_by_source(create_documents_df(spark, [(0, "word")]), model)
        )
    ] == [0.5]


def test_parses_host_and_first_directory_from_url(spark):
    urls = [
        "https://WWW.Example.org/en/1.html?x=/y/",
        "http://example.org/page",
        "not a url",
        None,
    ]
    sites_df = spark.createDataFrame([(url,) for url in urls], "url string").select(
        *parse_host_and_path(F.col("url"))
    )
    assert sites_df.collect() == [
        ("www.example.org", "en"),
        ("example.org", ""),
        (None, None),
        (None, None),
    ]
