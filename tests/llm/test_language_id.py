import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from hearthline.llm.language_id import (
    SpectrumFeatures,
    fit_language_model,
    identify_languages,
    filter_identified_languages,
    presence_kernels,
)
from hearthline.llm.queries import document_languages
from tests.llm.support import (
    SYLLABLES,
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_rows


@pytest.fixture(scope="module")
def model(spark):
    labelled = [
        (seed, generate_text(seed, 40, lang), lang)
        for lang in SYLLABLES
        for seed in range(60)
    ]
    duplicates = [(seed, generate_text(0, 40), "aa") for seed in range(500)]
    edge_cases = [
        (None, generate_text(1, 9), "aa"),
        (1, None, "zz"),
        (2, "123", "zz"),
        (3, generate_text(3, 9), None),
    ]
    return fit_language_model(
        create_documents_df(spark, labelled + duplicates + edge_cases),
        max_rows=120,
        landmarks=60,
    )


def test_kernel_counts_shared_ngrams_of_all_lengths():
    def get_ngrams(text):
        padded = f" {text.lower()} "
        return {
            padded[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(padded) - n + 1)
        }

    texts = "Banana bread", "bandana", "ÉTÉ été", "a"
    features = SpectrumFeatures(longest=3, bits=20).presence(texts).astype(int)
    assert (features @ features.T).tolist() == [
        [len(get_ngrams(a) & get_ngrams(b)) for b in texts] for a in texts
    ]
    bits = np.packbits(features, axis=1)
    counts = features.sum(axis=1)
    assert presence_kernels(bits, bits) == pytest.approx(
        features @ features.T / np.sqrt(np.outer(counts, counts))
    )


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    labels = dict(zip(docs["doc_id"], docs["lang"]))
    predictions = collect_rows(document_languages(spark, sample_dir))
    assert sorted(row["doc_id"] for row in predictions) == sorted(labels)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in predictions
    )
    assert all(0 <= row["score"] <= 1 for row in predictions)
    assert (
        np.mean(
            [
                row["lang_pred"] == labels[row["doc_id"]]
                for row in predictions
                if row["held_out"]
            ]
        )
        >= 0.98
    )


def test_handles_edge_case_rows(spark, model):
    long_numeric_prefix_text = "1 " * 300_000 + generate_text(99, 30, "cc")
    rows = [
        (0, None),
        (1, ""),
        (2, " 12 #?"),
        (3, long_numeric_prefix_text),
        *[(None, generate_text(77, 5, "bb"), "aa")] * 2,
    ]
    predictions = collect_rows(
        identify_languages(
            with_conflicting_columns(create_documents_df(spark, rows)), model
        ).orderBy("doc_id")
    )
    assert model.languages == ("aa", "bb", "cc")
    assert [row["lang_pred"] for row in predictions] == [
        "bb",
        "bb",
        "und",
        "und",
        "und",
        "cc",
    ]
    assert [row["score"] > 0 for row in predictions] == [
        True,
        True,
        False,
        False,
        False,
        True,
    ]
    assert {row["found"] for row in predictions} == {"mine"}


def test_filter_keeps_known_languages_without_shuffle(spark, model):
    unknown_lang_text = "αυτό το κείμενο είναι γραμμένο σε άγνωστη γλώσσα"
    docs = create_documents_df(
        spark,
        [
            (0, generate_text(70, 30)),
            (1, generate_text(71, 8, "cc")),
            (2, None),
            (3, "42"),
            (4, unknown_lang_text),
        ],
    )
    filtered_df = filter_identified_languages(
        with_conflicting_columns(docs.checkpoint()), model
    )
    assert "Exchange" not in get_physical_plan(filtered_df)
    rows = collect_rows(filtered_df)
    assert sorted(row["doc_id"] for row in rows) == [0, 1]
    assert_conflicting_columns_preserved(rows)


def test_empty_model_predicts_undetermined_and_drops_only_unreadable_texts(spark):
    empty_df = create_documents_df(spark, [])
    docs = create_documents_df(spark, [(0, "word"), (1, None)])
    model = fit_language_model(empty_df)
    assert collect_rows(identify_languages(empty_df, model)) == []
    assert {
        (row["lang_pred"], row["score"])
        for row in collect_rows(identify_languages(docs, model))
    } == {("und", 0)}
    assert [
        row["doc_id"] for row in collect_rows(filter_identified_languages(docs, model))
    ] == [0]
