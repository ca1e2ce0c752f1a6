"""Helpers for building small test corpora."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ki ku ma mi mu na ni nu sa shi su ta to".split(),
    "bb": "sch ein ung ber lich keit ver pf ach ö ü zu".split(),
    "cc": "ра ло ми ны ст вер по ка жи щу".split(),
}

# Column names the operators use internally, which could collide with input columns.
CONFLICTING_COLUMNS = (
    "key Key_ row size hash count words word found rule score rank tokens vector cell bucket label line leaf pattern "
    "places target weight budget passes threshold rows stays part text_key source_key dropped item logit site host "
    "path n priority _salt _record"
).split()


def generate_text(seed, n_words, lang="aa"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def replace_random_words(text, seed, n_edits):
    """Replace ``n_edits`` randomly chosen words in the text with newly generated ones."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = "x" + generate_text(f"{seed}/{index}", 2).replace(" ", "")
    return " ".join(words)


def create_documents_df(spark, rows, partitions=3):
    """Create a DataFrame from ``(doc_id, text, lang, source)`` tuples; ``lang`` and ``source`` are optional."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(rows):
    assert rows and {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {
        "mine"
    }
