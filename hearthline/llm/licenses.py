"""License detection using an exact set-containment join with PPJoin filters (Xiao, Wang, Lin and Yu, WWW 2008).

Texts are split into word blocks with 50% overlap, so any span as long as the longest template fits within one
block. A block matches a template if it contains enough of the template's distinct words, in any order.
Words are ranked by ascending corpus frequency; a block and a template can only match if their prefixes in that
order share a word. Only these candidate pairs are joined, filtered by length and position, and verified.
Matching runs entirely in the JVM. Texts are read once and filtered to the notice vocabulary, and only those
containing a word from a template prefix are split into blocks.
"""

import re
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.functions.text import ascii_lower, null_to_empty
from hearthline.llm.documents import document_key
from hearthline.llm.license_notices import PHRASES, TEMPLATES
from hearthline.operators.rows import with_computed_columns
from hearthline.sources.folders import materialize

Notices = Sequence[tuple[str, str]]

_WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def _tokenise_notice(notice: str) -> list[str]:
    words = [
        word.decode()
        for word in re.findall(rb"[0-9a-z\x80-\xFF]+", notice.encode().lower())
    ]
    if not words:
        raise ValueError(f"The notice {notice!r} has no words.")
    return words


def _extract_vocabulary_words(docs: DataFrame, notices: Notices) -> DataFrame:
    """Materialize each text's word count (``n_words``) and its in-vocabulary words with positions (``known``).

    Words outside the notice vocabulary cannot match a phrase or contribute to an overlap.
    """
    vocabulary = sorted(
        {word for _, notice_text in notices for word in _tokenise_notice(notice_text)}
    )

    def match_vocabulary(word: Column, position: Column) -> Column:
        # For ASCII words, ``lower`` is equivalent to ``ascii_lower`` and much faster.
        lowered = F.when(F.length(word) == F.octet_length(word), F.lower(word))
        if not all(map(str.isascii, vocabulary)):
            lowered = lowered.otherwise(ascii_lower(word))
        return F.when(
            lowered.isin(vocabulary),
            F.struct(position.cast("long").alias("at"), lowered.alias("word")),
        )

    keyed = docs.select("doc_id", document_key().alias("key"), "text")
    texts = with_computed_columns(
        keyed,
        words=F.regexp_extract_all(
            null_to_empty(F.col("text")), F.lit(_WORD_PATTERN), 0
        ),
    )
    known_words = F.array_compact(F.transform("words", match_vocabulary)).alias("known")
    return materialize(
        texts.select(
            "doc_id", "key", F.size("words").cast("long").alias("n_words"), known_words
        )
    )


def _sort_vocabulary_by_frequency(texts: DataFrame, vocabulary: set[str]) -> list[str]:
    """Sort the template vocabulary by ascending corpus frequency."""
    frequencies = dict(
        texts.select(F.inline("known")).groupBy("word").count().collect()
    )
    return sorted(vocabulary, key=lambda word: (frequencies.get(word, 0), word))


def _build_ranked_blocks(
    texts: DataFrame, sorted_words: Sequence[str], stride: int
) -> DataFrame:
    """Return each block's ``start_word`` and sorted word ``ranks``. Blocks are two strides long."""
    ranks = texts.sparkSession.range(1).select(
        F.posexplode(F.lit(list(sorted_words))).alias("rank", "word")
    )
    ranked = texts.select("doc_id", "key", F.inline("known")).join(
        F.broadcast(ranks), "word"
    )
    start = F.floor(F.col("at") / stride) * stride
    block_words = ranked.withColumn(
        "start_word", F.explode(F.array(start - stride, start))
    ).where("start_word >= 0")
    return block_words.groupBy("doc_id", "key", "start_word").agg(
        F.sort_array(F.collect_set("rank")).alias("ranks")
    )


def _build_prefix_index(
    spark: SparkSession, templates: Sequence[tuple[str, list[int], int]]
) -> DataFrame:
    """Return one row per ``rank`` in each template's prefix, with its position in ``template_place``."""
    names = "template", "label", "template_ranks", "needed"
    rows = [
        F.struct(*(F.lit(v).alias(k) for k, v in zip(names, (i, *row))))
        for i, row in enumerate(templates)
    ]
    prefix = F.slice(
        "template_ranks", 1, F.size("template_ranks") - F.col("needed") + 1
    )
    table = spark.range(1).select(F.inline(F.array(*rows)))
    return table.select("*", F.posexplode(prefix).alias("template_place", "rank"))


def _match_templates(texts: DataFrame, templates: Notices, percent: int) -> DataFrame:
    if not templates or not 0 < percent <= 100:
        raise ValueError(
            "Give at least one template, and a containment of 1 to 100 percent."
        )
    template_words = [_tokenise_notice(notice_text) for _, notice_text in templates]
    sorted_words = _sort_vocabulary_by_frequency(
        texts, {word for words in template_words for word in words}
    )
    rank_by_word = {word: rank for rank, word in enumerate(sorted_words)}
    rank_sets = [
        sorted({rank_by_word[word] for word in words}) for words in template_words
    ]
    min_overlaps = [-(-percent * len(ranks) // 100) for ranks in rank_sets]
    index = _build_prefix_index(
        texts.sparkSession,
        list(zip((label for label, _ in templates), rank_sets, min_overlaps)),
    )

    prefix_words = {
        sorted_words[rank]
        for ranks, min_overlap in zip(rank_sets, min_overlaps)
        for rank in ranks[: len(ranks) - min_overlap + 1]
    }
    candidate_texts = texts.where(
        F.arrays_overlap("known.word", F.lit(sorted(prefix_words)))
    )
    blocks = _build_ranked_blocks(
        candidate_texts, sorted_words, stride=max(map(len, template_words))
    ).where(F.size("ranks") >= min(min_overlaps))
    block_prefix = F.slice(
        "ranks", 1, F.greatest(F.size("ranks") - min(min_overlaps) + 1, F.lit(0))
    )
    pairs = blocks.select("*", F.posexplode(block_prefix).alias("place", "rank")).join(
        F.broadcast(index), "rank"
    )

    is_long_enough = F.size("ranks") >= F.col("needed")
    # Positional filter: from the first shared word on, both sides need enough words to reach the minimum overlap.
    max_overlap = F.least(
        F.size("ranks") - F.col("place"),
        F.size("template_ranks") - F.col("template_place"),
    )
    candidates = pairs.where(is_long_enough & (max_overlap >= F.col("needed")))
    overlap = F.size(F.array_intersect("ranks", "template_ranks"))
    containment = (overlap / F.size("template_ranks")).alias("containment")
    verified = candidates.where(overlap >= F.col("needed"))
    return verified.select(
        "doc_id", "key", "start_word", "template", "label", containment
    ).distinct()


def find_matching_blocks(
    docs: DataFrame, templates: Notices = TEMPLATES, percent: int = 85
) -> DataFrame:
    """Find all text blocks that contain at least ``percent`` percent of a template's distinct words.

    Returns ``doc_id``, the block's ``start_word``, the ``template`` index, its ``label`` and the
    ``containment``. Templates are (label, text) pairs. Duplicate rows are reported once.
    """
    return _match_templates(
        _extract_vocabulary_words(docs, templates), templates, percent
    ).drop("key")


def _phrase_positions(label: str, phrase: str) -> Column:
    """Return the label and start position of each occurrence of the phrase in the ``known`` column."""
    phrase_words = _tokenise_notice(phrase)

    def match_phrase_at(first: Column, index: Column) -> Column:
        span = F.slice("known", index + 1, len(phrase_words))
        is_match = (span["word"] == F.lit(phrase_words)) & (
            F.array_max(span["at"]) - first["at"] == len(phrase_words) - 1
        )
        return F.when(
            is_match, F.struct(F.lit(label).alias("label"), first["at"].alias("at"))
        )

    has_all_words = reduce(
        and_, (F.array_contains("known.word", word) for word in phrase_words)
    )
    return F.when(
        has_all_words, F.array_compact(F.transform("known", match_phrase_at))
    ).otherwise(F.array())


def scan_licenses(
    docs: DataFrame,
    templates: Notices = TEMPLATES,
    phrases: Notices = PHRASES,
    percent: int = 85,
) -> DataFrame:
    """Return one row per input row with its ``doc_id``, ``n_words`` and detected licenses.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. ``n_base`` counts exact
    phrase matches, ``first_word`` and ``last_word`` are the zero-based start positions of the first and last match,
    and ``base_labels`` lists the matched labels. ``labels`` adds those from ``find_matching_blocks``; both are sorted
    and comma-separated. ``score`` is the highest containment, or 1 for a phrase match. Texts with no match, including
    null texts, get null positions, empty labels and a score of 0.
    """
    texts = _extract_vocabulary_words(docs, [*templates, *phrases])
    empty_positions = F.array().cast("array<struct<label: string, at: long>>")
    positions = F.concat(
        empty_positions, *(_phrase_positions(*phrase) for phrase in phrases)
    ).alias("places")
    template_matches = _match_templates(texts, templates, percent).groupBy("key")
    template_matches = template_matches.agg(
        F.collect_set("label").alias("matched"),
        F.max("containment").alias("containment"),
    )
    phrase_matches = texts.select("doc_id", "key", "n_words", positions)

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return phrase_matches.join(template_matches, "key", "left").select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.at").alias("first_word"),
        F.array_max("places.at").alias("last_word"),
        format_labels(F.col("places.label")).alias("base_labels"),
        format_labels(F.concat("places.label", F.coalesce("matched", F.array()))).alias(
            "labels"
        ),
        F.when(F.size("places") > 0, 1.0)
        .otherwise(F.coalesce("containment", F.lit(0.0)))
        .alias("score"),
    )
