"""An exact similarity join on edit distance, based on Pass-Join (Li, Deng, Wang and Feng, VLDB 2011).

Each string is split into ``max_edits + 1`` segments, so any match must contain one segment unchanged near the
same position. Strings are compared only within the bucket of a shared segment. For skewed buckets, such as a
town name, the segment is removed and the remainder is split again until the buckets are small. No pair is
missed, and the number of comparisons stays proportional to the number of strings and true matches.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthline.operators.joins import join_salted, prepare_lookup
from hearthline.session import get_shuffle_partitions
from hearthline.sources.folders import materialize

MAX_TEXTS_PER_BUCKET = 64
LINKS_PER_CHUNK = 256


def _iter_segment_alignments(max_edits: int) -> Iterator[tuple[int, int, int]]:
    """Yield each feasible (length difference, unchanged segment index, shift caused by preceding edits)."""
    for length_diff in range(max_edits + 1):
        for segment in range(max_edits + 1):
            for shift in range(-segment, segment + 1):
                if abs(length_diff - shift) <= max_edits - segment:
                    yield length_diff, segment, shift


def _split_buckets(entries_df: DataFrame, max_edits: int) -> DataFrame:
    """Assign each entry to sub-buckets keyed by the segments of its ``rest`` column.

    Index entries (``own``) hold the string's own segments. The others are probe entries, which cover the
    segments of a shifted or shorter candidate.
    """
    alignments = F.array(
        *[
            F.struct(*map(F.lit, alignment))
            for alignment in _iter_segment_alignments(max_edits)
        ]
    )
    aligned_df = entries_df.select(
        "*", F.inline(alignments).alias("extra", "segment", "shift")
    )
    remainder = F.col("rest")
    segment = F.col("segment")
    shift = F.col("shift")
    length_diff = F.col("extra")
    length = F.length(remainder) - length_diff
    start, end = (
        (length * boundary / (max_edits + 1)).cast("int") + shift
        for boundary in (segment, segment + 1)
    )
    is_valid = (
        (length_diff == F.coalesce("longer_by", length_diff))
        & (length >= 0)
        & (start >= 0)
        & (end <= F.length(remainder))
    )
    return aligned_df.where(is_valid).select(
        "block",
        "text",
        F.xxhash64(
            "bucket", length, segment, remainder.substr(start + 1, end - start)
        ).alias("bucket"),
        F.concat(F.left(remainder, start), F.substr(remainder, end + 1)).alias("rest"),
        length_diff.alias("longer_by"),
        (F.col("own") & (length_diff == 0) & (shift == 0)).alias("own"),
    )


def find_similar_text_pairs(
    texts_df: DataFrame, max_edits: int, max_bucket_size: int = MAX_TEXTS_PER_BUCKET
) -> DataFrame:
    """Return unique pairs within a block at edit distance 1 to ``max_edits``.

    Input rows must be distinct on (``block``, ``text``).
    """
    initial_cols = {
        "bucket": F.xxhash64("block"),
        "rest": F.col("text"),
        "longer_by": F.lit(None),
        "own": F.lit(True),
    }
    entries_df = _split_buckets(texts_df.withColumns(initial_cols), max_edits)
    finalized_dfs = []
    while True:
        # Strings with at most max_edits characters remaining all match each other, so splitting them gains nothing.
        splittable_df = entries_df.where(F.col("own") & (F.length("rest") > max_edits))
        skewed_df = materialize(
            splittable_df.groupBy("bucket")
            .count()
            .where(F.col("count") > max_bucket_size)
        )
        if not (n_skewed := skewed_df.count()):
            break
        skewed_df = prepare_lookup(skewed_df, n_skewed)
        finalized_dfs.append(entries_df.join(skewed_df, "bucket", "left_anti"))
        entries_df = _split_buckets(
            materialize(entries_df.join(skewed_df, "bucket", "left_semi").distinct()),
            max_edits,
        )
    entries_df = reduce(DataFrame.unionByName, finalized_dfs, entries_df)
    index_df = entries_df.where("own").select(
        "bucket", "block", F.col("text").alias("text_a")
    )
    probe_df = entries_df.select(
        "bucket", "block", F.col("text").alias("text_b"), "longer_by"
    )
    candidates_df = index_df.join(probe_df, ["bucket", "block"]).where(
        (F.col("longer_by") > 0) | (F.col("text_a") < F.col("text_b"))
    )
    distances_df = candidates_df.select(
        "block",
        "text_a",
        "text_b",
        F.levenshtein("text_a", "text_b", max_edits).alias("edits"),
    )
    return distances_df.where(F.col("edits") > 0).distinct()


def build_chunk_pairs(texts_df: DataFrame, max_edits: int) -> DataFrame:
    """Return all (``chunk_a``, ``chunk_b``) pairs for similar or equal strings. Requires ``count`` and ``chunks``."""
    duplicates_df = texts_df.where(F.col("count") > 1).select(
        "block", "text", "text", F.lit(0)
    )
    matches_df = find_similar_text_pairs(
        texts_df.select("block", "text"), max_edits
    ).union(duplicates_df)
    for side in "ab":
        sizes_df = texts_df.select(
            "block",
            F.col("text").alias(f"text_{side}"),
            F.col("chunks").alias(f"chunks_{side}"),
        )
        matches_df = matches_df.join(sizes_df, ["block", f"text_{side}"])
    chunk_a, chunk_b = (
        F.explode(F.sequence(F.lit(0), F.col(f"chunks_{side}") - 1)) for side in "ab"
    )
    exploded_df = matches_df.withColumn("chunk_a", chunk_a)
    repartitioned_df = exploded_df.repartition(
        get_shuffle_partitions(texts_df.sparkSession), "block", "text_a", "chunk_a"
    )
    return repartitioned_df.withColumn("chunk_b", chunk_b).drop("chunks_a", "chunks_b")


def find_similar_link_pairs(listings_df: DataFrame, max_edits: int) -> DataFrame:
    """Return ``link`` pairs within a ``block`` whose ``text`` values are at most ``max_edits`` apart.

    Duplicate strings are compared once. Their links are grouped into chunks, and chunk ID pairs are repartitioned
    before the links are joined in, which spreads the pairs generated by a hot key across many tasks.
    """
    texts_df = materialize(listings_df.groupBy("block", "text").count())
    n_chunks = F.ceil(F.col("count") / LINKS_PER_CHUNK)
    with_counts_df = join_salted(
        listings_df, texts_df, ["block", "text"], size="count", row_id="link"
    )
    chunks_df = with_counts_df.groupBy(
        "block", "text", F.pmod(F.xxhash64("link"), n_chunks)
    ).agg(F.collect_list("link"))
    chunk_pairs_df = build_chunk_pairs(
        texts_df.withColumn("chunks", n_chunks), max_edits
    )
    for side in "ab":
        renamed_df = chunks_df.toDF(
            "block", f"text_{side}", f"chunk_{side}", f"links_{side}"
        )
        chunk_pairs_df = chunk_pairs_df.join(
            renamed_df, ["block", f"text_{side}", f"chunk_{side}"]
        )
    chunk_pairs_df = chunk_pairs_df.repartition(
        get_shuffle_partitions(listings_df.sparkSession),
        "text_a",
        "chunk_a",
        "text_b",
        "chunk_b",
    )
    link_pairs_df = chunk_pairs_df.withColumn("a", F.explode("links_a")).withColumn(
        "b", F.explode("links_b")
    )
    return link_pairs_df.where((F.col("edits") > 0) | (F.col("a") < F.col("b"))).select(
        F.least("a", "b").alias("link_a"),
        F.greatest("a", "b").alias("link_b"),
        "block",
        "edits",
    )
