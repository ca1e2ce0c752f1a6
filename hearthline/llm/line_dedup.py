"""Boilerplate line removal using a log-template tree, based on Drain (He, Zhu, Zheng and Lyu, ICWS 2017).

Clearly variable tokens are masked. A fixed-depth tree then routes each line to a leaf by its token count and
leading tokens. Within a leaf, lines that match in enough positions share a template with wildcards in the other
positions. Drain processes a leaf's lines sequentially, which is order-dependent and puts a large leaf in a single
task. This implementation uses voting instead: a line keeps the tokens that most lines in its leaf have in the
same position. Small leaves are shuffled once, as text, and their votes are counted within a task. Large leaves use
an aggregation and a join over their tokens, so there is no limit on leaf or template size.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthline.llm.documents import document_key, unique_column_name
from hearthline.operators.joins import join_groups
from hearthline.operators.rows import with_computed_columns
from hearthline.session import SLICE_ROWS
from hearthline.sources.folders import materialize

WILDCARD = "<*>"

# Identifies a token as a number, date, identifier, e-mail address or URL.
_VARIABLE_TOKEN_PATTERN = r"[0-9@]|://"


class TemplateRules(NamedTuple):
    """Settings for grouping lines into templates and classifying templates as boilerplate.

    ``leading_tokens`` is the tree depth below the token count level. Lines of a template match in at least
    ``similarity_percent`` of their positions. Short lines can match by chance, so their template must appear in
    ``min_documents`` distinct texts to count as recurring. If it has a line with at least ``long_words`` unmasked
    tokens, ``long_documents`` texts are enough. Exact duplicate documents count once. With ``keep_first``, the text
    with the smallest id keeps its lines, so a widely duplicated passage is not removed from the corpus entirely.
    """

    leading_tokens: int = 2
    similarity_percent: int = 70
    min_documents: int = 10
    keep_first: bool = True
    long_words: int = 5
    long_documents: int = 2


def _mask_variable_tokens(line: Column) -> Column:
    """Normalize whitespace and replace variable tokens with wildcards.

    A line with only variable tokens, such as a row of numbers, has no usable template and is left unmasked.
    """
    normalized = F.trim(F.regexp_replace(line, r"\s+", " "))
    masked = F.regexp_replace(
        normalized, rf"(?<![^ ])[^ ]*?(?:{_VARIABLE_TOKEN_PATTERN})[^ ]*", WILDCARD
    )
    has_constant = F.trim(F.replace(masked, F.lit(WILDCARD))) != ""
    # Fast path: most lines need neither replacement, and this check is much cheaper than running them.
    is_plain = ~(
        line.contains("  ")
        | line.contains("://")
        | line.rlike(r"[\t\x0B\f\r0123456789@]")
    )
    return (
        F.when(is_plain, F.trim(line)).when(has_constant, masked).otherwise(normalized)
    )


def _recurrence_threshold(pattern: Column, rules: TemplateRules) -> Column:
    """Return the minimum number of distinct texts for this pattern to count as recurring."""
    unmasked = F.array_remove(F.split(pattern, " "), WILDCARD)
    # Without wildcards, the first few tokens are enough to determine whether a line is long.
    words = F.when(pattern.contains(WILDCARD), unmasked).otherwise(
        F.split(pattern, " ", rules.long_words)
    )
    is_long = F.size(words) >= rules.long_words
    return F.when(is_long, min(rules.long_documents, rules.min_documents)).otherwise(
        rules.min_documents
    )


def _masked_lines(docs: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return each non-blank line with its masked ``pattern``, ``pattern_key``, ``leaf`` and ``n_tokens``."""
    keyed = docs.select(
        "doc_id",
        "text",
        document_key().alias("key"),
        F.xxhash64("text").alias("text_key"),
    )
    lines = keyed.select(
        "doc_id",
        "key",
        "text_key",
        F.posexplode(F.split("text", "\n")).alias("line_number", "raw"),
    )
    lines = (
        with_computed_columns(lines, pattern=_mask_variable_tokens(F.col("raw")))
        .where("pattern <> ''")
        .drop("raw")
    )
    n_spaces = F.octet_length("pattern") - F.octet_length(
        F.replace("pattern", F.lit(" "))
    )
    leaf = F.xxhash64(n_spaces, F.substring_index("pattern", " ", rules.leading_tokens))
    return lines.withColumns(
        {"pattern_key": F.xxhash64("pattern"), "leaf": leaf, "n_tokens": n_spaces + 1}
    )


def _collect_position_votes() -> Column:
    """Collect the positions of a pattern's shared tokens into ``ballot``, sorted by descending ``votes``."""
    shared = F.when(F.col("votes") > 1, F.struct("votes", "position"))
    return F.sort_array(F.collect_list(shared), asc=False).alias("ballot")


def _explode_token_fields(patterns: DataFrame) -> DataFrame:
    """Explode patterns to one row per token, with ``field`` as the grouping key for counting votes."""
    tokens = patterns.select(
        "*", F.posexplode(F.split("pattern", " ")).alias("position", "token")
    )
    return tokens.withColumn("field", F.xxhash64("leaf", "position", "token")).drop(
        "token"
    )


def _count_votes_in_small_leaves(lines: DataFrame) -> DataFrame:
    """Compute each distinct pattern's ``ballot``. All grouping keys include the leaf, so tokens are not shuffled."""
    by_leaf = (
        lines.select("leaf", "pattern")
        .repartition("leaf")
        .withColumn("pattern_key", F.xxhash64("pattern"))
    )
    patterns = by_leaf.groupBy("pattern_key", "leaf", "pattern").agg(
        F.count("*").alias("lines")
    )
    # Keep the pattern text only on the first token's row to reduce the data sorted.
    is_first = F.col("position") == 0
    fields = _explode_token_fields(patterns).withColumn(
        "pattern", F.when(is_first, F.col("pattern"))
    )
    token_votes = fields.withColumn(
        "votes", F.count("*").over(Window.partitionBy("field", "leaf"))
    )
    by_pattern = token_votes.where(is_first | (F.col("votes") > 1)).groupBy(
        "pattern_key", "leaf", "lines"
    )
    return by_pattern.agg(F.max("pattern").alias("pattern"), _collect_position_votes())


def _count_votes_in_large_leaves(lines: DataFrame) -> DataFrame:
    """Compute the ``ballot`` of each distinct pattern with a shared token, distributing each leaf across all tasks."""
    patterns = materialize(
        lines.groupBy("pattern_key", "leaf", "pattern").agg(F.count("*").alias("lines"))
    )
    fields = _explode_token_fields(patterns).select("pattern_key", "position", "field")
    shared = fields.groupBy("field").agg(F.count("*").alias("votes")).where("votes > 1")
    token_votes = join_groups(fields, shared, ["field"], "votes", "pattern_key")
    return patterns.join(
        token_votes.groupBy("pattern_key").agg(_collect_position_votes()), "pattern_key"
    )


def _count_token_votes(lines: DataFrame, leaves: DataFrame) -> DataFrame:
    """Return the distinct patterns in the given leaves, with their line count (``lines``) and ``ballot``."""
    leaves = materialize(leaves)
    is_large = F.col("leaf_tokens") > SLICE_ROWS.get(lines.sparkSession)

    def filter_lines_by_leaf(condition: Column) -> DataFrame:
        return join_groups(
            lines,
            leaves.where(condition).select("leaf", "leaf_lines"),
            ["leaf"],
            "leaf_lines",
            "key",
        )

    pattern_votes = _count_votes_in_small_leaves(filter_lines_by_leaf(~is_large))
    if leaves.where(is_large).isEmpty():
        return pattern_votes
    return pattern_votes.unionByName(
        _count_votes_in_large_leaves(filter_lines_by_leaf(is_large))
    )


def _derive_templates(pattern_votes: DataFrame, rules: TemplateRules) -> DataFrame:
    """Derive a ``template`` for each distinct pattern that shares enough tokens with others in its leaf."""
    tokens = F.split("pattern", " ")
    min_constants = F.ceil(
        F.size(tokens).cast("long") * rules.similarity_percent / 100
    ).cast("int")
    similar = pattern_votes.where(
        (F.size("ballot") > 0) & (F.size("ballot") >= min_constants)
    )
    similar = with_computed_columns(
        similar, quorum=F.element_at("ballot", min_constants)["votes"], tokens=tokens
    )
    constant_positions = F.filter(
        "ballot", lambda field: field["votes"] >= F.col("quorum")
    )["position"]
    similar = with_computed_columns(similar, kept=F.sort_array(constant_positions))

    def pad_with_wildcards(position: Column, previous: Column) -> Column:
        return F.concat_ws(
            "",
            F.repeat(F.lit(f"{WILDCARD} "), position - previous - 1),
            F.get("tokens", position),
        )

    parts = F.zip_with(
        F.array_append("kept", F.size("tokens")),
        F.array_prepend("kept", -1),
        pad_with_wildcards,
    )
    return similar.select(
        "pattern_key", "lines", F.rtrim(F.array_join(parts, " ")).alias("template")
    )


def _assign_templates(
    docs: DataFrame, rules: TemplateRules
) -> tuple[DataFrame, DataFrame]:
    """Return per-line metadata with a ``template_key``, and the templates that differ from their patterns."""
    lines = _masked_lines(docs, rules)
    line_metadata = materialize(
        lines.withColumn("needed", _recurrence_threshold(F.col("pattern"), rules)).drop(
            "pattern"
        )
    )
    # Skip leaves with too few lines for a template to recur, or with a single pattern and so nothing to generalise.
    has_multiple_patterns = (F.min("pattern_key") < F.max("pattern_key")).alias(
        "is_varied"
    )
    sizes = F.count("*").alias("leaf_lines"), F.sum("n_tokens").alias("leaf_tokens")
    leaves = line_metadata.groupBy("leaf").agg(
        *sizes, F.min("needed").alias("needed"), has_multiple_patterns
    )
    candidate_leaves = leaves.where(
        F.col("is_varied") & (F.col("leaf_lines") >= F.col("needed"))
    ).drop("needed", "is_varied")
    templates = materialize(
        _derive_templates(_count_token_votes(lines, candidate_leaves), rules)
    )
    keys = templates.select(
        "pattern_key", "lines", F.xxhash64("template").alias("template_key")
    )
    assigned = join_groups(
        line_metadata, keys, ["pattern_key"], "lines", "key", "left"
    ).drop("lines")
    return (
        assigned.withColumn("template_key", F.coalesce("template_key", "pattern_key")),
        templates,
    )


def _filter_recurring_templates(assigned: DataFrame, rules: TemplateRules) -> DataFrame:
    by_text = assigned.groupBy("template_key", "text_key")
    threshold = F.min("needed").alias("needed")
    per_text = by_text.agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("n"), threshold
    )
    first_text = F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_key"))["text_key"]
    template_counts = per_text.groupBy("template_key").agg(
        F.count("*").alias("n_documents"),
        F.sum("n").alias("n_lines"),
        first_text.alias("first_text"),
        threshold,
    )
    return template_counts.where(F.col("n_documents") >= F.col("needed")).drop("needed")


def recurring_templates(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return each recurring ``template`` with ``n_documents`` and ``n_lines``, for reviewing corpus boilerplate."""
    assigned, templates = _assign_templates(docs, rules)
    texts = _masked_lines(docs, rules).select(F.col("pattern").alias("template"), "key")
    texts = texts.union(templates.select("template", "pattern_key")).withColumn(
        "template_key", F.xxhash64("template")
    )
    recurring = join_groups(
        texts,
        _filter_recurring_templates(assigned, rules),
        ["template_key"],
        "n_lines",
        "key",
    )
    return recurring.select("template", "n_documents", "n_lines").distinct()


def _with_dropped_lines(
    docs: DataFrame, rules: TemplateRules, output_col: str
) -> DataFrame:
    """Remove boilerplate lines from ``text`` and store their sorted line numbers in ``output_col``."""
    assigned, _ = _assign_templates(docs, rules)
    dropped = join_groups(
        assigned,
        _filter_recurring_templates(assigned, rules),
        ["template_key"],
        "n_lines",
        "key",
    )
    if rules.keep_first:
        dropped = dropped.where("text_key <> first_text")
    join_key = unique_column_name(docs, "key")
    line_numbers = dropped.groupBy(F.col("key").alias(join_key)).agg(
        F.sort_array(F.collect_set("line_number")).alias(output_col)
    )
    annotated = (
        docs.withColumn(join_key, document_key())
        .join(materialize(line_numbers), join_key, "left")
        .drop(join_key)
    )

    def remove_dropped_lines(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), F.col(output_col)
        )
        return F.array_join(
            F.transform(retained_indices, lambda index: lines[index]), "\n"
        )

    # Wrapping in a single-element array makes Spark split the text once instead of once per line.
    cleaned_text = F.transform(F.array(F.split("text", "\n")), remove_dropped_lines)[0]
    text = F.when(F.col(output_col).isNull(), F.col("text")).otherwise(cleaned_text)
    return annotated.withColumns(
        {"text": text, output_col: F.coalesce(output_col, F.array().cast("array<int>"))}
    )


def dedup_lines(docs: DataFrame, rules: TemplateRules = TemplateRules()) -> DataFrame:
    """Remove lines of recurring templates from ``text`` and list their zero-based indices in ``dropped_lines``.

    Lines are split on line feeds and tokens on whitespace. Blank lines and lines that repeat only within one text
    are kept, and kept lines are unchanged. Returns one row per input row, so duplicate rows are preserved. Null texts
    stay null, null ids sort last, and an existing ``dropped_lines`` column is replaced.
    """
    return _with_dropped_lines(docs.drop("dropped_lines"), rules, "dropped_lines")


def strip_boilerplate(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Clean ``text`` as in ``dedup_lines`` and drop documents that contained only boilerplate."""
    dropped_col = unique_column_name(docs, "dropped")
    cleaned = _with_dropped_lines(docs, rules, dropped_col)
    return cleaned.where((F.size(dropped_col) == 0) | F.col("text").rlike(r"\S")).drop(
        dropped_col
    )
