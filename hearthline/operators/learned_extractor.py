"""An attribute extractor trained on past language model answers by wrapper induction.

Each text segment of a block yields a few candidate values, each keyed by a cue that identifies its context: the
preceding label, the following words, the preceding tags, or the text itself. Training counts how often a cue's value
matched the model's answer for an attribute. The extractor is the table of reliable cues, so it hardcodes no labels
or layouts and adapts to a redesign once the model has labelled some of the new pages. A text cue is dropped when
its tags predict the same value at least as confidently, so the table does not grow with every address.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearthline.functions.text import null_to_empty, squeeze_spaces
from hearthline.operators.folds import HELD_OUT_FOLDS, with_fold
from hearthline.operators.joins import prepare_lookup
from hearthline.operators.pages import scan_detail_pages
from hearthline.operators.rows import with_computed_columns
from hearthline.schemas import ATTRIBUTES
from hearthline.sources.folders import materialize
from hearthline.website import DEFAULT_SITE, SiteConfig

MIN_CONFIDENCE = 0.5


def extract_page_pieces(
    detail_pages: DataFrame, site: SiteConfig = DEFAULT_SITE
) -> DataFrame:
    """Return ``detail_id``, ``url`` and ``pieces`` (``text``, ``tag``) for every page with a details block."""
    scanned = scan_detail_pages(
        detail_pages.select("detail_id", "url", "html"), ["block_texts"], site
    )
    normalized = F.transform(
        "block_texts",
        lambda piece: piece.withField("text", squeeze_spaces(piece["text"])),
    )
    pieces = F.filter(normalized, lambda piece: piece["text"] != "")
    return scanned.dropna(subset="block_texts").select(
        "detail_id", "url", pieces.alias("pieces")
    )


def _context_cue(kind: str, context: Column) -> Column:
    """Hash a context into a cue, treating all numbers as equal. Return null for a null context."""
    return F.when(
        context.isNotNull(),
        F.xxhash64(F.lit(kind), F.regexp_replace(context, r"\d+", "9")),
    )


def _candidate_struct(
    cue: Column, value: Column, layout: Column | None = None
) -> Column:
    return F.struct(
        cue.alias("cue"),
        value.alias("value"),
        F.lit(layout).cast("bigint").alias("layout"),
    )


def _generate_candidates(pages: DataFrame) -> DataFrame:
    """Return one row per candidate on each page, with its ``cue``, ``value`` and segment index (``place``).

    A value that spans a whole segment also has a ``layout``, the cue for its preceding tags.
    """
    text = F.col("piece.text")
    previous_piece = F.get("pieces", F.col("place") - 1)
    label = F.col("label")
    has_label = text.contains(":")
    label_text = F.when(has_label, text).when(
        previous_piece["text"].endswith(":"), previous_piece["text"]
    )
    pieces = with_computed_columns(
        pages.select("*", F.posexplode("pieces").alias("place", "piece")),
        label=F.substring_index(label_text, ":", 1),
        tags=F.concat_ws(" ", previous_piece["tag"], "piece.tag"),
    )
    layout = _context_cue("behind", F.when(label.isNull(), F.col("tags")))
    unit = F.regexp_substr(text, F.lit(" .*"))
    candidate_structs = F.array(
        _candidate_struct(
            _context_cue("after", label), F.trim(F.substr(text, F.instr(text, ":") + 1))
        ),
        _candidate_struct(
            _context_cue("before", F.when(~has_label, unit)),
            F.substring_index(text, " ", 1),
        ),
        _candidate_struct(layout, text, layout),
        _candidate_struct(
            _context_cue("text", F.when(label.isNull(), text)), text, layout
        ),
    )
    candidates = pieces.select(
        *pages.drop("pieces").columns, "place", F.inline(candidate_structs)
    )
    return candidates.where(F.col("cue").isNotNull() & (F.col("value") != ""))


def _drop_redundant_cues(cues: DataFrame, counts: DataFrame) -> DataFrame:
    """Drop text cues whose hits are all covered by equally or more confident layout cues for the same attribute."""
    layouts = cues.where("is_layout").selectExpr(
        "fold", "attribute", "cue AS layout", "confidence AS by_layout"
    )
    hits = counts.where("hits > 0").join(
        prepare_lookup(layouts), ["fold", "attribute", "layout"], "left"
    )
    layout_confidence = hits.groupBy("fold", "cue", "attribute").agg(
        F.min(F.coalesce("by_layout", F.lit(0.0))).alias("backed")
    )
    return cues.join(layout_confidence, ["fold", "cue", "attribute"]).where(
        "is_layout OR confidence > backed"
    )


def fit_extractor(examples: DataFrame) -> DataFrame:
    """Train on pages with ``pieces``, a ``fold`` and the attribute columns as labels (null where unknown).

    Returns, for every held-out fold, each reliable ``cue`` with its ``attribute`` and ``confidence``.
    """
    attribute_counts = [
        F.struct(
            F.lit(name).alias("attribute"),
            F.count_if(F.col(name) == F.col("value")).alias("hits"),
            F.count(name).alias("seen"),
        )
        for name in ATTRIBUTES
    ]
    by_fold = _generate_candidates(examples).groupBy(
        "cue", "layout", F.col("fold").alias("source_fold")
    )
    # Most cues, such as description sentences, never match a label; filter them out before exploding the rows.
    has_hits = F.max(F.array_max("tallies.hits")).over(Window.partitionBy("cue")) > 0
    target_fold = F.explode(
        F.array_remove(F.lit(list(HELD_OUT_FOLDS)), F.col("source_fold"))
    ).alias("fold")
    aggregated = (
        by_fold.agg(F.array(*attribute_counts).alias("tallies"))
        .withColumn("ever_right", has_hits)
        .where("ever_right")
    )
    counts = materialize(aggregated).select(
        "cue", "layout", target_fold, F.inline("tallies")
    )
    scores = counts.groupBy("cue", "fold", "attribute").agg(
        (F.sum("hits") / (F.sum("seen") + 1)).alias("confidence"),
        F.sum("hits").alias("hits"),
        F.max(F.col("cue").eqNullSafe(F.col("layout"))).alias("is_layout"),
    )
    best = F.max(F.struct("confidence", "hits", "attribute", "is_layout")).alias("best")
    cues = (
        scores.where(F.col("confidence") > MIN_CONFIDENCE)
        .groupBy("cue", "fold")
        .agg(best)
    )
    return _drop_redundant_cues(cues.select("fold", "cue", "best.*"), counts).select(
        "fold", "cue", "attribute", "confidence"
    )


def extract_attributes(pages: DataFrame, extractor: DataFrame) -> DataFrame:
    """Replace ``pieces`` with attribute columns, each holding the first value of its most confident cue, or empty."""
    matched_candidates = _generate_candidates(with_fold(pages)).join(
        prepare_lookup(extractor, extractor.count()), ["fold", "cue"]
    )
    match_struct = F.struct(-F.col("confidence"), "place", "attribute", "value")
    ranked_matches = matched_candidates.groupBy("detail_id").agg(
        F.sort_array(F.collect_list(match_struct)).alias("found")
    )

    def get_best_value(name: str) -> Column:
        return null_to_empty(
            F.get(
                "found.value",
                (F.array_position("found.attribute", name) - 1).cast("int"),
            )
        )

    joined = pages.drop("pieces").join(ranked_matches, "detail_id", "left")
    return joined.withColumns({name: get_best_value(name) for name in ATTRIBUTES}).drop(
        "found"
    )
