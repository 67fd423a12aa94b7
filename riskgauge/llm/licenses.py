"""Detect license names and notices by diagonal voting, using only built-in Spark functions.

Each word n-gram of a text is hashed and joined to its positions in the templates. Each hit votes
for its diagonal: its position in the text minus its position in the template. An exact copy puts
all votes on one diagonal, and each inserted or deleted word shifts later hits to an adjacent one,
so votes are aggregated over a band of neighbouring diagonals. If a band has enough votes, a span is
extended in both directions from a hit on its top diagonal and verified by word-level edit distance.
If verification fails, the band's remaining hits are tried and the best span is kept.
"""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from riskgauge.llm.bounded import MAX_BROADCAST_ROWS
from riskgauge.llm.license_templates import TEMPLATES, Template
from riskgauge.runtime import materialize, create_small_dataframe, create_temp_dir

# Words consist of ASCII letters, digits and any non-ASCII characters. Separators are listed
# individually, which Java compiles to a table lookup; a union of ranges is many times slower.
_SEPARATORS = "".join(
    f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
WORD = f"[^{_SEPARATORS}]+"
GRAM_WORDS = 3
MAX_EDIT_PERCENT = 20

# Levenshtein distance is character-based, so each template word is encoded as a single character,
# starting at this code point.
_FIRST_LETTER = 0x10000
_DIAGONAL = ("row_key", "template", "max_edits", "diagonal")
_TEMPLATE_SCHEMA = (
    "template int, label string, words array<string>, length int, width int, max_edits int,"
    " letters array<string>, spelling string"
)


def count_words(text: Column) -> Column:
    """Count the words in a text, using the same tokenization as spans; 0 for null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def row_key() -> Column:
    """Hash ``doc_id`` and ``text`` into a join key that works even for null or duplicate ids."""
    return F.xxhash64("doc_id", "text").alias("row_key")


def license_spans(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    gram_words: int = GRAM_WORDS,
    max_edit_percent: int = MAX_EDIT_PERCENT,
) -> DataFrame:
    """Return one row per text span that matches a template within the edit distance limit.

    The columns are ``doc_id``, ``template`` (index into ``templates``), ``label``, ``start_word``
    (0-based), ``end_word`` (exclusive), ``similarity`` (1 minus edits per template word),
    ``matched`` (the span's words) and :func:`row_key`. The edit limit is rounded down, so short
    names must match exactly. Ties go to the shortest span. Spans of different templates may
    overlap. Null or empty texts produce no spans, and spans from duplicate rows are deduplicated.
    Texts with a null or shared id are scanned independently. No other input column is read or
    returned. Texts are never truncated, and empty input produces no rows.

    Verification cost is the number of edits times the square of the template length, so licenses
    with thousands of words should be split into one template per paragraph.
    """
    templates_df, widths = _build_template_table(
        documents.sparkSession, templates, gram_words, max_edit_percent
    )
    texts = documents.select("doc_id", "text", row_key())
    template_ngrams = _explode_ngrams(templates_df, gram_words).withColumnRenamed(
        "position", "place"
    )
    ngram_index = template_ngrams.select(
        "gram", "template", "place", "length", "max_edits"
    )
    tokenized = texts.select("row_key", _words("text").alias("words"))
    text_ngrams = _explode_ngrams(
        tokenized.withColumn("width", F.explode(F.lit(widths))), gram_words
    )
    hits = text_ngrams.drop("words").join(F.broadcast(ngram_index), "gram")
    with create_temp_dir(documents.sparkSession, "license-scan") as temp_dir:
        diagonals = materialize(_vote_on_diagonals(hits), "candidates", temp_dir)
        top_candidates = diagonals.filter("leads").withColumn(
            "anchor", F.array_min("anchors")
        )
        spans = materialize(
            _verify(top_candidates, texts, templates_df), "verified", temp_dir
        )
        retry_candidates = materialize(
            _get_remaining_anchors(diagonals, spans), "retries", temp_dir
        )
        if not retry_candidates.isEmpty():
            spans = spans.union(_verify(retry_candidates, texts, templates_df))
        return materialize(_select_best_spans(spans), "license-spans")


def _build_template_table(
    spark: SparkSession,
    templates: Sequence[Template],
    gram_words: int,
    max_edit_percent: int,
) -> tuple[DataFrame, list[int]]:
    """Return a template DataFrame small enough to broadcast, and the distinct n-gram widths."""
    lowercase_table = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    tokenized = [
        re.findall(WORD, template.text.translate(lowercase_table))
        for template in templates
    ]
    if (
        not tokenized
        or not all(tokenized)
        or sum(map(len, tokenized)) > MAX_BROADCAST_ROWS
    ):
        raise ValueError(
            f"templates need words, and at most {MAX_BROADCAST_ROWS} in all"
        )
    rows = []
    for template_id, (template, words) in enumerate(zip(templates, tokenized)):
        encoded_words = [chr(_FIRST_LETTER + words.index(word)) for word in words]
        sizes = (
            len(words),
            min(len(words), gram_words),
            len(words) * max_edit_percent // 100,
        )
        rows.append(
            (
                template_id,
                template.label,
                words,
                *sizes,
                encoded_words,
                "".join(encoded_words),
            )
        )
    widths = sorted({min(len(words), gram_words) for words in tokenized})
    return create_small_dataframe(spark, rows, _TEMPLATE_SCHEMA), widths


def _words(text: str) -> Column:
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(WORD), 0)


def _explode_ngrams(rows: DataFrame, max_width: int) -> DataFrame:
    """Explode ``words`` into n-grams of size ``width``, adding ``position`` and hash ``gram``."""
    position = F.col("position")
    width = F.col("width")
    last_start = F.size("words") - width
    ngram_words = (
        F.when(width > n, F.get("words", position + n)) for n in range(max_width)
    )
    exploded = rows.withColumn(
        "position", F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))
    )
    return exploded.withColumn("gram", F.xxhash64(*ngram_words))


def _proximity_window(place: str, max_distance: Column) -> WindowSpec:
    """Return a window per text and template over rows within ``max_distance`` in ``place``."""
    # Range frame bounds must be constants, so scale the ordering column by the distance instead.
    scaled = F.col(place) / (max_distance + 0.5)
    return Window.partitionBy("row_key", "template").orderBy(scaled).rangeBetween(-1, 1)


def _vote_on_diagonals(hits: DataFrame) -> DataFrame:
    """Return each ``diagonal`` whose band has enough votes, along with its ``anchors``.

    ``leads`` is true if the diagonal ranks first in its band. A band contains the diagonals within
    the template's edit limit. Hits outside it are ignored, however densely they are clustered.
    Consecutive hits extend to the same span, so only the first hit of each run is an anchor.
    """
    group_cols = ("row_key", "template", "length", "width", "max_edits")
    diagonal, length, width, max_edits = map(F.col, ("diagonal", *group_cols[2:]))
    diagonals = hits.groupBy(
        *group_cols, (hits.position - hits.place).alias("diagonal")
    ).agg(F.count("*").alias("votes"), F.collect_set("place").alias("places"))
    band_window = _proximity_window("diagonal", max_edits)
    bands = diagonals.select(
        "*",
        F.array_distinct(F.flatten(F.collect_list("places").over(band_window))).alias(
            "band_places"
        ),
        F.max_by(diagonal, F.struct("votes", -diagonal))
        .over(band_window)
        .alias("leader"),
    )
    # Each edit invalidates at most `width` of the template's n-grams.
    has_enough_votes = F.size("band_places") >= length - width + 1 - width * max_edits
    run_starts = F.array_except(
        "places", F.transform("places", lambda place: place + 1)
    )
    return bands.filter(has_enough_votes).select(
        *_DIAGONAL,
        (bands.leader == diagonal).alias("leads"),
        F.transform(run_starts, lambda place: place + diagonal).alias("anchors"),
    )


def _get_remaining_anchors(diagonals: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each untried ``anchor`` of the diagonals whose band has no verified span."""
    verified = spans.select(*_DIAGONAL, F.lit(True).alias("found"))
    band_has_span = F.max("found").over(
        _proximity_window("diagonal", F.col("max_edits"))
    )
    flagged = diagonals.unionByName(verified, allowMissingColumns=True).withColumn(
        "settled", band_has_span
    )
    anchors = flagged.filter("settled IS NULL").withColumn(
        "anchor", F.explode("anchors")
    )
    return anchors.filter("NOT leads OR anchor > array_min(anchors)").select(
        *_DIAGONAL, "anchor"
    )


def _select_best_spans(spans: DataFrame) -> DataFrame:
    """Deduplicate spans that different anchors produced for the same notice, keeping the best."""
    start, end, length, max_edits = map(
        F.col, ("start_word", "end_word", "length", "max_edits")
    )
    # Two alignments of one notice may each start up to max_edits words off, but always overlap.
    overlap_window = _proximity_window(
        "start_word", F.least(2 * max_edits, length - max_edits - 1)
    )
    sort_key = F.array(-F.col("similarity"), end - start, start)
    best_spans = spans.withColumn(
        "is_best", sort_key == F.min(sort_key).over(overlap_window)
    ).filter("is_best")
    return best_spans.drop("is_best", "diagonal", "length", "max_edits").distinct()


def _verify(
    candidates: DataFrame, texts: DataFrame, templates_df: DataFrame
) -> DataFrame:
    """Return the best span through each candidate's anchor, if it is within the edit limit."""
    # Group candidates by document so that each text is tokenized only once.
    candidates_by_doc = candidates.groupBy("row_key").agg(
        F.collect_list(F.struct("template", "diagonal", "anchor")).alias("spans")
    )
    if candidates.count() <= MAX_BROADCAST_ROWS:
        candidates_by_doc = F.broadcast(candidates_by_doc)
    diagonal, anchor, length, max_edits = map(
        F.col, ("diagonal", "anchor", "length", "max_edits")
    )
    start = F.greatest(diagonal - max_edits, F.lit(0))
    end = diagonal + length + max_edits
    context_cols = {
        "before": F.reverse(F.slice("text_words", start + 1, anchor - start)),
        "after": F.slice("text_words", anchor + 1, end - anchor),
    }
    backwards = _extend("before", F.reverse(F.left("spelling", anchor - diagonal)))
    forwards = _extend("after", F.substr("spelling", anchor - diagonal + 1))
    extensions = F.struct(backwards.alias("backwards"), forwards.alias("forwards"))
    spans = (
        texts.join(candidates_by_doc, "row_key")
        .select("doc_id", "row_key", "spans", _words("text").alias("text_words"))
        .select("doc_id", "row_key", "text_words", F.inline("spans"))
        .join(F.broadcast(templates_df), "template")
        .withColumns(context_cols)
        # The generator blocks pushdown of the filter below, which would extend each span twice.
        .select("*", F.inline(F.array(extensions)))
    )

    edits = spans.backwards.edits + spans.forwards.edits
    matched_words = F.concat(
        F.reverse(F.slice("before", 1, spans.backwards.taken)),
        F.slice("after", 1, spans.forwards.taken),
    )
    return spans.filter(edits <= max_edits).select(
        "doc_id",
        "template",
        "label",
        (anchor - spans.backwards.taken).cast("bigint").alias("start_word"),
        (anchor + spans.forwards.taken).cast("bigint").alias("end_word"),
        (1 - edits / length).alias("similarity"),
        F.array_join(matched_words, " ").alias("matched"),
        "row_key",
        "diagonal",
        "length",
        "max_edits",
    )


def _extend(side: str, target: Column) -> Column:
    """Return the ``edits`` and length ``taken`` of the prefix of ``side`` closest to ``target``."""

    def encode_word(word: Column) -> Column:
        position = F.array_position("words", word).cast("int")
        return F.coalesce(F.get("letters", position - 1), F.lit("?"))

    def score_prefix(prefix_length: Column) -> Column:
        encoded = F.array_join(
            F.transform(F.slice(side, 1, prefix_length), encode_word), ""
        )
        return F.struct(
            F.levenshtein(encoded, target).alias("edits"), prefix_length.alias("taken")
        )

    # Each extra or missing word costs an edit, so the equal-length prefix bounds the search range.
    target_length = F.length(target)
    slack = F.least(score_prefix(target_length).edits, "max_edits")
    prefix_lengths = F.sequence(
        F.greatest(target_length - slack, F.lit(0)), target_length + slack
    )
    return F.array_min(F.transform(prefix_lengths, score_prefix))
