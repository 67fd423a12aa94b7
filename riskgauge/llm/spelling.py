"""Group spelling variants using a permuterm index.

Each word gets a terminator and is rotated so that each of its characters comes last once. Rotations
that match up to that last character form a *prefix range*. Their words differ by one substitution,
and a word whose full rotation equals the prefix differs from them by one deletion::

    our$col    colour   the prefix itself: nothing after "col"
    our$col l  collour  one character inserted at that position
    our$col o  coloour  the same position, with that character substituted

Spark sorts the rotations by prefix and scans each range once. A range holds at most one rotation
per letter of the alphabet plus one, so there are no hot keys, and no pairwise comparison is needed.
"""

import hashlib
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskgauge.llm.batches import Batches
from riskgauge.runtime import materialize, create_temp_dir

TERMINATOR = "\0"
# Either side of a rotation is hashed above this length, so a word's rotations take linear space.
MAX_LITERAL_LENGTH = 32

# Entry types in a prefix range: the full rotation, the rotation minus its last character, or minus
# a last character that repeats the previous one. Deleting either of the two is the same edit.
_WHOLE, _SKIPS, _SKIPS_REPEAT = range(3)
_ROTATION_SCHEMA = pa.schema(
    {"prefix": pa.string(), "entry": pa.int8(), "place": pa.int64()}
)
_ROTATIONS_PER_BATCH = 2**16


@dataclass(frozen=True)
class SpellingSettings:
    """Settings for grouping spelling variants.

    Words are matches of ``pattern`` with at least ``min_length`` characters and ``min_count``
    occurrences. A neighbour must be at least ``dominance`` times as frequent as a word to be its
    preferred form.
    """

    pattern: str = r"[A-Za-zÀ-ÿ]+"
    min_length: int = 5
    min_count: int = 3
    dominance: float = 2

    def __post_init__(self):
        if self.dominance <= 1:
            raise ValueError("a form must be more frequent than its variants")


def group_spelling_variants(
    df: DataFrame,
    settings: SpellingSettings = SpellingSettings(),
    text_col: str = "text",
) -> DataFrame:
    """Extract the words from all texts, lowercase A-Z, and apply :func:`group_variants`.

    Only ``text_col`` is read. Null and empty texts yield no words, duplicate rows are each counted,
    and there is no limit on text or word length. Empty input yields empty output.
    """
    matches = F.regexp_extract_all(F.col(text_col), F.lit(settings.pattern), 0)
    words_df = df.select(F.explode(matches).alias("run")).select(
        ascii_lower(F.col("run"))
    )
    return group_variants(words_df.toDF("word").withColumn("n", F.lit(1)), settings)


def group_variants(
    counts_df: DataFrame, settings: SpellingSettings = SpellingSettings()
) -> DataFrame:
    """Group the variants in a table of ``word`` and ``n``, returning one row per distinct word.

    Counts of duplicate words are summed. ``n_near`` is the number of words at Levenshtein distance
    1. The most frequent of them (ties broken by code-point order) is the word's preferred ``form``,
    with ``form_n`` occurrences, if it meets the dominance threshold; otherwise both are null.
    Following forms transitively gives the ``root``, which identifies the group. Null words and
    words containing a NUL character are dropped.
    """
    word = F.col("word")
    valid_df = counts_df.filter(
        (F.length(word) >= settings.min_length) & ~word.contains(TERMINATOR)
    )
    totals_df = valid_df.groupBy("word").agg(F.sum("n").alias("n"))
    sorted_df = totals_df.filter(totals_df.n >= settings.min_count).orderBy(
        F.desc("n"), "word"
    )
    with create_temp_dir(counts_df.sparkSession, "spelling") as temp_dir:
        # Word ids (``place``) follow this sort order, so the best neighbour has the smallest id.
        indexed_df = sorted_df.withColumn("place", F.monotonically_increasing_id())
        words_df = materialize(indexed_df, "words", temp_dir)
        neighbours_df = words_df.join(_find_neighbours(words_df), "place", "left")
        forms_df = words_df.toDF("form", "form_n", "form_place")
        # Words without neighbours join on their own id, which avoids skew and matches no form.
        is_best = F.coalesce("best", "place") == forms_df.form_place
        is_form = is_best & (forms_df.form_n >= settings.dominance * F.col("n"))
        variants_df = materialize(
            neighbours_df.join(forms_df, is_form, "left"), "formed", temp_dir
        )
        resolved_df = variants_df.join(
            _resolve_roots(variants_df, temp_dir), "place", "left"
        )
        root = F.coalesce("root", "word").alias("root")
        n_near = F.zeroifnull("n_near").alias("n_near")
        return materialize(
            resolved_df.select("word", "form", root, "n", n_near, "form_n"), "spellings"
        )


def ascii_lower(word: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    translated = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(
        translated
    )


def generate_rotations(word: str) -> Iterator[tuple[str, int]]:
    """Yield ``(prefix, entry type)`` for every prefix range containing a rotation of the word."""
    size = len(word)
    literal_lengths = range(min(size, MAX_LITERAL_LENGTH) + 1)
    heads = [word[:length] for length in literal_lengths] + _hash_long_prefixes(word)
    tails = [word[size - length :] for length in literal_lengths] + _hash_long_prefixes(
        word[::-1]
    )
    for pos, head in enumerate(heads):
        yield f"{tails[size - pos]}{TERMINATOR}{head}", _WHOLE
        if pos < size:
            entry_type = _SKIPS_REPEAT if pos and word[pos] == word[pos - 1] else _SKIPS
            yield f"{tails[size - pos - 1]}{TERMINATOR}{head}", entry_type


def _hash_long_prefixes(word: str) -> list[str]:
    """Return a digest of each prefix longer than ``MAX_LITERAL_LENGTH``.

    The digests also exceed that length, so they cannot collide with literal prefixes.
    """
    if len(word) <= MAX_LITERAL_LENGTH:
        return []
    hasher = hashlib.blake2b(word[:MAX_LITERAL_LENGTH].encode(), digest_size=17)
    digests = []
    for character in word[MAX_LITERAL_LENGTH:]:
        hasher.update(character.encode())
        digests.append(hasher.hexdigest())
    return digests


def _generate_rotation_batches(batches: Batches) -> Batches:
    def generate_rows(batch: pa.RecordBatch) -> Iterable[tuple[str, int, int]]:
        for word, word_id in zip(batch["word"].to_pylist(), batch["place"].to_pylist()):
            yield from (
                (prefix, entry_type, word_id)
                for prefix, entry_type in generate_rotations(word)
            )

    for rows in map(generate_rows, batches):
        while chunk := list(islice(rows, _ROTATIONS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(
                pa.array(chunk, pa.struct(_ROTATION_SCHEMA))
            )


def _find_neighbours(words_df: DataFrame) -> DataFrame:
    """Return ``n_near`` and the ``best`` neighbour id per word id (``place``) with neighbours."""
    rotations_df = words_df.select("word", "place").mapInArrow(
        _generate_rotation_batches, "prefix string, entry tinyint, place bigint"
    )
    word_id = F.col("place")
    entry_type = F.col("entry")
    prefix_window = Window.partitionBy("prefix").orderBy("place")
    full_window = prefix_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    longer_id = F.when(entry_type != _WHOLE, word_id)
    aggs = {
        "shorter": F.min(F.when(entry_type == _WHOLE, word_id)),
        "first": F.min(longer_id),
        "second": F.nth_value(longer_id, 2, ignoreNulls=True),
        "n_longer": F.count(longer_id),
        "n_insertions": F.count_if(entry_type == _SKIPS),
    }
    stats_df = rotations_df.withColumns(
        {name: agg.over(full_window) for name, agg in aggs.items()}
    )

    substitution_id = F.when(word_id == stats_df["first"], stats_df.second).otherwise(
        stats_df["first"]
    )
    best_id = F.when(entry_type == _WHOLE, stats_df["first"]).otherwise(
        F.least(substitution_id, stats_df.shorter)
    )
    n_deletions = ((entry_type == _SKIPS) & stats_df.shorter.isNotNull()).cast("int")
    n_near = F.when(entry_type == _WHOLE, stats_df.n_insertions).otherwise(
        stats_df.n_longer - 1 + n_deletions
    )
    matches_df = stats_df.select(
        "place", best_id.alias("best"), n_near.alias("n_near")
    ).dropna(subset="best")
    return matches_df.groupBy("place").agg(
        F.sum("n_near").alias("n_near"), F.min("best").alias("best")
    )


def _resolve_roots(variants_df: DataFrame, temp_dir: str) -> DataFrame:
    """Return ``place`` and ``root`` for each word that has a preferred form.

    Uses pointer jumping: each iteration replaces a word's target with its target's target. Counts
    grow geometrically along a chain of forms, so this converges in a few iterations. Both sides of
    each join are materialized, which lets adaptive query execution split skewed join keys.
    """
    edges_df = variants_df.select(
        "place", variants_df.form_place.alias("target")
    ).dropna()
    for iteration in count():
        two_hop_df = edges_df.join(edges_df.toDF("target", "further"), "target", "left")
        target = F.coalesce("further", "target").alias("target")
        updated_df = two_hop_df.select(
            "place", target, F.isnotnull("further").alias("moved")
        )
        updated_df = materialize(updated_df, f"links-{iteration}", temp_dir)
        edges_df = updated_df.drop("moved")
        if updated_df.filter("moved").isEmpty():
            roots_df = (
                variants_df.filter(F.isnull("form"))
                .select("place", "word")
                .toDF("target", "root")
            )
            return edges_df.join(roots_df, "target").drop("target")
