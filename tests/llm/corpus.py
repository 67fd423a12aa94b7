"""Small test corpora and reference implementations. All text is synthetic."""

import random
import re
import string
from collections import Counter

import duckdb
import pyarrow as pa

from riskgauge.runtime import get_shared_dir
from riskgauge.sources import files

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba be di do fa fe ga gu ha ke la li me mo na ni pa po ra ri sa te tu va wo zé".split()


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER_CASE)


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(rng: random.Random, words: int, words_per_line: int = 40) -> str:
    """Generate random text with ten words per sentence and ``words_per_line`` words per line."""

    def make_word(position: int) -> str:
        separator = "\n" if position % words_per_line == 0 else " "
        stem = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        return stem + "." * (position % 10 == 0) + separator

    return "".join(map(make_word, range(1, words + 1))).strip()


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with random tokens."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def junk(rng: random.Random, words: int) -> str:
    """Generate low-quality text that is symbol-heavy, all caps or a single repeated word."""
    tokens = prose(rng, words).split()
    variants = (
        "### ".join(tokens),
        "!! ".join(tokens).upper(),
        " ".join(tokens[:1] * words),
    )
    return rng.choice(variants)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  WORDS",
    "two words",
    "ÉCOLE école ſ K İ \U0001f600 no break\x1cand\x85more\x00nul",
    "a b c d e a b c d e\n\nsame line\nsame line\n same line\n\n",
    "x" * 70_000,
    "漢字" * 300,
    prose(random.Random(0), 60_000),
]


def documents(spark, texts, sources=None, ids=None):
    """Create a documents DataFrame with several partitions."""
    ids, sources = ids or range(len(texts)), sources or ["site"] * len(texts)
    rows = [
        (i, t, "en", s, t if t is None else len(t))
        for i, t, s in zip(ids, texts, sources)
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(3)


def make_edge_case_documents(spark, *conflicting_cols: str):
    """Create edge-case documents with a duplicate row, an all-null row and the given extra columns."""
    df = documents(spark, EDGE_CASE_TEXTS)
    extra_df = spark.createDataFrame(
        [(None,) * 5, (3, "one", "en", "site", 3)], DOCUMENTS_SCHEMA
    )
    return df.union(extra_df.coalesce(1)).selectExpr(
        "*", *(f"'taken' AS {c}" for c in conflicting_cols)
    )


def labels(spark, values, name):
    return spark.createDataFrame(
        list(enumerate(values)), f"doc_id bigint, {name} int"
    ).coalesce(1)


def run_corpus_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return pa.table(connection.sql(sql))


def count_scratch_tables(spark) -> Counter:
    """Count the scratch tables in the shared directory by name prefix."""
    names = files.list_names(spark, get_shared_dir(spark))
    return Counter(name.rpartition("-")[0] for name in names)
