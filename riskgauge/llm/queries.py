"""Queries that run each corpus operator on the tables of a data directory with production settings.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``embeddings`` (vec_id, embedding), ``benchmark`` (item_id, text) and ``pages``
(page_id, url, html). A document's source is treated as its host, and its language as its section of
the site.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgauge.llm import (
    jaccard_join,
    language_model,
    licenses,
    line_dedup,
    neighbours,
    packing,
    quality_classifier,
    quality_rules,
    resampling,
    secret_scan,
    sentence_pieces,
    spelling,
    subwords,
    toxicity,
)
from riskgauge.llm.bounded import broadcast_if_small
from riskgauge.llm.license_templates import BASE_PHRASES
from riskgauge.runtime import materialize
from riskgauge.sources import files

PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
N_NEIGHBOURS = 20
QUERY_ID_MODULUS = 20

# HTML markup patterns and their replacements, applied in order.
_MARKUP_REPLACEMENTS = {
    r"(?is)<(script|style|title|nav|footer)\b.*?(</\1\s*>|\z)|<!--.*?(-->|\z)": "",
    r"(?i)</?(p|br|div|li|h[1-6])\b[^<>]*>": "\n",
    r"<[a-zA-Z/!][^<>]*>": "",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&amp;": "&",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(files.child(data_dir, f"{name}.parquet"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. One fifth of the documents are ``held_out`` of training."""
    documents, labels = read_labelled_corpus(spark, data_dir)
    held_out = _in_fold(0, 5)
    model = toxicity.fit_toxicity(documents, labels.filter(~held_out))
    scored = toxicity.score_toxicity(
        documents.select("doc_id", held_out, "text"), model
    )
    return scored.drop("text")


def piece_encodings(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they round-trip to its text."""
    model = sentence_pieces.load_model(
        _get_tokenizer_path(tokenizer_dir, PIECE_MODEL_FILE)
    )
    texts = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return sentence_pieces.encode_texts(texts, model).drop("text")


def language_model_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability. One seventh are ``held_out`` of training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    vocabulary = subwords.load_ranks(
        _get_tokenizer_path(tokenizer_dir, BYTE_RANKS_FILE)
    )
    held_out = _in_fold(2, 7)
    model = language_model.fit_language_model(documents.filter(~held_out), vocabulary)
    scores = language_model.score_texts(documents, model)
    return scores.select("doc_id", held_out, *scores.columns[1:])


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by at least 75% Jaccard similarity on five-word shingles."""
    return jaccard_join.near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )


def texts_without_boilerplate(
    spark: SparkSession,
    data_dir: str,
    max_ratio: float = line_dedup.MAX_RATIO,
    min_pages: int = line_dedup.MIN_PAGES,
) -> DataFrame:
    """Remove lines that appear in over 1%, and at least five, of a source's documents.

    For sources with up to 400 documents, ``min_pages`` is the effective threshold. Without it, a
    source with fewer than 100 documents would lose every line.
    """
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    return line_dedup.strip_boilerplate(
        documents, F.col("source"), max_ratio, min_pages
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2,048-token training sequence.

    No sequence contains two chunks from the same ``cluster`` of exact and near duplicates. The
    token count is the word count plus one end token. A sequence takes at most four chunks per
    source, so a single-source corpus of short texts leaves sequences underfilled.
    """
    documents = _with_key(read_corpus_table(spark, data_dir, "documents"))
    key = F.col("key")
    length = packing.estimate_token_count(F.col("text"))
    groups = jaccard_join.near_duplicate_groups(
        documents.select(key.alias("doc_id"), "text")
    )
    clusters = groups.select(
        F.col("doc_id").alias("key"), "component_id"
    ).dropDuplicates(["key"])
    doc_lengths = documents.select("doc_id", "source", key, length.alias("length"))
    return packing.pack_documents(
        doc_lengths.join(clusters, "key"),
        F.col("length"),
        F.col("source"),
        F.col("component_id"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed and learned rules."""
    documents, labels = read_labelled_corpus(spark, data_dir)
    forest = quality_rules.fit_rules(documents, labels)
    return quality_rules.apply_rules(documents.select("doc_id", "text"), forest).drop(
        "text"
    )


def quality_posteriors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its text and the priors for its source and section."""
    documents, labels = read_labelled_corpus(spark, data_dir)
    return classify_documents(
        documents, quality_classifier.fit_classifier(documents, labels)
    )


def page_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each web page's quality from its text and the priors for its host and first directory.

    The text model is fitted on the labelled documents.
    """
    classifier = quality_classifier.fit_classifier(
        *read_labelled_corpus(spark, data_dir)
    )
    return classify_pages(read_corpus_table(spark, data_dir, "pages"), classifier)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest other embeddings for each embedding whose id is a multiple of 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    return neighbours.nearest_neighbours(embeddings, queries, N_NEIGHBOURS)


def license_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the licenses in each document, with the best match's similarity as ``score``.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` only cover matches of the three
    base license phrases. A document with no match has empty labels and a score of 0.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    is_base = F.col("template") < len(BASE_PHRASES)
    base_start = F.when(is_base, F.col("start_word"))

    def concat_distinct(label: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(label)), ",")

    grouped_spans = licenses.license_spans(documents).groupBy("row_key")
    summary = grouped_spans.agg(
        F.count(base_start).alias("n_base"),
        F.min(base_start).alias("first_word"),
        F.max(base_start).alias("last_word"),
        concat_distinct(F.when(is_base, F.col("label"))).alias("base_labels"),
        concat_distinct(F.col("label")).alias("labels"),
        F.max("similarity").alias("score"),
    )
    n_words = licenses.count_words(F.col("text")).alias("n_words")
    word_counts = documents.select("doc_id", n_words, licenses.row_key())
    defaults = {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    return word_counts.join(summary, "row_key", "left").drop("row_key").fillna(defaults)


def spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each recurring word to its more frequent spelling one edit away and its group's root."""
    return spelling.group_spelling_variants(
        read_corpus_table(spark, data_dir, "documents")
    )


def secret_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect secrets in each document using the fixed rules and a tagger fitted on the corpus."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    tagger = secret_scan.fit_tagger(documents)
    return summarize_secrets(
        secret_scan.scan_secrets(documents, tagger, whole_matches=True)
    )


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to the benchmark, with a ``rank`` for the 25% sampled."""
    tables = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return resampling.resample(*tables)


def summarize_secrets(scanned: DataFrame) -> DataFrame:
    """List each row's secrets as ``kind:start:end`` in ``spans`` and count them by kind.

    ``base_sha256`` hashes only the rule-based matches, so refitting the tagger cannot change it.
    """
    secrets = F.col("secrets")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(secrets, lambda secret: secret.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)
        )
        return F.array_join(formatted, ",")

    *rule_counts, tagger_count = (
        F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
        for kind in secret_scan.SECRET_KINDS
    )
    digest = F.sha2(format_spans(filter_by_kind(*secret_scan.RULES)), 256).alias(
        "base_sha256"
    )
    return scanned.select(
        "doc_id",
        *rule_counts,
        digest,
        format_spans(secrets).alias("spans"),
        tagger_count,
    )


def classify_documents(
    documents: DataFrame, classifier: quality_classifier.TextClassifier
) -> DataFrame:
    """Classify documents with their source as the host and their language as the path."""
    host, path = F.col("source"), F.col("lang")
    return quality_classifier.classify_quality(documents, classifier, host, path)


def classify_pages(
    pages: DataFrame, classifier: quality_classifier.TextClassifier
) -> DataFrame:
    """Strip HTML markup and classify pages. Null and malformed URLs are grouped as one site."""
    text = F.col("html")
    for pattern, replacement in _MARKUP_REPLACEMENTS.items():
        text = F.regexp_replace(text, pattern, replacement)
    documents = pages.select(
        F.col("page_id").alias("doc_id"), "url", text.alias("text")
    )
    site = quality_classifier.parse_site(F.col("url"))
    predictions = quality_classifier.classify_quality(documents, classifier, *site)
    return predictions.withColumnRenamed("doc_id", "page_id")


def pack_corpus(documents: DataFrame) -> DataFrame:
    """Pack documents after near-duplicate removal, mixing sources and separating identical texts."""
    length = packing.estimate_token_count(F.col("text"))
    return packing.pack_documents(
        documents, length, F.col("source"), F.xxhash64("text")
    )


def read_labelled_corpus(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the ``documents`` and ``labels`` tables from a data directory."""
    return [
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    ]


def _with_key(documents: DataFrame) -> DataFrame:
    """Add a ``key`` column: ``doc_id`` if unique and non-null, otherwise a hash of id and text."""
    projected = documents.select("doc_id", "source", "text")
    doc_id = F.col("doc_id")
    duplicate_ids = materialize(
        projected.groupBy("doc_id").count().filter("count > 1"), "shared-ids"
    )
    has_unique_id = doc_id.isNotNull() & F.isnull("count")
    key = F.when(has_unique_id, doc_id).otherwise(F.xxhash64("doc_id", "text"))
    return projected.join(
        broadcast_if_small(duplicate_ids), "doc_id", "left"
    ).withColumn("key", key)


def _in_fold(fold: int, n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds == fold).alias("held_out")


def _get_tokenizer_path(tokenizer_dir: str | None, filename: str) -> Path:
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {filename}"
        )
    return Path(tokenizer_dir, filename)
