"""Text scoring with a self-attention language model and a unigram baseline.

Both models tokenize on ASCII whitespace, lowercase A-Z and append one end-of-text token.

All weights are trained on the full corpus, in three passes. The first stores each text's subword
ids for the later passes, and counts words for the baseline and subwords for the model's tree. The
second hash-partitions the texts into shards. Each shard's task runs gradient descent on all weights
over all its texts, and each weight row is then averaged across shards, weighted by the number of
tokens that used it (McDonald et al., 2010). The third aggregates the statistics for a Newton step
that fits the output layer to the averaged attention weights. No pass depends on the order or
partitioning of the input, and task retries do not affect the result.
"""

from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgauge.llm.arrays import sizes_to_offsets, reduce_lists
from riskgauge.llm.attention import (
    WEIGHT_NAMES,
    AttentionModel,
    TextScorer,
    ModelShape,
    Trainer,
    compute_decision_updates,
)
from riskgauge.llm.batches import (
    SLICE_SIZE,
    Batches,
    to_list_array,
    list_array_to_matrix,
    matrix_to_list_array,
    split_batches,
    iter_slices,
    sanitize_utf8,
    with_computed_columns,
)
from riskgauge.llm.bounded import (
    KeyCounts,
    collect_texts,
    collect_most_frequent,
    sample_texts,
)
from riskgauge.llm.subwords import build_subword_table
from riskgauge.llm.words import split_words, to_utf8_bytes
from riskgauge.runtime import materialize, run_concurrently, temporary_table

_SLICE_SIZE = 2 * SLICE_SIZE
_WORDS_BEFORE_FLUSH = 2**20
_TEXT, _WORD, _SUBWORD = range(3)
_ENCODED_SCHEMA = "kind int, key bigint, count bigint, ids binary"
_SHARD_WEIGHTS_SCHEMA = "name string, row bigint, uses bigint, weights array<float>"
_DECISION_SUMS_SCHEMA = "key bigint, sums array<float>"
_SCORED_SCHEMA = "n_words bigint, log_counts double, rare array<bigint>, score double, n_subwords bigint"


@dataclass(frozen=True)
class LanguageModelSettings:
    """Training settings for the language model.

    Weights can only be averaged if all shards share an initialization. ``warm_up_rows`` and
    ``warm_up_bytes`` limit the sample used to train it. Each shard holds about ``shard_subwords``
    subwords, so the number of shards scales with the corpus. The counts of the top
    ``frequent_words`` words are shipped with the scoring tasks, and all other counts are joined.
    """

    shape: ModelShape = ModelShape()
    warm_up_rows: int = 2_000
    warm_up_bytes: int = 3 * 2**20
    warm_up_steps: int = 1_000
    frequent_words: int = 2**19
    shard_subwords: int = 2**22


class LanguageModel(NamedTuple):
    """A fitted attention model and the training corpus's ``word_counts`` (``key``, ``count``)."""

    vocabulary: list[bytes]
    attention: AttentionModel
    word_counts: DataFrame
    frequent: KeyCounts
    texts: int
    words: int
    distinct_words: int


def fit_language_model(
    documents: DataFrame,
    vocabulary: list[bytes],
    settings: LanguageModelSettings = LanguageModelSettings(),
) -> LanguageModel:
    """Fit the model on every row, including duplicates. Null texts are treated as empty."""
    id_dtype = _get_id_dtype(vocabulary)
    kind = F.col("kind")
    with temporary_table(_encode_corpus(documents, vocabulary), "read-texts") as corpus:

        def sum_counts(row_kind: int) -> DataFrame:
            return (
                corpus.where(kind == row_kind)
                .groupBy("key")
                .agg(F.sum("count").alias("count"))
            )

        subword_counts, word_counts, n_texts = run_concurrently(
            documents.sparkSession,
            sum_counts(_SUBWORD).toArrow,
            lambda: materialize(sum_counts(_WORD), "word-counts"),
            documents.count,
        )
        id_counts = np.append(np.zeros(len(vocabulary), np.int64), n_texts + 1)
        id_counts[subword_counts["key"].to_numpy()] = subword_counts["count"].to_numpy()

        trainer = Trainer(id_counts, settings.shape)
        sample = sample_texts(
            documents, documents.select("doc_id"), settings.warm_up_rows
        )
        words = split_words(
            collect_texts(sample, settings.warm_up_bytes), lower_case=True
        )
        ids, offsets = build_subword_table(vocabulary).encode(words, words.hashes())
        trainer.warm_up(ids, offsets, settings.warm_up_steps)

        encoded = corpus.where(kind == _TEXT).select("key", "ids")
        n_shards = -(-int(id_counts.sum()) // settings.shard_subwords)
        attention = _average_weights(
            trainer.model, _train_shards(encoded, id_dtype, trainer, n_shards)
        )
        attention = _apply_newton_step(
            attention, _compute_decision_sums(encoded, id_dtype, attention)
        )

    n_words, n_distinct = word_counts.agg(F.sum("count"), F.count("*")).first()
    frequent = collect_most_frequent(word_counts, settings.frequent_words)
    return LanguageModel(
        vocabulary, attention, word_counts, frequent, n_texts, n_words or 0, n_distinct
    )


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each input row's ``doc_id`` and the log10 probability of its text under both models.

    ``score`` comes from the attention model, over ``n_subwords`` subwords. ``base_score`` comes
    from the unigram model with add-one smoothing, over ``n_tokens`` words, of which ``n_known``
    occur among the ``train_tokens``. Both lengths include the end-of-text token. A null text is
    treated as empty and has only that token. No other input column is read or returned. Texts are
    never truncated, and empty input produces no rows.
    """
    vocabulary = model.vocabulary
    attention = model.attention
    frequent = model.frequent

    def score_slices(slices: Iterator[pa.Array]) -> Iterator[list]:
        subword_table = build_subword_table(vocabulary)
        scorer = TextScorer(attention)
        frequent_index = pd.Index(frequent.keys)
        frequent_counts = np.append(frequent.counts, 0)
        for texts in slices:
            words = split_words(texts, lower_case=True)
            hashes = words.hashes()
            ids, offsets = subword_table.encode(words, hashes)
            keys = hashes.view(np.int64)
            counts = frequent_counts[frequent_index.get_indexer(keys)]
            yield [
                words.counts(),
                reduce_lists(np.add, np.log10(counts + 1), words.offsets),
                to_list_array(
                    keys[counts == 0], sizes_to_offsets(counts == 0)[words.offsets]
                ),
                scorer.log10_probabilities(ids, offsets),
                np.diff(offsets) + 1,
            ]

    scored = with_computed_columns(
        documents.select("doc_id", "text"),
        "text",
        score_slices,
        _SCORED_SCHEMA,
        _SLICE_SIZE,
    )
    # Materialize the generated row ids so that a recomputed task cannot change them.
    with_row_ids = scored.drop("text").withColumn(
        "row", F.monotonically_increasing_id()
    )
    with temporary_table(with_row_ids, "scored-texts") as materialized:
        return materialize(_with_base_scores(materialized, model), "text-scores")


def _with_base_scores(scored: DataFrame, model: LanguageModel) -> DataFrame:
    """Join the counts of each row's ``rare`` words and build the :func:`score_texts` result."""
    # Frequent words are excluded from this join, which avoids skew from hot keys.
    rare_stats = (
        scored.select("row", F.explode("rare").alias("key"))
        .join(model.word_counts, "key")
        .groupBy("row")
        .agg(F.count("*"), F.sum(F.log10(F.col("count") + 1)))
        .toDF("row", "rare_known", "rare_logs")
    )
    has_end_token = int(model.texts > 0)
    train_tokens = model.words + model.texts
    n_tokens = scored.n_words + 1
    log_denominator = np.log10(train_tokens + model.distinct_words + has_end_token + 1)
    log_numerators = (
        scored.log_counts
        + F.coalesce("rare_logs", F.lit(0))
        + np.log10(model.texts + 1)
    )
    n_known = (
        F.col("frequent_words") + F.coalesce("rare_known", F.lit(0)) + has_end_token
    )
    with_frequent_counts = scored.withColumn(
        "frequent_words", scored.n_words - F.size("rare")
    )
    return with_frequent_counts.join(rare_stats, "row", "left").select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        n_known.alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (log_numerators - n_tokens * log_denominator).alias("base_score"),
        "score",
        "n_subwords",
    )


def _get_id_dtype(vocabulary: list[bytes]) -> np.dtype:
    """Return the smallest little-endian dtype that can hold every subword id."""
    return np.min_scalar_type(len(vocabulary) - 1).newbyteorder("<")


def _pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets * ids.itemsize), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _unpack_ids(
    batches: Batches, id_dtype: np.dtype
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the subword ids and offsets for each slice of encoded texts."""
    for batch in batches:
        for row_slice in iter_slices(batch["ids"], _SLICE_SIZE):
            data, offsets = to_utf8_bytes(batch["ids"][row_slice])
            yield data.view(id_dtype).astype(np.int32), offsets // id_dtype.itemsize


def _rows(**columns) -> list[pa.RecordBatch]:
    return pa.table(columns).to_batches(max_chunksize=2**14)


def _encode_corpus(documents: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """Encode the corpus into the three kinds of rows that training needs.

    A text row has a hash as its ``key`` and the text's subword ``ids``. Each task also emits a
    partial ``count`` for every word, keyed by hash, and for every subword, keyed by id.
    """

    def to_batches(
        kind: int, keys: np.ndarray, counts: np.ndarray, ids: pa.Array | None = None
    ) -> list:
        ids = pa.nulls(len(keys), pa.binary()) if ids is None else ids
        kinds = np.full(len(keys), kind, np.int32)
        return _rows(kind=kinds, key=keys.astype(np.int64), count=counts, ids=ids)

    def encode_partition(batches: Batches) -> Batches:
        subword_table = build_subword_table(vocabulary)
        word_counter = _HashCounter()
        subword_counts = np.zeros(len(vocabulary), np.int64)
        for batch in split_batches(batches, _SLICE_SIZE):
            words = split_words(batch["text"], lower_case=True)
            hashes = words.hashes()
            ids, offsets = subword_table.encode(words, hashes)
            packed = _pack_ids(ids.astype(_get_id_dtype(vocabulary)), offsets)
            yield from to_batches(
                _TEXT, batch["key"].to_numpy(), np.diff(offsets), packed
            )
            subword_counts += np.bincount(ids, minlength=len(vocabulary))
            if word_counter.add(hashes) >= _WORDS_BEFORE_FLUSH:
                yield from to_batches(_WORD, *word_counter.flush())
        yield from to_batches(_WORD, *word_counter.flush())
        yield from to_batches(
            _SUBWORD, np.flatnonzero(subword_counts), subword_counts[subword_counts > 0]
        )

    texts = documents.select(F.xxhash64("doc_id", "text").alias("key"), sanitize_utf8())
    return texts.mapInArrow(encode_partition, _ENCODED_SCHEMA)


def _train_shards(
    encoded: DataFrame, id_dtype: np.dtype, initial_trainer: Trainer, n_shards: int
) -> DataFrame:
    """Train each shard independently and return the final ``weights`` of each ``row`` it used."""

    def train_shard(batches: Batches) -> Batches:
        trainer = deepcopy(initial_trainer)
        for name, use_counts in trainer.learn(_unpack_ids(batches, id_dtype)).items():
            used_rows = np.flatnonzero(use_counts)
            weights = matrix_to_list_array(
                getattr(trainer.model, name).reshape(len(use_counts), -1)[used_rows]
            )
            names = pa.repeat(name, len(used_rows))
            yield from _rows(
                name=names, row=used_rows, uses=use_counts[used_rows], weights=weights
            )

    sharded = encoded.repartition(n_shards, "key").sortWithinPartitions("key")
    return sharded.mapInArrow(train_shard, _SHARD_WEIGHTS_SCHEMA)


def _average_weights(
    initial_model: AttentionModel, shard_weights: DataFrame
) -> AttentionModel:
    """Return the model with each weight row averaged across shards, weighted by ``uses``.

    The vocabulary size bounds the number of rows collected to the driver.
    """
    shapes = {
        name: (len(getattr(initial_model, name)), getattr(initial_model, name)[0].size)
        for name in WEIGHT_NAMES
    }

    def average_partition(batches: Batches) -> Batches:
        accumulators = {
            name: _RowAccumulator(rows, width + 1)
            for name, (rows, width) in shapes.items()
        }
        for batch in batches:
            for name, acc in accumulators.items():
                param_rows = batch.filter(pc.equal(batch["name"], name))
                use_counts = param_rows["uses"].to_numpy()[:, None]
                weights = list_array_to_matrix(param_rows["weights"], acc.width - 1)
                acc.add(
                    param_rows["row"].to_numpy(),
                    np.hstack([use_counts, use_counts * weights]),
                )
        for name, acc in accumulators.items():
            rows, sums = acc.result()
            use_counts = sums[:, 0]
            means = (sums[:, 1:] / sums[:, :1]).astype(np.float32)
            names = pa.repeat(name, len(rows))
            yield from _rows(
                name=names,
                row=rows,
                uses=np.int64(use_counts),
                weights=matrix_to_list_array(means),
            )

    means = (
        shard_weights.repartition("name", "row")
        .mapInArrow(average_partition, _SHARD_WEIGHTS_SCHEMA)
        .toArrow()
    )
    model = deepcopy(initial_model)
    for name in WEIGHT_NAMES:
        param_rows, weights = means.filter(pc.field("name") == name), getattr(
            model, name
        )
        matrix = weights.reshape(len(weights), -1)
        matrix[param_rows["row"].to_numpy()] = list_array_to_matrix(
            param_rows["weights"], matrix.shape[1]
        )
    return model


def _compute_decision_sums(
    encoded: DataFrame, id_dtype: np.dtype, attention: AttentionModel
) -> DataFrame:
    """Return each task's partial ``sums`` for the Newton step, keyed by decision node."""

    def aggregate_partition(batches: Batches) -> Batches:
        scorer = TextScorer(attention)
        for ids, offsets in _unpack_ids(batches, id_dtype):
            scorer.observe(ids, offsets)
        nodes, sums = scorer.decision_sums()
        yield from _rows(
            key=nodes.astype(np.int64),
            sums=matrix_to_list_array(sums.reshape(-1, np.prod(sums.shape[1:]))),
        )

    return encoded.select("ids").mapInArrow(aggregate_partition, _DECISION_SUMS_SCHEMA)


class _HashCounter:
    """Buffers per-slice hash counts and merges them on flush."""

    def __init__(self):
        self._keys = [np.empty(0, np.uint64)]
        self._counts = [np.empty(0, np.int64)]

    def add(self, hashes: np.ndarray) -> int:
        """Count the given hashes and return the number of buffered entries."""
        codes, keys = pd.factorize(hashes)
        self._keys.append(keys)
        self._counts.append(np.bincount(codes))
        return sum(map(len, self._keys))

    def flush(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct buffered hashes and their counts, and clear the buffer."""
        codes, keys = pd.factorize(np.concatenate(self._keys))
        counts = np.bincount(codes, np.concatenate(self._counts)).astype(np.int64)
        del self._keys[1:], self._counts[1:]
        return keys, counts


class _RowAccumulator:
    """Sums vectors of length ``width`` by row index, for indices below ``rows``."""

    def __init__(self, rows: int, width: int):
        self.width = width
        self._places = np.full(rows, -1)
        self._sums = np.zeros((0, width))

    def add(self, rows: np.ndarray, values: np.ndarray) -> None:
        """Add each vector in ``values`` to its row. A row's sums are allocated on first use."""
        new_rows = np.unique(rows[self._places[rows] < 0])
        self._places[new_rows] = len(self._sums) + np.arange(len(new_rows))
        self._sums = np.pad(self._sums, ((0, len(new_rows)), (0, 0)))
        flat_indices = self._places[rows, None] * self.width + np.arange(self.width)
        np.add.at(
            self._sums.ravel(), flat_indices.ravel(), values.astype(float).ravel()
        )

    def result(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices seen so far and their sums."""
        rows = np.flatnonzero(self._places >= 0)
        return rows, self._sums[self._places[rows]]


def _apply_newton_step(
    attention: AttentionModel, decision_sums: DataFrame
) -> AttentionModel:
    """Return the model after one Newton step on every decision node.

    The vocabulary size bounds the number of updates collected to the driver.
    """
    n_inner_nodes, width = attention.decisions.shape

    def solve_partition(batches: Batches) -> Batches:
        acc = _RowAccumulator(n_inner_nodes, (width + 1) * width)
        for batch in batches:
            acc.add(
                batch["key"].to_numpy(), list_array_to_matrix(batch["sums"], acc.width)
            )
        nodes, sums = acc.result()
        updates = compute_decision_updates(sums.reshape(-1, width + 1, width))
        yield from _rows(node=nodes, change=matrix_to_list_array(updates))

    by_node = decision_sums.repartition("key")
    updates = by_node.mapInArrow(
        solve_partition, "node bigint, change array<double>"
    ).toArrow()
    decisions = attention.decisions.copy()
    decisions[updates["node"].to_numpy()] += list_array_to_matrix(
        updates["change"], width
    )
    return attention._replace(decisions=decisions)
