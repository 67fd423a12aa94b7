"""A three-class text network, trained on reader labels with Spark and used for batch inference.

Texts are split into subwords by a pretrained tokenizer and hash-partitioned into shards of bounded
size. In each epoch every shard trains a copy of the network on all its texts, and an aggregation
averages the updates (Zinkevich et al., 2010, "Parallelized Stochastic Gradient Descent"). More
labels therefore mean more tasks, not more jobs. A shard trains only the embeddings of its own
subwords, and each task pre-aggregates its shards' weights before the shuffle. The number of weights
is bounded by the tokenizer's vocabulary size. Requires the optional ``tokenizers`` package.
"""

import io
import math
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskgauge.columns import double_fields_ddl, require_columns
from riskgauge.models.convolution import (
    UNKNOWN,
    NetworkSettings,
    Texts,
    Weights,
    train_shard,
)
from riskgauge.models.tone import LOGITS, MAX_TOKENS, TONES
from riskgauge.runtime import temporary_table
from riskgauge.sources.saved import overwrite_table, read_saved_table

DEFAULT_TOKENIZER = "word_bpe_49k.json"
# Fewer epochs and a lower learning rate, so new labels adjust the weights without overwriting them.
FINE_TUNING = NetworkSettings(passes=2, learning_rate=0.002)
# Limits how much work is recomputed when a task fails.
SHARDS_PER_TASK = 64
TEXTS_PER_CALL = 512

_SAVED_SCHEMA = "tokenizer string, max_tokens int, labels array<string>, vocabulary array<int>, weights binary"


@dataclass(frozen=True)
class Subwords:
    """A tokenizer's JSON ``definition`` and its truncation length in tokens."""

    definition: str
    max_tokens: int = MAX_TOKENS

    @classmethod
    def from_file(cls, path: str | None = None) -> "Subwords":
        """Read a local tokenizer file; by default ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"name a tokenizer file, or set TOKENIZER_DIR for {DEFAULT_TOKENIZER}"
            )
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        return cls(file.read_text(encoding="utf-8"))

    def tokenizer(self):
        """Build a ``tokenizers.Tokenizer`` that never pads and treats special tokens as text."""
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_padding()
        tokenizer.enable_truncation(self.max_tokens)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encoder(self) -> Callable[[Iterable[str | None]], pa.ListArray]:
        """Return a function that encodes texts as lists of subword ids, empty for null texts."""
        tokenizer = self.tokenizer()
        return lambda texts: pa.array(
            [
                tokenizer.encode(text or "", add_special_tokens=False).ids
                for text in texts
            ],
            pa.list_(pa.int32()),
        )


@dataclass(frozen=True, eq=False)
class SubwordNetwork:
    """A trained network. The k-th id (1-based) in the sorted ``vocabulary`` maps to embedding k."""

    subwords: Subwords
    labels: Sequence[str]
    vocabulary: np.ndarray
    weights: Weights

    def with_logits(self, headlines: DataFrame) -> DataFrame:
        """Add ``token_count`` and the three logits without a shuffle; workers initialize once."""
        predict_udf = predict_batch_udf(
            self._predictor,
            return_type=StructType.fromDDL(
                f"token_count int, {double_fields_ddl(LOGITS)}"
            ),
            batch_size=TEXTS_PER_CALL,
        )
        scored_df = headlines.withColumn("_output", predict_udf("headline"))
        return scored_df.select("*", "_output.*").drop("_output")

    def _predictor(self) -> Callable[[np.ndarray], dict]:
        encode = self.subwords.encoder()

        def predict(headlines: np.ndarray) -> dict:
            texts = to_embedding_indices(encode(headlines), self.vocabulary)
            return {
                "token_count": texts.lengths,
                **dict(zip(LOGITS, self.weights.logits(texts).T)),
            }

        return predict


def train_network(
    headlines: DataFrame,
    subwords: Subwords,
    settings: NetworkSettings = NetworkSettings(),
) -> SubwordNetwork:
    """Train on every ``headline`` whose ``tone_label`` is one of the three tones.

    Rows are deduplicated by headline and label, so a repeated text cannot skew a shard. The result
    is independent of row order and partitioning. With no labelled rows, the network predicts equal
    probabilities for all tones.
    """
    with temporary_table(
        _examples(headlines, subwords, TONES), "tone-examples"
    ) as examples_df:
        vocabulary = _find_frequent_subwords(examples_df, settings.min_count)
        weights = Weights.initial(
            len(vocabulary) + 1, subwords.max_tokens, len(TONES), settings
        )
        if not (count := examples_df.count()):
            weights.output[:] = 0
        weights = _train_weights(examples_df, count, vocabulary, weights, settings)
    return SubwordNetwork(subwords, TONES, vocabulary, weights)


def fine_tune(
    network: SubwordNetwork,
    headlines: DataFrame,
    settings: NetworkSettings = FINE_TUNING,
) -> SubwordNetwork:
    """Fine-tune a network on new labels only, using the same procedure as :func:`train_network`.

    Layer sizes and class order are preserved. Subwords that are frequent in the new headlines are
    added to the vocabulary and initialized from the unknown-token embedding, so logits change only
    through training. With no labelled rows, the network is unchanged.
    """
    tones = [label.lower() for label in network.labels]
    if sorted(tones) != sorted(TONES):
        raise ValueError(f"the network's classes must be {', '.join(TONES)}")
    with temporary_table(
        _examples(headlines, network.subwords, tones), "tone-examples"
    ) as examples_df:
        vocabulary = np.union1d(
            network.vocabulary, _find_frequent_subwords(examples_df, settings.min_count)
        )
        old_indices = np.append(
            UNKNOWN, _lookup_embedding_indices(vocabulary, network.vocabulary)
        )
        initial_weights = network.weights._replace(
            subwords=network.weights.subwords[old_indices]
        )
        weights = _train_weights(
            examples_df, examples_df.count(), vocabulary, initial_weights, settings
        )
    return replace(network, vocabulary=vocabulary, weights=weights)


def save_network(spark: SparkSession, network: SubwordNetwork, model_dir: str) -> None:
    """Overwrite the network in ``model_dir``, with its tokenizer and label names, in one write."""
    np.savez(archive := io.BytesIO(), **network.weights._asdict())
    row = {
        "tokenizer": [network.subwords.definition],
        "max_tokens": [network.subwords.max_tokens],
        "labels": [list(network.labels)],
        "vocabulary": pa.array([network.vocabulary], pa.list_(pa.int32())),
        "weights": [archive.getvalue()],
    }
    overwrite_table(spark.createDataFrame(pa.table(row)), model_dir)


def load_network(spark: SparkSession, model_dir: str) -> SubwordNetwork:
    """Load the latest fully written network from ``model_dir``. No other file is needed."""
    (row,) = read_saved_table(spark, model_dir, _SAVED_SCHEMA).toArrow().to_pylist()
    return SubwordNetwork(
        Subwords(row["tokenizer"], row["max_tokens"]),
        tuple(row["labels"]),
        np.array(row["vocabulary"], np.int32),
        Weights(**np.load(io.BytesIO(row["weights"]))),
    )


def to_embedding_indices(ids: pa.ListArray, vocabulary: np.ndarray) -> Texts:
    """Map lists of subword ids to embedding indices for the given ``vocabulary``."""
    tokens, lengths = Texts.from_lists(ids)
    return Texts(_lookup_embedding_indices(tokens, vocabulary), lengths)


def _examples(
    headlines: DataFrame, subwords: Subwords, tones: Sequence[str]
) -> DataFrame:
    """Build distinct examples: ``lot`` (row hash), ``label`` (index in ``tones``), ``tokens``."""
    require_columns(headlines, ["headline", "tone_label"], "the news table")

    @F.arrow_udf("array<int>")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = subwords.encoder()
        return (encode(texts.to_pylist()) for texts in batches)

    labelled_df = headlines.filter(headlines.tone_label.isin(*TONES)).select(
        "headline", "tone_label"
    )
    return labelled_df.distinct().select(
        F.xxhash64("headline", "tone_label").alias("lot"),
        (F.array_position(F.lit(list(tones)), F.col("tone_label")) - 1).alias("label"),
        tokenize("headline").alias("tokens"),
    )


def _find_frequent_subwords(examples_df: DataFrame, min_count: int) -> np.ndarray:
    counts_df = (
        examples_df.select(F.explode("tokens").alias("token")).groupBy("token").count()
    )
    frequent_df = counts_df.filter(counts_df["count"] >= min_count).select("token")
    return np.sort(frequent_df.toArrow()["token"].to_numpy())


def _lookup_embedding_indices(tokens: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    indices = np.searchsorted(vocabulary, tokens, "right")
    return np.where(np.append(-1, vocabulary)[indices] == tokens, indices, UNKNOWN)


def _train_weights(
    examples_df: DataFrame,
    count: int,
    vocabulary: np.ndarray,
    weights: Weights,
    settings: NetworkSettings,
) -> Weights:
    shards = math.ceil(count / settings.shard_rows)
    for epoch in range(settings.passes if shards else 0):
        weights = _train_and_average_shards(
            examples_df, shards, vocabulary, weights, epoch, settings
        )
    return weights


def _train_and_average_shards(
    examples_df: DataFrame,
    shards: int,
    vocabulary: np.ndarray,
    start: Weights,
    epoch: int,
    settings: NetworkSettings,
) -> Weights:
    """Train each shard for one epoch from the ``start`` weights and average the results.

    A subword's embedding is averaged only over the shards that contain it. Otherwise rare subwords
    would learn more slowly as the number of shards grows.
    """

    def train_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros((2, len(start.flat())))
        for shard in _iter_shards(batches):
            texts = to_embedding_indices(shard["tokens"].combine_chunks(), vocabulary)
            embedding_indices, trained = train_shard(
                start, texts, shard["label"].to_numpy(), epoch, settings
            )
            indexers = embedding_indices, *[...] * (len(start) - 1)
            for total, count, indexer, tensor in zip(
                start.shaped(totals), start.shaped(counts), indexers, trained
            ):
                total[indexer] += tensor
                count[indexer] += 1
        slots = np.flatnonzero(counts)
        yield pa.record_batch(
            {"slot": slots, "total": totals[slots], "shards": counts[slots]}
        )

    sharded_df = examples_df.withColumn("shard", F.pmod("lot", F.lit(shards)))
    # Shards are small but compute-heavy, so Spark must not coalesce their partitions.
    num_tasks = _tasks(shards, examples_df.sparkSession.sparkContext.defaultParallelism)
    sorted_df = sharded_df.repartitionById(
        num_tasks, sharded_df.shard.cast("int")
    ).sortWithinPartitions("shard")
    sums_df = sorted_df.mapInArrow(
        train_shards, "slot bigint, total double, shards double"
    )
    averaged_df = sums_df.groupBy("slot").agg(F.sum("total") / F.sum("shards"))
    slots, means = map(np.asarray, averaged_df.toArrow().columns)
    flat_weights = start.flat()
    flat_weights[slots] = means
    return start.shaped(flat_weights)


def _tasks(shards: int, cores: int) -> int:
    return max(min(shards, cores), math.ceil(shards / SHARDS_PER_TASK))


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield one table per shard, sorted by ``lot``. The input must be sorted by ``shard``."""

    def split_by_shard(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        _, offsets, sizes = np.unique(
            batch["shard"], return_index=True, return_counts=True
        )
        return map(batch.slice, offsets, sizes)

    chunks = (chunk for batch in batches for chunk in split_by_shard(batch))
    for _, shard_chunks in groupby(chunks, key=lambda chunk: chunk["shard"][0].as_py()):
        yield pa.Table.from_batches(shard_chunks).sort_by("lot")
