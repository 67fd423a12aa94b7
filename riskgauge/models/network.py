"""Headline scoring with a pretrained language model exported to ONNX.

Requires the optional packages ``onnxruntime`` and ``tokenizers`` on the executors.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskgauge.columns import double_fields_ddl
from riskgauge.models.tone import LOGITS, MAX_TOKENS
from riskgauge.sources import files

TEXTS_PER_BATCH = 32
# Texts are sorted by length within each UDF call of this size to minimize padding per batch.
_TEXTS_PER_CALL = 2048


@dataclass(frozen=True)
class NetworkModel:
    """A shared folder with ``model.onnx``, ``tokenizer.json`` and ``config.json``."""

    uri: str
    labels: Sequence[str]
    max_tokens: int = MAX_TOKENS
    batch_size: int = TEXTS_PER_BATCH

    @classmethod
    def from_folder(cls, spark: SparkSession, model_dir: str) -> "NetworkModel":
        """Open a model directory, reading the label names from ``id2label`` in its config."""
        config = spark.read.text(
            files.child(model_dir, "config.json"), wholetext=True
        ).first()[0]
        names = json.loads(config)["id2label"]
        return cls(
            files.qualify_uri(spark, model_dir),
            [names[str(k)] for k in range(len(LOGITS))],
        )

    def with_logits(self, headlines_df: DataFrame) -> DataFrame:
        """Add ``token_count`` and the three logits. Each Python worker loads the model once."""
        predict_udf = predict_batch_udf(
            partial(load_network, self.uri, self.max_tokens, self.batch_size),
            return_type=StructType.fromDDL(
                f"token_count int, {double_fields_ddl(LOGITS)}"
            ),
            batch_size=_TEXTS_PER_CALL,
        )
        scored_df = headlines_df.withColumn("output", predict_udf("headline"))
        return scored_df.select(*headlines_df.columns, "output.*")


def load_network(
    uri: str, max_tokens: int, batch_size: int
) -> Callable[[np.ndarray], dict]:
    """Load the model on a worker and return a function from texts to token counts and logits."""
    import onnxruntime
    from tokenizers import Tokenizer

    filesystem, model_dir = files.get_worker_filesystem(uri)

    def read_bytes(name: str) -> bytes:
        with filesystem.open_input_stream(f"{model_dir}/{name}") as file:
            return file.read()

    tokenizer = Tokenizer.from_buffer(read_bytes("tokenizer.json"))
    pad_id = (tokenizer.padding or {}).get("pad_id", 0)
    tokenizer.no_padding()
    tokenizer.enable_truncation(max_tokens)
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    available = onnxruntime.get_available_providers()
    providers = [
        p for p in ("CUDAExecutionProvider", "CPUExecutionProvider") if p in available
    ]
    session = onnxruntime.InferenceSession(read_bytes("model.onnx"), options, providers)
    fields = {
        "input_ids": "ids",
        "attention_mask": "attention_mask",
        "token_type_ids": "type_ids",
    }
    input_fields = {spec.name: fields[spec.name] for spec in session.get_inputs()}

    def predict_batch(texts: np.ndarray) -> dict:
        encodings = [tokenizer.encode(text) for text in texts]
        lengths = np.array([len(encoding) for encoding in encodings], np.int32)
        logits = np.zeros((len(texts), len(LOGITS)))
        sorted_indices = np.argsort(lengths, kind="stable")
        for start in range(0, len(texts), batch_size):
            batch = sorted_indices[start : start + batch_size]
            for row in batch:
                encodings[row].pad(max(int(lengths[batch[-1]]), 1), pad_id=pad_id)
            input_feed = {
                name: np.array(
                    [getattr(encodings[row], field) for row in batch], np.int64
                )
                for name, field in input_fields.items()
            }
            logits[batch] = session.run(None, input_feed)[0]
        return {"token_count": lengths, **dict(zip(LOGITS, logits.T))}

    return predict_batch
