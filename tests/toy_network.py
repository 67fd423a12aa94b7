"""A toy network for the tests, since no pretrained weights are available.

The ``tone_vocab`` table is compiled into the files of an exported network (an ONNX graph, a
tokenizer and a configuration), which must reproduce the scores of the vocabulary model.
"""

import json

import numpy as np
from pyspark.sql import SparkSession
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

from riskgauge.models.tone import LOGITS
from riskgauge.plans import sentiment
from riskgauge.runtime import collect_bounded, create_scratch_dir
from riskgauge.sources import files

MAX_TERMS = 100_000
_INT64, _DOUBLE = 7, 11


def write_toy_model(spark: SparkSession, data_dir: str) -> str:
    """Write the model directory to shared scratch space and return its path."""
    model = sentiment.supplied_tone_model(spark, data_dir)
    vocab_rows = collect_bounded(
        model.vocab.select("term", *LOGITS), MAX_TERMS, "tone_vocab"
    )
    token_ids = {
        "[UNK]": 0,
        **{row.term: token_id for token_id, row in enumerate(vocab_rows, 1)},
    }
    tokenizer = Tokenizer(models.WordLevel(token_ids, unk_token="[UNK]"))
    tokenizer.normalizer = normalizers.Sequence(
        [normalizers.Replace(Regex("[^A-Za-z0-9]+"), " "), normalizers.Lowercase()]
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    file_contents = {
        "model.onnx": _build_embedding_sum_model(
            np.array([(0, 0, 0), *(row[1:] for row in vocab_rows)], "<f8")
        ),
        "tokenizer.json": tokenizer.to_str().encode(),
        "config.json": json.dumps({"id2label": dict(enumerate(model.labels))}).encode(),
    }
    model_dir = create_scratch_dir(spark, "network")
    filesystem, base_path = files.get_worker_filesystem(
        files.qualify_uri(spark, model_dir)
    )
    for file_name, content in file_contents.items():
        with filesystem.open_output_stream(f"{base_path}/{file_name}") as file:
            file.write(content)
    return model_dir


def _build_embedding_sum_model(embeddings: np.ndarray) -> bytes:
    """Build a serialized ONNX model whose logits are the sum of the unmasked token embeddings.

    The ``onnx`` package is not installed, so the protobuf messages are encoded by field number.
    """

    def encode_node(
        op_type: str, inputs: list[str], output: str, *attributes: bytes
    ) -> bytes:
        io_fields = [*((1, name) for name in inputs), (2, output)]
        return _encode_protobuf_message(
            *io_fields, (4, op_type), *((5, attribute) for attribute in attributes)
        )

    def encode_value_info(name: str, element_type: int) -> bytes:
        return _encode_protobuf_message(
            (1, name),
            (
                2,
                _encode_protobuf_message(
                    (1, _encode_protobuf_message((1, element_type)))
                ),
            ),
        )

    embedding_tensor = _encode_protobuf_message(
        *((1, dim) for dim in embeddings.shape),
        (2, _DOUBLE),
        (8, "embeddings"),
        (9, embeddings.tobytes()),
    )
    cast_attribute = _encode_protobuf_message((1, "to"), (3, _DOUBLE), (20, 2))
    equation_attribute = _encode_protobuf_message(
        (1, "equation"), (4, "btc,bt->bc"), (20, 3)
    )
    graph = _encode_protobuf_message(
        (1, encode_node("Gather", ["embeddings", "input_ids"], "embedded")),
        (1, encode_node("Cast", ["attention_mask"], "mask", cast_attribute)),
        (1, encode_node("Einsum", ["embedded", "mask"], "logits", equation_attribute)),
        (2, "tone"),
        (5, embedding_tensor),
        (11, encode_value_info("input_ids", _INT64)),
        (11, encode_value_info("attention_mask", _INT64)),
        (12, encode_value_info("logits", _DOUBLE)),
    )
    return _encode_protobuf_message(
        (1, 8), (7, graph), (8, _encode_protobuf_message((2, 17)))
    )


def _encode_protobuf_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
