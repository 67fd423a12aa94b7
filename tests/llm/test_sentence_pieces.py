import os
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from riskgauge.llm import queries
from riskgauge.llm.sentence_pieces import decode_tokens, encode_texts, load_model
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_edge_case_documents


@pytest.fixture(scope="module")
def bpe_file():
    return Path(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL_FILE)


def random_strings(alphabet, count=1500):
    rng = random.Random(10)
    return ["".join(rng.choices(alphabet, k=rng.randint(0, 30))) for _ in range(count)]


def assert_matches_sentencepiece(spark, df, model_file):
    model = load_model(model_file)
    processor = SentencePieceProcessor(model_file=str(model_file))
    rows = decode_tokens(encode_texts(df, model), model).collect()
    assert len(rows) == df.count()
    for row in rows:
        assert row.token_ids == processor.encode(row.text or ""), row.text
        assert row.decoded == processor.decode(row.token_ids), row.text
        assert row.n_tokens == len(row.token_ids)
        assert row.round_trip == (row.decoded == (row.text or ""))


def write_synthetic_model(path, model_type, byte_fallback, remove_extra_whitespaces):
    """Write a SentencePiece model with synthetic pieces and scores, and return its path."""
    rng = random.Random(11)
    proto = ModelProto()
    piece_types = ModelProto.SentencePiece
    proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback = (
        model_type,
        byte_fallback,
    )
    proto.normalizer_spec.remove_extra_whitespaces = remove_extra_whitespaces
    proto.pieces.add(piece="<unk>", type=piece_types.UNKNOWN)
    for byte in range(256 * byte_fallback):
        proto.pieces.add(piece=f"<0x{byte:02X}>", type=piece_types.BYTE)
    subwords = (
        "▁" * (n % 3 == 0) + "".join(rng.choices("abc", k=n % 4 + 1)) for n in range(90)
    )
    for piece in dict.fromkeys([*"▁abc", *subwords]):
        proto.pieces.add(piece=piece, score=-rng.randint(4, 40) / 4)
    path.write_bytes(proto.SerializeToString())
    return path


def test_query_matches_sentencepiece_and_round_trips(spark, sample_dir, bpe_file):
    processor = SentencePieceProcessor(model_file=str(bpe_file))
    docs_df = queries.read_corpus_table(spark, sample_dir, "documents")
    rows = queries.piece_encodings(spark, sample_dir).join(docs_df, "doc_id").collect()
    assert len(rows) == docs_df.count()
    assert all(
        row.round_trip and row.token_ids == processor.encode(row.text) for row in rows
    )


def test_edge_case_rows_and_whitespace_match_sentencepiece(spark, bpe_file):
    fragments = [
        *"aaeinrst  \n\r\t.;)=-1é漢▁\U0001f9ff",
        " " * 7,
        "the",
        "<s>",
        "<0x0A>",
        "ing",
    ]
    df = documents(
        spark, random_strings(fragments) + [" " * n + "x" for n in range(70)]
    )
    df = make_edge_case_documents(spark, "token_ids", "decoded").unionByName(
        df, allowMissingColumns=True
    )
    assert_matches_sentencepiece(spark, df, bpe_file)
    assert encode_texts(documents(spark, []), load_model(bpe_file)).count() == 0


@pytest.mark.parametrize("model_type", [TrainerSpec.UNIGRAM, TrainerSpec.BPE])
@pytest.mark.parametrize(("byte_fallback", "squeeze"), [(True, False), (False, True)])
def test_synthetic_models_match_sentencepiece(
    spark, tmp_path, model_type, byte_fallback, squeeze
):
    model_file = write_synthetic_model(
        tmp_path / "pieces.model", model_type, byte_fallback, squeeze
    )
    df = documents(spark, random_strings("aaabbbccc  é\n") + EDGE_CASE_TEXTS[:7])
    assert_matches_sentencepiece(spark, df, model_file)


def test_decodes_null_control_and_invalid_token_ids(spark, bpe_file):
    model = load_model(bpe_file)
    word_id = model.ids[" Hello"]
    invalid_byte_id = model.byte_ids[0xFF]
    ids = [
        None,
        [],
        [1, 2],
        [1, word_id, word_id, 2],
        [None],
        [-5, 10**6],
        [word_id, invalid_byte_id],
    ]
    df = spark.createDataFrame([(row,) for row in ids], "token_ids array<int>")
    decoded = [
        row[0] for row in decode_tokens(df, model).select(F.col("decoded")).collect()
    ]
    assert decoded == ["", "", "", "Hello Hello", " ⁇ ", " ⁇  ⁇ ", "Hello�"]


def test_rejects_pieces_that_span_words(tmp_path):
    proto = ModelProto()
    proto.pieces.add(piece="▁of▁the")
    (tmp_path / "phrases.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="spans words"):
        load_model(tmp_path / "phrases.model")
