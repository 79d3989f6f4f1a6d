from __future__ import annotations

import numpy as np
import pytest

from linekin import ConfigError, DataCheckError
from linekin.operators.pretrained import PretrainedModel, trigram_model
from linekin.plans.embed import embed_pending
from linekin.queries.inputs import read_products
from linekin.queries.models import (
    MODEL_SETTING,
    WAREHOUSE_SETTING,
    hosted_model_embeddings,
)
from linekin.sources.table import Table
from tests.made_up import make_dataframe, line, write_tables


def make_tagged_model(run_tag: float) -> PretrainedModel:
    """Create a stub model that tags each embedding with the run that produced it."""
    return PretrainedModel(
        "marker",
        lambda: lambda texts: np.array([[len(text), run_tag] for text in texts]),
        4,
    )


def test_interrupted_run_resumes_without_reembedding_completed_texts(
    spark, warehouse, monkeypatch
):
    texts_df = make_dataframe(
        spark,
        [{"embed_text": "x" * length} for length in range(1, 61)] * 2,
        "embed_text string",
    )
    original_append = Table.append

    def append_then_interrupt(table, *args, **kwargs):
        original_append(table, *args, **kwargs)
        raise InterruptedError

    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(Table, "append", append_then_interrupt)
        embed_pending(
            warehouse, texts_df, make_tagged_model(1.0), texts_per_instalment=20
        )
    embedded_texts = {text for text, _ in warehouse.vectors.read().collect()}
    assert 0 < len(embedded_texts) < 60

    vectors = embed_pending(
        warehouse, texts_df, make_tagged_model(2.0), texts_per_instalment=20
    ).collect()
    assert sorted(vectors) == [
        ("x" * length, [length, 1 if "x" * length in embedded_texts else 2])
        for length in range(1, 61)
    ]
    with pytest.raises(DataCheckError, match="holds vectors of marker"):
        embed_pending(warehouse, texts_df, trigram_model())


def test_hosted_embeddings_require_model_setting_and_are_idempotent(
    spark, warehouse, awkward_dir, configured
):
    configured(WAREHOUSE_SETTING, warehouse.root)
    with pytest.raises(ConfigError, match=MODEL_SETTING):
        hosted_model_embeddings(spark, awkward_dir)
    configured(MODEL_SETTING, "trigrams:128")
    for _ in range(2):
        texts, vectors = zip(*hosted_model_embeddings(spark, awkward_dir).collect())
        assert warehouse.vectors.version().number == 1
    assert sorted(texts) == sorted(
        row.embed_text for row in read_products(spark, awkward_dir).collect()
    )
    assert np.allclose(vectors, trigram_model().load()(list(texts)), atol=1e-6)
    assert np.allclose(np.linalg.norm(vectors, axis=1), 1)


def encode_protobuf_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message."""

    def encode_varint(number: int) -> bytes:
        return (
            bytes([number])
            if number < 128
            else bytes([number & 127 | 128]) + encode_varint(number >> 7)
        )

    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += encode_varint(field_number << 3) + encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                encode_varint(field_number << 3 | 2)
                + encode_varint(len(payload))
                + payload
            )
    return encoded


def make_one_hot_onnx_model(vocab_size: int) -> bytes:
    """Build a serialized ONNX model with a single Gather node that one-hot encodes token IDs."""
    identity = encode_protobuf_message(
        (1, vocab_size),
        (1, vocab_size),
        (2, 1),
        (8, "identity"),
        (9, np.eye(vocab_size, dtype="<f4").tobytes()),
    )
    gather_node = encode_protobuf_message(
        (1, "identity"), (1, "input_ids"), (2, "states"), (4, "Gather")
    )
    input_info = encode_protobuf_message(
        (1, "input_ids"),
        (2, encode_protobuf_message((1, encode_protobuf_message((1, 7))))),
    )
    output_info = encode_protobuf_message(
        (1, "states"),
        (2, encode_protobuf_message((1, encode_protobuf_message((1, 1))))),
    )
    graph = encode_protobuf_message(
        (1, gather_node),
        (2, "one_hot"),
        (5, identity),
        (11, input_info),
        (12, output_info),
    )
    return encode_protobuf_message(
        (1, 8), (7, graph), (8, encode_protobuf_message((2, 13)))
    )


def test_onnx_model_does_not_truncate_long_text(spark, tmp_path, configured):
    pytest.importorskip("onnxruntime")
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"?": 0, "MUG": 1, "LID": 2}, unk_token="?")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "model.onnx").write_bytes(make_one_hot_onnx_model(3))
    write_tables(
        tmp_path,
        po_lines=[line("R1"), line("R2", product_description="MUG " * 700 + "LID")],
    )

    configured(MODEL_SETTING, f"onnx:{tmp_path}")
    configured(WAREHOUSE_SETTING, str(tmp_path / "warehouse"))
    embeddings = hosted_model_embeddings(spark, str(tmp_path)).collect()
    assert len(embeddings) == 2
    for text, vector in embeddings:
        tokens = text.split()
        assert vector[1:] == pytest.approx(
            [tokens.count("MUG") / len(tokens), tokens.count("LID") / len(tokens)]
        )
