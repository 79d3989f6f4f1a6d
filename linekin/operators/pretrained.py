"""Generate text embeddings with a user-supplied model."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from linekin.errors import require_choice
from linekin.operators.kernels import matrix_to_list_array
from linekin.spec import TEXT, VECTOR

Encoder = Callable[[list[str]], np.ndarray]


@dataclass(frozen=True)
class PretrainedModel:
    """An embedding model. ``load`` runs once per task and returns an encoder that outputs one matrix row per text."""

    name: str
    load: Callable[[], Encoder]
    batch_size: int = 256

    def embed(self, df: DataFrame, text_col: str = TEXT) -> DataFrame:
        """Compute the ``embedding`` column from ``text_col``, treating nulls as empty strings."""
        load, batch_size = self.load, self.batch_size

        @arrow_udf("array<float>")
        def embed_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = load()
            for batch in batches:
                texts = batch.fill_null("").to_pylist()
                chunks = [
                    encode(texts[start : start + batch_size])
                    for start in range(0, len(texts), batch_size)
                ]
                yield matrix_to_list_array(np.concatenate(chunks, dtype=np.float32))

        return df.withColumn(VECTOR, embed_batches(text_col))


def get_pretrained_model(name: str) -> PretrainedModel:
    """Return the model for ``name``, either ``onnx:<directory>`` or ``trigrams:<dimensions>``."""
    model_type, _, argument = name.partition(":")
    require_choice("the kind of model", model_type, ("onnx", "trigrams"))
    return (
        onnx_model(argument) if model_type == "onnx" else trigram_model(int(argument))
    )


def onnx_model(model_dir: str, window_size: int = 256) -> PretrainedModel:
    """A sentence encoder exported as ``model.onnx`` and ``tokenizer.json`` to a folder that executors can read.

    A text's vector is the mean of its token vectors. A text of more than ``window`` tokens is read
    window by window, so all of it counts.
    """

    def load() -> Encoder:
        import onnxruntime
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(f"{model_dir}/tokenizer.json")
        tokenizer.no_padding()
        tokenizer.no_truncation()
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(f"{model_dir}/model.onnx", options)

        def tokenize_into_windows(text: str) -> list[list[int]]:
            encoding = tokenizer.encode(text, add_special_tokens=False)
            encoding.truncate(window_size - tokenizer.num_special_tokens_to_add(False))
            encoding = tokenizer.post_process(encoding)
            return [window.ids for window in (encoding, *encoding.overflowing)]

        def encode(texts: list[str]) -> np.ndarray:
            text_indices, windows = zip(
                *[
                    (i, ids)
                    for i, text in enumerate(texts)
                    for ids in tokenize_into_windows(text)
                ]
            )
            lengths = np.array([len(ids) for ids in windows])
            mask = np.arange(max(lengths.max(), 1)) < lengths[:, None]
            input_ids = np.zeros(mask.shape, np.int64)
            input_ids[mask] = np.concatenate(windows)
            inputs = {
                "input_ids": input_ids,
                "attention_mask": mask.astype(np.int64),
                "token_type_ids": np.zeros_like(input_ids),
            }
            hidden_states = session.run(
                None, {node.name: inputs[node.name] for node in session.get_inputs()}
            )[0]
            sums = np.zeros((len(texts), hidden_states.shape[2]))
            np.add.at(
                sums, list(text_indices), (hidden_states * mask[:, :, None]).sum(axis=1)
            )
            return sums / np.maximum(np.bincount(text_indices, lengths), 1)[:, None]

        return encode

    return PretrainedModel(f"onnx:{model_dir}", load, batch_size=32)


def trigram_model(dimensions: int = 128) -> PretrainedModel:
    """Create a hashed character trigram model. It needs no weights, so deployments can be tested without a real one."""

    def encode(texts: list[str]) -> np.ndarray:
        padded = [f" {text.lower()} ".encode() for text in texts]
        byte_values = np.frombuffer(b"".join(padded), np.uint8).astype(np.int64)
        text_indices = np.repeat(np.arange(len(texts)), list(map(len, padded)))
        hashes = (
            byte_values[:-2] << 16 | byte_values[1:-1] << 8 | byte_values[2:]
        ) * 2654435761 >> 16
        signs = (2 * (hashes & 1) - 1) * (text_indices[:-2] == text_indices[2:])
        flat_indices = text_indices[:-2] * dimensions + (hashes >> 1) % dimensions
        vectors = np.bincount(flat_indices, signs, len(texts) * dimensions).reshape(
            -1, dimensions
        )
        return vectors / np.maximum(
            np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12
        )

    return PretrainedModel(f"trigrams:{dimensions}", lambda: encode, batch_size=2_000)
