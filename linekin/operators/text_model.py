"""Text embeddings fitted on the catalogue itself, so that vector search needs no hosted model.

Each text's TF-IDF vector is projected to a few hundred dimensions by signed feature hashing (Weinberger
et al., 2009), which approximately preserves cosine similarity. Fitting is a single aggregation that
computes the document frequency of each token bucket.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    count,
    explode,
    lit,
    pmod,
    regexp_replace,
    size,
    when,
    xxhash64,
)

from linekin.functions.text import (
    FRAGMENT_SEPARATOR,
    NAME_SEPARATOR,
    token_hashes,
    tokens,
)
from linekin.operators.kernels import matrix_to_list_array
from linekin.spec import DEFAULT_SPEC, TEXT, VECTOR, MatchSpec

DIMENSIONS = 512

# The low 20 bits of a token's 64-bit hash select its bucket, so the model is at most 8 MB. Each subsequent
# group of 11 bits selects a sign and a position within one quarter of the vector.
_BUCKET_BITS = 20
_QUARTERS = 4
_QUARTER_BITS = 11


@dataclass(frozen=True)
class TextModel:
    """Hashed TF-IDF model fitted on ``text_count`` texts.

    ``frequencies`` holds the document frequency (``texts``) of each token ``bucket``.
    """

    frequencies: DataFrame
    text_count: int
    field_names: tuple[str, ...]
    name: str = "unsaved"

    @classmethod
    def fit(cls, texts: DataFrame, spec: MatchSpec = DEFAULT_SPEC) -> TextModel:
        """Fit the model on distinct texts. Labels and ids are not read."""
        text_tokens = texts.select(
            explode(
                array_distinct(_tokenize_field_values(TEXT, spec.text_fields))
            ).alias("token")
        )
        bucket = pmod(xxhash64("token"), lit(2**_BUCKET_BITS)).alias("bucket")
        return cls(
            text_tokens.groupBy(bucket).agg(count("*").alias("texts")),
            texts.count(),
            spec.text_fields,
        )

    def embed(self, rows: DataFrame, text_col: str = TEXT) -> DataFrame:
        """Add an L2-normalized ``embedding`` for any text, seen or unseen. Texts without tokens get a zero vector."""
        doc_freqs = np.zeros(2**_BUCKET_BITS)
        frequencies = self.frequencies.toArrow()
        doc_freqs[frequencies["bucket"].to_numpy()] = frequencies["texts"].to_numpy()
        idf = np.log1p(
            (np.maximum(self.text_count - doc_freqs, 0) + 0.5) / (doc_freqs + 0.5)
        )
        # Both vectors in a dot product are weighted, so take the square root to count a shared token's IDF once.
        broadcast_weights = rows.sparkSession.sparkContext.broadcast(np.sqrt(idf))

        @arrow_udf("array<float>")
        def embed_batch(hashed_texts: pa.Array) -> pa.Array:
            hashes = pc.list_flatten(hashed_texts).to_numpy()
            row_offsets = np.repeat(
                np.arange(len(hashed_texts)) * DIMENSIONS,
                pc.list_value_length(hashed_texts),
            )
            weights = broadcast_weights.value[hashes % 2**_BUCKET_BITS]
            width = DIMENSIONS // _QUARTERS
            vectors = np.zeros((len(hashed_texts), DIMENSIONS))
            for quarter in range(_QUARTERS):
                bits = hashes >> (_BUCKET_BITS + quarter * _QUARTER_BITS)
                positions = row_offsets + quarter * width + (bits >> 1) % width
                np.add.at(
                    vectors.ravel(), positions, np.where(bits & 1, weights, -weights)
                )
            vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
            return matrix_to_list_array(vectors.astype(np.float32))

        text_tokens = _tokenize_field_values(text_col, self.field_names)
        if text_col != TEXT:
            # If a query contains only a field name, fall back to searching for the tokens of that name.
            text_tokens = when(size(text_tokens) > 0, text_tokens).otherwise(
                tokens(text_col)
            )
        return rows.withColumn(VECTOR, embed_batch(token_hashes(text_tokens)))


def _tokenize_field_values(text_col: str, field_names: tuple[str, ...]) -> Column:
    name_pattern = "|".join(re.escape(name.lower()) for name in field_names)
    return tokens(
        regexp_replace(
            text_col,
            f"(^|{re.escape(FRAGMENT_SEPARATOR)})({name_pattern}){NAME_SEPARATOR}",
            " ",
        )
    )
