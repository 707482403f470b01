"""Encode a text column into vectors.

A caller supplies a sentence encoder as a factory returning a function from a
NumPy array of texts to a 2-D array of vectors; it runs on the executors in
Arrow batches through ``predict_batch_udf`` (the model is built once per
Python worker).  Without an encoder, a lexical hashing encoder built from
MLlib feature transformers (JVM-side) gives unit-length vectors, so rankings
reflect shared words rather than meaning.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, Normalizer, RegexTokenizer
from pyspark.ml.functions import predict_batch_udf, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EncoderFactory = Callable[[], Callable[[np.ndarray], np.ndarray]]
DEFAULT_DIM = 32


def encode_texts(
    df: DataFrame,
    text_col: str,
    out_col: str = "embedding",
    encoder: EncoderFactory | None = None,
    dim: int = DEFAULT_DIM,
    batch_size: int = 256,
) -> DataFrame:
    """Add ``out_col`` (array<float>) encoding ``text_col``; null text gives null."""
    if encoder is not None:
        udf = predict_batch_udf(encoder, return_type=T.ArrayType(T.FloatType()), batch_size=batch_size,
                                input_tensor_shapes=None)
        # The batch UDF sees every row; null texts are encoded as empty text
        # and their vectors dropped afterwards.
        encoded = udf(F.coalesce(F.col(text_col), F.lit("")))
        return df.withColumn(out_col, F.when(F.col(text_col).isNotNull(), encoded))
    tokens, counts, unit = f"_{out_col}_tok", f"_{out_col}_tf", f"_{out_col}_unit"
    model = Pipeline(
        stages=[
            RegexTokenizer(inputCol="_text_filled", outputCol=tokens, pattern=r"\W+", toLowercase=True),
            HashingTF(inputCol=tokens, outputCol=counts, numFeatures=dim),
            Normalizer(inputCol=counts, outputCol=unit, p=2.0),
        ]
    ).fit(df.limit(0).withColumn("_text_filled", F.lit("")))
    filled = df.withColumn("_text_filled", F.coalesce(F.col(text_col), F.lit("")))
    encoded = model.transform(filled)
    vec = vector_to_array(F.col(unit), dtype="float32")
    return encoded.withColumn(out_col, F.when(F.col(text_col).isNotNull(), vec)).drop(
        "_text_filled", tokens, counts, unit
    )
