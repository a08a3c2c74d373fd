"""Feature extraction with a frozen network, run as batched inference next to the data.

The network is built once per Python worker and applied to Arrow batches of
rows (``predict_batch_udf``), so only the model's weights are shipped, never
the data. Any network that maps a batch of flat input vectors to a batch of
feature vectors can be plugged in; the default is a fixed random-feature
layer, which keeps the information of its input for a linear probe.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PredictFn = Callable[[np.ndarray], np.ndarray]


def random_feature_network(in_dim: int, out_dim: int = 256, seed: int = 0, mean: float = 0.5,
                           std: float = 0.5) -> Callable[[], PredictFn]:
    """A frozen layer relu(((x - mean) / std) W + b) with weights drawn from ``seed``; returns a model factory.

    ``mean`` and ``std`` are the input normalization applied before the
    layer, as image networks do with their pixels.
    """
    def make() -> PredictFn:
        rng = np.random.default_rng(seed)
        w = rng.normal(0.0, 1.0 / np.sqrt(in_dim), (in_dim, out_dim)).astype(np.float32)
        b = rng.normal(0.0, 0.1, out_dim).astype(np.float32)

        def predict(x: np.ndarray) -> np.ndarray:
            z = (x.astype(np.float32) - np.float32(mean)) / np.float32(std)
            return np.maximum(z @ w + b, 0.0)
        return predict
    return make


def embed(df: DataFrame, inputs: str | Column, in_dim: int, make_model: Callable[[], PredictFn],
          out: str = "features", batch_size: int = 32) -> DataFrame:
    """Add ``out`` (array<float>): the model applied to the flat ``in_dim`` input vectors, in batches."""
    from pyspark.ml.functions import predict_batch_udf

    model = predict_batch_udf(make_model, return_type=T.ArrayType(T.FloatType()), batch_size=batch_size,
                              input_tensor_shapes=[[in_dim]])
    col = F.col(inputs) if isinstance(inputs, str) else inputs
    return df.withColumn(out, model(col))
