"""Embedding vectors: unit-length scaling and text encoders run in Arrow batches.

Vectors are ``ARRAY<FLOAT>``. Normalising them once makes cosine similarity a
plain dot product. Text is encoded by a caller-supplied encoder inside an
iterator ``pandas_udf``, so the encoder is built once per task and fed batches.
The default encoder is a deterministic feature-hashing encoder (token and
character-trigram counts hashed into a fixed number of dimensions), which needs
no model files; any sentence encoder with ``encode(list[str]) -> ndarray`` can
be passed instead.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .geometry import computed_once


def l2_norm(v: Column) -> Column:
    """L2 length in double precision; NULL for a NULL vector or one with a NULL element."""
    return F.sqrt(F.aggregate(v, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def normalize(df: DataFrame, vec_col: str, out_col: str = "unit", norm_col: str = "norm") -> DataFrame:
    """Add the unit vector (FLOAT elements) and its norm; zero vectors stay zero."""
    d = computed_once(df.withColumn(norm_col, l2_norm(F.col(vec_col))), df.columns + [norm_col])
    n = F.col(norm_col)
    unit = (
        F.when(n.isNull(), F.lit(None))
        .when(n == 0, F.transform(F.col(vec_col), lambda x: F.lit(0.0).cast("float")))
        .otherwise(F.transform(F.col(vec_col), lambda x: (x.cast("double") / n).cast("float")))
    )
    return d.withColumn(out_col, unit)


class HashingEncoder:
    """Deterministic bag-of-features text encoder (no model files needed).

    Lower-cased word tokens and character trigrams of each word are hashed
    (CRC32) into ``dim`` buckets with a sign bit, then summed. Equal texts give
    equal vectors, and texts sharing words get similar ones.
    """

    def __init__(self, dim: int = 256):
        self.dim = dim

    def _features(self, text: str):
        for tok in re.findall(r"[a-z0-9]+", text.lower()):
            yield tok
            padded = f"#{tok}#"
            for i in range(len(padded) - 2):
                yield padded[i:i + 3]

    def encode(self, texts: list[str]) -> np.ndarray:
        out = np.zeros((len(texts), self.dim), dtype=np.float32)
        for i, t in enumerate(texts):
            if not t:
                continue
            for f in self._features(t):
                h = zlib.crc32(f.encode("utf-8"))
                out[i, h % self.dim] += 1.0 if (h >> 31) & 1 else -1.0
        return out


def embed_column(text: Column, encoder_factory: Callable[[], object] = HashingEncoder, batch_size: int = 64) -> Column:
    """Unit-length embedding of a text column, encoded in batches on the executors.

    ``encoder_factory`` is called once per task; the encoder's ``encode`` gets
    lists of at most ``batch_size`` texts. NULL text gives a NULL vector; a
    zero vector stays zero.
    """

    @F.pandas_udf("array<float>")
    def _embed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        enc = encoder_factory()
        for s in batches:
            texts = s.tolist()
            rows: list = [None] * len(texts)
            idx = [i for i, t in enumerate(texts) if t is not None]
            for start in range(0, len(idx), batch_size):
                chunk = idx[start:start + batch_size]
                vecs = np.asarray(enc.encode([texts[i] for i in chunk]), dtype=np.float64)
                norms = np.linalg.norm(vecs, axis=1, keepdims=True)
                unit = np.divide(vecs, norms, out=np.zeros_like(vecs), where=norms > 0).astype(np.float32)
                for j, i in enumerate(chunk):
                    rows[i] = unit[j]
            yield pd.Series(rows, dtype=object)

    return _embed(text)
