"""Title encoders: text in, 384 unit-length doubles out, as Arrow-batched
pandas UDFs so the work runs in executor tasks over whole partitions.

* ``onnx_encoder(model_dir)``: a pretrained sentence encoder exported to
  ONNX (``model.onnx`` plus a ``tokenizer.json``), run with onnxruntime and
  mean-pooled over the attention mask.  The model is loaded once per
  Python worker, not once per batch.
* ``hashed_encoder()``: used when no model folder is given.  Word unigrams
  and bigrams plus character trigrams are hashed (xxhash64, signed) into 384
  buckets and the vector is unit-normalised.  Deterministic and free of
  downloads; titles sharing words land close together.
"""

from __future__ import annotations

import functools
import re

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

DIMENSION = 384
_WORD = re.compile(r"\w+", re.UNICODE)


def _hashed_vector(text: str) -> np.ndarray:
    import xxhash

    vec = np.zeros(DIMENSION, dtype=np.float64)
    words = _WORD.findall(text.lower())
    feats = words + [a + " " + b for a, b in zip(words, words[1:])]
    padded = f" {text.lower()} "
    feats += ["#" + padded[i:i + 3] for i in range(len(padded) - 2)]
    for f in feats:
        h = xxhash.xxh64_intdigest(f.encode("utf-8"))
        vec[h % DIMENSION] += 1.0 if (h >> 63) == 0 else -1.0
    norm = np.linalg.norm(vec)
    return vec / norm if norm > 0 else vec


def hashed_encoder():
    """Pandas UDF: title -> 384 doubles by signed feature hashing."""
    @pandas_udf("array<double>")
    def encode(titles: pd.Series) -> pd.Series:
        return pd.Series([_hashed_vector(t).tolist() for t in titles])
    return encode


@functools.lru_cache(maxsize=2)
def _load_onnx(model_dir: str):
    import onnxruntime
    from tokenizers import Tokenizer

    tok = Tokenizer.from_file(f"{model_dir}/tokenizer.json")
    tok.enable_truncation(max_length=256)
    tok.enable_padding()
    sess = onnxruntime.InferenceSession(f"{model_dir}/model.onnx", providers=["CPUExecutionProvider"])
    return tok, sess


def onnx_encoder(model_dir: str, batch_rows: int = 256):
    """Pandas UDF: title -> mean-pooled, unit-normalised sentence vector."""
    @pandas_udf("array<double>")
    def encode(titles: pd.Series) -> pd.Series:
        tok, sess = _load_onnx(model_dir)
        names = {i.name for i in sess.get_inputs()}
        out = []
        for s in range(0, len(titles), batch_rows):
            enc = tok.encode_batch(list(titles.iloc[s:s + batch_rows]))
            ids = np.asarray([e.ids for e in enc], dtype=np.int64)
            mask = np.asarray([e.attention_mask for e in enc], dtype=np.int64)
            feed = {"input_ids": ids, "attention_mask": mask}
            if "token_type_ids" in names:
                feed["token_type_ids"] = np.zeros_like(ids)
            hidden = sess.run(None, feed)[0]
            m = mask[:, :, None].astype(np.float64)
            pooled = (hidden * m).sum(axis=1) / np.maximum(m.sum(axis=1), 1e-9)
            pooled /= np.maximum(np.linalg.norm(pooled, axis=1, keepdims=True), 1e-12)
            out.extend(pooled.tolist())
        return pd.Series(out)
    return encode


def encode_titles(title: Column, model_dir: str | None = None) -> Column:
    """Column expression encoding ``title`` with the chosen encoder."""
    return (onnx_encoder(model_dir) if model_dir else hashed_encoder())(title)
