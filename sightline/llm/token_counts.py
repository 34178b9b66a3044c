"""Token counts of documents without building their token ids.

No piece of the vocabulary continues over a blank, so a text's count is the
sum over its blank-separated stretches. Each block of documents lists its
distinct stretches, counts the pieces of each once, and joins the counts to
the documents' stretch frequencies.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.bpe import vocabulary_path
from sightline.llm.corpus import read_corpus, text_blocks
from sightline.session import ship_package

MODEL = "piece_bpe_32k.model"
LIMIT = 4096
STRETCH = re.compile(" *[^ ]+| +$")
BLANK_SIGN = "▁"      # how the vocabulary writes a blank


@lru_cache(maxsize=2)
def _model(path: str):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    crossing = [p for p in map(model.id_to_piece, range(model.vocab_size()))
                if BLANK_SIGN in p.lstrip(BLANK_SIGN)]
    if crossing:
        raise ValueError(f"pieces continue over a blank, texts can't be split: {crossing[:5]}")
    return model


def piece_counts(stretches: list[str], path: str) -> np.ndarray:
    """Number of pieces of each stretch; all begin with a blank, which the model adds itself."""
    model = _model(path)
    counts = np.fromiter(map(len, model.encode([s[1:] for s in stretches], num_threads=1)),
                         np.int64, len(stretches))
    return np.where(np.array(stretches, object) == " ", 1, counts)


def block_counts(texts: list[str], path: str) -> np.ndarray:
    """Token count of each text."""
    found = [STRETCH.findall(" " + t.replace(BLANK_SIGN, " ")) if t else [] for t in texts]
    owner = np.repeat(np.arange(len(texts)), [len(f) for f in found])
    distinct: dict[str, int] = {}
    codes = np.array([distinct.setdefault(s, len(distinct)) for f in found for s in f], np.int64)
    if not distinct:
        return np.zeros(len(texts), np.int64)
    pairs, times = np.unique(owner * len(distinct) + codes, return_counts=True)
    pieces = piece_counts(list(distinct), path)[pairs % len(distinct)] * times
    return np.bincount(pairs // len(distinct), pieces, len(texts)).astype(np.int64)


def token_counts(docs: DataFrame, path: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of whole texts; NULL and empty texts have 0 of both."""
    ship_package(docs.sparkSession)

    def run(batches):
        for batch in batches:
            texts = batch["text"].fillna("").tolist()
            for start, stop in text_blocks(texts):
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[start:stop],
                                    "n_bytes": batch["n_bytes"].iloc[start:stop],
                                    "n_tokens": block_counts(texts[start:stop], path)})
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return docs.select("doc_id", size, "text").mapInPandas(
        run, "doc_id long, n_bytes long, n_tokens long")


def token_count_report(spark: SparkSession, root: str) -> DataFrame:
    """Size and token count of every document, and whether it exceeds the context limit."""
    counts = token_counts(read_corpus(spark, root, "documents"), vocabulary_path(MODEL))
    return counts.withColumn("over_limit", F.col("n_tokens") > LIMIT)
