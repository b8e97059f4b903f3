"""Scoring with user-supplied code, such as a third-party sentiment model."""

import json
import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.functions import lower, pandas_udf, signum

from hustings.files import Folder
from hustings.operators.sizing import is_small
from hustings.scratch import new_scratch_path

Scorer = Callable[[str], tuple[float, float]]
BatchScorer = Callable[[list[str]], Sequence[tuple[float, float]]]
ModelLoader = Callable[[], BatchScorer]


def with_custom_scores(df: DataFrame, scorer: Scorer) -> DataFrame:
    """Add ``polarity`` and ``subjectivity`` by applying ``scorer`` to the ``text`` column.

    The scorer receives one lowercased, non-null text at a time; null text gets null scores.
    Texts are transferred in Arrow batches, with no shuffle.
    """
    return with_batch_scores(
        df, lambda: lambda texts: [tuple(scorer(text)) for text in texts]
    )


def with_batch_scores(
    df: DataFrame,
    load_model: ModelLoader,
    batch_texts: int = 256,
    batch_chars: int = 1 << 18,
) -> DataFrame:
    """Like :func:`with_custom_scores`, but with batch inference for a model that is slow to load.

    ``load_model`` runs on the executors, once per task with non-null text, so the model itself need
    not be picklable. It returns a function that maps a list of texts to their score pairs.

    Texts are batched by length, up to ``batch_texts`` texts and ``batch_chars`` characters when
    padded to the longest. A text over that limit gets its own batch and is not truncated.
    """
    if min(batch_texts, batch_chars) < 1:
        raise ValueError("a batch must have room for a text")

    def iter_batch_indices(texts: pd.Series) -> Iterator[np.ndarray]:
        lengths = texts.dropna().map(len).sort_values(ascending=False)
        start = 0
        while start < len(lengths):
            batch_size = np.clip(
                batch_chars // max(lengths.iloc[start], 1), 1, batch_texts
            )
            yield lengths.index[start : start + batch_size].to_numpy()
            start += batch_size

    @pandas_udf("polarity DOUBLE, subjectivity DOUBLE")
    def score_task(arrow_batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = None
        for texts in arrow_batches:
            scores = np.full((len(texts), 2), np.nan)
            for indices in iter_batch_indices(texts):
                model = load_model() if model is None else model
                batch_scores = np.array(model(texts[indices].tolist()), np.float64)
                if batch_scores.shape != (len(indices), 2):
                    raise ValueError(
                        f"{len(indices)} texts got scores of shape {batch_scores.shape}"
                    )
                scores[indices] = batch_scores
            yield pd.DataFrame(scores, columns=["polarity", "subjectivity"])

    base_df = df.drop("polarity", "subjectivity")
    return base_df.withColumn("scores", score_task(lower("text"))).select(
        *base_df.columns, "scores.*"
    )


def sign_count_model(lexicon: DataFrame) -> ModelLoader:
    """Return a loader for a simple model that compares positive and negative token counts.

    Tokens are split on whitespace and keep their punctuation, so emoticons count. A small lexicon
    is serialized in the task closure. A larger one is distributed through shared storage.
    """
    signs_df = lexicon.where("valence != 0").select(
        "word", signum("valence").alias("sign")
    )
    inline_signs, file_names = (
        (dict(signs_df.collect()), [])
        if is_small(lexicon)
        else ({}, _distribute_to_executors(signs_df))
    )
    token_pattern = re.compile(r"[^ \t\r\n]+")

    def load_model() -> BatchScorer:
        signs = dict(inline_signs)
        for name in file_names:
            with open(SparkFiles.get(name), "rb") as lines:
                signs.update(
                    (entry["word"], entry["sign"]) for entry in map(json.loads, lines)
                )

        def score(text: str) -> tuple[float, float]:
            tokens = token_pattern.findall(text)
            token_signs = [signs[token] for token in tokens if token in signs]
            return (
                (sum(token_signs) / len(token_signs), len(token_signs) / len(tokens))
                if token_signs
                else (0.0, 0.0)
            )

        return lambda texts: list(map(score, texts))

    return load_model


def sign_count_scorer(lexicon: DataFrame) -> Scorer:
    """Wrap :func:`sign_count_model` as a single-text scorer that loads the model on first call."""
    load_model = sign_count_model(lexicon)
    model_cache = []

    def score(text: str) -> tuple[float, float]:
        if not model_cache:
            model_cache.append(load_model())
        return model_cache[0]([text])[0]

    return score


def _distribute_to_executors(df: DataFrame) -> list[str]:
    """Distribute ``df`` to executors as JSON Lines files and return their ``SparkFiles`` names."""
    spark = df.sparkSession
    folder = Folder(spark, new_scratch_path(spark, "dictionary"))
    df.write.json(folder.path, compression="none")
    file_names = folder.glob("part-*.json")
    for name in file_names:
        spark.sparkContext.addFile(f"{folder.uri}/{name}")
    return file_names
