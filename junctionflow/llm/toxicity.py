"""Toxicity scoring with a bidirectional recurrent network applied to every window of a text.

The network is trained on a bounded sample of labelled documents and broadcast. Scoring is a single
pass over the corpus, with no shuffle.
"""

from functools import partial
from math import log

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from junctionflow.llm.joins import row_struct
from junctionflow.llm.runtime import map_texts, stored, to_utf8_bytes
from junctionflow.llm.text_classifier import Classifier, Hyperparameters, fit


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 5000,
    max_bytes: int = 12_000_000,
    design: Hyperparameters = Hyperparameters(),
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> Classifier:
    """Fit a classifier on whole texts whose id has the label 0 or 1 in `labels`.

    Training uses a seeded, stratified sample capped at `max_documents` texts (at most half per
    class) and `max_bytes` in total. Scores are then calibrated to the true class proportions. Null
    ids, texts and labels are skipped, and texts are deduplicated. If only one class is present, the
    model always predicts it. With no labelled texts, it predicts non-toxic for every input.
    """
    label = F.col(label_column).cast("int").alias("label")
    valid_labels = (
        labels.select(F.col(id_column).alias("id"), label)
        .filter("label IN (0, 1)")
        .distinct()
    )
    class_samples = [
        valid_labels.filter(F.col("label") == value)
        .orderBy(F.xxhash64(F.lit(seed), "id"))
        .limit(max_documents // 2)
        for value in (0, 1)
    ]
    texts = docs.select(
        F.col(id_column).alias("id"), to_utf8_bytes(text_column).alias("text")
    )
    # Safe to broadcast: the sample has at most `max_documents` ids.
    examples = texts.join(
        F.broadcast(class_samples[0].union(class_samples[1])), "id"
    ).select("text", "label")
    examples = stored(
        examples.filter(F.length("text").between(1, max_bytes)).distinct()
    )

    sort_keys = [F.xxhash64(F.lit(seed), "text"), "label"]
    cumulative_bytes = F.sum(F.length("text")).over(Window.orderBy(*sort_keys))
    sample = (
        examples.orderBy(*sort_keys)
        .limit(max_documents)
        .withColumn("filled", cumulative_bytes)
    )
    sample = sample.filter(F.col("filled") <= max_bytes).toArrow().sort_by("filled")

    sample_labels = sample["label"].to_numpy()
    model = fit(sample["text"].to_pylist(), sample_labels, design, seed)
    counts = dict(valid_labels.groupBy("label").count().collect())
    if 0 < (num_toxic := int(sample_labels.sum())) < len(sample_labels):
        model.shift_odds(
            log(counts[1] / counts[0])
            - log(num_toxic / (len(sample_labels) - num_toxic))
        )
    return model


def score_toxicity(
    docs: DataFrame, model: Classifier, text_column: str = "text"
) -> DataFrame:
    """Add a toxicity `score` column from 0 to 1, replacing any existing column of that name.

    The score depends only on the text and is the maximum over all its windows. Null texts and texts
    containing only whitespace and punctuation score 0.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score = map_texts(
        docs.sparkSession,
        partial(_score_texts, model=broadcast_model),
        text_column,
        "double",
    )
    return docs.withColumn("score", score)


def drop_toxic(
    docs: DataFrame, model: Classifier, threshold: float, text_column: str = "text"
) -> DataFrame:
    """Return the rows that score below `threshold`, with their original columns unchanged."""
    rows = docs.select(F.col(text_column).alias("text"), row_struct())
    return (
        score_toxicity(rows, model).filter(F.col("score") < threshold).select("row.*")
    )


def _score_texts(texts: list[bytes], model: Broadcast) -> pa.Array:
    return pa.array(model.value.scores(texts))
