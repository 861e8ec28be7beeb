"""Toxicity scoring with a string-kernel support vector machine.

The SVM (:mod:`parcelmill.llm.sentence_svm`) is trained on a bounded sample of labelled texts and
then scores every sentence in the corpus without a shuffle. Each task evaluates the kernel once
per distinct word. A text's score is the maximum of its sentence scores, so text length neither
dilutes nor inflates it.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, expr, length, xxhash64

from parcelmill.llm.sentence_svm import ToxicityModel, fit
from parcelmill.llm.sentences import Sentences
from parcelmill.llm.tables import select_id_and_text, deduplicate_by_id
from parcelmill.llm.words import WordCache, iter_chunks

# Slope of the sigmoid that maps margins to scores; a margin of 1 scores 0.95.
_SIGMOID_SCALE = 3.0


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 3000,
    sample_chars: int = 3_000_000,
    num_landmarks: int = 512,
    penalty: float = 4.0,
) -> ToxicityModel:
    """Train a model on the documents (doc_id, text) labelled 0 or 1 in ``labels`` (doc_id, toxic).

    Training uses whole texts. For each label, ``sample_rows`` documents are sampled by id hash,
    and the shortest of these are kept until they total ``sample_chars`` characters. ``penalty`` is
    the SVM's cost for margin violations.

    Null labels and ids are ignored, and a document with both labels counts as toxic. If no toxic
    text contains a word, the model classifies every text as clean.
    """
    doc_labels = labels.select("doc_id", col("toxic").cast("int")).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    clean, toxic = (
        doc_labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(sample_rows)
        for label in (0, 1)
    )
    candidates = select_id_and_text(deduplicate_by_id(docs)).join(
        broadcast(clean.union(toxic)), "doc_id"
    )
    cumulative_chars = expr(
        "sum(length(text)) OVER (PARTITION BY toxic ORDER BY length(text), doc_id)"
    )
    sample = candidates.withColumn("used", cumulative_chars).filter(
        col("used") - length("text") < sample_chars
    )
    train_table = sample.toArrow().sort_by("doc_id")
    sentences = Sentences(train_table["text"].combine_chunks())
    return fit(sentences, train_table["toxic"].to_numpy() == 1, num_landmarks, penalty)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5, otherwise 0).

    Each row is scored independently on its full text, so duplicate rows and null ids are kept. A
    null or empty text gets the low baseline score of a sentence with no words. Existing ``score``
    and ``predicted`` columns are overwritten; all other columns are preserved.
    """
    scored = docs.withColumn("score", toxicity_score(model))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows for which :func:`score_toxicity` predicts 0, without adding columns."""
    return docs.filter(toxicity_score(model) < 0.5)


def toxicity_score(model: ToxicityModel) -> Column:
    """Return an expression that computes the toxicity score of the ``text`` column."""

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = WordCache()
        for texts in batches:
            margins = np.full(len(texts), model.bias)
            for chunk in iter_chunks(texts):
                sentences = Sentences(texts[chunk], model.halves)
                word_margins = np.array(
                    cache.apply(model.word_margins, sentences.vocabulary)
                )
                margins[chunk] += sentences.highest(sentences.totals(word_margins))
            yield pa.array(0.5 + 0.5 * np.tanh(_SIGMOID_SCALE / 2 * margins))

    return score(col("text").cast("string"))
