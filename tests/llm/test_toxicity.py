"""Test the string kernel against a reference implementation and the classifier on held-out data.

All sentences and insults, including the deliberately obfuscated ones, are synthetic test data.
"""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, when

from parcelmill.llm import queries
from parcelmill.llm.string_kernel import GAP_WEIGHT, Landmarks
from parcelmill.llm.tables import read_table
from parcelmill.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.helpers import get_physical_plan, rows

INSULTS = ["nitwit", "blockhead", "dunce", "buffoon"]
HARMLESS_WORDS = "you are a such what kind friend block head dance buffet witty night and the of".split()


def compute_subsequence_weights(word):
    weights, padded = Counter(), f" {word} "
    for i, j, k in combinations(range(len(padded)), 3):
        if j - i <= 3 and k - j <= 3:
            weights[padded[i] + padded[j] + padded[k]] += GAP_WEIGHT ** (k - i - 2)
    return {
        subseq: weight / math.hypot(*weights.values())
        for subseq, weight in weights.items()
    }


def cosine_similarity(word, other):
    return sum(
        w * compute_subsequence_weights(other).get(subseq, 0)
        for subseq, w in compute_subsequence_weights(word).items()
    )


@pytest.fixture(scope="module")
def model(documents, frame):
    rng = random.Random(7)
    sentences = [
        rng.sample(HARMLESS_WORDS, 6) + rng.sample(INSULTS, n % 2) for n in range(300)
    ]
    label_rows = [(n, n % 2) for n in range(300)]
    labels = frame("doc_id long, toxic int", *label_rows, (0, None), (None, 1))
    return train_toxicity(documents(*map(" ".join, sentences)), labels)


def test_kernel_matches_gapped_subsequence_reference():
    landmarks = ["dunce", "banana", "é"]
    words = ["duxnce", "ananas", "é", "", "other" * 9]
    expected = [
        [cosine_similarity(word, landmark) for landmark in landmarks] for word in words
    ]
    kernel = np.concatenate(list(Landmarks(landmarks).similarities(words)))
    np.testing.assert_allclose(kernel, np.array(expected) ** 3, atol=1e-6)


def test_nystroem_approximation_is_exact_on_landmarks():
    landmarks = Landmarks([*INSULTS, "dunces", "block"])
    vectors = landmarks.project(landmarks.words, landmarks.nystroem_basis())
    (kernel,) = landmarks.similarities(landmarks.words)
    np.testing.assert_allclose(vectors @ vectors.T, kernel, atol=1e-5)


def test_detects_insults_with_gaps_and_inserted_characters(documents, model):
    toxic = [
        "You NITWIT!",
        "n.i.t.w.i.t",
        "such d u n c e",
        "bl0ckhead",
        "blockxhead",
        "duunce",
    ]
    toxic += ["nitzwit", "buffo-o-on"]
    clean = [
        "a block and a head",
        "dance the night",
        "a witty buffet",
        "a b c d e",
        "kind " * 99,
    ]
    scored = score_toxicity(documents(*toxic, *clean), model)
    assert {row.text for row in scored.filter("predicted = 1").collect()} == set(toxic)


def test_detects_insults_with_inserted_space_or_repeated_letters(documents, model):
    toxic = [
        "you nit wit",
        "Such a Buff oon!",
        "blo ckhead",
        "duuuuuunce",
        "niiitwiiiit",
    ]
    clean = [
        "a block head",
        "a buff. Oon is kind",
        "a buff",
        "oon",
        "soooo kind",
        "nit\nwit",
    ]
    scored = score_toxicity(
        documents(*toxic, *clean).coalesce(1).orderBy("doc_id"), model
    )
    assert {row.text for row in scored.filter("predicted = 1").collect()} == set(toxic)


def test_scores_edge_case_rows_independently_without_shuffle(frame, model):
    long_text = "you are a kind friend " * 200_000
    input_rows = [(None, None), (1, ""), (2, "dunce"), (2, "dunce"), (3, long_text)]
    docs = frame(
        "doc_id long, text string, score string", *input_rows, (4, long_text + "dunce")
    )
    scored = score_toxicity(docs, model)
    assert "Exchange" not in get_physical_plan(scored)
    assert [row[1] for row in rows(scored, "doc_id", "predicted")] == [0, 0, 1, 1, 0, 1]
    assert all(0 <= score <= 1 for (score,) in rows(scored, "score"))
    assert rows(drop_toxic(docs, model), "doc_id", "score") == [
        (None, None),
        (1, None),
        (3, None),
    ]
    assert rows(score_toxicity(docs.limit(0), model)) == []


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(1, 1), (2, 1)], [(0, 0), (3, 1)]])
def test_predicts_clean_when_training_data_has_no_toxic_words(documents, frame, labels):
    docs = documents("some words", None, "", "...")
    fitted_model = train_toxicity(docs, frame("doc_id long, toxic int", *labels))
    assert rows(score_toxicity(docs, fitted_model), "predicted") == [(0,)] * 4


def test_held_out_recall_and_false_positives_meet_thresholds(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labelled = scored.join(read_table(spark, data_dir, "labels"), "doc_id")
    confusion = Counter(rows(labelled, "toxic", "predicted"))
    # The labels are noisy: some toxic texts in this sample have no insult, and some clean ones do.
    assert confusion[1, 1] >= 0.9 * (confusion[1, 1] + confusion[1, 0]) > 0
    assert confusion[0, 1] <= 0.02 * confusion[0, 0]


def test_held_out_labels_do_not_leak_into_training(spark, tiny, tmp_path):
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    flipped_label = when(is_held_out, 1 - col("toxic")).otherwise(col("toxic"))
    labels = read_table(spark, tiny, "labels").withColumn("toxic", flipped_label)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    docs = read_table(spark, tiny, "documents").repartition(3)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    original, refit = (
        queries.fit_toxicity_model(spark, str(data_dir))
        for data_dir in (tiny, tmp_path)
    )
    assert (original.weights.tolist(), original.bias) == (
        refit.weights.tolist(),
        refit.bias,
    )
