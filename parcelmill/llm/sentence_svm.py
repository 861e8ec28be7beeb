"""A sentence-level support vector machine, trained on a sample that fits in one process.

The kernel between two sentences is the subsequence kernel summed over all their word pairs,
approximated with Nyström landmarks. A sentence's margin is therefore a sum over its words.

The SVM is trained on labelled sentences. A clean text supplies its sentences as clean examples,
and a toxic text supplies its highest-scoring sentence as a toxic example (Andrews et al., "Support
Vector Machines for Multiple-Instance Learning", 2002). The scores depend on the model, so training
alternates between selecting sentences and fitting.
"""

import math
import string
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np

from parcelmill.llm.sentences import Sentences, normalize_words
from parcelmill.llm.string_kernel import Landmarks
from parcelmill.llm.words import counts_to_bounds, distinct_pairs, bounds_to_group_ids

# Margin of a sentence that is similar to no landmark. Fixed so that unknown text is always clean.
_BIAS = -1.0

_STEM_LENGTH = 4

# A word that occurs in this many toxic texts and no clean ones is considered significant.
_MIN_CONFIDENT_TEXTS = 4

# Maximum number of misspellings added to the training examples per toxic word.
_NUM_AUGMENTED_WORDS = 20

# Number of training rounds, and number of hard negatives (clean sentences) added per round.
_TRAINING_ROUNDS = 3
_NUM_HARD_EXAMPLES = 1500


class ToxicityModel(NamedTuple):
    """A model that scores a sentence as ``bias`` plus its words' weighted landmark similarities.

    ``halves`` holds the (prefix, suffix) pairs formed by splitting a toxic word with a space,
    excluding pairs where both parts are harmless words.
    """

    landmarks: Landmarks
    weights: np.ndarray
    halves: frozenset[tuple[bytes, bytes]] = frozenset()
    bias: float = _BIAS

    def word_margins(self, raw_words: list[bytes]) -> list[float]:
        """Return each word's contribution to the margin of its sentence."""
        words, word_ids = normalize_words(raw_words)
        return self.landmarks.project(words, self.weights)[word_ids].tolist()


_ALL_CLEAN_MODEL = ToxicityModel(Landmarks(["none"]), np.zeros(1))


def fit(
    sentences: Sentences, is_toxic: np.ndarray, n_landmarks: int, penalty: float
) -> ToxicityModel:
    """Train a toxicity model from the per-text labels in ``is_toxic``.

    Up to three quarters of the landmarks are toxic words, and a quarter are the harmless words
    most similar to them.
    """
    words, word_ids = normalize_words(sentences.vocabulary)
    codes = word_ids[sentences.codes]
    text_ids = bounds_to_group_ids(sentences.text_bounds)
    if not is_toxic[text_ids].any():
        return _ALL_CLEAN_MODEL
    stats = _compute_word_stats(sentences, words, codes, is_toxic)
    if not stats.telling.any():
        return _ALL_CLEAN_MODEL
    toxic_words = dict(islice(stats.suspects.items(), n_landmarks * 3 // 4))
    similar_words = _find_most_similar(stats.harmless, [*toxic_words], n_landmarks // 4)
    landmarks = Landmarks([*toxic_words, *similar_words])
    basis = landmarks.nystroem_basis()

    def featurize(sentence_ids: np.ndarray) -> np.ndarray:
        spans = zip(sentences.bounds[sentence_ids], sentences.bounds[sentence_ids + 1])
        sentence_words = [
            [words[code] for code in codes[start:end]] for start, end in spans
        ]
        return _compute_sentence_features(sentence_words, landmarks, basis)

    augmented = _compute_sentence_features(
        [[word] for word in _generate_misspellings(toxic_words)], landmarks, basis
    )
    negatives = augmented[:0]
    margins = stats.by_sentence
    clean_pool = np.flatnonzero(~is_toxic[text_ids])
    for rounds_left in reversed(range(_TRAINING_ROUNDS)):
        # Hard negative mining: the highest-margin clean sentences are the likely support vectors.
        hard_ids, clean_pool = np.split(
            clean_pool[np.argsort(-margins[clean_pool])], [_NUM_HARD_EXAMPLES]
        )
        negatives = np.concatenate([negatives, featurize(hard_ids)])
        is_top_scoring = margins == sentences.highest(margins)[text_ids]
        top_ids = np.flatnonzero(stats.telling[text_ids] & is_top_scoring)
        positives = featurize(
            top_ids[np.unique(text_ids[top_ids], return_index=True)[1]]
        )
        coef = _fit_svm(np.concatenate([positives, augmented]), negatives, penalty)
        if rounds_left:
            margins = sentences.totals(landmarks.project(words, basis @ coef)[word_ids])
    return ToxicityModel(
        landmarks,
        basis @ coef,
        _generate_split_pairs([*toxic_words], {*stats.harmless}),
    )


class _WordStats(NamedTuple):
    """Count-based word statistics used to initialize training.

    Attributes:
        suspects: Candidate toxic words mapped to their association scores, highest first.
        harmless: Words with a near-zero association score.
        by_sentence: The maximum association score in each sentence.
        telling: Whether each text is toxic and contains a candidate toxic word. The remaining
            toxic texts are more likely to be mislabelled than informative.
    """

    suspects: dict[str, float]
    harmless: list[str]
    by_sentence: np.ndarray
    telling: np.ndarray


def _compute_word_stats(
    sentences: Sentences, words: list[str], codes: np.ndarray, is_toxic: np.ndarray
) -> _WordStats:
    text_ids = bounds_to_group_ids(sentences.text_bounds)[
        bounds_to_group_ids(sentences.bounds)
    ]
    stems = np.unique([word[:_STEM_LENGTH] for word in words], return_inverse=True)[1]
    scores = _score_association(stems, codes, text_ids, is_toxic) * [
        bool(word) for word in words
    ]
    sentence_scores = np.maximum.reduceat(scores[codes], sentences.bounds[:-1])
    text_scores = sentences.highest(sentence_scores)
    high_threshold = np.median(text_scores[is_toxic]) / 4
    low_threshold = min(_MIN_CONFIDENT_TEXTS, high_threshold)
    is_informative = is_toxic & (text_scores > low_threshold)
    # Drop weak words that never score highest in a text and share no stem with a word that does:
    # they only co-occur with toxic words.
    top_codes = codes[
        is_informative[text_ids] & (scores[codes] == text_scores[text_ids])
    ]
    candidates = np.flatnonzero(
        scores
        > np.where(np.isin(stems, stems[top_codes]), low_threshold, high_threshold)
    )
    ranked = candidates[np.argsort(-scores[candidates], kind="stable")]
    harmless_words = [words[i] for i in np.flatnonzero(scores < low_threshold / 10)]
    return _WordStats(
        {words[i]: scores[i] for i in ranked},
        harmless_words,
        sentence_scores,
        is_informative,
    )


def _score_association(
    stems: np.ndarray, codes: np.ndarray, text_ids: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Score words by how many toxic texts contain them or their stem, heavily penalizing clean ones."""
    # Duplicate texts have no unique words, so they are downweighted to about one text in total.
    text_idx, word_idx = distinct_pairs(text_ids, codes)
    rarity = np.bincount(
        text_idx, np.bincount(word_idx)[word_idx] ** -2.0
    ) / np.bincount(text_idx).clip(1)
    text_weights = np.minimum(rarity / np.median(rarity[rarity > 0]), 1)

    def score_by_key(keys: np.ndarray) -> np.ndarray:
        pair_texts, pair_keys = distinct_pairs(text_idx, keys[word_idx])
        toxic_counts = np.bincount(
            pair_keys, text_weights[pair_texts] * is_toxic[pair_texts], len(stems)
        )
        clean_counts = np.bincount(pair_keys, ~is_toxic[pair_texts], len(stems))
        return (
            toxic_counts * (toxic_counts / (toxic_counts + clean_counts + 1e-9)) ** 16
        )[keys]

    word_scores = score_by_key(np.arange(len(stems)))
    return word_scores**0.25 * np.maximum(word_scores, score_by_key(stems)) ** 0.75


def _find_most_similar(words: list[str], targets: list[str], top_k: int) -> list[str]:
    """Return up to ``top_k`` words with the highest similarity to any of ``targets``."""
    max_similarity = np.concatenate(
        [[], *(batch.max(axis=1) for batch in Landmarks(targets).similarities(words))]
    )
    return [
        words[i]
        for i in np.argsort(-max_similarity, kind="stable")[:top_k]
        if max_similarity[i]
    ]


def _generate_misspellings(toxic_words: dict[str, float]) -> Iterator[str]:
    """Yield the words with one random letter inserted, so the SVM generalizes to misspellings."""
    rng = np.random.default_rng(0)
    for word, score in toxic_words.items():
        for _ in range(
            min(math.ceil(score / _MIN_CONFIDENT_TEXTS), _NUM_AUGMENTED_WORDS)
        ):
            pos = rng.integers(1, max(len(word), 2))
            yield word[:pos] + string.ascii_lowercase[rng.integers(26)] + word[pos:]


def _generate_split_pairs(
    toxic_words: list[str], harmless_words: set[str]
) -> frozenset[tuple[bytes, bytes]]:
    """Return every two-part split of the toxic words, unless both parts are harmless words."""
    splits = (
        (word[:pos], word[pos:]) for word in toxic_words for pos in range(1, len(word))
    )
    return frozenset(
        (a.encode(), b.encode())
        for a, b in splits
        if not harmless_words.issuperset((a, b))
    )


def _compute_sentence_features(
    sentences: list[list[str]], landmarks: Landmarks, basis: np.ndarray
) -> np.ndarray:
    features = np.zeros((len(sentences), len(landmarks.words)), np.float32)
    sentence_ids = bounds_to_group_ids(
        counts_to_bounds(np.array([len(sentence) for sentence in sentences], np.int64))
    )
    offset = 0
    for batch in landmarks.similarities(
        [word for sentence in sentences for word in sentence]
    ):
        batch_sentence_ids, starts = np.unique(
            sentence_ids[offset : offset + len(batch)], return_index=True
        )
        features[batch_sentence_ids] += np.add.reduceat(batch, starts)
        offset += len(batch)
    return features @ basis.astype(np.float32)


def _fit_svm(
    positives: np.ndarray, negatives: np.ndarray, penalty: float
) -> np.ndarray:
    """Return coefficients minimizing the squared hinge loss, using Newton's method in the primal."""
    signed_features = np.concatenate([positives, -negatives]).astype(float)
    targets = np.repeat([1 - _BIAS, 1 + _BIAS], [len(positives), len(negatives)])

    def loss(coef: np.ndarray) -> float:
        return (
            coef @ coef
            + penalty * np.square(np.maximum(targets - signed_features @ coef, 0)).sum()
        )

    coef = np.zeros(signed_features.shape[1])
    while True:
        is_active = signed_features @ coef < targets
        hessian = (
            signed_features[is_active].T @ signed_features[is_active]
            + np.eye(len(coef)) / penalty
        )
        step = (
            np.linalg.solve(hessian, targets[is_active] @ signed_features[is_active])
            - coef
        )
        next_coef = min((coef + step / 2**halvings for halvings in range(12)), key=loss)
        if loss(next_coef) >= 0.9999 * loss(coef):
            return coef
        coef = next_coef
