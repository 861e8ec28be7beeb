"""Small corpus fixtures for the corpus operator tests. All texts are synthetic."""

import random

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def documents(frame):
    """Build a documents DataFrame from texts, with sequential IDs starting at 0."""
    return lambda *texts: frame(
        "doc_id long, text string", *enumerate(texts)
    ).repartition(3)


@pytest.fixture
def prose():
    """Generate random ten-word sentences that differ on every call."""
    rng = random.Random(1)

    def generate_sentence():
        words = ("".join(rng.choices("bdfgklmnprstaeiou", k=6)) for _ in range(10))
        return " ".join(words).capitalize() + "."

    return lambda sentences=1, between=" ": between.join(
        generate_sentence() for _ in range(sentences)
    )


@pytest.fixture(scope="session")
def sample_texts(small):
    """Return the sample document texts, keyed by document ID."""
    table = pq.read_table(f"{small}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
