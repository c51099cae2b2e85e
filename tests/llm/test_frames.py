"""Tests for the helpers shared by all operators, including correctness under task retries."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.llm.support import make_documents_df, generate_text
from tests.support import rows
from tillroll.llm.frames import compute_histogram, word_counts
from tillroll.llm.texts import NON_SPACE, Texts


def failing_once(docs):
    """Wrap ``docs`` so that each task reading it fails at the end of its first attempt."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the executor is gone")

    return docs.mapInArrow(fail_first_attempt, docs.schema)


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("ab \né\0", max_size=12), min_size=2),
    st.integers(1, 20),
)
def test_words_and_hashes_are_independent_of_batch_slicing(texts, slice_size):
    actual, hashes = [], set()
    for _, batch in Texts.of(pa.array(texts, pa.string())[1:]).slices(slice_size):
        words = batch.words(NON_SPACE)
        word_bytes = words.spelling.to_arrow().to_pylist()
        actual += [
            [word for word, word_row in zip(word_bytes, words.rows) if word_row == row]
            for row in range(len(batch))
        ]
        hashes |= set(zip(word_bytes, words.spelling.hashes().tolist()))
    assert actual == [(text or "").encode().split() for text in texts[1:]]
    assert len(hashes) == len(dict(hashes)) == len(set(dict(hashes).values()))


def test_counts_are_exact_after_task_retries(spark):
    texts = [generate_text(n) for n in range(20)] + ["a" * 70_000]
    docs = failing_once(make_documents_df(spark, texts))
    expected = np.bincount(
        np.frombuffer("".join(texts).encode(), np.uint8).astype(int) * 100,
        minlength=20_000,
    )
    assert (
        compute_histogram(
            docs.select("text"), lambda batch: batch.data.astype(int) * 100, 20_000
        )
        == expected
    ).all()
    counts = word_counts(docs, F.col("text"), F.col("lang"), NON_SPACE, lower=False)
    assert dict(rows(counts, "word", "count")) == Counter(
        " ".join(texts).encode().split()
    )
