"""Test that results are unchanged when a task fails after producing output (e.g. on executor loss) and is retried."""

import pytest
from pyspark import TaskContext

from cardsift.llm import documents, queries
from tests.comparison import assert_same_rows

QUERIES = [
    queries.token_file_contents,
    queries.language_model_scores,
    queries.near_duplicate_components,
    queries.repeated_passage_removal,
    queries.bpe_round_trip,
]


@pytest.mark.parametrize("query", QUERIES)
def test_task_retries_do_not_change_results(spark, sample_dir, monkeypatch, query):
    def fail_first_attempt(*args):
        yield from original_as_batches(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost")

    original_as_batches = documents._as_batches
    expected = query(spark, sample_dir).collect()
    monkeypatch.setattr(documents, "_as_batches", fail_first_attempt)
    assert_same_rows(query(spark, sample_dir), expected)
