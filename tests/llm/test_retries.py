"""Tests that results are unchanged when every task fails just before completion and is retried."""

import pytest
from pyspark import TaskContext

from shelfwatch.defaults import LOAD_TIME
from shelfwatch.llm import (
    decontamination,
    likelihood,
    near_duplicates,
    queries,
    token_store,
    warc,
)
from shelfwatch.llm.batches import bounded_batches
from tests.compare import assert_same_rows


@pytest.fixture
def lose_first_attempts(spark, monkeypatch, tmp_path_factory):
    """Yield a function that makes a module's Python tasks fail their first attempt after processing all rows."""
    if "," not in spark.sparkContext.master:
        pytest.skip("The session was started without task retries.")
    marker_dir = tmp_path_factory.mktemp("losses")

    def fail_first_attempt(*args):
        yield from bounded_batches(*args)
        task_context = TaskContext.get()
        if task_context.attemptNumber() == 0:
            (marker_dir / str(task_context.taskAttemptId())).touch()
            raise OSError("This failure is made up for the test.")

    yield lambda module: monkeypatch.setattr(
        module, "bounded_batches", fail_first_attempt
    )
    assert any(marker_dir.iterdir())


@pytest.mark.parametrize(
    ("module", "query"),
    [
        (decontamination, queries.benchmark_contamination),
        (likelihood, queries.document_likelihoods),
        (near_duplicates, queries.near_duplicate_classes),
        (token_store, queries.token_export),
    ],
)
def test_query_results_are_unchanged_by_task_retries(
    spark, tiny_dir, lose_first_attempts, module, query
):
    expected = query(spark, tiny_dir).collect()
    lose_first_attempts(module)
    assert_same_rows(query(spark, tiny_dir), expected)


def test_partial_archive_writes_do_not_drop_or_duplicate_pages(
    spark, tiny_dir, tmp_path, lose_first_attempts
):
    pages_df = queries.read_table(spark, tiny_dir, "pages")
    archive_dir = str(tmp_path)
    lose_first_attempts(warc)
    index_df = warc.write_archives(
        pages_df,
        archive_dir,
        LOAD_TIME,
        warc.ArchiveOptions(file_bytes=20_000, training_bytes=20_000),
    )
    records_df = warc.read_archives(spark, archive_dir)
    assert any(tmp_path.glob("_unfinished-*"))
    assert_same_rows(records_df.select("page_id"), pages_df.select("page_id").collect())
    assert_same_rows(warc.fetch_records(index_df, archive_dir), records_df.collect())
