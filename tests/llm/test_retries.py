"""Test operators whose upstream tasks fail midway and return rows in a different order on retry."""

from functools import partial

from pyspark import TaskContext

from tests.helpers import assert_same_rows, run_sql
from tests.llm import brute_force
from tests.llm.corpora import run_concurrently
from tieout.llm import queries_sql
from tieout.llm.embedding_dedup import find_similar_vectors
from tieout.llm.near_dedup import find_near_duplicates
from tieout.llm.passage_dedup import find_repeated_passages
from tieout.llm.queries import read_table
from tieout.llm.sketches import SimilarityConfig


def fail_first_attempt(df):
    def inject_failure(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(len(batch) // 2)
                raise ConnectionError("executor lost")
            yield batch[::-1] if TaskContext.get().stageId() % 2 else batch

    return df.mapInArrow(inject_failure, df.schema)


def test_operators_that_assign_row_ids_are_correct_after_task_retries(
    spark, corpus_dir
):
    data_dir = corpus_dir("odd")
    docs, vectors = map(
        partial(read_table, spark, data_dir), ("documents", "embeddings")
    )
    near_duplicates, similar_vectors, repeated_passages = run_concurrently(
        lambda: find_near_duplicates(
            fail_first_attempt(docs), SimilarityConfig(85)
        ).collect(),
        lambda: find_similar_vectors(fail_first_attempt(vectors)).collect(),
        lambda: find_repeated_passages(fail_first_attempt(docs))
        .select("text", "spans")
        .collect(),
    )
    texts = [row.text for row in docs.collect()]
    assert_same_rows(near_duplicates, run_sql(data_dir, queries_sql.NEAR_DUPLICATES)[1])
    assert_same_rows(
        similar_vectors, run_sql(data_dir, queries_sql.SIMILAR_EMBEDDINGS)[1]
    )
    assert_same_rows(
        repeated_passages, zip(texts, brute_force.find_repeated_spans(texts))
    )
