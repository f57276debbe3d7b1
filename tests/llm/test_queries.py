"""Test every query on typical, edge-case and empty tables against reference SQL, brute force or held-out labels."""

import hashlib
import os
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from statistics import mean

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from tests.helpers import assert_same_rows, run_sql, lower_size_thresholds
from tests.llm import brute_force
from tieout.llm import queries, queries_sql

SQL_BY_QUERY = {
    queries.near_duplicates: queries_sql.NEAR_DUPLICATES,
    queries.similar_embeddings: queries_sql.SIMILAR_EMBEDDINGS,
    queries.benchmark_contamination: queries_sql.BENCHMARK_CONTAMINATION,
    queries.repeated_lines: queries_sql.REPEATED_LINES,
    queries.url_verdicts: queries_sql.URL_VERDICTS,
}
QUERIES_WITHOUT_SQL = (
    queries.repeated_passages,
    queries.source_mix,
    queries.token_counts,
    queries.document_languages,
    queries.quality_scores,
)


@pytest.fixture(scope="module", params=["typical", "odd", "empty"])
def tables(request):
    """Yield the dataset name. The "odd" dataset uses the large-table code paths: no broadcast and many hot keys."""
    with pytest.MonkeyPatch.context() as monkeypatch:
        if request.param == "odd":
            lower_size_thresholds(monkeypatch)
        yield request.param


@pytest.fixture(scope="module")
def answers(spark, corpus_dir, tables):
    def run_query(query):
        session = spark.newSession()
        if tables == "odd":
            session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        result_df = query(session, corpus_dir(tables))
        return result_df.columns, result_df.collect()

    pool = ThreadPoolExecutor(5)
    futures = {
        query: pool.submit(run_query, query)
        for query in (*SQL_BY_QUERY, *QUERIES_WITHOUT_SQL)
    }
    yield lambda query: futures[query].result()
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def docs(corpus_dir, tables):
    return pq.read_table(f"{corpus_dir(tables)}/documents.parquet").to_pylist()


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(answers, corpus_dir, tables, query):
    expected_columns, expected_rows = run_sql(corpus_dir(tables), SQL_BY_QUERY[query])
    columns, rows = answers(query)
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)


def test_token_counts_match_reference_tokenizer(answers, docs):
    tokenizer = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    texts = [(doc["doc_id"], doc["text"] or "") for doc in docs]
    counts = [
        (doc_id, len(text.encode()), len(tokenizer.encode(text)))
        for doc_id, text in texts
    ]
    assert_same_rows(
        answers(queries.token_counts)[1], [(*row, row[2] > 4_096) for row in counts]
    )


def test_removed_passages_match_brute_force(answers, docs):
    expected = []
    for doc, spans in zip(
        docs, brute_force.find_repeated_spans([doc["text"] for doc in docs])
    ):
        size = len((doc["text"] or "").encode())
        retained_bytes = brute_force.remove_spans(doc["text"], spans)
        expected.append(
            (
                doc["doc_id"],
                size,
                size - len(retained_bytes),
                len(spans),
                hashlib.sha256(retained_bytes).hexdigest(),
            )
        )
    assert_same_rows(answers(queries.repeated_passages)[1], expected)


def test_language_detection_is_accurate_on_held_out_documents(answers, docs):
    _, rows = answers(queries.document_languages)
    assert_same_rows(
        [row[:2] for row in rows],
        [(doc["doc_id"], is_held_out(doc["doc_id"])) for doc in docs],
    )
    assert all(0 <= row.score <= 1 for row in rows)
    non_alpha_doc_ids = {
        doc["doc_id"] for doc in docs if not any(map(str.isalpha, doc["text"] or ""))
    }
    assert {row.doc_id for row in rows if row.lang_pred == "und"} == non_alpha_doc_ids
    true_labels = {doc["doc_id"]: doc["lang"] for doc in docs}
    held_out_articles = [row for row in rows if row.held_out and row.doc_id >= 0]
    assert (
        not rows
        or mean(row.lang_pred == true_labels[row.doc_id] for row in held_out_articles)
        > 0.9
    )


def test_quality_classifier_is_accurate_on_held_out_documents(
    answers, docs, corpus_dir, tables
):
    _, rows = answers(queries.quality_scores)
    assert_same_rows(
        [row[:2] for row in rows],
        [(doc["doc_id"], is_held_out(doc["doc_id"])) for doc in docs],
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{corpus_dir(tables)}/labels.parquet").to_pylist()
    }
    for label in (0, 1) if rows else ():
        assert (
            mean(
                row.predicted == label
                for row in rows
                if row.held_out and true_labels.get(row.doc_id) == label
            )
            >= 0.75
        )


def test_every_source_meets_its_target(answers, docs):
    _, rows = answers(queries.source_mix)
    doc_sizes = [
        (doc["doc_id"], doc["source"], len((doc["text"] or "").encode().split()))
        for doc in docs
    ]
    assert_same_rows([(row.doc_id, row.source, row.size) for row in rows], doc_sizes)
    source_sizes = Counter()
    for _, source, size in doc_sizes:
        source_sizes[source] += size
    for source, target in brute_force.mix_targets(source_sizes).items():
        source_rows = [row for row in rows if row.source == source]
        assert {row.source_size for row in source_rows} == {source_sizes[source]}
        assert all(
            row.target == pytest.approx(target)
            and row.taken in (0, row.size, 2 * row.size)
            for row in source_rows
        )
        subset_sum_bitset = 1
        for row in source_rows:
            subset_sum_bitset |= subset_sum_bitset << row.size
        full_epochs, remainder = divmod(target, source_sizes[source])
        min_error = min(
            abs(word_count - remainder)
            for word_count, bit in enumerate(reversed(bin(subset_sum_bitset)))
            if bit == "1"
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= min_error + 1
        assert {row.copies for row in source_rows if row.size} <= {
            full_epochs,
            full_epochs + 1,
        }
