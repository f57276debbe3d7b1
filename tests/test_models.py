"""Evaluate the trained models on held-out data or against brute-force baselines."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, run_sql
from tieout.models import scorecard
from tieout.models.segments import SHARES, client_segments
from tieout.models.spec_suggestion import suggest_fields, suggested_spec
from tieout.operators import skew
from tieout.operators.frames import literal_table
from tieout.queries import models
from tieout.queries.tables_sql import OUTCOMES


def area_under_curve(scores, labels):
    ranks = pd.Series(list(scores)).rank()
    labels = np.array(list(labels), dtype=bool)
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_break_risk_model_outperforms_merchant_rate_baseline_on_next_run(
    spark, data_dirs
):
    baseline_sql = f"""WITH {OUTCOMES},
        past AS (SELECT merchant_id_a AS merchant_id, (status <> 'MATCHED')::INT AS broke FROM prior_reconciled)
        SELECT raw_id, coalesce((SELECT avg(broke) FROM past WHERE past.merchant_id = checked.merchant_id), overall),
               overall
        FROM (SELECT *, (SELECT avg(broke) FROM past) AS overall FROM checked) checked
        WHERE side = 'a' AND key_issue IS NULL AND issue IS NULL"""
    _, baseline_rows = run_sql(data_dirs["typical"], baseline_sql)
    baseline_scores = {raw_id: break_rate for raw_id, break_rate, _ in baseline_rows}
    rows = models.break_risk_model(spark, data_dirs["typical"]).collect()
    assert sorted(row.raw_id for row in rows) == sorted(baseline_scores)
    assert np.mean([row.score for row in rows]) == pytest.approx(
        baseline_rows[0][2], abs=0.03
    )
    labels_sql = f"""WITH {OUTCOMES}
        SELECT id_a, bool_or(outcome <> 'MATCHED') FROM outcomes WHERE reason IS NULL GROUP BY ALL"""
    label_by_id = {row.raw_id: row.broke for row in rows if row.broke is not None}
    assert label_by_id == dict(run_sql(data_dirs["typical"], labels_sql)[1])
    ids, scores, labels = zip(*[row for row in rows if row.broke is not None])
    assert (
        area_under_curve(scores, labels)
        > area_under_curve(map(baseline_scores.get, ids), labels) + 0.01
    )


def get_linkage_ground_truth(data_dir):
    sql = f"""WITH {OUTCOMES},
        usable AS (SELECT *, count(DISTINCT side) OVER (PARTITION BY id) = 1 AS orphan
                   FROM checked WHERE key_issue IS NULL)
        SELECT a.raw_id, b.raw_id,
               CASE WHEN a.orphan AND b.orphan THEN 'OPEN'
                    WHEN a.date < '2024-11-01' THEN 'TRAIN' ELSE 'TEST' END AS usage,
               CASE WHEN usage <> 'OPEN' THEN a.id = b.id END, abs(epoch(a.date) - epoch(b.date)) AS seconds
        FROM usable a JOIN usable b USING (card_id)
        WHERE a.side = 'a' AND b.side = 'b' AND a.issue IS NULL AND b.issue IS NULL AND seconds <= 300"""
    return run_sql(data_dir, sql)[1]


@pytest.mark.parametrize("tables", ["typical", "awkward"])
def test_linkage_scores_all_candidate_pairs_and_meets_holdout_baselines(
    spark, data_dirs, tables
):
    ground_truth = get_linkage_ground_truth(data_dirs[tables])
    rows = models.record_linkage_model(spark, data_dirs[tables]).collect()
    assert_same_rows([row[:4] for row in rows], [row[:4] for row in ground_truth])
    gaps = {row[:2]: row[4] for row in ground_truth}
    test_rows = [row for row in rows if row.usage == "TEST"]
    labels = np.array([row.same_trade for row in test_rows])
    scores = np.array([row.score for row in test_rows])
    base_rate = np.mean([row.same_trade for row in rows if row.usage == "TRAIN"])
    assert (
        area_under_curve(scores, labels)
        >= area_under_curve([-gaps[row[:2]] for row in test_rows], labels) - 0.01
    )
    assert np.mean((scores - labels) ** 2) < 0.9 * np.mean((base_rate - labels) ** 2)


@pytest.mark.parametrize(
    "query",
    [
        models.break_risk_model,
        models.record_linkage_model,
        models.client_break_segments,
    ],
)
def test_models_handle_empty_tables_and_are_deterministic_on_edge_cases(
    spark, data_dirs, query
):
    assert query(spark, data_dirs["empty"]).collect() == []
    first, second = (
        set(query(spark, data_dirs["awkward"]).collect()) for _ in range(2)
    )
    assert first == second != set()


@pytest.mark.parametrize("broadcast_limit", [skew.MAX_BROADCAST_ROWS, 0])
def test_scorecard_learns_signal_and_ignores_noise(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_limit)
    train_df = spark.range(20_000).selectExpr(
        "id % 2 AS kind",
        "hash(id) % 200 AS noise",
        "pmod(hash(id, 1), 10) < 1 + 6 * kind AS event",
    )
    model = scorecard.Scorecard(
        str(tmp_path), {"kind": F.col("kind"), "noise": F.col("noise")}
    )
    model.train(train_df, F.col("event"))
    test_df = literal_table(
        spark, [(0, 1), (1, 2), (1, 999), (5, None)], "kind bigint, noise int"
    )
    scores = [
        row.score for row in model.score(test_df).orderBy("kind", "noise").collect()
    ]
    assert scores == pytest.approx([0.1, 0.7, 0.7, 0.4], abs=0.03)


def within_cluster_sum_of_squares(points, segments):
    return sum(
        ((points[segments == k] - points[segments == k].mean(axis=0)) ** 2).sum()
        for k in set(segments)
    )


def assert_valid_segments(segments_pdf):
    points = segments_pdf[SHARES].to_numpy()
    segments = segments_pdf.segment.to_numpy()
    centroids = segments_pdf.groupby("segment")[SHARES].transform("mean").to_numpy()
    assert segments_pdf.distance.to_numpy() == pytest.approx(
        np.linalg.norm(points - centroids, axis=1), abs=1e-12
    )
    assert list(segments_pdf.sort_values("client_id").segment.unique()) == list(
        range(1, min(4, len(np.unique(points, axis=0))) + 1)
    )
    assert segments_pdf.groupby(SHARES).segment.nunique().max() == 1
    return points, segments


@pytest.mark.parametrize(("clients", "kinds"), [(8, 5), (6, 1)])
def test_segments_are_close_to_optimal_clustering(spark, clients, kinds):
    rng = random.Random(clients)
    statuses = [
        "DATE_BREAK",
        "AMOUNT_BREAK",
        "CLIENT_BREAK",
        "CARD_BREAK",
        "MERCHANT_BREAK",
    ][:kinds]
    rows = [
        (client, rng.choice(statuses))
        for client in range(clients)
        for _ in range(3 + client)
    ]
    ignored = [(None, "DATE_BREAK")] * 3 + [
        (99, "DATE_BREAK"),
        (99, "MULTI_BREAK"),
        (99, "date_break"),
    ]
    segments_pdf = client_segments(
        literal_table(spark, rows + ignored, "client_id_a bigint, status string")
    ).toPandas()
    points, segments = assert_valid_segments(segments_pdf)
    assert sorted(segments_pdf.client_id) == list(range(clients))
    min_wcss = min(
        within_cluster_sum_of_squares(points, np.array([0, *labels]))
        for labels in product(range(4), repeat=clients - 1)
    )
    assert within_cluster_sum_of_squares(points, segments) <= 1.05 * min_wcss + 1e-12


def test_segments_explain_most_variance_on_typical_data(spark, data_dirs):
    points, segments = assert_valid_segments(
        models.client_break_segments(spark, data_dirs["typical"]).toPandas()
    )
    assert within_cluster_sum_of_squares(
        points, segments
    ) < 0.5 * within_cluster_sum_of_squares(points, np.zeros(len(points)))


def test_trade_spec_is_inferred_from_feeds(spark, data_dirs):
    rows = {
        row.column_name: row
        for row in models.suggest_spec_from_feeds(spark, data_dirs["typical"]).collect()
    }
    assert {
        name: (row.role, row.kind, row.tolerance) for name, row in rows.items()
    } == {
        "id": ("key", "integer", "0"),
        "date": ("field", "timestamp", "60"),
        "amount": ("field", "money", "0.01"),
        **dict.fromkeys(
            ["client_id", "card_id", "merchant_id"], ("field", "integer", "0")
        ),
    }
    assert [rows[name].maximum for name in ("id", "date", "client_id", "card_id")] == [
        None,
        "now",
        "2000",
        "6200",
    ]


@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_suggested_spec_covers_all_columns_of_edge_case_and_empty_feeds(
    spark, data_dirs, tables
):
    assert models.suggest_spec_from_feeds(spark, data_dirs[tables]).count() == 6


def test_spec_is_inferred_for_feeds_with_different_schema(spark):
    def make_feed(drift):
        timestamps = [
            datetime(2023, 5, 13) + timedelta(hours=i, minutes=drift * (i % 6))
            for i in range(400)
        ]
        rows = [
            (
                f"{i % 90 + 0.25 + drift * (i % 5) / 100:.2f}",
                f"{timestamp:%d/%m/%Y %H:%M}",
                str(i + 1),
                "memo",
            )
            for i, timestamp in enumerate(timestamps)
        ]
        return literal_table(
            spark, rows, "price string, booked string, ticket string, note string"
        )

    spec = suggested_spec(suggest_fields(make_feed(0), make_feed(1)))
    assert spec.names == ["ticket", "price", "booked"]
    assert (spec["price"].minimum, spec["price"].tolerance) == (0, Decimal("0.05"))
    assert (spec["booked"].time_format, spec["booked"].tolerance) == (
        "dd/MM/yyyy HH:mm",
        300,
    )
