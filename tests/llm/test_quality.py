import random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from plumeline.llm import queries
from plumeline.llm.corpus import in_fold, read_documents, read_labels
from plumeline.llm.network import NeuralNetwork, fit_temperature
from plumeline.llm.quality_classifier import fit_quality_model, score_quality
from plumeline.llm.quality_rules import QualityRules, evaluate_quality
from tests.compare import assert_same_rows
from tests.llm.documents import (
    run_duckdb_sql,
    to_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
)


def test_metrics_match_duckdb_and_only_low_quality_documents_are_rejected(
    spark, small_dir
):
    evaluated_df = queries.likelihood_ratio_rules(spark, small_dir)
    expected = run_duckdb_sql(
        queries.TEXT_MEASURES_SQL, read_documents(spark, small_dir)
    )
    assert_same_rows(evaluated_df.select(*expected.column_names), expected)
    labelled_df = evaluated_df.join(read_labels(spark, small_dir), "doc_id").where(
        ~col("base_failed")
    )
    assert set(to_multiset(labelled_df, "quality", "kept")) == {(0, False), (1, True)}
    low_ratio_df = evaluated_df.where(~col("base_failed") & ~col("kept")).join(
        read_documents(spark, small_dir), "doc_id"
    )
    assert low_ratio_df.where(~col("text").rlike(r"[%!|]")).isEmpty()


def test_metrics_match_duckdb_on_edge_case_documents(spark):
    docs = documents(
        spark, make_edge_case_documents(), ["kept", "n_words", "trusted", "_note"]
    )
    evaluated_df = evaluate_quality(
        docs, spark.createDataFrame([(102,), (102,), (None,), (999,)], "doc_id long")
    )
    expected = run_duckdb_sql(queries.TEXT_MEASURES_SQL, docs.select("doc_id", "text"))
    assert_same_rows(evaluated_df.select(*expected.column_names), expected)
    assert to_multiset(
        evaluated_df.where(col("text").isNull()), "log_ratio", "kept", "_note"
    ) == {(0, False, "extra"): 2}


def test_log_ratio_matches_hand_computed_values(spark):
    docs = documents(spark, enumerate(["a b", "a!!", "a!!"]))
    evaluated_df = evaluate_quality(
        docs, spark.range(1).toDF("doc_id"), QualityRules(min_words=1, min_log_ratio=0)
    )
    # 3 of the 9 n-gram occurrences are in the trusted document. "a" occurs once there and twice in the untrusted
    # documents; every other n-gram occurs either once in the former or twice in the latter.
    in_both, only_trusted, only_untrusted = np.log(
        [5 / (4 + 2 / 3), 5 / 4, 4 / (4 + 1 / 3)]
    )
    trusted_ratio = (in_both + 2 * only_trusted) / 3
    untrusted_ratio = (in_both + 2 * only_untrusted) / 3
    rows = evaluated_df.orderBy("doc_id").collect()
    assert [row.log_ratio for row in rows] == pytest.approx(
        [trusted_ratio, untrusted_ratio, untrusted_ratio]
    )
    assert [row.kept for row in rows] == [True, False, False]


def test_base_rule_thresholds_without_trusted_documents(spark):
    words = [f"w{i}" for i in range(100)]
    texts = [words[:49], words[:50], words[:75] + words[:25], words[:74] + words[:26]]
    evaluated_df = evaluate_quality(
        documents(spark, enumerate(map(" ".join, texts))), spark.range(0).toDF("doc_id")
    )
    expected = {(0, 0, False), (1, 0, True), (2, 0, True), (3, 0, False)}
    assert set(to_multiset(evaluated_df, "doc_id", "log_ratio", "kept")) == expected
    assert (
        evaluate_quality(documents(spark, []), spark.range(3).toDF("doc_id")).collect()
        == []
    )


def test_classifier_is_accurate_on_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    scores_df = queries.quality_scores(spark, sample_dir)
    held_out = (
        scores_df.where("held_out")
        .join(read_labels(spark, sample_dir), "doc_id")
        .toArrow()
        .to_pandas()
    )
    assert (held_out.predicted == held_out.quality).mean() >= 0.95
    assert ((held_out.score - held_out.quality) ** 2).mean() <= 0.04

    flipped_label = when(in_fold(3, 1), 1 - col("quality")).otherwise(col("quality"))
    read_labels(spark, sample_dir).withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    text_only_df = read_documents(spark, sample_dir).select("doc_id", "text")
    text_only_df.repartition(4).write.parquet(str(tmp_path / "documents.parquet"))
    assert to_multiset(queries.quality_scores(spark, str(tmp_path))) == to_multiset(
        scores_df
    )


def test_edge_case_scores_depend_only_on_text(spark):
    docs = documents(spark, make_edge_case_documents(), ["score", "target", "features"])
    label_rows = [(0, 0), (4, None), (None, 1), (102, 1), (102, 0), (100, 1)]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, quality int")
    scored = score_quality(
        docs, fit_quality_model(docs, labels_df, max_examples=3)
    ).collect()
    assert len(scored) == len(make_edge_case_documents()) and all(
        0 <= row.score <= 1 for row in scored
    )
    assert len({(row.text or "", row.score) for row in scored}) == len(
        {row.text or "" for row in scored}
    )


def test_scores_default_to_one_half_without_labels(spark):
    empty_labels_df = spark.createDataFrame([], "doc_id long, quality int")
    model = fit_quality_model(documents(spark, []), empty_labels_df)
    docs = documents(spark, [(1, generate_text(random.Random(0), 20)), (2, None)])
    assert to_multiset(score_quality(docs, model), "score", "predicted") == {
        (0.5, 1): 2
    }
    assert score_quality(documents(spark, []), model).collect() == []


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(1200, 2))
    targets = (features.prod(axis=1) > 0).astype(float)
    network = NeuralNetwork.fit(
        features[:1000], targets[:1000], np.arange(1000) % 5 == 0
    )
    assert (
        np.mean((network.probabilities(features[1000:]) >= 0.5) == targets[1000:])
        >= 0.95
    )


def test_temperature_scaling_calibrates_overconfident_logits():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    targets = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(float)
    assert fit_temperature(3 * logits, targets) == pytest.approx(3, rel=0.08)
