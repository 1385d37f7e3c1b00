"""Tests for quality metrics, the binomial test and its bound on the false rejection rate."""

import math
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql.functions import col

from courtledger.llm.quality_rules import (
    RiskTolerance,
    binomial_cdf,
    calibrate_cutoffs,
    evaluate_quality,
    measure_quality,
)
from tests.comparing import assert_same_rows, physical_plan
from tests.llm import brute_force
from tests.llm.corpora import documents, generate_text

LABELS_SCHEMA = "doc_id long, quality int"


def test_metrics_match_reference_without_python_udfs_or_shuffle(spark):
    rng = Random(1)
    fragments = [
        "a ",
        "a ",
        "b ",
        "A",
        "\n",
        "\n",
        "\r",
        "\x0b",
        " ",
        "#",
        "<|",
        "\U0001f3c0 ",
    ]
    texts = ["".join(rng.choices(fragments, k=i % 200)) for i in range(600)]
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    metrics_df = measure_quality(documents(spark, enumerate(texts))).select(
        "doc_id", *metric_columns
    )
    assert_same_rows(
        metrics_df, [(n, *brute_force.quality_counts(t)) for n, t in enumerate(texts)]
    )
    assert not any(
        operator in physical_plan(metrics_df)
        for operator in ("Python", "Arrow", "Exchange")
    )


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 1), (0, 90), (3, 200), (10, 10), (900, 20_000)]
    cases_df = spark.createDataFrame(cases, "k long, n long")
    actual = cases_df.select(binomial_cdf(col("k"), col("n"), 0.05)).collect()
    expected = [
        float(
            Fraction(sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n)
        )
        for k, n in cases
    ]
    assert [row[0] for row in actual] == pytest.approx(expected, rel=1e-9)


def test_false_rejection_rate_is_bounded_per_stratum_when_bad_texts_dominate(spark):
    rng, rows = Random(2), []
    scales = {f"stratum{i}": 0.2 + i / 20 for i in range(30)}
    for stratum, scale in scales.items():
        rows += [(stratum, scale * rng.expovariate(1), 1) for _ in range(300)]
        rows += [(stratum, scale * (1 + rng.expovariate(1)), 0) for _ in range(600)]
    labelled_df = spark.createDataFrame(
        [(doc_id, doc_id, False, *row) for doc_id, row in enumerate(rows)],
        ["doc_id", "text_hash", "base_failed", "stratum", "severity", "quality"],
    )
    cutoffs = calibrate_cutoffs(
        labelled_df.drop("quality"), labelled_df, RiskTolerance(false_rejection=0.1)
    ).collect()
    true_rates = [math.exp(-row.cutoff / scales[row.stratum]) for row in cutoffs]
    assert len(cutoffs) == 30 and 0.01 < min(true_rates) and max(true_rates) <= 0.1
    assert all(row.p_value <= 0.05 / 30 for row in cutoffs)


def test_calibrates_cutoff_per_stratum_and_skips_strata_with_few_labels(spark):
    def generate_text_with_symbols(seed, n_symbols):
        return generate_text(seed, 100).replace(" ", "# ", n_symbols)

    baseline_symbol_counts = {"prose": 0, "markup": 30, None: 0}
    labelled = [
        (
            generate_text_with_symbols((lang, i), n_symbols + 25 * (i >= 120)),
            lang,
            int(i < 120),
        )
        for lang, n_symbols in baseline_symbol_counts.items()
        for i in range(140)
    ] + [(generate_text_with_symbols(i, 0), "rare", 1) for i in range(20)]
    unlabelled = [
        (generate_text_with_symbols("probe", 30), lang, None)
        for lang in (*baseline_symbol_counts, "rare")
    ]
    rows = list(enumerate(unlabelled + labelled))
    docs_df = documents(
        spark, [(doc_id, text, lang) for doc_id, (text, lang, _) in rows]
    )
    labels_df = spark.createDataFrame(
        [(doc_id, row[2]) for doc_id, row in rows], LABELS_SCHEMA
    )
    kept_flags = [
        row.kept for row in sorted(evaluate_quality(docs_df, labels_df).collect())
    ]
    assert kept_flags == [False, True, False, True] + [
        label == 1 for _, _, label in labelled
    ]
