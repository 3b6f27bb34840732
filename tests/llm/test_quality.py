"""Tests for text statistics, threshold rules and the rule ensemble. The low-quality texts are synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from smeltery.llm.lasso import fit_lasso
from smeltery.llm.quality_rules import Threshold, apply_quality_rules
from smeltery.llm.rule_ensemble import (
    Condition,
    RuleEnsemble,
    fit_rule_ensemble,
    score_quality,
)
from smeltery.llm.statistics import (
    MAX_SEARCHED_HASHES,
    find_candidate_repeat_windows,
    text_statistics,
    split_words,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_kept,
    make_documents_df,
    executed_plan,
    generate_text,
    table,
    words,
)
from tests.support import records


def generate_sentences(count, seed=0, start="", end="."):
    return [
        f"{start}The {generate_text(7, 1000 * seed + i)}{end}" for i in range(count)
    ]


def naive_quality_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_capitals": sum(map(str.isupper, text or "")),
        "n_letterless_words": sum(not any(map(str.isalpha, word)) for word in tokens),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + offset
                for i, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        ),
    }


def test_statistics_match_reference_implementation(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("aaaB😀#<   \n\n\t\r ", k=rng.randrange(80)))
        for _ in range(500)
    ]
    long_text = f"{generate_text(100_000, 1)} {generate_text(5, 1)}"
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *random_texts,
                "a a a",
                "a a a a",
                "ha " * 50_000,
                long_text,
            ]
        ),
        (None, "same"),
        (None, "same"),
    ]
    results = records(
        apply_quality_rules(
            make_documents_df(spark, rows).withColumn("kept", lit("mine"))
        )
    )
    assert len(results) == len(rows)
    for row in results:
        assert (
            naive_quality_counts(row["text"]).items() <= row["statistics"].items()
        ), repr(row["text"])[:200]
        assert words(row["text"]) or (set(row["statistics"].values()), row["kept"]) == (
            {0},
            False,
        )
    assert_clashing_columns_kept(results)


def test_only_windows_with_duplicate_hashes_are_repeat_candidates(spark):
    expected = {
        generate_text(500, 1): [],
        f"a b c d {generate_text(500, 1)} a b c d": [0, 1, 504, 505],
        "a a": [],
        "": [],
        None: [],
    }
    corpus_df = make_documents_df(spark, enumerate(expected))
    text_col = col("text")
    assert (
        dict(
            corpus_df.select(
                text_col, find_candidate_repeat_windows(split_words(text_col))
            ).collect()
        )
        == expected
    )
    assert "xxhash64" in executed_plan(
        corpus_df.select(text_statistics(text_col).alias("statistics"))
    )


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_repeat_word_count_is_exact_for_any_number_of_duplicate_hashes(
    spark, monkeypatch, hashes_collide
):
    if hashes_collide:
        monkeypatch.setattr(F, "xxhash64", lambda *cols: F.hash(*cols) % 7)
    lengths = (2, 3, *range(MAX_SEARCHED_HASHES, MAX_SEARCHED_HASHES + 5), 5000)
    texts = [
        *EDGE_CASE_TEXTS,
        "ab c d a bc d",
        *(
            f"{generate_text(n, 1)} {generate_text(40, 2)} {generate_text(n, 1)}"
            for n in lengths
        ),
    ]
    corpus_df = make_documents_df(
        spark, [(doc_id, text) for text in texts for doc_id in (1, None)]
    )
    results = corpus_df.select(
        "text", text_statistics(col("text"))["n_repeat_words"]
    ).collect()
    assert Counter(map(tuple, results)) == {
        (text, naive_quality_counts(text)["n_repeat_words"]): 2 for text in texts
    }


def test_prefilters_run_first_without_missing_stop_words_or_ellipses(spark):
    expected = {
        "NICHT FÜR À With nichts within": (4, 0),
        "x...\nx… \t\r\n... x\nx..\n…x\n....": (0, 3),
        "": (0, 0),
        None: (0, 0),
    }
    stats_df = make_documents_df(spark, enumerate(expected)).select(
        "text", text_statistics(col("text")).alias("counts")
    )
    assert {
        text: (counts.n_stop_words, counts.n_ellipsis_lines)
        for text, counts in stats_df.collect()
    } == expected
    plan = executed_plan(stats_df)
    assert re.search(r"<= 5\) AND lower\(", plan) and re.search(
        r"…\)\) AND RLIKE\(", plan
    )


def test_each_rule_flags_only_its_own_violation(spark):
    clean_text = " ".join(generate_sentences(10))
    expected = {
        clean_text: [],
        " ".join(words(clean_text)[:50]): [],
        " ".join(words(clean_text)[:49]): ["n_words"],
        clean_text.replace("w", "wwwwwwwww"): ["mean_word_length"],
        clean_text.replace("w", "#w", 8): [],
        clean_text.replace("w", "#w", 9): ["symbols_per_word"],
        clean_text.replace("w", "", 20): ["letterless_word_ratio"],
        clean_text.replace("w", "WWWW"): ["capital_ratio"],
        clean_text.replace("The", "Teh"): ["stop_word_ratio"],
        f"{clean_text} {clean_text}": ["repeat_word_ratio"],
        f"menu\n{clean_text}\nmenu": [],
        "".join(f"{line}\nmenu\n" for line in generate_sentences(10)): [
            "dup_line_ratio"
        ],
        "\n".join(generate_sentences(10, start="- ")): ["bullet_line_ratio"],
        "\n".join(generate_sentences(10, end="...")): ["ellipsis_line_ratio"],
    }
    results = apply_quality_rules(
        make_documents_df(spark, enumerate(expected))
    ).collect()
    assert {row.text: row.failed_rules for row in results} == expected
    assert all(row.kept == (not row.failed_rules) for row in results)


def test_threshold_rules_compile_to_single_projection(spark, test_data):
    corpus_df = spark.read.parquet(str(test_data / "sf0.001" / "documents.parquet"))
    plan = executed_plan(
        apply_quality_rules(corpus_df, [Threshold("n_words", most=100)]).select("kept")
    )
    assert re.findall(r"Project|Exchange|Python|Generate", plan) == ["Project"]
    assert apply_quality_rules(corpus_df, []).filter("NOT kept").count() == 0
    with pytest.raises(ValueError, match="unknown measure"):
        Threshold("beauty", least=1)


def test_ensemble_sums_weights_of_matching_rules(spark):
    is_short = Condition("n_words", False, 2)
    is_mostly_uppercase = Condition("capital_ratio", True, 0.5)
    model = RuleEnsemble(
        1.0, {(is_short,): -1.0, (is_mostly_uppercase, is_short): -2.0}
    )
    log_odds_by_text = {
        "a b c": 1,
        "a b": 0,
        "A B": -2,
        "A b": 0,
        "A B C": 1,
        "": 0,
        None: 0,
        "A " * 100_000: 1,
    }
    results = records(
        score_quality(
            make_documents_df(
                spark, [(None, text) for text in [*log_odds_by_text, "a b"]]
            ),
            model,
        )
    )
    assert len(results) == len(log_odds_by_text) + 1
    for row in results:
        log_odds = log_odds_by_text[row["text"]]
        assert (row["score"], row["predicted"]) == (
            pytest.approx(1 / (1 + math.exp(-log_odds))),
            int(log_odds >= 0),
        )
    assert_clashing_columns_kept(results)
    assert RuleEnsemble.from_json(model.to_json()) == model
    assert model.describe()[0] == "-2.000 if capital_ratio > 0.5 and n_words <= 2"


def test_ensemble_learns_conjunction_with_few_rules(spark):
    def make_text(doc_id):
        base_text = " ".join(generate_sentences(2 + doc_id % 7, doc_id))
        edited_text = (
            base_text.replace("w", "#w") if doc_id % 2 else base_text.replace("w", "ww")
        )
        return edited_text.replace(".", "!") if doc_id % 4 >= 2 else edited_text

    corpus_df = make_documents_df(
        spark,
        [
            *((doc_id, make_text(doc_id)) for doc_id in range(400)),
            (400, None),
            (400, None),
        ],
    )
    label_rows = [(doc_id, int(doc_id % 4 != 3)) for doc_id in range(300)]
    edge_case_rows = [label_rows[0], (400, 1), (None, 0), (5, None), (6, 7), (999, 1)]
    labels_df = table(spark, label_rows + edge_case_rows, "doc_id long, label int")
    model = fit_rule_ensemble(
        corpus_df, labels_df, max_training_rows=250, trees=10, penalty=0.01
    )
    assert 0 < len(model.weights) <= 25 and max(map(len, model.weights)) > 1
    held_out_rows = score_quality(
        corpus_df.filter("doc_id BETWEEN 300 AND 399"), model
    ).collect()
    assert sum(row.predicted == (row.doc_id % 4 != 3) for row in held_out_rows) >= 97


def test_lasso_converges_to_sparse_optimum():
    rng = np.random.default_rng(1)
    features = rng.integers(2, size=(400, 30)).astype(float)
    counts = rng.integers(1, 50, size=400)
    labels = rng.random(400) < 1 / (
        1 + np.exp(1 - 4 * features[:, 0] + 3 * features[:, 1])
    )
    intercept, weights = fit_lasso(features, labels, counts, penalty=0.02)
    residuals = (
        (1 / (1 + np.exp(-intercept - features @ weights)) - labels)
        * counts
        / counts.sum()
    )
    gradient = features.T @ residuals
    is_active = weights != 0
    assert weights[0] > 1 and weights[1] < -1 and is_active.sum() < 10
    assert (
        residuals.sum() == pytest.approx(0, abs=1e-5)
        and abs(gradient[~is_active]).max() <= 0.02 + 1e-5
    )
    assert gradient[is_active] == pytest.approx(
        -0.02 * np.sign(weights[is_active]), abs=1e-5
    )


def test_score_falls_back_to_smoothed_prior_when_a_class_is_missing(spark):
    empty_df = make_documents_df(spark, [])
    corpus_df = make_documents_df(spark, [(1, "a"), (2, "b")])
    labels_df = table(spark, [(1, 1), (2, 1)], "doc_id long, label int")
    assert fit_rule_ensemble(empty_df, labels_df.limit(0)) == RuleEnsemble(0.0, {})
    model = fit_rule_ensemble(corpus_df, labels_df)
    assert [
        row.score for row in score_quality(corpus_df, model).collect()
    ] == pytest.approx([0.75, 0.75])
    assert (
        score_quality(empty_df, model).count()
        == apply_quality_rules(empty_df).count()
        == 0
    )
