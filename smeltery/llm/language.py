"""Language identification that combines text and metadata evidence using Bayes' rule.

    P(language | row)  ~  P(text | language) P(declared | language) P(suffix | language) P(language | host)

The host prior is estimated from the input. Each row contributes a soft vote based on the other three factors, and
votes are summed per host. Each host's distribution is smoothed towards its domain's, which is in turn smoothed
towards the global distribution. A row's own vote is excluded from its prior (leave-one-out). The text likelihood
dominates for long texts, while the other factors decide short or ambiguous ones.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    col,
    exp,
    greatest,
    lit,
    log,
    lower,
    map_from_arrays,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from smeltery.functions.barriers import let
from smeltery.functions.columns import unique_column_name, with_struct_fields
from smeltery.llm.rows import row_hash
from smeltery.llm.trigrams import TrigramModel
from smeltery.llm.web import (
    declared_language,
    domain_of,
    host_of,
    suffix_of,
    visible_text,
)
from smeltery.operators.skew import lookup_join
from smeltery.session import materialize, distribute_package, staging
from smeltery.sources.files import WriteResult

UNDETERMINED = "und"

# Country-code TLDs whose sites are mostly in one language.
COUNTRY_SUFFIXES = {
    "de": ["at", "de", "li"],
    "en": ["au", "ie", "nz", "uk", "us"],
    "es": ["ar", "cl", "es", "mx", "pe", "uy", "ve"],
    "fr": ["fr", "mc", "sn"],
    "it": ["it"],
    "ja": ["jp"],
    "ko": ["kr"],
    "nl": ["nl"],
    "pl": ["pl"],
    "pt": ["br", "pt"],
    "ru": ["ru"],
    "zh": ["cn", "tw"],
}

# The broadcast row limit assumes narrow rows. A host row with this many languages counts as one such row.
_LANGUAGES_PER_NARROW_ROW = 8


@dataclass(frozen=True)
class EvidenceColumns:
    """Column expressions for a row's text, host and declared language. All are nullable."""

    text: Column
    host: Column
    declared: Column

    @classmethod
    def of_pages(cls) -> EvidenceColumns:
        """Build the expressions for web pages with ``url`` and ``html`` columns."""
        return cls(
            visible_text(col("html")),
            host_of(col("url")),
            declared_language(col("html")),
        )

    @classmethod
    def of_documents(cls) -> EvidenceColumns:
        """Build the expressions for plain documents with no markup, using ``source`` as the host."""
        return cls(col("text"), lower("source"), lit(None).cast("string"))


@dataclass(frozen=True)
class EvidenceWeights:
    """Weights for each source of evidence.

    ``declared_odds`` and ``suffix_odds`` multiply the odds of the declared language and the one implied by the TLD.
    ``smoothing`` is the pseudo-count, in rows, given to the parent distribution when smoothing a host or domain.
    """

    declared_odds: float = 20
    suffix_odds: float = 5
    smoothing: float = 5

    def __post_init__(self) -> None:
        if min(self.declared_odds, self.suffix_odds, self.smoothing) <= 0:
            raise ValueError("odds and smoothing must be positive")


def identify_language(
    df: DataFrame,
    model: TrigramModel,
    evidence: EvidenceColumns,
    weights: EvidenceWeights = EvidenceWeights(),
    min_confidence: float = 0.65,
) -> DataFrame:
    """Add the most likely ``language``, its posterior ``confidence`` and an ``accepted`` flag.

    A row is accepted if the confidence is at least ``min_confidence`` and its text is more likely in that language
    than by chance. A null text or one with no letters is labeled from the other evidence but is not accepted. If the
    text fits none of the model's languages, or the model has none, the result is ``und`` with confidence 0. Texts
    are never truncated, and ties are broken by language name. Duplicate rows each contribute a vote and get the
    same prediction. Rows without a host are grouped as one host.

    Texts are scored twice, for the priors and for the prediction, to avoid materializing them. Votes are aggregated
    before any shuffle. Host priors are broadcast if small enough; otherwise hot hosts are salted with a hash of the
    whole row, which also handles skew from a host that serves the same text at many URLs.
    """
    if not model.languages:
        return df.withColumns(
            {
                "language": lit(UNDETERMINED),
                "confidence": lit(0.0),
                "accepted": lit(False),
            }
        )
    distribute_package(df.sparkSession)
    host_col, salt_col, loglik_col, score_col, prior_col = (
        unique_column_name(name, df)
        for name in ("host", "spread", "fit", "own", "prior")
    )
    keyed = df.withColumns({host_col: xxhash64(evidence.host), salt_col: row_hash()})
    scored = keyed.withColumn(loglik_col, model.log_likelihoods(evidence.text))
    scored = scored.withColumn(
        score_col,
        _add_arrays(
            col(loglik_col), _hint_log_odds(evidence, model.languages, weights)
        ),
    )
    vote = _scale_array(
        _softmax(col(score_col)), (array_max(loglik_col) > 0).cast("double")
    )

    votes = scored.select(col(host_col), xxhash64(domain_of(evidence.host)), vote).toDF(
        "host", "domain", "votes"
    )
    priors = _compute_host_priors(votes, len(model.languages), weights.smoothing)
    effective_rows = priors.count * math.ceil(
        len(model.languages) / _LANGUAGES_PER_NARROW_ROW
    )
    joined = lookup_join(
        scored,
        priors.rows.toDF(host_col, prior_col),
        [host_col],
        salt_col,
        effective_rows,
    )

    log_prior = zip_with(
        prior_col,
        vote,
        lambda total, row_vote: log(greatest(total - row_vote, lit(1e-12))),
    )
    posterior = _softmax(_add_arrays(col(score_col), log_prior))
    prediction = let(
        posterior,
        lambda probs: _predict_language(
            probs, col(loglik_col), model.languages, min_confidence
        ),
    )
    return with_struct_fields(joined, prediction).drop(
        host_col, salt_col, loglik_col, score_col, prior_col
    )


def _hint_log_odds(
    evidence: EvidenceColumns, languages: Sequence[str], weights: EvidenceWeights
) -> Column:
    """Return the per-language log-odds contributed by the declared language and the host's TLD."""
    by_suffix = {
        suffix: language
        for language, suffixes in COUNTRY_SUFFIXES.items()
        for suffix in suffixes
    }
    suffix_map = map_from_arrays(lit(list(by_suffix)), lit(list(by_suffix.values())))

    def score_hint(hint: Column, odds: float) -> Column:
        log_odds = math.log(odds)
        return let(
            hint,
            lambda name: array(
                *(when(name == lang, log_odds).otherwise(0.0) for lang in languages)
            ),
        )

    tld_lang = try_element_at(suffix_map, suffix_of(evidence.host))
    return _add_arrays(
        score_hint(evidence.declared, weights.declared_odds),
        score_hint(tld_lang, weights.suffix_odds),
    )


def _compute_host_priors(
    votes: DataFrame, n_languages: int, smoothing: float
) -> WriteResult:
    """Compute each host's prior as its votes plus ``smoothing`` pseudo-counts.

    The pseudo-counts follow the distribution of the domain's other hosts, itself smoothed towards the global one.
    """
    vote_sums = array(*(zeroifnull(F.sum(col("votes")[i])) for i in range(n_languages)))
    with staging() as stage:
        hosts = stage(
            votes.groupBy("host", "domain").agg(vote_sums.alias("votes")), "hosts"
        )
        domains = hosts.rows.groupBy("domain").agg(vote_sums.alias("domain_votes"))
        (global_votes,) = hosts.rows.agg(vote_sums).first()

        def smooth(counts: Column, parent_counts: Column) -> Column:
            return _add_arrays(
                counts,
                let(
                    parent_counts,
                    lambda arr: _scale_array(arr, smoothing / _sum_array(arr)),
                ),
            )

        sibling_votes = zip_with(
            "domain_votes",
            "votes",
            lambda domain, host: greatest(domain - host, lit(0.0)),
        )
        prior = smooth(
            col("votes"),
            smooth(sibling_votes, lit([count + 1 for count in global_votes])),
        )
        effective_rows = hosts.count * math.ceil(
            n_languages / _LANGUAGES_PER_NARROW_ROW
        )
        joined = lookup_join(hosts.rows, domains, ["domain"], "host", effective_rows)
        return materialize(joined.select("host", prior.alias("prior")), "priors")


def _predict_language(
    posterior: Column,
    log_likelihoods: Column,
    languages: Sequence[str],
    min_confidence: float,
) -> Column:
    best_index = (array_position(posterior, array_max(posterior)) - 1).cast("int")
    is_undetermined = array_max(log_likelihoods) < 0
    confidence = F.round(posterior[best_index], 6)
    return struct(
        when(is_undetermined, UNDETERMINED)
        .otherwise(lit(list(languages))[best_index])
        .alias("language"),
        when(is_undetermined, 0.0).otherwise(confidence).alias("confidence"),
        ((log_likelihoods[best_index] > 0) & (confidence >= min_confidence)).alias(
            "accepted"
        ),
    )


def _softmax(log_odds: Column) -> Column:
    def exponentiate_shifted(values: Column) -> Column:
        return let(
            array_max(values),
            lambda max_value: transform(values, lambda value: exp(value - max_value)),
        )

    return let(
        let(log_odds, exponentiate_shifted),
        lambda odds: _scale_array(odds, 1 / _sum_array(odds)),
    )


def _add_arrays(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda a, b: a + b)


def _scale_array(values: Column, factor: Column) -> Column:
    return let(factor, lambda scale: transform(values, lambda value: value * scale))


def _sum_array(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
