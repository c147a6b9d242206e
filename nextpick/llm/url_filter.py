"""URL filtering in Spark SQL, using rules with a fallback to two character-level language models.

One variable-order Markov model is trained on the URLs that the rules allow, and another on those they
block. A URL's score is the per-character log-likelihood ratio of the two models. Platt scaling, fitted
on held-out rule-labelled URLs, converts the score into the probability that the URL should be blocked.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exp,
    explode,
    left,
    lit,
    ln,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    sort_array,
    struct,
    translate,
    try_divide,
    when,
    xxhash64,
)

from nextpick.functions.draws import random_fraction
from nextpick.operators.joins import salted_lookup_join, shuffle_join
from nextpick.sources.workspace import materialize, materialize_with_cleanup

ALLOW, BLOCK = VERDICTS = ("allow", "block")

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_START, _END = "\x02", "\x03"
# Uniform prior probability of a character.
_BASE_PROBABILITY = 1 / 256


class Rule(NamedTuple):
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    context_chars: int = 4,
    calibration_fraction: float = 0.2,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_chance`` to every row based on its ``url``.

    The longest matching rule determines the verdict; ties go to the longer host, then to the blocking
    rule. An unmatched URL is blocked if its block probability exceeds ``block_threshold``. The models use
    up to ``context_chars`` characters of context and are trained on the deduplicated rule-labelled URLs,
    excluding a held-out ``calibration_fraction``, so a repeated URL counts once. Unless the labelled
    URLs include both verdicts, there is nothing to learn and every probability is 0.5.

    A null URL, or one without ``://``, has an empty host and path and is classified by the models. Existing
    columns with the five output names are replaced, others pass through, and empty input returns no rows.
    """
    url = coalesce(col("url").cast("string"), lit("")).alias("url")
    host, path = _parse_host_and_path(col("url"))
    url_parts = {"host": host, "path": path}

    def classify_urls() -> DataFrame:
        urls = pages.select(url).distinct().withColumns(url_parts)
        urls = urls.select("*", _match_rule(rules).alias("fit")).select(
            *urls.columns, "fit.*"
        )
        urls = materialize(
            urls.withColumn(
                "is_held_out", random_fraction(0, "url") < calibration_fraction
            ),
            "urls",
        )
        counts = count_ngrams(
            urls.filter("verdict IS NOT NULL AND NOT is_held_out"), context_chars
        )
        scored = materialize(with_log_ratio(urls, counts, context_chars), "scores")
        slope, intercept = _fit_platt_scaling(scored.filter("verdict IS NOT NULL"))
        block_prob = 1 / (1 + exp(-(slope * col("log_ratio") + intercept)))
        verdict = coalesce(
            "verdict", when(block_prob > block_threshold, BLOCK).otherwise(ALLOW)
        )
        return scored.select(
            "url",
            *url_parts,
            "rule",
            verdict.alias("verdict"),
            block_prob.alias("block_chance"),
        )

    classified = materialize_with_cleanup(pages.sparkSession, "verdicts", classify_urls)
    output_cols = classified.columns[1:]
    rows = pages.drop(*output_cols).select(url, struct("*").alias("row"))
    return salted_lookup_join(rows, classified, "url").select("row.*", *output_cols)


def count_ngrams(labelled: DataFrame, context_chars: int) -> DataFrame:
    """Train both models on (url, verdict) rows by counting each ``gram`` under ``allow`` and ``block``.

    Each n-gram is a character preceded by 0 to ``context_chars`` characters of context.
    """
    ngrams = labelled.select(
        "verdict", explode(_extract_ngrams(context_chars)).alias("gram")
    )
    ngrams = ngrams.groupBy("gram").agg(
        *(count_if(col("verdict") == name).alias(name) for name in VERDICTS)
    )
    suffixes = ngrams.select(
        explode(_ngram_suffixes(context_chars)).alias("gram"), *VERDICTS
    )
    return materialize(
        suffixes.groupBy("gram").agg(*(F.sum(name).alias(name) for name in VERDICTS)),
        "grams",
    )


def with_log_ratio(urls: DataFrame, counts: DataFrame, context_chars: int) -> DataFrame:
    """Add ``log_ratio`` to distinct URLs: the per-character mean of ln P(char | block) - ln P(char | allow)."""
    urls = urls.withColumn("url_key", xxhash64("url"))
    ngrams = urls.select(
        "url_key", explode(_extract_ngrams(context_chars)).alias("gram")
    )
    ratios = materialize(
        _compute_ngram_log_ratios(
            materialize(ngrams.select("gram").distinct(), "wanted"),
            counts,
            context_chars,
        ),
        "ratios",
    )
    means = (
        salted_lookup_join(ngrams, ratios, "gram")
        .groupBy("url_key")
        .agg(avg("log_ratio").alias("log_ratio"))
    )
    return (
        shuffle_join(urls, means, "url_key")
        .withColumn("log_ratio", F.round("log_ratio", 9))
        .drop("url_key")
    )


def _parse_host_and_path(url: Column) -> tuple[Column, Column]:
    host, path = (regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    return translate(host, _UPPER_CASE, _UPPER_CASE.lower()), path


def _match_rule(rules: Sequence[Rule]) -> Column:
    if unknown := {rule.verdict for rule in rules} - set(VERDICTS):
        raise ValueError(
            f"A rule's verdict must be one of {VERDICTS}, got {sorted(unknown)}"
        )
    dotted_host = concat(lit("."), "host")
    matches = []
    by_precedence = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
    )
    for verdict, host, path in reversed(by_precedence):
        result = struct(lit(host + path).alias("rule"), lit(verdict).alias("verdict"))
        matches.append(
            when(
                dotted_host.endswith(f".{host.lower()}") & col("path").startswith(path),
                result,
            )
        )
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def _extract_ngrams(context_chars: int) -> Column:
    """Return the highest-order n-grams of the URL, lower-cased, without its scheme and with start/end padding."""
    text = translate(
        regexp_replace("url", "^[A-Za-z]+://", ""), _UPPER_CASE, _UPPER_CASE.lower()
    )
    padded = concat(lit(_START * context_chars), text, lit(_END))
    return regexp_extract_all(padded, lit(f"(?s)(?=(.{{{context_chars + 1}}}))."), 1)


def _ngram_suffixes(context_chars: int) -> Column:
    return array(
        *(right("gram", lit(length)) for length in range(1, context_chars + 2))
    )


def _compute_ngram_log_ratios(
    ngrams: DataFrame, counts: DataFrame, context_chars: int
) -> DataFrame:
    """Compute the ``log_ratio`` of each n-gram's last character, smoothed by Witten-Bell interpolation.

    Given a context seen n times with t distinct continuations, a character that followed it c times
    has probability (c + t * p) / (n + t), where p is its probability under the next shorter context.
    An unseen context backs off to p, so the effective order depends on the training data.
    """
    context = left("ending", F.length("ending") - 1).alias("context")
    counts = counts.withColumnRenamed("gram", "ending")
    context_stats = counts.groupBy(context).agg(
        *(F.sum(name).alias(f"{name}_seen") for name in VERDICTS),
        *(count_if(col(name) > 0).alias(f"{name}_followers") for name in VERDICTS),
    )
    suffixes = ngrams.select(
        "gram", posexplode(_ngram_suffixes(context_chars)).alias("order", "ending")
    )
    suffix_stats = shuffle_join(
        suffixes.select("ending").distinct(), counts, "ending", "left"
    ).select("*", context)
    suffix_stats = (
        shuffle_join(suffix_stats, context_stats, "context", "left")
        .drop("context")
        .fillna(0)
    )
    sorted_stats = sort_array(
        collect_list(struct("order", *suffix_stats.columns[1:]))
    ).alias("steps")

    def smoothed_prob(verdict: str) -> Column:
        def interpolate(backoff_prob: Column, stats: Column) -> Column:
            n_distinct = stats[f"{verdict}_followers"]
            prob = try_divide(
                stats[verdict] + n_distinct * backoff_prob,
                stats[f"{verdict}_seen"] + n_distinct,
            )
            return coalesce(prob, backoff_prob)

        return aggregate("steps", lit(_BASE_PROBABILITY), interpolate)

    ngram_stats = (
        shuffle_join(suffixes, suffix_stats, "ending").groupBy("gram").agg(sorted_stats)
    )
    return ngram_stats.select(
        "gram", ln(smoothed_prob(BLOCK) / smoothed_prob(ALLOW)).alias("log_ratio")
    )


def _fit_platt_scaling(labelled: DataFrame) -> tuple[float, float]:
    """Fit Platt scaling on a histogram of the held-out scores and return the slope and intercept.

    Smoothing keeps scores within a few hundred of 0, which bounds the histogram size. If the held-out
    set is missing one of the verdicts, all labelled URLs are used.
    """
    keys = [
        F.round("log_ratio", 2),
        (col("verdict") == BLOCK).cast("int"),
        col("is_held_out").cast("int"),
    ]
    bins = np.array(sorted(labelled.groupBy(*keys).count().collect()), float).reshape(
        -1, 4
    )
    if len(set(bins[:, 1])) < 2:
        return 0.0, 0.0
    held_out = bins[bins[:, 2] == 1]
    scores, is_blocked, _, counts = (
        held_out if len(set(held_out[:, 1])) == 2 else bins
    ).T
    n_blocked = counts @ is_blocked
    n_allowed = counts @ (1 - is_blocked)
    targets = np.where(
        is_blocked, (n_blocked + 1) / (n_blocked + 2), 1 / (n_allowed + 2)
    )
    inputs, weights = np.c_[scores, np.ones_like(scores)], np.zeros(2)

    def loss(candidate: np.ndarray) -> float:
        return counts @ (
            np.logaddexp(0, inputs @ candidate) - targets * (inputs @ candidate)
        )

    for _ in range(50):
        probs = (1 + np.tanh(inputs @ weights / 2)) / 2
        hessian = inputs.T * (counts * probs * (1 - probs)) @ inputs + 1e-6 * np.eye(2)
        newton_step = np.linalg.solve(hessian, inputs.T @ (counts * (targets - probs)))
        weights = min(
            (weights + newton_step / 2**halvings for halvings in range(8)), key=loss
        )
    return float(weights[0]), float(weights[1])
