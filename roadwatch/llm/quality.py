"""Document quality scoring with hierarchical empirical Bayes.

A classifier provides the evidence from a document's text. The prior comes from its source: path,
nested within host, nested within the corpus. Each level's mean quality is shrunk towards its parent
level, with stronger shrinkage for smaller groups. The variance between hosts, and between paths
within a host, is estimated from the corpus by the method of moments, so sites affect the score only
to the extent that they predict quality.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadwatch.llm.arrays import (
    lists,
    lengths_to_offsets,
    offsets_to_parent_indices,
    sigmoid,
)
from roadwatch.llm.frames import (
    Columns,
    left_join_columns,
    bounded_sample,
    stored,
    with_text_columns,
)
from roadwatch.llm.words import Terms, decode_texts
from roadwatch.operators.joins import broadcast_if_small

MAX_TRAINING_DOCS = 20_000
QUANTILES = np.array([1, 2, 4, 7, 12, 25, 50, 75, 88, 93, 96, 98, 99]) / 100
RIDGE_PENALTY = 0.3

# Clip site priors this far from 0 and 1 so that evidence from the text can always override them.
PRIOR_LIMIT = 0.01
MIN_VARIANCE = 1e-9


def _classify_char(char: str) -> int:
    checks = (
        char.isupper(),
        char.isalpha(),
        char.isdigit(),
        char == "\n",
        char.isspace(),
    )
    return (*checks, char in ".,", char in "!?", True).index(True)


CHAR_CLASSES = np.array([_classify_char(chr(code)) for code in range(2**16)], np.uint8)
N_CHAR_CLASSES = 8
N_FEATURES = N_CHAR_CLASSES + 6


@dataclass(frozen=True)
class QualityClassifier:
    """A logistic regression on features binarised at each of the thresholds in `cuts`.

    `base_rate` is the fraction of high-quality documents in the training set.
    """

    cuts: np.ndarray
    weights: np.ndarray
    base_rate: float

    def judge(self, texts: pa.Array) -> Columns:
        return {
            "log_odds": _build_design_matrix(extract_text_features(texts), self.cuts)
            @ self.weights
        }


class _VarianceComponents(NamedTuple):
    """The variances of documents within a path, of paths within a host, and of hosts."""

    docs: float
    paths: float
    hosts: float


def train_quality_classifier(
    docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS
) -> QualityClassifier:
    """Train the classifier on at most `max_docs` labelled documents.

    `labels` has `doc_id` and `quality`; rows where `quality` is not 0 or 1 are ignored. With no
    valid labels, the classifier predicts a probability of 0.5 for every text.
    """
    sampled_labels = F.broadcast(bounded_sample(_filter_valid_labels(labels), max_docs))
    examples = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    table = (
        with_text_columns(examples, _extract_feature_column, "features array<double>")
        .groupBy("doc_id")
        .agg(F.min("features").alias("features"), F.avg("quality").alias("good"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        table["features"].combine_chunks().flatten().to_numpy().reshape(-1, N_FEATURES)
    )
    targets = table["good"].to_numpy()
    bin_edges = (
        _compute_bin_edges(features) if len(table) else np.zeros((N_FEATURES, 0))
    )
    weights = _fit_logistic_regression(
        _build_design_matrix(features, bin_edges), targets
    )
    return QualityClassifier(
        bin_edges, weights, float(targets.sum() + 1) / (len(targets) + 2)
    )


def score_quality(
    docs: DataFrame, classifier: QualityClassifier, labels: DataFrame | None = None
) -> DataFrame:
    """Return `doc_id`, `text_score`, `host_quality`, `path_quality` and `score` for each row.

    Documents need `host` and `path` columns, which `with_host_and_path` extracts from a URL. Nulls
    are treated as empty strings and form an ordinary site. `text_score` is the classifier's
    probability that the text is high quality, and `score` is the posterior given its site as well.
    Site quality is estimated from all of a site's rows, using `labels` where available and
    `text_score` otherwise. A row's prior, `path_quality`, is a leave-one-out estimate, so its own
    evidence is not counted twice. Other columns are ignored.
    """
    site_cols = (
        F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
        for c in ("host", "path")
    )
    scored = with_text_columns(
        docs.select("doc_id", "text", *site_cols), classifier.judge, "log_odds double"
    )
    scored = scored.drop("text").withColumn("seen", _sigmoid(F.col("log_odds")))
    if labels is not None:
        doc_labels = (
            _filter_valid_labels(labels)
            .groupBy("doc_id")
            .agg(F.avg("quality").alias("label"))
        )
        scored = left_join_columns(scored, doc_labels, {"doc_id": F.col("doc_id")})
        scored = scored.withColumn("seen", F.coalesce("label", "seen")).drop("label")
    scored = stored(scored)

    path_stats = stored(
        scored.groupBy("host", "path").agg(
            F.count("*").cast("double").alias("n"),
            F.avg("seen").alias("mean"),
            F.var_pop("seen").alias("variance"),
        )
    )
    variances = _estimate_variance_components(path_stats)
    leave_one_out_sum = F.col("n") * F.col("mean") - F.col("seen")
    prior_strength = variances.docs / F.col("prior_variance")
    path_quality = (leave_one_out_sum + prior_strength * F.col("prior_mean")) / (
        F.col("n") - 1 + prior_strength
    )
    prior = F.least(
        F.greatest("path_quality", F.lit(PRIOR_LIMIT)), F.lit(1 - PRIOR_LIMIT)
    )
    log_likelihood_ratio = F.col("log_odds") - _logit(F.lit(classifier.base_rate))
    return (
        scored.join(
            broadcast_if_small(_with_priors(path_stats, variances)), ["host", "path"]
        )
        .withColumn("path_quality", path_quality)
        .select(
            "doc_id",
            _sigmoid(F.col("log_odds")).alias("text_score"),
            "host_quality",
            "path_quality",
            _sigmoid(log_likelihood_ratio + _logit(prior)).alias("score"),
        )
    )


def with_host_and_path(docs: DataFrame, url_col: str = "url") -> DataFrame:
    """Add the URL's lowercase `host` and its first directory as `path`; each is null if absent."""
    host, path = (F.try_parse_url(url_col, F.lit(part)) for part in ("HOST", "PATH"))
    first_dir = F.nullif(F.regexp_extract(path, "^/([^/]*)/", 1), F.lit(""))
    return docs.withColumns({"host": F.lower(host), "path": first_dir})


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row per text: eight character class ratios, lengths and repetition metrics."""
    terms = Terms(decode_texts(texts))
    n_texts = len(texts)
    char_classes = CHAR_CLASSES.take(terms.codes, mode="clip")
    flat_indices = (
        offsets_to_parent_indices(terms.text_offsets) * N_CHAR_CLASSES + char_classes
    )
    class_counts = np.bincount(
        flat_indices, minlength=n_texts * N_CHAR_CLASSES
    ).reshape(n_texts, -1)
    text_indices = offsets_to_parent_indices(terms.offsets)
    n_words = np.diff(terms.offsets)
    word_lengths = terms.ends - terms.starts
    word_keys = terms.hashes + text_indices
    prev_word_keys = np.roll(word_keys, 1)

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, n_texts) / np.maximum(n_words, 1)

    def is_first_occurrence(keys: np.ndarray) -> np.ndarray:
        key_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
        return np.diff(np.maximum.accumulate(key_ids), prepend=-1) > 0

    prev_word_keys[terms.offsets[:-1][n_words > 0]] = 0
    return np.column_stack(
        [
            class_counts / np.diff(terms.text_offsets)[:, None],
            np.log1p(n_words),
            mean_per_text(word_lengths),
            mean_per_text(word_lengths <= 3),
            mean_per_text(word_keys == prev_word_keys),
            mean_per_text(is_first_occurrence(word_keys)),
            mean_per_text(is_first_occurrence(word_keys * 31 + prev_word_keys)),
        ]
    )


def _estimate_variance_components(path_stats: DataFrame) -> _VarianceComponents:
    """Estimate variance components with a nested ANOVA for unbalanced groups."""
    n, mean = F.col("n"), F.col("mean")
    host_stats = path_stats.groupBy("host").agg(
        F.sum(n).alias("n"),
        (F.sum(n * mean) / F.sum(n)).alias("mean"),
        F.count("*").alias("paths"),
        F.sum(n * F.col("variance")).alias("within"),
        F.sum(n * mean * mean).alias("path_squares"),
        F.sum(n * n).alias("size_squares"),
    )
    sum_exprs = {
        "n": n,
        "total": n * mean,
        "hosts": F.lit(1),
        "host_squares": n * mean * mean,
        "host_size_squares": n * n,
        "path_sizes": F.col("size_squares") / n,
        **{name: name for name in ("paths", "within", "path_squares", "size_squares")},
    }
    sums = host_stats.agg(
        *(F.sum(expr).alias(name) for name, expr in sum_exprs.items())
    ).first()
    if not sums.n:
        return _VarianceComponents(*[MIN_VARIANCE] * 3)

    def estimate_variance(sum_squares: float, dof: float) -> float:
        return max(sum_squares / dof if dof > 1e-6 else 0, MIN_VARIANCE)

    between_hosts = sums.host_squares - sums.total**2 / sums.n
    between_paths = sums.path_squares - sums.host_squares
    # With one document per path, site effects are unidentifiable; assign all variance to documents.
    doc_variance = estimate_variance(sums.within, sums.n - sums.paths)
    if sums.n == sums.paths:
        doc_variance = estimate_variance(
            between_paths or between_hosts, sums.n - sums.hosts or sums.n - 1
        )
    path_variance = estimate_variance(
        between_paths - (sums.paths - sums.hosts) * doc_variance,
        sums.n - sums.path_sizes,
    )
    explained = (sums.hosts - 1) * doc_variance + (
        sums.path_sizes - sums.size_squares / sums.n
    ) * path_variance
    host_variance = estimate_variance(
        between_hosts - explained, sums.n - sums.host_size_squares / sums.n
    )
    return _VarianceComponents(doc_variance, path_variance, host_variance)


def _with_priors(path_stats: DataFrame, variances: _VarianceComponents) -> DataFrame:
    """Add `host_quality` and each path's prior, estimated from the host's other paths."""
    path_stats = path_stats.withColumn(
        "weight", 1 / (variances.paths + variances.docs / F.col("n"))
    )
    weighted_quality = F.col("weight") * F.col("mean")
    # Materialise first: Spark splits a skewed join partition only if neither side is an aggregate.
    host_stats = stored(
        path_stats.groupBy("host").agg(
            F.sum("weight").alias("weights"), F.sum(weighted_quality).alias("votes")
        )
    )
    host_weight = 1 / (variances.hosts + 1 / F.col("weights"))
    host_mean = F.col("votes") / F.col("weights")
    global_mean = (
        host_stats.agg(F.sum(host_weight * host_mean) / F.sum(host_weight)).first()[0]
        or 0.0
    )

    precision = 1 / variances.hosts + F.col("weights")
    weighted_sum = global_mean / variances.hosts + F.col("votes")
    return path_stats.join(host_stats, "host").select(
        "host",
        "path",
        "n",
        "mean",
        (weighted_sum / precision).alias("host_quality"),
        ((weighted_sum - weighted_quality) / (precision - F.col("weight"))).alias(
            "prior_mean"
        ),
        (variances.paths + 1 / (precision - F.col("weight"))).alias("prior_variance"),
    )


def _filter_valid_labels(labels: DataFrame) -> DataFrame:
    return labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").select(
        "doc_id", "quality"
    )


def _extract_feature_column(texts: pa.Array) -> Columns:
    return {
        "features": lists(
            lengths_to_offsets([N_FEATURES] * len(texts)),
            extract_text_features(texts).ravel(),
        )
    }


def _compute_bin_edges(features: np.ndarray) -> np.ndarray:
    """Return midpoints between each feature's quantiles, which tend to fall in gaps in the data."""
    quantiles = np.quantile(features, QUANTILES, axis=0).T
    return (quantiles[:, :-1] + quantiles[:, 1:]) / 2


def _build_design_matrix(features: np.ndarray, bin_edges: np.ndarray) -> np.ndarray:
    indicators = (features[:, :, None] > bin_edges).reshape(
        len(features), bin_edges.size
    )
    return np.column_stack([np.ones(len(features)), indicators])


def _fit_logistic_regression(design: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit ridge-penalised weights by Newton's method with step halving, until convergence."""

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + RIDGE_PENALTY * weights @ weights / 2

    weights, step = np.zeros(design.shape[1]), np.ones(1)
    while np.abs(step).max() > 1e-6:
        predicted = sigmoid(design @ weights)
        hessian = design.T * (
            predicted * (1 - predicted)
        ) @ design + RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, design.T @ (predicted - targets) + RIDGE_PENALTY * weights
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _logit(probability: Column) -> Column:
    return F.log(probability / (1 - probability))
