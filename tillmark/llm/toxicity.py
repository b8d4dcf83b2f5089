"""Score toxicity with a weighted lexicon, and extend the lexicon from labelled documents."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmark.llm.additive_model import sigmoid
from tillmark.llm.arrays import lengths_to_offsets, parent_indices
from tillmark.llm.columns import text_or_empty, with_struct_fields
from tillmark.llm.folding import fold
from tillmark.llm.labels import MAX_TRAINING_ROWS, training_sample
from tillmark.llm.lexicon import SEED_LEXICON, Lexicon, term_rates
from tillmark.llm.texts import iter_strings
from tillmark.workspace import materialize

_STEM_LENGTHS = range(4, 9)
_MAX_TERM_LENGTH = 40
# Minimum toxic document count for a candidate term, and minimum lift over clean documents.
_MIN_SUPPORT = 3
_MIN_LIFT = 4
_CANDIDATE_WEIGHTS = (2.0, 4.0, 8.0)
# Standard deviations of the Gaussian priors on the term weights and the bias.
_WEIGHT_PRIOR_SCALE = 10.0
_BIAS_PRIOR_SCALE = 1.0
_REFIT_PASSES = 40
# Multiples of a power of two sum exactly, so the ranking does not depend on row order.
_LOSS_STEP = 2.0**-16


class _TermMatrix(NamedTuple):
    """Sparse document-term matrix of term rates in the training sample, sorted by term."""

    doc: np.ndarray
    term: np.ndarray
    rate: np.ndarray
    labels: np.ndarray
    doc_ids: pa.ChunkedArray

    def log_odds(self, weights: np.ndarray, bias: float) -> np.ndarray:
        return bias + np.bincount(
            self.doc, weights[self.term] * self.rate, len(self.labels)
        )

    def toxic_losses(self, weights: np.ndarray, bias: float) -> pa.Table:
        """Return each toxic document's `doc_id` and residual log `loss`, rounded up."""
        loss = (
            np.ceil(np.logaddexp(0, -self.log_odds(weights, bias)) / _LOSS_STEP)
            * _LOSS_STEP
        )
        return pa.table({"doc_id": self.doc_ids, "loss": loss}).filter(self.labels == 1)


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon = SEED_LEXICON, threshold: float = 0.3
) -> DataFrame:
    """Add a `score` from 0 to 1, the matched `terms` and `predicted` (1 if score >= `threshold`).

    Runs in a single pass with no shuffle. Terms match whole words in the normalised text, except
    within exception phrases, and their weights are normalised by text length.

    Null or empty texts match nothing and get the lexicon's base score. Long texts are never
    truncated. The score depends only on the text, so duplicate rows and nulls in other columns do
    not affect it.
    """
    terms = list(lexicon.weights)
    weights = list(lexicon.weights.values())

    @F.arrow_udf("score double, terms array<string>")
    def score(texts: pa.Array) -> pa.Array:
        rows = []
        for rates in term_rates(iter_strings(texts), terms, lexicon.exceptions):
            log_odds = lexicon.bias + sum(
                weights[index] * rate for index, rate in rates.items()
            )
            rows.append((sigmoid(log_odds), sorted(terms[index] for index in rates)))
        return pa.array(
            rows, pa.struct({"score": pa.float64(), "terms": pa.list_(pa.string())})
        )

    scored = with_struct_fields(docs, score(text_or_empty()))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    seed: Lexicon = SEED_LEXICON,
    max_rows: int = MAX_TRAINING_ROWS,
    block_terms: int = 4_000,
) -> Lexicon:
    """Extend and reweight the `seed` lexicon using at most `max_rows` labelled documents.

    The sample is deduplicated by text and label, and Spark counts all of its words and stems.
    Candidates are evaluated in batches of `block_terms`, each ranked by the residual loss on toxic
    documents, until no remaining candidate can reach the minimum gain. A term is added only if it
    explains toxic documents that the other terms do not.

    Pass training labels only. Null labels are ignored; if no labels remain, the result is `seed`.
    """
    grouped = training_sample(docs, labels, label, max_rows).groupBy("text", "label")
    sample = materialize(grouped.agg(F.min("doc_id").alias("doc_id")))
    counts = _term_counts(sample)
    terms, prior = list(seed.weights), np.array(list(seed.weights.values()), float)
    seen_terms = [fold(term).strip() + "*" * term.endswith("*") for term in terms]
    matrix = _build_term_matrix(sample, terms, seed.exceptions)
    weights = _refit(matrix, prior, seed.bias)[0]
    # Log-odds only increase between batches, so a term rejected for low gain never gains more.
    while batch := _next_candidate_batch(
        sample, counts, matrix.toxic_losses(weights, seed.bias), seen_terms, block_terms
    ):
        seen_terms += batch
        active = np.flatnonzero(prior)
        terms = [*(terms[index] for index in active), *batch]
        prior, weights = (
            np.pad(values[active], (0, len(batch))) for values in (prior, weights)
        )
        matrix = _build_term_matrix(sample, terms, seed.exceptions)
        added_weights = _select_terms(
            matrix, weights, seed.bias, _min_gain_threshold(len(seen_terms))
        )
        prior, weights = prior + added_weights, weights + added_weights
    weights, bias = _refit(matrix, prior, seed.bias)
    term_weights = {
        term: float(weight) for term, weight in zip(terms, weights) if weight > 0
    }
    return Lexicon(term_weights, seed.exceptions, bias)


def _term_counts(sample: DataFrame) -> DataFrame:
    """Return the `toxic` count and `clean_share` of each `term` that meets the minimum support."""
    n_clean = sample.filter(F.col("label") == 0).count()
    counts = _sum_by_term(sample, toxic=F.col("label"), clean=1 - F.col("label"))
    clean_share = ((F.col("clean") + 1) / (n_clean + 1)).alias("clean_share")
    frequent_terms = counts.filter(F.col("toxic") >= _MIN_SUPPORT)
    return materialize(frequent_terms.select("term", "toxic", clean_share))


def _next_candidate_batch(
    sample: DataFrame,
    counts: DataFrame,
    losses: pa.Table,
    seen_terms: Sequence[str],
    batch_size: int,
) -> list[str]:
    """Return the top `batch_size` unseen candidates that could still reach the minimum gain.

    A term's gain is bounded by the residual loss of the toxic documents that contain it. Its lift
    is the greater of its unweighted and loss-weighted lift on toxic documents.
    """
    if not len(losses):
        return []
    spark, loss = sample.sparkSession, F.col("loss")
    toxic_docs = sample.filter(F.col("label") == 1)
    docs_with_loss = toxic_docs.join(
        F.broadcast(spark.createDataFrame(losses)), "doc_id"
    )
    seen_df = spark.createDataFrame(
        pa.table({"term": pa.array(seen_terms, pa.string())})
    )
    loss_share = F.try_divide(loss, F.lit(float(losses["loss"].to_numpy().sum())))
    lift = F.greatest(F.col("toxic") / len(losses), loss_share) / F.col("clean_share")
    top_candidates = (
        _sum_by_term(docs_with_loss, loss=loss)
        .filter(loss >= _min_gain_threshold(len(seen_terms) + 1))
        .join(counts, "term")
        .filter(lift >= _MIN_LIFT)
        .join(seen_df, "term", "left_anti")
        .orderBy(F.desc(loss * F.log(lift)), F.desc(F.length("term")), "term")
        .limit(batch_size)
    )
    return [row.term for row in top_candidates.collect()]


def _sum_by_term(docs: DataFrame, **values: Column) -> DataFrame:
    """Sum `values` over the documents containing each word, then over the words of each stem."""
    word = F.col("word")
    sums = [F.sum(name).alias(name) for name in values]
    distinct_words = F.split(F.arrow_udf(_distinct_words, "string")("text"), " ")
    stems = [
        F.when(F.length(word) >= n, F.concat(word[1:n], F.lit("*")))
        for n in _STEM_LENGTHS
    ]
    return (
        docs.withColumns(values)
        .select(*values, F.explode(distinct_words).alias("word"))
        .groupBy("word")
        .agg(*sums)
        .filter(F.length(word).between(1, _MAX_TERM_LENGTH))
        .withColumn("term", F.explode(F.array_compact(F.array(word, *stems))))
        .groupBy("term")
        .agg(*sums)
    )


def _distinct_words(texts: pa.Array) -> pa.Array:
    return pa.array(
        [" ".join(set(fold(text).split())) for text in iter_strings(texts)], pa.string()
    )


def _build_term_matrix(
    sample: DataFrame, terms: Sequence[str], exceptions: Sequence[str]
) -> _TermMatrix:
    @F.arrow_udf("array<struct<term: int, rate: double>>")
    def match_terms(texts: pa.Array) -> pa.Array:
        matches = [
            list(rates.items())
            for rates in term_rates(iter_strings(texts), terms, exceptions)
        ]
        return pa.array(
            matches, pa.list_(pa.struct({"term": pa.int32(), "rate": pa.float64()}))
        )

    matched_docs = sample.select("doc_id", "label", match_terms("text").alias("found"))
    table = matched_docs.toArrow().sort_by("doc_id")
    matches = table["found"].combine_chunks()
    term_idx, rate = (field.to_numpy() for field in matches.flatten().flatten())
    doc_idx = parent_indices(matches.value_lengths().to_numpy())
    order = np.argsort(term_idx, kind="stable")
    return _TermMatrix(
        doc_idx[order],
        term_idx[order],
        rate[order],
        table["label"].to_numpy(),
        table["doc_id"],
    )


def _min_gain_threshold(n_terms: int) -> float:
    """Return the minimum gain, set above the ~log(n) the best of n noise terms gains by chance."""
    return float(np.log(n_terms)) + 1


def _select_terms(
    matrix: _TermMatrix, weights: np.ndarray, bias: float, min_gain: float
) -> np.ndarray:
    """Greedily select new terms by log-likelihood gain and return their initial weights."""
    added_weights = np.zeros(len(weights))
    sign = 1 - 2 * matrix.labels[matrix.doc]
    while len(matrix.doc):
        log_odds = matrix.log_odds(weights + added_weights, bias)[matrix.doc]
        loss = np.logaddexp(0, sign * log_odds)
        reductions = [
            loss - np.logaddexp(0, sign * (log_odds + w * matrix.rate))
            for w in _CANDIDATE_WEIGHTS
        ]
        gains = np.array(
            [
                np.bincount(matrix.term, reduction, len(weights))
                for reduction in reductions
            ]
        )
        gains[:, weights + added_weights > 0] = 0
        weight_idx, term_idx = np.unravel_index(gains.argmax(), gains.shape)
        if gains[weight_idx, term_idx] < min_gain:
            break
        added_weights[term_idx] = _CANDIDATE_WEIGHTS[weight_idx]
    return added_weights


def _refit(
    matrix: _TermMatrix, prior: np.ndarray, prior_bias: float
) -> tuple[np.ndarray, float]:
    """Fit logistic regression on terms with a nonzero prior by damped Newton coordinate descent."""
    weights, bias, log_odds = (
        prior.copy(),
        prior_bias,
        matrix.log_odds(prior, prior_bias),
    )
    offsets = lengths_to_offsets(np.bincount(matrix.term, minlength=len(prior)))

    def newton_step(
        docs: np.ndarray | slice,
        rate: np.ndarray | float,
        deviation: float,
        prior_scale: float,
    ):
        p = sigmoid(log_odds[docs])
        gradient = np.sum((matrix.labels[docs] - p) * rate) - deviation / prior_scale**2
        return float(
            np.clip(
                gradient / (np.sum(p * (1 - p) * rate**2) + 1 / prior_scale**2), -1, 1
            )
        )

    for _ in range(_REFIT_PASSES):
        for term in np.flatnonzero(prior):
            docs, rate = (
                a[offsets[term] : offsets[term + 1]] for a in (matrix.doc, matrix.rate)
            )
            delta = newton_step(
                docs, rate, weights[term] - prior[term], _WEIGHT_PRIOR_SCALE
            )
            delta = max(delta, -weights[term])
            weights[term] += delta
            log_odds[docs] += delta * rate
        delta = newton_step(slice(None), 1.0, bias - prior_bias, _BIAS_PRIOR_SCALE)
        bias += delta
        log_odds += delta
    return weights, bias
