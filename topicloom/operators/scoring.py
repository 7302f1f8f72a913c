"""Score records against a frozen model.

Every operator takes records with a ``terms`` array and scores each record independently, so no shuffle is needed
with a broadcast model. There are two scoring rules, which often produce different flags:

* Converged inference is the variational method of Blei, Ng and Jordan (2003). It skips unknown terms and returns
  a normalized mixture: positive weights that sum to 1.
* The two-pass rule is the cheaper, order-dependent rule used to enrich new bid lines. Use it wherever
  flags must match those that downstream models already consume.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicloom.functions.bags import (
    BagOfWordsBatch,
    distinct_per_row,
    flatten,
    sum_by_group,
    to_lists,
)
from topicloom.functions.inference import (
    TWO_PASS_TOLERANCE,
    converged_gammas,
    digamma,
    log_gamma,
    two_pass_gammas,
)
from topicloom.functions.topics import topic_flags
from topicloom.model import ModelSlice, TopicModel
from topicloom.operators.batches import map_with_model, with_model_columns
from topicloom.operators.term_sums import (
    SHARD_COLUMNS,
    TermSums,
    choose_shard_count,
    aggregate_weights,
)


class _Posterior:
    """The variational posterior for one batch, computed by converged inference."""

    def __init__(self, bags: BagOfWordsBatch, part: ModelSlice):
        self.alpha = part.settings.alpha
        self.known, self.probabilities = part.probabilities(bags.vocabulary)
        self.known_bags = bags.where(self.known[bags.slot])
        self.n_known = self.known_bags.n_tokens()
        self.gammas = converged_gammas(self.known_bags, self.probabilities, self.alpha)

    def mixtures(self) -> np.ndarray:
        mixtures = self.gammas / self.gammas.sum(axis=1, keepdims=True)
        mixtures[self.n_known == 0] = 1.0 / mixtures.shape[1]
        return mixtures

    def expected_log_mixtures(self) -> np.ndarray:
        return digamma(self.gammas, self.alpha) - digamma(
            self.gammas.sum(axis=1, keepdims=True), self.alpha
        )


def with_mixtures(records: DataFrame, model: TopicModel) -> DataFrame:
    """Add ``n_known``, ``topic_weights`` and ``flags`` using converged inference.

    A record with no known tokens gets exactly 1/K for every topic, so all its flags are set.
    """

    def score_batch(batch, part):
        posterior = _Posterior(BagOfWordsBatch.of_batch(batch), part)
        return {
            "n_known": posterior.n_known,
            "topic_weights": to_lists(posterior.mixtures()),
        }

    scored = with_model_columns(
        records, model, score_batch, "n_known long, topic_weights array<double>"
    )
    return scored.withColumn(
        "flags", topic_flags("topic_weights", model.settings.num_topics)
    )


def with_two_pass_flags(records: DataFrame, model: TopicModel) -> DataFrame:
    """Add ``n_known``, ``is_defined``, ``topic_scores`` and ``flags`` using the two-pass rule.

    The rule is unsuitable for records with hundreds of keywords. Their result is usually undefined, which gives null
    scores and sets all flags, and otherwise so numerically unstable that the last bit of a weight can change the flags.
    """

    def score_batch(batch, part):
        bags = BagOfWordsBatch.of_batch(batch)
        is_known, weights = part.look_up(bags.vocabulary)
        n_known = bags.where(is_known[bags.slot]).n_tokens()
        scores = two_pass_gammas(bags, weights)
        return {
            "n_known": n_known,
            "is_defined": ~np.isnan(scores[:, 0]),
            "topic_scores": to_lists(scores),
        }

    scored = with_model_columns(
        records,
        model,
        score_batch,
        "n_known long, is_defined boolean, topic_scores array<double>",
    )
    nulls = F.array_repeat(F.lit(None).cast("double"), model.settings.num_topics)
    scored = scored.withColumn(
        "topic_scores",
        F.when(F.col("is_defined"), F.col("topic_scores")).otherwise(nulls),
    )
    return scored.withColumn(
        "flags",
        topic_flags("topic_scores", model.settings.num_topics, TWO_PASS_TOLERANCE),
    )


def with_likelihood_bound(records: DataFrame, model: TopicModel) -> DataFrame:
    """Add ``n_known`` and ``log_bound``, the variational lower bound on the log probability of the known tokens."""
    num_topics = model.settings.num_topics
    alpha = model.settings.alpha

    def score_batch(batch, part):
        posterior = _Posterior(BagOfWordsBatch.of_batch(batch), part)
        bags = posterior.known_bags
        gammas = posterior.gammas
        e_log_theta = posterior.expected_log_mixtures()
        evidence = np.einsum(
            "ek,ek->e",
            posterior.probabilities[bags.slot],
            np.exp(e_log_theta)[bags.record],
        )
        prior_term = log_gamma(num_topics * alpha) - num_topics * log_gamma(alpha)
        mixture_term = (log_gamma(gammas) + (alpha - gammas) * e_log_theta).sum(
            axis=1
        ) - log_gamma(gammas.sum(axis=1))
        bound = np.minimum(
            prior_term + mixture_term + bags.sum_over_tokens(np.log(evidence)), 0.0
        )
        return {
            "n_known": posterior.n_known,
            "log_bound": np.where(posterior.n_known > 0, bound, 0.0),
        }

    return with_model_columns(
        records, model, score_batch, "n_known long, log_bound double"
    )


def with_completion_score(
    records: DataFrame, model: TopicModel, known_only: bool = False
) -> DataFrame:
    """Add ``n_scored`` and ``log_score``, the log-likelihood of odd-indexed tokens given the even-indexed ones.

    With ``known_only``, unknown tokens are not scored and each topic is renormalized over the known terms. This
    makes priors comparable, since a large beta puts most of a topic's mass on buckets that never occur.
    """
    settings = model.settings
    scale = 1.0
    if known_only:
        smoothing = settings.beta - 1
        totals = model.topic_totals
        scale = (totals + settings.num_terms * smoothing) / (
            totals + max(model.weights.count(), 1) * smoothing
        )

    def score_batch(batch, part):
        row_idx, terms = flatten(batch["terms"])
        held_out = (
            np.arange(len(row_idx)) - np.searchsorted(row_idx, row_idx)
        ) % 2 == 1
        mixtures = _Posterior(
            BagOfWordsBatch.of_tokens(len(batch), row_idx[~held_out], terms[~held_out]),
            part,
        ).mixtures()
        bags = BagOfWordsBatch.of_tokens(len(batch), row_idx[held_out], terms[held_out])
        is_known, probabilities = part.probabilities(bags.vocabulary)
        if known_only:
            bags = bags.where(is_known[bags.slot])
        scores = np.einsum(
            "ek,ek->e", (probabilities * scale)[bags.slot], mixtures[bags.record]
        )
        return {
            "n_scored": bags.n_tokens(),
            "log_score": bags.sum_over_tokens(np.log(scores)),
        }

    return with_model_columns(
        records, model, score_batch, "n_scored long, log_score double"
    )


def assign_keyword_topics(records: DataFrame, model: TopicModel) -> DataFrame:
    """Assign the most likely topic to each distinct keyword in a record, or null if the keyword is unknown.

    ``records`` must have ``record_id``, ``keywords`` and the corresponding ``terms``.
    """

    def process_batches(batches, part):
        for batch in batches:
            bags = BagOfWordsBatch.of_batch(batch)
            posterior = _Posterior(bags, part)
            row_idx, first_idx, counts = distinct_per_row(batch["keywords"])
            slot = np.searchsorted(
                bags.vocabulary, batch["terms"].flatten().to_numpy()[first_idx]
            )
            scores = (
                posterior.probabilities[slot]
                * np.exp(posterior.expected_log_mixtures())[row_idx]
            )
            is_unknown = ~posterior.known[slot]
            yield {
                "record_id": batch["record_id"].take(row_idx),
                "keyword": batch["keywords"].flatten().take(first_idx),
                "n": counts,
                "topic": pa.array(scores.argmax(axis=1), pa.int32(), mask=is_unknown),
                "topic_share": pa.array(
                    scores.max(axis=1) / scores.sum(axis=1), mask=is_unknown
                ),
            }

    schema = "record_id long, keyword string, n long, topic int, topic_share double"
    return map_with_model(
        records.select("record_id", "keywords", "terms"), model, process_batches, schema
    )


def compute_expected_counts(records: DataFrame, model: TopicModel) -> DataFrame:
    """Return the expected topic counts (``weights``) per ``term``.

    Every token, known or not, is allocated to topics in proportion to p(term | k) times its record's mixture.
    """
    n_shards = choose_shard_count(model.settings, records.rdd.getNumPartitions())

    def process_batches(batches, part):
        term_sums = TermSums()
        for batch in batches:
            bags = BagOfWordsBatch.of_batch(batch)
            posterior = _Posterior(bags, part)
            scores = (
                posterior.probabilities.T[:, bags.slot]
                * posterior.mixtures().T[:, bags.record]
            )
            responsibilities = scores * (bags.count / scores.sum(axis=0))
            term_sums.add(
                bags.vocabulary,
                sum_by_group(bags.slot, len(bags.vocabulary), responsibilities),
            )
            if term_sums.is_full:
                yield from term_sums.drain_shards(n_shards)
        yield from term_sums.drain_shards(n_shards)

    return aggregate_weights(
        map_with_model(records, model, process_batches, SHARD_COLUMNS), n_shards
    )


def infer_pooled_mixtures(
    records: DataFrame, model: TopicModel, group_col: str
) -> DataFrame:
    """Score each group of records as a single record; return ``group_col``, ``n_records`` and the mixture columns.

    Tokens are pre-aggregated by group and term, which distributes even hot keys across the cluster. The array then
    collected per group has at most V entries, regardless of how many records the group contains.
    """
    # Prepend an out-of-vocabulary sentinel to each record so that records and tokens are counted in the same shuffle.
    sentinel = -1
    tokens = records.select(
        group_col, F.explode(F.array_prepend("terms", sentinel)).alias("term")
    )
    term_counts = tokens.groupBy(group_col, "term").count()
    pooled = term_counts.groupBy(group_col).agg(
        F.sort_array(F.collect_list(F.struct("term", "count"))).alias("bag")
    )
    bags = pooled.selectExpr(
        f"`{group_col}`",
        "bag[0].count AS n_records",
        "bag.term AS terms",
        "bag.count AS counts",
    )
    return with_mixtures(bags, model).drop("terms", "counts")
