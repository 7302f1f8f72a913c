"""A topic model: its settings and a table of term weights."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from topicloom.functions.bags import to_matrix
from topicloom.functions.hashing import DEFAULT_BUCKETS
from topicloom.functions.topics import sum_per_topic

MAX_BROADCAST_BYTES_KEY = "spark.topicloom.maxBroadcastBytes"
# Enough for all 2^20 buckets of a model with up to 31 topics.
DEFAULT_MAX_BROADCAST_BYTES = 256 << 20


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum size of a single broadcast, in bytes. Anything larger is joined instead."""
    return int(
        spark.conf.get(MAX_BROADCAST_BYTES_KEY, str(DEFAULT_MAX_BROADCAST_BYTES))
    )


@dataclass(frozen=True)
class LdaSettings:
    """The dimensions and priors of a latent Dirichlet allocation model.

    ``alpha`` is the record-topic prior and ``beta`` the topic-term prior. ``num_terms`` (V) is the number of hash
    buckets, including empty ones; if ``hashed`` is false, terms are dictionary indices and V is the dictionary size.
    """

    num_topics: int
    alpha: float
    beta: float
    num_terms: int = DEFAULT_BUCKETS
    hashed: bool = True

    def __post_init__(self) -> None:
        for name, size in (
            ("num_topics", self.num_topics),
            ("num_terms", self.num_terms),
        ):
            if not isinstance(size, int) or size < 1:
                raise ValueError(f"{name} must be a positive integer, not {size!r}")
        for name, prior in (("alpha", self.alpha), ("beta", self.beta)):
            if not (math.isfinite(prior) and prior > 1):
                raise ValueError(f"{name} must be finite and exceed 1, not {prior!r}")

    @property
    def num_buckets(self) -> int:
        """The number of buckets (V) for hashing keywords. Raises ``ValueError`` if the model is not hashed."""
        if not self.hashed:
            raise ValueError(
                "the model's terms are dictionary numbers; encode the records with its dictionary instead"
            )
        return self.num_terms

    @classmethod
    def with_default_priors(
        cls, num_topics: int, num_terms: int = DEFAULT_BUCKETS
    ) -> LdaSettings:
        """Create settings with the priors Asuncion et al. (2009) recommend for EM: alpha = 50/K + 1 and beta = 1.1."""
        return cls(num_topics, 50 / max(num_topics, 1) + 1, 1.1, num_terms)


class TopicModel:
    """An LDA model backed by a DataFrame of term weights.

    ``weights`` has one row per known term, with columns ``term`` and ``weights`` (its K soft token counts).
    ``max_terms`` is an upper bound on the row count, if the caller knows a tighter one than V. ``budget`` lowers
    the session's broadcast budget for this model, in bytes.
    """

    def __init__(
        self,
        settings: LdaSettings,
        weights: DataFrame,
        max_terms: int | None = None,
        budget: float = math.inf,
    ):
        self.settings = settings
        self.weights = weights
        self.max_terms = settings.num_terms if max_terms is None else max_terms
        self._budget = budget

    def with_budget(self, budget: int) -> TopicModel:
        """Return a copy of the model that is broadcast only if it also fits within ``budget`` bytes."""
        return TopicModel(self.settings, self.weights, self.max_terms, budget)

    def fits_budget(self, bytes_per_term: int) -> bool:
        """Return whether the model fits the broadcast budget at ``bytes_per_term``.

        Terms are counted only if the ``max_terms`` upper bound does not fit.
        """
        term_limit = (
            min(get_max_broadcast_bytes(self.weights.sparkSession), self._budget)
            // bytes_per_term
        )
        if self.max_terms > term_limit:
            self.max_terms = self._measured.n_terms
        return self.max_terms <= term_limit

    @cached_property
    def fits_broadcast(self) -> bool:
        """Whether the terms and all their weights fit the broadcast budget."""
        return self.fits_budget(8 * (self.settings.num_topics + 1))

    @cached_property
    def topic_totals(self) -> np.ndarray:
        """The total weight of each topic."""
        return self._shipment[1] if self.fits_broadcast else self.sum_topics()

    def sum_topics(self) -> np.ndarray:
        """Compute ``topic_totals`` with a distributed aggregation, without creating a broadcast."""
        return np.array(self._measured.topic_totals)

    def broadcast(self) -> Broadcast:
        """Return the broadcast of the sorted terms and their weight matrix, created once per model."""
        if not self.fits_broadcast:
            raise ValueError(
                f"a model of {self.max_terms} terms exceeds {MAX_BROADCAST_BYTES_KEY}"
            )
        return self._shipment[0]

    def evict(self) -> None:
        """Unpersist the broadcast from the executors. They fetch it again if a retried task needs it."""
        if "_shipment" in self.__dict__:
            self._shipment[0].unpersist()

    def release(self) -> None:
        """Destroy the broadcast. DataFrames that depend on it can no longer be computed."""
        broadcast_and_totals = self.__dict__.pop("_shipment", None)
        if broadcast_and_totals is not None:
            broadcast_and_totals[0].destroy()

    @cached_property
    def _measured(self) -> Row:
        totals = sum_per_topic("weights", self.settings.num_topics)
        return self.weights.agg(
            F.count("term").alias("n_terms"), totals.alias("topic_totals")
        ).first()

    @cached_property
    def _shipment(self) -> tuple[Broadcast, np.ndarray]:
        terms, matrix = to_sorted_arrays(
            self.weights.toArrow(), self.settings.num_topics
        )
        return self.weights.sparkSession.sparkContext.broadcast(
            (terms, matrix)
        ), matrix.sum(axis=0)


def to_sorted_arrays(
    weights: pa.Table, num_topics: int
) -> tuple[np.ndarray, np.ndarray]:
    """Convert model rows to an ascending array of terms and the matching terms x topics matrix."""
    terms = weights["term"].to_numpy()
    order = terms.argsort()
    return terms[order], to_matrix(
        weights["weights"].combine_chunks(), num_topics
    ).take(order, axis=0)


@dataclass(frozen=True)
class ModelSlice:
    """A task-local view of a model, holding at least the rows for the terms in the task's records."""

    settings: LdaSettings
    topic_totals: np.ndarray
    terms: np.ndarray  # sorted ascending
    matrix: np.ndarray  # terms x topics
    rows: np.ndarray | None = (
        None  # row index of each term, if the matrix is ordered differently
    )

    def look_up(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of known terms and each term's weights. Unknown terms get zero weights."""
        if not len(self.terms):
            return np.zeros(len(terms), bool), np.zeros(
                (len(terms), self.settings.num_topics)
            )
        indices = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        is_known = self.terms[indices] == terms
        weights = self.matrix.take(
            indices if self.rows is None else self.rows[indices], axis=0
        )
        weights[~is_known] = 0.0
        return is_known, weights

    def probabilities(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of known terms and p(term | topic) = (weight + beta - 1) / (total + V (beta - 1))."""
        is_known, values = self.look_up(terms)
        smoothing = self.settings.beta - 1
        values += smoothing
        values /= self.topic_totals + self.settings.num_terms * smoothing
        return is_known, values
