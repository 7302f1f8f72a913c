"""Record-by-record reference implementations of parsing, tokenization and models, independent of the library."""

from __future__ import annotations

import math
import struct
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from datetime import date
from functools import cache, cached_property
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq

STX = "\x02"
TRIM_CHARS = "".join(chr(code) for code in range(33))
NUM_BUCKETS = 2**20


def _drop_trailing_empty(parts: list[str]) -> list[str]:
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def keyword_field(line: str | None) -> str | None:
    fields = _drop_trailing_empty((line or "").split(STX))
    return fields[18] if len(fields) > 18 else None


def split_keywords(text: str) -> list[str]:
    return _drop_trailing_empty(text.split(",")) if text else [""]


@cache
def bucket(keyword: str, width: int = NUM_BUCKETS) -> int:
    hash_code = 0
    for (code_unit,) in struct.iter_unpack("<H", keyword.encode("utf-16-le")):
        hash_code = (31 * hash_code + code_unit) % 2**32
    return (hash_code - 2**32 * (hash_code >= 2**31)) % width


@np.vectorize
def digamma(x: float) -> float:
    correction = 0.0
    while x < 20:
        correction -= 1 / x
        x += 1
    series = (
        1 / (2 * x)
        + 1 / (12 * x**2)
        - 1 / (120 * x**4)
        + 1 / (252 * x**6)
        - 1 / (240 * x**8)
    )
    return correction + math.log(x) - series


def normalize(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=-1, keepdims=True)


def flags(weights, tolerance: float = 0.0) -> list[int]:
    return [0 if weight < 1 / len(weights) - tolerance else 1 for weight in weights]


def join_with_commas(values) -> str:
    return ",".join(map(str, values))


@dataclass
class Model:
    k: int
    alpha: float
    beta: float
    weights: dict
    width: int = NUM_BUCKETS
    _gammas: dict = field(default_factory=dict)

    @cached_property
    def totals(self) -> np.ndarray:
        return sum(self.weights.values(), np.zeros(self.k))

    def p(self, term) -> np.ndarray:
        return (self.weights.get(term, 0.0) + self.beta - 1) / (
            self.totals + self.width * (self.beta - 1)
        )

    def known(self, terms) -> list:
        return [term for term in terms if term in self.weights]

    def gamma(self, terms) -> np.ndarray:
        known_terms = tuple(sorted(self.known(terms)))
        if known_terms not in self._gammas:
            probabilities = np.array([self.p(term) for term in known_terms]).reshape(
                -1, self.k
            )
            gamma = np.ones(self.k)
            prev_gamma = np.zeros(self.k)
            while np.abs(gamma - prev_gamma).max() > 1e-12 * gamma.sum():
                phi = normalize(probabilities * np.exp(digamma(gamma)))
                gamma, prev_gamma = self.alpha + phi.sum(axis=0), gamma
            self._gammas[known_terms] = gamma
        return self._gammas[known_terms]

    def mixture(self, terms) -> np.ndarray:
        return (
            normalize(self.gamma(terms))
            if self.known(terms)
            else np.full(self.k, 1 / self.k)
        )

    def flags(self, terms) -> list[int]:
        return flags(self.mixture(terms))

    def two_pass_flags(self, terms) -> list[int]:
        scores = self.two_pass_scores(terms)
        return [1] * self.k if scores is None else flags(scores, 1e-9)

    def two_pass_scores(self, terms) -> np.ndarray | None:
        counts = Counter(terms)
        gamma = np.full(self.k, 1 / self.k)
        phi = dict.fromkeys(counts, gamma)
        for term in sorted(counts) * 2:
            if gamma.min() < -6 - 1e-9:
                return None
            psi = [
                (
                    -math.inf
                    if round(x) <= 0 and abs(x - round(x)) <= 1e-9
                    else digamma.pyfunc(x)
                )
                for x in gamma
            ]
            log_phi = np.add(
                psi,
                [
                    math.log(w) if w > 0 else -100
                    for w in self.weights.get(term, [0] * self.k)
                ],
            )
            new_phi = normalize(np.exp(log_phi - log_phi.max()))
            gamma, phi[term] = gamma + counts[term] * (new_phi - phi[term]), new_phi
        return gamma

    def log_bound(self, terms) -> float:
        if not self.known(terms):
            return 0.0
        gamma = self.gamma(terms)
        expected_log_theta = digamma(gamma) - digamma(gamma.sum())
        return (
            math.lgamma(self.k * self.alpha)
            - self.k * math.lgamma(self.alpha)
            - math.lgamma(gamma.sum())
            + sum(
                math.lgamma(g) + (self.alpha - g) * e
                for g, e in zip(gamma, expected_log_theta)
            )
            + sum(
                math.log(self.p(term) @ np.exp(expected_log_theta))
                for term in self.known(terms)
            )
        )


def em_states(documents: list[list], initial_model: Model, alpha: float, beta: float):
    """Yield the model and per-document topic counts after initialization and after each EM iteration."""
    phis = [
        normalize(np.array([initial_model.p(term) for term in terms]))
        for terms in documents
    ]
    while True:
        weights = defaultdict(float)
        for terms, phi in zip(documents, phis):
            for term, term_phi in zip(terms, phi):
                weights[term] = weights[term] + term_phi
        model, counts = Model(
            initial_model.k, alpha, beta, dict(weights), initial_model.width
        ), [phi.sum(axis=0) for phi in phis]
        yield model, counts
        p = {term: model.p(term) for term in weights}
        phis = [
            normalize(np.array([p[t] for t in terms]) * (d + alpha - 1))
            for terms, d in zip(documents, counts)
        ]


def train(
    documents: list[list],
    initial_model: Model,
    alpha: float,
    beta: float,
    iterations: int,
):
    for iteration, state in enumerate(em_states(documents, initial_model, alpha, beta)):
        if iteration == iterations:
            return state


class InMemoryTables:
    """Load Parquet tables from a directory into memory."""

    def __init__(self, folder: Path):
        self.folder = str(folder)

    def rows(self, table: str) -> list[SimpleNamespace]:
        return [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()
        ]

    def well_formed(self, table: str) -> list[SimpleNamespace]:
        rows = [row for row in self.rows(table) if keyword_field(row.line) is not None]
        for row in rows:
            row.field = keyword_field(row.line)
            row.raw, row.tokens = split_keywords(row.field), split_keywords(
                row.field.strip(TRIM_CHARS)
            )
            row.terms = [bucket(token) for token in row.tokens]
            row.day = (
                date.fromisoformat(row.file_path.split("/")[1])
                if table == "bid_log"
                else row.received_at.date()
            )
        return rows

    @cached_property
    def log(self) -> list[SimpleNamespace]:
        return self.well_formed("bid_log")

    @cached_property
    def trainable(self) -> list[SimpleNamespace]:
        return [record for record in self.log if record.terms]

    @cached_property
    def feed(self) -> list[SimpleNamespace]:
        return list(
            {row.record_id: row for row in self.well_formed("bid_feed")}.values()
        )

    @cached_property
    def models(self) -> dict[str, Model]:
        models = {
            row.model_name: Model(row.num_topics, row.alpha, row.beta, {})
            for row in self.rows("topic_models")
        }
        for row in self.rows("model_terms"):
            models[row.model_name].weights[row.term_bucket] = np.array(row.weights)
        return models

    @property
    def live(self) -> Model:
        return self.models["live"]
