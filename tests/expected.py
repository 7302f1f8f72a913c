"""Brute-force expected results for the deterministic queries. Each reference function is named after its query."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, product

import numpy as np

from tests.brute_force import (
    TRIM_CHARS,
    STX,
    InMemoryTables,
    NUM_BUCKETS,
    bucket,
    digamma,
    em_states,
    flags,
    join_with_commas,
    normalize,
    train,
)
from tests.comparing import Roughly


def group_by_key(items, key) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def count_values(records, attribute: str = "tokens") -> Counter:
    return Counter(value for record in records for value in getattr(record, attribute))


def safe_divide(numerator, denominator):
    return numerator / denominator if denominator and numerator is not None else None


def _perplexity(probabilities):
    return math.exp(-np.mean(np.log(probabilities))) if probabilities else None


def _is_on_time(event_time, received_at) -> bool:
    return event_time is not None and received_at <= event_time + timedelta(hours=2)


def _flatten_weights(weights: dict) -> list[tuple]:
    return [
        (term, topic, weight)
        for term, row in weights.items()
        for topic, weight in enumerate(row)
    ]


def _rank_terms(weights: dict, topic: int) -> list[int]:
    return sorted(weights, key=lambda term: (-weights[term][topic], term))


def _refit(data: InMemoryTables, iterations: int, records=None):
    return train(
        [record.terms for record in records or data.trainable],
        data.live,
        3.5,
        1.1,
        iterations,
    )


def _build_click_examples(
    data: InMemoryTables, records
) -> list[tuple[list[int], bool]]:
    outcomes = {(row.record_id, row.outcome) for row in data.rows("ad_outcomes")}
    impressions = [
        record for record in records if (record.record_id, "impression") in outcomes
    ]
    return [
        (data.live.flags(record.terms), (record.record_id, "click") in outcomes)
        for record in impressions
    ]


def _fit_click_predictor(examples):
    if len({label for _, label in examples}) < 2:
        return lambda row: None
    features = np.array([[1, *row] for row, _ in examples])
    labels = np.array([label for _, label in examples])
    penalty, coefs = np.diag([0] + [1] * 20), np.zeros(21)
    # Use a fixed upper bound on the Hessian: convergence is slow, but the steps cannot overshoot.
    inv_hessian_bound = np.linalg.inv(features.T @ features / 4 + penalty)
    for _ in range(3000):
        coefs -= inv_hessian_bound @ (
            (1 / (1 + np.exp(-features @ coefs)) - labels) @ features + penalty @ coefs
        )
    return lambda row: 1 / (1 + math.exp(-coefs @ [1, *row]))


def _log_loss(probabilities, labels) -> float:
    return -np.mean(
        np.log(np.where(labels, probabilities, 1 - np.array(probabilities)))
    )


def record_count(data):
    return [(len(data.rows("bid_log")),)]


def index_records(data):
    sorted_rows = sorted(
        data.rows("bid_log"), key=lambda row: (row.file_path, row.byte_offset)
    )
    return [(row.record_id, index) for index, row in enumerate(sorted_rows)]


def audit_log_files(data):
    status_by_id = {
        record.record_id: "usable" if record.tokens else "tokenless"
        for record in data.log
    }
    for path, rows in group_by_key(
        data.rows("bid_log"), lambda row: row.file_path
    ).items():
        status_counts = Counter(
            (
                "null"
                if row.line is None
                else status_by_id.get(
                    row.record_id, "short" if row.line.strip(TRIM_CHARS) else "blank"
                )
            )
            for row in rows
        )
        yield path, len(rows), *(
            status_counts[status]
            for status in ("null", "blank", "short", "tokenless", "usable")
        )


def extract_field(data):
    return [(record.record_id, record.field) for record in data.log]


def tokenize_keywords(data):
    return [
        (record.record_id, *token)
        for record in data.log
        for token in enumerate(record.tokens)
    ]


def explode_keywords(data):
    return [
        (record.record_id, *raw_token)
        for record in data.log
        for raw_token in enumerate(record.raw)
    ]


def hashed_tf(data):
    return [
        (record.record_id, *entry)
        for record in data.feed
        for entry in Counter(record.terms).items()
    ]


def build_corpus(data):
    return [
        (record.record_id, *entry)
        for record in data.log
        for entry in Counter(record.terms).items()
    ]


def dictionary_corpus(data):
    counts = count_values(data.log)
    index = {
        word: rank
        for rank, word in enumerate(
            sorted(counts, key=lambda word: (-counts[word], word))
        )
    }
    return [
        (r.record_id, index[word], word, n)
        for r in data.log
        for word, n in Counter(r.tokens).items()
    ]


def keyword_counts(data):
    return count_values(data.log, "raw").items()


def vocabulary(data):
    return [(word,) for word in count_values(data.log, "raw")]


def vocabulary_size(data):
    sizes = [
        len(count_values(data.log, attribute))
        for attribute in ("tokens", "raw", "terms")
    ]
    return [
        (
            len(data.rows("bid_log")),
            len(data.log),
            count_values(data.log).total(),
            *sizes,
        )
    ]


def write_dictionary(data):
    return [
        (word, n, f"({word},{n})") for word, n in count_values(data.feed, "raw").items()
    ]


def build_dictionary(data):
    return [
        (word, n, f"({word},{n})") for word, n in count_values(data.log, "raw").items()
    ]


def merge_dictionary(data):
    stored = count_values(data.log, "raw")
    added = count_values(data.feed, "raw")
    first_day = {
        word: r.day
        for r in sorted(data.feed, key=lambda r: r.day, reverse=True)
        for word in r.raw
    }
    return [
        (word, n, added[word], None if word in stored else first_day[word])
        for word, n in (stored + added).items()
    ]


def hash_collisions(data):
    counts = count_values(data.log)
    for term, words in group_by_key(counts, bucket).items():
        if len(words) > 1:
            yield from (
                (word, term, counts[word], len(words), sum(map(counts.get, words)))
                for word in words
            )


def hash_width_sweep(data):
    counts = count_values(data.log)
    for bits in range(12, 25, 2):
        buckets = group_by_key(counts, lambda word: bucket(word, 2**bits)).values()
        colliding = [
            counts[word] for words in buckets if len(words) > 1 for word in words
        ]
        yield bits, len(buckets), len(colliding), sum(colliding), max(
            map(len, buckets), default=0
        )


def vocabulary_drift(data):
    log_counts = count_values(data.log)
    feed_counts = count_values(data.feed)
    log_total = log_counts.total()
    feed_total = feed_counts.total()
    for word in log_counts | feed_counts:
        status = (
            "new"
            if not log_counts[word]
            else "gone" if not feed_counts[word] else "kept"
        )
        share_ratio = (
            (feed_counts[word] / feed_total) / (log_counts[word] / log_total)
            if status == "kept"
            else None
        )
        yield word, log_counts[word], feed_counts[word], status, share_ratio


def keyword_cooccurrence(data):
    doc_freq = Counter(word for record in data.log for word in set(record.tokens))
    pair_counts = Counter(
        pair
        for record in data.log
        for pair in combinations(sorted(set(record.tokens)), 2)
    )
    return [
        (a, b, n, n * len(data.log) / (doc_freq[a] * doc_freq[b]))
        for (a, b), n in pair_counts.items()
        if n >= 5
    ]


def training_mixtures(data):
    for record, counts in zip(data.trainable, _refit(data, 10)[1]):
        weights = counts / len(record.terms)
        for topic, (weight, flag) in enumerate(zip(weights, flags(weights))):
            yield record.record_id, topic, record.viewer_id, weight, flag


def doc_topics(data):
    return _flatten_weights(
        {
            r.record_id: counts / len(r.terms)
            for r, counts in zip(data.trainable, _refit(data, 1)[1])
        }
    )


def join_topics(data):
    for r, counts in zip(data.trainable, _refit(data, 1)[1]):
        yield r.record_id, r.file_path, r.byte_offset, len(r.terms), join_with_commas(
            flags(counts / len(r.terms))
        )


def retrain_from_model(data):
    return _flatten_weights(_refit(data, 10)[0].weights)


def training_convergence(data):
    documents = [record.terms for record in data.trainable]
    prev_objective = -math.inf
    for iteration, (model, counts) in enumerate(
        em_states(documents, data.live, 3.5, 1.1)
    ):
        thetas = [
            (count + 2.5) / (len(terms) + 20 * 2.5)
            for terms, count in zip(documents, counts)
        ]
        p = {term: model.p(term) for term in model.weights}
        log_likelihood = math.fsum(
            math.log(theta @ p[term])
            for terms, theta in zip(documents, thetas)
            for term in terms
        )
        log_topics = (
            sum(np.log(row).sum() for row in p.values())
            + (NUM_BUCKETS - len(p)) * np.log(model.p(None)).sum()
        )
        objective = log_likelihood + 0.1 * log_topics + 2.5 * np.log(thetas).sum()
        yield iteration, log_likelihood, objective
        if (
            objective - prev_objective <= 0.001 * sum(map(len, documents))
            or iteration == 30
        ):
            return
        prev_objective = objective


def train_daily_models(data):
    for day, records in group_by_key(data.trainable, lambda record: record.day).items():
        matrix = np.array(list(_refit(data, 10, records)[0].weights.values()))
        yield from (
            (day, topic, len(matrix), column.sum(), column.max())
            for topic, column in enumerate(matrix.T)
        )


def tune_topic_model(data):
    rows = []
    for initial_model in (data.models["coarse"], data.live):
        for priors, alpha, beta in (
            ("weak", 1.1, 1.1),
            ("default", 50 / initial_model.k + 1, 1.1),
            ("strong", 5, 5),
        ):
            model, _ = train(
                [record.terms for record in data.trainable],
                initial_model,
                alpha,
                beta,
                10,
            )
            known_mass, scores = sum(model.p(term) for term in model.weights), []
            for record in data.feed:
                mixture = model.mixture(record.terms[::2])
                scores += [
                    mixture @ (model.p(term) / known_mass)
                    for term in model.known(record.terms[1::2])
                ]
            rows.append((initial_model.k, priors, len(scores), _perplexity(scores)))
    best = min(rows, key=lambda row: (row[3] or math.inf, row))
    return [(*row, row is best) for row in rows]


def update_model(data):
    model = data.live
    deltas = defaultdict(lambda: np.zeros(20))
    for record in data.feed:
        mixture = model.mixture(record.terms)
        for term in record.terms:
            deltas[term] += normalize(model.p(term) * mixture)
    for term in model.weights.keys() | deltas.keys():
        weights = deltas[term] + model.weights.get(term, 0)
        yield from (
            (
                term,
                topic,
                deltas[term][topic],
                weights[topic],
                term not in model.weights,
            )
            for topic in range(20)
        )


def save_model(data):
    return _flatten_weights(data.models["coarse"].weights)


def load_model(data):
    return _flatten_weights(data.live.weights)


def model_summary(data):
    for name, m in data.models.items():
        total = m.totals.sum()
        yield name, m.k, NUM_BUCKETS, m.alpha, m.beta, len(
            m.weights
        ), total, m.totals.argmax(), safe_divide(m.totals.max(), total)


def topic_terms(data):
    return [
        (name, *entry)
        for name, model in data.models.items()
        for entry in _flatten_weights(model.weights)
    ]


def topic_term_matrix(data):
    for name, model in data.models.items():
        term_stats = {
            term: (model.p(term), row, row.sum()) for term, row in model.weights.items()
        }
        for topic in range(model.k):
            for rank, term in enumerate(_rank_terms(model.weights, topic), start=1):
                p, row, total = term_stats[term]
                yield name, topic, term, p[topic], safe_divide(row[topic], total), rank


def topic_top_keywords(data):
    counts = count_values(data.log)
    words_by_bucket = group_by_key(
        sorted(counts, key=lambda word: (-counts[word], word)), bucket
    )
    for name, model in data.models.items():
        for topic in range(model.k):
            for rank, term in enumerate(
                _rank_terms(model.weights, topic)[:10], start=1
            ):
                yield name, topic, rank, term, next(
                    iter(words_by_bucket[term]), None
                ), len(words_by_bucket[term])


def topic_coherence(data):
    postings = defaultdict(set)
    for record in data.log:
        for term in record.terms:
            postings[term].add(record.record_id)
    for name, model in data.models.items():
        for topic in range(model.k):
            top_postings = [
                postings[term]
                for term in _rank_terms(model.weights, topic)
                if term in postings
            ][:10]
            scores = [
                math.log((len(a & b) + 1) / len(a))
                for a, b in combinations(top_postings, 2)
            ]
            yield name, topic, len(top_postings), safe_divide(sum(scores), len(scores))


def heldout_perplexity(data):
    for (name, model), (day, records) in product(
        data.models.items(), group_by_key(data.feed, lambda r: r.day).items()
    ):
        mixtures = [model.mixture(record.terms[::2]) for record in records]
        scores = [
            mixture @ model.p(term)
            for record, mixture in zip(records, mixtures)
            for term in record.terms[1::2]
        ]
        yield name, day, len(scores), _perplexity(scores)


def model_coverage(data):
    for (name, model), (day, records) in product(
        data.models.items(), group_by_key(data.feed, lambda r: r.day).items()
    ):
        counts = count_values(records)
        oov_counts = [
            n for word, n in counts.items() if bucket(word) not in model.weights
        ]
        n_uncovered_records = sum(not model.known(record.terms) for record in records)
        yield name, day, len(records), counts.total(), sum(oov_counts), len(
            oov_counts
        ), n_uncovered_records


def predict_and_enrich(data):
    for row in data.well_formed("bid_feed"):
        flags_csv = join_with_commas(data.live.two_pass_flags(row.terms))
        yield row.line + STX + flags_csv, flags_csv


def predict_topic_scores(data):
    for record in data.feed:
        scores = data.live.two_pass_scores(record.terms)
        for topic, flag in enumerate(data.live.two_pass_flags(record.terms)):
            # Rounding errors grow near the poles of digamma, so compare these scores with a looser tolerance.
            score = None if scores is None else Roughly(scores[topic])
            yield record.record_id, topic, score, flag, scores is not None


def extract_bid_features(data):
    def extract_pairs(record):
        return [
            (field, text)
            for field, text in enumerate(record.line.split(STX))
            if text and field != 18
        ]

    outcomes = {(row.record_id, row.outcome) for row in data.rows("ad_outcomes")}
    labels = {
        key: int((key, "click") in outcomes)
        for key, outcome in outcomes
        if outcome == "impression"
    }
    counts = Counter(
        pair
        for record in data.log
        if record.record_id in labels
        for pair in extract_pairs(record)
    )
    index = {
        pair: 20 + offset
        for offset, pair in enumerate(
            sorted(pair for pair in counts if counts[pair] >= 5)
        )
    }
    for source, records in (("log", data.log), ("feed", data.feed)):
        for record in records:
            topics = [
                topic
                for topic, flag in enumerate(data.live.flags(record.terms))
                if flag
            ]
            pair_indexes = [
                index[pair] for pair in extract_pairs(record) if pair in index
            ]
            n_unindexed = len(extract_pairs(record)) - len(pair_indexes)
            yield source, record.record_id, labels.get(
                record.record_id
            ), topics + pair_indexes, n_unindexed


def backfill_enriched_days(data):
    return [
        (r.record_id, r.day, r.line + STX + join_with_commas(data.live.flags(r.terms)))
        for r in data.log
    ]


def topic_flags(data):
    return [
        (record.record_id, join_with_commas(data.live.flags(record.terms)))
        for record in data.log
    ]


def append_flags(data):
    return [
        (
            record.record_id,
            record.line + STX + join_with_commas(data.live.flags(record.terms)),
        )
        for record in data.feed
    ]


def write_enriched(data):
    return [(line, line.rpartition(STX)[2]) for _, line in append_flags(data)]


def infer_topics(data):
    for record in data.feed:
        weights = data.live.mixture(record.terms)
        yield from (
            (record.record_id, topic, *pair)
            for topic, pair in enumerate(zip(weights, flags(weights)))
        )


def record_likelihood(data):
    for record in data.feed:
        n_known = len(data.live.known(record.terms))
        bound = data.live.log_bound(record.terms)
        yield record.record_id, n_known, bound, safe_divide(bound, n_known)


def doc_likelihood(data):
    return [
        (r.record_id, len(data.live.known(r.terms)), data.live.log_bound(r.terms))
        for r in data.log
    ]


def keyword_topics_in_context(data):
    for record in data.feed:
        exp_digamma = np.exp(digamma(data.live.gamma(record.terms)))
        for word, n in Counter(record.tokens).items():
            phi = normalize(data.live.p(bucket(word)) * exp_digamma)
            assignment = (
                (phi.argmax(), phi.max())
                if bucket(word) in data.live.weights
                else (None, None)
            )
            yield record.record_id, word, n, *assignment


def viewer_topics(data):
    for viewer, records in group_by_key(
        data.log, lambda record: record.viewer_id
    ).items():
        if viewer is not None:
            weights = data.live.mixture(
                [term for record in records for term in record.terms]
            )
            yield from (
                (viewer, topic, len(records), *pair)
                for topic, pair in enumerate(zip(weights, flags(weights)))
            )


def click_model(data):
    predict = _fit_click_predictor(_build_click_examples(data, data.log))
    return [
        (record.record_id, predict(data.live.flags(record.terms)))
        for record in data.feed
    ]


def click_model_quality(data):
    train_examples = _build_click_examples(data, data.log)
    predict = _fit_click_predictor(train_examples)
    for day, records in group_by_key(data.feed, lambda record: record.day).items():
        probs, labels = map(
            np.array,
            zip(
                *(
                    (predict(row), label)
                    for row, label in _build_click_examples(data, records)
                )
            ),
        )
        baseline_loss = _log_loss(
            np.mean([label for _, label in train_examples]), labels
        )
        auc = np.mean(
            [
                (1 + np.sign(pos - neg)) / 2
                for pos in probs[labels]
                for neg in probs[~labels]
            ]
        )
        yield day, len(labels), labels.sum(), probs.sum(), _log_loss(
            probs, labels
        ), baseline_loss, auc


def topic_top_records(data):
    scored = [
        (r.record_id, data.live.mixture(r.terms), n)
        for r in data.log
        if (n := len(data.live.known(r.terms)))
    ]
    for topic in range(20):
        top_records = sorted(
            scored, key=lambda row: (-round(row[1][topic], 6), row[0])
        )[:10]
        yield from (
            (topic, rank, row[0], row[1][topic], row[2])
            for rank, row in enumerate(top_records, start=1)
        )


def topic_drift(data):
    matrices = [
        np.reshape([data.live.mixture(r.terms) for r in records], (-1, 20))
        for records in (data.log, data.feed)
    ]
    for topic in range(20):
        log_weight, feed_weight = (
            safe_divide(matrix[:, topic].sum(), len(matrix)) for matrix in matrices
        )
        yield topic, log_weight, feed_weight, safe_divide(feed_weight, log_weight), *(
            safe_divide((matrix[:, topic] >= 1 / 20).sum(), len(matrix))
            for matrix in matrices
        )


def topic_flag_cooccurrence(data):
    columns = (
        np.reshape([data.live.flags(record.terms) for record in data.log], (-1, 20))
        .astype(int)
        .T
    )
    for a, b in combinations(range(20), 2):
        n_a = columns[a].sum()
        n_b = columns[b].sum()
        n_both = (columns[a] & columns[b]).sum()
        yield a, b, n_a, n_b, n_both, safe_divide(n_both * len(data.log), n_a * n_b)


def model_swap_flag_changes(data):
    flag_pairs = [
        (data.models["previous"].flags(record.terms), data.live.flags(record.terms))
        for record in data.feed
    ]
    for a, b in product(range(20), repeat=2):
        n = Counter((previous[a], live[b]) for previous, live in flag_pairs)
        yield a, b, n[1, 1], n[1, 0], n[0, 1], safe_divide(
            n[1, 1], n[1, 1] + n[1, 0] + n[0, 1]
        )


def scoring_rule_agreement(data):
    flag_pairs = [
        (data.live.two_pass_flags(record.terms), data.live.flags(record.terms))
        for record in data.feed
    ]
    for topic in range(20):
        n = Counter(
            (two_pass[topic], converged[topic]) for two_pass, converged in flag_pairs
        )
        yield topic, n[1, 1], n[1, 0], n[0, 1], n[0, 0]


def topic_click_rates(data):
    examples = _build_click_examples(data, data.log)
    for topic, flag in product(range(20), (0, 1)):
        labels = [label for row, label in examples if row[topic] == flag]
        yield topic, flag, len(labels), sum(labels), safe_divide(
            sum(labels), len(labels)
        )


def stream_predict_and_enrich(data):
    return [
        (
            r.record_id,
            r.line + STX + join_with_commas(data.live.two_pass_flags(r.terms)),
        )
        for r in data.feed
    ]


def stream_dictionary(data):
    occurrences = [
        (word, record.logged_at) for record in data.feed for word in record.raw
    ]
    for word, rows in group_by_key(occurrences, lambda row: row[0]).items():
        event_times = [event_time for _, event_time in rows if event_time is not None]
        yield word, len(rows), min(event_times, default=None), max(
            event_times, default=None
        )


def stream_unseen_keywords(data):
    unseen = [
        (r.day, w, r.received_at)
        for r in data.feed
        for w in set(r.tokens)
        if bucket(w) not in data.live.weights
    ]
    groups = group_by_key(sorted(unseen), lambda row: row[:2])
    return [
        (*key, len(rows), rows[2][2]) for key, rows in groups.items() if len(rows) >= 3
    ]


def stream_hourly_topics(data):
    on_time = [
        record
        for record in data.feed
        if _is_on_time(record.logged_at, record.received_at)
    ]
    for hour, records in group_by_key(
        on_time, lambda r: r.logged_at.replace(minute=0, second=0, microsecond=0)
    ).items():
        for topic, weights in enumerate(
            np.transpose([data.live.mixture(record.terms) for record in records])
        ):
            yield hour, topic, len(records), (weights >= 1 / 20).sum(), weights.mean()


def stream_viewer_topics(data):
    eligible = [
        record
        for record in data.feed
        if record.viewer_id is not None and data.live.known(record.terms)
    ]
    for viewer, records in group_by_key(
        eligible, lambda record: record.viewer_id
    ).items():
        for topic, weights in enumerate(
            np.transpose([data.live.mixture(record.terms) for record in records])
        ):
            if n_flagged := (weights >= 1 / 20).sum():
                yield viewer, topic, n_flagged, len(records), weights.mean()


def stream_topic_clicks(data):
    clicks = [
        r
        for r in data.rows("ad_outcomes")
        if r.outcome == "click" and _is_on_time(r.happened_at, r.received_at)
    ]
    clicks, counts = group_by_key(clicks, lambda click: click.record_id), Counter()
    for record in data.feed:
        if _is_on_time(record.logged_at, record.received_at):
            delays = [
                (click.happened_at - record.logged_at).total_seconds()
                for click in clicks[record.record_id]
            ]
            if any(0 <= delay <= 1800 for delay in delays):
                flagged_topics = np.flatnonzero(data.live.flags(record.terms))
                counts.update(
                    (record.logged_at.date(), topic) for topic in flagged_topics
                )
    return [(*key, n) for key, n in counts.items()]
