"""Small test tables. All log lines, IDs and viewers are synthetic, and malformed records are intentional."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute_force import STX, bucket

TIMESTAMP_TYPE = pa.timestamp("us")
TABLE_COLUMN_TYPES = {
    "bid_log": {
        "record_id": pa.int64(),
        "file_path": pa.string(),
        "byte_offset": pa.int64(),
        "logged_at": TIMESTAMP_TYPE,
        "viewer_id": pa.int64(),
        "line": pa.string(),
    },
    "bid_feed": {
        "record_id": pa.int64(),
        "received_at": TIMESTAMP_TYPE,
        "logged_at": TIMESTAMP_TYPE,
        "viewer_id": pa.int64(),
        "line": pa.string(),
    },
    "ad_outcomes": {
        "record_id": pa.int64(),
        "outcome": pa.string(),
        "happened_at": TIMESTAMP_TYPE,
        "received_at": TIMESTAMP_TYPE,
    },
    "topic_models": {
        "model_name": pa.string(),
        "num_topics": pa.int32(),
        "num_features": pa.int32(),
        "alpha": pa.float64(),
        "beta": pa.float64(),
    },
    "model_terms": {
        "model_name": pa.string(),
        "term_bucket": pa.int32(),
        "weights": pa.list_(pa.float64()),
    },
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()},
}

TOPIC_KEYWORDS = [
    [f"{prefix}{i}" for i in range(20)] for prefix in ("film", "ball", "菜谱")
]
EDGE_CASE_FIELDS = [
    "",
    " ",
    ",,",
    " , ",
    ",a",
    "a,,b,",
    " a, b ",
    "a,\t",
    "Aa,BB,Aa",
    "A,a,a",
    "电影，音乐",
    "\U0001f600,￮,(x),y)",
    " a　",
    "polygenelubricants,,\x00z",
    "never-seen-1,never-seen-2",
    ",".join(["film0"] * 200),
]
# The two-pass rule is numerically unstable on this list: double precision cannot reproduce its exact flags.
LONG_FIELD = ",".join(f"rare{i}" for i in range(300)) + ",film1,ball1"
# Adding a high-frequency keyword makes the rule undefined instead, so the flags are deterministic.
LONG_SKEWED_FIELD = LONG_FIELD + ",hot" * 200
MALFORMED_LINES = [
    None,
    "",
    " \t",
    STX * 30,
    "too" + STX + "short",
    STX.join(["x"] * 18) + STX,
    "x|" * 18 + "a,b",
]
# The night daylight saving time starts in New York.
FEED_START = datetime(2024, 3, 9, 20)


def line(field: str, suffix: str = STX + "z") -> str:
    """Build a log line with ``field`` as its keyword field."""
    return STX.join(f"f{i}" for i in range(18)) + STX + field + suffix


def generate_topic_field(rng: random.Random, topic: int, length: int = 12) -> str:
    return ",".join(rng.choices(TOPIC_KEYWORDS[topic], k=length))


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(TABLE_COLUMN_TYPES[name])
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> Path:
    for name in TABLE_COLUMN_TYPES:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return folder


def build_model_tables() -> dict[str, list[tuple]]:
    rng = random.Random(1)
    models = [
        ("live", 20, 2**20, 5.0, 5.0),
        ("previous", 20, 2**20, 3.5, 1.1),
        ("coarse", 3, 2**20, 50 / 3 + 1, 1.1),
    ]
    terms = []
    for name, num_topics, *_ in models:
        for group_index, words in enumerate(
            [*TOPIC_KEYWORDS, ["", "a", "Aa", "hot", "in-no-log"]]
        ):
            for word in rng.sample(words, len(words) - 1):
                scales = [
                    500 if topic % 4 == group_index else 5
                    for topic in range(num_topics)
                ]
                terms.append(
                    (
                        name,
                        bucket(word),
                        [
                            scale * rng.random() * (rng.random() < 0.8)
                            for scale in scales
                        ],
                    )
                )
        terms.append((name, bucket("b"), [0.0] * num_topics))
    return {"topic_models": models, "model_terms": terms}


def build_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(2)
    log = []
    for i, text in enumerate(_generate_edge_case_lines(rng, "old", LONG_FIELD)):
        day, hour = (26, 0) if i % 3 == 0 else (rng.randint(26, 28), rng.randint(0, 2))
        path = f"bids/2024-02-{day}/{hour:02}/log-00000"
        log.append(
            (
                rng.randrange(2**40),
                path,
                7919 * i % 1009,
                None,
                _random_viewer_id(rng),
                text,
            )
        )
    log.append((1, "bids/2024-02-20/00/log-00000", 0, None, 5, line(",")))
    log.append(
        (
            2,
            "bids/2024-02-21/00/log-00000",
            0,
            None,
            6,
            "only a malformed line on this day",
        )
    )

    feed, outcomes = [], []
    for i, text in enumerate(_generate_edge_case_lines(rng, "new", LONG_SKEWED_FIELD)):
        received_at = FEED_START + timedelta(minutes=10 * (i // 2))
        delay = rng.choice([None, 0, 1, 1, 1, 120, 121, 1800, -90, -100_000])
        logged_at = None if delay is None else received_at - timedelta(minutes=delay)
        feed.append((2**41 + i, received_at, logged_at, _random_viewer_id(rng), text))
    hot_key_row = next(row for row in feed if row[2] and "film" in (row[4] or ""))
    feed += rng.choices(feed, k=10) + [hot_key_row] * (len(feed) // 2)
    rng.shuffle(feed)

    for record_id, logged_at in (
        [(row[0], None) for row in log]
        + [(row[0], row[2]) for row in feed]
        + [(-1, None)]
    ):
        for outcome in rng.choices(
            ["impression", "impression", "click", "Click", None], k=rng.randint(0, 4)
        ):
            happened_at = (logged_at or FEED_START) + timedelta(
                seconds=rng.choice([-1, 0, 60, 1800, 1801, 9000])
            )
            received_at = happened_at + timedelta(
                minutes=rng.choice([0, 0, 120, 121, -60])
            )
            outcomes.append(
                (
                    record_id,
                    outcome,
                    happened_at if rng.random() < 0.9 else None,
                    received_at,
                )
            )

    words = {
        "xx": ["alpha", "bravo", "delta", "gamma"],
        "yy": ["nord", "west", "east", "south"],
    }
    documents = [
        (doc_id, " ".join(rng.choices(words[lang], k=60)), lang)
        for doc_id, lang in enumerate([*words] * 6)
    ]
    documents += [
        (100, None, None),
        (101, "", "xx"),
        (102, "NO a bc 123", None),
        (103, "Capital wordsÄmlaut", None),
    ]
    return {
        "bid_log": log,
        "bid_feed": feed,
        "ad_outcomes": outcomes,
        "documents": documents,
        **build_model_tables(),
    }


def _random_viewer_id(rng: random.Random) -> int | None:
    return rng.choice([None, 0, 0, 0, *range(100, 105)])


def _generate_edge_case_lines(
    rng: random.Random, keyword_prefix: str, long_field: str
) -> list[str | None]:
    fields = [generate_topic_field(rng, i % 3, rng.randint(1, 9)) for i in range(90)]
    fields = [
        f"{field},hot,{keyword_prefix}{i % 4}" if i % 3 else field
        for i, field in enumerate(fields)
    ]
    lines = [
        line(field, rng.choice(["", "\t", STX + "z\t", STX * 2])) for field in fields
    ]
    lines += [line(field) for field in (*EDGE_CASE_FIELDS, long_field)] + [
        line("", "\t"),
        " " + lines[0],
        STX + line("a,b"),
    ]
    lines += [lines[1]] * 6 + MALFORMED_LINES
    rng.shuffle(lines)
    return lines
