"""A small synthetic dataset of mostly edge cases, including deliberately corrupt records.

Values are sampled from small pools, so ties, duplicates and hot keys are common. Timestamps fall on
coarse intervals, hit boundary values exactly, and span New York's March DST gap.
"""

import csv
import io
import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.building import CSV_HEADER, append_parquet_file

_BASE_TIMESTAMP = datetime(2025, 3, 9, 1)
TITLES = [
    *(
        None,
        "",
        "   ",
        "NULL",
        "\\N",
        "?!",
        " padded\t",
        'Said "yes", then\r\nleft',
        "ends in \\",
    ),
    *(
        "Storm hits coast",
        "STORM HITS COAST!",
        "storm, hits: coast",
        "Coast storm storm",
    ),
    *(
        "Буря у берега",
        "Cafe\u0301 opens",
        "🚨 Vote delayed",
        "\uff21 wide letter",
        "Vote delayed",
    ),
]
SOURCES = [
    None,
    "",
    "NULL",
    "Wire",
    "Wire",
    "Wire",
    "wire",
    " Wire",
    *(f"Daily {n}" for n in range(12)),
]
URLS = [
    *(
        None,
        "",
        "/relative",
        " https://a.example/1",
        "https://",
        "https://a.example?x=1",
    ),
    *(
        "https://a.example/1",
        "HTTP://WWW.A.example/1//#top",
        "https://a.example/1?utm_x=1&&",
    ),
    *(
        "https://a.example/1?p=2&utm_y=3",
        "https://www.a.example/1/?p=2",
        "https://a.example/?x=1",
    ),
    *["https://hot.example/live"] * 12,
    *(f"https://site{n % 5}.example/{n}" for n in range(14)),
]
TIMESTAMP_STRINGS = [
    *(
        None,
        "",
        "NULL",
        "soon",
        "2025",
        "2025-02-30",
        "2025-03-09T24:00",
        "09/03/2025",
        "publishedAt",
    ),
    *(
        "2025-03-09",
        "2025-03-09 02:30",
        "2025-03-09T02:30:00Z",
        "2025-03-09T02:30:00.1234567Z",
    ),
    *(
        "2025-03-09T08:00:00+05:30",
        "2025-03-08T20:00-00:30",
        "1970-01-01T00:00:00Z",
        " 2025-03-09 ",
    ),
]


def generate_tables(seed: int = 5) -> dict[str, list[tuple]]:
    """Generate the dataset's rows, keyed by table name."""
    rng = random.Random(seed)

    def random_timestamp(step: timedelta, num_steps: int) -> datetime:
        return (
            _BASE_TIMESTAMP
            + rng.randrange(num_steps) * step
            + rng.choice([0, 0, 0, 1]) * timedelta(microseconds=1)
        )

    def random_article() -> dict:
        values = (
            rng.choice(TITLES),
            rng.choice(SOURCES),
            rng.choice(TIMESTAMP_STRINGS),
            rng.choice(URLS),
        )
        return dict(zip(("title", "source", "publishedAt", "url"), values))

    def random_dirty_article() -> dict:
        mistyped_fields = rng.choice(
            [{}] * 6
            + [
                {"title": 7},
                {"url": 7},
                {"url": "7"},
                {"title": {"b": [True], "a": 1.5}},
            ]
        )
        return {
            key: value
            for key, value in (random_article() | mistyped_fields).items()
            if rng.random() > 0.05
        }

    def random_response_body() -> str | None:
        articles = [
            a | {"source": {"name": a.get("source")}}
            for a in (random_dirty_article() for _ in range(rng.randrange(13)))
        ]
        malformed_bodies = [
            None,
            "",
            "{}",
            "[]",
            "<html>",
            '{"articles":null}',
            '{"articles":[{"source":"x"}]}',
        ]
        return rng.choice([json.dumps({"articles": articles})] * 18 + malformed_bodies)

    def random_message_value() -> bytes | None:
        malformed_values = [
            None,
            b"",
            b"\xff",
            b"[]",
            b"null",
            b'{"url":"u"} x',
            b'{"URL":"u","rank":1e3}',
        ]
        return rng.choice(
            [json.dumps(random_dirty_article()).encode()] * 60 + malformed_values
        )

    def random_csv_text() -> str:
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, quoting=quoting, lineterminator=rng.choice(["\r\n", "\n\r\n"])
        )
        for _ in range(rng.randrange(12)):
            writer.writerow(
                [*random_article().values(), "extra"][
                    : rng.choice([1, 3, 4, 4, 4, 4, 5])
                ]
            )
        return rng.choice(["", CSV_HEADER]) + buffer.getvalue()

    def random_news_row() -> tuple:
        published_at = rng.choice(
            [None, datetime(1970, 1, 1)]
            + [random_timestamp(timedelta(hours=24), 10) + timedelta(hours=1.5)] * 20
        )
        return (rng.choice(TITLES), rng.choice(SOURCES), published_at, rng.choice(URLS))

    def random_extract_line() -> str:
        key_mapping = {"title": "Title", "url": "URL"}
        return rng.choice(
            [" "]
            + [
                json.dumps(
                    {
                        key_mapping.get(k, k): v
                        for k, v in random_dirty_article().items()
                    }
                )
            ]
            * 9
        )

    def random_recent_timestamp() -> datetime:
        return random_timestamp(timedelta(minutes=5), 60)

    paths = [
        f"output/{n % 3}/file {n}{rng.choice(['.csv'] * 6 + ['.CSV', '.csv.tmp'])}"
        for n in range(30)
    ]
    counter_values = [
        None,
        "",
        " 7 ",
        "+3",
        "-2",
        "3.0",
        "1,200",
        "many",
        "4294967296",
        "1" * 19,
    ]
    return {
        "feed_responses": [
            (
                n,
                rng.choice([1, 1, 1, 2, 3]),
                random_recent_timestamp(),
                rng.choice(["us", "US", "gb"]),
                10,
                rng.choice([200] * 9 + [299, 300, None]),
                random_response_body(),
            )
            for n in range(90)
        ]
        + [(90, 4, _BASE_TIMESTAMP, "nz", 10, 500, None)],
        "topic_messages": [
            (
                2**32 + n + (n // 40) * 70_000,
                int(n % 7 == 0),
                random_recent_timestamp(),
                None,
                random_message_value(),
            )
            for n in range(400)
        ],
        "staged_files": [
            (path, random_recent_timestamp(), random_csv_text()) for path in paths
        ]
        + [("output/_empty.csv", _BASE_TIMESTAMP, "")]
        + [
            (f"output/{name}.csv", _BASE_TIMESTAMP, "Twice,,,twice")
            for name in ("sent", "resent")
        ],
        "load_ledger": [
            (
                rng.choice([*paths, "output/gone.csv"]),
                rng.choice(["news_tables", "news_report_table", "other"]),
                random_timestamp(timedelta(days=1), 2),
            )
            for _ in range(45)
        ],
        "load_results": [
            (
                rng.randrange(9),
                random_recent_timestamp(),
                rng.choice(
                    [None] + [rng.choices(counter_values, k=rng.randrange(6))] * 9
                ),
            )
            for _ in range(60)
        ],
        "news_articles": [
            row
            for _ in range(500)
            for row in [random_news_row()] * rng.choice([1, 1, 3])
        ],
        "extract_lines": [(3 * n, random_extract_line()) for n in range(50)]
        + [(200, json.dumps({"URL": f"{URLS[-1]}#only-in-the-extract"}))],
        "headline_labels": [
            (
                n,
                rng.choice(TITLES),
                rng.choice([None, "sports", "science"]),
                rng.choice([None, "neutral", "Neutral", "positive"]),
                _BASE_TIMESTAMP,
            )
            for n in range(40)
        ],
        "entity_labels": [
            (1, None, None, _BASE_TIMESTAMP),
            (2, "Storm", [], _BASE_TIMESTAMP),
            (
                3,
                "Storm",
                [None, ("Storm", "place"), ("Storm", None), (None, "firm")],
                _BASE_TIMESTAMP,
            ),
        ],
        "damaged_files": [
            ("_held.csv", _BASE_TIMESTAMP, '"Never closed,Wire,2025-01-02,u\n')
        ],
        "source_directory": [
            (
                source,
                rng.choice([None, "", 'A "wire",\nof sorts']),
                rng.choice([None, "sports", "general"]),
                rng.choice([None, "us"]),
            )
            for source in ["Wire", "wire", "Never", *(f"Daily {n}" for n in range(8))]
        ],
        "alert_rules": [
            (
                n,
                rng.choice(
                    [
                        None,
                        "",
                        "?!",
                        "storm",
                        "COAST storm",
                        "storm vote",
                        "буря",
                        "storm storm",
                    ]
                ),
                rng.choice([None, None, "Wire", "Never"]),
            )
            for n in range(24)
        ],
    }


def write_dataset(data_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    for name, rows in rows_by_table.items():
        append_parquet_file(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)
