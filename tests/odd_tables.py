"""Small crawl tables of edge-case rows. All names and malformed lines are synthetic."""

import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT = pa.string()
_LONG = pa.int64()
_TIME = pa.timestamp("us", "UTC")
_LINE_COLUMNS = {"line_id": _LONG, "file_name": _TEXT, "line": _TEXT}
COLUMNS = {
    "adjacency_lines": _LINE_COLUMNS,
    "state_lines": _LINE_COLUMNS,
    "link_edges": {
        "src": _TEXT,
        "dst": _TEXT,
        "weight": pa.float64(),
        "nofollow": pa.bool_(),
        "seen_at": _TIME,
        "received_at": _TIME,
    },
    "page_fetches": {
        "fetch_id": _LONG,
        "page": _TEXT,
        "outcome": _TEXT,
        "links": pa.list_(_TEXT),
        "fetched_at": _TIME,
        "received_at": _TIME,
    },
    "saved_ranks": {
        "page": _TEXT,
        "rank_value": pa.float64(),
        "ranked_on": pa.date32(),
    },
    "page_catalog": {
        "page": _TEXT,
        "site": _TEXT,
        "topic": _TEXT,
        "first_seen": _TIME,
        "redirect_to": _TEXT,
    },
    "page_reviews": {
        "review_id": _LONG,
        "page": _TEXT,
        "is_spam": pa.bool_(),
        "reviewed_at": _TIME,
    },
    "start_pages": {"topic": _TEXT, "page": _TEXT},
    "lineitem": {"l_orderkey": _LONG, "l_partkey": _LONG, "l_linenumber": pa.int32()},
}

# Page names that are valid in the line-based formats.
# U+FF5E sorts before the emoji in UTF-8, but after it in UTF-16.
LINE_NAMES = [
    *(f"p{n}" for n in range(40)),
    *("", " p1", "p1 ", "P1", "|bar", 'q"uote', "back\\slash", "(x)", "null", "\\N"),
    *(
        "café",
        "cafe\N{COMBINING ACUTE ACCENT}",
        "\N{GRINNING FACE}",
        "\N{FULLWIDTH TILDE}",
    ),
    *("a\N{LINE SEPARATOR}", "a\u0085", "w" * 2000),
]
NAMES = [*LINE_NAMES, "a,b", "a\tb", "a\nb", "a\r", "x,1.5)"]
FILE_NAMES = ["crawl-0.txt", "007", "_hidden", "a b+c%20=.txt", "résumé.gz"]
RANK_TEXTS = [
    *(
        "1.0",
        "0.15",
        "0",
        "-2.5",
        "+3",
        "1.5E-1",
        " 2.25 ",
        ".5",
        "7.",
        "1.00048828125",
        "26.9",
    ),
    *(
        "12345678.9",
        "",
        "0,15",
        "NaN",
        "Infinity",
        "1e999",
        "1.3E",
        "1d",
        "0x1p3",
        "1\x85",
    ),
]
RANK_VALUES = [
    None,
    math.nan,
    math.inf,
    0.0,
    -1.5,
    9.2,
    26.9,
    1234.5,
    1.00048828125,
    0.30000000005,
]
START = datetime(2025, 1, 1, tzinfo=UTC)


def write_tables(output_dir: Path, **rows: list[tuple]) -> str:
    """Write every table to `output_dir` as Parquet. Tables missing from `rows` are empty."""
    output_dir.mkdir(exist_ok=True)
    for name, columns in COLUMNS.items():
        records = [dict(zip(columns, row)) for row in rows.get(name, [])]
        table = pa.Table.from_pylist(records, pa.schema(columns.items()))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def edge_case_rows(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate skewed rows for every table, with each hot key in about a third of the rows."""
    rng = random.Random(seed)
    choice = rng.choice

    def sample_skewed(hot_key, values):
        return hot_key if rng.random() < 1 / 3 else choice(values)

    def make_timestamp():
        return START + timedelta(
            days=choice([0, 1, 2, 30, 31, 59, 85]), minutes=choice([0, 45, 1439])
        )

    def make_links_field():
        links = [sample_skewed("p0", LINE_NAMES) for _ in range(rng.randrange(1, 7))]
        return choice(
            [",".join(links)] * 8 + [",".join(links) + ",,", ",", "", "\tx", "p2\tx\t"]
        )

    def make_rank_values():
        return [*RANK_VALUES, *(rng.random() for _ in range(9))]

    def make_line_rows(texts):
        return [
            (10 * n, sample_skewed(FILE_NAMES[0], FILE_NAMES), text)
            for n, text in enumerate(texts)
        ]

    def make_edge(src, dst):
        seen_at = make_timestamp()
        weight = choice([1.0, 0.5, 4.0, 2.5, None, 0.0, -1.0, math.nan, math.inf])
        received_at = seen_at + timedelta(hours=choice([0, 0, 1, 24, 25, -48]))
        return (
            src,
            dst,
            weight,
            choice([True, False, None]),
            choice([seen_at] * 9 + [None]),
            received_at,
        )

    def make_fetch(fetch_id):
        links = [
            sample_skewed("p0", [*NAMES[:12], None, "", "a,b"])
            for _ in range(rng.randrange(5))
        ]
        outcome = choice(["ok", "ok", "ok", "gone", "error", None])
        page = sample_skewed("p3", NAMES)
        return (
            fetch_id,
            page,
            outcome,
            choice([links] * 6 + [None]),
            make_timestamp(),
            make_timestamp(),
        )

    adjacency = [
        f"{sample_skewed('p1', LINE_NAMES)}\t{make_links_field()}" for _ in range(70)
    ]
    adjacency += [
        "",
        "\t",
        "alone",
        "lonely\t,",
        "listless\t\tx",
        "head\tneck",
        "neck\tp0",
    ]
    state = [
        f"{sample_skewed('p1', LINE_NAMES)}\t{choice(RANK_TEXTS)}\t{make_links_field()}"
        for _ in range(110)
    ]
    state += [
        "",
        "cut",
        "2.5",
        "idle\t0.5",
        "blank\t2\t\tx",
        "blank\t3\t\tx",
        "lonely\t1\t,",
    ]

    pairs = [
        (sample_skewed("p1", [*NAMES, None]), sample_skewed("p0", [*NAMES, None]))
        for _ in range(330)
    ]
    pairs += [("p4", "p5")] * 60 + [
        ("loop", "loop"),
        ("p6", "t1"),
        ("t1", "t2"),
        ("t2", "t1"),
    ]
    pairs += [(f"c{n}", f"c{n + 1}") for n in range(12)]
    pairs += [(f"m{n}", dst) for n in range(5) for dst in NAMES[20 : 28 + n // 2]]
    fetches = [make_fetch(fetch_id) for fetch_id in rng.sample(range(1000), 120)]
    return {
        "adjacency_lines": make_line_rows(adjacency),
        "state_lines": make_line_rows(state),
        "link_edges": [make_edge(*pair) for pair in pairs],
        "page_fetches": fetches + fetches[:15],
        "saved_ranks": [
            (page, sample_skewed(0.15, make_rank_values()), date(2024, 5, 1))
            for page in [*NAMES[1:], "forgotten"]
        ],
        "page_catalog": [
            (
                page,
                sample_skewed("big", ["s1", "S1", "s2", "", "(unknown)", None]),
                choice(["music", "games", None]),
                choice([START - timedelta(days=20), START - timedelta(days=200), None]),
                sample_skewed("p9", [None, None, choice(NAMES), page]),
            )
            for page in NAMES[:-2]
        ],
        "page_reviews": [
            (
                review_id,
                sample_skewed("p2", NAMES),
                choice([True, False, None]),
                make_timestamp(),
            )
            for review_id in range(80)
        ],
        "start_pages": [
            ("a", "p0"),
            ("a", "p0"),
            ("a", ""),
            ("b", "p0"),
            ("", "c3"),
            ("z", "no"),
        ],
        "lineitem": [
            (
                sample_skewed(1, range(30)),
                choice([*range(12), None]),
                choice([1, 2, 3, None]),
            )
            for _ in range(240)
        ],
    }
