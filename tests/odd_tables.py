"""Small edge-case versions of every table: nulls, ties, duplicates, skewed keys and invalid values.

All content, including the corrupted text, is synthetic test data.
"""

import csv
import io
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyplane.sources.tables import SCHEMAS

NAN, INF = math.nan, math.inf
# IDs this large lose precision when cast to double.
FIRST_ID = 2**62 + 1

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}
EDGE_CASE_PRICES = [
    "",
    " ",
    "n/a",
    "$5",
    "1,200",
    " 7 ",
    "+8",
    "-3",
    "0",
    ".5",
    "5.",
    "1e2",
]
EDGE_CASE_PRICES += [None, "1d", "0x1p3", "\t4", "4\n", "١٢", "1_0", "- 1", "."]
NON_FINITE_PRICES = ["NaN", "-nan", "inf", "-Infinity", "1e999"]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    'a "b", c',
    "back\\",
    '\\"',
    "#tag",
    " pad ",
    "é😀",
    "null",
    '"',
    "�",
]
MULTILINE_TEXTS = ["two\nlines", "cr\r\nlf", "cr\ronly", "gap\n\nhere"]
FILE_NAMES = ["007", "7", "a b+c%20.csv", "_hidden.csv", "é=1.csv.gz"]


def get_column_names(table_name: str) -> list[str]:
    return [field.split()[0] for field in SCHEMAS[table_name].split(",")]


def write_table(folder: Path, table_name: str, rows: list) -> None:
    fields = [field.split() for field in SCHEMAS[table_name].split(",")]
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, schema)
    pq.write_table(
        table, folder / f"{table_name}.parquet", row_group_size=100, compression="zstd"
    )


def write_edge_case_tables(folder: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    probes = [_random_vector(rng) for _ in range(6)]
    tables = {
        "listings": _with_duplicates(
            rng, [_random_listing(rng, NON_FINITE_PRICES) for _ in range(400)]
        ),
        "listing_lines": _random_file_lines(
            rng,
            get_column_names("listings")[:15],
            lambda: _random_listing(rng, [])[:15],
        ),
        "price_chunks": _with_duplicates(
            rng, [_random_chunk_summary(rng, chunk_id) for chunk_id in range(120)]
        ),
        "artists": _with_duplicates(rng, [_random_artist(rng) for _ in range(260)]),
        "artist_lines": _random_file_lines(
            rng, get_column_names("artists"), lambda: _random_raw_artist(rng)
        ),
        "admissions": _with_ids(rng, [_random_application(rng) for _ in range(163)]),
        "applicants": _with_ids(
            rng, [_random_application(rng)[:-1] for _ in range(140)]
        ),
        "training_points": _with_ids(
            rng, _with_duplicates(rng, [_random_point(rng) for _ in range(150)])
        ),
        "reviews": _with_ids(
            rng, _with_duplicates(rng, [_random_review(rng) for _ in range(160)])
        ),
        "documents": _with_ids(rng, [_random_document(rng) for _ in range(120)]),
        "feature_vectors": _with_ids(rng, _random_feature_vectors(rng, probes)),
        "probe_vectors": _with_ids(
            rng, [(v,) for v in [*probes, probes[0], *_edge_case_vectors(64)]]
        ),
        "hyperplanes": _with_ids(rng, _random_hyperplanes(rng)),
        "review_lines": _random_file_lines(
            rng, ["Hotel", "Review", "Rating"], lambda: (3, _random_text(rng), 5)
        ),
        "benchmark": _with_ids(
            rng, [(t,) for t in (None, "?", "unseen W3", "w2 w1", _random_text(rng))]
        ),
    }
    for table_name, rows in tables.items():
        write_table(folder, table_name, rows)


def _with_ids(rng: random.Random, rows: list) -> list:
    ids = rng.sample(range(FIRST_ID, FIRST_ID + 3 * len(rows)), len(rows))
    return [(row_id, *row) for row_id, row in zip(ids, rows, strict=True)]


def _with_duplicates(rng: random.Random, rows: list) -> list:
    """Duplicate 10% of the rows, then add skew by repeating one row to fill a third of the table."""
    result = rows + rng.sample(rows, len(rows) // 10)
    result += [rng.choice(rows)] * (len(result) // 2)
    rng.shuffle(result)
    return result


def _maybe_edge_case(
    rng: random.Random, default, edge_cases: list, probability: float = 0.15
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _random_timestamp(rng: random.Random) -> datetime | None:
    offset = timedelta(hours=rng.randrange(500), microseconds=rng.randrange(2))
    timestamp = datetime(2025, 2, 15) + offset
    return _maybe_edge_case(
        rng, timestamp, [None, datetime(2025, 3, 1), datetime(2024, 12, 31, 23, 59, 59)]
    )


def _random_listing(rng: random.Random, extra_edge_case_prices: list) -> tuple:
    room_type = _maybe_edge_case(
        rng, rng.choice(["whole home", "private room"]), ["shared room", "other", None]
    )
    price = _maybe_edge_case(
        rng,
        rng.randrange(40, 80) * (3 if room_type == "whole home" else 1),
        [90_000],
        0.02,
    )
    return (
        _maybe_edge_case(rng, FIRST_ID + rng.randrange(90), [-1], 0.3),
        _maybe_edge_case(rng, "flat", EDGE_CASE_TEXTS + MULTILINE_TEXTS, 0.4),
        _maybe_edge_case(rng, rng.randrange(40), [None, 7, 7], 0.5),
        rng.choice(EDGE_CASE_TEXTS),
        rng.choice(["north", "North", "north ", "", None]),
        _maybe_edge_case(rng, rng.choice(["dock", "hill"]), ["Dock", "", None, "lone"]),
        rng.choice([1.5, 0.0, -0.0, NAN, None]),
        2.5,
        room_type,
        _maybe_edge_case(
            rng, str(price), EDGE_CASE_PRICES + extra_edge_case_prices, 0.25
        ),
        rng.choice([1, 3, -5, None]),
        _maybe_edge_case(rng, rng.randrange(50), [None]),
        rng.choice([date(2024, 5, 1), None]),
        rng.choice([0.5, 2.0, NAN, INF, -1.0, None]),
        _maybe_edge_case(rng, rng.randrange(366), [None]),
        _random_timestamp(rng),
        rng.choice(
            [date(2024, 12, 31), date(2025, 2, 28), date(2025, 3, 1), date(2025, 3, 9)]
        ),
    )


def _random_file_lines(rng: random.Random, header: list[str], make_record) -> list:
    """Generate files with interleaved line IDs: one has most records, and one is header-only."""
    lines = [(name, ",".join(header)) for name in [*FILE_NAMES, "header_only.csv"]]
    for _ in range(300):
        record = list(make_record())
        record = _maybe_edge_case(
            rng, record, [[], record[:4], record[:-1], [*record, ""], header, [" "]]
        )
        buffer = io.StringIO()
        csv.writer(buffer).writerow(record)
        lines.append(
            (
                _maybe_edge_case(rng, "007", FILE_NAMES, 0.4),
                buffer.getvalue().removesuffix("\r\n"),
            )
        )
    numbered_lines = [(FIRST_ID + 2 * index, *line) for index, line in enumerate(lines)]
    rng.shuffle(numbered_lines)
    return numbered_lines


def _random_chunk_summary(rng: random.Random, chunk_id: int) -> tuple:
    market = rng.choice(["east", "East", None, "huge", f"single {chunk_id}"])
    mean = rng.uniform(50, 60) + (1e9 if market == "huge" else 0)
    return (
        chunk_id,
        market,
        rng.choice([-1, 0, 1, 1, 2, 40, 10**6]),
        _maybe_edge_case(rng, mean, [None, NAN, INF]),
        _maybe_edge_case(rng, rng.uniform(0, 9), [None, NAN, INF, -1.0, 0.0], 0.3),
    )


def _random_artist(rng: random.Random) -> tuple:
    edge_case_tags = ["", " ", "Rock", "\trock", "rock ", "😀", "～"]
    tags = [
        _maybe_edge_case(rng, f"t{int(rng.paretovariate(0.7))}", edge_case_tags)
        + rng.choice(["", " "])
        for _ in range(rng.randrange(7))
    ]
    long_tag_list = ";".join(f"t{tag_id}" for tag_id in rng.sample(range(400), 300))
    return (
        _maybe_edge_case(rng, f"id{rng.randrange(400)}", ["", "ID1"], 0.05),
        rng.choice(EDGE_CASE_TEXTS),
        _maybe_edge_case(rng, f"artist {rng.randrange(90)}", EDGE_CASE_TEXTS),
        None,
        rng.choice(["A", "a", "B", "A; B", "C;C", "D", " ", "", None]),
        "",
        _maybe_edge_case(
            rng, ";".join([*tags, "rock"]), [None, "", ";", long_tag_list], 0.16
        ),
        _maybe_edge_case(rng, rng.randrange(30), [None, 2**31 - 1, -1], 0.05),
        _maybe_edge_case(rng, rng.randrange(30), [None, 2**31 - 1]),
        rng.choice([True, False, None]),
    )


def _random_raw_artist(rng: random.Random) -> tuple:
    *text_fields, listeners, scrobbles, _ = _random_artist(rng)
    edge_case_counts = [
        "n/a",
        " 5",
        "+5",
        "-0",
        "007",
        "5.0",
        "1e3",
        str(2**31),
        str(-(2**31)),
        "٣",
    ]
    flag = rng.choice(["TRUE", "false", "tRuE", "unsure", "t", "1", " true", ""])
    return (
        *text_fields,
        _maybe_edge_case(rng, listeners, edge_case_counts),
        _maybe_edge_case(rng, scrobbles, edge_case_counts),
        flag,
    )


def _random_application(rng: random.Random) -> tuple:
    features = [
        rng.uniform(260, 340),
        rng.uniform(60, 120),
        *(rng.uniform(1, 5) for _ in range(4)),
    ]
    values = [
        *features,
        float(rng.randrange(2)),
        sum(features) / 500 + rng.gauss(0, 0.05),
    ]
    return tuple(
        _maybe_edge_case(rng, value, [None, NAN, INF, -INF], 0.02) for value in values
    )


def _edge_case_vectors(size: int) -> list:
    ones = [1.0] * (size - 1)
    invalid_vectors = [[*ones, last] for last in (None, NAN, INF, -INF)]
    return [
        None,
        [],
        ones,
        [*ones, 1.0, 1.0],
        [0.0] * size,
        [None] * size,
        *invalid_vectors,
    ]


def _random_point(rng: random.Random) -> tuple:
    x = [rng.random() for _ in range(3)]
    label = 1.5 * x[0] + 0.3 * x[1] - 0.7 * x[2] + 1 + rng.gauss(0, 0.01)
    return _maybe_edge_case(rng, x, _edge_case_vectors(3)), _maybe_edge_case(
        rng, label, [None, NAN, INF, 4.0], 0.1
    )


def _random_text(rng: random.Random) -> str | None:
    edge_case_words = [
        "",
        "It's",
        "café",
        "a\tb",
        "x\r\ny",
        "v\x0bt",
        "...",
        "KK",
        "ROOM",
        " ",
    ]
    words = [
        _maybe_edge_case(rng, f"w{int(rng.paretovariate(0.35))}", edge_case_words)
        for _ in range(rng.choice([1, 2, 3, 12, 30]))
    ]
    text = " ".join(words)
    return _maybe_edge_case(
        rng, text, [None, "", "?!", "  ", "\n", "日本語", "w1 w2", "w2 w1 w1 w2"]
    )


def _random_review(rng: random.Random) -> tuple:
    hotel_id = _maybe_edge_case(rng, rng.randrange(12), [None, 3, 3], 0.4)
    return (
        hotel_id,
        _random_timestamp(rng),
        _random_text(rng),
        _maybe_edge_case(rng, rng.choice([1, 3, 4, 5]), [None, 0, 9]),
    )


def _random_document(rng: random.Random) -> tuple:
    return _random_text(rng), rng.choice(["en", "en", "en", "EN", "", None]), "web", 0


def _random_vector(rng: random.Random) -> list[float]:
    return [float(rng.randrange(-4, 5)) for _ in range(64)]


def _random_feature_vectors(rng: random.Random, probes: list) -> list:
    def perturb(vector: list[float], probability: float) -> list[float]:
        return [_maybe_edge_case(rng, x, [x + 2, x - 2], probability) for x in vector]

    vectors = [
        perturb(rng.choice(probes), rng.choice([0.02, 0.1, 0.5])) for _ in range(90)
    ]
    vectors += (
        [_random_vector(rng) for _ in range(30)]
        + [[0.0] * 64] * 12
        + _edge_case_vectors(64)
    )
    vectors += [[factor * x for x in probes[1]] for factor in (1, 2, 3, -1)] + [
        probes[0]
    ] * 70
    rng.shuffle(vectors)
    return [
        (
            v,
            _maybe_edge_case(rng, rng.gauss(0, 1), [None, NAN, INF]),
            _random_timestamp(rng),
        )
        for v in vectors
    ]


def _random_hyperplanes(rng: random.Random) -> list:
    return [
        (model, table, plane, [float(rng.randrange(-1, 2)) for _ in range(64)])
        for model, num_tables, planes_per_table in [("plain", 3, 1), ("banded", 8, 16)]
        for plane in reversed(range(planes_per_table))
        for table in range(num_tables)
    ]
