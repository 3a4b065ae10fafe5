"""A small catalog of edge-case values. All data, including the corrupt text, is synthetic test data."""

from __future__ import annotations

import csv
import io
import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from cinefold.sources.inputs import METADATA_FIELDS, RATING_HEADER, SCHEMAS

Rows = list[dict[str, Any]]

BIGINT_OFFSET = 2**40
HOT_FILM_ID = BIGINT_OFFSET + 1
NEW_YEAR = datetime(2024, 1, 1)
NEW_YEAR_EPOCH_S = 1_704_067_200

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_IRREGULAR_JSON_VALUES = [
    None,
    7,
    1.5,
    True,
    {"note": "x"},
    [],
    [1, None],
    ["a", 2, ["b"], "a"],
    "",
    '["x"]',
]
_PEOPLE = [
    *(f"Person {n}" for n in range(40)),
    " Person 1 ",
    "PERSON 2",
    "Zoë",
    "Zoe\u0308",
    "",
    " ",
]
_TITLES = [
    "Up",
    "U",
    "The Long Road",
    "The Long Roads",
    "the lung road (1999 film)",
    "((a)b)",
    "日本",
]
_MONEY = [
    "$12.5 million",
    "US$ 2 Billion",
    "$4\u00a0millon",
    ["$7", "million", "[3]"],
    "$1,234,567",
    "$10–12 million",
    "$5 million (1990–1991)",
    "$8 million\n1968–1969: $9 million",
    "$20[1] million",
    "$1.234.567",
    "$1,234,567 million",
    "$0 million",
    "£3 million",
]
_DATES = [
    "July 11, 1999",
    "July 4, 1996",
    "1996-01-10",
    "11 July 2000",
    ["May\u00a020,\u00a01999", "(", "1999-05-20", ")"],
    "1998/07/11",
    "February 31, 1999",
    "0000",
    "0999-10-10",
    "1999107111",
    "March 2015",
    "TBA",
]
_DURATIONS = [
    "102 minutes",
    "1h 30m",
    "2 hours",
    "90–95 min",
    "102 Minutes",
    "minutes",
    "95 minutes\n",
]
_NUMBERS = [
    "0",
    "0",
    "0.0",
    "12",
    " 7.5 ",
    "2e-06",
    "1E3",
    ".5",
    "102",
    "12500000",
    "-3",
    None,
]
_BAD_NUMBERS = [
    "",
    "NaN",
    "Infinity",
    "1e999",
    "1,000",
    "5d",
    "0x10",
    "1\n",
    "\t1",
    "٣",
    str(2**63),
]
_MALFORMED_PAGES = [
    None,
    "",
    "[]",
    "null",
    '"text"',
    "{}",
    '{"title": "cut',
    '{"Director": "A"} extra',
]


def _format_imdb_id(number: int) -> str:
    return f"tt{number:07d}"


def _generate_page(rng: Random) -> dict[str, Any]:
    def pick_value(choices: list) -> Any:
        return rng.choice(_IRREGULAR_JSON_VALUES if rng.random() < 0.15 else choices)

    def pick_people() -> Any:
        return pick_value([rng.choice(_PEOPLE), rng.choices(_PEOPLE, k=3)])

    link = f"https://example.org/{_format_imdb_id(rng.randrange(45))}{rng.choice(['', '9'])}/"
    page = {"url": pick_value([f"u{rng.randrange(999)}"]), "title": pick_value(_TITLES)}
    page["imdb_link"] = pick_value([link] * 6 + ["https://example.org/find"])
    page[rng.choice(["Director", "Directed by", "Directed by", "director"])] = (
        pick_people()
    )
    optional_fields = {
        "Starring": pick_people(),
        "Box office": pick_value(_MONEY),
        "Budget": pick_value(_MONEY),
        "Release date": pick_value(_DATES),
        "Running time": pick_value(_DURATIONS),
        "Language": pick_value(
            ["English", ["English"], ["English", "French"], ["French", "English"]]
        ),
    }
    rare_fields = {
        **{
            key: pick_people()
            for key in ("Written by", "Story by", "Writer(s)", "Music by", "Producer")
        },
        **{
            key: pick_value(_TITLES)
            for key in ("French", "Hangul", "McCune–Reischauer", "Based on")
        },
        **{
            key: pick_value(["x"])
            for key in ("pos", "budget", "a.b", "a`b", "", "Productioncompany ")
        },
        "Released": pick_value(_DATES),
        "Release Date": pick_value(_DATES),
        "Length": pick_value(_DURATIONS),
        "No. of episodes": None,
    }
    page |= {
        key: value for key, value in optional_fields.items() if rng.random() < 0.85
    }
    return page | {
        key: value for key, value in rare_fields.items() if rng.random() < 0.1
    }


def _generate_page_json(rng: Random) -> str | None:
    text = json.dumps(_generate_page(rng), ensure_ascii=rng.random() < 0.5)
    duplicate_key_json = (
        text[:-1] + ', "title": "Said twice", "Notes": {"k": 1, "k": 2}}'
    )
    return rng.choices(
        [text, duplicate_key_json, rng.choice(_MALFORMED_PAGES)], [8, 1, 1]
    )[0]


def _generate_export_row(rng: Random) -> dict[str, str | None]:
    def pick_value(
        valid_values: list, invalid_values: list = _BAD_NUMBERS
    ) -> str | None:
        return rng.choice(invalid_values if rng.random() < 0.03 else valid_values)

    film_no = rng.randrange(40)
    list_literals = [
        "[]",
        None,
        "[{'name': 'Drama'}, {'name': ''}, {'name': \"It's\"}, {'name': 'Drama'}]",
    ]
    row = {
        name: rng.choice([*list_literals, "[{'name': 'Épée'}]"])
        for name in METADATA_FIELDS
    }
    return row | {
        **{name: pick_value(_NUMBERS) for name in ("popularity", "revenue", "runtime")},
        **{name: pick_value(_NUMBERS) for name in ("vote_average", "vote_count")},
        "adult": rng.choice(["False"] * 16 + ["True", "True", "false", None]),
        "video": rng.choice(["True", "False", "true", None]),
        "id": pick_value(
            [str(BIGINT_OFFSET + film_no)] * 8
            + [f" {BIGINT_OFFSET + film_no} ", "-4", None]
        ),
        "imdb_id": rng.choice(
            [_format_imdb_id(film_no)] * 8
            + [_format_imdb_id(film_no + 1), "0", "", None]
        ),
        "budget": pick_value(["0", "0", "1000000", " 0012 "], [None, "1.0", "+1"]),
        "release_date": pick_value(
            [
                "1999-05-20",
                "2000-01-01",
                " 2015-03-08 ",
                "1960-01-01",
                "1965-01-01",
                None,
            ],
            ["1999-02-30", "1999-5-20", "0000-01-01", ""],
        ),
        "title": rng.choice([*_TITLES, "", " ", None]),
        "original_language": rng.choice(["en", "EN", "fr", None]),
        "overview": rng.choice(
            ['She said "no",\r\nthen left \\', "long text " * 3000, "  ", None]
        ),
    }


def _generate_rating(rng: Random) -> dict[str, Any]:
    def pick_value(default: Any, edge_cases: list) -> Any:
        return rng.choice([None, *edge_cases]) if rng.random() < 0.04 else default

    off_scale_ratings = [float("nan"), float("inf"), -1.0, 0.0, -0.0, 3.7, 10.0]
    movie_id = HOT_FILM_ID if rng.random() < 0.3 else BIGINT_OFFSET + rng.randrange(45)
    day_offset = rng.choice([0, 0, 1, 29, 69])
    return {
        "user_id": pick_value(BIGINT_OFFSET + int(rng.expovariate(1 / 18)), [-1]),
        "movie_id": pick_value(movie_id, [-4]),
        "rating": pick_value(rng.randint(1, 10) / 2, off_scale_ratings),
        "epoch_s": pick_value(
            NEW_YEAR_EPOCH_S
            + day_offset * 86_400
            + rng.randrange(12) * 1800
            + rng.randrange(2),
            [
                0,
                -5,
                1,
                4_102_444_799,
                4_102_444_800,
                NEW_YEAR_EPOCH_S * 1000,
                2**63 - 1,
                -(2**63),
            ],
        ),
    }


def _generate_feed_rating(rng: Random) -> dict[str, Any]:
    row = _generate_rating(rng)
    event_offset_s = min(max((row["epoch_s"] or 0) - NEW_YEAR_EPOCH_S, 0), 80 * 86_400)
    delay_s = rng.choice([-60, 0.5, 30, 86_400, 86_400.001, 900_000])
    return row | {"received_at": NEW_YEAR + timedelta(seconds=event_offset_s + delay_s)}


def _generate_page_file(rng: Random) -> str:
    text = json.dumps(
        [7, *(_generate_page(rng) for _ in range(12)), None, [{}], "{}", {}], indent=1
    )
    return rng.choice([text] * 6 + [text[:-9], text + "]", "[]", "{}"])


def _generate_export_file(rng: Random) -> str:
    rows = [
        [_generate_export_row(rng)[name] for name in METADATA_FIELDS] for _ in range(2)
    ]
    records = [
        METADATA_FIELDS,
        rows[0][:9],
        [],
        [*rows[1], ""],
        ["False", "NA", "0", "null"],
    ]
    records += [list(_generate_export_row(rng).values()) for _ in range(12)]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"])).writerows(records)
    return buffer.getvalue()


def _generate_rating_file(rng: Random) -> str:
    ratings = (_generate_rating(rng).values() for _ in range(rng.choice([0, 40, 40])))
    lines = [
        ",".join("" if value is None else str(value) for value in row)
        for row in ratings
    ]
    lines += [
        "",
        RATING_HEADER,
        "1;2;3;4",
        "1,2,3",
        "1,2,3,4,",
        '"1",2,3,4',
        " 1,2,3,4",
        "1,2\r,3,4",
    ]
    lines += [
        f"{2**63},2,3,4",
        "1,2,1e999,4",
        "+1,2,3,4",
        "-,2,3,4",
        "1.0,2,3,4",
        *lines[:3],
    ]
    lines += [
        f"1,2,{rating},4"
        for rating in ("e", ".", "-", "1e", "1.2.3", "1-2", "4d", "+.5e+1", "4.")
    ]
    return rng.choice(["\n", "\r\n"]).join([RATING_HEADER, *lines])


def generate_edge_case_tables(seed: int = 1) -> dict[str, Rows]:
    """Generate all nine input tables. Sequence numbers have gaps and need 64 bits, and rows are shuffled."""
    rng = Random(seed)

    def pick_timestamp() -> datetime:
        return NEW_YEAR + timedelta(hours=rng.randrange(6))

    def add_sequence(column: str, rows: Rows, n_duplicates: int = 0) -> Rows:
        rows = [
            row | {column: (n - 2) * BIGINT_OFFSET // 7}
            for n, row in enumerate(rows + rows[:n_duplicates])
        ]
        return rng.sample(rows, len(rows))

    ratings = [_generate_rating(rng) for _ in range(1500)]
    scrapes = [
        {"rec": _generate_page_json(rng), "scraped_at": pick_timestamp()}
        for _ in range(50)
    ]
    exports = [
        _generate_export_row(rng) | {"exported_at": pick_timestamp()} for _ in range(60)
    ]
    exports += [row | {"exported_at": pick_timestamp()} for row in exports[:20]]
    return {
        "wiki_records": add_sequence(
            "pos", [{"rec": _generate_page_json(rng)} for _ in range(220)], 5
        ),
        "film_metadata": add_sequence(
            "row_no", [_generate_export_row(rng) for _ in range(120)], 5
        ),
        "ratings": ratings + ratings[:50] + [{}],
        "wiki_updates": add_sequence("scrape_no", scrapes, 5),
        "metadata_updates": add_sequence("update_no", exports, 5),
        "rating_feed": add_sequence(
            "feed_no", [_generate_feed_rating(rng) for _ in range(400)], 40
        ),
        "wiki_files": add_sequence(
            "file_no", [{"content": _generate_page_file(rng)} for _ in range(12)]
        ),
        "metadata_files": add_sequence(
            "file_no", [{"content": _generate_export_file(rng)} for _ in range(5)]
        ),
        "rating_files": add_sequence(
            "file_no", [{"content": _generate_rating_file(rng)} for _ in range(7)]
        ),
    }


def write_tables(data_dir: Path, tables: dict[str, Rows]) -> str:
    """Write the input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        columns = [column.split() for column in ddl.split(",")]
        schema = pa.schema(
            [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
        )
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def parse_export_records(content: str, n_columns: int) -> list[list[str | None]]:
    """Parse an export file with Python's CSV reader, padding each record to ``n_columns``."""
    null_markers = {"", "NA", "N/A", "n/a", "#N/A", "NaN", "nan", "NULL", "null"}
    _, *records = csv.reader(io.StringIO(content, newline=""))
    padded = (
        record + [""] * (n_columns - len(record))
        for record in records
        if 0 < len(record) <= n_columns
    )
    return [
        [None if text in null_markers else text for text in record] for record in padded
    ]
