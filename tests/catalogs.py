"""Small test catalogs that cover edge cases. All content, including the corrupted text, is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from cinelake.catalog import BRIDGES
from cinelake.sources.tables import INPUT_SCHEMAS
from tests.support import NOON, make_arrow_table, make_file_rows, listing, response

HUGE_ID = 2**62 + 1

RAW_FILES = {
    "_movie_ids.json": "[1, 2]",
    "Movie_7.json": {"id": 7, "title": "Wrong case"},
    "movie_8.json.tmp": {"id": 8, "title": "Unfinished"},
    "movie_1.json": {
        "id": 1,
        "title": "Al\u0007pha\tOne",
        "budget": 0,
        "revenue": 100,
        "Budget": 5,
        "release_date": "1994-05-06",
        "adult": False,
        "genres": [
            {"id": 28, "name": "Action"},
            {"id": 18, "name": "Drama"},
            {"id": "28", "name": "Fights"},
        ],
        "keywords": {
            "keywords": [
                {"id": 9, "name": n} for n in ("space", "space", "Space", "", None)
            ]
        },
        "origin_country": ["US", "US", "", None],
        "production_countries": [
            {"iso_3166_1": "US", "name": ""},
            {"iso_3166_1": ""},
            {"name": "Nowhere"},
        ],
        "belongs_to_collection": {"id": 10, "name": "Saga"},
    },
    "movie_10.json": {
        "id": 2,
        "title": "Old",
        "revenue": 7,
        "genres": [{"id": 35, "name": "Comedy"}],
        "belongs_to_collection": {"id": 11, "name": "Early"},
    },
    "movie_2.json": {
        "id": "2",
        "title": "New",
        "genres": None,
        "belongs_to_collection": None,
        "budget": "12",
        "revenue": -3.5,
        "release_date": "",
    },
    "movie_3.json": '{"id": 3, "tit',
    "movie_4.json": '[{"id": 4, "title": "x"}]',
    "movie_5.json": {
        "id": None,
        "title": "Ghost",
        "genres": [{"id": 18, "name": "Drama"}],
    },
    "movie_6.json": {
        "id": 6,
        "title": "",
        "release_date": "2023-02-30",
        "belongs_to_collection": {"id": 3},
    },
    "movie_6_v2.json": {
        "id": 6,
        "title": None,
        "runtime": "1,200",
        "belongs_to_collection": {},
        "legacy.rank": 1,
    },
    "movie_11 (2).json": {
        "id": HUGE_ID,
        "title": "Épopée 🎬",
        "budget": "1e5",
        "revenue": 1e30,
        "popularity": "NaN",
        "vote_count": True,
        "release_date": "1999-1-5",
        "belongs_to_collection": "Saga",
        "keywords": [{"id": 1, "name": "bare list"}],
        "production_companies": [
            None,
            {"id": "x", "name": "Unreadable"},
            {"id": 5, "name": " Five "},
        ],
        "spoken_languages": {"iso_639_1": "en"},
    },
    "movie_012.json": {
        "id": "twelve",
        "title": "Unreadable id",
        "origin_country": ["XA"],
    },
    "movie_13.json": "",
    "movie_14.json": "{'id': 14, 'title': 'x'}",
    "movie_15.json": '{"id": 15, "title": "x"}{"id": 16, "title": "y"}',
    "movie_17.json": "null",
    "movie_18.json": "<html>Gone</html>",
}


def _generate_movies(rng: random.Random, movie_ids: list[int]) -> list[dict]:
    def maybe_null(value):
        return None if rng.random() < 0.2 else value

    texts = [
        "Fog  over\tthe\u00a0BAY",
        "fog, fog_2 and x",
        "cafe\u0301 café カラノレ ШУМ 42",
        "",
        " \u3000",
        "🎬 drama",
    ]
    return [
        {
            "id": movie_id,
            "title": maybe_null(rng.choice(texts)),
            "overview": maybe_null(rng.choice(texts)),
            "tagline": maybe_null(rng.choice(texts)),
            "original_language": rng.choice(["en", "en", "EN", "", "xx", None]),
            "release_date": maybe_null(
                date(rng.choice([1899, 1990, 1999, 2000, 2031]), 5, 1)
            ),
            "runtime": maybe_null(
                rng.choice(
                    [0.0, 60.0, 60.5, 90.0, 150.0, 180.0, 700.0, 999.0, 1000.0, 5000.0]
                )
            ),
            # Budgets are clustered so tightly that even their lower cap is above 0, the sentinel for null.
            "budget": rng.choice(
                [None, None, -5.0, 0.0, *[1000.0 + offset for offset in range(12)], 1e9]
            ),
            "revenue": maybe_null(
                rng.choice([-4e4, -3e3, -1.0, -0.0, 0.0, 0.001, 1000.0, 1e4, 3e4, 1e12])
            ),
            "popularity": maybe_null(
                rng.choice([0.0, 0.01, 0.1, 1.0, rng.random() * 9, 500.0])
            ),
            "vote_average": maybe_null(rng.choice([7.0] * 12 + [0.0, 10.0])),
            "vote_count": maybe_null(
                float(rng.choice([0, 1, 10, 10, 100, 250, 90_000]))
            ),
            "collection_id": rng.choice([None, 1, 2, HUGE_ID]),
            "collection_name": rng.choice([None, "Saga", "saga", ""]),
        }
        for movie_id in movie_ids
    ]


def _generate_bridge_tables(
    rng: random.Random, movie_ids: list[int]
) -> dict[str, list[dict]]:
    names = [
        "Drama",
        "drama",
        " Drama",
        "Épopée",
        "Song & Dance",
        "It's",
        "𝒳 Files",
        "Ｚone",
        "x",
        "",
        None,
    ]
    tables = {}
    for bridge in BRIDGES:
        keys = (
            [1, 2, 3, HUGE_ID, None]
            if bridge.key_type == "bigint"
            else ["US", "us", "", None]
        )
        tables[bridge.table] = [
            {
                "row_no": row_no,
                "movie_id": rng.choice(
                    [
                        rng.choice(movie_ids[:45]),
                        rng.choice(movie_ids[:45]),
                        movie_ids[0],
                        None,
                        999,
                    ]
                ),
                bridge.key: rng.choice(keys),
                **({bridge.name: rng.choice(names)} if bridge.name else {}),
            }
            for row_no in rng.sample(range(-50, 1000), 200)
        ]
    return tables


def _generate_responses(rng: random.Random) -> list[dict]:
    def make_document(movie_id: int) -> dict:
        return {
            "id": movie_id,
            "title": rng.choice(["Fog", " ", "Be\u0007ll"]),
            "budget": rng.choice([0, "1005", 5e9, None]),
            "revenue": rng.choice([0, "12.5", -7, 3e4, 1e22, "N/A"]),
            "vote_average": rng.choice([6.5, "9", None]),
            "vote_count": rng.choice([0, 40, 1e7]),
            "genres": [
                {"name": name}
                for name in rng.choices(["Drama", "drama", "Heist", "", None], k=3)
            ],
        }

    rows = []
    for response_id in range(120):
        movie_id = rng.choice([1, 1, 1, 3, 7, 8, 12, 20, 21, 22, 23, -4, HUGE_ID])
        invalid_bodies = [
            '{"title": "cut',
            "[]",
            None,
            {"id": 1},
            {"title": ""},
            {"id": 1, "title": None},
            {"title": "No id"},
        ]
        body = (
            make_document(movie_id)
            if rng.random() < 0.6
            else rng.choice(invalid_bodies)
        )
        status = rng.choice([200] * 6 + [404, 429, None])
        row = response(
            response_id, movie_id, body, status, NOON + timedelta(days=rng.randrange(3))
        )
        rows += [row] * rng.choice([1, 1, 2, 5])
    return rows


def build_edge_case_catalog() -> dict[str, list[dict]]:
    """Build a catalog with nulls, ties, duplicates, orphan rows, negative amounts, very large ids and Unicode text."""
    rng = random.Random(7)
    movie_ids = [1, 2, 6, -4, 0, HUGE_ID - 1, *range(100, 157)]
    listings = [
        listing(
            listing_id,
            rng.choice([None, 0, -4, HUGE_ID, *range(1, 26)]),
            rng.choice([None, 1.0, 2.0, rng.random()]),
            vote_count=rng.choice([None, 49, 50, 50, 900]),
            adult=rng.choice([None, False, False, True]),
        )
        for listing_id in range(150)
    ]
    return {
        "movies": _generate_movies(rng, movie_ids),
        **_generate_bridge_tables(rng, movie_ids),
        "language_names": [{"language_code": "en", "language_name": "English"}],
        "raw_movie_files": make_file_rows(RAW_FILES),
        "detail_responses": _generate_responses(rng),
        "discover_listings": listings + listings[:40],
    }


def build_minimal_catalog() -> dict[str, list[dict]]:
    """Build a catalog with one movie and one raw document, both sparsely populated. All other tables are empty."""
    files = make_file_rows({"movie_2.json": {"id": 2, "title": None}})
    return {"movies": [{"id": 1, "runtime": 90.0}], "raw_movie_files": files}


def write_catalog(output_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
