"""The catalog's data model: document fields, bridge tables and the labels of gold columns."""

from __future__ import annotations

from dataclasses import dataclass

RANDOM_SEED = 42

# Top-level fields of a movie document that become columns of the movies table, with their types.
SCALAR_FIELDS = {
    "id": "bigint",
    "imdb_id": "string",
    "title": "string",
    "original_title": "string",
    "original_language": "string",
    "overview": "string",
    "tagline": "string",
    "status": "string",
    "release_date": "date",
    "runtime": "double",
    "budget": "double",
    "revenue": "double",
    "popularity": "double",
    "vote_average": "double",
    "vote_count": "double",
    "adult": "boolean",
    "video": "boolean",
    "homepage": "string",
    "poster_path": "string",
    "backdrop_path": "string",
}
COLLECTION_FIELD = "belongs_to_collection"
REQUIRED_KEYS = ("id", "title")
TEXT_COLUMNS = ("title", "original_title", "overview", "tagline")
MONEY_COLUMNS = ("budget", "revenue")
NUMERIC_COLUMNS = (
    *MONEY_COLUMNS,
    "runtime",
    "popularity",
    "vote_average",
    "vote_count",
)

# Quintile labels for budget and revenue. A tier's ordinal code is its index in this tuple.
TIER_LABELS = ("Very Low", "Low", "Medium", "High", "Very High")

# Runtime bucket labels mapped to inclusive upper bounds in minutes. The first bucket starts above 0.
RUNTIME_BUCKETS = {
    "<60": 60,
    "60-90": 90,
    "90-120": 120,
    "120-150": 150,
    "150-180": 180,
    ">180": 999,
}


@dataclass(frozen=True)
class BridgeSpec:
    """Mapping of a nested movie array between the raw document, bridge table and serving document.

    Attributes:
        table: Name of the bridge table.
        list_name: Name of the array in a serving document.
        key: Bridge column that identifies an entry.
        key_type: SQL type of the key column.
        name: Bridge column with the entry's name, or None if entries are scalar codes.
        raw_path: Path of the array in a raw document.
        raw_key: Field of a raw entry that holds the key, or None if entries are scalar codes.
        name_identifies: Whether entries with the same key but different names are distinct.
    """

    table: str
    list_name: str
    key: str
    key_type: str
    name: str | None
    raw_path: tuple[str, ...]
    raw_key: str | None
    name_identifies: bool = False

    @property
    def raw_field(self) -> str:
        """The top-level field of a raw document that holds the array."""
        return self.raw_path[0]

    @property
    def entry_columns(self) -> list[str]:
        return [self.key, self.name] if self.name else [self.key]

    @property
    def schema(self) -> str:
        name_ddl = f", {self.name} string" if self.name else ""
        return f"row_no bigint, movie_id bigint, {self.key} {self.key_type}{name_ddl}"


GENRES = BridgeSpec(
    table="movie_genres",
    list_name="genres",
    key="genre_id",
    key_type="bigint",
    name="genre_name",
    raw_path=("genres",),
    raw_key="id",
)
KEYWORDS = BridgeSpec(
    table="movie_keywords",
    list_name="keywords",
    key="keyword_id",
    key_type="bigint",
    name="keyword_name",
    raw_path=("keywords", "keywords"),
    raw_key="id",
    name_identifies=True,
)
COMPANIES = BridgeSpec(
    table="movie_companies",
    list_name="production_companies",
    key="company_id",
    key_type="bigint",
    name="company_name",
    raw_path=("production_companies",),
    raw_key="id",
)
COUNTRIES = BridgeSpec(
    table="movie_countries",
    list_name="production_countries",
    key="country_code",
    key_type="string",
    name="country_name",
    raw_path=("production_countries",),
    raw_key="iso_3166_1",
)
LANGUAGES = BridgeSpec(
    table="movie_languages",
    list_name="spoken_languages",
    key="language_code",
    key_type="string",
    name="language_name",
    raw_path=("spoken_languages",),
    raw_key="iso_639_1",
)
ORIGINS = BridgeSpec(
    table="movie_origins",
    list_name="origin_countries",
    key="country_code",
    key_type="string",
    name=None,
    raw_path=("origin_country",),
    raw_key=None,
)
BRIDGES = (GENRES, KEYWORDS, COMPANIES, COUNTRIES, LANGUAGES, ORIGINS)
SILVER_TABLES = ("movies", *(bridge.table for bridge in BRIDGES))

MOVIE_FIELDS = (*SCALAR_FIELDS, COLLECTION_FIELD)
DOCUMENT_FIELDS = (*MOVIE_FIELDS, *(bridge.raw_field for bridge in BRIDGES))
