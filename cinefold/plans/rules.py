"""Configuration constants for the film job."""

from datetime import date

# Keys that distinguish film pages from TV series and other scraped pages.
FILM_KEYS = {
    "any_of": ("Director", "Directed by"),
    "all_of": ("imdb_link",),
    "none_of": ("No. of episodes",),
}

# Matches the IMDb ID in a page's link. IDs longer than seven digits are truncated.
TITLE_ID_PATTERN = r"tt\d{7}"

# Page keys that hold alternate titles.
ALT_TITLE_KEYS = (
    "Also known as",
    "Arabic",
    "Cantonese",
    "Chinese",
    "French",
    "Hangul",
    "Hebrew",
    "Hepburn",
    "Japanese",
    "Literally",
    "Mandarin",
    "McCune-Reischauer",
    "Original title",
    "Polish",
    "Revised Romanization",
    "Romanized",
    "Russian",
    "Simplified",
    "Traditional",
    "Yiddish",
)

# Maps each canonical key to its synonyms, highest priority first. Trailing spaces are intentional.
KEY_SYNONYMS = {
    "Writer(s)": (
        "Written by",
        "Story by",
        "Screenplay by",
        "Screen story by",
        "Adaptation by",
    ),
    "Release date": ("Released", "Release Date", "Original release"),
    "Composer(s)": ("Theme music composer", "Music by"),
    "Producer(s)": ("Producer", "Produced by"),
    "Production company(s)": ("Productioncompany ", "Productioncompanies "),
    "Country": ("Country of origin",),
    "Director": ("Directed by",),
    "Distributor": ("Distributed by",),
    "Editor(s)": ("Edited by",),
    "Running time": ("Length",),
}

# Canonical keys that hold free text to be parsed.
BOX_OFFICE = "Box office"
BUDGET = "Budget"
RELEASE_DATE = "Release date"
RUNNING_TIME = "Running time"
FREE_TEXT_KEYS = (BOX_OFFICE, BUDGET, RELEASE_DATE, RUNNING_TIME)

# Maps each array column of a cleaned page to its canonical source key.
LIST_COLUMNS = {
    "languages": "Language",
    "companies": "Production company(s)",
    "country": "Country",
    "distributor": "Distributor",
    "producers": "Producer(s)",
    "director": "Director",
    "starring": "Starring",
    "cinematography": "Cinematography",
    "editors": "Editor(s)",
    "writers": "Writer(s)",
    "composers": "Composer(s)",
    "based_on": "Based on",
}
STRING_COLUMNS = ("url", "title", "imdb_link")
PARSED_COLUMNS = ("box_office", "budget", "release_date", "running_time")
PAGE_COLUMNS = ("imdb_id", *STRING_COLUMNS, *PARSED_COLUMNS, *LIST_COLUMNS)

# Target types for the metadata export's fields, in validation order.
METADATA_TYPES = {
    "budget": "bigint",
    "id": "bigint",
    "popularity": "double",
    "release_date": "date",
    "revenue": "double",
    "runtime": "double",
    "vote_average": "double",
    "vote_count": "double",
}
REQUIRED_METADATA = ("budget",)
METADATA_COLUMNS = (
    "kaggle_id",
    "imdb_id",
    "title",
    "original_title",
    "tagline",
    "overview",
    "belongs_to_collection",
    "genres",
    "original_language",
    "spoken_languages",
    "production_companies",
    "production_countries",
    "budget",
    "revenue",
    "runtime",
    "popularity",
    "vote_average",
    "vote_count",
    "release_date",
    "video",
)
LIST_LIKE_FIELDS = (
    "genres",
    "production_companies",
    "production_countries",
    "spoken_languages",
)

# A false match has a wiki release date after the first cutoff and a metadata date before the second.
RECENT_PAGE_AFTER = date(1996, 1, 1)
OLD_FILM_BEFORE = date(1965, 1, 1)

# Film table columns where 0 in the export means unknown, mapped to (export column, wiki fallback).
FALLBACKS = {
    "runtime": ("runtime", "running_time"),
    "budget": ("budget_kaggle", "budget_wiki"),
    "revenue": ("revenue", "box_office"),
}

# Film table columns, in output order.
MOVIE_COLUMNS = (
    "imdb_id",
    "kaggle_id",
    "title",
    "original_title",
    "tagline",
    "belongs_to_collection",
    "wikipedia_url",
    "imdb_link",
    "runtime",
    "budget",
    "revenue",
    "release_date",
    "popularity",
    "vote_average",
    "vote_count",
    "genres",
    "original_language",
    "overview",
    "spoken_languages",
    "country",
    "production_companies",
    "production_countries",
    "distributor",
    "producers",
    "director",
    "starring",
    "cinematography",
    "editors",
    "writers",
    "composers",
    "based_on",
)
CREDIT_JOBS = (
    "director",
    "producers",
    "starring",
    "cinematography",
    "editors",
    "writers",
    "composers",
)

# Valid rating values and the maximum valid rating timestamp (the last second of 2099).
RATING_SCALE = tuple(half_stars / 2 for half_stars in range(1, 11))
MAX_RATING_EPOCH_SECONDS = 4_102_444_799
