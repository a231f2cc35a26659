"""Declared schemas: the search item, the raw repository row and the star history.

Bodies are parsed with these explicit types rather than inferred, so a field an
item lacks (``fork``, ``archived`` and ``disabled`` often are) reads as NULL
instead of failing the load or changing the table's shape.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

OWNER = StructType([
    StructField("login", StringType()),
    StructField("type", StringType()),
    StructField("avatar_url", StringType()),
])

LICENSE = StructType([
    StructField("spdx_id", StringType()),
    StructField("name", StringType()),
])

# One repository as the search and details endpoints return it; times stay text
# here and are parsed after flattening.
ITEM = StructType([
    StructField("id", LongType()),
    StructField("name", StringType()),
    StructField("full_name", StringType()),
    StructField("owner", OWNER),
    StructField("private", BooleanType()),
    StructField("html_url", StringType()),
    StructField("description", StringType()),
    StructField("homepage", StringType()),
    StructField("stargazers_count", LongType()),
    StructField("watchers_count", LongType()),
    StructField("forks_count", LongType()),
    StructField("open_issues_count", LongType()),
    StructField("size", LongType()),
    StructField("language", StringType()),
    StructField("license", LICENSE),
    StructField("topics", ArrayType(StringType())),
    StructField("fork", BooleanType()),
    StructField("archived", BooleanType()),
    StructField("disabled", BooleanType()),
    StructField("created_at", StringType()),
    StructField("updated_at", StringType()),
    StructField("pushed_at", StringType()),
])

SEARCH_PAGE = StructType([
    StructField("total_count", LongType()),
    StructField("incomplete_results", BooleanType()),
    StructField("items", ArrayType(ITEM)),
])

# What it takes to count a page's items: the other fields are skipped, not read.
SEARCH_PAGE_COUNTS = StructType([
    StructField("total_count", LongType()),
    StructField("items", ArrayType(StructType([StructField("id", LongType())]))),
])

TOPICS = StructType([StructField("names", ArrayType(StringType()))])

LANGUAGES = MapType(StringType(), LongType())

CONTRIBUTOR = StructType([
    StructField("login", StringType()),
    StructField("id", LongType()),
    StructField("contributions", LongType()),
    StructField("type", StringType()),
])

RELEASE = StructType([
    StructField("id", LongType()),
    StructField("tag_name", StringType()),
    StructField("name", StringType()),
    StructField("draft", BooleanType()),
    StructField("prerelease", BooleanType()),
    StructField("published_at", StringType()),
])

# The landed API response table.
RESPONSES_DDL = (
    "load_id string, endpoint string, search_query string, owner string, repo string, "
    "page int, status int, extracted_at timestamp_ntz, body string"
)

# The raw repository table: the search item flattened with "__", in table order.
RAW_COLUMNS = (
    "id", "name", "full_name", "owner__login", "owner__type", "html_url", "description",
    "homepage", "language", "stargazers_count", "watchers_count", "forks_count",
    "open_issues_count", "size", "private", "fork", "archived", "disabled", "license__name",
    "license__spdx_id", "topics", "created_at", "updated_at", "pushed_at", "search_query",
    "load_id", "extracted_at",
)

# The star history table, including the five columns added after first deployment.
HISTORY_COLUMNS = (
    ("repo_id", "bigint"),
    ("full_name", "string"),
    ("stars_count", "bigint"),
    ("snapshot_date", "date"),
    ("snapshot_time", "timestamp_ntz"),
    ("extracted_at", "timestamp_ntz"),
    ("previous_stars", "bigint"),
    ("previous_date", "date"),
    ("days_since_last_snapshot", "bigint"),
    ("stars_gained_1d", "bigint"),
)
