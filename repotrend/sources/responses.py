"""Landed API responses: search pages, repository details and side entities.

The landed table holds one row per fetched page: ``load_id, endpoint,
search_query, owner, repo, page, status, extracted_at, body``.  Bodies are JSON
text parsed with declared schemas (``functions.schemas``), never inferred.

Paging rules are applied per request as a client fetching pages one by one
would have: pages in order from 1, a gap ends the request, and each endpoint has
its own end-of-data signal.  They are expressed as a window per request over one
reduced row per page, so no request is ever gathered on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from repotrend.functions.formats import utc_timestamp
from repotrend.functions.schemas import (
    CONTRIBUTOR,
    ITEM,
    LANGUAGES,
    RAW_COLUMNS,
    RELEASE,
    SEARCH_PAGE,
    SEARCH_PAGE_COUNTS,
    TOPICS,
)

PER_PAGE = 100
SEARCH_MAX_PAGES = 10
CONTRIBUTOR_MAX_PAGES = 3
RELEASE_MAX_PAGES = 5

# Statuses a search load may contain without failing: success and rate limit.
SEARCH_OK = (200, 403)


def _endpoint(responses: DataFrame, endpoint: str) -> DataFrame:
    return responses.filter(F.col("endpoint") == F.lit(endpoint))


def _is_object(body: Column) -> Column:
    return F.json_object_keys(body).isNotNull()


def one_per_page(rows: DataFrame, request: Sequence[str]) -> DataFrame:
    """Reduce re-landed copies to one row per (request, page, status).

    Copies of a page are identical, so any pick is the same row; the latest
    extraction (then the greater body) makes the pick deterministic.  Keyed
    reduction rather than a whole-row ``distinct`` keeps the shuffle key small.
    """
    keys = [*request, "page", "status"]
    others = [c for c in rows.columns if c not in keys]
    picked = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*others), F.struct("extracted_at", "body")).alias("r")
    )
    return picked.select(*keys, *[F.col(f"r.{c}").alias(c) for c in others])


def failed_loads(responses: DataFrame, endpoint: str = "search", ok: Sequence[int] = SEARCH_OK) -> DataFrame:
    """Loads with any response status outside ``ok``: ``load_id`` and its sorted error statuses."""
    rows = _endpoint(responses, endpoint)
    bad = ~F.col("status").isin(list(ok))
    return (
        rows.filter(bad)
        .groupBy("load_id")
        .agg(F.sort_array(F.collect_set("status")).alias("error_statuses"), F.count(F.lit(1)).alias("responses"))
    )


def _without_failed(pages: DataFrame, responses: DataFrame, ok: Sequence[int]) -> DataFrame:
    """``pages`` of the loads in ``responses`` that have no status outside ``ok``.

    An outer join and not an anti join: Spark would move the latter below the
    parsing of bodies, and shuffle the bodies for it.
    """
    failed = responses.filter(~F.col("status").isin(list(ok))).select("load_id", F.lit(True).alias("_failed")).distinct()
    return pages.join(failed, "load_id", "left").where("_failed is null").drop("_failed")


def _in_order(pages: DataFrame, request: Sequence[str], ends_here: Column, max_pages: int) -> Column:
    """True for pages a sequential client reads: numbered 1, 2, ... without a gap,
    at most ``max_pages``, and no earlier page signalled the end."""
    w = Window.partitionBy(*request).orderBy("page")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    ended_before = F.coalesce(F.max(ends_here.cast("int")).over(earlier), F.lit(0)) == 1
    return (F.col("page") == F.row_number().over(w)) & (F.col("page") <= max_pages) & ~ended_before


def parsed_search_pages(responses: DataFrame) -> DataFrame:
    """Status-200 search pages with the body parsed."""
    rows = _endpoint(responses, "search").filter(F.col("status") == 200)
    return rows.withColumn("parsed", F.from_json("body", SEARCH_PAGE))


def valid_pages(responses: DataFrame, per_page: int = PER_PAGE, max_pages: int = SEARCH_MAX_PAGES) -> DataFrame:
    """Pages a paging client would have read, per request (load, term).

    Kept: pages 1, 2, ... up to and including the first short one; an empty page
    (or an unparsable body, read as empty) and everything after it are dropped, as
    are pages past ``max_pages`` and everything after a missing page number.  403
    responses are skipped; loads with any other error status give nothing.

    Bodies are parsed where they are read: only the item count and the total
    reach the shuffle, never the page text.
    """
    landed = _endpoint(responses, "search")
    rows = landed.filter(F.col("status") == 200)
    # One step parses and the next one counts, as every field taken from an unnamed parse would parse the body again.
    parsed = rows.select("load_id", "search_query", "page", "extracted_at", F.from_json("body", SEARCH_PAGE_COUNTS).alias("_parsed"))
    sized = parsed.select(
        "load_id", "search_query", "page", "extracted_at",
        F.greatest(F.coalesce(F.size("_parsed.items"), F.lit(0)), F.lit(0)).cast("long").alias("item_count"),
        F.col("_parsed.total_count").alias("total_count"),
    )
    keys = ["load_id", "search_query", "page"]
    counted = sized.groupBy(*keys).agg(
        F.max_by(
            F.struct("extracted_at", "item_count", "total_count"),
            F.struct("extracted_at", "item_count", "total_count"),
        ).alias("r")
    ).select(*keys, "r.*")
    is_short = F.col("item_count") < per_page
    counted = _without_failed(counted, landed, SEARCH_OK)
    flagged = counted.withColumn("_read", _in_order(counted, ["load_id", "search_query"], is_short, max_pages))
    kept = flagged.filter(F.col("_read") & (F.col("item_count") > 0))
    return kept.select(
        "load_id", "search_query", "page", "extracted_at", "item_count", "total_count",
        is_short.alias("is_short"),
    )


def _items_once(responses: DataFrame, columns: Callable[[Column], list[Column]]) -> DataFrame:
    """``columns`` of every item of every status-200 search page; a page landed again without any change counts once.

    Pages are told apart by all their other fields and a hash of the body, so
    items travel with the columns asked for and page bodies stay where they are.
    """
    page = [c for c in responses.columns if c != "body"]
    items = parsed_search_pages(responses).select(
        F.struct(*page, F.sha2("body", 256)).alias("_page"), "load_id", "search_query", "page", "extracted_at",
        F.posexplode("parsed.items").alias("position", "item"),
    )
    wanted = items.select("_page", F.col("position").alias("_position"), *columns(F.col("item")))
    return wanted.dropDuplicates(["_page", "_position"]).drop("_page", "_position")


def search_hits(responses: DataFrame) -> DataFrame:
    """Every item of every status-200 search page, stamped with term, page and time."""
    return _items_once(responses, lambda item: [
        *map(F.col, ("load_id", "search_query", "page")), F.col("position").cast("int").alias("position"), F.col("extracted_at"),
        item["id"].alias("id"),
        item["full_name"].alias("full_name"),
        item["owner"]["login"].alias("owner_login"),
        item["stargazers_count"].alias("stargazers_count"),
        item["language"].alias("language"),
        item["topics"].alias("topics"),
    ])


def flatten_item(item: Column) -> dict[str, Column]:
    """The raw-table columns of one item: nested fields joined with ``__``, times parsed as UTC."""
    out: dict[str, Column] = {}
    for name in RAW_COLUMNS:
        if name in ("search_query", "load_id", "extracted_at"):
            continue
        if "__" in name:
            parent, child = name.split("__")
            out[name] = item[parent][child]
        elif name in ("created_at", "updated_at", "pushed_at"):
            out[name] = utc_timestamp(item[name])
        else:
            out[name] = item[name]
    return out


def _raw_columns(item: Column) -> list[Column]:
    cols = flatten_item(item)
    return [cols[c].alias(c) if c in cols else F.col(c) for c in RAW_COLUMNS]


def flatten_records(responses: DataFrame) -> DataFrame:
    """Every item of every status-200 search page as a raw repository row (no paging rules)."""
    return _items_once(responses, _raw_columns)


def ingestible_records(responses: DataFrame) -> DataFrame:
    """Raw rows from the pages ``valid_pages`` keeps, failed loads excluded: the input of the merge.

    A page landed twice gives its rows twice; the merge keeps one row per id.
    """
    keys = ["load_id", "search_query", "page", "extracted_at"]  # of a page fetched twice only the copy that counts
    landed = _endpoint(responses, "search").filter(F.col("status") == 200)
    pages = landed.join(valid_pages(responses).select(*keys), keys, "left_semi")
    items = pages.select(*keys, F.explode(F.from_json("body", SEARCH_PAGE)["items"]).alias("item"))
    return items.select(*_raw_columns(F.col("item")))


def first_records(responses: DataFrame, caps: DataFrame) -> DataFrame:
    """Raw rows of the first ``max_repos`` items of each search request for a term in ``caps`` (``search_query, max_repos``).

    Items count by page, then by place, on the pages ``valid_pages`` keeps; an
    item that landed twice counts once. Pages past the limit are never parsed.
    """
    request = Window.partitionBy("load_id", "search_query").orderBy("page").rowsBetween(Window.unboundedPreceding, -1)
    room = F.col("max_repos") - F.coalesce(F.sum("item_count").over(request), F.lit(0))
    pages = valid_pages(responses).join(caps, "search_query").withColumn("_room", room).where("_room > 0")
    keys = ["load_id", "search_query", "page", "extracted_at"]
    read = _endpoint(responses, "search").filter(F.col("status") == 200).join(pages.select(*keys, "_room"), keys)
    items = read.select(*keys, "_room", F.posexplode(F.from_json("body", SEARCH_PAGE)["items"]).alias("_position", "item"))
    rows = items.where("_position < _room").select(F.col("page").alias("_page"), "_position", *_raw_columns(F.col("item")))
    return rows.dropDuplicates(["load_id", "search_query", "_page", "_position"]).drop("_page", "_position")


def _latest_object(responses: DataFrame, endpoint: str) -> DataFrame:
    """Per (owner, repo), the status-200 response with a JSON-object body and the latest
    ``extracted_at`` (then the greater body)."""
    rows = _endpoint(responses, endpoint).filter((F.col("status") == 200) & _is_object(F.col("body")))
    latest = rows.groupBy("owner", "repo").agg(
        F.max_by(F.struct("extracted_at", "body"), F.struct("extracted_at", "body")).alias("r")
    )
    return latest.select("owner", "repo", F.col("r.extracted_at").alias("extracted_at"), F.col("r.body").alias("body"))


def repo_details(responses: DataFrame) -> DataFrame:
    """One flattened record per (owner, repo) from its latest details response."""
    latest = _latest_object(responses, "details").withColumn("item", F.from_json("body", ITEM))
    item = F.col("item")
    return latest.select(
        "owner", "repo",
        item["id"].alias("id"),
        item["full_name"].alias("full_name"),
        item["stargazers_count"].alias("stargazers_count"),
        item["forks_count"].alias("forks_count"),
        item["language"].alias("language"),
        item["license"]["spdx_id"].alias("license__spdx_id"),
        item["fork"].alias("fork"),
        item["archived"].alias("archived"),
        utc_timestamp(item["created_at"]).alias("created_at"),
        utc_timestamp(item["pushed_at"]).alias("pushed_at"),
        "extracted_at",
    )


def repo_languages(responses: DataFrame) -> DataFrame:
    """Bytes of code per language from each repository's latest breakdown, long form."""
    latest = _latest_object(responses, "languages")
    return latest.select(
        "owner", "repo", "extracted_at", F.explode(F.from_json("body", LANGUAGES)).alias("language", "bytes")
    ).select("owner", "repo", "language", "bytes", "extracted_at")


def repo_topics(responses: DataFrame) -> DataFrame:
    """Every (owner, repo, topic) any topics response listed, with the latest time it was listed."""
    rows = _endpoint(responses, "topics").filter((F.col("status") == 200) & _is_object(F.col("body")))
    topics = rows.select(
        "owner", "repo", "extracted_at", F.explode(F.from_json("body", TOPICS)["names"]).alias("topic")
    ).filter(F.col("topic").isNotNull())
    return topics.groupBy("owner", "repo", "topic").agg(F.max("extracted_at").alias("extracted_at"))


def paged_elements(
    responses: DataFrame, endpoint: str, element, max_pages: int, end_statuses: Sequence[int] = (),
) -> DataFrame:
    """Elements of array-bodied pages a sequential client reads, per request (load, owner, repo).

    Pages run from 1 to ``max_pages``; an empty array (or an unparsable body) or
    a status in ``end_statuses`` ends the request; a short page does not.  A
    request with any other status than 200 and ``end_statuses`` gives nothing.
    """
    request = ["load_id", "owner", "repo"]
    ok = [200, *end_statuses]
    rows = _endpoint(responses, endpoint)
    bad = rows.filter(~F.col("status").isin(ok)).select(*request).distinct()
    pages = one_per_page(rows.join(bad, request, "left_anti"), request)
    sized = pages.withColumn(
        "n_items", F.when(F.col("status") == 200, F.coalesce(F.json_array_length("body"), F.lit(0))).otherwise(0)
    )
    ends_here = F.col("n_items") == 0
    flagged = sized.withColumn("_read", _in_order(sized, request, ends_here, max_pages))
    read = flagged.filter(F.col("_read") & ~ends_here)
    return read.select(
        "owner", "repo", "extracted_at", F.explode(F.from_json("body", ArrayType(element))).alias("e")
    )


def repo_contributors(responses: DataFrame, max_pages: int = CONTRIBUTOR_MAX_PAGES) -> DataFrame:
    """One row per (owner, repo, login); the element from the latest page wins (then more contributions)."""
    elements = paged_elements(responses, "contributors", CONTRIBUTOR, max_pages, end_statuses=(204,)).filter(
        F.col("e.login").isNotNull()
    )
    picked = elements.groupBy("owner", "repo", F.col("e.login").alias("login")).agg(
        F.max_by(F.struct("e", "extracted_at"), F.struct("extracted_at", F.col("e.contributions"), F.col("e.id"))).alias("w")
    )
    return picked.select(
        "owner", "repo", "login",
        F.col("w.e.id").alias("contributor_id"),
        F.col("w.e.contributions").alias("contributions"),
        F.col("w.e.type").alias("type"),
        F.col("w.extracted_at").alias("extracted_at"),
    )


def repo_releases(responses: DataFrame, max_pages: int = RELEASE_MAX_PAGES) -> DataFrame:
    """One row per (owner, repo, release id); the element from the latest page wins."""
    elements = paged_elements(responses, "releases", RELEASE, max_pages).filter(F.col("e.id").isNotNull())
    picked = elements.groupBy("owner", "repo", F.col("e.id").alias("release_id")).agg(
        F.max_by(F.struct("e", "extracted_at"), F.struct("extracted_at", F.col("e.published_at"), F.col("e.tag_name"))).alias("w")
    )
    return picked.select(
        "owner", "repo", "release_id",
        F.col("w.e.tag_name").alias("tag_name"),
        F.col("w.e.name").alias("name"),
        F.col("w.e.prerelease").alias("prerelease"),
        utc_timestamp(F.col("w.e.published_at")).alias("published_at"),
        F.col("w.extracted_at").alias("extracted_at"),
    )


#: Endpoints whose responses describe single repositories beyond their details.
SIDE_ENDPOINTS = ("languages", "topics", "contributors", "releases")


def side_profiles(side: DataFrame) -> DataFrame:
    """Per ``full_name`` (owner, slash, repo) what its side responses tell: languages, topics, contributors, releases.

    ``side`` holds the responses of ``SIDE_ENDPOINTS``; it is read once per
    endpoint, so it should be partitioned by that column. Each kind is counted
    per repository first, and the four kinds are joined by one more grouping.
    """
    name = F.concat_ws("/", "owner", "repo").alias("full_name")
    languages = repo_languages(side).groupBy(name).agg(
        F.count("*").alias("language_count"), F.sum("bytes").alias("code_bytes"),
        F.min(F.struct((-F.col("bytes")).alias("less"), "language")).alias("most"),
    ).withColumn("main_language", F.col("most.language")).drop("most")
    topics = repo_topics(side).groupBy(name).agg(F.count("*").alias("topic_count"))
    people = repo_contributors(side).groupBy(name).agg(
        F.count("*").alias("contributors"), F.count_if(F.col("type") == "Bot").alias("bots"),
        F.sum("contributions").alias("total_contributions"),
    )
    newest = F.max_by(F.struct("tag_name", "published_at"), F.struct("published_at", "release_id"))
    releases = repo_releases(side).groupBy(name).agg(F.count("*").alias("release_count"), newest.alias("r")).select(
        "full_name", "release_count", F.col("r.tag_name").alias("latest_tag"), F.col("r.published_at").alias("latest_published_at")
    )
    kinds = languages.unionByName(topics, True).unionByName(people, True).unionByName(releases, True)
    return kinds.groupBy("full_name").agg(*[F.max(c).alias(c) for c in kinds.columns if c != "full_name"])
