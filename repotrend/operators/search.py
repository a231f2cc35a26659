"""The search harvest restated as table work over a repository catalog.

The remote search service filters, matches and ranks repositories per term;
here the same steps run over a catalog table, so a harvest can be replayed or
re-scoped without calling the service.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repotrend.functions.formats import date_lit

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text):
    """Lower-case ASCII letters only, leaving every other character as it is."""
    return F.translate(text, _UPPER, _LOWER)


def search_filter(
    raw: DataFrame,
    min_stars: int = 100,
    language: str | None = None,
    created_after: dt.date | None = None,
    pushed_after: dt.date | None = None,
) -> DataFrame:
    """The search qualifiers, all strict: stars, language (ASCII case-insensitive), dates."""
    cond = F.col("stargazers_count") > min_stars
    if language is not None:
        cond = cond & (ascii_lower(F.col("language")) == ascii_lower(F.lit(language)))
    if created_after is not None:
        cond = cond & (F.to_date("created_at") > date_lit(created_after))
    if pushed_after is not None:
        cond = cond & (F.to_date("pushed_at") > date_lit(pushed_after))
    return raw.filter(cond)


#: Letters in the runs by which terms are looked up.
RUN_LENGTH = 3


def _runs(text: Column, length: int) -> Column:
    """All runs of ``length`` characters in ``text``, found in one pass over it."""
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))"), F.lit(1))


def match_terms(catalog: DataFrame, terms: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Pairs (term, id) where the lower-cased term occurs in the lower-cased name,
    description or any topic of the repository.

    A term can only occur in a text that holds the term's first ``RUN_LENGTH``
    characters. Each repository is indexed by the distinct runs in its texts,
    terms are joined on their first run, and the pairs found are verified.
    Shorter terms are looked up by runs of their own length; which of the few
    lengths occur is asked for while the plan is built. Ids are unique.
    """
    texts = catalog.select(
        "id",
        *extra,
        F.lower("name").alias("_name"),
        F.lower("description").alias("_desc"),
        F.transform("topics", lambda t: F.lower(t)).alias("_topics"),
    )
    term_rows = terms.select("term").distinct().withColumn("_needle", F.lower("term")).withColumn(
        "_run", F.substring("_needle", 1, RUN_LENGTH)
    )
    lengths = [r[0] for r in term_rows.select(F.char_length("_run")).distinct().collect() if r[0] is not None]
    whole = F.concat_ws("\n", "_name", "_desc", "_topics")
    runs = F.concat(*[_runs(whole, n) if n else F.array(F.lit("")) for n in lengths], F.array().cast("array<string>"))
    index = texts.select("id", F.explode(F.array_distinct(runs)).alias("_run"))
    found = index.join(term_rows, "_run").select("id", "term", "_needle")
    needle = F.col("_needle")
    hit = (
        F.col("_name").contains(needle)
        | F.col("_desc").contains(needle)
        | F.coalesce(F.exists("_topics", lambda t: t.contains(needle)), F.lit(False))
    )
    return texts.join(found, "id").where(hit).select("term", "id", *extra)


def top_per_query(
    hits: DataFrame, n: int = 100, sort: str = "stargazers_count", descending: bool = True,
) -> DataFrame:
    """Each term's first ``n`` repositories among its latest hits, by stars unless told otherwise.

    ``sort`` is any column of the hits, such as ``forks_count`` or ``updated_at``;
    nulls come last and ties go by id.  ``row_number() <= n`` runs as a window
    group limit, trimming each term to ``n`` rows on both sides of the shuffle.
    """
    latest = hits.groupBy("search_query", "id").agg(
        F.max_by(F.struct("stargazers_count", F.col(sort).alias("sort_value")), "extracted_at").alias("hit")
    ).select("search_query", "id", "hit.*")
    value = F.col("sort_value")
    order = value.desc_nulls_last() if descending else value.asc_nulls_last()
    w = Window.partitionBy("search_query").orderBy(order, F.col("id").asc())
    ranked = latest.select(
        "search_query", F.row_number().over(w).cast("long").alias("position"), "id", "stargazers_count"
    )
    return ranked.filter(F.col("position") <= n)


def harvest(
    catalog: DataFrame,
    terms: DataFrame,
    min_stars: int = 100,
    max_repos_per_query: int = 100,
    language: str | None = None,
    created_after: dt.date | None = None,
    pushed_after: dt.date | None = None,
) -> DataFrame:
    """Replay the harvest: apply the search qualifiers, match every term, keep each term's top hits, one row per id.

    An id kept by several terms takes the greatest term (exact text order).
    """
    eligible = search_filter(catalog, min_stars, language, created_after, pushed_after)
    pairs = match_terms(eligible, terms, extra=("stargazers_count",))
    w = Window.partitionBy("term").orderBy(F.col("stargazers_count").desc_nulls_last(), F.col("id").asc())
    kept = pairs.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= max_repos_per_query)
    winner = kept.groupBy("id").agg(F.max("term").alias("_term"))
    return eligible.join(winner, "id", "inner").withColumn("search_query", F.col("_term")).select(*catalog.columns)


def qualified_search(catalog: DataFrame, terms: DataFrame, most: int = 1000, **qualifiers) -> DataFrame:
    """The answer to every term in each sort field and direction of the search, at most ``most`` repositories each.

    ``qualifiers`` are those of :func:`search_filter`. Null sort values come
    last and ties go by id, in both directions. Every pair of term and
    repository gives one narrow row per order; answers are cut before the shuffle.
    """
    fields = ("stargazers_count", "forks_count", "updated_at")
    pairs = match_terms(search_filter(catalog, **qualifiers), terms, extra=fields)
    since = F.col("updated_at").cast("timestamp_ntz") - F.lit("1970-01-01").cast("timestamp_ntz")
    keys = {"stars": (F.col("stargazers_count"), None), "forks": (F.col("forks_count"), None), "updated": (None, since)}
    no_time = F.lit(None).cast("interval day to second")
    orders = [
        F.struct(
            F.lit(by).alias("sort_by"), F.lit(order).alias("sort_order"),
            (F.lit(None) if count is None else sign * count).cast("long").alias("count"),
            (no_time if time is None else sign * time).alias("time"),
        )
        for by, (count, time) in keys.items() for order, sign in (("desc", -1), ("asc", 1))
    ]
    answer = Window.partitionBy("term", "sort_by", "sort_order").orderBy(F.asc_nulls_last("count"), F.asc_nulls_last("time"), "id")
    found = pairs.select("term", "id", F.explode(F.array(*orders)).alias("order")).select("term", "id", "order.*")
    return found.withColumn("position", F.row_number().over(answer)).where(F.col("position") <= most).select(
        "term", "sort_by", "sort_order", F.col("position").cast("long").alias("position"), "id"
    )


def search_term_review(terms: DataFrame, hits: DataFrame, catalog: DataFrame) -> DataFrame:
    """What each configured term contributes: repositories found, found by it alone, and new to the catalog.

    ``closest_term`` is the other configured term with which it shares the
    largest part of what either finds (``overlap``), null if they share nothing.
    Ids are first counted by the set of terms that find them; terms are compared
    over these few sets, not over the ids.
    """
    by_id = hits.groupBy("id").agg(F.array_sort(F.collect_set("search_query")).alias("found_by"))
    known = catalog.select("id", F.lit(True).alias("known")).distinct()
    sets = by_id.join(known, "id", "left").groupBy("found_by", F.col("known").isNull().alias("is_new")).agg(F.count("*").alias("ids"))
    of_term = sets.select(F.explode("found_by").alias("term"), "found_by", "is_new", "ids")
    found = of_term.groupBy("term").agg(
        F.sum("ids").alias("found"),
        F.sum(F.when(F.size("found_by") == 1, F.col("ids")).otherwise(0)).alias("only_here"),
        F.sum(F.when(F.col("is_new"), F.col("ids")).otherwise(0)).alias("new_repositories"),
    )
    mine = terms.select("term", "list_position").join(found, "term", "left").fillna(0, ["found", "only_here", "new_repositories"])
    others = mine.select(F.col("term").alias("other"), F.col("list_position").alias("other_position"), F.col("found").alias("other_found"))
    shared = of_term.select("term", F.explode("found_by").alias("other"), "ids").where("term <> other").groupBy("term", "other").agg(
        F.sum("ids").alias("both")
    )
    compared = shared.join(mine.select("term", "found"), "term").join(others, "other").withColumn(
        "overlap", F.col("both") / (F.col("found") + F.col("other_found") - F.col("both"))
    )
    closest = compared.groupBy("term").agg(
        F.min(F.struct((-F.col("overlap")).alias("less"), F.col("other_position"), F.col("other"))).alias("best")
    )
    return mine.join(closest, "term", "left").select(
        "term", "found", "only_here", "new_repositories", F.col("best.other").alias("closest_term"),
        F.coalesce(-F.col("best.less"), F.lit(0.0)).alias("overlap"),
    )
