"""Spelling variants: words that differ by one character, and the common form each rare one stands for.

Near words are found in a trie that is built and searched one level at a time,
as joins. A word walks down its own path; from its middle on it may leave it
once, by skipping a letter of its own or by taking another branch, and must
then follow the letters it has left. A state is done when at most two words are
left below its node: it is compared with these. Each branch also knows the
lengths and endings below it, so that few hopeless states go on. An edit before
the middle is found in the same way among the words spelt backwards, so no
search begins in the crowded top of the trie.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repotrend.llm.arrow_text import slices, strings
from repotrend.llm.scratch import written

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
#: Closes every word in the trie, so that each has an end of its own.
_END = "."
#: Characters at a spelling's end, the closing one included, by which branches without a fitting word are left out.
_ENDING = 4
#: Distinct words that a task holds before it passes their counts on.
_HELD_WORDS = 200_000


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n``: how often each run of letters stands in ``docs.text``, with A to Z in lower case."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in slices(batches, "text"):
            for text in strings(batch.column("text")):
                counts.update(LETTERS.findall(text.encode("utf-8", "replace").lower().decode()))
            if len(counts) > _HELD_WORDS:
                yield _counted(counts)
                counts.clear()
        yield _counted(counts)

    found = docs.where("text is not null").select("text").mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def _counted(counts: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])


def near_words(words: DataFrame, min_length: int) -> DataFrame:
    """All pairs ``word, near`` of ``words.word`` that one inserted, deleted or replaced character sets apart.

    The words must be distinct and have ``min_length`` characters at least (2
    or more). Every pair comes in both directions. The search takes as many
    steps as the longest beginning that three words share has letters.
    """
    depth = min_length // 2
    half = F.floor(F.char_length("word") / 2)
    both = words.select(F.lit(False).alias("backwards"), F.col("word").alias("spelt"), half.alias("free_from")).unionByName(
        words.select(F.lit(True).alias("backwards"), F.reverse("word").alias("spelt"), (F.char_length("word") - half).alias("free_from"))
    )
    walking = both.withColumn("spelt", F.concat("spelt", F.lit(_END))).withColumn(
        "node", F.xxhash64("backwards", F.substring("spelt", 1, depth))
    )
    edited, found = None, []
    while True:
        states = written(_next_level(walking, edited, depth), "spelling-states")
        found.append(states.where("below <= 2").select("backwards", "spelt", F.explode(F.array_distinct(F.array("first", "last"))).alias("key")))
        walking = states.where("not edited and below > 2").select("backwards", "spelt", "free_from", "node")
        edited = states.where("edited and below > 2").select("backwards", "spelt", "at", "node")
        depth += 1
        if walking.isEmpty():
            break
    left = reduce(DataFrame.unionByName, found).select(_bare().alias("word"), "key")
    pairs = left.join(words.select(F.xxhash64("word").alias("key"), F.col("word").alias("near")), "key").where(F.levenshtein("word", "near", 1) == 1)
    ways = F.explode(F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near")))).alias("way")
    return pairs.select(ways).select("way.*").distinct()


def _bare() -> Column:
    """The word behind ``spelt``, without its closing character."""
    bare = F.rtrim("spelt", F.lit(_END))
    return F.when(F.col("backwards"), F.reverse(bare)).otherwise(bare)


def _marks(length: Column) -> list[Column]:
    """Two single bits for a spelling of ``length`` characters that ends as ``spelt`` does."""
    seen = F.xxhash64(length.cast("int"), F.right("spelt", F.lit(_ENDING)))
    return [F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(part, F.lit(64)).cast("int")) for part in (seen, F.shiftright(seen, 6))]


def _next_level(walking: DataFrame, edited: DataFrame | None, depth: int) -> DataFrame:
    """All states one level further down.

    ``below`` counts the words under a state's node; ``first`` and ``last`` are
    the smallest and largest hash of these. An edited state goes on only if the
    marks of the words below admit one of the length and ending that it needs.
    """
    own = F.substring("spelt", depth + 1, 1)
    key, (one, two) = F.xxhash64(_bare()), _marks(F.char_length("spelt"))
    below = ["below", "first", "last"]
    edges = (
        walking.groupBy("node", own.alias("letter"))
        .agg(F.count("*").alias("below"), F.min(key).alias("first"), F.max(key).alias("last"), F.bit_or(one).alias("one"), F.bit_or(two).alias("two"))
        .select(F.col("node").alias("parent"), "letter", *below, "one", "two", F.xxhash64("node", "letter").alias("child"))
    )

    def admitted(at: Column) -> Column:
        left = F.char_length("spelt") - at + 1
        one, two = _marks(left + depth + 1)
        return (left < _ENDING) | ((F.col("one").bitwiseAND(one) != 0) & (F.col("two").bitwiseAND(two) != 0))

    free = F.col("free_from") <= depth
    same = F.col("letter") == own
    stepped = walking.join(edges, (F.col("node") == F.col("parent")) & (same | free)).where(same | admitted(F.lit(depth + 2))).select(
        "backwards", "spelt", "free_from", F.lit(depth + 2).alias("at"), (~same).alias("edited"), F.col("child").alias("node"), *below
    )
    skipped = walking.where(free).select("backwards", "spelt", F.lit(depth + 2).alias("at"), "node")
    after = skipped if edited is None else skipped.unionByName(edited)
    followed = after.withColumn("next", F.expr("substring(spelt, at, 1)")).join(
        edges, (F.col("node") == F.col("parent")) & (F.col("next") == F.col("letter"))
    ).where(admitted(F.col("at") + 1))
    return stepped.unionByName(followed.select(
        "backwards", "spelt", F.lit(None).cast("long").alias("free_from"), (F.col("at") + 1).alias("at"), F.lit(True).alias("edited"),
        F.col("child").alias("node"), *below,
    ))


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """Group the words of ``docs.text`` by the form they are variants of: one row per frequent word.

    Words are runs of letters with A to Z in lower case, of ``min_length``
    characters and ``min_count`` occurrences at least. A word's ``form`` is the
    most frequent of its ``n_near`` near words (on a tie the first in code
    point order), if that is ``times`` as frequent as the word itself, else
    null. ``root`` is where following forms ends. ``n`` and ``form_n`` are
    occurrences. Null and empty texts have no words; without any there are no
    rows.
    """
    frequent = (F.char_length("word") >= min_length) & (F.col("n") >= min_count)
    words = written(count_words(docs).where(frequent), "spelling-words")
    pairs = near_words(words, min_length).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near"))).alias("best")
    found = words.join(pairs.groupBy("word").agg(F.count("*").alias("n_near"), best), "word", "left")
    has_form = -F.col("best.less") >= F.col("n") * times
    forms = written(found.select(
        "word", F.when(has_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(has_form, -F.col("best.less")).alias("form_n"),
    ), "spelling-forms")
    roots = _followed(forms.where("form is not null").select("word", F.col("form").alias("root")))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _followed(links: DataFrame) -> DataFrame:
    """Follow ``root`` to the last word; every round doubles the number of links followed.

    A form is several times as frequent as its word, so there are no circles.
    """
    while True:
        up = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = links.join(up, "root", "left")
        links = written(joined.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if links.where("moved").isEmpty():
            return links.select("word", "root")
        links = links.select("word", "root")
