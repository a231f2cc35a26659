"""Near-duplicates by SimHash: fingerprints, links within a few bits, and groups of linked documents.

Two fingerprints that differ in at most four bits agree on at least one of
three segments up to a single bit. So a segment with one bit left out is a
signature that such a pair shares: every segment is indexed once for each bit
that may be left out, signatures are joined on equality, and the pairs found
are verified on all bits.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotrend.llm.components import connected_components
from repotrend.llm.scratch import written

BITS = 64
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: str, shingle: int = 4) -> int:
    """Bit-wise majority of the XXH64 hashes (seed 42) of all word shingles, repeats included.

    A to Z are lower-cased; words are runs of bytes other than space and 9 to
    13. Fewer words than a shingle are one shingle; no word gives 0.
    """
    from xxhash import xxh64_digest

    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    size = min(shingle, len(words))
    spans = zip(starts[: len(words) - size + 1].tolist(), (ends[size - 1 :] - 1).tolist(), strict=True)
    digests = np.frombuffer(b"".join([xxh64_digest(joined[a:b], 42) for a, b in spans]), np.uint8).reshape(-1, 8)
    majority = np.unpackbits(digests, axis=1).sum(axis=0, dtype=np.int64) * 2 > len(digests)
    return int.from_bytes(np.packbits(majority).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text) and ``simhash`` (as a signed long) of every document."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        values = np.fromiter((fingerprint(text or "", shingle) for text in texts), np.uint64, len(texts))
        return pd.Series(values.view(np.int64))

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), simhash("text").alias("simhash"))


def close_pairs(values: DataFrame, max_bits: int = 4) -> DataFrame:
    """Pairs ``a, b`` of the distinct longs in ``values.simhash`` that differ in at most ``max_bits`` bits.

    Each of the ``BITS`` positions in turn is left out of its segment. A pair
    that differs at just that position of a segment has 0 there on one side
    and 1 on the other, so those two sides are joined; pairs with an equal
    segment are found by the whole segment (positions from ``BITS`` on).
    """
    parts = max_bits // 2 + 1
    edges = [BITS * k // parts for k in range(parts + 1)]
    masks = [_signed((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    segment = F.when(F.col("bit") >= BITS, F.col("bit") - BITS)
    for k in reversed(range(parts)):
        segment = segment.when(F.col("bit") >= edges[k], k)
    mask = F.element_at(F.array(*map(F.lit, masks)), segment + 1)
    left_out = F.when(F.col("bit") < BITS, F.expr("shiftleft(1L, bit)")).otherwise(F.lit(0).cast("long"))
    variants = (
        values.select("simhash", F.explode(F.sequence(F.lit(0), F.lit(BITS + parts - 1))).alias("bit"))
        .withColumn("left_out", left_out)
        .withColumn("signature", F.col("simhash").bitwiseAND(mask).bitwiseAND(F.bitwise_not("left_out")))
    )
    is_set = F.col("simhash").bitwiseAND(F.col("left_out")) != 0
    whole = F.col("bit") >= BITS
    zeros = variants.where(whole | ~is_set).select("bit", "signature", F.col("simhash").alias("a"))
    ones = variants.where(whole | is_set).select("bit", "signature", F.col("simhash").alias("b"))
    differing = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return zeros.join(ones.hint("merge"), ["bit", "signature"]).where(differing.between(1, max_bits)).select("a", "b")


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Group the documents (``doc_id``, ``text``) whose fingerprints link up.

    Returns one row per document: ``doc_id``, ``fingerprint`` (16 hex digits),
    ``component_id`` (the smallest id reachable over links) and ``text_key``.
    Equal fingerprints are one node of the graph, so copies add no links. A
    null text counts as empty and has fingerprint zero, which links like any
    other; a group without any id has a null ``component_id``; an empty table
    gives no rows. Tables that grow with the documents are joined by sorting,
    never broadcast, so the driver's memory does not grow with them.
    """
    rows = written(fingerprints(docs, shingle), "simhash")
    nodes = rows.groupBy("simhash").agg(F.min("doc_id").alias("first_id"))
    found = connected_components(close_pairs(nodes, max_bits))
    joined = nodes.join(found.hint("merge"), nodes["simhash"] == found["node"], "left").withColumn(
        "component", F.coalesce("component", "simhash")
    )
    smallest = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = joined.join(smallest.hint("merge"), "component").select("simhash", "component_id")
    return rows.join(groups.hint("merge"), "simhash").select(
        "doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id", "text_key"
    )


def without_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Keep one row of ``docs`` from each group of near-duplicates: the one with the smallest id.

    Documents without an id stay apart by their text: of each such group the
    first text key stays.
    """
    groups = near_duplicates(docs, shingle, max_bits)
    apart = F.when(F.col("component_id").isNull(), F.col("fingerprint"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key"))
    kept = groups.groupBy("component_id", apart.alias("apart")).agg(first.alias("first")).select(
        F.col("first.doc_id").alias("kept_id"), F.col("first.text_key").alias("kept_key")
    )
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"))
    same = rows["id"].eqNullSafe(kept["kept_id"]) & (rows["key"] == kept["kept_key"])
    return rows.join(kept.hint("merge"), same, "left_semi").dropDuplicates(["id", "key"]).select("row.*")
