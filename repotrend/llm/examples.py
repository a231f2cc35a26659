"""A bounded sample of labelled documents to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Parts of a label's ids that are ranked apart before the best of all parts are.
SLICES = 64


def labelled_examples(docs: DataFrame, labels: DataFrame, per_label: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, label, text`` and the columns ``keep`` of up to ``per_label`` documents of each label.

    ``labels`` has ``doc_id`` and ``label``; rows without either, and documents
    without a text, are no examples. An id with several labels counts with the
    largest. The choice follows a hash of the id, so it is spread over the
    corpus and the same in every run. Ids are ranked in slices first, so one task
    sees at most ``SLICES * per_label`` of a common label. Only ids are shuffled; the
    texts of the few chosen ids are fetched with a broadcast of at most
    ``per_label`` ids for each label.
    """
    known = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
    chosen = known.withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)))
    for parts in (("label", "slice"), ("label",)):
        place = F.row_number().over(Window.partitionBy(*parts).orderBy(F.xxhash64("doc_id"), "doc_id"))
        chosen = chosen.withColumn("place", place).where(F.col("place") <= per_label).drop("place")
    chosen = chosen.drop("slice")
    texts = docs.where("text is not null").select("doc_id", "text", *keep)
    return texts.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "label", "text", *keep)
