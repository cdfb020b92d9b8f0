"""Bounded, repeatable samples for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def label_sample(labelled: DataFrame, per_label: int, total: int) -> DataFrame:
    """At most ``per_label`` ids of each label and ``total`` in all, as one column ``doc_id``.

    ``labelled`` has ``doc_id`` and ``label``; NULLs in either are left out.  Ids
    with the smallest hash are taken, so the choice does not depend on row
    order.  Only ids and labels are moved, and each task keeps its own
    smallest ones before any shuffle.
    """
    order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    return (labelled.select("doc_id", "label").where("doc_id is not null and label is not null")
            .withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= per_label)
            .orderBy("nth", "label").limit(total).select("doc_id"))
