"""Mixing sources to target weights with soft membership.

A classifier learned from labelled texts says how much each document belongs to
each domain.  Non-negative rates, how often to use each document, are then
fitted so that the expected tokens of every domain match the targets: projected
gradient descent on the squared misses.  An iteration is one aggregate over all
documents that returns one number per domain, and a document's rate is a
formula of its own posteriors, so no step needs documents to meet.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlens.llm.sampling import label_sample
from campaignlens.llm.text import split_words, unused_names


LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class Domains:
    """A fitted classifier and the names of its domains, in the order of the posteriors."""

    model: PipelineModel
    names: list[str]


def fit_domains(documents: DataFrame, labelled: DataFrame, docs_per_domain: int = 500,
                max_docs: int = 10_000) -> Domains | None:
    """Learn from a labelled table (``doc_id``, ``domain``) and the documents' whole texts.

    The sample is bounded: ``docs_per_domain`` documents of each domain and
    ``max_docs`` in all.  None if fewer than two domains have texts.
    """
    chosen = label_sample(labelled.withColumnRenamed("domain", "label"), docs_per_domain, max_docs)
    names = labelled.select("doc_id", "domain").dropDuplicates(["doc_id"]).join(F.broadcast(chosen), "doc_id")
    rows = documents.select("doc_id", "text").join(
        F.broadcast(names), "doc_id").where("text is not null").select(
            "domain", split_words(F.col("text")).alias("words"))
    if rows.select("domain").distinct().limit(2).count() < 2:
        return None
    steps = [StringIndexer(inputCol="domain", outputCol="label", stringOrderType="alphabetAsc"),
             HashingTF(inputCol="words", outputCol="counts", numFeatures=2**13),
             Normalizer(inputCol="counts", outputCol="features"),
             LogisticRegression(maxIter=25, regParam=1e-3, probabilityCol="posterior")]
    model = Pipeline(stages=steps).fit(rows)
    return Domains(PipelineModel(model.stages[1:]), list(model.stages[0].labels))


def domain_posteriors(documents: DataFrame, domains: Domains) -> DataFrame:
    """Add ``n_words`` and ``posterior`` (an array in the order of ``domains.names``) to every row.

    NULL and blank texts have no words and the posteriors of an empty text.
    Input columns of the two names are replaced.
    """
    kept = [c for c in documents.columns if c.lower() not in ("n_words", "posterior")]
    renamed = unused_names([f"c{i}" for i in range(len(kept))] + ["counts", "features"], "words")[0]
    # Fixed names keep the classifier's own columns apart from whatever the input holds.
    rows = documents.select(*[F.col(c).alias(f"c{i}") for i, c in enumerate(kept)],
                            split_words(documents["text"]).alias(renamed))
    scored = domains.model.transform(rows)
    return scored.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(kept)],
                         F.size(renamed).cast("long").alias("n_words"), vector_to_array("posterior").alias("posterior"))


def rate(posterior: Column, steps: list[list[float]], least: float) -> Column:
    """The rate that the gradient steps lead to, starting from 1 and never below ``least``."""
    found = F.lit(max(1.0, least))
    for step in steps:
        move = sum((F.get(posterior, F.lit(i)) * g for i, g in enumerate(step)), F.lit(0.0))
        found = F.greatest(found - move, F.lit(least))
    return found


def fit_rates(measured: DataFrame, names: list[str], weights: dict[str, float], total_words: float | None = None,
              least: float = 0.0, tolerance: float = 1e-3, max_steps: int = 40) -> list[list[float]]:
    """Gradient steps for ``rate``, fitted over all rows of ``n_words`` and ``posterior``.

    Misses are measured relative to what a domain has, which bounds the
    gradient's slope by 1, so full steps converge.  ``weights`` are normalised;
    domains without one get 0.  ``total_words`` defaults to the words there are.
    Targets can be out of reach, such as a domain that no document belongs to; the
    rates then come as close as ``max_steps`` allow, and a warning names the misses.
    """
    have = words_by_domain(measured, len(names), F.lit(1.0))
    total_words = sum(have) if total_words is None else total_words
    scale = sum(weights.get(name, 0.0) for name in names) or 1.0
    wanted = [total_words * weights.get(name, 0.0) / scale for name in names]
    steps: list[list[float]] = []
    reached = have
    while len(steps) < max_steps:
        miss = [(r - w) / h if h else 0.0 for r, w, h in zip(reached, wanted, have)]
        if max(map(abs, miss), default=0.0) <= tolerance:
            break
        steps.append(miss)
        reached = words_by_domain(measured, len(names), rate(F.col("posterior"), steps, least))
    missed = {name: (round(r), round(w)) for name, r, w, h in zip(names, reached, wanted, have)
              if abs(r - w) > tolerance * h}
    missed |= {name: (0, w) for name, w in weights.items() if w and name not in names}
    if missed:
        LOG.warning("mixing targets not reached, as (expected, wanted): %s", missed)
    return steps


def words_by_domain(measured: DataFrame, n: int, rates: Column) -> list[float]:
    """Expected words of each domain when every document is used at its rate."""
    used = measured.select((F.col("n_words") * rates).alias("used"), "posterior")
    row = used.agg(*[F.sum(F.col("used") * F.get("posterior", F.lit(i))) for i in range(n)]).first()
    return [value or 0.0 for value in row]


def repeat_by_rate(documents: DataFrame, rates: Column, seed: int = 0) -> DataFrame:
    """Use each row as often as its rate says: the whole part for sure, the rest by a draw from its id and text."""
    draw = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1_000_000)) / 1_000_000
    copies = F.floor(rates + draw).cast("int")
    (unit,) = unused_names(documents.columns, "unit")
    return documents.select("*", F.explode(F.array_repeat(F.lit(0), copies)).alias(unit)).drop(unit)
