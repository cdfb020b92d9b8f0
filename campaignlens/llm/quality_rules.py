"""Quality rules: does a text look like the language it is written in?

Two histograms describe a text: its character classes and how often it uses
the commonest words of a language.  Each is compared with references learned
from labelled good documents by Jensen-Shannon distance (0 for equal
histograms, 1 for disjoint ones).  A text is kept when one language explains
both histograms.  Texts too short for a stable histogram are not judged by it,
nor are texts in a language that has no reference.
Counts of words, symbols, repeated lines and repeated word windows come along,
and texts that are too short or mostly repetition fail outright.

Everything runs as column expressions over one scan, so the work grows with
the text and no row meets another row.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignlens.llm.text import SPACE_CLASS, let, split_words, unused_names
from campaignlens.session import materialize

#: Character classes in the order they are taken out of a text.
CHAR_CLASSES = {
    "lower": r"[a-z]+",
    "space": SPACE_CLASS + "+",
    "upper": r"[A-Z]+",
    "letter": r"\p{L}+",
    "stop": r"[.,;:!?'\"()-]+",
    "digit": r"\p{N}+",
}
#: Everything but the characters # * $ % & | < >
NOT_SYMBOLS = r"[^#*$%&|<>]+"


@dataclass(frozen=True)
class Reference:
    """What good text of one language looks like: class shares and common-word shares.

    ``n_chars`` and ``n_words`` say how much text the shares were counted on.
    """

    lang: str
    classes: tuple[float, ...]
    words: tuple[tuple[str, float], ...]
    n_chars: int
    n_words: int


def widened(limit: float, bins: int, counted: int) -> float:
    """A distance limit that allows for the chance error of shares counted on little text.

    The squared distance of two samples grows by about this much for want of
    data; on the usual thousands of words the limit hardly moves.
    """
    return math.sqrt(limit ** 2 + bins / (4 * math.log(2) * counted))


def class_counts(text: Column) -> Column:
    """Character counts of a text: one per class, one for all the rest, and last the symbols.

    Each pattern runs over what the earlier ones left, so only the first sees
    the whole text.  Symbols belong to the rest and are counted there.
    """
    def step(patterns: list[str], rest: Column, counts: list[Column]) -> Column:
        if not patterns:
            return F.array(*counts, F.length(rest), F.length(F.regexp_replace(rest, NOT_SYMBOLS, "")))
        return let(F.regexp_replace(rest, patterns[0], ""),
                   lambda left: step(patterns[1:], left, [*counts, F.length(rest) - F.length(left)]))

    return let(text, lambda t: step(list(CHAR_CLASSES.values()), t, []))


def repeated_window_words(words: Column, width: int = 3) -> Column:
    """Words inside a window of ``width`` words that occurs at least twice in the text."""
    def windows(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - width),
                           lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(width)]))

    def starts_of_repeats(ordered: Column) -> Column:
        return F.array_sort(F.transform(
            F.filter(ordered, lambda w, i: (w["h"] == F.get(ordered, i - 1)["h"])
                     | (w["h"] == F.get(ordered, i + 1)["h"])),
            lambda w: w["at"]))

    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda at, i: F.least(
            F.lit(width), F.coalesce(F.get(starts, i + 1) - at, F.lit(width))))
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    def count(found: Column) -> Column:
        ordered = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(
            let(ordered, lambda o: let(starts_of_repeats(o), covered)))

    counted = let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: let(windows(h), count))
    return F.when(F.size(words) >= width, counted).otherwise(0).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines that hold a word and equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def joined(words: Column) -> Column:
    """The words as one string with a space on both sides of each, for ``times_used``."""
    return F.concat(F.lit(" "), F.array_join(words, "  "), F.lit(" "))


def times_used(joined_words: Column, word: str) -> Column:
    """How often ``word`` stands in the string; far cheaper than walking an array once per word."""
    without = F.replace(joined_words, F.lit(f" {word} "), F.lit(""))
    return ((F.octet_length(joined_words) - F.octet_length(without)) / (len(word.encode()) + 2)).cast("int")


def js_distance(counts: Column, total: Column, shares: list[float]) -> Column:
    """Jensen-Shannon distance (base 2) between an array of counts and the reference shares."""
    def part(p: Column, q: Column) -> Column:
        middle = (p + q) / 2
        return (F.when(p > 0, p * F.log2(p / middle)).otherwise(0.0)
                + F.when(q > 0, q * F.log2(q / middle)).otherwise(0.0)) / 2

    parts = F.zip_with(F.transform(counts, lambda n: n / total), F.array(*map(F.lit, shares)), part)
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, b: a + b), F.lit(0.0)))


def fit_references(documents: DataFrame, good: DataFrame, n_words: int = 20) -> list[Reference]:
    """Learn the references from all documents (``doc_id``, ``text``, ``lang``) whose ids ``good`` holds.

    Each different word is counted once per language, and its characters are
    classified once for all its uses.  Every language with a word gets a
    reference.  What reaches the driver is one short histogram per language.
    """
    labelled = documents.where("text is not null and lang is not null")
    # The list of good ids grows with the documents, so the texts go to the ids by a merge join at every size.
    ids = good.select("doc_id").hint("merge")
    # An outer explode, since a plain one would split each text a second time to see whether it has words.
    used = materialize(labelled.select("doc_id", "lang", "text").join(ids, "doc_id", "left_semi")
                       .select("lang", F.explode_outer(split_words(F.col("text"))).alias("word"))
                       .where("word is not null").groupBy("lang", "word").count(), "words-of-good-text")
    lengths = {r["lang"]: r["chars"] for r in labelled.select("doc_id", "lang", F.length("text").alias("chars")).join(
        ids, "doc_id", "left_semi").groupBy("lang").agg(F.sum("chars").alias("chars")).collect()}
    names = [*CHAR_CLASSES, "rest"]
    classes = used.select("lang", "count", F.length("word").alias("chars"), class_counts(F.col("word")).alias("classes")).groupBy(
        "lang").agg(F.sum("count").alias("total"), F.sum(F.col("chars") * F.col("count")).alias("in_words"),
                    *[F.sum(F.get("classes", F.lit(i)) * F.col("count")).alias(name) for i, name in enumerate(names)]).collect()
    common = (used.withColumn("nth", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word")))
              .where(F.col("nth") <= n_words).orderBy("lang", "nth").collect())
    found = []
    for row in sorted(classes, key=lambda r: r["lang"]):
        lang, chars = row["lang"], lengths[row["lang"]]
        counts = row.asDict() | {"space": chars - row["in_words"]}
        found.append(Reference(lang, tuple(counts[name] / chars for name in names),
                               tuple((r["word"], r["count"] / row["total"]) for r in common if r["lang"] == lang),
                               chars, row["total"]))
    return found


def measure_quality(documents: DataFrame, references: list[Reference], *, max_class_distance: float = 0.2,
                    max_word_distance: float = 0.3, min_words: int = 50, min_chars: int = 200,
                    min_judged_words: int = 100, max_repeat_percent: int = 50) -> DataFrame:
    """Add the measures and the verdict to every row of ``documents``.

    New columns: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``nearest_lang``, ``class_distance``,
    ``word_distance`` and ``kept``; columns of those names in the input are
    replaced.  NULL text counts as empty: zero counts, no distances, not kept.
    Repeated rows are judged alike, an empty table gives an empty result, and
    without references only the base rules apply.  They alone also decide on
    rows whose ``lang`` is NULL or has no reference; without such a column all
    texts are taken to be in the references' languages.
    """
    def against(ref: Reference, row: Column) -> Column:
        """The distances to one reference; ``worst`` is the larger one relative to its limit."""
        shares = [share for _, share in ref.words]
        used = F.array(*[times_used(row["hits"], word) for word, _ in ref.words])
        with_rest = let(used, lambda n: F.concat(n, F.array(
            row["n"] - F.aggregate(n, F.lit(0), lambda a, b: a + b))))
        found = F.struct(
            F.when(row["chars"] >= min_chars, js_distance(
                F.slice(row["classes"], 1, len(ref.classes)), row["chars"], list(ref.classes))).alias("char"),
            F.when(row["n"] >= min_judged_words, js_distance(
                with_rest, row["n"], [*shares, max(0.0, 1 - sum(shares))])).alias("word"))
        word_limit = widened(max_word_distance, len(shares) + 1, ref.n_words)
        class_limit = widened(max_class_distance, len(ref.classes), ref.n_chars)
        return let(found, lambda d: F.struct(
            F.greatest(F.coalesce(d["word"], F.lit(0.0)) / word_limit,
                       F.coalesce(d["char"], F.lit(0.0)) / class_limit).alias("worst"),
            F.lit(ref.lang).alias("lang"), d["char"].alias("char"), d["word"].alias("word")))

    def distances(row: Column) -> Column:
        return F.array_min(F.array(*[against(ref, row) for ref in references]))

    text = F.coalesce(F.col("text"), F.lit(""))
    vocabulary = sorted({word for ref in references for word, _ in ref.words})
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
             "nearest_lang", "class_distance", "word_distance", "kept"]
    own = [c for c in documents.columns if c.lower() not in added]
    histograms, nearest = unused_names(documents.columns, "histograms", "nearest")
    measured = let(split_words(text), lambda words: let(class_counts(text), lambda classes: F.struct(
        F.size(words).cast("long").alias("n_words"),
        (F.length(text) - F.get(classes, F.lit(list(CHAR_CLASSES).index("space")))).cast("long").alias("word_chars"),
        F.get(classes, F.lit(len(CHAR_CLASSES) + 1)).cast("long").alias("n_symbols"),
        repeated_lines(text).alias("n_dup_lines"),
        repeated_window_words(words).alias("n_repeat_words"),
        F.struct(F.size(words).alias("n"), F.length(text).alias("chars"), classes.alias("classes"),
                 joined(F.filter(words, lambda w: w.isin(vocabulary))).alias("hits"))
        .alias(histograms))))
    # The generator keeps the optimizer from evaluating the measures once per use.
    rows = documents.select(*own, F.inline(F.array(measured)))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed)
    if not references:
        return rows.select(*own, *added[:6], F.lit(None).cast("string").alias("nearest_lang"),
                           F.lit(None).cast("double").alias("class_distance"),
                           F.lit(None).cast("double").alias("word_distance"), (~failed).alias("kept"))
    covered = F.coalesce(F.col("lang").isin([ref.lang for ref in references]), F.lit(False)) if "lang" in own else F.lit(True)
    found = F.when(F.col("n_words") >= min_words, let(F.col(histograms), distances))
    rows = rows.select(*own, *added[:6], F.explode(F.array(found)).alias(nearest))
    return rows.select(
        *own, *added[:6], F.col(nearest)["lang"].alias("nearest_lang"),
        F.col(nearest)["char"].alias("class_distance"), F.col(nearest)["word"].alias("word_distance"),
        (~F.col("base_failed") & (~covered | F.coalesce(F.col(nearest)["worst"] <= 1, F.lit(False)))).alias("kept"))
