"""Line dedup: drop lines that many documents share.

Normalised lines become 128-bit keys; a key found in enough different
documents marks boilerplate, and every document loses its lines with that key.
Only keys and line positions are shuffled, counts are combined before the
shuffle, and text moves once, when the positions to drop join the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlens.llm.text import SPACES, ascii_lower, let, row_key, unused_names
from campaignlens.session import materialize


def line_keys(text: Column) -> Column:
    """One key per line of ``text``: NULL for blank lines, equal for lines equal after normalising."""
    lines = F.split(ascii_lower(text), "\n")
    return F.transform(lines, lambda line: let(F.btrim(line, F.lit(SPACES)), lambda key: F.when(
        key != "", F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b")))))


def without_spared(lost: DataFrame) -> DataFrame:
    """Take the documents to leave whole out of ``lost`` (``doc``, ``content``, ``full``, ``at``, ``key``).

    Those are documents that would lose every line, and, among documents that
    would lose most of their lines, the first holder of each shared line.
    """
    grouped = materialize(lost.groupBy("doc", "content", "full").agg(
        F.collect_list("at").alias("drop"), F.collect_set("key").alias("gone")), "lost-lines")
    # Equal texts have the same content number, so copies are spared together.
    first = (grouped.where(2 * F.size("drop") > F.col("full")).select("content", F.explode("gone").alias("key"))
             .groupBy("key").agg(F.min("content").alias("content")).select("content").distinct())
    return (grouped.where(F.size("drop") < F.col("full")).join(first, "content", "left_anti")
            .select("doc", "drop"))


def drop_shared_lines(documents: DataFrame, min_documents: int = 10, spare_copies: bool = False) -> DataFrame:
    """Replace ``text`` by its lines that fewer than ``min_documents`` documents hold.

    Lines are split at line feeds and compared after stripping ASCII white
    space at both ends and lower-casing A-Z; blank lines always stay, in place.
    Two columns are added (and replace input columns of those names):
    ``n_lines`` before dropping and ``n_dropped``.

    Every row is a document of its own, so exact copies count too.  NULL text
    counts as empty: one blank line, kept as an empty text.  A text whose lines
    all go becomes empty.  An empty table gives an empty result.

    With ``spare_copies`` copies are left for a later step to thin out: equal
    texts count as one document, a document that would lose all its lines stays
    whole, and so does one of several documents that have most lines in common.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    added = ["n_lines", "n_dropped"]
    own = [c for c in documents.columns if c.lower() not in ("text", *added)]
    id_column = F.col("doc_id") if "doc_id" in documents.columns else F.lit(None)
    content = [F.xxhash64(text).alias("content")] if spare_copies else []
    keyed = materialize(documents.select(
        row_key(id_column, F.col("text")).alias("doc"), *content, line_keys(text).alias("keys")), "line-keys")
    counted = keyed.select("content", "keys").distinct() if spare_copies else keyed
    shared = (counted.select(F.explode(F.array_distinct("keys")).alias("key")).where("key is not null")
              .groupBy("key").count().where(F.col("count") >= min_documents).select("key"))
    about = ["content", F.size(F.filter("keys", lambda k: k.isNotNull())).alias("full")] if spare_copies else []
    lost = (keyed.distinct().select("doc", *about, F.posexplode("keys").alias("at", "key")).where("key is not null")
            .join(shared, "key", "left_semi"))
    dropped = without_spared(lost) if spare_copies else lost.groupBy("doc").agg(F.collect_list("at").alias("drop"))
    doc, drop = unused_names(documents.columns, "doc", "drop")
    joined = (documents.select(*own, text.alias("text"), row_key(id_column, F.col("text")).alias(doc))
              .join(dropped.toDF(doc, drop), doc, "left"))
    remaining = let(F.split("text", "\n"), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(drop)),
        lambda at: F.get(lines, at)), "\n"))
    kept = F.when(F.col(drop).isNull(), F.col("text")).otherwise(remaining)
    columns = {c: F.col(c) for c in own} | {
        "text": kept, "n_lines": F.size(F.split("text", "\n")).cast("long"),
        "n_dropped": F.coalesce(F.size(drop), F.lit(0)).cast("long")}
    order = [*(c for c in documents.columns if c in columns and c.lower() not in added), *added]
    return joined.select(*[columns[c].alias(c) for c in order])
