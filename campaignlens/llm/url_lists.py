"""URL filters that judge each capture by the lists as they stood when it was fetched.

A block list is a log of dated additions and removals.  Each addition becomes
a validity interval that lasts until the entry's next change, and an as-of join
finds the intervals that hold on the day of a capture.  Captures that share a
site folder and a day share the answer for domains and folders, so each such
pair is judged once and a host with a large share of all captures costs no more
than any other.  Entries for single pages are looked up by the whole path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campaignlens.llm.text import let, unused_names
from campaignlens.session import materialize

URL_PARTS = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]+)(?::\d*)?(/[^?#]*)?"


def site_page(url: Column) -> Column:
    """Lower-case host and whole path of a URL, such as ``news.example.org/a/b/c``; NULL without a host."""
    host = F.regexp_replace(F.lower(F.regexp_extract(url, URL_PARTS, 1)), r"\.$", "")
    path = F.regexp_extract(url, URL_PARTS, 2)
    return F.when(host != "", F.concat(host, F.when(path == "", "/").otherwise(path)))


def site_folder(url: Column) -> Column:
    """Lower-case host and folder of a URL, such as ``news.example.org/a/b/``; NULL without a host."""
    return F.regexp_replace(site_page(url), r"[^/]*$", "")


def covering_patterns(site: Column) -> Column:
    """Every pattern that covers a site folder: its host and parent domains, and each folder above it."""
    host = F.substring_index(site, "/", 1)
    labels, folders = F.split(host, r"\."), F.split(site, "/")
    domains = let(labels, lambda x: F.transform(
        F.sequence(F.lit(1), F.size(x)), lambda i: F.concat(F.array_join(F.slice(x, i, F.size(x)), "."), F.lit("/"))))
    paths = let(folders, lambda x: F.transform(
        F.sequence(F.lit(1), F.size(x) - 1), lambda n: F.concat(F.array_join(F.slice(x, 1, n), "/"), F.lit("/"))))
    return F.array_union(domains, paths)


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn list changes (``list``, ``pattern``, ``changed_on`` date, ``listed`` boolean) into intervals.

    Result: ``list``, ``pattern``, ``valid_from`` (included), ``valid_to``
    (excluded, NULL while the entry stands).  Changes of one day collapse to
    one, where an addition beats a removal; rows with a NULL are ignored.
    """
    changes = (entries.select("list", site_page(F.col("pattern")).alias("pattern"), "changed_on", "listed")
               .dropna().groupBy("list", "pattern", "changed_on").agg(F.bool_or("listed").alias("listed")))
    order = Window.partitionBy("list", "pattern").orderBy("changed_on")
    return (changes.withColumn("valid_to", F.lead("changed_on").over(order)).where("listed")
            .select("list", "pattern", F.col("changed_on").alias("valid_from"), "valid_to"))


def apply_url_lists(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``blocked`` and ``blocked_by`` (sorted list names) to captures with ``url`` and ``fetched_on``.

    A domain pattern covers its subdomains, a folder pattern (with a slash at
    its end) all that lies below it, and any other pattern with a path only the
    page of that path, whatever its query.  Captures without a host or a fetch day are not blocked.  Every
    input row comes back once, repeated ones too; input columns of the two
    names are replaced, and empty lists block nothing.
    """
    kept = [c for c in captures.columns if c.lower() not in ("blocked", "blocked_by")]
    site, page, day, found, alone = unused_names(captures.columns, "site", "page", "day", "found", "alone")
    keyed = captures.select(*kept, site_folder(F.col("url")).alias(site), site_page(F.col("url")).alias(page),
                            F.col("fetched_on").cast("date").alias(day))
    intervals = materialize(validity_intervals(entries), "list-intervals")
    holds = "day >= valid_from and (valid_to is null or day < valid_to)"
    places = keyed.select(F.col(site).alias("site"), F.col(day).alias("day")).dropna().distinct()
    candidates = places.select("site", "day", F.explode(covering_patterns(F.col("site"))).alias("pattern"))
    active = candidates.join(intervals, "pattern").where(holds)
    judged = materialize(active.groupBy("site", "day").agg(
        F.array_sort(F.collect_set("list")).alias("found")), "listed-sites").toDF(site, day, found)
    pages = keyed.select(F.col(page).alias("pattern"), F.col(day).alias("day")).where("pattern not like '%/'").dropna()
    single = materialize(pages.distinct().join(intervals, "pattern").where(holds).groupBy("pattern", "day").agg(
        F.collect_set("list").alias("alone")), "listed-pages").toDF(page, day, alone)
    none = F.array().cast("array<string>")
    names = F.array_sort(F.array_union(F.coalesce(F.col(found), none), F.coalesce(F.col(alone), none)))
    return keyed.join(judged, [site, day], "left").join(single, [page, day], "left").select(
        *kept, (F.size(names) > 0).alias("blocked"), names.alias("blocked_by"))
