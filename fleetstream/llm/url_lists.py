"""Filtering captured pages by URL lists as they stood when each page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from fleetstream.llm.common import broadcast_if_small, materialise


def host(url: Column) -> Column:
    """Host name of a URL in lower case, without user, port and trailing dot; null if there is none."""
    found = F.regexp_extract(F.lower(F.trim(url)), r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+?)\.?(?:[:/?#]|$)", 1)
    return F.when(found != "", found)


def domains(name: Column) -> Column:
    """A host name and all domains above it: a.b.c, b.c, c."""
    labels = F.split(name, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.concat_ws(".", F.slice(labels, k, F.size(labels))))


def validity(entries: DataFrame) -> DataFrame:
    """Intervals in which list entries hold: ``domain, list, valid_from, valid_to``.

    ``entries`` has dated lines ``domain, list, listed, at``: from ``at`` on the domain
    is on the list (``listed`` true) or no longer. Each line holds until the next one
    for the same domain and list; of lines with the same time a removal wins. The
    last interval is open (null end). Lines that miss a value are ignored.
    """
    lines = (entries.select(F.lower("domain").alias("domain"), "list", "listed", "at").dropna()
             .groupBy("domain", "list", "at").agg(F.min("listed").alias("listed")))
    following = Window.partitionBy("domain", "list").orderBy("at")
    return (lines.withColumn("valid_to", F.lead("at").over(following)).where("listed")
            .select("domain", "list", F.col("at").alias("valid_from"), "valid_to"))


def check_captures(captures: DataFrame, entries: DataFrame, id_col: str = "page_id", url_col: str = "url",
                   time_col: str = "fetched_at") -> DataFrame:
    """``page_id, url, fetched_at, blocked, lists, domain, valid_from`` for every capture.

    A capture is blocked if its host or a domain above it was on a list at the time
    it was fetched. ``lists`` names all such lists in order; ``domain`` and
    ``valid_from`` tell the most specific entry, the latest one among equals. Captures
    without a host or a time are on no list. Each capture is judged by its own URL and
    time, also where several have the same id or none.
    """
    periods = broadcast_if_small(materialise(validity(entries), "list-periods"))
    found = captures.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"),
                            F.col(time_col).alias("fetched_at"))
    hits = (found.select("page_id", "url", "fetched_at", F.explode(domains(host(F.col("url")))).alias("domain"))
            .join(periods, "domain")
            .where((F.col("fetched_at") >= F.col("valid_from"))
                   & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))))
            .groupBy(F.col("page_id").alias("_id"), F.col("url").alias("_url"), F.col("fetched_at").alias("_time"))
            .agg(F.array_sort(F.collect_set("list")).alias("lists"),
                 F.max(F.struct(F.length("domain").alias("length"), "valid_from", "domain")).alias("entry")))
    same = [F.col(ours).eqNullSafe(F.col(theirs)) for ours, theirs in (("page_id", "_id"), ("url", "_url"), ("fetched_at", "_time"))]
    return (found.join(hits, same, "left")
            .select("page_id", "url", "fetched_at", F.col("lists").isNotNull().alias("blocked"),
                    F.coalesce("lists", F.array().cast("array<string>")).alias("lists"),
                    F.col("entry.domain").alias("domain"), F.col("entry.valid_from").alias("valid_from")))
