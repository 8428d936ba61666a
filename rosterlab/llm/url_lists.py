"""URL filters whose lists change over time.

List entries are dated: an entry is added or removed at some time. They become intervals in
which an entry is valid, and every capture is judged by the entries that were valid when it
was fetched, not by today's list.

An entry names a host, which covers its subdomains, and may name the beginning of a path:
``example.com`` or ``example.com/ads/``. The scheme, port, user name and case of the host
do not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOST = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
PATH = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*([^?#]*)"


def host_of(url: Column) -> Column:
    """The host in lower case without a closing dot; empty if there is none."""
    return F.rtrim(F.lower(F.regexp_extract(url, HOST, 1)), F.lit("."))


def parent_hosts(host: Column) -> Column:
    """The host and every domain above it."""
    labels = F.split(host, r"\.")
    return F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Intervals from dated ``entries`` (list_name, pattern, action, dated_at).

    ``action`` is ``add`` or ``remove``. An entry is valid from an addition up to, but not
    including, the next change of the same entry. Of changes at the same moment a removal
    counts last. Entries with a null pattern, action or time are left out.
    """
    host, path = F.substring_index("pattern", "/", 1), F.expr("substr(pattern, length(substring_index(pattern, '/', 1)) + 1)")
    changes = entries.filter("pattern is not null and dated_at is not null and action in ('add', 'remove')")
    order = Window.partitionBy("list_name", "pattern").orderBy("dated_at", "action")
    return (
        changes.select("list_name", "pattern", "action", "dated_at")
        .distinct()
        .withColumn("valid_to", F.lead("dated_at").over(order))
        .filter("action = 'add' and (valid_to is null or valid_to > dated_at)")
        .select("list_name", "pattern", F.lower(host).alias("entry_host"), path.alias("entry_path"),
                F.col("dated_at").alias("valid_from"), "valid_to")
    )


def judge_captures(captures: DataFrame, entries: DataFrame, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """Add to every capture the entries that covered it when it was fetched.

    ``listed_by`` is a sorted array of (list_name, pattern) and ``listed`` tells whether it
    has any. Captures without a URL or a time are listed by nothing. Existing columns of
    these two names are replaced, all others kept, and every row comes out once.
    """
    captures = captures.drop("listed", "listed_by")
    pages = (
        captures.select(F.col(url).alias("_url"), F.col(fetched_at).alias("_at"))
        .filter("_url is not null and _at is not null")
        .distinct()
        .select("*", F.explode(parent_hosts(host_of(F.col("_url")))).alias("entry_host"))
    )
    covering = (
        pages.join(validity_intervals(entries), "entry_host")
        .filter("_at >= valid_from and (valid_to is null or _at < valid_to)")
        .filter(F.startswith(F.regexp_extract("_url", PATH, 1), F.col("entry_path")))
        .groupBy("_url", "_at")
        .agg(F.sort_array(F.collect_set(F.struct("list_name", "pattern"))).alias("listed_by"))
    )
    joined = captures.join(covering, (captures[url] == covering["_url"]) & (captures[fetched_at] == covering["_at"]), "left")
    return joined.drop("_url", "_at").withColumn("listed", F.col("listed_by").isNotNull())
