"""Allow and block rules for URLs, found by a sorted range join.

A rule names a host and the beginning of a path.  It fits its host and all
subdomains when the URL's path starts with the rule's.  Hosts are turned
around (``www.example.net`` becomes ``net.example.www``) and followed by the
path, so a rule covers an interval of such keys, and rules on the same host
lie inside one another or apart.  A URL is looked up once for each of its
parent domains that a rule could name.

The join is one sweep over rules and URLs in key order.  Where a rule's
interval opens, the rule is the innermost active one; where it closes, the
rule around it is active again.  So a URL takes the rule of the last such
event before it.  The sorted rows are cut into ranges of about equal size,
and each range starts with the rule that was active where it was cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaylens.operators.storing import stored


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
                      F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _key(labels: Column, path: Column) -> Column:
    """Order-preserving bytes of a host's labels, last label first, and a path."""
    return F.concat(F.encode(F.array_join(F.reverse(labels), "."), "UTF-8"), F.unhex(F.lit("00")),
                    F.encode(path, "UTF-8"))


def _events(rules: DataFrame) -> DataFrame:
    """(key, active): where the innermost active rule changes, and to which.

    A closing key is the rule's key and a byte that UTF-8 never uses, so it
    lies behind every key that begins with the rule's.
    """
    keyed = rules.withColumn("key", _key(F.split("host", r"\."), F.col("path")))
    # the rule around another names the same host and a shorter beginning of its path
    shorter = keyed.where("path != ''").select("key", "host", F.posexplode(F.expr(
        "transform(sequence(0, char_length(path) - 1), n -> left(path, n))")).alias("n", "path"))
    around = (shorter.join(keyed.select("host", "path", "rule"), ["host", "path"])
              .groupBy("key").agg(F.max_by("rule", "n").alias("active")))
    closing = keyed.select("key").join(around, "key", "left")
    return keyed.select("key", F.col("rule").alias("active")).unionByName(
        closing.select(F.concat("key", F.unhex(F.lit("FF"))).alias("key"), "active"))


def judge_urls(urls: DataFrame, rules: DataFrame, url_col: str = "url",
               otherwise: str = "allow") -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``; the longest fitting
    rule (host and path together, then the longer host) decides.  Of rules
    that name the same host and path, the alphabetically first verdict holds.
    A URL that no rule fits has a null ``rule`` and the verdict
    ``otherwise``; a null URL, or one without ``://``, has an empty host and
    path.  Rules without a host or path are left out.  Columns of ``urls``
    that bear one of the four names are replaced.  Repeated URLs are judged
    once and each gets its row.
    """
    named = (rules.where(F.col("host").isNotNull() & F.col("path").isNotNull())
             .groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
             .withColumn("rule", F.struct(F.concat("host", "path").alias("rule"), "verdict", "host")))
    deepest = named.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 0
    parts = urls.drop("host", "path", "rule", "verdict").withColumns(
        {"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))})
    labels = F.split("host", r"\.")
    lookups = (parts.select("host", "path").distinct()
               .withColumn("labels", labels)
               .select("host", "path", F.explode(F.expr(
                   f"transform(sequence(1, least(size(labels), {max(deepest, 1)})),"
                   " n -> slice(labels, -n, n))")).alias("domain"))
               .select(_key(F.col("domain"), F.col("path")).alias("key"), "host", "path"))
    # events have no host and come before the URLs on the same key
    everything = lookups.unionByName(_events(named), allowMissingColumns=True)
    order = ["key", "host", "path"]
    ranges = everything.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ordered = stored(everything.repartitionByRange(int(ranges), *order)
                     .withColumn("range", F.spark_partition_id()), "url-sweep")
    # one row per range: the rule active at its end, if an event lies in it
    last = (ordered.where("host is null").groupBy("range")
            .agg(F.max_by(F.struct("active"), "key").alias("last")))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (ordered.select("range").distinct().join(last, "range", "left")
               .select("range", F.last("last", ignorenulls=True).over(earlier).alias("carried")))
    so_far = (Window.partitionBy("range").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    event = F.when(F.col("host").isNull(), F.struct("active"))
    found = (ordered.withColumn("seen", F.last(event, ignorenulls=True).over(so_far))
             .where("host is not null").join(carried, "range")
             .select("host", "path", F.coalesce("seen", "carried")["active"].alias("found"))
             .where("found is not null")
             .groupBy("host", "path")
             .agg(F.max(F.struct(F.octet_length("found.rule"), F.octet_length("found.host"), "found"))
                  ["found"].alias("found")))
    judged = parts.join(stored(found, "url-rules"), ["host", "path"], "left")
    return judged.select(*[F.col(c) for c in parts.columns], F.col("found.rule").alias("rule"),
                         F.coalesce("found.verdict", F.lit(otherwise)).alias("verdict"))
