"""Allow and block rules for addresses, by a sort-merge join over key ranges.

A rule names a host and the beginning of a path; it holds for that host, all its
subdomains and every path that begins so.  The longest rule wins.

A host's canonical key is its labels in reverse, each followed by a dot, so that all its
subdomains are one range of keys; all paths with one beginning are a range as well.  Two such
ranges are nested or apart.  A sweep goes through range starts, range ends and asked
keys in order and keeps the stack of open ranges: a start adds one, an end takes one away, and
what lies at a given height of the stack is the last range that was opened there.

Addresses are swept twice, each once whatever the number of rows that share it: by host, which
finds the hosts with rules that it belongs to, then by path among the rules of each of these.
(One sweep would not do: below a host, the addresses with one beginning of the path are no range.)
Many addresses are dealt over several sweeps that all see the rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapflow.llm.words import named, unused_name
from tapflow.session import stored_df

#: Addresses in one sweep, about; as many as there are rules, if these are more.
SWEEP_ROWS = 1_000

_START, _ASKED, _END = 0, 1, 2

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``; A-Z in lower case."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """``a.example.net`` as ``net.example.a.``, which begins with the key of every domain above it."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _known_rules(rules: DataFrame) -> DataFrame:
    """Each different rule once, with its host's key."""
    host = F.translate(F.coalesce("host", F.lit("")), _UPPER, _LOWER)
    return (
        rules.filter(F.col("verdict").isNotNull())
        .groupBy(host.alias("host"), F.coalesce("path", F.lit("")).alias("path"))
        .agg(F.min("verdict").alias("verdict"))
        .select(
            host_key(F.col("host")).alias("host_key"),
            "path",
            F.struct(F.length(F.concat("host", "path")).alias("length"), F.concat("host", "path").alias("rule"), "verdict").alias("entry"),
        )
    )


def _sweep(ranges: DataFrame, asked: DataFrame, sweeps: int, innermost: bool) -> DataFrame:
    """``host``, ``path`` and ``entry`` for the ranges that hold an asked key: all of them, or the innermost.

    ``ranges`` has ``area``, ``prefix`` and ``entry``, ``asked`` has ``area``, ``prefix``,
    ``host`` and ``path``.  Keys meet ranges of their own area only.
    """
    key = F.col("prefix").cast("binary")
    both_ends = F.array(
        F.struct(F.lit(_START).alias("kind"), key.alias("key")),
        F.struct(F.lit(_END).alias("kind"), F.concat(key, F.unhex(F.lit("FF"))).alias("key")),  # no text holds this byte
    )
    edges = (
        ranges.select("area", "entry", F.explode(both_ends).alias("edge"))
        .select("area", "edge.*", "entry")
        .withColumn("sweep", F.explode(F.sequence(F.lit(0), F.lit(sweeps - 1))))
    )
    keys = asked.select(
        "area",
        F.lit(_ASKED).alias("kind"),
        key.alias("key"),
        F.pmod(F.xxhash64("host", "path"), F.lit(sweeps)).cast("int").alias("sweep"),
        "host",
        "path",
    )
    in_order = Window.partitionBy("area", "sweep").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    change = F.when(F.col("kind") == _START, 1).when(F.col("kind") == _END, -1).otherwise(0)
    every_level = (F.col("kind") == _ASKED) & F.lit(not innermost)
    at_level = Window.partitionBy("area", "sweep", "level").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, 0)
    return (
        edges.unionByName(keys, allowMissingColumns=True)
        .withColumn("height", F.sum(change).over(in_order))
        .filter((F.col("kind") != _END) & (F.col("height") > 0))
        .withColumn("level", F.explode(F.sequence(F.when(every_level, F.lit(1).cast("long")).otherwise(F.col("height")), "height")))
        .withColumn("entry", F.last("entry", ignorenulls=True).over(at_level))
        .filter(F.col("kind") == _ASKED)
        .select("host", "path", "entry")
    )


def judge_urls(
    pages: DataFrame, rules: DataFrame, url: str = "url", into: str = "judged", default: str = "allow"
) -> DataFrame:
    """``pages`` with one more column ``into``: ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``.  A rule's null host or path
    is empty; a rule without a verdict is ignored; of equal rules the first verdict in
    alphabetical order holds.  An address that no rule covers, also a null one or one without
    ``://``, has a null ``rule`` and the verdict ``default``.  Repeated rows each get the
    same.  The name ``into`` must be free.
    """
    host, path, of_host, of_path, won = (
        unused_name([*pages.columns, into], f"url_{n}") for n in ("host", "path", "of_host", "of_path", "won")
    )
    rows = pages.withColumns({host: url_host(F.col(url)), path: url_path(F.col(url))})
    # Stored, as they are counted and then swept.
    addresses = stored_df(rows.select(F.col(host).alias("host"), F.col(path).alias("path")).distinct(), "addresses")
    known = _known_rules(rules)
    sweeps = -(-addresses.count() // max(SWEEP_ROWS, known.count())) or 1
    first_label = F.substring_index("prefix", ".", 1)
    by_host = _sweep(
        known.select(F.col("host_key").alias("prefix"), F.col("host_key").alias("entry")).distinct().withColumn("area", first_label),
        addresses.withColumn("prefix", host_key(F.col("host"))).withColumn("area", first_label),
        sweeps,
        innermost=False,
    )
    by_path = _sweep(
        known.select(F.col("host_key").alias("area"), F.col("path").alias("prefix"), "entry"),
        by_host.select(F.col("entry").alias("area"), F.col("path").alias("prefix"), "host", "path"),
        sweeps,
        innermost=True,
    )
    decided = by_path.groupBy("host", "path").agg(F.max("entry").alias("won"))
    # Stored, so that Spark can split the join for an address that very many rows share.
    ruled = stored_df(decided.toDF(of_host, of_path, won), "ruled_addresses")
    return (
        rows.join(ruled, (F.col(host) == F.col(of_host)) & (F.col(path) == F.col(of_path)), "left")
        .withColumn(
            into,
            F.struct(
                F.col(host).alias("host"),
                F.col(path).alias("path"),
                F.col(won)["rule"].alias("rule"),
                F.coalesce(F.col(won)["verdict"], F.lit(default)).alias("verdict"),
            ),
        )
        .select(*named(pages.columns), into)
    )
