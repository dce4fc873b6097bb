"""Allow and block rules for URLs, matched by a sorted sweep over key intervals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenurelens.llm.tables import free_name
from tenurelens.session import checkpointed

#: Ends the host in a key; hosts can't hold it.
END = "#"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_key(labels: Column, path: Column) -> Column:
    """Host labels from the top-level domain down, ``END``, then the path: rules become prefixes of such keys."""
    return F.concat(F.array_join(F.reverse(labels), "."), F.lit(END), path)


def nested_rules(rules: DataFrame) -> DataFrame:
    """One row per rule key with its stack: the rule and all rules around it, innermost first.

    A rule encloses another if its key is a prefix of the other's.
    """
    own = (
        rules.where("host is not null and path is not null and verdict is not null")
        .select(
            F.translate("host", UPPER, LOWER).alias("host"), "path", "verdict"
        )
        .select(
            canonical_key(F.split("host", r"\."), F.col("path")).alias("key"),
            F.concat("host", "path").alias("rule"),
            "verdict",
        )
        .groupBy("key")
        .agg(F.max(F.struct("verdict", "rule")).alias("top"))
    )
    around = own.select(F.col("key").alias("prefix"), F.struct(F.length("key").alias("size"), "key", "top").alias("outer"))
    return (
        own.select("key", F.explode(F.sequence(F.lit(1), F.length("key"))).alias("n"))
        .select("key", F.expr("substring(key, 1, n)").alias("prefix"))
        .join(around, "prefix")
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("outer"), asc=False).alias("stack"))
    )


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add host, path, the rule that decides a page's url, and the verdict.

    ``rules`` has host, path and verdict (``allow`` or ``block``). A rule fits
    its host and all subdomains if the url's path starts with the rule's; the
    longest fitting rule decides, and ``block`` wins between equal ones. Where
    none fits, ``rule`` is null and the verdict is ``default``.

    Each distinct url is placed once per host suffix in the order of
    canonical keys, together with the rules. A rule's matches are then an
    interval after it. The order is cut into ranges; each is swept on its
    own, starting from the rules still open at its left edge, so neither a
    popular host nor a popular path gathers in one task.

    Null urls and those without ``://`` have empty host and path. Repeated
    rows are all kept. Columns of ``pages`` stay; a new column whose name is
    taken gets a trailing underscore.
    """
    stacks = checkpointed(nested_rules(rules))
    depth = stacks.agg(F.max(F.size(F.split(F.element_at(F.split("key", END, 2), 1), r"\.")))).first()[0] or 0
    urls = pages.select(F.col("url").alias("_url")).where("_url like '%://%'").distinct()
    labels = F.split(url_host(F.col("_url")), r"\.")
    probes = (
        urls.select("_url", labels.alias("labels"), url_path(F.col("_url")).alias("path"))
        .where(F.lit(depth) > 0)
        .select(
            "_url", "labels", "path",
            F.explode(F.sequence(F.lit(1), F.least(F.size("labels"), F.lit(max(depth, 1))))).alias("n"),
        )
        .select(canonical_key(F.expr("slice(labels, -n, n)"), F.col("path")).alias("key"), "_url")
    )
    events = probes.select("key", "_url", F.lit(None).cast(stacks.schema["stack"].dataType).alias("stack")).unionByName(
        stacks.withColumn("_url", F.lit(None).cast("string"))
    )
    # Nulls sort first, so a rule precedes the urls that equal its key.
    events = checkpointed(events.repartitionByRange("key", "_url").withColumn("range", F.spark_partition_id()))
    edges = events.where("stack is not null").groupBy("range").agg(F.max_by("stack", "key").alias("stack"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    edges = (
        events.select("range").distinct().join(edges, "range", "left")
        .select("range", F.last("stack", ignorenulls=True).over(before).alias("open"))
    )
    sweep = Window.partitionBy("range").orderBy("key", "_url").rowsBetween(Window.unboundedPreceding, 0)
    judged = (
        events.withColumn("stack", F.last("stack", ignorenulls=True).over(sweep))
        .where("_url is not null")
        .join(F.broadcast(edges), "range")  # one row per partition
        .withColumn("stack", F.coalesce("stack", "open"))
        .withColumn("best", F.expr("get(filter(stack, r -> startswith(key, r.key)), 0)"))
        .groupBy("_url")
        .agg(F.max("best").alias("_best"))
    )
    host, path, rule, verdict = (free_name(pages, c) for c in ("host", "path", "rule", "verdict"))
    return pages.join(judged, pages["url"] == judged["_url"], "left").select(
        *[pages[f"`{c}`"] for c in pages.columns],
        url_host(pages["url"]).alias(host),
        url_path(pages["url"]).alias(path),
        F.col("_best.top.rule").alias(rule),
        F.coalesce("_best.top.verdict", F.lit(default)).alias(verdict),
    )
