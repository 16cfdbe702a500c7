"""Allow and block rules for URLs, matched by one sorted sweep.

A host is written from its last label to its first, ``com.example.www.``, so a host
and all its subdomains form one interval of keys.  Intervals of nested hosts lie
inside each other: sorted together with the URLs, the rules in force at any point
are a stack, which changes only where an interval opens or closes.  A URL takes the
longest rule of the stack whose path it starts with.  Only DataFrame functions are
used, and no range of the sorted keys depends on another but for its first stack.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import stored
from tillroll.sources.tables import read_table

#: Rules in force: host, path, verdict.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
#: The verdict where no rule fits.
OTHERWISE = "allow"

STACK = "array<struct<length: int, path: string, rule: string, verdict: string>>"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def host_key(labels: Column) -> Column:
    """The sort key of reversed host labels, as bytes."""
    return F.encode(F.concat(F.array_join(labels, "."), F.lit(".")), "UTF-8")


def rule_events(rules: DataFrame) -> DataFrame:
    """Where the stack of active rules changes: (key, stack), two rows per rule host.

    Rows: at a host's first key its own rules and those of all parent hosts, longest
    first; after its last key the stack of the next parent that has rules.
    """
    labels = F.reverse(F.split("host", r"\."))
    entry = F.struct(
        (F.length("host") + F.length("path")).alias("length"),
        "path",
        F.concat("host", "path").alias("rule"),
        "verdict",
    )
    own = rules.groupBy(labels.alias("labels")).agg(F.collect_set(entry).alias("own"))
    depth = F.explode(F.sequence(F.lit(1), F.size("labels"))).alias("depth")
    parents = own.select("labels", depth).withColumn("parent", F.slice("labels", F.lit(1), F.col("depth")))
    found = parents.join(own.select(F.col("labels").alias("parent"), "own"), "parent")
    longest_first = F.sort_array(F.flatten(F.collect_list("own")), asc=False)
    above = F.flatten(F.collect_list(F.when(F.col("depth") < F.size("labels"), F.col("own"))))
    stacks = found.groupBy("labels").agg(longest_first.alias("open"), F.sort_array(above, asc=False).alias("shut"))
    key = host_key(F.col("labels"))
    return stacks.select(
        F.explode(
            F.array(
                F.struct(key.alias("key"), F.col("open").cast(STACK).alias("stack")),
                F.struct(F.concat(key, F.lit(b"\xff")).alias("key"), F.col("shut").cast(STACK).alias("stack")),
            )
        ).alias("e")
    ).select("e.*")


def match_urls(pages: DataFrame, rules: DataFrame, otherwise: str = OTHERWISE) -> DataFrame:
    """page_id, host, path, the longest fitting rule (null if none) and its verdict.

    A null URL has an empty host and path and fits no rule.  Repeated rows are judged
    each; a rule given twice counts once; other columns are ignored; without rules
    every URL gets the verdict ``otherwise``.
    """
    host, path = url_parts(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path")).select(
        "*", host_key(F.reverse(F.split("host", r"\."))).alias("key"), F.lit(None).cast(STACK).alias("stack")
    )
    events = rule_events(rules).select(
        F.lit(None).cast("bigint").alias("page_id"),
        F.lit(None).cast("string").alias("host"),
        F.lit(None).cast("string").alias("path"),
        "key",
        "stack",
    )
    # Rules sort before URLs of the same key; URLs of one host may fill many ranges.
    order = [F.col("key"), F.col("host").isNotNull(), F.col("page_id")]
    swept = stored(
        urls.unionByName(events).repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "url-sweep"
    )
    last = swept.groupBy("range").agg(F.max_by("stack", F.when(F.col("stack").isNotNull(), F.col("key"))).alias("last"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    inherited = last.select("range", F.last("last", ignorenulls=True).over(earlier).alias("inherited"))
    so_far = Window.partitionBy("range").orderBy("key", F.col("host").isNotNull())
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    active = F.coalesce(F.last("stack", ignorenulls=True).over(so_far), "inherited")
    judged = swept.join(inherited, "range").withColumn("active", active).filter(F.col("host").isNotNull())
    best = F.get(F.filter("active", lambda r: F.startswith(F.col("path"), r["path"])), F.lit(0))
    return judged.withColumn("best", best).select(
        "page_id",
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of ``RULES`` on the URL of every page."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return match_urls(read_table(spark, data_dir, "pages"), rules)
