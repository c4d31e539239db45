"""URL allow/block filtering, implemented as a sort-merge range join with built-in Spark functions.

With its labels reversed, a host is a prefix of all its subdomains, and keys that share a prefix
form a contiguous interval in sort order. These intervals are either nested or disjoint. Rules and
URLs are sorted together, and a sweep-line pass tracks the stack of open intervals. The first pass
matches hosts and the second matches paths, so stack depth is bounded by key length regardless of
how many rules a host has.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillrank.llm.tables import checkpoint
from tillrank.operators.skew import lookup_join
from tillrank.session import get_parallelism

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
MAX_RANGES = 256
SLICES_PER_SLOT = 64


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def reverse_host_key(host: Column) -> Column:
    """Reverse a host's labels, e.g. ``www.example.com`` becomes ``com.example.www.``."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _path_key(host: Column | str, path: Column | str) -> Column:
    return F.concat(host, F.lit("/"), path).alias("key")


def _find_range_index(
    key: Column, boundaries: list[str], base_index: int = 0
) -> Column:
    """Build a binary search expression that counts the sorted boundaries <= ``key``."""
    if not boundaries:
        return F.lit(base_index)
    mid = len(boundaries) // 2
    left = _find_range_index(key, boundaries[:mid], base_index)
    right = _find_range_index(key, boundaries[mid + 1 :], base_index + mid + 1)
    return F.when(key < boundaries[mid], left).otherwise(right)


def _build_interval_stacks(intervals: DataFrame) -> DataFrame:
    """Collect each key's enclosing intervals, including its own, outermost first."""
    key_length = F.length("key")
    distinct_lengths = intervals.agg(F.collect_set(key_length)).first()[0]
    prefix_lengths = F.filter(
        F.lit(distinct_lengths).cast("array<int>"), lambda n: n <= key_length
    )
    prefixes = intervals.select(
        F.col("key").alias("inner"),
        F.explode(F.transform(prefix_lengths, lambda n: F.left("key", n))).alias("key"),
    )
    return (
        lookup_join(prefixes, intervals, "key", "inner")
        .groupBy("inner")
        .agg(F.sort_array(F.collect_list(F.struct(*intervals.columns))).alias("stack"))
        .withColumnRenamed("inner", "key")
    )


def join_prefix_intervals(
    points: DataFrame, intervals: DataFrame, range_size: int
) -> DataFrame:
    """Join each ``point`` to the ``stack`` of intervals whose key is a prefix of its ``key``.

    ``intervals`` must have a unique ``key`` as its first column. Rows are range-partitioned into
    about ``range_size`` intervals each. Boundaries fall on interval keys, so each range starts
    with its own stack. Skewed ranges, such as that of a hot host, are salted into several slices.
    """
    points = checkpoint(points)
    stacks = checkpoint(_build_interval_stacks(checkpoint(intervals)))
    num_boundaries = min(stacks.count() // range_size, MAX_RANGES - 1)
    sampled_rows = (
        stacks.select("key")
        .orderBy(F.xxhash64("key"), "key")
        .limit(num_boundaries)
        .collect()
    )
    range_index = _find_range_index(
        F.col("key"), sorted(row.key for row in sampled_rows)
    ).alias("range")
    point_counts = dict(points.select(range_index).groupBy("range").count().collect())
    slice_size = 1 + sum(point_counts.values()) // (
        SLICES_PER_SLOT * get_parallelism(points)
    )
    num_slices = F.lit(
        [1 + point_counts.get(n, 0) // slice_size for n in range(num_boundaries + 1)]
    )[F.col("range")]

    replicated_stacks = stacks.select("*", range_index).withColumn(
        "slice", F.explode(F.sequence(F.lit(1), num_slices))
    )
    salted_points = points.select("*", range_index).withColumn(
        "slice", 1 + F.pmod(F.hash("point"), num_slices)
    )
    window = Window.partitionBy("range", "slice").orderBy(
        "key", F.col("stack").isNull()
    )
    latest_stack = F.last("stack", True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    matching_intervals = F.filter(
        "stack", lambda interval: F.startswith("key", interval["key"])
    )
    return (
        salted_points.unionByName(replicated_stacks, allowMissingColumns=True)
        .withColumn("stack", latest_stack)
        .filter(F.col("point").isNotNull())
        .select("point", matching_intervals.alias("stack"))
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    *,
    range_size: int = 10_000,
) -> DataFrame:
    """Return the ``page_id``, ``host``, ``path``, matched ``rule`` and ``verdict`` for each page.

    ``pages`` has ``page_id`` and ``url``. The host runs from the first ``://`` to ``/``, ``?`` or
    ``#``, with A-Z lowercased, and the path runs from there to ``?`` or ``#``. ``rules`` has
    ``host``, ``path`` and ``verdict`` and may be of any size. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest rule takes precedence, with
    ties broken by the longer host. If no rule matches, the verdict is ``default``.

    A URL that is null or lacks ``://`` has an empty host and path. Rows are deduplicated by ID,
    host and path, with null IDs treated as equal. A rule with a null path matches all paths, and
    one with a null host or verdict is ignored. If duplicate rules conflict, ``block`` overrides
    ``allow``. Empty ``pages`` input returns an empty DataFrame.
    """
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    rules = (
        rules.select(host.alias("host"), path.alias("path"), "verdict")
        .dropna()
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
    )
    host_intervals = rules.select(
        reverse_host_key(F.col("host")).alias("key")
    ).distinct()
    rule_name = F.concat("host", "path").alias("name")
    decision = F.struct(
        F.length(rule_name), F.length("host"), rule_name, "verdict"
    ).alias("decision")
    path_intervals = rules.select(
        _path_key(reverse_host_key(F.col("host")), "path"), decision
    )

    url = F.coalesce("url", F.lit(""))
    host = _ascii_lower(F.regexp_extract(url, HOST_AND_PATH_PATTERN, 1)).alias("host")
    point = F.struct(
        "page_id", host, F.regexp_extract(url, HOST_AND_PATH_PATTERN, 2).alias("path")
    )
    host_points = pages.select(point.alias("point")).withColumn(
        "key", reverse_host_key(F.col("point.host"))
    )
    path_points = (
        join_prefix_intervals(host_points, host_intervals, range_size)
        .select("point", F.explode_outer("stack.key").alias("ruled"))
        .select("point", _path_key("ruled", "point.path"))
    )
    return (
        join_prefix_intervals(path_points, path_intervals, range_size)
        .groupBy("point")
        .agg(F.max(F.array_max("stack.decision")).alias("decision"))
        .select(
            "point.*",
            F.col("decision.name").alias("rule"),
            F.coalesce("decision.verdict", F.lit(default)).alias("verdict"),
        )
    )
