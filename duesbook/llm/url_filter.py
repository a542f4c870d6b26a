"""Allow or block URLs by host and path rules, using a sort-merge range join.

Reversing the host labels turns the rule ``example.org/es/`` into the key ``org.example?/es/``, so
every matching URL falls in the interval of keys with that prefix. A URL gets one such key for each
parent domain whose depth equals that of some rule's host. Rules and URLs are sorted together and
matched in a single pass that maintains a stack of nested active rules.

Keys are range-partitioned into roughly equal sizes, which splits hot hosts, and each rule is
replicated to every range its interval overlaps. Rules are never broadcast, so the rule set can be
arbitrarily large.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    lit,
    regexp_extract,
    spark_partition_id,
    substring,
    translate,
)

from duesbook.llm.frames import pack_row_struct
from duesbook.operators.skew import salt_bucket_count, skew_join
from duesbook.sources.scratch import materialize

VERDICTS = ("allow", "block")

_SAMPLES_PER_RANGE = 16
_BOUND_BYTES = 512
_MATCH_SCHEMA = "host string, path string, rule string, depth int, verdict string"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, url_column: str = "url", default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and its ``verdict`` to every row.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lowercased; the path
    continues up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. A rule
    matches its host and all subdomains if its path is a prefix of the URL's. The longest rule takes
    precedence, with ties going to the deeper host, then to ``block``. Unmatched rows get a null
    rule and the ``default`` verdict. Duplicate rows are preserved, and existing columns with the
    same names as the four new ones are replaced.

    Args:
        rules: ``host``, ``path`` (null matches any path) and ``verdict``. Rules are ignored if they
            have no host, contain ``?`` or ``#``, or have a verdict that is not in ``VERDICTS``.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default verdict must be one of {VERDICTS}")
    url = coalesce(col(url_column), lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    parsed_pages = pages.select(
        pack_row_struct(pages, "host", "path", "rule", "verdict"),
        _lowercase_host(host).alias("host"),
        path.alias("path"),
        spark_partition_id().alias("origin"),
    )

    intervals = materialize(_build_rule_intervals(rules))
    depths = [row.depth for row in intervals.select("depth").distinct().collect()]
    events = intervals.unionByName(
        _build_lookup_keys(parsed_pages, depths), allowMissingColumns=True
    )
    matches = (
        _assign_range_partitions(events)
        .repartition("range")
        .sortWithinPartitions("range", "key")
        .mapInArrow(_match_longest_prefix, _MATCH_SCHEMA)
    )
    longest_match = expr("max(struct(length(rule), depth, rule, verdict)) AS best")
    best_matches = matches.groupBy("host", "path").agg(longest_match)
    best_matches = materialize(
        best_matches.select("host", "path", "best.rule", "best.verdict")
    )
    return skew_join(
        parsed_pages, best_matches, ["host", "path"], spread_by=["origin"]
    ).select(
        "row.*",
        "host",
        "path",
        "rule",
        coalesce("verdict", lit(default)).alias("verdict"),
    )


def _lowercase_host(host: Column) -> Column:
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _build_sort_key(suffix: str = "''") -> Column:
    reversed_domain = "array_join(slice(reverse(split(host, '[.]')), 1, depth), '.')"
    return expr(f"binary(concat({reversed_domain}, '?', path, {suffix})) AS key")


def _build_rule_intervals(rules: DataFrame) -> DataFrame:
    return (
        rules.filter(col("verdict").isin(*VERDICTS))
        .select(
            _lowercase_host(col("host")).alias("host"),
            expr("nvl(path, '') AS path"),
            "verdict",
        )
        .selectExpr(
            "*", "concat(host, path) AS rule", "size(split(host, '[.]')) AS depth"
        )
        .filter("host <> '' AND rule NOT RLIKE '[?#]'")
        .groupBy(_build_sort_key(), "rule", "depth")
        .agg(F.max("verdict").alias("verdict"))
    )


def _build_lookup_keys(parsed_pages: DataFrame, depths: list[int]) -> DataFrame:
    # The salt after the path never appears in a rule, and lets a hot key span several ranges.
    return (
        parsed_pages.withColumn("depth", explode(lit(depths).cast("array<int>")))
        .filter("depth <= size(split(host, '[.]'))")
        .select(_build_sort_key("'#', hex(hash(host, origin))"), "host", "path")
    )


def _assign_range_partitions(events: DataFrame) -> DataFrame:
    """Assign each URL to its key's ``range``, and each rule to every range its interval overlaps.

    Boundaries come from a bounded-size sample. They affect partition balance, never the result.
    """
    sample_size = _SAMPLES_PER_RANGE * salt_bucket_count(events)
    sample = events.sample(min(1.0, sample_size / max(events.count(), 1)), seed=0)
    sample = sample.select(substring("key", 1, _BOUND_BYTES))
    sampled_keys = sorted(bytes(key) for [key] in sample.collect())
    bounds = np.array(
        sorted(set(sampled_keys[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE])), object
    )

    @arrow_udf("long")
    def find_range_index(keys: pa.Array) -> pa.Array:
        keys = keys.fill_null(b"").to_numpy(zero_copy_only=False)
        return pa.array(np.searchsorted(bounds, keys, "right"))

    # Byte 0xFF never occurs in UTF-8, so this sorts after every key in the rule's interval.
    upper_bound = expr("if(rule IS NULL, NULL, concat(key, X'FF'))")
    return (
        events.withColumns(
            {"first": find_range_index("key"), "last": find_range_index(upper_bound)}
        )
        .withColumn("range", expr("explode(sequence(first, greatest(first, last)))"))
        .drop("first", "last")
    )


def _match_longest_prefix(batches):
    """Match each URL key to the innermost active rule, which is its longest matching prefix."""
    stack, current_range = [], None
    rule_type = pa.struct(
        {"rule": pa.string(), "depth": pa.int32(), "verdict": pa.string()}
    )
    for batch in batches:
        rule_mask = batch["rule"].is_valid()
        rules = iter(batch.filter(rule_mask).select(rule_type.names).to_pylist())
        columns = (batch["range"], batch["key"], rule_mask)
        events = zip(
            *(column.to_numpy(zero_copy_only=False).tolist() for column in columns)
        )
        matched_indices, matched_rules = [], []
        for row_index, (range_id, key, is_rule) in enumerate(events):
            if range_id != current_range:
                stack, current_range = [], range_id
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if is_rule:
                stack.append((key, next(rules)))
            elif stack:
                matched_indices.append(row_index)
                matched_rules.append(stack[-1][1])
        urls = batch.select(["host", "path"]).take(
            pa.array(matched_indices, pa.int64())
        )
        rule_columns = pa.array(matched_rules, rule_type).flatten()
        yield pa.record_batch(
            [*urls.columns, *rule_columns], ["host", "path", *rule_type.names]
        )
