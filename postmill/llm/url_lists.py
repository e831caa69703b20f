"""Point-in-time URL blocklist and allowlist matching, as of each page's fetch time.

Each timestamped entry sets a rule's state until it expires or is superseded. Captures are joined
to the rules that match their URL, and an as-of join on each rule's timeline finds the active
interval. The cost is linear, regardless of how often a rule changed or its host was fetched.

Uses only Spark built-in functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    btrim,
    call_function,
    coalesce,
    col,
    concat_ws,
    explode,
    isnull,
    least,
    length,
    lit,
    lower,
    min_by,
    nullif,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from postmill.intermediate import Measured, materialized, measured
from postmill.llm.rows import text_digest, unpack_rows, row_struct
from postmill.operators.ordered import (
    OrderedRows,
    apply_ordered_by_key,
    lead,
    order_within_keys,
    max_before,
)
from postmill.operators.skew import lookup_by_size

# Entries with the same timestamp are applied in this order, so later actions take precedence.
ACTIONS = ("remove", "allow", "block")

_RULE_KEY = ["host", "path", "list_name"]
_DECISION_COLUMNS = ["list_name", "rule", "valid_from", "valid_to"]
_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"  # scheme and user
    r"(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*"  # host and port
    r"([^?#\s]*)"  # path
)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert list entries to (host, path, list_name, action, valid_from, valid_to) intervals.

    An entry has ``list_name``, ``pattern`` (a host, optionally with a path), ``action`` (one of
    ``ACTIONS``), ``listed_at`` and ``expires_at``. Intervals are [valid_from, valid_to), with a
    null end if open-ended, and never overlap within a rule. Timestamp ties are broken by action
    (block over allow over remove), then by latest expiry. Duplicate entries count once. Entries
    without a host, timestamp or known action are dropped; a null list name becomes ''.
    """
    valid_entries = entries.select(
        _extract_host(col("pattern")).alias("host"),
        array_join(_extract_path_segments(col("pattern")), "/").alias("path"),
        coalesce("list_name", lit("")).alias("list_name"),
        "action",
        col("listed_at").alias("valid_from"),
        array_position(lit(list(ACTIONS)), col("action")).alias("turn"),
        isnull("expires_at").alias("is_lasting"),
        "expires_at",
    ).where("host <> '' AND valid_from IS NOT NULL AND turn > 0")

    def add_superseded_at(timeline: OrderedRows) -> DataFrame:
        return timeline.with_running(superseded_at=lead(col("valid_from"))).df

    order_cols = ["valid_from", "turn", "is_lasting", "expires_at"]
    valid_to = least("superseded_at", "expires_at").alias("valid_to")
    return (
        apply_ordered_by_key(valid_entries, _RULE_KEY, order_cols, add_superseded_at)
        .select(*_RULE_KEY, "action", "valid_from", valid_to)
        .where("action <> 'remove' AND (valid_to IS NULL OR valid_from < valid_to)")
    )


def classify_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Classify ``captures`` (url, fetched_at) using the list rules active at fetch time.

    A rule matches its host and all subdomains, and its path and all subpaths. Hosts are
    case-insensitive and paths case-sensitive; scheme, user, port, query and fragment are ignored.
    Precedence among active rules is longest host, then longest path, then block over allow, then
    list name in ascending order.

    ``verdict`` is block, allow, unlisted, or invalid for a capture with no host or timestamp.
    ``list_name``, ``rule``, ``valid_from`` and ``valid_to`` describe the selected interval and are
    null if none matches. All rows are returned, including duplicates, and other columns pass
    through. URLs may be of any length. If ``entries`` is empty, all valid captures are unlisted.
    See ``build_validity_intervals`` for the schema of ``entries``.
    """
    url = col("row.url")
    fetched_at = col("row.fetched_at")
    keyed_captures = captures.select(row_struct()).withColumns(
        {"address": text_digest(url), "at": fetched_at}
    )
    is_valid = coalesce(_extract_host(url) != "", lit(False)) & fetched_at.isNotNull()

    intervals = materialized(build_validity_intervals(entries))
    rules = measured(intervals.select(*_RULE_KEY).distinct())
    candidates = materialized(
        _match_rules(keyed_captures.where(is_valid).select("address", "at", url), rules)
    )
    precedence = struct(
        -length("host"), -length("path"), col("action") != "block", "list_name"
    )
    rule = concat_ws("/", "host", nullif("path", lit(""))).alias("rule")
    decision = min_by(
        struct("action", "list_name", rule, "valid_from", "valid_to"), precedence
    )
    decisions = (
        _as_of_join(candidates, intervals)
        .groupBy("address", "at")
        .agg(decision.alias("decision"))
    )
    return unpack_rows(
        lookup_by_size(keyed_captures, measured(decisions), ["address", "at"]),
        verdict=coalesce(
            "decision.action", when(is_valid, "unlisted").otherwise("invalid")
        ),
        **{name: col("decision")[name] for name in _DECISION_COLUMNS},
    )


def _extract_host(url: Column) -> Column:
    return btrim(lower(regexp_extract(url, _URL_PATTERN, 1)), lit("."))


def _extract_path_segments(url: Column) -> Column:
    return array_remove(split(regexp_extract(url, _URL_PATTERN, 2), "/"), "")


def _match_rules(captures: DataFrame, rules: Measured) -> DataFrame:
    """Join each capture to every rule that matches its URL, regardless of time.

    Host suffixes and path prefixes are generated only up to the maximum depth of any rule.
    """
    n_labels = size(split("host", r"\."))
    n_segments = size(split("path", "/"))
    max_labels, max_segments = rules.df.agg(F.max(n_labels), F.max(n_segments)).first()
    host_suffixes = transform(
        sequence(lit(1), least(n_labels, lit(max_labels or 1))),
        lambda n: call_function("substring_index", col("host"), lit("."), -n),
    )
    path_prefixes = transform(
        sequence(lit(0), least(size("segments"), lit(max_segments or 0))),
        lambda n: array_join(F.slice("segments", 1, n), "/"),
    )
    lookup_keys = (
        captures.withColumns(
            {
                "host": _extract_host(col("url")),
                "segments": _extract_path_segments(col("url")),
            }
        )
        .select(
            "address",
            "at",
            path_prefixes.alias("folders"),
            explode(host_suffixes).alias("host"),
        )
        .select("address", "at", "host", explode("folders").alias("path"))
    )
    return lookup_by_size(lookup_keys, rules, ["host", "path"], "inner")


def _as_of_join(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each candidate to its rule's active interval, dropping unmatched candidates.

    Both inputs are unioned into one timeline per rule, and the latest interval is forward-filled.
    Timelines are split into evenly sized blocks, so a skewed host is spread across many tasks.
    """
    interval_starts = intervals.select(
        *_RULE_KEY,
        col("valid_from").alias("at"),
        struct("valid_from", "valid_to", "action").alias("interval"),
    )
    # Interval starts have a null address, so they sort before candidates with the same timestamp.
    timeline = order_within_keys(
        candidates.unionByName(interval_starts, True), _RULE_KEY, ["at", "address"]
    )
    return (
        timeline.with_running(latest=max_before(col("interval")))
        .df.select("address", "at", *_RULE_KEY, "latest.*")
        .where(
            "address IS NOT NULL AND action IS NOT NULL AND (valid_to IS NULL OR at < valid_to)"
        )
    )
