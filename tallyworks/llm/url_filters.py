"""Filter web page captures against blocklists and allowlists as of each page's fetch time.

Lists change over time: a domain may be blocked, sold and later unblocked. Dated entries are converted to validity
intervals, and an as-of join matches each capture to the intervals containing its fetch time. The join sorts captures
and intervals into one timeline per pattern, so its cost scales with their sum rather than their product. Hot
patterns are salted to mitigate skew. Matching uses only DataFrame operations on URLs and timestamps; the captures'
other columns are involved only in the final decision lookup.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyworks.functions.arrays import evaluate_once
from tallyworks.operators.skew import Lanes, salted_join, with_lookup_columns
from tallyworks.workspace import snapshot

# Supported actions in ascending priority, used to break ties between entries with the same pattern, list and date.
ACTIONS = ("remove", "allow", "block")

# Group 1 is the host and group 2 the path. Scheme, user, port, query and fragment are optional and discarded.
URL_PATTERN = (
    r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?+(?:[^/?#]*@)?+"
    r"(\[[^\]]*\]|[^/?#:\s]*)(?::\d*)?(/[^?#]*?)?\s*(?:[?#]|\z)"
)

# Sentinel for null fetch times, so those captures are treated as fetched after every entry.
MAX_VALID_TO = "9999-01-01"


def host_labels(url: Column) -> Column:
    """Return the lowercased host labels, or an empty array if the URL is null or malformed."""
    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), URL_PATTERN, 1))
    return F.array_remove(F.split(host, r"\."), "")


def path_segments(url: Column) -> Column:
    """Return the percent-decoded path segments, dropping empty ones and resolving `.` and `..`."""

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        child = F.array_append(acc, segment)
        return (
            F.when(segment == "..", parent)
            .when(segment.isin("", "."), acc)
            .otherwise(child)
        )

    def decode_segment(segment: Column) -> Column:
        return F.coalesce(
            F.try_url_decode(F.replace(segment, F.lit("+"), F.lit("%2B"))), segment
        )

    segments = F.split(
        F.regexp_extract(F.coalesce(url, F.lit("")), URL_PATTERN, 2), "/"
    )
    return F.aggregate(
        F.transform(segments, decode_segment),
        F.array().cast("array<string>"),
        resolve_segment,
    )


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert rows of `list_name`, `pattern`, `action` and `dated_at` to intervals from `valid_from` to `valid_to`.

    A pattern is a domain with an optional path, and also matches subdomains and subpaths. A block or allow entry
    is effective from its date until the list's next entry for that pattern; `valid_to` is null if there is none.
    Entries without a host, a date or a known action are ignored, and repeated entries are deduplicated.
    """
    pattern = _build_pattern(
        host_labels(F.col("pattern")), path_segments(F.col("pattern"))
    ).alias("pattern")
    valid_entries = entries.filter(
        (F.size(host_labels(F.col("pattern"))) > 0) & F.col("action").isin(*ACTIONS)
    )
    normalized = valid_entries.select(
        "list_name",
        pattern,
        F.col("dated_at").cast("timestamp_ntz").alias("valid_from"),
        "action",
    )
    top_priority_action = F.max_by(
        "action", F.array_position(F.lit(list(ACTIONS)), F.col("action"))
    ).alias("action")
    changes = (
        normalized.dropna(subset="valid_from")
        .groupBy("list_name", "pattern", "valid_from")
        .agg(top_priority_action)
    )
    valid_to = F.lead("valid_from").over(
        Window.partitionBy("list_name", "pattern").orderBy("valid_from")
    )
    return changes.withColumn("valid_to", valid_to).filter(F.col("action") != "remove")


def filter_captures(
    captures: DataFrame,
    entries: DataFrame,
    *,
    url: str = "url",
    time: str = "fetched_at"
) -> DataFrame:
    """Add the best-matching entry's `list_name`, `pattern`, `action` and `valid_from`, plus `kept` (false if blocked).

    Entries effective at fetch time are ranked by longest host, then longest path, then block over allow, then last
    list name in sort order. If none match, as with a null or malformed URL, `kept` is true and the other four
    columns are null. A null fetch time uses the latest list state. Every input row is returned once, including
    duplicates, and existing columns with the added names are overwritten. See `build_validity_intervals` for the
    `entries` schema.
    """
    intervals = snapshot(build_validity_intervals(entries))
    max_timestamp = F.lit(MAX_VALID_TO).cast("timestamp_ntz")
    join_keys = {
        "url": F.col(url),
        "at": F.coalesce(F.col(time).cast("timestamp_ntz"), max_timestamp),
    }
    fetches = captures.select(
        *[value.alias(name) for name, value in join_keys.items()]
    ).distinct()
    list_patterns = snapshot(intervals.select("pattern", "list_name").distinct())
    probes = snapshot(
        salted_join(
            _with_covering_patterns(snapshot(fetches), list_patterns),
            list_patterns,
            "pattern",
        )
    )

    precedence = F.struct(
        *_pattern_depths(F.col("pattern")),
        "action",
        "list_name",
        "pattern",
        "valid_from"
    )
    best_matches = (
        _as_of_join(probes, intervals)
        .groupBy(*join_keys)
        .agg(F.max(precedence).alias("entry"))
    )

    def build_decision_columns(lookup_row: Column) -> dict[str, Column]:
        entry = {
            name: lookup_row["entry"][name]
            for name in ("list_name", "pattern", "action", "valid_from")
        }
        return entry | {"kept": ~entry["action"].eqNullSafe("block")}

    return with_lookup_columns(
        captures, join_keys, snapshot(best_matches), build_decision_columns
    )


def _with_covering_patterns(fetches: DataFrame, list_patterns: DataFrame) -> DataFrame:
    """Explode each URL into one row per `pattern` that would match it, up to the maximum depths in `list_patterns`."""
    max_labels, max_segments = (
        depth or 0
        for depth in list_patterns.agg(
            *map(F.max, _pattern_depths(F.col("pattern")))
        ).first()
    )
    labels, segments, n_labels, n_segments = map(
        F.col, ("labels", "segments", "n_labels", "n_segments")
    )
    pattern = _build_pattern(
        F.slice(labels, -n_labels, n_labels), F.slice(segments, 1, n_segments)
    )
    return (
        fetches.withColumn("labels", evaluate_once(host_labels(F.col("url"))))
        .filter(F.size(labels) > 0)
        .withColumn("segments", F.slice(path_segments(F.col("url")), 1, max_segments))
        .withColumn(
            "n_labels",
            F.explode(
                F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max_labels or 1)))
            ),
        )
        .withColumn("n_segments", F.explode(F.sequence(F.lit(0), F.size(segments))))
        .select(*fetches.columns, pattern.alias("pattern"))
    )


def _as_of_join(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return probes that fall within an interval for their pattern and list, adding its `action` and `valid_from`."""
    join_keys = ["pattern", "list_name"]
    salting = Lanes.of(probes, join_keys)
    interval = F.struct("action", "valid_from", "valid_to").alias("interval")
    interval_starts = salting.copy(
        intervals.select(*join_keys, F.col("valid_from").alias("at"), interval), "lane"
    )
    events = interval_starts.unionByName(
        salting.deal(probes, "lane", by=["url", "at"]), allowMissingColumns=True
    )
    window = Window.partitionBy(*join_keys, "lane").orderBy("at", F.isnull("interval"))
    latest = F.last("interval", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = (
        events.withColumn("latest", latest)
        .filter(F.isnull("interval"))
        .select(*probes.columns, "latest.*")
    )
    return joined.filter(
        F.col("action").isNotNull()
        & (F.isnull("valid_to") | (F.col("at") < F.col("valid_to")))
    )


def _build_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _pattern_depths(pattern: Column) -> list[Column]:
    """Return the pattern's host label count and path segment count."""
    n_labels = F.size(F.split(F.substring_index(pattern, "/", 1), r"\."))
    return [
        n_labels.alias("n_labels"),
        (F.size(F.split(pattern, "/")) - 1).alias("n_segments"),
    ]
