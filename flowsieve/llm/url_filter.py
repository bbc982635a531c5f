"""Point-in-time matching of web captures against URL blocklists and allowlists.

Lists are given as a changelog with the columns `list_name`, `verdict` (block or allow), `pattern`,
`action` (add or remove) and `dated`. A pattern is a host, which also matches its subdomains,
optionally followed by a path, which also matches its subpaths. A pattern with a query matches only
that exact path, and only when the URL's query starts with the same parameters. URLs and patterns
are both normalized as described in `urls`. The changelog is converted to validity intervals, and
an as-of join finds the entries active at each capture's `fetched_at`.

The most specific active entry takes precedence: longest host, then most path and query segments,
then allow over block, then list name in ascending order. A capture with no host, no fetch time or
no active entry is not blocked. Changes with a null or unrecognized field, or with a host over the
DNS length limit, are ignored. Changes are deduplicated, and a removal overrides an addition with
the same timestamp. URLs and patterns may be of any length, since their digests are the join keys.
All capture rows and columns are preserved, except that columns with the same names as the added
ones are overwritten. Either input may be empty.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowsieve.functions.columns import alias_columns, as_struct
from flowsieve.llm.as_of import as_of_join
from flowsieve.llm.expressions import bind, indices, record
from flowsieve.llm.steps import materialize_result
from flowsieve.llm.urls import extract_host, extract_segments
from flowsieve.operators.joins import balanced_join, salted_join

# Maximum length of a DNS name.
_MAX_HOST_LENGTH = 253
_DECISION_COLUMNS = ["list_name", "verdict", "pattern", "valid_from", "valid_to"]


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Return each entry's `[valid_from, valid_to)` intervals. A null `valid_to` is open-ended.

    The normalized `pattern` consists of a `site` followed by `depth` segments. Adding an active
    entry or removing an inactive one is a no-op, so an entry's intervals never overlap.
    """
    site, segments = F.col("site"), F.col("steps")
    pattern_columns = alias_columns(
        pattern=_format_pattern(site, segments), site=site, depth=F.size(segments)
    )
    entry = F.struct("list_name", "verdict", *pattern_columns)
    valid_changes = materialize_result(
        changes.dropna(subset=["list_name", "pattern", "dated"])
        .withColumns(
            {
                "site": extract_host(F.col("pattern")),
                "steps": extract_segments(F.col("pattern")),
            }
        )
        .filter(F.col("verdict").isin("block", "allow"))
        .filter(F.length(site).between(1, _MAX_HOST_LENGTH))
        .select(
            entry.alias("entry"),
            (-F.unix_micros(_as_timestamp("dated"))).alias("ago"),
            "action",
        )
        .distinct()
    )
    added, removed = (
        valid_changes.filter(F.col("action") == action) for action in ("add", "remove")
    )
    # Timestamps are negated, so the as-of join finds the first removal at or after each addition.
    return (
        as_of_join(added, removed, "entry", "ago")
        .groupBy("entry", F.timestamp_micros(-F.col("latest.ago")).alias("valid_to"))
        .agg(F.timestamp_micros(-F.max("ago")).alias("valid_from"))
        .filter("valid_from IS DISTINCT FROM valid_to")
        .select("entry.*", "valid_from", "valid_to")
    )


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Add `host`, `blocked`, `n_active` (active match count) and the best match's interval.

    `captures` requires only the `url` and `fetched_at` columns.
    """
    intervals = materialize_result(
        validity_intervals(changes).withColumn("key", _digest(F.col("pattern")))
    )
    url = F.col("url")
    capture_key = record(url=_digest(url), at=_as_timestamp("fetched_at")).alias(
        "capture"
    )
    parsed_captures = materialize_result(
        captures.select(capture_key, url)
        .filter("capture.at IS NOT NULL")
        .distinct()
        .select(
            "capture",
            *alias_columns(host=extract_host(url), steps=extract_segments(url)),
        )
    )
    precedence = F.struct(
        "breadth", "verdict", "list_name", "key", "valid_from", "valid_to"
    )
    decisions = materialize_result(
        _active_entries(parsed_captures, intervals)
        .groupBy("capture")
        .agg(F.count("*").alias("n_active"), F.min(precedence).alias("by"))
        .select("capture", "n_active", "by.*")
    )
    patterns = intervals.select("key", "pattern").distinct()
    decisions = balanced_join(decisions, patterns, "key", ["capture"])

    input_row = as_struct(
        captures.drop("host", "blocked", "n_active", *_DECISION_COLUMNS).columns
    )
    keyed = captures.select(
        *alias_columns(
            row=input_row, spread=F.xxhash64(input_row.cast("string")), url=url
        ),
        capture_key,
    )
    return salted_join(keyed, decisions, "capture", ["spread"], "left").select(
        "row.*",
        F.nullif(extract_host(url), F.lit("")).alias("host"),
        F.col("verdict").eqNullSafe("block").alias("blocked"),
        F.zeroifnull("n_active").alias("n_active"),
        *_DECISION_COLUMNS,
    )


def _active_entries(parsed_captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return one row per `capture` and matching entry that was active at fetch time."""
    entry = F.struct("list_name", "verdict", "key").alias("entry")
    entries = intervals.select("list_name", "verdict", "key").distinct()
    candidates = balanced_join(
        _build_lookup_keys(parsed_captures, intervals), entries, "key", ["capture"]
    )
    return (
        as_of_join(
            candidates.select(
                entry, F.col("capture.at").alias("at"), "capture", "breadth"
            ),
            intervals.select(entry, F.col("valid_from").alias("at"), "valid_to"),
            "entry",
            "at",
        )
        .filter(
            "latest IS NOT NULL AND (latest.valid_to IS NULL OR at < latest.valid_to)"
        )
        .selectExpr(
            "capture",
            "breadth",
            "entry.*",
            "latest.at AS valid_from",
            "latest.valid_to",
        )
    )


def _build_lookup_keys(parsed_captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Build a join `key` for each pattern matching a URL, only at depths listed for its site."""
    site, segments = F.col("site"), F.col("steps")

    def build_host_suffixes(labels: Column) -> Column:
        lengths = indices(
            1, F.least(F.size(labels), F.lit(_MAX_HOST_LENGTH // 2 + 1)) + 1
        )
        return F.transform(lengths, lambda n: F.concat_ws(".", F.slice(labels, -n, n)))

    def build_key(depth: Column) -> Column:
        specificity_rank = record(site=-F.length(site), depth=-depth)
        return record(
            key=_digest(_format_pattern(site, F.slice(segments, 1, depth))),
            breadth=specificity_rank,
        )

    sites = F.explode(bind(F.split("host", r"\."), build_host_suffixes)).alias("site")
    capture_sites = parsed_captures.select("capture", "steps", sites).filter(
        F.length(site) <= _MAX_HOST_LENGTH
    )
    site_depths = intervals.groupBy("site").agg(F.collect_set("depth").alias("depths"))
    valid_depths = F.filter("depths", lambda depth: depth <= F.size(segments))
    matched_sites = salted_join(capture_sites, site_depths, "site", ["capture"])
    return matched_sites.select(
        "capture", F.inline(F.transform(valid_depths, build_key))
    )


def _format_pattern(site: Column, segments: Column) -> Column:
    return F.concat_ws("", site, segments)


def _digest(text: Column) -> Column:
    return F.unhex(F.left(F.sha2(text, 256), F.lit(32)))


def _as_timestamp(column_name: str) -> Column:
    return F.col(column_name).cast("timestamp")
