"""All hosts and filter lists in these tests are synthetic."""

import posixpath
import random
import re

import pytest
from pyspark.sql import functions as F

from flowsieve.llm.url_filter import judge_captures, validity_intervals
from flowsieve.llm.urls import extract_segments
from flowsieve.sources.tables import create_small_df
from tests.llm.corpus import sort_rows
from tests.support import get_physical_plan


def changes(spark, rows):
    schema = (
        "list_name string, verdict string, pattern string, action string, dated long"
    )
    return create_small_df(spark, rows, schema).withColumn(
        "dated", F.timestamp_seconds("dated")
    )


def make_captures_df(spark, rows):
    df = create_small_df(spark, rows, "page_id long, url string, fetched_at long")
    conflicting_columns = dict.fromkeys(
        ["pattern", "capture", "row", "at", "block"], F.lit("mine")
    )
    return df.withColumns(
        conflicting_columns | {"fetched_at": F.timestamp_seconds("fetched_at")}
    )


def replay_change_log(change_log, host, path, as_of):
    """Replay the change log through `as_of` and match the URL against the active entries."""
    active_entries = set()
    for *entry, action, changed_at in sorted(
        change_log, key=lambda row: (row[4], row[3] == "remove")
    ):
        if changed_at <= as_of:
            (active_entries.add if action == "add" else active_entries.discard)(
                tuple(entry)
            )
    matches = []
    for list_name, verdict, pattern in active_entries:
        domain, *segments = pattern.split("/")
        if (
            f".{host}".endswith(f".{domain}")
            and path.split("/")[1:][: len(segments)] == segments
        ):
            matches.append(
                (-domain.count("."), -len(segments), verdict, list_name, pattern)
            )
    verdict, list_name, pattern = min(matches)[2:] if matches else (None,) * 3
    return verdict == "block", len(matches), list_name, pattern


def test_change_log_yields_disjoint_validity_intervals(spark):
    events = [
        ("remove", 1),
        ("add", 2),
        ("add", 2),
        ("add", 3),
        ("remove", 5),
        ("remove", 6),
    ]
    events += [
        ("add", 7),
        ("remove", 7),
        ("add", 9),
        ("rename", 10),
        (None, 11),
        ("remove", None),
    ]
    change_log = [("ads", "block", "HTTP://*.Ads.test/x/", *event) for event in events]
    change_log += [("ads", "block", "", "add", 1), (None, "block", "a.test", "add", 1)]
    change_log += [
        ("ads", "maybe", "a.test", "add", 1),
        ("ads", "block", None, "add", 1),
    ]
    intervals_df = validity_intervals(changes(spark, change_log)).selectExpr(
        "pattern", "unix_seconds(valid_from)", "unix_seconds(valid_to)"
    )
    assert sort_rows(intervals_df.collect()) == [
        ("ads.test/x", 2, 5),
        ("ads.test/x", 9, None),
    ]


@pytest.mark.parametrize("broadcasts", [True, False])
def test_verdicts_match_change_log_replay(spark, request, broadcasts):
    if not broadcasts:
        request.getfixturevalue("no_broadcasts")
    rng = random.Random(0)
    hosts = ["hot.test"] * 4 + ["a.hot.test", "b.a.hot.test", "shot.test", "other.test"]
    paths = ["", "", "/x", "/x/y", "/xy"]
    filter_lists = [("ads", "block"), ("spam", "block"), ("appeals", "allow")]
    change_log = [
        (
            *rng.choice(filter_lists),
            rng.choice(hosts) + rng.choice(paths),
            action,
            rng.randrange(60),
        )
        for action in ["add", "remove"] * 150
    ]
    captures = [
        (rng.choice(hosts), rng.choice(paths), rng.randrange(-2, 62))
        for _ in range(400)
    ]
    rows = [
        (n, f"https://{host}{path}?q=1", fetched_at)
        for n, (host, path, fetched_at) in enumerate(captures)
    ]
    verdicts_df = judge_captures(
        make_captures_df(spark, rows), changes(spark, change_log)
    )
    assert not re.search("Python|Arrow|NestedLoop", get_physical_plan(verdicts_df))
    actual = verdicts_df.select(
        "page_id", "blocked", "n_active", "list_name", "pattern"
    ).collect()
    assert sort_rows(actual) == sort_rows(
        (n, *replay_change_log(change_log, *c)) for n, c in enumerate(captures)
    )


def test_handles_edge_case_captures(spark):
    cases = [
        ((1, "HTTPS://user:pw@WWW.Bad.Test.:8080/A#top", 5), "www.bad.test", True),
        ((2, "bad.test", 5), "bad.test", True),
        ((2, "bad.test", 5), "bad.test", True),
        ((2, "http://bad.test@good.test/bad.test", 5), "good.test", False),
        ((None, "//bad.test" + "/deep" * 20_000, 5), "bad.test", True),
        ((3, "http://[::1]:80/", 5), "[::1]", False),
        ((4, "http://bad.test", None), "bad.test", False),
        ((5, "", 5), None, False),
        ((6, None, 5), None, False),
    ]
    changes_df = changes(spark, [("ads", "block", "bad.test", "add", 5)])
    verdicts_df = judge_captures(
        make_captures_df(spark, [row for row, _, _ in cases]), changes_df
    )
    actual = verdicts_df.select(
        "page_id", "url", "host", "blocked", "capture", "row", "at"
    ).collect()
    expected = [
        (*row[:2], host, blocked, "mine", "mine", "mine")
        for row, host, blocked in cases
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_equivalent_urls_match_same_patterns(spark):
    patterns = [
        "q.test/watch?v=1",
        "a.test/bad",
        "bücher.test",
        "xn--caf-dma.test/é/x%2Fy",
    ]
    cases = {
        "q.test/watch?v=1": "q.test/watch?v=1",
        "q.test/watch/?v=%31&t=30#end": "q.test/watch?v=1",
        "q.test/watch?v=2": None,
        "q.test/watch?v=10": None,
        "q.test/watch": None,
        "q.test/watch%3Fv=1": None,
        "a.test/%62ad/x": "a.test/bad",
        "a.test/ok/../bad/x": "a.test/bad",
        "a.test/../a/./b/%2e%2E/../bad": "a.test/bad",
        "%61.test/bad/100%/%ff": "a.test/bad",
        "a.test/bad/../ok": None,
        "a.test/bad%2Fx": None,
        "www.xn--bcher-kva.test": "xn--bcher-kva.test",
        "BÜCHER。test/x": "xn--bcher-kva.test",
        "café.test/%c3%a9/x%2fy": "xn--caf-dma.test/é/x%2Fy",
        "café.test/é/x/y": None,
    }
    changes_df = changes(
        spark, [("ads", "block", pattern, "add", 1) for pattern in patterns]
    )
    verdicts_df = judge_captures(
        make_captures_df(spark, [(1, url, 5) for url in cases]), changes_df
    )
    assert dict(verdicts_df.select("url", "pattern").collect()) == cases


def test_dot_segment_resolution_matches_posix_normpath(spark):
    rng = random.Random(0)
    paths = [
        "/" + "/".join(rng.choices(["a", "b", ".", ".."], k=n)) for n in range(200)
    ]
    paths_df = create_small_df(spark, zip(paths), "path string")
    resolved_df = paths_df.select(
        "path", F.concat_ws("", extract_segments(F.concat(F.lit("a.test"), "path")))
    )
    assert dict(resolved_df.collect()) == {
        path: posixpath.normpath(path).rstrip("/") for path in paths
    }


def test_deep_pattern_matches_without_materializing_every_prefix(spark):
    deep_url = "trap.test" + "/again" * 20_000
    changes_df = changes(
        spark,
        [("traps", "block", pattern, "add", 1) for pattern in (deep_url, "a." * 9_000)],
    )
    rows = [
        (1, f"{deep_url}/more", 5),
        (2, f"{deep_url}st", 5),
        (3, "a." * 20_000 + deep_url, 5),
    ]
    verdicts_df = judge_captures(make_captures_df(spark, rows), changes_df)
    assert dict(verdicts_df.select("page_id", "blocked").collect()) == {
        1: True,
        2: False,
        3: True,
    }


def test_empty_tables(spark):
    changes_df = changes(spark, [("ads", "block", "bad.test", "add", 5)])
    assert judge_captures(make_captures_df(spark, []), changes_df).collect() == []
    unmatched_df = judge_captures(
        make_captures_df(spark, [(1, "bad.test", 9)]), changes(spark, [])
    )
    assert sort_rows(
        unmatched_df.select("blocked", "n_active", "pattern").collect()
    ) == [(False, 0, None)]
