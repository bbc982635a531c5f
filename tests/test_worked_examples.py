"""Test reports against hand-computed results on small tables, including ties and nulls."""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime, timedelta

import pytest

from flowsieve.queries import (
    encoding,
    files,
    leakage,
    preparation,
    profiling,
    scoring,
    streams,
)
from tests.support import make_flow, collect_sorted_rows, write_tables

NAN, MISSING = float("nan"), "__missing__"


def at(minutes):
    return datetime(2024, 3, 1, 23) + timedelta(minutes=minutes)


def stored(flow_id, split, **overrides):
    return make_flow(None, ct_ftp_cmd=0.0, **overrides) | {
        "flow_id": flow_id,
        "split": split,
    }


def make_feed_row(row_id, captured_minute, received_minute, **overrides):
    offsets = {"captured_at": captured_minute, "received_at": received_minute}
    return make_flow(row_id, **overrides) | {
        k: v and at(v).replace(tzinfo=UTC) for k, v in offsets.items()
    }


def table(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


TABLES = {
    "flows_train": [
        make_flow(1),
        make_flow(2),
        make_flow(3, proto=" TCP"),
        make_flow(4, attack_cat="DoS", label=1),
        make_flow(5, proto="udp", dur=None, sttl=254, attack_cat="dos ", label=1),
        make_flow(6, proto="udp", dur=NAN, sttl=254, attack_cat="dos ", label=1),
        make_flow(
            7,
            proto=None,
            ct_ftp_cmd=" ",
            is_ftp_login=4,
            sttl=31,
            dttl=9,
            attack_cat=None,
        ),
        make_flow(8, proto="", ct_ftp_cmd="1d", sttl=None, dttl=5),
    ],
    "flows_test": [
        make_flow(1),
        make_flow(2, proto="Tcp", attack_cat="DoS", label=1),
        make_flow(3, proto="icmp", ct_ftp_cmd="2e0", attack_cat="Worms", label=1),
        make_flow(
            4, proto=None, ct_ftp_cmd=None, is_ftp_login=1, sttl=31, dttl=9, label=1
        ),
    ],
    "flow_splits": [
        *(stored(n, "train", sbytes=n) for n in range(1, 11)),
        stored(11, "train", proto="rare", sbytes=None, dur=NAN, label=1),
        stored(12, "train", proto="rare", sbytes=None, dur=None),
        stored(13, "val", sbytes=1),
        stored(14, "test", proto="rare", sbytes=None, dur=None, label=1),
        stored(15, "test", proto=None, sbytes=100),
        stored(16, "test", proto="other", sbytes=100),
    ],
    "flow_feed": [
        *[make_feed_row(1, 10, 20, proto="new", sttl=128, label=1)] * 2,
        make_feed_row(2, 59, 60, proto=" NEW", sttl=None),
        make_feed_row(3, None, 90, proto=None, label=None),
    ],
    "eval_labels": table(
        "flow_id split label attack_cat",
        *[(1, "val", 1, "DoS"), (2, "val", 0, "Normal"), (3, "val", 0, "Normal")],
        *[(4, "val", 1, " dos"), (5, "test", 1, None), (6, "test", 0, "Normal")],
    ),
    "model_runs": table(
        "run_id model ttl_included setting",
        *[
            (1, "forest", False, None),
            (2, "forest", True, None),
            (3, "forest", True, "deep"),
        ],
    ),
    "model_scores": table(
        "run_id flow_id prediction score",
        *[
            (1, 1, 1, 0.9),
            (1, 1, 1, 0.9),
            (1, 2, 1, 0.8),
            (1, 3, 0, 0.7),
            (1, 4, 0, 0.6),
        ],
        *[(1, 5, 1, 0.9), (1, 6, None, 0.9), (1, 99, 1, 0.5)],
        *[
            (2, 1, 1, 0.5),
            (2, 2, 0, 0.5),
            (2, 3, 0, NAN),
            (2, 4, 1, 0.7),
            (3, 5, 0, 0.1),
        ],
    ),
}

# Maps each query to (row filter, columns to select or "" for all, expected rows).
CASES = {
    profiling.table_shape: (
        "true",
        "src n_rows n_columns",
        [("test", 4, 45), ("train", 8, 45)],
    ),
    profiling.text_column_audit: (
        "column_name = 'ct_ftp_cmd'",
        "src nulls blanks numerals others",
        [("test", 1, 0, 3, 0), ("train", 0, 1, 6, 1)],
    ),
    profiling.missing_profile: (
        "src = 'train'",
        "position column_name missing missing_attacks share",
        [
            (1, "dur", 2, 2, 1 / 4),
            (2, "attack_cat", 1, 0, 1 / 8),
            (3, "proto", 1, 0, 1 / 8),
            (4, "sttl", 1, 0, 1 / 8),
        ],
    ),
    profiling.numeric_ranges: (
        "column_name = 'ct_ftp_cmd' OR src = 'train' AND column_name IN ('dur', 'is_ftp_login')",
        "",
        [
            ("test", "ct_ftp_cmd", 3, 0, 2),
            ("train", "ct_ftp_cmd", 6, 0, 0),
            ("train", "dur", 6, 0, 0),
            ("train", "is_ftp_login", 8, 0, 4),
        ],
    ),
    profiling.duplicates_by_family: (
        "src = 'train'",
        "",
        [
            ("train", MISSING, 1, 1, 0, 0, 1),
            ("train", "dos", 3, 2, 1, 1 / 3, 2),
            ("train", "normal", 4, 3, 1, 1 / 4, 2),
        ],
    ),
    profiling.category_drift: (
        "column_name = 'proto'",
        "level train_rows test_rows presence train_position",
        [
            ("", 1, 0, "train_only", 1),
            (MISSING, 1, 1, "both", 2),
            ("icmp", 0, 1, "test_only", None),
            ("tcp", 4, 2, "both", 3),
            ("udp", 2, 0, "train_only", 4),
        ],
    ),
    profiling.category_cardinality: (
        "column_name != 'state'",
        "column_name train_levels test_levels train_only test_only",
        [("proto", 4, 3, 2, 1), ("service", 1, 1, 0, 0)],
    ),
    profiling.numeric_drift: (
        "column_name = 'sttl'",
        "subset train_values test_values distance at_value",
        [
            ("all", 7, 4, 2 / 7, 31),
            ("attack", 3, 3, 2 / 3, 31),
            ("normal", 4, 1, 1 / 4, 0),
        ],
    ),
    leakage.top_values_by_class: (
        "label = 0 AND column_name != 'ct_state_ttl'",
        "column_name position value n_rows",
        [
            *[("dttl", 1, 0, 3), ("dttl", 2, 5, 1), ("dttl", 3, 9, 1)],
            *[("sttl", 1, 0, 3), ("sttl", 2, 31, 1)],
        ],
    ),
    leakage.leak_scan_text: (
        "column_name != 'state'",
        "",
        [
            ("attack_cat", 3, 3, 8, 8, 1),
            ("proto", 4, 3, 4, 7, 7 / 8),
            ("service", 1, 0, 0, 5, 5 / 8),
        ],
    ),
    leakage.overlap_reconciliation: (
        "true",
        "",
        [
            ("clean_pattern", 5, 3, 2),
            ("clean_record", 4, 2, 2),
            ("dedup_pattern", 3, 3, 2),
            ("raw_record", 2, 1, 1),
        ],
    ),
    leakage.most_repeated_patterns: (
        "true",
        "position first_id proto train_rows attacks test_rows",
        [
            *[(1, 1, "tcp", 4, 1, 2), (2, 5, "udp", 2, 2, 0)],
            *[(3, 7, None, 1, 0, 1), (4, 8, "", 1, 0, 0)],
        ],
    ),
    leakage.label_conflicts: ("true", "", [(1, 3, 1, 2)]),
    leakage.split_leakage_audit: (
        "true",
        "",
        [
            *[("test", "test", 3, 0, 0, 0), ("test", "train", 3, 1, 1, 1)],
            *[("test", "val", 3, 0, 0, 0), ("train", "test", 12, 2, 1, 1)],
            *[("train", "train", 12, 2, 2, 1), ("train", "val", 12, 1, 0, 1)],
            *[("val", "test", 1, 0, 0, 0), ("val", "train", 1, 1, 0, 1)],
            ("val", "val", 1, 0, 0, 0),
        ],
    ),
    leakage.memorized_test_score: (
        "true",
        "",
        [
            ("all", 4, 0, 0, 3, 1, 1 / 4, 0),
            ("seen", 3, 0, 0, 2, 1, 1 / 3, 0),
            ("unseen", 1, 0, 0, 1, 0, 0, 0),
        ],
    ),
    preparation.cleaning_impact: (
        "changed > 0",
        "",
        [
            ("test", "fill_zero", "ct_ftp_cmd", 1, 1 / 4),
            ("test", "normalize", "proto", 1, 1 / 4),
            ("train", "clamp", "is_ftp_login", 1, 1 / 8),
            ("train", "coerce", "ct_ftp_cmd", 2, 1 / 4),
            ("train", "fill_zero", "ct_ftp_cmd", 2, 1 / 4),
            ("train", "normalize", "proto", 1, 1 / 8),
        ],
    ),
    preparation.holdout_patterns: (
        "true",
        "first_id proto ct_ftp_cmd copies attacks",
        [(1, "tcp", 0, 2, 1), (3, "icmp", 2, 1, 1), (4, None, 0, 1, 1)],
    ),
    preparation.row_fates: (
        "true",
        "",
        [
            *[(1, "overlap", 1, 1), (2, "duplicate", 1, 1), (3, "duplicate", 1, 1)],
            *[(4, "overlap", 4, 1), (5, "kept", 5, None), (6, "duplicate", 5, None)],
            *[(7, "overlap", 7, 4), (8, "kept", 8, None)],
        ],
    ),
    encoding.refit_leak_gap: (
        "column_name IN ('dur', 'sbytes')",
        "",
        [("dur", 0, 1, 0, 1), ("sbytes", 5.5, 3.5, 6, 4.5)],
    ),
    encoding.level_coverage: (
        "column_name = 'proto'",
        "split kept_rows folded_rows unseen_rows unseen_levels",
        [("test", 0, 1, 2, 2), ("train", 10, 2, 0, 0), ("val", 1, 0, 0, 0)],
    ),
    scoring.precision_recall_curve: (
        "run_id = 2",
        "",
        [(2, "val", 0.7, 1, 0, 1, 1 / 2), (2, "val", 0.5, 2, 1, 2 / 3, 1)],
    ),
    scoring.leak_ablation_gap: (
        "true",
        "",
        [(1, 2, "val", 3, 2, 1 / 2, 1, 5 / 6, 5 / 6)],
    ),
    scoring.tune_threshold_on_val: (
        "true",
        "",
        [(1, 0.9, 2 / 3, 2, 1 / 2, 1, 2 / 3), (2, 0.5, 4 / 5, 0, None, None, None)],
    ),
    scoring.detection_by_family: (
        "run_id = 1",
        "split family n_rows flagged flagged_share",
        [
            ("test", MISSING, 1, 1, 1),
            ("val", "dos", 2, 1, 1 / 2),
            ("val", "normal", 2, 1, 1 / 2),
        ],
    ),
    scoring.audit_run_coverage: (
        "run_id = 1 OR run_id = 2 AND split = 'test'",
        "",
        [
            (1, "test", True, 2, 2, 0, 1, 0, 0, False),
            (1, "train", True, 0, 0, 0, 0, 0, 0, True),
            (1, "unknown", True, 0, 1, 0, 0, 0, 0, False),
            (1, "val", True, 4, 4, 1, 0, 0, 0, True),
            (2, "test", True, 2, 0, 0, 0, 2, 1, False),
        ],
    ),
    streams.stream_class_balance: (
        "true",
        "",
        [(at(0), 2, 1, 1, 0, 1 / 2, 1), (at(60), 1, 0, 0, 1, None, 0)],
    ),
    streams.stream_leak_monitor: (
        "threshold IN (128, 200)",
        "",
        [(date(2024, 3, 1), 128, 2, 2, 1), (date(2024, 3, 1), 200, 2, 1, 1 / 2)],
    ),
    streams.stream_unseen_levels: (
        "true",
        "",
        [("proto", MISSING, 1, at(90), at(90)), ("proto", "new", 2, at(20), at(60))],
    ),
    streams.stream_model_metrics: (
        "run_id != 2",
        "",
        [
            (1, "test", 1, 0, 0, 0, 1, 1, 1, 1 / 2),
            (1, "val", 1, 1, 1, 1, 1 / 2, 1 / 2, 1 / 2, 1),
            (3, "test", 0, 0, 1, 0, 0, 0, 0, 1 / 2),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run all queries concurrently and yield their futures, keyed by query."""
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), TABLES)

    def run_query(query):
        predicate, columns, _ = CASES[query]
        return collect_sorted_rows(
            query(spark, data_dir).filter(predicate), *columns.split()
        )

    with ThreadPoolExecutor(6) as pool:
        yield {query: pool.submit(run_query, query) for query in CASES}


@pytest.mark.parametrize("query", CASES, ids=lambda query: query.__name__)
def test_report_matches_expected_rows(results, query):
    expected = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in CASES[query][2]
    ]
    assert results[query].result() == expected


def test_split_balance_matches_expected_counts(spark, tmp_path):
    """Of 17 rows, 2 are duplicates and 2 overlap the holdout. Train gets 10 of the other 13: 3.85 of
    the 5 attacks and 6.15 of the 8 normal rows. Attacks get the extra row by largest remainder.
    """
    distinct = [make_flow(n, sbytes=n, label=int(n < 5)) for n in range(13)]
    duplicates = [
        make_flow(20, sbytes=0, label=1),
        make_flow(21, sbytes=12, proto=" TCP"),
    ]
    overlapping = [make_flow(22, sbytes=50, label=1), make_flow(23, sbytes=51, dur=NAN)]
    holdout = [
        make_flow(1, sbytes=50),
        make_flow(2, sbytes=50),
        make_flow(3, sbytes=51, dur=None, label=1),
    ]
    write_tables(
        tmp_path,
        {"flows_train": distinct + duplicates + overlapping, "flows_test": holdout},
    )
    assert collect_sorted_rows(preparation.split_balance(spark, str(tmp_path))) == [
        ("test", 3, 1, 0.6667, 0.3333),
        ("train", 10, 4, 0.6, 0.4),
        ("val", 3, 1, 0.6667, 0.3333),
    ]


def test_rank_correlations_match_expected_values(spark, tmp_path):
    """After median imputation, sbytes has ranks 1, 2.5, 2.5, 4; dbytes has ranks 1, 3, 2, 4."""
    values = [(1, 10, 1), (2, 30, 1), (None, 20, 0), (1000, 40, 0)]
    rows = [
        stored(n, "train", sbytes=s, dbytes=d, label=y)
        for n, (s, d, y) in enumerate(values)
    ]
    write_tables(
        tmp_path, {"flow_splits": [*rows, stored(9, "val", sbytes=-5, dbytes=99)]}
    )
    correlations = profiling.predictor_correlations(spark, str(tmp_path))
    assert correlations.count() == 780
    assert collect_sorted_rows(correlations.filter("correlation IS NOT NULL")) == [
        ("dbytes", "label", pytest.approx(-(0.2**0.5))),
        ("sbytes", "dbytes", pytest.approx(0.9**0.5)),
        ("sbytes", "label", pytest.approx(-(0.5**0.5))),
    ]


def test_csv_type_inference_matches_expected_types(spark, tmp_path):
    # Synthetic files: the last is not a flow file, and one line of the first has too few fields.
    header = "id,dur,proto,service,state"
    contents = [
        f"{header}\n1,2,tcp,7,1\n2,3,6,NA,1e3\n3,x\n",
        f"{header}\r\n +4 ,1d,17,8,5",
    ]
    rows = [
        (n, "f.csv", at(0), content) for n, content in enumerate([*contents, "id\nx"])
    ]
    deliveries = table("delivery_id file_name fetched_at content", *rows)
    write_tables(tmp_path, {"file_deliveries": deliveries})
    assert collect_sorted_rows(files.csv_type_inference(spark, str(tmp_path))) == [
        ("dur", 2, 3, 0, 1, 1, "text"),
        ("id", 2, 3, 0, 0, 0, "integer"),
        ("proto", 2, 3, 0, 1, 1, "text"),
        ("service", 2, 3, 1, 0, 0, "float"),
        ("state", 2, 3, 0, 0, 0, "float"),
    ]
