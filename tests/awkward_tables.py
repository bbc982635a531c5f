"""Small edge-case versions of the tables. All rows and corrupt files are synthetic test data."""

import random
from datetime import UTC, datetime, timedelta

from flowsieve.schemas import RAW_FLOW_SCHEMA
from tests.support import HEADER, make_csv_text, csv_line, make_flow

NAN = float("nan")
BOM = "\N{BYTE ORDER MARK}"
START = datetime(2025, 3, 1, 22, tzinfo=UTC)

# The last two values sort in opposite orders by code point and in UTF-16.
LEVELS = [
    *(
        "tcp",
        "TCP ",
        "\ttcp\N{NO-BREAK SPACE}",
        "\N{IDEOGRAPHIC SPACE}udp\n",
        "a  b",
        "NÉ",
        "né",
    ),
    *(None, "", " ", "-", "__missing__", "x.25", "q`v'+\\", "z" * 3000),
    *("\N{FULLWIDTH TILDE}", "\N{GRINNING FACE}"),
]
EDGE_CASE_VALUES = {
    "dur": [None, NAN, 0.0, -0.0, 1e-300, 2.5, -3.25, 1e15],
    "rate": [1.0, 1.0000001, 1.0000002, 1.0000003, NAN],
    "spkts": [None, 1],
    "dpkts": [None, 1],
    "sbytes": [0, 7, 2**52, -5],
    "sttl": [None, 0, 31, 32, 62, 128, 254, 255],
    "dttl": [-(2**62), 0, 2**62],
    "proto": LEVELS,
    "service": ["-", "dns", "infrequent", None],
    "is_ftp_login": [None, -3, 0, 1, 4],
    "ct_flw_http_mthd": [None, 0, 2],
    "ct_ftp_cmd": [
        *(" 2 ", "+2.0", "2e0", ".5", "5.", "-0"),
        *(
            None,
            "",
            " ",
            "1d",
            "0x2",
            "nan",
            "\t2",
            "2\n",
            "\N{ARABIC-INDIC DIGIT TWO}",
        ),
    ],
    "attack_cat": [None, "Flood", " flood", "__MISSING__", ""],
}


def make_edge_case_tables():
    rng = random.Random(7)
    return {
        "flows_train": _make_flows(rng, range(-20, 460, 2)),
        "flows_test": [
            *_make_flows(rng, range(70)),
            make_flow(2**62, state="ACC", label=1),
        ],
        "flow_feed": _make_feed(rng),
        "flow_splits": _make_splits(rng),
        **_make_model_tables(rng),
        **_make_file_tables(),
    }


def _make_flows(rng, ids):
    """Build skewed flows: a third share all features; the rest vary slightly and often repeat."""
    rows = []
    for row_id in ids:
        override_columns = rng.choices(
            [*EDGE_CASE_VALUES, "proto", "ct_ftp_cmd"], k=rng.choice([0, 1, 3])
        )
        overrides = {
            name: rng.choice(EDGE_CASE_VALUES[name]) for name in override_columns
        }
        rows.append(make_flow(row_id, label=int(rng.random() < 0.6), **overrides))
    rng.shuffle(rows)
    return rows


def _make_feed(rng):
    rows = []
    for row in _make_flows(rng, range(90)):
        boundary_offset = timedelta(microseconds=row["id"] % 2)
        captured_at = START + timedelta(minutes=30 * rng.randrange(9)) - boundary_offset
        delay = timedelta(minutes=rng.choice([-5, 0, 30, 60, 4000]))
        rows.append(
            row
            | {
                "captured_at": rng.choice([captured_at, captured_at, None]),
                "received_at": captured_at + delay,
                "label": rng.choice([0, 1, 1, None]),
            }
        )
    isolated_time = START + timedelta(days=9)
    rows.append(
        make_flow(90, label=None)
        | {"captured_at": isolated_time, "received_at": isolated_time}
    )
    return rows + rows[:15] + rows[:1] * 30


def _make_splits(rng):
    rows = []
    for n, row in enumerate(_make_flows(rng, range(620))):
        split = "train" if n < 500 else rng.choice(["val", "test"])
        overrides = {
            "flow_id": row["id"],
            "split": split,
            # 31 levels tie at the vocabulary cutoff, and `state` has no infrequent bucket.
            "proto": f"p{n % 31:02d}" if n < 310 else row["proto"],
            "service": [None, "", "a`b.c"][n % 3] if n < 40 else row["service"],
            "state": "fin" if split == "train" else rng.choice(["fin", "acc", None]),
            "sjit": None if split == "train" else 1.5,
            "djit": rng.choice([None, None, NAN, rng.random()]),
            "sload": rng.choice([None, *[rng.lognormvariate(0, 4)] * 6]),
            "is_ftp_login": 0,
            "ct_ftp_cmd": 0.5,
            "ct_flw_http_mthd": n % 2,
        }
        rows.append(row | overrides)
    return rows


def _make_model_tables(rng):
    ground_truth = [
        {
            "flow_id": n,
            "split": ["train", "val", "test"][n % 3],
            "label": int(n % 5 < 3),
            "attack_cat": rng.choice(EDGE_CASE_VALUES["attack_cat"]),
        }
        for n in range(60)
    ]
    runs = [
        (1, "forest", False, None),
        (2, "forest", True, None),
        (3, "forest", True, None),
        (4, "neural", False, "wide"),
        (5, "neural", True, "Wide"),
        (6, "logistic", False, "base"),
    ]
    predictions = []
    for run_id in range(1, 8):
        for n in range(63):
            # Run 5 scores only test, run 6 no attacks, run 4 all ties; run 7 is not in `model_runs`.
            if (run_id == 5 and n % 3 != 2) or (
                run_id == 6 and (n % 5 < 3 or n % 3 == 2)
            ):
                continue
            score = rng.choice([None, NAN, 0.0, 1.0, 0.5, rng.random(), rng.random()])
            predictions.append(
                {
                    "flow_id": n,
                    "run_id": run_id,
                    "prediction": 1 if run_id == 4 else rng.choice([None, 0, 0, 1, 1]),
                    "score": 0.3 if run_id == 4 else score,
                }
            )
    run_columns = ("run_id", "model", "ttl_included", "setting")
    return {
        "eval_labels": ground_truth,
        "model_runs": [dict(zip(run_columns, run, strict=True)) for run in runs],
        "model_scores": predictions + predictions[::4] + predictions[1:2] * 100,
    }


def _make_file_tables():
    def make_valid_csv(first_id, n_rows=2):
        return make_csv_text(
            make_flow(first_id + n, sbytes=first_id + n, label=n % 2)
            for n in range(n_rows)
        )

    reordered_columns = [
        *RAW_FLOW_SCHEMA.names[:5],
        *reversed(RAW_FLOW_SCHEMA.names[5:-2]),
        *RAW_FLOW_SCHEMA.names[-2:],
    ]
    edge_case_rows = [
        make_flow(None),
        make_flow(1, label=2),
        make_flow(1, label="NA"),
        make_flow(1, label=2**31),
        make_flow(1, spkts="1.0", rate="1d"),
        make_flow(None, sbytes=2**63),
        make_flow(1, dur="\t1"),
        make_flow(1, dur="Infinity"),
        make_flow(1, sbytes=" NA"),
        make_flow(
            " +7 ",
            sbytes=2**63 - 1,
            dur=" 1e3 ",
            rate=".5",
            proto=" TCP ",
            label=" 001",
        ),
        make_flow(
            7, dur="nan", spkts="None", proto="N/A", service='"x', attack_cat=None
        ),
        make_flow(7, proto="né\N{LINE SEPARATOR}x", label=1),
    ]
    lines = [*map(csv_line, edge_case_rows), "", "1,2", HEADER, " "]
    reordered_lines = [csv_line(row, reordered_columns) for row in edge_case_rows]
    files = {
        "plain.csv": (
            "train",
            9,
            [
                None,
                "<html>\n",
                make_valid_csv(10, 9),
                make_valid_csv(20, 9),
                make_valid_csv(10, 9),
            ],
        ),
        "revised.csv": (
            "train",
            2,
            [make_valid_csv(30), BOM + make_valid_csv(40).replace("\n", "\r\n")],
        ),
        "spoiled.csv": (
            "test",
            2,
            [make_valid_csv(10).replace("\n", "\r").rstrip(), make_valid_csv(50, 1)],
        ),
        "dropped.csv": ("test", 2, [make_valid_csv(60), None]),
        "faulty.csv": ("train", 16, ["\n".join([HEADER, *lines])]),
        "moved.csv": (
            "train",
            12,
            ["\n".join([",".join(reordered_columns), *reordered_lines])],
        ),
        "renamed.csv": ("train", 2, [make_valid_csv(70).replace("sbytes", "Sbytes")]),
        "twice.csv": ("train", 2, [make_valid_csv(70).replace("sbytes", "dbytes")]),
        "wider.csv": ("train", 0, [HEADER.replace("sbytes", "sbytes,extra")]),
        "no rows.csv": ("test", 0, [HEADER + "\n\n", HEADER]),
        "blank.csv": ("train", 0, [BOM, BOM + BOM + HEADER, "\n", ""]),
        "never.csv": ("train", 1, []),
        "lost.csv": ("test", 1, [None]),
        "_hidden+100%.csv.gz": ("train", 2, [make_valid_csv(80)]),
        "../é: [x]=1._COPYING_": ("test", 2, [make_valid_csv(90)]),
        "Plain.csv": (None, None, [make_valid_csv(10, 9)]),
        ".stray": (None, None, [""]),
    }
    deliveries = [
        (name, content)
        for name, (*_, contents) in files.items()
        for content in contents
    ]
    return {
        "expected_files": [
            {"file_name": name, "src": src, "expected_rows": n_rows}
            for name, (src, n_rows, _) in files.items()
            if src
        ],
        "file_deliveries": [
            {
                "delivery_id": n - 2,
                "file_name": name,
                "fetched_at": START,
                "content": content,
            }
            for n, (name, content) in reversed(list(enumerate(deliveries)))
        ],
    }
