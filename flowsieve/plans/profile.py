"""Read-only profiling of the raw train and test tables, used to inform cleaning decisions."""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsieve.defaults import LEAK_THRESHOLDS
from flowsieve.functions.columns import column, format_columns_sql, alias_columns
from flowsieve.functions.metrics import total
from flowsieve.operators.cleaning import get_string_columns
from flowsieve.operators.duplicates import unpack_pattern
from flowsieve.operators.levels import (
    compute_category_cardinality,
    compare_levels,
    sort_train_levels,
)
from flowsieve.operators.overlap import count_records
from flowsieve.operators.profile import (
    CLASS_NAMES,
    count_values_by_class,
    compute_histogram,
    get_top_values,
)
from flowsieve.roles import RAW_FLOWS, ColumnRoles
from flowsieve.session import run_concurrently
from flowsieve.sources.folders import VersionedFolder, write_json
from flowsieve.sources.scratch import checkpoint
from flowsieve.sources.tables import create_small_df, write_report

_SOURCES = ("train", "test")
_WHOLE_TABLE = "*"
_SUMMARY_SCHEMA = "measure string, src string, column_name string, value double"
_MISSING_FIELDS = (
    "src",
    "column_name",
    "missing",
    "missing_attacks",
    "share",
    "position",
)
_DUPLICATE_FIELDS = ("src", "rows", "duplicates", "duplicate_share", "overlap")

Sections = dict[str, list[dict]]


def profile(
    train: DataFrame, test: DataFrame, report_dir: str, roles: ColumnRoles = RAW_FLOWS
) -> DataFrame:
    """Write the profiling report and return its summary (`measure`, `src`, `column_name`, `value`).

    The report folder contains `summary`, the sorted `train_levels`, and `report.json`. The JSON
    sections have a few rows per column regardless of table size: class balance, missing values,
    duplicates, cardinality, and top values, histograms and threshold rules for the leakage columns.
    """
    train, test = roles.admit(train), roles.admit(test)
    spark = train.sparkSession
    leak_cols = [name for name in roles.leaks if name in roles.numbers(train)]
    with VersionedFolder(spark, report_dir).publish() as path:
        record_sections, level_sections, value_counts = run_concurrently(
            spark,
            lambda: _build_record_sections(train, test, roles),
            lambda: _build_level_sections(train, test, roles, path),
            lambda: (
                checkpoint(count_values_by_class(train, leak_cols, roles.target))
                if leak_cols
                else None
            ),
        )
        leak_sections = (
            _build_leak_sections(value_counts, leak_cols[0], record_sections)
            if leak_cols
            else {"leak_rules": []}
        )
        sections = record_sections | level_sections | leak_sections
        write_json(spark, f"{path}/report.json", {"columns": train.columns, **sections})
        summary_rows = [
            (*key, float(value))
            for *key, value in _generate_summary_rows(train, test, sections)
        ]
        summary = create_small_df(spark, summary_rows, _SUMMARY_SCHEMA)
        return write_report(summary.coalesce(1), f"{path}/summary")


def _collect_sections(**tables: DataFrame) -> Sections:
    return {
        name: [row.asDict() for row in sorted(df.collect())]
        for name, df in tables.items()
    }


def _build_record_sections(
    train: DataFrame, test: DataFrame, roles: ColumnRoles
) -> Sections:
    """Class balance, missing values, copies and shared rows of both tables, from a single pass."""
    columns = roles.record(train)
    label = column(roles.target)
    id_is_null = column(roles.row_id).isNull()
    null_id_aggs = {
        f"{src}_no_id": F.count_if((F.col("src") == src) & id_is_null)
        for src in _SOURCES
    }
    records = count_records(train, test, roles, *alias_columns(**null_id_aggs))
    records = unpack_pattern(records, [*columns, "in_train", "in_test", *null_id_aggs])
    aggs = {name: total(name) for name in null_id_aggs}
    for src, other_src in (_SOURCES, _SOURCES[::-1]):
        aggs[f"{src}_rows"] = total(f"in_{src}")
        aggs[f"{src}_records"] = F.count_if(F.col(f"in_{src}") > 0)
        aggs[f"{src}_overlap"] = total(f"in_{src}", F.col(f"in_{other_src}") > 0)

    # Pre-aggregate by null mask, then explode the mask to aggregate by column. An extra trailing
    # bit is always set and yields the totals.
    null_mask = F.expr(
        f"concat({format_columns_sql('IF({c} IS NULL, "1", "0")', columns)}, '1') AS gaps"
    )
    count_rows = (
        records.groupBy(
            F.when(label.isin(*CLASS_NAMES), label.cast("int")).alias("label"),
            null_mask,
        )
        .agg(*alias_columns(**aggs))
        .select("*", F.posexplode(F.split("gaps", "")).alias("place", "is_gap"))
        .filter("is_gap = '1'")
        .groupBy("label", "place")
        .agg(*(F.sum(name).alias(name) for name in aggs))
        .collect()
    )

    def sum_counts(
        name: str, col_index: int = len(columns), label: int | None = None
    ) -> int:
        return sum(
            r[name]
            for r in count_rows
            if r.place == col_index and label in (None, r.label)
        )

    balance = [
        {"label": value, "class_name": name} for value, name in CLASS_NAMES.items()
    ]
    sections = {"class_balance": balance, "missing": [], "duplicates": []}
    for src in _SOURCES:
        sum_rows = partial(sum_counts, f"{src}_rows")
        denominator = max(sum_rows(), 1)
        n_duplicates = sum_rows() - sum_counts(f"{src}_records")
        for entry in balance:
            count = sum_rows(label=entry["label"])
            entry |= {f"{src}_rows": count, f"{src}_share": count / denominator}
        null_counters = {name: partial(sum_rows, i) for i, name in enumerate(columns)}
        null_counters[roles.row_id] = partial(sum_counts, f"{src}_no_id")
        ranked = sorted(
            (-count(), name, count) for name, count in null_counters.items() if count()
        )
        for position, (_, name, count) in enumerate(ranked, 1):
            values = src, name, count(), count(label=1), count() / denominator, position
            sections["missing"].append(dict(zip(_MISSING_FIELDS, values, strict=True)))
        values = (
            src,
            sum_rows(),
            n_duplicates,
            n_duplicates / denominator,
            sum_counts(f"{src}_overlap"),
        )
        sections["duplicates"].append(dict(zip(_DUPLICATE_FIELDS, values, strict=True)))
    return sections


def _build_level_sections(
    train: DataFrame, test: DataFrame, roles: ColumnRoles, path: str
) -> Sections:
    columns = roles.categories(train)
    comparison = checkpoint(compare_levels(train, test, columns))
    write_report(sort_train_levels(comparison), f"{path}/train_levels")
    return _collect_sections(
        cardinality=compute_category_cardinality(comparison, columns)
    )


def _build_leak_sections(
    value_counts: DataFrame, leak_col: str, record_sections: Sections
) -> Sections:
    """Build the leakage sections from the `count_values_by_class` output and the class counts."""
    leak_counts = value_counts.filter(F.col("column_name") == leak_col)
    flagged_aggs = [
        F.array(
            *(
                total("n_rows", F.expr(f"label = {n} AND value >= {t}"))
                for n in CLASS_NAMES
            )
        )
        for t in LEAK_THRESHOLDS
    ]
    flagged_counts, top_values, histograms = run_concurrently(
        value_counts.sparkSession,
        leak_counts.agg(*flagged_aggs).first,
        lambda: _collect_sections(leak_top_values=get_top_values(value_counts)),
        lambda: _collect_sections(leak_histograms=compute_histogram(value_counts)),
    )
    n_rows = record_sections["duplicates"][0]["rows"]
    n_normal = record_sections["class_balance"][0]["train_rows"]
    n_correct = [
        n_normal - false_pos + true_pos for false_pos, true_pos in flagged_counts
    ]
    rules = [
        {
            "n_rows": n_rows,
            "threshold": threshold,
            "flagged": sum(flagged_counts[i]),
            "correct": n_correct[i],
            "accuracy": n_correct[i] / max(n_rows, 1),
            "is_best": i == n_correct.index(max(n_correct)) and n_correct[i] > 0,
            "column_name": leak_col,
        }
        for i, threshold in enumerate(LEAK_THRESHOLDS)
    ]
    return {"leak_rules": rules} | top_values | histograms


def _generate_summary_rows(
    train: DataFrame, test: DataFrame, sections: Sections
) -> Iterator[tuple]:
    duplicates = {row["src"]: row for row in sections["duplicates"]}
    for src, df in zip(_SOURCES, (train, test), strict=True):
        yield "rows", src, _WHOLE_TABLE, duplicates[src]["rows"]
        yield "columns", src, _WHOLE_TABLE, len(df.columns)
        yield "duplicates", src, _WHOLE_TABLE, duplicates[src]["duplicates"]
        for row in sections["class_balance"]:
            yield row["class_name"], src, _WHOLE_TABLE, row[f"{src}_rows"]
        for row in sections["cardinality"]:
            yield "levels", src, row["column_name"], row[f"{src}_levels"]
            yield "own_levels", src, row["column_name"], row[f"{src}_only"]

    yield "overlap", "train", _WHOLE_TABLE, duplicates["train"]["overlap"]
    for row in sections["missing"]:
        if row["src"] == "train":
            yield "missing", "train", row["column_name"], row["missing"]
    for name in get_string_columns(train):
        yield "text_column", "train", name, 1
    if sections["leak_rules"]:
        best_rule = max(sections["leak_rules"], key=lambda rule: rule["correct"])
        yield "best_threshold", "train", best_rule["column_name"], best_rule[
            "threshold"
        ]
        yield "best_accuracy", "train", best_rule["column_name"], best_rule["accuracy"]
