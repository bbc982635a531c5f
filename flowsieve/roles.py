"""Column role definitions for labelled tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame

# Internal columns added by the library. They are never treated as predictors, so a raw table must
# not use these names.
RESERVED_COLUMNS = ("src", "split", "copies", "twin_id")


@dataclass(frozen=True)
class ColumnRoles:
    """Column roles for a table with a 0/1 target. Unlisted columns are numeric predictors.

    Attributes:
        row_id: Row ID column. Among duplicates, the row with the lowest ID is considered first.
        target: Label column; 1 is the positive class.
        categorical: String predictors, in encoding order.
        annotations: Label metadata. Part of the deduplication key, but never used as model input.
        leaks: Predictors that leak the target. They are stored but excluded from primary models.
        numerals: Numeric columns that may arrive as strings.
        zero_filled: Numeric columns where a missing value means no activity, i.e. zero.
        flags: Binary indicator columns that should not exceed 1.
        ignored: Columns excluded from both row comparison and modelling.
    """

    row_id: str
    target: str
    categorical: tuple[str, ...] = ()
    annotations: tuple[str, ...] = ()
    leaks: tuple[str, ...] = ()
    numerals: tuple[str, ...] = ()
    zero_filled: tuple[str, ...] = ()
    flags: tuple[str, ...] = ()
    ignored: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        role_columns = [
            names for role, names in vars(self).items() if role != "ignored"
        ]
        _reject_reserved_names({self.row_id, self.target}.union(*role_columns[2:]))

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> ColumnRoles:
        """Build roles from parsed JSON keyed by attribute name."""
        return cls(
            **{k: tuple(v) if isinstance(v, list) else v for k, v in config.items()}
        )

    def admit(self, raw_df: DataFrame) -> DataFrame:
        """Reject raw columns with reserved names, or drop them if they are listed in `ignored`."""
        _reject_reserved_names(set(raw_df.columns) - set(self.ignored))
        return raw_df.drop(*RESERVED_COLUMNS)

    def record(self, df: DataFrame) -> list[str]:
        """Return the deduplication key columns: predictors, annotations and target."""
        excluded = {self.row_id, *self.ignored, *RESERVED_COLUMNS}
        return [name for name in df.columns if name not in excluded]

    def predictors(self, df: DataFrame, include_leaks: bool = True) -> list[str]:
        """Return the predictor columns in schema order. Their values form a row's *pattern*."""
        excluded = {
            self.target,
            *self.annotations,
            *(() if include_leaks else self.leaks),
        }
        return [name for name in self.record(df) if name not in excluded]

    def numbers(self, df: DataFrame, include_leaks: bool = True) -> list[str]:
        """Return the numeric predictor columns in schema order."""
        return [
            name
            for name in self.predictors(df, include_leaks)
            if name not in self.categorical
        ]

    def categories(self, df: DataFrame, include_leaks: bool = True) -> list[str]:
        """Return the categorical predictor columns present in `df`, in `categorical` order."""
        predictor_columns = self.predictors(df, include_leaks)
        return [name for name in self.categorical if name in predictor_columns]


def _reject_reserved_names(names: set[str]) -> None:
    if conflicts := sorted(name for name in names if name.lower() in RESERVED_COLUMNS):
        raise ValueError(
            f"the column names {conflicts} are reserved for the library's own columns; "
            "rename these, or list them as ignored"
        )


# Column roles for raw network flows. The TTL columns leak the target because they identify the
# host that generated a flow; attack_cat is "Normal" if and only if the label is 0.
RAW_FLOWS = ColumnRoles(
    row_id="id",
    target="label",
    categorical=("proto", "service", "state"),
    annotations=("attack_cat",),
    leaks=("sttl", "dttl", "ct_state_ttl"),
    numerals=("ct_ftp_cmd",),
    zero_filled=("ct_flw_http_mthd", "is_ftp_login", "ct_ftp_cmd"),
    flags=("is_ftp_login",),
    ignored=("captured_at", "received_at"),
)

# Column roles for cleaned and split flows, whose IDs are unique across all splits.
STORED_FLOWS = replace(RAW_FLOWS, row_id="flow_id")
