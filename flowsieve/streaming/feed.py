"""Streaming jobs that prepare, encode and score the live feed of raw flows."""

from pyspark.sql import DataFrame

from flowsieve.features.transformers import FeatureTransformer
from flowsieve.functions.columns import column
from flowsieve.models.detector import Detector
from flowsieve.operators.cleaning import clean
from flowsieve.operators.duplicates import deduplicate
from flowsieve.operators.resends import deduplicate_by_key
from flowsieve.operators.twins import build_overlap_filter
from flowsieve.roles import RAW_FLOWS, ColumnRoles
from flowsieve.streaming.jobs import StreamJob, append_to_table, upsert_into_table


def prepare_records(
    feed: DataFrame, holdout: DataFrame, out_dir: str, roles: ColumnRoles = RAW_FLOWS
) -> StreamJob:
    """Upsert the feed's distinct labelled records, excluding any that overlap the raw holdout.

    Overlap is checked after deduplication, once heavily repeated records are reduced to one row.
    The holdout is cleaned, deduplicated and partitioned for this lookup only once.
    """
    labelled_df = clean(
        roles.admit(feed).filter(column(roles.target).isNotNull()), roles
    )
    deduplicated_df = deduplicate(labelled_df, roles).drop("copies")
    drop_overlap = build_overlap_filter(
        deduplicated_df, clean(roles.admit(holdout), roles), roles
    )
    return upsert_into_table(
        deduplicated_df, out_dir, roles.record(labelled_df), drop_overlap
    )


def encode_flows(
    feed: DataFrame,
    transformer: FeatureTransformer,
    out_dir: str,
    roles: ColumnRoles = RAW_FLOWS,
) -> StreamJob:
    """Encode flows with an already fitted transformer and append one row per flow ID."""
    return append_to_table(
        _deduplicate_flows(feed, roles), out_dir, transformer.transform
    )


def detect_attacks(
    feed: DataFrame, detector: Detector, out_dir: str, roles: ColumnRoles = RAW_FLOWS
) -> StreamJob:
    """Score flows and append one row per flow ID."""
    output_columns = [column(roles.row_id), column(roles.target), "score", "prediction"]
    return append_to_table(
        _deduplicate_flows(feed, roles),
        out_dir,
        lambda flows: detector.score(flows).select(*output_columns),
    )


def _deduplicate_flows(feed: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Clean flows and deduplicate by ID. Category lookups run later, where skew is measurable."""
    flows = clean(feed, roles).drop(*roles.annotations, *roles.ignored)
    return deduplicate_by_key(flows, [roles.row_id])
