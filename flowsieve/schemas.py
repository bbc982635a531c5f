"""Explicit schemas for the flow tables, so batch and streaming readers avoid schema inference."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_WHOLE = LongType()
_REAL = DoubleType()
_LABEL, _INSTANT = IntegerType(), TimestampType()

# The 42 predictors of a raw flow, in file order.
_PREDICTORS = {
    "dur": _REAL,
    "proto": _TEXT,
    "service": _TEXT,
    "state": _TEXT,
    "spkts": _WHOLE,
    "dpkts": _WHOLE,
    "sbytes": _WHOLE,
    "dbytes": _WHOLE,
    "rate": _REAL,
    "sttl": _WHOLE,
    "dttl": _WHOLE,
    "sload": _REAL,
    "dload": _REAL,
    "sloss": _WHOLE,
    "dloss": _WHOLE,
    "sinpkt": _REAL,
    "dinpkt": _REAL,
    "sjit": _REAL,
    "djit": _REAL,
    "swin": _WHOLE,
    "stcpb": _WHOLE,
    "dtcpb": _WHOLE,
    "dwin": _WHOLE,
    "tcprtt": _REAL,
    "synack": _REAL,
    "ackdat": _REAL,
    "smean": _WHOLE,
    "dmean": _WHOLE,
    "trans_depth": _WHOLE,
    "response_body_len": _WHOLE,
    "ct_srv_src": _WHOLE,
    "ct_state_ttl": _WHOLE,
    "ct_dst_ltm": _WHOLE,
    "ct_src_dport_ltm": _WHOLE,
    "ct_dst_sport_ltm": _WHOLE,
    "ct_dst_src_ltm": _WHOLE,
    "is_ftp_login": _WHOLE,
    "ct_ftp_cmd": _TEXT,
    "ct_flw_http_mthd": _WHOLE,
    "ct_src_ltm": _WHOLE,
    "ct_srv_dst": _WHOLE,
    "is_sm_ips_ports": _WHOLE,
}
_CLEAN_PREDICTORS = _PREDICTORS | {"ct_ftp_cmd": _REAL}


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


RAW_FLOW_SCHEMA = _build_schema(
    id=_WHOLE, **_PREDICTORS, attack_cat=_TEXT, label=_LABEL
)

TABLE_SCHEMAS = {
    "flows_train": RAW_FLOW_SCHEMA,
    "flows_test": RAW_FLOW_SCHEMA,
    "flow_feed": _build_schema(
        id=_WHOLE,
        captured_at=_INSTANT,
        received_at=_INSTANT,
        **_PREDICTORS,
        attack_cat=_TEXT,
        label=_LABEL,
    ),
    "flow_splits": _build_schema(
        flow_id=_WHOLE, split=_TEXT, **_CLEAN_PREDICTORS, label=_LABEL
    ),
    "eval_labels": _build_schema(
        flow_id=_WHOLE, split=_TEXT, label=_LABEL, attack_cat=_TEXT
    ),
    "model_runs": _build_schema(
        run_id=_WHOLE, model=_TEXT, ttl_included=BooleanType(), setting=_TEXT
    ),
    "model_scores": _build_schema(
        flow_id=_WHOLE, run_id=_WHOLE, prediction=_LABEL, score=_REAL
    ),
    "expected_files": _build_schema(file_name=_TEXT, src=_TEXT, expected_rows=_WHOLE),
    "file_deliveries": _build_schema(
        delivery_id=_WHOLE, file_name=_TEXT, fetched_at=_INSTANT, content=_TEXT
    ),
}
