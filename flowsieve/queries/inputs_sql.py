"""Shared SQL fragments for the DuckDB queries, which read each table as a view of the same name.

The queries favour readability over performance and share no logic with the Spark code.
"""

from flowsieve.schemas import RAW_FLOW_SCHEMA

_PREDICTORS = RAW_FLOW_SCHEMA.names[1:-2]
_DOUBLE_COLUMNS = [
    field.name for field in RAW_FLOW_SCHEMA if field.dataType.typeName() == "double"
]

CATEGORICAL_COLUMNS = ["proto", "service", "state"]
NUMERIC_COLUMNS = [name for name in _PREDICTORS if name not in CATEGORICAL_COLUMNS]
PRIMARY_COLUMNS = [
    name for name in _PREDICTORS if name not in ("sttl", "dttl", "ct_state_ttl")
]
PRIMARY_NUMERIC_COLUMNS = [name for name in NUMERIC_COLUMNS if name in PRIMARY_COLUMNS]
PATTERN_KEY = ", ".join(_PREDICTORS)
RECORD_KEY = f"{PATTERN_KEY}, attack_cat, label"
THRESHOLDS = "unnest([32, 63, 128, 200, 254])"
WHITESPACE_REGEX = r"[\t-\r\x{85}\p{Z}]"


def render_per_column(template: str, columns: list[str]) -> str:
    """Substitute each column name for `{c}` in the template and join the results with commas."""
    return ", ".join(template.replace("{c}", name) for name in columns)


def normalize_sql(text: str) -> str:
    return f"lower(regexp_replace({text}, '^{WHITESPACE_REGEX}+|{WHITESPACE_REGEX}+$', '', 'g'))"


def is_numeral(text: str) -> str:
    return rf"regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"


def is_whole(text: str) -> str:
    return rf"regexp_full_match({text}, ' *[+-]?\d+ *')"


def count_if_sql(condition: str) -> str:
    """Build a SQL aggregate that counts the rows matching the condition."""
    return f"count(*) FILTER (WHERE {condition})"


def share(numerator: str, denominator: str) -> str:
    """Build a SQL ratio that evaluates to 0 on null input or division by zero."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def cells(
    columns: list[str], value_template: str = "{c}::DOUBLE", alias: str = "value"
) -> str:
    """Build SELECT expressions that unpivot columns into rows of name, position and value."""
    return (
        f"unnest({columns}) AS column_name, unnest(range({len(columns)})) AS place, "
        f"unnest([{render_per_column(value_template, columns)}]) AS {alias}"
    )


FTP_COMMANDS = f"CASE WHEN {is_numeral('ct_ftp_cmd')} THEN trim(ct_ftp_cmd)::DOUBLE END"

# Detect NaN by casting to string: DuckDB evaluates `isnan` from Parquet statistics, which omit NaN.
_WITHOUT_NAN = "if(ends_with({c}::VARCHAR, 'nan'), NULL, {c}) AS {c}"
_NAN_AS_NULL = render_per_column(_WITHOUT_NAN, _DOUBLE_COLUMNS)

# CTE `raw`: the union of train and test, tagged by `src`, with NaN replaced by null.
RAW = f"""
raw AS (
    SELECT * REPLACE ({_NAN_AS_NULL})
    FROM (SELECT 'train' AS src, * FROM flows_train UNION ALL SELECT 'test', * FROM flows_test)
)"""

_CLEANING = f"""
    coalesce({FTP_COMMANDS}, 0) AS ct_ftp_cmd,
    coalesce(ct_flw_http_mthd, 0) AS ct_flw_http_mthd,
    least(coalesce(is_ftp_login, 0), 1) AS is_ftp_login,
    {render_per_column(normalize_sql("{c}") + " AS {c}", CATEGORICAL_COLUMNS)}"""

# CTE `clean`: `raw` with the cleaning rules applied.
CLEAN = f"{RAW}, clean AS (SELECT * REPLACE ({_CLEANING}) FROM raw)"

# CTE `feed`: the flow feed, cleaned and deduplicated.
FEED = (
    f"feed AS (SELECT DISTINCT * REPLACE ({_NAN_AS_NULL}, {_CLEANING}) FROM flow_feed)"
)

# CTE `stored`: the stored splits, with NaN replaced by null.
STORED = f"stored AS (SELECT * REPLACE ({_NAN_AS_NULL}) FROM flow_splits)"

# CTE `scored`: deduplicated model outputs joined to the ground truth, with NaN replaced by null.
SCORED = f"""
scored AS (
    SELECT DISTINCT * REPLACE ({render_per_column(_WITHOUT_NAN, ["score"])})
    FROM model_scores JOIN eval_labels USING (flow_id)
)"""

# Confusion matrix aggregates and the metrics derived from them.
CONFUSION = f"""
    {count_if_sql("label = 1 AND prediction = 1")} AS tp, {count_if_sql("label = 0 AND prediction = 1")} AS fp,
    {count_if_sql("label = 1 AND prediction = 0")} AS fn, {count_if_sql("label = 0 AND prediction = 0")} AS tn"""
ACCURACY = share("tp + tn", "tp + fp + fn + tn")
PRECISION = share("tp", "tp + fp")
RECALL = share("tp", "tp + fn")
F1 = share("2 * tp", "2 * tp + fp + fn")
