"""DuckDB reference SQL for the encoding queries."""

from flowsieve.defaults import SPLITS
from flowsieve.queries.inputs_sql import (
    CATEGORICAL_COLUMNS,
    CLEAN,
    NUMERIC_COLUMNS,
    PRIMARY_NUMERIC_COLUMNS,
    STORED,
    cells,
    render_per_column,
    count_if_sql,
)

_LEVEL = "coalesce({c}, '__missing__')"
_TRAIN = "stored WHERE split = 'train'"


def _numeric_stats_sql(relation: str) -> str:
    return f"""
    SELECT column_name, place, {count_if_sql("value IS NULL")} AS missing, median,
        quantile_cont(coalesce(value, median), 0.25) AS q1,
        quantile_cont(coalesce(value, median), 0.75) AS q3, if(q3 = q1, 1, q3 - q1) AS scale
    FROM (
        SELECT *, median(value) OVER (PARTITION BY column_name) AS median
        FROM (SELECT {cells(NUMERIC_COLUMNS)} FROM {relation})
    )
    WHERE median IS NOT NULL GROUP BY column_name, place, median"""


def _level_stats_sql(relation: str) -> str:
    return f"""
    SELECT *, row_number() OVER (PARTITION BY place ORDER BY level) - 1.0::DOUBLE AS code,
        row_number() OVER (PARTITION BY place ORDER BY train_rows DESC, level DESC) AS position,
        train_rows >= 10 AND position <= 29 AS kept,
        column_name || '_' || if(kept, level, 'infrequent') AS feature
    FROM (
        SELECT column_name, place, level, count(*) AS train_rows
        FROM (SELECT {cells(CATEGORICAL_COLUMNS, _LEVEL, "level")} FROM {relation}) GROUP BY ALL
    )"""


# CTEs fitted on train: numeric `stats`, categorical `levels`, and `slots` (one row per indicator).
FITTED = f"""{STORED},
stats AS ({_numeric_stats_sql(_TRAIN)}),
levels AS ({_level_stats_sql(_TRAIN)}),
slots AS (
    SELECT DISTINCT column_name, place, if(kept, level, NULL) AS level, feature FROM levels
)"""

_MEDIAN = "(SELECT median FROM stats WHERE column_name = '{c}')"
_SCALE = "(SELECT scale FROM stats WHERE column_name = '{c}')"
_IMPUTED = (
    f"CASE WHEN {_MEDIAN} IS NOT NULL THEN coalesce({{c}}, {_MEDIAN}) END AS {{c}}"
)
_SCALED = f"(coalesce({{c}}, {_MEDIAN}) - {_MEDIAN}) / {_SCALE} AS {{c}}"
_ORDINAL_CODE = f"coalesce((SELECT code FROM levels WHERE column_name = '{{c}}' AND level = {_LEVEL}), -1)"
_RETAINED_LEVEL = (
    f"(SELECT level FROM slots WHERE column_name = '{{c}}' AND level = {_LEVEL})"
)
_ONE_HOT_LEVELS = "(SELECT list(level ORDER BY level NULLS LAST) FROM slots WHERE column_name = '{c}')"
_ONE_HOT_VECTOR = (
    "[(slot IS NOT DISTINCT FROM {c}_kept)::DOUBLE FOR slot IN coalesce({c}_slots, [])]"
)

# SELECT list for the primary tree features. Requires the FITTED CTEs.
TREE_FEATURES = f"{render_per_column(_IMPUTED, PRIMARY_NUMERIC_COLUMNS)}, {render_per_column(_ORDINAL_CODE + ' AS {c}', CATEGORICAL_COLUMNS)}"


def _linear_features_sql(key_cols: str, numeric_cols: list[str], relation: str) -> str:
    lookups = render_per_column(
        f"{_RETAINED_LEVEL} AS {{c}}_kept, {_ONE_HOT_LEVELS} AS {{c}}_slots",
        CATEGORICAL_COLUMNS,
    )
    return f"""
    SELECT {key_cols}, {render_per_column(_SCALED, numeric_cols)},
        list_concat({render_per_column(_ONE_HOT_VECTOR, CATEGORICAL_COLUMNS)}) AS indicators, label
    FROM (SELECT *, {lookups} FROM {relation})"""


_PRIMARY_LINEAR = _linear_features_sql(
    "flow_id, split", PRIMARY_NUMERIC_COLUMNS, "stored"
)

APPLY_LINEAR_ARTIFACT = f"WITH {FITTED} {_PRIMARY_LINEAR}"

APPLY_TREE_ARTIFACT = (
    f"WITH {FITTED} SELECT flow_id, split, {TREE_FEATURES}, label FROM stored"
)

FEATURIZE_RAW_FLOWS = f"""
WITH {FITTED}, {CLEAN} {_linear_features_sql("id", NUMERIC_COLUMNS, "clean WHERE src = 'train'")}
"""

IMPUTE_MODEL_INPUTS = f"""
WITH {FITTED}
SELECT flow_id, split, {render_per_column(_IMPUTED, PRIMARY_NUMERIC_COLUMNS)},
    {render_per_column(_LEVEL + " AS {c}", CATEGORICAL_COLUMNS)}, label
FROM stored
"""

ROBUST_SCALE = f"WITH {FITTED} SELECT flow_id, split, {render_per_column(_SCALED, NUMERIC_COLUMNS)} FROM stored"

FIT_ROBUST_SCALER = f"WITH {FITTED} SELECT * EXCLUDE (place) FROM stats"

REFIT_LEAK_GAP = f"""
WITH {FITTED}, leaky AS ({_numeric_stats_sql("stored")})
SELECT column_name, stats.median AS train_median, stats.scale AS train_scale,
    leaky.median AS all_median, leaky.scale AS all_scale
FROM stats JOIN leaky USING (column_name)
"""

FITTED_STATE_STORE = f"""
WITH {FITTED}
SELECT column_name, 'median' AS kind, '' AS level, median AS value FROM stats
UNION ALL SELECT column_name, 'scale', '', scale FROM stats
UNION ALL SELECT column_name, 'count', level, train_rows FROM levels
UNION ALL SELECT column_name, 'code', level, code FROM levels
"""

FOLD_RARE_LEVELS = f"WITH {FITTED} SELECT * EXCLUDE (place, code) FROM levels"

_FEATURE = """(
    SELECT feature FROM slots WHERE column_name = '{c}' AND level IS NOT DISTINCT FROM {c}_kept
) AS {c}_feature"""

ONE_HOT_ENCODE = f"""
WITH {FITTED}
SELECT flow_id, split, {render_per_column(_FEATURE, CATEGORICAL_COLUMNS)}
FROM (SELECT *, {render_per_column(_RETAINED_LEVEL + " AS {c}_kept", CATEGORICAL_COLUMNS)} FROM stored)
"""

LEVEL_COVERAGE = f"""
WITH {FITTED}
SELECT split, column_name, {count_if_sql("kept")} AS kept_rows, {count_if_sql("NOT kept")} AS folded_rows,
    {count_if_sql("kept IS NULL")} AS unseen_rows,
    count(DISTINCT level) FILTER (WHERE kept IS NULL) AS unseen_levels
FROM (SELECT split, {cells(CATEGORICAL_COLUMNS, _LEVEL, "level")} FROM stored)
LEFT JOIN levels USING (column_name, level) GROUP BY split, column_name
"""

ORDINAL_ENCODE = f"""
WITH {CLEAN}, levels AS ({_level_stats_sql("clean WHERE src = 'train'")})
SELECT id, {render_per_column(_ORDINAL_CODE + " AS {c}_code", CATEGORICAL_COLUMNS)} FROM clean WHERE src = 'test'
"""

# The `outputs` CTE lists each artifact's features; `block`, `place` and `level` define their order.
_OUTPUTS = f"""{FITTED},
artifacts AS (
    SELECT 'preprocess_' || kind || suffix AS artifact, kind, suffix != '' AS ttl_included
    FROM (SELECT *, unnest(['', '_with_ttl']) AS suffix FROM (VALUES ('linear'), ('tree')) k(kind))
),
parts AS (
    SELECT unnest(['linear', 'tree']) AS kind, 0 AS block, place, NULL AS level,
        column_name AS feature, column_name
    FROM stats
    UNION ALL SELECT 'linear', 1, place, level, feature, column_name FROM slots
    UNION ALL SELECT 'tree', 1, unnest(range(3)), NULL, unnest({CATEGORICAL_COLUMNS}), unnest({CATEGORICAL_COLUMNS})
),
outputs AS (
    FROM artifacts JOIN parts USING (kind)
    WHERE ttl_included OR column_name NOT IN ('sttl', 'dttl', 'ct_state_ttl')
)"""

FEATURE_NAMES = f"""
WITH {_OUTPUTS}
SELECT artifact,
    (row_number() OVER (PARTITION BY artifact ORDER BY block, place, level NULLS LAST) - 1)::INT
        AS position,
    feature, column_name
FROM outputs
"""

FIT_FEATURE_ARTIFACTS = f"""
WITH {_OUTPUTS}
SELECT artifact, ttl_included, NOT ttl_included AS is_primary,
    (SELECT count(*) FROM outputs WHERE artifact = artifacts.artifact)::INT AS n_features_out,
    {render_per_column("(SELECT count(*) FROM stored WHERE split = '{c}') AS {c}_rows", list(SPLITS))},
    0::BIGINT AS missing_cells
FROM artifacts
"""

VALIDATE_FEATURES = f"""
WITH {FITTED},
vectors AS (
    SELECT split, [x FOR x IN [{render_per_column("{c}", PRIMARY_NUMERIC_COLUMNS)}] IF x IS NOT NULL] || indicators AS v
    FROM ({_PRIMARY_LINEAR})
)
SELECT split, position, count(*) AS n_rows, {count_if_sql("value IS NULL OR isnan(value)")} AS missing,
    min(value) AS min_value, max(value) AS max_value
FROM (SELECT split, unnest(range(len(v)))::INT AS position, unnest(v) AS value FROM vectors)
GROUP BY ALL
"""
