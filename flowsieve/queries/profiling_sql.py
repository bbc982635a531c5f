"""DuckDB SQL equivalents of the profiling queries."""

from flowsieve.queries.inputs_sql import (
    CATEGORICAL_COLUMNS,
    CLEAN,
    FTP_COMMANDS,
    NUMERIC_COLUMNS,
    RAW,
    RECORD_KEY,
    WHITESPACE_REGEX,
    STORED,
    cells,
    is_numeral,
    normalize_sql,
    share,
    count_if_sql,
)
from flowsieve.queries.leakage_sql import OVERLAP_COUNT, THRESHOLD_SWEEP
from flowsieve.schemas import RAW_FLOW_SCHEMA

_SOURCES = ("train", "test")
_TEXT_COLUMNS = [*CATEGORICAL_COLUMNS, "ct_ftp_cmd", "attack_cat"]
_LEVELS_CTE = f"{RAW}, levels AS (SELECT src, {cells(CATEGORICAL_COLUMNS, normalize_sql('{c}'), 'level')} FROM raw)"
_ROW_COUNTS_BY_SOURCE = f"""{count_if_sql("src = 'train'")} AS train_rows, {count_if_sql("src = 'test'")} AS test_rows"""
_DUPLICATE_STATS = f"""
    coalesce(sum(copies), 0)::BIGINT AS n_rows, count(*) AS distinct_rows,
    n_rows - distinct_rows AS surplus, {share("surplus", "n_rows")} AS surplus_share,
    max(copies) AS largest_group"""
_RECORD_COUNTS_CTE = f"{RAW}, copies AS (SELECT src, {RECORD_KEY}, count(*) AS copies FROM raw GROUP BY ALL)"

TABLE_SHAPE = " UNION ALL ".join(
    f"""SELECT '{src}' AS src, (SELECT count(*) FROM flows_{src}) AS n_rows,
        count(*)::INT AS n_columns, list(column_name) AS column_names FROM (DESCRIBE flows_{src})"""
    for src in _SOURCES
)

CLASS_BALANCE = f"""
WITH {RAW}
SELECT label, class_name,
    {count_if_sql("src = 'train'")} AS train_rows,
    {share("train_rows", "(SELECT count(*) FROM flows_train)")} AS train_share,
    {count_if_sql("src = 'test'")} AS test_rows,
    {share("test_rows", "(SELECT count(*) FROM flows_test)")} AS test_share
FROM (VALUES (0, 'normal'), (1, 'attack')) AS classes(label, class_name) LEFT JOIN raw USING (label)
GROUP BY label, class_name
"""

TEXT_COLUMN_AUDIT = " UNION ALL ".join(
    f"""SELECT '{src}' AS src, '{name}' AS column_name, {count_if_sql(f"{name} IS NULL")} AS "nulls",
        {count_if_sql(f"regexp_full_match({name}, '{WHITESPACE_REGEX}*')")} AS blanks,
        {count_if_sql(is_numeral(name))} AS numerals, count({name}) - blanks - numerals AS others
    FROM flows_{src}"""
    for src in _SOURCES
    for name in _TEXT_COLUMNS
)

MISSING_PROFILE = f"""
WITH {RAW}, gaps AS (SELECT src, label, {cells(RAW_FLOW_SCHEMA.names, "{c} IS NULL", "gap")} FROM raw),
counts AS (
    SELECT src, column_name, {count_if_sql("gap")} AS missing,
        {count_if_sql("gap AND label = 1")} AS missing_attacks, missing / count(*) AS share
    FROM gaps GROUP BY src, column_name
)
SELECT *, (row_number() OVER (PARTITION BY src ORDER BY missing DESC, column_name))::INT AS position
FROM counts WHERE missing > 0
"""

NUMERIC_RANGES = f"""
WITH {RAW}, parsed AS (SELECT * REPLACE ({FTP_COMMANDS} AS ct_ftp_cmd) FROM raw),
wanted AS (SELECT src, unnest({NUMERIC_COLUMNS}) AS column_name FROM (VALUES ('train'), ('test')) AS s(src))
SELECT src, column_name, count(value) AS present, min(value) AS min_value, max(value) AS max_value
FROM wanted LEFT JOIN (SELECT src, {cells(NUMERIC_COLUMNS)} FROM parsed) USING (src, column_name)
GROUP BY ALL
"""

DUPLICATE_PROFILE = f"WITH {_RECORD_COUNTS_CTE} " + " UNION ALL ".join(
    f"SELECT '{src}' AS src, {_DUPLICATE_STATS} FROM copies WHERE src = '{src}'"
    for src in _SOURCES
)

DUPLICATES_BY_FAMILY = f"""
WITH {_RECORD_COUNTS_CTE}
SELECT src, coalesce({normalize_sql("attack_cat")}, '__missing__') AS family, {_DUPLICATE_STATS}
FROM copies GROUP BY src, family
"""

CATEGORY_DRIFT = f"""
WITH {_LEVELS_CTE},
counts AS (
    SELECT column_name, coalesce(level, '__missing__') AS level, {_ROW_COUNTS_BY_SOURCE}
    FROM levels GROUP BY ALL
)
SELECT *,
    CASE WHEN train_rows = 0 THEN 'test_only' WHEN test_rows = 0 THEN 'train_only' ELSE 'both' END
        AS presence,
    CASE WHEN train_rows > 0
        THEN row_number() OVER (PARTITION BY column_name, train_rows > 0 ORDER BY level)
    END AS train_position
FROM counts
"""

CATEGORY_CARDINALITY = f"""
WITH {_LEVELS_CTE}, counts AS (SELECT column_name, level, {_ROW_COUNTS_BY_SOURCE} FROM levels GROUP BY ALL)
SELECT column_name,
    {count_if_sql("train_rows > 0")} AS train_levels, {count_if_sql("test_rows > 0")} AS test_levels,
    {count_if_sql("test_rows = 0")} AS train_only, {count_if_sql("train_rows = 0")} AS test_only
FROM (SELECT unnest({CATEGORICAL_COLUMNS}) AS column_name) LEFT JOIN counts USING (column_name) GROUP BY ALL
"""

SORTED_LEVELS = f"""
WITH {_LEVELS_CTE}
SELECT column_name, level, count(*) AS train_rows FROM levels WHERE src = 'train'
GROUP BY ALL ORDER BY column_name, level NULLS FIRST
"""

PROFILE_REPORT = f"""
WITH sizes AS ({DUPLICATE_PROFILE}), classes AS ({CLASS_BALANCE}),
cardinality AS ({CATEGORY_CARDINALITY}),
best AS (FROM ({THRESHOLD_SWEEP}) ORDER BY correct DESC, threshold LIMIT 1)
SELECT 'rows' AS measure, src, '*' AS column_name, n_rows::DOUBLE AS value FROM sizes
UNION ALL SELECT 'columns', src, '*', 45 FROM sizes
UNION ALL SELECT 'duplicates', src, '*', surplus FROM sizes
UNION ALL SELECT class_name, 'train', '*', train_rows FROM classes
UNION ALL SELECT class_name, 'test', '*', test_rows FROM classes
UNION ALL SELECT 'levels', 'train', column_name, train_levels FROM cardinality
UNION ALL SELECT 'levels', 'test', column_name, test_levels FROM cardinality
UNION ALL SELECT 'own_levels', 'train', column_name, train_only FROM cardinality
UNION ALL SELECT 'own_levels', 'test', column_name, test_only FROM cardinality
UNION ALL SELECT 'overlap', 'train', '*', train_rows FROM ({OVERLAP_COUNT})
UNION ALL SELECT 'missing', src, column_name, missing FROM ({MISSING_PROFILE}) WHERE src = 'train'
UNION ALL SELECT 'text_column', 'train', unnest({_TEXT_COLUMNS}), 1
UNION ALL SELECT 'best_threshold', 'train', 'sttl', threshold FROM best
UNION ALL SELECT 'best_accuracy', 'train', 'sttl', accuracy FROM best
"""

NUMERIC_DRIFT = f"""
WITH {CLEAN},
subsets AS (
    SELECT *, unnest(['all', if(label = 1, 'attack', 'normal')]) AS subset
    FROM (SELECT src, label, {cells(NUMERIC_COLUMNS)} FROM clean) WHERE value IS NOT NULL
),
gaps AS (
    SELECT column_name, subset, value,
        {count_if_sql("src = 'train'")} OVER whole AS n_train,
        {count_if_sql("src = 'test'")} OVER whole AS n_test,
        abs({count_if_sql("src = 'train'")} OVER (whole ORDER BY value) * n_test
            - {count_if_sql("src = 'test'")} OVER (whole ORDER BY value) * n_train) AS gap
    FROM subsets WINDOW whole AS (PARTITION BY column_name, subset)
),
widest AS (SELECT DISTINCT ON (column_name, subset) * FROM gaps ORDER BY gap DESC, value),
wanted AS (
    SELECT column_name, unnest(['all', 'normal', 'attack']) AS subset
    FROM (SELECT unnest({NUMERIC_COLUMNS}) AS column_name)
)
SELECT column_name, subset, coalesce(n_train, 0) AS train_values,
    coalesce(n_test, 0) AS test_values, gap / nullif(n_train * n_test, 0) AS distance,
    if(n_train * n_test > 0, value, NULL) AS at_value
FROM wanted LEFT JOIN widest USING (column_name, subset)
"""

PREDICTOR_CORRELATIONS = f"""
WITH {STORED},
filled AS (
    SELECT * REPLACE (coalesce(value, median(value) OVER (PARTITION BY place)) AS value)
    FROM (SELECT flow_id, {cells([*NUMERIC_COLUMNS, "label"])} FROM stored WHERE split = 'train')
),
ranked AS (
    SELECT flow_id, column_name, place, rank() OVER (PARTITION BY place ORDER BY value)
        + (count(*) OVER (PARTITION BY place, value) - 1) / 2 AS mean_rank
    FROM filled WHERE value IS NOT NULL
)
SELECT a.column_name, b.column_name AS other_column,
    if(min(a.mean_rank) < max(a.mean_rank) AND min(b.mean_rank) < max(b.mean_rank),
        corr(a.mean_rank, b.mean_rank), NULL) AS correlation
FROM ranked a JOIN ranked b ON a.flow_id = b.flow_id AND a.place < b.place GROUP BY ALL
"""
