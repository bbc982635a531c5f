"""DuckDB SQL for the leakage queries."""

from flowsieve.queries.inputs_sql import (
    ACCURACY,
    CATEGORICAL_COLUMNS,
    CLEAN,
    CONFUSION,
    F1,
    NUMERIC_COLUMNS,
    PATTERN_KEY,
    PRIMARY_COLUMNS,
    RAW,
    RECORD_KEY,
    STORED,
    THRESHOLDS,
    cells,
    render_per_column,
    normalize_sql,
    share,
    count_if_sql,
)

_LEAK_VALUES = f"""
leak_values AS (
    FROM (SELECT label, {cells(["sttl", "dttl", "ct_state_ttl"], "{c}")} FROM flows_train)
    WHERE value IS NOT NULL
)"""
_TEXT_COLUMNS = [*CATEGORICAL_COLUMNS, "attack_cat"]


def _overlap_sql(table: str, key: str) -> str:
    return f"""
    SELECT coalesce(sum(in_train), 0)::BIGINT AS train_rows,
        coalesce(sum(in_test), 0)::BIGINT AS test_rows, count(*) AS shared_keys
    FROM (
        SELECT {count_if_sql("src = 'train'")} AS in_train, {count_if_sql("src = 'test'")} AS in_test
        FROM {table} GROUP BY {key} HAVING in_train > 0 AND in_test > 0
    )"""


TOP_VALUES_BY_CLASS = f"""
WITH {_LEAK_VALUES},
counts AS (SELECT column_name, label, value, count(*) AS n_rows FROM leak_values GROUP BY ALL)
SELECT column_name, label,
    (row_number() OVER (PARTITION BY column_name, label ORDER BY n_rows DESC, value))::INT
        AS position,
    value, n_rows
FROM counts QUALIFY position <= 4
"""

# Double all values so that padding the range by 0.5 still uses integer arithmetic.
CLASS_HISTOGRAM = f"""
WITH {_LEAK_VALUES},
ranges AS (
    SELECT column_name, label, (min(value) = max(value))::INT AS pad,
        2 * min(value)::HUGEINT - pad AS low, 2 * max(value)::HUGEINT + pad - low AS width
    FROM leak_values GROUP BY column_name, label
),
bins AS (SELECT *, unnest(range(60))::INT AS bin FROM ranges)
SELECT column_name, label, bin,
    (low + bin * width / 60) / 2 AS bin_low, (low + (bin + 1) * width / 60) / 2 AS bin_high,
    {count_if_sql("least((2 * value::HUGEINT - low) * 60 // width, 59) = bin")} AS n_rows
FROM bins JOIN leak_values USING (column_name, label) GROUP BY ALL
"""

THRESHOLD_SWEEP = f"""
WITH rules AS (SELECT label, sttl, {THRESHOLDS} AS threshold FROM flows_train),
results AS (
    SELECT threshold, {count_if_sql("sttl >= threshold")} AS flagged,
        {count_if_sql("coalesce(sttl >= threshold, false)::INT = label")} AS correct,
        {share("correct", "count(label)")} AS accuracy
    FROM (SELECT {THRESHOLDS} AS threshold) LEFT JOIN rules USING (threshold) GROUP BY threshold
)
SELECT *, correct > 0 AND row_number() OVER (ORDER BY correct DESC, threshold) = 1 AS is_best
FROM results
"""

THRESHOLD_RULE = f"""
SELECT id, label, threshold, coalesce(sttl >= threshold, false)::INT AS prediction
FROM (
    SELECT *, (SELECT threshold FROM ({THRESHOLD_SWEEP}) WHERE is_best) AS threshold FROM flows_test
)
"""

LEAK_SCAN_NUMERIC = f"""
WITH {CLEAN},
gains AS (
    SELECT column_name, value AS threshold, sum(2 * label - 1) AS gain
    FROM (SELECT label, {cells(NUMERIC_COLUMNS)} FROM clean WHERE src = 'train')
    WHERE value IS NOT NULL GROUP BY ALL
),
rules AS (
    SELECT column_name, 'ge' AS direction, threshold,
        sum(gain) OVER (PARTITION BY column_name ORDER BY threshold DESC) AS gain
    FROM gains
    UNION ALL
    SELECT column_name, 'lt', threshold,
        sum(gain) OVER (PARTITION BY column_name ORDER BY threshold) - gain
    FROM gains
),
best AS (
    SELECT * EXCLUDE (gain),
        (gain + (SELECT {count_if_sql("label = 0")} FROM flows_train))::BIGINT AS correct
    FROM rules
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY -gain, direction, threshold) = 1
)
SELECT *, correct / (SELECT count(*) FROM flows_train) AS accuracy FROM best
"""

LEAK_SCAN_TEXT = f"""
WITH levels AS (
    SELECT column_name, count(*) AS size,
        greatest({count_if_sql("label = 0")}, {count_if_sql("label = 1")}) AS commoner
    FROM (SELECT label, {cells(_TEXT_COLUMNS, normalize_sql("{c}"))} FROM flows_train)
    GROUP BY column_name, value
)
SELECT column_name, count(size) AS levels, {count_if_sql("commoner = size")} AS pure_levels,
    coalesce(sum(size) FILTER (WHERE commoner = size), 0)::BIGINT AS pure_rows,
    coalesce(sum(commoner), 0)::BIGINT AS correct, {share("correct", "sum(size)")} AS accuracy
FROM (SELECT unnest({_TEXT_COLUMNS}) AS column_name) LEFT JOIN levels USING (column_name)
GROUP BY column_name
"""

OVERLAP_COUNT = f"WITH {RAW} {_overlap_sql('raw', RECORD_KEY)}"

OVERLAP_RECONCILIATION = f"""
WITH {CLEAN},
reduced AS (
    SELECT DISTINCT src, {RECORD_KEY} FROM clean WHERE src = 'train'
    UNION ALL SELECT src, {RECORD_KEY} FROM clean WHERE src = 'test'
)
SELECT 'raw_record' AS definition, * FROM ({_overlap_sql("raw", RECORD_KEY)})
UNION ALL SELECT 'clean_record', * FROM ({_overlap_sql("clean", RECORD_KEY)})
UNION ALL SELECT 'clean_pattern', * FROM ({_overlap_sql("clean", PATTERN_KEY)})
UNION ALL SELECT 'dedup_pattern', * FROM ({_overlap_sql("reduced", PATTERN_KEY)})
"""

MOST_REPEATED_PATTERNS = f"""
WITH {CLEAN},
patterns AS (
    SELECT min(id) FILTER (WHERE src = 'train') AS first_id, proto, service, state,
        {count_if_sql("src = 'train'")} AS train_rows, {count_if_sql("src = 'train' AND label = 1")} AS attacks,
        {count_if_sql("src = 'test'")} AS test_rows
    FROM clean GROUP BY {PATTERN_KEY} HAVING train_rows > 0
)
SELECT (row_number() OVER (ORDER BY train_rows DESC, first_id))::INT AS position, *
FROM patterns QUALIFY position <= 20
"""

LABEL_CONFLICTS = f"""
WITH {CLEAN}
SELECT min(id) AS first_id, {count_if_sql("label = 0")} AS normal, {count_if_sql("label = 1")} AS attacks,
    count(DISTINCT (attack_cat, label)) AS records
FROM clean WHERE src = 'train' GROUP BY {PATTERN_KEY} HAVING normal > 0 AND attacks > 0
"""

SPLIT_LEAKAGE_AUDIT = f"""
WITH {STORED},
views AS (
    SELECT split, label, pattern, unnest(['train', 'val', 'test']) AS other_split
    FROM (SELECT *, dense_rank() OVER (ORDER BY {PATTERN_KEY}) AS pattern FROM stored)
),
twins AS (
    SELECT *, {count_if_sql("split = other_split")} OVER alike > (split = other_split)::INT AS has_twin,
        {count_if_sql("split = other_split")} OVER alike
            > {count_if_sql("split = other_split")} OVER (PARTITION BY pattern, other_split, label)
            AS conflicts
    FROM views WINDOW alike AS (PARTITION BY pattern, other_split)
),
pairs AS (
    SELECT split, unnest(['train', 'val', 'test']) AS other_split
    FROM (SELECT unnest(['train', 'val', 'test']) AS split)
)
SELECT split, other_split, count(pattern) AS n_rows, {count_if_sql("has_twin")} AS twin_rows,
    {count_if_sql("conflicts")} AS conflicting_rows,
    count(DISTINCT pattern) FILTER (WHERE has_twin) AS shared_patterns
FROM pairs LEFT JOIN twins USING (split, other_split) GROUP BY ALL
"""

MEMORIZED_TEST_SCORE = f"""
WITH {CLEAN},
votes AS (
    SELECT label, avg(label) FILTER (WHERE src = 'train') OVER (PARTITION BY {PATTERN_KEY}) AS vote
    FROM clean QUALIFY src = 'test'
),
guesses AS (
    SELECT label,
        (coalesce(vote, (SELECT avg(label) FROM flows_train), 0) > 0.5)::INT AS prediction,
        unnest([if(vote IS NULL, 'unseen', 'seen'), 'all']) AS subset
    FROM votes
)
SELECT subset, count(label) AS n_rows, {CONFUSION}, {ACCURACY} AS accuracy, {F1} AS f1
FROM (SELECT unnest(['seen', 'unseen', 'all']) AS subset) LEFT JOIN guesses USING (subset)
GROUP BY subset
"""

_DISTANCE = " + ".join(
    f"(a.{name} IS DISTINCT FROM b.{name})::INT" for name in PRIMARY_COLUMNS
)
_DIFFERING_COLUMNS = render_per_column(
    "if(a.{c} IS DISTINCT FROM b.{c}, ['{c}'], [])", PRIMARY_COLUMNS
)

NEAR_TWIN_AUDIT = f"""
WITH {CLEAN},
prepared AS (FROM clean QUALIFY bool_and(src = 'train') OVER (PARTITION BY {PATTERN_KEY})),
holdout AS (FROM clean WHERE src = 'test'),
closest AS (
    SELECT a.id, b.id AS train_id, b.label AS train_label, {_DISTANCE} AS distance,
        flatten([{_DIFFERING_COLUMNS}]) AS differing
    FROM holdout a, prepared b WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY distance, b.id) = 1
)
SELECT id, label, train_id, train_label, distance, differing
FROM holdout LEFT JOIN closest USING (id)
"""
