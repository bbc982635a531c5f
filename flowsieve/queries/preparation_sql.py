"""DuckDB SQL for the preparation queries."""

from flowsieve.queries.inputs_sql import (
    CATEGORICAL_COLUMNS,
    CLEAN,
    FEED,
    FTP_COMMANDS,
    PATTERN_KEY,
    RECORD_KEY,
    normalize_sql,
    share,
    count_if_sql,
)

# CTE `fates`: cleaned training rows with their duplicate group's first id and size, and the id
# of the first holdout row with the same feature pattern.
_ROW_OUTCOMES = f"""{CLEAN},
fates AS (
    SELECT *,
        row_number() OVER (copy ORDER BY id) = 1 AS is_first,
        min(id) OVER copy AS first_id,
        count(*) OVER copy AS copies,
        min(id) FILTER (WHERE src = 'test') OVER (PARTITION BY {PATTERN_KEY}) AS test_id
    FROM clean WINDOW copy AS (PARTITION BY src, {RECORD_KEY}) QUALIFY src = 'train'
)"""

_ROW_COUNTS = f"count(*) AS n_rows, {count_if_sql('label = 0')} AS normal"

# CTE `stages`: total and normal-class row counts after each preparation stage.
STAGES = f"""{_ROW_OUTCOMES},
kept AS (SELECT {_ROW_COUNTS} FROM fates WHERE is_first AND test_id IS NULL),
quota AS (
    SELECT *, n_rows * 4 // 5 AS n_train,
        (2 * n_train * normal + n_rows) // greatest(2 * n_rows, 1) AS normal_train
    FROM kept
),
stages AS (
    SELECT 'raw_train' AS stage, {_ROW_COUNTS} FROM fates
    UNION ALL SELECT 'deduplicated', {_ROW_COUNTS} FROM fates WHERE is_first
    UNION ALL SELECT 'overlap_free', n_rows, normal FROM kept
    UNION ALL SELECT 'train', n_train, normal_train FROM quota
    UNION ALL SELECT 'val', n_rows - n_train, normal - normal_train FROM quota
    UNION ALL SELECT 'test', {_ROW_COUNTS} FROM clean WHERE src = 'test'
)"""

CLEAN_FLOWS = f"WITH {CLEAN} SELECT * FROM clean"

FEATURES_AND_TARGET = f"""
WITH {CLEAN}
SELECT * EXCLUDE (src, sttl, dttl, ct_state_ttl, attack_cat) FROM clean WHERE src = 'train'
"""

_CLEANING_RULES = [
    ("coerce", "ct_ftp_cmd", f"ct_ftp_cmd IS NOT NULL AND {FTP_COMMANDS} IS NULL"),
    ("fill_zero", "ct_ftp_cmd", f"{FTP_COMMANDS} IS NULL"),
    ("fill_zero", "ct_flw_http_mthd", "ct_flw_http_mthd IS NULL"),
    ("fill_zero", "is_ftp_login", "is_ftp_login IS NULL"),
    ("clamp", "is_ftp_login", "is_ftp_login > 1"),
    *(
        ("normalize", name, f"{name} != {normalize_sql(name)}")
        for name in CATEGORICAL_COLUMNS
    ),
]
CLEANING_IMPACT = " UNION ALL ".join(
    f"""SELECT '{src}' AS src, '{rule}' AS rule, '{name}' AS column_name,
        {count_if_sql(condition)} AS changed, {share("changed", "count(*)")} AS share FROM flows_{src}"""
    for src in ("train", "test")
    for rule, name, condition in _CLEANING_RULES
)

DEDUP_KEEP_FIRST = (
    f"WITH {_ROW_OUTCOMES} SELECT id, {RECORD_KEY}, copies FROM fates WHERE is_first"
)

HOLDOUT_PATTERNS = f"""
WITH {CLEAN}
SELECT min(id) AS first_id, {PATTERN_KEY}, count(*) AS copies, {count_if_sql("label = 1")} AS attacks
FROM clean WHERE src = 'test' GROUP BY ALL
"""

REMOVE_HOLDOUT_OVERLAP = (
    f"WITH {_ROW_OUTCOMES} SELECT id, {RECORD_KEY} FROM fates WHERE test_id IS NULL"
)

ROW_FATES = f"""
WITH {_ROW_OUTCOMES}
SELECT id,
    CASE WHEN NOT is_first THEN 'duplicate' WHEN test_id IS NULL THEN 'kept' ELSE 'overlap' END
        AS fate,
    first_id, test_id
FROM fates
"""

CLASS_BALANCE_BY_STAGE = f"""
WITH {STAGES}
SELECT *, n_rows - normal AS attacks, {share("attacks", "n_rows")} AS attack_share FROM stages
"""

_BALANCE = """n_rows, n_rows - normal AS attacks,
    round(normal / n_rows, 4) AS normal_share, round(attacks / n_rows, 4) AS attack_share"""

SPLIT_BALANCE = f"""
WITH {STAGES}
SELECT stage AS split, {_BALANCE} FROM stages WHERE stage IN ('train', 'val', 'test') AND n_rows > 0
"""

SPLIT_STORE_ROUNDTRIP = f"""
SELECT split, {_BALANCE} FROM (SELECT split, {_ROW_COUNTS} FROM flow_splits GROUP BY split)
"""

SPLIT_MANIFEST = f"""
WITH {STAGES}, sizes AS (SELECT map(list(stage), list(n_rows)) AS n FROM stages)
SELECT n['raw_train'] AS raw_train_rows, n['test'] AS raw_test_rows,
    (SELECT max(is_ftp_login) FROM flows_train) AS is_ftp_login_max_before_clamp,
    n['raw_train'] - n['deduplicated'] AS duplicates_removed,
    n['deduplicated'] - n['overlap_free'] AS overlap_removed,
    n['overlap_free'] AS rows_left,
    n['train'] AS train_rows, n['val'] AS val_rows, n['test'] AS test_rows,
    42 AS random_state, 0.2::DOUBLE AS val_fraction,
    string_split('{PATTERN_KEY}', ', ') AS feature_columns
FROM sizes
"""

MERGE_NEW_FLOWS = f"""
WITH {CLEAN}, {FEED},
flows AS (
    SELECT * FROM (FROM clean UNION ALL SELECT 'feed', id, {RECORD_KEY} FROM feed WHERE label IN (0, 1))
    QUALIFY NOT bool_or(src = 'test') OVER (PARTITION BY {PATTERN_KEY})
)
SELECT max(src) AS origin, coalesce(min(id) FILTER (WHERE src = 'train'), min(id)) AS id, label,
    {count_if_sql("src = 'train'")} AS train_copies, {count_if_sql("src = 'feed'")} AS feed_copies
FROM flows GROUP BY {RECORD_KEY}
"""
