"""DuckDB SQL for the expected output of each streaming job after all input is processed."""

from flowsieve.queries.encoding_sql import FITTED, TREE_FEATURES
from flowsieve.queries.files_sql import PARSED
from flowsieve.queries.inputs_sql import (
    CATEGORICAL_COLUMNS,
    CLEAN,
    FEED,
    PATTERN_KEY,
    RECORD_KEY,
    THRESHOLDS,
    cells,
    count_if_sql,
)
from flowsieve.queries.scoring_sql import MODEL_METRICS

# Convert to naive UTC timestamps so results do not depend on the connection's time zone.
_FLOW_TIME = "make_timestamp(epoch_us(coalesce(captured_at, received_at)))"
_RECEIVED = "make_timestamp(epoch_us(received_at))"

STREAM_FILE_INGEST = f"""
WITH {PARSED},
in_use AS (
    SELECT file_name, src, max(delivery_id) AS delivery_id FROM deliveries WHERE valid GROUP BY ALL
)
SELECT file_name, src, delivery_id, count(id) AS loaded_rows, {count_if_sql("label = 1")} AS attacks
FROM in_use LEFT JOIN loaded USING (delivery_id) GROUP BY ALL
"""

STREAM_PREPARE_RECORDS = f"""
WITH {CLEAN}, {FEED},
flows AS (
    FROM clean WHERE src = 'test'
    UNION ALL SELECT 'feed', id, {RECORD_KEY} FROM feed WHERE label IS NOT NULL
)
SELECT min(id) AS id, {RECORD_KEY}
FROM (FROM flows QUALIFY bool_and(src = 'feed') OVER (PARTITION BY {PATTERN_KEY})) GROUP BY ALL
"""

STREAM_TREE_FEATURES = (
    f"WITH {FITTED}, {FEED} SELECT id, {TREE_FEATURES}, label FROM feed"
)

STREAM_CLASS_BALANCE = f"""
WITH {FEED}
SELECT hour_start, count(*) AS n_rows, {count_if_sql("label = 0")} AS normal,
    {count_if_sql("label = 1")} AS attacks, {count_if_sql("label IS NULL")} AS unlabelled,
    avg(label) AS attack_share,
    {count_if_sql(f"{_RECEIVED} >= hour_start + INTERVAL 1 HOUR")} AS late_rows
FROM (SELECT *, date_trunc('hour', {_FLOW_TIME}) AS hour_start FROM feed) GROUP BY ALL
"""

STREAM_UNSEEN_LEVELS = f"""
WITH {FITTED}, {FEED}
SELECT column_name, level, count(*) AS n_rows,
    min({_RECEIVED}) AS first_received, max({_RECEIVED}) AS last_received
FROM (SELECT received_at, {cells(CATEGORICAL_COLUMNS, "coalesce({c}, '__missing__')", "level")} FROM feed)
ANTI JOIN levels USING (column_name, level) GROUP BY ALL
"""

STREAM_LEAK_MONITOR = f"""
WITH {FEED}
SELECT day, threshold, count(*) AS n_rows,
    {count_if_sql("coalesce(sttl >= threshold, false)::INT = label")} AS correct,
    correct / n_rows AS accuracy
FROM (SELECT *, {_FLOW_TIME}::DATE AS day, {THRESHOLDS} AS threshold FROM feed)
WHERE label IS NOT NULL GROUP BY day, threshold
"""

STREAM_MODEL_METRICS = f"""
SELECT * EXCLUDE (n_rows, accuracy, split_rows), n_rows / split_rows AS coverage
FROM ({MODEL_METRICS})
JOIN (SELECT split, count(*) AS split_rows FROM eval_labels GROUP BY split) USING (split)
"""
