"""DuckDB SQL equivalents of the scoring queries."""

from flowsieve.queries.inputs_sql import (
    ACCURACY,
    CONFUSION,
    F1,
    PRECISION,
    RECALL,
    SCORED,
    normalize_sql,
    count_if_sql,
)

_COMPLETE = f"""{SCORED},
complete AS (FROM scored WHERE prediction IS NOT NULL AND score IS NOT NULL)"""


def _build_metrics_sql(relation: str, group_keys: str) -> str:
    """Build SQL for per-group metrics, with PR-AUC as the mean precision at each attack's score."""
    return f"""
    SELECT {group_keys}, count(*) AS n_rows, {count_if_sql("label = 1")} AS attacks, {CONFUSION}, {F1} AS f1,
        coalesce(avg(hit_rate) FILTER (WHERE label = 1), 0) AS pr_auc
    FROM (SELECT *, avg(label) OVER (PARTITION BY {group_keys} ORDER BY score DESC) AS hit_rate FROM {relation})
    GROUP BY {group_keys}"""


_PR_CURVE_CTE = f"""{SCORED},
curve AS (
    SELECT DISTINCT run_id, split, score AS threshold,
        {count_if_sql("label = 1")} OVER (run ORDER BY score DESC) AS tp,
        {count_if_sql("label = 0")} OVER (run ORDER BY score DESC) AS fp,
        {count_if_sql("label = 1")} OVER run - tp AS fn
    FROM scored WHERE score IS NOT NULL WINDOW run AS (PARTITION BY run_id, split)
)"""

MODEL_METRICS = f"""
WITH {SCORED}
SELECT run_id, split, count(*) AS n_rows, {CONFUSION},
    {ACCURACY} AS accuracy, {PRECISION} AS precision, {RECALL} AS recall, {F1} AS f1
FROM scored WHERE prediction IS NOT NULL GROUP BY run_id, split
"""

AVERAGE_PRECISION = f"""
WITH {SCORED}
SELECT run_id, split, n_rows, attacks, pr_auc
FROM ({_build_metrics_sql("scored WHERE score IS NOT NULL", "run_id, split")})
"""

PRECISION_RECALL_CURVE = f"""
WITH {_PR_CURVE_CTE} SELECT * EXCLUDE (fn), {PRECISION} AS precision, {RECALL} AS recall FROM curve
"""

MODELS_VS_BASELINE = f"""
WITH {_COMPLETE},
cards AS (
    SELECT *, (SELECT avg(label) > 0.5 FROM eval_labels WHERE split = 'train') AS flags_all
    FROM ({_build_metrics_sql("complete", "run_id, split")})
)
SELECT run_id, split, model, ttl_included, n_rows, f1, pr_auc,
    if(flags_all, 2 * attacks / (attacks + n_rows), 0) AS baseline_f1,
    attacks / n_rows AS baseline_pr_auc,
    f1 > baseline_f1 AND round(pr_auc - baseline_pr_auc, 12) > 0 AS beats_baseline
FROM cards JOIN model_runs USING (run_id)
"""

_RUN_PAIR_KEYS = "run_id, ttl_run_id, split"
_LEAKY_RUN_SCORES = (
    "(SELECT * REPLACE (ttl_prediction AS prediction, ttl_score AS score) FROM paired)"
)

LEAK_ABLATION_GAP = f"""
WITH {_COMPLETE}, outputs AS (FROM complete JOIN model_runs USING (run_id)),
paired AS (
    SELECT a.*, b.run_id AS ttl_run_id, b.prediction AS ttl_prediction, b.score AS ttl_score
    FROM outputs a JOIN outputs b
        ON a.flow_id = b.flow_id AND a.model = b.model AND a.setting IS NOT DISTINCT FROM b.setting
    WHERE NOT a.ttl_included AND b.ttl_included
)
SELECT {_RUN_PAIR_KEYS}, a.n_rows, changed, a.f1, b.f1 AS ttl_f1, a.pr_auc, b.pr_auc AS ttl_pr_auc
FROM (SELECT {_RUN_PAIR_KEYS}, {count_if_sql("prediction != ttl_prediction")} AS changed FROM paired GROUP BY ALL)
JOIN ({_build_metrics_sql("paired", _RUN_PAIR_KEYS)}) a USING ({_RUN_PAIR_KEYS})
JOIN ({_build_metrics_sql(_LEAKY_RUN_SCORES, _RUN_PAIR_KEYS)}) b USING ({_RUN_PAIR_KEYS})
"""

TUNE_THRESHOLD_ON_VAL = f"""
WITH {_PR_CURVE_CTE},
chosen AS (
    SELECT run_id, threshold, {F1} AS val_f1 FROM curve WHERE split = 'val'
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY val_f1 DESC, threshold DESC) = 1
),
flagged AS (
    SELECT run_id, label, (score >= threshold)::INT AS prediction
    FROM scored JOIN chosen USING (run_id) WHERE split = 'test' AND score IS NOT NULL
),
tested AS (
    SELECT run_id, count(*) AS n_rows, {CONFUSION},
        {PRECISION} AS test_precision, {RECALL} AS test_recall, {F1} AS test_f1
    FROM flagged GROUP BY run_id
)
SELECT chosen.*, coalesce(n_rows, 0) AS test_rows, test_precision, test_recall, test_f1
FROM chosen LEFT JOIN tested USING (run_id)
"""

DETECTION_BY_FAMILY = f"""
WITH {SCORED}
SELECT run_id, split, coalesce({normalize_sql("attack_cat")}, '__missing__') AS family,
    count(*) AS n_rows, {count_if_sql("prediction = 1")} AS flagged, avg(prediction) AS flagged_share
FROM scored WHERE prediction IS NOT NULL GROUP BY ALL
"""

AUDIT_RUN_COVERAGE = f"""
WITH wanted AS (
    SELECT run_id, unnest(['train', 'val', 'test', 'unknown']) AS split
    FROM (SELECT run_id FROM model_runs UNION SELECT run_id FROM model_scores)
),
sent AS (
    SELECT run_id, coalesce(split, 'unknown') AS split, count(*) AS n_rows,
        count(DISTINCT flow_id) AS flows,
        count(DISTINCT flow_id) FILTER (
            WHERE prediction IS NULL OR score IS NULL OR ends_with(score::VARCHAR, 'nan')
        ) AS spoiled
    FROM model_scores LEFT JOIN eval_labels USING (flow_id) GROUP BY ALL
),
due AS (
    SELECT run_id, split, count(*) AS n_due, {count_if_sql("seen IS NULL")} AS absent,
        {count_if_sql("seen IS NULL AND label = 1")} AS absent_attacks
    FROM wanted JOIN eval_labels USING (split)
    LEFT JOIN (SELECT DISTINCT run_id, flow_id, 1 AS seen FROM model_scores) USING (run_id, flow_id)
    WHERE split != 'train' GROUP BY ALL
)
SELECT run_id, split, run_id IN (SELECT run_id FROM model_runs) AS listed,
    coalesce(n_due, 0) AS expected, coalesce(flows, 0) AS scored,
    coalesce(n_rows - flows, 0) AS retries, coalesce(spoiled, 0) AS unusable,
    coalesce(absent, 0) AS unscored, coalesce(absent_attacks, 0) AS unscored_attacks,
    scored = expected AND unusable = 0 AS ok
FROM wanted LEFT JOIN sent USING (run_id, split) LEFT JOIN due USING (run_id, split)
"""
