"""DuckDB SQL for the file queries. The statements read the deliveries and write nothing."""

from flowsieve.queries.inputs_sql import is_numeral, is_whole, count_if_sql
from flowsieve.queries.preparation_sql import STAGES
from flowsieve.schemas import RAW_FLOW_SCHEMA

_TYPES = {field.name: field.dataType.simpleString() for field in RAW_FLOW_SCHEMA}
_NULL_TOKENS = "('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None')"

# CTE `deliveries`: each delivery's lines, and whether it passes validation for its file name.
DELIVERIES = r"""
texts AS (
    SELECT *,
        regexp_replace(regexp_replace(content, '^\x{FEFF}', ''), '\r\n?', chr(10), 'g') AS text
    FROM file_deliveries LEFT JOIN expected_files USING (file_name)
),
deliveries AS (
    SELECT *, string_split(regexp_replace(text, '\n$', ''), chr(10)) AS lines,
        string_split(lines[1], ',') AS names, len(lines) - 1 AS data_rows,
        len(names) = 45 AS columns_ok,
        starts_with(lines[1], 'id,dur,proto,service,state') AS starts_ok,
        starts_ok AND ends_with(lines[1], 'attack_cat,label') AS header_ok,
        coalesce(columns_ok AND header_ok AND data_rows = expected_rows, false) AS valid,
        sha256(content)[:16] AS fingerprint
    FROM texts
),
landed AS (
    FROM deliveries WHERE valid
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY delivery_id) = 1
)"""

_TYPE_CHECKS = " ".join(
    f"WHEN '{name}' THEN {(is_numeral if dtype == 'double' else is_whole)('field')} "
    f"AND TRY_CAST(trim(field) AS {dtype}) IS NOT NULL"
    for name, dtype in _TYPES.items()
    if dtype != "string"
)
_TYPED_COLUMNS = ", ".join(
    f"TRY_CAST(max(field) FILTER (WHERE name = '{name}') AS {dtype}) AS {name}"
    for name, dtype in _TYPES.items()
)

# CTE `parsed`: non-empty data lines from files with the expected column names, cast to the
# schema or tagged with a rejection `reason`.
PARSED = f"""{DELIVERIES},
numbered AS (
    SELECT delivery_id, names, list_sort(names) = {sorted(_TYPES)} AS known,
        generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM deliveries WHERE content != ''
),
fields AS (
    SELECT * REPLACE (if(field IN {_NULL_TOKENS}, NULL, field) AS field)
    FROM (
        SELECT delivery_id, line_no, generate_subscripts(names, 1) AS place,
            unnest(names) AS name, unnest(string_split(line, ',')) AS field
        FROM numbered WHERE line_no > 1 AND len(string_split(line, ',')) = len(names)
    )
),
typed AS (
    SELECT delivery_id, line_no, {_TYPED_COLUMNS},
        arg_min(name, place) FILTER (WHERE field IS NOT NULL AND NOT CASE name {_TYPE_CHECKS} END)
            AS column_name
    FROM fields GROUP BY delivery_id, line_no
),
parsed AS (
    SELECT *,
        CASE WHEN len(string_split(line, ',')) != 45 THEN 'width'
            WHEN column_name IS NOT NULL THEN 'type'
            WHEN id IS NULL THEN 'id'
            WHEN label IS NULL OR label NOT IN (0, 1) THEN 'label'
        END AS reason
    FROM numbered LEFT JOIN typed USING (delivery_id, line_no)
    WHERE known AND line_no > 1 AND line != ''
),
loaded AS (SELECT delivery_id, {", ".join(_TYPES)} FROM parsed WHERE reason IS NULL)"""

INGEST_RAW_FILES = f"""
WITH {DELIVERIES}
SELECT file_name,
    CASE WHEN landed.valid THEN 'ok' WHEN count(d.delivery_id) > 0 THEN 'failed' ELSE 'missing' END
        AS status,
    landed.delivery_id, landed.fingerprint,
    count(d.delivery_id) - {count_if_sql("d.delivery_id >= landed.delivery_id")} AS rejected,
    {count_if_sql("d.delivery_id > landed.delivery_id")} AS skipped
FROM expected_files LEFT JOIN landed USING (file_name) LEFT JOIN deliveries d USING (file_name)
GROUP BY file_name, landed.valid, landed.delivery_id, landed.fingerprint
"""

REFRESH_RAW_FILES = f"""
WITH {DELIVERIES},
latest AS (FROM deliveries QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY file_name))
SELECT file_name, latest.delivery_id,
    CASE WHEN latest.delivery_id IS NULL THEN 'missing' WHEN NOT latest.valid THEN 'failed'
        WHEN latest.content = landed.content THEN 'unchanged' ELSE 'replaced'
    END AS action,
    landed.fingerprint AS old_fingerprint,
    if(latest.valid, latest.fingerprint, NULL) AS new_fingerprint
FROM expected_files LEFT JOIN latest USING (file_name) LEFT JOIN landed USING (file_name)
"""

CSV_CONTRACT_CHECK = f"""
WITH {DELIVERIES},
folder AS (
    FROM deliveries WHERE content IS NOT NULL
    QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY file_name)
)
SELECT file_name, e.src IS NOT NULL AS listed, content IS NOT NULL AS present, data_rows,
    columns_ok IS TRUE AS columns_ok, header_ok IS TRUE AS header_ok,
    (data_rows = e.expected_rows) IS TRUE AS rows_ok, valid IS TRUE AS valid
FROM expected_files e FULL JOIN folder USING (file_name)
"""

FILE_FINGERPRINTS = """
SELECT delivery_id, file_name, strlen(content) AS n_bytes, sha256(content)[:16] AS fingerprint,
    min(delivery_id) OVER (PARTITION BY content) AS first_delivery_id
FROM file_deliveries WHERE content IS NOT NULL
"""

FOLDER_FINGERPRINTS = f"""
WITH {DELIVERIES} SELECT file_name, strlen(content) AS n_bytes, fingerprint FROM landed
"""

LOAD_FLOW_CSV = f"WITH {PARSED} FROM loaded"

CSV_BAD_LINES = f"""
WITH {PARSED}
SELECT delivery_id, line_no, reason, column_name, line FROM parsed WHERE reason IS NOT NULL
UNION ALL
SELECT delivery_id, line_no, 'header', NULL, line FROM numbered WHERE line_no = 1 AND NOT known
"""

CSV_TYPE_INFERENCE = f"""
WITH {PARSED},
headers AS (
    SELECT delivery_id, unnest(names) AS name FROM deliveries
    WHERE starts_ok AND list_unique(names) = len(names)
)
SELECT name AS column_name, count(DISTINCT delivery_id) AS n_files, count(line_no) AS n_fields,
    n_fields - count(field) AS missing, {count_if_sql(f"NOT {is_numeral('field')}")} AS non_numeric,
    count(DISTINCT delivery_id) FILTER (WHERE NOT {is_numeral("field")}) AS text_files,
    CASE WHEN non_numeric > 0 THEN 'text'
        WHEN n_fields > 0 AND n_fields = {count_if_sql(is_whole("field"))} THEN 'integer' ELSE 'float'
    END AS inferred_type
FROM headers LEFT JOIN fields USING (delivery_id, name) GROUP BY name
"""

# The loaded rows shadow the raw table names so that the preparation CTEs run against them.
REBUILD_FROM_FILES = f"""
WITH {PARSED},
rows_in_use AS (
    SELECT src, loaded.* EXCLUDE (delivery_id) FROM loaded JOIN landed USING (delivery_id)
),
flows_train AS (SELECT * EXCLUDE (src) FROM rows_in_use WHERE src = 'train'),
flows_test AS (SELECT * EXCLUDE (src) FROM rows_in_use WHERE src = 'test'),
{STAGES},
splits AS (
    SELECT *, if(stage = 'test', 'test', 'train') AS side,
        (SELECT 2 * normal < n_rows FROM stages WHERE stage = 'train')::INT AS majority_label
    FROM stages WHERE stage IN ('train', 'val', 'test') AND n_rows > 0
)
SELECT stage AS split, (SELECT count(*) FROM landed WHERE src = side) AS n_files,
    (SELECT count(*) FROM rows_in_use WHERE src = side) AS raw_rows,
    n_rows, n_rows - normal AS attacks, majority_label,
    majority_label * 2 * attacks / (attacks + n_rows) AS majority_f1
FROM splits
"""
