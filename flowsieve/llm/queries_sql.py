"""DuckDB reference SQL for the corpus queries whose results are implementation-independent.

These queries compare all windows and shingles word by word and share no logic with the Spark code.
"""

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ALNUM_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LOWERCASE_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def _words_sql(table: str, text_expr: str, pattern: str) -> str:
    return f"SELECT *, regexp_extract_all(coalesce({text_expr}, ''), '{pattern}') AS words FROM {table}"


def _word_positions_sql(table: str, key: str) -> str:
    """Build SQL for one row per word, with its 1-based `place` and suffix length `left_over`."""
    return f"""
    SELECT {key}, unnest(words) AS word, generate_subscripts(words, 1) AS place,
        len(words) AS n_words, len(words) - generate_subscripts(words, 1) + 1 AS left_over
    FROM {table}"""


def _next_words_sql(key: str, width: int) -> str:
    """Build a window expression that collects up to `width` words starting at the current row."""
    frame = f"ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING"
    return f"list(word) OVER (PARTITION BY {key} ORDER BY place {frame})"


REPEATED_SPAN_REMOVAL = f"""
WITH docs AS ({_words_sql("documents", "text", _WORD_PATTERN)}),
places AS ({_word_positions_sql("docs", "doc_id")}),
windows AS (SELECT *, array_to_string({_next_words_sql("doc_id", 35)}, ' ') AS passage FROM places),
marked AS (
    SELECT *, left_over >= 35 AND count(*) OVER (PARTITION BY passage) > 1 AS again FROM windows
),
kept AS (
    FROM marked
    QUALIFY NOT bool_or(again) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING)
),
texts AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM kept GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept_text, '')) AS kept_sha256
FROM docs LEFT JOIN texts USING (doc_id)
"""

BENCHMARK_CONTAMINATION = f"""
WITH docs AS ({_words_sql("documents", _LOWERCASE_SQL, _ALNUM_WORD_PATTERN)}),
items AS (SELECT *, row_number() OVER () AS item FROM ({_words_sql("benchmark", _LOWERCASE_SQL, _ALNUM_WORD_PATTERN)})),
passages AS (
    SELECT item_id, {_next_words_sql("item", 10)} AS passage FROM ({_word_positions_sql("items", "item, item_id")})
    QUALIFY len(passage) = least(n_words, 10)
),
starts AS (
    SELECT *, unnest((SELECT list(DISTINCT len(passage)) FROM passages)) AS width
    FROM (SELECT *, {_next_words_sql("doc_id", 10)} AS onward FROM ({_word_positions_sql("docs", "doc_id")}))
),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS hit_words, count(DISTINCT item_id) AS hit_items,
        string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS listed
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + width)) AS hit
        FROM starts JOIN passages ON onward[1:width] = passage
    ) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit,
    coalesce(hit_items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE docs AS ({_words_sql("documents", _LOWERCASE_SQL, _WORD_PATTERN)}),
shingles AS (
    SELECT DISTINCT doc_id, {_next_words_sql("doc_id", 4)} AS shingle FROM ({_word_positions_sql("docs", "doc_id")})
    QUALIFY len(shingle) = least(n_words, 4)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS origin FROM documents
    UNION SELECT other, origin FROM reached JOIN links USING (doc_id) WHERE origin < other
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
    min(origin) AS component_id, doc_id = min(origin) AS kept
FROM reached GROUP BY doc_id
"""

_ASSIGN_CENTROIDS_CTE = """
assigned_{n} AS MATERIALIZED (
    SELECT parts.*, entry,
        list_sum([(p[1] - p[2]) * (p[1] - p[2]) FOR p IN list_zip(point, centre)]) AS error
    FROM parts JOIN entries_{n} USING (part)
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY error, entry) = 1
)"""
_UPDATE_CENTROIDS_CTE = """,
entries_{following} AS MATERIALIZED (
    SELECT part, entry, coalesce(mean, centre) AS centre FROM entries_{n} LEFT JOIN (
        SELECT part, entry, list(mean ORDER BY place) AS mean FROM (
            SELECT part, entry, place, floor(sum(x) / count(*))::BIGINT AS mean
            FROM (SELECT *, generate_subscripts(point, 1) AS place, unnest(point) AS x
                FROM assigned_{n})
            GROUP BY ALL
        ) GROUP BY ALL
    ) USING (part, entry)
),"""

VECTOR_CODES = f"""
WITH parts AS (
    SELECT vec_id, label, part, len(embedding) // 4 AS width,
        [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding[part * width + 1:(part + 1) * width]]
            AS point
    FROM embeddings, range(4) AS numbers(part)
    WHERE list_bool_and([isfinite(x) IS TRUE FOR x IN embedding])
),
entries_0 AS (
    SELECT part, row_number() OVER (PARTITION BY part ORDER BY vec_id) - 1 AS entry, point AS centre
    FROM parts QUALIFY entry < 256
),
{"".join((_ASSIGN_CENTROIDS_CTE + _UPDATE_CENTROIDS_CTE).format(n=n, following=n + 1) for n in range(4))}
{_ASSIGN_CENTROIDS_CTE.format(n=4)}
SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
    sum(a.error)::BIGINT AS error,
    sum(sum(a.error)) OVER (PARTITION BY label)::BIGINT AS label_error,
    (SELECT sha256(string_agg(array_to_string(centre, ','), ',' ORDER BY part, entry))
        FROM entries_4) AS codebooks_sha256
FROM assigned_4 a GROUP BY vec_id, label
"""
