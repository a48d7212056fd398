"""DuckDB SQL equivalents of the branch file jobs in ``intake``."""

from oddsmith.sources.schemas import BRANCH_RECORD_SCHEMA

MISSING_TOKENS = "('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None')"

_NUMBER_PATTERNS = {
    "int": "[+-]?[0-9]+",
    "bigint": "[+-]?[0-9]+",
    "double": "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?",
}
_RAW_COLUMNS_SQL = ", ".join(
    f"cells[list_position(header, '{name}')] AS {name}" for name in BRANCH_RECORD_SCHEMA
)
_TYPED_COLUMNS_SQL = ", ".join(
    f"try_cast({name} AS {dtype}) AS {name}"
    for name, dtype in BRANCH_RECORD_SCHEMA.items()
)
_ALL_NUMBERS_VALID = " AND ".join(
    f"""({name} IS NULL OR regexp_full_match({name}, '{_NUMBER_PATTERNS[dtype]}')
         AND coalesce(isfinite(try_cast({name} AS {dtype})::DOUBLE), false))"""
    for name, dtype in BRANCH_RECORD_SCHEMA.items()
    if dtype in _NUMBER_PATTERNS
)

RECORD_CTES = f"""
lines AS (
    SELECT file_id, generate_subscripts(parts, 1)::INT AS line_no, unnest(parts) AS line
    FROM (SELECT *, regexp_split_to_array(csv_text, '\\r?\\n') AS parts FROM application_files)
),
split_lines AS (
    SELECT *, [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
               FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM lines
),
headers AS (
    SELECT file_id, [lower(f) FOR f IN fields] AS header FROM split_lines WHERE line_no = 1
),
bound AS (
    SELECT file_id, line_no, len(cells) = len(header) AS fits, {_RAW_COLUMNS_SQL}
    FROM (
        SELECT *, [CASE WHEN f NOT IN {MISSING_TOKENS} THEN f END FOR f IN fields] AS cells
        FROM split_lines JOIN headers USING (file_id) WHERE line_no > 1 AND line <> ''
    )
),
judged AS (
    SELECT *, CASE WHEN NOT fits THEN 'field_count' WHEN sk_id_curr IS NULL THEN 'missing_id'
                   WHEN NOT ({_ALL_NUMBERS_VALID}) THEN 'bad_number' END AS reason
    FROM bound
),
accepted AS (SELECT file_id, line_no, {_TYPED_COLUMNS_SQL} FROM judged WHERE reason IS NULL)"""

ACCEPTED_RECORDS = f"WITH {RECORD_CTES} SELECT * FROM accepted"

CURRENT_APPLICATIONS = f"""
WITH {RECORD_CTES}
SELECT sk_id_curr, accepted.* EXCLUDE (sk_id_curr)
FROM accepted JOIN application_files USING (file_id)
QUALIFY row_number() OVER (
    PARTITION BY sk_id_curr ORDER BY received_at DESC, file_id DESC, line_no DESC
) = 1
"""

FILE_AUDIT = f"""
WITH {RECORD_CTES},
outcomes AS (
    SELECT file_id, count(line_no) AS n_records, count(line_no) - count(reason) AS n_accepted,
           count(*) FILTER (reason = 'field_count') AS n_field_count,
           count(*) FILTER (reason = 'missing_id') AS n_missing_id,
           count(*) FILTER (reason = 'bad_number') AS n_bad_number
    FROM application_files LEFT JOIN judged USING (file_id) GROUP BY file_id
)
SELECT outcomes.*,
       CASE WHEN csv_text <> '' THEN coalesce(array_to_string(
           [c FOR c IN {sorted(BRANCH_RECORD_SCHEMA)} IF NOT list_contains(header, c)], ','
       ), '') END AS absent_columns,
       coalesce(csv_text <> '', false)
           AND row_number() OVER (PARTITION BY csv_text ORDER BY received_at, file_id) > 1
           AS is_resend
FROM outcomes JOIN application_files USING (file_id) LEFT JOIN headers USING (file_id)
"""
