"""DuckDB reference queries for ``plans.ingest``."""

from creditloom.schema import TRANSACTIONS

_COLUMN_NAMES = TRANSACTIONS.fieldNames()
_COLUMN_TYPES = [field.dataType.simpleString() for field in TRANSACTIONS]

_RECORDS = r"""
SELECT *, regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),){16}') AS well_formed
FROM export_lines WHERE line_no > 1 AND trim(raw_line, ' ') <> ''
"""

_FIELDS = rf"""
WITH split AS (
    SELECT line_id, file_name, raw_line, unnest(range(1, 17)) AS column_no,
           unnest(regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)) AS field
    FROM ({_RECORDS}) WHERE well_formed
), unquoted AS (
    SELECT *, if(field LIKE '"%', replace(field[2:-2], '""', '"'), field) AS content FROM split
), texts AS (
    SELECT *, if(content IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null'), NULL, content) AS as_string,
           regexp_extract(content, '[+-]\d\d:\d\d$') AS zone
    FROM unquoted
)
SELECT line_id, file_name, raw_line, column_no, {_COLUMN_NAMES}[column_no] AS column_name,
       {_COLUMN_TYPES}[column_no] AS declared, as_string,
       if(regexp_full_match(as_string, '[+-]?\d+'), try_cast(as_string AS BIGINT), NULL) AS as_bigint,
       if(regexp_full_match(as_string, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
          AND isfinite(try_cast(as_string AS DOUBLE)), try_cast(as_string AS DOUBLE), NULL) AS as_double,
       if(regexp_full_match(as_string, '\d{{4}}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
                                       || '(\.\d{{1,6}})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?')
          AND as_string NOT LIKE '0000%',
          try_cast(regexp_replace(as_string, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
          - to_minutes(coalesce(try_cast(zone[1:3] AS INT) * 60 + try_cast(zone[1] || zone[5:6] AS INT), 0)),
          NULL) AS as_timestamp
FROM texts
"""

_IS_TYPE_MISMATCH = """
(as_string IS NOT NULL AND CASE declared WHEN 'bigint' THEN as_bigint IS NULL
    WHEN 'double' THEN as_double IS NULL WHEN 'timestamp' THEN as_timestamp IS NULL ELSE false END)
"""

_TYPED_COLUMNS = ", ".join(
    f"max(as_{data_type}) FILTER (column_name = '{name}') AS {name}"
    for name, data_type in zip(_COLUMN_NAMES, _COLUMN_TYPES)
)

ACCEPTED_TRANSACTIONS = f"""
SELECT line_id, {_TYPED_COLUMNS} FROM ({_FIELDS}) GROUP BY line_id HAVING NOT bool_or({_IS_TYPE_MISMATCH})
"""

REJECTED_RECORDS = f"""
WITH first_misfit AS (
    SELECT line_id, declared, column_name, as_string AS bad_value FROM ({_FIELDS}) WHERE {_IS_TYPE_MISMATCH}
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY column_no) = 1
)
SELECT line_id, file_name, line_no,
       CASE WHEN NOT well_formed THEN 'malformed' WHEN declared = 'timestamp' THEN 'bad_time'
            ELSE 'bad_number' END AS reason,
       column_name, bad_value, raw_line
FROM ({_RECORDS}) LEFT JOIN first_misfit USING (line_id)
WHERE NOT well_formed OR column_name IS NOT NULL
"""

INFERRED_EXPORT_SCHEMA = f"""
WITH kinds AS (
    SELECT column_no, column_name,
           CASE WHEN as_string IS NULL THEN 'null' WHEN as_bigint IS NOT NULL THEN 'bigint'
                WHEN as_double IS NOT NULL THEN 'double' WHEN as_timestamp IS NOT NULL THEN 'timestamp'
                ELSE 'string' END AS kind
    FROM ({_FIELDS}) ANTI JOIN (FROM export_lines WHERE line_no = 1) USING (file_name, raw_line)
), counts AS (
    SELECT column_no, column_name, count(*) FILTER (kind = 'null') AS null_count,
           count(*) FILTER (kind = 'bigint') AS bigint_count, count(*) FILTER (kind = 'double') AS double_count,
           count(*) FILTER (kind = 'timestamp') AS timestamp_count,
           count(*) FILTER (kind = 'string') AS string_count
    FROM (SELECT unnest(range(1, 17)) AS column_no, unnest({_COLUMN_NAMES}) AS column_name)
    LEFT JOIN kinds USING (column_no, column_name) GROUP BY ALL
)
SELECT *,
       CASE WHEN timestamp_count + string_count > 0 THEN 'string' WHEN double_count > 0 THEN 'double'
            WHEN bigint_count > 0 THEN 'bigint' END AS inferred_type,
       CASE nullif(greatest(bigint_count, double_count, timestamp_count, string_count), 0)
            WHEN bigint_count THEN 'bigint' WHEN double_count THEN 'double'
            WHEN timestamp_count THEN 'timestamp' WHEN string_count THEN 'string' END AS usual_type
FROM counts
"""
