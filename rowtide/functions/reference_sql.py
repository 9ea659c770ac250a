"""Plain SQL statements of the decoding rules, for reference SQL of the jobs.

The statements are standard SQL with DuckDB's JSON functions and read the
stored tables by name (``source_records``, ``connections``). They restate
the rules independently of the Spark expressions, so a job can be checked
against them on the same tables.
"""

from __future__ import annotations

from rowtide.catalog import DECLARED_COLUMNS, PRIMARY_KEYS

RETRACTING_OPS = "'u', 'd'"
INSERTING_OPS = "'r', 'c', 'u'"
_SQL_TYPES = {"INT": "INTEGER", "BIGINT": "BIGINT", "STRING": "VARCHAR", "DOUBLE": "DOUBLE"}


def _fits(image: str, name: str, declared: str) -> str:
    path = f"'$.payload.{image}.{name}'"
    kind = f"json_type(v, {path})"
    if declared in ("INT", "BIGINT"):
        ok = (f"{kind} IN ('BIGINT', 'UBIGINT') AND "
              f"TRY_CAST(json_extract_string(v, {path}) AS {_SQL_TYPES[declared]}) IS NOT NULL")
    elif declared == "STRING":
        ok = f"{kind} = 'VARCHAR'"
    else:
        ok = f"{kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')"
    return f"({kind} IS NULL OR {kind} = 'NULL' OR ({ok}))"


def _image_ok(table: str, image: str) -> str:
    kind = f"json_type(v, '$.payload.{image}')"
    fields = " AND ".join(_fits(image, n, t) for n, t in DECLARED_COLUMNS[table])
    return f"({kind} IS NULL OR {kind} = 'NULL' OR ({kind} = 'OBJECT' AND {fields}))"


def checked_messages_sql(table: str) -> str:
    """SELECT of every distinct included non-tombstone message of ``table`` with its
    ``reason`` (null when valid), env_id, position, timestamp and value text ``v``."""
    def present(img: str) -> str:
        return f"coalesce(json_type(v, '$.payload.{img}'), 'NULL') <> 'NULL'"

    op = "json_extract_string(v, '$.payload.op')"
    return f"""
SELECT *, CASE
    WHEN NOT coalesce(json_valid(v), false) OR json_type(v) <> 'OBJECT'
         OR coalesce(json_type(v, '$.payload'), '') <> 'OBJECT' THEN 'malformed'
    WHEN {op} IS NULL OR {op} NOT IN ('r', 'c', 'u', 'd') THEN 'unknown_op'
    WHEN ({op} IN ('r', 'c') AND NOT {present('after')})
         OR ({op} = 'u' AND NOT ({present('before')} AND {present('after')}))
         OR ({op} = 'd' AND NOT {present('before')}) THEN 'missing_image'
    WHEN NOT ({_image_ok(table, 'before')} AND {_image_ok(table, 'after')}) THEN 'wrong_type'
  END AS reason
FROM (
  SELECT DISTINCT r.topic, r.partition, r."offset", r."timestamp", r.key, decode(r.value) AS v,
         split_part(r.topic, '.', 1) AS env_id
  FROM source_records r
  JOIN (SELECT env_id, db_name, unnest(tables) AS table_name FROM connections) c
    ON len(string_split(r.topic, '.')) = 3
   AND split_part(r.topic, '.', 1) = c.env_id
   AND split_part(r.topic, '.', 2) = c.db_name
   AND split_part(r.topic, '.', 3) = c.table_name
  WHERE c.table_name = '{table}' AND r.value IS NOT NULL
) m"""


def signed_rows_sql(table: str) -> str:
    """SELECT of signed rows (env_id, w, declared columns) of the valid messages of ``table``."""
    cols = DECLARED_COLUMNS[table]

    def image(img: str, w: int, ops: str) -> str:
        vals = ", ".join(f"TRY_CAST(json_extract_string(v, '$.payload.{img}.{n}') AS {_SQL_TYPES[t]}) AS {n}"
                         for n, t in cols)
        return (f"SELECT env_id, {w} AS w, {vals} FROM valid "
                f"WHERE json_extract_string(v, '$.payload.op') IN ({ops})")

    return (f"WITH valid AS (SELECT * FROM ({checked_messages_sql(table)}) x WHERE reason IS NULL)\n"
            f"{image('before', -1, RETRACTING_OPS)}\nUNION ALL\n{image('after', 1, INSERTING_OPS)}")


def valid_messages_sql(table: str) -> str:
    """SELECT of the valid messages of ``table``: table_name, env_id, position, timestamp, key,
    value text ``v``, op and change_time."""
    return f"""
SELECT '{table}' AS table_name, env_id, topic, partition, "offset", "timestamp", key, v,
       json_extract_string(v, '$.payload.op') AS op,
       make_timestamp(TRY_CAST(json_extract_string(v, '$.payload.source.ts_ms') AS BIGINT) * 1000) AS change_time
FROM ({checked_messages_sql(table)}) c WHERE reason IS NULL"""


def image_field_sql(table: str, image: str, name: str) -> str:
    """Typed declared field of an image, over the columns of ``valid_messages_sql``."""
    kind = _SQL_TYPES[dict(DECLARED_COLUMNS[table])[name]]
    return f"TRY_CAST(json_extract_string(v, '$.payload.{image}.{name}') AS {kind})"


def record_key_sql(table: str) -> str:
    """Primary key in the record key, over the columns of ``valid_messages_sql``."""
    return f"TRY_CAST(json_extract_string(decode(key), '$.payload.{PRIMARY_KEYS[table]}') AS BIGINT)"
