"""DuckDB SQL equivalents of the change data capture (CDC) queries."""

from meterlake.queries.common_sql import CHANGES

MIRROR_COLUMNS = '"at", op, id, uuid, task_name, timestamp'

CDC_FLATTEN_CHANGES = f"WITH {CHANGES} SELECT * EXCLUDE (published_at) FROM changes"

CDC_QUARANTINE_MESSAGES = f"""
WITH {CHANGES} SELECT "partition", "offset", reason, value FROM checked WHERE reason IS NOT NULL"""

CDC_LATEST_CHANGE_PER_ID = f"""
WITH {CHANGES}
SELECT id, l."partition", l."offset", l.op, l."at", count(*) AS changes, bool_or(c."at" > l."at") AS overrode_newer
FROM last_changes l JOIN changes c USING (id) GROUP BY ALL"""

CDC_BATCH_MERGE = f"""
WITH {CHANGES}
SELECT {MIRROR_COLUMNS} FROM last_changes WHERE op <> 'd'
UNION ALL SELECT {MIRROR_COLUMNS} FROM task_mirror ANTI JOIN changes USING (id)"""

CDC_ROW_HISTORY = f"""
WITH {CHANGES}
SELECT id, count(*) FILTER (op <> 'd') OVER in_order AS version, "at", op, uuid, task_name, timestamp,
       "offset" AS from_offset, lead("offset") OVER in_order AS to_offset,
       CASE lead(op = 'd') OVER in_order WHEN true THEN 'deleted' WHEN false THEN 'replaced' ELSE 'current' END AS state
FROM changes WINDOW in_order AS (PARTITION BY id ORDER BY "offset", "partition") QUALIFY op <> 'd'"""

CDC_MIRROR_AS_OF = f"""
WITH {CHANGES},
moments AS (
    SELECT timezone('UTC', unnest(['2023-04-01', '2023-07-01', '2023-10-01', '2024-01-01'])::TIMESTAMP) AS as_of
),
last_published AS (
    SELECT * FROM moments JOIN changes ON published_at < as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, id ORDER BY "offset" DESC, "partition" DESC) = 1
)
SELECT as_of, {MIRROR_COLUMNS} FROM last_published WHERE op <> 'd'
UNION ALL
SELECT as_of, {MIRROR_COLUMNS} FROM moments JOIN task_mirror ON true ANTI JOIN last_published USING (as_of, id)"""

CDC_MERGE_EFFECTS = f"""
WITH {CHANGES},
met AS (
    SELECT c.*, CASE lag(c.op = 'd') OVER in_order
                WHEN true THEN NULL WHEN false THEN lag(c."at") OVER in_order ELSE m."at" END AS stored_at
    FROM changes c LEFT JOIN task_mirror m ON m.id = c.id
    WINDOW in_order AS (PARTITION BY c.id ORDER BY "offset", "partition")
)
SELECT "partition", "offset", id, op,
       CASE WHEN op = 'd' THEN if(stored_at IS NULL, 'none', 'delete')
            ELSE if(stored_at IS NULL, 'insert', 'update') END AS effect,
       coalesce(stored_at > "at", false) AS stale
FROM met"""

_DIFFERING_FIELDS = ", ".join(
    f"""if(json_type(old, '$.{name}') = 'VARCHAR' AND (old ->> '$.{name}') <> met.{name}, '{name}', NULL)"""
    for name in ("uuid", "task_name", "timestamp")
)

CDC_LOST_CHANGE_AUDIT = f"""
WITH {CHANGES},
meetings AS (
    SELECT c."partition", c."offset", c.id, c.op,
           CASE lag(c.op = 'd') OVER in_order
           WHEN true THEN NULL
           WHEN false THEN lag(struct_pack(c."at", c.uuid, c.task_name, c.timestamp)) OVER in_order
           ELSE if(m.id IS NULL, NULL, struct_pack(m."at", m.uuid, m.task_name, m.timestamp)) END AS met
    FROM changes c LEFT JOIN task_mirror m ON m.id = c.id
    WINDOW in_order AS (PARTITION BY c.id ORDER BY "offset", "partition")
),
images AS (
    SELECT "partition", "offset", doc -> '$.payload.before' AS old FROM checked
    WHERE json_type(doc, '$.payload.before') = 'OBJECT'
)
SELECT "partition", "offset", id, op, if(met IS NULL, 'missing_row', 'differs') AS reason,
       if(met IS NULL, NULL, concat_ws(',', {_DIFFERING_FIELDS})) AS fields, met."at" AS mirror_at
FROM meetings JOIN images USING ("partition", "offset") WHERE op IN ('u', 'd') AND fields IS DISTINCT FROM ''"""

CDC_FIELD_CENSUS = f"""
WITH {CHANGES},
images AS (
    SELECT published_at, doc -> '$.payload.after' AS image FROM objects
    WHERE json_type(doc, '$.payload.after') = 'OBJECT'
)
SELECT member.key AS field,
       CASE WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN member.type = 'VARCHAR' THEN 'string' ELSE lower(member.type) END AS json_type,
       count(*) AS messages, min(published_at) AS first_seen, max(published_at) AS last_seen,
       member.key IN ('id', 'uuid', 'task_name', 'timestamp') AS in_mirror
FROM images, json_each(image) AS member GROUP BY ALL"""

TOPIC_OFFSET_AUDIT = """
WITH messages AS (SELECT "partition", "offset", key, value, count(*) AS copies FROM change_messages GROUP BY ALL),
split AS (SELECT key FROM messages GROUP BY key HAVING count(DISTINCT "partition") > 1)
SELECT "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS messages,
       (sum(copies) - count(*))::BIGINT AS repeats, max("offset") - min("offset") + 1 - count(*) AS missing,
       count(*) - count(value) AS null_values, coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes,
       count(DISTINCT key) FILTER (key IN (SELECT key FROM split)) AS split_keys
FROM messages GROUP BY ALL"""
