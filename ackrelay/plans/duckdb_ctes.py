"""DuckDB SQL fragments that restate the ack job's rules, for checking the Spark jobs.

Each registered query that DuckDB can express carries its own SQL constant beside
its code; those constants start from the common tables below. The fragments read
the views ack_records, sync_log and machines and are written for clarity, not speed.
"""

# Payload fields: output column, snake_case member, camelCase member.
_FIELDS = [
    ("req_id", "req_id", "reqId"),
    ("structure_id", "structure_id", "structureId"),
    ("source_id", "source_id", "sourceId"),
    ("license_id", "license_id", "licenseId"),
    ("expiry_date", "expiry_date", "expiryDate"),
]


def _last_key(snake: str, camel: str) -> str:
    return f"list_filter(json_keys(j), lambda k: k IN ('{snake}', '{camel}'))[-1]"


def _member(name: str) -> str:
    return f"json_extract(j, '$.\"' || k_{name} || '\"')"


def _text(name: str) -> str:
    return (f"CASE WHEN json_type(v_{name}) = 'VARCHAR' THEN json_extract_string(v_{name}, '$') "
            f"WHEN json_type(v_{name}) = 'NULL' THEN NULL ELSE v_{name}::VARCHAR END")


_KEYS = ",\n    ".join(f"{_last_key(s, c)} AS k_{n}" for n, s, c in _FIELDS)
_VALUES = ",\n    ".join(f"{_member(n)} AS v_{n}" for n, _, _ in _FIELDS)
_CONTAINER = " OR ".join(f"coalesce(json_type(v_{n}) IN ('OBJECT', 'ARRAY'), false)" for n, _, _ in _FIELDS)
_TEXTS = ",\n    ".join(f"CASE WHEN status = 'ok' THEN {_text(n)} END AS {n}" for n, _, _ in _FIELDS)

# decoded: one row per record with req_id .. expiry_date, key, partition, offset,
# arrival_ms and status, following the decoding rules.
DECODED_CTES = f"""
_raw AS (
  SELECT key, value, "partition", "offset", arrival_ms,
         CASE WHEN value IS NOT NULL AND json_valid(decode(value)) THEN decode(value) END AS jtext
  FROM ack_records),
_parsed AS (
  SELECT key, "partition", "offset", arrival_ms, jtext::JSON AS j FROM _raw),
_members AS (
  SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS is_obj,
    {_KEYS},
    list_filter(json_keys(j), lambda k: k = 'key')[-1] AS k_payload_key
  FROM _parsed),
_values AS (
  SELECT *,
    {_VALUES},
    json_extract(j, '$."' || k_payload_key || '"') AS v_payload_key
  FROM _members),
_status AS (
  SELECT *, CASE
      WHEN NOT is_obj THEN 'malformed'
      WHEN {_CONTAINER} THEN 'malformed'
      WHEN k_req_id IS NULL OR json_type(v_req_id) = 'NULL' THEN 'missing_id'
      ELSE 'ok' END AS status
  FROM _values),
decoded AS (
  SELECT
    {_TEXTS},
    coalesce(decode(key), {_text("payload_key")}) AS key,
    "partition", "offset", arrival_ms, status
  FROM _status)"""

# valid, instants, chain (admissions), verdicts: the deduplication rule with a
# 120 s TTL, as a walk from each request's first ack to the next ack at or after
# the previous admission plus the TTL.
VERDICT_CTES = DECODED_CTES + """,
valid AS (SELECT req_id, "partition", "offset", arrival_ms FROM decoded WHERE status = 'ok'),
instants AS (
  SELECT req_id, arrival_ms, first("partition" ORDER BY "partition", "offset") AS "partition",
         first("offset" ORDER BY "partition", "offset") AS "offset"
  FROM valid GROUP BY req_id, arrival_ms),
next_admission AS (
  SELECT req_id, arrival_ms,
         min(arrival_ms) OVER (PARTITION BY req_id ORDER BY arrival_ms
                               RANGE BETWEEN 120000 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_ms
  FROM instants),
chain AS (
  SELECT req_id, min(arrival_ms) AS arrival_ms FROM instants GROUP BY req_id
  UNION ALL
  SELECT n.req_id, n.next_ms FROM chain c
  JOIN next_admission n ON n.req_id = c.req_id AND n.arrival_ms = c.arrival_ms
  WHERE n.next_ms IS NOT NULL),
admitted AS (
  SELECT i.req_id, i."partition", i."offset", i.arrival_ms, i.arrival_ms + 120000 AS deadline_ms
  FROM chain c JOIN instants i USING (req_id, arrival_ms)),
covered AS (
  SELECT v.*, row_number() OVER (PARTITION BY v.req_id, v.arrival_ms, v."partition", v."offset") AS copy_no,
         max(a.arrival_ms) OVER (PARTITION BY v.req_id ORDER BY v.arrival_ms
                                 RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS admitted_ms
  FROM valid v LEFT JOIN (SELECT req_id, arrival_ms FROM admitted) a
    ON a.req_id = v.req_id AND a.arrival_ms = v.arrival_ms),
verdicts AS (
  SELECT c.req_id, c."partition", c."offset", c.arrival_ms,
         coalesce(a.req_id IS NOT NULL AND c.copy_no = 1, false) AS admitted, c.admitted_ms
  FROM covered c LEFT JOIN admitted a
    ON a.req_id = c.req_id AND a.arrival_ms = c.arrival_ms
   AND a."partition" = c."partition" AND a."offset" = c."offset")"""

# chosen: the lookup row per sync_id (first by cdt, udt, machine_id, trigger_type,
# trigger_ref, nulls last) and the id's row count.
CHOSEN_CTE = """
chosen AS (
  SELECT sync_id, trigger_type, trigger_ref, machine_id, cdt, udt, status, log_rows FROM (
    SELECT *, count(*) OVER (PARTITION BY sync_id) AS log_rows,
           row_number() OVER (PARTITION BY sync_id ORDER BY cdt NULLS LAST, udt NULLS LAST,
             machine_id NULLS LAST, trigger_type NULLS LAST, trigger_ref NULLS LAST) AS rn
    FROM sync_log) WHERE rn = 1)"""

# duration_s and duration text of a row with cdt and udt.
# Epoch milliseconds with sub-millisecond digits dropped (not rounded).
_MS = "(epoch_us({t}) // 1000)"
DURATION_S_SQL = f"abs(floor(({_MS.format(t='cdt')} - {_MS.format(t='udt')}) / 1000))::BIGINT"
DURATION_TEXT_SQL = ("CASE WHEN cdt IS NOT NULL AND udt IS NOT NULL THEN "
                     "printf('%02d:%02d:%02d', {s} // 3600, ({s} // 60) % 60, {s} % 60) END").format(s=DURATION_S_SQL)

# changes: acknowledged sync_ids with the chosen row's duration.
CHANGES_CTE = f"""
changes AS (
  SELECT sync_id, {DURATION_S_SQL} AS duration_s, {DURATION_TEXT_SQL} AS duration, log_rows AS rows_updated,
         trigger_type, trigger_ref, machine_id, cdt, udt
  FROM chosen
  WHERE sync_id IN (SELECT req_id FROM valid) AND cdt IS NOT NULL AND udt IS NOT NULL)"""

# events and lock writes (admitted acks rank 1, their expiries rank 0).
LOCK_WRITES_CTES = """
events AS (
  SELECT req_id, 'ack' AS kind, arrival_ms AS event_ms, 1 AS rank FROM admitted
  UNION ALL
  SELECT req_id, 'expired', deadline_ms, 0 FROM admitted),
writes AS (
  SELECT coalesce(c.machine_id, 0) AS machine_id, coalesce(c.trigger_ref, 0) AS is_lock,
         e.event_ms, e.rank, e.kind, e.req_id
  FROM events e JOIN chosen c ON c.sync_id = e.req_id
  WHERE c.cdt IS NOT NULL AND c.udt IS NOT NULL AND coalesce(c.trigger_type, 0) = 4),
finals AS (
  SELECT machine_id, arg_max(is_lock, (event_ms, rank, req_id)) AS is_lock,
         max(event_ms) AS last_event_ms, count(*) AS writes
  FROM writes GROUP BY machine_id)"""
