"""Reference SQL (DuckDB) for the import steps, used by the tests as an independent check.

The chain is written once as common table expressions; each query selects from it.
"""

from __future__ import annotations

from cellgauge.functions.clean import MISSING_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _missing(x: str) -> str:
    return f"({x} IS NULL OR {x} IN ({_TOKENS}))"


_CANON = """CASE WHEN n IN ('signal_strength', 'rsrp_dbm') THEN 'rsrp'
     WHEN n IN ('number', 'phone') THEN 'phone_number' WHEN n = 'type' THEN 'call_type'
     WHEN n = 'cellid' THEN 'cell_id'
     WHEN n IN ('timestamp', 'call_type', 'phone_number', 'duration', 'cell_id', 'lac', 'mcc', 'mnc',
                'radio_type', 'rsrp') THEN n END"""

_COLS = ("timestamp", "call_type", "phone_number", "duration", "cell_id", "lac", "mcc", "mnc", "radio_type", "rsrp")

IMPORT_CHAIN_SQL = f"""
WITH f AS (SELECT *, lower(regexp_extract(file_path, '\\.([^.]*)$', 1)) AS fmt FROM export_files),
h0 AS (SELECT file_id, unnest(header) AS raw_name, generate_subscripts(header, 1) - 1 AS position
       FROM export_files WHERE header IS NOT NULL),
h AS (SELECT file_id, position::INTEGER AS position, raw_name,
             (SELECT {_CANON} FROM (SELECT lower({_strip('raw_name')}) AS n)) AS canonical FROM h0),
v AS (SELECT r.file_id, r.line_no, h.canonical,
             min(h.position) FILTER (WHERE NOT {_missing('r.fields[h.position + 1]')}) AS src
      FROM export_rows r JOIN h USING (file_id) WHERE h.canonical IS NOT NULL GROUP BY ALL),
vv AS (SELECT v.file_id, v.line_no, v.canonical, v.src, r.fields[v.src + 1] AS value
       FROM v JOIN export_rows r USING (file_id, line_no)),
st AS (SELECT file_id, count(*) AS n_lines, max(len(fields)) AS maxf FROM export_rows GROUP BY 1),
req AS (SELECT file_id,
               count(*) FILTER (WHERE canonical = 'timestamp' AND value IS NOT NULL) AS ts_n,
               count(*) FILTER (WHERE canonical = 'phone_number' AND value IS NOT NULL) AS ph_n
        FROM vv GROUP BY 1),
hp AS (SELECT file_id, count(*) FILTER (WHERE canonical = 'timestamp') AS ts_pos,
              count(*) FILTER (WHERE canonical = 'phone_number') AS ph_pos FROM h GROUP BY 1),
rej AS (SELECT * FROM (
          SELECT f.file_id, f.batch_id, f.file_path,
            CASE WHEN size_bytes IS NULL THEN 'not_found'
                 WHEN fmt NOT IN ('csv', 'json') THEN 'unsupported_format'
                 WHEN header IS NULL OR coalesce(maxf, 0) > len(header) THEN 'unreadable'
                 WHEN coalesce(n_lines, 0) = 0 THEN 'empty'
                 WHEN coalesce(ts_pos, 0) = 0 OR coalesce(ph_pos, 0) = 0
                      OR coalesce(ts_n, 0) = 0 OR coalesce(ph_n, 0) = 0 THEN 'missing_required' END AS reason
          FROM f LEFT JOIN st USING (file_id) LEFT JOIN req USING (file_id) LEFT JOIN hp USING (file_id))
        WHERE reason IS NOT NULL),
ok AS (SELECT * FROM f WHERE file_id NOT IN (SELECT file_id FROM rej)),
lines AS (SELECT r.file_id, r.line_no, ok.batch_id, ok.batch_pos, ok.file_path, ok.profile_name, ok.fmt,
                 {", ".join(f"max(vv.value) FILTER (WHERE vv.canonical = '{c}') AS {c}" for c in _COLS)}
          FROM export_rows r JOIN ok USING (file_id) LEFT JOIN vv USING (file_id, line_no) GROUP BY ALL),
u AS (SELECT batch_id, batch_pos, file_id, line_no,
             (row_number() OVER (PARTITION BY batch_id ORDER BY batch_pos, file_id, line_no))::BIGINT AS seq,
             file_path, profile_name, fmt, {", ".join(_COLS)} FROM lines),
c0 AS (SELECT *, {_strip('timestamp')} AS s_ts, {_strip('duration')} AS s_du, {_strip('rsrp')} AS s_rs FROM u),
c1 AS (SELECT *,
  CASE WHEN regexp_matches(s_rs, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
       THEN TRY_CAST(s_rs AS DOUBLE) END AS rs_d,
  CASE WHEN regexp_matches(s_du, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
       THEN TRY_CAST(s_du AS DOUBLE) END AS du_d,
  regexp_extract(s_ts, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})(?:[T ]([0-9]{{2}}:[0-9]{{2}})(:[0-9]{{2}})?(?:\\.[0-9]+)?(?:Z|[+-][0-9]{{2}}(?::?[0-9]{{2}})?)?)?$', ['d', 'hm', 'ss']) AS iso,
  regexp_extract(s_ts, '^([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}})(?:[ ]+([0-9]{{1,2}}):([0-9]{{2}})(?::([0-9]{{2}}))?)?$', ['m', 'd', 'y', 'hh', 'mi', 'ss']) AS us,
  CASE WHEN fmt = 'json' AND regexp_matches(s_ts, '^[0-9]+$') THEN TRY_CAST(s_ts AS BIGINT) END AS ep
  FROM c0),
typed AS (SELECT batch_id, batch_pos, file_id, line_no, seq, file_path, profile_name,
  coalesce(
    CASE WHEN ep IS NOT NULL THEN TIMESTAMP '1970-01-01 00:00:00' + to_seconds(
      CASE WHEN ep < 100000000000 THEN ep WHEN ep < 100000000000000 THEN ep // 1000
           WHEN ep < 100000000000000000 THEN ep // 1000000 ELSE ep // 1000000000 END) END,
    CASE WHEN iso.d <> '' THEN TRY_CAST(iso.d || ' ' || CASE WHEN iso.hm = '' THEN '00:00' ELSE iso.hm END
                                        || CASE WHEN iso.ss = '' THEN ':00' ELSE iso.ss END AS TIMESTAMP) END,
    CASE WHEN us.y <> '' THEN TRY_CAST(us.y || '-' || lpad(us.m, 2, '0') || '-' || lpad(us.d, 2, '0') || ' '
         || lpad(CASE WHEN us.hh = '' THEN '0' ELSE us.hh END, 2, '0') || ':'
         || CASE WHEN us.mi = '' THEN '00' ELSE us.mi END || ':'
         || CASE WHEN us.ss = '' THEN '00' ELSE us.ss END AS TIMESTAMP) END) AS timestamp,
  CASE WHEN upper({_strip('call_type')}) IN ('', 'NAN', 'NONE') THEN NULL ELSE upper({_strip('call_type')}) END AS call_type,
  CASE WHEN phone_number IS NULL OR {_strip('phone_number')} IN ('None', 'nan') THEN '' ELSE {_strip('phone_number')} END AS phone_number,
  coalesce(CASE WHEN regexp_matches(s_du, '^[+-]?[0-9]+$') THEN TRY_CAST(s_du AS BIGINT) END,
           CASE WHEN isfinite(du_d) THEN TRY_CAST(trunc(du_d) AS BIGINT) END, 0)::BIGINT AS duration,
  cell_id, lac, mcc, mnc, radio_type,
  CASE WHEN isfinite(rs_d) THEN rs_d END AS rsrp,
  timestamp AS raw_timestamp, call_type AS raw_call_type, phone_number AS raw_phone_number,
  duration AS raw_duration, rsrp AS raw_rsrp
  FROM c1),
dd AS (SELECT batch_id, timestamp, phone_number, call_type, cell_id, duration,
              arg_min(file_id, seq) AS file_id, arg_min(line_no, seq) AS line_no, min(seq) AS seq,
              (count(*) - 1)::BIGINT AS dropped
       FROM typed GROUP BY ALL),
kept AS (SELECT t.* FROM typed t JOIN dd USING (file_id, line_no)),
pn AS (SELECT profile_name, min(batch_id) AS fb FROM export_files GROUP BY 1),
reg AS (SELECT id, name, created_at, false AS is_new FROM profiles
        UNION ALL
        SELECT (SELECT coalesce(max(id), 0) FROM profiles) + row_number() OVER (ORDER BY fb, profile_name),
               profile_name, TIMESTAMP '2026-01-02 00:00:00', true
        FROM pn WHERE profile_name NOT IN (SELECT name FROM profiles)),
hashed AS (SELECT k.*, reg.id AS profile_id,
  sha256(concat_ws('|', reg.id::VARCHAR, coalesce(strftime(k.timestamp, '%Y-%m-%d %H:%M:%S'), ''),
         coalesce(k.phone_number, ''), coalesce(k.call_type, ''), coalesce(k.cell_id, ''),
         coalesce(k.duration::VARCHAR, ''))) AS import_hash
  FROM kept k JOIN reg ON reg.name = k.profile_name),
stored AS (SELECT profile_id,
  sha256(concat_ws('|', profile_id::VARCHAR, coalesce(strftime(timestamp, '%Y-%m-%d %H:%M:%S'), ''),
         coalesce(phone_number, ''), coalesce(call_type, ''), coalesce(cell_id, ''),
         coalesce(duration::VARCHAR, ''))) AS import_hash FROM call_records),
fresh AS (SELECT * FROM hashed h WHERE NOT EXISTS
          (SELECT 1 FROM stored s WHERE s.profile_id = h.profile_id AND s.import_hash = h.import_hash)),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY profile_id, import_hash ORDER BY batch_id, seq) AS rn
                          FROM fresh) WHERE rn = 1),
appended AS (SELECT file_id, line_no,
  (SELECT coalesce(max(id), 0) FROM call_records) + row_number() OVER (ORDER BY batch_id, seq) AS id,
  profile_id, timestamp, call_type, phone_number, duration, cell_id, lac, mcc, mnc, radio_type, rsrp,
  file_path AS source_file, import_hash, batch_id FROM firsts)
"""

NORMALIZE_COLUMNS_SQL = IMPORT_CHAIN_SQL + "SELECT file_id, position, raw_name, canonical FROM h"
IMPORT_REJECTS_SQL = IMPORT_CHAIN_SQL + "SELECT file_id, batch_id, file_path, reason FROM rej"
_TEXT = ", ".join(_COLS)
SCAN_CSV_SQL = IMPORT_CHAIN_SQL + f"SELECT file_id, line_no, {_TEXT} FROM lines WHERE fmt = 'csv'"
SCAN_JSON_SQL = IMPORT_CHAIN_SQL + f"SELECT file_id, line_no, {_TEXT} FROM lines WHERE fmt = 'json'"
COALESCE_ALIASES_SQL = IMPORT_CHAIN_SQL + """
SELECT vv.file_id, vv.line_no, vv.canonical, vv.value, vv.src::INTEGER AS source_position FROM vv
JOIN (SELECT file_id, canonical FROM h WHERE canonical IS NOT NULL GROUP BY ALL HAVING count(*) >= 2) m
  USING (file_id, canonical)
WHERE vv.file_id IN (SELECT file_id FROM ok)"""
UNION_EXPORTS_SQL = IMPORT_CHAIN_SQL + f"""
SELECT batch_id, batch_pos, file_id, line_no, seq, file_path, profile_name, {_TEXT} FROM u"""
CLEAN_TIMESTAMP_SQL = IMPORT_CHAIN_SQL + "SELECT file_id, line_no, raw_timestamp AS raw, timestamp AS ts FROM typed"
CLEAN_RSRP_SQL = IMPORT_CHAIN_SQL + "SELECT file_id, line_no, raw_rsrp AS raw, rsrp FROM typed"
CLEAN_DURATION_SQL = IMPORT_CHAIN_SQL + "SELECT file_id, line_no, raw_duration AS raw, duration FROM typed"
CLEAN_CALL_TYPE_SQL = IMPORT_CHAIN_SQL + "SELECT file_id, line_no, raw_call_type AS raw, call_type FROM typed"
CLEAN_PHONE_NUMBER_SQL = IMPORT_CHAIN_SQL + "SELECT file_id, line_no, raw_phone_number AS raw, phone_number FROM typed"
CLEAN_EXPORT_VALUES_SQL = IMPORT_CHAIN_SQL + """
SELECT batch_id, batch_pos, file_id, line_no, seq, file_path, profile_name, timestamp, call_type, phone_number,
       duration, cell_id, lac, mcc, mnc, radio_type, rsrp FROM typed"""
DEDUP_BATCH_SQL = IMPORT_CHAIN_SQL + "SELECT batch_id, file_id, line_no, dropped FROM dd"
REGISTER_PROFILES_SQL = IMPORT_CHAIN_SQL + "SELECT id::BIGINT AS id, name, created_at, is_new FROM reg"
APPEND_NEW_RECORDS_SQL = IMPORT_CHAIN_SQL + """
SELECT file_id, line_no, id::BIGINT AS id, profile_id, timestamp, call_type, phone_number, duration, cell_id, lac,
       mcc, mnc, radio_type, rsrp, source_file, import_hash FROM appended"""
IMPORT_COUNTS_SQL = IMPORT_CHAIN_SQL + """
SELECT b.batch_id, b.profile_name, b.files::BIGINT AS files,
       coalesce(r.n, 0)::BIGINT AS files_rejected, coalesce(u2.n, 0)::BIGINT AS rows_read,
       coalesce(d.dropped, 0)::BIGINT AS dropped_in_batch, coalesce(a.n, 0)::BIGINT AS inserted,
       (coalesce(d.kept, 0) - coalesce(a.n, 0))::BIGINT AS skipped
FROM (SELECT batch_id, min(profile_name) AS profile_name, count(*) AS files FROM export_files GROUP BY 1) b
LEFT JOIN (SELECT batch_id, count(*) AS n FROM rej GROUP BY 1) r USING (batch_id)
LEFT JOIN (SELECT batch_id, count(*) AS n FROM u GROUP BY 1) u2 USING (batch_id)
LEFT JOIN (SELECT batch_id, sum(dropped) AS dropped, count(*) AS kept FROM dd GROUP BY 1) d USING (batch_id)
LEFT JOIN (SELECT batch_id, count(*) AS n FROM appended GROUP BY 1) a USING (batch_id)"""
RECORD_FINGERPRINT_SQL = """
SELECT id, sha256(concat_ws('|', profile_id::VARCHAR, coalesce(strftime(timestamp, '%Y-%m-%d %H:%M:%S'), ''),
       coalesce(phone_number, ''), coalesce(call_type, ''), coalesce(cell_id, ''),
       coalesce(duration::VARCHAR, ''))) AS import_hash FROM call_records"""
INGEST_EXPORTS_SQL = IMPORT_CHAIN_SQL + """
SELECT id, profile_id, timestamp, call_type, phone_number, duration, cell_id, lac, mcc, mnc, radio_type, rsrp,
       source_file FROM call_records
UNION ALL
SELECT id::BIGINT, profile_id, timestamp, call_type, phone_number, duration, cell_id, lac, mcc, mnc, radio_type,
       rsrp, source_file FROM appended"""
IMPORT_CHECK_SQL = IMPORT_CHAIN_SQL + f"""
, ig AS (SELECT file_id, list(raw_name ORDER BY position) FILTER (WHERE canonical IS NULL) AS names FROM h GROUP BY 1),
bad AS (SELECT file_id, count(*) AS n, count(*) FILTER (WHERE typed.timestamp IS NULL AND s_ts <> '') AS times,
               count(*) FILTER (WHERE (du_d IS NULL OR NOT isfinite(du_d)) AND s_du <> '') AS durations,
               count(*) FILTER (WHERE (rs_d IS NULL OR NOT isfinite(rs_d)) AND s_rs <> '') AS readings
        FROM c1 JOIN typed USING (file_id, line_no) GROUP BY 1)
SELECT f.file_id, rej.reason, CASE WHEN header IS NOT NULL THEN coalesce(ig.names, []) END AS ignored_columns,
       coalesce(bad.n, 0) AS rows_read, coalesce(bad.n, 0) - coalesce(d.n, 0) AS repeated_rows,
       coalesce(d.n, 0) - coalesce(a.n, 0) AS known_rows, coalesce(a.n, 0) AS new_rows,
       coalesce(bad.times, 0) AS bad_times, coalesce(bad.durations, 0) AS bad_durations, coalesce(bad.readings, 0) AS bad_readings
FROM f LEFT JOIN rej USING (file_id) LEFT JOIN ig USING (file_id) LEFT JOIN bad USING (file_id)
LEFT JOIN (SELECT file_id, count(*) AS n FROM dd GROUP BY 1) d USING (file_id)
LEFT JOIN (SELECT file_id, count(*) AS n FROM appended GROUP BY 1) a USING (file_id)"""
