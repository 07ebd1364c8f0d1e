"""Reference SQL for reports whose result plain SQL can state.

Each constant is DuckDB SQL over the tables registered as views under their own
names; the test suite runs it and compares the answer with the Spark job's.
Reports that need the record parser (quoted fields) have no SQL here; they are
checked against a line-by-line Python parser instead.
"""

# Decoding of logged paths as the logs write them: %20 is a space, %25 is %.
_DECODED = "replace(replace({col}, '%20', ' '), '%25', '%')"
_READ = "NOT (split_part({p}, '/', -1) LIKE '\\_%' ESCAPE '\\' OR split_part({p}, '/', -1) LIKE '.%' OR split_part({p}, '/', -1) LIKE '%._COPYING_')"

PATH_BASENAME_SQL = """
SELECT file_id, path, regexp_extract(path, '[^/]*$') AS file_name FROM landing_files
"""

SKIPPED_HIDDEN_FILES_SQL = """
SELECT file_id, path,
       CASE WHEN starts_with(split_part(path, '/', -1), '_') THEN 'underscore'
            WHEN starts_with(split_part(path, '/', -1), '.') THEN 'dot'
            ELSE 'copying' END AS reason
FROM landing_files
WHERE starts_with(split_part(path, '/', -1), '_') OR starts_with(split_part(path, '/', -1), '.')
   OR ends_with(split_part(path, '/', -1), '._COPYING_')
"""

FILES_BEYOND_DEFAULT_AGE_SQL = f"""
WITH r AS (
  SELECT *, split_part(path, '/in/', 1) AS gateway FROM landing_files WHERE {_READ.format(p='path')}
), n AS (SELECT gateway, max(modified_at) AS newest FROM r GROUP BY gateway)
SELECT file_id, path, modified_at,
       CAST(floor((epoch_us(newest) - epoch_us(modified_at)) / 86400000000.0) AS BIGINT) AS age_days
FROM r JOIN n USING (gateway)
WHERE modified_at < newest - INTERVAL 7 DAYS
"""

MANIFEST_JSON_SCAN_SQL = """
WITH e AS (
  SELECT checkpoint, log, file_name, line_no, json_extract_string(text, '$.path') AS path
  FROM checkpoint_log WHERE json_valid(text) AND json_type(text) = 'OBJECT'
)
SELECT checkpoint, log, file_name, CAST(replace(file_name, '.compact', '') AS BIGINT) AS batch_id,
       row_number() OVER (PARTITION BY checkpoint, log, file_name ORDER BY line_no) - 1 AS entry_no, path
FROM e WHERE path IS NOT NULL
"""

FIRST_ENTRY_PER_BATCH_SQL = f"""
SELECT checkpoint, log, batch_id, path FROM ({MANIFEST_JSON_SCAN_SQL}) WHERE entry_no = 0
"""

ROUTE_PROGRESS_PER_CHECKPOINT_SQL = f"""
WITH src AS (
  SELECT checkpoint, CAST(json_extract(text, '$.batchId') AS BIGINT) AS b,
         {_DECODED.format(col="json_extract_string(text, '$.path')")} AS p
  FROM checkpoint_log WHERE log = 'sources/0' AND json_valid(text) AND json_type(text) = 'OBJECT'
    AND json_extract_string(text, '$.path') IS NOT NULL
), sink AS (
  SELECT checkpoint, json_extract_string(text, '$.path') AS p
  FROM checkpoint_log WHERE log = '_spark_metadata' AND json_valid(text) AND json_type(text) = 'OBJECT'
    AND json_extract_string(text, '$.path') IS NOT NULL
), logs AS (
  SELECT checkpoint, max(CAST(replace(file_name, '.compact', '') AS BIGINT)) AS m
  FROM checkpoint_log WHERE log = '_spark_metadata' GROUP BY checkpoint
), c AS (SELECT DISTINCT checkpoint FROM checkpoint_log)
SELECT c.checkpoint,
       (SELECT max(b) FROM src WHERE src.checkpoint = c.checkpoint) AS last_read_batch,
       (SELECT m FROM logs WHERE logs.checkpoint = c.checkpoint) AS last_committed_batch,
       (SELECT count(DISTINCT p) FROM src WHERE src.checkpoint = c.checkpoint) AS n_inputs,
       (SELECT count(DISTINCT p) FROM sink WHERE sink.checkpoint = c.checkpoint) AS n_outputs
FROM c
"""

UNCOMMITTED_BATCHES_SQL = f"""
WITH src AS (
  SELECT DISTINCT checkpoint, CAST(json_extract(text, '$.batchId') AS BIGINT) AS batch_id,
         {_DECODED.format(col="json_extract_string(text, '$.path')")} AS p
  FROM checkpoint_log WHERE log = 'sources/0' AND json_valid(text) AND json_type(text) = 'OBJECT'
    AND json_extract_string(text, '$.path') IS NOT NULL
), done AS (
  SELECT DISTINCT checkpoint, CAST(replace(file_name, '.compact', '') AS BIGINT) AS batch_id
  FROM checkpoint_log WHERE log = '_spark_metadata'
)
SELECT s.checkpoint, s.batch_id, min(l.file_id) AS file_id
FROM src s LEFT JOIN landing_files l ON l.path = s.p
WHERE NOT EXISTS (SELECT 1 FROM done d WHERE d.checkpoint = s.checkpoint AND d.batch_id = s.batch_id)
GROUP BY s.checkpoint, s.batch_id
"""

EMPTY_INPUT_FILES_SQL = f"""
WITH s AS (
  SELECT file_id, count(*) AS n_lines,
         count(*) FILTER (WHERE regexp_replace(line, '\\r$', '') <> '') AS n_records
  FROM feed_lines GROUP BY file_id
)
SELECT l.file_id, l.path, l.size_bytes, coalesce(s.n_lines, 0) AS n_lines
FROM landing_files l LEFT JOIN s USING (file_id)
WHERE {_READ.format(p='l.path')} AND coalesce(s.n_records, 0) = 0
"""

VALIDATE_LAUNCH_ARGUMENTS_SQL = """
WITH a AS (
  SELECT request_id, len(args) AS n,
         CASE WHEN len(args) >= 1 THEN regexp_replace(args[1], '/$', '') END AS i,
         CASE WHEN len(args) >= 2 THEN regexp_replace(args[2], '/$', '') END AS o,
         CASE WHEN len(args) >= 3 THEN lower(trim(args[3])) ELSE 'csv' END AS f
  FROM launch_requests
), s AS (
  SELECT *, CASE
      WHEN n < 2 OR n > 3 THEN 'bad_arg_count'
      WHEN NOT starts_with(i, 'file:///') OR NOT starts_with(o, 'file:///') THEN 'not_absolute'
      WHEN NOT EXISTS (SELECT 1 FROM landing_files l WHERE starts_with(l.path, i || '/')) THEN 'missing_input'
      WHEN i = o OR starts_with(o, i || '/') OR starts_with(i, o || '/') THEN 'overlap'
      WHEN f NOT IN ('csv', 'json', 'parquet', 'orc', 'xml') THEN 'bad_format'
      ELSE 'ok' END AS status
  FROM a
)
SELECT request_id, status, i AS input_dir, o AS output_dir, CASE WHEN status = 'ok' THEN f END AS out_format FROM s
"""

ORACLES = {
    "path_basename": PATH_BASENAME_SQL,
    "skipped_hidden_files": SKIPPED_HIDDEN_FILES_SQL,
    "files_beyond_default_age": FILES_BEYOND_DEFAULT_AGE_SQL,
    "manifest_json_scan": MANIFEST_JSON_SCAN_SQL,
    "first_entry_per_batch": FIRST_ENTRY_PER_BATCH_SQL,
    "route_progress_per_checkpoint": ROUTE_PROGRESS_PER_CHECKPOINT_SQL,
    "uncommitted_batches": UNCOMMITTED_BATCHES_SQL,
    "empty_input_files": EMPTY_INPUT_FILES_SQL,
    "validate_launch_arguments": VALIDATE_LAUNCH_ARGUMENTS_SQL,
}

# Lineage and delivery reports over the streaming logs. Shared views: source
# entries (decoded input per batch) and committed outputs (batch of the plain
# log file holding a path, else the smallest compact file holding it).
_LINEAGE_CTES = f"""
entries AS (
  SELECT checkpoint, log, file_name, line_no,
         CAST(replace(file_name, '.compact', '') AS BIGINT) AS file_batch,
         ends_with(file_name, '.compact') AS compact,
         json_extract_string(text, '$.path') AS path,
         CAST(json_extract(text, '$.batchId') AS BIGINT) AS src_batch,
         CAST(json_extract(text, '$.modificationTime') AS BIGINT) AS mtime
  FROM checkpoint_log
  WHERE json_valid(text) AND json_type(text) = 'OBJECT' AND json_extract_string(text, '$.path') IS NOT NULL
),
inputs AS (
  SELECT DISTINCT e.checkpoint, e.src_batch AS batch_id, e.path AS logged_path,
         {_DECODED.format(col='e.path')} AS decoded
  FROM entries e WHERE e.log = 'sources/0'
),
matched AS (
  SELECT i.*, l.file_id FROM inputs i LEFT JOIN landing_files l ON l.path = i.decoded
),
batch_input AS (
  SELECT checkpoint, batch_id, min(decoded) AS decoded, arg_min(file_id, decoded) AS file_id
  FROM matched GROUP BY checkpoint, batch_id
),
committed AS (
  SELECT checkpoint, path AS output_path,
         coalesce(min(file_batch) FILTER (WHERE NOT compact), min(file_batch) FILTER (WHERE compact)) AS batch_id,
         max(mtime) AS mtime
  FROM entries WHERE log = '_spark_metadata' GROUP BY checkpoint, path
)"""

MATCH_LOGGED_INPUTS_SQL = f"""
WITH {_LINEAGE_CTES}
SELECT checkpoint, batch_id, logged_path, file_id FROM matched
"""

LINEAGE_FROM_CHECKPOINT_LOGS_SQL = f"""
WITH {_LINEAGE_CTES}
SELECT c.checkpoint, regexp_extract(c.checkpoint, '[^/]*$') AS route, c.batch_id, b.file_id, c.output_path
FROM committed c LEFT JOIN batch_input b USING (checkpoint, batch_id)
"""

LINEAGE_JOIN_SQL = f"""
WITH {_LINEAGE_CTES}
SELECT DISTINCT c.checkpoint, c.batch_id, regexp_extract(i.decoded, '[^/]*$') AS source_file,
       regexp_extract(c.output_path, '[^/]*$') AS output_file
FROM committed c JOIN inputs i USING (checkpoint, batch_id)
"""

LATEST_OUTPUT_PER_SOURCE_SQL = f"""
WITH {_LINEAGE_CTES},
pairs AS (
  SELECT c.checkpoint, c.batch_id, regexp_extract(i.decoded, '[^/]*$') AS source_file,
         min(regexp_extract(c.output_path, '[^/]*$')) AS output_file
  FROM committed c JOIN inputs i USING (checkpoint, batch_id)
  GROUP BY 1, 2, 3
)
SELECT checkpoint, source_file, max(batch_id) AS batch_id, arg_max(output_file, batch_id) AS output_file
FROM pairs GROUP BY checkpoint, source_file
"""

PENDING_OUTPUTS_SQL = f"""
WITH {_LINEAGE_CTES}
SELECT DISTINCT c.checkpoint, c.batch_id, regexp_extract(i.decoded, '[^/]*$') AS source_file, c.output_path
FROM committed c JOIN inputs i USING (checkpoint, batch_id)
WHERE c.output_path IN (SELECT path FROM output_listing WHERE NOT is_dir)
"""

COMMITTED_OUTPUT_ROWS_SQL = f"""
WITH {_LINEAGE_CTES}
SELECT c.checkpoint, d.path, d.line_no, d.line
FROM delivered_lines d JOIN committed c ON c.output_path = d.path AND c.checkpoint = regexp_replace(d.path, '/[^/]*$', '')
"""

ORPHAN_OUTPUT_FILES_SQL = f"""
WITH {_LINEAGE_CTES},
ck AS (SELECT DISTINCT checkpoint FROM checkpoint_log),
cand AS (
  SELECT o.path, o.size_bytes, regexp_replace(o.path, '/[^/]*$', '') AS checkpoint
  FROM output_listing o
  WHERE NOT o.is_dir AND starts_with(regexp_extract(o.path, '[^/]*$'), 'part-')
)
SELECT cand.path, cand.size_bytes, (SELECT count(*) FROM delivered_lines d WHERE d.path = cand.path) AS n_lines
FROM cand JOIN ck USING (checkpoint)
WHERE NOT EXISTS (SELECT 1 FROM committed c WHERE c.checkpoint = cand.checkpoint AND c.output_path = cand.path)
"""

MISSING_COMMITTED_FILES_SQL = f"""
WITH {_LINEAGE_CTES},
firsts AS (SELECT checkpoint, batch_id, min(output_path) AS first_path FROM committed GROUP BY 1, 2),
named AS (
  SELECT checkpoint, batch_id,
         checkpoint || '/' || replace(regexp_extract(decoded, '[^/]*$'), 'mobile', regexp_extract(checkpoint, '[^/]*$')) AS named_path
  FROM batch_input
)
SELECT c.checkpoint, c.batch_id, c.output_path,
       CASE WHEN c.output_path = f.first_path AND n.named_path IN (SELECT path FROM output_listing) THEN 'renamed' ELSE 'lost' END AS status
FROM committed c JOIN firsts f USING (checkpoint, batch_id) LEFT JOIN named n USING (checkpoint, batch_id)
WHERE c.output_path NOT IN (SELECT path FROM output_listing)
"""

LANDING_TO_COMMIT_LATENCY_SQL = f"""
WITH {_LINEAGE_CTES},
commits AS (SELECT checkpoint, batch_id, max(mtime) AS ms FROM committed GROUP BY 1, 2)
SELECT c.checkpoint, c.batch_id, b.file_id, coalesce(l.landed_at, l.modified_at) AS landed,
       make_timestamp(c.ms * 1000) AS committed_at,
       (c.ms * 1000 - epoch_us(coalesce(l.landed_at, l.modified_at))) / 1e6 AS latency_seconds
FROM commits c JOIN batch_input b USING (checkpoint, batch_id) JOIN landing_files l ON l.file_id = b.file_id
"""

UNREAD_INPUT_FILES_SQL = f"""
WITH {_LINEAGE_CTES},
f AS (
  SELECT file_id, path, landed_at, split_part(path, '/in/', 1) AS gateway FROM landing_files WHERE {_READ.format(p='path')}
),
cands AS (SELECT f.*, f.gateway || '/out/' || r.route AS checkpoint FROM f, (VALUES ('usage'), ('topup')) r(route))
SELECT checkpoint, file_id, path, landed_at FROM cands
WHERE NOT EXISTS (SELECT 1 FROM inputs i WHERE i.checkpoint = cands.checkpoint AND i.decoded = cands.path)
"""

ORACLES.update(
    {
        "match_logged_inputs": MATCH_LOGGED_INPUTS_SQL,
        "lineage_from_checkpoint_logs": LINEAGE_FROM_CHECKPOINT_LOGS_SQL,
        "lineage_join": LINEAGE_JOIN_SQL,
        "latest_output_per_source": LATEST_OUTPUT_PER_SOURCE_SQL,
        "pending_outputs": PENDING_OUTPUTS_SQL,
        "committed_output_rows": COMMITTED_OUTPUT_ROWS_SQL,
        "orphan_output_files": ORPHAN_OUTPUT_FILES_SQL,
        "missing_committed_files": MISSING_COMMITTED_FILES_SQL,
        "landing_to_commit_latency": LANDING_TO_COMMIT_LATENCY_SQL,
        "unread_input_files": UNREAD_INPUT_FILES_SQL,
    }
)
