"""Reference DuckDB queries (UTC time zone) that tests compare with the incident reports' output."""

_NOW = "TIMESTAMPTZ '2025-07-01 00:00:00+00'"
_USER_TABLES = """(
    FROM table_catalog WHERE schema_name != 'information_schema' AND schema_name != 'pg_catalog'
)"""
_SLICES = "(SELECT table_id, table_name, unnest(slices, recursive := true) FROM table_catalog)"
_FAILURES = "(FROM error_log WHERE contains(lower(err_reason), 'serializ'))"

NODE_USAGE = f"""
SELECT node, ifnull(sum(size_mb), 0)::BIGINT AS used_mb, max(node_capacity_mb) AS capacity_mb,
       (round(used_mb * 10000 / nullif(capacity_mb, 0))::BIGINT * 0.01)::DECIMAL(18,2)
           AS percent_used
FROM {_SLICES} WHERE node IS NOT NULL GROUP BY node
"""

LARGEST_TABLES = f"""
SELECT table_id, schema_name, table_name, size_mb,
       (round(size_mb * 100 / 1024)::BIGINT * 0.01)::DECIMAL(18,2) AS size_gb
FROM {_USER_TABLES} QUALIFY row_number() OVER (ORDER BY size_mb DESC, table_id) <= 20
"""

UNSORTED_TABLES = """
SELECT table_id, table_name, unsorted, vacuum_sort_benefit FROM table_catalog WHERE unsorted > 5
"""

WORK_TABLE_SLICES = f"""
SELECT * EXCLUDE (node, node_capacity_mb) FROM {_SLICES}
WHERE size_mb > 0 AND regexp_matches(lower(table_name), 'temp|worktable|internal')
"""

_ALL_IDLE_TABLES = f"""
SELECT *, ({_NOW}::DATE - last_scan_time::DATE)::INT AS days_since_last_scan
FROM (
    SELECT table_id, schema_name, table_name, size_mb / 1024 AS size_gb, tbl_rows,
           max(endtime) FILTER (starttime >= {_NOW} - INTERVAL 180 DAYS) AS last_scan_time
    FROM {_USER_TABLES} LEFT JOIN scan_log USING (table_id)
    WHERE size_mb >= 10240 GROUP BY ALL
)
WHERE (last_scan_time >= {_NOW} - INTERVAL 60 DAYS) IS NOT TRUE
"""

IDLE_TABLES = f"""
{_ALL_IDLE_TABLES}
QUALIFY row_number() OVER (ORDER BY last_scan_time NULLS FIRST, size_gb DESC, table_id) <= 20
"""

RECLAIM_STEPS = f"""
WITH options AS (
    SELECT node, table_id, table_name, sum(size_mb)::BIGINT AS freed_mb,
           CASE WHEN list_has_any(regexp_split_to_array(lower(table_name), '[^a-z]'),
                                  ['temp', 'worktable', 'internal'])
                 AND table_id NOT IN (SELECT table_id FROM scan_log
                                      WHERE greatest(starttime, endtime) >= '2025-06-17')
                THEN 'drop'
                WHEN table_id IN (SELECT table_id FROM ({_ALL_IDLE_TABLES})) THEN 'archive' END AS action
    FROM {_SLICES} SEMI JOIN {_USER_TABLES} USING (table_id) GROUP BY 1, 2, 3
)
SELECT node, row_number() OVER turn AS step, action, table_id, table_name, freed_mb,
       100 * (used_mb - sum(freed_mb) OVER turn) / capacity_mb AS percent_used_after
FROM options JOIN ({NODE_USAGE}) USING (node)
WHERE action IS NOT NULL AND freed_mb > 0 AND capacity_mb > 0
WINDOW turn AS (PARTITION BY node ORDER BY action DESC, freed_mb DESC, table_id)
QUALIFY 100 * (used_mb - sum(freed_mb) OVER turn + freed_mb) > 85 * capacity_mb
"""

SPILLS = """
SELECT *, total_spill_mb / sum(total_spill_mb) OVER () AS spill_share
FROM (
    SELECT job_name, userid, count(*) AS statements,
           count(*) FILTER (spill_mb > 0) AS spilling_statements,
           sum(greatest(spill_mb, 0))::BIGINT AS total_spill_mb,
           first(query_id ORDER BY spill_mb DESC NULLS LAST, query_id) AS worst_query_id
    FROM query_log GROUP BY ALL HAVING spilling_statements > 0
)
"""

RECENT_FAILURES = f"""
SELECT query_id, query_log.starttime, endtime, usename, err_reason[:200] AS err_reason
FROM query_log JOIN {_FAILURES} USING (query_id)
WHERE usename IS NOT NULL AND query_log.starttime >= {_NOW} - INTERVAL 6 HOURS
"""

RECENT_FAILURE_COUNT = f"""
SELECT count(*) FILTER (starttime > {_NOW} - INTERVAL 30 MINUTES) AS error_count FROM {_FAILURES}
"""

_STATEMENT_TEXTS = """(
    SELECT query_id, string_agg(chunk, '' ORDER BY chunk_no) AS full_sql, count(*) AS chunks
    FROM (SELECT DISTINCT * FROM query_text) GROUP BY ALL
)"""

FAILED_STATEMENT_TEXTS = (
    f"SELECT * FROM {_STATEMENT_TEXTS} SEMI JOIN {_FAILURES} USING (query_id)"
)

FAILURE_BURSTS = f"""
WITH failed AS (
    SELECT job_name, min(errors.starttime) AS failed_at
    FROM query_log JOIN {_FAILURES} errors USING (query_id)
    WHERE job_name IS NOT NULL GROUP BY job_name, query_id
), starts AS (
    SELECT job_name, failed_at AS burst_start FROM failed
    QUALIFY (lag(failed_at) OVER (PARTITION BY job_name ORDER BY failed_at)
             >= failed_at - INTERVAL 5 MINUTES) IS NOT TRUE
)
SELECT failed.job_name, burst_start, max(failed_at) AS burst_end, count(*) AS failures
FROM failed ASOF JOIN starts ON failed.job_name = starts.job_name AND failed_at >= burst_start
GROUP BY ALL HAVING failures > 1
"""

_WRITERS = rf"""
SELECT *, replace(name, '"', '') AS target_table FROM (
    SELECT *, regexp_extract(ltrim(regexp_replace(lower(full_sql), '[\s\v]+', ' ', 'g'), ' '),
                             '^(insert into|update|delete from|merge into|copy) ([a-z0-9_."]+)',
                             2) AS name
    FROM query_log JOIN {_STATEMENT_TEXTS} USING (query_id)
)
WHERE name != ''
"""

WRITE_CONFLICTS = f"""
WITH writers AS ({_WRITERS})
SELECT failed.query_id, failed.job_name, failed.target_table, count(rival.query_id) AS rivals,
       first(rival.query_id ORDER BY rival.starttime, rival.query_id) AS first_rival_id
FROM (FROM writers SEMI JOIN {_FAILURES} USING (query_id)) failed
LEFT JOIN writers rival
       ON rival.target_table = failed.target_table AND rival.query_id != failed.query_id
      AND rival.starttime < ifnull(failed.endtime, 'infinity')
      AND failed.starttime < ifnull(rival.endtime, 'infinity')
GROUP BY ALL
"""

JOB_POOLS = f"""
WITH RECURSIVE targets AS (
    SELECT DISTINCT job_name, target_table FROM ({_WRITERS}) WHERE job_name IS NOT NULL
), reached(job_name, origin) AS (
    SELECT job_name, job_name FROM targets
    UNION
    SELECT other.job_name, origin
    FROM reached JOIN targets USING (job_name) JOIN targets other USING (target_table)
    WHERE origin < other.job_name
), pooled AS (
    SELECT job_name, min(origin) AS pool_name FROM reached GROUP BY ALL
)
SELECT job_name, pool_name, pool_jobs, pool_tables
FROM pooled JOIN (
    SELECT pool_name, count(DISTINCT job_name) AS pool_jobs,
           count(DISTINCT target_table) AS pool_tables
    FROM pooled JOIN targets USING (job_name) GROUP BY ALL
) USING (pool_name)
"""
