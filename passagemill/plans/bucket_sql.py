"""DuckDB reference queries for `passagemill.plans.bucket`."""

_SNAPSHOT_OBJECTS = (
    "(SELECT * FROM bucket_objects WHERE starts_with(object_key, 'snap/'))"
)

MANIFEST = f"""
SELECT object_key, last_modified,
    (size_bytes // 10000 + (size_bytes % 10000 > 5000 OR size_bytes % 20000 = 15000)::INT) / 100
        AS size_mb
FROM {_SNAPSHOT_OBJECTS}
"""

LATEST_OBJECTS = f"""
SELECT to_match, object_key, last_modified
FROM {_SNAPSHOT_OBJECTS} JOIN unnest(['', 'parquet', '_SUCCESS']) AS asked(to_match)
    ON contains(object_key, to_match)
QUALIFY 1 = row_number() OVER (
    PARTITION BY to_match ORDER BY date_trunc('second', last_modified) DESC, object_key)
"""

EXPIRED_OBJECTS = f"""
SELECT * FROM {_SNAPSHOT_OBJECTS}
WHERE last_modified < TIMESTAMP '2025-03-04' AND object_key <> 'snap/'
"""

COPY_TARGETS = f"""
SELECT s.object_key AS source_key, 'live/' || s.object_key[6:] AS target_key, s.size_bytes,
    t.size_bytes AS replaced_bytes
FROM {_SNAPSHOT_OBJECTS} s LEFT JOIN bucket_objects t ON t.object_key = 'live/' || s.object_key[6:]
"""

SNAPSHOT_SUMMARIES = """
WITH objects AS (
    SELECT *, try_cast(object_key[6:15] AS DATE) AS exec_date, object_key[17:] AS name,
        ends_with(name, '.parquet') AND NOT contains(name, '/') AS is_data
    FROM bucket_objects WHERE regexp_matches(object_key, '^snap/[0-9]{4}-[0-9]{2}-[0-9]{2}/')
), snapshots AS (
    SELECT exec_date, count(*) FILTER (is_data) AS n_files,
        sum(if(is_data, size_bytes, 0))::BIGINT AS total_bytes,
        max(last_modified) AS last_modified, bool_or(name = '_SUCCESS') AS is_complete
    FROM objects WHERE exec_date >= DATE '0001-01-01' GROUP BY exec_date)
SELECT *,
    is_complete AND exec_date = (SELECT max(exec_date) FROM snapshots WHERE is_complete)
        AS is_current
FROM snapshots
"""
