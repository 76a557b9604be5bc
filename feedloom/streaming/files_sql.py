"""DuckDB reference query for the final status table of the file stream."""

from feedloom.plans import shared_sql as shared

STREAM_FILE_STORE = f"""
    SELECT path, download_id, n_bytes, sha256, n_successes, n_failures
    FROM (
        SELECT path, count(*) FILTER (success) AS n_successes, count(*) FILTER (NOT success) AS n_failures
        FROM {shared.DOWNLOADS} GROUP BY path
    )
    LEFT JOIN {shared.CURRENT_FILES} USING (path)
"""
