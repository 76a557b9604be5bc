"""DuckDB SQL equivalents of the file queries."""

from feedloom.plans import shared_sql as shared

BULK_FILE_INGEST = f"""
    SELECT path, coalesce(stored.status_code, latest.status_code) AS status_code, stored.n_bytes, stored.sha256,
           CASE WHEN stored.success THEN NULL
                WHEN path NOT IN (SELECT path FROM {shared.LINKS}) THEN 'no download link'
                WHEN latest.download_id IS NULL THEN 'link never fetched'
                WHEN latest.status_code IS NULL THEN 'download got no reply'
                WHEN latest.status_code = 200 THEN 'download had no content'
                ELSE 'download failed with status ' || latest.status_code END AS error
    FROM (SELECT DISTINCT path FROM file_manifest WHERE path IS NOT NULL)
    LEFT JOIN {shared.CURRENT_FILES} stored USING (path)
    LEFT JOIN (
        SELECT * FROM {shared.DOWNLOADS} QUALIFY download_id = max(download_id) OVER (PARTITION BY path)
    ) latest USING (path)
"""

FILE_VERSION_HISTORY = f"""
    WITH marked AS (
        SELECT *, content IS DISTINCT FROM lag(content) OVER (PARTITION BY path ORDER BY download_id) AS changed
        FROM {shared.DOWNLOADS} WHERE success
    ), numbered AS (
        SELECT *, CAST(count_if(changed) OVER (PARTITION BY path ORDER BY download_id) AS INTEGER) AS version
        FROM marked
    )
    SELECT path, version, n_bytes, sha256, arg_min(replied_at, download_id) AS first_seen,
           count(*) AS n_downloads, version = max(version) OVER (PARTITION BY path) AS is_current
    FROM numbered GROUP BY path, version, n_bytes, sha256
"""

FOLDER_USAGE = f"""
    WITH placed AS (
        SELECT unnest([left(path, n) FOR n IN range(length(path) + 1) IF n = 0 OR path[n] = '/']) AS folder,
               content, n_bytes
        FROM {shared.CURRENT_FILES}
    )
    SELECT folder, count(*) AS n_files, CAST(sum(n_bytes) AS BIGINT) AS n_bytes,
           count(DISTINCT content) AS n_contents,
           CAST(sum(n_bytes) FILTER (copy_number = 1) AS BIGINT) AS distinct_bytes
    FROM (SELECT *, row_number() OVER (PARTITION BY folder, content) AS copy_number FROM placed)
    GROUP BY folder
"""
