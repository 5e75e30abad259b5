"""DuckDB reference SQL for the object store queries, derived only from the upload and call logs."""

from corpusmill.queries.inputs_sql import STORE_CTES, VALID_NAME_EXPR

_KEY_COLUMNS = "bucket_name, object_name"

UPLOAD_STATUSES = f"""
WITH {STORE_CTES}
SELECT DISTINCT upload_id,
       if(store.n_bytes IS NOT NULL, 'stored', if(valid.n_bytes IS NULL, 'rejected', 'replaced'))
           AS status,
       store.n_bytes
FROM uploads LEFT JOIN valid USING (upload_id) LEFT JOIN store USING (upload_id)
"""

DOWNLOAD_RESULTS = f"""
WITH {STORE_CTES}
SELECT DISTINCT call_id, n_bytes IS NOT NULL AS found, n_bytes, sha256(payload) AS sha256_hex
FROM object_calls LEFT JOIN store USING ({_KEY_COLUMNS}) WHERE call_type = 'download'
"""

EXISTENCE_CHECK_RESULTS = f"""
WITH {STORE_CTES}
SELECT DISTINCT call_id, n_bytes IS NOT NULL AS found
FROM object_calls LEFT JOIN store USING ({_KEY_COLUMNS}) WHERE call_type = 'exists'
"""

LISTINGS = f"""
WITH {STORE_CTES}
SELECT 'all' AS listing, bucket_name, object_name AS entry_name, false AS is_folder, n_bytes
FROM store
UNION
SELECT 'top', bucket_name, regexp_extract(object_name, '^[^/]*/?'), contains(object_name, '/'),
       if(contains(object_name, '/'), NULL, n_bytes)
FROM store
"""

PURGE_STATUSES = f"""
WITH {STORE_CTES}, asked AS (
    SELECT {_KEY_COLUMNS}, count(DISTINCT call_id) AS n_calls, {VALID_NAME_EXPR} AS is_valid
    FROM object_calls WHERE call_type = 'delete' GROUP BY {_KEY_COLUMNS}
)
SELECT {_KEY_COLUMNS}, n_calls,
       if(is_valid, if(n_bytes IS NULL, 'absent', 'deleted'), 'rejected') AS status,
       coalesce(n_bytes, 0) AS n_bytes_freed
FROM asked LEFT JOIN store USING ({_KEY_COLUMNS})
"""

BUCKET_AUDIT = f"""
WITH {STORE_CTES}, wanted AS (
    SELECT DISTINCT {_KEY_COLUMNS}, true AS is_wanted FROM object_calls
    WHERE call_type IN ('exists', 'download')
      AND bucket_name IS NOT NULL AND object_name IS NOT NULL
)
SELECT bucket_name,
       count(*) FILTER (is_wanted AND n_bytes IS NOT NULL) AS n_present,
       count(*) FILTER (n_bytes IS NULL) AS n_missing,
       count(*) FILTER (is_wanted IS NULL) AS n_unused,
       coalesce(sum(n_bytes) FILTER (is_wanted IS NULL), 0)::BIGINT AS unused_bytes
FROM store FULL JOIN wanted USING ({_KEY_COLUMNS}) GROUP BY ALL
"""

SYNC_ACTIONS = f"""
WITH {STORE_CTES}, earlier AS (
    SELECT DISTINCT ON ({_KEY_COLUMNS}) {_KEY_COLUMNS}, payload AS old_payload
    FROM valid WHERE uploaded_at < TIMESTAMPTZ '2025-03-08 00:00:00+00'
    ORDER BY uploaded_at DESC, upload_id DESC
)
SELECT {_KEY_COLUMNS},
       if(old_payload IS NULL, 'added', if(old_payload = payload, 'unchanged', 'updated'))
           AS sync_action,
       n_bytes
FROM store LEFT JOIN earlier USING ({_KEY_COLUMNS})
"""

MIRRORED_PER_BUCKET = f"""
WITH {STORE_CTES}
SELECT bucket_name, count(*) AS n_objects, sum(n_bytes)::BIGINT AS n_bytes FROM store GROUP BY ALL
"""

DOWNLOADED_FILES = f"""
WITH {STORE_CTES}
SELECT DISTINCT {_KEY_COLUMNS}, bucket_name || '/' || object_name AS file_path, n_bytes,
       if({VALID_NAME_EXPR}, if(n_bytes IS NULL, 'missing', 'added'), 'refused') AS action
FROM object_calls LEFT JOIN store USING ({_KEY_COLUMNS}) WHERE call_type = 'download'
"""

BUCKET_LIFECYCLES = f"""
WITH {STORE_CTES}, deletes AS (
    SELECT DISTINCT {_KEY_COLUMNS}, true AS is_deleted FROM object_calls WHERE call_type = 'delete'
)
SELECT bucket_name, count(*) AS n_stored, sum(n_bytes)::BIGINT AS n_bytes,
       count(is_deleted) AS n_deleted, n_stored - n_deleted AS n_left, n_left = 0 AS bucket_removed
FROM store LEFT JOIN deletes USING ({_KEY_COLUMNS}) GROUP BY bucket_name
"""

FOLDER_USAGE = f"""
WITH {STORE_CTES}, placed AS (
    SELECT bucket_name, n_bytes,
           unnest([left(object_name, n) FOR n IN range(length(object_name))
                   IF n = 0 OR object_name[n] = '/']) AS folder
    FROM store
)
SELECT bucket_name, folder, count(*) AS n_objects, sum(placed.n_bytes)::BIGINT AS n_bytes,
       max(placed.n_bytes) AS max_bytes, count(*) FILTER (placed.n_bytes = 0) AS n_empty
FROM placed GROUP BY bucket_name, folder
"""

OBJECT_VERSIONS_AS_OF_CALL = f"""
WITH {STORE_CTES}, latest AS (
    SELECT DISTINCT ON (call_id) c.*, upload_id, uploaded_at, n_bytes
    FROM object_calls c
    LEFT JOIN valid v
      ON v.bucket_name = c.bucket_name AND v.object_name = c.object_name
     AND uploaded_at <= called_at
    WHERE call_type IN ('exists', 'download')
    ORDER BY uploaded_at DESC, upload_id DESC
), judged AS (
    SELECT *, upload_id IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM object_calls d
        WHERE d.call_type = 'delete' AND d.called_at BETWEEN l.uploaded_at AND l.called_at
          AND d.bucket_name = l.bucket_name AND d.object_name = l.object_name
    ) AS found
    FROM latest l
)
SELECT call_id, found, if(found, upload_id, NULL) AS upload_id, if(found, n_bytes, NULL) AS n_bytes
FROM judged
"""
