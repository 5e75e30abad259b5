"""DuckDB reference SQL for the ingestion queries."""

_DECODED_PAYLOAD_EXPR = "try(decode(payload))"

DOCUMENT_FILES = f"""
SELECT DISTINCT upload_id,
       if(payload IS NULL, 'unreadable', if({_DECODED_PAYLOAD_EXPR} IS NULL, 'not_utf8', 'ok')) AS status,
       regexp_replace({_DECODED_PAYLOAD_EXPR}, '^' || chr(65279), '') AS raw_text,
       octet_length(payload) AS n_bytes
FROM uploads
WHERE ends_with(object_name, '.txt') AND NOT ends_with(object_name, 'vocab.txt')
"""

VOCABULARY_FILE_ENTRIES = rf"""
WITH files AS (
    SELECT DISTINCT upload_id,
           regexp_split_to_array(regexp_replace({_DECODED_PAYLOAD_EXPR}, '\r?\n$', ''), '\r?\n') AS tokens
    FROM uploads WHERE ends_with(object_name, 'vocab.txt')
)
SELECT upload_id, (generate_subscripts(tokens, 1) - 1)::INT AS token_id, unnest(tokens) AS token
FROM files WHERE NOT list_contains(tokens, '') AND list_unique(tokens) = len(tokens)
"""
