"""DuckDB reference SQL for the streaming jobs' output tables after all input is processed."""

from corpusmill.queries.corpus_sql import FITTED_CLEANER_CTES, clean_texts_sql
from corpusmill.queries.inputs_sql import (
    STORE_CTES,
    plain_words,
    split_words,
    window_start,
)
from corpusmill.queries.monitoring_sql import COUNTED_REQUESTS_CTE, COUNTER_DELTAS_CTES
from corpusmill.queries.tokens_sql import PAIR_VOCABULARY_CTES, encode_sql, pad_sql

_PUTS_CTE = "puts AS (SELECT DISTINCT * FROM text_updates WHERE change_type = 'put')"

REQUEST_TOTALS = """
SELECT server_name,
       count(DISTINCT request_id) FILTER (url_path IS DISTINCT FROM '/metrics') AS n_requests
FROM http_requests GROUP BY server_name
"""

REQUEST_RATES = f"""
WITH {COUNTED_REQUESTS_CTE}, windows AS (
    SELECT server_name,
           {window_start("requested_at", 60)} - to_minutes(unnest(range(5))) AS window_start
    FROM counted WHERE requested_at IS NOT NULL
)
SELECT *, count(*) AS n_requests, count(*) / 300 AS per_second FROM windows GROUP BY ALL
"""

REQUEST_WINDOWS = f"""
WITH {COUNTED_REQUESTS_CTE}
SELECT server_name, {window_start("requested_at", 15)} + INTERVAL 15 SECOND AS window_end,
       count(*) FILTER (logged_at <= requested_at + INTERVAL 30 SECOND) AS n_on_time,
       count(*) FILTER (logged_at > requested_at + INTERVAL 30 SECOND) AS n_late
FROM counted WHERE requested_at IS NOT NULL GROUP BY ALL
"""

COUNTER_TOTALS = f"""
WITH {COUNTER_DELTAS_CTES}
SELECT server_name, count(*) AS n_readings, count(*) FILTER (is_reset) AS n_resets,
       sum(gain) AS total_increase, last(reading ORDER BY scraped_at, scrape_id) AS last_reading
FROM gains GROUP BY server_name
"""

LIVE_OBJECTS = f"""
WITH {STORE_CTES}
SELECT bucket_name, object_name, upload_id, uploaded_at, n_bytes
FROM store s
WHERE NOT EXISTS (
    SELECT 1 FROM object_calls d
    WHERE d.call_type = 'delete' AND d.called_at >= s.uploaded_at
      AND d.bucket_name = s.bucket_name AND d.object_name = s.object_name
)
"""

CLEANED_UPDATES = f"""
WITH {FITTED_CLEANER_CTES}, {_PUTS_CTE}
SELECT update_id, text_id, clean_text, label_id FROM {clean_texts_sql("puts", "update_id")}
"""

ENCODED_UPDATES = f"""
WITH {PAIR_VOCABULARY_CTES}
SELECT update_id, {pad_sql("ids", 150)} AS input_ids, coalesce(len(ids) > 148, false) AS was_cut
FROM text_updates
LEFT JOIN {encode_sql("text_updates", "update_id", split_words("raw_text"))} USING (update_id)
WHERE change_type = 'put'
"""

UPDATE_WORD_COUNTS = f"""
WITH {_PUTS_CTE}
SELECT lang, word, count(*) AS n_occurrences, min(changed_at) AS first_seen_at
FROM (SELECT lang, changed_at, unnest({plain_words("raw_text")}) AS word FROM puts) GROUP BY ALL
"""
