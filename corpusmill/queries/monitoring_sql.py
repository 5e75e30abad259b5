"""DuckDB reference SQL for the request and counter queries."""

from corpusmill.queries.inputs_sql import window_start

_UNSIGNED_NUMBER_PATTERN = r"(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
_SAMPLE_PATTERN = rf"(?s)^([A-Za-z_:][\w:]*)(?:\{{(.*)\}})? ([+-]?{_UNSIGNED_NUMBER_PATTERN}|NaN|[+-]Inf)( \d{{1,13}})?$"

COUNTED_REQUESTS_CTE = """counted AS (
    SELECT DISTINCT * FROM http_requests WHERE url_path IS DISTINCT FROM '/metrics'
)"""

COUNTER_DELTAS_CTES = f"""readings AS (
    SELECT DISTINCT server_name, scraped_at, scrape_id,
           [split_part(line, ' ', 2) FOR line IN split(scrape_body, chr(10))
            IF regexp_full_match(line, 'server_request_counter {_UNSIGNED_NUMBER_PATTERN}')][1]::DOUBLE AS reading
    FROM metric_scrapes
    WHERE http_status = 200 AND duration_ms <= 10000 AND reading IS NOT NULL
), gains AS (
    SELECT *, lag(scraped_at) OVER polls AS previous_at,
           coalesce(reading < lag(reading) OVER polls, false) AS is_reset,
           if(is_reset, reading, coalesce(reading - lag(reading) OVER polls, 0)) AS gain
    FROM readings WINDOW polls AS (PARTITION BY server_name ORDER BY scraped_at, scrape_id)
)"""

REQUEST_COUNTS = f"""
WITH {COUNTED_REQUESTS_CTE}
SELECT 'total' AS grouped_by, NULL::VARCHAR AS group_value, count(*) AS n_requests FROM counted
UNION ALL SELECT 'server_name', server_name, count(*) FROM counted GROUP BY server_name
UNION ALL SELECT 'url_path', url_path, count(*) FROM counted GROUP BY url_path
UNION ALL SELECT 'http_method', http_method, count(*) FROM counted GROUP BY http_method
"""

REQUEST_SERIES = f"""
WITH {COUNTED_REQUESTS_CTE}
SELECT {window_start("requested_at", 15)} + INTERVAL 15 SECOND AS window_end,
       count(*) AS n_requests, sum(count(*)) OVER (ORDER BY window_end)::BIGINT AS running_total
FROM counted WHERE requested_at IS NOT NULL GROUP BY window_end
"""

HOURLY_REQUEST_COUNTS = f"""
WITH {COUNTED_REQUESTS_CTE}
SELECT {window_start("requested_at", 3600)} AS hour_start, url_path,
       count(*) AS n_requests, max(logged_at) AS last_logged_at
FROM counted WHERE requested_at IS NOT NULL GROUP BY ALL
"""

SAMPLES = f"""
WITH bodies AS (
    SELECT DISTINCT scrape_id, server_name, scraped_at, split(scrape_body, chr(10)) AS lines
    FROM metric_scrapes WHERE http_status = 200 AND duration_ms <= 10000
), parsed AS (
    SELECT *, generate_subscripts(lines, 1)::INT AS line_no,
           regexp_extract(unnest(lines), '{_SAMPLE_PATTERN}', ['metric', 'labels', 'number', 'ms']) AS part
    FROM bodies
)
SELECT scrape_id, line_no, server_name, part.metric AS metric_name, part.labels AS label_text,
       if(part.number IN ('NaN', '+Inf', '-Inf'), NULL, part.number)::DOUBLE AS sample_value,
       coalesce(make_timestamptz(try_cast(part.ms AS BIGINT) * 1000), scraped_at) AS sampled_at
FROM parsed WHERE part.metric <> ''
"""

OUTAGES = """
WITH polls AS (
    SELECT DISTINCT *, coalesce(http_status = 200 AND duration_ms <= 10000, false) AS ok
    FROM metric_scrapes
), runs AS (
    SELECT *, sum(ok::INT) OVER (PARTITION BY server_name ORDER BY scraped_at, scrape_id) - ok::INT
                  AS run_no
    FROM polls
)
SELECT first(scrape_id ORDER BY scraped_at, scrape_id) AS first_scrape_id, server_name,
       min(scraped_at) AS started_at, min(scraped_at) FILTER (ok) AS recovered_at,
       count(*) FILTER (NOT ok) AS n_failed, count(*) FILTER (duration_ms > 10000) AS n_timeouts
FROM runs GROUP BY server_name, run_no HAVING n_failed > 0
"""

COUNTER_INCREASES = f"""
WITH {COUNTER_DELTAS_CTES}
SELECT server_name, {window_start("scraped_at", 300)} AS window_start, count(*) AS n_readings,
       count(*) FILTER (is_reset) AS n_resets, sum(gain) AS increase, sum(gain) / 300 AS per_second
FROM gains GROUP BY ALL
"""

FLEET_COUNTER_SUMS = f"""
WITH {COUNTER_DELTAS_CTES}, nearby AS (
    SELECT *, {window_start("scraped_at", 15)} + to_seconds(15 * unnest(range(21))) AS grid_time
    FROM readings
), live AS (
    SELECT DISTINCT ON (server_name, grid_time) grid_time, reading
    FROM nearby WHERE scraped_at <= grid_time AND grid_time < scraped_at + INTERVAL 5 MINUTE
    ORDER BY scraped_at DESC, scrape_id DESC
)
SELECT grid_time, count(*) AS n_servers, sum(reading) AS counter_sum FROM live GROUP BY grid_time
"""

COUNTER_LOG_RECONCILIATION = f"""
WITH {COUNTER_DELTAS_CTES}, {COUNTED_REQUESTS_CTE}, intervals AS (
    SELECT g.server_name, scrape_id, scraped_at, gain, count(request_id) AS n
    FROM gains g
    LEFT JOIN counted c
      ON c.server_name = g.server_name AND requested_at > previous_at AND requested_at <= scraped_at
    WHERE previous_at IS NOT NULL GROUP BY ALL
)
SELECT server_name, {window_start("scraped_at", 3600)} AS hour_start, count(*) AS n_intervals,
       sum(gain) AS increase, sum(n)::BIGINT AS n_logged, count(*) FILTER (gain <> n) AS n_differing
FROM intervals GROUP BY ALL
"""
