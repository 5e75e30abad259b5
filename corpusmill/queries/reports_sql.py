"""DuckDB reference SQL for the reports that have exact results."""

from corpusmill.queries.inputs_sql import (
    STOP_WORDS_CTE,
    TEXTS_CTE,
    lower,
    plain_words,
    assign_split_sql,
    split_words,
    strip_html,
)
from corpusmill.queries.tokens_sql import vocabulary

VAL_OOV_RATES = f"""
WITH texts AS (
    SELECT lang, {assign_split_sql("doc_id")} AS split, {plain_words("text")} AS words FROM documents
), {vocabulary("SELECT words FROM texts WHERE split = 'train'")}, tokens AS (
    SELECT lang, unnest(list_append(words, NULL)) AS word FROM texts WHERE split = 'val'
)
SELECT lang, count(word) AS n_tokens, count(word) - count(token) AS n_unknown,
       n_unknown / nullif(n_tokens, 0) AS unknown_share
FROM tokens LEFT JOIN vocabulary ON token = word GROUP BY lang
"""

COVERAGE_PER_VOCAB_SIZE = f"""
WITH texts AS (
    SELECT {assign_split_sql("thread_id")} AS split, unnest([input_text, target_text]) AS text
    FROM (SELECT DISTINCT * FROM text_pairs)
), tokens AS (
    SELECT split, unnest({plain_words("text")}) AS word FROM texts
), ranks AS (
    SELECT word, row_number() OVER (ORDER BY count(*) DESC, word) AS word_rank
    FROM tokens WHERE split = 'train' GROUP BY word
), cells AS (
    SELECT split, unnest([1000, 2000, 5000, 10000, 20000, 50000]) AS vocab_size
    FROM (VALUES ('train'), ('val')) splits(split)
)
SELECT split, vocab_size, count(word) AS n_tokens,
       count(*) FILTER (word_rank <= vocab_size - 4) AS n_covered,
       n_covered / nullif(n_tokens, 0) AS coverage
FROM cells LEFT JOIN tokens USING (split) LEFT JOIN ranks USING (word)
GROUP BY split, vocab_size
"""

PADDING_PER_LANGUAGE = f"""
WITH texts AS (
    SELECT lang, unnest(['input', 'target']) AS side, unnest([150, 50]) AS room,
           unnest([input_text, target_text]) AS text
    FROM (SELECT DISTINCT * FROM text_pairs)
), lengths AS (
    SELECT *, coalesce(len({plain_words("text")}), 0) + 2 AS n FROM texts
)
SELECT lang, side, count(*) AS n_texts, count(*) FILTER (n > room) AS n_cut,
       sum(greatest(n - room, 0))::BIGINT AS n_lost,
       sum(greatest(room - n, 0))::BIGINT AS n_padding,
       n_padding / (n_texts * room) AS padding_share
FROM lengths GROUP BY lang, side, room
"""

LENGTH_PERCENTILES = f"""
WITH texts AS (
    SELECT lang, unnest(['input', 'target']) AS side, unnest([input_text, target_text]) AS text
    FROM text_pairs
), sides AS (
    SELECT lang, side, list_sort(list(len({plain_words("text")}))) AS lengths
    FROM texts WHERE text IS NOT NULL GROUP BY lang, side
)
SELECT lang, side, pct, len(lengths) AS n_texts,
       lengths[(len(lengths) * pct + 99) // 100]::INT AS n_words
FROM (SELECT *, unnest([50, 90, 95, 99]) AS pct FROM sides)
"""

CLEANING_LOSS_PER_SITE = f"""
WITH {TEXTS_CTE}, {STOP_WORDS_CTE}, stages AS (
    SELECT site, {split_words("raw_text")} AS raw,
           {split_words(strip_html("raw_text"))} AS unmarked,
           {plain_words(strip_html("raw_text"))} AS cut,
           [w FOR w IN cut IF NOT list_contains(coalesce(listed, []), w)] AS kept
    FROM texts LEFT JOIN (SELECT lang, list(word) AS listed FROM stops GROUP BY lang) USING (lang)
)
SELECT site, count(*) AS n_texts,
       coalesce(sum(len(raw)), 0)::BIGINT AS words_raw,
       coalesce(sum(len(unmarked)), 0)::BIGINT AS words_unmarked,
       coalesce(sum(len(cut)), 0)::BIGINT AS words_cut,
       coalesce(sum(len(kept)), 0)::BIGINT AS words_kept,
       count(*) FILTER (coalesce(len(kept), 0) = 0) AS n_empty
FROM stages GROUP BY site
"""

TOP_WORDS_PER_LANGUAGE = f"""
WITH {TEXTS_CTE}, ranked AS (
    SELECT lang, word,
           row_number() OVER (PARTITION BY lang ORDER BY count(*) DESC, word)::INT AS word_rank,
           count(*) AS n_occurrences, count(DISTINCT text_id) AS n_texts
    FROM (SELECT lang, text_id, unnest({plain_words(strip_html("raw_text"))}) AS word FROM texts)
    GROUP BY lang, word QUALIFY word_rank <= 100
), listed AS (
    SELECT DISTINCT lang, {lower("word")} AS word, true AS is_listed FROM stop_words
)
SELECT ranked.*, is_listed IS NOT NULL AS is_stop_word
FROM ranked LEFT JOIN listed USING (lang, word)
"""
