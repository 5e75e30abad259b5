"""DuckDB reference SQL for the rule-based POS tagging queries."""

from corpusmill.queries.inputs_sql import (
    explode_words_sql,
    lower,
    numbered_texts_cte,
    plain_words,
    split_words,
)

_ENTRIES_CTE = f"""entries AS (
    SELECT lang, {lower("word")} AS low, min(tag) AS tag
    FROM lexicon WHERE tag IS NOT NULL GROUP BY ALL
)"""

_TAGGED_CTES = f"""{_ENTRIES_CTE}, rules AS (
    SELECT lang, {lower("suffix")} AS ending, min(tag) AS tag
    FROM suffix_rules WHERE tag IS NOT NULL AND suffix <> '' GROUP BY ALL
), tokens AS (
    SELECT *, {lower("word")} AS low FROM {explode_words_sql("texts")}
), guesses AS (
    SELECT t.lang, low, arg_max(tag, length(ending)) AS guess
    FROM (SELECT DISTINCT lang, low FROM tokens) t
    JOIN rules r ON r.lang = t.lang AND ends_with(low, ending)
    GROUP BY ALL
), tagged AS (
    SELECT row_id, position, word, coalesce(tag, guess, 'X') AS tag
    FROM tokens LEFT JOIN entries USING (lang, low) LEFT JOIN guesses USING (lang, low)
)"""

TAGGED_TEXTS = f"""
WITH {numbered_texts_cte(split_words("raw_text"))}, {_TAGGED_CTES}, lines AS (
    SELECT row_id, string_agg(word || '/' || tag, ' ' ORDER BY position) AS line
    FROM tagged GROUP BY row_id
)
SELECT text_id, if(words IS NULL, NULL, coalesce(line, '')) AS tagged_text
FROM texts LEFT JOIN lines USING (row_id)
"""

CONTENT_WORDS = f"""
WITH {numbered_texts_cte(plain_words("raw_text"))}, {_TAGGED_CTES}, lines AS (
    SELECT row_id, count(*) FILTER (tag = 'X') AS n,
           string_agg(word, ' ' ORDER BY position) FILTER (tag IN ('NOUN', 'VERB', 'ADJ')) AS line
    FROM tagged GROUP BY row_id
)
SELECT text_id,
       if(words IS NULL, NULL, coalesce(line, '')) AS clean_text,
       len(words)::INT AS n_words,
       if(words IS NULL, NULL, coalesce(n, 0))::INT AS n_untagged
FROM texts LEFT JOIN lines USING (row_id)
"""

FITTED_SUFFIX_RULES = f"""
WITH {_ENTRIES_CTE}, counts AS (
    SELECT lang, right(low, n) AS suffix, tag, count(*) AS n_tagged
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS n FROM entries)
    WHERE n < length(low)
    GROUP BY ALL
)
SELECT lang, suffix, first(tag ORDER BY n_tagged DESC, tag) AS tag,
       sum(n_tagged)::BIGINT AS n_entries, max(n_tagged) / sum(n_tagged) AS tag_share
FROM counts GROUP BY lang, suffix HAVING sum(n_tagged) >= 20
"""
