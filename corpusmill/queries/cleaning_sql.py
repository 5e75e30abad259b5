"""DuckDB reference SQL for the cleaning queries."""

from corpusmill.queries.inputs_sql import (
    TEXTS_CTE,
    explode_words_sql,
    joined,
    lower,
    numbered_texts_cte,
    plain_words,
    split_words,
    strip_html,
)

_NUMBER_PATTERN = r"\p{Nd}+(?:[.,]\p{Nd}+)*"

_RULES_CTE = f"""rules AS (
    SELECT lang, word, min(replacement) AS replacement
    FROM (
        SELECT lang, {lower("word")} AS word, {lower("replacement")} AS replacement FROM word_forms
    )
    WHERE replacement NOT IN ('', word)
    GROUP BY ALL
)"""

TEXTS_WITHOUT_MARKUP = (
    f"SELECT text_id, {strip_html('raw_text')} AS clean_text FROM raw_texts"
)

TEXTS_WITHOUT_ESCAPED_MARKUP = f"""
WITH RECURSIVE passes AS (
    SELECT text_id, raw_text AS clean_text, 0 AS n FROM raw_texts
    UNION ALL
    SELECT text_id, {strip_html("clean_text")}, n + 1
    FROM passes WHERE {strip_html("clean_text")} <> clean_text
)
SELECT text_id, clean_text, if(clean_text IS NULL, NULL, n) AS n_rounds
FROM passes WHERE {strip_html("clean_text")} IS NOT DISTINCT FROM clean_text
"""

CLEANED_PAGES = f"""
SELECT page_id, {joined("words")} AS page_text, len(words)::INT AS n_words
FROM (SELECT page_id, {split_words(strip_html("html"))} AS words FROM pages)
"""

TEXTS_WITHOUT_PUNCTUATION = r"""
SELECT text_id, regexp_replace(raw_text, '[\p{P}\p{S}]', ' ', 'g') AS clean_text FROM raw_texts
"""

TEXTS_WITHOUT_NUMBERS = f"""
SELECT text_id,
       regexp_replace(raw_text, '{_NUMBER_PATTERN}', ' ', 'g') AS clean_text,
       regexp_replace(raw_text, '{_NUMBER_PATTERN}', ' num ', 'g') AS masked_text,
       len(regexp_extract_all(raw_text, '{_NUMBER_PATTERN}'))::INT AS n_numbers
FROM raw_texts
"""

WHITESPACE_NORMALIZED_TEXTS = f"""
SELECT text_id, {joined(split_words("raw_text"))} AS clean_text FROM raw_texts
"""

TEXTS_WITH_BOS_EOS = f"""
SELECT text_id,
       if(words IS NULL, NULL, array_to_string(['<bos>'] || words || ['<eos>'], ' ')) AS clean_text
FROM (
    SELECT text_id,
           [w FOR w IN {split_words("raw_text")}
              IF w NOT IN ('<pad>', '<unk>', '<bos>', '<eos>')] AS words
    FROM raw_texts
)
"""

TEXTS_WITHOUT_STOP_WORDS = f"""
WITH lists AS (
    SELECT lang, list({lower("word")}) AS stops FROM stop_words WHERE word IS NOT NULL GROUP BY lang
), kept AS (
    SELECT text_id,
           [w FOR w IN {split_words("raw_text")}
              IF NOT list_contains(coalesce(stops, []), {lower("w")})] AS words
    FROM raw_texts LEFT JOIN lists USING (lang)
)
SELECT text_id, {joined("words")} AS clean_text FROM kept
"""

TEXTS_WITHOUT_FREQUENT_WORDS = f"""
WITH {TEXTS_CTE}, frequent AS (
    SELECT {lower("w")} AS word
    FROM (SELECT unnest({split_words("raw_text")}) AS w FROM texts WHERE split = 'train')
    GROUP BY ALL ORDER BY count(*) DESC, word LIMIT 10
), kept AS (
    SELECT text_id, split,
           [w FOR w IN {split_words("raw_text")} IF NOT list_contains(top, {lower("w")})] AS words
    FROM (SELECT *, (SELECT coalesce(list(word), []) FROM frequent) AS top FROM texts)
    WHERE split <> 'test'
)
SELECT text_id, split, {joined("words")} AS clean_text FROM kept
"""

LEMMATIZED_TEXTS = f"""
WITH {numbered_texts_cte(plain_words("raw_text"))}, {_RULES_CTE}, replaced AS (
    SELECT row_id, count(replacement) AS n,
           string_agg(coalesce(replacement, word), ' ' ORDER BY position) AS line
    FROM {explode_words_sql("texts")} LEFT JOIN rules USING (lang, word)
    GROUP BY row_id
)
SELECT text_id,
       if(words IS NULL, NULL, coalesce(line, '')) AS clean_text,
       if(words IS NULL, NULL, coalesce(n, 0))::INT AS n_replaced
FROM texts LEFT JOIN replaced USING (row_id)
"""

RESOLVED_WORD_FORMS = f"""
WITH RECURSIVE {_RULES_CTE}, finite AS (
    SELECT lang, word, replacement AS final_form, 1 AS n_hops
    FROM rules r
    WHERE NOT EXISTS (SELECT 1 FROM rules n WHERE n.lang = r.lang AND n.word = r.replacement)
    UNION ALL
    SELECT r.lang, r.word, f.final_form, f.n_hops + 1
    FROM finite f JOIN rules r ON r.lang = f.lang AND r.replacement = f.word
)
SELECT lang, word, final_form, n_hops, n_hops IS NULL AS loops
FROM rules LEFT JOIN finite USING (lang, word)
"""
