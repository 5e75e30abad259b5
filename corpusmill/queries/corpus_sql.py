"""DuckDB reference SQL for the outputs of the labelled corpus jobs.

The shuffled row order cannot be expressed in SQL, so ``WEIGHTED_EXAMPLES`` covers all columns of
its query except ``row_no`` and ``batch_id``.
"""

from corpusmill.queries.inputs_sql import (
    STOP_WORDS_CTE,
    TEXTS_CTE,
    explode_words_sql,
    plain_words,
    assign_split_sql,
    strip_html,
)
from corpusmill.queries.sampling_sql import (
    CLASSES_CTE,
    LABEL_ID_EXPR,
    N_CLASSES_EXPR,
    ONE_HOT_EXPR,
)
from corpusmill.queries.tokens_sql import encode_sql, pad_sql, vocabulary


def _non_stop_words_sql(table: str, key: str) -> str:
    tokenized_sql = f"(SELECT {key}, lang, {plain_words(strip_html('raw_text'))} AS words FROM {table})"
    return f"(SELECT * FROM {explode_words_sql(tokenized_sql)} ANTI JOIN stops USING (lang, word))"


def clean_texts_sql(table: str, key: str) -> str:
    """Build a subquery that adds ``clean_text``, ``label_id`` and ``one_hot`` using ``FITTED_CLEANER_CTES``."""
    return f"""(
        SELECT *, {LABEL_ID_EXPR} AS label_id, {ONE_HOT_EXPR} AS one_hot,
               if(raw_text IS NULL, NULL, concat_ws(' ', '<bos>', line, '<eos>')) AS clean_text
        FROM (SELECT *, {N_CLASSES_EXPR} FROM {table})
        LEFT JOIN classes USING (class_label)
        LEFT JOIN (
            SELECT {key}, string_agg(word, ' ' ORDER BY position) AS line
            FROM {_non_stop_words_sql(table, key)} ANTI JOIN frequent USING (word)
            GROUP BY {key}
        ) USING ({key})
    )"""


def _saved_splits_sql(table: str) -> str:
    return f"""
    SELECT text_id, split, if(split = 'test', raw_text, clean_text) AS saved_text,
           if(split = 'test', NULL, label_id) AS label_id,
           if(split = 'test', NULL, one_hot) AS one_hot
    FROM {clean_texts_sql(table, "text_id")}
    """


FITTED_CLEANER_CTES = f"""{TEXTS_CTE}, {STOP_WORDS_CTE}, {CLASSES_CTE}, frequent AS (
    SELECT word, count(*) AS n FROM {_non_stop_words_sql("texts WHERE split = 'train'", "text_id")}
    GROUP BY word ORDER BY n DESC, word LIMIT 10
)"""

PREPARED_SPLITS = f"WITH {FITTED_CLEANER_CTES} {_saved_splits_sql('texts')}"

OVERSAMPLED_CLASS_SIZES = f"""
WITH {TEXTS_CTE}, sizes AS (
    SELECT split, class_label, count(*) AS n_texts
    FROM texts WHERE split <> 'train' OR class_label IS NOT NULL GROUP BY ALL
)
SELECT split, class_label,
       if(split = 'train', max(n_texts) OVER (PARTITION BY split), n_texts) AS n_rows, n_texts
FROM sizes
"""

UPDATED_CORPUS = """
WITH edits AS (
    SELECT DISTINCT ON (text_id) * FROM text_updates WHERE change_type IN ('put', 'delete')
    ORDER BY changed_at DESC, update_id DESC
)
SELECT DISTINCT text_id, site, lang, class_label, raw_text, NULL::BIGINT AS update_id
FROM raw_texts ANTI JOIN edits USING (text_id)
UNION ALL
SELECT text_id, site, lang, class_label, raw_text, update_id FROM edits WHERE change_type = 'put'
"""

UPDATED_SPLITS = f"""
WITH {FITTED_CLEANER_CTES}, updated AS (SELECT *, {assign_split_sql("text_id")} AS split FROM ({UPDATED_CORPUS}))
{_saved_splits_sql("updated")}
"""

CLEANER_STATE = f"""
WITH {FITTED_CLEANER_CTES}
SELECT 'stop' AS kind, lang, word AS entry, NULL::BIGINT AS entry_value FROM stops
UNION ALL SELECT 'frequent', NULL, word, n FROM frequent
UNION ALL SELECT 'label', NULL, class_label, class_no FROM classes
UNION ALL SELECT 'one_hot', NULL, class_label, class_no FROM classes
"""

WEIGHTED_EXAMPLES = f"""
WITH examples AS (
    SELECT *, split(saved_text, ' ')[2:-2] AS inner_words
    FROM ({PREPARED_SPLITS}) WHERE saved_text IS NOT NULL AND label_id >= 0
), {vocabulary("SELECT inner_words AS words FROM examples WHERE split = 'train'")}, weights AS (
    SELECT split, label_id, sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS class_weight
    FROM examples WHERE split = 'train' GROUP BY split, label_id
)
SELECT text_id, split, {pad_sql("ids", 150)} AS input_ids, label_id, class_weight
FROM examples
LEFT JOIN {encode_sql("examples", "text_id", "inner_words")} USING (text_id)
LEFT JOIN weights USING (split, label_id)
"""
