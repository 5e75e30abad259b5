"""DuckDB reference SQL for the vocabulary and encoding queries.

The shuffle order cannot be reproduced in SQL, so ``ENCODED_THREAD_PAIRS`` and
``ENCODED_REPLY_PAIRS`` cover all output columns except ``row_no`` and ``batch_id``.
"""

from collections.abc import Callable

from corpusmill.queries.inputs_sql import (
    explode_words_sql,
    plain_words,
    assign_split_sql,
    split_words,
)


def vocabulary(words_query: str) -> str:
    """Build the CTEs that fit ``vocabulary`` on a query with a ``words`` list column."""
    return f"""reserved(token_id, token) AS (
        VALUES (0, '<pad>'), (1, '<unk>'), (2, '<bos>'), (3, '<eos>')
    ), vocabulary AS (
        SELECT *, NULL::BIGINT AS n_occurrences FROM reserved
        UNION ALL
        SELECT (3 + row_number() OVER (ORDER BY count(*) DESC, word))::INT AS id, word, count(*)
        FROM (SELECT unnest(words) AS word FROM ({words_query}))
        WHERE word NOT IN (SELECT token FROM reserved)
        GROUP BY word QUALIFY id < 20000
    )"""


def encode_sql(table: str, key_cols: str, words_expr: str) -> str:
    """Build a subquery returning ``key_cols`` and ``ids`` for each distinct row that has words."""
    return f"""(
        SELECT {key_cols}, list(coalesce(token_id, 1) ORDER BY position) AS ids
        FROM {explode_words_sql(f"(SELECT DISTINCT {key_cols}, {words_expr} AS words FROM {table})")}
        LEFT JOIN vocabulary ON token = word
        GROUP BY {key_cols}
    )"""


def pad_sql(ids_col: str, length: int) -> str:
    """Build an expression that wraps ids in BOS/EOS tokens, truncated or padded to ``length``."""
    return f"list_resize([2] || coalesce({ids_col}, [])[:{length - 2}] || [3], {length}, 0)"


def _mask(ids_col: str, length: int) -> str:
    return (
        f"[(slot < len(coalesce({ids_col}, [])) + 2)::INT FOR slot IN range({length})]"
    )


def _pair_words_sql(table: str, tokenize_fn: Callable[[str], str]) -> str:
    return f"SELECT unnest([{tokenize_fn('input_text')}, {tokenize_fn('target_text')}]) AS words FROM {table}"


def _encode_splits_sql(pairs_query: str, key_cols: str) -> str:
    return f"""
    WITH pairs AS ({pairs_query}), {vocabulary(_pair_words_sql("pairs WHERE split = 'train'", plain_words))}
    SELECT {key_cols}, split, {pad_sql("i.ids", 150)} AS input_ids, {pad_sql("t.ids", 50)} AS target_ids
    FROM pairs
    LEFT JOIN {encode_sql("pairs", key_cols, plain_words("input_text"))} i USING ({key_cols})
    LEFT JOIN {encode_sql("pairs", key_cols, plain_words("target_text"))} t USING ({key_cols})
    WHERE split <> 'test'
    """


PAIR_VOCABULARY_CTES = f"""
pairs AS (SELECT DISTINCT * FROM text_pairs), {vocabulary(_pair_words_sql("pairs", split_words))}
"""

VOCABULARY = f"WITH {PAIR_VOCABULARY_CTES} SELECT * FROM vocabulary"

VOCABULARY_LINES = (
    f"WITH {PAIR_VOCABULARY_CTES} SELECT token_id AS line_no, token FROM vocabulary"
)

TOKEN_IDS = f"""
WITH {PAIR_VOCABULARY_CTES}
SELECT text_id, if(raw_text IS NULL, NULL, coalesce(ids, [])) AS token_ids,
       len([id FOR id IN token_ids IF id = 1])::INT AS n_unknown
FROM raw_texts LEFT JOIN {encode_sql("raw_texts", "text_id", split_words("raw_text"))} USING (text_id)
"""

DECODED_OUTPUTS = f"""
WITH {PAIR_VOCABULARY_CTES}, lines AS (
    SELECT pair_id, string_agg(coalesce(token, '<unk>'), ' ' ORDER BY position) AS line
    FROM {explode_words_sql("(SELECT pair_id, model_output AS words FROM pairs)")}
    LEFT JOIN vocabulary ON token_id = word
    WHERE word NOT IN (0, 2, 3)
    GROUP BY pair_id
)
SELECT pair_id, if(model_output IS NULL, NULL, coalesce(line, '')) AS decoded_text
FROM text_pairs LEFT JOIN lines USING (pair_id)
"""

PADDED_PAIRS = f"""
WITH {PAIR_VOCABULARY_CTES}
SELECT pair_id,
       {pad_sql("i.ids", 150)} AS input_ids, {_mask("i.ids", 150)} AS input_mask,
       {pad_sql("t.ids", 50)} AS target_ids, {_mask("t.ids", 50)} AS target_mask
FROM pairs
LEFT JOIN {encode_sql("pairs", "pair_id", split_words("input_text"))} i USING (pair_id)
LEFT JOIN {encode_sql("pairs", "pair_id", split_words("target_text"))} t USING (pair_id)
"""

TOKEN_COUNTS = f"""
WITH {PAIR_VOCABULARY_CTES}, counts AS (
    SELECT pair_id, id, count(*)::INT AS n
    FROM (
        SELECT pair_id, unnest(ids) AS id
        FROM {encode_sql("pairs", "pair_id", split_words("input_text"))}
    )
    GROUP BY ALL
), vectors AS (
    SELECT pair_id, list(id ORDER BY id) AS ids, list(n ORDER BY id) AS ns FROM counts GROUP BY ALL
)
SELECT pair_id, coalesce(ids, []) AS token_ids, coalesce(ns, []) AS token_counts
FROM pairs LEFT JOIN vectors USING (pair_id)
"""

PADDED_DOCUMENTS = f"""
WITH {PAIR_VOCABULARY_CTES}
SELECT doc_id, {pad_sql("ids", 150)} AS input_ids
FROM documents LEFT JOIN {encode_sql("documents", "doc_id", split_words("text"))} USING (doc_id)
"""

ENCODED_THREAD_PAIRS = _encode_splits_sql(
    f"SELECT DISTINCT *, {assign_split_sql('thread_id')} AS split FROM text_pairs",
    "pair_id",
)

ENCODED_REPLY_PAIRS = _encode_splits_sql(
    f"""
    WITH turns AS (
        SELECT conv_id, turn, role, min(text) AS text
        FROM conversations WHERE text IS NOT NULL GROUP BY ALL
    )
    SELECT a.conv_id, a.turn, u.text AS input_text, a.text AS target_text,
           {assign_split_sql("a.conv_id")} AS split
    FROM turns a JOIN turns u ON u.conv_id = a.conv_id AND u.turn = a.turn - 1
    WHERE a.role = 'assistant' AND u.role = 'user'
    """,
    "conv_id, turn",
)
