"""DuckDB reference SQL for the splitting, encoding and batching queries."""

from corpusmill.queries.inputs_sql import TEXTS_CTE, assign_split_sql

CLASSES_CTE = """classes AS (
    SELECT class_label, (row_number() OVER (ORDER BY class_label) - 1)::INT AS class_no
    FROM (SELECT DISTINCT class_label FROM texts WHERE split = 'train' AND class_label IS NOT NULL)
)"""
LABEL_ID_EXPR = "if(class_label IS NULL, NULL, coalesce(class_no, -1))"
ONE_HOT_EXPR = (
    "[(slot IS NOT DISTINCT FROM class_no)::INT FOR slot IN range(n_classes)]"
)
N_CLASSES_EXPR = "(SELECT count(*) FROM classes) AS n_classes"

SPLIT_PER_TEXT = (
    f"SELECT text_id, {assign_split_sql('text_id')} AS split FROM raw_texts"
)

SPLIT_PER_PAIR = f"""
SELECT pair_id, thread_id, {assign_split_sql("thread_id")} AS split,
       count(*) OVER (PARTITION BY thread_id) AS thread_pairs
FROM (SELECT DISTINCT pair_id, thread_id FROM text_pairs)
"""

LABEL_DISTRIBUTION = f"""
WITH {TEXTS_CTE}, cells AS (
    SELECT DISTINCT class_label, unnest(['train', 'val', 'test']) AS split FROM texts
), shares AS (
    SELECT c.split, c.class_label, count(text_id) AS n_texts,
           n_texts / nullif(sum(n_texts) OVER (PARTITION BY c.split), 0) AS label_share
    FROM cells c
    LEFT JOIN texts t ON t.split = c.split AND t.class_label IS NOT DISTINCT FROM c.class_label
    GROUP BY c.split, c.class_label
)
SELECT *, max(label_share) FILTER (split = 'train') OVER (PARTITION BY class_label) AS train_share
FROM shares
"""

ENCODED_UPDATE_LABELS = f"""
WITH {TEXTS_CTE}, {CLASSES_CTE}
SELECT DISTINCT update_id, {LABEL_ID_EXPR} AS label_id, classes.class_label AS decoded_label
FROM text_updates LEFT JOIN classes USING (class_label)
WHERE change_type = 'put'
"""

ONE_HOT_LABELS = f"""
WITH {TEXTS_CTE}, {CLASSES_CTE}
SELECT text_id, split, {ONE_HOT_EXPR} AS one_hot
FROM (SELECT *, {N_CLASSES_EXPR} FROM texts LEFT JOIN classes USING (class_label))
WHERE split <> 'test'
"""

QUALITY_WEIGHTS = f"""
SELECT doc_id, quality,
       count(*) OVER () / (count(DISTINCT quality) OVER () * count(*) OVER (PARTITION BY quality))
           AS class_weight
FROM documents JOIN labels USING (doc_id)
WHERE quality IS NOT NULL AND {assign_split_sql("doc_id")} = 'train'
"""

PAIR_BATCHES = """
SELECT batch_id, list(pair_id ORDER BY pair_id) AS pair_ids,
       list(target_text ORDER BY pair_id) AS target_texts,
       count(*)::INT AS n_rows, count(*) = 32 AS is_full
FROM (
    SELECT *, (row_number() OVER (ORDER BY pair_id) - 1) // 32 AS batch_id
    FROM (SELECT DISTINCT pair_id, target_text FROM text_pairs)
)
GROUP BY batch_id
"""
