"""DuckDB reference SQL for the subsequence queries."""


def _is_subsequence_sql(text: str, needle: str) -> str:
    escaped_chars = f"[regexp_escape(c) FOR c IN regexp_extract_all({needle}, '(?s).')]"
    pattern = f"'(?s)' || coalesce(array_to_string({escaped_chars}, '.*'), '')"
    return f"if({needle} IS NULL, NULL, regexp_matches({text}, {pattern}))"


EXTRACTIVE_PAIRS = f"""
SELECT pair_id, {_is_subsequence_sql("input_text", "target_text")} AS is_subsequence FROM text_pairs
"""

MATCHES_PER_PATTERN = f"""
SELECT pattern_id, count(DISTINCT text_id) AS n_texts, min(text_id) AS first_text_id
FROM search_patterns LEFT JOIN raw_texts ON {_is_subsequence_sql("raw_text", "needle")}
GROUP BY pattern_id
"""
