"""Explicit schemas for the standard tables. The library never uses schema inference."""

RAW_TEXTS = (
    "text_id bigint, site string, lang string, class_label string, raw_text string,"
    " created_at timestamp"
)
CORPUS_RECORD = "text_id bigint, lang string, class_label string, raw_text string"
FILE_MANIFEST = "bucket_name string, object_name string, file_path string"

TABLES = {
    "raw_texts": RAW_TEXTS,
    "text_updates": (
        "update_id bigint, text_id bigint, change_type string, site string, lang string,"
        " class_label string, raw_text string, changed_at timestamp, received_at timestamp"
    ),
    "text_pairs": (
        "pair_id bigint, thread_id bigint, lang string, input_text string, target_text string,"
        " model_output array<int>"
    ),
    "reply_pairs": (
        "pair_id bigint, thread_id bigint, lang string, input_text string, target_text string"
    ),
    "sentences": "sentence_id bigint, lang string, sentence_text string",
    "stop_words": "word string, lang string",
    "lexicon": "word string, lang string, tag string",
    "suffix_rules": "suffix string, lang string, tag string",
    "word_forms": "word string, lang string, replacement string",
    "search_patterns": "pattern_id bigint, needle string",
    "uploads": (
        "upload_id bigint, bucket_name string, object_name string, file_path string,"
        " payload binary, uploaded_at timestamp"
    ),
    "object_calls": (
        "call_id bigint, call_type string, bucket_name string, object_name string,"
        " called_at timestamp"
    ),
    "http_requests": (
        "request_id bigint, server_name string, http_method string, url_path string,"
        " requested_at timestamp, logged_at timestamp"
    ),
    "metric_scrapes": (
        "scrape_id bigint, server_name string, scraped_at timestamp, duration_ms int,"
        " http_status int, scrape_body string"
    ),
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Arrival timestamp column of each streaming source table.
ARRIVAL_TIME_COLUMNS = {
    "http_requests": "logged_at",
    "metric_scrapes": "scraped_at",
    "object_calls": "called_at",
    "text_updates": "received_at",
    "uploads": "uploaded_at",
}
