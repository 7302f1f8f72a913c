"""Output schemas of the built-in queries. Downstream consumers depend on these."""

QUERY_SCHEMAS = {
    "align_model_topics": "previous_topic int, live_topic int, similarity double",
    "approx_frequent_keywords": "keyword string, approx_n bigint, total_tokens bigint",
    "approx_topic_reach": "topic int, folder_day date, n_flagged bigint, day_viewers bigint, viewers_so_far bigint",
    "approx_vocabulary_size": "folder_day date, n_tokens bigint, day_keywords bigint, keywords_so_far bigint",
    "approx_weight_quantiles": "topic int, pct int, weight double",
    "audit_log_files": (
        "file_path string, n_lines bigint, n_null bigint, n_blank bigint, n_short bigint, n_tokenless bigint, "
        "n_usable bigint"
    ),
    "backfill_enriched_days": "record_id bigint, folder_day date, enriched_line string",
    "build_corpus": "record_id bigint, term_bucket int, tf bigint",
    "build_dictionary": "keyword string, n bigint, entry string",
    "click_model": "record_id bigint, click_probability double",
    "dictionary_corpus": "record_id bigint, term_index bigint, keyword string, tf bigint",
    "explore_topics": "term_bucket int, topic int, n_tokens bigint, weight double",
    "extract_bid_features": (
        "source string, record_id bigint, label int, feature_indexes array<bigint>, n_unindexed bigint"
    ),
    "fit_text_topics": "doc_id bigint, topic int, n_tokens bigint, weight double, flag int",
    "fit_topics": "term_bucket int, topic int, n_tokens bigint, weight double",
    "fit_topics_on_dictionary": "keyword string, topic int, n_tokens bigint, weight double",
    "hash_collisions": "keyword string, term_bucket int, n bigint, bucket_keywords bigint, bucket_tokens bigint",
    "hash_width_sweep": (
        "hash_bits int, n_buckets bigint, n_colliding_keywords bigint, n_colliding_tokens bigint, max_keywords bigint"
    ),
    "heldout_perplexity": "model_name string, received_day date, n_scored bigint, perplexity double",
    "index_records": "record_id bigint, record_index bigint",
    "infer_topics": "record_id bigint, topic int, weight double, flag int",
    "keyword_cooccurrence": "keyword_a string, keyword_b string, n_both bigint, lift double",
    "keyword_topics_in_context": "record_id bigint, keyword string, n bigint, topic int, topic_share double",
    "merge_dictionary": "keyword string, n bigint, n_added bigint, added_on date",
    "model_coverage": (
        "model_name string, received_day date, n_records bigint, n_tokens bigint, n_unknown_tokens bigint, "
        "n_unknown_keywords bigint, n_blind_records bigint"
    ),
    "model_summary": (
        "model_name string, num_topics int, vocab_size int, alpha double, beta double, n_buckets bigint, "
        "total_weight double, largest_topic int, largest_share double"
    ),
    "model_swap_flag_changes": (
        "previous_topic int, live_topic int, n_both bigint, n_lost bigint, n_gained bigint, overlap double"
    ),
    "predict_and_enrich": "enriched_line string, flags string",
    "predict_topic_scores": "record_id bigint, topic int, score double, flag int, is_defined boolean",
    "record_likelihood": "record_id bigint, n_known bigint, log_bound double, bound_per_token double",
    "retrain_from_model": "term_bucket int, topic int, weight double",
    "scoring_rule_agreement": (
        "topic int, n_both bigint, n_two_pass_only bigint, n_converged_only bigint, n_neither bigint"
    ),
    "stream_dictionary": "keyword string, n bigint, first_seen timestamp_ntz, last_seen timestamp_ntz",
    "stream_hourly_topics": (
        "hour_start timestamp_ntz, topic int, n_records bigint, n_flagged bigint, mean_weight double"
    ),
    "stream_predict_and_enrich": "record_id bigint, enriched_line string",
    "stream_topic_clicks": "logged_day date, topic int, n_clicked bigint",
    "stream_unseen_keywords": "received_day date, keyword string, n_records bigint, reached_at timestamp_ntz",
    "stream_viewer_topics": "viewer_id bigint, topic int, n_flagged bigint, n_records bigint, mean_weight double",
    "tokenize_keywords": "record_id bigint, token_index int, keyword string",
    "topic_click_rates": "topic int, flag int, n_shown bigint, n_clicked bigint, click_rate double",
    "topic_coherence": "model_name string, topic int, n_terms int, coherence double",
    "topic_drift": (
        "topic int, log_weight double, feed_weight double, weight_ratio double, log_flag_rate double, "
        "feed_flag_rate double"
    ),
    "topic_flag_cooccurrence": "topic_a int, topic_b int, n_a bigint, n_b bigint, n_both bigint, lift double",
    "topic_term_matrix": (
        "model_name string, topic int, term_bucket int, probability double, topic_share double, term_rank int"
    ),
    "topic_top_keywords": (
        "model_name string, topic int, term_rank int, term_bucket int, keyword string, n_keywords bigint"
    ),
    "topic_top_records": "topic int, record_rank int, record_id bigint, weight double, n_known bigint",
    "train_and_enrich": "record_line string, n_tokens bigint, topic_weights array<double>, enriched_line string",
    "train_daily_models": "folder_day date, topic int, n_buckets bigint, total_weight double, max_weight double",
    "train_then_predict": "record_id bigint, n_tokens bigint, n_known bigint, flags string",
    "training_convergence": "round_no int, log_likelihood double, objective double",
    "training_mixtures": "record_id bigint, topic int, viewer_id bigint, weight double, flag int",
    "tune_topic_model": "num_topics int, priors string, n_scored bigint, perplexity double, is_best boolean",
    "update_model": "term_bucket int, topic int, added double, weight double, is_new boolean",
    "viewer_topics": "viewer_id bigint, topic int, n_records bigint, weight double, flag int",
    "vocabulary_drift": "keyword string, n_log bigint, n_feed bigint, status string, share_ratio double",
    "vocabulary_size": (
        "n_lines bigint, n_records bigint, n_tokens bigint, n_keywords bigint, n_raw_keywords bigint, "
        "n_buckets bigint"
    ),
}
