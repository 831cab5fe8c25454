"""Maps each query that can be expressed in SQL to its reference SQL."""

from millrace.queries import (
    articles,
    articles_sql,
    clusters,
    clusters_sql,
    codes,
    codes_sql,
    cohorts,
    cohorts_sql,
    images,
    images_sql,
    palettes,
    palettes_sql,
    posts,
    posts_sql,
    routes,
    routes_sql,
    series,
    series_sql,
    spatial,
    spatial_sql,
    streams,
    streams_sql,
    threads,
    threads_sql,
    words,
    words_sql,
)

REFERENCE_QUERIES = {
    articles.term_ranking_job: articles_sql.TERM_RANKING,
    articles.term_ranking_ignore_case_job: articles_sql.ANY_CASE_TERM_RANKING,
    articles.read_articles: articles_sql.PARSED_ARTICLES,
    articles.filter_by_token: articles_sql.ARTICLES_WITH_TOKEN,
    articles.term_doc_count: articles_sql.COUNT_OF_ARTICLES_WITH_TOKEN,
    articles.rank_terms: articles_sql.TERM_RANKING,
    articles.rank_terms_one_pass: articles_sql.MENTIONED_TERM_RANKING,
    articles.rank_from_index: articles_sql.MENTIONED_TERM_RANKING,
    articles.inverted_index: articles_sql.INVERTED_INDEX,
    articles.upsert_inverted_index: articles_sql.INDEX_OF_LATEST_REVISIONS,
    articles.rank_large_vocabulary: articles_sql.VOCABULARY_RANKING,
    articles.term_overlap: articles_sql.TERM_OVERLAP,
    articles.term_popularity_compare: articles_sql.TERM_POPULARITY,
    words.phrase_anagrams_job: words_sql.TWO_WORD_ANAGRAMS,
    words.read_word_list: words_sql.NUMBERED_WORDS,
    words.char_signature: words_sql.TITLE_SIGNATURES,
    words.anagram_groups: words_sql.ANAGRAM_GROUPS,
    words.anagram_lookup: words_sql.ANAGRAMS_OF_TITLE_WORDS,
    words.multiset_containment: words_sql.WORDS_IN_TITLES,
    codes.symbol_frequencies: codes_sql.SYMBOL_FREQUENCIES,
    codes.prefix_code_table: codes_sql.PREFIX_CODES,
    codes.encoded_size: codes_sql.ENCODED_SIZES,
    cohorts.survey_cohorts_job: cohorts_sql.RANKED_COHORT_MEANS,
    cohorts.read_wide_csv: cohorts_sql.COLUMN_PROFILE,
    cohorts.column_families: cohorts_sql.ACTIVITIES,
    cohorts.family_totals: cohorts_sql.FAMILY_HOURS,
    cohorts.recode_ranges: cohorts_sql.COHORT_LABELS,
    cohorts.survey_summary: cohorts_sql.RESPONDENT_SUMMARY,
    cohorts.conform_schema: cohorts_sql.SUMMARY_RECORDS,
    cohorts.cohort_means: cohorts_sql.RANKED_COHORT_MEANS,
    cohorts.cohort_means_sql: cohorts_sql.RANKED_COHORT_MEANS,
    cohorts.cohort_means_typed: cohorts_sql.COHORT_MEANS,
    threads.read_postings: threads_sql.PARSED_POSTINGS,
    threads.filter_rows: threads_sql.QUESTION_ROWS,
    threads.split_postings: threads_sql.QUESTIONS_AND_ANSWERS,
    threads.join_parent_child: threads_sql.QUESTION_ANSWER_PAIRS,
    threads.join_prepartitioned: threads_sql.QUESTION_ANSWER_PAIRS,
    threads.group_threads: threads_sql.THREAD_PAGES,
    threads.best_child_score: threads_sql.BEST_ANSWER_SCORES,
    threads.group_forall: threads_sql.ALL_ANSWERS_NONNEGATIVE,
    threads.upvoted_threads: threads_sql.SOME_ANSWER_UPVOTED,
    threads.group_exists: threads_sql.OUTSCORED_ACCEPTED_ANSWERS,
    threads.merge_postings: threads_sql.MERGED_POSTINGS,
    threads.thread_link_audit: threads_sql.LINK_PROBLEMS,
    threads.write_report: threads_sql.SUBJECT_REPORT,
    threads.sort_rows: threads_sql.SORTED_POSTINGS,
    threads.merged_smallest_k: threads_sql.LOWEST_SCORES,
    threads.keep_members: threads_sql.ACCEPTED_ANSWERS,
    threads.set_union: threads_sql.ACCEPTED_OR_UPVOTED,
    threads.set_intersect: threads_sql.ACCEPTED_AND_UPVOTED,
    threads.set_difference: threads_sql.ACCEPTED_NOT_UPVOTED,
    clusters.category_vectors: clusters_sql.QUESTION_VECTORS,
    clusters.kmeans_integer: clusters_sql.QUESTION_CENTRES,
    clusters.cluster_profile: clusters_sql.CLUSTER_PROFILE,
    clusters.score_new_threads: clusters_sql.SCORED_EXPORT,
    clusters.vector_distance: clusters_sql.DISTANCES_TO_FIRST_OF_LABEL,
    clusters.assign_clusters: clusters_sql.NEAREST_CENTRES,
    clusters.update_centres: clusters_sql.UPDATED_CENTRES,
    clusters.centre_shift: clusters_sql.CENTRE_SHIFT,
    posts.trending_posts_job: posts_sql.RANKED_TRENDING_POSTS,
    posts.trending: posts_sql.TRENDING_POSTS,
    posts.read_json_posts: posts_sql.PARSED_POSTS,
    posts.write_json_posts: posts_sql.EXPORTED_POSTS,
    posts.distinct_by_key: posts_sql.FIRST_POST_PER_TEXT,
    posts.union_by_key: posts_sql.MERGED_FEEDS,
    posts.filter_by_keywords: posts_sql.POSTS_WITH_KEYWORDS,
    posts.remove_members: posts_sql.POSTS_NOT_IN_LARGEST_FEED,
    posts.top_row: posts_sql.TOP_POST_PER_FEED,
    posts.length_budget: posts_sql.LENGTH_BUDGETS,
    series.running_max_ratio: series_sql.LINE_OF_SIGHT_PER_USER,
    series.global_prefix_max: series_sql.LINE_OF_SIGHT,
    series.nesting_balance: series_sql.NESTING_PER_ARTICLE,
    series.global_nesting_balance: series_sql.NESTING_OF_CORPUS,
    images.pixel_channels: images_sql.PIXEL_CHANNELS,
    images.set_image: images_sql.HIGH_COLOURS,
    images.box_blur: images_sql.BLURRED_PIXELS,
    palettes.seed_centres: palettes_sql.STARTING_COLOURS,
    palettes.cluster_snr: palettes_sql.LATTICE_FIT,
    spatial.snapshot_outliers_job: spatial_sql.OUTLIER_FLAGS,
    spatial.drop_spatial_outliers: spatial_sql.REMAINING_BODIES,
    spatial.bounding_box: spatial_sql.BOUNDING_BOXES,
    spatial.grid_bins: spatial_sql.GRID_CELLS,
    spatial.quad_rollup: spatial_sql.QUADTREE_CELLS,
    routes.read_text_grid: routes_sql.GROUND_CELLS,
    routes.reachable_nodes: routes_sql.REACHABLE_NODES,
    routes.shortest_path: routes_sql.PATHS_TO_END_STATES,
    streams.stream_latest_derived: streams_sql.LATEST_MESSAGES,
    streams.stream_combined_inputs: streams_sql.DISCRIMINANTS,
    streams.stream_changes_only: streams_sql.CHANGES_IN_SEQUENCE,
    streams.stream_changes_drop_late: streams_sql.CHANGES_ON_ARRIVAL,
    streams.stream_term_ranking: articles_sql.TERM_RANKING,
    streams.stream_best_child_score: streams_sql.BEST_SCORES,
    streams.stream_trending_posts: streams_sql.TOP_TRENDING_POSTS,
    streams.stream_cohort_means: cohorts_sql.COHORT_MEANS,
}
