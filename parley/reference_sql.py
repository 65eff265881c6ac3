"""Reference SQL (DuckDB dialect) stating what some queries return.

Each statement runs over the corpus tables registered as views under their
table names; the tests compare the Spark jobs with them.
"""

from parley.operators import activity, conversations, enrich, filters, rankings, sentiment
from parley.plans import scoring

ALL = {
    "daily_timeline": activity.DAILY_TIMELINE_SQL,
    "monthly_timeline": activity.MONTHLY_TIMELINE_SQL,
    "weekday_activity": activity.WEEKDAY_ACTIVITY_SQL,
    "month_activity": activity.MONTH_ACTIVITY_SQL,
    "hourly_activity": activity.HOURLY_ACTIVITY_SQL,
    "activity_heatmap": activity.ACTIVITY_HEATMAP_SQL,
    "peak_activity": activity.PEAK_ACTIVITY_SQL,
    "participants": activity.PARTICIPANTS_SQL,
    "select_participant": filters.SELECT_ALL_PARTICIPANTS_SQL,
    "exclude_system": filters.EXCLUDE_SYSTEM_SQL,
    "exclude_placeholders": filters.EXCLUDE_PLACEHOLDERS_SQL,
    "drop_oversize": filters.DROP_OVERSIZE_SQL,
    "dedupe_messages": filters.DEDUPE_MESSAGES_SQL,
    "trailing_window": filters.TRAILING_WINDOW_30_DAYS_SQL,
    "add_calendar": enrich.ADD_CALENDAR_SQL,
    "add_hour_period": enrich.ADD_HOUR_PERIOD_SQL,
    "flag_media": enrich.FLAG_MEDIA_SQL,
    "build_stopwords": enrich.BUILD_STOPWORDS_SQL,
    "normalize_text": enrich.NORMALIZE_TEXT_SQL,
    "tokenize": enrich.TOKENIZE_SQL,
    "remove_stopwords": enrich.REMOVE_STOPWORDS_SQL,
    "extract_emojis": enrich.EXTRACT_EMOJIS_SQL,
    "top_participants": rankings.TOP_PARTICIPANTS_SQL,
    "top_words": rankings.TOP_WORDS_SQL,
    "distinctive_words": rankings.DISTINCTIVE_WORDS_SQL,
    "participant_timelines": activity.PARTICIPANT_TIMELINES_SQL,
    "reply_latency": conversations.REPLY_LATENCY_SQL,
    "reply_network": conversations.REPLY_NETWORK_SQL,
    "conversation_sessions": conversations.CONVERSATION_SESSIONS_SQL,
    "forwarded_messages": conversations.FORWARDED_MESSAGES_SQL,
    "emoji_counts": rankings.EMOJI_COUNTS_SQL,
    "emoji_share": rankings.EMOJI_SHARE_SQL,
    "pick_label": sentiment.PICK_LABEL_SQL,
    "apply_positive_threshold": sentiment.APPLY_POSITIVE_THRESHOLD_SQL,
    "binary_sentiment": sentiment.BINARY_SENTIMENT_SQL,
    "reuse_scores": scoring.TEXTS_MISSING_FROM_STORE_SQL,
}
