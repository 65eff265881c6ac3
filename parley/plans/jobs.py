"""One job per analysis, each taking ``(spark, tables_dir)``.

A job reads the corpus tables it needs from ``tables_dir`` (one Parquet file
per table), composes the operators and returns a lazy DataFrame with the
analysis's columns.  Nothing runs until the caller acts on the result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.functions import text as X
from parley.operators import activity, anonymize, conversations, enrich, filters, inference, learned, parse, phases, rankings, sketches
from parley.operators import sentiment as S
from parley.sources import exports as EX
from parley.plans import analysis, history, influence, ingest, reports, scoring, search, storage, summaries, topics
from parley.sources import sinks, tables

MESSAGE_COLUMNS = ("chat_id", "msg_seq", "ts", "author", "message", "loaded_at")


def _messages(spark, d) -> DataFrame:
    return tables.messages(spark, d)


def _stopwords(spark, d) -> DataFrame:
    return enrich.build_stopwords(tables.stop_words(spark, d))


def _lexicon(spark, d) -> S.Lexicon:
    return S.Lexicon(tables.lexicon(spark, d))


def _scored(spark, d) -> DataFrame:
    return S.score_messages(_messages(spark, d), _lexicon(spark, d))


def _prepared(spark, d, job: str) -> DataFrame:
    """The messages, scored and cleaned once and stored for all sections of a report."""
    folder = storage.run_folder(spark, job)
    _scored(spark, d).withColumn("clean_text", X.clean_text("message")).write.parquet(folder)
    return spark.read.parquet(folder)


# ------------------------------------------------------------ enrichment --

def flag_media(spark: SparkSession, d: str) -> DataFrame:
    """Media placeholder kinds per message."""
    return enrich.flag_media(_messages(spark, d))


def extract_links(spark: SparkSession, d: str) -> DataFrame:
    """The link table: one row per shared link."""
    return enrich.extract_links(_messages(spark, d))


def extract_emojis(spark: SparkSession, d: str) -> DataFrame:
    """One row per emoji code point used."""
    return enrich.extract_emojis(_messages(spark, d))


def normalize_text(spark: SparkSession, d: str) -> DataFrame:
    """Cleaned text per message."""
    return enrich.normalize_text(_messages(spark, d))


def tokenize(spark: SparkSession, d: str) -> DataFrame:
    """One row per word of each cleaned message."""
    return enrich.tokenize(_messages(spark, d))


def build_stopwords(spark: SparkSession, d: str) -> DataFrame:
    """The single stop-word set."""
    return _stopwords(spark, d)


def remove_stopwords(spark: SparkSession, d: str) -> DataFrame:
    """Tokens left after dropping stop words and short words."""
    return enrich.remove_stopwords(enrich.tokenize(_messages(spark, d)), _stopwords(spark, d))


def add_calendar(spark: SparkSession, d: str) -> DataFrame:
    """Calendar fields of every dated message."""
    return enrich.add_calendar(_messages(spark, d)).select(
        "chat_id", "msg_seq", "ts", "only_date", "year", "month_num", "month", "day",
        "day_name", "hours", "minute")


def add_hour_period(spark: SparkSession, d: str) -> DataFrame:
    """Hour bucket of every dated message."""
    return enrich.add_hour_period(_messages(spark, d)).select("chat_id", "msg_seq", "ts", "period")


# --------------------------------------------------------------- filters --

def select_participant(spark: SparkSession, d: str, name: str | None = None) -> DataFrame:
    """One participant's messages, or all of them."""
    return filters.select_participant(_messages(spark, d), name).select(*MESSAGE_COLUMNS)


def exclude_system(spark: SparkSession, d: str) -> DataFrame:
    """Messages of real participants (and of unknown authors)."""
    return filters.exclude_system(_messages(spark, d)).select(*MESSAGE_COLUMNS)


def exclude_placeholders(spark: SparkSession, d: str) -> DataFrame:
    """Messages without media or deletion placeholders."""
    return filters.exclude_placeholders(_messages(spark, d)).select(*MESSAGE_COLUMNS)


def drop_oversize(spark: SparkSession, d: str) -> DataFrame:
    """Messages and author names of plausible length."""
    return filters.drop_oversize(_messages(spark, d)).select(*MESSAGE_COLUMNS)


def dedupe_messages(spark: SparkSession, d: str) -> DataFrame:
    """One copy of every repeated message."""
    return filters.dedupe_messages(_messages(spark, d))


def trailing_window(spark: SparkSession, d: str, days: int = 30) -> DataFrame:
    """Each chat's last ``days`` days of messages."""
    return filters.trailing_window(_messages(spark, d), days).select(
        "chat_id", "msg_seq", "ts", "author", "message", "window_start")


# ------------------------------------------------------------ aggregates --

def chat_stats(spark: SparkSession, d: str) -> DataFrame:
    """Headline totals per chat."""
    return activity.chat_stats(_messages(spark, d))


def stat_ratios(spark: SparkSession, d: str) -> DataFrame:
    """Per-participant and per-chat ratios."""
    return activity.stat_ratios(_messages(spark, d))


def monthly_timeline(spark: SparkSession, d: str) -> DataFrame:
    """Messages per calendar month per chat."""
    return activity.monthly_timeline(_messages(spark, d))


def daily_timeline(spark: SparkSession, d: str) -> DataFrame:
    """Messages per calendar day per chat."""
    return activity.daily_timeline(_messages(spark, d))


def weekday_activity(spark: SparkSession, d: str) -> DataFrame:
    """Messages per weekday per chat."""
    return activity.weekday_activity(_messages(spark, d))


def month_activity(spark: SparkSession, d: str) -> DataFrame:
    """Messages per month of the year per chat."""
    return activity.month_activity(_messages(spark, d))


def hourly_activity(spark: SparkSession, d: str) -> DataFrame:
    """Messages per hour of day per chat."""
    return activity.hourly_activity(_messages(spark, d))


def activity_heatmap(spark: SparkSession, d: str) -> DataFrame:
    """Weekday by hour-bucket counts per chat."""
    return activity.activity_heatmap(_messages(spark, d))


def peak_activity(spark: SparkSession, d: str) -> DataFrame:
    """Busiest weekday and hour per chat."""
    return activity.peak_activity(_messages(spark, d))


def participants(spark: SparkSession, d: str) -> DataFrame:
    """Real participants of each chat."""
    return activity.participants(_messages(spark, d))


def corpus_overview(spark: SparkSession, d: str) -> DataFrame:
    """Pooled corpus totals."""
    return activity.corpus_overview(_messages(spark, d))


def participant_profiles(spark: SparkSession, d: str) -> DataFrame:
    """One profile per participant of every chat."""
    lex = _lexicon(spark, d)
    scored = S.apply_positive_threshold(S.lexicon_sentiment(_messages(spark, d), lex))
    return activity.participant_profiles(scored, F.col("sentiment_score"))


def message_features(spark: SparkSession, d: str) -> DataFrame:
    """Per-message counts and sentiment from one scan."""
    scored = S.score_messages(_messages(spark, d), _lexicon(spark, d))
    return enrich.message_features(scored).select(
        "chat_id", "msg_seq", "ts", "author", "is_system", "n_words", "media_kinds", "n_links",
        "n_emoji", "has_placeholder", "sentiment_label", "sentiment_score")


# -------------------------------------------------------------- rankings --

def top_participants(spark: SparkSession, d: str) -> DataFrame:
    """Ten most active participants per chat."""
    return rankings.top_participants(_messages(spark, d))


def top_words(spark: SparkSession, d: str) -> DataFrame:
    """Top 25 meaningful words per chat."""
    return rankings.top_words(_messages(spark, d), _stopwords(spark, d))


def word_cloud_weights(spark: SparkSession, d: str) -> DataFrame:
    """Word-cloud weights per chat."""
    return rankings.word_cloud_weights(_messages(spark, d), _stopwords(spark, d))


def word_cloud_collocations(spark: SparkSession, d: str) -> DataFrame:
    """Strongly associated adjacent word pairs per chat."""
    return rankings.word_cloud_collocations(_messages(spark, d), _stopwords(spark, d))


def emoji_counts(spark: SparkSession, d: str) -> DataFrame:
    """Every emoji per chat with its count."""
    return rankings.emoji_counts(_messages(spark, d))


def emoji_share(spark: SparkSession, d: str) -> DataFrame:
    """Top ten emoji per chat as shares of those ten."""
    return rankings.emoji_share(_messages(spark, d))


# ------------------------------------------------------------- sentiment --

def prepare_sentiment_text(spark: SparkSession, d: str) -> DataFrame:
    """Text prepared for scoring, and whether it is long enough."""
    return S.prepare_sentiment_text(_messages(spark, d)).select(
        "chat_id", "msg_seq", "sentiment_text", "scored")


def lexicon_sentiment(spark: SparkSession, d: str) -> DataFrame:
    """Word-list hit counts and the label they give."""
    return S.lexicon_sentiment(_messages(spark, d), _lexicon(spark, d)).select(
        "chat_id", "msg_seq", "n_pos", "n_neg", "sentiment_label", "sentiment_score")


def polarity_sentiment(spark: SparkSession, d: str) -> DataFrame:
    """Mean lexicon polarity with negation, and the label it gives."""
    return S.polarity_sentiment(_messages(spark, d), _lexicon(spark, d)).select(
        "chat_id", "msg_seq", "polarity", "sentiment_label", "sentiment_score")


def pick_label(spark: SparkSession, d: str) -> DataFrame:
    """Top class of every recorded classifier output."""
    return S.pick_label(tables.model_outputs(spark, d)).select(
        "chat_id", "msg_seq", "model", "raw_label", "sentiment_label", "sentiment_score")


def apply_positive_threshold(spark: SparkSession, d: str, threshold: float = 0.6) -> DataFrame:
    """Recorded top classes with weak positives demoted."""
    return S.apply_positive_threshold(S.pick_label(tables.model_outputs(spark, d)), threshold).select(
        "chat_id", "msg_seq", "model", "sentiment_label", "sentiment_score")


def binary_sentiment(spark: SparkSession, d: str) -> DataFrame:
    """Two-class rule over recorded logits."""
    return S.binary_sentiment(tables.model_outputs(spark, d)).select(
        "chat_id", "msg_seq", "p_positive", "sentiment_label", "sentiment_score")


def score_from_model_outputs(spark: SparkSession, d: str) -> DataFrame:
    """Scores from recorded classifiers, else from the weighted lexicon."""
    return S.score_from_model_outputs(
        _messages(spark, d), tables.model_outputs(spark, d), _lexicon(spark, d)
    ).select("chat_id", "msg_seq", "ts", "author", "message", "sentiment_label",
             "sentiment_score", "polarity_score", "scorer")


def sentiment_detail(spark: SparkSession, d: str) -> DataFrame:
    """Label and score of every message."""
    return S.sentiment_detail(_scored(spark, d))


def sentiment_distribution(spark: SparkSession, d: str) -> DataFrame:
    """Label counts and shares per chat."""
    return S.sentiment_distribution(_scored(spark, d))


def sentiment_over_time(spark: SparkSession, d: str) -> DataFrame:
    """Daily mean score per participant over each chat's last 30 days."""
    return S.sentiment_over_time(_scored(spark, d)).select(
        "chat_id", "only_date", "author", "mean_score", "n_messages")


def sentiment_trends(spark: SparkSession, d: str) -> DataFrame:
    """Label shares, mean, best and worst day over each chat's last 30 days."""
    return S.sentiment_trends(_scored(spark, d))


def sentiment_summary(spark: SparkSession, d: str) -> DataFrame:
    """Sentiment verdict per chat."""
    return S.sentiment_summary(_scored(spark, d))


# --------------------------------------------------------------- exports --

def read_exports(spark: SparkSession, d: str) -> DataFrame:
    """Identity, size and MD5 of every received file."""
    return EX.read_exports(tables.exports(spark, d))


def decode_exports(spark: SparkSession, d: str) -> DataFrame:
    """Every export decoded to text."""
    return EX.decode_exports(tables.exports(spark, d))


def changed_exports(spark: SparkSession, d: str) -> DataFrame:
    """Export contents the manifest has not seen."""
    return EX.changed_exports(tables.exports(spark, d), tables.manifest(spark, d))


def _decoded(spark, d) -> DataFrame:
    return EX.decode_exports(tables.exports(spark, d))


def detect_layout(spark: SparkSession, d: str) -> DataFrame:
    """Header layout of every export."""
    return parse.detect_layout(_decoded(spark, d))


def split_messages(spark: SparkSession, d: str) -> DataFrame:
    """Raw (stamp, body) pieces of header-layout exports."""
    return parse.split_messages(_decoded(spark, d))


def parse_timestamps(spark: SparkSession, d: str) -> DataFrame:
    """Stamps that are real dates, with their timestamps."""
    return parse.parse_timestamps(parse.split_messages(_decoded(spark, d))).select(
        "export_id", "chat_id", "msg_seq", "stamp", "ts")


def split_authors(spark: SparkSession, d: str) -> DataFrame:
    """Author and text of every raw message piece."""
    return parse.split_authors(parse.split_messages(_decoded(spark, d))).select(
        "export_id", "chat_id", "msg_seq", "author", "message")


def assemble_lines(spark: SparkSession, d: str) -> DataFrame:
    """Line-parsed messages of exports no header layout fits."""
    return parse.assemble_lines(_decoded(spark, d))


def parse_exports(spark: SparkSession, d: str) -> DataFrame:
    """Every export parsed into typed message rows."""
    return parse.parse_exports(_decoded(spark, d)).select(
        "export_id", "chat_id", "layout", "msg_seq", "ts", "author", "message", "only_date",
        "year", "month_num", "month", "day", "day_name", "hours", "minute", "period")


# ------------------------------------------------------- ingest and store --

def export_top_participants(spark: SparkSession, d: str) -> DataFrame:
    """Who talks most in each chat, parsed straight from the export files."""
    return ingest.export_top_participants(tables.exports(spark, d))


def ingest_exports(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """Parse every chat's newest export and commit the message table."""
    out = out or storage.run_folder(spark, "ingest_exports")
    return ingest.ingest_exports(tables.exports(spark, d), f"{out}/messages", f"{out}/manifest",
                                 f"{out}/quarantine")


def incremental_ingest(spark: SparkSession, d: str, out: str | None = None,
                       run_id: str | None = None) -> DataFrame:
    """Parse only chats whose newest export neither the manifest nor an earlier run has seen.

    Runs with the same ``out`` remember each other; pass an earlier run's
    ``run_id`` only to resume it.
    """
    run_id = run_id or uuid.uuid4().hex
    out = out or storage.run_folder(spark, "incremental_ingest")
    return ingest.incremental_ingest(tables.exports(spark, d), tables.manifest(spark, d),
                                     f"{out}/messages", f"{out}/manifest", run_id)


def merge_chat_messages(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """Replace re-exported chats in the message store; a later run with the same ``out`` rewrites only their buckets."""
    out = out or storage.run_folder(spark, "merge_chat_messages")
    return ingest.update_message_store(_messages(spark, d), tables.exports(spark, d), f"{out}/store")


def quarantine_exports(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """Commit and return the exports that parse to no rows."""
    out = out or storage.run_folder(spark, "quarantine_exports")
    sinks.commit_attempt(ingest.quarantine_exports(tables.exports(spark, d)), f"{out}/quarantine")
    return sinks.read_committed(spark, f"{out}/quarantine").select(
        "export_id", "chat_id", "file_name", "encoding", "layout", "reason")


def validate_messages(spark: SparkSession, d: str, out: str | None = None,
                      as_of_year: int = 2025) -> DataFrame:
    """Commit the checked messages, in one folder per failed rule, and return the valid ones in order."""
    out = out or storage.run_folder(spark, "validate_messages")
    checked = filters.check_messages(_messages(spark, d), as_of_year)
    sinks.commit_attempt(checked, f"{out}/checked", partition_by=("failed_rule",))
    valid = sinks.read_committed(spark, f"{out}/checked", checked.schema).where(F.col("failed_rule").isNull())
    return valid.select(*MESSAGE_COLUMNS).orderBy("chat_id", "ts", "msg_seq")


# ---------------------------------------------------------------- scoring --

def score_messages(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """Score every stored message with the word lists; commit the table."""
    out = out or storage.run_folder(spark, "score_messages")
    sinks.commit_attempt(_scored(spark, d), f"{out}/scored")
    return sinks.read_committed(spark, f"{out}/scored").select(
        *MESSAGE_COLUMNS, "sentiment_label", "sentiment_score", "polarity_score", "scorer")


def reuse_scores(spark: SparkSession, d: str) -> DataFrame:
    """Distinct texts still missing from the score store."""
    return scoring.reuse_scores(_messages(spark, d), tables.score_store(spark, d))


def incremental_scoring(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """Score with stored results reused, those of earlier runs with the same ``out`` included; commit the new ones."""
    out = out or storage.run_folder(spark, "incremental_scoring")
    store = tables.score_store(spark, d)
    earlier = sinks.read_committed(spark, f"{out}/score_store", store.schema)
    rows, additions = scoring.incremental_scoring(
        _messages(spark, d), store if earlier is None else store.unionByName(earlier), _lexicon(spark, d))
    sinks.commit_attempt(additions, f"{out}/score_store", key=uuid.uuid4().hex)
    return rows


def _learned_classifier(spark, d) -> tuple[str, inference.Loader]:
    """A classifier learned from recorded outputs; one built on the weighted lexicon where nothing is recorded."""
    lex = _lexicon(spark, d)
    recorded = learned.labelled_rows(S.score_from_model_outputs(_messages(spark, d), tables.model_outputs(spark, d), lex))
    folder = storage.run_folder(spark, "labelled")
    recorded.select("sentiment_text", "sentiment_label", "held_out").write.parquet(folder)
    labelled = spark.read.parquet(folder)
    model = learned.train_sentiment_model(labelled)
    if model is None:
        return "lexicon-softmax", inference.lexicon_classifier_loader(lex.word_weights())
    return "learned-words", learned.learned_classifier_loader(learned.word_weights(model, labelled))


def train_sentiment_model(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """Learn from recorded classifier outputs, store the model and its evaluation, and label every message with it."""
    out = out or storage.run_folder(spark, "train_sentiment_model")
    msgs, lex = _messages(spark, d), _lexicon(spark, d)
    recorded = learned.labelled_rows(S.score_from_model_outputs(msgs, tables.model_outputs(spark, d), lex))
    labelled = spark.read.parquet(sinks.commit_attempt(recorded.select("message", "sentiment_text", "sentiment_label", "held_out"), f"{out}/labelled"))
    model = learned.train_sentiment_model(labelled)
    if model is not None:
        model.write().save(f"{out}/model/{uuid.uuid4().hex}")
    sinks.commit_attempt(learned.evaluate(labelled, model, lex), f"{out}/evaluation")
    sinks.commit_attempt(learned.label_messages(msgs, model, labelled), f"{out}/messages")
    return sinks.read_committed(spark, f"{out}/messages").select(
        "chat_id", "msg_seq", "message", "sentiment_label", "sentiment_score", "held_out")


def model_sentiment(spark: SparkSession, d: str) -> DataFrame:
    """Class scores from a classifier learned from recorded outputs."""
    name, loader = _learned_classifier(spark, d)
    return inference.model_sentiment(_messages(spark, d), loader, name).select("chat_id", "msg_seq", "model", "class_scores")


def score_sentiment(spark: SparkSession, d: str) -> DataFrame:
    """Live scoring: first working classifier per batch, lexicon fallback."""
    return inference.score_sentiment(_messages(spark, d), [_learned_classifier(spark, d)], _lexicon(spark, d)).select(*MESSAGE_COLUMNS, "sentiment_label", "sentiment_score", "polarity_score", "scorer")


# ---------------------------------------------------------------- outputs --

def export_messages_csv(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """Write the enriched, scored table as CSV and read it back."""
    out = out or storage.run_folder(spark, "export_messages_csv")
    scored = parse.with_calendar(filters.with_ts(_scored(spark, d)))
    cols = ["chat_id", "msg_seq", "ts", "author", "message", "only_date", "year", "month_num",
            "month", "day", "day_name", "hours", "minute", "period", "sentiment_label",
            "sentiment_score"]
    table = scored.select(*cols)
    sinks.write_csv(table, f"{out}/csv")
    return sinks.read_csv(spark, f"{out}/csv", table.schema)


def summary_report(spark: SparkSession, d: str) -> DataFrame:
    """One text report per chat."""
    messages = _prepared(spark, d, "summary_report")
    return reports.summary_report(messages, _stopwords(spark, d), messages)


def write_reports(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """Write the per-chat reports into folders by chat and read them back."""
    out = out or storage.run_folder(spark, "write_reports")
    sinks.write_scope_texts(summary_report(spark, d), f"{out}/reports", ["chat_id"])
    return sinks.read_scope_texts(spark, f"{out}/reports", ["chat_id"]).select("chat_id", "report")


def chat_analysis(spark: SparkSession, d: str) -> DataFrame:
    """Every dashboard analysis per chat, one wide row each."""
    messages = _prepared(spark, d, "chat_analysis")
    return reports.chat_analysis(messages, _stopwords(spark, d), messages)


# ------------------------------------------------------------ approximate --

def approx_distinct_participants(spark: SparkSession, d: str) -> DataFrame:
    """Sketch-estimated participants per chat and for the corpus."""
    return sketches.approx_distinct_participants(_messages(spark, d))


def approx_vocabulary_size(spark: SparkSession, d: str) -> DataFrame:
    """Sketch-estimated vocabulary per chat."""
    return sketches.approx_vocabulary_size(
        rankings.word_tokens_for_stats(_messages(spark, d), _stopwords(spark, d)))


def approx_top_words(spark: SparkSession, d: str) -> DataFrame:
    """Heavy-hitter estimate of the top 25 words per chat."""
    return sketches.approx_top_words(
        rankings.word_tokens_for_stats(_messages(spark, d), _stopwords(spark, d)))


# ------------------------------------------------------- per participant --

def _real_authors(df: DataFrame) -> DataFrame:
    return filters.exclude_system(df).where(F.col("author").isNotNull())


def participant_heatmap(spark: SparkSession, d: str) -> DataFrame:
    """Weekday by hour-bucket counts for every participant of every chat."""
    return activity.activity_heatmap(_real_authors(_messages(spark, d)), by=("chat_id", "author"))


def participant_sentiment_summary(spark: SparkSession, d: str) -> DataFrame:
    """Sentiment counts, shares, mean and verdict for every participant."""
    return S.sentiment_summary(_real_authors(_scored(spark, d)), by=("chat_id", "author"))


def participant_timelines(spark: SparkSession, d: str) -> DataFrame:
    """Monthly and daily timelines of every participant."""
    return activity.participant_timelines(_messages(spark, d))


def participant_reports(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """Write and return the report of every participant of every chat."""
    out = out or storage.run_folder(spark, "participant_reports")
    found = reports.participant_reports(_messages(spark, d), _stopwords(spark, d), _scored(spark, d))
    sinks.commit_attempt(found, f"{out}/reports")
    return sinks.read_committed(spark, f"{out}/reports").select(*found.columns)


def distinctive_words(spark: SparkSession, d: str) -> DataFrame:
    """The words that set each participant apart from the rest of their chat."""
    return rankings.distinctive_words(_messages(spark, d), _stopwords(spark, d))


# ---------------------------------------------------------- conversations --

def reply_latency(spark: SparkSession, d: str) -> DataFrame:
    """How quickly each participant follows up on what others write."""
    return conversations.reply_latency(_messages(spark, d))


def reply_network(spark: SparkSession, d: str) -> DataFrame:
    """Who answers whom in each chat, and how often."""
    return conversations.reply_network(_messages(spark, d))


def conversation_sessions(spark: SparkSession, d: str) -> DataFrame:
    """Conversations of each chat, separated by long silences."""
    return conversations.conversation_sessions(_messages(spark, d))


def forwarded_messages(spark: SparkSession, d: str) -> DataFrame:
    """Texts that turn up in several chats, and where they appeared first."""
    return conversations.forwarded_messages(_messages(spark, d))


def compare_scorers(spark: SparkSession, d: str) -> DataFrame:
    """How far the recorded classifiers and the word lists agree."""
    return S.compare_scorers(_scored(spark, d), tables.model_outputs(spark, d))


def anonymize_messages(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """Write and return a copy of the messages that can be shared."""
    out = out or storage.run_folder(spark, "anonymize_messages")
    sinks.commit_attempt(anonymize.anonymize_messages(_messages(spark, d)), f"{out}/messages")
    return sinks.read_committed(spark, f"{out}/messages").select(*MESSAGE_COLUMNS)


def influential_participants(spark: SparkSession, d: str) -> DataFrame:
    """Who drives each chat: people answered by those who are much answered themselves."""
    return influence.influential_participants(reply_network(spark, d))


def activity_percentiles(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """Store daily summaries of message lengths and waits; percentiles by month and over all time from them."""
    out = out or storage.run_folder(spark, "activity_percentiles")
    sinks.commit_attempt(summaries.daily_summaries(_messages(spark, d)), f"{out}/days")
    return summaries.activity_percentiles(sinks.read_committed(spark, f"{out}/days"))


# ------------------------------------------------------ phases and topics --

def activity_bursts(spark: SparkSession, d: str, as_of_year: int = 2025) -> DataFrame:
    """Periods in which a chat was far busier than usual."""
    return phases.activity_bursts(filters.validate_messages(_messages(spark, d), as_of_year)[0])


def sentiment_change_points(spark: SparkSession, d: str) -> DataFrame:
    """When the mood of a chat shifted for good."""
    return phases.sentiment_change_points(_scored(spark, d))


def chat_topics(spark: SparkSession, d: str) -> DataFrame:
    """Topics found over all chats, their leading words and their share of each chat."""
    return topics.chat_topics(_messages(spark, d), _stopwords(spark, d))


# --------------------------------------------------------- whole histories --

def analyze_exports(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """From export files to every table, CSV and report; a later run with the same ``out`` analyses changed chats only."""
    out = out or storage.run_folder(spark, "analyze_exports")
    return analysis.analyze_exports(tables.exports(spark, d), _stopwords(spark, d), tables.lexicon(spark, d), out)


def combine_exports(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """Write and return the complete history of each chat from all its exports."""
    out = out or storage.run_folder(spark, "combine_exports")
    found = history.combine_exports(tables.exports(spark, d))
    sinks.commit_attempt(found, f"{out}/history")
    return sinks.read_committed(spark, f"{out}/history").select(*found.columns)


def search_messages(spark: SparkSession, d: str, out: str | None = None,
                    queries: tuple[str, ...] = ("thanks problem", "CAFÉ", '"the best"')) -> DataFrame:
    """Index all messages and return those that match the queries, with their relevance."""
    out = out or storage.run_folder(spark, "search_messages")
    search.build_index(_messages(spark, d), out)
    return search.search_index(spark, out, queries)
