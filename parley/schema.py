"""Column names, table schemas and the fixed vocabularies of chat data."""

from pyspark.sql import types as T

# Authors that mark a message as written by the chat application itself.
SYSTEM_AUTHORS = ("group_notification", "Group notification", "System")

# Author given to a message whose body names no sender.
SYSTEM_AUTHOR = "group_notification"

# Placeholders the export writes instead of an attachment; each kind counts
# once towards the media total.
MEDIA_PLACEHOLDERS = (
    "<media omitted>",
    "image omitted",
    "video omitted",
    "audio omitted",
    "document omitted",
)

# Placeholder left behind by a deleted message.
DELETED_PLACEHOLDER = "this message was deleted"

# Every placeholder that carries no text of its own.
PLACEHOLDERS = MEDIA_PLACEHOLDERS + (DELETED_PLACEHOLDER,)

# English weekday names, Monday first (ISO order), and month names.
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")
MONTHS = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)

# The three sentiment labels, in reporting order.
SENTIMENT_LABELS = ("positive", "neutral", "negative")

MESSAGE_STORE_SCHEMA = T.StructType([
    T.StructField("chat_id", T.StringType()),
    T.StructField("msg_seq", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("author", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

EXPORT_SCHEMA = T.StructType([
    T.StructField("export_id", T.LongType()),
    T.StructField("chat_id", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("content", T.BinaryType()),
])

MANIFEST_SCHEMA = T.StructType([
    T.StructField("chat_id", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("content_hash", T.StringType()),
    T.StructField("processed_at", T.TimestampNTZType()),
])

SCORE_STORE_SCHEMA = T.StructType([
    T.StructField("scorer", T.StringType()),
    T.StructField("text_hash", T.StringType()),
    T.StructField("sentiment_label", T.StringType()),
    T.StructField("sentiment_score", T.DoubleType()),
    T.StructField("scored_at", T.TimestampNTZType()),
])

CLASS_SCORES_TYPE = T.ArrayType(T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("score", T.DoubleType()),
]))

# Calendar columns added to every parsed or stored message.
CALENDAR_COLUMNS = (
    "only_date", "year", "month_num", "month", "day", "day_name", "hours", "minute",
)

# Columns of a parsed export message, in output order.
PARSED_COLUMNS = (
    "chat_id", "export_id", "msg_seq", "ts", "author", "message",
) + CALENDAR_COLUMNS + ("period",)
