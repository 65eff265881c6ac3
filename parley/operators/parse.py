"""Export text to message rows.

Each export is one row holding its whole decoded text.  The header parser
cuts the text at every header of the export's layout with
``regexp_extract_all`` and ``split``; the line parser groups lines under the
stamped line that opens them with array functions.  Both run inside the
export's own row, so no shuffle or window is needed, and ``parse_exports``
explodes every export exactly once whichever parser it takes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.functions import patterns as P
from parley.functions.calendar import calendar_columns, hour_period
from parley.functions.stamps import stamp_to_ts
from parley.functions.text import once, strip_ws
from parley.schema import SYSTEM_AUTHOR

HEADER_LAYOUT_NAMES = tuple(P.HEADER_LAYOUTS)

# Slice length meaning "to the end"; small enough that start + length cannot overflow.
_ALL = 1 << 30


def layout_of(text="text") -> Column:
    """The header layout an export's parser will use, or fallback or blank."""
    t = F.col(text) if isinstance(text, str) else text
    expr = F.when(t.rlike(f"^{P.WS}*$"), F.lit("blank")).when(
        t.rlike(f"^{P.WS}*{P.HEADER_LAYOUTS['L0']}"), F.lit("L0"))
    for name in HEADER_LAYOUT_NAMES[1:]:
        expr = expr.when(t.rlike(P.HEADER_LAYOUTS[name]), F.lit(name))
    return expr.otherwise(F.lit("fallback"))


def detect_layout(decoded: DataFrame) -> DataFrame:
    """Label each decoded export with its layout."""
    return decoded.select("export_id", "chat_id", layout_of("text").alias("layout"))


def header_regex(layout: Column) -> Column:
    """The header pattern of a layout name (null for fallback and blank).

    Each export is one row, so looking the pattern up per row costs one
    regex compilation per file, and keeps the generated code small.
    """
    names = list(HEADER_LAYOUT_NAMES)
    table = F.map_from_arrays(F.array(*[F.lit(n) for n in names]),
                              F.array(*[F.lit(P.HEADER_LAYOUTS[n]) for n in names]))
    return F.try_element_at(table, layout)


def header_pieces(text: Column, layout: Column) -> Column:
    """array<struct<msg_seq, stamp, body>>: one entry per header, in order.

    The text is stripped first; text before the first header is dropped and
    each body runs, unstripped, up to the next header of the same layout.
    Headers and bodies are zipped before the lambda, so each element is
    touched once and the whole text is never re-evaluated per message.
    """
    rx = header_regex(layout)

    def cut(whole: Column) -> Column:
        headers = F.regexp_extract_all(whole, rx, F.lit(0))
        return F.arrays_zip(headers.alias("h"), F.slice(F.split(whole, rx, -1), 2, _ALL).alias("b"))

    return F.transform(
        once(strip_ws(text), cut),
        lambda z, i: F.struct(
            i.cast("long").alias("msg_seq"),
            F.regexp_replace(z["h"], P.HEADER_TAIL_RE, "").alias("stamp"),
            z["b"].alias("body"),
        ),
    )


# Author splits tried in order: ':' + space, '-' + space, then a bare ':'.
AUTHOR_RULES = (
    f"(?s)^(.*?):{P.WS}(.*)$",
    f"(?s)^(.*?)-{P.WS}(.*)$",
    "(?s)^([^:]+):(.*)$",
)


def author_and_message(body: Column) -> Column:
    """struct<author, message> split from a header message body.

    The stripped body is split at the first ':' followed by white space, else
    the first '-' followed by white space, else the first ':'.  The first
    split whose name has at most 50 characters and no line break wins;
    without one the body is a system message.
    """
    def split_by(rule: str, b: Column) -> Column:
        named = once(strip_ws(F.regexp_extract(b, rule, 1)), lambda n: F.when(
            (F.length(n) <= 50) & ~n.rlike("[\r\n]"),
            F.struct(n.alias("author"), strip_ws(F.regexp_extract(b, rule, 2)).alias("message"))))
        return F.when(b.rlike(rule), named)

    return once(strip_ws(body), lambda b: F.coalesce(
        *[split_by(rule, b) for rule in AUTHOR_RULES],
        F.struct(F.lit(SYSTEM_AUTHOR).alias("author"), b.alias("message"))))


# A line break that is followed by a line opening a message.
_LINE_BREAK_BEFORE_STAMP = (
    "\\n(?=[" + P.WS_CHARS.replace("\\n", "") + "]*" + P.LINE_STAMP_RE[1:] + ")"
)


def _lines(piece: Column) -> Column:
    return F.filter(F.transform(F.split(piece, "\n", -1), lambda l: strip_ws(l)), lambda l: l != "")


def line_pieces(text: Column) -> Column:
    """array<struct<msg_seq, stamp, author, message>> from the line parser.

    Lines are split at LF, stripped, and blank ones skipped.  A line starting
    with a stamp opens a message; the following lines join it after one
    space.  ``msg_seq`` is the 0-based order of opening lines.  The text is
    cut once, before every opening line, so each message is assembled from
    its own piece.
    """
    pieces = F.split(text, _LINE_BREAK_BEFORE_STAMP, -1)

    def assemble(lines: Column) -> Column:
        opener = F.coalesce(F.try_element_at(lines, F.lit(1)), F.lit(""))
        return once(F.regexp_extract(opener, P.LINE_STAMP_RE, 0), lambda stamp: F.when(stamp != "", once(
            F.regexp_replace(strip_ws(opener.substr(F.length(stamp) + 1, F.lit(2147483647))), f"^[\\-{P.WS_CHARS}]+", ""),
            lambda rest: message_of(stamp, rest, lines))))

    def message_of(stamp: Column, rest: Column, lines: Column) -> Column:
        colon = F.instr(rest, ":")
        author = F.when(colon > 0, strip_ws(F.substring_index(rest, ":", 1))).otherwise(F.lit(SYSTEM_AUTHOR))
        first = F.when(colon > 0, strip_ws(rest.substr(colon + 1, F.lit(2147483647)))).otherwise(rest)
        message = strip_ws(F.array_join(F.concat(F.array(first), F.slice(lines, 2, _ALL)), " "))
        return F.struct(stamp.alias("stamp"), author.alias("author"), message.alias("message"))

    opened = F.filter(F.transform(pieces, lambda piece: once(_lines(piece), assemble)), lambda p: p.isNotNull())
    return F.transform(
        opened,
        lambda p, k: F.struct(
            k.cast("long").alias("msg_seq"), p["stamp"].alias("stamp"),
            p["author"].alias("author"), p["message"].alias("message"),
        ),
    )


def split_messages(decoded: DataFrame) -> DataFrame:
    """One raw (stamp, body) row per header of every header-layout export."""
    layout = layout_of("text")
    return (
        decoded.select("export_id", "chat_id", layout.alias("_layout"), "text")
        .where(F.col("_layout").isin(*HEADER_LAYOUT_NAMES))
        .select("export_id", "chat_id",
                F.explode(header_pieces(F.col("text"), F.col("_layout"))).alias("p"))
        .select("export_id", "chat_id", "p.msg_seq", "p.stamp", "p.body")
    )


def parse_timestamps(pieces: DataFrame, date_order: str = "dmy") -> DataFrame:
    """Add ``ts`` from ``stamp`` and drop the rows whose stamp is no date."""
    return pieces.withColumn("ts", stamp_to_ts("stamp", date_order)).where(F.col("ts").isNotNull())


def split_authors(pieces: DataFrame) -> DataFrame:
    """Replace ``body`` with ``author`` and ``message``."""
    split = pieces.withColumn("_split", author_and_message(F.col("body")))
    return split.withColumns({"author": F.col("_split.author"), "message": F.col("_split.message")}).drop("body", "_split")


def _fits(author: Column, message: Column, max_message: int = 10_000, max_author: int = 100) -> Column:
    return (F.length(message) < max_message) & (F.length(author) < max_author)


def drop_oversize(messages: DataFrame, max_message: int = 10_000, max_author: int = 100) -> DataFrame:
    """Keep messages under ``max_message`` and authors under ``max_author`` characters."""
    return messages.where(_fits(F.col("author"), F.col("message"), max_message, max_author))


def assemble_lines(decoded: DataFrame, date_order: str = "dmy", only_fallback: bool = True) -> DataFrame:
    """Line-by-line parse of exports that no header layout fits."""
    src = decoded
    if only_fallback:
        src = src.where(layout_of("text") == "fallback")
    return (
        src.select("export_id", "chat_id", F.explode(line_pieces(F.col("text"))).alias("p"))
        .select("export_id", "chat_id", "p.msg_seq", "p.stamp", "p.author", "p.message")
        .withColumn("ts", stamp_to_ts("stamp", date_order))
        .where(F.col("ts").isNotNull() & (F.col("message") != ""))
        .select("export_id", "chat_id", "msg_seq", "ts", "author", "message")
    )


def with_calendar(messages: DataFrame, padded: bool = True) -> DataFrame:
    """Add the calendar fields and the hour bucket of ``ts``."""
    cols = calendar_columns("ts")
    cols["period"] = hour_period(F.hour("ts"), padded)
    return messages.withColumns(cols)


def messages_of(text: Column, layout: Column, date_order: str = "dmy") -> Column:
    """array<struct<msg_seq, ts, author, message>>: the valid messages of one export's text.

    The layout picks the header parser (then timestamps, authors and the size
    filter) or the line parser; null for blank exports.
    """
    def typed(p: Column, author: Column, message: Column) -> Column:
        return F.struct(p["msg_seq"].alias("msg_seq"), stamp_to_ts(p["stamp"], date_order).alias("ts"),
                        author.alias("author"), message.alias("message"))

    header = F.filter(
        F.transform(header_pieces(text, layout), lambda p: once(
            author_and_message(p["body"]), lambda a: typed(p, a["author"], a["message"]))),
        lambda m: m["ts"].isNotNull() & _fits(m["author"], m["message"]))
    lines = F.filter(
        F.transform(line_pieces(text), lambda p: typed(p, p["author"], p["message"])),
        lambda m: m["ts"].isNotNull() & (m["message"] != ""))
    return F.when(layout.isin(*HEADER_LAYOUT_NAMES), header).when(layout == "fallback", lines)


def parse_exports(decoded: DataFrame, date_order: str = "dmy") -> DataFrame:
    """Every decoded export to typed message rows with calendar fields.

    Messages are typed and filtered before the explode: a filter after it
    would be pushed below the projections and repeat their work.
    """
    staged = decoded.select("export_id", "chat_id", "text", layout_of("text").alias("layout"))
    found = messages_of(F.col("text"), F.col("layout"), date_order)
    return with_calendar(staged.select("export_id", "chat_id", "layout", F.explode(found).alias("m")).select(
        "export_id", "chat_id", "layout", "m.*"))
