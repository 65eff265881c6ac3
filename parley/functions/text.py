"""Per-message text expressions: cleaning, tokens, media, links and emoji.

All of them are plain Catalyst expressions (regex and array functions), so
they run inside the JVM next to the scan and need no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.functions import patterns as P
from parley.schema import MEDIA_PLACEHOLDERS, SYSTEM_AUTHORS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once a row, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (Unicode spaces included)."""
    return F.regexp_replace(_col(c), P.EDGE_WS, "")


def collapse_ws(c) -> Column:
    """Collapse every white-space run to one space and strip the ends.

    After the collapse the only white space left is single spaces, so the
    ends are stripped with the plain (code-generated) ``trim``.
    """
    return F.trim(F.regexp_replace(_col(c), f"{P.WS}+", " "))


def _without_placeholders(t: Column, lowered: Column) -> Column:
    """Delete placeholders; the regex runs only where a placeholder can occur."""
    maybe = (F.instr(lowered, "omitted") > 0) | (F.instr(lowered, "deleted") > 0)
    return F.when(maybe, F.regexp_replace(t, P.PLACEHOLDER_RE, "")).otherwise(t)


def _without_urls(t: Column) -> Column:
    """Delete ``http(s)://`` links; the regex runs only where '://' occurs."""
    return F.when(F.instr(t, "://") > 0, F.regexp_replace(t, P.URL_RE, "")).otherwise(t)


def clean_text(message="message") -> Column:
    """Normalised text for word statistics.

    Lower-cases, deletes placeholders and ``http(s)://`` links, turns every
    character that is neither a word character nor white space into a space,
    then collapses white space.  A null message becomes the empty string.
    """
    t = F.lower(F.coalesce(_col(message), F.lit("")))
    t = _without_placeholders(t, t)
    t = _without_urls(t)
    t = F.regexp_replace(t, P.NON_WORD_RE, " ")
    return collapse_ws(t)


def cleaned(messages: DataFrame | None = None) -> Column:
    """The normalised text of each message: ``clean_text`` if it was stored with ``messages``."""
    return F.col("clean_text") if messages is not None and "clean_text" in messages.columns else clean_text("message")


def word_tokens(clean="clean_text") -> Column:
    """The words of a cleaned text, split at single spaces; none for ''."""
    c = _col(clean)
    return F.when(c == "", F.array().cast("array<string>")).otherwise(F.split(c, " "))


def media_kinds(message="message", exact: bool = False) -> Column:
    """How many of the five media placeholders occur, ignoring case.

    With ``exact`` the whole message, stripped, must be the placeholder.
    """
    low = F.lower(F.coalesce(_col(message), F.lit("")))
    if exact:
        low = strip_ws(low)
    total = None
    for p in MEDIA_PLACEHOLDERS:
        hit = ((low == p) if exact else (F.instr(low, p) > 0)).cast("int")
        total = hit if total is None else total + hit
    return total


def has_placeholder(message="message") -> Column:
    """True when the message contains any media or deletion placeholder."""
    m = F.coalesce(_col(message), F.lit(""))
    low = F.lower(m)
    maybe = (F.instr(low, "omitted") > 0) | (F.instr(low, "deleted") > 0)
    return maybe & m.rlike(P.PLACEHOLDER_RE)


def links(message="message") -> Column:
    """Every shared link in the message, in order, trailing punctuation cut."""
    found = F.regexp_extract_all(F.coalesce(_col(message), F.lit("")), F.lit(P.LINK_RE), 0)
    return F.filter(
        F.transform(found, lambda s: F.regexp_replace(s, P.LINK_TAIL_RE, "")),
        lambda s: s != "",
    )


def emojis(message="message") -> Column:
    """Every emoji code point of the message, in order."""
    return F.regexp_extract_all(F.coalesce(_col(message), F.lit("")), F.lit(P.emoji_re()), 0)


def sentiment_text(message="message") -> Column:
    """Text prepared for sentiment scoring.

    Deletes placeholders, lower-case ``http(s)://`` links and @mentions or
    #hashtags, then collapses white space.  Case, punctuation and emoji stay.
    """
    t = F.coalesce(_col(message), F.lit(""))
    t = _without_placeholders(t, F.lower(t))
    t = _without_urls(t)
    t = F.when((F.instr(t, "@") > 0) | (F.instr(t, "#") > 0), F.regexp_replace(t, P.TAG_RE, "")) \
        .otherwise(t)
    return collapse_ws(t)


def is_system(author="author") -> Column:
    """True for the chat application's own pseudo-authors (null stays null)."""
    return _col(author).isin(*SYSTEM_AUTHORS)


def not_system(author="author") -> Column:
    """Keeps null authors and every real participant."""
    a = _col(author)
    return a.isNull() | ~a.isin(*SYSTEM_AUTHORS)
