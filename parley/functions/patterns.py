"""Regular expressions over message text, written for Java's regex engine.

Every pattern spells out its character classes instead of relying on
``\\s``, ``\\w`` or ``\\d``, whose meaning differs between regex engines
(Java's are ASCII-only unless asked otherwise).
"""

from __future__ import annotations

import re
from functools import lru_cache

from parley.schema import PLACEHOLDERS

# One white-space character: ASCII controls, the separator controls and every
# Unicode space separator, so U+00A0 and U+202F count as spaces.
WS_CHARS = r"\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}"
WS = f"[{WS_CHARS}]"

# Leading or trailing white space, for stripping.
EDGE_WS = f"^{WS}+|{WS}+$"

# Letters, numbers and underscore: a word character.  Combining marks are not
# word characters, so Devanagari words split at their vowel signs.
WORD_CHARS = r"\p{L}\p{N}_"

# Any placeholder, in any case.
PLACEHOLDER_RE = "(?iu)(?:" + "|".join(re.escape(p) for p in PLACEHOLDERS) + ")"

# A web address as removed before counting words: the scheme and the longest
# run of '!', U+0024..U+005F and a..z after it.
URL_RE = r"https?://[!$-_a-z]+"

# Characters that are neither word characters nor white space.
NON_WORD_RE = f"[^{WORD_CHARS}{WS_CHARS}]"

# An @mention or #hashtag with the word after it.
TAG_RE = f"[@#][{WORD_CHARS}]+"

# Characters a shared link may contain.
_LINK_RUN = r"[A-Za-z0-9\-._~:/?#\[\]@!$&'()*+,;=%]"
# Top-level domains that mark a bare host as a link.
LINK_TLDS = ("com", "org", "net", "edu", "gov", "io", "in", "co")
_BARE_HOST = (
    f"(?<![^{WS_CHARS}])"
    r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.(?i:" + "|".join(LINK_TLDS) + ")"
    f"(?=[/?#:]|[.,!?)'\"]*(?:{WS}|$))"
)
LINK_RE = r"(?:(?i:https?://|www\.)|" + _BARE_HOST + ")" + _LINK_RUN + "*"
# Punctuation stripped from the end of a link.
LINK_TAIL_RE = r"[.,!?)'\"]+$"

# Tokens counted as negation by the polarity scorer.
NEGATORS = ("not", "no", "never")

# ASCII punctuation stripped from the ends of polarity tokens.
ASCII_PUNCT = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
PUNCT_EDGE_RE = "^[" + re.escape(ASCII_PUNCT) + "]+|[" + re.escape(ASCII_PUNCT) + "]+$"
# The same at the edges of every space-separated token of a collapsed text.
TOKEN_PUNCT_EDGE_RE = ("(?<=^| )[" + re.escape(ASCII_PUNCT) + "]+|[" + re.escape(ASCII_PUNCT)
                       + "]+(?= |$)")


@lru_cache(maxsize=1)
def emoji_codepoints() -> tuple[tuple[int, int], ...]:
    """Ranges of code points with the Unicode Emoji property.

    ASCII characters (digits, '#', '*') and the regional indicators
    U+1F1E6..U+1F1FF are left out, so flags fall apart into nothing and
    keycaps count only their symbol.  Built from the ``regex`` package's
    Unicode tables, so it follows that package's Unicode version.
    """
    import regex

    every = "".join(chr(c) for c in range(0x80, 0x110000) if not 0xD800 <= c <= 0xDFFF)
    points = sorted({ord(ch) for ch in regex.findall(r"\p{Emoji}", every)})
    points = [p for p in points if not 0x1F1E6 <= p <= 0x1F1FF]
    ranges: list[tuple[int, int]] = []
    for p in points:
        if ranges and ranges[-1][1] == p - 1:
            ranges[-1] = (ranges[-1][0], p)
        else:
            ranges.append((p, p))
    return tuple(ranges)


@lru_cache(maxsize=1)
def emoji_class() -> str:
    """A character class matching one emoji code point."""
    parts = []
    for lo, hi in emoji_codepoints():
        parts.append(f"\\x{{{lo:X}}}" if lo == hi else f"\\x{{{lo:X}}}-\\x{{{hi:X}}}")
    return "[" + "".join(parts) + "]"


@lru_cache(maxsize=1)
def emoji_re() -> str:
    """One emoji code point.

    Java tests a character against a class of many ranges one range at a
    time, so a single-range look-ahead first rejects everything below the
    lowest emoji (all of ASCII), which is nearly every character of a chat.
    """
    lowest = emoji_codepoints()[0][0]
    return f"(?=[^\\x00-\\x{{{lowest - 1:X}}}])" + emoji_class()


# Header layouts of exported chats, tried in this order.  d, m and H have one
# or two digits, yy two and yyyy four; each header ends in space, '-', space.
_D = "[0-9]{1,2}"
_TIME = f"{WS}[0-9]{{1,2}}:[0-9]{{2}}"
_AMPM = f"{WS}[AaPpMm]{{2}}"
_TAIL = f"{WS}-{WS}"
HEADER_LAYOUTS = {
    "L0": f"[0-9]{{4}}/{_D}/{_D},{_TIME}{_TAIL}",
    "L1": f"{_D}/{_D}/[0-9]{{4}},{_TIME}{_TAIL}",
    "L2": f"{_D}/{_D}/[0-9]{{4}},{_TIME}{_AMPM}{_TAIL}",
    "L3": f"{_D}/{_D}/[0-9]{{2}},{_TIME}{_TAIL}",
    "L4": f"{_D}/{_D}/[0-9]{{2}},{_TIME}{_AMPM}{_TAIL}",
    "L5": f"{_D}-{_D}-[0-9]{{4}},{_TIME}{_TAIL}",
    "L6": f"{_D}\\.{_D}\\.[0-9]{{4}},{_TIME}{_TAIL}",
    "L7": f"{_D}/{_D}/[0-9]{{4}}{_TIME}{_TAIL}",
    "L8": f"{_D}/{_D}/[0-9]{{2}}{_TIME}{_TAIL}",
}
HEADER_TAIL_RE = f"{_TAIL}$"

# A line that opens a message in the line-by-line parser: a loose date, the
# shortest run up to H:MM, optional seconds and an optional AM/PM.
LINE_STAMP_RE = (
    f"^[0-9]{{1,2}}[/.-][0-9]{{1,2}}[/.-][0-9]{{2,4}}.*?[0-9]{{1,2}}:[0-9]{{2}}"
    f"(?::[0-9]{{2}})?(?:{WS}*[AaPp][Mm](?![{WORD_CHARS}]))?"
)

# Parts of a stamp: the date (day or month first, or year first) and the time.
STAMP_DMY_RE = "^([0-9]{1,2})[/.-]([0-9]{1,2})[/.-]([0-9]{2,4})"
STAMP_YMD_RE = "^([0-9]{4})[/.-]([0-9]{1,2})[/.-]([0-9]{1,2})"
# Between the date and the time stand a comma, white space or both.
STAMP_GAP_RE = f"^[0-9]+[/.-][0-9]+[/.-][0-9]+(?:,|{WS}){WS}*,?{WS}*[0-9]{{1,2}}:"
STAMP_TIME_RE = f"([0-9]{{1,2}}):([0-9]{{2}})(?::([0-9]{{2}}))?(?:{WS}*([AaPp][Mm]))?{WS}*$"
