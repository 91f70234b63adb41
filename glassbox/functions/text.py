"""Text expressions: white-space tokens, lengths, truncation, labels.

White space means the Unicode White_Space property, so tabs, newlines,
no-break and ideographic spaces all separate words. The class is spelled
out because Java's ``\\s`` only covers ASCII.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Unicode White_Space code points: U+0009-000D, U+0020, U+0085, U+00A0,
# U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITE_SPACE = (
    "\\t\\n\\x{0B}\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)
TOKEN = f"[^{WHITE_SPACE}]+"

# The same code points as characters, for the regex-free token counting below.
WHITE_SPACE_CHARS = ("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
                     + "\u2028\u2029\u202f\u205f\u3000")
WORD_CHARS = "\\p{L}\\p{N}_"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def char_count(text) -> Column:
    """Number of Unicode code points; NULL stays NULL."""
    return F.length(_col(text))


def tokens(text) -> Column:
    """Maximal runs of non-white-space characters, in order.

    Every white-space character is translated to a plain space and the text
    is split on that one character, which avoids a Unicode regex scan;
    empty pieces between consecutive spaces are dropped.
    """
    spaced = F.translate(_col(text), WHITE_SPACE_CHARS, " " * len(WHITE_SPACE_CHARS))
    return F.filter(F.split(spaced, " "), lambda t: t != F.lit(""))


def words(text) -> Column:
    """The distinct runs of letters, digits and underscores; anything else separates them."""
    return F.array_distinct(F.regexp_extract_all(_col(text), F.lit(f"[{WORD_CHARS}]+"), F.lit(0)))


def word_count(text) -> Column:
    """Number of white-space separated tokens; blank gives 0, NULL gives NULL."""
    t = _col(text)
    return F.when(t.isNotNull(), F.size(tokens(t)))


def has_content(text) -> Column:
    """True when the text holds a character other than white space.

    White space is mapped to plain spaces and trimmed: string functions in
    generated code rather than a Unicode regex over the whole text.
    """
    spaced = F.translate(_col(text), WHITE_SPACE_CHARS, " " * len(WHITE_SPACE_CHARS))
    return F.coalesce(F.length(F.trim(spaced)) > 0, F.lit(False))


def strip_ws(text) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(text), F.lit(f"^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$"), F.lit(""))


def truncate(text, n: int = 512) -> Column:
    """The first ``n`` code points; shorter texts are returned whole."""
    return F.substring(_col(text), 1, n)


def normalise_label(label) -> Column:
    """Predicted-label text trimmed of white space and upper-cased."""
    return F.upper(strip_ws(label))


def token_matches(text, words) -> Column:
    """The tokens of ``text`` that are in ``words``, in order (repeats kept).

    Every white-space character becomes two plain spaces and the text is
    padded with a space at each end, so each token stands between spaces and
    no two tokens share one. One scan with an ASCII-only pattern then finds
    " word " for every listed word: generated code, no Unicode character
    classes and no token array of the whole text.
    """
    words = [w for w in dict.fromkeys(words) if w and not any(c in WHITE_SPACE_CHARS for c in w)]
    t = _col(text)
    if not words:
        return F.when(t.isNotNull(), F.array().cast("array<string>"))
    spaced = F.translate(t, WHITE_SPACE_CHARS, " " * len(WHITE_SPACE_CHARS))
    padded = F.concat(F.lit(" "), F.replace(spaced, F.lit(" "), F.lit("  ")), F.lit(" "))
    alternatives = "|".join("".join(c if c.isalnum() else "\\" + c for c in w) for w in words)
    return F.regexp_extract_all(padded, F.lit(f" ({alternatives}) "), 1)
