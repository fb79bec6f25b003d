"""Text cleaning steps, each a Column -> Column function.

The steps are plain regular-expression replacements and splits evaluated in
the JVM, so a whole cleaning chain stays inside one narrow projection: no
shuffle, no Python worker.

The white-space class follows Python's ``str.isspace`` (which is what ``\\s``
and ``str.split()`` mean for the cleaning rules), not Java's ``\\s``: it
includes U+001C..U+001F, U+0085 and the Unicode space separators, and leaves
out the zero-width space U+200B.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space: tab to carriage return, U+001C to U+001F,
# space, U+0085, U+00A0, U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F,
# U+205F and U+3000 (as a Java regex character-class body).
WHITESPACE_CLASS = r"\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
NON_SPACE = "[^" + WHITESPACE_CLASS + "]"
SPACE = "[" + WHITESPACE_CLASS + "]"

URL_PATTERN = "http" + NON_SPACE + "+"
HASHTAG_PATTERN = "#" + NON_SPACE + "+"
MENTION_PATTERN = "@[a-zA-Z0-9_]+"
RETWEET_PATTERN = "RT" + SPACE
NON_ALPHANUMERIC_PATTERN = "[^a-zA-Z0-9]"
ALPHANUMERIC_RUN = "[a-zA-Z0-9]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lowercase(c) -> Column:
    """Full Unicode lower-casing (one character may become two)."""
    return F.lower(_col(c))


def strip_urls(c) -> Column:
    """Replace 'http' and the non-white-space run after it with one space."""
    return F.regexp_replace(_col(c), URL_PATTERN, " ")


def strip_hashtags(c) -> Column:
    """Replace '#' and the non-white-space run after it with one space."""
    return F.regexp_replace(_col(c), HASHTAG_PATTERN, " ")


def strip_mentions(c) -> Column:
    """Replace '@' and the ASCII handle after it with one space."""
    return F.regexp_replace(_col(c), MENTION_PATTERN, " ")


def strip_retweet_marker(c) -> Column:
    """Replace upper-case 'RT' and one white-space character with one space."""
    return F.regexp_replace(_col(c), RETWEET_PATTERN, " ")


def strip_non_alphanumeric(c) -> Column:
    """Replace every character other than ASCII letters and digits with a space."""
    return F.regexp_replace(_col(c), NON_ALPHANUMERIC_PATTERN, " ")


def tokenize(c) -> Column:
    """Maximal runs of non-white-space characters, in order; no empty tokens."""
    return F.regexp_extract_all(_col(c), F.lit(NON_SPACE + "+"), 0)


def strip_noise(c) -> Column:
    """Lower-case, then remove links, hashtags, mentions and retweet markers, in order.

    The patterns run one after another, not as one alternation: a URL glued
    to a mention is removed whole before the mention pattern runs.
    """
    c = lowercase(c)
    c = strip_urls(c)
    c = strip_hashtags(c)
    c = strip_mentions(c)
    return strip_retweet_marker(c)


def cleaned_tokens(c) -> Column:
    """Tokens of the cleaning chain, up to and including tokenize.

    Blanking everything but ASCII letters and digits and then splitting on
    white space gives exactly the ASCII alphanumeric runs, so the last two
    steps are fused into one extraction.
    """
    return F.regexp_extract_all(strip_noise(c), F.lit(ALPHANUMERIC_RUN), 0)


def hashtags(c) -> Column:
    """Hashtags as the cleaning chain removes them: '#' plus the run after it, lower-cased."""
    return F.regexp_extract_all(lowercase(c), F.lit(HASHTAG_PATTERN), 0)


def mentions(c) -> Column:
    """Handles as the cleaning chain removes them, lower-cased and without the '@'."""
    found = F.regexp_extract_all(strip_hashtags(strip_urls(lowercase(c))), F.lit(MENTION_PATTERN), 0)
    return F.transform(found, lambda handle: F.substring(handle, 2, 2**31 - 1))


def trim_whitespace(c) -> Column:
    """Remove leading and trailing white space (Python's str.strip)."""
    return F.regexp_replace(_col(c), "^" + SPACE + "+|" + SPACE + "+$", "")


def content_key(c) -> Column:
    """First 16 hex characters of the SHA-256 of the UTF-8 text; null for null."""
    return F.substring(F.sha2(_col(c), 256), 1, 16)


def model_tokens(c) -> Column:
    """Space-separated words of two or more characters of a cleaned text."""
    return F.filter(F.split(_col(c), " "), lambda w: F.length(w) >= 2)
