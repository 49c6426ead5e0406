"""Column expressions over breadcrumb text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of letters, decimal digits, combining marks and underscores;
# every other character separates words.  A word is a token only when it consists of two
# or more ASCII letters or digits.  The look-arounds make a match cover a whole word.
WORD_CHAR = r"[\p{L}\p{Nd}\p{M}_]"
TOKEN_REGEX = rf"(?<!{WORD_CHAR})[a-z0-9]{{2,}}(?!{WORD_CHAR})"
# A whole string that could be a token.
TOKEN_SHAPE = r"^[a-z0-9]{2,}$"


def tokens(text: Column) -> Column:
    """Lower-cased tokens of ``text`` in text order, repeats kept; null for null text."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_REGEX), 0)


def tokens_or_empty(text: Column) -> Column:
    """Like :func:`tokens`, but an empty list for null text."""
    return F.coalesce(tokens(text), F.array().cast("array<string>"))


def text_key(text: Column) -> Column:
    """Sixteen bytes that stand for a text in joins and groupings, however long it is."""
    return F.unhex(F.md5(text.cast("binary")))


# What stands between the labels of a navigation path.  A slash counts only with white space on both sides: `1/2 in` is a label.
LABEL_SPACE = " \t\n\r"
LABEL_SEPARATOR = rf"[>»|]|::|(?<=[{LABEL_SPACE}])/(?=[{LABEL_SPACE}])"


def path_labels(text: Column) -> Column:
    """The labels of a navigation path from its root on, lower-cased and trimmed, empty ones left out."""
    labels = F.transform(F.split(F.lower(text), LABEL_SEPARATOR), lambda x: F.btrim(x, F.lit(LABEL_SPACE)))
    return F.filter(labels, lambda x: x != "")
