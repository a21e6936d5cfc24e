"""Column expressions for line splitting, tokenization and text normalization."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    collate,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    when,
)

from tallymeans.errors import require_choice
from tallymeans.functions import ColumnOrName, as_column

SPLIT_RULES = ("space", "whitespace", "letters")

# Token delimiters for the whitespace rule, in addition to the space character.
NON_SPACE_DELIMITERS = "\t\r\n\f"


def split_dropping_trailing(text: ColumnOrName, separator: str) -> Column:
    """Split on ``separator`` (a space or comma) and drop trailing empty strings.

    Empty text returns one empty string, while text containing only separators returns an empty array.
    """
    text = as_column(text)
    trimmed = regexp_replace(text, rf"(?<!{separator}){separator}++\z", "")
    return (
        when(~text.endswith(separator), split(text, separator))
        .when(trimmed == "", array())
        .otherwise(split(trimmed, separator))
    )


def split_lines(text: ColumnOrName) -> Column:
    """Split a document on CRLF, CR and LF. A final line terminator does not add an empty line."""
    return split(regexp_replace(text, r"(?:\r\n|\r|\n)\z", ""), r"\r\n|\r|\n")


def tokenize(text: ColumnOrName, rule: str = "whitespace") -> Column:
    """Split text into an array of tokens, without normalizing them. Null text returns null.

    * ``space`` splits a single line on every space, after dropping trailing spaces. Leading and
      repeated spaces produce empty tokens, as does an empty line. Apply :func:`split_lines` to
      multiline text first.
    * ``whitespace`` returns the non-empty tokens between spaces, tabs, CR, LF and form feeds.
    * ``letters`` returns runs of Unicode letters, marks and decimal digits.
    """
    require_choice("rule", rule, SPLIT_RULES)
    if rule == "space":
        return split_dropping_trailing(text, " ")
    if rule == "letters":
        return regexp_extract_all(text, lit(r"[\p{L}\p{M}\p{Nd}]+"), 0)
    # Fast path: most lines are delimited only by spaces and can be split without a regex.
    has_other_delimiter = reduce(
        or_, map(as_column(text).contains, NON_SPACE_DELIMITERS)
    )
    regex_tokens = regexp_extract_all(text, lit(f"[^ {NON_SPACE_DELIMITERS}]+"), 0)
    return when(has_other_delimiter, regex_tokens).otherwise(
        array_remove(split(text, " "), "")
    )


def collapse_whitespace(text: ColumnOrName) -> Column:
    """Replace each run of ASCII whitespace with one space, without trimming."""
    # Single spaces need no change, and skipping them saves one replacement per word.
    return regexp_replace(text, r"\s{2,}|[\t\n\x0B\f\r]", " ")


def to_lowercase(text: ColumnOrName) -> Column:
    """Lowercase text using Unicode case rules, regardless of the executors' locale."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def is_blank(line: ColumnOrName) -> Column:
    """Check whether a line is null, empty, or only spaces and tabs."""
    return coalesce(as_column(line).rlike(r"\A[ \t]*+\z"), lit(True))
