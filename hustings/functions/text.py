"""Column expressions for tokenizing, splitting sentences and building post text."""

from string import ascii_lowercase, digits

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_remove,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    when,
)

from hustings.functions.columns import ColumnOrName, as_column

# The forum's placeholders for a removed post body, in the order they are stripped.
REMOVAL_NOTICES = ("[removed]", "[deleted]")

# Matches a span of words and spaces. Extracting spans and splitting on spaces takes a third less
# time than matching each word. Explicitly listed characters are matched with a table lookup,
# whereas a Unicode class needs a chain of checks.
_WORDS_AND_SPACES = rf"(?:[{ascii_lowercase}{digits}' ]++|[\p{{L}}\p{{N}}])++"
_SENTENCE_BREAK = r"\n|(?<=[.!?]) "


def words(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase runs of letters, numbers and apostrophes. Null yields ``[]``."""
    return array_remove(split(space_separated_words(text), " "), "")


def space_separated_words(text: ColumnOrName) -> Column:
    """Return :func:`words` as one string, possibly with leading, trailing or repeated spaces."""
    return concat_ws(" ", regexp_extract_all(lower(text), lit(_WORDS_AND_SPACES), 0))


def word_set(text: ColumnOrName) -> Column:
    """Return the distinct words of a text, sorted by code point."""
    return sort_array(array_distinct(words(text)))


def array_contains_all(array: ColumnOrName, required: ColumnOrName) -> Column:
    """Check whether ``array`` contains every element of the array ``required``."""
    return size(array_except(required, array)) == 0


def sentences(text: ColumnOrName) -> Column:
    """Split text at line feeds and after each '.', '!' or '?' followed by a space."""
    return split(text, _SENTENCE_BREAK)


def count_char(text: ColumnOrName, char: str) -> Column:
    """Count occurrences of the ASCII character ``char``."""
    return octet_length(text) - octet_length(replace(text, lit(char)))


def strip_removal_notices(body: ColumnOrName) -> Column:
    """Strip all removal notices from the body without trimming whitespace."""
    for notice in REMOVAL_NOTICES:
        body = replace(body, lit(notice))
    return body


def has_removal_notice(text: ColumnOrName) -> Column:
    return strip_removal_notices(text) != as_column(text)


def compose_text(title: ColumnOrName, body: ColumnOrName, longer_than: int) -> Column:
    """Return ``title: body`` if the body exceeds ``longer_than`` characters, else the title."""
    full_text = concat(title, lit(": "), body)
    return when(length(body) > longer_than, full_text).otherwise(as_column(title))


def live_text(title: ColumnOrName = "title", body: ColumnOrName = "selftext") -> Column:
    """Build the post text for live ingestion. A single-character body is treated as empty."""
    return compose_text(title, body, longer_than=1)


def backfill_text(
    title: ColumnOrName = "title", body: ColumnOrName = "selftext"
) -> Column:
    """Build the post text for backfills, first stripping removal notices (common in old posts)."""
    return compose_text(title, strip_removal_notices(body), longer_than=0)
