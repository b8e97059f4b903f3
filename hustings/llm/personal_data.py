"""Pattern-based detection of personal data (PII), implemented as column expressions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    forall,
    isnotnull,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)

from hustings.llm.spans import let, find_spans


@dataclass(frozen=True)
class EntityType:
    """Detection rules for one type of PII entity."""

    name: str
    # A Java regular expression. Its leftmost non-overlapping matches are the candidates.
    pattern: str
    # Validates a candidate. Invalid candidates are dropped without retrying their substrings.
    is_valid: Callable[[Column], Column] = isnotnull
    # Normalises different spellings of the same entity to a canonical form.
    identity: Callable[[Column], Column] = lower
    # A substring present in every match, used as a prefilter. Texts without it are skipped.
    marker: str = ""


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_ip_address(value: Column) -> Column:
    def is_valid_octet(octet: Column) -> Column:
        return coalesce(octet.try_cast("int") <= 255, lit(False))

    return forall(split(value, r"\."), is_valid_octet)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    reversed_digits = regexp_extract_all(reverse(value), lit("[0-9]"), 0)
    luhn_sum = aggregate(transform(reversed_digits, luhn_term), lit(0), add)
    return length(_digits(value)).between(16, 19) & (luhn_sum % 10 == 0)


def _is_phone_number(value: Column) -> Column:
    return length(_digits(value)).between(8, 15)


# The lookbehinds and possessive quantifiers do not affect what matches. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
EMAIL = EntityType(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    marker="@",
)
IP_ADDRESS = EntityType(
    "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address
)
CARD_NUMBER = EntityType("card", r"[0-9](?:[ -]?[0-9]){15,}+", _is_card_number, _digits)
PHONE_NUMBER = EntityType(
    "phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number, _digits, marker="+"
)
ENTITY_TYPES = (EMAIL, IP_ADDRESS, CARD_NUMBER, PHONE_NUMBER)


def find_mentions(
    text: Column, entity_types: Sequence[EntityType] = ENTITY_TYPES
) -> Column:
    """Return valid ``find_spans`` matches with ``kind`` and ``entity``, ordered by type, then start.

    Each entity type is matched independently, so mentions of different types may overlap.
    """
    return let(
        text,
        lambda bound_text: concat(
            *(
                _find_mentions_of_type(bound_text, entity_type)
                for entity_type in entity_types
            )
        ),
    )


def _find_mentions_of_type(text: Column, entity_type: EntityType) -> Column:
    def add_entity_fields(span: Column) -> Column:
        entity_key = concat(
            lit(f"{entity_type.name}:"), entity_type.identity(span["value"])
        )
        return span.withField("kind", lit(entity_type.name)).withField(
            "entity", entity_key
        )

    valid_spans = F.filter(
        find_spans(text, entity_type.pattern),
        lambda span: entity_type.is_valid(span["value"]),
    )
    return when(
        text.contains(entity_type.marker), transform(valid_spans, add_entity_fields)
    ).otherwise(array())
