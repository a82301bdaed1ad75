"""PII formats for pseudonymization, with the rules to detect, validate, parse and format each type."""

import datetime
import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_prepend,
    coalesce,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    floor,
    format_string,
    left,
    length,
    lit,
    overlay,
    regexp_extract_all,
    reverse,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from skyledger.llm.text import let


class Format(NamedTuple):
    """A one-to-one mapping between the valid values of a PII type and arrays of bounded integers.

    ``fields(value)`` returns an array of (``rank``, ``size``) with ``0 <= rank < size``. For any ranks
    within those bounds, ``write(value, ranks)`` returns a valid value with the same layout as ``value``.
    """

    pattern: str
    is_valid: Callable[[Column], Column]
    fields: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]


def _field(rank: Column, size: Column | int) -> Column:
    return struct(rank.cast("int").alias("rank"), lit(size).cast("int").alias("size"))


def _extract_numbers(value: Column, pattern: str = r"\d") -> Column:
    return regexp_extract_all(value, lit(pattern), 0).cast("array<int>")


def _decimal_fields(digits: Column) -> Column:
    return transform(digits, lambda digit: _field(digit, 10))


def _replace_matches(
    value: Column, replacements: Column, pattern: str = r"\d"
) -> Column:
    """Replace each match of ``pattern`` in ``value`` with the corresponding element of ``replacements``."""
    parts = zip_with(
        split(value, pattern),
        replacements.cast("array<string>"),
        lambda part, replacement: concat_ws("", part, replacement),
    )
    return concat_ws("", parts)


def _luhn_remainder(digits: Column) -> Column:
    weighted = transform(reverse(digits), lambda digit, index: digit * (index % 2 + 1))
    return (
        aggregate(
            weighted, lit(0), lambda acc, x: acc + x - when(x > 9, 9).otherwise(0)
        )
        % 10
    )


def _format_card(value: Column, ranks: Column) -> Column:
    payload = array_prepend(ranks, _extract_numbers(value)[0])
    return _replace_matches(
        value,
        array_append(payload, (10 - _luhn_remainder(array_append(payload, 0))) % 10),
    )


# Preserves the first digit, which identifies the card network. The last digit is the Luhn check digit.
CARD = Format(
    pattern=r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
    is_valid=lambda value: value.rlike("^[2-6]")
    & (_luhn_remainder(_extract_numbers(value)) == 0),
    fields=lambda value: _decimal_fields(_extract_numbers(value, r"(?!^)\d(?!$)")),
    write=_format_card,
)


def _iban_remainder(value: Column) -> Column:
    rotated = concat(substr(value, lit(5)), left(value, lit(4)))
    numbers = transform(
        regexp_extract_all(rotated, lit(r"\w"), 0),
        lambda char: conv(char, 36, 10).cast("int"),
    )
    return aggregate(
        numbers, lit(0), lambda acc, x: (acc * when(x > 9, 100).otherwise(10) + x) % 97
    )


def _format_iban(value: Column, ranks: Column) -> Column:
    def with_check_digits(iban: Column) -> Column:
        return overlay(iban, format_string("%02d", 98 - _iban_remainder(iban)), 3)

    return let(
        _replace_matches(value, concat(array(lit(0), lit(0)), ranks)), with_check_digits
    )


# Preserves the country code and any letters in the bank code.
IBAN = Format(
    pattern=r"[A-Z]{2}\d{2}(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)",
    is_valid=lambda value: (_iban_remainder(value) == 1)
    & ~value.rlike("^..(00|01|99)"),
    fields=lambda value: _decimal_fields(_extract_numbers(substr(value, lit(5)))),
    write=_format_iban,
)


def _ssn_fields(value: Column) -> Column:
    area, group, serial = (_extract_numbers(value, r"\d+")[index] for index in range(3))
    return array(
        _field(area - 1 - (area > 666).cast("int"), 898),
        _field(group - 1, 99),
        _field(serial - 1, 9999),
    )


# US Social Security numbers: no part is zero, and areas 666 and 900 to 999 are not issued.
SSN = Format(
    pattern=r"\d{3}-\d{2}-\d{4}",
    is_valid=lambda value: ~value.rlike("^(000|666|9)|-00-|-0000"),
    fields=_ssn_fields,
    write=lambda _, ranks: format_string(
        "%03d-%02d-%04d",
        ranks[0] + 1 + (ranks[0] >= 665).cast("int"),
        ranks[1] + 1,
        ranks[2] + 1,
    ),
)

_NATIONAL_DIGIT = r"(?<!\+)\d"


def _min_phone_digit(index: Column) -> Column:
    return when(index.isin(0, 3), 2).otherwise(0)


# North American numbers, with or without +1: neither area code nor exchange starts with 0 or 1.
PHONE = Format(
    pattern=r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1 ?\d{10}",
    is_valid=lambda value: array_join(
        _extract_numbers(value, _NATIONAL_DIGIT).cast("array<string>"), ""
    ).rlike("^[2-9]..[2-9]"),
    fields=lambda value: transform(
        _extract_numbers(value, _NATIONAL_DIGIT),
        lambda digit, index: _field(
            digit - _min_phone_digit(index), 10 - _min_phone_digit(index)
        ),
    ),
    write=lambda value, ranks: _replace_matches(
        value,
        transform(ranks, lambda rank, index: rank + _min_phone_digit(index)),
        _NATIONAL_DIGIT,
    ),
)

_SUBSCRIBER_DIGIT = r"(?<!\+|\+\d|\+\d[ -]|\+\d[ -]\(|\+\d\()\d"

# Other international numbers. Preserves the first two digits, which identify the country or region.
INTERNATIONAL_PHONE = Format(
    pattern=r"\+[2-9](?:[ -]?\(?\d\)?){6,13}[ -]?\d",
    is_valid=lambda value: value.contains("(") == value.contains(")"),
    fields=lambda value: _decimal_fields(_extract_numbers(value, _SUBSCRIBER_DIGIT)),
    write=lambda value, ranks: _replace_matches(value, ranks, _SUBSCRIBER_DIGIT),
)


def _by_digit_count(
    octet: Column, one_digit: int, two_digits: int, three_digits: int
) -> Column:
    return (
        when(octet < 10, one_digit)
        .when(octet < 100, two_digits)
        .otherwise(three_digits)
    )


# Preserves the number of digits in each octet.
IPV4 = Format(
    pattern=r"\d{1,3}(?:\.\d{1,3}){3}",
    is_valid=lambda value: (array_max(_extract_numbers(value, r"\d+")) <= 255)
    & ~value.rlike(r"\b0\d"),
    fields=lambda value: transform(
        _extract_numbers(value, r"\d+"),
        lambda octet: _field(
            octet - _by_digit_count(octet, 0, 10, 100),
            _by_digit_count(octet, 10, 90, 156),
        ),
    ),
    write=lambda value, ranks: _replace_matches(
        value,
        zip_with(
            _extract_numbers(value, r"\d+"),
            ranks,
            lambda octet, rank: rank + _by_digit_count(octet, 0, 10, 100),
        ),
        r"\d+",
    ),
)

_FIRST_DAY = datetime.date(1900, 1, 1)
_LAST_DAY = datetime.date(2099, 12, 31)
_DATE_LAYOUTS = ("yyyy-MM-dd", "yyyy/MM/dd", "dd.MM.yyyy", "MM/dd/yyyy")


def _date_pattern(layout: str) -> str:
    return re.sub("[yMd]", r"\\d", re.escape(layout))


def _by_layout(value: Column, build_expr: Callable[[str], Column]) -> Column:
    return coalesce(
        *(
            when(value.rlike(_date_pattern(layout)), build_expr(layout))
            for layout in _DATE_LAYOUTS
        )
    )


def _parse_date(value: Column) -> Column:
    def to_iso_format(layout: str) -> Column:
        parts = (
            substring(value, layout.index(part) + 1, len(part))
            for part in ("yyyy", "MM", "dd")
        )
        return concat_ws("-", *parts)

    return _by_layout(value, to_iso_format).try_cast("date")


def _format_date(value: Column, ranks: Column) -> Column:
    date = date_add(lit(_FIRST_DAY), ranks[0] * _DAYS_PER_SPAN + ranks[1])
    return _by_layout(value, lambda layout: date_format(date, layout))


def _date_fields(value: Column) -> Column:
    day_offset = datediff(_parse_date(value), lit(_FIRST_DAY))
    return array(
        _field(floor(day_offset / _DAYS_PER_SPAN), _SPANS),
        _field(day_offset % _DAYS_PER_SPAN, _DAYS_PER_SPAN),
    )


# The supported date range has 73,049 days, exactly the product of these two factors.
_SPANS, _DAYS_PER_SPAN = 17, 4297

DATE = Format(
    pattern="|".join(map(_date_pattern, _DATE_LAYOUTS)),
    is_valid=lambda value: _parse_date(value).between(_FIRST_DAY, _LAST_DAY),
    fields=_date_fields,
    write=_format_date,
)

# Matches every ASCII letter and digit before the top-level domain.
_ADDRESS_CHAR = r"[A-Za-z\d](?=.*\.)"


def _alphabet_start(char: Column) -> Column:
    return when(char <= "9", ord("0")).when(char <= "Z", ord("A")).otherwise(ord("a"))


def _address_chars(value: Column) -> Column:
    return regexp_extract_all(value, lit(_ADDRESS_CHAR), 0)


# Preserves each character's class: uppercase letter, lowercase letter or digit.
EMAIL = Format(
    pattern=r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@(?:[A-Za-z\d-]{1,63}\.){1,8}[A-Za-z]{2,24}",
    is_valid=lambda value: length(value) <= 254,
    fields=lambda value: transform(
        _address_chars(value),
        lambda char: _field(
            F.ascii(char) - _alphabet_start(char), when(char <= "9", 10).otherwise(26)
        ),
    ),
    write=lambda value, ranks: _replace_matches(
        value,
        zip_with(
            _address_chars(value),
            ranks,
            lambda char, rank: F.char(_alphabet_start(char) + rank),
        ),
        _ADDRESS_CHAR,
    ),
)

# If several patterns match at the same position, the first one listed takes precedence.
FORMATS = {
    "email": EMAIL,
    "iban": IBAN,
    "card": CARD,
    "ssn": SSN,
    "phone": PHONE,
    "international_phone": INTERNATIONAL_PHONE,
    "ipv4": IPV4,
    "date": DATE,
}
