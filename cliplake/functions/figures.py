"""Parsers for display-formatted numbers in the feeds: ``61.8M``, ``2.7%``, ``Rp1.3B``, ``1m30s``.

Suffixes and percent signs only shift the decimal exponent, which avoids floating-point error: ``4.1M`` is
exactly 4,100,000. Strings are validated with a regex before casting, because Spark's casts accept forms such as
``12d`` and incur the cost of an exception for every value they reject.
"""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    try_add,
    try_multiply,
    when,
)

from cliplake.functions.numbers import (
    MONEY_TYPE,
    RATE_TYPE,
    coalesce_decimal_zero,
    coalesce_zero,
)
from cliplake.functions.text import empty_as_null

SUFFIX_EXPONENTS = {"K": 3, "M": 6, "B": 9}

# Currency symbols in order of matching precedence. The yen symbol has a half-width and a full-width form.
CURRENCY_SYMBOL_PATTERNS = {"IDR": "Rp", "JPY": "[¥￥]", "USD": r"\$"}

# An exponent of five or more digits overflows or underflows every column type, so it is treated as invalid.
_NUMBER_PATTERN = r"([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++))(?:[eE]([+-]?0*[0-9]{1,4}))?"


def parse_decimal(
    text: Column, data_type: str, *, shift: Column | int = 0, suffix: str = ""
) -> Column:
    """Parse ``text``, scale it by ``10 ** shift`` and round half up. Returns null on invalid input or overflow."""
    pattern = rf"(?U)^\s*+{_NUMBER_PATTERN}{suffix}\s*+\z"
    mantissa, exponent = (
        empty_as_null(regexp_extract(text, pattern, group)) for group in (1, 2)
    )
    shifted_exponent = (
        coalesce_zero(
            when(text.contains("e") | text.contains("E"), exponent.cast("int"))
        )
        + shift
    )
    return concat(mantissa, lit("e"), shifted_exponent).try_cast(data_type)


def _parse_abbreviated_number(text: Column, data_type: str) -> Column:
    shift = coalesce(
        *(
            when(text.contains(suffix), exponent)
            for suffix, exponent in SUFFIX_EXPONENTS.items()
        ),
        lit(0),
    )
    return parse_decimal(
        text, data_type, shift=shift, suffix=f"[{''.join(SUFFIX_EXPONENTS)}]?"
    )


def _without(text: Column | str, *symbols: str) -> Column:
    return reduce(replace, map(lit, symbols), text)


def parse_integer(text: Column | str) -> Column:
    """Parse a signed 64-bit integer, ignoring surrounding whitespace. Returns null on invalid input or overflow."""
    return empty_as_null(
        regexp_extract(text, r"(?U)^\s*+([+-]?[0-9]++)\s*+\z", 1)
    ).try_cast("bigint")


def parse_count(text: Column | str) -> Column:
    """Parse ``1,234`` or ``61.8M`` as an integer, truncating toward zero. Returns 0 on null, invalid input or overflow."""
    return coalesce_zero(
        _parse_abbreviated_number(_without(text, ","), "decimal(38,19)").try_cast(
            "bigint"
        )
    )


def parse_rate(text: Column | str) -> Column:
    """Parse a percentage, with or without ``%``, as a fraction. Returns 0 on null, invalid input or overflow."""
    return coalesce_decimal_zero(
        parse_decimal(_without(text, ",", "%"), RATE_TYPE, shift=-2)
    )


def parse_usd(text: Column | str) -> Column:
    """Parse an amount such as ``$67.1K`` to dollars and cents. Returns 0 on null, invalid input or overflow."""
    return coalesce_decimal_zero(
        _parse_abbreviated_number(_without(text, ",", "$"), MONEY_TYPE)
    )


def detect_currency(text: Column) -> Column:
    """Return the currency code for the symbol in ``text``, or ``UNKNOWN``."""
    return coalesce(
        *(
            when(text.rlike(pattern), code)
            for code, pattern in CURRENCY_SYMBOL_PATTERNS.items()
        ),
        lit("UNKNOWN"),
    )


def parse_local_money(text: Column) -> Column:
    """Parse an amount such as ``Rp1.3B`` in its local currency, without currency conversion."""
    stripped = (
        when(text.rlike(pattern), regexp_replace(text, pattern, ""))
        for pattern in CURRENCY_SYMBOL_PATTERNS.values()
    )
    return parse_usd(coalesce(*stripped, text))


def parse_duration(text: Column | str) -> Column:
    """Parse ``1m30s`` or a plain integer as seconds.

    Returns 0 on null, invalid input or overflow. Hours are not supported because the feeds do not use them.
    """

    def extract_component(unit: str) -> Column:
        return concat(
            lit("0"), regexp_extract(text, f"(?<![0-9])([0-9]++){unit}", 1)
        ).try_cast("bigint")

    seconds = try_add(
        try_multiply(extract_component("m"), lit(60)), extract_component("s")
    )
    return coalesce_zero(when(seconds == 0, parse_integer(text)).otherwise(seconds))
