"""Arithmetic and formatting for doubles that may be null, NaN or infinite.

Spark treats NaN as equal to itself and greater than every number, and in ANSI mode it fails on
division by zero. Financial checks need different semantics: NaN is a missing value, and a nonzero
value divided by zero is an infinite ratio that must be preserved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelwatch.functions.sql import quoted

INFINITY = "double('inf')"

# Big-integer limb count and digits per limb, sized to fit the 309 digits of the largest double.
_LIMBS = _LIMB_DIGITS = 18


def null_if_nan(value: str) -> str:
    """Replace NaN with null."""
    return f"nanvl({value}, NULL)"


def is_finite(value: str) -> str:
    """Check whether a value is finite: false for NaN and infinities, null for null."""
    return f"(abs({value}) < {INFINITY})"


def finite_or_null(value: str) -> str:
    """Return the value if it is finite, otherwise null."""
    return f"if({is_finite(value)}, {value}, NULL)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide two values, returning signed infinity for nonzero / 0 and null if the result is undefined."""
    div_by_zero_expr = f"if(({denominator}) = 0, ({numerator}) * {INFINITY}, NULL)"
    return null_if_nan(
        f"coalesce(try_divide({numerator}, {denominator}), {div_by_zero_expr})"
    )


def relative_error(value: str, expected: str) -> str:
    """Compute the relative error, ``abs(value - expected) / abs(expected)``."""
    return safe_divide(f"abs(({value}) - ({expected}))", f"abs({expected})")


def format_fixed_point(value: str, decimals: int) -> str:
    """Format a value with a fixed number of decimal places and no thousands separators.

    Rounds the exact binary value half to even; infinity is formatted as ``inf``.
    ``format_number`` is limited to 17 significant digits, so large values are built from exact parts.
    """
    decimal_suffix = "." + "0" * decimals if decimals else ""
    even_part = f"CAST(bigint({value}) DIV 2 * 2 AS decimal(19, 0))"
    remainder = f"CAST(format_number(({value}) % 2, '0{decimal_suffix}') AS decimal({decimals + 1}, {decimals}))"
    return f"""CASE WHEN abs({value}) < 1e12 OR NOT {is_finite(value)}
                    THEN replace(format_number({value}, '0{decimal_suffix}'), '∞', 'inf')
                    WHEN abs({value}) < {2**62} THEN string({even_part} + {remainder})
                    ELSE concat(if(({value}) < 0, '-', ''), {_format_large_double(f"abs({value})")}, '{decimal_suffix}') END"""


def _format_large_double(magnitude: str) -> str:
    """Compute the exact digits of a double >= 2**62 by repeatedly doubling an integer that fits in one limb.

    A doubled limb is even, so a carry from the adjacent limb never propagates further.
    """
    base = 10**_LIMB_DIGITS
    exponent = f"int(log2({magnitude})) - 56"
    initial = f"array_append(array_repeat(0L, {_LIMBS - 1}), bigint({magnitude} / pow(2, {exponent})))"
    doubled = f"transform(limbs, (limb, i) -> limb * 2 % {base} + coalesce(get(limbs, i + 1), 0) * 2 DIV {base})"
    digits = f"array_join(transform(limbs, limb -> lpad(string(limb), {_LIMB_DIGITS}, '0')), '')"
    return f"ltrim('0', aggregate(sequence(1, {exponent}), {initial}, (limbs, n) -> {doubled}, limbs -> {digits}))"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return df.selectExpr(
        *(
            (
                f"{null_if_nan(quoted(name))} AS {quoted(name)}"
                if dtype in ("double", "float")
                else quoted(name)
            )
            for name, dtype in df.dtypes
        )
    )
