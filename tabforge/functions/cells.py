"""SQL expressions for missing-value handling, numeric parsing and join key normalization."""

from collections.abc import Iterable, Mapping

from pyspark.sql.types import DataType, DoubleType, FloatType, NumericType, StringType

from tabforge.functions.sql import is_in, literal, quote

# Spark's built-in cast also accepts "12D", "01014F" and "0x1p3", which would parse ids as numbers.
_NUMBER = (
    r"(?i)\A\s*+[+-]?+(?:(?:\d++\.?+\d*+|\.\d++)(?:e[+-]?+\d++)?+|inf(?:inity)?+)\s*+\z"
)
_SHORT_DIGITS = r"\A\d{1,18}+\z"
_ZERO = r"(?i)\A\s*+[+-]?+(?:0++\.?+0*+|\.0++)(?:e[+-]?+\d++)?+\s*+\z"
_UP_TO_19_SIGNIFICANT = (
    rf"\A(?={_NUMBER})\s*+[+-]?+[0.]*+[1-9](?:\.?+\d){{0,18}}+[0.]*+(?!\d)"
)
_WHOLE_DECIMAL = r"\A(-?[1-9]\d*)\.0+\z"


def is_number(text: str) -> str:
    """Check whether a string is a decimal number or infinity, ignoring surrounding whitespace."""
    # Digits, signs and spaces sort before ":", so most non-numeric strings skip the regex.
    prefilter = f"{text} < ':' OR startswith({text}, 'i') OR startswith({text}, 'I')"
    return f"(({prefilter}) AND {text} RLIKE {literal(_NUMBER)})"


def number(text: str) -> str:
    """Parse a string as a double, returning null if it is not numeric."""
    return f"CASE WHEN {is_number(text)} THEN double({text}) END"


def is_finite(value: str) -> str:
    """Check that a double is not null, NaN or infinite. Spark sorts NaN above infinity."""
    return f"coalesce(abs({value}) < double('inf'), FALSE)"


def finite(value: str, default: str = "NULL") -> str:
    """Return the double if it is finite, otherwise ``default``."""
    return f"if(abs({value}) < double('inf'), {value}, {default})"


def finite_number(text: str) -> str:
    """Parse a string as a finite double, or null. Modulo infinity avoids parsing it twice."""
    return f"nanvl(({number(text)}) % double('inf'), NULL)"


def null_if_in(text: str, tokens: Iterable[str]) -> str:
    """Replace a string with null if it exactly matches one of the tokens."""
    return f"if({is_in(text, tokens)}, NULL, {text})"


def null_if_missing(expr: str, dtype: DataType, sentinels: Iterable[str] = ()) -> str:
    """Replace NaN and sentinel strings with null, leaving all other values unchanged."""
    if isinstance(dtype, StringType):
        return null_if_in(expr, sentinels)
    if isinstance(dtype, (DoubleType, FloatType)):
        return f"nanvl({expr}, NULL)"
    return expr


def as_number(expr: str, dtype: DataType) -> str:
    """Convert a value of any type to a double. NaN and non-numeric values become null."""
    if isinstance(dtype, NumericType):
        return f"nanvl(double({expr}), NULL)"
    return number(f"string({expr})")


def integer_key(expr: str) -> str:
    """Normalize to an exact 64-bit join key: "0010021" matches "10021.0", and "10021F" is null.

    A 64-bit integer has at most 19 significant digits, and the decimal cast is exact for any such
    number of magnitude 1 or more. Ids above 2^53 keep full precision and fractions are not rounded.
    """
    text = f"string({expr})"
    decimal_text = f"string(try_cast({text} AS DECIMAL(38, 19)))"
    integer_part = f"regexp_extract({decimal_text}, {literal(_WHOLE_DECIMAL)})"
    return f"""CASE
        WHEN {text} RLIKE {literal(_SHORT_DIGITS)} THEN bigint({text})
        WHEN {text} RLIKE {literal(_UP_TO_19_SIGNIFICANT)} THEN try_cast({integer_part} AS BIGINT)
        WHEN {text} RLIKE {literal(_ZERO)} THEN 0L
    END"""


def fingerprint(columns: Mapping[str, DataType]) -> tuple[str, str]:
    """Build a row fingerprint from two 64-bit hashes, costing 16 bytes per shuffled row.

    NaN is treated as null. ``xxhash64`` skips nulls, so (a, null) and (null, a) would collide.
    Nulls are therefore encoded as NaN (floats), an invalid UTF-8 byte (strings) or a null flag.
    """

    def encode_nulls(expr: str, dtype: DataType) -> str:
        if isinstance(dtype, StringType):
            return f"coalesce({expr}, string(X'FF'))"
        if isinstance(dtype, (DoubleType, FloatType)):
            return f"coalesce({expr}, double('nan'))"
        return f"isnull({expr}), {expr}"

    hash_args = "".join(
        f", {encode_nulls(quote(name), dtype)}" for name, dtype in columns.items()
    )
    return f"xxhash64(1{hash_args})", f"xxhash64(2{hash_args})"


def uniform_draw(seed: int, *exprs: str) -> str:
    """Hash the seed and inputs to a uniform value in (0, 1), deterministic across task retries."""
    hash_expr = f"xxhash64({literal(seed)}, {', '.join(exprs)})"
    return f"((shiftrightunsigned({hash_expr}, 12) + 0.5D) / {literal(2.0**52)})"


def utc_day(timestamp: str) -> str:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = f"unix_micros({timestamp})"
    day_micros = literal(86_400_000_000)
    return f"date_from_unix_date(int(({micros} - pmod({micros}, {day_micros})) DIV {day_micros}))"
