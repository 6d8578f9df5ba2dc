"""Display labels computed on the executors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_KB = 1024.0


def size_label(size: Column) -> Column:
    """Human-readable size: '0 Bytes', '512.0 Bytes', '2.5 MB', at most GB.

    Bytes are divided by 1024 while the value is at least 1024 (up to GB), then shown with one
    decimal, ties to even.  Division by powers of two is exact in binary, so the rounding works
    on the exact quotient.
    """
    b = size.cast("double")
    value = (
        F.when(b < _KB, b)
        .when(b < _KB ** 2, b / _KB)
        .when(b < _KB ** 3, b / _KB ** 2)
        .otherwise(b / _KB ** 3)
    )
    unit = (
        F.when(b < _KB, F.lit("Bytes"))
        .when(b < _KB ** 2, F.lit("KB"))
        .when(b < _KB ** 3, F.lit("MB"))
        .otherwise(F.lit("GB"))
    )
    text = F.concat(F.format_string("%.1f", F.bround(value, 1)), F.lit(" "), unit)
    return F.when(size.isNull(), F.lit(None).cast("string")).when(b == 0, F.lit("0 Bytes")).otherwise(text)


def float_text(x: Column) -> Column:
    """A double as its shortest round-trip decimal, laid out like Python's ``repr``.

    Positional with at least one fractional digit from 1e-4 up to 1e16 ('12.0', '7.5',
    '0.0005', '12345678.0'), scientific outside that range ('1e-05', '1.5e+16').  Spark's
    double-to-string already gives the shortest digits; only its exponent layout (used below
    1e-3 and from 1e7) is rearranged here.  (The JVM of Java 17 prints a few extreme values,
    such as the smallest denormal, with more digits than the shortest form.)
    """
    text, size = x.cast("double").cast("string"), F.abs(x.cast("double"))
    # A decimal of this scale holds every digit of a double in the positional range.
    positional = F.regexp_replace(text.try_cast("decimal(38,21)").cast("string"), r"(\.\d+?)0+$", "$1")
    digits = F.regexp_replace(F.substring_index(text, "E", 1), r"\.0$", "")
    scientific = F.format_string("%se%+03d", digits, F.substring_index(text, "E", -1).try_cast("int"))
    return (
        F.when(~text.contains("E"), text)
        .when((size >= 1e-4) & (size < 1e16), positional)
        .otherwise(scientific)
    )
