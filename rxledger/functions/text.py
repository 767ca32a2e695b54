"""Text and number primitives built from Spark's native column functions.

These reproduce a few pieces of Python string behaviour that the cleaning rules
rely on (Unicode strip, title case, strict number parsing, half-to-even
rounding, float formatting) without leaving the JVM.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point that Python's str.isspace() accepts, so that strip_ws removes
# exactly what str.strip() removes.
WHITESPACE = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())

# A plain decimal number: optional sign, digits, optional fraction. No
# separators, words, exponent or padding.
PLAIN_NUMBER_RE = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


# A private-use character marks word starts that are not preceded by a space.
_WORD_MARK = "\ue000"


def title_case(c: Column | str) -> Column:
    """Title-case: each maximal run of letters gets an upper-case first letter
    and a lower-case rest; everything else is kept (``5-fluorouracil`` gives
    ``5-Fluorouracil``, ``n/a`` gives ``N/A``).

    ``initcap`` only starts words after spaces, so a marker and a space are
    inserted wherever a letter follows a non-letter, and removed afterwards.
    Everything stays in generated code; no per-row lambdas.
    """
    marked = F.regexp_replace(_col(c), r"(\P{L})(?=\p{L})", "$1" + _WORD_MARK + " ")
    return F.replace(F.initcap(marked), F.lit(_WORD_MARK + " "), F.lit(""))


def plain_number(c: Column | str) -> Column:
    """The value as a double when its whole text is a plain decimal number, else null."""
    text = _col(c).cast("string")
    return F.when(text.rlike(PLAIN_NUMBER_RE), text.try_cast("double"))


def lenient_number(c: Column | str, dtype: str) -> Column:
    """Numeric columns pass through as double; text goes through plain_number."""
    if dtype in ("double", "float", "int", "bigint", "smallint", "tinyint") or dtype.startswith("decimal"):
        return F.nanvl(_col(c).cast("double"), F.lit(None).cast("double"))
    return plain_number(c)


def round_half_even(x: Column, digits: int) -> Column:
    """Scale, round to the nearest integer (ties to even) and scale back, the
    way NumPy rounds floats; ``round``/``bround`` work on the decimal text and
    can differ by one unit in the last place."""
    scale = float(10**digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def one_decimal(x: Column) -> Column:
    """Format with exactly one decimal, rounding the exact binary value half to
    even (``0.25`` gives ``0.2``, ``1e7`` gives ``10000000.0``)."""
    return F.call_function("format_number", x, F.lit("0.0"))


def shortest_decimal(x: Column, smallest: int = -4, largest: int = 15) -> Column:
    """Shortest round-trip text of a double that always shows a fraction
    (``200.0``, ``0.25``, ``12345678.5``), without exponent notation for numbers
    whose power of ten lies from ``smallest`` to ``largest``."""
    s = x.cast("string")
    mant = F.regexp_extract(s, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$", 0)
    sign = F.regexp_extract(s, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$", 1)
    lead = F.regexp_extract(s, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$", 2)
    frac = F.regexp_replace(F.regexp_extract(s, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$", 3), "0+$", "")
    exp = F.regexp_extract(s, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$", 4).try_cast("int")
    digits = F.concat(lead, frac)
    n_frac = F.length(frac)
    big = F.concat(
        sign,
        F.when(
            exp >= n_frac,
            F.concat(digits, F.repeat(F.lit("0"), exp - n_frac), F.lit(".0")),
        ).otherwise(
            F.concat(F.substring(digits, 1, exp + 1), F.lit("."), F.substring(digits, exp + 2, 1 << 30))
        ),
    )
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    return F.when(mant == "", s).when(exp.between(0, largest), big).when(exp.between(smallest, -1), small).otherwise(s)

