"""Text helpers: Unicode-aware trimming and Python-style float printing."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Every character Python's str.strip() removes by default: ASCII white space,
# the information separators U+001C..U+001F, NEL, no-break space and the
# Unicode space separators.  Written for Java regex (and RE2, which shares
# the \x{...} syntax).
UNICODE_SPACE_CLASS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


# The same characters as a plain set, for ``btrim``.
UNICODE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip_unicode_space(col: Column) -> Column:
    """Remove Unicode white space at both ends; ``trim`` only removes spaces.

    ``btrim`` with a fixed character set needs no regular expression.
    """
    return F.btrim(col, F.lit(UNICODE_SPACE_CHARS))


def _shortest_scientific(x: Column) -> Column:
    """``d.dddE[-]X`` with the fewest significant digits that read back as ``x``.

    The correctly rounded 15-digit form, without trailing zeros, is the
    shortest whenever 15 digits suffice; otherwise 16 or 17 digits are
    tried.  ``format_number`` rounds the exact binary value, unlike Java's
    double-to-text, which is not always shortest before Java 19.
    """
    forms = [F.call_function("format_number", x, F.lit("0." + "#" * (p - 1) + "E0"))
             for p in (15, 16, 17)]
    out = forms[2]
    for form in reversed(forms[:2]):
        out = F.when(form.try_cast("double") == x, form).otherwise(out)
    return out


def python_float_text(col: Column) -> Column:
    """Print a double the way Python's ``repr(float)`` does.

    Takes the shortest round-tripping digits and lays them out as Python
    does: positional notation for decimal exponents from -4 to 15, otherwise
    ``1e-05``-style scientific notation.
    """
    sci = _shortest_scientific(col)
    neg = F.when(sci.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    mantissa = F.regexp_extract(sci, r"^-?([0-9.]+)E", 1)
    exp = F.regexp_extract(sci, r"E(-?[0-9]+)$", 1).cast("int")
    digits_raw = F.regexp_replace(F.regexp_replace(mantissa, r"\.", ""), "0+$", "")
    digits = F.when(digits_raw == "", F.lit("0")).otherwise(digits_raw)
    ndig = F.length(digits)
    point = exp + 1
    positional = (
        F.when(exp < 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits))
        .when(ndig <= point, F.concat(digits, F.repeat(F.lit("0"), point - ndig), F.lit(".0")))
        .otherwise(F.concat(digits.substr(F.lit(1), point),
                            F.lit("."), digits.substr(point + 1, F.lit(1 << 30))))
    )
    scientific = F.concat(
        digits.substr(F.lit(1), F.lit(1)),
        F.when(ndig > 1, F.concat(F.lit("."), digits.substr(F.lit(2), F.lit(1 << 30)))).otherwise(F.lit("")),
        F.lit("e"),
        F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
        F.lpad(F.abs(exp).cast("string"), 2, "0"),
    )
    laid_out = F.when((exp >= -4) & (exp < 16), positional).otherwise(scientific)
    return (F.when(col.isNull(), F.lit(None).cast("string"))
            .when(F.isnan(col), F.lit("nan"))
            .when(col == F.lit(float("inf")), F.lit("inf"))
            .when(col == F.lit(float("-inf")), F.lit("-inf"))
            .otherwise(F.concat(neg, laid_out)))


def format_decimal(x: Column, decimals: int) -> Column:
    """Fixed-point text with ``decimals`` places and no grouping.

    Rounds the exact binary value half-to-even, as Python's ``round`` and
    ``format(x, '.2f')`` do; ``round()`` in SQL rounds the shortest decimal
    text half-up instead and differs on values such as 0.615.
    """
    pattern = "0." + "0" * decimals if decimals > 0 else "0"
    return F.call_function("format_number", x, F.lit(pattern))
