"""Top-feature attributions: ranking, JSON text and unpacking.

Attributions travel as an array of ``{feature, shap_value}`` structs while a
detection is being built and as JSON text in the audit log.  The JSON is
parsed into Spark's VARIANT type, which keeps each number's JSON type
(integer or decimal), so unpacking and printing need no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from flowtriage.functions.text import format_decimal, python_float_text

TOP_K = 5
ATTRIBUTION_TYPE = "array<struct<feature:string,shap_value:double>>"


def round_like_python(x: Column, decimals: int) -> Column:
    """Round a double to ``decimals`` places, correctly rounded from its
    binary value (ties to even), as Python's ``round`` does.  ``round`` and
    ``bround`` round the shortest decimal text instead and can differ."""
    return format_decimal(x, decimals).cast("double")


def top_attributions(shap_values: Column, feature_names: list[str], k: int = TOP_K,
                     decimals: int = 4) -> Column:
    """The ``k`` entries of largest absolute value, largest first (ties to the
    higher feature position), signed and rounded after ranking."""
    names = F.array(*[F.lit(n) for n in feature_names])
    indexed = F.transform(shap_values, lambda v, i: F.struct(
        F.abs(v).alias("a"), i.alias("i"), v.alias("v")))
    ranked = F.reverse(F.array_sort(indexed))
    top = F.slice(ranked, 1, k)
    return F.transform(top, lambda s: F.struct(
        F.element_at(names, s["i"] + 1).alias("feature"),
        round_like_python(s["v"], decimals).alias("shap_value")))


def attributions_to_json(attributions: Column) -> Column:
    """JSON text of the attribution array, as stored in the audit log."""
    return F.to_json(attributions)


def _parsed_array(text: Column) -> Column:
    """The JSON text as ``array<variant>``, or null unless it is a JSON array."""
    v = F.try_parse_json(text)
    return F.when(F.schema_of_variant(v).startswith("ARRAY"),
                  F.try_variant_get(v, "$", "array<variant>"))


def explode_attributions(audit: DataFrame, id_col: str = "id",
                         text_col: str = "top_features", keep: list[str] | None = None) -> DataFrame:
    """One row per element of each record's JSON attribution list.

    Null, unparsable or non-array text and empty lists give no rows; an
    element lacking a key gives null there.  ``keep`` columns of the record
    are carried onto its elements.
    """
    arr = _parsed_array(F.col(text_col))
    keep = keep or []
    return (audit.select(F.col(id_col).alias("id"), *keep, F.posexplode(arr).alias("position", "e"))
            .select("id", *keep, F.col("position").cast("int").alias("position"),
                    F.try_variant_get(F.col("e"), "$.feature", "string").alias("feature"),
                    F.try_variant_get(F.col("e"), "$.shap_value", "double").alias("shap_value")))


def _number_text(token: Column) -> Column:
    """Print a JSON number token as Python prints the value ``json.loads`` gives.

    ``token`` is the token as Spark's JSON reader renders it into a string
    field: integers keep their digits, other numbers become Java double text
    (``1.0E-4``, ``12.0``, ``-0.0``).  Integers print as they are, floats in
    Python's repr; a JSON null prints as ``None``.
    """
    as_double = token.try_cast("double")
    return (F.when(token.isNull(), F.lit("None"))
            .when(token.rlike(r"^-?[0-9]+$"), token)
            .when(as_double.isNotNull(), python_float_text(as_double))
            .otherwise(token))


_LINE_ITEMS = "array<struct<feature:string,shap_value:string>>"


def format_attribution_lines(text: Column) -> Column:
    """Bullet lines ``  - <feature>: SHAP value <number>`` joined by newlines.

    Null unless the text is a JSON array of objects.  Validity is checked on
    the VARIANT form; the numbers are read as raw tokens, because VARIANT
    drops the difference between ``12`` and ``12.0`` and the sign of ``-0.0``.
    """
    arr = _parsed_array(text)
    all_objects = F.forall(arr, lambda e: F.schema_of_variant(e).startswith("OBJECT"))
    items = F.from_json(text, _LINE_ITEMS)
    lines = F.transform(items, lambda e: F.concat(
        F.lit("  - "), F.coalesce(e["feature"], F.lit("None")),
        F.lit(": SHAP value "), _number_text(e["shap_value"])))
    return F.when(all_objects, F.coalesce(F.array_join(lines, "\n"), F.lit("")))


def format_attributions(audit: DataFrame) -> DataFrame:
    """Prompt bullet text per record whose attributions parse."""
    return (audit.select("id", format_attribution_lines(F.col("top_features")).alias("text"))
            .where(F.col("text").isNotNull()))
