"""Validation and projection of raw review lines, as Spark column expressions.

A line is valid when its value, stripped of surrounding white space, is a
JSON object whose ``reviewerID`` and ``asin`` are non-empty JSON strings and
whose ``overall`` is a finite JSON number, or a string that, trimmed, reads
as a finite decimal number. All other fields are ignored, whatever they hold.
The line is parsed once, inside an outer object whose last field is the line's
own hash: text after the line's object would end the outer one early or break
it, so the hash only comes back from a line that is JSON from end to end.

An invalid line gets the first failing reason of:
``not_json``, ``not_object``, ``bad_key``, ``bad_rating``.
A bare ``NaN`` or ``Infinity`` token as the rating is not JSON, but the line
counts as ``bad_rating`` rather than ``not_json``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Surrounding white space that is stripped before parsing (space, tab,
# line feed, carriage return, vertical tab, form feed).
_EDGE_SPACE = " \t\n\r\x0b\x0c"
_FIELDS = "reviewerID: variant, asin: variant, overall: variant, unixReviewTime: variant"
# JSON as the standard has it.
_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# A decimal number written as text: sign, digits, fraction, exponent.
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Non-finite number tokens written as the rating value.
_NONFINITE_RATING = r'("overall"\s*:\s*)[+-]?(NaN|Infinity)'
# VARIANT type names of JSON numbers.
_NUMERIC_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
_INTEGER_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT)$"

REASONS = ("not_json", "not_object", "bad_key", "bad_rating")


def _strip(c: Column) -> Column:
    return F.trim(c, F.lit(_EDGE_SPACE))


def _is_finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def _parse(text: Column) -> Column:
    """The fields of a JSON text as ``line``; null when the text is not JSON."""
    mark = F.xxhash64(text)
    whole = F.concat(F.lit('{"line":'), text, F.lit(',"mark":'), mark.cast("string"), F.lit("}"))
    parsed = F.from_json(whole, f"line struct<{_FIELDS}>, mark bigint", _JSON_OPTIONS)
    return F.when(parsed["mark"] == mark, parsed)


def _type_of(field: Column) -> Column:
    return F.schema_of_variant(field)


def with_parsed_review(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``user_key, item_key, rating, reason, review_time`` parsed from ``value``.

    ``reason`` is null for a valid line. ``review_time`` is ``unixReviewTime``
    in seconds when it is a JSON integer, else null. The work is staged in
    separate projections so the line is parsed once and each field read once.
    """
    trimmed = _strip(F.col(value))
    # A NaN/Infinity rating token makes the text invalid JSON; parse it again
    # with that token nulled so the line is classified as a bad rating.
    staged = df.withColumn("_t", trimmed).withColumn(
        "_v",
        F.coalesce(
            _parse(F.col("_t")),
            F.when(
                F.col("_t").rlike(_NONFINITE_RATING),
                _parse(F.regexp_replace("_t", _NONFINITE_RATING, "$1null")),
            ),
        ),
    )
    line = F.col("_v.line")
    staged = staged.select(
        "*",
        line["reviewerID"].alias("_u"),
        line["asin"].alias("_i"),
        line["overall"].alias("_o"),
        line["unixReviewTime"].alias("_rt"),
    )
    staged = staged.select(
        "*",
        _type_of(F.col("_u")).alias("_ut"),
        _type_of(F.col("_i")).alias("_it"),
        _type_of(F.col("_o")).alias("_ot"),
        _type_of(F.col("_rt")).alias("_rtt"),
        F.try_variant_get("_u", "$", "string").alias("_us"),
        F.try_variant_get("_i", "$", "string").alias("_is"),
        F.try_variant_get("_o", "$", "double").alias("_on"),
        _strip(F.try_variant_get("_o", "$", "string")).alias("_os"),
    )
    user_key = F.when((F.col("_ut") == "STRING") & (F.length("_us") > 0), F.col("_us"))
    item_key = F.when((F.col("_it") == "STRING") & (F.length("_is") > 0), F.col("_is"))
    from_text = F.when(F.col("_os").rlike(_DECIMAL_TEXT), F.col("_os").try_cast("double"))
    rating = F.when(F.col("_ot").rlike(_NUMERIC_TYPE), F.col("_on")).when(
        F.col("_ot") == "STRING", from_text)
    staged = staged.select(
        "*",
        user_key.alias("_uk"), item_key.alias("_ik"), rating.alias("_r"),
        F.when(F.col("_rtt").rlike(_INTEGER_TYPE),
               F.try_variant_get("_rt", "$", "bigint")).alias("review_time"),
    )
    rating_ok = _is_finite(F.col("_r"))
    reason = (
        F.when(F.col("_v").isNull(), F.lit("not_json"))
        .when(~F.col("_t").startswith("{"), F.lit("not_object"))
        .when(F.col("_uk").isNull() | F.col("_ik").isNull(), F.lit("bad_key"))
        .when(~rating_ok, F.lit("bad_rating"))
    )
    temps = {"_t", "_v", "_u", "_i", "_o", "_rt", "_ut", "_it", "_ot", "_rtt", "_us", "_is",
             "_on", "_os", "_uk", "_ik", "_r", "review_time"}
    keep = [c for c in staged.columns if c not in temps]
    # The parse ends in a one-row generator: filters on its outputs (valid or
    # invalid lines) stay above it instead of being pushed down and inlined
    # into every stage, so each line is parsed exactly once.
    parsed = F.struct(
        F.col("_uk").alias("user_key"), F.col("_ik").alias("item_key"),
        F.when(rating_ok, F.col("_r")).alias("rating"), reason.alias("reason"),
        F.col("review_time").alias("review_time"),
    )
    return staged.select(*keep, F.inline(F.array(parsed)))
