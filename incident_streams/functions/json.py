"""JSON payloads as column expressions over Spark's VARIANT type.

Payloads are parsed once into a VARIANT; field checks and extraction read the
parsed value, so everything stays inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

INT32_MIN, INT32_MAX = -(2 ** 31), 2 ** 31 - 1


def allow_repeated_fields(spark: SparkSession) -> None:
    """Let objects name a field twice, the last value counting, as JSON readers do."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse(text: Column) -> Column:
    """The text's JSON value as a VARIANT, or null when it isn't exactly one value.

    Spark's parser stops after the first complete value.  Text that follows it
    shows when the same text is read as a list's only item and as a field: no
    text but one value passes both.
    """
    items = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    field = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when((F.size(items) == 1) & field.isNotNull(), F.get(items, F.lit(0)))


def kind(v: Column) -> Column:
    """The VARIANT's type name: OBJECT<...>, ARRAY<...>, BIGINT, DECIMAL(p,s), STRING, VOID, ..."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(kind(v).startswith("OBJECT"), F.lit(False))


def fields(v: Column) -> Column:
    """An object's fields as ``map<string, variant>`` (null for other kinds)."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def unknown_fields(obj_fields: Column, allowed: Sequence[str]) -> Column:
    """True when the field map names a field outside ``allowed``."""
    extra = F.array_except(F.map_keys(obj_fields), F.array(*[F.lit(a) for a in allowed]))
    return F.coalesce(F.size(extra) > 0, F.lit(False))


def is_int32(v: Column) -> Column:
    """A JSON integer (no fraction or exponent) within the 32-bit range."""
    as_long = F.try_variant_get(v, "$", "bigint")
    return F.coalesce((kind(v) == "BIGINT") & as_long.between(INT32_MIN, INT32_MAX), F.lit(False))


def integral_long(v: Column) -> Column:
    """A field read as bigint when it holds an integral JSON number in the
    64-bit range (``123.0`` gives 123) or a string of a base-10 integer."""
    k = kind(v)
    scale = F.regexp_extract(k, r"^DECIMAL\(\d+,(\d+)\)$", 1)
    as_text = F.try_variant_get(v, "$", "string")
    as_double = F.try_variant_get(v, "$", "double")
    return (F.when(k == "BIGINT", F.try_variant_get(v, "$", "bigint"))
            .when((scale == "0"), F.try_variant_get(v, "$", "bigint"))
            .when(k.startswith("DECIMAL") & F.regexp_like(as_text, F.lit(r"^-?[0-9]+(\.0*)?$")),
                  F.try_variant_get(v, "$", "bigint"))
            .when((k == "DOUBLE") & (as_double == F.floor(as_double))
                  & (as_double >= F.lit(-(2.0 ** 63))) & (as_double < F.lit(2.0 ** 63)), as_double.cast("bigint"))
            .when((k == "STRING") & F.regexp_like(as_text, F.lit(r"^[+-]?[0-9]+$")),
                  F.regexp_replace(as_text, r"^\+", "").try_cast("bigint")))


def fence(df: DataFrame) -> DataFrame:
    """Emit ``df``'s rows through a one-row generator.

    The optimizer pushes a filter below a projection by inlining the
    projected expressions, so a filter on a payload verdict would parse the
    payload again.  A filter on a generator's output stays above it, so the
    parsed columns are computed once per row.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
