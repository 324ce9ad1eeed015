"""JSON payload codecs for the rides and green-trips topics.

Decoding reads each declared field as text with one ``from_json`` pass, then
types it with ``try_cast`` so that the rules stay JVM-side:

* names are exact and case-sensitive, extra keys are ignored;
* a missing or null field is null;
* a quoted number reads as the number, any other non-number is null;
* integer fields take integral forms only (``1``, ``1.0``, ``"2"``).

A payload that is not one JSON object in UTF-8 (truncated text, text after the
object, an array, a scalar, an empty or null value) is undecodable; callers route it to a rejects output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas

JSON_NUMBER = r"^\s*-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$"

# The exact key set a strict ride decoder accepts.
STRICT_RIDE_KEYS = sorted(schemas.RIDE_FIELDS)


def payload_text(col: str | Column = "value") -> Column:
    """The payload bytes as UTF-8 text."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def once_per_row(value: Column) -> Column:
    """``value`` as a column to select, computed once per row whatever filters on it follow.

    Spark moves a filter below the columns it reads and computes them again for
    each reference: a filter on a decoded time would parse the payload many
    times. No filter moves below a generator.
    """
    return F.explode(F.array(value))


def parse_object(text: Column, wire: T.StructType) -> Column:
    """Parse ``text`` into a struct of the text of each declared field.

    The struct is null unless the whole text is one JSON object in valid UTF-8.
    Spark's parser stops after the first value, so the text is read as the
    first of two array elements: anything after the object breaks the array.
    """
    found = F.from_json(F.concat(F.lit("["), text, F.lit(",null]")), T.ArrayType(wire),
                        {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return bound(found, lambda f: F.when((F.size(f) == 2) & f[1].isNull() & F.is_valid_utf8(text), f[0]))


def is_object(parsed: Column) -> Column:
    """True where the payload was a JSON object."""
    return parsed.isNotNull()


def as_double(text: Column) -> Column:
    """A number, or a quoted number, as a double; anything else null.

    Only JSON's own notation counts, so ``NaN``, ``Infinity`` and ``5d`` are null.
    """
    return F.when(text.rlike(JSON_NUMBER), text.try_cast(T.DoubleType()))


def as_integral(text: Column, target: T.DataType = T.IntegerType()) -> Column:
    """An integral number (``3``, ``3.0``, ``"3"``) as ``target``; else null."""
    dec = text.try_cast(T.DecimalType(38, 6))
    # The decimal is rounded, so it must also be the number that was written.
    same = dec.cast(T.DoubleType()) == text.try_cast(T.DoubleType())
    return F.when((dec == F.floor(dec)) & same, dec.try_cast(target))


def decode_rides(df: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode ride payloads into typed columns.

    Adds ``decodable`` and the five ride fields: zones as INT, distance and
    amount as DOUBLE, ``tpep_pickup_datetime`` as BIGINT epoch milliseconds.
    """
    parsed = once_per_row(parse_object(payload_text(value), schemas.RIDE_WIRE)).alias("_p")
    j = F.col("_p")
    return (
        df.select(*keep, parsed)
        .select(
            *keep,
            is_object(j).alias("decodable"),
            as_integral(j["PULocationID"]).alias("PULocationID"),
            as_integral(j["DOLocationID"]).alias("DOLocationID"),
            as_double(j["trip_distance"]).alias("trip_distance"),
            as_double(j["total_amount"]).alias("total_amount"),
            as_integral(j["tpep_pickup_datetime"], T.LongType()).alias("tpep_pickup_datetime"),
        )
    )


def decode_green(df: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode green-trip payloads into typed columns.

    Adds ``decodable``, the eight fields (times stay text) and ``event_ts``,
    the pickup time parsed strictly as ``yyyy-MM-dd HH:mm:ss``.
    """
    text = payload_text(value)
    parsed = once_per_row(parse_object(text, schemas.GREEN_WIRE)).alias("_p")
    j = F.col("_p")
    pickup = j["lpep_pickup_datetime"]
    return (
        df.select(*keep, parsed, text.alias("_text"))
        .select(
            *keep,
            is_object(j).alias("decodable"),
            pickup.alias("lpep_pickup_datetime"),
            j["lpep_dropoff_datetime"].alias("lpep_dropoff_datetime"),
            as_integral(j["PULocationID"]).alias("PULocationID"),
            as_integral(j["DOLocationID"]).alias("DOLocationID"),
            as_integral(j["passenger_count"]).alias("passenger_count"),
            as_double(j["trip_distance"]).alias("trip_distance"),
            as_double(j["tip_amount"]).alias("tip_amount"),
            as_double(j["total_amount"]).alias("total_amount"),
            once_per_row(strict_wall_clock(pickup)).alias("event_ts"),
            F.when(j["trip_distance"].isin("true", "false"), boolean_text(F.col("_text"), "trip_distance"))
            .otherwise(j["trip_distance"]).alias("_distance_text"),
        )
    )


def strict_wall_clock(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` exactly into TIMESTAMP_NTZ; other forms null."""
    shaped = text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
    parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss"))
    return F.when(shaped, parsed).cast(T.TimestampNTZType())


def boolean_text(text: Column, field: str) -> Column:
    """``true`` or ``false`` where ``field`` of an object is a JSON boolean; null where that word is quoted."""
    flag = T.StructType([T.StructField(field, T.BooleanType())])
    return F.from_json(text, flag)[field].cast("string")


def lenient_distance(text: Column) -> Column:
    """Distance as a consumer reads it leniently.

    A number or quoted number is itself, ``true`` is 1.0 and ``false`` 0.0;
    missing, null, other text and other types are 0.0.
    """
    return (
        F.when(text == "true", F.lit(1.0))
        .when(text == "false", F.lit(0.0))
        .otherwise(F.coalesce(as_double(text), F.lit(0.0)))
    )


# --- type-aware checks for the strict ride decoder -------------------------

def variant_of(text: Column) -> Column:
    """The payload as a VARIANT, or null when it is not valid JSON."""
    return F.try_parse_json(text)


def json_type(variant: Column, field: str) -> Column:
    """The JSON type of ``field`` in a variant object, as Spark names it."""
    return F.schema_of_variant(F.variant_get(variant, f"$.{field}", "variant"))


INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def is_json_integer(variant: Column, field: str) -> Column:
    """True where ``field`` is a non-null JSON integer token."""
    return json_type(variant, field).isin(INTEGER_TYPES)


def is_json_number(variant: Column, field: str) -> Column:
    """True where ``field`` is a non-null JSON number token."""
    t = json_type(variant, field)
    return t.isin(INTEGER_TYPES) | t.startswith("DECIMAL") | (t == "DOUBLE") | (t == "FLOAT")


def object_keys(text: Column) -> Column:
    """The distinct top-level keys of a JSON object; null for anything else."""
    whole = parse_object(text, T.StructType([]))
    return F.when(is_object(whole), F.array_distinct(F.json_object_keys(text)))


def strict_ride_reason(text: Column) -> Column:
    """Why a strict ride decoder rejects a payload, or null if it passes.

    ``not_json`` for anything but a JSON object, then ``missing_key`` when one
    of the five ride keys is absent, then ``extra_key``.
    """
    keys = object_keys(text)
    expected = F.array(*[F.lit(k) for k in STRICT_RIDE_KEYS])
    missing = F.size(F.array_except(expected, keys)) > 0
    return (
        F.when(keys.isNull(), F.lit("not_json"))
        .when(missing, F.lit("missing_key"))
        .when(F.size(keys) != F.lit(len(STRICT_RIDE_KEYS)), F.lit("extra_key"))
    )


def field_types(text: Column) -> Column:
    """``(field, json_type)`` of every top-level key of a JSON object; null for anything else.

    Types are ``string``, ``integer`` (no fraction or exponent), ``decimal``,
    ``boolean``, ``null``, ``array`` and ``object``. The last value of a repeated key counts.
    """
    # Spark reads any value as text and drops the quotes, so strings are marked with a ~ first.
    marked = F.regexp_replace(text, r'"([^"\\]*+(?:\\.[^"\\]*+)*+)"', '"~$1"')
    found = F.map_entries(F.from_json(marked, T.MapType(T.StringType(), T.StringType())))

    def typed(entry: Column) -> Column:
        value = entry["value"]
        kind = (F.when(value.isNull(), "null").when(value.startswith("~"), "string").when(value.startswith("["), "array")
                .when(value.startswith("{"), "object").when(value.isin("true", "false"), "boolean")
                .when(value.rlike("^-?[0-9]+$"), "integer").otherwise("decimal"))
        return F.struct(F.substr(entry["key"], F.lit(2)).alias("field"), kind.alias("json_type"))

    def last_of_each_key(entries: Column) -> Column:
        keys = F.array_distinct(F.transform(entries, lambda e: e["key"]))
        return F.transform(keys, lambda key: F.element_at(F.filter(entries, lambda e: e["key"] == key), -1))

    return F.when(is_object(parse_object(text, T.StructType([]))), F.transform(bound(found, last_of_each_key), typed))


# --- encoding -------------------------------------------------------------

def nan_to_null(c: Column) -> Column:
    """NaN and infinities become null, so JSON output never holds them."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def encode_json(*cols: Column, explicit_nulls: bool = True) -> Column:
    """One JSON object per row; null fields are written as ``null`` when asked."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": str(not explicit_nulls).lower()})
