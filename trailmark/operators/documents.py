"""Nested restaurant documents: flattening, nesting and JSON payload parsing.

Restaurant documents carry an embedded address whose ``coord`` is ``[longitude, latitude]``.
Payloads arriving as JSON text are parsed row by row with ``from_json`` against a declared shape,
or, when the shape is unknown, as one batch whose schema Spark's JSON reader infers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

ADDRESS_TYPE = StructType([
    StructField("building", StringType()),
    StructField("coord", ArrayType(DoubleType())),
    StructField("street", StringType()),
    StructField("zipcode", StringType()),
])

RESTAURANT_TYPE = StructType([
    StructField("address", ADDRESS_TYPE),
    StructField("borough", StringType()),
    StructField("cuisine", StringType()),
    StructField("name", StringType()),
])

# A JSON payload: one object, or an array of objects. Single-quoted names and strings are
# accepted (the reader's default).
_JSON_OPTIONS = {"allowSingleQuotes": "true", "mode": "PERMISSIVE"}


def flatten_restaurants(df: DataFrame) -> DataFrame:
    """Address fields as columns; ``lon`` and ``lat`` are coord elements 1 and 2 (null when the
    array is null or too short; later elements ignored)."""
    a = F.col("address")
    return df.select(
        "restaurant_id",
        a.getField("building").alias("building"),
        F.get(a.getField("coord"), 0).alias("lon"),
        F.get(a.getField("coord"), 1).alias("lat"),
        a.getField("street").alias("street"),
        a.getField("zipcode").alias("zipcode"),
        "borough", "cuisine", "name")


def nest_restaurants(flat: DataFrame) -> DataFrame:
    """Rebuild the nested shape from flat rows: ``coord`` is ``[lon, lat]`` unless both are
    null; ``address`` is null when all of its parts are."""
    coord = F.when(F.col("lon").isNull() & F.col("lat").isNull(), F.lit(None)) \
        .otherwise(F.array(F.col("lon"), F.col("lat")))
    parts_null = (F.col("building").isNull() & F.col("street").isNull()
                  & F.col("zipcode").isNull() & F.col("lon").isNull() & F.col("lat").isNull())
    address = F.when(parts_null, F.lit(None).cast(ADDRESS_TYPE)).otherwise(
        F.struct(F.col("building").alias("building"), coord.cast(ArrayType(DoubleType())).alias("coord"),
                 F.col("street").alias("street"), F.col("zipcode").alias("zipcode")))
    return flat.select("restaurant_id", address.alias("address"), "borough", "cuisine", "name")


def is_blank(value: str | Column) -> Column:
    """Null, empty or only white space."""
    c = F.col(value) if isinstance(value, str) else value
    return c.isNull() | (F.trim(c, F.lit(" \t\r\n\f\u000b")) == "")


def is_one_json_value(value: str | Column) -> Column:
    """True when the whole text is one JSON value, with nothing after it.

    The JSON parser stops after the first value. As an element of a longer array, a text with more
    after its value leaves the array broken or with too many elements.
    """
    c = F.col(value) if isinstance(value, str) else value
    end = F.xxhash64(c).cast("string")  # not to be guessed by a text that closes the array itself
    elements = F.from_json(F.concat(F.lit("["), c, F.lit(',"'), end, F.lit('"]')), "array<string>", _JSON_OPTIONS)
    return F.coalesce((F.size(elements) == 2) & (F.get(elements, F.lit(1)) == end), F.lit(False))


def is_json_document(value: str | Column) -> Column:
    """True when the text is one JSON object or one array of objects (single quotes allowed).

    The first non-blank character picks the one parse that can succeed.
    """
    c = F.col(value) if isinstance(value, str) else value
    lead = F.substring(F.ltrim(c, F.lit(" \t\r\n\f\u000b")), 1, 1)
    as_object = F.from_json(c, "map<string,string>", _JSON_OPTIONS)
    as_array = F.from_json(c, "array<map<string,string>>", _JSON_OPTIONS)
    return is_one_json_value(c) & (
        F.when(lead == "{", as_object.isNotNull())
        .when(lead == "[", as_array.isNotNull() & ~F.exists(as_array, lambda x: x.isNull()))
        .otherwise(F.lit(False)))


# A string in JSON text, and a member whose value is null. Matches follow each other without a gap, so that
# what looks like a member inside a string is never taken for one.
_STRING = r'"(?:[^"\\]|\\.)*+"'
_NULL_MEMBER = rf'\G((?:[^"]|{_STRING}(?!:null[,}}]))*+){_STRING}:null,?'
_LAST_COMMA = rf'\G((?:[^",]|{_STRING}|,(?!}}))*+),(?=}})'


def any_documents(messages: DataFrame, value: str = "value",
                  keep: tuple[str, ...] = ("topic", "msg_partition", "msg_offset")) -> DataFrame:
    """One row per document in each payload, whatever its shape: ``element`` and ``document``, a VARIANT.

    An object is element 0; an array of objects gives one document per element, by position. Anything else
    gives one document that holds the payload's text as ``_corrupt_record``; null and blank payloads give
    none. Nothing is inferred, so fields may have any type, and names may differ in case only."""
    lead = F.substring(F.ltrim(F.col(value), F.lit(" \t\r\n\f\u000b")), 1, 1)
    parsed = (F.when(lead == "{", F.array(F.from_json(value, "variant", _JSON_OPTIONS)))
              .when(lead == "[", F.from_json(value, "array<variant>", _JSON_OPTIONS)))
    sound = is_one_json_value(value) & F.col("_parsed").isNotNull() & F.forall(
        "_parsed", lambda x: F.coalesce(F.startswith(F.schema_of_variant(x), F.lit("OBJECT<")), F.lit(False)))
    corrupt = F.to_variant_object(F.struct(F.col(value).alias("_corrupt_record")))
    documents = F.when(sound, F.col("_parsed")).otherwise(F.array(corrupt))
    return (messages.where(~is_blank(value)).withColumn("_parsed", parsed)
            .select(*keep, F.posexplode(documents).alias("element", "document")))


def document_text(document: str | Column) -> Column:
    """A VARIANT document as compact JSON text: keys sorted at every level, null fields omitted."""
    text = F.to_json(document)
    return F.when(F.contains(text, F.lit(":null")),
                  F.regexp_replace(F.regexp_replace(text, _NULL_MEMBER, "$1"), _LAST_COMMA, "$1")).otherwise(text)


def corrupt_messages(messages: DataFrame, value: str = "value") -> DataFrame:
    """Messages whose payload is present and not blank, but not a JSON document."""
    return messages.where(~is_blank(value) & ~is_json_document(value))


def parse_restaurants(messages: DataFrame, value: str = "value",
                      keep: tuple[str, ...] = ("topic", "msg_partition", "msg_offset")) -> DataFrame:
    """One row per restaurant candidate in each payload, parsed against the declared shape.

    An object is element 0; an array gives one candidate per element, by position. Malformed
    payloads give none, and so do candidates with none of the restaurant fields. Other fields are
    ignored, a number where text is expected becomes its JSON text, integer coords become doubles.
    """
    docs = F.from_json(F.col(value), ArrayType(RESTAURANT_TYPE), _JSON_OPTIONS)
    exploded = (messages.where(~is_blank(value) & is_one_json_value(value))
                .select(*keep, F.posexplode(docs).alias("element", "_doc")))
    d = F.col("_doc")
    has_any = (d.getField("address").isNotNull() | d.getField("borough").isNotNull()
               | d.getField("cuisine").isNotNull() | d.getField("name").isNotNull())
    return exploded.where(d.isNotNull() & has_any).select(
        *keep, F.col("element").cast("int").alias("element"),
        d.getField("address").alias("address"), d.getField("borough").alias("borough"),
        d.getField("cuisine").alias("cuisine"), d.getField("name").alias("name"))


def document_json(df: DataFrame) -> DataFrame:
    """Each row as compact JSON text: keys in schema order (sorted, for inferred schemas), null
    fields omitted, non-ASCII text as characters."""
    return df.select(F.to_json(F.struct("*"),
                               {"ignoreNullFields": "true"}).alias("doc"))
