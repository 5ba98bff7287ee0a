"""JSON page and line parsing with built-in Spark expressions (no Python on the executors).

A page body is one JSON array of raw records. Two readings are provided:

* :func:`line_records` reads a line the way Spark's line-based JSON reader does in permissive
  mode: an array of objects gives its objects, an empty array nothing, a single object one row,
  and anything else (truncated text, a scalar, an array holding a null or a non-object) one
  all-null row for the whole line.
* :func:`page_elements` reads every array element on its own: objects are typed, and a null or
  non-object element gives an all-null record at its position.

Typing follows the JSON reader: keys match case-sensitively, unknown keys are ignored, a number
or boolean in a text field becomes its JSON text exactly as written, and a quoted or non-numeric
value in a double field becomes null while the rest of the record survives.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.schema import RAW_SCHEMA

#: Reader options: ``NaN`` and ``Infinity`` are no JSON numbers, neither bare nor quoted.
STRICT_NUMBERS = {"allowNonNumericNumbers": "false"}

LINE_BREAK = r"\r\n|\r|\n"


def is_one_value(text: Column) -> Column:
    """True when nothing follows the first JSON value in ``text``; null or false otherwise.

    The JSON functions stop reading after one value, so the text is tried as an array element.
    """
    return F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2


def array_size(body: Column) -> Column:
    """Number of elements (nulls included) when ``body`` is one JSON array and no more, else null."""
    return F.when(is_one_value(body), F.json_array_length(body))


def parses_as_json(text: Column) -> Column:
    """True when ``text`` is one JSON value (array, object or scalar)."""
    known = (F.json_array_length(text).isNotNull() | F.json_object_keys(text).isNotNull()
             | F.try_parse_json(text).isNotNull())
    return known & F.coalesce(is_one_value(text), F.lit(False))


def exact_numbers(text: Column, schema: T.StructType = RAW_SCHEMA) -> Column:
    """``text`` with the numbers in text fields put in quotes, so that parsing keeps them as written.

    Without quotes the JSON functions would read 1.50 as 1.5. A quote within a JSON string is
    always escaped, so a quoted field name before a colon is a key and never part of a value.
    """
    names = "|".join(f.name for f in schema.fields if isinstance(f.dataType, T.StringType))
    number = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
    return F.regexp_replace(text, rf'("(?:{names})"\s*:\s*)({number})(?=\s*[,}}])', '$1"$2"')


def typed_record(text: Column, schema: T.StructType = RAW_SCHEMA) -> Column:
    """The record that one JSON object holds."""
    return F.from_json(exact_numbers(text, schema), schema, STRICT_NUMBERS)


def typed_array(body: Column, schema: T.StructType = RAW_SCHEMA) -> Column:
    """``array<record>`` when every element is an object or null; null otherwise."""
    return F.from_json(exact_numbers(body, schema), T.ArrayType(schema), STRICT_NUMBERS)


def elements(body: Column) -> Column:
    """One ``struct<is_object, text, value>`` per array element; ``value`` is a variant.

    The text alone doesn't tell an object from a string that holds one, so the element's own type
    decides. Where an object of the array repeats a key, values can't be read and the text has to do.
    """
    texts = F.from_json(body, T.ArrayType(T.StringType()))
    values = F.coalesce(F.from_json(body, T.ArrayType(T.VariantType())), F.array().cast(T.ArrayType(T.VariantType())))

    def element(text: Column, value: Column) -> Column:
        is_object = F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.json_object_keys(text).isNotNull())
        return F.struct(is_object.alias("is_object"), text.alias("text"), value.alias("value"))

    return F.zip_with(texts, values, element)


def all_objects(body: Column, schema: T.StructType = RAW_SCHEMA) -> Column:
    """True when ``body`` is a JSON array whose elements are all objects (an empty array counts)."""
    typed = typed_array(body, schema)
    return typed.isNotNull() & ~F.exists(typed, lambda r: r.isNull()) & array_size(body).isNotNull()


def _null_record(schema: T.StructType) -> Column:
    return F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def line_records(line: Column, schema: T.StructType = RAW_SCHEMA) -> Column:
    """The records one line yields under the line-based JSON reader's permissive rules."""
    typed = typed_array(line, schema)
    bad = typed.isNull() | F.exists(typed, lambda r: r.isNull())
    return F.when(bad, F.array(_null_record(schema))).otherwise(typed)


def page_elements(body: Column, schema: T.StructType = RAW_SCHEMA) -> Column:
    """One ``struct<is_object, r>`` per array element: ``r`` typed, all-null for a null or non-object."""
    typed = typed_array(body, schema)
    null = _null_record(schema)
    per_element = F.transform(elements(exact_numbers(body, schema)), lambda e: F.struct(
        e["is_object"].alias("is_object"),
        F.when(e["is_object"], F.coalesce(F.from_json(e["text"], schema, STRICT_NUMBERS), null)).otherwise(null).alias("r")))
    filled = F.transform(typed, lambda r: F.struct(
        r.isNotNull().alias("is_object"), F.coalesce(r, _null_record(schema)).alias("r")))
    return F.coalesce(filled, per_element)


def non_blank_lines(text: Column) -> Column:
    """The lines of ``text`` that hold anything besides white space."""
    return F.filter(F.split(text, LINE_BREAK), lambda s: F.trim(s, F.lit(" \t")) != "")


def single_line(body: Column) -> Column:
    """A JSON text on one line: raw line breaks can only sit between tokens, so they become spaces."""
    return F.regexp_replace(body, "[\\r\\n]+", " ")
