"""Choosing one product name from its language variants.

Names arrive as an array of ``{lang, text}`` (the product export) or as text that may hold
JSON (the edit feed). Both are resolved with JVM expressions: higher-order array functions
for the array form and Spark's VARIANT type for JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def pick_localized_name(names: Column) -> Column:
    """First non-empty text with lang 'main', else 'en', else of any language; null if none.

    ``names`` is ``array<struct<lang, text>>``; a null array gives null.
    """
    nonempty = F.filter(names, lambda e: F.length(e["text"]) > 0)

    def first(pred) -> Column:
        return F.get(F.filter(nonempty, pred), 0)["text"]

    return F.coalesce(
        first(lambda e: e["lang"] == "main"),
        first(lambda e: e["lang"] == "en"),
        F.get(nonempty, 0)["text"],
    )


def _variant_is_string(v: Column) -> Column:
    return F.schema_of_variant(v) == "STRING"


def parse_whole_json(text: Column) -> Column:
    """The text as VARIANT if it is one JSON value and nothing else; null otherwise.

    Spark's parser stops after the first value and accepts whatever follows. Text that also parses as an
    array's only part and as an object's member cannot have anything but white space after its value.
    """
    alone = (F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull())
    return F.when(alone, F.try_parse_json(text))


def parse_name_text(text: Column) -> Column:
    """Resolve a name given as plain text, a JSON object or a JSON array.

    * null stays null;
    * text wrapped in ``[...]`` or ``{...}`` is parsed as JSON, anything else (or JSON that
      does not parse) is returned unchanged, so ``4821``, ``7 up`` and ``{broken`` stay;
    * object: its ``text`` value when the key exists (null if null), else ``main`` if a
      string, else ``en`` if a string, else null;
    * array: the object elements as ``{lang, text}``, resolved by ``pick_localized_name``.

    Of repeated keys the last counts, as common parsers do it.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped = (text.startswith("[") & text.endswith("]")) | (text.startswith("{") & text.endswith("}"))
    parsed = F.when(wrapped, parse_whole_json(text))
    is_object = text.startswith("{")

    text_value = F.variant_get(parsed, "$.text", "variant")
    main_value = F.variant_get(parsed, "$.main", "variant")
    en_value = F.variant_get(parsed, "$.en", "variant")
    from_object = (
        F.when(text_value.isNotNull(), F.try_variant_get(parsed, "$.text", "string"))
        .when(_variant_is_string(main_value), F.try_variant_get(parsed, "$.main", "string"))
        .when(_variant_is_string(en_value), F.try_variant_get(parsed, "$.en", "string"))
    )

    elements = F.try_variant_get(parsed, "$", "array<variant>")
    as_names = F.transform(
        F.filter(elements, lambda e: F.schema_of_variant(e).startswith("OBJECT")),
        lambda e: F.struct(
            F.try_variant_get(e, "$.lang", "string").alias("lang"),
            F.try_variant_get(e, "$.text", "string").alias("text"),
        ),
    )
    from_array = pick_localized_name(as_names)

    return (
        F.when(text.isNull(), F.lit(None).cast("string"))
        .when(parsed.isNull(), text)
        .when(is_object, from_object)
        .otherwise(from_array)
    )
