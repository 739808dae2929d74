"""JSON documents in text columns, taken only where the whole text is one document."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_json(text: Column) -> Column:
    """The document as a variant; null where the text is none, or has anything after it."""
    # As the only element of an array, a document with anything after it does not parse.
    alone = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    return F.when(F.try_variant_get(alone, "$[1]", "variant").isNull(), F.try_variant_get(alone, "$[0]", "variant"))


def is_json_object(text: Column) -> Column:
    """Whether the whole text is one JSON object; false for null."""
    return F.coalesce(F.schema_of_variant(whole_json(text)).startswith("OBJECT"), F.lit(False))
