"""Tag names from the JSON text stored on cards and invoice lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .json_values import whole_json

NO_TAGS = "No Tags"  # group of lines without tags; merges with a real tag of that name


def tag_names(tags) -> Column:
    """The tag names of a JSON tags value, in array order, as array<string>.

    Null, unparsable, non-array or empty JSON gives an empty array. Each element
    gives a name: an object whose ``name`` is a non-empty string gives that string,
    a string gives itself, and anything else (a nameless object, null, a number)
    gives its compact JSON text. Names are kept exactly (case, spaces, Unicode).
    """
    t = F.col(tags) if isinstance(tags, str) else tags
    # The elements as variants tell strings from objects and give typed names; their raw compact text keeps the
    # order of an object's keys. Zipping the two gives null if the value is no whole array.
    typed = F.try_variant_get(whole_json(t), "$", "array<variant>")
    texts = F.from_json(t, "array<string>")
    pairs = F.arrays_zip(texts.alias("text"), typed.alias("value"))
    return F.coalesce(F.transform(pairs, lambda p: _element_name(p["text"], p["value"])),
                      F.array().cast("array<string>"))


def _element_name(text: Column, element: Column) -> Column:
    kind = F.schema_of_variant(element)
    name = F.try_variant_get(element, "$.name", "string")
    name_kind = F.schema_of_variant(F.try_variant_get(element, "$.name", "variant"))
    return (F.when(kind == "STRING", F.try_variant_get(element, "$", "string"))
            .when(kind.startswith("OBJECT") & (name_kind == "STRING") & (name != ""), name)
            .otherwise(F.coalesce(text, F.lit("null"))))


def tags_label(tags) -> Column:
    """Tag names joined by ', ', or a dash when there are none."""
    names = F.coalesce(F.nullif(tag_names(tags), F.array().cast("array<string>")), F.array(F.lit("—")))
    return F.array_join(names, ", ")


def group_tags(tags) -> Column:
    """Tag names for grouping: the names, or ['No Tags'] for a line without tags."""
    names = tag_names(tags)
    return F.coalesce(F.nullif(names, F.array().cast("array<string>")), F.array(F.lit(NO_TAGS)))
