"""JSON access on VARIANT columns.

Documents are parsed once into VARIANT and all fields are read from it, so the
text is never scanned twice. A JSON ``null`` read as a variant is not SQL NULL;
the helpers below make the distinction explicit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Every text up to this many bytes fits into a VARIANT.
ALWAYS_FITS = 16 << 20


def parse_document(text: Column | str, name: Column | str | None = None) -> Column:
    """Parse JSON text into a VARIANT; unparseable text gives NULL.

    A VARIANT has a size limit. A larger document that cannot be parsed stops the job with an
    error that gives ``name``, so that its rows never go missing unnoticed.
    """
    text = _col(text)
    label = F.lit("(unnamed)") if name is None else F.coalesce(_col(name), F.lit("(unnamed)"))
    stop = F.raise_error(F.concat(F.lit("document cannot be parsed or is too large: "), label))
    parsed = F.try_parse_json(text)
    return F.when(F.octet_length(text) > ALWAYS_FITS, F.coalesce(parsed, stop.cast("string").try_cast("variant"))).otherwise(parsed)


def timeline_items(doc: Column | str) -> Column:
    """The ``timelineItems`` array of a document as ``array<variant>``, or NULL
    when the document is not an object holding such an array."""
    return F.try_variant_get(_col(doc), "$.timelineItems", "array<variant>")


def field(v: Column | str, path: str) -> Column:
    """A nested value as VARIANT: SQL NULL when absent, a variant null for JSON null."""
    return F.variant_get(_col(v), path, "variant")


def field_text(v: Column | str, path: str) -> Column:
    """A nested value as text, NULL when absent or JSON null.

    Strings come back without quotes; other values as their JSON text.
    """
    value = field(v, path)
    return F.when(F.is_variant_null(value), F.lit(None).cast("string")).otherwise(
        F.when(is_string(value), F.variant_get(value, "$", "string")).otherwise(F.to_json(value))
    )


def is_string(value: Column) -> Column:
    """True when the variant holds a JSON string."""
    return F.coalesce(F.schema_of_variant(value) == "STRING", F.lit(False))


def string_field(v: Column | str, path: str) -> Column:
    """A nested value only when it is a JSON string, else NULL."""
    value = field(v, path)
    return F.when(is_string(value), F.variant_get(value, "$", "string"))


def is_object(v: Column | str) -> Column:
    """True when the variant is a JSON object (false for NULL and JSON null)."""
    # Casting to an empty struct checks the type without walking the object.
    return F.coalesce(F.try_variant_get(_col(v), "$", "struct<>").isNotNull(), F.lit(False))


def object_map(v: Column | str) -> Column:
    """A JSON object as ``map<string,variant>``; NULL for anything else."""
    return F.try_variant_get(_col(v), "$", "map<string,variant>")


def json_text(v: Column | str) -> Column:
    """Canonical JSON text of a variant: keys sorted, no spaces."""
    return F.to_json(_col(v))
