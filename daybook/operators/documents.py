"""Daily documents: occurrences, typed projections, validation and normalisation.

An *occurrence* is one element of one document's ``timelineItems`` array,
identified by ``(account, date, pos)``. Documents are parsed once into VARIANT;
every typed column is read from that parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.functions.json import (
    field,
    field_text,
    is_object,
    is_string,
    object_map,
    parse_document,
    timeline_items,
)
from daybook.functions.time import format_instant, instant, is_rfc3339
from daybook.functions.uuid import is_uuid, normalize_uuid

OCCURRENCE_KEY = ["account", "date", "pos"]


def parsed_raw_files(raw_files: DataFrame) -> DataFrame:
    """raw_files with the stored JSON text parsed into ``doc`` (VARIANT)."""
    return raw_files.select("account", "date", parse_document("json", F.concat_ws("/", "account", "date")).alias("doc"))


def occurrences(docs: DataFrame, doc: str = "doc", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per timelineItems element: ``account, date, pos, item`` (VARIANT).

    An empty array gives no rows; repeats are kept. ``keep`` names further
    document columns to carry along.
    """
    return docs.select("account", "date", *keep, F.posexplode(timeline_items(doc)).alias("pos", "item"))


def raw_occurrences(raw_files: DataFrame) -> DataFrame:
    """Occurrences of every stored document."""
    return occurrences(parsed_raw_files(raw_files))


def explode_items(raw_files: DataFrame) -> DataFrame:
    """``account, date, pos, item``, with the element as JSON text."""
    return raw_occurrences(raw_files).select(*OCCURRENCE_KEY, F.to_json("item").alias("item"))


def with_item_fields(occ: DataFrame, item: str = "item") -> DataFrame:
    """Add the typed fields of each occurrence.

    ``item_id`` is the itemId text and ``item_key`` its lower-case form;
    ``place`` is the embedded place when it is an object, else NULL, and the
    ``place_*`` columns are read from it. Instants are NULL when not RFC 3339.
    """
    place = field(item, "$.place")
    has_place = is_object(place)
    item_id = F.try_variant_get(item, "$.itemId", "string")
    place_id = F.when(has_place, F.try_variant_get(place, "$.placeId", "string"))
    return occ.select(
        "*",
        item_id.alias("item_id"),
        F.lower(item_id).alias("item_key"),
        instant(F.try_variant_get(item, "$.endDate", "string")).alias("end_date"),
        instant(F.try_variant_get(item, "$.lastSaved", "string")).alias("last_saved"),
        field_text(item, "$.startDate").alias("start_date"),
        F.when(has_place, place).alias("place"),
        place_id.alias("place_id"),
        F.lower(place_id).alias("place_key"),
        F.when(has_place, instant(F.try_variant_get(place, "$.lastSaved", "string"))).alias("place_last_saved"),
        F.when(has_place, field_text(place, "$.name")).alias("place_name"),
    )


def typed_occurrences(raw_files: DataFrame) -> DataFrame:
    """Stored occurrences with their typed fields."""
    return with_item_fields(raw_occurrences(raw_files))


def project_items(raw_files: DataFrame) -> DataFrame:
    """Typed columns of every occurrence. ``place_id`` comes only from ``place.placeId``."""
    return typed_occurrences(raw_files).select(
        *OCCURRENCE_KEY, "item_id", "place_id", "end_date", "last_saved", "start_date"
    )


def extract_places(raw_files: DataFrame) -> DataFrame:
    """The embedded place of every occurrence that has one (absent and JSON null give none)."""
    return (
        typed_occurrences(raw_files)
        .filter(F.col("place").isNotNull())
        .select(
            *OCCURRENCE_KEY,
            "place_id",
            F.col("place_last_saved").alias("last_saved"),
            F.col("place_name").alias("name"),
            F.to_json("place").alias("place"),
        )
    )


def without_samples(item: Column | str) -> Column:
    """The item object without its top-level ``samples`` key; other values unchanged."""
    item = F.col(item) if isinstance(item, str) else item
    stripped = F.to_variant_object(F.map_filter(object_map(item), lambda k, v: k != F.lit("samples")))
    return F.when(is_object(item), stripped).otherwise(item)


def strip_samples(raw_files: DataFrame) -> DataFrame:
    """``account, date, pos, entry``: each occurrence without its top-level samples."""
    return raw_occurrences(raw_files).select(*OCCURRENCE_KEY, F.to_json(without_samples("item")).alias("entry"))


def entry_fingerprint(item: Column | str) -> Column:
    """MD5 of the canonical JSON text (sorted keys, no spaces) of the item without samples."""
    return F.md5(F.to_json(without_samples(item)))


def item_fingerprints(raw_files: DataFrame) -> DataFrame:
    """``account, date, pos, item_id, fp`` for every occurrence of an id seen more than once."""
    occ = raw_occurrences(raw_files).select(
        *OCCURRENCE_KEY, F.try_variant_get("item", "$.itemId", "string").alias("item_id"), "item"
    )
    repeated = occ.groupBy("item_id").count().filter("count > 1").select("item_id")
    return occ.join(repeated, "item_id", "left_semi").select(*OCCURRENCE_KEY, "item_id", entry_fingerprint("item").alias("fp"))


# -- validation --------------------------------------------------------------

ELEMENT_FIELDS = ["item", "item_id", "end_date", "last_saved", "place", "place_id", "place_last_saved"]


def _offending_text(value: Column) -> Column:
    return F.when(is_string(value), F.variant_get(value, "$", "string")).otherwise(F.to_json(value))


def _check(value: Column, valid) -> Column:
    """'missing' when absent, the offending text when not a valid string, else NULL."""
    text = F.when(is_string(value), F.variant_get(value, "$", "string"))
    return F.when(value.isNull(), F.lit("missing")).when(~F.coalesce(valid(text), F.lit(False)), _offending_text(value))


def element_faults(item: Column) -> Column:
    """Array of ``struct(field, error)`` for the rule violations of one element."""
    place = field(item, "$.place")
    place_is_object = is_object(place)
    place_present = place.isNotNull() & ~F.coalesce(F.is_variant_null(place), F.lit(False))
    checks = [
        ("item_id", _check(field(item, "$.itemId"), is_uuid)),
        ("end_date", _check(field(item, "$.endDate"), is_rfc3339)),
        ("last_saved", _check(field(item, "$.lastSaved"), is_rfc3339)),
        ("place", F.when(place_present & ~place_is_object, F.to_json(place))),
        ("place_id", F.when(place_is_object, _check(field(place, "$.placeId"), is_uuid))),
        ("place_last_saved", F.when(place_is_object, _check(field(place, "$.lastSaved"), is_rfc3339))),
    ]
    field_faults = F.array(*(F.struct(F.lit(name).alias("field"), err.alias("error")) for name, err in checks))
    not_object = F.array(F.struct(F.lit("item").alias("field"), F.to_json(item).alias("error")))
    faults = F.when(is_object(item), field_faults).otherwise(not_object)
    return F.filter(faults, lambda f: f["error"].isNotNull())


def document_faults(doc: Column | str) -> Column:
    """Array of ``struct(pos, field, error)`` for the rule violations of one decoded document.

    The 'items' rule (no top-level object with a timelineItems array) has a NULL ``pos``; element
    rules carry the element's 0-based position. A repeated key counts by its last value.
    """
    items = timeline_items(doc)
    no_array = F.array(
        F.struct(
            F.lit(None).cast("int").alias("pos"),
            F.lit("items").alias("field"),
            F.coalesce(F.to_json(doc), F.lit("missing")).alias("error"),
        )
    )
    per_element = F.flatten(
        F.transform(
            items,
            lambda item, i: F.transform(
                element_faults(item),
                lambda f: F.struct(i.alias("pos"), f["field"].alias("field"), f["error"].alias("error")),
            ),
        )
    )
    return F.when(items.isNull(), no_array).otherwise(per_element)


def validate_documents(docs: DataFrame) -> DataFrame:
    """Rule violations of decoded documents (``document_faults``): ``path, pos, field, account, date, error``.

    ``docs`` has ``path, account, date, doc``. Every document is read once: its faults are built as one
    array and exploded.
    """
    return docs.select("path", "account", "date", F.explode(document_faults("doc")).alias("fault")).select(
        "path", "fault.pos", "fault.field", "account", "date", "fault.error"
    )


def validate_exports(decoded: DataFrame) -> DataFrame:
    """Rule violations of the daily files that decode without error."""
    return validate_documents(decoded.filter(F.col("error").isNull()))


# -- normalisation -----------------------------------------------------------


def _as_variant(text: Column) -> Column:
    return text.cast("variant")


def _normalized_place(place: Column) -> Column:
    kept = F.map_filter(object_map(place), lambda k, v: ~k.isin("placeId", "lastSaved"))
    typed = F.create_map(
        F.lit("placeId"),
        _as_variant(normalize_uuid(F.variant_get(place, "$.placeId", "string"))),
        F.lit("lastSaved"),
        _as_variant(format_instant(instant(F.variant_get(place, "$.lastSaved", "string")))),
    )
    return F.to_variant_object(F.map_concat(kept, typed))


def normalized_item(item: Column) -> Column:
    """The stored form of one valid item.

    itemId becomes lower-case hyphenated, endDate and lastSaved UTC text with
    'Z', an absent place becomes JSON null and a present one gets the same
    treatment of placeId and lastSaved. Every other key is kept as it is.
    """
    place = field(item, "$.place")
    kept = F.map_filter(object_map(item), lambda k, v: ~k.isin("itemId", "endDate", "lastSaved", "place"))
    place_value = F.when(is_object(place), _normalized_place(place)).otherwise(F.parse_json(F.lit("null")))
    typed = F.create_map(
        F.lit("itemId"),
        _as_variant(normalize_uuid(F.variant_get(item, "$.itemId", "string"))),
        F.lit("endDate"),
        _as_variant(format_instant(instant(F.variant_get(item, "$.endDate", "string")))),
        F.lit("lastSaved"),
        _as_variant(format_instant(instant(F.variant_get(item, "$.lastSaved", "string")))),
        F.lit("place"),
        place_value,
    )
    return F.to_variant_object(F.map_concat(kept, typed))


def normalized_document(doc: Column | str) -> Column:
    """A valid document in stored form: an object holding only ``timelineItems``."""
    doc = F.col(doc) if isinstance(doc, str) else doc
    items = F.transform(timeline_items(doc), normalized_item)
    return F.to_variant_object(F.struct(items.alias("timelineItems")))


def normalize_documents(docs: DataFrame) -> DataFrame:
    """Replace ``doc`` with its stored form. Only valid documents may be passed."""
    return docs.withColumn("doc", normalized_document("doc"))
