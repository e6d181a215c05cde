"""Column expressions shared by the operators: JSON access, instants and UUIDs."""

from daybook.functions.json import (
    field,
    field_text,
    is_object,
    json_text,
    object_map,
    parse_document,
    timeline_items,
)
from daybook.functions.time import format_instant, instant, is_rfc3339
from daybook.functions.uuid import is_uuid, normalize_uuid

__all__ = [
    "field",
    "field_text",
    "format_instant",
    "instant",
    "is_object",
    "is_rfc3339",
    "is_uuid",
    "json_text",
    "normalize_uuid",
    "object_map",
    "parse_document",
    "timeline_items",
]
