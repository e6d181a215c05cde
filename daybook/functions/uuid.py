"""UUID text: validation and the stored lower-case hyphenated form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HEX = "[0-9A-Fa-f]"
_HYPHENATED = f"{_HEX}{{8}}-{_HEX}{{4}}-{_HEX}{{4}}-{_HEX}{{4}}-{_HEX}{{12}}"
# Accepted spellings: 32 hex digits, hyphenated 8-4-4-4-12, braced, or urn:uuid: prefixed.
UUID_PATTERN = rf"^({_HEX}{{32}}|{_HYPHENATED}|\{{{_HYPHENATED}\}}|urn:uuid:{_HYPHENATED})\z"


def is_uuid(text: Column) -> Column:
    """True when the text is a UUID in one of the accepted spellings."""
    return F.coalesce(text.rlike(UUID_PATTERN), F.lit(False))


def normalize_uuid(text: Column) -> Column:
    """Lower-case hyphenated form of a valid UUID, NULL otherwise."""
    digits = F.regexp_replace(F.lower(F.regexp_replace(text, r"^urn:uuid:", "")), r"[^0-9a-f]", "")
    return F.when(
        is_uuid(text),
        F.concat_ws(
            "-",
            F.substring(digits, 1, 8),
            F.substring(digits, 9, 4),
            F.substring(digits, 13, 4),
            F.substring(digits, 17, 4),
            F.substring(digits, 21, 12),
        ),
    )
