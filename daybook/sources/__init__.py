"""Reading export folders and stored tables."""

from daybook.sources.exports import (
    DAILY_FOLDER,
    decode_exports,
    fingerprint_exports,
    read_export_listing,
    scan_exports,
)
from daybook.sources.tables import (
    TABLES,
    StoredTables,
    read_manifest,
    read_tables,
    scan_raw_files,
)

__all__ = [
    "DAILY_FOLDER",
    "TABLES",
    "StoredTables",
    "decode_exports",
    "fingerprint_exports",
    "read_export_listing",
    "read_manifest",
    "read_tables",
    "scan_exports",
    "scan_raw_files",
]
