"""DuckDB SQL stating what some jobs return, one ``.sql`` file per job.

Each statement reads views named after the stored tables and is used by the
tests to check the Spark job of the same name.
"""

from __future__ import annotations

from importlib import resources

REFERENCE_SQL: dict[str, str] = {
    entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
    for entry in resources.files(__name__).iterdir()
    if entry.name.endswith(".sql")
}
