"""daybook: incremental ingest and audit of daily location-timeline exports on Spark.

Daily exports are gzip-compressed JSON documents, one per account and day. The
library detects changed files by content hash, validates and normalises each
document, keeps it as semi-structured data, picks the newest version of every
timeline item and place, merges them into stored tables with version-guarded
upserts, and audits the result. Every operator is a DataFrame function.
"""

from daybook.session import prepare

__all__ = ["prepare"]
