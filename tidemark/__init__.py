"""tidemark: type-2 change history for repeatedly extracted keyed datasets, on Spark.

The library turns full snapshots and date-windowed extracts of any keyed source into
slowly changing dimension (SCD2) history tables, with content fingerprints that ignore
field and array order, window-scoped deletion, quarantine of malformed input and an
auditable run log.

Layout:

- ``functions``: column expressions (natural keys, canonical JSON, content hashes, dates).
- ``sources``: readers for landed extracts and request logs, range and sweep scans.
- ``operators``: DataFrame-to-DataFrame building blocks (staging, diff, SCD2 fold, audits).
- ``plans``: the entity jobs and reports built from those operators.
- ``streaming``: Structured Streaming variants of ingest, reject routing and run monitoring.
"""

from tidemark.schema import HISTORY_COLUMNS

__all__ = ["HISTORY_COLUMNS"]
