"""Readers, writers and storage helpers."""

from revlens.sources.schemas import (
    LEXICON_SCHEMA,
    RAW_REVIEW_SCHEMA,
    REQUEST_SCHEMA,
    REVIEW_FIELDS_SCHEMA,
)
from revlens.sources.readers import (
    read_lexicon,
    read_requests,
    read_reviews,
    spread,
    table_path,
)
from revlens.sources.storage import (
    load_table,
    new_run_dir,
    save_table,
    shared_dir,
    write_and_reload,
)

__all__ = [
    "spread",
    "LEXICON_SCHEMA",
    "RAW_REVIEW_SCHEMA",
    "REQUEST_SCHEMA",
    "REVIEW_FIELDS_SCHEMA",
    "load_table",
    "new_run_dir",
    "read_lexicon",
    "read_requests",
    "read_reviews",
    "save_table",
    "shared_dir",
    "table_path",
    "write_and_reload",
]
