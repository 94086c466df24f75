"""Sources and sinks: declared source schemas, readers, delimited-file loaders and the table store."""

from wardhouse.sources.files import read_completions, read_csv, read_delimited, read_source_table, read_tsv
from wardhouse.sources.store import TableStore
from wardhouse.sources.tables import (
    FILE_TABLES,
    SOURCE_SCHEMAS,
    SOURCE_TABLES,
    STAGING_ORDER,
    Sources,
    read_source,
    source_path,
)

__all__ = [
    "FILE_TABLES",
    "SOURCE_SCHEMAS",
    "SOURCE_TABLES",
    "STAGING_ORDER",
    "Sources",
    "TableStore",
    "read_completions",
    "read_csv",
    "read_delimited",
    "read_source_table",
    "read_tsv",
    "read_source",
    "source_path",
]
