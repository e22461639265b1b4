"""CSV and plain-text batch tables for external consumers."""

import uuid

from moodwire.stores.batches import BatchTable

# Quotes are doubled and nothing else is escaped or trimmed, as spreadsheets expect.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so keep each one small enough for a single task.
CSV_WRITE_OPTIONS = _CSV_DIALECT | {"maxRecordsPerFile": 500_000}

# Nulls are written as empty fields and empty strings as "". A nullValue sentinel that matches no
# real value stops the reader from converting empty strings to null.
CSV_READ_OPTIONS = _CSV_DIALECT | {"multiLine": True, "nullValue": uuid.uuid4().hex}


class CsvTable(BatchTable):
    """A table of UTF-8 CSV files with headers. All values round-trip unchanged."""

    file_format = "csv"
    read_options = CSV_READ_OPTIONS
    write_options = CSV_WRITE_OPTIONS


class TextTable(BatchTable):
    """A single-column table of UTF-8 text files with one line per row."""

    file_format = "text"
