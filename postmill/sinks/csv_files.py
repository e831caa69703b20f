"""A CSV dialect that round-trips every value losslessly.

Quoting follows RFC 4180. Null is an empty field and the empty string is ``""``.
"""

import uuid

from pyspark.sql import DataFrame

from postmill.folders import Folder
from postmill.schema import Schema
from postmill.sinks.tables import FileFormat

LOSSLESS_CSV = FileFormat(
    "csv",
    {
        "header": "true",
        "escape": '"',
        # Defaults to the NUL character, which the reader would then drop from values.
        "charToEscapeQuoteEscaping": '"',
        "lineSep": "\n",
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        # Multiline CSV files are not splittable, so each must be small enough for one task.
        "maxRecordsPerFile": "500000",
    },
)


def read_csv(folder: Folder, schema: Schema) -> DataFrame:
    """Read files that were written as ``LOSSLESS_CSV``."""
    # The reader replaces unquoted empty fields with nullValue, then converts every value equal to
    # nullValue to null. A sentinel that cannot occur in the data keeps "" from becoming null too.
    return LOSSLESS_CSV.read(
        [folder], schema, nullValue=uuid.uuid4().hex, mode="FAILFAST"
    )
