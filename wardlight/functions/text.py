"""String expressions for matching labels and parsing FHIR references."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import col, substring_index


def reference_id(reference: Column | str) -> Column:
    """Extract the ID after the last '/' of a FHIR reference, or the whole string if it has no '/'."""
    return substring_index(reference, "/", -1)


def contains_ignore_case(col_name: str, term: str, ascii_only: bool = True) -> Column:
    """Check whether a string column contains `term`, ignoring case; null input returns null.

    With `ascii_only`, non-ASCII letters are matched case-sensitively.
    """
    return col(col_name).rlike(("(?i)" if ascii_only else "(?iu)") + re.escape(term))
