"""Checks of landed JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_one_document(body: Column) -> Column:
    """Whether a text is one whole JSON object, with nothing after it.

    Parsers stop at the closing brace and take what follows for the next document. As the
    only element of an array, the text has to end there.
    """
    elements = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>")
    return F.coalesce((F.size(elements) == 1) & elements[0].startswith("{"), F.lit(False))
