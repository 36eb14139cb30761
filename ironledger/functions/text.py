"""Text keys compared without regard to case or accents, and JSON bodies as a whole.

Account emails and display names follow the store's default collation, which
ignores case and accents but not spaces. Spark's ICU collation ``UNICODE_CI_AI``
gives the same equality and order, and keeps joins and groupings on such keys
inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FOLDED = "UNICODE_CI_AI"


def folded(col: Column | str) -> Column:
    """The column under case- and accent-insensitive comparison."""
    c = F.col(col) if isinstance(col, str) else col
    return F.collate(c, FOLDED)


def json_object(body: Column | str) -> Column:
    """The text of a JSON object if it is all there is in ``body``, else null.

    The JSON functions stop reading after the first value. Here the body is the first element of
    an array whose second must follow right after it.
    """
    b = F.col(body) if isinstance(body, str) else body
    parts = F.from_json(F.concat(F.lit("["), b, F.lit(',"end of body"]')), "array<string>")
    alone = (F.size(parts) == 2) & (F.try_element_at(parts, F.lit(2)) == "end of body")
    return F.when(b.rlike(r"^\s*\{") & alone, F.try_element_at(parts, F.lit(1)))
