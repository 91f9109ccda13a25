"""Client-name normalization for spotting variants of one name.

Normalized form: Unicode canonical decomposition with combining marks dropped
(so Ñ becomes N and É becomes E), upper case, blanks trimmed and inner runs of
blanks collapsed to one space. Spark has no accent-stripping function, so this
one per-value helper runs as a vectorized pandas UDF. The UDF body is built in
a factory so that it is shipped to executors by value and does not need this
package installed there.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import functions as F
from pyspark.sql import types as T


def normalize_name_text(name: str | None) -> str | None:
    if name is None:
        return None
    decomposed = unicodedata.normalize("NFD", name)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join(stripped.upper().split())


def _normalizer_udf():
    def normalize(names):
        import unicodedata as ud

        def one(name):
            decomposed = ud.normalize("NFD", name)
            stripped = "".join(ch for ch in decomposed if not ud.combining(ch))
            return " ".join(stripped.upper().split())

        return names.map(one, na_action="ignore")

    return F.pandas_udf(normalize, T.StringType())


def normalize_name(column):
    return _normalizer_udf()(column)
