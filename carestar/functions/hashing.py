"""Change hashes of tracked dimension attributes.

A row hash is the lower-case hex MD5 of the tracked values joined by ``|``.
Each value is first cast to text in a stable form (dates ``YYYY-MM-DD``,
decimals with all scale digits, integers plain), then backslashes and pipes are
escaped with a backslash so that no two different value lists join to the same
text. NULL becomes a fixed token (the empty string for patients, ``null``
elsewhere); the token is not escaped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_text(c) -> Column:
    """Stable, escaped text of one value (NULL stays NULL)."""
    c = F.col(c) if isinstance(c, str) else c
    text = c.cast("string")
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(text, F.lit("|"), F.lit("\\|"))


def row_hash(columns: list[str], null_token: str) -> Column:
    """MD5 of the tracked columns, in the order given."""
    parts = [F.coalesce(hash_text(c), F.lit(null_token)) for c in columns]
    return F.md5(F.concat_ws("|", *parts))
