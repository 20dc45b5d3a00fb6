"""The packed group key exchanged with older consumers: ``store_type_day`` joined by ``_``.

Grouping in this package uses the three real columns; these helpers only serve consumers that
exchange the packed form.  A store id containing ``_`` makes the packed key ambiguous, and
unpacking reproduces that shift rather than guessing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pack_group_key(df: DataFrame, cols: list[str] | None = None, sep: str = "_",
                   out: str = "group_key") -> DataFrame:
    """Join the key columns with ``sep``; a null part is written as empty text."""
    cols = cols or ["store_id", "order_type", "order_date"]
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols]
    return df.withColumn(out, F.concat_ws(sep, *parts)).drop(*cols)


def unpack_group_key(df: DataFrame, col: str = "group_key",
                     names: list[str] | None = None, sep: str = "_") -> DataFrame:
    """Split a packed key at every ``sep``; the i-th piece goes to ``names[i]`` (null if missing)."""
    names = names or ["store_part", "type_part", "date_part"]
    pieces = F.split(F.col(col), _literal_regex(sep), -1)
    return df.select(col, *[F.get(pieces, i).alias(n) for i, n in enumerate(names)],
                     *[c for c in df.columns if c != col])


def _literal_regex(text: str) -> str:
    """A regex matching ``text`` literally."""
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


# Check SQL (DuckDB) over a view named ``store_day_totals``.
GROUP_KEY_PACK_SQL = """
SELECT concat_ws('_', coalesce(store_id, ''), coalesce(CAST(order_type AS VARCHAR), ''),
                 coalesce(order_date, '')) AS group_key,
       order_count, order_amount
FROM store_day_totals
"""

GROUP_KEY_UNPACK_SQL = f"""
WITH packed AS ({GROUP_KEY_PACK_SQL})
SELECT group_key, string_split(group_key, '_')[1] AS store_part,
       string_split(group_key, '_')[2] AS type_part, string_split(group_key, '_')[3] AS date_part,
       order_count, order_amount
FROM packed
"""
