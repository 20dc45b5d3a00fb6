"""Turn any text column into a typed table from a layout of named, nestable patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.patterns import compile_layout
from ordermill.operators.server_logs import captures


def structure_logs(df: DataFrame, col: str, layout: str, patterns: dict[str, str] | None = None,
                   fields: list[str] | None = None) -> DataFrame:
    """Add ``matched`` and one typed column per captured field of ``layout``.

    The compiled pattern runs once per row (leftmost match; text around it is ignored).  Empty
    captures of optional parts become null.  ``fields`` keeps only the named fields.  When a field
    name repeats, the first capture that took part in the match wins.
    """
    regex, spec = compile_layout(layout, patterns)
    staged = captures(df, col, regex, max(len(spec), 1), "_caps") if spec else \
        df.withColumn("_caps", F.when(F.col(col).rlike(regex), F.array()))
    caps = F.col("_caps")
    out = {}
    for i, (name, kind) in enumerate(spec):
        value = F.get(caps, i)
        value = F.when(F.length(value) > 0, value)
        if kind == "string":
            typed = value
        elif ";" in kind:
            target, fmt = kind.split(";", 1)
            typed = F.try_to_timestamp(value, F.lit(fmt))
            typed = typed.cast("date") if target == "date" else typed
        else:
            typed = value.try_cast(kind)
        out[name] = typed if name not in out else F.coalesce(out[name], typed)
    wanted = fields or list(out)
    return staged.select(*df.columns, caps.isNotNull().alias("matched"),
                         *[out[n].alias(n) for n in wanted])
