"""Message templates learned from free-text log lines.

1. Mask obvious variables (ids, addresses, times, numbers, quoted text) with placeholders, and count
   the lines that are then equal, so that each line is masked once and the other steps see few.
2. Lines with the same token count and first two tokens form a signature group.  A token position
   that takes many different values inside its group is a variable and becomes ``<*>``.
   Distinct values per position are estimated with HyperLogLog sketches, aggregated map-side, so
   a very common signature never sends its raw tokens to one task.
3. Lines are counted per resulting template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.session import checkpoint_root

# Placeholder substitutions, applied in order (more specific shapes first).  The leading look-aheads and
# look-behinds reject most positions of a long line before a costlier test.
MASKS = [
    (r"[0-9A-Fa-f]{8}-(?:[0-9A-Fa-f]{4}-){3}[0-9A-Fa-f]{12}", "<UUID>"),
    (r"\b[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:[.,][0-9]+)?(?:Z|[+-][0-9]{2}:?[0-9]{2})?",
     "<TS>"),
    (r"\b[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}", "<TS>"),
    (r"\b[A-Za-z]{3} +[0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-9]{2}\b", "<TS>"),
    (r"(?=[A-Za-z])(?<![A-Za-z0-9+.-])[A-Za-z][A-Za-z0-9+.-]*+://[^\s\"'\]]+", "<URL>"),
    (r"\{[^\s]*\}", "<JSON>"),
    (r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{2}:){5}[0-9A-Fa-f]{2}(?![0-9A-Fa-f:])", "<MAC>"),
    (r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9.])", "<IP>"),
    (r"(?<![0-9A-Za-z])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![0-9A-Za-z:])", "<IP>"),
    (r"\"[^\"]*\"", "<STR>"),
    (r"(?:/[^/\s]+)+/?", "<PATH>"),
    (r"(?=[0-9A-Fa-f])\b(?:0[xX][0-9A-Fa-f]+|[0-9A-Fa-f]*[0-9][0-9A-Fa-f]*[A-Fa-f][0-9A-Fa-f]*)\b", "<HEX>"),
    (r"[+-]?(?=[0-9])\b[0-9]+(?:\.[0-9]+)?\b", "<NUM>"),
    (r"(?<!\S)\S{64,}+", "<LONG>"),
]


def mask_variables(text: Column) -> Column:
    """Replace variable-looking pieces of a line with placeholders; collapse white space."""
    out = text
    for pattern, placeholder in MASKS:
        out = F.regexp_replace(out, pattern, placeholder)
    return F.trim(F.regexp_replace(out, r"\s+", " "))


def mine_templates(lines: DataFrame, text_col: str = "line", id_col: str = "seq",
                   source_col: str = "source", min_distinct: int = 5) -> DataFrame:
    """Templates with ``lines`` (count), ``example`` (line with the lowest id) and ``positions``.

    A token position becomes ``<*>`` when at least ``min_distinct`` different values occur there
    within the line's signature group.
    """
    checkpoint_root(lines.sparkSession)
    masked = lines.where(F.col(text_col).isNotNull()).select(
        source_col, id_col, text_col, mask_variables(F.col(text_col)).alias("masked"))
    distinct = masked.groupBy(source_col, "masked").agg(
        F.count(F.lit(1)).alias("lines"), F.min(id_col).alias(id_col),
        F.min_by(F.col(text_col), F.col(id_col)).alias(text_col)).checkpoint()
    with_tokens = distinct.select(source_col, id_col, text_col, "lines", F.split("masked", " ").alias("tokens"))
    with_sig = with_tokens.withColumn("sig", F.concat_ws(
        "\u0001", F.size("tokens").cast("string"), F.get("tokens", 0), F.get("tokens", 1)))
    exploded = with_sig.select(source_col, "sig", F.posexplode("tokens").alias("pos", "token"))
    variable = (exploded.groupBy(source_col, "sig", "pos")
                .agg(F.approx_count_distinct("token", 0.02).alias("values"))
                .where(F.col("values") >= min_distinct)
                .groupBy(source_col, "sig").agg(F.collect_set("pos").alias("var_pos")))
    joined = with_sig.join(variable, [source_col, "sig"], "left")
    template = F.concat_ws(" ", F.transform(
        "tokens", lambda t, i: F.when(F.coalesce(F.array_contains("var_pos", i), F.lit(False)),
                                      F.lit("<*>")).otherwise(t)))
    templated = joined.select(source_col, id_col, text_col, "lines", template.alias("template"))
    return templated.groupBy(source_col, "template").agg(
        F.sum("lines").alias("lines"),
        F.min_by(F.col(text_col), F.col(id_col)).alias("example"))
