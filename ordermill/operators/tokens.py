"""Tokens in free-text log lines: IPv4 addresses, UUIDs, MAC addresses and log-level words.

Each kind is scanned left to right without overlap.  Tokens come from ``regexp_extract_all`` and
their positions from ``split`` on the same pattern: the pieces between matches are the gaps, so the
i-th token starts after the first i gaps and i-1 tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.patterns import compile_layout
from ordermill.functions.text import materialize
from ordermill.operators.server_logs import one_per_line

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01][0-9]{2}|[0-9]{1,2})"
_HEX = "[0-9A-Fa-f]"

# Log level words, longest alternative first so that e.g. WARNING wins over WARN.
LEVEL_WORDS = ["emergency", "critical", "warning", "notice", "severe", "debug", "error", "emerg",
               "alert", "fatal", "trace", "info", "warn", "crit", "err"]

TOKEN_PATTERNS = {
    "ipv4": r"(?<![0-9])" + _OCTET + r"(?:\." + _OCTET + r"){3}(?![0-9])",
    "uuid": r"(?<!" + _HEX + ")" + _HEX + "{8}-" + _HEX + "{4}-" + _HEX + "{4}-" + _HEX + "{4}-"
            + _HEX + "{12}(?!" + _HEX + ")",
    "mac": r"(?<![0-9A-Fa-f:])" + _HEX + "{2}(?::" + _HEX + r"{2}){5}(?![0-9A-Fa-f:])",
    "level": r"(?<![\p{L}\p{N}])(?i:" + "|".join(LEVEL_WORDS) + r")(?![\p{L}\p{N}])",
}


def token_pattern(kind: str) -> str:
    """The regex of a token kind, or of a name from the pattern catalogue (URI, PATH, NUMBER, ...)."""
    return TOKEN_PATTERNS[kind] if kind in TOKEN_PATTERNS else compile_layout(f"%{{{kind}}}")[0]


def _pieces(line: Column, pattern: str) -> Column:
    """Array of (gap, token) for every non-overlapping match, left to right; ``gap`` is the length of
    the text just before the token.

    ``split`` on the same pattern yields the text between matches, so the i-th piece is the i-th gap.
    """
    tokens = F.regexp_extract_all(line, F.lit(pattern), 0)
    gaps = F.transform(F.slice(F.split(line, pattern, -1), 1, F.size(tokens)), F.length)
    return F.arrays_zip(gaps.alias("gap"), tokens.alias("token"))


def extract_tokens(logs: DataFrame, kinds: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
    """One row per token occurrence: ``seq, kind, pos`` (1-based character position), ``token``.

    ``kinds`` are those of ``TOKEN_PATTERNS`` (the default) or names from the pattern catalogue.
    ``keep`` names extra input columns to carry along (for example ``host``).  Copies of a line are
    dropped after the search, so only tokens and their gaps are shuffled, never a line.  Positions are
    a running sum over a window per line and kind, which finds its rows in place after that shuffle.
    """
    kinds = kinds or list(TOKEN_PATTERNS)
    keep = keep or []
    found = F.array(*[F.struct(F.lit(k).alias("kind"),
                               _pieces(F.col("line"), token_pattern(k)).alias("hits"))
                      for k in kinds])
    searched = materialize(logs.where(F.col("line").isNotNull()).select("seq", *keep, "line"), _found=found)
    lines = one_per_line(searched.where(F.exists("_found", lambda k: F.size(k["hits"]) > 0)).select("seq", *keep, "_found"))
    per_kind = lines.select("seq", *keep, F.explode("_found").alias("k"))
    hits = per_kind.select("seq", *keep, F.col("k.kind").alias("kind"),
                           F.posexplode(F.col("k.hits")).alias("i", "h"))
    sized = hits.select("seq", *keep, "kind", "i", F.col("h.gap").alias("g"),
                        F.col("h.token").alias("token"))
    before = Window.partitionBy("seq", "kind").orderBy("i").rowsBetween(
        Window.unboundedPreceding, -1)
    consumed = F.coalesce(F.sum(F.col("g") + F.length("token")).over(before), F.lit(0))
    return sized.select("seq", *keep, "kind", (consumed + F.col("g") + 1).cast("int").alias("pos"),
                        "token")


def log_level_counts(logs: DataFrame) -> DataFrame:
    """Log level words per host (upper-cased): occurrences and distinct lines."""
    levels = extract_tokens(logs, ["level"], keep=["host"])
    return levels.groupBy("host", F.upper("token").alias("level")).agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct("seq").alias("lines"))


# Values worth looking up, by shape alone.  Possessive repeats and starts tied to the beginning of a run
# keep the search linear in lines of thousands of equal characters.
VALUE_PATTERNS = {
    "uri": r"(?<![A-Za-z0-9+.-])[0-9+.-]*+([A-Za-z][A-Za-z0-9+.-]*+://[^\s\"<>]+)",
    "path": r"(?<![^\s=\"])(/[^\s\"]*)",
    "timestamp": r"([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?(?:Z|[+-][0-9]{2}:[0-9]{2})"
                 r"|[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})",
    "number": r"(?<![A-Za-z0-9_.:/+-])([+-]?[0-9]++(?:\.[0-9]++)?+)(?![A-Za-z0-9_.:/+-])",
}


def log_value_index(logs: DataFrame) -> DataFrame:
    """Every URL, path, timestamp and number that lines mention: lines, hosts, first and last mention.

    A very common value is added up per host before it is shuffled, so it never gathers in one task.
    """
    def mentioned(kind: str, pattern: str) -> Column:
        found = F.array_distinct(F.regexp_extract_all("line", F.lit(pattern), 1))
        return F.transform(found, lambda v: F.struct(F.lit(kind).alias("kind"), v.alias("value")))

    values = F.concat(*[mentioned(kind, pattern) for kind, pattern in VALUE_PATTERNS.items()])
    searched = materialize(logs.where(F.col("line").isNotNull()).select("seq", "host", "ingest_ts", "line"), _values=values)
    lines = one_per_line(searched.where(F.size("_values") > 0).select("seq", "host", "ingest_ts", "_values"))
    per_host = lines.select("host", "ingest_ts", F.inline("_values")).groupBy("kind", "value", "host").agg(
        F.count(F.lit(1)).alias("lines"), F.min("ingest_ts").alias("first_seen"), F.max("ingest_ts").alias("last_seen"))
    return per_host.groupBy("kind", "value").agg(
        F.sum("lines").alias("lines"), F.count("host").alias("hosts"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
