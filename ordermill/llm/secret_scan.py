"""Secrets in texts, found through an inverted index of trigrams.

Each rule is a regular expression.  From it follow the trigrams that any match must hold, as a choice
of sets ("all of pas, ass, ssw, ... or all of tok, oke, ken").  The index lists the texts that hold each
such trigram; intersecting its lists leaves few texts for the rule itself to check.  A rule without
mandatory trigrams, such as a run of hexadecimal digits, checks every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.shared import broadcast_if_small, pin


@dataclass(frozen=True)
class Rule:
    """``pattern`` must mean the same to Java and Python.  A match whose group 2 is shorter than
    ``least`` is dropped, but what it covers is not searched again."""

    pattern: str
    least: int = 0


#: The published shapes of common credentials.
RULES = {
    "assign": Rule(r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", least=8),
    "access": Rule(r"AKIA[A-Z0-9]{12,}"),
    "hex": Rule(r"[0-9a-f]{32,}"),
    "private_key": Rule(r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    "github": Rule(r"(ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]{36,}"),
    "slack": Rule(r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    "google": Rule(r"AIza[A-Za-z0-9_-]{35}"),
    "jwt": Rule(r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    "url_login": Rule(r"://[^\x00-\x20/:@]+:[^\x00-\x20/:@]+@"),
}
CHOICES = 64                                     # alternatives followed through a pattern before giving up


def mandatory_trigrams(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams, one of which every match holds in full; none if a match need not
    hold any."""
    def follow(ways, items):
        """``ways``: pairs of the last two literal characters and the trigrams so far."""
        for kind, value in items:
            name = str(kind)
            if name == "LITERAL":
                c = chr(value).lower()
                ways = {((tail + c)[-2:], grams | {tail + c} if len(tail) == 2 else grams) for tail, grams in ways}
            elif name == "SUBPATTERN":
                ways = follow(ways, value[-1])
            elif name == "BRANCH":
                ways = set().union(*(follow(ways, branch) for branch in value[1]))
            elif name == "IN" and all(str(k) == "LITERAL" for k, _ in value) and len(value) * len(ways) <= CHOICES:
                ways = set().union(*(follow(ways, [one]) for one in value))
            elif name == "MAX_REPEAT" and value[:2] == (0, 1):
                ways = ways | follow(ways, value[2])
            elif name != "AT":                   # anything else may stand here: literals start anew after it
                ways = {("", grams) for _, grams in (follow(ways, value[2]) if name == "MAX_REPEAT" and value[0] else ways)}
        return ways

    found = {grams for _, grams in follow({("", frozenset())}, regex_parser.parse(pattern))}
    least = [g for g in found if not any(other < g for other in found)]
    return [] if frozenset() in least else sorted(least, key=sorted)


def _candidates(rows: DataFrame, rules: dict[str, Rule]) -> DataFrame:
    """``(id, suspected)``: ids with the rules whose trigrams their texts hold."""
    wanted = [(name, choice, gram, len(grams)) for name, rule in rules.items()
              for choice, grams in enumerate(mandatory_trigrams(rule.pattern)) for gram in sorted(grams)]
    wanted = rows.sparkSession.createDataFrame(wanted, "rule string, choice int, gram string, needed int")
    grams = sorted({gram for rule in rules.values() for held in mandatory_trigrams(rule.pattern) for gram in held})
    # A generator keeps the lower-cased text from being computed again for each trigram.
    lowered = rows.select("id", F.explode(F.array(F.lower("text"))).alias("text"))
    postings = pin(lowered.select("id", F.explode(F.array_compact(F.array(
        *[F.when(F.contains("text", F.lit(gram)), F.lit(gram)) for gram in grams] or [F.lit(None).cast("string")]))).alias("gram")))
    held = postings.join(F.broadcast(wanted), "gram").groupBy("id", "rule", "choice").agg(
        F.count_distinct("gram").alias("held"), F.first("needed").alias("needed")).where("held = needed")
    return held.groupBy("id").agg(F.collect_set("rule").alias("suspected"))


def _matches(text: Column, rule: Rule) -> Column:
    """Matches in order: characters between the last one and this, its length, and whether it counts."""
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    counts = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(2)), lambda g: F.length(g) >= rule.least) \
        if rule.least else F.transform(found, lambda _: F.lit(True))
    between = F.transform(F.split(text, rule.pattern, -1), F.length)
    return F.arrays_zip(F.slice(between, 1, F.size(found)).alias("gap"), F.transform(found, F.length).alias("length"), counts.alias("counts"))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: dict[str, Rule] = RULES) -> DataFrame:
    """``(id, spans)`` per row; ``spans`` lists ``start``, ``rule``, ``kind`` and ``end`` of every secret by
    start and then in the order of ``rules`` (``rule`` is the number there, ``kind`` the name).

    Positions count characters from 0, and ends lie behind the last one.  Matches of one rule don't
    overlap; those of different rules may.  Null texts count as empty, rows that repeat an id or have
    none are searched one by one, other columns are ignored, and an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    suspects = broadcast_if_small(pin(_candidates(rows, rules).withColumnRenamed("id", "suspect")))
    checked = rows.join(suspects, F.col("id").eqNullSafe(F.col("suspect")), "left")
    found = []
    for number, (name, rule) in enumerate(rules.items()):
        due = F.array_contains("suspected", name) if mandatory_trigrams(rule.pattern) else F.lit(True)
        found.append(F.struct(F.lit(number).alias("rule"), F.lit(name).alias("kind"), F.when(
            due & F.col("text").rlike(rule.pattern), _matches(F.col("text"), rule)).alias("matches")))
    # Stored without the texts; the row numbers stay as they are from here on.
    stored = pin(checked.select("id", F.filter(F.array(*found), lambda f: f["matches"].isNotNull()).alias("found"))
                 .withColumn("row", F.monotonically_increasing_id()))
    each = stored.select("row", F.inline("found")).select("row", "rule", "kind", F.posexplode("matches").alias("at", "match"))
    end = F.sum(F.col("match.gap") + F.col("match.length")).over(Window.partitionBy("row", "rule").orderBy("at"))
    spans = (each.select("row", "rule", "kind", "match", end.alias("end")).where("match.counts")
             .groupBy("row").agg(F.array_sort(F.collect_list(F.struct((F.col("end") - F.col("match.length")).alias("start"), "rule", "kind", "end"))).alias("spans")))
    return stored.join(spans, "row", "left").select("id", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans"))
