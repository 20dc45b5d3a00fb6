"""Gateway log lines: decoding, the 19-field layout, JSON rendering and the early filters.

A gateway line is 19 bracketed fields joined by single spaces::

    [yyyy-MM-dd HH:mm:ss.SSS] [level] [class] [method] [thread] [msg] [client_type] [step] [flag]
    [ip] [client_ip] [cost_time] [is_err] [err_name] [log_id] [sys_name] [action_name] [api_name]
    [platform_key]

``msg`` is matched as long as possible (it may hold brackets); every other text field as short as
possible; the four numeric fields are signed decimal numbers.  The record may sit anywhere inside the
message but must lie on a single text line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.text import has_content, materialize, utf8_text

# Field names of the layout, in line order, with their output type.
LOG_FIELDS = [
    ("create_time", "timestamp_ntz"), ("level", "string"), ("class_name", "string"),
    ("method_name", "string"), ("thread", "string"), ("msg", "string"), ("client_type", "int"),
    ("step", "int"), ("flag", "int"), ("ip", "string"), ("client_ip", "string"),
    ("cost_time", "int"), ("is_err", "string"), ("err_name", "string"), ("log_id", "string"),
    ("sys_name", "string"), ("action_name", "string"), ("api_name", "string"),
    ("platform_key", "string"),
]
FIELD_NAMES = [name for name, _ in LOG_FIELDS]

# Names of the fields in the JSON interchange form, in line order.
JSON_NAMES = [
    "createTime", "level", "className", "methodName", "thread", "msg", "clientType", "step", "flag",
    "ip", "clientIp", "costTime", "isErr", "errName", "logId", "sysName", "actionName", "apiName",
    "platformKey",
]

_TEXT = r"([^\n]*?)"          # shortest text on the line, possibly empty
_GREEDY = r"([^\n]*)"         # longest text on the line
_NUMBER = r"([+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+))"   # signed decimal number
_TIME = r"([0-9]{4}-[0-9]{2}-[0-9]{2}[ \t\x0B\f\r][0-9]{2}:[0-9]{2}:[0-9]{2}[^\n][0-9]{3})"

_PIECES = {"timestamp_ntz": _TIME, "int": _NUMBER}


def _record_regex() -> str:
    """The layout as one regex that takes linear time per ``msg`` candidate.

    A short text and what ends it (the separator and any numbers after it) form an atomic group: the
    first place where they fit is final, so a line that fails later isn't tried in every other way.
    Only ``msg`` gives characters back.
    """
    regex, opened = r"\[", False
    for i, (name, kind) in enumerate(LOG_FIELDS):
        short = kind == "string" and name != "msg"
        if opened and kind != "int":
            regex, opened = regex + ")", False
        if short:
            regex, opened = regex + "(?>", True
        regex += _GREEDY if name == "msg" else _PIECES.get(kind, _TEXT)
        regex += r"\] \[" if i + 1 < len(LOG_FIELDS) else r"\]"
    return regex + (")" if opened else "")


GATEWAY_RECORD_REGEX = _record_regex()

# Separator for the single-pass extraction; lines that contain it take the per-field path.
_SEP = "\u0000"
_PACK_REGEX = r"^[\s\S]*?" + GATEWAY_RECORD_REGEX + r"[\s\S]*$"
_PACK_REPLACEMENT = _SEP.join(f"${i}" for i in range(1, len(LOG_FIELDS) + 1))


def decode_records(records: DataFrame) -> DataFrame:
    """Message-topic records to text lines: ``topic, partition, seq, line, ingest_ts``.

    ``seq`` is the offset within the partition and ``ingest_ts`` the message timestamp, which
    stands in for processing time in backfills and tests.
    """
    return records.select(
        "topic", "partition", F.col("offset").alias("seq"),
        utf8_text(F.col("value")).alias("line"), F.col("timestamp").alias("ingest_ts"))


def _field_captures(line: Column) -> dict[str, Column]:
    """Columns to materialize for the 19 captured texts of a line.

    One regex pass rewrites the line into its captures joined by NUL (``_packed``); a line that
    already holds a NUL takes one extraction per field instead (``_slow``).
    """
    has_sep = F.instr(line, _SEP) > 0
    packed = F.when(~has_sep, F.regexp_replace(line, F.lit(_PACK_REGEX), F.lit(_PACK_REPLACEMENT)))
    slow = F.when(has_sep & line.rlike(GATEWAY_RECORD_REGEX), F.array(*[
        F.regexp_extract(line, GATEWAY_RECORD_REGEX, i) for i in range(1, len(LOG_FIELDS) + 1)]))
    return {"_packed": packed, "_slow": slow}


def _field_array() -> Column:
    """The captured texts as an array, or null when the line holds no record."""
    packed = F.col("_packed")
    fast = F.when(F.instr(packed, _SEP) > 0, F.split(packed, _SEP, -1))
    return F.coalesce(F.col("_slow"), fast)


def _to_int(text: Column) -> Column:
    """A numeric field as INT: null when it has a fraction or lies outside INT."""
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))


def _create_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSS`` (any separators) as a local time without zone; null if invalid."""
    def part(pos: int, n: int) -> Column:
        return F.substring(text, pos, n).cast("int")

    seconds = F.concat(F.substring(text, 18, 2), F.lit("."), F.substring(text, 21, 3))
    return F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2),
                                    seconds.cast("decimal(8,3)"))


def parse_gateway_logs(lines: DataFrame, line_col: str = "line", keep_texts: bool = False) -> DataFrame:
    """Structure gateway lines into the 19 typed fields plus ``matched``.

    All input columns are kept.  Non-matching or null lines get ``matched = false`` and null
    fields.  Numeric fields are INT, null when fractional or out of range.  ``keep_texts`` also keeps
    ``_texts``, the captured texts as written, for renderers that need them.
    """
    staged = materialize(lines, **_field_captures(F.col(line_col)))
    staged = staged.withColumn("_texts", _field_array()).drop("_packed", "_slow")
    texts = F.col("_texts")
    fields = []
    for i, (name, kind) in enumerate(LOG_FIELDS):
        raw = F.get(texts, i)
        if kind == "timestamp_ntz":
            value = _create_time(raw)
        elif kind == "int":
            value = _to_int(raw)
        else:
            value = raw
        fields.append(value.alias(name))
    out = staged.select(*[c for c in lines.columns], texts.isNotNull().alias("matched"), *fields,
                        *([texts] if keep_texts else []))
    return out


def _json_number(text: Column) -> Column:
    """A signed decimal number as written, as a JSON number (variant)."""
    sign = F.when(text.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    body = F.regexp_replace(text, r"^[+-]", "")
    body = F.regexp_replace(body, r"^0+(?=[0-9])", "")
    body = F.when(body.startswith("."), F.concat(F.lit("0"), body)).otherwise(body)
    return F.try_parse_json(F.concat(sign, body))


def gateway_log_json(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Render each matched line as one JSON object of its 19 named fields (``log_json``).

    ``createTime`` is the time text as written, the four numeric fields are JSON numbers and the
    rest JSON strings.  ``log_json`` is null for a line that does not match.
    """
    parsed = parse_gateway_logs(lines, line_col, keep_texts=True)
    texts = F.col("_texts")
    members = []
    for i, ((name, kind), json_name) in enumerate(zip(LOG_FIELDS, JSON_NAMES)):
        raw = F.get(texts, i)
        members.append((_json_number(raw) if kind == "int" else raw).alias(json_name))
    rendered = F.when(F.col("matched"), F.to_json(F.struct(*members)))
    keep = [c for c in lines.columns if c != line_col]
    return parsed.select(*keep, rendered.alias("log_json"))


def drop_blank_lines(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Keep rows whose text holds a character other than ASCII white space."""
    return df.where(has_content(F.col(line_col)))


def require_log_fields(parsed: DataFrame) -> DataFrame:
    """Keep matched lines with a flag and a non-blank ``msg`` and ``action_name``."""
    return parsed.where(F.col("matched") & F.col("flag").isNotNull()
                        & has_content(F.col("msg")) & has_content(F.col("action_name")))


def select_requests(parsed: DataFrame, flag: int | None = 1, actions: list[str] | None = None) -> DataFrame:
    """Keep lines with the given ``flag`` (1 = inbound request) and, if given, an allowed action.

    Actions match the logged ``action_name`` exactly (case, white space and Unicode significant).
    """
    out = parsed
    if flag is not None:
        out = out.where(F.col("flag") == F.lit(flag))
    if actions is not None:
        out = out.where(F.col("action_name").isin(list(actions)))
    return out


def log_date(col: str = "create_time") -> Column:
    """The local day of a log time as ``yyyyMMdd``."""
    return F.date_format(F.col(col), "yyyyMMdd")


def is_error(col: str = "is_err") -> Column:
    """``is_err`` read as a boolean: trimmed, case-insensitive ``true``."""
    return F.coalesce(F.lower(F.btrim(F.col(col), F.lit(" \t\n\r\f\x0B"))) == F.lit("true"), F.lit(False))
