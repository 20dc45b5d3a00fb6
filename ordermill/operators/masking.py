"""A gateway log that can be handed out: no keys, signatures, personal data or client addresses."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Members of request bodies that hold credentials or personal data.
PRIVATE_NAMES = ["accessKey", "sign", "name", "phone", "memberId", "address", "userNote"]

# Bodies may stand in text of their own (escaped quotes) or be percent-encoded.
_BACKSLASH = r"(?:\\|%5[Cc])"
_QUOTES = [_BACKSLASH + r"\"", r"\"", "%22"]
_SPACE = r"(?:[ \t\n\r\f\x0B]|%20)*+"
_NUMBER = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def mask_members(text: Column, names: list[str]) -> Column:
    """``text`` with the values of JSON members of these names replaced by ``***``.

    Quoted values and numbers are replaced, also in text that is cut short or not valid JSON.
    """
    wanted = "|".join(re.escape(name) for name in names)
    forms = [f"({q}(?:{wanted}){q}{_SPACE}(?::|%3[Aa]){_SPACE})"
             rf"(?:({q})[\s\S]*?(?=(?<!\\|%5[Cc]){q}|\z)|{_NUMBER})" for q in _QUOTES]
    kept = "".join(f"${i}" for i in range(1, 2 * len(forms) + 1))          # groups of other forms are empty
    return F.regexp_replace(text, "|".join(forms), kept + "***")


def keyed_alias(value: Column, secret: str) -> Column:
    """The same alias for equal values, which only ``secret`` leads back to them; empty stays empty.

    The secret is part of the query's plan: where plans are logged, cover it with
    ``spark.sql.redaction.string.regex``.
    """
    keyed = lambda v: F.sha2(F.concat(F.lit(secret), v), 256)
    return F.when(F.length(value) > 0, keyed(keyed(value))).otherwise(value)


def mask_gateway_log(logs: DataFrame, secret: str, names: list[str] | None = None) -> DataFrame:
    """Structured gateway lines with private members of ``msg`` masked and ``client`` in place of ``client_ip``."""
    changed = {"msg": mask_members(F.col("msg"), PRIVATE_NAMES if names is None else names).alias("msg"),
               "client_ip": keyed_alias(F.col("client_ip"), secret).alias("client")}
    return logs.select(*[changed.get(c, F.col(c)) for c in logs.columns])
