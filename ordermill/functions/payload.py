"""Access to JSON request bodies held as VARIANT values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix removed from a request message before its JSON body: the first ``http://`` or ``https://``
# followed by the longest run of non-quote characters that ends in ``={``.
URL_PREFIX_REGEX = r'https?://[^"]*=\{'
_FIRST_URL_PREFIX = r"^([\s\S]*?)" + URL_PREFIX_REGEX

NUMERIC_TYPE_REGEX = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
DECIMAL_TEXT_REGEX = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)$"


def body_text(msg: Column) -> Column:
    """The message with its first URL-up-to-``={`` prefix removed and ``{`` put back in front."""
    return F.concat(F.lit("{"), F.regexp_replace(msg, _FIRST_URL_PREFIX, "$1"))


def repaired_body(msg: Column) -> Column:
    """The body of a message that :func:`body_text` can't read: the message itself if it is bare JSON, else
    what follows its first ``data=``, percent-encoded bytes decoded as UTF-8; null without either."""
    encoded = F.substring(msg, F.instr(msg, "data=") + 5, F.length(msg))
    # url_decode also turns "+" into a space and refuses a lone "%", so both are encoded first.
    exact = F.replace(F.regexp_replace(encoded, "%(?![0-9A-Fa-f]{2})", "%25"), F.lit("+"), F.lit("%2B"))
    return F.when(msg.startswith("{"), msg).when(F.instr(msg, "data=") > 0, F.try_url_decode(exact))


def accept_repeated_keys(df):
    """``df``, in a session whose JSON parser accepts objects that repeat a key, which is valid JSON; the
    last value counts.  Spark has no such option for a single expression."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df


def parse_wrapped_json(text: Column) -> Column:
    """Parse text inside a one-element JSON array (see :func:`single_value`)."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))


def single_value(wrapped: Column) -> Column:
    """The value of text that must be exactly one JSON value, from :func:`parse_wrapped_json`.

    ``try_parse_json`` ignores text after the first value, so the text is parsed inside a one-element
    array: trailing text then breaks the array, and a second value shows up as a second element.
    """
    return F.when(F.try_variant_get(wrapped, "$[1]", "variant").isNull(),
                  F.try_variant_get(wrapped, "$[0]", "variant"))


def member(v: Column, path: str) -> Column:
    """A member of a JSON value as VARIANT; SQL null when it is missing."""
    return F.try_variant_get(v, path, "variant")


def json_type(v: Column) -> Column:
    """The JSON type name of a VARIANT value (``OBJECT<...>``, ``STRING``, ``VOID`` for null, ...)."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    """True when the VARIANT value is a JSON object.

    Casting to a one-field struct succeeds only for objects and reads no other member, unlike
    ``schema_of_variant``, which walks the whole value.
    """
    return F.try_variant_get(v, "$", "struct<__probe: variant>").isNotNull()


def is_string(v: Column) -> Column:
    return F.coalesce(json_type(v) == F.lit("STRING"), F.lit(False))


def is_number(v: Column) -> Column:
    return F.coalesce(json_type(v).rlike(NUMERIC_TYPE_REGEX), F.lit(False))


def is_null_or_missing(v: Column) -> Column:
    return v.isNull() | F.coalesce(json_type(v) == F.lit("VOID"), F.lit(False))


def string_member(v: Column, path: str) -> Column:
    """A member that is a JSON string, else null."""
    m = member(v, path)
    return F.when(is_string(m), F.try_variant_get(m, "$", "string"))


def money(v: Column, path: str, missing_as_zero: bool = True) -> tuple[Column, Column]:
    """A money member as DECIMAL(18,2) and a flag telling whether it was acceptable.

    A JSON number or a string holding a decimal number is rounded half away from zero to cents, from
    its written digits.  Missing or null gives 0 (when ``missing_as_zero``).  Booleans, other text,
    objects and arrays are not acceptable.
    """
    m = member(v, path)
    as_text = F.try_variant_get(m, "$", "string")
    value = (F.when(is_null_or_missing(m), F.lit(0 if missing_as_zero else None).cast("decimal(18,2)"))
             .when(is_number(m), F.try_variant_get(m, "$", "decimal(18,2)"))
             .when(is_string(m) & as_text.rlike(DECIMAL_TEXT_REGEX), as_text.try_cast("decimal(18,2)")))
    ok = F.when(is_null_or_missing(m), F.lit(missing_as_zero)).otherwise(value.isNotNull())
    return value, ok
