"""A catalogue of named text patterns and a compiler from layouts to one Java regex.

A layout mixes literal regex text with references: ``%{NAME}`` (match only), ``%{NAME:field}``
(capture as text), ``%{NAME:field:type}`` (capture and convert: int, long, float, double,
boolean) and ``%{NAME:field;type;format}`` (also ``timestamp`` or ``date`` parsed with a
datetime pattern), plus raw named groups ``(?<field>...)``.  Patterns may reference other patterns.  Java
rejects repeated group names and names with ``_``, so captures become numbered groups and the
compiler returns the field list in group order.  A capture named ``UNWANTED`` produces no field.

Each expression is put together from the rules of its format: numbers by their range, names from the
calendar, addresses and URIs from the parts that RFC 4291, RFC 1123 and RFC 3986 define.
"""

from __future__ import annotations

import re

HEX = "[0-9A-Fa-f]"
#: A decimal number: digits, a fraction, or both.
DECIMAL = r"[+-]?(?=\.?[0-9])[0-9]*(?:\.[0-9]+)?"
#: Up to 63 letters, digits and hyphens, the first no hyphen.  Possessive: a shorter label never
#: helps what follows to match.
_LABEL = "[0-9A-Za-z][0-9A-Za-z-]{0,62}+"
HOST_NAME = rf"{_LABEL}(?:\.{_LABEL})*+\.?"
#: One to three digits, unless they say more than 255.
_BYTE = "(?!25[6-9]|2[6-9][0-9]|[3-9][0-9]{2})[0-9]{1,3}"
ADDRESS_4 = r"\.".join([_BYTE] * 4)
_GROUPS = f"{HEX}{{1,4}}(?::{HEX}{{1,4}})*"
#: Eight groups, or fewer around one "::"; the last two may be written as an IPv4 address.
ADDRESS_6 = (f"(?:(?:{HEX}{{1,4}}:){{7}}{HEX}{{1,4}}|(?!(?:{HEX}*:){{9}})(?:{_GROUPS})?::"
             f"(?:(?:{HEX}{{1,4}}:)*{ADDRESS_4}|{_GROUPS})?)(?:%[0-9A-Za-z]+)?")

_MONTHS = ("January February March April May June July August September October November December").split()
_DAYS = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()
_LEVELS = ("emergency emerg alert critical crit error err warning warn notice info debug trace fatal severe").split()
#: RFC 3986 "pchar": what a path segment may hold.
_SEGMENT_CHAR = f"(?:[A-Za-z0-9._~!$&'()*+,;=:@-]|%{HEX}{{2}})"


def _numbers(low: int, high: int, padded: bool = False) -> str:
    """Every number of a range in two digits and, unless ``padded``, without its leading zero."""
    texts = {f"{n:02d}" for n in range(low, high + 1)} | (set() if padded else {str(n) for n in range(low, high + 1)})
    return "(?:" + "|".join(sorted(texts, key=lambda t: (-len(t), t))) + ")"


def _names(names: list[str]) -> str:
    """Names in full or by their first three letters."""
    return "(?:" + "|".join(n[:3] + (f"(?:{n[3:]})?" if n[3:] else "") for n in names) + r")\b"


def _common_log(version: str = "", response: str = "", size: str = "") -> str:
    """The common access log format, its numbers captured with the given types; ``-`` stands for no bytes."""
    return (r'%{IPORHOST:clientip} %{USER:ident} %{USER:auth} \[%{HTTPDATE:timestamp}\] '
            rf'"(?:%{{WORD:verb}} %{{NOTSPACE:request}}(?: HTTP/%{{NUMBER:httpversion{version}}})?|%{{DATA:rawrequest}})" '
            rf"%{{NUMBER:response{response}}} (?:%{{NUMBER:bytes{size}}}|-)")


# Named patterns; each may reference others with %{NAME}.
PATTERNS: dict[str, str] = {
    # numbers
    "INT": "[+-]?[0-9]+",
    "BASE10NUM": DECIMAL,
    "NUMBER": "%{BASE10NUM}",
    "BASE16NUM": f"[+-]?(?:0[xX])?{HEX}+",
    "BASE16FLOAT": rf"[+-]?(?:0[xX])?(?=\.?{HEX}){HEX}*(?:\.{HEX}*)?",
    "POSINT": "[1-9][0-9]*",
    "NONNEGINT": "[0-9]+",
    # text and ids
    "USERNAME": "[a-zA-Z0-9._-]+",
    "USER": "%{USERNAME}",
    "WORD": r"\b\w+\b",
    "NOTSPACE": r"\S+",
    "SPACE": r"\s*",
    "DATA": ".*?",
    "GREEDYDATA": ".*",
    "QUOTEDSTRING": "(?:" + "|".join(rf"{q}[^{q}\\]*+(?:\\.[^{q}\\]*+)*+{q}" for q in "\"'") + ")",
    "QS": "%{QUOTEDSTRING}",
    "UUID": "-".join(f"{HEX}{{{n}}}" for n in (8, 4, 4, 4, 12)),
    # network
    "CISCOMAC": r"\.".join([HEX + "{4}"] * 3),
    "WINDOWSMAC": "-".join([HEX + "{2}"] * 6),
    "COMMONMAC": ":".join([HEX + "{2}"] * 6),
    "MAC": f"{HEX}{{2}}(?:(?::{HEX}{{2}}){{5}}|(?:-{HEX}{{2}}){{5}}|{HEX}{{2}}(?:[.]{HEX}{{4}}){{2}})",
    "IPV4": f"(?<![0-9]){ADDRESS_4}(?![0-9])",
    "IPV6": ADDRESS_6,
    "IP": f"(?:(?={HEX}*:)%{{IPV6}}|(?=[0-9]+[.])%{{IPV4}})",         # the first separator tells the version
    "HOSTNAME": HOST_NAME,
    "HOST": "%{HOSTNAME}",
    "IPORHOST": "(?:%{IPV6}|%{HOSTNAME})",        # an IPv4 address is spelt like a host name
    "HOSTPORT": "%{IPORHOST}:%{POSINT}",
    # paths and URIs
    "UNIXPATH": r"/[^\s?#]*",
    "WINPATH": r"(?:[A-Za-z]:|\\)\\[^\s?*<>|]*",
    "PATH": "(?:%{UNIXPATH}|%{WINPATH})",
    "TTY": r"/dev/(?:pts/|tty\w*?)[0-9]+",
    "URIPROTO": "[A-Za-z][0-9A-Za-z.+-]*",
    "URIHOST": "%{IPORHOST}(?::%{POSINT})?",
    "URIPATH": f"(?:/{_SEGMENT_CHAR}*+)++",
    "URIPARAM": rf"\?(?:{_SEGMENT_CHAR}|[/?|\[\]])*+",
    "URIPATHPARAM": "%{URIPATH}(?:%{URIPARAM})?",
    "URI": r"%{URIPROTO}://(?:[^\s/?#@]*+@)?(?:%{URIHOST})?(?:%{URIPATHPARAM})?",
    # date and time parts
    "MONTH": r"\b" + _names(_MONTHS),
    "MONTHNUM": _numbers(1, 12),
    "MONTHNUM2": _numbers(1, 12, padded=True),
    "MONTHDAY": _numbers(1, 31),
    "DAY": _names(_DAYS),
    "YEAR": "[0-9]{2}(?:[0-9]{2})?",
    "HOUR": _numbers(0, 23),
    "MINUTE": _numbers(0, 59, padded=True),
    "SECOND": _numbers(0, 60) + "(?:[.,:][0-9]+)?",
    "TIME": "%{HOUR}:%{MINUTE}(?::%{SECOND})?",
    "ISO8601_TIMEZONE": "(?:Z|[+-]%{HOUR}(?::?%{MINUTE})?)",
    "ISO8601_SECOND": "%{SECOND}",
    "TZ": "[A-Z]{3}",
    # dates and timestamps
    "DATE_US": "%{MONTHNUM}[/-]%{MONTHDAY}[/-]%{YEAR}",
    "DATE_EU": "%{MONTHDAY}[./-]%{MONTHNUM}[./-]%{YEAR}",
    "TIMESTAMP_ISO8601": "%{YEAR}-%{MONTHNUM}-%{MONTHDAY}[T ]%{HOUR}:?%{MINUTE}(?::?%{SECOND})?(?:%{ISO8601_TIMEZONE})?",
    "DATE": "(?:%{DATE_US}|%{DATE_EU})",
    "DATESTAMP": "%{DATE}[- ]%{TIME}",
    "DATESTAMP_RFC822": "%{DAY} %{MONTH} %{MONTHDAY} %{YEAR} %{TIME} %{TZ}",
    "DATESTAMP_RFC2822": "%{DAY}, %{MONTHDAY} %{MONTH} %{YEAR} %{TIME} %{ISO8601_TIMEZONE}",
    "DATESTAMP_OTHER": "%{DAY} %{MONTH} %{MONTHDAY} %{TIME} %{TZ} %{YEAR}",
    "DATESTAMP_EVENTLOG": "[0-9]{4}" + "".join(_numbers(*r, padded=True) for r in ((1, 12), (1, 31), (0, 23), (0, 59), (0, 60))),
    "HTTPDATE": "%{MONTHDAY}/%{MONTH}/%{YEAR}:%{TIME} %{INT}",
    # syslog: printable names without ":" and brackets
    "SYSLOGTIMESTAMP": "%{MONTH} +%{MONTHDAY} %{TIME}",
    "PROG": r"[!-~&&[^:\[\]]]+",
    "SYSLOGPROG": r"%{PROG:program}(?:\[%{POSINT:pid:int}\])?",
    "SYSLOGHOST": "%{IPORHOST}",
    "SYSLOGFACILITY": r"<%{NONNEGINT:facility:int}\.%{NONNEGINT:priority:int}>",
    "SYSLOGBASE": "%{SYSLOGTIMESTAMP:timestamp} (?:%{SYSLOGFACILITY} )?%{SYSLOGHOST:logsource} %{SYSLOGPROG}:",
    "MESSAGESLOG": "%{SYSLOGBASE} %{GREEDYDATA:message}",
    # web access logs
    "COMMONAPACHELOG": _common_log(),
    "COMBINEDAPACHELOG": "%{COMMONAPACHELOG} %{QS:referrer} %{QS:agent}",
    "COMMONAPACHELOG_DATATYPED": _common_log(":float", ":int", ":long"),
    "LOGLEVEL": "(?i:" + "|".join(_LEVELS) + ")",
}

TYPES = {"int": "int", "long": "bigint", "float": "float", "double": "double",
         "boolean": "boolean", "string": "string"}

_REF = re.compile(r"%\{(\w+)(?::([\w@.\[\]-]+))?(?:[:;](\w+))?(?:;([^}]*))?\}")
_NAMED_GROUP = re.compile(r"\(\?<([A-Za-z][A-Za-z0-9_]*)>")


def _plain_groups_to_noncapturing(text: str) -> str:
    """Turn unnamed capturing groups ``(`` into ``(?:`` so group numbers stay ours."""
    out, i, in_class = [], 0, False
    while i < len(text):
        ch = text[i]
        if ch == "\\":
            out.append(text[i:i + 2])
            i += 2
            continue
        if in_class:
            in_class = ch != "]"
        elif ch == "[":
            in_class = True
        elif ch == "(" and not text.startswith("(?", i):
            out.append("(?:")
            i += 1
            continue
        out.append(ch)
        i += 1
    return "".join(out)


def compile_layout(layout: str, patterns: dict[str, str] | None = None,
                   max_depth: int = 32) -> tuple[str, list[tuple[str, str]]]:
    """Compile a layout to a Java regex with numbered groups and the ``(field, type)`` list."""
    catalogue = dict(PATTERNS)
    catalogue.update(patterns or {})
    fields: list[tuple[str, str]] = []

    def expand(text: str, depth: int) -> str:
        if depth > max_depth:
            raise ValueError("pattern references nest too deeply (a cycle?)")
        text = _plain_groups_to_noncapturing(text)
        out, pos = [], 0
        for m in re.finditer(_REF.pattern + "|" + _NAMED_GROUP.pattern, text):
            out.append(text[pos:m.start()])
            pos = m.end()
            if m.group(0).startswith("(?<"):
                field = m.group(5)
                if field == "UNWANTED":
                    out.append("(?:")
                else:
                    fields.append((field, "string"))
                    out.append("(")
                continue
            name, field, kind, fmt = m.group(1), m.group(2), m.group(3), m.group(4)
            if name not in catalogue:
                raise KeyError(f"unknown pattern {name}")
            if field and field != "UNWANTED":
                kind = (kind or "string").lower()
                if kind in ("timestamp", "date") and fmt:
                    fields.append((field, f"{kind};{fmt}"))
                else:
                    fields.append((field, TYPES.get(kind, "string")))
                out.append("(" + expand(catalogue[name], depth + 1) + ")")
            else:
                out.append("(?:" + expand(catalogue[name], depth + 1) + ")")
        out.append(text[pos:])
        return "".join(out)

    return expand(layout, 0), fields
