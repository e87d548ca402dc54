"""Named, composable patterns compiled to one literal Java regular expression.

A pattern such as ``%{IPV4:ipv4} %{LOGLEVEL:level}`` refers to named
definitions.  ``%{NAME:field}`` inserts the definition and captures it as
column ``field``; ``%{NAME}`` inserts it without capturing.  Definitions may
refer to other definitions.

Expansion happens once, on the Spark driver, before any data is read, so a
job only ever sees a literal regex: Spark compiles it once per task and the
extraction stays inside generated code with no Python in the row path.
Unknown, cyclic and duplicate names raise :class:`PatternError` at that point.

Plain groups written inside definitions (or in the pattern text) are turned
into non-capturing groups, so the only capturing groups are the named
fields, numbered in pattern order.  ``.`` matches any character but a line
feed, as in RE2.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from lograft.functions.text import as_col

# The default definitions of the application-log pattern, in their original
# order.  Some differ from widely used grok patterns of the same name: DATA
# needs two or more characters between brackets, LOGLEVEL knows no ERROR or
# FATAL, and the time zone is required.
DEFAULT_DEFINITIONS: tuple[tuple[str, str], ...] = (
    ("YEAR", r"(?:(?:19|20)[0-9]{2})"),
    ("MONTHNUM", r"(?:0?[1-9]|1[0-2])"),
    ("MONTHDAY", r"(?:(?:0[1-9])|(?:[12][0-9])|(?:3[01])|[1-9])"),
    ("HOUR", r"(?:2[0123]|[01]?[0-9])"),
    ("MINUTE", r"(?:[0-5][0-9])"),
    ("SECOND", r"(?:(?:[0-5]?[0-9]|60)(?:[:.,][0-9]+)?)"),
    ("DATA", r"\[.+.]"),
    ("GREEDYDATA", r".*"),
    ("IPV4", r"(?:(?:[0-1]?[0-9]{1,2}|2[0-4][0-9]|25[0-5])[.](?:[0-1]?[0-9]{1,2}|2[0-4][0-9]|25[0-5])[.](?:[0-1]?[0-9]{1,2}|2[0-4][0-9]|25[0-5])[.](?:[0-1]?[0-9]{1,2}|2[0-4][0-9]|25[0-5]))"),
    ("ISO8601_TIMEZONE", r"(?:Z|[+-]%{HOUR}(?::?%{MINUTE}))"),
    ("LOGLEVEL", r"([Ii]nfo|INFO|[Tt]race|TRACE|[Dd]ebug|DEBUG|WARN?(?:ING)?)"),
    ("TIMESTAMP_ISO8601", r"%{YEAR}-%{MONTHNUM}-%{MONTHDAY}[T ]%{HOUR}:?%{MINUTE}(?::?%{SECOND})?%{ISO8601_TIMEZONE}"),
)

# The application-log layout: address, time, level, bracketed class, message.
APP_LOG_PATTERN = "%{IPV4:ipv4} %{TIMESTAMP_ISO8601:time} %{LOGLEVEL:loglevel} %{DATA:class}:%{GREEDYDATA:msg}"

_REF = re.compile(r"%\{([^{}:]*)(?::([^{}]*))?\}")
_NAME = re.compile(r"[A-Za-z0-9_]+\Z")
_FIELD = re.compile(r"[A-Za-z_][A-Za-z0-9_]*\Z")

# POSIX bracket classes, which Java's regex engine does not understand inside
# a character class, mapped to their Java equivalents.
_POSIX = {
    "alnum": r"\p{Alnum}", "alpha": r"\p{Alpha}", "ascii": r"\p{ASCII}",
    "blank": r" \t", "cntrl": r"\p{Cntrl}", "digit": "0-9", "graph": r"\p{Graph}",
    "lower": "a-z", "print": r"\p{Print}", "punct": r"\p{Punct}",
    "space": r"\s", "upper": "A-Z", "word": r"\w", "xdigit": "0-9A-Fa-f",
}


class PatternError(ValueError):
    """A pattern or definition set that cannot be compiled."""


@dataclass(frozen=True)
class CompiledPattern:
    """A literal regex and the field captured by each of its groups."""

    regex: str
    fields: tuple[str, ...]

    def group(self, field: str) -> int:
        return self.fields.index(field) + 1

    def matched(self, line: str | Column) -> Column:
        """True when the line contains a match; NULL lines give False."""
        return F.coalesce(as_col(line).rlike(self.regex), F.lit(False))

    def columns(self, line: str | Column, matched: Column | None = None) -> dict[str, Column]:
        """One column per field: the captured text, NULL when not matched."""
        line = as_col(line)
        m = self.matched(line) if matched is None else matched
        return {
            f: F.when(m, F.regexp_extract(line, self.regex, i + 1))
            for i, f in enumerate(self.fields)
        }


class PatternLibrary:
    """A validated set of named definitions.

    ``definitions`` is a mapping or a sequence of ``(name, regex)`` pairs.
    With ``use_defaults`` they extend :data:`DEFAULT_DEFINITIONS`.  A name
    given twice, a reference to a missing name and a cycle of references all
    raise :class:`PatternError` here, before any data is read.
    """

    def __init__(
        self,
        definitions: Mapping[str, str] | Iterable[tuple[str, str]] | None = None,
        use_defaults: bool = True,
    ):
        pairs: list[tuple[str, str]] = list(DEFAULT_DEFINITIONS) if use_defaults else []
        if definitions is not None:
            pairs += list(definitions.items()) if isinstance(definitions, Mapping) else list(definitions)
        defs: dict[str, str] = {}
        for name, body in pairs:
            if not isinstance(name, str) or not _NAME.match(name):
                raise PatternError(f"invalid definition name {name!r}")
            if name in defs:
                raise PatternError(f"duplicate definition name {name!r}")
            defs[name] = body
        self._defs = defs
        self._expanded: dict[str, str] = {}
        for name in defs:
            self._expand_definition(name, ())

    @property
    def names(self) -> tuple[str, ...]:
        return tuple(self._defs)

    def _expand_definition(self, name: str, stack: tuple[str, ...]) -> str:
        if name in self._expanded:
            return self._expanded[name]
        if name in stack:
            raise PatternError("cyclic definitions: " + " -> ".join(stack + (name,)))
        if name not in self._defs:
            raise PatternError(f"unknown definition {name!r}")

        def expand(match: re.Match) -> str:
            ref, field = match.group(1), match.group(2)
            if field is not None:
                raise PatternError(f"definition {name!r} may not capture field {field!r}")
            return "(?:" + self._expand_definition(ref, stack + (name,)) + ")"

        body = _plain_groups_to_noncapturing(self._defs[name])
        out = _REF.sub(expand, body)
        self._expanded[name] = out
        return out

    def compile(self, pattern: str) -> CompiledPattern:
        """Expand ``pattern`` into a literal regex with one group per field."""
        fields: list[str] = []

        def expand(match: re.Match) -> str:
            ref, field = match.group(1), match.group(2)
            inner = self._expand_definition(ref, ())
            if field is None:
                return "(?:" + inner + ")"
            if not _FIELD.match(field):
                raise PatternError(f"invalid field name {field!r}")
            if field in fields:
                raise PatternError(f"duplicate field name {field!r}")
            fields.append(field)
            return "(" + inner + ")"

        body = _REF.sub(expand, _plain_groups_to_noncapturing(pattern))
        if not fields:
            raise PatternError("pattern captures no field")
        return CompiledPattern("(?d)" + body, tuple(fields))


def compile_pattern(pattern: str, definitions=None, use_defaults: bool = True) -> CompiledPattern:
    """Compile ``pattern`` against the default library plus ``definitions``."""
    return PatternLibrary(definitions, use_defaults).compile(pattern)


def _plain_groups_to_noncapturing(text: str) -> str:
    """Rewrite capturing groups as ``(?:`` and POSIX classes for Java.

    ``%{...}`` references are left untouched; escapes, ``\\Q...\\E`` quotes
    and character classes are skipped, so only real group openers change.
    """
    out: list[str] = []
    i, n, depth = 0, len(text), 0
    while i < n:
        ch = text[i]
        if ch == "\\":
            if text.startswith("\\Q", i):
                end = text.find("\\E", i + 2)
                end = n if end < 0 else end + 2
                out.append(text[i:end])
                i = end
                continue
            out.append(text[i:i + 2])
            i += 2
            continue
        if depth:
            if text.startswith("[:", i):
                end = text.find(":]", i + 2)
                name = text[i + 2:end] if end > 0 else ""
                if name in _POSIX:
                    out.append(_POSIX[name])
                    i = end + 2
                    continue
                if end > 0 and name.isalpha():
                    raise PatternError(f"unknown POSIX class [:{name}:]")
            if ch == "[":
                depth += 1
            elif ch == "]":
                depth -= 1
            out.append(ch)
            i += 1
            continue
        if ch == "[":
            depth = 1
            out.append(ch)
            # A ']' right after '[' or '[^' is a literal member of the class.
            j = i + 1
            if text.startswith("^", j):
                out.append("^")
                j += 1
            if text.startswith("]", j):
                out.append("\\]")
                j += 1
            i = j
            continue
        if ch == "%" and text.startswith("%{", i):
            end = text.find("}", i)
            end = n if end < 0 else end + 1
            out.append(text[i:end])
            i = end
            continue
        if ch == "(":
            if text.startswith("(?", i):
                named = re.match(r"\(\?P?<([A-Za-z][A-Za-z0-9]*)>", text[i:])
                if named:
                    out.append("(?:")
                    i += named.end()
                    continue
                out.append("(?")
                i += 2
                continue
            out.append("(?:")
            i += 1
            continue
        out.append(ch)
        i += 1
    return "".join(out)
