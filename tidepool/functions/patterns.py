"""File-name globs and SQL LIKE patterns as Java regular expressions."""

from __future__ import annotations

import re


def _class(body: str) -> str:
    neg = body.startswith(("!", "^"))
    if neg:
        body = body[1:]
    body = body.replace("\\", "\\\\").replace("[", "\\[")
    return "[" + ("^" if neg else "") + body + "]"


def _translate(pattern: str, any_run: str, one: str) -> str:
    out, i, n = [], 0, len(pattern)
    while i < n:
        ch = pattern[i]
        if ch == any_run:
            out.append(".*")
        elif ch == one:
            out.append(".")
        elif ch == "[":
            j = pattern.find("]", i + 2 if i + 1 < n and pattern[i + 1] in "!^" else i + 1)
            if j == -1:
                out.append("\\[")
            else:
                out.append(_class(pattern[i + 1 : j]))
                i = j
        else:
            out.append(re.escape(ch) if not ch.isalnum() else ch)
        i += 1
    return "(?s)\\A" + "".join(out) + "\\z"


def glob_regex(glob: str) -> str:
    """Case-sensitive whole-name glob: ``*`` any run, ``?`` one character."""
    return _translate(glob, "*", "?")


def like_regex(pattern: str) -> str:
    """LIKE with character classes: ``%`` any run, ``_`` one, ``[..]`` a set."""
    return _translate(pattern, "%", "_")
