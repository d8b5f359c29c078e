"""A lexer that finds source code and configuration assignments anywhere in a text.

It alternates between two modes: scanning for a target, then parsing the constant expression assigned to it.
This makes it robust to unbalanced quotes and brackets in the prose around a snippet.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

_NAME = r"[A-Za-z_][\w.-]*+"
# Name suffixes of functions that take a config key followed by its value or default, such as getenv and setProperty.
_SETTING_CALLS = ("default", "define", "env", "fetch", "get", "property", "put", "set")
_AFTER_SETTING_CALL = "|".join(rf"(?<={suffix}\()" for suffix in _SETTING_CALLS)
# A line of cryptographic key material. Other lines in a YAML block are parsed as separate assignments.
_KEY_LINE = r"(?:-----[A-Z ]++-----|[^\s:=]++=*+)(?=\r?\n|\Z)"
_BEFORE_STRING = r"""(?=[bfru]{0,2}["'])"""

_TARGET = re.compile(
    rf"""
      \b(?:key|name)=["'](?P<setting>{_NAME})["'][ \t]++value=
    | (?:\#[ \t]*+define|\bENV)[ \t]++(?P<macro>{_NAME})[ \t]++(?!=)
    | \((?i:{_AFTER_SETTING_CALL})\s*+["'](?P<argument>{_NAME})["']\s*+,\s*+
    | <(?P<element>{_NAME})>
    | (?<![\w.-])[.-]*+(?P<variable>{_NAME})(?:\[\d*+\]|["']?\]?)
      (?::[ \t]*+&?[A-Za-z][\w\[\]]*+(?=[ \t]++=))?
      [ \t]*+(?::=|\+=|=>|<-|=(?!=)|:(?![:/]))[ \t]*+(?:\\\r?\n[ \t]*+)?
    """,
    re.VERBOSE | re.ASCII,
)
_TERM = re.compile(
    rf"""
      [bfru]{{0,2}}(?:
          (?P<fence>"{{3}}|'{{3}})(?P<block>(?s:.*?))(?P=fence)
        | "(?P<double>(?:[^"\\\n]|\\.)*+)"
        | '(?P<single>(?:[^'\\\n]|\\.)*+)'
        | `(?P<template>[^`]*+)`
      )
    | [|>][+-]?[ \t]*+\r?\n(?P<indent>[ \t]++)(?P<lines>{_KEY_LINE}(?:\r?\n(?P=indent){_KEY_LINE})*)
    | \$\{{?(?P<reference>{_NAME})\}}?
    | (?P<bare>[^\s"'`,;&<>()\[\]{{}}]++)
    """,
    re.VERBOSE | re.ASCII,
)
_ANNOTATION = re.compile(r":[ \t]*+(\w++)[ \t]++=", re.ASCII)
_CONCATENATION = re.compile(
    r"""[ \t]*+(?:\+|\|\|)\s*+|[ \t]++\.\.?[ \t]++|(?<=["'])[ \t]*+(?=["'])|(?=\$)"""
)
_OPENING_BRACKET = re.compile(rf"\(\s*+{_BEFORE_STRING}")
_CONCATENATION_IN_BRACKETS = re.compile(rf"\s*+(?:\+\s*+|{_BEFORE_STRING})")
_INTERPOLATION = re.compile(rf"\$?\{{({_NAME})\}}|\$([A-Za-z_]\w*+)", re.ASCII)
_ASSIGNMENT_PREFILTER = re.compile(r"=|:|<|#|\(|ENV")


class Term(NamedTuple):
    """One term of an expression. A ``bare`` word is an identifier in source code but a literal in a config file."""

    kind: str
    start: int
    end: int


class Assignment(NamedTuple):
    """A parsed assignment. ``a: b = c`` assigns to ``a`` in code but to ``b`` in prose, so ``targets`` lists both."""

    targets: list[str]
    terms: list[Term]


def find_assignments(text: str) -> Iterator[Assignment]:
    """Yield assignments in order, including those nested in a value such as a connection string.

    Targets are ``name = ``, ``name: ``, ``"name": ``, ``name := ``, ``name => ``, ``name <- ``, ``table["name"] = ``,
    ``name: type = ``, ``name[] = ``, ``name += ``, ``--name=``, ``#define name``, ``ENV name``, ``<name>``,
    ``key="name" value=`` and calls like ``getenv("name", ``. An expression is a concatenation of ``string``,
    ``reference`` and ``bare`` terms, and ends at a function call. Parenthesized expressions may span multiple lines,
    and a YAML block of key material is parsed as a single string.
    """
    for assignment in _find_assignments_between(text, 0, len(text)):
        yield assignment
        for term in assignment.terms:
            yield from _find_assignments_between(text, term.start, term.end)


def _find_assignments_between(text: str, start: int, end: int) -> Iterator[Assignment]:
    if not _ASSIGNMENT_PREFILTER.search(text, start, end):
        return
    while target := _TARGET.search(text, start, end):
        terms, start = _parse_expression(text, target.end(), end)
        if "+=" in target[0]:
            terms.insert(0, Term("reference", *target.span("variable")))
        yield Assignment(
            [target[target.lastgroup], *_ANNOTATION.findall(target[0])], terms
        )


def _parse_expression(text: str, position: int, end: int) -> tuple[list[Term], int]:
    terms = []
    term_start = position
    concat_pattern = _CONCATENATION
    if bracket := _OPENING_BRACKET.match(text, position, end):
        term_start = bracket.end()
        concat_pattern = _CONCATENATION_IN_BRACKETS
    while (term := _TERM.match(text, term_start, end)) and not _is_next_target(term):
        kind = term.lastgroup if term.lastgroup in ("reference", "bare") else "string"
        position = term.end()
        if kind == "bare" and text.startswith(("(", "["), position):
            break
        terms.append(Term(kind, *term.span(term.lastgroup)))
        if not (concat_match := concat_pattern.match(text, position, end)):
            break
        term_start = concat_match.end()
    return terms, position


def _is_next_target(term: re.Match) -> bool:
    """Return whether a bare word starts a new assignment, as in ``Note: name: value``. Ignore Base64 padding."""
    target = term.lastgroup == "bare" and _TARGET.match(
        term.string, term.start(), term.endpos
    )
    has_base64_padding = term[0].endswith("=") and not term.string.startswith(
        ('"', "'"), term.end()
    )
    return bool(target) and target.end() >= term.end() and not has_base64_padding


def split_interpolation(literal: str) -> tuple[str, list[str]]:
    """Return the string with ``$name``, ``${name}`` and ``{name}`` placeholders removed, and the placeholder names."""
    return _INTERPOLATION.sub("", literal), [
        braced or plain for braced, plain in _INTERPOLATION.findall(literal)
    ]
