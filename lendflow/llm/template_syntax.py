"""Parser for chat templates, supporting a small subset of the Jinja syntax used in model cards.

    {{ expression }}      {# comment #}      {% set name = expression %}
    {% if expression %} ... {% elif expression %} ... {% else %} ... {% endif %}
    {% for message in messages %} ... {% endfor %}
    {% generation %} ... {% endgeneration %}

A ``-`` just inside a delimiter strips the whitespace outside it. Expressions support strings,
integers, lists, ``true``, ``false``, ``none``, field access, indexing, filters,
``a if test else b`` and the operators in ``PRECEDENCE_LEVELS``. Function calls are not supported.
"""

from __future__ import annotations

import ast
import re
from collections.abc import Iterator
from typing import Any, NamedTuple

# Binary operators and unary ``not``, from lowest to highest precedence.
PRECEDENCE_LEVELS = (
    ("or",),
    ("and",),
    ("not",),
    ("==", "!=", "<", "<=", ">", ">=", "in", "not in"),
    ("+", "-"),
    ("~",),
    ("%", "//"),
)
LITERALS = {"true": True, "false": False, "none": None}
_STRING = r""""(?:[^"\\]|\\.)*+"|'(?:[^'\\]|\\.)*+'"""
_CODE = rf"""(?:{_STRING}|[^"'])*?"""
_TAG = re.compile(rf"(\{{\{{{_CODE}\}}\}}|\{{%{_CODE}%\}}|\{{#.*?#\}})", re.DOTALL)
_TOKEN = re.compile(rf"{_STRING}|not in\b|\w+|[=!<>]=|//|\S", re.DOTALL)


class TemplateError(ValueError):
    """Raised when a template is malformed or violates the sandbox restrictions."""


class Node(NamedTuple):
    """An abstract syntax tree node.

    Expression kinds are ``constant``, ``name``, ``apply`` (``value`` names the operation), ``and``,
    ``or`` and ``choose``. Statement kinds are ``block``, ``output``, ``if``, ``for``, ``set`` and
    ``generation``.
    """

    kind: str
    children: tuple[Node, ...] = ()
    value: Any = None


def parse(source: str) -> Node:
    """Parse a template into an abstract syntax tree."""
    try:
        return _parse_block(_iter_segments(source), closers=())[0]
    except RecursionError:
        raise TemplateError("the template is nested too deeply") from None


class _TagParser:
    """Tokenizer and recursive-descent expression parser for a single tag."""

    def __init__(self, code: str):
        self.code = code.strip()
        self.rest = _TOKEN.findall(code)[::-1]

    def error(self, expected: str) -> TemplateError:
        return TemplateError(f"expected {expected} in {self.code!r}")

    def accept(self, *options: str) -> str | None:
        return self.rest.pop() if self.rest and self.rest[-1] in options else None

    def expect(self, token: str) -> None:
        if not self.accept(token):
            raise self.error(repr(token))

    def name(self) -> str:
        if not (self.rest and self.rest[-1].isidentifier()):
            raise self.error("a name")
        return self.rest.pop()

    def finish(self, node: Node | None = None) -> Node | None:
        if self.rest:
            raise self.error(f"nothing at {self.rest[-1]!r}")
        return node

    def expression(self) -> Node:
        value = self.binary(0)
        if not self.accept("if"):
            return value
        condition = self.binary(0)
        else_value = self.expression() if self.accept("else") else Node("constant")
        return Node("choose", (condition, value, else_value))

    def binary(self, level: int) -> Node:
        if level == len(PRECEDENCE_LEVELS):
            return self.postfix()
        if PRECEDENCE_LEVELS[level] == ("not",):
            if self.accept("not"):
                return Node("apply", (self.binary(level),), "not")
            return self.binary(level + 1)
        left = self.binary(level + 1)
        while operator := self.accept(*PRECEDENCE_LEVELS[level]):
            operands = (left, self.binary(level + 1))
            is_short_circuit = operator in ("and", "or")
            left = (
                Node(operator, operands)
                if is_short_circuit
                else Node("apply", operands, operator)
            )
        return left

    def postfix(self) -> Node:
        value = self.atom()
        while token := self.accept(".", "[", "|"):
            if token == ".":
                value = Node(
                    "apply", (value, Node("constant", value=self.name())), "item"
                )
            elif token == "[":
                value = Node("apply", (value, *self.items("]")), "item")
            else:
                name = self.name()
                arguments = self.items(")") if self.accept("(") else ()
                value = Node("apply", (value, *arguments), f"|{name}")
        return value

    def atom(self) -> Node:
        if self.accept("("):
            value = self.expression()
            self.expect(")")
            return value
        if self.accept("["):
            return Node("apply", self.items("]"), "list")
        if self.accept("-"):
            return Node("apply", (Node("constant", value=0), self.atom()), "-")
        if self.rest and re.fullmatch(
            rf"{_STRING}|0|[1-9][0-9]*", self.rest[-1], re.DOTALL
        ):
            return Node(
                "constant", value=ast.literal_eval(self.rest.pop().replace("\n", "\\n"))
            )
        name = self.name()
        return (
            Node("constant", (), LITERALS[name])
            if name in LITERALS
            else Node("name", (), name)
        )

    def items(self, end_token: str) -> tuple[Node, ...]:
        elements = []
        while not self.accept(end_token):
            if elements:
                self.expect(",")
            elements.append(self.expression())
        return tuple(elements)


def _iter_segments(source: str) -> Iterator[Node | _TagParser]:
    """Yield a statement for each text segment or output tag, and a parser for each control tag."""
    parts = ["", *_TAG.split(source), ""]
    for previous_tag, text, tag in zip(
        parts[::2], parts[1::2], parts[2::2], strict=False
    ):
        if unclosed_tag := re.search(r"\{[{%#].*", text):
            raise TemplateError(f"unclosed tag {unclosed_tag[0]!r}")
        text = text.lstrip() if previous_tag[-3:-2] == "-" else text
        text = text.rstrip() if tag[2:3] == "-" else text
        yield Node("output", (Node("constant", value=text),))
        parser = _TagParser(tag[2:-2].removeprefix("-").removesuffix("-"))
        if tag.startswith("{{"):
            yield Node("output", (parser.finish(parser.expression()),))
        elif tag.startswith("{%"):
            yield parser


def _parse_block(
    segments: Iterator, closers: tuple[str, ...]
) -> tuple[Node, str | None, _TagParser | None]:
    """Parse up to one of ``closers``, returning the block, the closing keyword and its parser."""
    statements = []
    for segment in segments:
        if isinstance(segment, Node):
            statements.append(segment)
        elif end_keyword := segment.accept(*closers):
            if end_keyword != "elif":
                segment.finish()
            return Node("block", tuple(statements)), end_keyword, segment
        else:
            statements.append(_parse_statement(segment.name(), segment, segments))
    if closers:
        raise TemplateError(f"missing {closers[-1]}")
    return Node("block", tuple(statements)), None, None


def _parse_statement(keyword: str, parser: _TagParser, segments: Iterator) -> Node:
    if keyword == "if":
        condition = parser.finish(parser.expression())
        body, end_keyword, end_parser = _parse_block(
            segments, ("elif", "else", "endif")
        )
        if end_keyword == "elif":
            return Node(
                "if", (condition, body, _parse_statement("if", end_parser, segments))
            )
        else_body = (
            _parse_block(segments, ("endif",))[0]
            if end_keyword == "else"
            else Node("block")
        )
        return Node("if", (condition, body, else_body))
    if keyword == "set":
        name = parser.name()
        parser.expect("=")
        return Node("set", (parser.finish(parser.expression()),), name)
    if keyword == "for":
        name = parser.name()
        parser.expect("in")
        parser.expect("messages")
        return parser.finish(
            Node("for", (_parse_block(segments, ("endfor",))[0],), name)
        )
    if keyword == "generation":
        return parser.finish(
            Node("generation", (_parse_block(segments, ("endgeneration",))[0],))
        )
    raise TemplateError(f"unexpected {keyword!r}")
