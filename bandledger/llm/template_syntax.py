"""Chat template parser for a small, sandboxed subset of Jinja-style syntax.

``{{ value }}`` prints a value and ``{# ... #}`` is a comment. The statements are
``{% for x in xs %}``, ``{% if %}`` with ``elif`` and ``else``, ``{% set x = value %}`` and
``{% generation %}``, which marks text to train on; blocks close with ``{% end... %}``. A dash
inside a delimiter, as in ``{%-``, strips the whitespace on that side.

Expressions support variables, strings, integers, lists, true, false and none, with field access,
indexing, slicing, filters, comparisons, ``in``, ``and or not``, ``+ - % ~`` and
``a if test else b``. Function calls, imports and multiplication are not supported.
"""

import ast
import re
from collections.abc import Iterator
from typing import Any, NamedTuple

_TAG = re.compile(r"\{([{%#])(-?)")
_TOKEN = re.compile(
    r"""\s*(?:(?P<close>-?(?:\}\}|%\}))|(?P<literal>[0-9]+|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")"""
    r"|(?P<name>[A-Za-z][A-Za-z0-9_]*)|(?P<sign>[=!<>]=|[-+%~|.,:=<>()\[\]]))",
    re.DOTALL,
)
_CONSTANTS = {"true": True, "false": False, "none": None}
# Binary operators from lowest to highest precedence; unary "not" binds just tighter than "and".
_PRECEDENCE = (
    ("or",),
    ("and",),
    ("==", "!=", "<", "<=", ">", ">=", "in"),
    ("~",),
    ("+", "-"),
    ("%",),
)
_NOT_LEVEL = 2


class TemplateError(ValueError):
    """Raised when a template is malformed or uses a feature the sandbox does not support."""


class Node(NamedTuple):
    """A syntax tree node. ``value`` is a constant, or the name of a variable or operator."""

    kind: str
    value: Any = None
    children: tuple["Node", ...] = ()


def parse(source: str) -> Node:
    """Parse a template into a syntax tree."""
    parser = _Parser(source)
    tree, _ = parser.block("")
    return tree


def _tokenize(source: str) -> Iterator[tuple[str, str]]:
    """Yield tokens as (kind, text) pairs."""
    pos = 0
    while tag := _TAG.search(source, pos):
        text = source[pos : tag.start()]
        yield "text", text.rstrip() if tag[2] else text
        pos = tag.end()
        if tag[1] == "#":
            pos = source.find("#}", pos) + 2
            if pos < 2:
                raise TemplateError("A comment is not closed")
        else:
            yield "open", tag[1]
            kind = None
            while kind != "close":
                if not (token := _TOKEN.match(source, pos)):
                    raise TemplateError(f"Cannot read {source[pos : pos + 20]!r}")
                kind, pos = token.lastgroup, token.end()
                yield kind, token[kind].lstrip("-") if kind == "close" else token[kind]
        if source[pos - 3] == "-":
            pos = len(source) - len(source[pos:].lstrip())
    yield "text", source[pos:]
    yield "end", ""


class _Parser:
    """Recursive descent parser for template tokens."""

    def __init__(self, source: str):
        self._ahead = list(_tokenize(source))[::-1]

    def block(self, *end_keywords: str) -> tuple[Node, str]:
        """Parse up to an end keyword and return (block, keyword). "" matches the end of input."""
        body = []
        while True:
            kind, text = self._ahead.pop()
            if kind == "text":
                body.append(Node("print", None, (Node("constant", text),)))
            elif text == "{":
                body.append(Node("print", None, (self._expression(),)))
                self._expect("}}")
            elif (keyword := self._name() if kind == "open" else "") in end_keywords:
                return Node("block", None, tuple(body)), keyword
            else:
                body.append(self._statement(keyword))

    def _statement(self, keyword: str) -> Node:
        if keyword == "if":
            return self._conditional()
        if keyword == "generation":
            return Node("generation", None, (self._body("endgeneration"),))
        if keyword == "for":
            name = self._name()
            self._expect("in")
            return Node("for", name, (self._binary(0), self._body("endfor")))
        if keyword == "set":
            name = self._name()
            self._expect("=")
            value = self._expression()
            self._expect("%}")
            return Node("set", name, (value,))
        raise TemplateError(f"Unexpected {keyword or 'end of the template'}")

    def _body(self, end_keyword: str) -> Node:
        self._expect("%}")
        body, _ = self.block(end_keyword)
        self._expect("%}")
        return body

    def _conditional(self) -> Node:
        condition = self._expression()
        self._expect("%}")
        then_branch, end_keyword = self.block("elif", "else", "endif")
        if end_keyword == "endif":
            self._expect("%}")
            return Node("if", None, (condition, then_branch, Node("block")))
        else_branch = (
            self._conditional() if end_keyword == "elif" else self._body("endif")
        )
        return Node("if", None, (condition, then_branch, else_branch))

    def _expression(self) -> Node:
        value = self._binary(0)
        if not self._accept("if"):
            return value
        condition = self._binary(0)
        self._expect("else")
        return Node("if", None, (condition, value, self._expression()))

    def _binary(self, level: int) -> Node:
        if level == len(_PRECEDENCE):
            return self._postfix()
        if level == _NOT_LEVEL and self._accept("not"):
            return Node("apply", "not", (self._binary(level),))
        left = self._binary(level + 1)
        while op := self._accept(*_PRECEDENCE[level]):
            kind = op if op in ("and", "or") else "apply"
            left = Node(kind, op, (left, self._binary(level + 1)))
        return left

    def _postfix(self) -> Node:
        value = self._atom()
        while op := self._accept(".", "[", "|"):
            if op == ".":
                value = Node("apply", "item", (value, Node("constant", self._name())))
            elif op == "[":
                value = self._subscript(value)
            else:
                name = self._name()
                arguments = self._series(")") if self._accept("(") else ()
                value = Node("apply", f"|{name}", (value, *arguments))
        return value

    def _subscript(self, value: Node) -> Node:
        start = Node("constant") if self._ahead[-1][1] == ":" else self._expression()
        node = Node("apply", "item", (value, start))
        if self._accept(":"):
            end = Node("constant") if self._ahead[-1][1] == "]" else self._expression()
            node = Node("apply", "slice", (value, start, end))
        self._expect("]")
        return node

    def _atom(self) -> Node:
        if self._accept("-"):
            return Node("apply", "-", (Node("constant", 0), self._atom()))
        if self._accept("["):
            return Node("apply", "list", self._series("]"))
        if self._accept("("):
            inner = self._expression()
            self._expect(")")
            return inner
        if self._ahead[-1][0] == "literal":
            text = self._ahead.pop()[1]
            return Node(
                "constant",
                ast.literal_eval(text.replace("\n", r"\n").lstrip("0") or "0"),
            )
        name = self._name()
        return (
            Node("constant", _CONSTANTS[name])
            if name in _CONSTANTS
            else Node("variable", name)
        )

    def _series(self, closing_token: str) -> tuple[Node, ...]:
        values = []
        while not self._accept(closing_token):
            if values:
                self._expect(",")
            values.append(self._expression())
        return tuple(values)

    def _accept(self, *texts: str) -> str | None:
        return self._ahead.pop()[1] if self._ahead[-1][1] in texts else None

    def _expect(self, text: str) -> None:
        if not self._accept(text):
            raise TemplateError(f"Expected {text} before {self._ahead[-1][1]}")

    def _name(self) -> str:
        kind, text = self._ahead.pop()
        if kind != "name":
            raise TemplateError(f"Expected a name before {text}")
        return text
