"""Compile chat templates to Python closures.

The language has text, ``{{ expression }}``, ``{% for x in list %}``,
``{% if %}`` with ``elif`` and ``else``, ``{% set x = expression %}`` and
``{% generation %}``, which marks what a model is trained to produce.
Expressions know string and number literals, names, fields (``m.role``,
``m['role']``), ``+``, ``==``, ``!=``, ``not``, ``and``, ``or``, parentheses and
filters (``text | escape``).  A template sees only the values passed to it:
fields are dictionary keys, never Python attributes, and nothing can be called
but the filters.

A template is parsed to a tree, constant parts are folded into literals, and
every node becomes a closure.  Rendering calls the closures and returns the
text with the (start, end) spans of its generation blocks.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

TOKEN = re.compile(r"""\s*(?:(?P<text>'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|(?P<number>\d+)|(?P<name>[A-Za-z_]\w*)|(?P<sign>==|!=|[-+|().\[\]=]))""")
TAG = re.compile(r"\{\{-?(.*?)-?\}\}|\{%-?(.*?)-?%\}", re.S)
ESCAPES = {"n": "\n", "t": "\t"}


class TemplateError(ValueError):
    """The template does not follow the language."""


def escape(text: str) -> str:
    """Make control strings harmless; ``unescape`` gives the text back."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def escape_line(text: str) -> str:
    """Like ``escape``, and keep the text on one line."""
    return escape(text).replace("\n", "\\n")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text, flags=re.S)


FILTERS: dict[str, Callable[[str], object]] = {
    "escape": escape, "escape_line": escape_line, "trim": str.strip, "lower": str.lower, "upper": str.upper, "length": len}


@dataclass(frozen=True)
class Const:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Apply:
    """A field, filter or operator on its arguments; pure, so constant arguments give a constant."""

    function: Callable[..., object]
    arguments: tuple


@dataclass(frozen=True)
class Choice:
    """``if``: the first branch whose test holds; also ``and`` and ``or``."""

    test: object
    yes: object
    no: object


@dataclass(frozen=True)
class Loop:
    name: str
    items: object
    body: object


@dataclass(frozen=True)
class Assign:
    name: str
    value: object


@dataclass(frozen=True)
class Marked:
    body: object


@dataclass(frozen=True)
class Block:
    parts: tuple


def field(value: object, key: object) -> object:
    if isinstance(value, dict):
        return value.get(key)
    if isinstance(value, (list, tuple)) and isinstance(key, int):
        return value[key] if -len(value) <= key < len(value) else None
    return None


def as_text(value: object) -> str:
    return "" if value is None else str(value)


class Expression:
    """Recursive-descent parser of one expression."""

    def __init__(self, source: str) -> None:
        self.tokens, at, source = [], 0, source.strip()
        while at < len(source):
            m = TOKEN.match(source, at)
            if not m:
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.tokens.append((m.lastgroup, m[m.lastgroup]))
            at = m.end()
        self.tokens.append(("end", ""))

    def take(self, *values: str) -> str | None:
        kind, value = self.tokens[0]
        if kind in ("name", "sign") and value in values:
            self.tokens.pop(0)
            return value
        return None

    def need(self, kind: str) -> str:
        if self.tokens[0][0] != kind:
            raise TemplateError(f"expected a {kind} before {self.tokens[0][1]!r}")
        return self.tokens.pop(0)[1]

    def whole(self) -> object:
        node = self.either()
        self.need("end")
        return node

    def either(self) -> object:
        node = self.both()
        while self.take("or"):
            node = Choice(node, node, self.both())
        return node

    def both(self) -> object:
        node = self.inverse()
        while self.take("and"):
            node = Choice(node, self.inverse(), node)
        return node

    def inverse(self) -> object:
        if self.take("not"):
            return Apply(lambda a: not a, (self.inverse(),))
        node = self.total()
        if sign := self.take("==", "!="):
            return Apply((lambda a, b: a == b) if sign == "==" else (lambda a, b: a != b), (node, self.total()))
        return node

    def total(self) -> object:
        node = self.filtered()
        while self.take("+"):
            node = Apply(lambda a, b: a + b if isinstance(a, int) and isinstance(b, int) else as_text(a) + as_text(b), (node, self.filtered()))
        return node

    def filtered(self) -> object:
        node = self.single()
        while self.take("|"):
            name = self.need("name")
            if name not in FILTERS:
                raise TemplateError(f"unknown filter {name}")
            node = Apply(lambda a, f=FILTERS[name]: f(as_text(a)), (node,))
        return node

    def single(self) -> object:
        if self.take("("):
            node = self.either()
            if not self.take(")"):
                raise TemplateError("missing )")
        elif self.tokens[0][0] == "text":
            node = Const(re.sub(r"\\(.)", lambda m: ESCAPES.get(m[1], m[1]), self.need("text")[1:-1], flags=re.S))
        elif self.tokens[0][0] == "number":
            node = Const(int(self.need("number")))
        else:
            name = self.need("name")
            node = Const({"true": True, "false": False, "none": None}[name]) if name in ("true", "false", "none") else Name(name)
        while sign := self.take(".", "["):
            key = Const(self.need("name")) if sign == "." else self.either()
            if sign == "[" and not self.take("]"):
                raise TemplateError("missing ]")
            node = Apply(field, (node, key))
        return node


def parse(source: str) -> Block:
    """The syntax tree of a template."""
    pieces, at = [], 0
    for m in TAG.finditer(source):
        pieces += [("text", source[at:m.start()]), ("value", m[1]) if m[1] is not None else ("tag", m[2].strip())]
        at = m.end()
    pieces.append(("text", source[at:]))

    def body(*ends: str) -> tuple[Block, str]:
        parts = []
        while pieces:
            kind, value = pieces.pop(0)
            word, _, rest = value.partition(" ")
            if kind == "text":
                parts.append(Const(value))
            elif kind == "value":
                parts.append(Expression(value).whole())
            elif word in ends:
                return Block(tuple(parts)), value
            elif word == "for":
                name, found, items = rest.partition(" in ")
                if not found or not name.strip().isidentifier():
                    raise TemplateError(f"cannot read {value!r}")
                parts.append(Loop(name.strip(), Expression(items).whole(), body("endfor")[0]))
            elif word == "if":
                parts.append(condition(rest))
            elif word == "set":
                name, _, expression = rest.partition("=")
                parts.append(Assign(name.strip(), Expression(expression).whole()))
            elif word == "generation":
                parts.append(Marked(body("endgeneration")[0]))
            else:
                raise TemplateError(f"unexpected {value!r}")
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return Block(tuple(parts)), ""

    def condition(test: str) -> Choice:
        yes, end = body("elif", "else", "endif")
        if end.startswith("elif"):
            no: object = condition(end[4:])
        else:
            no = body("endif")[0] if end == "else" else Const("")
        return Choice(Expression(test).whole(), yes, no)

    return body()[0]


def fold(node: object) -> object:
    """The same tree with constant expressions, tests and neighbouring texts worked out."""
    if isinstance(node, Apply):
        arguments = tuple(fold(a) for a in node.arguments)
        if all(isinstance(a, Const) for a in arguments):
            return Const(node.function(*(a.value for a in arguments)))
        return Apply(node.function, arguments)
    if isinstance(node, Choice):
        test = fold(node.test)
        return fold(node.yes if test.value else node.no) if isinstance(test, Const) else Choice(test, fold(node.yes), fold(node.no))
    if isinstance(node, Loop):
        return Loop(node.name, fold(node.items), fold(node.body))
    if isinstance(node, Assign):
        return Assign(node.name, fold(node.value))
    if isinstance(node, Marked):
        return Marked(fold(node.body))
    if isinstance(node, Block):
        parts: list = []
        for part in map(fold, node.parts):
            for p in part.parts if isinstance(part, Block) else (part,):
                if isinstance(p, Const) and parts and isinstance(parts[-1], Const):
                    parts[-1] = Const(as_text(parts[-1].value) + as_text(p.value))
                elif not isinstance(p, Const) or as_text(p.value):
                    parts.append(p)
        return parts[0] if len(parts) == 1 else Block(tuple(parts))
    return node


class Output:
    """Text written so far, its length, and the spans of generation blocks."""

    def __init__(self) -> None:
        self.pieces: list[str] = []
        self.length = 0
        self.marked: list[tuple[int, int]] = []

    def write(self, value: object) -> None:
        text = as_text(value)
        self.pieces.append(text)
        self.length += len(text)


def value_of(node: object) -> Callable[[dict], object]:
    """A closure that computes an expression from the template's values."""
    if isinstance(node, Const):
        return lambda names: node.value
    if isinstance(node, Name):
        return lambda names: names.get(node.name)
    if isinstance(node, Apply):
        function, arguments = node.function, [value_of(a) for a in node.arguments]
        return lambda names: function(*[a(names) for a in arguments])
    if isinstance(node, Choice):
        test, yes, no = value_of(node.test), value_of(node.yes), value_of(node.no)
        return lambda names: yes(names) if test(names) else no(names)
    raise TemplateError(f"not an expression: {node}")


def writer_of(node: object) -> Callable[[dict, Output], None]:
    """A closure that writes what a node renders to."""
    if isinstance(node, Block):
        parts = [writer_of(p) for p in node.parts]

        def block(names: dict, out: Output) -> None:
            for part in parts:
                part(names, out)
        return block
    if isinstance(node, Choice):
        test, yes, no = value_of(node.test), writer_of(node.yes), writer_of(node.no)
        return lambda names, out: yes(names, out) if test(names) else no(names, out)
    if isinstance(node, Loop):
        items, body, name = value_of(node.items), writer_of(node.body), node.name

        def loop(names: dict, out: Output) -> None:
            inner = dict(names)
            for item in items(names) or ():
                inner[name] = item
                body(inner, out)
        return loop
    if isinstance(node, Assign):
        value = value_of(node.value)
        return lambda names, out: names.__setitem__(node.name, value(names))
    if isinstance(node, Marked):
        body = writer_of(node.body)

        def marked(names: dict, out: Output) -> None:
            start = out.length
            body(names, out)
            out.marked.append((start, out.length))
        return marked
    value = value_of(node)
    return lambda names, out: out.write(value(names))


def compile_template(source: str) -> Callable[..., tuple[str, list[tuple[int, int]]]]:
    """A function that renders the template with the given values: text and generation spans."""
    write = writer_of(fold(parse(source)))

    def render(**values: object) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        write(values, out)
        return "".join(out.pieces), out.marked

    return render
