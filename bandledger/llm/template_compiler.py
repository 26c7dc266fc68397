"""Chat template compiler: applies constant folding to the syntax tree, then generates closures.

No Python source is generated or evaluated. A template can only access the dicts, lists and strings
passed to it, through the functions in ``OPERATIONS``, and its loops are bounded by its input.
"""

import operator
from collections.abc import Callable, Mapping
from itertools import pairwise
from typing import Any, NamedTuple, NoReturn

from bandledger.llm.template_syntax import Node, TemplateError, parse


class PartialList:
    """One task's view of a list whose items are partitioned across tasks for rendering.

    Length and indexes match the full list, but template loops only visit the ``own`` index range.
    """

    def __init__(self, indexes: range, known: Mapping[int, Any], own: range):
        self.indexes = indexes
        self.known = known
        self.own = own

    def __len__(self) -> int:
        return len(self.indexes)

    def __getitem__(self, key: int | slice) -> Any:
        if isinstance(key, slice):
            return PartialList(self.indexes[key], self.known, self.own)
        return (
            self.known[self.indexes[key]]
            if self.indexes[key] in self.known
            else self.refuse()
        )

    def __eq__(self, other: object) -> bool:
        return (
            isinstance(other, (list, PartialList))
            and len(other) == len(self)
            and self.refuse()
        )

    def own_places(self) -> range:
        """Return the positions of this task's items relative to this list, which may be a slice."""
        start = self.indexes.start
        return range(
            max(self.own.start - start, 0), min(self.own.stop - start, len(self))
        )

    def refuse(self, *_: object) -> NoReturn:
        """Raise rather than produce output that could differ from rendering the full list."""
        raise TemplateError(
            "The template needs more of a list at once than one task holds"
        )

    __iter__ = __repr__ = __add__ = __radd__ = refuse


def _text(value: Any) -> str:
    return "" if value is None else str(value)


def _get_item(container: Any, key: Any) -> Any:
    """Look up a key or index, returning None if it is missing. Attributes are never accessed."""
    if isinstance(container, dict):
        return container.get(key)
    indexable = isinstance(container, (list, str, PartialList)) and isinstance(key, int)
    return (
        container[key]
        if indexable and -len(container) <= key < len(container)
        else None
    )


OPERATIONS: dict[str, Callable] = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "+": operator.add,
    "-": operator.sub,
    "%": lambda a, b: operator.index(a) % b,
    "~": lambda a, b: _text(a) + _text(b),
    "in": lambda a, b: a in b,
    "not": operator.not_,
    "item": _get_item,
    "slice": lambda values, start, end: values[start:end],
    "list": lambda *values: list(values),
    "|default": lambda value, fallback: fallback if value is None else value,
    "|length": len,
    "|lower": lambda value: _text(value).lower(),
    "|upper": lambda value: _text(value).upper(),
    "|capitalize": lambda value: _text(value).capitalize(),
    "|trim": lambda value: _text(value).strip(),
}


class RenderResult(NamedTuple):
    """Rendered text and the code point ranges produced by ``generation`` blocks."""

    text: str
    generated: list[tuple[int, int]]


class Template:
    """A compiled template. Call it with its variables as keyword arguments to render it."""

    def __init__(self, run: "_Closure", constants: Mapping[str, Any]):
        self._run, self._constants = run, constants

    def __call__(self, **variables: Any) -> RenderResult:
        frame = _Frame({**self._constants, **variables})
        self._run(frame)
        return RenderResult("".join(frame.pieces), frame.generated)

    def sections(self, name: str, items: PartialList) -> list[RenderResult]:
        """Render one task's part of the output, with one section per loop over the list.

        To assemble the full output, concatenate sections ordered by section index, then by task.
        """
        frame = _Frame({**self._constants, name: items})
        frame.printing, frame.closing = items.own.start == 0, items.own.stop == len(
            items
        )
        self._run(frame)
        text = "".join(frame.pieces)
        spans = frame.generated
        sections = []
        boundaries = [(0, 0), *frame.loop_starts[1:], (len(text), len(spans))]
        for (start, first_span), (end, stop_span) in pairwise(boundaries):
            section_spans = [
                (max(low, start) - start, min(high, end) - start)
                for i, (low, high) in enumerate(spans)
                if (
                    first_span <= i < stop_span
                    if low == high
                    else max(low, start) < min(high, end)
                )
            ]
            sections.append(RenderResult(text[start:end], section_spans))
        return sections


def compile_template(source: str, constants: Mapping[str, Any]) -> Template:
    """Parse a template, apply constant folding and compile it to closures."""
    tree = parse(source)
    bound_names = _collect_bound_names(tree)
    folded = fold_constants(
        tree, {k: v for k, v in constants.items() if k not in bound_names}
    )
    return Template(_compile_node(folded), constants)


def fold_constants(node: Node, constants: Mapping[str, Any]) -> Node:
    """Evaluate constant expressions, eliminate dead branches and merge adjacent text nodes."""
    children = tuple(fold_constants(child, constants) for child in node.children)
    is_constant = [child.kind == "constant" for child in children]
    if node.kind == "variable" and node.value in constants:
        return Node("constant", constants[node.value])
    if node.kind == "apply" and node.value not in OPERATIONS:
        raise TemplateError(f"There is no filter {node.value}")
    if node.kind == "apply" and all(is_constant):
        try:
            return Node(
                "constant", OPERATIONS[node.value](*(child.value for child in children))
            )
        except (TypeError, ArithmeticError) as exc:
            raise TemplateError(f"Cannot apply {node.value}: {exc}") from exc
    if node.kind == "if" and is_constant[0]:
        return children[1] if children[0].value else children[2]
    if node.kind in ("and", "or") and is_constant[0]:
        return (
            children[1]
            if bool(children[0].value) == (node.kind == "and")
            else children[0]
        )
    return node._replace(
        children=_merge_adjacent_text(children) if node.kind == "block" else children
    )


def _merge_adjacent_text(statements: tuple[Node, ...]) -> tuple[Node, ...]:
    merged, text = [], ""
    for statement in (s for node in statements for s in _get_statements(node)):
        if statement.kind == "print" and statement.children[0].kind == "constant":
            text += _text(statement.children[0].value)
        else:
            merged += [*_make_print_nodes(text), statement]
            text = ""
    return (*merged, *_make_print_nodes(text))


def _get_statements(node: Node) -> tuple[Node, ...]:
    return node.children if node.kind == "block" else (node,)


def _make_print_nodes(text: str) -> list[Node]:
    return [Node("print", None, (Node("constant", text),))] if text else []


def _collect_bound_names(node: Node) -> set[str]:
    names_by_kind = (
        {"for": {node.value, "loop"}, "set": {node.value}} if node.children else {}
    )
    return names_by_kind.get(node.kind, set()).union(
        *map(_collect_bound_names, node.children)
    )


class _Frame:
    """The variables and output buffer of a single render.

    When rendering a ``PartialList``, the first task emits the text before the first loop, and the
    last (``closing``) task emits the remaining text outside the loops.
    """

    def __init__(self, variables: dict[str, Any]):
        self.variables, self.length = variables, 0
        self.pieces: list[str] = []
        self.generated: list[tuple[int, int]] = []
        self.printing = True
        self.closing = True
        self.looping = False
        self.loop_starts: list[tuple[int, int]] = []


_Closure = Callable[[_Frame], Any]


def _compile_node(node: Node) -> _Closure:
    value = node.value
    children = [_compile_node(child) for child in node.children]
    match node.kind, children:
        case "constant", _:
            return lambda frame: value
        case "variable", _:
            return lambda frame: frame.variables.get(value)
        case "apply", _:
            operation = OPERATIONS[value]
            return lambda frame: operation(*[child(frame) for child in children])
        case "and", [left, right]:
            return lambda frame: left(frame) and right(frame)
        case "or", [left, right]:
            return lambda frame: left(frame) or right(frame)
        case "if", [condition, then_branch, else_branch]:
            return lambda frame: (
                then_branch(frame) if condition(frame) else else_branch(frame)
            )
        case "set", [expr]:
            return lambda frame: frame.variables.update({value: expr(frame)})
        case "block", _:
            return lambda frame: [child(frame) for child in children]
        case "print", [expr]:
            return _compile_print(expr)
        case "generation", [body]:
            return _compile_generation_block(body)
        case "for", [items, body]:
            return _compile_loop(value, items, body)
    raise TemplateError(f"Cannot compile {node.kind}")


def _compile_print(expr: _Closure) -> _Closure:
    def run(frame: _Frame) -> None:
        if frame.printing:
            frame.pieces.append(_text(expr(frame)))
            frame.length += len(frame.pieces[-1])

    return run


def _compile_generation_block(body: _Closure) -> _Closure:
    def run(frame: _Frame) -> None:
        start = frame.length
        num_prior_spans = len(frame.generated)
        was_printing = frame.printing
        body(frame)
        if was_printing or frame.length > start:
            frame.generated[num_prior_spans:] = [(start, frame.length)]

    return run


def _compile_loop(name: str, items: _Closure, body: _Closure) -> _Closure:
    def run_iterations(frame: _Frame, values: Any, indexes: range) -> None:
        outer_scope = frame.variables
        for i in indexes:
            loop = {
                "index0": i,
                "index": i + 1,
                "first": i == 0,
                "last": i == len(values) - 1,
            }
            frame.variables = {**outer_scope, name: values[i], "loop": loop}
            body(frame)
        frame.variables = outer_scope

    def run(frame: _Frame) -> None:
        values = items(frame) or []
        if not isinstance(values, PartialList):
            run_iterations(frame, list(values), range(len(values)))
        elif frame.looping:
            values.refuse()
        else:
            frame.loop_starts.append((frame.length, len(frame.generated)))
            frame.printing = frame.looping = True
            run_iterations(frame, values, values.own_places())
            frame.printing, frame.looping = frame.closing, False

    return run
