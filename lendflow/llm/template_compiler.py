"""Compile chat templates to Python closures via parsing, constant folding and code generation.

The closures are sandboxed by construction. They hold plain data, read only keys and indexes, and
apply only ``OPERATIONS``, so a template cannot access arbitrary Python objects, files or functions.
Every value a template builds counts against a size budget that scales with the conversation, which
prevents unbounded output.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from lendflow.llm.template_syntax import Node, TemplateError, parse

# Per-message size budget: a base number of characters plus a multiple of the message's size.
FREE_CHARACTERS, GROWTH = 1 << 20, 64
MAX_DEPTH = 60
# Internal variable for ``messages[0]``. Not a valid identifier, so templates cannot shadow it.
_FIRST_MESSAGE = "messages[0]"


def _value_size(value: Any) -> int:
    if isinstance(value, str):
        return len(value)
    if isinstance(value, dict | list):
        return 1 + sum(
            map(_value_size, value.values() if isinstance(value, dict) else value)
        )
    return 1


def _to_text(value: Any) -> str:
    return "" if value is None else str(value)


def _get_item(value: Any, key: Any) -> Any:
    if isinstance(value, dict):
        return value.get(key)
    is_index = isinstance(value, str | list) and isinstance(key, int)
    return value[key] if is_index and -len(value) <= key < len(value) else None


OPERATIONS: dict[str, Callable] = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda item, container: item in container,
    "not in": lambda item, container: item not in container,
    "not": operator.not_,
    "+": operator.add,
    "-": operator.sub,
    "%": lambda dividend, divisor: operator.index(dividend) % divisor,
    "//": operator.floordiv,
    "~": lambda left, right: _to_text(left) + _to_text(right),
    "item": _get_item,
    "list": lambda *items: list(items),
    "|trim": lambda value: _to_text(value).strip(),
    "|lower": lambda value: _to_text(value).lower(),
    "|upper": lambda value: _to_text(value).upper(),
    "|capitalize": lambda value: _to_text(value).capitalize(),
    "|length": len,
    "|default": lambda value, fallback: fallback if value is None else value,
}


class Escaper:
    """Reversibly escapes control strings by inserting a backslash after their first character."""

    def __init__(self, control_strings: Sequence[str]):
        if any(len(control) < 2 or "\\" in control for control in control_strings):
            raise TemplateError(
                "a control string has two or more characters and no backslash"
            )
        patterns = (f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in control_strings)
        self._pattern = re.compile("|".join([r"\\", *patterns]))

    def escape(self, text: Any) -> str:
        """Escape every control string in ``text`` and double any existing backslashes."""
        return self._pattern.sub(r"\g<0>\\", _to_text(text))

    @staticmethod
    def unescape(text: str) -> str:
        """Restore the original text from the output of ``escape``."""
        return re.sub(r"(?s)\\(.)", r"\1", text)


@dataclass
class RenderBuffer:
    """Accumulates rendered output and the code-point ranges produced by ``generation`` blocks."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    loss_spans: list[tuple[int, int]] = field(default_factory=list)
    budget: int = FREE_CHARACTERS

    def charged(self, value: Any) -> Any:
        """Deduct the size of ``value`` from the budget and return it, raising if over budget."""
        self.budget -= _value_size(value)
        if self.budget < 0:
            raise TemplateError(
                "the template builds far more text than the conversation has"
            )
        return value


Closure = Callable[[dict, RenderBuffer], Any]


class ChatTemplate(NamedTuple):
    """A compiled template, with closures that run before, in and after the ``messages`` loop."""

    opening: Closure
    turn: Closure
    closing: Closure
    variable: str
    reads_opener: bool

    def render(
        self,
        messages: list[dict],
        start_index: int = 0,
        total: int | None = None,
        first_message: dict | None = None,
    ) -> RenderBuffer:
        """Render a conversation of ``total`` messages, or the chunk beginning at ``start_index``.

        Concatenating the rendered chunks in order gives the same output as rendering the whole
        conversation. If ``reads_opener`` is true, later chunks require the conversation's
        ``first_message``.
        """
        total = len(messages) if total is None else total
        context = {
            _FIRST_MESSAGE: (
                messages[0]
                if self.reads_opener and messages and not start_index
                else first_message
            )
        }
        budget = FREE_CHARACTERS + GROWTH * _value_size(context)
        out = RenderBuffer(budget=budget)
        self.opening(context, out if start_index == 0 else RenderBuffer(budget=budget))
        for index, message in enumerate(messages, start_index):
            loop = {"index0": index, "index": index + 1, "length": total}
            loop |= {"first": index == 0, "last": index + 1 == total}
            out.budget = budget + GROWTH * _value_size(message)
            self.turn({**context, "loop": loop, self.variable: message}, out)
        if start_index + len(messages) == total:
            out.budget = budget
            self.closing(context, out)
        return out


def compile_template(
    source: str, control_strings: Sequence[str] = (), **constants
) -> ChatTemplate:
    """Compile a template, configuring its ``escape`` filter to escape ``control_strings``.

    ``constants``, such as ``add_generation_prompt``, are folded at compile time. The template must
    have exactly one top-level loop over ``messages``, and a ``set`` inside it is scoped to one
    iteration. This allows a long conversation to be rendered in chunks across tasks. Besides the
    current message, a template can read only ``messages[0]``, which holds any system prompt.
    """
    operations = {**OPERATIONS, "|escape": Escaper(control_strings).escape}
    tree = _substitute_first_message(parse(source))
    _check_names(tree, constants, operations)
    statements = fold_constants(tree, constants, operations).children
    kinds = [statement.kind for statement in statements]
    n_loops = sum(
        node.kind == "for" for statement in statements for node in _walk(statement)
    )
    if n_loops != 1 or "for" not in kinds:
        raise TemplateError(
            "a template needs exactly one loop over messages, outside any block"
        )
    loop_index = kinds.index("for")
    sections = (
        statements[:loop_index],
        statements[loop_index].children,
        statements[loop_index + 1 :],
    )
    closures = (
        compile_node(Node("block", section), operations) for section in sections
    )
    reads_first_message = Node("name", value=_FIRST_MESSAGE) in _walk(tree)
    return ChatTemplate(*closures, statements[loop_index].value, reads_first_message)


def fold_constants(
    node: Node, constants: Mapping[str, Any], operations: Mapping[str, Callable]
) -> Node:
    """Evaluate constant expressions, eliminate dead branches and merge adjacent static text."""
    children = tuple(
        fold_constants(child, constants, operations) for child in node.children
    )
    is_constant = [child.kind == "constant" for child in children]
    if node.kind == "name" and node.value in constants:
        return Node("constant", value=constants[node.value])
    if node.kind == "apply" and all(is_constant):
        closure = compile_node(node._replace(children=children), operations)
        return Node("constant", value=closure({}, RenderBuffer()))
    if node.kind in ("if", "choose") and is_constant[0]:
        return children[1] if children[0].value else children[2]
    if node.kind in ("and", "or") and is_constant[0]:
        return (
            children[1]
            if bool(children[0].value) == (node.kind == "and")
            else children[0]
        )
    return node._replace(
        children=_flatten_statements(children) if node.kind == "block" else children
    )


def compile_node(node: Node, operations: Mapping[str, Callable]) -> Closure:
    """Compile an expression or statement to a closure that takes a context and an output buffer."""
    child_fns = [compile_node(child, operations) for child in node.children]
    value = node.value

    def apply_operation(context: dict, out: RenderBuffer) -> Any:
        arguments = [fn(context, out) for fn in child_fns]
        try:
            result = operations[value](*arguments)
        except (TypeError, ZeroDivisionError) as error:
            raise TemplateError(f"cannot apply {value}: {error}") from error
        return result if value == "item" else out.charged(result)

    def write_output(context: dict, out: RenderBuffer) -> None:
        out.pieces.append(out.charged(_to_text(child_fns[0](context, out))))
        out.length += len(out.pieces[-1])

    def run_block(context: dict, out: RenderBuffer) -> None:
        for fn in child_fns:
            fn(context, out)

    def run_generation(context: dict, out: RenderBuffer) -> None:
        start = out.length
        n_prior_spans = len(out.loss_spans)
        child_fns[0](context, out)
        out.loss_spans[n_prior_spans:] = [(start, out.length)]

    def run_conditional(context: dict, out: RenderBuffer) -> Any:
        return (child_fns[1] if child_fns[0](context, out) else child_fns[2])(
            context, out
        )

    return {
        "constant": lambda context, out: value,
        "name": lambda context, out: context.get(value),
        "and": lambda context, out: child_fns[0](context, out)
        and child_fns[1](context, out),
        "or": lambda context, out: child_fns[0](context, out)
        or child_fns[1](context, out),
        "set": lambda context, out: context.update({value: child_fns[0](context, out)}),
        "apply": apply_operation,
        "choose": run_conditional,
        "if": run_conditional,
        "output": write_output,
        "block": run_block,
        "generation": run_generation,
    }[node.kind]


def _walk(node: Node) -> Iterator[Node]:
    yield node
    for child in node.children:
        yield from _walk(child)


def _substitute_first_message(node: Node, depth: int = 0) -> Node:
    if depth > MAX_DEPTH:
        raise TemplateError("the template is nested too deeply")
    if node == Node(
        "apply", (Node("name", value="messages"), Node("constant", value=0)), "item"
    ):
        return Node("name", value=_FIRST_MESSAGE)
    return node._replace(
        children=tuple(
            _substitute_first_message(child, depth + 1) for child in node.children
        )
    )


def _check_names(tree: Node, constants: Mapping, operations: Mapping) -> None:
    assigned = {node.value for node in _walk(tree) if node.kind in ("set", "for")}
    assigned |= {"loop", _FIRST_MESSAGE}
    if conflicts := assigned & constants.keys():
        raise TemplateError(f"cannot assign to the constant {min(conflicts)}")
    for node in _walk(tree):
        if (
            node.kind == "name"
            and node.value not in assigned
            and node.value not in constants
        ):
            raise TemplateError(f"unknown name {node.value}")
        if node.kind == "apply" and node.value not in operations:
            raise TemplateError(f"unknown filter {node.value[1:]}")


def _flatten_statements(statements: Sequence[Node]) -> tuple[Node, ...]:
    """Inline nested blocks and merge consecutive static outputs."""

    def is_static_output(node: Node) -> bool:
        return node.kind == "output" and node.children[0].kind == "constant"

    flattened: list[Node] = []
    for statement in statements:
        for node in statement.children if statement.kind == "block" else (statement,):
            if not is_static_output(node):
                flattened.append(node)
                continue
            previous_text = (
                flattened.pop().children[0].value
                if flattened and is_static_output(flattened[-1])
                else ""
            )
            if text := previous_text + _to_text(node.children[0].value):
                flattened.append(Node("output", (Node("constant", value=text),)))
    return tuple(flattened)
