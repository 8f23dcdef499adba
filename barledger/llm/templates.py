"""A compiler for chat templates: parse to a syntax tree, fold constants, generate closures.

The language supports text, `{{ expression }}`, `{# comments #}` and these blocks:

    {% for message in messages %} ... {% endfor %}       exactly once, at the top level
    {% if a %} ... {% elif b %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}             output that the loss is computed on

A dash inside a delimiter, as in `{%-`, strips the whitespace on that side. Expressions use Python
syntax, with literals, names, `message.role`, `message.text`, `loop.index0`, `loop.first`,
`loop.last`, `loop.length`, `+`, `-`, `%`, comparisons, `and`, `or`, `not`, `a if b else c` and the
functions `trim`, `lower`, `upper` and `title`.

Templates are sandboxed: nothing is passed to `eval`, attribute access is limited to the fields
above, and there is no recursion, assignment or repetition. Since a turn's output depends only on
that turn and its position, the turns of one conversation can be rendered in different tasks.
"""

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from typing import Any, NamedTuple

_TAG_PATTERN = re.compile(r"(\{\{.*?\}\}|\{%.*?%\}|\{#.*?#\})", re.DOTALL)
_FUNCTIONS = {
    "trim": str.strip,
    "lower": str.lower,
    "upper": str.upper,
    "title": str.title,
}
_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mod: lambda left, right: operator.index(left) % operator.index(right),
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda left, right: left in right,
    ast.NotIn: lambda left, right: left not in right,
}
_LOOP_FIELDS = ("index0", "first", "last", "length")
_MESSAGE_FIELDS = ("role", "text")


class TemplateError(ValueError):
    """Raised when a template is malformed or violates the sandbox restrictions."""


@dataclass
class RenderBuffer:
    """Accumulates rendered text and the code point spans written by generation blocks."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    generated: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


Turn = Mapping[str, Any]
Renderer = Callable[[Turn, RenderBuffer], None]


class CompiledTemplate(NamedTuple):
    """Renderers for the sections before, inside and after the message loop.

    A turn is a mapping with the fields of both `message` and `loop`.
    """

    opening: Renderer
    turn: Renderer
    closing: Renderer


@dataclass(frozen=True)
class Node:
    """A statement node: `output`, `if`, `for` or `generation`."""

    kind: str
    expression: ast.expr | None = None
    body: tuple["Node", ...] = ()
    otherwise: tuple["Node", ...] = ()


def compile_template(
    source: str, constants: Mapping[str, Any] | None = None
) -> CompiledTemplate:
    """Compile a template, binding free variables to `constants` (strings, numbers or booleans)."""
    nodes = fold(parse(source), constants or {})
    loop_indices = [i for i, node in enumerate(nodes) if node.kind == "for"]
    if len(loop_indices) != 1:
        raise TemplateError(
            "a template needs exactly one loop over messages, at the top level"
        )
    loop = nodes[loop_indices[0]]
    fields = {"loop": _LOOP_FIELDS, loop.expression.id: _MESSAGE_FIELDS}
    return CompiledTemplate(
        _block(nodes[: loop_indices[0]], {}),
        _block(loop.body, fields),
        _block(nodes[loop_indices[0] + 1 :], {}),
    )


def parse(source: str) -> tuple[Node, ...]:
    return _parse_until(_tokenize(source), ("end of template",))[0]


def fold(nodes: tuple[Node, ...], constants: Mapping[str, Any]) -> tuple[Node, ...]:
    """Fold constant expressions, eliminate dead branches and merge adjacent text nodes."""
    folded: list[Node] = []
    for node in nodes:
        if node.kind in ("output", "if"):
            node = replace(
                node, expression=_ConstantFolder(constants).visit(node.expression)
            )
        node = replace(
            node,
            body=fold(node.body, constants),
            otherwise=fold(node.otherwise, constants),
        )
        if node.kind == "if" and isinstance(node.expression, ast.Constant):
            live_nodes = node.body if node.expression.value else node.otherwise
        else:
            live_nodes = (node,)
        for live_node in live_nodes:
            if folded and _is_text_node(folded[-1]) and _is_text_node(live_node):
                live_node = _text_node(
                    f"{folded.pop().expression.value}{live_node.expression.value}"
                )
            folded.append(live_node)
    return tuple(folded)


def _text_node(value: str) -> Node:
    return Node("output", ast.Constant(value))


def _is_text_node(node: Node) -> bool:
    return node.kind == "output" and isinstance(node.expression, ast.Constant)


def _tokenize(source: str) -> Iterator[tuple[str, str]]:
    """Yield (keyword, argument) tokens. Plain text and expressions use synthetic keywords."""
    parts = ["", *_TAG_PATTERN.split(source), ""]
    for prev_tag, text, tag in zip(parts[::2], parts[1::2], parts[2::2]):
        if "{{" in text or "{%" in text:
            raise TemplateError(f"a tag is not closed in {text!r}")
        text = text.lstrip() if prev_tag[-3:-2] == "-" else text
        text = text.rstrip() if tag[2:3] == "-" else text
        if text:
            yield "plain text", text
        content = tag[2:-2].removeprefix("-").removesuffix("-").strip()
        if tag.startswith("{{"):
            yield "an expression", content
        elif tag.startswith("{%"):
            yield re.match(r"(\w*)\s*(.*)", content, re.DOTALL).groups()
    yield "end of template", ""


def _parse_until(
    tokens: Iterator[tuple[str, str]], terminators: tuple[str, ...]
) -> tuple[tuple[Node, ...], str, str]:
    """Parse up to a keyword in `terminators`; return the nodes, that keyword and its argument."""
    nodes = []
    while True:
        keyword, argument = next(tokens)
        if keyword in terminators:
            return tuple(nodes), keyword, argument
        if keyword == "plain text":
            nodes.append(_text_node(argument))
        elif keyword == "an expression":
            nodes.append(Node("output", _parse_expression(argument)))
        elif keyword == "if":
            nodes.append(_parse_if(tokens, argument))
        elif keyword == "generation":
            nodes.append(
                Node("generation", body=_parse_until(tokens, ("endgeneration",))[0])
            )
        elif keyword == "for" and (
            loop_match := re.fullmatch(r"(\w+)\s+in\s+messages", argument)
        ):
            nodes.append(
                Node(
                    "for", ast.Name(loop_match[1]), _parse_until(tokens, ("endfor",))[0]
                )
            )
        else:
            raise TemplateError(
                f"expected {' or '.join(terminators)}, not {keyword} {argument}"
            )


def _parse_if(tokens: Iterator[tuple[str, str]], condition: str) -> Node:
    body, keyword, argument = _parse_until(tokens, ("elif", "else", "endif"))
    if keyword == "elif":
        else_body = (_parse_if(tokens, argument),)
    else:
        else_body = _parse_until(tokens, ("endif",))[0] if keyword == "else" else ()
    return Node("if", _parse_expression(condition), body, else_body)


def _parse_expression(text: str) -> ast.expr:
    try:
        return ast.parse(text, mode="eval").body
    except SyntaxError as error:
        raise TemplateError(f"cannot read the expression {text!r}") from error


class _ConstantFolder(ast.NodeTransformer):
    def __init__(self, constants: Mapping[str, Any]) -> None:
        self._constants = constants

    def visit(self, node: ast.AST) -> ast.AST:
        if isinstance(node, ast.Name):
            return (
                ast.Constant(self._constants[node.id])
                if node.id in self._constants
                else node
            )
        node = self.generic_visit(node)
        if isinstance(node, ast.IfExp) and isinstance(node.test, ast.Constant):
            return node.body if node.test.value else node.orelse
        names = {child.id for child in ast.walk(node) if isinstance(child, ast.Name)}
        if isinstance(node, ast.expr) and names <= _FUNCTIONS.keys():
            return ast.Constant(_compile_expression(node, {})({}))
        return node


def _block(nodes: tuple[Node, ...], fields: Mapping[str, tuple[str, ...]]) -> Renderer:
    renderers = [_compile_statement(node, fields) for node in nodes]

    def render_all(turn: Turn, out: RenderBuffer) -> None:
        for render in renderers:
            render(turn, out)

    return renderers[0] if len(renderers) == 1 else render_all


def _compile_statement(node: Node, fields: Mapping[str, tuple[str, ...]]) -> Renderer:
    if node.kind == "for":
        raise TemplateError("the loop over messages must stand at the top level")
    render_body = _block(node.body, fields)
    render_else = _block(node.otherwise, fields)

    def render_generation(turn: Turn, out: RenderBuffer) -> None:
        start = out.length
        num_prior_spans = len(out.generated)
        render_body(turn, out)
        out.generated[num_prior_spans:] = (
            [(start, out.length)] if out.length > start else []
        )

    if node.kind == "generation":
        return render_generation
    evaluate = _compile_expression(node.expression, fields)
    if node.kind == "if":
        return lambda turn, out: (render_body if evaluate(turn) else render_else)(
            turn, out
        )
    return lambda turn, out: out.write(str(evaluate(turn)))


def _compile_expression(
    node: ast.expr, fields: Mapping[str, tuple[str, ...]]
) -> Callable[[Turn], Any]:
    """Compile an expression to a closure, rejecting any syntax not explicitly allowed here."""

    def compile_all(*nodes: ast.expr) -> list[Callable[[Turn], Any]]:
        return [_compile_expression(child, fields) for child in nodes]

    match node:
        case ast.Constant(value=constant):
            return lambda turn: constant
        case ast.Attribute(value=ast.Name(id=owner), attr=name) if name in fields.get(
            owner, ()
        ):
            return operator.itemgetter(name)
        case ast.Tuple(elts=elements) | ast.List(elts=elements):
            items = compile_all(*elements)
            return lambda turn: tuple(item(turn) for item in items)
        case ast.BinOp(left=first, op=op, right=second) | ast.Compare(
            left=first, ops=[op], comparators=[second]
        ) if (type(op) in _OPERATORS):
            func, (left, right) = _OPERATORS[type(op)], compile_all(first, second)
            return lambda turn: func(left(turn), right(turn))
        case ast.BoolOp(op=op, values=[first, *rest]):
            left, right = compile_all(
                first, ast.BoolOp(op, rest) if rest[1:] else rest[0]
            )
            if isinstance(op, ast.And):
                return lambda turn: left(turn) and right(turn)
            return lambda turn: left(turn) or right(turn)
        case ast.UnaryOp(op=ast.Not(), operand=first):
            operand = _compile_expression(first, fields)
            return lambda turn: not operand(turn)
        case ast.IfExp(test=test, body=first, orelse=second):
            condition, left, right = compile_all(test, first, second)
            return lambda turn: left(turn) if condition(turn) else right(turn)
        case ast.Call(func=ast.Name(id=name), args=[first], keywords=[]) if (
            name in _FUNCTIONS
        ):
            func, operand = _FUNCTIONS[name], _compile_expression(first, fields)
            return lambda turn: func(operand(turn))
    raise TemplateError(f"{ast.unparse(node)!r} is not allowed here")
