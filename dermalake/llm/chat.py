"""Chat formatting with a small, sandboxed template language.

A template is parsed to a tree, constants are folded, and the tree becomes Python closures that render a
conversation turn by turn and note which stretches a model is to learn to generate::

    {{ turn.role }}                                    a value, with control strings escaped
    {% for turn in turns %} ... {% endfor %}
    {% if turn.role == 'assistant' %} ... {% else %} ... {% endif %}
    {% generation %} ... {% endgeneration %}           marks what the loss covers

Expressions know names, fields, strings, numbers, ``==``, ``!=``, ``and``, ``or``, ``not`` and ``+``; nothing
else can be called or reached from a template.

A conversation may be longer than a row or a worker's memory can hold: its turns are read one by one in their
order, and its text is written in numbered pieces.
"""

from __future__ import annotations

import ast
import hashlib
import pickle
import re
import tempfile
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import groupby
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHAT_TEMPLATE = (
    "{% for turn in turns %}<|im_start|>{{ turn.role }}\n"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text }}{% endgeneration %}"
    "{% else %}{{ turn.text }}{% endif %}<|im_end|>\n{% endfor %}"
)
PIECE = 1_000_000  # characters after which a conversation's text goes on in another row
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(value: str) -> str:
    """Put a backslash into every ``<|``, and one more where there are some, so no control string is left."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", value)


def unescape(value: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", value)


@dataclass
class Output:
    """Text rendered since the last cut, and the stretches (start, end) of it under the loss."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)
    open: list[int] = field(default_factory=list)  # starts of stretches that go on

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)

    def cut(self) -> tuple[str, list[dict[str, int]]]:
        """The text and its stretches so far; what follows counts from 0 again, and open stretches go on there."""
        spans = self.spans + [(start, self.length) for start in self.open]
        text = "".join(self.parts)
        self.parts, self.length, self.spans, self.open = [], 0, [], [0] * len(self.open)
        return text, [{"start": a, "end": b} for a, b in spans]


class Turns:
    """A conversation's turns, read as the template asks for them; kept in a temporary file if it may ask again."""

    def __init__(self, turns: Iterator[dict], again: bool) -> None:
        self.turns, self.file = turns, None
        if again:
            self.file = tempfile.SpooledTemporaryFile(PIECE)
            for turn in turns:
                pickle.dump(turn, self.file)
            self.end = self.file.tell()

    def __iter__(self) -> Iterator[dict]:
        if not self.file:
            yield from self.turns
            return
        at = 0
        while at < self.end:
            self.file.seek(at)
            turn = pickle.load(self.file)
            at = self.file.tell()
            yield turn


@dataclass
class Constant:
    value: Any


@dataclass
class Block:
    kind: str  # text, value, for, if, generation
    head: Any = None
    body: list[Block] = field(default_factory=list)
    other: list[Block] = field(default_factory=list)
    name: str = ""


Expression = Constant | Callable[[dict], Any]


def expression(source: str) -> Expression:
    """A constant, or a closure over the names in scope."""
    try:
        return _expression(ast.parse(source.strip(), mode="eval").body)
    except SyntaxError as error:
        raise ValueError(f"not an expression: {source!r}") from error


def _combined(use: Callable, *parts: Expression) -> Expression:
    if all(isinstance(p, Constant) for p in parts):
        return Constant(use(*[p.value for p in parts]))
    calls = [(lambda scope, v=p.value: v) if isinstance(p, Constant) else p for p in parts]
    return lambda scope: use(*[call(scope) for call in calls])


def _expression(node: ast.AST) -> Expression:
    match node:
        case ast.Constant(value=str() | int() | float() as value):
            return Constant(value)
        case ast.Name(id=name):
            return lambda scope: scope[name]
        case ast.Attribute(value=inner, attr=name):
            return _combined(lambda record: record[name], _expression(inner))
        case ast.UnaryOp(op=ast.Not(), operand=inner):
            return _combined(lambda x: not x, _expression(inner))
        case ast.BoolOp(op=op, values=values):
            return _combined(lambda *x: all(x) if isinstance(op, ast.And) else any(x), *map(_expression, values))
        case ast.BinOp(op=ast.Add(), left=left, right=right):
            return _combined(lambda a, b: a + b, _expression(left), _expression(right))
        case ast.Compare(left=left, ops=[ast.Eq() | ast.NotEq() as op], comparators=[right]):
            equal = isinstance(op, ast.Eq)
            return _combined(lambda a, b: (a == b) is equal, _expression(left), _expression(right))
    raise ValueError(f"{type(node).__name__} is not allowed in a template")


def parse(template: str) -> list[Block]:
    """The template's tree. Unknown tags and unclosed blocks raise ValueError."""
    root = Block("root")
    stack, into = [root], [root.body]
    for piece in re.split(r"({%.*?%}|{{.*?}})", template, flags=re.DOTALL):
        if piece.startswith("{{"):
            into[-1].append(Block("value", expression(piece[2:-2])))
        elif not piece.startswith("{%"):
            into[-1].append(Block("text", piece))
        else:
            tag = piece[2:-2].strip()
            kind, _, rest = tag.partition(" ")
            if kind == "for" and (found := re.fullmatch(r"(\w+)\s+in\s+(.+)", rest.strip())):
                block = Block("for", expression(found[2]), name=found[1])
            elif kind == "if" and rest:
                block = Block("if", expression(rest))
            elif tag == "generation":
                block = Block("generation")
            elif tag == "else" and stack[-1].kind == "if" and into[-1] is stack[-1].body:
                into[-1] = stack[-1].other
                continue
            elif len(stack) > 1 and tag == f"end{stack[-1].kind}":
                stack.pop()
                into.pop()
                continue
            else:
                raise ValueError(f"unexpected tag {piece!r}")
            into[-1].append(block)
            stack.append(block)
            into.append(block.body)
    if len(stack) > 1:
        raise ValueError(f"{stack[-1].kind} is not closed")
    return fold(root.body)


def fold(blocks: list[Block]) -> list[Block]:
    """Print constant values, take the branch of constant conditions, and join neighbouring texts."""
    out: list[Block] = []
    for block in blocks:
        block.body, block.other = fold(block.body), fold(block.other)
        if block.kind == "value" and isinstance(block.head, Constant):
            block = Block("text", escape(str(block.head.value)))
        chosen = [block]
        if block.kind == "if" and isinstance(block.head, Constant):
            chosen = block.body if block.head.value else block.other
        for one in chosen:
            if one.kind == "text" and out and out[-1].kind == "text":
                out[-1] = Block("text", out[-1].head + one.head)
            elif one.kind != "text" or one.head:
                out.append(one)
    return out


def compiled(blocks: list[Block]) -> Callable[[dict, Output], None]:
    """A closure that renders the blocks with the names in scope."""
    render = stepwise(blocks)

    def run(scope: dict, out: Output) -> None:
        for _ in render(scope, out):
            pass

    return run


def stepwise(blocks: list[Block]) -> Callable[[dict, Output], Iterator[None]]:
    """Like ``compiled``, but the closure pauses after each turn, when the output may be cut."""
    steps = [_step(block) for block in blocks]

    def run(scope: dict, out: Output) -> Iterator[None]:
        for step in steps:
            yield from step(scope, out) or ()

    return run


def _step(block: Block) -> Callable[[dict, Output], Iterator[None] | None]:
    head, body, other = block.head, stepwise(block.body), stepwise(block.other)

    def loop(scope: dict, out: Output) -> Iterator[None]:
        for item in head(scope):
            yield from body({**scope, block.name: item}, out)
            if isinstance(item, dict):
                yield

    def generation(scope: dict, out: Output) -> Iterator[None]:
        out.open.append(out.length)
        yield from body(scope, out)
        out.spans.append((out.open.pop(), out.length))

    return {
        "text": lambda scope, out: out.write(head),
        "value": lambda scope, out: out.write(escape(str(head(scope)))),
        "if": lambda scope, out: (body if head(scope) else other)(scope, out),
        "for": loop,
        "generation": generation,
    }[block.kind]


def one_line(role: str) -> str:
    """A role without line breaks, reversibly."""
    return role.replace("\\", "\\\\").replace("\n", "\\n")


def many_lines(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a conversation formatted with ``CHAT_TEMPLATE``."""
    return [(many_lines(unescape(role)), unescape(text)) for role, text in TURN.findall(formatted)]


def by_conversation(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[Any, Iterator[tuple]]]:
    """Each id with its rows, one after the other, from batches ordered by their first column, the id."""
    rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
    for _, mine in groupby(rows, lambda row: row[0] if row[0] == row[0] else "NaN"):
        first = next(mine)
        yield first[0], (row[1:] for part in ([first], mine) for row in part)


def in_batches(rows: Iterable[tuple[int, tuple]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Record batches of the rows, each given with its size, of about ``PIECE`` characters."""
    batch = lambda rows: pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)
    waiting, size = [], 0
    for length, row in rows:
        waiting.append(row)
        size += length + 100  # and some for the other columns
        if size >= PIECE:
            yield batch(waiting)
            waiting, size = [], 0
    if waiting:
        yield batch(waiting)


def arranged(rows: DataFrame, key: str, *order: str) -> DataFrame:
    """The rows with each conversation's together and in order."""
    return rows.repartition(F.col(key)).sortWithinPartitions(key, *order)


def per_conversation(rows: DataFrame, key: str, columns: str, use: Callable) -> DataFrame:
    """Rows (key, *columns) that ``use(key, rows)`` makes of each conversation's arranged rows.

    ``use`` yields each row with its size in characters.
    """
    schema = StructType([rows.schema[key], *StructType.fromDDL(columns)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return in_batches((row for k, mine in by_conversation(batches) for row in use(k, mine)), arrow)

    return rows.mapInArrow(run, schema)


def format_conversations(
    turns: DataFrame, template: str = CHAT_TEMPLATE, conversation: str = "conv_id", order: str = "turn",
    role: str = "role", text: str = "text", piece: int = PIECE,
) -> DataFrame:
    """Each conversation's id, ``piece``, ``formatted`` text, and ``loss_spans`` (code points, end exclusive).

    A conversation is one row with piece 0, or, if it is longer than ``piece`` characters, several rows whose
    texts follow each other. They are cut after a turn, and spans count from the start of their own row.
    Turns follow ``order``, nulls first, then role and text where it ties. Null roles and texts are empty;
    turns without a conversation id form one conversation.
    """
    render = stepwise(parse(template))
    again = len(re.findall(r"\bturns\b", template)) > 1

    def rendered(key: Any, rows: Iterator[tuple]) -> Iterator[tuple[int, tuple]]:
        out, number = Output(), 0
        said = Turns(({"role": one_line(r), "text": t} for _, r, t in rows), again)
        for _ in render({"turns": said}, out):
            if out.length >= piece:
                yield out.length, (key, number, *out.cut())
                number += 1
        if out.parts or out.spans or not number:
            yield out.length, (key, number, *out.cut())

    empty = lambda name: F.coalesce(F.col(name), F.lit(""))
    rows = turns.select(conversation, F.col(order).alias("_at"), empty(role).alias("_role"), empty(text).alias("_text"))
    columns = "piece int, formatted string, loss_spans array<struct<start:int,end:int>>"
    return per_conversation(arranged(rows, conversation, "_at", "_role", "_text"), conversation, columns, rendered)


def conversation_digests(formatted: DataFrame, in_order: bool = False) -> DataFrame:
    """Counts and digests of what a reader gets back from formatted conversations, one row for each.

    ``turns_sha256`` covers role, line break, text, line break of each turn; ``loss_sha256`` the text under
    the loss. ``in_order`` says that the pieces still lie as ``format_conversations`` returns them, which saves
    moving them; after a shuffle or from a file they may not.
    """

    def digests(key: Any, pieces: Iterator[tuple]) -> Iterator[tuple[int, tuple]]:
        n_turns, loss_chars, chars, said, learned = 0, 0, 0, hashlib.sha256(), hashlib.sha256()
        for _, text, marked in pieces:
            for role, words in read_turns(text):
                n_turns += 1
                said.update(f"{role}\n{words}\n".encode())
            for span in marked:
                loss = unescape(text[span["start"]:span["end"]])
                loss_chars += len(loss)
                learned.update(loss.encode())
            chars += len(text)
        yield 0, (key, n_turns, said.hexdigest(), loss_chars, learned.hexdigest(), chars)

    columns = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    key = formatted.columns[0]
    return per_conversation(formatted if in_order else arranged(formatted, key, "piece"), key, columns, digests)
