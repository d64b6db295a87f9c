"""Parse the mapping's formulas into metric definitions.

Three *standard* forms cover most use cases: ``avg(x)`` over the host's lookback window, ``avg(x) over ()`` over the
fleet-wide lookback window, and row-level ``x / y``. A formula may also be any Spark SQL expression over its table's
columns. It is evaluated as if the query saw only the lookback window ending at the fact's minute.

Spark parses and validates the expressions and identifies aggregate functions. This module only extracts the
aggregate and window calls, because each must be evaluated over the lookback window.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tallymill.functions.attempts import try_or_null
from tallymill.functions.names import quoted
from tallymill.plans.counters.calls import Call, decompose_call
from tallymill.plans.counters.mapping import COMMON_FACT_COLUMNS, FactTable, Formula

_STANDARD_AGGREGATE = re.compile(r"(avg|sum|min|max)\((\w+)\)( over \(\))?", re.ASCII)
_STANDARD_ARITHMETIC = re.compile(r"(\w+) ([-+*/]) (\w+)", re.ASCII)

_QUOTED_TEXT = re.compile(r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`""")
_FORBIDDEN = re.compile(
    r"\(\s*(select|with|from|table|values)\b|\?\s*\(|--|/\*|;"
    r"|\b(assert_true|identifier|java_method|raise_error|rand|randn|random|reflect|try_reflect|uniform|uuid)\s*\("
)
_FUNCTION = re.compile(r"\b([a-z_]\w*)\s*\((\s*distinct\b)?")
_CLAUSE = re.compile(
    r"\s*(?:(?:ignore|respect)\s+nulls|(filter|within|over)\s*(?:\(\s*where\b|(?:group\s*)?\())"
)
_WINDOW = re.compile(
    r"\s*(?:partition\s+by\b(?P<partition>.*?))?(?:\border\s+by\b(?P<order>.*?)(?P<frame>\b(?:rows|range)\s.*)?)?",
    re.DOTALL,
)
_DIRECTION = re.compile(
    r"(.*?)((?:\s+(?:asc|desc))?(?:\s+nulls\s+(?:first|last))?)",
    re.DOTALL | re.IGNORECASE,
)


class InvalidFormulaError(ValueError):
    pass


@dataclass(frozen=True)
class Metric:
    """A valid formula: a SQL ``expression`` over a fact's columns and the result columns of its ``calls``.

    ``risks`` lists the subexpressions that may raise an error for an individual fact.
    """

    formula: Formula
    expression: str
    calls: tuple[Call, ...] = ()
    risks: tuple[str, ...] = ()
    is_standard: bool = True


def parse_standard_metric(formula: Formula, table: FactTable) -> Metric | None:
    """Parse a formula that exactly matches a standard form over the table's fields, or return None."""
    columns = {field.name: quoted(field.column) for field in table.fields}
    if (match := _STANDARD_AGGREGATE.fullmatch(formula.text or "")) and match[
        2
    ] in columns:
        arguments = (columns[match[2]],)
        call = (
            Call(match[1], arguments, partition="")
            if match[3]
            else Call(match[1], arguments)
        )
        return Metric(formula, call.column, (call,))
    if (match := _STANDARD_ARITHMETIC.fullmatch(formula.text or "")) and {
        match[1],
        match[3],
    } <= columns.keys():
        expression = f"{columns[match[1]]} {match[2]} {columns[match[3]]}"
        return Metric(
            formula, expression, risks=(expression,) if match[2] == "/" else ()
        )
    return None


def parse_free_form_metric(
    spark: SparkSession, formula: Formula, table: FactTable
) -> Metric:
    """Parse an arbitrary SQL expression into a metric, ignoring any trailing ``AS`` alias."""
    text = re.sub(r"(?i)\s+as\s+\w+\s*$", "", formula.text or "")
    if text.strip().upper() in ("", "NULL"):
        raise InvalidFormulaError("it is empty")
    extractor = _CallExtractor(spark, text, table)
    expression = f"double({extractor.expression()})"
    return Metric(
        formula,
        expression,
        tuple(extractor.calls),
        (*extractor.operands, expression),
        is_standard=False,
    )


class _CallExtractor:
    """Extracts a formula's aggregate and window ``calls``, and their ``operands`` computed from fact columns."""

    def __init__(self, spark: SparkSession, text: str, table: FactTable):
        self.calls: list[Call] = []
        self.operands: list[str] = []
        self._catalog, self._text = spark.catalog, text
        self._columns = {
            *COMMON_FACT_COLUMNS,
            *(field.column.lower() for field in table.fields),
            "`",
        }
        # Match against a lowercased copy with quoted text masked. Its length is unchanged, so offsets still line up.
        masked = _QUOTED_TEXT.sub(lambda match: "?" * len(match[0]), text)
        self._code = re.sub("[A-Z]+", lambda match: match[0].lower(), masked)

    def expression(self) -> str:
        """Return the formula with each aggregate or window call replaced by SQL over its result columns."""
        if _FORBIDDEN.search(self._code):
            raise InvalidFormulaError(
                "it holds a subquery, a comment, or a function that is random or unsafe"
            )
        if len(self._items(0, len(self._code))) > 1:
            raise InvalidFormulaError("it is more than one expression")
        expression, offset = "", 0
        for match in _FUNCTION.finditer(self._code):
            if match.start() >= offset and (parsed := self._call_at(match)):
                expression = expression + self._text[offset : match.start()] + parsed[0]
                offset = parsed[1]
        return expression + self._text[offset:]

    def _call_at(self, match: re.Match) -> tuple[str, int] | None:
        """Return the rewritten SQL and end offset of an aggregate or window call, or None for other functions."""
        name, clauses = match[1], {}
        end = arguments_end = self._past_parenthesis(match.end())
        while clause := _CLAUSE.match(self._code, end):
            end = self._past_parenthesis(clause.end()) if clause[1] else clause.end()
            clauses[clause[1]] = (clause.end(), end - 1) if clause[1] else clause.span()
        is_aggregate = self._is_aggregate(name)
        if not is_aggregate and "over" not in clauses:
            return None

        kwargs = {
            "is_distinct": bool(match[2]),
            "modifiers": self._text[slice(*clauses.get(None, (0, 0)))].strip(),
        }
        if "within" in clauses:
            kwargs["modifiers"] = (
                f"WITHIN GROUP ({self._window(*clauses['within'])[1]})"
            )
        if "filter" in clauses:
            kwargs["condition"] = ", ".join(self._operands(*clauses["filter"]))
        if "over" in clauses:
            kwargs["partition"], kwargs["ordering"] = self._window(*clauses["over"])
        call = Call(name, self._operands(match.end(), arguments_end - 1), **kwargs)
        return decompose_call(call, is_aggregate, self._use), end

    def _is_aggregate(self, name: str) -> bool:
        return (
            self._catalog.functionExists(name)
            and ".aggregate." in self._catalog.getFunction(name).className
        )

    def _use(self, call: Call) -> str:
        self.calls.append(call)
        return call.column

    def _window(self, start: int, end: int) -> tuple[str, str]:
        window = _WINDOW.fullmatch(self._code, start, end)
        if not window:
            raise InvalidFormulaError(
                "a window must consist of PARTITION BY, ORDER BY and a frame"
            )
        partition, order = [
            ", ".join(self._operands(*window.span(part)))
            for part in ("partition", "order")
        ]
        return (
            partition,
            order
            and f"order by {order} {self._text[slice(*window.span('frame'))]}".strip(),
        )

    def _operands(self, start: int, end: int) -> tuple[str, ...]:
        """Return the operands in a span, guarded so that a failing row yields null without affecting other rows."""
        safe_operands = []
        for item in self._items(start, end):
            operand, direction = _DIRECTION.fullmatch(item).groups()
            if not operand.isidentifier() and self._columns & set(
                re.findall(r"\w+|`", operand.lower())
            ):
                self.operands.append(operand)
                operand = try_or_null(operand)
            safe_operands.append(operand + direction)
        return tuple(safe_operands)

    def _items(self, start: int, end: int) -> list[str]:
        """Split the text between two offsets on top-level commas."""
        splits, depth = [start - 1], 0
        for pos in range(start, end):
            depth += {"(": 1, ")": -1}.get(self._code[pos], 0)
            if depth < 0:
                raise InvalidFormulaError("a parenthesis is never opened")
            if depth == 0 and self._code[pos] == ",":
                splits.append(pos)
        items = [
            self._text[left + 1 : right].strip()
            for left, right in zip(splits, [*splits[1:], end])
        ]
        return [] if items == [""] else items

    def _past_parenthesis(self, start: int) -> int:
        depth = 1
        for pos in range(start, len(self._code)):
            depth += {"(": 1, ")": -1}.get(self._code[pos], 0)
            if depth == 0:
                return pos + 1
        raise InvalidFormulaError("a parenthesis is never closed")
