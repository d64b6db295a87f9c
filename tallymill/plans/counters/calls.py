"""Aggregate and window function calls in formulas, and decomposition of common calls into cheaply merged aggregates."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable
from dataclasses import dataclass, replace

from tallymill.plans.counters.mapping import HOST_KEY

# Aggregates that can be merged from partial results, mapped to their number of arguments.
_MERGEABLE_ARITY = {"sum": 1, "count": 1, "avg": 1, "min": 1, "max": 1, "covar_pop": 2}
_ORDER_BY_TIME = "order by date_time_key"
_ORDER_DEPENDENT = "any_value array_agg collect_list first first_value last last_value listagg string_agg".split()
_FUNCTION_ALIASES = dict(
    mean="avg",
    std="stddev_samp",
    stddev="stddev_samp",
    variance="var_samp",
    first="first_value",
)
_STATISTICS = (
    "var_pop",
    "var_samp",
    "stddev_pop",
    "stddev_samp",
    "covar_pop",
    "covar_samp",
    "corr",
    "regr_slope",
)
_MINUTES_PER_UNIT = {"minute": 1, "hour": 60, "day": 1440}
# The current fact is the last row of its lookback window, so a frame's FOLLOWING bound has no effect.
_TIME_FRAME = re.compile(
    rf"{_ORDER_BY_TIME}(?: (?P<unit>rows|range) (?:between )?"
    r"(?:unbounded|(?P<rows>\d+)|interval '?(?P<length>\d+)'? (?P<step>minute|hour|day)s?) preceding"
    r"(?: and (?:current row|.+ following))?)?"
)
_ASCENDING = re.compile(
    r"(?is)within group \(order by (.*?)(?<!\sdesc)(?<!\sfirst)(?<!\slast)(?:\s+asc)?\)"
)
_FRACTION = re.compile(r"0|0?\.[0-9]+|1(?:\.0+)?")


@dataclass(frozen=True)
class Call:
    """``function(DISTINCT arguments) modifiers FILTER (WHERE condition) OVER (PARTITION BY partition ordering)``.

    A mergeable call may instead be limited to a host's latest ``rows`` rows, or to the last ``reach`` minutes.
    """

    function: str
    arguments: tuple[str, ...]
    partition: str = ", ".join(HOST_KEY)
    ordering: str = ""
    modifiers: str = ""
    condition: str = ""
    is_distinct: bool = False
    rows: int | None = None
    reach: int | None = None

    @property
    def sql(self) -> str:
        call_sql = f"{self.function}({'DISTINCT ' * self.is_distinct}{', '.join(self.arguments)}) {self.modifiers}"
        return (
            f"{call_sql} FILTER (WHERE {self.condition})"
            if self.condition
            else call_sql
        )

    @property
    def column(self) -> str:
        """Name of the intermediate column that holds the call's result. Equal calls share the same column."""
        return f"_call_{hashlib.sha256(repr(self).encode()).hexdigest()[:12]}"

    @property
    def is_per_host(self) -> bool:
        return {key.strip().lower() for key in self.partition.split(",")} == set(
            HOST_KEY
        )

    @property
    def is_mergeable(self) -> bool:
        is_plain = not (
            self.ordering or self.modifiers or self.condition or self.is_distinct
        )
        return is_plain and _MERGEABLE_ARITY.get(self.function) == len(self.arguments)

    @property
    def percentile(self) -> tuple[float, str] | None:
        """The fraction and operand if the call is a plain interpolated percentile, otherwise None."""
        function = self.function
        arguments = self.arguments
        if function == "percentile_cont" and (
            order_match := _ASCENDING.fullmatch(self.modifiers)
        ):
            function = "percentile"
            arguments = (order_match[1], *arguments)
        elif self.modifiers:
            return None
        elif function == "median":
            function = "percentile"
            arguments = (*arguments, "0.5")
        is_plain = not (self.ordering or self.condition or self.is_distinct)
        if (
            is_plain
            and function == "percentile"
            and len(arguments) == 2
            and _FRACTION.fullmatch(arguments[1])
        ):
            return float(arguments[1]), arguments[0]
        return None


def decompose_call(
    call: Call, is_aggregate: bool, resolve_column: Callable[[Call], str]
) -> str:
    """Return SQL for the call's result, decomposed into simpler calls where possible.

    ``resolve_column`` supplies the result column for each simpler call, or for the call itself if it is not decomposed.
    """
    function, arguments = (
        _FUNCTION_ALIASES.get(call.function, call.function),
        call.arguments,
    )
    if (
        function in _ORDER_DEPENDENT
        and not call.ordering
        and not call.modifiers.lower().startswith("within")
    ):
        call = replace(call, ordering=_ORDER_BY_TIME)
    normalized = _normalize_frame(call)
    if function == "count_if":
        function, arguments = "count", tuple(
            f"if({condition}, 1, null)" for condition in arguments
        )

    def build_aggregate(agg_name: str, *values: str) -> str:
        filtered_args = tuple(
            f"if({call.condition}, {value}, null)" if call.condition else value
            for value in values
        )
        return resolve_column(
            replace(
                normalized,
                function=agg_name,
                arguments=filtered_args,
                condition="",
                modifiers="",
            )
        )

    if not (call.is_distinct or call.modifiers):
        if function in _STATISTICS and len(arguments) == (
            1 if function.startswith(("var", "std")) else 2
        ):
            return _statistic_sql(
                function, arguments[0], arguments[-1], build_aggregate
            )
        if _MERGEABLE_ARITY.get(function) == len(arguments):
            return build_aggregate(
                function,
                "1" if (function, *arguments) == ("count", "*") else arguments[0],
            )
        if call.ordering and not normalized.ordering and call.is_per_host:
            if function == "first_value" and len(arguments) == 1:
                return (
                    build_aggregate(
                        "min", f"struct(date_time_key, {arguments[0]} AS value)"
                    )
                    + ".value"
                )
            if function == "row_number" and not arguments:
                return build_aggregate("count", "1")
            if function == "lag" and 1 <= len(arguments) <= 3:
                value, offset, default = (
                    *arguments,
                    *("1", "null")[len(arguments) - 1 :],
                )
                if offset.isdecimal():
                    normalized = replace(normalized, rows=int(offset) + 1)
                    earliest = build_aggregate(
                        "min", f"struct(date_time_key, {value} AS value)"
                    )
                    return f"if({build_aggregate('count', '1')} > {offset}, {earliest}.value, {default})"
    covers_lookback = normalized.rows is None and normalized.reach is None
    return resolve_column(
        normalized
        if is_aggregate and covers_lookback and function not in _ORDER_DEPENDENT
        else call
    )


def _normalize_frame(call: Call) -> Call:
    """Convert a time-ordered window frame to an equivalent ``rows`` or ``reach`` limit where possible."""
    frame_match = _TIME_FRAME.fullmatch(
        " ".join(token for token in call.ordering.lower().split() if token != "asc")
    )
    if not frame_match or frame_match["unit"] == "rows" and not call.is_per_host:
        return call
    num_rows = frame_match["rows"] and int(frame_match["rows"]) + 1
    range_minutes = (
        frame_match["length"]
        and int(frame_match["length"]) * _MINUTES_PER_UNIT[frame_match["step"]]
    )
    return replace(call, ordering="", rows=num_rows, reach=range_minutes)


def _statistic_sql(
    function: str, first_arg: str, second_arg: str, build_aggregate: Callable[..., str]
) -> str:
    """Build SQL for a statistic from covariances over rows where both arguments are non-null; null if undefined."""
    x, y = [
        f"if(isnull({other_arg}), null, double({arg}))"
        for arg, other_arg in ((first_arg, second_arg), (second_arg, first_arg))
    ]
    covariance = build_aggregate("covar_pop", x, y)
    if function == "corr":
        return f"try_divide({covariance}, sqrt({build_aggregate('covar_pop', x, x)} * {build_aggregate('covar_pop', y, y)}))"
    if function == "regr_slope":
        return f"try_divide({covariance}, {build_aggregate('covar_pop', y, y)})"
    if function.endswith("_samp"):
        covariance = f"try_divide({covariance} * {build_aggregate('count', x)}, {build_aggregate('count', x)} - 1)"
    return f"sqrt(abs({covariance}))" if function.startswith("std") else covariance
