"""Parse, validate and deduplicate raw log lines into facts.

The mapping is resolved once per header rather than for every cell of every record. Each record holds its mapped cells
as numeric arrays and remains a single row through the deduplication shuffle.

Records are validated separately for each table. A record is *invalid* for a table if a mapped cell is not a finite
number, or two cells map to the same field. Valid records are deduplicated by minute, server and host, and the first
one loaded becomes the *fact*.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallymill.functions.log_text import (
    parse_decimal,
    split_record_cells,
    parse_record_minute,
)
from tallymill.functions.names import typed_literal
from tallymill.operators.skew import skew_join
from tallymill.plans.counters.headers import file_headers
from tallymill.plans.counters.mapping import (
    FACT_KEY,
    HOST_KEY,
    RECORD_KEY,
    RECORD_ID,
    Mapping,
)
from tallymill.sources.logs import TEXT_COMPRESSION, Logs
from tallymill.sources.scratch import ScratchSpace

LOAD_ORDER = ("landed_at", *RECORD_KEY)
COUNT_MISMATCH_STATUS = "incorrect counts of headers and values"
ERROR_MESSAGE = "error_code || ' | header: ' || header || ' | record: ' || line_text"
_MULTIPLE_POSITIONS = -1

# A record's readings for one table, and their validity: false if validation fails, null if no reading is mapped.
_READINGS = "get(numbers, {table_no})"
_IS_VALID = f"(array_max({_READINGS}) < double('Infinity') AND array_min({_READINGS}) > double('-Infinity'))"


@dataclass(frozen=True)
class NewFacts:
    """Deduplicated facts with one row per key and one column per table holding the retained record."""

    winners: DataFrame
    table_names: Sequence[str | None]

    def by_table(self) -> DataFrame:
        """Return one row per table and key. Tables are scanned separately, so filtering on one prunes the others."""

        def select_table_facts(name: str | None, column: str) -> DataFrame:
            table_name = F.lit(name).cast("string").alias("table_name")
            return self.winners.filter(f"{column}.line_no IS NOT NULL").select(
                table_name, *FACT_KEY, f"{column}.*"
            )

        table_dfs = [
            select_table_facts(name, f"winner{i}")
            for i, name in enumerate(self.table_names)
        ]
        return reduce(DataFrame.union, table_dfs)

    def record_ids(self, *extra_columns: str) -> DataFrame:
        """Return the source record ID and ``extra_columns`` of every fact across all tables, in a single scan."""
        num_tables = len(self.table_names)
        columns = (*RECORD_ID, *extra_columns)
        fields = [f"winner{i}.{name}" for i in range(num_tables) for name in columns]
        return self.winners.select(
            F.stack(F.lit(num_tables), *fields).alias(*columns)
        ).filter("line_no IS NOT NULL")


@dataclass(frozen=True)
class Records:
    """Parsed records and their mapping. ``numbers`` holds one array per table, with one value per field.

    A value is null if the log lacks the counter, and non-finite if its cell is invalid. A malformed record has
    ``defect`` set, and null ``numbers`` and ``date_time_key``.
    """

    rows: DataFrame
    mapping: Mapping
    kept_tally: DataFrame | None = None

    def kept(self, scratch: ScratchSpace, keep_all_text: bool = False) -> Records:
        """Materialize the records for reuse. Only rejected records retain raw text, unless ``keep_all_text`` is set."""
        keep_text = F.expr(
            f"{keep_all_text} OR defect IS NOT NULL OR {self._tables_where('IS FALSE')} > 0"
        )
        error_context = {
            name: F.when(keep_text, F.col(name))
            for name in ("places", "header", "line_text")
        }
        return Records(
            scratch.keep(self.rows.withColumns(error_context), TEXT_COMPRESSION),
            self.mapping,
        )

    def tallied(self, scratch: ScratchSpace) -> Records:
        """Return a copy with a materialized summary, so :meth:`days` and :meth:`mapped_keys` avoid a rescan."""
        return replace(self, kept_tally=scratch.keep(self._tally()))

    def facts(self, with_readings: bool = True) -> DataFrame:
        """Return the first valid record per table and key, optionally with its ``readings``.

        ``is_contested`` flags keys with multiple records. Partial aggregation drops duplicates before the shuffle, so
        a stuck clock or a heavily repeated line does not cause skew.
        """
        first_valid_sql = self._per_table(_build_first_valid_record_sql(with_readings))
        return (
            _group_by_fact_key(self.rows)
            .agg(
                F.expr(f"array({first_valid_sql}) AS winners"),
                F.expr("count(*) > 1 AS is_contested"),
            )
            .selectExpr("*", "posexplode_outer(winners) AS (table_no, winner)")
            .filter("winner IS NOT NULL")
            .select(self._table_name(), *FACT_KEY, "winner.*", "is_contested")
        )

    def new_facts(self, existing_keys: DataFrame, scratch: ScratchSpace) -> NewFacts:
        """Materialize the :meth:`facts` whose ``table_name`` and key are not in ``existing_keys``.

        Existing keys are unioned into the deduplication shuffle, which avoids shuffling the readings again for a join.
        """
        names = [table.name for table in self.mapping.tables] or [None]
        table_no = (
            F.array_position(typed_literal(names, "array<string>"), F.col("table_name"))
            - 1
        )
        candidates = self.rows.unionByName(
            existing_keys.select(*FACT_KEY, table_no.alias("taken_in")),
            allowMissingColumns=True,
        )
        new_fact_sql = f"if(any(taken_in = {{table_no}}), null, {_build_first_valid_record_sql()}) AS winner{{table_no}}"
        deduplicated = _group_by_fact_key(candidates).agg(
            *[F.expr(new_fact_sql.format(table_no=i)) for i in range(len(names))]
        )
        materialized = scratch.keep(
            deduplicated.filter(
                self._per_table("winner{table_no} IS NOT NULL", " OR ")
            ).drop("host_hash")
        )
        return NewFacts(materialized, names)

    def days(self) -> DataFrame:
        """Summarize each ``logged_on`` date (null for unparseable timestamps): its ``first`` and ``last`` minute as
        strings, its number of ``records``, and whether each table has any valid records (``has_offers``).
        """
        bounds = [
            f"string({func}(date_time_key)) AS {name}"
            for name, func in (("first", "min"), ("last", "max"))
        ]
        has_valid_sql = (
            f"array({self._per_table('any(has_offers{table_no})')}) AS has_offers"
        )
        minutes = self._tally().filter("is_minute")
        return minutes.groupBy("logged_on").agg(
            *map(F.expr, [*bounds, "sum(records) AS records", has_valid_sql])
        )

    def mapped_keys(self) -> DataFrame:
        """Return the minutes and hosts of well-formed records that map to a table, even if invalid or duplicate.

        Each row holds either a minute or a server and host; the remaining columns are null.
        """
        return self._tally().filter("is_mapped").select(*FACT_KEY)

    def errors(self) -> DataFrame:
        """Return one row per malformed record (with a null table) and one per record and table it is invalid for."""
        reason = f"if(array_contains(get(places, {{table_no}}), {_MULTIPLE_POSITIONS}), 'repeated field', 'bad value')"
        failures = self._per_table(f"if({_IS_VALID} IS FALSE, {reason}, null)")
        return (
            self.rows.selectExpr(
                "*", f"posexplode(array({failures}, defect)) AS (table_no, error_code)"
            )
            .filter("error_code IS NOT NULL")
            .withColumn("error_message", F.expr(ERROR_MESSAGE))
            .select(
                *RECORD_ID,
                self._table_name(),
                "host",
                "error_code",
                "error_message",
                "logged_on",
            )
        )

    def status(
        self,
        stored: DataFrame,
        *extra_columns: str,
        join_keys: Sequence[str] = RECORD_KEY,
        **totals: str,
    ) -> DataFrame:
        """Return each record's ``status`` and the number of tables in which it was stored, a duplicate or invalid.

        ``stored`` identifies each fact's source record. Counting facts per record avoids joining on the fact key,
        which may be skewed. ``totals`` maps additional output columns to SQL expressions summed over a record's facts.
        """
        sums = [F.sum(F.expr(sql)).alias(name) for name, sql in totals.items()]
        stored_counts = stored.groupBy(*join_keys).agg(
            F.count("*").alias("wins"), *sums
        )
        table_counts = [
            f"{self._tables_where('IS TRUE')} AS sound",
            f"{self._tables_where('IS FALSE')} AS failed",
        ]
        return (
            self.rows.selectExpr(*join_keys, *extra_columns, "defect", *table_counts)
            .join(stored_counts, list(join_keys), "left")
            .fillna(0, ["wins", *totals])
            .selectExpr(
                *join_keys,
                *extra_columns,
                f"""CASE WHEN defect = 'count mismatch' THEN '{COUNT_MISMATCH_STATUS}'
                         WHEN defect IS NOT NULL THEN defect
                         WHEN sound > wins THEN 'duplicate key'
                         WHEN failed > 0 THEN 'bad value'
                         ELSE 'ok' END AS status""",
                "wins AS tables_stored",
                "sound - wins AS tables_duplicate",
                "failed AS tables_failed",
                *totals,
            )
        )

    def duplicates(self) -> DataFrame:
        """Return each table's duplicate records, with the retained record and whether their values match."""
        readings = self._per_table(f"if({_IS_VALID}, {_READINGS}, null)")
        candidates = (
            self.rows.selectExpr(
                *FACT_KEY,
                *RECORD_KEY,
                f"posexplode(array({readings})) AS (table_no, readings)",
            )
            .filter("readings IS NOT NULL")
            .select("*", self._table_name())
        )
        join_keys = ["table_name", *FACT_KEY]
        kept_columns = [
            F.col(name).alias(f"kept_{name}") for name in (*RECORD_KEY, "readings")
        ]
        return (
            skew_join(
                candidates,
                self.facts().filter("is_contested").select(*join_keys, *kept_columns),
                join_keys,
                spread_by=RECORD_KEY,
            )
            .filter("file_id != kept_file_id OR line_no != kept_line_no")
            .withColumn("same_values", F.col("readings") == F.col("kept_readings"))
            .select(
                "table_name",
                *RECORD_KEY,
                "date_time_key",
                *HOST_KEY,
                "kept_file_id",
                "kept_line_no",
                "same_values",
            )
        )

    def _tally(self) -> DataFrame:
        """Summarize the records in a single pass, with one row per minute and one row per server and host."""
        if self.kept_tally is not None:
            return self.kept_tally
        minute_key = ("logged_on", "date_time_key")
        table_indices = range(max(len(self.mapping.tables), 1))
        return self.rows.groupingSets(
            [minute_key, HOST_KEY], *minute_key, *HOST_KEY
        ).agg(
            F.expr("grouping(date_time_key) = 0 AS is_minute"),
            F.expr("count(*) AS records"),
            F.expr("any(is_mapped AND date_time_key IS NOT NULL) AS is_mapped"),
            *[
                F.expr(f"any({_IS_VALID.format(table_no=i)}) AS has_offers{i}")
                for i in table_indices
            ],
        )

    def _per_table(self, template: str, separator: str = ", ") -> str:
        """Render and join ``template`` for each ``{table_no}``. An empty mapping counts as one table with no fields."""
        return separator.join(
            template.format(table_no=i) for i in range(max(len(self.mapping.tables), 1))
        )

    def _tables_where(self, validity_predicate: str) -> str:
        return self._per_table(f"bigint({_IS_VALID} {validity_predicate})", " + ")

    def _table_name(self) -> Column:
        names = typed_literal(
            [table.name for table in self.mapping.tables], "array<string>"
        )
        return F.get(names, F.col("table_no")).alias("table_name")


def _build_first_valid_record_sql(with_readings: bool = True) -> str:
    """Build a SQL aggregate that selects the first record in load order that is valid for ``{table_no}``."""
    fields = ", ".join(
        [*LOAD_ORDER, "text_hash", f"{_READINGS} AS readings"]
        if with_readings
        else LOAD_ORDER
    )
    return f"min(if({_IS_VALID}, struct({fields}), null))"


def _group_by_fact_key(df: DataFrame) -> GroupedData:
    """Group by fact key. A leading host hash clusters the output by series, which improves compression."""
    return df.groupBy(F.xxhash64(*HOST_KEY).alias("host_hash"), *FACT_KEY)


def parse_all_records(logs: Logs, mapping: Mapping) -> Records:
    """Parse all data lines of every listed file that has a header."""
    return Records(
        _parse_lines(logs.records_with(_map_headers(logs, mapping))), mapping
    )


def parse_last_records(logs: Logs, mapping: Mapping) -> Records:
    """Parse each file's last line regardless of its content. In a single-line file, this is the header."""
    aggs = [
        "max(if(line_no = 1, line_text, null)) AS header",
        "max(struct(line_no, line_text)) AS last",
    ]
    files_with_header = (
        logs.lines.groupBy("file_id")
        .agg(*map(F.expr, aggs))
        .filter("header IS NOT NULL")
    )
    first_lines = files_with_header.selectExpr(
        "file_id", "1 AS line_no", "header AS line_text", "last"
    )
    lines = _map_headers(
        Logs(logs.files, first_lines), mapping, "last.line_no", "last.line_text"
    )
    return Records(_parse_lines(lines), mapping)


def _map_headers(logs: Logs, mapping: Mapping, *extra_columns: str) -> DataFrame:
    """Return the file headers with the cell position of each mapped counter in ``places``."""
    sources = [[field.metrics for field in table.fields] for table in mapping.tables]
    positions_sql = f"""
        transform(sources, fields -> transform(fields, names ->
            CASE aggregate(names, 0, (cells, name) -> cells + size(metrics) - size(array_remove(metrics, name)))
                WHEN 1 THEN aggregate(names, 0, (place, name) -> place + int(array_position(metrics, name)))
                WHEN 0 THEN null
                ELSE {_MULTIPLE_POSITIONS} END))"""
    return (
        file_headers(logs, *extra_columns)
        .withColumn("sources", typed_literal(sources, "array<array<array<string>>>"))
        .selectExpr(
            "*", f"{positions_sql} AS places", "size(metrics) + 1 AS cell_count"
        )
        .drop("sources", "metrics")
    )


def _parse_lines(lines: DataFrame) -> DataFrame:
    cells = F.col("cells")

    def parse_cell(position: Column) -> Column:
        return F.when(
            position.isNotNull(),
            F.coalesce(parse_decimal(F.get(cells, position)), F.lit(float("nan"))),
        )

    numbers = F.transform(
        "places", lambda positions: F.transform(positions, parse_cell)
    )
    return (
        lines.withColumn("cells", split_record_cells(F.col("line_text")))
        .withColumns(
            {
                "logged_at": parse_record_minute(cells[0]),
                "is_complete": F.size(cells) == F.col("cell_count"),
            }
        )
        .withColumn(
            "numbers", F.when(F.expr("is_complete AND logged_at IS NOT NULL"), numbers)
        )
        .selectExpr(
            "if(is_complete, logged_at, null) AS date_time_key",
            *HOST_KEY,
            *LOAD_ORDER,
            "xxhash64(header, line_text) AS text_hash",
            "numbers",
            "CASE WHEN NOT is_complete THEN 'count mismatch' WHEN logged_at IS NULL THEN 'bad time' END AS defect",
            "array_max(flatten(places)) IS NOT NULL AS is_mapped",
            "date(logged_at) AS logged_on",
            "host",
            "places",
            "header",
            "line_text",
        )
    )
