"""Data quality rules evaluated on written data. Results are recorded but never block the write."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    current_timestamp,
    inline,
    lit,
    struct,
)

from stridebeat.functions.sql_text import identifier
from stridebeat.sinks.loads import publish_table

log = logging.getLogger(__name__)

RESULTS_TABLE = "rule_results"

# Job steps run concurrently, but a table supports only one writer at a time.
_results_write_lock = Lock()


@dataclass(frozen=True)
class Rule:
    """A table metric with an optional pass condition.

    `measure` returns integer aggregates keyed by column name, or by `*` for the whole table. A
    rule without `accept` only records its metric. Set `reads_rows=False` for schema-only rules.
    Set `in_passing=True` to collect the metric during the write via `DataFrame.observe`; this is
    only safe for rules that cannot raise an error and use no distinct aggregates.
    """

    metric: str
    measure: Callable[[DataFrame], Mapping[str, Column]]
    accept: Callable[[Column], Column] | None = None
    reads_rows: bool = True
    in_passing: bool = False


HAS_COLUMNS = Rule(
    "column_count",
    lambda df: {"*": lit(len(df.columns))},
    accept=lambda observed: observed > 0,
    reads_rows=False,
    in_passing=True,
)
ROW_COUNT = Rule("row_count", lambda df: {"*": count("*")}, in_passing=True)
NULL_COUNTS = Rule(
    "null_count",
    lambda df: {name: count_if(col(identifier(name)).isNull()) for name in df.columns},
    in_passing=True,
)
STANDARD_RULES = (HAS_COLUMNS, ROW_COUNT, NULL_COUNTS)

_Measure = tuple[Rule, str, Column]


def _build_measures(df: DataFrame, rules: Sequence[Rule]) -> list[_Measure]:
    return [
        (rule, name, expr) for rule in rules for name, expr in rule.measure(df).items()
    ]


def _outcomes(table_name: str, measures: list[_Measure]) -> Column:
    result_structs = [
        struct(
            lit(table_name).alias("table_name"),
            lit(rule.metric).alias("metric"),
            lit(column_name).alias("column_name"),
            observed.cast("bigint").alias("observed"),
            (rule.accept(observed) if rule.accept else lit(None).cast("boolean")).alias(
                "passed"
            ),
        )
        for rule, column_name, observed in measures
    ]
    return array(*result_structs).alias("outcomes")


def evaluate_rules(df: DataFrame, table_name: str, rules: Sequence[Rule]) -> DataFrame:
    """Evaluate all rules in a single pass; `passed` is null for rules with no pass condition."""
    input_df = df if any(rule.reads_rows for rule in rules) else df.limit(0)
    return input_df.agg(_outcomes(table_name, _build_measures(df, rules))).select(
        inline("outcomes")
    )


class WriteAudit:
    """Audits a single write against a ruleset. Write the audit's `rows`, then call `publish`."""

    def __init__(self, df: DataFrame, table_name: str, rules: Sequence[Rule]):
        self._table_name = table_name
        self._observation = Observation()
        self._in_passing = _build_measures(
            df, [rule for rule in rules if rule.in_passing]
        )
        self._afterwards = [rule for rule in rules if not rule.in_passing]
        metrics = [
            expr.alias(f"metric_{i}") for i, (*_, expr) in enumerate(self._in_passing)
        ]
        self.rows = df.observe(self._observation, *metrics) if metrics else df

    def publish(
        self, written_df: DataFrame, database: str, context: str, run_id: str
    ) -> None:
        """Append rule results to the database's results table. Errors are logged, not raised."""
        report_builders = [self._observed] if self._in_passing else []
        if self._afterwards:
            report_builders.append(
                lambda: evaluate_rules(written_df, self._table_name, self._afterwards)
            )
        for build_report in report_builders:
            try:
                results_df = build_report().select(
                    lit(run_id).alias("run_id"),
                    lit(context).alias("context"),
                    current_timestamp().alias("evaluated_at"),
                    "*",
                )
                with _results_write_lock:
                    publish_table(results_df, database, RESULTS_TABLE)
            except Exception:
                log.exception(
                    "could not publish rule outcomes for %s", self._table_name
                )

    def _observed(self) -> DataFrame:
        metric_values = self._observation.get
        measures = [
            (rule, name, lit(metric_values[f"metric_{i}"]))
            for i, (rule, name, _) in enumerate(self._in_passing)
        ]
        single_row_df = self.rows.sparkSession.range(1, numPartitions=1)
        return single_row_df.select(_outcomes(self._table_name, measures)).select(
            inline("outcomes")
        )
