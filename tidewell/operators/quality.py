"""Data-quality rules, suites, reports and gates.

A rule compiles to Column expressions for its unexpected and missing rows. A suite report is a
single aggregation over all of its rules (one scan, partial aggregation on every executor),
returned as one row per rule. A gate raises on the first failing rule, in suite order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class ValidationError(RuntimeError):
    """A validation gate refused the data set."""

    def __init__(self, suite: str, rule: str, unexpected: int):
        super().__init__(f"suite {suite!r} failed rule {rule!r}: {unexpected} unexpected rows")
        self.suite, self.rule, self.unexpected = suite, rule, unexpected


def _is_missing(df: DataFrame, column: str) -> Column:
    c = F.col(column)
    dtype = df.schema[column].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


@dataclass(frozen=True)
class NotNull:
    """Every value present (NaN counts as missing)."""

    column: str
    name: str | None = None

    @property
    def rule_name(self) -> str:
        return self.name or f"{self.column}_not_null"

    def missing(self, df: DataFrame) -> Column:
        return _is_missing(df, self.column)

    def unexpected(self, df: DataFrame) -> Column:
        return self.missing(df)


@dataclass(frozen=True)
class Between:
    """Present values within bounds; bounds inclusive unless strict. Missing values are skipped,
    except NaN when ``nan_fails`` (then NaN counts as missing and as unexpected)."""

    column: str
    min_value: float | None = None
    max_value: float | None = None
    strict_min: bool = False
    strict_max: bool = False
    nan_fails: bool = False
    name: str | None = None

    @property
    def rule_name(self) -> str:
        if self.name:
            return self.name
        suffix = "between" if self.min_value is not None and self.max_value is not None else "min" if self.min_value is not None else "max"
        return f"{self.column}_{suffix}"

    def missing(self, df: DataFrame) -> Column:
        return _is_missing(df, self.column)

    def _outside(self) -> Column:
        c = F.col(self.column)
        out = F.lit(False)
        if self.min_value is not None:
            out = out | ((c <= self.min_value) if self.strict_min else (c < self.min_value))
        if self.max_value is not None:
            out = out | ((c >= self.max_value) if self.strict_max else (c > self.max_value))
        return out

    def unexpected(self, df: DataFrame) -> Column:
        c = F.col(self.column)
        dtype = df.schema[self.column].dataType
        floating = isinstance(dtype, (T.DoubleType, T.FloatType))
        present = c.isNotNull() & (~F.isnan(c) if floating else F.lit(True))
        bad = present & self._outside()
        if self.nan_fails and floating:
            bad = bad | F.isnan(c)
        return bad


Rule = NotNull | Between


@dataclass(frozen=True)
class Suite:
    name: str
    rules: tuple[Rule, ...]


# The suites of the orders batch and the sensor stream, rules in evaluation order.
ORDERS_EXTRACT = Suite(
    "orders_extract",
    (NotNull("order_id"), Between("amount", 0.01, 9999999, name="amount_between")),
)
ORDERS_RAW = Suite(
    "orders_raw",
    (
        NotNull("order_id"),
        Between("amount", 0.01, 9999999, name="amount_between"),
        Between("customer_id", 1, 9999999, name="customer_id_between"),
    ),
)
ORDERS_TYPED = Suite(
    "orders_typed",
    (NotNull("order_id"), Between("customer_id", 1, name="customer_id_min"), Between("amount", 0.01, name="amount_min")),
)
SENSOR = Suite(
    "sensor",
    (
        NotNull("event_id"),
        Between("timestamp", 1, name="timestamp_min"),
        Between("device_id", 1, name="device_id_min"),
        Between("reading_value", 0, 100, nan_fails=True, name="reading_value_between"),
    ),
)

REPORT_SCHEMA = "suite string, rule_order int, rule string, success boolean, element_count bigint, unexpected_count bigint, missing_count bigint"


def suite_report(df: DataFrame, suite: Suite) -> DataFrame:
    """One row per rule: suite, rule_order, rule, success, element_count, unexpected_count,
    missing_count. All rules are counted in one pass over ``df``."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, rule in enumerate(suite.rules):
        aggs.append(F.count_if(rule.unexpected(df)).alias(f"_u{i}"))
        aggs.append(F.count_if(rule.missing(df)).alias(f"_m{i}"))
    counts = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(suite.name).alias("suite"),
                F.lit(i + 1).cast("int").alias("rule_order"),
                F.lit(rule.rule_name).alias("rule"),
                (F.col(f"_u{i}") == 0).alias("success"),
                F.col("_n").alias("element_count"),
                F.col(f"_u{i}").alias("unexpected_count"),
                F.col(f"_m{i}").alias("missing_count"),
            )
            for i, rule in enumerate(suite.rules)
        ]
    )
    return counts.select(F.inline(rows))


def suites_report(df: DataFrame, suites: list[Suite]) -> DataFrame:
    """Reports of several suites over the same rows, still a single scan of ``df``."""
    merged = Suite("_all", tuple(r for s in suites for r in s.rules))
    report = suite_report(df, merged)
    labels = [(s.name, j + 1) for s in suites for j in range(len(s.rules))]
    suite_col = F.element_at(F.array(*[F.lit(n) for n, _ in labels]), F.col("rule_order"))
    order_col = F.element_at(F.array(*[F.lit(o) for _, o in labels]), F.col("rule_order"))
    return report.select(
        suite_col.alias("suite"),
        order_col.cast("int").alias("rule_order"),
        "rule", "success", "element_count", "unexpected_count", "missing_count",
    )


def validation_gate(df: DataFrame, suite: Suite) -> list:
    """Evaluate every rule in one pass, then raise on the first failure in suite order.

    Only the per-rule counts (a handful of numbers) reach the driver.
    """
    report = sorted(suite_report(df, suite).collect(), key=lambda r: r["rule_order"])
    for row in report:
        if not row["success"]:
            raise ValidationError(suite.name, row["rule"], row["unexpected_count"])
    return report


def first_failed_rule(df: DataFrame, rules: tuple[Rule, ...]) -> Column:
    """Name of the first rule a row fails (not-null rules fail on missing), or null."""
    expr = None
    for rule in reversed(rules):
        bad = rule.unexpected(df)
        expr = F.when(bad, F.lit(rule.rule_name)) if expr is None else F.when(bad, F.lit(rule.rule_name)).otherwise(expr)
    return expr


def require_non_empty(df: DataFrame, what: str = "input") -> None:
    """Fail on an empty input (a single-row probe, not a count)."""
    if df.isEmpty():
        raise ValidationError(what, "non_empty", 0)


def expect_unique(df: DataFrame, column: str) -> DataFrame:
    """One report row for an opt-in uniqueness rule: rows whose non-null key occurs more than
    once are unexpected. Keys are counted with a partial aggregation (the null key is one group),
    then the per-key counts are summed; nothing is gathered per key."""
    per_key = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    key = F.col(column)
    return per_key.agg(
        F.sum("_n").alias("element_count"),
        F.sum(F.when(key.isNotNull() & (F.col("_n") > 1), F.col("_n")).otherwise(0)).alias("unexpected_count"),
        F.sum(F.when(key.isNull(), F.col("_n")).otherwise(0)).alias("missing_count"),
    ).select(
        F.lit(f"{column}_unique").alias("rule"),
        (F.coalesce(F.col("unexpected_count"), F.lit(0)) == 0).alias("success"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("element_count", "unexpected_count", "missing_count")],
    )
