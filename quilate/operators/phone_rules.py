"""Configurable rules for validating and classifying phone numbers."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    isnull,
    left,
    length,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from quilate.core.rows import union_all
from quilate.core.skew import skew_safe_join
from quilate.functions.phones import NumberingPlan

INLINE_LIMIT = 500


class PhoneRules:
    """A ``(rule_id, rule_kind, match_text, outcome)`` rule table and its related settings.

    ``placeholder`` and ``whitelist`` rules match exactly; ``country`` and ``type`` rules match by
    prefix. Up to ``INLINE_LIMIT`` rules are inlined as literals in the query plan to avoid a join.
    Larger tables, such as a full numbering plan, are joined instead. Among duplicate rules, the
    lowest ``rule_id`` takes precedence.
    """

    def __init__(
        self,
        table: DataFrame,
        home: NumberingPlan = NumberingPlan(),
        max_customers: int = 3,
    ) -> None:
        self.table = table
        self.home = home
        self.max_customers = max_customers
        self._lists: dict[str, dict[str, str]] | None = None
        rules = table.orderBy("rule_id").limit(INLINE_LIMIT + 1).collect()
        if len(rules) <= INLINE_LIMIT:
            self._lists = defaultdict(dict)
            for rule in rules:
                self._lists[rule.rule_kind].setdefault(rule.match_text, rule.outcome)

    @property
    def inlined(self) -> bool:
        """Whether the rules are inlined as literals, so applying them requires no shuffle."""
        return self._lists is not None

    def with_placeholders(self, texts: Sequence[str]) -> PhoneRules:
        """Return a copy of these rules with additional blacklisted placeholders."""
        return self._with_rules(
            "placeholder", [text.strip().upper() for text in texts], "invalid"
        )

    def with_whitelisted(self, numbers: Sequence[str]) -> PhoneRules:
        """Return a copy of these rules with additional E.164 numbers that may be shared."""
        return self._with_rules("whitelist", list(numbers), "allowed")

    def flag_listed(
        self, df: DataFrame, kind: str, text: Column, output_col: str
    ) -> DataFrame:
        """Add a boolean ``output_col``, true where ``text`` exactly matches a rule of this kind."""
        if self._lists is not None:
            return df.withColumn(
                output_col, text.isin(list(self._lists[kind])).eqNullSafe(True)
            )
        lookup = (
            self._of_kind(kind)
            .select("match_text", lit(True).alias(output_col))
            .distinct()
        )
        keyed = df.withColumn("match_text", text)
        joined = skew_safe_join(
            keyed, lookup, ["match_text"], "left", spread_by=df.columns
        )
        return joined.drop("match_text").fillna({output_col: False})

    def match_prefix(
        self, df: DataFrame, kind: str, column: str, output_col: str
    ) -> DataFrame:
        """Add ``output_col``, the outcome of this kind's longest prefix match on ``column``."""
        if self._lists is not None:
            outcome = when(isnull(column), lit(None).cast("string"))
            text = col(column)
            for prefix in sorted(self._lists[kind], key=len, reverse=True):
                outcome = outcome.when(
                    text.startswith(prefix), self._lists[kind][prefix]
                )
            return df.withColumn(output_col, outcome)
        prefixes = (
            df.select(column)
            .distinct()
            .withColumn("length", explode(sequence(lit(0), length(column))))
            .withColumn("match_text", left(column, "length"))
        )
        matches = skew_safe_join(
            prefixes, self._of_kind(kind), ["match_text"], "inner", [column]
        )
        best_outcome = max_by("outcome", struct("length", -col("rule_id"))).alias(
            output_col
        )
        outcomes = matches.groupBy(column).agg(best_outcome)
        return skew_safe_join(df, outcomes, [column], "left", spread_by=df.columns)

    def _with_rules(self, kind: str, texts: list[str], outcome: str) -> PhoneRules:
        new_rules = self.table.sparkSession.range(1).select(
            lit(kind).alias("rule_kind"),
            explode(lit(texts)).alias("match_text"),
            lit(outcome).alias("outcome"),
        )
        return PhoneRules(
            union_all([self.table, new_rules]), self.home, self.max_customers
        )

    def _of_kind(self, kind: str) -> DataFrame:
        return self.table.filter(col("rule_kind") == kind)
