"""A linear model stored as a table, with one row per term holding its coefficient and preprocessing parameters."""

from collections.abc import Collection
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from stayrisk.columns import FEATURES, FeatureRoles
from stayrisk.functions.numeric import sigmoid
from stayrisk.functions.parsing import fill_unknown
from stayrisk.functions.sql import with_expressions, literal, total
from stayrisk.runtime import collect_bounded

MAX_TERMS = 100_000


@dataclass(frozen=True)
class Term:
    """A numeric feature or category indicator, with its coefficient and imputation, clipping and scaling parameters."""

    term: str
    feature: str | None
    category: str | None
    coefficient: float
    fill_value: float
    clip_low: float
    clip_high: float
    center: float
    spread: float

    def is_readable(self, roles: FeatureRoles) -> bool:
        """Return whether ``roles`` has a feature of this term's name and type. If not, the term is constant."""
        return self.feature in (
            roles.quantitative if self.category is None else roles.nominal
        )

    def encoded(self, roles: FeatureRoles) -> str:
        if not self.is_readable(roles):
            return self._constant(self.fill_value)
        if self.category is not None:
            matches_category = (
                f"{fill_unknown(self.feature)} = {literal(self.category)}"
            )
            return (
                f"IF({matches_category}, {self._constant(1.0)}, {self._constant(0.0)})"
            )
        imputed = f"coalesce(double({self.feature}), {literal(self.fill_value)})"
        clipped = f"least(greatest({imputed}, {literal(self.clip_low)}), {literal(self.clip_high)})"
        return f"(({clipped} - {literal(self.center)}) / {literal(self.spread or 1.0)})"

    def _constant(self, value: float) -> str:
        return literal(
            (min(max(value, self.clip_low), self.clip_high) - self.center)
            / (self.spread or 1.0)
        )


@dataclass(frozen=True)
class LinearTerms:
    """A linear model compiled into one SQL expression, so scoring needs no join or shuffle and supports streaming."""

    terms: list[Term]
    roles: FeatureRoles = FEATURES

    @classmethod
    def from_table(cls, terms_df: DataFrame, roles: FeatureRoles = FEATURES) -> Self:
        rows = collect_bounded(terms_df, MAX_TERMS, "model terms")
        return cls(
            sorted((Term(**row.asDict()) for row in rows), key=lambda term: term.term),
            roles,
        )

    def _log_odds(self, terms: list[Term]) -> str:
        return total(
            [
                f"{literal(term.coefficient)} * {term.encoded(self.roles)}"
                for term in terms
            ]
        )

    def effects(self) -> dict[str, str]:
        """Return a SQL expression for each input feature's contribution to the log-odds."""
        feature_terms = [term for term in self.terms if term.is_readable(self.roles)]
        features = sorted({term.feature for term in feature_terms})
        return {
            name: self._log_odds(
                [term for term in feature_terms if term.feature == name]
            )
            for name in features
        }

    def log_odds(self, features: Collection[str] | None = None) -> str:
        """Return a SQL expression for the log-odds, or for only the contribution of ``features`` if given."""
        return self._log_odds(
            [
                term
                for term in self.terms
                if features is None or term.feature in features
            ]
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add a ``score`` column to a DataFrame of features."""
        return with_expressions(df, {"score": sigmoid(self.log_odds())})

    def rescore(
        self,
        df: DataFrame,
        changed_features: Collection[str],
        old_log_odds: str,
        old_contribution: str,
    ) -> DataFrame:
        """Recompute ``score`` incrementally from ``changed_features`` and the previous :meth:`log_odds` values."""
        return with_expressions(
            df,
            {
                "score": sigmoid(
                    f"{old_log_odds} + ({self.log_odds(changed_features)} - {old_contribution})"
                )
            },
        )
