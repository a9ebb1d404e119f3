"""Entity specifications: what a staged entity looks like and how it is matched and merged.

Customer logic is one preset (``goldmeld.presets``); other entities reuse the same
operators with their own specs.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column
from pyspark.sql.types import DataType


@dataclass(frozen=True)
class TypedColumn:
    """A staging text column that is converted to ``dtype`` by ``convert(cleansed, pivot_year)``."""

    dtype: DataType
    convert: Callable[[Column, int], Column]


@dataclass(frozen=True)
class EntitySpec:
    """One staged entity.

    ``columns`` are the business columns in staging order (all text in staging).
    ``limits`` are character limits enforced on cleansed values, ``key`` is the
    source system's business key (must not be NULL after cleansing) and
    ``typed`` maps columns to their declared type conversion.
    """

    name: str
    staging_table: str
    columns: tuple[str, ...]
    key: str
    limits: dict[str, int]
    typed: dict[str, TypedColumn] = field(default_factory=dict)
    display_names: tuple[str, ...] = ()


@dataclass(frozen=True)
class EqualityRule:
    """A match rule that holds when any one of its conjunctions holds.

    Each conjunction is a tuple of columns that must all be equal (and non-NULL).
    """

    number: int
    conjunctions: tuple[tuple[str, ...], ...]

    def conjunction_names(self) -> list[str]:
        if len(self.conjunctions) == 1:
            return [f"r{self.number}"]
        return [f"r{self.number}{chr(ord('a') + i)}" for i in range(len(self.conjunctions))]


@dataclass(frozen=True)
class SimilarityRule:
    """A match rule that holds when every listed column is trigram-similar at
    ``numerator / denominator`` or more (decided in integers)."""

    number: int
    columns: tuple[str, ...]
    numerator: int = 4
    denominator: int = 5


@dataclass(frozen=True)
class Survivorship:
    """How one golden attribute is chosen from the members of a match.

    ``strategy`` is ``trusted_source`` (only members whose source is ``trusted``),
    ``trusted_or_valid`` (trusted members, or any member whose value passes
    ``validator``), ``valid`` (members whose value passes ``validator``) or
    ``non_null`` (any member with a value): among eligible members the lowest
    record id wins.  ``latest_non_null`` lets the highest record id with a value
    win instead.  With no eligible member, the seed's value stays.
    """

    column: str
    strategy: str
    validator: Callable[[Column], Column] | None = None


@dataclass(frozen=True)
class MatchSpec:
    """Matching and merging of one entity: rules, golden attributes and their rules."""

    entity: EntitySpec
    rules: tuple[EqualityRule | SimilarityRule, ...]
    attributes: tuple[Survivorship, ...]
    source_column: str = "source_system"
    trusted_source: str = "CRM"
    golden_source: str = "MDM"

    @property
    def attribute_names(self) -> list[str]:
        return [a.column for a in self.attributes]
