"""Report parameters and how missing ones are derived from the data."""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import date
from decimal import Decimal

from chargewise.functions.numeric import GB
from chargewise.functions.periods import Period, previous_month
from chargewise.operators.cost import CREDIT_PRICE, STORAGE_PRICE_PER_1000_GB
from chargewise.operators.scope import clean_deny_list
from chargewise.operators.storage import usage_span
from chargewise.sources.tables import Tables


@dataclass(frozen=True)
class ReportParams:
    """Everything one report run depends on.

    ``as_of`` is the snapshot day; the period is inclusive.  Prices are per
    credit and per 1000 GB of average daily compressed storage.
    """

    as_of: date
    start: date
    end: date
    all_databases: bool = True
    deny_list: tuple = field(default_factory=tuple)
    unit_bytes: int = GB
    credit_price: Decimal = CREDIT_PRICE
    storage_price: Decimal = STORAGE_PRICE_PER_1000_GB

    def __post_init__(self):
        Period(self.start, self.end)  # validates end >= start
        object.__setattr__(self, "deny_list", tuple(clean_deny_list(self.deny_list)))

    @property
    def period(self) -> Period:
        return Period(self.start, self.end)

    @property
    def days(self) -> int:
        return self.period.days

    def with_(self, **changes) -> "ReportParams":
        return replace(self, **changes)


def resolve_params(
    tables: Tables,
    as_of: date | None = None,
    start: date | None = None,
    end: date | None = None,
    all_databases: bool = True,
    deny_list=None,
    **prices,
) -> ReportParams:
    """Fill in defaults: ``as_of`` is the last usage day loaded, the period the month before it."""
    if as_of is None:
        as_of = usage_span(tables.storage_history)[1]
    if start is None or end is None:
        month = previous_month(as_of)
        start = start or month.start
        end = end or month.end
    return ReportParams(as_of, start, end, all_databases, tuple(deny_list or ()), **prices)
