"""Run parameters of the campaign report."""

from __future__ import annotations

import dataclasses
import datetime as dt
from collections.abc import Sequence

# Marketplace local time is UTC+7; every "local date" is taken in this zone.
LOCAL_OFFSET_SECONDS = 7 * 3600

# Grant category that opens every row.
WILDCARD_GRANT = "Overall Platform"

# Seller type assumed for shops missing from the seller-tier load.
DEFAULT_SELLER_TYPE = "LT"


@dataclasses.dataclass(frozen=True)
class Corrections:
    """Opt-in fixes for four default behaviours of the report.

    null_safe_blocklist: ignore NULL ids in the promotion block list and keep
        lines without a promotion (instead of SQL NOT IN semantics).
    pair_keys: compare (item, model) and (shop, category) as pairs instead of
        concatenated text, so (1, 23) and (12, 3) no longer collide.
    exact_exclusion_dates: treat the exclusion text as a comma-separated list
        of dates instead of a regular expression.
    single_row_per_grant: show a visible row once however many grants open it.
    """

    null_safe_blocklist: bool = False
    pair_keys: bool = False
    exact_exclusion_dates: bool = False
    single_row_per_grant: bool = False

    @classmethod
    def all(cls) -> Corrections:
        return cls(True, True, True, True)


@dataclasses.dataclass(frozen=True)
class ReportParams:
    """Typed, bound parameters; nothing is pasted into SQL text.

    as_of is the local (UTC+7) wall-clock time of the run.  It fixes "today",
    the catalogue day (today - 2), the shop day (today - 1) and the cut-off day
    of one-day penalties.  A list filter set to None is off; an empty list
    keeps nothing.
    """

    as_of: dt.datetime
    campaign_date: dt.date
    user_email: str
    item_ids: Sequence[int] | None = None
    shop_ids: Sequence[int] | None = None
    seller_types: Sequence[str] | None = None
    sold_only: bool = False
    official_or_managed: Sequence[int] = (0, 1)
    corrections: Corrections = Corrections()

    @property
    def today(self) -> dt.date:
        return self.as_of.date()

    @property
    def catalogue_day(self) -> dt.date:
        return self.today - dt.timedelta(days=2)

    @property
    def shop_day(self) -> dt.date:
        return self.today - dt.timedelta(days=1)

    @property
    def penalty_cutoff_day(self) -> dt.date:
        """today - 2 when the hour of as_of + 30 minutes is 0..11, else today - 1."""
        hour = (self.as_of + dt.timedelta(minutes=30)).hour
        return self.today - dt.timedelta(days=2 if hour <= 11 else 1)

    def replace(self, **changes) -> ReportParams:
        return dataclasses.replace(self, **changes)
