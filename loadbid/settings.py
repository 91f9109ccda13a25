"""Parameters of the bid job.

Everything the bid rules need is an explicit, immutable setting; nothing
reads the clock, so a run for a given date is reproducible.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class BidSettings:
    """Bid rules.

    lead_days: the delivery day is the run date plus this many days.
    lookback_days: readings from D - lookback_days to D - 1 feed the forecast.
    price_lags: price days are D minus each lag.
    excluded_clients: client names left out of bids (exact match).
    loss_factors: client name -> multiplier applied to its kWh (exact match).
    profile_weekday: weekday (Monday 0) whose profile is bid; None means the
        weekday of the delivery day.
    spread_threshold: |spread| at or beyond which the bid is scaled up or down.
    cheap_factor / dear_factor / neutral_factor: multipliers when real-time is
        dearer than day-ahead (spread <= -threshold), when day-ahead is dearer
        (spread >= threshold) and otherwise.
    participant / system: identifiers written into submission requests.
    """

    lead_days: int = 3
    lookback_days: int = 15
    price_lags: tuple[int, ...] = (7, 14)
    excluded_clients: tuple[str, ...] = ()
    loss_factors: tuple[tuple[str, float], ...] = ()
    profile_weekday: int | None = None
    spread_threshold: float = 0.3
    cheap_factor: float = 1.2
    dear_factor: float = 0.6
    neutral_factor: float = 0.9
    participant: str = "P0000"
    system: str = "SIN"
    # Dimension tables with at most this many rows are broadcast to joins.
    broadcast_row_limit: int = field(default=2_000_000)

    def delivery_day(self, run_date: dt.date) -> dt.date:
        return run_date + dt.timedelta(days=self.lead_days)

    def run_day(self, bid_date: dt.date) -> dt.date:
        return bid_date - dt.timedelta(days=self.lead_days)

    def profile_lags(self) -> list[int]:
        """Day offsets k (1..lookback) such that D - k feeds the profile of D.

        With the delivery weekday, those are the multiples of seven inside the
        lookback; with a fixed profile weekday every offset may qualify and the
        weekday test is applied to the reading date instead.
        """
        if self.profile_weekday is None:
            return [k for k in range(7, self.lookback_days + 1, 7)]
        return list(range(1, self.lookback_days + 1))

    def profile_dates(self, bid_date: dt.date) -> list[dt.date]:
        """Lookback dates whose loads are averaged for delivery day D."""
        weekday = bid_date.weekday() if self.profile_weekday is None else self.profile_weekday
        days = [bid_date - dt.timedelta(days=k) for k in range(1, self.lookback_days + 1)]
        return [d for d in days if d.weekday() == weekday]

    def price_dates(self, bid_date: dt.date) -> list[dt.date]:
        return [bid_date - dt.timedelta(days=k) for k in self.price_lags]

    def target_weekday(self, bid_date: dt.date) -> int:
        return bid_date.weekday() if self.profile_weekday is None else self.profile_weekday
