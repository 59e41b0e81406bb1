"""Control run parameters and the dates derived from them."""

from dataclasses import asdict, dataclass, replace
from datetime import UTC, date, datetime, timedelta
from typing import Any, NamedTuple, Self

from alertctl.rules import DEFAULT_RULES, Rules

SNAPSHOT_DAYS = 14
_WEDNESDAY = 2
_DATE_FIELDS = ("run_date", "launch_date", "preference_load_date", "landed_through")


class DateRange(NamedTuple):
    """An inclusive date range from ``first`` to ``last``. None leaves that end unbounded."""

    first: date | None = None
    last: date | None = None

    def holds(self, day: date) -> bool:
        """Return whether ``day`` is within the range."""
        return (self.first or day) <= day <= (self.last or day)


ALL_DAYS = DateRange()


class DateSet(frozenset[date]):
    """A set of individual dates, which may be years apart."""

    def holds(self, day: date) -> bool:
        """Return whether ``day`` is in the set."""
        return day in self


def utc_today() -> date:
    """Return the current UTC date, whose partition is still receiving rows.

    It only determines what can be persisted as final and never affects a result.
    """
    return datetime.now(UTC).date()


def get_week_ending(day: date) -> date:
    """Return the Monday on or after ``day``, which identifies its reporting week."""
    return day + timedelta(-day.weekday() % 7)


@dataclass(frozen=True)
class ControlRun:
    """All parameters needed to reproduce a run from its input data.

    An ongoing run reports on one week, Tuesday to Monday. The initial run ends on the same Monday but
    starts at the launch date. If ``landed_through`` is set, the run reads the feeds as of that date.

    ``warehouse_dir``, ``carried_dir`` and ``settings_dir`` point to landed warehouse data, carried-forward
    balances and carried-forward settings to read instead of the input history. They change which data is
    read but never affect a result.
    """

    run_date: date
    initial: bool = False
    launch_date: date = date(2022, 6, 30)
    preference_load_date: date = date(2022, 3, 24)
    regulatory_name: str = "Consumer protection"
    report_name: str = "Low-balance alerts"
    sample_per_day: int = 10
    seed: int = 42
    rules: Rules = DEFAULT_RULES
    landed_through: date | None = None
    warehouse_dir: str | None = None
    carried_dir: str | None = None
    settings_dir: str | None = None

    @classmethod
    def from_record(cls, record: dict[str, Any]) -> Self:
        """Deserialize a run from the output of ``as_record``."""
        dates = {
            name: record[name] and date.fromisoformat(record[name])
            for name in _DATE_FIELDS
        }
        rules = Rules(
            **record["rules"]
            | {"holiday_regions": tuple(record["rules"]["holiday_regions"])}
        )
        return cls(**record | dates | {"rules": rules})

    def as_record(self) -> dict[str, Any]:
        """Return all parameters as a JSON-serializable dict."""
        record = asdict(self)
        return record | {
            name: record[name] and record[name].isoformat() for name in _DATE_FIELDS
        }

    @property
    def anchor(self) -> date:
        """The latest Wednesday on or before the run date."""
        return self.run_date - timedelta((self.run_date.weekday() - _WEDNESDAY) % 7)

    @property
    def week_end(self) -> date:
        """The Monday that ends the reporting period."""
        return self.anchor - timedelta(2)

    @property
    def start(self) -> date:
        """The first day of the reporting period."""
        return self.launch_date if self.initial else self.week_end - timedelta(6)

    @property
    def partition_after(self) -> date:
        """The exclusive lower bound of the feed partitions to read."""
        return self.start - timedelta(7)

    @property
    def first_snapshot(self) -> date:
        """The first date of the warehouse snapshot window, which ends on ``week_end``."""
        return self.week_end - timedelta(SNAPSHOT_DAYS - 1)

    @property
    def landing_days(self) -> DateRange:
        """The date range of the alert feed partitions to read."""
        return DateRange(self.partition_after + timedelta(1), self.landed_through)

    @property
    def load_days(self) -> DateRange:
        """The single preference load partition to read, or an empty range if it had not landed yet."""
        return DateRange(
            self.preference_load_date,
            min(self.preference_load_date, self.landed_through or date.max),
        )

    @property
    def snapshot_days(self) -> DateRange:
        """The date range of the warehouse snapshot window."""
        return DateRange(self.first_snapshot, self.week_end)

    @property
    def month_end(self) -> date:
        """The last day of the previous month, which identifies the holiday calendar version."""
        return self.run_date.replace(day=1) - timedelta(1)

    def weeks_earlier(self, weeks: int) -> Self:
        """Return a copy of this run with the run date moved back by ``weeks`` weeks."""
        return replace(self, run_date=self.run_date - timedelta(weeks=weeks))

    def weekly_since(self, first_run_date: date) -> list[Self]:
        """Return ongoing runs at weekly intervals from ``first_run_date`` through this run's date."""
        if first_run_date > self.run_date:
            raise ValueError(
                f"The first run date {first_run_date} lies after the last, {self.run_date}."
            )
        day_offsets = range(0, (self.run_date - first_run_date).days + 1, 7)
        return [
            replace(self, run_date=first_run_date + timedelta(offset), initial=False)
            for offset in day_offsets
        ]

    def as_on_its_day(self) -> Self:
        """Return a copy of this run that excludes rows that landed after its run date."""
        return replace(self, landed_through=self.run_date)


# Default for reports called without a run. The date is fixed so that results do not depend on the system clock.
DEFAULT_RUN = ControlRun(date(2024, 11, 7))
