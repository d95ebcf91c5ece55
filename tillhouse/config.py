"""Run configuration and the date windows derived from it."""

import tomllib
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, fields
from datetime import date, timedelta
from pathlib import Path
from typing import Any

from tillhouse.errors import ConfigError
from tillhouse.functions.dates import WEEKS_PER_YEAR, DateRange, Snapshots
from tillhouse.sources.schemas import LINE_COLUMNS

REGIONS = ("atlantic", "ontario", "quebec", "west")
MODES = ("dev", "prod")

_DEFAULT_LINE_COLUMNS = tuple(
    name for name in LINE_COLUMNS if name not in ("line_no", "load_dt")
)
# Required to derive each core row's customer, week, product, store, margin and status.
_REQUIRED_LINE_COLUMNS = (
    "calendar_dt",
    "customer_sk",
    "customer_card_sk",
    "retail_outlet_location_sk",
    "item_sk",
    "item_qty",
    "item_weight",
    "selling_retail_amt",
)


@dataclass(frozen=True)
class RunConfig:
    """Configuration for the scope and output location of a run.

    Attributes:
        region: Region whose feeds and calendar are used.
        home_region: Region whose feeds may be stored at the root of the data directory.
        mode: ``dev`` or ``prod``; each has its own output directory.
        run_date: Date of the run. Sales are included through the previous day.
        loads_through: Ignore lines loaded after this date, to reproduce a past run's input.
        output_root: Root directory for output tables. Optional only in ``dev``, where it defaults
            to a new directory under the shared directory.
        input_paths: Paths of inputs outside the data directory; may contain ``{region}``.
        calendar_fix_date: From this date on, fiscal fields are computed, not read from the feed.
        core_weeks: Lookback window of the core table. Jobs that need older data fail.
        core_line_columns: Transaction line columns retained in the core table.
        active_weeks: Customers with a purchase within this many weeks are active.
        backfill_weeks: Weekly snapshots in the initial backfill of the active-customer history.
        in_scope_weeks: Customers with a purchase within this many weeks are in scope.
        new_weeks: Customers first seen within this many weeks are new.
        basket_weeks: Weeks of basket history used to resolve product hierarchy conflicts.
        horizon_weeks: Prediction horizon of the value models.
        feature_limit: Maximum number of features in a value model.
        training_iterations: Maximum number of solver or boosting iterations for a value model.
    """

    region: str = "atlantic"
    home_region: str = "atlantic"
    mode: str = "dev"
    run_date: date = date(2021, 7, 30)
    loads_through: date | None = None
    output_root: str | None = None
    input_paths: Mapping[str, str] = field(default_factory=dict)
    calendar_fix_date: date = date(2021, 4, 29)
    core_weeks: int = 116
    core_line_columns: tuple[str, ...] = _DEFAULT_LINE_COLUMNS
    active_weeks: int = 12
    backfill_weeks: int = 104
    in_scope_weeks: int = 104
    new_weeks: int = 8
    basket_weeks: int = 13
    horizon_weeks: int = 52
    feature_limit: int = 100
    training_iterations: int = 20

    def __post_init__(self) -> None:
        for name, allowed in (
            ("region", REGIONS),
            ("home_region", REGIONS),
            ("mode", MODES),
        ):
            if (value := getattr(self, name)) not in allowed:
                raise ConfigError(
                    f"unknown {name} {value!r}; choose from {', '.join(allowed)}"
                )
        for setting in fields(self):
            value = getattr(self, setting.name)
            if setting.type is int and (type(value) is not int or value < 1):
                raise ConfigError(
                    f"{setting.name} must be a positive whole number, not {value!r}"
                )
            if setting.type is date and type(value) is not date:
                raise ConfigError(f"{setting.name} must be a date, not {value!r}")
        if self.mode == "prod" and not self.output_root:
            raise ConfigError("mode prod needs an output_root")
        if unknown := [
            name for name in self.core_line_columns if name not in LINE_COLUMNS
        ]:
            raise ConfigError(
                f"core_line_columns has unknown columns: {', '.join(unknown)}"
            )
        if missing := [
            name
            for name in _REQUIRED_LINE_COLUMNS
            if name not in self.core_line_columns
        ]:
            raise ConfigError(
                f"core_line_columns lacks needed columns: {', '.join(missing)}"
            )

    @property
    def prior_day(self) -> date:
        """The last complete business day."""
        return self.run_date - timedelta(days=1)

    @property
    def core_window(self) -> DateRange:
        """The date range covered by the core table."""
        return self.weeks_back(self.core_weeks)

    @property
    def last_year(self) -> DateRange:
        """The 364-day window ending on the prior day."""
        return self.covered(DateRange.weeks_ending(self.prior_day, WEEKS_PER_YEAR))

    @property
    def snapshots(self) -> Snapshots:
        """The weekly snapshots for an initial backfill, ending on the prior day."""
        snapshots = Snapshots(self.prior_day, self.backfill_weeks)
        self.covered(snapshots.reach(self.active_weeks))
        return snapshots

    @property
    def value_cutoff(self) -> date:
        """The latest cutoff date whose prediction horizon is fully observed by the prior day."""
        return self.weeks_back(self.horizon_weeks).first

    def weeks_back(self, weeks: int) -> DateRange:
        """Return the inclusive range from ``weeks`` weeks before the prior day to the prior day."""
        return DateRange(self.prior_day - timedelta(weeks=weeks), self.prior_day)

    def covered(self, date_range: DateRange) -> DateRange:
        """Return the range unchanged, or raise if the core window would truncate its start."""
        if date_range.first < self.core_window.first:
            required_weeks = -((date_range.first - self.prior_day).days // 7)
            raise ConfigError(
                f"the job needs days from {date_range.first}; raise core_weeks to {required_weeks}"
            )
        return date_range


DEFAULTS = RunConfig()


def load_config(files: Iterable[str | Path] = (), **overrides: Any) -> RunConfig:
    """Merge the defaults, TOML files and non-None overrides in order; later values take priority."""
    settings: dict[str, Any] = {}
    layers = [_read_toml(Path(file)) for file in files]
    layers.append(
        {name: value for name, value in overrides.items() if value is not None}
    )
    for layer in layers:
        input_paths = {
            **settings.get("input_paths", {}),
            **layer.get("input_paths", {}),
        }
        settings |= layer | {"input_paths": input_paths}
    if unknown := settings.keys() - {setting.name for setting in fields(RunConfig)}:
        raise ConfigError(f"unknown settings: {', '.join(sorted(unknown))}")
    tuple_settings = {
        name: tuple(value)
        for name, value in settings.items()
        if isinstance(value, list)
    }
    return RunConfig(**settings | tuple_settings)


def _read_toml(path: Path) -> dict[str, Any]:
    try:
        return tomllib.loads(path.read_text(encoding="utf-8"))
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise ConfigError(f"cannot read settings from {path}: {error}") from error
