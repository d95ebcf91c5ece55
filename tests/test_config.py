from datetime import date, datetime

import pytest

from tillhouse.config import DEFAULTS, RunConfig, load_config
from tillhouse.errors import ConfigError
from tillhouse.functions.dates import Snapshots


def test_default_window_covers_116_weeks_ending_on_prior_day():
    assert DEFAULTS.core_window == (date(2019, 5, 9), date(2021, 7, 29))
    assert DEFAULTS.last_year == (date(2020, 7, 31), date(2021, 7, 29))
    assert DEFAULTS.snapshots.first == date(2019, 8, 8)
    assert DEFAULTS.value_cutoff == date(2020, 7, 30)


def test_snapshots_do_not_exceed_end_date():
    assert Snapshots.between(date(2021, 8, 5), date(2021, 8, 18)) == (
        date(2021, 8, 12),
        2,
    )
    assert Snapshots.between(date(2021, 8, 5), date(2021, 7, 1)).weeks == 0


@pytest.mark.parametrize(
    "setting",
    [
        {"region": "north"},
        {"mode": "staging"},
        {"mode": "prod"},
        {"core_line_columns": ("transaction_rk", "calendar_dt")},
        {"core_line_columns": (*DEFAULTS.core_line_columns, "colour")},
        {"active_weeks": 0},
        {"new_weeks": "8"},
        {"run_date": "2021-07-30"},
        {"run_date": datetime(2021, 7, 30)},
    ],
)
def test_rejects_invalid_settings(setting):
    with pytest.raises(ConfigError, match=next(iter(setting))):
        RunConfig(**setting)


def test_later_files_override_earlier_files_and_arguments_override_both(tmp_path):
    base_path = tmp_path / "base.toml"
    local_path = tmp_path / "local.toml"
    base_path.write_text(
        'region = "west"\nnew_weeks = 4\nmode = "prod"\n[input_paths]\ncard_map = "a"'
    )
    local_path.write_text(
        'new_weeks = 6\nrun_date = 2022-01-07\n[input_paths]\ntxn_lines = "b"\n'
    )
    assert load_config([base_path, local_path], mode="dev", region=None) == RunConfig(
        region="west",
        new_weeks=6,
        run_date=date(2022, 1, 7),
        input_paths={"card_map": "a", "txn_lines": "b"},
    )


def test_rejects_unknown_settings_and_missing_files(tmp_path):
    with pytest.raises(ConfigError, match="weeks_new"):
        load_config(weeks_new=3)
    with pytest.raises(ConfigError, match="absent.toml"):
        load_config([tmp_path / "absent.toml"])
