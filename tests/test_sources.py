from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.support.crashes import crash_at_move, crash_before_commit
from tests.support.feeds import make_arrow_table, make_card, make_line
from tests.support.results import collect_by_key, rows, values
from tillhouse import RunConfig, Warehouse
from tillhouse.errors import (
    ConcurrentWriteError,
    ConfigError,
    DataCheckError,
    InputError,
)
from tillhouse.plans.feeds import input_readiness
from tillhouse.sources.backup import back_up, write_verified_copy
from tillhouse.sources.literals import create_literal_df
from tillhouse.sources.probe import is_readable
from tillhouse.sources.scratch import materialized, get_checkpoint_dir
from tillhouse.sources.tables import StoredTable

MAY, JUNE, JULY = (date(2021, month, 1) for month in (5, 6, 7))


@pytest.fixture
def dated(spark):
    return lambda *records: create_literal_df(spark, records, "day date, id int")


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "sales"), partition_by="day")


def test_replace_leaves_only_new_rows_in_table_directory(spark, table, dated):
    table.replace(dated((MAY, 1), (JUNE, 2)), first="yes")
    table.replace(table.read().filter("id = 2").union(dated((JUNE, 3))), second=JULY)
    assert rows(spark.read.parquet(table.path), "day", "id") == [(JUNE, 2), (JUNE, 3)]
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in Path(table.path).rglob("*.parquet")
        )
        == 2
    )
    assert table.notes() == {"second": "2021-07-01"}
    previous_df = spark.read.parquet(f"{table.workspace}/previous/{table.version()}")
    assert values(previous_df, "id") == [1, 2]


@pytest.mark.parametrize("move", range(2, 10))
def test_recovers_commit_interrupted_during_file_moves(spark, table, dated, move):
    table.replace(dated((MAY, 1), (JUNE, 2), (JUNE, 3)), step=1)
    with crash_at_move(move):
        table.swap(dated((JUNE, 2)), dated((MAY, 4), (JULY, 2)), step=2)
    assert table.notes() == {"step": 2}
    rows_on_disk = rows(spark.read.parquet(table.path), "day", "id")
    assert rows_on_disk == [(MAY, 1), (MAY, 4), (JUNE, 3), (JULY, 2)]


def test_uncommitted_write_is_not_visible(table, dated):
    with crash_before_commit("sales"):
        table.replace(dated((MAY, 1)))
    assert not table.exists()
    with pytest.raises(InputError, match="no finished table"):
        table.read()
    table.append(dated((MAY, 2)), step=1)
    with crash_before_commit("sales"):
        table.append(dated((MAY, 3)), step=2)
    assert (rows(table.read()), table.notes()) == ([(MAY, 2)], {"step": 1})


def test_swap_rewrites_only_partitions_with_deleted_rows(table, dated):
    table.replace(dated((MAY, 1), (JUNE, 2), (JUNE, 3)))
    files_before = set(table.read().inputFiles())
    table.swap(dated((JUNE, 2)), dated((MAY, 4), (JULY, 2)))
    assert rows(table.read()) == [(MAY, 1), (MAY, 4), (JUNE, 3), (JULY, 2)]
    (unchanged_file,) = files_before & set(table.read().inputFiles())
    assert f"day={MAY}" in unchanged_file


def test_empty_table_preserves_and_enforces_schema(spark, table, dated):
    table.replace(dated())
    assert (table.read().columns, rows(table.read())) == (["day", "id"], [])
    assert is_readable(spark, table.path)
    with pytest.raises(InputError, match="columns"):
        table.append(dated((MAY, 1)).withColumnRenamed("id", "other"))
    table.append(dated((MAY, 1)))
    assert rows(spark.read.parquet(table.path), "day", "id") == [(MAY, 1)]


def test_slower_concurrent_writer_fails(spark, table, dated, monkeypatch):
    def inject_concurrent_write(df):
        StoredTable(spark, table.path, "day").append(dated((MAY, 1)))
        return df

    monkeypatch.setattr(table, "arranged", inject_concurrent_write)
    with pytest.raises(ConcurrentWriteError):
        table.append(dated((MAY, 2)))
    assert rows(table.read()) == [(MAY, 1)]


def test_backups_use_unique_directories_and_distinguish_empty_string_from_null(
    spark, tmp_path
):
    source_df = create_literal_df(
        spark, [("", 1), (None, 2), ("007", 3)], "code string, id int"
    )
    for _ in range(2):
        assert rows(
            back_up(source_df, str(tmp_path), "codes", "run7", ["code"])
        ) == rows(source_df)
    assert len(list(tmp_path.glob("codes_run7_*"))) == 2


def test_backup_rejects_existing_directory_and_empty_table(tmp_path, dated):
    write_verified_copy(dated((MAY, 1)), str(tmp_path / "copy"))
    with pytest.raises(FileExistsError):
        write_verified_copy(dated((MAY, 2)), str(tmp_path / "copy"))
    with pytest.raises(DataCheckError, match="empty"):
        write_verified_copy(dated(), str(tmp_path / "other"), ["day"])


def test_readiness_probe_never_raises_and_is_read_only(spark, inputs, tmp_path):
    data_dir = inputs()
    (tmp_path / "cards.csv").write_text('key,id\n,\n"two\nlines",1\n')
    # Dummy content that is not valid Parquet.
    (tmp_path / "broken").write_text("not a table")
    paths = {name: str(tmp_path / name) for name in ("cards.csv", "broken", "absent")}
    files_before = sorted(tmp_path.rglob("*"))
    assert rows(input_readiness(spark, data_dir, paths=paths)) == [
        ("absent", False, None, None),
        ("broken", False, None, None),
        ("cards.csv", True, 2, "key,id"),
    ]
    assert [is_readable(spark, path) for path in paths.values()] == [True, False, False]
    counts = collect_by_key(input_readiness(spark, data_dir), "dataset", "row_count")
    assert (counts["card_map"], counts["price_family"]) == (3, 0)
    assert sorted(tmp_path.rglob("*")) == files_before


def test_inputs_normalize_column_names_and_report_missing_columns(spark, inputs):
    data_dir = inputs()
    cards = make_arrow_table("card_map", [make_card("C1", "Ann")])
    uppercase_cards = cards.rename_columns(
        [name.upper() for name in cards.column_names]
    )
    lines_without_qty = make_arrow_table("txn_lines", []).drop_columns("item_qty")
    pq.write_table(uppercase_cards, f"{data_dir}/card_map.parquet")
    pq.write_table(lines_without_qty, f"{data_dir}/txn_lines.parquet")
    warehouse = Warehouse(spark, data_dir)
    assert warehouse.input("card_map").columns == [
        "customer_card_sk",
        "customer_card_id",
    ]
    with pytest.raises(
        InputError, match="txn_lines .* lacks required columns: item_qty"
    ):
        warehouse.inputs("card_map", "txn_lines")


def test_feeds_are_isolated_by_region(spark, inputs):
    data_dir = Path(inputs())
    (data_dir / "west").mkdir()
    pq.write_table(
        make_arrow_table("txn_lines", [make_line(2)]),
        data_dir / "west" / "txn_lines.parquet",
    )
    warehouse = Warehouse(spark, str(data_dir))
    assert values(warehouse.input("txn_lines"), "transaction_rk") == [1]
    assert values(
        warehouse.with_settings(region="west").input("txn_lines"), "transaction_rk"
    ) == [2]
    with pytest.raises(InputError, match="quebec"):
        warehouse.with_settings(region="quebec").input("txn_lines")
    with pytest.raises(ConfigError, match="lines"):
        Warehouse(spark, str(data_dir), RunConfig(input_paths={"lines": "anywhere"}))


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialized(spark.range(3)).inputFiles()
    assert files
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
