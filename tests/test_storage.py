import json
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from carepanel.operators.profiling import profile_column_types
from carepanel.session import (
    CHECKPOINT_SETTING,
    checkpoint_root,
    create_local_dataframe,
    materialize,
    run_concurrently,
    scratch_scope,
)
from carepanel.sources.filesystem import StoragePath
from carepanel.sources.formats import (
    infer_types,
    read_column_json,
    read_extract,
    write_extract,
)
from carepanel.sources.periods import (
    describe_periods,
    latest_period,
    read_period,
    read_periods,
)
from carepanel.sources.stored import MonthlyTable, StoredTable
from tests.support import assert_rows, list_data_files

SCHEMA = "key string, amount int, yyyymm string"


@pytest.fixture
def table(spark, tmp_path):
    table = MonthlyTable(StoragePath(spark, str(tmp_path / "table")), SCHEMA)
    rows = [("a", 1, "202401"), (None, 2, "202401"), ("a", 3, "202402")]
    table.replace_months(
        create_local_dataframe(spark, rows, SCHEMA), ["202401", "202402"]
    )
    return table


def test_replace_months_leaves_other_partitions_unchanged(spark, table):
    january_files = list_data_files(f"{table.location.uri}/yyyymm=202401")
    table.replace_months(
        create_local_dataframe(
            spark, [("b", 4, "202402"), ("stray", 5, "202401")], SCHEMA
        ),
        "202402",
    )
    assert_rows(
        table.read(), [("a", 1, "202401"), (None, 2, "202401"), ("b", 4, "202402")]
    )
    assert list_data_files(f"{table.location.uri}/yyyymm=202401") == january_files


def test_replace_months_with_empty_input_clears_partitions(spark, table):
    table.replace_months(
        create_local_dataframe(spark, [], SCHEMA), ["202401", "202403"]
    )
    assert_rows(table.read(), [("a", 3, "202402")])
    assert table.months() == ["202401", "202402", "202403"]


def test_replace_overwrites_table_only_on_success(spark, table):
    df = create_local_dataframe(spark, [("b", 4, "202402")], SCHEMA)
    original_rows = table.read().collect()
    with pytest.raises(Exception, match="failed on purpose"):
        table.replace(
            df.repartition(2).withColumn(
                "key", F.raise_error("failed on purpose").cast("string")
            )
        )
    assert_rows(table.read(), original_rows)
    table.replace(df)
    assert_rows(table.read(), [("b", 4, "202402")])

    empty_table = MonthlyTable(
        StoragePath(spark, f"{table.location.uri}-empty"), SCHEMA
    )
    empty_table.replace(df.limit(0))
    assert empty_table.read().isEmpty()


def test_existing_data_raises_when_overwrite_is_disabled(spark, table):
    df = create_local_dataframe(spark, [("b", 4, "202402"), ("b", 4, "202403")], SCHEMA)
    with pytest.raises(FileExistsError, match="202402"):
        table.replace_months(df, ["202402", "202403"], overwrite=False)
    with pytest.raises(FileExistsError):
        table.replace(df, overwrite=False)
    assert table.months() == ["202401", "202402"]


def test_missing_tables_and_months_raise_file_not_found(table, lake):
    with pytest.raises(FileNotFoundError, match="202405"):
        table.read_months(["202401", "202405"])
    with pytest.raises(FileNotFoundError, match="No month"):
        lake.silver_services.read_months()
    with pytest.raises(FileNotFoundError, match="No table"):
        lake.population.read()


def test_upsert_updates_inserts_and_deletes_rows(spark, table):
    changes_df = create_local_dataframe(
        spark, [(None, 9, "202401"), ("new", 9, "202401"), ("a", 0, "202402")], SCHEMA
    )
    for _ in range(2):
        table.upsert(changes_df, ["key", "yyyymm"], keep="amount > 0")
        assert_rows(
            table.read(),
            [("a", 1, "202401"), (None, 9, "202401"), ("new", 9, "202401")],
        )


def test_upsert_recovers_from_interrupted_partition_swap(spark, table, monkeypatch):
    def truncate_partition_and_fail(_table, df):
        df.limit(0).write.parquet(
            f"{table.location.uri}/yyyymm=202401", mode="overwrite"
        )
        raise InterruptedError

    changes_df = create_local_dataframe(spark, [("a", 9, "202401")], SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "put_partitions", truncate_partition_and_fail)
        table.upsert(changes_df, ["key", "yyyymm"])
    table.upsert(changes_df, ["key", "yyyymm"])
    assert_rows(
        table.read(), [("a", 9, "202401"), (None, 2, "202401"), ("a", 3, "202402")]
    )


@pytest.mark.parametrize("name", ["", "..", "../gold", "a/b"])
def test_artifact_names_reject_path_traversal(lake, name):
    with pytest.raises(ValueError, match="plain name"):
        lake.artifact(name)


def test_scratch_space_uses_cluster_checkpoint_directory(spark):
    def make_cluster_session(settings):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda _path: None,
        )
        return SimpleNamespace(conf=settings, sparkContext=context)

    assert (
        checkpoint_root(make_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        checkpoint_root(make_cluster_session({}))
    root = checkpoint_root(spark).removeprefix("file:")
    assert all(root in file for file in materialize(spark.range(3)).inputFiles())


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    def create_scratch_file() -> StoragePath:
        return StoragePath(spark, materialize(spark.range(3)).inputFiles()[0])

    before = create_scratch_file()
    with scratch_scope():
        inside = [
            create_scratch_file(),
            *run_concurrently(spark, [create_scratch_file]),
        ]
    after = create_scratch_file()
    assert [file.exists() for file in (before, *inside, after)] == [
        True,
        False,
        False,
        True,
    ]


@pytest.fixture
def mixed_layouts(tmp_path) -> str:
    table_dir = tmp_path / "209912.parquet" / "table"
    files = {
        "202401.parquet": {"a": ["01", "01"], "b": ["x", "x"]},
        "year_month=202402/data.parquet": {"b": ["y"], "a": ["02"]},
        "older/202312.parquet/part-0.parquet": {"a": ["03"]},
        "202403.parquet": {"a": pa.array([], pa.string())},
        "data.parquet": {"a": ["stray"]},
        "202413.parquet": {"a": ["no month"]},
        "year_month=202404/other.parquet": {"a": ["stray"]},
    }
    for name, columns in files.items():
        (table_dir / name).parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table(columns), table_dir / name)
    (table_dir / "notes.txt").write_text("stray")
    return str(table_dir)


def test_periods_are_discovered_in_every_layout(spark, mixed_layouts):
    expected_periods = [
        ("202312", "flat", 1, False, 1),
        ("202401", "flat", 2, False, 2),
        ("202402", "partition", 3, False, 1),
        ("202403", "flat", 4, True, 0),
    ]
    assert_rows(describe_periods(spark, mixed_layouts), expected_periods)
    expected_rows = [
        ("03", None, "202312"),
        ("01", "x", "202401"),
        ("01", "x", "202401"),
        ("02", "y", "202402"),
    ]
    assert_rows(
        read_periods(spark, mixed_layouts).select("a", "b", "yyyymm"), expected_rows
    )


def test_reading_one_period_prunes_other_periods(spark, mixed_layouts, table):
    assert [
        Path(file).parent.name
        for file in read_period(spark, mixed_layouts, "202402").inputFiles()
    ] == ["year_month=202402"]
    assert (
        len(read_periods(spark, mixed_layouts).filter("yyyymm = '202401'").inputFiles())
        == 1
    )
    assert_rows(read_period(spark, table.location.uri), [("a", 3, "202402")])
    with pytest.raises(FileNotFoundError, match="202404"):
        read_period(spark, mixed_layouts, "202404")


def test_empty_or_missing_directory_has_no_periods(spark, tmp_path):
    for path in (str(tmp_path), str(tmp_path / "absent")):
        assert latest_period(spark, path) is None
        assert describe_periods(spark, path).isEmpty()
        with pytest.raises(FileNotFoundError, match="No period"):
            read_period(spark, path)


@pytest.mark.parametrize("extension", ["parquet", "CSV", "json"])
def test_extract_round_trip_preserves_values(spark, tmp_path, extension):
    texts = [
        ' a, "b" ',
        "c:\\",
        "two\nlines",
        "crlf\r\ninside",
        "cr\ralone",
        "#São",
        "\t",
        "null",
        '""',
        None,
    ]
    rows = [(text, i, 0.1 * i) for i, text in enumerate(texts)]
    path = str(tmp_path / f"extract.{extension}")
    schema = "text string, no bigint, rate double"
    write_extract(create_local_dataframe(spark, rows, schema), path)
    assert_rows(read_extract(spark, path, schema=schema), rows, rel=0, tolerance=0)


def test_read_extract_accepts_explicit_format_and_options(spark, tmp_path):
    (tmp_path / "list.dat").write_text(json.dumps([{"a": 1}, {"a": 2}], indent=2))
    assert_rows(
        read_extract(spark, str(tmp_path / "list.dat"), "json", multiLine=True),
        [(1,), (2,)],
    )
    with pytest.raises(ValueError, match="Unsupported format 'dat'"):
        read_extract(spark, str(tmp_path / "list.dat"))


def test_types_are_inferred_from_all_values(spark, tmp_path):
    (tmp_path / "t.csv").write_text(
        "whole,real,suffixed,blank\n1,2,35,\n-7,1e-3,35d,\n,,,\n"
    )
    profile_df = profile_column_types(
        infer_types(read_extract(spark, str(tmp_path / "t.csv")))
    )
    expected = [
        ("whole", 1, "integer", 2, -7.0, 1.0),
        ("real", 2, "float", 2, 0.001, 2.0),
        ("suffixed", 3, "text", 2, None, None),
        ("blank", 4, "empty", 0, None, None),
    ]
    assert_rows(profile_df, expected)


def test_failed_or_interrupted_replace_leaves_table_consistent(
    spark, tmp_path, monkeypatch
):
    table = StoredTable(StoragePath(spark, str(tmp_path / "whole")))
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="failed by the test"):
        table.replace(
            spark.range(9).filter("assert_true(id < 8, 'failed by the test') IS NULL")
        )
    assert_rows(table.read(), zip(range(3)))

    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(StoredTable, "put_partitions")
        table.replace(spark.range(4))
    assert_rows(table.read(), zip(range(4)))
    table.replace(spark.range(5))
    assert_rows(spark.read.parquet(table.location.uri), zip(range(5)))


def test_compaction_rewrites_only_partitions_over_file_limit(spark, table):
    for amount in range(3):
        table.append(create_local_dataframe(spark, [("b", amount, "202401")], SCHEMA))
    rows = table.read().collect()
    february_files = list_data_files(f"{table.location.uri}/yyyymm=202402")
    table.compact(table.partitions(), most_files=2)
    assert table.footprint(("202401",))[0] == 1 and february_files < list_data_files(
        table.location.uri
    )
    assert_rows(table.read(), rows)


def test_read_extract_raises_on_malformed_input(spark, tmp_path):
    schema = "key string, amount int"
    rows = [("a", 1), (None, 2)]
    (tmp_path / "array.json").write_text(
        json.dumps([{"key": "a", "amount": 1}, {"amount": 2}], indent=2)
    )
    (tmp_path / "columns.json").write_text(
        json.dumps({"key": {"0": "a", "1": None}, "amount": {"1": 2, "0": 1}})
    )
    (tmp_path / "words.csv").write_text("key,amount\na,many\n")
    for name in ("array.json", "columns.json", "words.csv"):
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            read_extract(spark, str(tmp_path / name), schema=schema).collect()
    assert_rows(
        read_extract(
            spark, str(tmp_path / "array.json"), schema=schema, multiLine=True
        ),
        rows,
    )
    assert_rows(read_column_json(spark, str(tmp_path / "columns.json"), schema), rows)
