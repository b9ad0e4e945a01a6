import math
from datetime import datetime
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException

from growthloom.operators.levels import collect_distinct_levels, build_vocabulary
from growthloom.settings import (
    CSV_LINE_BREAKS_SETTING,
    INDEX_AS_KEY_SETTING,
    MAX_MODEL_BYTES_SETTING,
)
from growthloom.sources import schemas, workspace
from growthloom.sources.csv_files import (
    read_csv,
    read_csv_table,
    read_indexed_csv,
    write_csv,
    write_indexed_csv,
)
from growthloom.sources.keyed_table import KeyedTable, RangePartitionedTable
from growthloom.sources.tables import read_input, create_local_df
from tests.awkward import EDGE_CASE_STRINGS
from tests.support import assert_same_rows, collect_rows, setting


@pytest.mark.parametrize("line_breaks", [True, False])
def test_csv_round_trip_preserves_values(spark, tmp_path, line_breaks):
    # Synthetic data: every short combination of CSV special characters.
    special_chars = [
        '"',
        ",",
        "\\",
        "\r",
        "\n",
        "\t",
        " ",
        "#",
        "\0",
        "\N{BYTE ORDER MARK}",
        "N",
    ]
    texts = [
        "".join(chars)
        for length in range(1, 5)
        for chars in product(special_chars, repeat=length)
    ]
    texts += [*EDGE_CASE_STRINGS, None, "null", "NaN"]
    texts = [
        text for text in texts if line_breaks or not {"\r", "\n"} & set(text or "")
    ]
    numbers = [
        0.1 + 0.2,
        -0.0,
        5e-324,
        1.7976931348623157e308,
        math.inf,
        -math.inf,
        math.nan,
        None,
    ]
    timestamp = datetime(2020, 3, 8, 2, 30, 0, 123456)
    rows = [
        (text, numbers[index % len(numbers)], timestamp, text)
        for index, text in enumerate(texts)
    ]
    df = spark.createDataFrame(
        rows, "head string, x double, at timestamp_ntz, tail string"
    )
    write_csv(df, str(tmp_path / "out"))
    with setting(spark, CSV_LINE_BREAKS_SETTING, line_breaks):
        assert_same_rows(
            read_csv(spark, str(tmp_path / "out"), dict(df.dtypes)), collect_rows(df), 0
        )


@pytest.mark.parametrize("last_note", ["plain", "two\nlines"])
def test_large_csv_is_split_into_partitions_unless_multiline(
    spark, tmp_path, last_note
):
    file = tmp_path / "lines.csv"
    file.write_text(
        "ticket_id,item_name\n"
        + '1,"a ""large"", hot shake"\n' * 50_000
        + f'2,"{last_note}"\n'
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "256k"):
        lines_df = read_csv_table(spark, str(file), schemas.TICKET_LINES)
        assert (lines_df.rdd.getNumPartitions() > 4) == (last_note == "plain")
        counts = dict(lines_df.groupBy("item_name").count().collect())
    assert counts == {'a "large", hot shake': 50_000, last_note: 1}


def test_csv_input_is_parsed_only_once(spark, tmp_path):
    file = tmp_path / "tiers.csv"
    file.write_text("subid,tier\n1,2\n")
    tiers_df = read_input(spark, str(file), schemas.SUBSCRIBER_TIERS)
    file.write_text("changed since")
    assert tiers_df.collect() == [(1, 2)]


def test_missing_key_column_does_not_fall_back_to_row_index(spark, tmp_path):
    file = tmp_path / "tiers.csv"
    file.write_text(",subscriber_id,tier\n0,9001,1\n")
    with pytest.raises(ValueError, match="column subid"):
        read_input(spark, str(file), schemas.SUBSCRIBER_TIERS)


def test_indexed_csv_has_unnamed_index_column_and_overwrites_output(spark, tmp_path):
    path = str(tmp_path / "out")
    write_indexed_csv(spark.range(50), path)
    write_indexed_csv(spark.range(3, numPartitions=1), path)
    [file] = Path(path).glob("*.csv")
    assert file.read_text().splitlines()[0] == ",id"
    assert sorted(read_indexed_csv(spark, path, {"id": "bigint"}).collect()) == [
        (0,),
        (1,),
        (2,),
    ]


def test_write_csv_does_not_overwrite_unrelated_directory(spark, tmp_path):
    (tmp_path / "out").mkdir()
    (tmp_path / "out" / "input.csv").write_text("id\n1\n")
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), str(tmp_path / "out"))
    assert (tmp_path / "out" / "input.csv").exists()


def test_read_input_resolves_columns_by_name_and_alias(spark, tmp_path):
    file = tmp_path / "trial.csv"
    file.write_text(",Variant,note,purchase_TF,date,id\n0,B,x,True,2020-08-01,5\n")
    expected = [
        {"arm": "B", "purchase_tf": True, "exposure_date": "2020-08-01", "id": 5}
    ]
    assert_same_rows(read_input(spark, str(file), schemas.EXPOSURES), expected)


def test_read_input_handles_bom_and_crlf(spark, tmp_path):
    file = tmp_path / "spend.csv"
    file.write_bytes("tier,spend\r\ntier1,\"{'a': 1, 'b': 2}\"\r\n".encode("utf-8-sig"))
    expected = [{"tier": "tier1", "spend": "{'a': 1, 'b': 2}"}]
    assert_same_rows(read_input(spark, str(file), schemas.TIER_SPEND), expected)


def test_read_input_supports_index_as_key_and_coerces_integers(spark, tmp_path):
    file = tmp_path / "customers.csv"
    file.write_text(",churn_TF,hours,female\n0,True,1.5,1.0\n1,False,2,\n2,-1,,0\n")
    with setting(spark, INDEX_AS_KEY_SETTING, "churn_subscribers"):
        customers_df = read_input(spark, str(file), schemas.CHURN_CUSTOMERS)
    assert customers_df.columns == ["subid", "churn_tf", "hours_used", "female"]
    assert customers_df.collect() == [
        (0, 1, 1.5, 1),
        (1, 0, 2.0, None),
        (2, -1, None, 0),
    ]


def test_journeys_accept_any_number_of_touch_columns(spark, tmp_path):
    file = tmp_path / "journeys.csv"
    file.write_text("journey_id,touch12,touchy,touch1\n1,late,no,early\n")
    assert read_input(spark, str(file), schemas.JOURNEYS).columns == [
        "journey_id",
        "touch12",
        "touch1",
    ]


@pytest.mark.parametrize(
    ("line", "message"),
    [
        ("one,1", "MALFORMED_RECORD"),
        ("1,second", "whole number"),
        ("1,2.5", "whole number"),
    ],
)
def test_read_input_fails_on_type_mismatch(spark, tmp_path, line, message):
    file = tmp_path / "tiers.csv"
    file.write_text(f"subid,tier\n{line}\n")
    with pytest.raises((Py4JJavaError, SparkRuntimeException), match=message):
        read_input(spark, str(file), schemas.SUBSCRIBER_TIERS).collect()


def test_keyed_table_upserts_compacts_and_ignores_replays(spark, tmp_path):
    table = KeyedTable(str(tmp_path / "table"), ["k"], max_changes=2)
    expected = {}
    assert table.latest_version(spark) is None
    for version, keys in enumerate([(1, 2), (2, None), (), (None, 3), (1,)], start=8):
        assert table.upsert(
            create_local_df(spark, [(key, version) for key in keys], "k int, v int"),
            version,
        )
        expected.update(dict.fromkeys(keys, version))
        assert_same_rows(
            table.read(spark),
            [{"k": key, "v": value} for key, value in expected.items()],
        )
    assert not table.upsert(create_local_df(spark, [(1, -1)], "k int, v int"), 12)
    assert {path.name for path in tmp_path.glob("table/*snapshot")} == {
        "8-snapshot",
        "11-snapshot",
    }


def test_keyed_table_ignores_uncommitted_write(spark, tmp_path):
    table = KeyedTable(str(tmp_path / "table"), ["k"])
    for version in (0, 1):
        table.upsert(create_local_df(spark, [(1, version)], "k int, v int"), version)
    (tmp_path / "table" / "1-changes" / "_SUCCESS").unlink()
    assert table.read(spark).collect() == [(1, 0)]
    assert table.upsert(create_local_df(spark, [(1, 7)], "k int, v int"), 1)
    assert table.read(spark).collect() == [(1, 7)]


def test_range_partitioned_table_rewrites_only_changed_partitions(spark, tmp_path):
    table = RangePartitionedTable(
        str(tmp_path / "table"), "k", range_width=100, max_changes=10
    )
    expected = {}
    for version in range(40):
        late_keys = [105] if version in (25, 35) else []
        keys = [10 * version, 10 * version + 5, *late_keys]
        assert table.upsert(
            create_local_df(spark, [(key, version) for key in keys], "k long, v int"),
            version,
        )
        expected.update(dict.fromkeys(keys, version))
    assert not table.upsert(create_local_df(spark, [(0, -1)], "k long, v int"), 39)
    assert sorted(table.read(spark).collect()) == sorted(expected.items())
    partition_dirs = {
        f"{path.parent.name}/{path.name}" for path in tmp_path.glob("table/*/range=*")
    }
    assert partition_dirs == {
        "9-ranges/range=0",
        "19-ranges/range=1",
        "29-ranges/range=1",
        "29-ranges/range=2",
    }
    assert len(table.live_paths(spark)) == 3 + 10


def test_build_once_reuses_output_until_input_or_settings_change(spark, tmp_path):
    input_file = tmp_path / "input.csv"
    output_dir = str(tmp_path / "output")
    builds = []

    def run(settings):
        def build():
            builds.append(settings)
            spark.range(1).write.parquet(output_dir, mode="overwrite")

        workspace.build_once(spark, [output_dir], str(input_file), settings, build)

    input_file.write_text("a\n")
    for settings in (1, 1, 2, 1):
        run(settings)
    input_file.write_text("a\nb\n")
    run(1)
    assert builds == [1, 2, 1, 1]


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert workspace.new_run_dir(configured_spark, "job").startswith(
        "hdfs:///shared/job-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_broadcast_if_small_respects_size_threshold(spark):
    df = spark.range(100)
    assert workspace.broadcast_if_small(df, max_bytes=10) is df
    assert (
        "broadcast"
        in workspace.broadcast_if_small(df)._jdf.queryExecution().analyzed().toString()
    )


def test_levels_over_memory_limit_raise_instead_of_truncating(spark):
    assert collect_distinct_levels(spark.range(20_000), "id") == list(range(20_000))
    with setting(spark, MAX_MODEL_BYTES_SETTING, 10**5), pytest.raises(
        MemoryError, match=MAX_MODEL_BYTES_SETTING
    ):
        build_vocabulary(spark.range(3000).selectExpr("id AS a", "id AS b"), ["a", "b"])
