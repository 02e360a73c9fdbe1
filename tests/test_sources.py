from pathlib import Path

import pytest

from riskloom.sources.catalog import bucketed, query_tables, write_and_register_table
from riskloom.sources.folders import (
    checkpoint_dataframe,
    new_checkpoint_path,
    get_checkpoint_dir,
)
from riskloom.sources.store import Store
from riskloom.sources.tables import read_table, compute_table_fingerprint
from tests.helpers import get_physical_plan


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


def test_csv_round_trip_is_lossless(store, table):
    texts = [
        None,
        "",
        " ",
        "nan",
        "null",
        'a,"b"',
        "back\\",
        '\\"',
        "two\nlines",
        "cr\r\nlf",
        " pad ",
        "#x",
        "é",
    ]
    texts += [
        "cr\ronly",
        "end\r",
        "\n",
        '"',
        '""',
        "\t",
        "nul\x00",
        "\ufeffmark",
        "x" * 20_000,
    ]
    numbers = [0.1, -0.0, 5e-324, 1.7976931348623157e308, float("inf"), None]
    df = table(
        "text string, x double, id int",
        *((text, numbers[i % 6], i) for i, text in enumerate(texts)),
    )
    reloaded_df = store.write_csv("t", df)
    assert reloaded_df.dtypes == df.dtypes
    assert repr(reloaded_df.orderBy("id").collect()) == repr(df.collect())


def test_resume_reuses_table_only_when_source_is_unchanged(store, spark):
    store.resume("t", lambda: spark.range(3), ["files", 20], as_csv=True)
    assert (
        store.resume(
            "t", lambda: pytest.fail("built twice"), ["files", 20], as_csv=True
        ).count()
        == 3
    )
    assert store.resume("t", lambda: spark.range(4), ["files", 30]).count() == 4


def test_table_fingerprint_changes_when_files_change(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "t.parquet"))
    original_fingerprint = compute_table_fingerprint(spark, tmp_path, "t")
    assert compute_table_fingerprint(spark, tmp_path, "t") == original_fingerprint
    spark.range(3).write.mode("append").parquet(str(tmp_path / "t.parquet"))
    assert compute_table_fingerprint(spark, tmp_path, "t") != original_fingerprint


def test_incomplete_version_is_ignored_but_not_deleted(store, spark):
    incomplete_dir = Path(store.folder, "t", "v000001")
    spark.range(99).write.parquet(str(incomplete_dir))
    # Simulate a completion marker truncated by an interrupted write.
    (incomplete_dir / "_COMPLETE.json").write_text('{"format": "par')
    assert store.latest("t") is None
    assert store.resume("t", lambda: spark.range(3), []).count() == 3
    assert incomplete_dir.exists()


def test_read_returns_latest_version(store, spark):
    store.write("t", spark.range(3))
    store.write("t", spark.range(5), reason="more")
    assert store.read("t").count() == 5
    assert store.notes("t") == {"reason": "more", "version": "v000002"}
    with pytest.raises(FileNotFoundError):
        store.read("other")


def test_registered_tables_support_parameterized_sql(store, spark):
    write_and_register_table(store, "numbers", spark.range(10))
    result_df = query_tables(
        spark, "SELECT sum(id) AS Total FROM numbers WHERE id < :limit", {"limit": 4}
    )
    assert result_df.first().asDict() == {"total": 6}


def test_read_csv_applies_declared_or_inferred_types_and_lowercases_columns(
    spark, tmp_path
):
    lines = ["SK_DPD,AMT,N,STATE", '2.0,inf,NA,"a, ""b""\\"', "NULL,1.5,7,"]
    (tmp_path / "POS_CASH_balance.csv").write_text("\n".join(lines))
    df = read_table(spark, tmp_path, "pos_cash_balance")
    assert df.dtypes == [
        ("sk_dpd", "int"),
        ("amt", "double"),
        ("n", "bigint"),
        ("state", "string"),
    ]
    assert df.collect() == [(2, float("inf"), None, 'a, "b"\\'), (None, 1.5, 7, None)]
    with pytest.raises(FileNotFoundError):
        read_table(spark, tmp_path, "bureau")


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_csv_preserves_newlines_in_quoted_fields(spark, tmp_path, line_end):
    (tmp_path / "bureau_balance.csv").write_text(
        line_end.join(["SK_ID_BUREAU,LOAN_STATE", '1,"a\nb "', '2,"N/A"', ""])
    )
    assert read_table(spark, tmp_path, "bureau_balance").collect() == [
        (1, "a\nb "),
        (2, None),
    ]


def test_invalid_cast_to_declared_type_raises(spark, tmp_path):
    (tmp_path / "bureau_balance.csv").write_text("SK_ID_BUREAU,MONTHS_BALANCE\n1,2.5\n")
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        read_table(spark, tmp_path, "bureau_balance").collect()


def test_join_does_not_shuffle_bucketed_table(spark):
    with bucketed(spark.range(100), "id") as bucketed_df:
        joined_df = (
            spark.range(50)
            .selectExpr("id * 3 AS id")
            .join(bucketed_df.hint("merge"), "id")
        )
        assert (
            get_physical_plan(joined_df).count("Exchange") == 1
            and joined_df.count() == 34
        )


def test_checkpoints_use_shared_checkpoint_dir(spark):
    checkpoint_dir = get_checkpoint_dir(spark)
    assert checkpoint_dir == spark.conf.get(
        "spark.checkpoint.dir", checkpoint_dir
    ).rstrip("/")
    assert new_checkpoint_path(spark, "a").startswith(
        checkpoint_dir
    ) and new_checkpoint_path(spark, "a") != new_checkpoint_path(spark, "a")
    assert checkpoint_dataframe(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
