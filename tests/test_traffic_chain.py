"""Check how many times the hourly traffic pipeline shuffles its readings."""

from pyspark.sql import DataFrameWriter

from cityflow.jobs import traffic
from cityflow.sources.tables import read_table
from cityflow.traffic.cleaning import clean_readings
from tests.support import assert_same_rows


def test_cleaning_and_partitioned_write_share_one_shuffle(
    spark, small_dir, warehouse, monkeypatch, capsys
):
    store = warehouse.table(traffic.STORE)
    clean_table = warehouse.table(traffic.CLEAN_TABLE)
    original_save = DataFrameWriter.save
    store.replace(read_table(spark, small_dir, "traffic_readings"))
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer, path: writer._df.explain() or original_save(writer, path),
    )
    traffic.refresh_clean_layer(store, clean_table)
    assert capsys.readouterr().out.count("Exchange") == 1

    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert (
        len(clean_table.read().inputFiles())
        < len(clean_table.partitions_of(clean_table.read())) + shuffle_partitions
    )
    assert_same_rows(clean_table.read(), clean_readings(store.read()))
