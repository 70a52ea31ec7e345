"""Tables in several files, interrupted commits, unfinished loops and wrong report names."""

import datetime
import shutil

import pytest
from pyspark.sql import functions as F

from aerograph import app, jobs
from aerograph.operators.iterative import connected_components, shortest_paths_to
from aerograph.streaming.late_files import MANIFEST, LateFileReport
from tests.helpers import assert_same_bag


@pytest.mark.parametrize("name", ["late_file_report", "streaming_direct_routes", "streaming_one_stop_routes"])
def test_streams_read_tables_of_many_files(spark, odd_dir, tmp_path, name):
    for table in ("graph_edges", "graphml_files"):
        spark.read.parquet(f"{odd_dir}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    shutil.copy(f"{odd_dir}/graph_vertices.parquet", f"{tmp_path}/graph_vertices.parquet")
    query = getattr(jobs, name)
    assert_same_bag(query(spark, str(tmp_path)).collect(), query(spark, odd_dir).collect())


def test_unfinished_loops_raise(spark):
    chain = spark.range(30).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"), F.lit(1).alias("w"))
    with pytest.raises(RuntimeError):
        shortest_paths_to(spark.createDataFrame([(30,)], "id long"), chain, max_rounds=3)
    with pytest.raises(RuntimeError):
        connected_components(spark.range(31), chain, max_rounds=1)


def test_equal_delivery_times_in_two_batches(spark, tmp_path):
    day = lambda d: datetime.datetime(2026, 4, d)
    record = lambda name, exported, delivered: {"file_name": name, "exported_at": day(exported), "delivered_at": day(delivered)}
    batches = [[record("a", 5, 10), record("b", 1, 9)], [record("c", 4, 10), record("d", 3, 11)]]
    report = LateFileReport(spark, str(tmp_path))
    for i, rows in enumerate(batches):
        report.apply(spark.createDataFrame(rows, MANIFEST), i)
    # c was delivered together with a, d after it
    assert {r.file_name for r in report.report().where("out_of_order").collect()} == {"d"}


@pytest.mark.parametrize("names", [("b1", "b1-all"), ("b3",)])
def test_wrong_reports_are_rejected(spark, tmp_path, names):
    with pytest.raises(ValueError):
        app.run(spark, str(tmp_path), names)
