"""Report writing and schema conformance."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from aerograph import jobs
from aerograph.schema import EDGE_SCHEMA, conform
from aerograph.session import materialize
from aerograph.sources.reports import ROUTE_HEADER, write_text_file


def test_ordered_parts(spark, tmp_path):
    lines = spark.range(0, 5000, numPartitions=7).select(
        F.col("id").alias("k"), F.format_string("line %05d", "id").alias("line")
    ).orderBy(F.rand(3))
    out = write_text_file(spark, lines, ["k"], str(tmp_path), "parts", single_file=False)
    parts = sorted(glob.glob(os.path.join(out, "part-*")))
    assert len(parts) > 1
    text = "".join(open(p, encoding="utf-8").read() for p in parts)
    assert text == "".join(f"line {i:05d}\n" for i in range(5000))


def test_single_file_replaces_an_earlier_one(spark, tmp_path):
    a = spark.createDataFrame([(1, "first")], "k int, line string")
    b = spark.createDataFrame([(2, "b2"), (1, "b1")], "k int, line string")
    write_text_file(spark, a, ["k"], str(tmp_path), "r.txt")
    path = write_text_file(spark, b, ["k"], str(tmp_path), "r.txt")
    assert open(path, encoding="utf-8").read() == "b1\nb2\n"


def test_conform_orders_casts_and_checks(spark):
    df = spark.createDataFrame([("route", "7", 1, 2)], "labelE string, id string, src int, dst int")
    out = conform(df, EDGE_SCHEMA)
    assert out.schema.simpleString() == "struct<id:bigint,src:bigint,dst:bigint,labelE:string,dist:int>"
    assert out.first()["id"] == 7
    bad = spark.createDataFrame([(None, 1, 2)], "labelE string, src long, dst long").withColumn("id", F.lit(3))
    with pytest.raises(Exception, match="required column labelE is null"):
        conform(bad, EDGE_SCHEMA).collect()


@pytest.mark.parametrize("report, name", [("elevation_list_report", "b2"), ("elevation_average_report", "b22")])
def test_numbered_reports_are_written(spark, odd_dir, tmp_path, report, name):
    (tmp_path / f"now-{name}.txt").write_text("an earlier report")
    lines = getattr(jobs, report)(spark, odd_dir, str(tmp_path), "now").orderBy("line_no").collect()
    assert [r["line_no"] for r in lines] == list(range(1, len(lines) + 1))
    assert (tmp_path / f"now-{name}.txt").read_text(encoding="utf-8") == "".join(r["line"] + "\n" for r in lines)


def test_route_reports_are_written(spark, odd_dir, tmp_path):
    for report in (jobs.route_report, jobs.route_report_all_direct):
        lines = report(spark, odd_dir, str(tmp_path), "now").collect()
        written = (tmp_path / "now-b1.txt").read_text(encoding="utf-8").split("\n")
        frame = ["One step", "", ROUTE_HEADER, "", "Direct", "", ROUTE_HEADER, ""]
        assert sorted(written) == sorted([r["line"] for r in lines] + frame)


def test_small_results_are_kept_in_few_files(spark):
    groups = spark.range(100).select((F.col("id") % 10).alias("k")).groupBy("k").count()
    kept = materialize(groups)
    assert kept.count() == 10 and kept.rdd.getNumPartitions() == 1
