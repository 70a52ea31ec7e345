"""Text reports of the report job (``aerograph.app``).

Report lines are DataFrames.  Each line carries its sort keys, and the file is
written by Spark: one ordered partition when a single file is wanted (the
default, one file per report), or range-partitioned ordered parts for
very large reports.  Rows never pass through the driver.  A single file is
first written to a staging folder made for this call, then moved onto the
target name, replacing any earlier report of that name.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerograph.functions.text import header, itinerary, tab_line
from aerograph.plans.containment import GROUP_KEYS

ELEVATION_TITLE = "Countries elevations"
ELEVATION_LIST_HEADER = header("Continent", "Country", "CountryDescription", "Elevations")
ELEVATION_AVG_HEADER = header("Continent", "Country", "CountryDescription", "ElevationsAvg")
ROUTE_HEADER = header("AirportCode", "Latitude", "Longitude", "Travel")
ONE_STEP = "One step"
DIRECT = "Direct"


def report_stamp(now: _dt.datetime | None = None) -> str:
    """The ``yyyy.MM.dd.HH.mm.ss`` prefix of report file names."""
    return (now or _dt.datetime.now()).strftime("%Y.%m.%d.%H.%M.%S")


# -- line construction ----------------------------------------------------------


def _numbered_report(spark: SparkSession, head: list[str], rows: DataFrame, line) -> DataFrame:
    """Header lines then one line per ``rows`` row in group-key order, numbered
    from 1.  ``rows`` has one row per group; only the keys pass through the numbering
    window, and the lines join them."""
    heads = spark.createDataFrame(
        [(i + 1, text) for i, text in enumerate(head)], "line_no int, line string"
    )
    w = Window.orderBy(*[F.col(k).asc_nulls_first() for k in GROUP_KEYS])
    numbers = rows.select(
        *[F.col(k).alias(f"{k}_key") for k in GROUP_KEYS],
        (F.row_number().over(w) + F.lit(len(head))).cast("int").alias("line_no"),
    )
    same = [F.col(k).eqNullSafe(F.col(f"{k}_key")) for k in GROUP_KEYS]
    return heads.unionByName(rows.join(numbers, same).select("line_no", line.alias("line")))


def elevation_list_lines(spark: SparkSession, lists: DataFrame) -> DataFrame:
    """``(line_no, line)`` of the elevation list report."""
    return _numbered_report(
        spark,
        [ELEVATION_TITLE, "", ELEVATION_LIST_HEADER],
        lists,
        tab_line(*GROUP_KEYS, "elevations"),
    )


def elevation_average_lines(spark: SparkSession, averages: DataFrame) -> DataFrame:
    """``(line_no, line)`` of the elevation average report."""
    return _numbered_report(
        spark,
        [ELEVATION_TITLE, "", ELEVATION_AVG_HEADER],
        averages,
        tab_line(*GROUP_KEYS, "elevationsAvg"),
    )


def route_report_lines(one_stop: DataFrame, direct: DataFrame) -> DataFrame:
    """``(section, line)``: one data line per one-stop row (section 'One step')
    and per direct row (section 'Direct')."""
    a = one_stop.select(
        F.lit(ONE_STEP).alias("section"),
        tab_line(
            "airportCode",
            "latitude",
            "longitude",
            itinerary("airportCode", "stepAirportCode", "destAirportCode"),
        ).alias("line"),
    )
    b = direct.select(
        F.lit(DIRECT).alias("section"),
        tab_line(
            "airportCode", "latitude", "longitude", itinerary("airportCode", "destAirportCode")
        ).alias("line"),
    )
    return a.unionByName(b)


def route_report_file_lines(spark: SparkSession, data_lines: DataFrame) -> DataFrame:
    """All lines of the route report file with sort keys ``(sec, kind, seq)``:
    'One step', blank, header, its lines, blank, 'Direct', blank, header, its
    lines."""
    frame = [
        (0, 0, 0, ONE_STEP),
        (0, 0, 1, ""),
        (0, 0, 2, ROUTE_HEADER),
        (1, 0, 0, ""),
        (1, 0, 1, DIRECT),
        (1, 0, 2, ""),
        (1, 0, 3, ROUTE_HEADER),
    ]
    fixed = spark.createDataFrame(frame, "sec int, kind int, seq int, line string")
    body = data_lines.select(
        F.when(F.col("section") == ONE_STEP, 0).otherwise(1).alias("sec"),
        F.lit(1).alias("kind"),
        F.lit(0).alias("seq"),
        "line",
    )
    return fixed.unionByName(body)


# -- writing ----------------------------------------------------------------------


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, conf, p, p.getFileSystem(conf)


def write_text_file(
    spark: SparkSession,
    lines: DataFrame,
    order_by: list[str],
    out_dir: str,
    file_name: str,
    single_file: bool = True,
) -> str:
    """Write ``lines.line`` in ``order_by`` order as UTF-8 text, every line ending
    in a newline.  With ``single_file`` the result is exactly one file
    ``out_dir/file_name`` (replacing an existing one); otherwise a folder of that
    name holding range-ordered part files.  Returns the written path."""
    target = f"{out_dir.rstrip('/')}/{file_name}"
    if not single_file:
        lines.orderBy(*order_by).select("line").write.mode("error").text(target)
        return target
    staging = f"{out_dir.rstrip('/')}/.{file_name}.staging-{uuid.uuid4().hex}"
    (
        lines.repartition(1)
        .sortWithinPartitions(*order_by)
        .select("line")
        .write.option("encoding", "UTF-8")
        .text(staging)
    )
    jvm, conf, staging_path, fs = _hadoop_path(spark, staging)
    parts = [
        s.getPath()
        for s in fs.listStatus(staging_path)
        if s.getPath().getName().startswith("part-")
    ]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    dest = jvm.org.apache.hadoop.fs.Path(target)
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(dest.toUri(), conf)
    opts = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    fc.rename(parts[0], dest, opts)
    fs.delete(staging_path, True)  # the staging folder made above
    return target


def write_route_report(
    spark: SparkSession, data_lines: DataFrame, out_dir: str, stamp: str, single_file: bool = True
) -> str:
    """Write ``<stamp>-b1.txt`` from route report data lines."""
    return write_text_file(
        spark,
        route_report_file_lines(spark, data_lines),
        ["sec", "kind", "seq"],
        out_dir,
        f"{stamp}-b1.txt",
        single_file,
    )


def write_numbered_report(
    spark: SparkSession, numbered: DataFrame, out_dir: str, file_name: str
) -> str:
    """Write a ``(line_no, line)`` report as one file in line order."""
    return write_text_file(spark, numbered, ["line_no"], out_dir, file_name)
