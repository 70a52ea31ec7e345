"""Fixed schemas of the typed graph tables.

The vertex table is one wide, sparse table for every label; the edge table carries
its own ``id`` so parallel edges are possible.  Property order is the column order
of the tables and of the GraphML ingestion output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Vertex properties and their types, in table column order (after ``id``).
VERTEX_PROPERTIES: list[tuple[str, T.DataType]] = [
    ("labelV", T.StringType()),
    ("type", T.StringType()),
    ("code", T.StringType()),
    ("icao", T.StringType()),
    ("desc", T.StringType()),
    ("region", T.StringType()),
    ("runways", T.IntegerType()),
    ("longest", T.IntegerType()),
    ("elev", T.IntegerType()),
    ("country", T.StringType()),
    ("city", T.StringType()),
    ("lat", T.DoubleType()),
    ("lon", T.DoubleType()),
    ("author", T.StringType()),
    ("date", T.StringType()),
]

# Edge properties and their types, in table column order (after ``id, src, dst``).
EDGE_PROPERTIES: list[tuple[str, T.DataType]] = [
    ("labelE", T.StringType()),
    ("dist", T.IntegerType()),
]

VERTEX_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType(), False)]
    + [
        T.StructField(name, dtype, name not in ("labelV", "type"))
        for name, dtype in VERTEX_PROPERTIES
    ]
)

EDGE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("src", T.LongType(), False),
        T.StructField("dst", T.LongType(), False),
    ]
    + [T.StructField(name, dtype, name != "labelE") for name, dtype in EDGE_PROPERTIES]
)

def conform(df: DataFrame, schema: T.StructType, check_required: bool = True) -> DataFrame:
    """Select ``schema``'s columns in order, cast to its types, and fill absent
    columns with typed nulls.  With ``check_required`` a null in a non-nullable
    column fails the job instead of flowing into queries."""
    present = set(df.columns)
    cols: list[Column] = []
    for field in schema.fields:
        if field.name in present:
            c = F.col(field.name).cast(field.dataType)
        else:
            c = F.lit(None).cast(field.dataType)
        if check_required and not field.nullable:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"required column {field.name} is null"))).otherwise(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)
