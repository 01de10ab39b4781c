"""Spark types of the native geometry columns."""

from pyspark.sql.types import ArrayType, BinaryType, BooleanType, DoubleType, StructField, StructType

POINT = StructType([StructField("x", DoubleType()), StructField("y", DoubleType())])
RING = ArrayType(POINT)
PART = ArrayType(RING)
GEOMETRY = ArrayType(PART)
REPAIRED = StructType([StructField("geom", GEOMETRY), StructField("valid", BooleanType())])
BINARY = BinaryType()
BOOLEAN = BooleanType()
