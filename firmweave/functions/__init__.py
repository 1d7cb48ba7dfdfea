"""Column expressions that use only Spark built-ins, so evaluation stays in the JVM."""

from pyspark.sql import Column

ColumnOrName = Column | str
