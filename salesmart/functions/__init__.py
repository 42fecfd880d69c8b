"""Column expressions, all evaluated inside the JVM.

Functions whose names end in ``_sql`` return Spark SQL strings. They are used for projections with
hundreds of expressions, which Spark parses far faster than PySpark can build them.
"""
