"""Column expressions shared by the operators: date parsing, rule tables
and exact rounding. Each function returns a :class:`pyspark.sql.Column`
built from Spark built-ins, so it runs inside whole-stage code generation."""
