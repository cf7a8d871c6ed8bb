"""Jobs and named queries built from the operators.

Every query here is a function of ``(spark, base)``, ``base`` being the
folder that holds the input tables as ``{name}.parquet``.
"""
