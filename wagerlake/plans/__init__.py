"""Jobs over a folder of input tables: one ``(spark, folder) -> DataFrame`` function each."""
