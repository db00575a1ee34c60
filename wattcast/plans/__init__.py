"""Jobs over a folder of raw tables: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds one ``{table}.parquet`` per input table. These are the entry points a
scheduler calls; the operators they compose live in ``wattcast.operators``.
"""
