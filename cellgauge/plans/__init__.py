"""Jobs over a folder of stored tables: each takes (spark, data_dir) and returns a DataFrame.

Job functions read the tables they need with fixed schemas, run operators, and
where the job's purpose is to produce files, write them under a fresh folder in
the shared ``spark.checkpoint.dir``.
"""
