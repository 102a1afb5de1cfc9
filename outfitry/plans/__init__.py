"""Jobs: functions of (spark, data_dir) that read the tables and run operators.

`data_dir` is the folder holding one Parquet table per name. Each job returns
a DataFrame; jobs that must publish a table write it under the shared folder
named by `spark.checkpoint.dir`.
"""
