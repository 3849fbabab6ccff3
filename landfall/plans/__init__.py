"""Named jobs, one module per kind of data.

Each job reads its inputs (a drop folder being streamed, a globbed static table
or a Parquet table), runs on Spark, writes to a sink under a run folder and
returns what it wrote as a DataFrame.
"""
