"""The named analytics jobs.

Each job is a function ``(spark, folder) -> DataFrame`` over the tables in
``folder``; where a result can be stated in SQL, the module keeps that SQL
beside the job as an independent check of what it returns.
"""
