"""Jobs: each reads the stored tables of a ledger folder and runs one analysis.

Every job takes ``(spark, folder)`` and returns a lazy DataFrame; jobs that
must persist a result write it under the shared work folder
(``spark.checkpoint.dir``) and return what they wrote.
"""
