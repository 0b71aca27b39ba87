"""Jobs: each function reads a deployment folder's tables and returns one result.

A job takes ``(spark, tables_dir, **parameters)`` and returns a lazy
DataFrame; nothing is collected on the driver.  Jobs that write (merges,
table loads, exports) put their files under the session's shared
``spark.checkpoint.dir`` unless given an explicit target.
"""
