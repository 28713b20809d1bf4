"""Jobs over a folder of raw tables.

Every job takes ``(spark, root)``: the session and the folder holding
``{name}.parquet`` for each raw table.  Jobs that publish write under the
session's output root (``supplywise.output.dir`` or the warehouse folder).
"""
