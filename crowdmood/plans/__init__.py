"""Jobs: functions of ``(spark, data_dir)`` that read the landed tables in
``data_dir`` (``<name>.parquet`` each), run the operators and return a
DataFrame.  Jobs that land or maintain tables write them under the shared
checkpoint folder (see :mod:`crowdmood.session`)."""
