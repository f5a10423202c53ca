"""Ready-to-run jobs and reports that read from a landing directory.

Every plan is a function ``(spark, data_dir) -> DataFrame``. Plans that write output also take an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
