"""Jobs and lake-table queries composed from the operators.

* :mod:`lakeshape.plans.engagement` - email engagement summaries and reports;
* :mod:`lakeshape.plans.summary_store` - the stored summary, its merges
  (daily, multi-day, new files) and the rebuild and daily job entry points;
* :mod:`lakeshape.plans.orders` - order normalization and current orders;
* :mod:`lakeshape.plans.accounts` - account export to key-value loads;
* :mod:`lakeshape.plans.storage` - round trips through the file and
  key-value sinks, and the new-files reader.

Functions named ``*_query`` take ``(spark, lake_dir)``: they read the lake's
tables (one Parquet dataset per table under ``lake_dir``) and return the
result as a DataFrame.  Functions named ``run_*`` are job entry points that
read raw files and write tables; :mod:`lakeshape.cli` exposes them to
``spark-submit``.
"""
