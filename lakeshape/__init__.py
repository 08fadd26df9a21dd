"""lakeshape: Spark jobs that turn raw data-lake files into analysis-ready tables.

Three families of jobs are built from small DataFrame operators:

* email engagement summaries (first and last time of each tracked event type
  per campaign and recipient), rebuilt in full, merged day by day, folded from
  new files only, or kept current by a stream;
* order normalization: nested order documents split into flat tables;
* account export loads: CSV records loaded into a key-value table at a capped
  write rate.
"""

__version__ = "0.1.0"
