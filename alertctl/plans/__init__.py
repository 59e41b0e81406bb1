"""Report definitions, grouped by subject area.

A report is a function that takes a SparkSession and the input directory and returns a DataFrame. Date-dependent
reports also take a ``run``, and reports that persist their result take an ``output_dir``. Shared steps are plain
DataFrame transformations.
"""
