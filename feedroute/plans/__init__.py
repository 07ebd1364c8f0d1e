"""End-to-end jobs over a folder of feed tables, one function per report.

Each function takes ``(spark, folder)``, where ``folder`` holds the Parquet
tables (``landing_files``, ``feed_lines``, ``checkpoint_log``, ``output_listing``,
``delivered_lines``, ``launch_requests``), and returns a lazy DataFrame.
"""
