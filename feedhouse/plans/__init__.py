"""End-to-end jobs and reports.  Each public job takes ``(spark, root, ...)``
where ``root`` is the folder holding the landing-zone tables, and returns a
DataFrame; jobs that load data also write to a warehouse folder."""
