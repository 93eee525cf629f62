"""Entry points for all reports and jobs, each taking a Spark session and a data directory (see ``Dataset``).

Each query processes its input tables in full with default parameters. A streaming job runs in a new
directory under ``spark.checkpoint.dir`` until it has drained its topics, and its stored output is
returned. The ``sql`` directory independently defines the exact expected results for the tests.
"""
