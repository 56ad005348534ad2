"""Invoice-line exports to normalised and star-schema sales tables, on Spark.

``salesmart.jobs`` holds the stage jobs of a daily refresh, ``salesmart.runs``
one runnable function per job over a folder of input tables.
"""
