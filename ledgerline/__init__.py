"""Loading, validating and publishing transaction tables with Spark.

``functions`` holds column expressions (validity rules, enrichment, lenient
parsing), ``operators`` DataFrame-to-DataFrame transformations, ``sources``
table reading and writing, ``plans`` the jobs that tie them together, and
``streaming`` the Structured Streaming versions of the publishing jobs.
"""

__version__ = "0.1.0"
