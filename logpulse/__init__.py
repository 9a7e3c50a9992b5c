"""logpulse: web-server log monitoring written as Spark DataFrame jobs.

The library turns raw request tables and log-topic records into traffic
windows, spike and 404-flood flags, running metrics, reports and audits.
Every job is a DataFrame -> DataFrame function; only the ``streaming`` and
``sinks`` modules start queries or write data.
"""

__version__ = "0.1.0"
