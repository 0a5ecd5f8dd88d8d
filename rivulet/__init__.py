"""rivulet: event-stream and table jobs expressed as Spark DataFrame plans.

Every job is a chain of ``DataFrame -> DataFrame`` functions that Catalyst can
optimise end to end.  Batch and streaming inputs share the same column
functions; the streaming entry points live in :mod:`rivulet.streaming`.
"""

__version__ = "0.1.0"
