"""Batch and streaming analytics for the CPU telemetry of virtual machine fleets, on Apache Spark.

Three conventions apply throughout the package:

- Durations are whole seconds. Windows are epoch-aligned and end-exclusive.
- Timestamps are instants and dates are in UTC. No result depends on the session time zone.
- Machine ids are compared bytewise. NaN is not treated as missing: it propagates to means and sorts above every number.
"""

__version__ = "0.1.0"
