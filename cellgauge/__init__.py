"""cellgauge: call-log and mobile-signal analytics as Spark DataFrame jobs.

The package turns raw call-log and radio-signal exports into clean,
de-duplicated records filed under named profiles (a device or a SIM), and
answers every analysis for all profiles in one distributed pass:

* ``sources``    - table readers with fixed schemas and the export-file scanner
* ``functions``  - column expressions (cleaning, bands, keys, fingerprints)
* ``operators``  - DataFrame -> DataFrame analyses (signal, alerts, coverage, ...)
* ``plans``      - jobs that read a folder of tables, run operators and write results
* ``streaming``  - Structured Streaming versions of the incremental jobs
"""

__all__ = ["config", "session"]
