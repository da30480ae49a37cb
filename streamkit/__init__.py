"""streamkit: streaming ETL and windowed analytics as Spark DataFrame operators.

The library reads topic envelopes, line feeds and store snapshots, parses
JSON records with explicit typing rules, counts in sliding event-time or
arrival-time windows with an exact zero-delay watermark, and maintains
replace, upsert, append, key-value and versioned wide-column tables.

Sub-packages:

* ``sources``   - topic envelopes, start positions, line feeds, JDBC reads.
* ``functions`` - column expressions: JSON fields, tokens, time helpers.
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - whole queries taking ``(spark, base_dir)``.
* ``streaming`` - Structured Streaming jobs with checkpoints and sinks.
"""

__version__ = "0.1.0"
