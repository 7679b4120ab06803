"""corpfacts: listed-company fundamentals as Spark DataFrame jobs.

Raw crawler output (statement lines, metric pages, listings, market files,
stored HTML) is cleaned into long fact histories, then reduced to latest,
prior and long-run figures and a one-row-per-company screening table.

Layout:
  functions/  column expressions (value, period, label and text parsing)
  operators/  reusable DataFrame operators (newest-wins, pivots, slots, ...)
  sources/    declared-schema readers and versioned writers
  plans/      the jobs, one module per subject
  streaming/  the same histories maintained by Structured Streaming
"""

__version__ = "0.1.0"
