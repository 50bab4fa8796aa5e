"""Named queries: each takes a session and a landing folder, and returns a DataFrame.

A query that stands for a load or a stream really runs it, into a new warehouse inside the shared
folder, and returns what it reads back. That makes it a dry run of the job on real input. For lasting
tables call `adloom.jobs` or `adloom.streaming` with a warehouse of your own.
"""

from datetime import date

# The run day of a query that is given none. Jobs have no default and always take one.
DEFAULT_RUN_DAY = date(2024, 4, 10)
