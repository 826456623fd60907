"""Arguments the jobs use when called with only a session and a catalog folder.

They name the example catalog's best-covered iteration and project, so that
every job can be run end to end without further arguments.
"""

import datetime as dt

EXAMPLE_ITERATION = 4
EXAMPLE_PROJECT = "Ridge Basin Survey"

# A moment after everything in the example catalog.
EXAMPLE_NOW = dt.datetime(2026, 4, 1)
