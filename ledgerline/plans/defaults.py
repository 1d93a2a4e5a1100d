"""Default parameters of the scheduled jobs.

Clocks are parameters, never read from the machine, so a rerun over the same
data gives the same result. The defaults describe the reporting period of
the stored transactions: business dates through 2024-03-31, loads into May.
"""

from __future__ import annotations

import datetime as dt

UTC = dt.timezone.utc

AS_OF = dt.date(2024, 3, 31)
PERIOD_START = dt.date(2024, 1, 1)
PERIOD_END = dt.date(2024, 3, 31)
# Cutoff between the loads already in Silver and the incremental batch.
LOAD_CUTOFF = dt.date(2024, 2, 29)
# Reporting clock of the daily feeds (the morning after the last load).
NOW = dt.datetime(2024, 5, 20, 0, 0, tzinfo=UTC)
# Clock of the service-level evaluation run.
SLO_NOW = dt.datetime(2024, 4, 1, 6, 0, tzinfo=UTC)
# Salt of the partner feed's customer hash; deployments pass their own secret.
PARTNER_SALT = "partner-feed-salt"
SAMPLE_SEED = 42
