"""Jobs: each reads the raw tables from a folder and returns (or stores) one result.

Every job takes ``(spark, tables_dir)``; stored outputs go to the session's
shared folder (``spark.checkpoint.dir``) through ``TableStore``.
"""

import datetime as _dt

#: As-of date of the recency weights and of the one-year window.
AS_OF = _dt.date(2026, 1, 1)
