"""tenurelens: workforce turnover analytics on Apache Spark.

The package turns four raw HR exports (employees, engagement surveys,
training attendances and job applications) into staged and intermediate
datasets, four marts, data-quality reports, a logistic turnover model with
its evaluation tables, and streaming versions of the per-employee summaries.

Every transformation is a plain ``DataFrame -> DataFrame`` function built from
Spark SQL built-ins, so Catalyst plans it and the same code runs on a laptop
or a cluster. Jobs that read and write storage live in :mod:`tenurelens.plans`
and :mod:`tenurelens.streaming`.
"""

import datetime as _dt

DEFAULT_AS_OF = _dt.date(2024, 1, 1)
"""Reference date for ages, tenures and training recency."""

__all__ = ["DEFAULT_AS_OF"]
