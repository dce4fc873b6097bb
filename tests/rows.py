"""Hand-built raw lines for tests; every value is invented."""

from __future__ import annotations

from decimal import Decimal

from tenurelens import schemas


def raw_frame(spark, table: str, rows: list[dict]):
    schema = schemas.RAW_SCHEMAS[table]
    data = []
    for r in rows:
        unknown = set(r) - set(schema.names)
        assert not unknown, unknown
        data.append(tuple(Decimal(str(r[n])) if n in ("training_cost", "desired_salary") and r.get(n) is not None else r.get(n) for n in schema.names))
    return spark.createDataFrame(data, schema)
