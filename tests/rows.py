"""Helpers to build small typed tables for tests (all rows here are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from secondlife import schemas

D0 = dt.date(2025, 1, 1)


def day(n: int) -> dt.date:
    return D0 + dt.timedelta(days=n)


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def table(spark, name: str, rows: list[dict]):
    schema = schemas.TABLES[name]
    defaults = {"transaction_type": "Sale"}
    data = []
    for r in rows:
        rec = []
        for f in schema.fields:
            v = r.get(f.name, defaults.get(f.name))
            if f.dataType == schemas.MONEY and v is not None:
                v = money(v)
            rec.append(v)
        data.append(tuple(rec))
    return spark.createDataFrame(data, schema)


def phone(pid, name, tier=15.0, msrp=1000, release=None, successor=None, ff="ff", connector="usb-c", storage=128):
    return {"product_id": pid, "model_name": name, "product_type": "Used Phone", "original_msrp": msrp,
            "model_tier": tier, "storage_gb": storage, "release_date": release or day(0),
            "successor_release_date": successor, "form_factor": ff, "connector": connector}


def accessory(pid, name, rule=None, msrp=20):
    return {"product_id": pid, "model_name": name, "product_type": "Accessory", "original_msrp": msrp,
            "compatibility": rule}
