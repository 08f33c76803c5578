"""Building small source tables for tests."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import pandas as pd

from dosewatch.sources.files import Sources
from dosewatch.sources.schemas import FEED_SCHEMAS, SOURCE_SCHEMAS


def ts(text: str | None) -> dt.datetime | None:
    return None if text is None else dt.datetime.fromisoformat(text)


def frame(spark, name: str, rows: list[dict]):
    schema = (SOURCE_SCHEMAS | FEED_SCHEMAS)[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def sources(spark, **tables: list[dict]) -> Sources:
    return Sources(**{name: frame(spark, name, tables.get(name, [])) for name in SOURCE_SCHEMAS})


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() else round(v, 9)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime.combine(v, dt.time())
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def as_rows(pdf: pd.DataFrame) -> list[tuple]:
    out = [tuple(norm(x) for x in r) for r in pdf.itertuples(index=False)]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


_ids = itertools.count(1)


class Case:
    """Rows of one made-up spell."""

    def __init__(self, admitted="2025-06-10 08:00:00", discharged="2025-06-12 10:00:00", age=50,
                 wards=(("Ward A", "Ward B"),)):
        self.spell = f"S{next(_ids):05d}"
        self.patient = "P" + self.spell[1:]
        self.spells = [dict(
            spell_id=self.spell, patient_id=self.patient, admitted_at=ts(admitted),
            discharged_at=ts(discharged), decided_at=None, admitted_on=ts(admitted).date(),
            discharged_on=ts(discharged).date() if discharged else None, age=age,
            admission_method="Emergency", updated_at=ts(admitted),
        )]
        self.patients = [dict(patient_id=self.patient, full_name="TEST, Patient", born_at=ts("1975-01-01 00:00:00"))]
        self.ward_stays = [dict(spell_id=self.spell, admission_ward=a, last_ward=b) for a, b in wards]
        self.form_answers = []
        self.med_orders = []

    def answer(self, form, section, field, value, at):
        self.form_answers.append(dict(
            answer_id=next(_ids), spell_id=self.spell, form=form, section=section, field=field,
            value=value, answered_at=ts(at), updated_at=ts("2025-07-01 00:00:00"),
        ))
        return self

    def order(self, line, drug="Dalteparin", placed="2025-06-10 09:00:00"):
        self.med_orders.append(dict(
            order_id=next(_ids), spell_id=self.spell, drug=drug, display_line=line, ordered_at=ts(placed),
            strength="5,000", unit="unit(s)", order_status="Ordered", updated_at=ts("2025-07-01 00:00:00"),
        ))
        return self

    def dose(self, clock, **kw):
        return self.order(f"5,000 unit(s), subcutaneous, start 10/Jun/25 {clock}", **kw)

    def risk(self, value, section="Risk"):
        return self.answer("VTE Risk Assessment", section, "VTE Risk", value, "2025-06-10 08:30:00")


def build(spark, cases):
    tables = {name: [r for c in cases for r in getattr(c, name)] for name in
              ("spells", "patients", "ward_stays", "form_answers", "med_orders")}
    return sources(spark, **tables)
