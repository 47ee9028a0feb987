"""Reference SQL defining each job's expected result, where available."""

from __future__ import annotations
from martsmith.plans.identity import identity_sql
from martsmith.plans.intake import records_sql
from martsmith.plans.maintenance import maintenance_sql
from martsmith.plans.mart import dimensions_sql, orders_sql, refresh_sql
from martsmith.plans.quality import checks_sql
from martsmith.plans.reports import reports_sql
from martsmith.streaming import streams_sql

_MODULES = (
    records_sql,
    dimensions_sql,
    orders_sql,
    refresh_sql,
    identity_sql,
    checks_sql,
    maintenance_sql,
    reports_sql,
    streams_sql,
)
