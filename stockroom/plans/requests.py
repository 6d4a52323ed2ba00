"""The reporting entry point: one of six reports by number, with an optional period."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from stockroom.operators import reports
from stockroom.sinks.export import export_name, period_tag, write_locale_csv

# Report numbers as offered to users, with the export name of each.
REPORTS = {
    1: ("stock", "etat_stocks"),
    2: ("stock at a date", "stock_date"),
    3: ("ordered quantity by region", "cmds_region"),
    4: ("ordered quantity by region over a period", "cmds_region_periode"),
    5: ("revenue by region", "ca_region"),
    6: ("revenue by region over a period", "ca_region_periode"),
}


def report_request(tables: dict[str, DataFrame], number: int, start=None, end=None) -> DataFrame:
    """Return report ``number``; reports 2, 4 and 6 need a period (report 2 uses its end or start)."""
    if number == 1:
        return reports.stock(tables)
    if number in (2, 4, 6):
        start, end = reports.parse_period(start, end)
    if number == 2:
        return reports.stock(tables, end or start)
    if number == 3:
        return reports.orders_by_region(tables)
    if number == 4:
        return reports.orders_by_region(tables, start, end)
    if number == 5:
        return reports.revenue_by_region(tables)
    if number == 6:
        return reports.revenue_by_region_period(tables, start, end)
    raise ValueError(f"no report number {number}; choose one of {sorted(REPORTS)}")


def export_report(tables: dict[str, DataFrame], number: int, folder: str, start=None, end=None,
                  when: dt.datetime | None = None) -> str | None:
    """Write a requested report as a French-locale CSV; None when the report is empty."""
    df = report_request(tables, number, start, end)
    when = when or dt.datetime.now()
    tag = period_tag(*reports.parse_period(start, end)) if number in (2, 4, 6) else None
    return write_locale_csv(df, folder, export_name(REPORTS[number][1], tag, when))
