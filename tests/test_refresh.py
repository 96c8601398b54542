"""Dashboards never see a refresh that failed half-way, and a refresh leaves the driver little to hold."""

from __future__ import annotations

from datetime import date

import pytest

from cashlane.plans import refresh
from cashlane.sources.tables import  read_tables


def test_a_broken_report_leaves_the_last_refresh_in_place(spark, sf_tiny, tmp_path, monkeypatch):
    t, out = read_tables(spark, sf_tiny), str(tmp_path)
    kept = ("average_payment", "office_listing")
    monkeypatch.setattr(refresh, "REPORTS", {name: refresh.REPORTS[name] for name in kept})
    counts = {r.report_name: r.row_count for r in refresh.refresh_kpi_reports(t, out).collect()}
    assert counts.keys() == {*kept, "payment_reconciliation"}
    before = refresh.latest_report(spark, out, "average_payment").inputFiles()

    monkeypatch.setitem(refresh.REPORTS, "office_listing", lambda t: t.offices.select("no_such_column"))
    with pytest.raises(Exception, match="no_such_column"):
        refresh.refresh_kpi_reports(t, out)
    assert refresh.latest_report(spark, out, "average_payment").inputFiles() == before
    assert refresh.latest_report(spark, out, "office_listing").count() == counts["office_listing"]

    monkeypatch.undo()
    refresh.refresh_kpi_reports(t.with_table("payments", t.payments.limit(5)), out)
    assert refresh.latest_report(spark, out, "average_payment").inputFiles() != before
