"""The command line drives stage, refresh, report and export end to end."""

import os

from orderlens.__main__ import main


def test_stage_refresh_report_export(spark, small_dir, scratch, capsys):
    wh = f"{scratch}/wh"
    now = "2026-01-02 00:00:00"
    assert main(["stage", "--tables", small_dir, "--warehouse", wh, "--now", now]) == 0
    assert main(["refresh", "--tables", small_dir, "--warehouse", wh]) == 0
    assert main(["report", "top_dates", "--warehouse", wh]) == 0
    assert main(["report", "open_orders", "--warehouse", wh, "--export", f"{scratch}/out",
                 "--now", now]) == 0
    assert main(["export-all", "--warehouse", wh, "--out", f"{scratch}/all", "--now", now]) == 0
    out = capsys.readouterr().out
    assert "orders" in out and "delivery_date" in out
    assert os.path.isdir(f"{scratch}/out/open_orders_result_20260102_000000")
    assert sorted(os.listdir(f"{scratch}/all")) == [
        "open_orders_result_20260102_000000", "pending_items_result_20260102_000000",
        "top_customers_result_20260102_000000", "top_dates_result_20260102_000000"]
