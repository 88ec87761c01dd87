"""The command line runs a report over stored tables."""

from __future__ import annotations

from tessera.__main__ import main


def test_report_command(spark, sf001, capsys):
    assert main(["report", "total_revenue", "--tables", sf001]) == 0
    assert "rev" in capsys.readouterr().out
