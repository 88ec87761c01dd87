"""Delivery reports: re-uploaded files and late files."""

from __future__ import annotations

import datetime as dt

from tessera import jobs
from tessera.operators import deliveries_sql
from tests.helpers import duck, rows_of, same_rows, sql_rows


def test_reuploads_match_sql(spark, sf01):
    assert same_rows(rows_of(jobs.reuploaded_line_files(spark, sf01)), sql_rows(duck(sf01), deliveries_sql.REUPLOADED_LINE_FILES_SQL))


def test_late_files_match_sql(spark, sf01):
    assert same_rows(rows_of(jobs.late_line_files(spark, sf01)), sql_rows(duck(sf01), deliveries_sql.LATE_LINE_FILES_SQL))
