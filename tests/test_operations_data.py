"""Test saved queries and stored JSON responses. Malicious and malformed inputs are synthetic."""

from decimal import Decimal

import pytest

from laneledger import jobs
from laneledger.errors import InputError
from laneledger.sources.saved_queries import run_saved_query
from laneledger.sources.tables import read_shipments
from tests.support.comparing import collect_sorted_rows
from tests.support.tables import (
    make_dataframe,
    make_parcel,
    make_shipments,
    write_tables,
)

BY_STATUS_SQL = "SELECT row_id FROM {shipments} WHERE status = :status"


def test_parameter_binding_prevents_sql_injection(spark):
    payload = "x' OR '1' = '1' -- {shipments} :status"
    rows = make_shipments(
        make_parcel("T1", "1", "Bogor"), make_parcel("T2", "1", "Bogor", status=payload)
    )
    tables = {"shipments": make_dataframe(spark, "shipments", rows)}
    assert collect_sorted_rows(
        run_saved_query(spark, BY_STATUS_SQL, {"status": payload}, tables)
    ) == [(2,)]


@pytest.mark.parametrize("parameters", [{}, {"other": 1}])
def test_missing_parameter_error_includes_parameter_name(spark, parameters):
    with pytest.raises(InputError, match="'status'"):
        run_saved_query(
            spark,
            BY_STATUS_SQL,
            parameters,
            {"shipments": make_dataframe(spark, "shipments", [])},
        )


def test_saved_query_rerun_reads_latest_data(spark, tmp_path):
    for count in (1, 3):
        data_dir = write_tables(
            tmp_path,
            shipments=make_shipments(*count * [make_parcel("T", "1", "Bogor")]),
        )
        tables = {"shipments": read_shipments(spark, data_dir)}
        assert (
            run_saved_query(
                spark, BY_STATUS_SQL, {"status": "Completed"}, tables
            ).count()
            == count
        )


def test_parses_valid_responses_and_quarantines_invalid_ones(spark, tmp_path):
    body_template = '{"query_result": {"data": {"rows": %s}}}'
    bodies = [
        body_template
        % '[{"weight":"1.5","tracking_id":"\\u00e9 "}, {"tracking_id":7,"weight":2e0}]',
        body_template
        % '[{"note": 1, "note": 2, "tracking_id": "a repeated field is still JSON"}]',
        body_template % "[]",
        body_template % "[{}]" + " trailing text",
        None,
        '{"job": {"error": "ran out of time"}}',
    ]
    responses = [
        {"result_id": result_id, "body": body}
        for result_id, body in enumerate(bodies, start=1)
    ]
    data_dir = write_tables(tmp_path / "in", query_results=responses)
    records = jobs.json_result_rows(spark, data_dir, str(tmp_path))
    assert collect_sorted_rows(
        records, "result_id", "item_no", "tracking_id", "weight"
    ) == [
        (1, 1, "é ", Decimal("1.5")),
        (1, 2, None, 2),
        (2, 1, "a repeated field is still JSON", None),
    ]
    assert records.union(records).filter("result_id = 2").count() == 2
    quarantined = spark.read.parquet(str(tmp_path / "unusable_answers"))
    assert collect_sorted_rows(quarantined, "result_id", "fault") == [
        (4, "unreadable"),
        (5, "unreadable"),
        (6, "no_record_list"),
    ]


def test_non_object_array_elements_do_not_drop_valid_records(spark, tmp_path):
    rows_json = r'[1, {"tracking_id": "b", "x": 1, "x": 2, "weight": 1.5}, "{\"dest\": \"c\"}", null]'
    response = {
        "result_id": 1,
        "body": '{"query_result": {"data": {"rows": %s}}}' % rows_json,
    }
    records = jobs.json_result_rows(
        spark, write_tables(tmp_path, query_results=[response])
    )
    assert collect_sorted_rows(records, "item_no", "tracking_id", "weight", "dest") == [
        (1, None, None, None),
        (2, "b", Decimal("1.5"), None),
        (3, None, None, None),
        (4, None, None, None),
    ]
