"""Tests for warehouse state after appends, upserts and uploads."""

import datetime
import math

import pytest

from ratehouse.ingest import inserts, uploads
from ratehouse.schemas import CSV_FILES, RATE_INSERTS, RATE_KEY, RATES
from ratehouse.sources.tables import RATES_TABLE
from tests.awkward import CSV_CONTENTS
from tests.support import day, create_df, moment, collect_sorted_tuples

EXISTING_ROW = (day(0), "AAA", "BBB", 1.0)
OTHER_BASE_ROW = (day(0), "ZZZ", "BBB", 2.0)
NEXT_DAY_ROW = (day(1), "AAA", "BBB", 3.0)


@pytest.fixture
def files(spark):
    rows = [(n, "upload.csv", moment(0), text) for n, text in enumerate(CSV_CONTENTS)]
    return create_df(spark, CSV_FILES, rows)


def test_batch_with_null_is_fully_rejected_and_reported(spark, warehouse, caplog):
    insert_rows = [
        (1, 1, EXISTING_ROW),
        (1, 1, EXISTING_ROW),
        (2, 1, EXISTING_ROW),
        (3, 2, NEXT_DAY_ROW),
    ]
    insert_rows.append((4, 2, (day(1), "AAA", None, math.nan)))
    pending_df = create_df(
        spark,
        RATE_INSERTS,
        [(n, batch_id, moment(0), *row) for n, batch_id, row in insert_rows],
    )
    report = inserts.append_complete_batches(warehouse, pending_df)
    assert collect_sorted_tuples(report) == [
        (1, 2, 0, 0, 0, 0, True, 2),
        (2, 2, 0, 0, 1, 0, False, 0),
    ]
    assert collect_sorted_tuples(warehouse.read(RATES_TABLE)) == [
        EXISTING_ROW,
        EXISTING_ROW,
    ]
    assert collect_sorted_tuples(
        warehouse.read(inserts.REJECTED_BATCHES), "batch_id"
    ) == [(2,)]
    assert [record.levelname for record in caplog.records] == ["ERROR"]


def test_append_new_keeps_duplicates_of_new_keys_and_is_idempotent(
    spark, new_warehouse
):
    warehouse = new_warehouse([EXISTING_ROW])
    incoming_df = create_df(spark, RATES, [OTHER_BASE_ROW, NEXT_DAY_ROW, NEXT_DAY_ROW])
    assert collect_sorted_tuples(inserts.append_new(warehouse, incoming_df)) == [
        NEXT_DAY_ROW,
        NEXT_DAY_ROW,
    ]
    written_files = set(warehouse.read(RATES_TABLE).inputFiles())
    assert inserts.append_new(warehouse, incoming_df).isEmpty()
    assert set(warehouse.read(RATES_TABLE).inputFiles()) == written_files
    assert collect_sorted_tuples(
        inserts.append_new(warehouse, incoming_df, key=RATE_KEY)
    ) == [OTHER_BASE_ROW]


def test_append_new_skips_existing_keys_with_mistyped_years(
    spark, new_warehouse, small_tasks
):
    rows = [
        (datetime.date(year, 10, 10), "AAA", "BBB", 1.0) for year in [24, 1582, 9999]
    ]
    assert inserts.append_new(
        new_warehouse(rows), create_df(spark, RATES, rows * 9)
    ).isEmpty()


def test_append_new_inserts_all_rows_when_table_is_missing(spark, warehouse):
    inserts.append_new(
        warehouse, create_df(spark, RATES, [EXISTING_ROW, OTHER_BASE_ROW])
    )
    assert collect_sorted_tuples(warehouse.read(RATES_TABLE)) == [
        EXISTING_ROW,
        OTHER_BASE_ROW,
    ]


def test_upsert_is_idempotent(spark, new_warehouse):
    warehouse = new_warehouse(2 * [EXISTING_ROW, OTHER_BASE_ROW])
    corrected_row = (*EXISTING_ROW[:3], 1.5)
    insert_rows = [
        (1, 1, moment(2), *corrected_row),
        (2, 1, moment(1), *EXISTING_ROW),
        (3, 1, moment(1), *NEXT_DAY_ROW),
    ]
    for expected_actions in [["updated", "inserted"], ["updated", "updated"]]:
        upserted_df = inserts.upsert(
            warehouse, create_df(spark, RATE_INSERTS, insert_rows)
        )
        assert [
            row[-1] for row in collect_sorted_tuples(upserted_df)
        ] == expected_actions
        assert collect_sorted_tuples(warehouse.read(RATES_TABLE)) == [
            corrected_row,
            OTHER_BASE_ROW,
            OTHER_BASE_ROW,
            NEXT_DAY_ROW,
        ]


def test_rate_files_are_fully_imported_or_rejected_with_reason(warehouse, files):
    uploads.import_rate_files(warehouse, files)
    assert collect_sorted_tuples(warehouse.read(RATES_TABLE)) == [
        (day(1), "AAA", "BBB", 1.5),
        (day(1), "AAA", "BBB", 1.5),
        (day(2), ' A,"\r\n', "B\rB", 2.0),
    ]
    reasons = dict(
        collect_sorted_tuples(
            warehouse.read(uploads.REJECTED_FILES), "file_id", "reason"
        )
    )
    assert reasons == {
        3: "no_single_rate_column",
        4: "bad_date",
        5: "bad_base_currency",
        **dict.fromkeys([6, 7], "bad_rate"),
        8: "unequal_field_counts",
        **dict.fromkeys([9, 10, 11], "broken_quoting"),
        **dict.fromkeys(range(12, 18), "no_single_date_column"),
        **dict.fromkeys([18, 19], "empty"),
    }


def test_headers_and_types_are_inferred_per_file(warehouse, files):
    columns_by_file = {}
    for file_id, _, *column in collect_sorted_tuples(
        uploads.load_with_inferred_schemas(warehouse, files)
    ):
        columns_by_file.setdefault(file_id, []).append(tuple(column))
    assert columns_by_file[0][::3] == [("date", "date", 2), ("rate", "double", 2)]
    assert [dtype for _, dtype, _ in columns_by_file[12]] == [
        "date",
        "string",
        "boolean",
        "double",
        "bigint",
    ]
    assert columns_by_file[13] == [("_c0", "string", 2), ("_c1", "string", 1)]
    assert columns_by_file[14] == [("_c0", "string", 2), ("_c1", "bigint", 1)]
    assert columns_by_file[17] == [("_c0", "string", 1)]

    records = warehouse.read(uploads.UPLOADED_RECORDS).filter("file_id IN (0, 15)")
    assert collect_sorted_tuples(records, "file_id", "record_no") == [
        (0, 1),
        (0, 2),
        (15, 1),
        (15, 2),
        (15, 3),
    ]
    assert collect_sorted_tuples(warehouse.read(uploads.REJECTED_FILES), "file_id") == [
        (8,),
        (9,),
        (10,),
        (11,),
    ]
