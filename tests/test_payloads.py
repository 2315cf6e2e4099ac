"""Tests for validating, quarantining and landing API responses. All responses are synthetic."""

import json
import math
import random

import pytest

from ratehouse.functions import strict_json
from ratehouse.ingest import lake, landing, payloads, retention, validation
from ratehouse.ingest.queries import lake_replay
from ratehouse.plans.queries import backfill_run, daily_run
from ratehouse.schemas import DAILY_PAYLOADS, LAKE_OBJECTS, RANGE_PAYLOADS, RATES
from ratehouse.sources.warehouse import Warehouse
from ratehouse.streaming.queries import stream_daily_load
from tests.awkward import DAILY_BODIES, RANGE_BODIES
from tests.support import (
    day,
    get_executed_plan,
    create_df,
    moment,
    collect_sorted_tuples,
    write_inputs,
)

KEY = "raw/exchange_rates/2024-01-06.json"
FIRST, SECOND = (f'{{"base":"AAA",\n"rates":{{"BBB":{rate}}}}}' for rate in [1, 2])


def decode_daily_bodies(spark, bodies, status=200):
    rows = [(n, 1, day(5), moment(0), status, body) for n, body in enumerate(bodies)]
    return payloads.decode_daily_responses(create_df(spark, DAILY_PAYLOADS, rows))


def decode_range_bodies(spark, bodies, start="2024-1-1", end="2024-01-05", status=200):
    rows = [
        (n, 1, start, end, moment(0), status, body) for n, body in enumerate(bodies)
    ]
    return payloads.decode_range_requests(create_df(spark, RANGE_PAYLOADS, rows))


def test_daily_validation_verdicts(spark):
    verdicts_df = validation.summarize_daily_validation(
        decode_daily_bodies(spark, [case[0] for case in DAILY_BODIES])
    )
    actual = collect_sorted_tuples(verdicts_df, "fetch_id", "verdict", "quotes")
    assert [(DAILY_BODIES[n][0], *result) for n, *result in actual] == DAILY_BODIES


def test_range_validation_verdicts(spark):
    verdicts_df = validation.summarize_range_validation(
        decode_range_bodies(spark, [case[0] for case in RANGE_BODIES])
    )
    actual = collect_sorted_tuples(verdicts_df, "fetch_id", "verdict", "quotes")
    assert [(RANGE_BODIES[n][0], *result) for n, *result in actual] == RANGE_BODIES


def parse_expected_rates(body):
    """Return the rates in a daily response body, or None if the body is invalid."""
    try:
        document = json.loads(body, parse_int=float, parse_constant=int)
        rates = dict(document["rates"].items())
    except (ValueError, TypeError, KeyError, AttributeError):
        return None
    all_finite = all(
        isinstance(rate, float) and math.isfinite(rate) for rate in rates.values()
    )
    return (
        rates
        if all_finite and (not rates or isinstance(document.get("base"), str))
        else None
    )


def test_decoding_matches_stdlib_json_on_fuzzed_bodies(spark):
    rng = random.Random(4)
    fuzz_tokens = [
        *"{}[]\",:.-+eE019 \n\t\x00\x0c\\/'é😀",
        "",
        "null",
        "true",
        "NaN",
        "\\u0041",
    ]
    bodies = []
    for _ in range(5000):
        rates = {
            "A": rng.random(),
            "B": 10 ** rng.uniform(-30, 30),
            "": rng.randint(0, 9),
        }
        characters = list(json.dumps({"base": "A", "x": [{}], "rates": rates}))
        for _ in range(rng.randint(0, 2)):
            pos = rng.randint(0, len(characters))
            characters[pos : pos + rng.randint(0, 1)] = rng.choice(fuzz_tokens)
        bodies.append("".join(characters))

    decoded_rows = (
        decode_daily_bodies(spark, bodies).select("body", "verdict", "rates").collect()
    )
    assert 1000 < sum(row.verdict == "ok" for row in decoded_rows) < 4000
    for body, verdict, rates in decoded_rows:
        assert (rates if verdict == "ok" else None) == parse_expected_rates(body), body


def test_validates_date_bounds_then_http_status_then_body(spark):
    assert collect_sorted_tuples(
        decode_range_bodies(spark, [""], end="", status=500), "verdict"
    ) == [("bad_argument",)]
    assert collect_sorted_tuples(
        decode_range_bodies(spark, [""], status=None), "verdict"
    ) == [("http_error",)]
    assert collect_sorted_tuples(
        decode_daily_bodies(spark, [FIRST], status=304), "verdict"
    ) == [("http_error",)]


def test_daily_quotes_use_logical_date(spark):
    quotes_df = payloads.extract_daily_quotes(
        decode_daily_bodies(spark, [DAILY_BODIES[0][0]])
    )
    assert collect_sorted_tuples(quotes_df) == [
        (day(5), "AAA", "BBB", 158.0),
        (day(5), "AAA", "QZD", 1.09),
    ]


def test_range_quotes_preserve_dates_outside_requested_range(spark):
    decoded_df = decode_range_bodies(spark, [RANGE_BODIES[0][0]])
    assert collect_sorted_tuples(payloads.extract_range_quotes(decoded_df), "date") == [
        (day(1),),
        (day(1),),
        (day(8),),
    ]
    assert collect_sorted_tuples(
        validation.summarize_range_validation(decoded_df), "quotes_outside"
    ) == [(1,)]


def test_typical_body_is_parsed_once_without_shuffle_or_python_fallback(
    spark, monkeypatch
):
    def fail_if_called(text):
        raise AssertionError(f"{text} reached Python")

    monkeypatch.setattr(strict_json, "_flattened", fail_if_called)
    plan = get_executed_plan(
        payloads.extract_range_quotes(decode_range_bodies(spark, [RANGE_BODIES[0][0]]))
    )
    assert plan.count("parseJson") == 1 and "Exchange" not in plan


def test_pathological_unused_fields_do_not_fail_jobs_or_drop_rates(spark, tmp_path):
    notes = [
        "0",
        r'{"\ud83d":1,"\ud83c":2}',
        '[{"]":' * 20_000 + "0" + "}]" * 20_000,
        "9" * 1_200,
        f'{{"{"n" * 60_000}":1}}',
        f'"{"s" * 21_000_000}"',
    ]
    daily_rows, range_rows, object_rows = [], [], []
    for n, note in enumerate(notes):
        daily_body, range_body = (
            f'{{"base":"A","rates":{rates},"note":{note}}}'
            for rates in [f'{{"{n}":1.5}}', f'{{"{day(5)}":{{"{n}":1.5}}}}']
        )
        daily_rows.append((n, n, day(5), moment(0), 200, daily_body))
        range_rows.append((n, n, "2024-1-1", "2024-1-9", moment(0), 200, range_body))
        object_rows.append((n, n, KEY, moment(0), None, daily_body))
    data_dir = write_inputs(
        tmp_path,
        daily_payloads=daily_rows,
        range_payloads=range_rows,
        lake_objects=object_rows,
    )
    expected = [(day(5), "A", str(n), 1.5) for n in range(len(notes))]
    for query in [daily_run, backfill_run, lake_replay, stream_daily_load]:
        assert collect_sorted_tuples(query(spark, data_dir), *RATES) == expected


def test_pathological_bodies_follow_same_validation_rules(spark):
    nested_template = "[" * 2_000 + "%s" + "]" * 2_000
    long_key = "n" * 60_000
    malformed_notes = [
        nested_template % "1,",
        nested_template % "NaN",
        nested_template % "{]",
        nested_template[1:] % "",
        nested_template[:-1] % "",
        nested_template % '"',
    ]
    malformed_df = decode_daily_bodies(
        spark,
        [f'{{"base":"A","rates":{{}},"note":{note}}}' for note in malformed_notes],
    )
    assert set(collect_sorted_tuples(malformed_df, "verdict")) == {("not_json_object",)}
    members = [
        r'"\ud83d":1,"\ud83c":2,"\ud83d\ude00":3',
        f'"{long_key}":4',
        f'"B":{"9" * 1_200}',
    ]
    decoded_df = decode_daily_bodies(
        spark, [f'{{"base":"A","rates":{{{member}}}}}' for member in members]
    )
    assert collect_sorted_tuples(decoded_df, "fetch_id", "verdict", "rates") == [
        (0, "ok", {r"\ud83d": 1, r"\ud83c": 2, "😀": 3}),
        (1, "ok", {long_key: 4}),
        (2, "bad_rate", {"B": None}),
    ]


def test_invalid_responses_are_quarantined_once(spark, warehouse):
    decoded_df = decode_daily_bodies(spark, [FIRST, "{}", None])
    assert (
        validation.quarantine(warehouse, validation.DAILY_QUARANTINE, decoded_df) == 2
    )
    assert (
        validation.quarantine(warehouse, validation.DAILY_QUARANTINE, decoded_df) == 0
    )
    quarantined = collect_sorted_tuples(
        warehouse.read(validation.DAILY_QUARANTINE), "fetch_id", "body", "verdict"
    )
    assert quarantined == [(1, "{}", "no_rates"), (2, None, "not_json_object")]


def test_landing_overwrites_matching_keys_and_preserves_others(spark, warehouse):
    existing = [(7, 1, KEY), (8, 2, KEY), (9, 1, "probe.txt")]
    versions = [(*version, moment(99), None, "old") for version in existing]
    landing.import_versions(warehouse, create_df(spark, LAKE_OBJECTS, versions))

    objects_df = landing.build_daily_objects(
        decode_daily_bodies(spark, [FIRST, SECOND, "{}"])
    )
    for _ in range(2):
        assert collect_sorted_tuples(
            landing.land_objects_with_summary(warehouse, objects_df)
        ) == [(1, KEY, 1, SECOND, 2, True)]
        assert warehouse.read(landing.RAW_ZONE).count() == 4
    bodies = [landing.read_object(warehouse, feed, key) for _, feed, key in existing]
    assert bodies == [SECOND, "old", "old"]
    assert landing.read_object(warehouse, 3, KEY) is None


def test_landed_objects_can_be_replayed(spark, warehouse):
    for objects_df in [
        landing.build_daily_objects(decode_daily_bodies(spark, [FIRST])),
        landing.build_daily_objects(decode_daily_bodies(spark, [SECOND])),
        landing.build_range_objects(decode_range_bodies(spark, [RANGE_BODIES[1][0]])),
        landing.build_range_objects(decode_range_bodies(spark, ["[]"], end="2024-1-6")),
    ]:
        assert landing.land_objects(warehouse, objects_df) == 1

    for _ in range(2):
        replayed_df = lake.replay(warehouse, warehouse.read(landing.RAW_ZONE))
        assert collect_sorted_tuples(replayed_df) == [
            (day(1), "AAA", "N", 2.0, 0),
            (day(5), "AAA", "BBB", 2.0, 0),
        ]
    skipped = collect_sorted_tuples(
        warehouse.read(lake.SKIPPED_OBJECTS), "object_key", "verdict"
    )
    assert skipped == [
        ("raw/exchange_rates/backfill_2024-01-01_2024-01-06.json", "not_json_object")
    ]


@pytest.mark.parametrize("is_stopped", [False, True])
def test_retention_removes_only_expired_versions(
    spark, warehouse, monkeypatch, is_stopped
):
    history = [
        (KEY, FIRST),
        (KEY, SECOND),
        (KEY, "cut"),
        (KEY, "off"),
        ("x", "é"),
        ("x", ""),
    ]
    versions = [
        (n, 1, key, moment(n), None, body) for n, (key, body) in enumerate(history)
    ]
    versions.append((9, 1, KEY, moment(9), None, "faulty"))
    landing.import_versions(warehouse, create_df(spark, LAKE_OBJECTS, versions))
    if is_stopped:
        monkeypatch.setattr(warehouse, "_publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            retention.expire_versions(warehouse, moment(9))
    else:
        result = retention.expire_versions(warehouse, moment(9))
        assert (result.versions_freed, result.bytes_freed) == (3, len(FIRST) + 3 + 2)

    restarted = Warehouse(spark, warehouse.root, warehouse.database)
    statuses_df = retention.expire_versions(restarted, moment(9)).statuses
    retained_statuses = {1: "fallback", 3: "recent", 5: "current", 9: "current"}
    assert (
        dict(collect_sorted_tuples(statuses_df, "version_id", "status"))
        == retained_statuses
    )
    stored_versions = collect_sorted_tuples(
        restarted.read(landing.RAW_ZONE), *LAKE_OBJECTS
    )
    assert stored_versions == [
        version for version in versions if version[0] in retained_statuses
    ]
