"""Small input tables with invalid values, ties and a skewed key that holds a third of the rows.

All currencies, API responses and files here, including the corrupted ones, are synthetic.
"""

import json
import math
import random

from tests.support import day, moment

EDGE_CASE_CODES = ["", "aaa", "AAA ", "ＡＡＡ", "😀", 'A"\\\n,B', "12"]
EDGE_CASE_RATES = [math.nan, math.inf, -math.inf, 0.0, -1.0]

# Daily response bodies with their expected validation result and quote count.
DAILY_BODIES = [
    ('{"base":"AAA","date":"2024-01-05","rates":{"QZD":1.09,"BBB":158}}', "ok", 2),
    (
        '\n{ "rates" : {"BBB": 1E2, "": -0.5},\t"base": "", "date": "2024-1-5" }\r\n',
        "ok",
        2,
    ),
    ('{"base":"AAA","rates":{},"date":5}', "ok", 0),
    ('{"rates":{}}', "ok", 0),
    ('{"base":"AAA","rates":{"BBB":null,"\\u0042BB":2}}', "ok", 1),
    (
        '{"base":1,"rates":null,"rates":{"BBB":3},"base":"AAA","x":{"rates":"NaN,}"}}',
        "ok",
        1,
    ),
    (
        '{"base":"AAA","rates":{"BBB":123456789012345678901234567890123456789012}}',
        "ok",
        1,
    ),
    ('{"base":"AAA"}', "no_rates", None),
    ('{"base":"AAA","Rates":{"BBB":1}}', "no_rates", None),
    ('{"base":"AAA","rates":{"BBB":1},"rates":null}', "no_rates", None),
    ('{"base":"AAA","rates":[1]}', "no_rates", None),
    ('{"base":"AAA","rates":"{}"}', "no_rates", None),
    ("{}", "no_rates", None),
    ('{"rates":{"BBB":null}}', "no_base", None),
    ('{"base":7,"rates":{"BBB":1}}', "no_base", None),
    ('{"base":"AAA","rates":{"BBB":"1.5"}}', "bad_rate", None),
    ('{"base":"AAA","rates":{"BBB":1,"BBB":null}}', "bad_rate", None),
    ('{"base":"AAA","rates":{"BBB":true}}', "bad_rate", None),
    ('{"base":"AAA","rates":{"BBB":1e999}}', "bad_rate", None),
    ('{"base":"AAA","rates":{"BBB":{"CCC":1}}}', "bad_rate", None),
    ('{"base":"AAA","rates":{"BBB":NaN}}', "not_json_object", None),
    ('{"base":"AAA","rates":{"BBB":01}}', "not_json_object", None),
    ('{"base":"AAA","rates":{"BBB":1,}}', "not_json_object", None),
    ('{"base":"AAA","rates":{"BBB":1}} trailing', "not_json_object", None),
    ('{"base":"AAA","rates":{"BBB":1}},0]', "not_json_object", None),
    ('{"base":"AAA","rates":{"BBB":1}}{}', "not_json_object", None),
    ('{"base":"AAA","rates":{"BBB":1', "not_json_object", None),
    ('[{"base":"AAA","rates":{"BBB":1}}]', "not_json_object", None),
    ("{'base':'AAA','rates':{}}", "not_json_object", None),
    ("null", "not_json_object", None),
    ("", "not_json_object", None),
    (None, "not_json_object", None),
]

# Date range response bodies with their expected validation result and quote count.
RANGE_BODIES = [
    (
        '{"base":"AAA","rates":{"2024-01-02":{"QZD":1.1,"N":157},"2024-01-09":{"N":1.2}}}',
        "ok",
        3,
    ),
    (
        '{"base":"AAA","rates":{"2024-01-02":null,"2024-01-02":{"N":"x","N":2}}}',
        "ok",
        1,
    ),
    ('{"base":"AAA","rates":{"2024-01-02":{}}}', "ok", 0),
    ('{"base":"AAA","rates":{}}', "ok", 0),
    ('{"rates":{}}', "no_base", None),
    ('{"base":"AAA","rates":7}', "no_rates", None),
    ('{"base":"AAA","rates":{"2024-02-30":null}}', "bad_date", None),
    ('{"base":"AAA","rates":{"2024-1-2":{"N":1}}}', "bad_date", None),
    ('{"base":"AAA","rates":{"2024-01-02\\n":{"N":1}}}', "bad_date", None),
    (
        '{"base":"AAA","rates":{"2024-01-02":null,"2024-01-03":{"N":null}}}',
        "bad_day",
        None,
    ),
    ('{"base":"AAA","rates":{"2024-01-02":[1]}}', "bad_day", None),
    ('{"base":"AAA","rates":{"2024-01-02":{"N":"1"}}}', "bad_rate", None),
    ('{"base":"AAA","rates":{"2024-01-02":{"N":NaN}}}', "not_json_object", None),
    ('"text"', "not_json_object", None),
    ("null", "not_json_object", None),
    (None, "not_json_object", None),
]

HEADER = "date,base_currency,target_currency,rate"

CSV_CONTENTS = [
    f"{HEADER}\n2024-01-02,AAA,BBB,1.5\n2024-01-02,AAA,BBB,1.5\n",
    '\ufeffRATE,x,Date,base_currency,target_currency\r\n\r\n"2",,2024-01-03," A,""\r\n",B\rB',
    f"{HEADER}\n",
    f"{HEADER},Rate\n2024-01-02,AAA,BBB,1,2\n",
    f"{HEADER}\n2024-02-30,AAA,BBB,1\n",
    f'{HEADER}\n2024-01-02,"",BBB,1\n',
    f"{HEADER}\n2024-01-02,AAA,BBB,1\n2024-01-02,AAA,BBB,1e999\n",
    f"{HEADER}\n2024-01-02,AAA,BBB, 1\n",
    f"{HEADER}\n2024-01-02,AAA,BBB\n",
    f'{HEADER}\n2024-01-02,A"A,BBB,1\n',
    f'{HEADER}\n2024-01-02,"A"A,BBB,1\n',
    f'{HEADER}\n2024-01-02,AAA,BBB,"1',
    "2024-01-02,AAA,TRUE,9223372036854775807,-0\n2024-01-03,,false,9223372036854775808,7\n",
    "a,b\nc,\n",
    "a,\n1,2\n",
    'n\n""\n\n01\n',
    "a;b\n1;2\n",
    "probe",
    "\n\r\n",
    "",
]


def generate_input_tables():
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(7)
    return {
        "exchange_rates": _generate_rates(rng),
        "rate_inserts": _generate_inserts(rng),
        "daily_payloads": _generate_daily_payloads(rng),
        "range_payloads": _generate_range_payloads(rng),
        "lake_objects": _generate_object_versions(rng),
        "csv_files": [
            (n, "f.csv", moment(0), text) for n, text in enumerate(CSV_CONTENTS)
        ],
    }


def _generate_rates(rng):
    targets = ["QZD", "BBB", "CCC", "PEG", "AAA", *EDGE_CASE_CODES]
    pairs = [("AAA", target) for target in targets]
    pairs += [(base, "QZD") for base in ["BBB", "QZD", "PEG", "😀", "ＡＡＡ"]]
    pairs += [("QZD", "AAA"), ("BBB", "AAA"), ("PEG", "CCC"), ("FAR", "OFF")]
    rows = []
    for base, target in pairs:
        rate = rng.uniform(0.5, 50)
        is_pegged = "PEG" in (base, target) and target != "CCC"
        for offset in range(rng.randint(-45, -35), rng.randint(45, 60)):
            if not is_pegged or offset == 20 and base == "AAA":
                rate *= math.exp(rng.gauss(0, 0.02))
            if offset == 9 or rng.random() < 0.2:
                continue
            outlier_factor = 10 if not is_pegged and rng.random() < 0.03 else 1
            rows += [
                (day(offset), base, target, round(rate * outlier_factor, 3))
            ] * rng.choice([1, 1, 2])
            if target in ("CCC", "aaa") and rng.random() < 0.1:
                rows.append((day(offset), base, target, rng.choice(EDGE_CASE_RATES)))
    rows += [(day(70), "ONE", "ROW", 2.0), (day(75), "NO", "RATE", math.nan)]
    rows += [(day(10), "AAA", "QZD", 60.0 + n) for n in range(30)]
    rows += [(day(10), "AAA", "QZD", 70.0)] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _generate_inserts(rng):
    rows = []
    for insert_id in range(300):
        values = [
            day(rng.choice([-60, 10, 11, 40, 58, 59, 60, 61])),
            rng.choice(["AAA", "BBB", "😀"]),
            rng.choice(["QZD", "CCC", "NEW", ""]),
            rng.choice([1.5, 1.5, 1.5, 2.0, 2.0, 30.0, rng.choice(EDGE_CASE_RATES)]),
        ]
        if insert_id % 3 == 0:
            values[:3] = day(10), "AAA", "QZD"
        elif rng.random() < 0.1:
            values[rng.randrange(4)] = None
        batch_id = 0 if insert_id % 3 == 0 else rng.randint(1, 30)
        rows.append((insert_id, batch_id, moment(rng.randint(0, 40) / 4), *values))
    rows += rng.sample(rows, 40) + rows[:1] * 150
    rng.shuffle(rows)
    return rows


def _generate_quotes(rng):
    codes = rng.sample(["QZD", "BBB", "NEW", *EDGE_CASE_CODES], rng.randint(0, 3))
    return {code: rng.choice([1, 1.0, 2.5]) for code in codes}


def _generate_daily_body(rng):
    return json.dumps(
        {"base": "AAA", "date": str(day(60)), "rates": _generate_quotes(rng)}
    )


def _generate_range_body(rng):
    quotes_by_date = {
        str(day(offset)): _generate_quotes(rng) for offset in [10, rng.randint(55, 65)]
    }
    return json.dumps({"base": rng.choice(["AAA", "ZZZ"]), "rates": quotes_by_date})


def _generate_daily_payloads(rng):
    responses = [
        (n % 5, day(n % 3), 200, case[0]) for n, case in enumerate(DAILY_BODIES)
    ]
    responses += [(1, day(60), 200, _generate_daily_body(rng)) for _ in range(30)]
    for _ in range(40):
        status = rng.choice([200, 200, 299, 199, 300, None])
        feed_id, ds = rng.randint(1, 3), day(rng.randint(58, 62))
        responses.append((feed_id, ds, status, _generate_daily_body(rng)))
    rng.shuffle(responses)
    return [
        (n, feed_id, ds, moment(rng.randint(0, 3)), status, body)
        for n, (feed_id, ds, status, body) in enumerate(responses)
    ]


def _generate_range_payloads(rng):
    bounds = ["2024-01-11", "2024-1-11", "2024-3-1", "2024-03-01"]
    requests = [
        ("2024-01-01", str(day(n)), 200, case[0]) for n, case in enumerate(RANGE_BODIES)
    ]
    for invalid_date in [
        "",
        "24-01-05",
        "2024-02-30",
        "2024-01-05 ",
        "２０２４-01-05",
        "0000-01-01",
    ]:
        requests += [
            (invalid_date, None, 500, "{}"),
            (bounds[0], invalid_date, 200, _generate_range_body(rng)),
        ]
    for _ in range(50):
        status = rng.choice([200, 200, 200, 404, None])
        end = rng.choice([*bounds, None])
        requests.append((rng.choice(bounds), end, status, _generate_range_body(rng)))
    return [
        (n, n % 2, start, end, moment(rng.randint(0, 9)), status, body)
        for n, (start, end, status, body) in enumerate(requests)
    ]


def _generate_object_versions(rng):
    invalid_names = [
        "",
        "2024-02-30.json",
        "2024-01-01.JSON",
        "backfill_2024-01-01_2024-13-01.json",
    ]
    objects = [
        (name, _generate_daily_body(rng))
        for name in [*invalid_names, "2024-01-01.json\n"]
    ]
    for n, case in enumerate(DAILY_BODIES):
        objects += [
            (f"{day(n)}.json", body)
            for body in [case[0] or "", _generate_daily_body(rng)]
        ]
    for n, case in enumerate(RANGE_BODIES):
        name = f"backfill_{day(n)}_{day(5)}.json"
        objects += [(name, case[0] or ""), (name, _generate_range_body(rng))]
    objects += [(f"{day(10)}.json", _generate_daily_body(rng)) for _ in range(90)]
    return [
        (
            n,
            rng.choice([1, 1, 1, 2]),
            f"raw/exchange_rates/{name}",
            moment(n % 7),
            None,
            body,
        )
        for n, (name, body) in enumerate(objects)
    ]
