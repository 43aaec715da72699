"""Tests for raw file ingestion and quality checks. The malformed inputs are synthetic."""

import random
from datetime import date, datetime, timedelta

import pytest

from tests import plain_parsers as plain
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_feed,
    order,
    read_table_rows,
    write_tables,
)
from tillbook.errors import MissingInputError
from tillbook.plans import ingest
from tillbook.plans.duckdb_sql import DAILY_SALES
from tillbook.plans.outputs import Outputs
from tillbook.quality.files import (
    order_file_delivery_check,
    order_file_schema_drift,
    quarantine_summary,
)
from tillbook.schemas import CUSTOMERS, REFUNDS
from tillbook.trace.rules import (
    scan_dump_rows,
    scan_orders_for_date,
    select_previous_day,
)

PAID_ORDER_FIELDS = (
    '"customer_id":"c1","created_at":"2030-01-02","payment_status":"paid"'
)
VALID_JSON = [
    "[]",
    " \r\n[ ]\n",
    '[{}, {"items": null}, {"items": []}, {"items": [{}]}]',
    '[{"order_id":"A","channel":null,%s,"items":[{"qty":2,"unit_price":1.005}]}]'
    % PAID_ORDER_FIELDS,
    '[{},{"order_id":"A","channel":"app",%s,"items":[{"qty":1,"unit_price":1e2}]}]'
    % PAID_ORDER_FIELDS,
    '[{"order_id":"A","channel":"web",%s,"items":[{"qty":1,"unit_price":-0.004}]}]'
    % PAID_ORDER_FIELDS,
    '[{"items":[{"unit_price":2.6749999999999998,"qty":-3,"sku":7},'
    '{"sku":null,"unit_price":null}]}]',
    '[{"items":[{"unit_price":123456789012,"qty":1,"sku":"a|b"},{"unit_price":-0.005,"qty":1}]}]',
    r'[{"order_id":123456789012345678901234567890,"channel":" \u00e9\"\\\n\ud83d\ude00","":1.0}]',
    r'[{"Order_ID":"x","ord\u0065r_id":1.5,"ITEMS":3,"note":{"items":[{"qty":"deep"}]},"on":true}]',
    '[{"created_at":"2030-02-30 10:00:00","channel":"","note":"12","tags":["[", "{"]}]',
    '[{"order_id":"%s"}]' % ('long \\" text ' * 50_000),
    '[{"order_id":12345678.5,"customer_id" : 12345678901234567890.5,"items":[{"sku":-0.10}]}]',
    '[{"order_id":"B","order_id":"C","note":1,"note":"x","items":[{"qty":1,"qty":2}]}]',
    *[
        '[{"order_id":"D","channel":"web",%s,"items":[{"qty":1,"unit_price":3}]},'
        '{"items":[{"qty":1,"unit_price":1},{"qty":%s,"unit_price":%s}]}]'
        % (PAID_ORDER_FIELDS, qty, price)
        for qty, price in [
            (2, 10**16),
            (2, "1e60"),
            (10**15, 10**25),
            (2**63 - 1, 1),
            (2**64, 0.5),
            (-(10**50), "null"),
        ]
    ],
]
MALFORMED_JSON = {
    "": "blank",
    " \n": "blank",
    '[{"order_id":"A"},{"order_id":': "incomplete_json",
    '[{"order_id":"A"}': "incomplete_json",
    "[{}] trailing": "incomplete_json",
    "[{}][{}]": "incomplete_json",
    "[{}]}": "incomplete_json",
    "[{}]]": "incomplete_json",
    '[{}],"end":true}': "incomplete_json",
    '[{}],"more":1': "incomplete_json",
    '3,"value":[{}]': "incomplete_json",
    "[{},]": "incomplete_json",
    "[{'order_id':'A'}]": "incomplete_json",
    '[{"note":NaN}]': "incomplete_json",
    '{"error":"timed out"}': "not_an_array_of_orders",
    "null": "not_an_array_of_orders",
    '"[]"': "not_an_array_of_orders",
    '[{"note":1},null]': "not_an_array_of_orders",
    '[{"note":1},7,"{\\"a\\":1}",[{}]]': "not_an_array_of_orders",
    '[{"items":{"qty":1}}]': "wrong_item_type",
    '[{"items":"[{\\"qty\\":1}]"}]': "wrong_item_type",
    '[{"items":[null]}]': "wrong_item_type",
    '[{"items":[{"qty":1},3]}]': "wrong_item_type",
    '[{"items":[{"qty":1.0}]}]': "wrong_item_type",
    '[{"items":[{"qty":1e2}]}]': "wrong_item_type",
    '[{"items":[{"qty":"1"}]}]': "wrong_item_type",
    '[{"items":[{"qty":true}]}]': "wrong_item_type",
    '[{"items":[{"unit_price":"1.50"}]}]': "wrong_item_type",
    '[{"items":[{"unit_price":true}]}]': "wrong_item_type",
    '[{"items":[{"unit_price":[1]}]}]': "wrong_item_type",
}
INVALID_FILE_PATHS = [
    "x/orders_2030-02-30.json",
    "x/orders_2030-01-02.json.tmp",
    "x/Orders_2030-01-02.json",
]
CUSTOMER_CSV = [
    "",
    "customer_id,city\n",
    "customer_id\n" + "\n".join(f"many{number}" for number in range(2001)),
    "customer_id,city,is_active\nc1,Paris,TRUE\n\n\nc2\n \n"
    "c3,a,1,extra\nc4,NA,0,\n,,\nc5,NULL, true",
    '\r\n"is_active",note,"city",customer_id\r\n"False",x,"a, ""b""\r\n\r\nc", c6 \r\n""\r\n',
    'Customer_ID,city ,email\nc7,x,5" nail\nc8,x,"a"b"c"\n'
    'c9,x,back\\slash\\\nc10,x,"never closed\n,,',
    'customer_id,last_name\nc11,"%s"\n' % ('a"",\n' * 50_000),
]
REFUND_CSV = [
    "order_id,amount,created_at\n"
    + "A,-1.005,2030-01-02T10:00:00\nA,+2,2030-01-02\nA,1e2,2030-01-02 10:00\nA, 1,2030-13-01\n"
    + 'B,9999999999.995,\nB,12345678901,\nB,"1,5",\nB,NaN,\nB,-,\nB,-0.004,\n'
    + f"B,0.{'4' * 60},\n"
]


def make_file_rows(file_name, contents):
    return [
        {"path": f"shop/{n:02}/{file_name}", "content": text}
        for n, text in enumerate(contents)
    ]


@pytest.fixture(scope="module")
def odd_files_dir(tmp_path_factory):
    order_files = make_file_rows("orders_2030-01-02.json", VALID_JSON)
    order_files += make_file_rows("orders_2029-12-30.json", MALFORMED_JSON)
    order_files += [
        {"path": p, "content": "[{}]"}
        for p in [*INVALID_FILE_PATHS, "orders_2030-01-01.json"]
    ]
    return write_tables(
        tmp_path_factory.mktemp("odd_files"),
        order_files=order_files,
        customer_files=[
            *make_file_rows("customers.csv", CUSTOMER_CSV),
            {"path": "y/c.csv", "content": ""},
        ],
        refund_files=make_file_rows("refunds.csv", REFUND_CSV),
        dump_lines=[
            {"path": "x/old.sql", "line_no": n, "line_text": text}
            for n, text in enumerate(["('cut", "('whole'),", "-- ('comment", "(1,"])
        ],
    )


@pytest.fixture(params=["odd_files_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def reference_customers(data_dir):
    files = read_table_rows(data_dir, "customer_files")
    return list(plain.parse_csv_rows(files, CUSTOMERS.names, is_active=plain.flag))


def reference_refunds(data_dir):
    files = read_table_rows(data_dir, "refund_files")
    converters = {"amount": plain.amount, "created_at": plain.iso_time}
    return list(plain.parse_csv_rows(files, REFUNDS.names, **converters))


def test_orders_match_reference_json_parser(spark, data_dir):
    def summarize_order(row):
        row["created_at"], lines = plain.iso_time(row["created_at"]), row["items"]
        units = sum(line["qty"] or 0 for line in lines)
        return (
            *[
                row[name]
                for name in ["path", "order_pos", "batch_date", *plain.HEADER_FIELDS]
            ],
            len(lines),
            "|".join(line["sku"] for line in lines if line["sku"] is not None),
            units if -(2**63) <= units < 2**63 else None,
            float(
                sum((line["qty"] or 0) * (line["unit_price"] or 0) for line in lines)
            ),
        )

    expected = [
        summarize_order(row)
        for row in plain.order_rows(read_table_rows(data_dir, "order_files"))
    ]
    assert_rows_equal(ingest.scan_orders_json(spark, data_dir), expected)
    latest_batch_date = max(row[2] for row in expected)
    assert_rows_equal(
        scan_orders_for_date(spark, data_dir).select(
            "path", "order_pos", "batch_date", "order_id"
        ),
        [row[:4] for row in expected if row[2] == latest_batch_date],
    )


def test_customers_and_refunds_match_reference_csv_parser(spark, data_dir):
    customers = reference_customers(data_dir)
    refunds = reference_refunds(data_dir)
    assert_rows_equal(
        ingest.scan_customers_csv(spark, data_dir), [row.values() for row in customers]
    )
    assert_rows_equal(
        ingest.scan_refunds_csv(spark, data_dir), [row.values() for row in refunds]
    )


def test_fuzzed_csv_matches_reference_parser(spark, tmp_path):
    rng = random.Random(4)
    tokens = ["a", "é", " ", ",", ",", '"', '""', "\n", "\r\n", "\\"]
    contents = [
        "city,email,customer_id\n" + "".join(rng.choices(tokens, k=20))
        for _ in range(2000)
    ]
    data_dir = write_tables(
        tmp_path, customer_files=make_file_rows("customers.csv", contents)
    )
    expected = [row.values() for row in reference_customers(data_dir)]
    assert_rows_equal(ingest.scan_customers_csv(spark, data_dir), expected)


def test_daily_sales_from_files_matches_sql_on_parsed_rows(spark, data_dir, tmp_path):
    orders = plain.order_rows(read_table_rows(data_dir, "order_files"))
    # The excluded rows contribute no revenue, and their amounts would overflow the typed tables.
    parsed_dir = write_tables(
        tmp_path,
        order_feed=make_feed(*[row for row in orders if row["payment_status"]]),
        customers=reference_customers(data_dir),
        refunds=[row for row in reference_refunds(data_dir) if row["order_id"] != "B"],
    )
    assert_matches_sql(
        ingest.daily_sales_from_files(spark, data_dir), parsed_dir, DAILY_SALES
    )


def test_malformed_input_is_quarantined_with_reason(spark, odd_files_dir, output_dir):
    ingest.daily_sales_from_files(spark, odd_files_dir, output_dir)
    malformed = zip(
        make_file_rows("orders_2029-12-30.json", MALFORMED_JSON),
        MALFORMED_JSON.values(),
    )
    assert_rows_equal(
        spark.read.parquet(f"{output_dir}/quarantine/orders"),
        [(file["path"], reason) for file, reason in malformed]
        + [(p, "misnamed") for p in INVALID_FILE_PATHS],
    )
    assert_rows_equal(
        spark.read.parquet(f"{output_dir}/quarantine/customers"),
        [
            ("shop/03/customers.csv", row_pos, "more_fields_than_header")
            for row_pos in (4, 5)
        ],
    )
    summary_df = quarantine_summary(spark, odd_files_dir)
    assert_rows_equal(
        summary_df.filter("folder IN ('shop/03', 'x')"),
        [
            (
                "shop/03",
                "customers",
                "more_fields_than_header",
                2,
                "shop/03/customers.csv",
            ),
            (
                "shop/03",
                "orders",
                "incomplete_json",
                1,
                "shop/03/orders_2029-12-30.json",
            ),
            ("x", "orders", "misnamed", 3, min(INVALID_FILE_PATHS)),
            ("x", "dumps", "broken_tuple", 2, "x/old.sql"),
        ],
    )


def test_loads_large_prices_and_quarantines_only_overflowing_items(
    spark, tmp_path, output_dir
):
    lines = [(1, 10**16), (2**64, 1), (1, "1e40"), (1, -(10**20)), (2, 1)]
    items_json = ",".join('{"qty":%s,"unit_price":%s}' % line for line in lines)
    content = '[{"order_id":"A","channel":"web",%s,"items":[%s]}]' % (
        PAID_ORDER_FIELDS,
        items_json,
    )
    data_dir = write_tables(
        tmp_path / "in",
        order_files=make_file_rows("orders_2030-01-02.json", [content]),
        customer_files=make_file_rows(
            "customers.csv", ["customer_id,city,is_active\nc1,Pau,1"]
        ),
    )
    summary_df = ingest.daily_sales_from_files(spark, data_dir, output_dir)
    assert_rows_equal(
        summary_df.select("items_sold", "gross_revenue_eur"), [(3, 1e16 + 2)]
    )
    assert Outputs(spark, output_dir).rejected_items.read().first().unit_price == -(
        10**20
    )
    quarantine_df = spark.read.parquet(f"{output_dir}/quarantine/order_items")
    assert_rows_equal(
        quarantine_df.select("item_pos", "qty"), [(1, str(2**64)), (2, "1")]
    )


def test_selects_batch_by_batch_date_or_run_date(spark, tmp_path):
    days = [date(2028, 2, 28), date(2028, 2, 29), date(2028, 3, 1)]
    data_dir = write_tables(
        tmp_path,
        order_feed=make_feed(*[order(str(day), day=day) for day in days]),
        order_files=[
            {"path": f"a/orders_{d}.json", "content": f'[{{"order_id":"{d}"}}]'}
            for d in days
        ],
    )
    for job, date_arg in (
        (scan_orders_for_date, "2028-02-29"),
        (select_previous_day, days[2]),
    ):
        assert_rows_equal(
            job(spark, data_dir, date_arg).select("order_id"), [("2028-02-29",)]
        )
        with pytest.raises(MissingInputError):
            job(spark, data_dir, "2028-03-05")


def test_schema_drift_matches_reference_json_parser(spark, data_dir):
    schema_fields = {
        "order": [*plain.HEADER_FIELDS, "items"],
        "item": ["sku", "qty", "unit_price"],
    }
    field_counts = plain.count_fields(read_table_rows(data_dir, "order_files"))
    expected = [(*row, row[2] in schema_fields[row[1]]) for row in field_counts]
    assert_rows_equal(order_file_schema_drift(spark, data_dir), expected)


def test_delivery_check_reports_status_per_folder_and_day(spark, data_dir):
    orders, customers, refunds = (
        {
            file["path"]: file["content"]
            for file in read_table_rows(data_dir, f"{kind}_files")
        }
        for kind in ("order", "customer", "refund")
    )
    days = {plain.parse_file_date(path) for path in orders} - {None}
    expected = []
    for folder in {path.rpartition("/")[0] for path in [*orders, *customers, *refunds]}:
        prefix = f"{folder}/" if folder else ""
        has_exports = (
            f"{prefix}customers.csv" in customers,
            f"{prefix}refunds.csv" in refunds,
        )
        for day in map(
            date.fromordinal, range(min(days).toordinal(), max(days).toordinal() + 1)
        ):
            if (content := orders.get(f"{prefix}orders_{day}.json")) is None:
                state = ("missing", None)
            elif (rows := plain.parse_orders(content)) is None:
                state = ("malformed", None)
            else:
                state = ("ok" if rows else "empty", len(rows))
            expected.append((folder, day, *state, *has_exports))
    assert_rows_equal(order_file_delivery_check(spark, data_dir), expected)


def write_dump_lines(folder, lines):
    rows = [
        {"path": "a.sql", "line_no": n, "line_text": text}
        for n, text in enumerate(lines)
    ]
    return write_tables(folder, dump_lines=rows)


def test_sql_dump_rows_round_trip(spark, tmp_path):
    rng = random.Random(3)
    tokens = [
        "'",
        "''",
        ",",
        "),",
        "(",
        "\\",
        " ",
        "NULL",
        "true",
        "-1.5",
        "é",
        '"',
        ";",
        "\r",
    ]

    def random_text():
        return rng.choice(
            [None, *["".join(rng.choices(tokens, k=k)) for k in (0, 1, 2, 5)]]
        )

    def to_sql_literal(value):
        if isinstance(value, str | datetime):
            return "'" + str(value).replace("'", "''") + "'"
        return "NULL" if value is None else str(value).lower()

    flags = [True, False, None]
    customers = [
        (*[random_text() for _ in range(5)], rng.choice(flags)) for _ in range(150)
    ]
    customers.append(("it's " * 50_000, "", "", "", "", True))
    base_time = datetime(2024, 3, 31, 2, 30)
    refunds = [
        (
            random_text(),
            random_text(),
            rng.choice([n / -4, None]),
            random_text(),
            base_time + timedelta(n),
        )
        for n in range(150)
    ]
    lines = [
        f"({rng.choice([',', ' , ']).join(map(to_sql_literal, row))}){rng.choice([',', ';', ', '])}"
        for row in customers + refunds
    ]
    data_dir = write_dump_lines(tmp_path, lines)
    expected = [
        ("a.sql", line_no, *row) for line_no, row in enumerate(customers + refunds)
    ]
    assert_rows_equal(
        ingest.dump_load_customers(spark, data_dir), expected[: len(customers)]
    )
    assert_rows_equal(
        ingest.dump_load_refunds(spark, data_dir), expected[len(customers) :]
    )


def test_dump_load_skips_unrelated_lines_and_quarantines_malformed_tuples(
    spark, tmp_path, output_dir
):
    malformed = [
        "('r1','o1',-1.5,'cut",
        "('r1','o1',-1.5,'x',NULL)",
        "('a',now()),",
        "('a'),('b');",
    ]
    ignored = [
        "",
        "INSERT INTO refunds (refund_id) VALUES",
        "-- ('r1','o1',-1.5,'x',NULL),",
        "DROP TABLE refunds;",
        "('r1','o1','-1.5','x',NULL),",
        "('c1','a','b','c','d',1),",
    ]
    edge_cases = [
        "('r2','o2',-2.345,NULL,'soon'),",
        "('r3','o3',12345678901,'NULL','2030-01-02');",
    ]
    data_dir = write_dump_lines(tmp_path / "in", malformed + ignored + edge_cases)
    assert_rows_equal(
        ingest.dump_load_refunds(spark, data_dir, output_dir).drop("path", "line_no"),
        [
            ("r2", "o2", -2.35, None, None),
            ("r3", "o3", None, "NULL", datetime(2030, 1, 2)),
        ],
    )
    quarantine_df = spark.read.parquet(f"{output_dir}/quarantine/dump_refunds")
    assert_rows_equal(
        quarantine_df.select("line_no", "line_text"), enumerate(malformed)
    )
    assert_rows_equal(
        scan_dump_rows(spark, data_dir),
        [("a.sql", "refund", 2), ("a.sql", "broken", 4)],
    )
