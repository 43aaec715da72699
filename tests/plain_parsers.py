"""Reference parsers built on the standard `json` and `csv` modules, used to verify the loaders."""

import csv
import io
import json
import re
from collections import Counter, defaultdict
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal

HEADER_FIELDS = ["order_id", "customer_id", "channel", "created_at", "payment_status"]
_JSON_TYPES = {
    str: "string",
    int: "integer",
    Decimal: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


def iso_time(text):
    if re.fullmatch(r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?", text or "", re.ASCII):
        try:
            return datetime.fromisoformat(text)
        except ValueError:
            return None
    return None


def round_to_cents(number):
    context = Context(prec=100, rounding=ROUND_HALF_UP)
    return (
        None if number is None else context.quantize(Decimal(number), Decimal("0.01"))
    )


def amount(text):
    return (
        round_to_cents(text)
        if re.fullmatch(r"[+-]?(\d{1,10}(\.\d*)?|\.\d+)", text or "")
        else None
    )


def flag(text):
    return {"true": True, "1": True, "false": False, "0": False}.get(
        (text or "").lower()
    )


def parse_file_date(path):
    match = re.fullmatch(r"orders_(.{10})\.json", path.rpartition("/")[2])
    timestamp = match and iso_time(match[1])
    return timestamp and timestamp.date()


def parse_json_array(content):
    """Parse a JSON array, returning None if the content is invalid or not an array."""
    try:
        value = json.loads(content, parse_float=Decimal, parse_constant=int)
    except ValueError:
        return None
    return value if type(value) is list else None


def parse_orders(content):
    """Parse the orders in a file, returning None if it is malformed."""

    def is_valid_item(item):
        return (
            type(item) is dict
            and type(item.get("qty")) in (int, type(None))
            and type(item.get("unit_price")) in (int, Decimal, type(None))
        )

    def is_valid_order(row):
        items = row.get("items") if type(row) is dict else False
        return items is None or (type(items) is list and all(map(is_valid_item, items)))

    def str_or_none(value):
        return None if value is None else str(value)

    rows = parse_json_array(content)
    if rows is None or not all(map(is_valid_order, rows)):
        return None
    return [
        {
            **{name: str_or_none(row.get(name)) for name in HEADER_FIELDS},
            "items": [
                {
                    "sku": str_or_none(item.get("sku")),
                    "qty": item.get("qty"),
                    "unit_price": round_to_cents(item.get("unit_price")),
                }
                for item in row.get("items") or []
            ],
        }
        for row in rows
    ]


def order_rows(files):
    for file in sorted(files, key=lambda file: file["path"]):
        if batch_date := parse_file_date(file["path"]):
            for position, row in enumerate(parse_orders(file["content"]) or []):
                yield {
                    **row,
                    "path": file["path"],
                    "order_pos": position,
                    "batch_date": batch_date,
                }


def count_fields(files):
    """Count objects and files by batch date, nesting level, field name and JSON type."""
    field_counts = defaultdict(Counter)
    for file in files:
        batch_date = parse_file_date(file["path"])
        rows = [
            row
            for row in parse_json_array(file["content"]) or []
            if batch_date and type(row) is dict
        ]
        items = [
            item
            for row in rows
            if type(row.get("items")) is list
            for item in row["items"]
        ]
        for level, objects in (("order", rows), ("item", items)):
            for obj in objects:
                for name, value in obj.items() if type(obj) is dict else ():
                    field_counts[batch_date, level, name, _JSON_TYPES[type(value)]][
                        file["path"]
                    ] += 1
    return [
        (*key, path_counts.total(), len(path_counts))
        for key, path_counts in field_counts.items()
    ]


def parse_csv_rows(files, columns, **converters):
    csv.field_size_limit(2**31 - 1)
    for file in files:
        reader = csv.reader(io.StringIO(file["content"], newline=""))
        header, *records = [record for record in reader if record] or [[]]
        for record_no, record in enumerate(records, 1):
            if len(record) <= len(header):
                fields = dict(zip(header, record))
                row = {name: fields.get(name) or None for name in columns}
                row |= {
                    name: convert(row[name]) for name, convert in converters.items()
                }
                yield {"path": file["path"], "record_no": record_no, **row}
