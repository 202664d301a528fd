import json

import pytest

from barspark.plans import extensions, queries
from barspark.schemas import INDICATOR_KEY
from barspark.sources.inputs import read_input
from tests.support import MONDAY, assert_same_rows, make_input_df, records, values

parametrize_datasets = pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])


def get_indicator_key(row):
    return tuple(row[name] for name in INDICATOR_KEY)


def parse_raw_json_fields(payload):
    """Yield (name, value) pairs from a compact JSON object, decoding strings and nulls and leaving the rest as raw text."""
    decoder, position = json.JSONDecoder(), 1
    while position < len(payload) - 1:
        name, colon_index = decoder.raw_decode(payload, position)
        value, end = decoder.raw_decode(payload, colon_index + 1)
        yield name, (
            value
            if value is None or isinstance(value, str)
            else payload[colon_index + 1 : end]
        )
        position = end + 1


def merge_updates_sequentially(updates):
    fields_by_key = {}
    for update in sorted(records(updates), key=lambda row: row["update_id"]):
        fields = {
            name: (text, update["update_id"])
            for name, text in parse_raw_json_fields(update["payload"])
        }
        fields_by_key.setdefault(get_indicator_key(update), {}).update(fields)
    return fields_by_key


@parametrize_datasets
def test_merged_fields_match_sequential_updates(spark, request, folder):
    folder = request.getfixturevalue(folder)
    expected = [
        {
            **dict(zip(INDICATOR_KEY, key)),
            "field": name,
            "field_value": text,
            "update_id": update_id,
        }
        for key, fields in merge_updates_sequentially(
            read_input(spark, folder, "extension_updates")
        ).items()
        for name, (text, update_id) in (fields or {None: (None, None)}).items()
    ]
    assert_same_rows(queries.extension_merge(spark, folder), expected)


def test_overlapping_out_of_order_batches_preserve_json_types_and_match_single_batch(
    spark, awkward_dir, warehouse
):
    updates = read_input(spark, awkward_dir, "extension_updates")
    for batch_filter in ("update_id % 3 = 2", "update_id % 2 = 0", "update_id % 3 < 2"):
        extensions.merge_updates(warehouse, updates.where(batch_filter))

    expected = {}
    for update in sorted(records(updates), key=lambda row: row["update_id"]):
        expected.setdefault(get_indicator_key(update), {}).update(
            json.loads(update["payload"])
        )
    stored_df = warehouse.extensions.read()
    assert {
        get_indicator_key(row): json.loads(row["payload"]) for row in records(stored_df)
    } == expected
    assert_same_rows(
        extensions.explode_extension_fields(stored_df),
        queries.extension_merge(spark, awkward_dir),
    )
    assert_same_rows(
        extensions.collect_extension_data(stored_df),
        extensions.collect_extension_data(updates),
    )


def test_whitespace_between_json_fields_is_ignored(spark, warehouse):
    payloads = [' {\n "a" : [1, 2] ,\t"b" : " x " } ', "{ }"]
    rows = [
        {
            "update_id": update_id,
            "symbol": "A",
            "timeframe": "5m",
            "ts": MONDAY,
            "payload": payload,
        }
        for update_id, payload in enumerate(payloads)
    ]
    extensions.merge_updates(warehouse, make_input_df(spark, "extension_updates", rows))
    fields = extensions.explode_extension_fields(warehouse.extensions.read())
    assert values(fields, "field", "field_value") == [("a", "[1, 2]"), ("b", " x ")]
