"""Profiles of JSON event properties."""

from __future__ import annotations

import os

from linecraft.operators.events import props_profile
from linecraft.plans import events
from tests.builders import rows_of
from tests.oracle import assert_same_rows


def test_mixed_kinds_missing_keys_and_text_that_is_no_object(spark):
    props = {
        "view": ['{"k": 5, "K": "5", "": null}', '{"k": 5.0}', '{"k": "x", "k": "y"}', '{"k": null}', '{"k": [1, {"a": 2}]}',
                 '{"k": {"k": 1}}', '{"k": true}', "{}", None, "", "[1]", "7", "null", '{"k": 1', "{'k': 1}", '{"k": 1} x',
                 '{"k": 1}, {"k": 1}', '{"k": NaN}', '{"k": -1e9}'],
        None: ['{"z": false}', "nothing"],
        "quiet": ["[]"],
    }
    rows = [(kind, text) for kind, texts in props.items() for text in texts]
    got = rows_of(props_profile(spark.createDataFrame(rows, "event_type string, props string")).fillna("none", ["event_type"]))
    assert got == [
        ("none", "z", 2, 1, 0, 1, 0, 0, 0, 0),
        ("view", "", 19, 1, 1, 0, 0, 0, 0, 0),
        ("view", "K", 19, 1, 0, 0, 0, 1, 0, 0),
        ("view", "k", 19, 8, 1, 1, 3, 1, 1, 1),
    ]


def test_against_duckdb(spark, data_root):
    for folder in ("sf0.001", "odd"):
        tables = os.path.join(data_root, folder)
        assert assert_same_rows(events.event_props_profile(spark, tables), events.EVENT_PROPS_PROFILE_SQL, tables) > 0
