"""Event funnels and JSON profiles against plain Python."""

import json
import random
from collections import Counter
from datetime import datetime, timedelta

from shelfwise.operators.activity import funnel, profile_json

STEPS = ("signup", "view", "click", "purchase")


def _longest(events):
    """All chains of one user, step by step: the greatest length, and the earliest end of that length."""
    chains = [(t, t) for t, kind in events if kind == STEPS[0]]
    result = None
    for length, step in enumerate(STEPS[1:] + (None,), 1):
        if not chains:
            return result
        result = length, min(end for _, end in chains)
        chains = [(s, t) for s, end in chains for t, kind in events if kind == step and end < t <= s + timedelta(hours=24)]
    return result


def test_funnel_against_all_chains(spark):
    random.seed(8)
    start = datetime(2025, 3, 29, 22)
    rows = []
    for user in [1] * 12 + list(range(2, 30)):
        for _ in range(random.randrange(1, 14)):
            rows.append((user, start + timedelta(hours=random.randrange(0, 80, 4)), random.choice([*STEPS, "error", "Signup"])))
    rows += [(40, start, "signup"), (40, start, "view"), (41, start, "signup"), (41, start + timedelta(hours=24), "view")]
    rows += [(42, start, "signup"), (42, start + timedelta(hours=24, microseconds=1), "view"), (None, start, "signup"), (43, None, "signup")]
    rows += rows[:20]
    got = funnel(spark.createDataFrame(rows, "user_id long, ts timestamp_ntz, event_type string"))
    events = {u: [(t, k) for v, t, k in rows if v == u and t] for u, _, _ in rows if u is not None}
    want = {(u, *best) for u, e in events.items() if (best := _longest(e))}
    assert {tuple(r) for r in got.collect()} == want


# Made-up texts, most of them broken on purpose.
TEXTS = [
    None, "", " ", "{}", " {} ", "[]", "1", "1 2", "1,2", "1]", "1],[2", '{"a":1}}', '{"a":1} x', '{"a":1},"b":2', '1,"b":2', "null", "nul", "NaN",
    '{"a":NaN}', "01", '{"a":01}', "{'a':1}", '{"a":1,}', '"a\tb"', '"ok"', '{"a":1,"a":2}', '{"b":{"x":1,"x":2}}', '{"\\u0061":1,"a":2}',
    '{"\\u0061":1.5,"b":"x","c":[1],"d":{},"e":true,"f":null,"g":1e400}', '{"":1}', '{"é b":"日本"}', "﻿{}", "\x0b1", "\n1\r", "-", "+1", ".5", "{", "}",
]


def _kind(value):
    names = {str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array"}
    return names.get(type(value), "number")


def _entries(text):
    def once(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated name")
        return dict(pairs)

    def refuse(name):
        raise ValueError(name)

    if text is None:
        return [(None, "missing")]
    try:
        value = json.loads(text, object_pairs_hook=once, parse_constant=refuse)
    except ValueError:
        return [(None, "invalid")]
    if not isinstance(value, dict):
        return [(None, "not an object")]
    return [(k, _kind(v)) for k, v in value.items()] or [(None, "empty")]


def test_json_profile_against_the_standard_parser(spark):
    texts = TEXTS + ['{"k": 1}'] * 30 + TEXTS[5:9]
    got = profile_json(spark.createDataFrame([(t,) for t in texts], "props string"), "props")
    assert {(r.field, r.kind): r.rows for r in got.collect()} == Counter(e for t in texts for e in _entries(t))
