"""Randomly mutated bodies through validation and parsing, against the plain rules."""

import json
import random

import brute
from ringlake.functions.codec import parse_records

FIELDS = ["playerId", "timestamp", "gameTitle", "character", "zone", "ringsCollected", "currentScore", "eventType"]
VALUES = ['"p1"', '""', "7", "-3", "0", "1.0", "1.5", "1e3", "-0.0", "3000000000", "2147483647", "2147483648",
          "true", "null", '"5"', "[1,2]", '{"a":{"b":[]}}', '"\\u00e9\\u0020x"', '"café"', '"tab\\there"',
          "12345678901234567890", '"}"', '"\\"quoted\\""']
JUNK = [" ", "\n", "\t", "\r", " ", " ", "x", "}", "{", "]", ",", '"', "\\", "NaN", "//", "'"]


def _body(rnd: random.Random) -> str:
    """A made-up request body: an event object, often damaged."""
    names = [f for f in FIELDS if rnd.random() < 0.85]
    if rnd.random() < 0.2:
        names.append(rnd.choice(FIELDS))
    if rnd.random() < 0.2:
        names.append(rnd.choice(["extra", "PlayerId", "nested", "zone "]))
    rnd.shuffle(names)
    sep = rnd.choice([",", ", ", ",\n  "])
    colon = rnd.choice([":", ": ", " : "])
    members = [f'"{n}"{colon}{rnd.choice(VALUES) if rnd.random() < 0.4 else _good(n, rnd)}' for n in names]
    text = "{" + sep.join(members) + "}"
    r = rnd.random()
    if r < 0.1:
        cut = rnd.randrange(len(text))
        text = text[:cut]
    elif r < 0.2:
        pos = rnd.randrange(len(text) + 1)
        text = text[:pos] + rnd.choice(JUNK) + text[pos:]
    elif r < 0.3:
        text = rnd.choice(JUNK) + text if rnd.random() < 0.5 else text + rnd.choice(JUNK)
    elif r < 0.35:
        text = "[" + text + "]"
    elif r < 0.4:
        text = text + text
    return text


def _good(name: str, rnd: random.Random) -> str:
    if name in ("ringsCollected", "currentScore"):
        return str(rnd.randrange(0, 100000))
    return json.dumps(rnd.choice(["p1", "2026-03-02T00:00:00.000Z", "Orbit Dash", "Vex", "Sky Tram", "GAME_OVER"]))


def test_fuzzed_bodies_quarantine_is_the_complement(spark):
    from ringlake.operators.logs import quarantine_bad_records
    rnd = random.Random(99)
    bodies = [_body(rnd) for _ in range(3000)]
    log = spark.createDataFrame([(None, b.encode("utf-8"), 0, i, None) for i, b in enumerate(bodies)],
                                "key binary, value binary, partition int, offset long, log_time timestamp")
    kept = {r.offset for r in parse_records(log, ["offset"]).collect()}
    bad = {r.offset: r.reason for r in quarantine_bad_records(log).collect()}
    assert kept.isdisjoint(bad) and len(kept) + len(bad) == len(bodies)
    for i, reason in bad.items():
        assert reason == brute.drop_reason(bodies[i]), bodies[i]
