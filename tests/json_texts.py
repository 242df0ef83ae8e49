"""Hypothesis strategies for JSON with duplicate keys and values of every type, some of it deliberately malformed."""

import json

from hypothesis import Phase, settings
from hypothesis import strategies as st

# Each example contains a few hundred JSON strings and runs several Spark jobs.
FEW_EXAMPLES = settings(
    max_examples=2,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)

_KEYS = ["dashboard_id", "creator", "user_name", "lifecycle_status", "source", ":", "1"]
_STRINGS = ["", "a", "é\n", '"\\', ":1:", "12", "true", "{}", "[1]"]
_SCALARS = [
    "null",
    "true",
    "false",
    "0",
    "-0",
    "12",
    "1.50",
    "-2E+3",
    "1e999",
    "9" * 40,
    '"😀"',
]
_SCALARS += map(json.dumps, _STRINGS)
_CORRUPTION_TOKENS = [
    "",
    ",",
    "]",
    "}",
    '"',
    "\\",
    "1",
    ":",
    "'",
    ",null]}",
    " x",
    "\x01",
    "-",
    "/**/",
]


def _random_object(random, depth):
    members = (
        f'"{random.choice(_KEYS)}": {_random_value(random, depth)}'
        for _ in range(random.randrange(5))
    )
    return "{" + ",".join(members) + "}"


def _random_array(random, depth):
    generators = random.choices(
        [_random_object, _random_value], [9, 1], k=random.randrange(4)
    )
    return "[" + " ,".join(generate(random, depth) for generate in generators) + "]"


def _random_value(random, depth):
    if depth and random.random() < 0.4:
        return random.choice([_random_object, _random_object, _random_array])(
            random, depth - 1
        )
    return random.choice(_SCALARS)


def _random_page(random, depth):
    members = [
        f'"dashboards":{_random_array(random, depth)}',
        f'"next_page_token":{_random_value(random, 1)}',
    ]
    members += [f'"dashboards":{_random_value(random, 1)}'] * (random.random() < 0.1)
    return "{" + ",".join(random.sample(members, len(members))) + "}"


def _json_text_strategy(generate):
    def generate_fuzzed_json(random):
        text = generate(random, 2)
        position = random.choice([len(text), random.randrange(len(text))])
        corrupted = (
            text[:position]
            + random.choice(_CORRUPTION_TOKENS)
            + text[position + random.randrange(2) :]
        )
        return corrupted if random.random() < 0.4 else text

    return st.randoms(use_true_random=True).map(
        lambda random: (generate_fuzzed_json(random) for _ in range(500))
    )


page_bodies = _json_text_strategy(_random_page)
record_files = _json_text_strategy(_random_array)
