"""Fuzz tests comparing the JSON parsers with Python's `json` module on valid and corrupted input."""

import json
from random import Random

import pytest
from pyspark.sql import functions as F

from castmart.functions.json_text import is_json, read_objects, strings_in
from castmart.plans.ingest.paging import assemble_pulls
from tests.builders import at, frame

INVALID = object()


def random_value(rng: Random, depth: int = 0) -> object:
    type_selector = rng.random()
    if depth > 3 or type_selector < 0.15 * (depth + 1):
        return rng.choice([None, True, 0, -17, 10**20, "", "a", '"]},[', "é😀\\\n"])
    if type_selector < (0.9 if depth == 0 else 0.15 * (depth + 2)):
        return [random_value(rng, depth + 1) for _ in range(rng.randint(0, 3))]
    return {
        key: random_value(rng, depth + 2)
        for key in rng.sample(["id", "ID", "x"], rng.randint(0, 3))
    }


def maybe_corrupt(rng: Random, text: str) -> str:
    offset = rng.randrange(len(text))
    head, tail = text[:offset], text[offset:]
    token = rng.choice([*"[]{},:'\" x0\t", ",[]]", "null"])
    mutations = [
        head,
        tail,
        tail[:-offset],
        tail + head,
        head + tail[1:],
        head + token + tail,
        text + token,
        text * 2,
    ]
    return text if rng.random() < 0.3 else rng.choice(mutations)


def try_parse_json(text: str) -> object:
    try:
        return json.loads(text)
    except ValueError:
        return INVALID


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = Random(1)
    values = (random_value(rng) for _ in range(20_000))
    serialized = (
        json.dumps(value, ensure_ascii=False, indent=rng.choice([None, 1]))
        for value in values
    )
    return sorted({maybe_corrupt(rng, text) for text in serialized})


def test_validation_and_parsing_match_python_json(spark, texts):
    text = F.col("text")
    parsed_df = frame(spark, "text string", zip(texts)).select(
        text, is_json(text), read_objects(text, {"id": "string"}).id
    )
    for source, is_valid, ids in parsed_df.collect():
        value = try_parse_json(source)
        assert is_valid == (value is not INVALID), source
        assert (ids is not None) == isinstance(value, list), source
        for element, actual_id in zip(
            value if ids is not None else [], ids or [], strict=True
        ):
            expected_id = element.get("id") if isinstance(element, dict) else None
            if expected_id is None or type(expected_id) in (str, int):
                assert actual_id == (
                    None if expected_id is None else str(expected_id)
                ), source


def test_assemble_pulls_preserves_page_elements(spark, texts):
    bodies = [*texts[::20], *(f'{{"data": {text}}}' for text in texts[::4])]
    pages_df = frame(
        spark, "stream_pages", [(body, at(0), 0, 200, body) for body in bodies]
    )
    for pull in assemble_pulls(pages_df).collect():
        envelope = try_parse_json(pull.collector)
        assert (pull.outcome != "failed") == isinstance(envelope, dict), pull.collector
        data = envelope.get("data") if isinstance(envelope, dict) else None
        elements = data if isinstance(data, list) else []
        assert json.loads(pull.content) == elements and pull.records == len(
            elements
        ), pull.collector


def test_parses_duplicate_keys_in_mixed_type_arrays_and_rejects_wrapper_injection(
    spark,
):
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    duplicate_keys = (
        '{"id": "3", "title": "x", "title" : " y:", "tags": ["a", {"k": 1, "k": 2}, 5]}'
    )
    texts = [
        f'[{duplicate_keys}, {{"id": "4", "tags": "[\\"b\\"]"}}, 7, "{{\\"id\\": 5}}"]',
        '[1]], "frame end": []}} junk',
    ]
    elements = read_objects(
        F.col("text"), {"id": "string", "title": "string", "tags": "variant"}
    )
    tags = F.transform(elements["tags"], strings_in)
    parsed_df = frame(spark, "text string", zip(texts)).select(
        is_json(F.col("text")), elements.id, elements.title, tags
    )
    assert parsed_df.collect() == [
        (
            True,
            ["3", "4", None, None],
            [" y:", None, None, None],
            [["a"], None, None, None],
        ),
        (False, None, None, None),
    ]
