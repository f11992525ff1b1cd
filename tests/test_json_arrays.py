"""Large JSON arrays against Python's parser, read in parts of any size."""

import json
import pathlib
import random

import pyarrow as pa
import pytest

from vitrine.sources.json_arrays import _block_elements, array_elements, read_json_array_file, split_array
from vitrine.sources.schemas import LISTING_DOCUMENT


@pytest.fixture()
def part_bytes(spark):
    """Sets the size of the parts in which Spark reads files."""
    yield lambda n: spark.conf.set("spark.sql.files.maxPartitionBytes", n)
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def _value(draw, depth=0):
    # made-up texts full of the characters that structure JSON
    text = lambda: "".join(draw.choices(['"', "\\", ",", "[", "]", "{", "}", "é", " ", "\n", "a", "😀"], k=draw.randint(0, 9)))
    kind = draw.randrange(6 if depth < 3 else 3)
    if kind < 3:
        return draw.choice([None, draw.randrange(99), True, text()])
    if kind == 3:
        return [_value(draw, depth + 1) for _ in range(draw.randrange(4))]
    return {text(): _value(draw, depth + 1) for _ in range(draw.randrange(4))}


@pytest.mark.parametrize("size", ["64", "1000", "128m"])
def test_elements_of_any_array_in_parts_of_any_size(spark, work_dir, part_bytes, size):
    draw, files = random.Random(8), {}
    for i, indent in enumerate([None, None, 2]):
        texts = [json.dumps(_value(draw), ensure_ascii=draw.random() < 0.5, indent=indent) for _ in range(150)]
        gap = "" if i == 0 else "\r\n \t"
        pathlib.Path(work_dir, f"{i}.json").write_text(f"[{gap}{f'{gap},{gap}'.join(texts)}{gap}]{gap}", encoding="utf-8", newline="")
        files[f"{i}.json"] = [None if t == "null" else t for t in texts]
    pathlib.Path(work_dir, "empty.json").write_text(" [ ]\n")
    pathlib.Path(work_dir, "one.json").write_text('﻿["],["]', encoding="utf-8")
    files["one.json"] = ['"],["']
    part_bytes(size)
    got = {}
    for r in array_elements(spark, work_dir).collect():
        got.setdefault(r.file.rsplit("/", 1)[-1], {})[r.position] = r.document
    assert got == {name: dict(enumerate(texts)) for name, texts in files.items()}


def test_one_file_is_read_by_many_tasks(spark, work_dir, part_bytes):
    path = pathlib.Path(work_dir, "array.json")
    path.write_text(json.dumps([{"id": f"X{i}", "title": "a, b"} for i in range(2000)]))
    part_bytes("8192")
    assert spark.read.option("lineSep", ",").text(str(path)).rdd.getNumPartitions() > 5
    for _ in range(2):  # a rerun replaces what the first one wrote
        assert split_array(spark, str(path), f"{work_dir}/out").count() == 2000


def test_documents_survive_failed_fetches_beside_them(spark, work_dir):
    # made-up listings
    pathlib.Path(work_dir, "a.json").write_text('[null,\n {"id": "A", "title": " é, [x] ", "extra": 1},\n null, {"id": "A"}]')
    got = read_json_array_file(spark, work_dir, LISTING_DOCUMENT).select("id", "title").collect()
    assert sorted(map(tuple, got), key=str) == [("A", " é, [x] "), ("A", None)]


def test_elements_leave_a_block_while_it_is_read():
    # made-up array, of which a task never holds more than one batch and the element that it ends in
    text = json.dumps([{"id": i, "title": "a, [b"} for i in range(300)])
    pieces, taken = text.split(","), []

    def batches():
        for start in range(0, len(pieces), 10):
            taken.append(start)
            part = pieces[start:start + 10]
            yield pa.RecordBatch.from_pydict({"file": ["a"] * len(part), "block": [0] * len(part), "in_string": [0] * len(part),
                                              "depth": [0] * len(part), "position": [0] * len(part), "value": part})

    got = []
    for batch in _block_elements(batches()):
        got += batch.column("text").to_pylist()
        assert len(got) >= (len(taken) * 10 - 1) // 3
    assert b",".join(got).decode() == text
