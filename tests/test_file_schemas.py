"""Schemas of many files in one go, against Spark's reader of each file alone. All files are made up."""

from __future__ import annotations

import os

from tidemark.session import scratch_dir
from tidemark.sources.paths import literal_path
from tidemark.sources.schemas import file_schemas

JSON = {
    "a.json": '{"a":1,"b":"x","c":null,"d":1.5,"e":[1,2],"f":{"g":true,"h":"s"},"i":12345678901234567890123}\n{"a":2,"b":"3","z":"2024-01-01"}\n',
    "b.[1].JSON": '{"a":"1","b":2.25}\n{"a":7,"b":2}\n\n', "empty.json": ""}


def test_equals_reading_each_file(spark):
    root = scratch_dir(spark, "schemas")
    os.makedirs(f"{root}/raw")
    for name, text in JSON.items():
        with open(f"{root}/raw/{name}", "w", encoding="utf-8") as file:
            file.write(text)
    with open(f"{root}/raw/c.csv", "w", encoding="utf-8", newline="") as file:
        file.write('Pay ID,"say ""a"",\nb",payId\n1,2,3\n')
    kinds = "cast(1 as int) i, 1L l, 1.5D d, 1.25 n, 'x' s, date'2024-01-01' day, timestamp_ntz'2024-01-01' t, timestamp'2024-01-01' z, true f, array(1) a, struct(1 as x) o"
    spark.sql(f"select {kinds}").coalesce(1).write.parquet(f"{root}/parts")
    part = next(f"parts/{f}" for f in os.listdir(f"{root}/parts") if f.endswith(".parquet"))
    names = [*(f"raw/{n}" for n in JSON), "raw/c.csv", part, "raw/notes.txt"]
    formats = ["json"] * 3 + ["csv", "parquet", None]
    files = spark.createDataFrame(list(zip(range(6), names, formats)), "file_id bigint, path string, file_format string")
    found: dict = {}
    for r in file_schemas(files, root).collect():
        found.setdefault(r.file_id, {})[r.column_name] = r.data_type
    for i in (0, 1):
        assert found[i] == dict(spark.read.json(literal_path(f"{root}/{names[i]}")).dtypes)
    assert found[3] == {"pay_id": "string", "say_a_b": "string", "pay_id_2": "string"}
    assert found[4] == dict(spark.read.parquet(f"{root}/{part}").dtypes)
    assert set(found) == {0, 1, 3, 4}
