"""Raw files read record by record: sound ones with their types, damaged ones with their text."""

import datetime as dt
import os

from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructType

from cadenza.sources.files import csv_records, import_records, json_records

SCHEMA = StructType().add("id", LongType()).add("note", StringType()).add("day", DateType()).add("n", IntegerType())


def test_csv_records(spark, scratch):
    """Made-up records with every sign that could end a field early."""
    lines = ['id,note,day,n', '1,"a ""b"", c\\",2024-01-31,5', '2,"",,', '3,,2024-02-30,1', '4," x\r\ny\n",2024-01-01,x', '5,a', '6,"p\nq",2024-01-01,1,9', '7,\\,,2']
    with open(os.path.join(scratch, "in.csv"), "w", newline="") as f:
        f.write("\n".join(lines))
    sound, damaged = import_records(csv_records(spark, os.path.join(scratch, "in.csv"), SCHEMA), os.path.join(scratch, "out"))
    assert sorted(map(tuple, sound.collect())) == [(1, 'a "b", c\\', dt.date(2024, 1, 31), 5), (2, "", None, None), (7, "\\", None, 2)]
    assert sorted((r.id, r.fault, r.record) for r in damaged.collect()) == [(3, "day", lines[3]), (4, "n", lines[4]), (5, "fields", lines[5]), (6, "fields", lines[6])]


def test_json_records(spark, scratch):
    """Made-up files: an array with sound and damaged objects, an empty array, and a file cut off half-way."""
    texts = ['[{"id":1,"note":" a\\n\\"b\\" ","day":"2024-01-31"},\n{"id":2,"day":"2024-02-30","more":[1,2]},{"id":3,"n":"x1"},{"id":4,"note":""}]', "[]", '[{"id":5},{"id"']
    for k, text in enumerate(texts):
        with open(os.path.join(scratch, f"{k}.json"), "w") as f:
            f.write(text)
    sound, damaged = import_records(json_records(spark, os.path.join(scratch, "*.json"), SCHEMA), os.path.join(scratch, "out"))
    assert sorted(map(tuple, sound.collect())) == [(1, ' a\n"b" ', dt.date(2024, 1, 31), None), (4, "", None, None)]
    found = {r.fault: r.record for r in damaged.collect()}
    assert found == {"day": '{"id":2,"day":"2024-02-30","more":[1,2]}', "n": '{"id":3,"n":"x1"}', "json": texts[2]}
