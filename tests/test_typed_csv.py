"""Column types found from the values of CSV files."""

import datetime as dt

from tablework.sources.typed_csv import csv_column_types, import_csv_folder
from tests.test_plans import plan


def test_types_fit_every_value(spark, tmp_path):
    columns = {
        "int": ["12", "-7", ""], "big": ["2147483648", "1", "2"], "double": ["1", "2.5e-3", "NaN"], "day": ["2024-02-29", "", "2023-01-01"],
        "moment": ["2024-02-29", "2023-01-01T10:20:30.5", "2023-01-01 10:20"], "truth": ["true", "FALSE", ""], "comma": ["1,5", "2", "3"],
        "no_day": ["2023-02-29", "2023-02-28", ""], "spaced": [" 1", "2", "3"], "none": ["", "", ""], "text": ['say "a"\nb', "x,y ", "é"],
        "huge": ["9223372036854775808", "1", "1"],
    }
    lines = [",".join(columns)] + [",".join('"' + v.replace('"', '""') + '"' if v else "" for v in row) for row in zip(*columns.values())]
    (tmp_path / "all kinds+1.csv").write_text("\n".join(lines) + "\n")
    (tmp_path / "few.csv").write_text("a,int\n1,x\n")
    (tmp_path / "empty.csv").write_text("a\n")
    spark.createDataFrame([(i, None if i else "") for i in range(5)], "n int, t string").repartition(3).write.option("header", True).csv(f"{tmp_path}/parts.csv")
    types = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in import_csv_folder(spark, str(tmp_path)).collect()}
    kinds = ["int", "bigint", "double", "date", "timestamp", "boolean", "string", "string", "string", "string", "string", "double"]
    for i, ((name, values), kind) in enumerate(zip(columns.items(), kinds), 1):
        assert types.pop(("all kinds+1", name)) == (i, kind, 3, sum(v != "" for v in values)), name
    assert types == {("few", "a"): (1, "int", 1, 1), ("few", "int"): (2, "string", 1, 1), ("empty", "a"): (1, "string", 0, 0),
                     ("parts", "n"): (1, "int", 5, 5), ("parts", "t"): (2, "string", 5, 0)}
    rows = spark.table("`all kinds+1`").orderBy("big").collect()
    assert [r["text"] for r in rows] == ["x,y ", "é", 'say "a"\nb'] and rows[2]["day"] == dt.date(2024, 2, 29)
    assert [r["moment"] for r in rows] == [dt.datetime(2023, 1, 1, 10, 20, 30, 500000), dt.datetime(2023, 1, 1, 10, 20), dt.datetime(2024, 2, 29)]
    assert spark.table("parts").count() == 5


def test_a_folder_without_files(spark, tmp_path):
    assert csv_column_types(spark, str(tmp_path)).count() == 0


def test_no_file_is_read_with_more_columns_than_it_has(spark, tmp_path):
    (tmp_path / "narrow.csv").write_text("a\n1\n")
    (tmp_path / "wide.csv").write_text("a,b\n1,2\n")
    text = plan(csv_column_types(spark, str(tmp_path)))
    assert "ReadSchema: struct<c0:string>" in text and "ReadSchema: struct<c0:string,c1:string>" in text
