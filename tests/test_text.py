"""Text folding: case, accents and the stroked d, as the source database compares text."""

from __future__ import annotations

from pyspark.sql import functions as F

from merchflow.functions.text import ACCENTED, BASE_LETTERS, contains_term, fold, fold_key


def test_table_is_aligned():
    assert len(ACCENTED) == len(BASE_LETTERS)
    assert dict(zip(ACCENTED, BASE_LETTERS))["ị"] == "i"
    assert dict(zip(ACCENTED, BASE_LETTERS))["ư"] == "u"


def test_fold_vietnamese(spark):
    rows = [("Đỗ Thị Thảo",), ("Lý Văn Phương",), ("Cần Thơ",), ("Nước cân bằng",), ("é",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(fold(F.col("s"))).collect()]
    assert got == ["do thi thao", "ly van phuong", "can tho", "nuoc can bang", "e", None]


def test_equality_key_ignores_trailing_but_not_leading_spaces(spark):
    df = spark.createDataFrame([("Lan Anh ",), (" Lan Anh",), ("LAN ÁNH",)], "s string")
    keys = [r[0] for r in df.select(fold_key(F.col("s"))).collect()]
    assert keys[0] == keys[2] != keys[1]


def test_search_is_literal_and_trimmed(spark):
    df = spark.createDataFrame([("50%_off",), ("50 off",), (None,)], "s string")
    assert [r[0] for r in df.select(contains_term("s", " 50%_ ")).collect()] == [True, False, False]
