"""Column functions and their SQL-callable twins on hand-built edge cases."""

from __future__ import annotations

import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import IntegerType, LongType, StringType

from tablecast.functions import columns as C
from tablecast.functions.sql import register_functions


def one_column(spark, values, ddl):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, x {ddl}")


def ordered(df, expr):
    return [r[0] for r in df.orderBy("i").select(expr).collect()]


def test_truncate_or_zero(spark):
    df = one_column(spark, [34.5, 0.83, -1.9, float("nan"), 1e12, None, -1e12], "double")
    assert ordered(df, C.truncate_or_zero("x")) == [34, 0, -1, 0, 2147483647, 0, -2147483648]


def test_truncate_or_zero_rejects_non_numeric_text(spark):
    df = one_column(spark, ["abc"], "string")
    if spark.conf.get("spark.sql.ansi.enabled") == "true":
        with pytest.raises(PySparkException):
            df.select(C.truncate_or_zero("x")).collect()


def test_parse_int_or_zero(spark):
    good = one_column(spark, ["12", "+7", "-3"], "string")
    assert ordered(good, C.parse_int_or_zero("x", StringType())) == [12, 7, -3]
    bad = one_column(
        spark, ["12.5", "65.0", "1e3", "NA", "2147483648", " 12", "12 ", "", None, "12\n", "٣"], "string"
    )
    assert ordered(bad, C.parse_int_or_zero("x", StringType())) == [0] * 11


def test_parse_int_passes_integers(spark):
    ints = one_column(spark, [5, None, -2], "int")
    assert ordered(ints, C.parse_int_or_zero("x", IntegerType())) == [5, 0, -2]
    longs = one_column(spark, [5, 3_000_000_000], "bigint")
    assert ordered(longs, C.parse_int_or_zero("x", LongType())) == [5, 0]


def test_extract_title(spark):
    # Made-up names exercising the separators.
    names = [
        "A, Mr. B",
        "A, the Countess. of B",
        "St. A, Dr. B. C",
        "Mr. B",
        "A, B",
        None,
        "Sur, Mrs Hal A. (Ann)",
        "A, . B",
        "  Ørsted, Fru. Åse",
        "A,Mr. B",
    ]
    df = one_column(spark, names, "string")
    assert ordered(df, C.extract_title("x")) == [
        "Mr", "the Countess", "Dr", None, None, None, "Mrs Hal A", None, "Fru", None,
    ]


def test_map_codes(spark):
    df = one_column(spark, ["S", "C", "Q", "c", None, " Q", "Southampton"], "string")
    assert ordered(df, C.map_codes("x", {"S": 1, "C": 2, "Q": 3}, 1)) == [1, 2, 3, 1, 1, 1, 1]


def test_indicators_and_flags(spark):
    df = one_column(spark, [None, "1", "2"], "string")
    assert ordered(df, C.equals_text("x", "1")) == [False, True, False]
    fam = spark.createDataFrame([(0, 0, 0), (1, 0, 1), (2, None, 1)], "i int, a int, b int")
    assert ordered(fam, C.has_family("a", "b")) == [False, True, None]
    ages = one_column(spark, [15, 16, None], "int")
    assert ordered(ages, C.is_child("x")) == [True, False, None]
    people = spark.createDataFrame(
        [(0, "male", 16), (1, "male", 15), (2, None, 30), (3, "female", None), (4, "Male", 40)],
        "i int, sex string, age int",
    )
    assert ordered(people, C.is_adult_of_sex("sex", "age", "male")) == [True, False, False, None, False]
    assert ordered(people, C.is_adult_of_sex("sex", "age", "female")) == [False, False, False, None, False]


def test_targets_and_predictions(spark):
    df = one_column(spark, [math.log(101), -math.log(101), 0.0], "double")
    restored = ordered(df, C.restore_target("x"))
    assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(restored, [100, 100, 0]))
    preds = one_column(spark, [0.0, 0.2, -1.0, float("nan"), None], "double")
    assert ordered(preds, C.binarize_prediction("x")) == [0, 1, 0, 0, None]
    prices = one_column(spark, [0, -1, None, 99], "bigint")
    logs = ordered(prices, C.log_target("x"))
    assert logs[0] == 0.0 and logs[1] is None and logs[2] is None and math.isclose(logs[3], math.log(100))


def test_sql_functions_match_columns(spark):
    register_functions(spark)
    people = spark.createDataFrame(
        # Made-up passenger rows with missing and odd values.
        [
            (1, "A, Mr. B", "male", 34.9, 1, 0, 1, "S"),
            (2, None, None, None, None, 1, 2, None),
            (3, "C, Miss. D", "female", 0.83, 0, 0, 3, "c "),
            (4, "E F", " female", float("nan"), 0, 2, 1, "Q"),
        ],
        "PassengerId long, Name string, Sex string, Age double, SibSp int, Parch int, Pclass int, Embarked string",
    )
    people.createOrReplaceTempView("people")
    via_sql = spark.sql(
        """SELECT PassengerId, extractTitle(Name) t, convertEmbarked(Embarked) p, convertDouble(Age) a,
                  child(convertDouble(Age)) c, male(Sex, convertDouble(Age)) m,
                  female(Sex, convertDouble(Age)) f, hasFamily(SibSp, Parch) h,
                  pClass1(Pclass) p1, pClass2(Pclass) p2, embarkedQ(Embarked) q, embarkedC(Embarked) e
           FROM people ORDER BY PassengerId"""
    ).collect()
    age = C.truncate_or_zero("Age")
    via_columns = people.orderBy("PassengerId").select(
        "PassengerId",
        C.extract_title("Name"),
        C.map_codes("Embarked", {"S": 1, "C": 2, "Q": 3}, 1),
        age,
        C.is_child(age),
        C.is_adult_of_sex("Sex", age, "male"),
        C.is_adult_of_sex("Sex", age, "female"),
        C.has_family("SibSp", "Parch"),
        C.equals_text("Pclass", "1"),
        C.equals_text("Pclass", "2"),
        C.equals_text("Embarked", "Q"),
        C.equals_text("Embarked", "C"),
    ).collect()
    assert [tuple(r) for r in via_sql] == [tuple(r) for r in via_columns]
    nulls = spark.sql("SELECT child(NULL) c, male('male', NULL) m, female(NULL, NULL) f").first()
    assert tuple(nulls) == (None, None, None)


def test_sql_functions_group_and_nest(spark):
    register_functions(spark)
    df = spark.createDataFrame([(1.0,), (20.0,), (None,), (15.9,)], "Age double")
    df.createOrReplaceTempView("ages")
    rows = spark.sql(
        "SELECT child(convertDouble(Age)) k, count(*) n FROM ages GROUP BY child(convertDouble(Age))"
    ).collect()
    assert {r.k: r.n for r in rows} == {True: 3, False: 1}
    plan = spark.sql("SELECT convertNumberToIntOrZero(' 5') v").first()
    assert plan.v == 0
    assert "PythonUDF" not in spark.sql("SELECT child(convertDouble(Age)) FROM ages")._jdf.queryExecution().toString()
