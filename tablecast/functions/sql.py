"""The feature functions under fixed names, callable from SQL text.

They are SQL functions, not Python ones: Catalyst inlines their bodies, so they
can be nested, used as grouping keys and inside ``SQLTransformer`` statements,
and they run inside generated code like any built-in expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Names and meanings of the SQL-callable feature functions (name, signature, body).
FUNCTIONS: list[tuple[str, str, str]] = [
    (
        "convertDouble",
        "(x DOUBLE) RETURNS INT",
        "CASE WHEN x IS NULL OR isnan(x) THEN 0 "
        "ELSE CAST(greatest(least(x, 2147483647D), -2147483648D) AS INT) END",
    ),
    (
        "convertNumberToIntOrZero",
        "(s STRING) RETURNS INT",
        "coalesce(CASE WHEN s RLIKE '\\\\A[+-]?[0-9]+\\\\z' THEN try_cast(s AS INT) END, 0)",
    ),
    (
        "extractTitle",
        "(name STRING) RETURNS STRING",
        "CASE WHEN instr(name, ', ') > 0 "
        "AND instr(substr(name, instr(name, ', ') + 2), '. ') > 1 "
        "THEN substr(substr(name, instr(name, ', ') + 2), 1, "
        "instr(substr(name, instr(name, ', ') + 2), '. ') - 1) END",
    ),
    (
        "convertEmbarked",
        "(embarked STRING) RETURNS INT",
        "CASE WHEN embarked = 'S' THEN 1 WHEN embarked = 'C' THEN 2 "
        "WHEN embarked = 'Q' THEN 3 ELSE 1 END",
    ),
    ("pClass1", "(pclass STRING) RETURNS BOOLEAN", "pclass <=> '1'"),
    ("pClass2", "(pclass STRING) RETURNS BOOLEAN", "pclass <=> '2'"),
    ("embarkedC", "(embarked STRING) RETURNS BOOLEAN", "embarked <=> 'C'"),
    ("embarkedQ", "(embarked STRING) RETURNS BOOLEAN", "embarked <=> 'Q'"),
    ("hasFamily", "(sibsp INT, parch INT) RETURNS BOOLEAN", "sibsp + parch > 0"),
    ("child", "(age INT) RETURNS BOOLEAN", "age < 16"),
    (
        "male",
        "(sex STRING, age INT) RETURNS BOOLEAN",
        "CASE WHEN age IS NOT NULL THEN age >= 16 AND sex <=> 'male' END",
    ),
    (
        "female",
        "(sex STRING, age INT) RETURNS BOOLEAN",
        "CASE WHEN age IS NOT NULL THEN age >= 16 AND sex <=> 'female' END",
    ),
]


def register_functions(spark: SparkSession) -> list[str]:
    """Create (or replace) the feature functions as session-scoped SQL functions."""
    for name, signature, body in FUNCTIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{signature} RETURN {body}")
    return [name for name, _, _ in FUNCTIONS]


def run_sql(spark: SparkSession, text: str, **tables: DataFrame) -> DataFrame:
    """Name each DataFrame as a temporary view, then run ``text`` over them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)
