"""Feature derivation and encoding for the three learning jobs.

Stateless derivations are plain projections (one ``select``); stateful ones
(vocabularies, one-hot slots) are stock ``pyspark.ml`` estimators so that they
are learned inside each cross-validation fold. The transformers defined here
only build Column expressions, so a fitted pipeline runs entirely in the JVM
and applies unchanged to a streaming DataFrame.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Transformer
from pyspark.ml.feature import OneHotEncoder, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType
from pyspark.sql.window import Window

from tablecast.functions.columns import (
    equals_text,
    has_family,
    is_adult_of_sex,
    is_child,
    parse_int_or_zero,
    truncate_or_zero,
)

# ---------------------------------------------------------------- passengers

# The survival model's inputs, in the order the feature vector lists them.
PASSENGER_FEATURES = [
    "pClass1",
    "pClass2",
    "child",
    "male",
    "female",
    "Age2",
    "hasFamily",
    "Fare2",
    "embarkedQ",
    "embarkedC",
]

# Ports of embarkation and their integer codes; anything else maps to 1.
PORT_CODES = {"S": 1, "C": 2, "Q": 3}
PORT_DEFAULT = 1


def passenger_feature_columns(age_fill: int = 0) -> dict[str, Column]:
    """The ten derived survival features as named Column expressions.

    Age and fare become whole numbers (NULL and NaN give ``age_fill``/0), so a
    missing age counts as a child; the sex flags compare exact text.
    """
    age = F.col("Age").cast("double")
    age2 = F.when(age.isNull() | F.isnan(age), F.lit(age_fill)).otherwise(truncate_or_zero(age))
    return {
        "child": is_child(age2),
        "male": is_adult_of_sex("Sex", age2, "male"),
        "female": is_adult_of_sex("Sex", age2, "female"),
        "Age2": age2,
        "Fare2": truncate_or_zero("Fare"),
        "hasFamily": has_family("SibSp", "Parch"),
        "pClass1": equals_text("Pclass", "1"),
        "pClass2": equals_text("Pclass", "2"),
        "embarkedQ": equals_text("Embarked", "Q"),
        "embarkedC": equals_text("Embarked", "C"),
    }


def derive_passenger_features(df: DataFrame, age_fill: int = 0) -> DataFrame:
    """Keep every column and append the ten survival features."""
    return df.withColumns(passenger_feature_columns(age_fill))


class PassengerFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage appending the ten survival features (a pure projection)."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return derive_passenger_features(dataset)


def feature_assembler(inputs: Sequence[str], output: str = "features") -> VectorAssembler:
    """Concatenate numeric, boolean and vector columns in order; a NULL fails the row."""
    return VectorAssembler(inputCols=list(inputs), outputCol=output, handleInvalid="error")


# -------------------------------------------------------------------- houses

# The 32 numeric house inputs coerced to integers, in feature-vector order.
HOUSE_INT_COLUMNS = [
    "LotFrontage",
    "LotArea",
    "YearBuilt",
    "MasVnrArea",
    "BsmtFinSF1",
    "BsmtFinSF2",
    "BsmtUnfSF",
    "TotalBsmtSF",
    "FirstFlrSF",
    "SecondFlrSF",
    "LowQualFinSF",
    "GrLivArea",
    "BsmtFullBath",
    "BsmtHalfBath",
    "FullBath",
    "HalfBath",
    "BedroomAbvGr",
    "KitchenAbvGr",
    "TotRmsAbvGrd",
    "Fireplaces",
    "GarageYrBlt",
    "GarageCars",
    "GarageArea",
    "WoodDeckSF",
    "OpenPorchSF",
    "EnclosedPorch",
    "ThreeSsnPorch",
    "ScreenPorch",
    "PoolArea",
    "MoSold",
    "YrSold",
    "MiscVal",
]

# Numeric measurements stored as text; they are coerced, never one-hot encoded.
HOUSE_NUMERIC_TEXT = ("LotFrontage", "MasVnrArea", "GarageYrBlt")

HOUSE_SUBCLASS = "MSSubClass"


def keep_real_rows(df: DataFrame, id_col: str = "Id") -> DataFrame:
    """Drop placeholder rows: keep ``id > 0`` (NULL ids go too)."""
    return df.where(F.col(id_col) > 0)


def coerce_int_columns(
    schema: StructType, columns: Sequence[str] = HOUSE_INT_COLUMNS, suffix: str = "_INT", default: int = 0
) -> dict[str, Column]:
    """``<col>_INT`` expressions: strict integer parse of each value, ``default`` otherwise."""
    types = {f.name: f.dataType for f in schema.fields}
    return {f"{c}{suffix}": parse_int_or_zero(c, types[c], default) for c in columns}


def remodel_gap() -> Column:
    """Years from construction to remodelling; negatives kept, NULL propagates."""
    return F.col("YearRemodAdd") - F.col("YearBuilt")


def add_house_numbers(df: DataFrame) -> DataFrame:
    """Append the 32 ``_INT`` columns and ``RemodAdd`` in one projection."""
    cols = coerce_int_columns(df.schema)
    cols["RemodAdd"] = remodel_gap()
    return df.withColumns(cols)


class HouseNumbers(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage appending the coerced integers and the remodel gap."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return add_house_numbers(dataset)


def house_numeric_features() -> list[str]:
    return [f"{c}_INT" for c in HOUSE_INT_COLUMNS] + ["RemodAdd"]


def categorical_house_columns(schema: StructType) -> list[str]:
    """``MSSubClass`` then every text column except the numbers held as text."""
    texts = [
        f.name
        for f in schema.fields
        if isinstance(f.dataType, StringType) and f.name not in HOUSE_NUMERIC_TEXT
    ]
    return [HOUSE_SUBCLASS] + [c for c in texts if c != HOUSE_SUBCLASS]


def category_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to one (column, level) row per non-NULL cell, levels as exact text."""
    cells = F.inline(
        F.array(
            *[F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("string").alias("level")) for c in columns]
        )
    )
    return df.select(cells).where(F.col("level").isNotNull())


def level_counts(df: DataFrame, columns: Sequence[str], name: str = "rows") -> DataFrame:
    """Rows per (column, level); partial counts form before the shuffle."""
    return category_cells(df, columns).groupBy("column", "level").agg(F.count(F.lit(1)).alias(name))


def category_vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Learned vocabularies: (column, level, rows, idx), most frequent first, ties by text.

    The window runs over the per-level counts, one small partition per column.
    """
    order = Window.partitionBy("column").orderBy(F.col("rows").desc(), F.col("level").asc())
    return level_counts(df, columns).withColumn("idx", (F.row_number().over(order) - 1).cast("int"))


def one_hot_stages(
    columns: Sequence[str],
    drop_last: bool,
    handle_invalid: str = "keep",
    suffix: str = "_OHE",
    vocabulary: Mapping[str, Sequence[str]] | None = None,
) -> list:
    """StringIndexer plus OneHotEncoder over several columns at once.

    ``vocabulary`` gives the levels of each column in order; without it they are learned.
    Learned levels are indexed most frequent first, ties by text. With ``keep`` NULLs and
    unseen levels share an extra last index, which ``drop_last`` removes, so
    every known level keeps a slot and unknown values encode as all zeros.
    """
    idx = [f"{c}_IDX" for c in columns]
    if vocabulary is None:
        indexer = StringIndexer(
            inputCols=list(columns),
            outputCols=idx,
            handleInvalid=handle_invalid,
            stringOrderType="frequencyDesc",
        )
    else:
        levels = [list(vocabulary[c]) for c in columns]
        indexer = StringIndexerModel.from_arrays_of_labels(levels, list(columns), idx, handle_invalid)
    encoder = OneHotEncoder(
        inputCols=idx, outputCols=[f"{c}{suffix}" for c in columns], dropLast=drop_last
    )
    return [indexer, encoder]


def dictionary_codes(codes: DataFrame, field: str) -> list[str]:
    """The codes that a code dictionary (field, code, position) lists for ``field``, in its order.

    A dictionary is a fixed lookup table, so its codes fit on the driver.
    """
    listed = codes.where(F.col("field") == field).orderBy("position", "code").select("code")
    return [r[0] for r in listed.collect()]


def codebook_one_hot(value: Column, codes: Sequence[str]) -> tuple[Column, Column]:
    """Index and one-hot array against a fixed, ordered list of codes.

    ``codes`` comes from a code dictionary, so its size does not grow with the
    data; values outside it (or NULL) get a NULL index and all zeros.
    """
    if not codes:
        return F.lit(None).cast("int"), F.array().cast("array<double>")
    position = F.array_position(F.array(*[F.lit(c) for c in codes]), value.cast("string"))
    index = F.when(position > 0, (position - 1).cast("int"))
    one_hot = F.array(*[F.when(index == i, F.lit(1.0)).otherwise(F.lit(0.0)) for i in range(len(codes))])
    return index, one_hot
