"""House reports: coercion, vocabularies, dictionary checks, profiles, sketches.

The house tables hold one row per sale with an ``Id``, a ``SalePrice`` label
(training only) and 60 inputs, some of them numbers held as text. Rows with
``Id <= 0`` are placeholders; the encoders learn only from real rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tablecast.functions.columns import log_target, strict_int_or_null
from tablecast.operators import profile
from tablecast.operators.features import (
    HOUSE_INT_COLUMNS,
    HOUSE_SUBCLASS,
    HouseNumbers,
    categorical_house_columns,
    category_cells,
    category_vocabulary,
    codebook_one_hot,
    coerce_int_columns,
    dictionary_codes,
    feature_assembler,
    house_numeric_features,
    keep_real_rows,
    level_counts,
    one_hot_stages,
    remodel_gap,
)
from tablecast.runtime import fresh_dir
from tablecast.sources.csv_io import read_csv, write_csv
from tablecast.sources.tables import read_table
from tablecast.streaming.schemas import HOUSES_SCORE

TRAIN = "houses_train"
SCORE = "houses_score"
CODES = "house_codes"
KEY = "Id"


def _train(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, TRAIN)


def _score(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, SCORE)


# ---------------------------------------------------------------- projections


def house_int_coercion(spark: SparkSession, base: str) -> DataFrame:
    """The 32 numeric inputs of the scoring houses as strict integers (0 when not one)."""
    df = _score(spark, base)
    cols = coerce_int_columns(df.schema)
    return df.select(KEY, *[expr.alias(name) for name, expr in cols.items()])


def house_remodel_gap(spark: SparkSession, base: str) -> DataFrame:
    """Years between construction and remodelling per training sale."""
    return _train(spark, base).select(KEY, remodel_gap().alias("RemodAdd"))


def house_log_price(spark: SparkSession, base: str) -> DataFrame:
    """The price job's label, ln(SalePrice + 1), next to each training price."""
    return _train(spark, base).select(KEY, "SalePrice", log_target("SalePrice").alias("SalePriceLog"))


# --------------------------------------------------------------- vocabularies


def house_subclass_index(spark: SparkSession, base: str) -> DataFrame:
    """Dwelling-subclass vocabulary of real training rows: rows and 0-based index."""
    vocab = category_vocabulary(keep_real_rows(_train(spark, base)), [HOUSE_SUBCLASS])
    return vocab.select(F.col("level").cast("int").alias(HOUSE_SUBCLASS), "rows", "idx")


def house_category_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    """Vocabulary of every categorical column at once: rows and index per level."""
    df = keep_real_rows(_train(spark, base))
    return category_vocabulary(df, categorical_house_columns(df.schema))


def house_subclass_one_hot(spark: SparkSession, base: str) -> DataFrame:
    """Dwelling subclass of real training rows one-hot encoded, least frequent slot dropped."""
    df = keep_real_rows(_train(spark, base))
    stages = one_hot_stages([HOUSE_SUBCLASS], drop_last=True, handle_invalid="error")
    encoded = Pipeline(stages=stages).fit(df).transform(df)
    return encoded.select(KEY, HOUSE_SUBCLASS, vector_to_array(f"{HOUSE_SUBCLASS}_OHE").alias(f"{HOUSE_SUBCLASS}_OHE"))


def unseen_house_levels(spark: SparkSession, base: str) -> DataFrame:
    """Categorical values of real scoring rows that real training rows never hold."""
    train = keep_real_rows(_train(spark, base))
    score = keep_real_rows(_score(spark, base))
    columns = categorical_house_columns(train.schema)
    seen = category_cells(train, columns).distinct()
    return level_counts(score, columns, "score_rows").join(seen, ["column", "level"], "left_anti")


def _dictionary_fields(codes: DataFrame) -> list[str]:
    # The code dictionary is a fixed lookup table (it does not grow with the
    # data), so its list of field names is small enough to bring to the driver.
    return [r[0] for r in codes.select("field").distinct().orderBy("field").collect()]


def house_undocumented_levels(spark: SparkSession, base: str) -> DataFrame:
    """Values found in either house table that the code dictionary does not list."""
    train = _train(spark, base)
    score = _score(spark, base)
    codes = read_table(spark, base, CODES)
    present = set(train.columns) | set(score.columns)
    fields = [f for f in _dictionary_fields(codes) if f in present]
    train_cols = [f for f in fields if f in train.columns]
    score_cols = [f for f in fields if f in score.columns]
    counts = level_counts(train, train_cols, "train_rows").join(
        level_counts(score, score_cols, "score_rows"), ["column", "level"], "full"
    )
    listed = codes.select(F.col("field").alias("column"), F.col("code").alias("level"))
    return (
        counts.join(listed, ["column", "level"], "left_anti")
        .select(
            "column",
            "level",
            F.coalesce("train_rows", F.lit(0)).cast("long").alias("train_rows"),
            F.coalesce("score_rows", F.lit(0)).cast("long").alias("score_rows"),
        )
    )


def house_codebook_encoding(spark: SparkSession, base: str) -> DataFrame:
    """Dwelling subclass of real scoring rows encoded against the dictionary's codes."""
    ordered = dictionary_codes(read_table(spark, base, CODES), HOUSE_SUBCLASS)
    score = keep_real_rows(_score(spark, base))
    index, one_hot = codebook_one_hot(F.col(HOUSE_SUBCLASS), ordered)
    return score.select(KEY, HOUSE_SUBCLASS, index.alias("code_index"), one_hot.alias("one_hot"))


# ------------------------------------------------------------------ profiles


def house_schema_drift(spark: SparkSession, base: str) -> DataFrame:
    """Columns whose type differs between the training and scoring tables."""
    train = {f.name: f.dataType.simpleString() for f in _train(spark, base).schema.fields}
    score = {f.name: f.dataType.simpleString() for f in _score(spark, base).schema.fields}
    order = list(train) + [c for c in score if c not in train]
    rows = [(c, train.get(c), score.get(c)) for c in order if train.get(c) != score.get(c)]
    schema = StructType(
        [
            StructField("column", StringType(), False),
            StructField("train_type", StringType(), True),
            StructField("score_type", StringType(), True),
        ]
    )
    return spark.createDataFrame(rows, schema)


def house_profile(spark: SparkSession, base: str, show: bool = True) -> DataFrame:
    """One typed summary row per column of the training houses.

    With ``show``, the schema and the ten rows with the smallest ``Id`` are printed
    first, as the job's look at its input.
    """
    df = _train(spark, base)
    if show:
        df.printSchema()
        profile.preview(df, KEY, 10).show(vertical=True)
    return profile.summarize(df)


def house_price_by_neighborhood(spark: SparkSession, base: str) -> DataFrame:
    """Rows, exact median and mean log price of each neighbourhood, without placeholder rows."""
    price = log_target("SalePrice")
    price = F.when(F.col("SalePrice") > -1, price)
    return (
        keep_real_rows(_train(spark, base))
        .groupBy("Neighborhood")
        .agg(
            F.count("*").alias("rows"),
            F.median(price).alias("median_log_price"),
            F.avg(price).alias("mean_log_price"),
        )
    )


def house_preview(spark: SparkSession, base: str) -> DataFrame:
    """The ten training rows with the smallest Id."""
    return profile.preview(_train(spark, base), KEY, 10)


def coercion_losses(df: DataFrame, table: str, columns: list[str] = HOUSE_INT_COLUMNS) -> DataFrame:
    """Per column: rows, NULLs, 'NA' texts, other unparsable texts and zeros after coercion.

    Columns are counted in groups of 24 so that each one-row aggregation keeps
    at most 97 buffer fields and stays in generated code; every group scans
    only its own columns.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = []
    for start in range(0, len(columns), 24):
        group = columns[start:start + 24]
        aggs = [F.count(F.lit(1)).alias("rows")]
        for i, c in enumerate(group):
            x = F.col(c)
            parsed = strict_int_or_null(c, types[c])
            na = (x == F.lit("NA")) if isinstance(types[c], StringType) else F.lit(False)
            aggs += [
                F.count_if(x.isNull()).alias(f"nulls_{i}"),
                F.count_if(na).alias(f"na_{i}"),
                F.count_if(x.isNotNull() & ~na & parsed.isNull()).alias(f"bad_{i}"),
                F.count_if(F.coalesce(parsed, F.lit(0)) == 0).alias(f"zeros_{i}"),
            ]
        structs = [
            F.struct(
                F.lit(table).alias("table"),
                F.lit(c).alias("column"),
                F.col("rows").cast("long").alias("rows"),
                F.col(f"nulls_{i}").cast("long").alias("nulls"),
                F.col(f"na_{i}").cast("long").alias("na"),
                F.col(f"bad_{i}").cast("long").alias("unparsed"),
                F.col(f"zeros_{i}").cast("long").alias("zeros"),
            )
            for i, c in enumerate(group)
        ]
        parts.append(df.agg(*aggs).select(F.inline(F.array(*structs))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def house_coercion_losses(spark: SparkSession, base: str) -> DataFrame:
    """Per table and numeric input: values that integer coercion turns into zero."""
    return coercion_losses(_train(spark, base), TRAIN).unionByName(coercion_losses(_score(spark, base), SCORE))


# Probabilities reported by the price-scale check.
PRICE_QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_price_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate sale-price quantiles of the real training houses (rank error 1e-4)."""
    df = keep_real_rows(_train(spark, base))
    return profile.approx_quantiles(df, "SalePrice", PRICE_QUANTILES, accuracy=10000, name="price").select(
        F.col("p").cast("double"), F.col("price").cast("long")
    )


def approx_house_distinct_levels(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct non-NULL values per training column (about 1% error)."""
    return profile.approx_distinct(_train(spark, base))


# ------------------------------------------------------------- feature vectors


def subclass_vector_stages() -> list:
    """Subclass one-hot (one slot per training level, unseen all zeros), numbers, assembly."""
    return [
        HouseNumbers(),
        *one_hot_stages([HOUSE_SUBCLASS], drop_last=True, handle_invalid="keep"),
        feature_assembler([f"{HOUSE_SUBCLASS}_OHE", *house_numeric_features()]),
    ]


def house_feature_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The price model's feature vector for each real scoring house."""
    train = keep_real_rows(_train(spark, base))
    score = keep_real_rows(_score(spark, base))
    model = Pipeline(stages=subclass_vector_stages()).fit(train)
    return model.transform(score).select(KEY, vector_to_array("features").alias("features"))


def houses_csv_roundtrip_typed(spark: SparkSession, base: str) -> DataFrame:
    """Scoring houses written as headed CSV and read back under their declared schema.

    Reading under a schema skips inference, so numbers held as text (' 65',
    '65.0', '', 'NA') come back as the exact text they were.
    """
    folder = fresh_dir(spark, "csv-roundtrip") + "/houses_score"
    write_csv(_score(spark, base), folder)
    return read_csv(spark, folder, schema=HOUSES_SCORE)
