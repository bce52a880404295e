"""Passenger reports: profiles, survival rates, features and exports.

The passenger tables carry one row per record with a 0/1 ``Survived`` label
(training table only). Repeated records are counted as often as they occur.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tablecast.functions.columns import extract_title, map_codes, truncate_or_zero
from tablecast.functions.sql import register_functions
from tablecast.operators import profile
from tablecast.operators.features import (
    PASSENGER_FEATURES,
    PORT_CODES,
    PORT_DEFAULT,
    coerce_int_columns,
    derive_passenger_features,
    feature_assembler,
)
from tablecast.operators.rows import split_flag
from tablecast.runtime import ensure_checkpoint_dir, fresh_dir
from tablecast.sources.csv_io import export_run, read_csv, write_csv
from tablecast.sources.tables import read_table

log = logging.getLogger(__name__)

TRAIN = "passengers_train"
SCORE = "passengers_score"
LABEL = "Survived"
KEY = "PassengerId"
SPLIT_SEED = 12345


def _train(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, TRAIN)


# ----------------------------------------------------------- grouped rates


def survival_rate_by_class(spark: SparkSession, base: str) -> DataFrame:
    """Survival rate per ticket class."""
    return profile.rate_by(_train(spark, base), "Pclass", LABEL)


def survival_rate_by_port(spark: SparkSession, base: str) -> DataFrame:
    """Survival rate per port of embarkation as written; NULL is its own group."""
    return profile.rate_by(_train(spark, base), "Embarked", LABEL)


def survival_rate_by_sex(spark: SparkSession, base: str) -> DataFrame:
    """Survival rate per recorded sex value, uncleaned text."""
    return profile.rate_by(_train(spark, base), "Sex", LABEL)


def survival_rate_by_family(spark: SparkSession, base: str) -> DataFrame:
    """Survival rate with and without relatives aboard (NULL counts group apart)."""
    df = _train(spark, base)
    return profile.rate_by(df, (F.col("SibSp") + F.col("Parch") > 0).alias("hasFamily"), LABEL)


def survival_rate_by_fare(spark: SparkSession, base: str) -> DataFrame:
    """Survival rate per whole-number fare; a missing fare counts as 0."""
    return profile.rate_by(_train(spark, base), truncate_or_zero("Fare").alias("Fare_INT"), LABEL)


def survival_rate_by_title(spark: SparkSession, base: str) -> DataFrame:
    """Rows and survival rate per title taken from the name text."""
    df = _train(spark, base)
    return profile.rate_by(df, extract_title("Name").alias("title"), LABEL, with_rows="rows")


def port_counts(spark: SparkSession, base: str) -> DataFrame:
    """Passengers per port of embarkation, exact text, NULL included."""
    return profile.count_by(_train(spark, base), "Embarked", name="CNT")


def title_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Passengers per title taken from the name text."""
    return profile.count_by(_train(spark, base), extract_title("Name").alias("title"), name="cnt")


def binned_fare_survival(spark: SparkSession, base: str) -> DataFrame:
    """Per-fare survival rates grouped into at most ten round fare bands."""
    return profile.binned_rate(_train(spark, base), truncate_or_zero("Fare"), LABEL, max_bins=10)


def age_histogram_by_outcome(spark: SparkSession, base: str) -> DataFrame:
    """Passengers per age band (at most 50, missing ages in the first) and outcome."""
    return profile.histogram(_train(spark, base), truncate_or_zero("Age"), LABEL, max_bins=50)


def passenger_column_summary(spark: SparkSession, base: str) -> DataFrame:
    """One typed summary row per column of the labelled passengers."""
    return profile.summarize(_train(spark, base))


def passenger_preview(spark: SparkSession, base: str) -> DataFrame:
    """The ten labelled rows with the smallest PassengerId."""
    return profile.preview(_train(spark, base), KEY, 10)


def grouped_series(df: DataFrame) -> DataFrame:
    """Rows per outcome and value of everything the profile groups by: (section, key, Survived, cnt).

    Every row is unfolded into one cell per section, so one pass serves all of them.
    """
    keys = {
        "class": F.col("Pclass"),
        "port": F.col("Embarked"),
        "sex": F.col("Sex"),
        "family": F.col("SibSp") + F.col("Parch") > 0,
        "fare": truncate_or_zero("Fare"),
        "title": extract_title("Name"),
        "age": truncate_or_zero("Age"),
    }
    cells = [F.struct(F.lit(name).alias("section"), key.cast("string").alias("key")) for name, key in keys.items()]
    unfolded = df.select(F.inline(F.array(*cells)), F.col(LABEL))
    return unfolded.groupBy("section", "key", LABEL).agg(F.count("*").alias("cnt"))


def profile_passengers(df: DataFrame) -> DataFrame:
    """The profile of labelled passengers as one long table (section, key, rows, value, detail).

    - ``preview``: the ten rows with the smallest id, each as JSON in ``detail``;
    - ``summary``: each column's non-NULL count and mean, all its statistics as JSON;
    - ``rate_by_*``: rows and survival rate by class, port, sex, family, whole fare and title;
    - ``binned_fare_rate``: the fares' rates averaged per fare band;
    - ``age_histogram``: rows per age band and outcome (key ``band:outcome``);
    - ``port_counts``, ``title_counts``: rows per port and title.
    """
    ensure_checkpoint_dir(df.sparkSession)
    series = grouped_series(df).checkpoint()  # a few rows per distinct value, read by all sections below
    hits = F.sum(F.col(LABEL) * F.col("cnt"))
    totals = series.groupBy("section", "key").agg(F.sum("cnt").alias("rows"), hits.alias("hits"))

    def part(frame: DataFrame, section, key, rows, value=None, detail=None) -> DataFrame:
        return frame.select(
            (F.lit(section) if isinstance(section, str) else section).alias("section"),
            F.col(key).cast("string").alias("key"),
            (F.lit(None) if rows is None else F.col(rows)).cast("long").alias("rows"),
            (F.lit(None) if value is None else value).cast("double").alias("value"),
            (F.lit(None) if detail is None else detail).cast("string").alias("detail"),
        )

    def values(frame: DataFrame, section: str) -> DataFrame:
        return frame.where(F.col("section") == section).withColumn("v", F.col("key").cast("int"))

    as_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    ages = profile.bin_counts(values(series, "age"), LABEL, 50)
    parts = [
        part(profile.preview(df, KEY, 10), "preview", KEY, None, detail=as_json),
        part(profile.summarize(df), "summary", "column", "non_null", F.col("mean"), as_json),
        part(totals.where(F.col("section") != "age"), F.concat(F.lit("rate_by_"), "section"), "key", "rows",
             F.col("hits") / F.col("rows")),
        part(totals.where(F.col("section").isin("port", "title")), F.concat("section", F.lit("_counts")), "key", "rows"),
        part(profile.bin_rates(values(totals, "fare"), 10), "binned_fare_rate", "bin_start", "rows",
             F.col("rate_unweighted")),
        part(ages.withColumn("key", F.concat_ws(":", "bin_start", LABEL)), "age_histogram", "key", "cnt"),
    ]
    return reduce(DataFrame.unionByName, parts)


def passenger_profile(spark: SparkSession, base: str) -> DataFrame:
    """Preview, column statistics, rates, histogram and counts of the labelled passengers."""
    return profile_passengers(_train(spark, base))


# ------------------------------------------------------- cleaning and lookups


def fill_ages(df: DataFrame, known_from: DataFrame) -> DataFrame:
    """``df`` with missing ages (NULL, NaN) filled in, and ``imputed`` telling which.

    A missing age becomes the median of the known ages of ``known_from`` with the
    same title, or of all of them if the title is NULL or has none.
    """
    age = F.nanvl(F.col("Age").cast("double"), F.lit(None).cast("double"))
    title = extract_title("Name")
    known = known_from.select(title.alias("title"), age.alias("age")).where(F.col("age").isNotNull())
    by_title = known.where(F.col("title").isNotNull()).groupBy("title").agg(F.median("age").alias("title_age"))
    overall = known.agg(F.median("age").alias("any_age"))  # one row
    found = df.withColumn("title", title).join(by_title, "title", "left").crossJoin(F.broadcast(overall))
    return found.select(
        *[F.coalesce(age, "title_age", "any_age").alias(c) if c == "Age" else F.col(c) for c in df.columns],
        age.isNull().alias("imputed"),
    )


def passenger_age_imputation(spark: SparkSession, base: str) -> DataFrame:
    """The age of every passenger of both tables, missing ones filled in by title."""
    tables = [read_table(spark, base, t).select(F.lit(t).alias("table"), KEY, "Name", "Age") for t in (TRAIN, SCORE)]
    filled = fill_ages(tables[0].unionByName(tables[1]), _train(spark, base))
    return filled.select("table", KEY, "Age", "imputed")


def ticket_companions(train: DataFrame, score: DataFrame) -> DataFrame:
    """For each row of ``score``, the people on its ticket and the survivors among the labelled ones.

    People count once per ticket, however many rows they have.
    """
    people = (
        train.select("Ticket", KEY, F.lit(1).alias("labelled"), (F.col(LABEL) == 1).cast("int").alias("survived"))
        .unionByName(score.select("Ticket", KEY, F.lit(0).alias("labelled"), F.lit(0).alias("survived")))
        .groupBy("Ticket", KEY)
        .agg(F.max("labelled").alias("labelled"), F.max("survived").alias("survived"))
    )
    parties = people.groupBy("Ticket").agg(
        F.count("*").alias("party_size"), F.sum("labelled").alias("labelled"), F.sum("survived").alias("survived")
    )
    rate = F.col("survived") / F.nullif("labelled", F.lit(0))
    return (
        score.select(KEY, "Ticket")
        .join(parties, "Ticket", "left")
        .select(KEY, "Ticket", "party_size", "labelled", "survived", rate.alias("survival_rate"))
    )


def passenger_ticket_companions(spark: SparkSession, base: str) -> DataFrame:
    """Party size and labelled survivors on the ticket of every scoring passenger."""
    return ticket_companions(_train(spark, base), read_table(spark, base, SCORE))


def passenger_number_coercion(spark: SparkSession, base: str) -> DataFrame:
    """Age, fare and ticket of the scoring passengers as whole numbers, -1 where there is none."""
    score = read_table(spark, base, SCORE)
    numbers = coerce_int_columns(score.schema, ["Age", "Fare", "Ticket"], default=-1)
    return score.select(KEY, *[number.alias(name) for name, number in numbers.items()])


# ------------------------------------------------------------------ features


def passenger_features(spark: SparkSession, base: str) -> DataFrame:
    """The ten derived survival features per record."""
    df = derive_passenger_features(_train(spark, base))
    return df.select(
        KEY, "child", "male", "female", "Age2", "Fare2", "hasFamily", "pClass1", "pClass2", "embarkedQ", "embarkedC"
    )


def passenger_titles(spark: SparkSession, base: str) -> DataFrame:
    """Each record's title taken from the raw name."""
    return _train(spark, base).select(KEY, extract_title("Name").alias("title"))


def passenger_port_codes(spark: SparkSession, base: str) -> DataFrame:
    """Port of embarkation as an integer code (S 1, C 2, Q 3, anything else 1)."""
    return _train(spark, base).select(KEY, map_codes("Embarked", PORT_CODES, PORT_DEFAULT).alias("port_code"))


# The feature functions called by name from SQL text over the passenger view.
PASSENGER_FUNCTIONS_QUERY = """
SELECT PassengerId,
       extractTitle(Name) AS title,
       convertEmbarked(Embarked) AS port_code,
       convertDouble(Age) AS Age2,
       convertDouble(Fare) AS Fare2,
       child(convertDouble(Age)) AS child,
       male(Sex, convertDouble(Age)) AS male,
       female(Sex, convertDouble(Age)) AS female,
       hasFamily(SibSp, Parch) AS hasFamily,
       pClass1(Pclass) AS pClass1,
       pClass2(Pclass) AS pClass2,
       embarkedQ(Embarked) AS embarkedQ,
       embarkedC(Embarked) AS embarkedC
FROM passengers_train
"""


def passenger_sql_functions(spark: SparkSession, base: str) -> DataFrame:
    """Every feature function's value per record, computed through SQL text."""
    register_functions(spark)
    _train(spark, base).createOrReplaceTempView(TRAIN)
    return spark.sql(PASSENGER_FUNCTIONS_QUERY)


def passenger_feature_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The ten features per record as one ordered array of doubles."""
    df = derive_passenger_features(_train(spark, base))
    assembled = feature_assembler(PASSENGER_FEATURES).transform(df)
    return assembled.select(KEY, vector_to_array("features").alias("features"))


def survival_split(spark: SparkSession, base: str) -> DataFrame:
    """The repeatable 70/30 split by PassengerId (seed 12345)."""
    return _train(spark, base).select(KEY, split_flag(KEY, SPLIT_SEED).alias("in_train"))


# ------------------------------------------------------------ possible copies


def same_people(records: DataFrame) -> DataFrame:
    """Pairs of ids in ``records`` (PassengerId, Name, Age) that may be one person.

    Two records match when their ages are equal and known and their names at most one edit
    apart, but for case and white space. Returns first and second (the smaller and the larger
    id) and edits. Names one edit apart become equal if the right character is left out of the
    longer or of both, so only names with such a short form in common are compared. Equal
    names of one age are compared once, however many people have them.
    """
    spaced = F.regexp_replace(F.lower("Name"), r"(?U)[\s\x1C-\x1F]+", " ")
    known = F.col("Age").isNotNull() & ~F.isnan("Age")
    people = records.where(known).select(KEY, "Age", F.trim(spaced).alias("name")).where("name <> ''").distinct()
    names = people.select("Age", "name").distinct()
    shorter = F.transform(
        F.sequence(F.lit(1), F.char_length("name")),
        lambda i: F.concat(F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, F.char_length("name"))),
    )
    forms = names.select("Age", "name", F.explode(F.array_distinct(F.array_append(shorter, F.col("name")))).alias("form"))
    forms = forms.select("Age", "name", F.xxhash64("form").alias("form"))
    # Compressed files and unfolded names look small to the planner, which would broadcast them: hence merge joins.
    close = forms.hint("merge").join(forms.withColumnRenamed("name", "other"), ["Age", "form"]).where("name < other")
    close = close.select("Age", "name", "other").distinct().where(F.levenshtein("name", "other") == 1)
    pairs = names.select("Age", "name", F.col("name").alias("other"), F.lit(0).alias("edits")).unionByName(
        close.withColumn("edits", F.lit(1))
    )
    others = people.select(F.col(KEY).alias("other_id"), "Age", F.col("name").alias("other"))
    matches = pairs.join(people.hint("merge"), ["Age", "name"]).join(others.hint("merge"), ["Age", "other"])
    matches = matches.where(F.col(KEY) != F.col("other_id"))
    ids = F.least(KEY, "other_id").alias("first"), F.greatest(KEY, "other_id").alias("second")
    return matches.groupBy(*ids).agg(F.min("edits").alias("edits"))


def possible_same_passengers(spark: SparkSession, base: str) -> DataFrame:
    """Passengers, labelled or not, who may be recorded under two ids."""
    labelled, others = (df.select(KEY, "Name", "Age") for df in (_train(spark, base), read_table(spark, base, SCORE)))
    return same_people(labelled.unionByName(others))


# ------------------------------------------------------------------- exports


def roundtrip_csv(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as a headed CSV folder, read it back with inferred types,
    and cast the result to the source types.

    Text stays text, whatever its values look like (``007``), and may hold line breaks.
    """
    spark = df.sparkSession
    write_csv(df, folder)
    is_text = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)}
    found = read_csv(spark, folder, multiline=bool(is_text)).schema
    types = [StructField(f.name, StringType() if f.name in is_text else f.dataType) for f in found.fields]
    back = read_csv(spark, folder, schema=StructType(types), multiline=bool(is_text))
    inferred = {f.name: f.dataType.simpleString() for f in back.schema.fields}
    log.info("csv inferred types: %s", inferred)
    return back.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in df.schema.fields])


def passengers_csv_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Labelled passengers after a write and read of a headed CSV folder."""
    return roundtrip_csv(_train(spark, base), fresh_dir(spark, "csv-roundtrip") + "/passengers")


def gender_baseline(score: DataFrame) -> DataFrame:
    """Survived is 1 exactly when Sex is the text 'female'."""
    return score.select(KEY, F.col("Sex").eqNullSafe("female").cast("int").alias(LABEL))


def gender_baseline_submission(spark: SparkSession, base: str, out_base: str | None = None,
                               run_id: str | None = None) -> DataFrame:
    """Export the sex-only baseline and return the rows read back from the run folder."""
    out_base = out_base or fresh_dir(spark, "exports", "gender_baseline")
    preds = gender_baseline(read_table(spark, base, SCORE))
    path = export_run(preds, out_base, run_id)
    log.info("gender baseline written to %s", path)
    return read_csv(spark, path, schema=preds.schema)
