"""How far the sources of each language differ in the words they use.

Each task counts the terms of its documents by source and hands on the sums, which Spark
adds up per source and per language. Any two sources are then compared over the whole
vocabulary of their language by the triangular distance of their term shares, in whole
numbers. No vocabulary is ever held in one place, so it can grow with the corpus.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tablecast.llm.common import join_spread, map_texts, saved, slices, texts
from tablecast.sources.tables import read_table

MIN_DOCUMENTS = 10
TOP_TERMS = 10
VOCABULARY = 500_000
SCALE = 1_000_000_000

# Terms are runs of ASCII letters and of any characters beyond ASCII. In UTF-8, the bytes of
# the latter are all above 127, so texts are split as bytes: A-Z become small, the rest blank.
_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()


def source_term_counts(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, vocabulary: int = VOCABULARY) -> DataFrame:
    """(lang, source, term, count): how often each source of ``docs`` (lang, source, text) uses each term.

    Terms count that at least ``min_documents`` documents of the language have. Those that a
    source never uses have no row. No column may be NULL. A task hands on its sums whenever it
    holds more than ``vocabulary`` of them, which bounds its memory and changes no count.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses, documents = defaultdict(Counter), defaultdict(Counter)

        def sums() -> Iterator[pa.RecordBatch]:
            for (lang, source), counts in uses.items():
                terms = [term.decode(errors="replace") for term in counts]
                having = list(map(documents[lang, source].__getitem__, counts))
                columns = [[lang] * len(terms), [source] * len(terms), terms, list(counts.values()), having]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, types)), names)
            uses.clear()
            documents.clear()

        types = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()]
        names = ["lang", "source", "term", "count", "documents"]
        for part in slices(batches):
            groups = zip(part.column("lang").to_pylist(), part.column("source").to_pylist())
            for group, text in zip(groups, texts(part)):
                terms = text.translate(_LETTERS).split()
                uses[group].update(terms)
                documents[group].update(set(terms))
            if sum(map(len, uses.values())) > vocabulary:
                yield from sums()
        yield from sums()

    schema = "lang string, source string, term string, count long, documents long"
    found = map_texts(docs.select("lang", "source", "text"), run, schema)
    counts = saved(found.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents")))
    kept = counts.groupBy("lang", "term").agg(F.sum("documents").alias("all")).where(F.col("all") >= min_documents)
    return saved(counts.drop("documents").join(kept, ["lang", "term"], "left_semi"))


def _share(count: Column, size: Column) -> Column:
    """A term's smoothed share of ``size``, in billionths, at least 1."""
    return 1 + F.call_function("div", (count + 2).cast("decimal(28,0)") * F.lit(SCALE), size)


def _distance(p: Column, q: Column) -> Column:
    """The triangular distance of two shares, rounded down."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Distances between the sources of each language of ``docs`` (text, lang, source), and what sets each apart.

    Returns lang, source, part, item, value and rank. In part ``pair``, item is another
    source of the language, and value their distance summed over the language's whole
    vocabulary. In part ``term``, item is one of the ``top_terms`` terms that the source uses
    more than the language does and that are farthest from it. Shares are smoothed by adding 2
    to every count. NULL columns read as empty; a source without terms is compared too.

    Most terms are missing in most sources, so a pair starts from the distance it would have
    if both lacked every term. The terms that one source has are added as counts of equal
    shares, and only those that both have are looked at one by one.
    """
    docs = docs.select(*[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")])
    group = F.struct("lang", "source").alias("group")
    counts = source_term_counts(docs, min_documents).withColumn("group", group)
    sizes = counts.groupBy("group").agg(F.sum("count").alias("size"))
    languages = counts.groupBy("lang").agg(F.sum("count").alias("lang_size"), F.count_distinct("term").alias("terms"))
    groups = docs.select("lang", "source").distinct().withColumn("group", group).join(sizes, "group", "left").join(languages, "lang", "left")
    size = F.coalesce("size", F.lit(0)) + 2 * F.col("terms")
    groups = saved(
        groups.select(
            "group", "lang", "source", "terms",
            size.alias("size"),
            (F.col("lang_size") + 2 * F.col("terms")).alias("lang_size"),
            _share(F.lit(0), size).alias("none"),
        )
    )
    used = join_spread(counts.select("group", "term", "count"), groups, "group")
    used = saved(used.select("lang", "source", "term", "count", "lang_size", "none", _share(F.col("count"), F.col("size")).alias("share")))
    by_term = saved(
        used.groupBy("lang", "term").agg(
            _share(F.sum("count"), F.first("lang_size")).alias("usual"),
            F.collect_list(F.struct("source", "share", "none")).alias("uses"),
        )
    )

    share, none = F.col("share"), F.col("none")
    other_share, other_none = F.col("other.share"), F.col("other.none")
    others = groups.groupBy("lang").agg(F.collect_list(F.struct("source", "none")).alias("others"))
    lacking = join_spread(groups.select("lang", "source", "terms", "none"), others, "lang").withColumn("other", F.explode("others"))
    lacking = lacking.select("lang", "source", "other.source", F.coalesce(F.col("terms") * _distance(none, other_none), F.lit(0)))
    equal = saved(used.groupBy("lang", "source", "none", "share").agg(F.count("*").alias("terms")))
    single = join_spread(equal, others, "lang").withColumn("other", F.explode("others"))
    added = F.col("terms") * (_distance(share, other_none) - _distance(none, other_none))
    single = single.select("lang", "source", "other.source", added)
    both = by_term.select("lang", "uses", F.inline("uses")).withColumn("other", F.explode("uses")).where("source < other.source")
    change = _distance(share, other_share) - _distance(share, other_none) - _distance(none, other_share) + _distance(none, other_none)
    both = both.select("lang", "source", "other.source", change)

    def summed(values: DataFrame) -> DataFrame:
        return values.toDF("lang", "source", "item", "value").where("source <> item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    # What one side adds to a pair counts for both directions.
    halves = saved(summed(single).unionByName(summed(both)))
    mirrored = halves.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    pairs = summed(lacking).unionByName(halves).unionByName(mirrored).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order)
    above = by_term.select("lang", "usual", F.col("term").alias("item"), F.inline("uses")).where("share > usual")
    above = above.withColumn("value", _distance(share, F.col("usual"))).withColumn("rank", rank).where(F.col("rank") <= top_terms)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (
        pairs.withColumn("rank", rank).withColumn("part", F.lit("pair")).select(*columns)
        .unionByName(above.withColumn("part", F.lit("term")).select(*columns))
    )


def document_source_divergence(spark: SparkSession, base: str) -> DataFrame:
    """How far the sources of each language of ``documents`` differ, and by which terms."""
    return source_divergence(read_table(spark, base, "documents"))
