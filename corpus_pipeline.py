"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes the documents that the one before it kept, as
``(spark, docs, root)``, and returns a DataFrame. ``run`` applies them all to
``{root}/documents.parquet`` and saves each result in the cluster's shared folder.

In every stage a null text is an empty one, an empty table stays empty, and
columns that a stage doesn't need are passed on whatever their names.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchscope.llm.bytepairs import encode_texts
from dispatchscope.llm.mixing import mix_sources
from dispatchscope.llm.passages import remove_repeated
from dispatchscope.llm.repetition import repetition_rules
from dispatchscope.llm.similar import similar_texts
from dispatchscope.llm.tables import read_documents
from dispatchscope.sources.parquet import saved
from dispatchscope.sources.storage import new_run_dir

#: Bytes of a passage that is removed where it occurs again: less than 50 words usually take.
PASSAGE_BYTES = 240


def _keyed(docs: DataFrame) -> DataFrame:
    """Each distinct id and text once: ``row`` with all columns, ``id`` and ``text_key``."""
    key = F.md5(F.coalesce("text", F.lit("")).cast("binary"))
    return docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), key.alias("text_key")).dropDuplicates(["id", "text_key"])


def _matched(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The documents that ``wanted`` names by ``id`` and ``text_key``, with its other columns."""
    rows, named = _keyed(docs), wanted.withColumnRenamed("id", "wanted_id").withColumnRenamed("text_key", "wanted_key")
    return rows.join(named, rows["id"].eqNullSafe(named["wanted_id"]) & (rows["text_key"] == named["wanted_key"]))


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that the quality rules reject, empty ones among them; repeated rows stay."""
    packed = docs.select(F.struct("*").alias("row"), "text")
    return repetition_rules(packed, carry={"row": "row"}).where("kept").select("row.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document of the least id of each class of similar texts, once if its row is repeated."""
    first = similar_texts(docs).where("first").select(F.col("doc_id").alias("id"), "text_key").distinct()
    return _matched(docs, first).select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove later copies of passages; a document of which nothing is left goes.

    A later copy keeps what it shares with a longer passage that occurs there
    first. It can go once the copies of the longer one are gone, so this is
    repeated until nothing more is removed. Passages that only arise where others
    were cut out don't count, so only texts that shared a passage are looked at again.
    """
    rest = F.struct(*(x for x in docs.columns if x != "text"))
    left, done, removed = docs.select(rest.alias("rest"), "doc_id", "text"), [], True
    while removed:
        cut = saved(remove_repeated(left, PASSAGE_BYTES, carry=("rest",), characters=True), "passages")
        removed = not cut.where("n_removed > 0").isEmpty()
        texts = cut.where("n_removed = 0 or n_removed < n_bytes").select("rest", "doc_id", F.col("kept").cast("string").alias("text"), "shared")
        done.append(texts.where(~F.col("shared") if removed else F.lit(True)).drop("shared"))
        left = texts.where("shared").drop("shared")
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return reduce(DataFrame.unionByName, done).select(*(changed.get(x, F.col("rest")[x]).alias(x) for x in docs.columns))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of words.

    Empty texts are left out. Rows of equal id and text count as one that is taken as often as all of them.
    """
    key = F.struct(F.col("doc_id").alias("id"), F.md5(F.coalesce("text", F.lit("")).cast("binary")).alias("text_key"))
    taken = mix_sources(docs.select(key.alias("doc_id"), "text", "source")).where("taken > 0")
    times = taken.groupBy("doc_id").agg(F.sum(F.expr("taken div size")).alias("times")).select("doc_id.*", "times")
    return _matched(docs, times).select("row", F.explode(F.sequence(F.lit(1).cast("long"), "times"))).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of each text, in place of it; an empty text has none."""
    rest = F.struct(*(x for x in docs.columns if x != "text"))
    encoded = encode_texts(docs.select(rest.alias("rest"), "text"), carry=("rest",))
    return encoded.select("rest.*", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality_rules", keep_good),
    ("similar_texts", keep_one_of_similar),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix),
    ("token_ids", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents below ``root``; each result is saved and read again."""
    docs, folder = read_documents(spark, root), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        found = stage(spark, docs, root)
        found.write.parquet(f"{folder}/{name}")
        docs = spark.read.schema(found.schema).parquet(f"{folder}/{name}")
    return docs
