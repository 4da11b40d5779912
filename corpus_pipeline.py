"""Prepare language-model training text from the ``documents`` table.

Five stages, each a function ``(spark, docs, root) -> DataFrame`` whose result is written
as Parquet and read again as the next one's documents:

1. language: keep documents with an identifiable language;
2. near duplicates: keep one document of each group of near-duplicates;
3. repeats: cut passages of some 50 words or more that also stand elsewhere;
4. mix: repeat or leave out documents so that sources reach their target sizes;
5. tokens: encode texts as token ids, and decode these as a check.

All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.bpe import BytePairTokenizer, encode_and_decode
from orderlake.llm.columns import fold_of
from orderlake.llm.languages import UNDETERMINED, label_languages, train_languages
from orderlake.llm.mixing import mix
from orderlake.llm.simhash import near_duplicate_groups
from orderlake.llm.storage import keep, read_table
from orderlake.llm.suffixes import remove_repeats

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Length in bytes from which a passage counts as repeated: 50 words of five letters and a space.
REPEATED_BYTES = 300


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with a language; ``lang`` is what their text shows.

    Null texts and texts without a letter have none and go. Without any labelled
    document to learn from, all documents stay as they are.
    """
    model = train_languages(docs.where(F.coalesce(fold_of("doc_id", 4) != 2, F.lit(False))))
    if not model.languages:
        return docs
    found = label_languages(docs, model).where(F.col("lang_pred") != UNDETERMINED)
    return found.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the least id of each group of near-duplicates.

    Rows without an id stay; of rows that repeat the least id, one stays.
    """
    groups = near_duplicate_groups(docs.where(F.col("doc_id").isNotNull()))
    # One row per group, too many to broadcast through the driver.
    kept = groups.select(F.col("component_id").alias("kept")).distinct().hint("merge")
    first = docs.where(F.col("doc_id").isNotNull()).join(kept, docs["doc_id"] == F.col("kept"), "left_semi").dropDuplicates(["doc_id"])
    return first.unionByName(docs.where(F.col("doc_id").isNull()))


def cut_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without long passages that also stand elsewhere; those left empty go."""
    cut = remove_repeats(docs.withColumn("no_text", F.isnull("text")), length=REPEATED_BYTES, whole_characters=True)
    shorter = F.size("spans") > 0
    texts = cut.withColumn("text", F.when(~F.col("no_text"), F.col("kept").cast("string"))).where(~shorter | (F.trim("text") != ""))
    return texts.withColumn("n_chars", F.when(shorter, F.char_length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document as often as the mix takes it: not at all, once or twice."""
    taken = mix(docs.withColumn("counted", F.col("text")), text_column="counted").where("copies > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """(doc_id, lang, source, n_tokens, ids, restored) of every document; ``restored`` tells
    that the ids decode to the very text (null: to an empty one)."""
    tokenizer = BytePairTokenizer.from_file(spark, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    restored = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encode_and_decode(docs, tokenizer).select("doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids", restored.alias("restored"))


STAGES = [
    ("language ID", identify_language),
    ("SimHash near-dedup", drop_near_duplicates),
    ("suffix-array dedup", cut_repeats),
    ("source mix", mix_sources),
    ("BPE encoding", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, root), "stage-" + name.lower().replace(" ", "-"))
    return docs
