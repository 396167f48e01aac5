"""Secrets in texts: long tokens and assigned values, judged by a random forest that removes the
false positives.

A candidate is a run of at least 20 key characters, or a value of at least 8
characters after an assignment or a secret's name. Hashes, identifiers, paths
and long words look much the same, so the forest weighs its length, the changes
between letters and digits, the part that dictionary words cover, the path of
the document and the neighbouring words. It is trained on labelled findings.
Everything is built from DataFrame functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockaudit.functions.joins import materialize

LONG = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
# A value may hold other signs, as passwords do, but a full stop does not end it.
ASSIGNED = r"""(?<=[=:]["'`]{0,1})[^\s"'`,;()<>{}\[\]=:]{7,}[^\s"'`,;()<>{}\[\]=:.]"""
CANDIDATE = f"{LONG}|{ASSIGNED}"
# Words that the dictionary may hold: the most frequent ones around findings.
DICTIONARY_WORDS = 400
TREES, DEPTH = 40, 6
SECRET_FROM = 0.5

# Neighbouring words that speak for a secret, for a harmless value, and for a
# place that holds examples.
NAMES_SECRET = r"(?i)key|token|secret|passw|pwd|auth|credential|bearer"
NAMES_VALUE = r"(?i)hash|sha|md5|commit|checksum|digest|uuid|revision|etag|build"
NAMES_EXAMPLE = r"(?i)test|example|sample|fixture|dummy|docs?/"


class SecretModel(NamedTuple):
    forest: RandomForestClassificationModel | None  # None without findings to learn from
    dictionary: list[str]


def candidates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``path``, ``word`` (position among the words of the text),
    ``candidate``, and the two words ``before`` and the one ``after`` it."""
    words = F.split("text", r"\s+")

    def marked(word: Column, i: Column) -> Column:
        """The word, after a ``=`` if the words before it name or assign it."""
        last, other = (F.coalesce(F.get("words", i - k), F.lit("")) for k in (1, 2))
        named = last.rlike(NAMES_SECRET) | (last.isin("is", "was") & other.rlike(NAMES_SECRET))
        return F.when((F.length(word) >= 8) & (last.rlike("[=:]$") | named), F.concat(F.lit("="), word)).otherwise(word)

    looked_at = F.transform("words", lambda w, i: F.struct(i.alias("i"), w.alias("w"), marked(w, i).alias("marked")))
    held = F.filter(looked_at, lambda x: x["marked"].rlike(CANDIDATE))
    near = [F.coalesce(F.get("words", F.col("at.i") + k), F.lit("")) for k in (-2, -1, 1)]
    found = (
        docs.filter(F.col("text").rlike(f"{LONG}|[=:]|{NAMES_SECRET}"))
        .select("doc_id", "path", words.alias("words"))
        .select("doc_id", "path", "words", F.explode(held).alias("at"))
    )
    return found.select(
        "doc_id", "path", F.col("at.i").alias("word"), F.col("at.w").alias("token"),
        F.concat_ws(" ", near[0], near[1]).alias("before"), near[2].alias("after"),
        F.explode(F.regexp_extract_all("at.marked", F.lit(CANDIDATE), F.lit(0))).alias("candidate"),
    )


def measured(found: DataFrame, dictionary: list[str]) -> tuple[DataFrame, list[str]]:
    """``found`` with the forest's inputs, and their names."""
    value, size = F.col("candidate"), F.length("candidate")
    context = F.concat_ws(" ", "before", F.split_part("token", F.col("candidate"), F.lit(1)))

    def share(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / size

    covered = F.length(F.regexp_replace(F.lower(value), "|".join(dictionary) or "$^", "")) / size
    inputs = {
        "f_length": F.least(size, F.lit(200)).cast("double"),
        "f_digits": share("[0-9]"),
        "f_capitals": share("[A-Z]"),
        "f_breaks": share("[+/_-]"),
        "f_signs": share("[^A-Za-z0-9+/_-]"),
        "f_changes": share("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "f_case_changes": share("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "f_repeats": share(r"(.)(?=\1)"),
        "f_dictionary": 1 - covered,
        "f_assigned": context.rlike("[=:]").cast("double"),
        "f_secret": context.rlike(NAMES_SECRET).cast("double"),
        "f_value": context.rlike(NAMES_VALUE).cast("double"),
        "f_after": F.col("after").rlike(NAMES_VALUE).cast("double"),
        "f_example": F.concat_ws(" ", "path", context).rlike(NAMES_EXAMPLE).cast("double"),
    }
    return found.withColumns(inputs), list(inputs)


def train(labelled: DataFrame) -> SecretModel:
    """Learn from ``labelled`` findings: ``text`` around a candidate, its ``path``,
    and ``secret``, true or false. Repeated rows count each time. Without any
    findings the model finds no secrets."""
    texts = labelled.select(F.monotonically_increasing_id().alias("doc_id"), "path", "text", "secret")
    texts = materialize(texts.filter(F.col("text").isNotNull() & F.col("secret").isNotNull()).repartition(4))
    words = texts.select(F.explode(F.regexp_extract_all("text", F.lit(r"\b[a-zA-Z]{3,12}\b"), F.lit(0))).alias("word"))
    common = words.groupBy(F.lower("word").alias("word")).count().orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS)
    dictionary = sorted((r["word"] for r in common.collect()), key=lambda w: (-len(w), w))
    found, inputs = measured(candidates(texts).join(texts.select("doc_id", F.col("secret").cast("double")), "doc_id"), dictionary)
    ready = VectorAssembler(inputCols=inputs, outputCol="inputs").transform(found).select("inputs", "secret")
    forest = RandomForestClassifier(
        featuresCol="inputs", labelCol="secret", numTrees=TREES, maxDepth=DEPTH, seed=1, cacheNodeIds=False
    )
    ready = materialize(ready)
    return SecretModel(None if ready.isEmpty() else forest.fit(ready), dictionary)


def find_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """The secrets of ``docs`` (``doc_id``, ``text``, ``path``): ``doc_id``,
    ``word``, ``candidate`` and ``score``, the forest's probability. Null and empty
    texts have none; a null path counts as empty. Repeated rows have equal findings,
    and an empty table has none."""
    found, inputs = measured(candidates(docs), model.dictionary)
    if model.forest is None:
        return found.select("doc_id", "word", "candidate", F.lit(0.0).alias("score")).limit(0)
    ready = VectorAssembler(inputCols=inputs, outputCol="inputs").transform(found)
    scored = model.forest.transform(ready).withColumn("score", vector_to_array("probability")[1])
    return scored.filter(F.col("score") >= SECRET_FROM).select("doc_id", "word", "candidate", "score")
