"""Delete repeated runs of lines: the first copy stays, later copies go.

Texts are sequences of line ids.  Prefix doubling names every suffix by its
first 1, 2, 4, ... lines: suffixes with the same name form one interval of the
suffix array, with that many lines as common prefix, and the name is the first
place where those lines occur.  Two overlapping names identify a run of any
length, so a run has an earlier copy if its pair of names occurs earlier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickguard.llm.stored import stored

MIN_WORDS = 50
_PLACE = ("id", "doc", "seq")


def _document(id_col: str, text_col: str) -> Column:
    """Tells documents apart; rows with the same id and text are one document."""
    return F.xxhash64(F.col(id_col).cast("string"), F.col(text_col))


def text_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The non-blank lines of all texts: number among them (seq), number in the text (line), code and words."""
    lines = F.transform(F.split(text_col, "\n", -1), lambda x, k: F.struct(k.alias("line"), F.trim(x).alias("text")))
    full = F.filter(lines, lambda x: x["text"].rlike(r"\S"))
    rows = docs.select(F.col(id_col).alias("id"), _document(id_col, text_col).alias("doc"), F.posexplode(full).alias("seq", "at"))
    words = F.size(F.split("at.text", r"\s+"))
    code = F.struct(F.xxhash64("at.text"), F.hash("at.text"))
    return rows.select("id", "doc", "seq", "at.line", code.alias("code"), words.alias("words")).dropDuplicates(["doc", "seq"])


def run_windows(lines: DataFrame, min_words: int) -> DataFrame:
    """From every line, the shortest runs of at least ``min_words`` that begin or end with it.

    Together they cover exactly the runs of that many words or more.
    """
    order = Window.partitionBy("doc").orderBy("seq")
    lines = lines.withColumn("after", F.sum("words").over(order)).withColumn("before", F.col("after") - F.col("words"))
    ahead = Window.partitionBy("doc").orderBy("before").rangeBetween(0, min_words - 1)
    back = Window.partitionBy("doc").orderBy("after").rangeBetween(-(min_words - 1), 0)

    def run(frame: Window) -> Column:
        edges = [F.min("seq").over(frame).alias("first"), F.count("*").over(frame).cast("int").alias("lines")]
        spans = [F.min("line").over(frame).alias("from"), F.max("line").over(frame).alias("to")]
        return F.struct(*edges, *spans, F.sum("words").over(frame).alias("words"))

    both = lines.select("id", "doc", run(ahead).alias("ahead"), run(back).alias("back"))
    runs = both.select("id", "doc", F.explode(F.array("ahead", "back")).alias("run")).select("id", "doc", "run.*")
    return runs.where(F.col("words") >= min_words).drop("words").distinct()


def _repeated(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Name the rows whose ``keys`` occur at several places by the first of these."""
    place = F.struct(*_PLACE)
    groups = rows.groupBy(*keys).agg(F.min(place).alias("earliest"), F.max(place).alias("latest"))
    groups = groups.where("earliest <> latest")
    return rows.join(groups, keys).select(*_PLACE, F.col("earliest").alias("name"))


def repeated_prefixes(lines: DataFrame, longest: int) -> DataFrame:
    """(doc, seq, level, name) of the suffixes whose first 2**level lines occur more than once, up to ``longest`` lines."""
    level, names = 0, stored(_repeated(lines, ["code"]))
    levels = names.withColumn("level", F.lit(0))
    while 2 << level <= longest:
        nexts = names.select("doc", (F.col("seq") - (1 << level)).alias("seq"), F.col("name").alias("then"))
        names = stored(_repeated(names.join(nexts, ["doc", "seq"]), ["name", "then"]))
        level += 1
        levels = levels.union(names.withColumn("level", F.lit(level)))
    return levels.select("doc", "seq", "level", "name")


def later_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """(doc, from, to): line numbers of the runs of at least ``min_words`` that occur earlier.

    Earlier means in a document with a smaller id, or before in the same one.
    Such runs may overlap; together they make up the longest repeated runs.
    """
    lines = stored(text_lines(docs, id_col, text_col))
    runs = stored(run_windows(lines, min_words))
    longest = runs.agg(F.max("lines")).first()[0] or 0
    names = repeated_prefixes(lines, longest)
    runs = runs.withColumn("level", F.length(F.bin("lines")) - 1)
    head = names.select("doc", F.col("seq").alias("first"), "level", F.col("name").alias("head"))
    tail = names.select("doc", F.col("seq").alias("rest"), "level", F.col("name").alias("tail"))
    runs = runs.join(head, ["doc", "first", "level"])
    runs = runs.withColumn("rest", (F.col("first") + F.col("lines") - F.pow(F.lit(2), "level")).cast("int"))
    runs = runs.join(tail, ["doc", "rest", "level"]).withColumn("place", F.struct("id", "doc", "first"))
    earliest = runs.groupBy("lines", "head", "tail").agg(F.min("place").alias("earliest"), F.max("place").alias("last"))
    runs = runs.join(earliest.where("earliest <> last"), ["lines", "head", "tail"])
    return runs.where("place > earliest").select("doc", "from", "to").distinct()


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Delete later copies of repeated runs of lines from ``text_col``; add ``lines_removed``.

    Lines are compared without blanks at their ends, and blank lines do not
    interrupt a run; between deleted lines some of them may stay.  Short repeated lines stay unless they belong to a
    repeated run of ``min_words`` or more.  Rows with the same id and text keep
    equal texts; a null text stays null.  A ``lines_removed`` column that ``docs``
    already has is replaced; all other columns stay.
    """
    copies = later_copies(docs, id_col, text_col, min_words)
    gone = copies.groupBy(F.col("doc").alias("_doc")).agg(F.flatten(F.collect_set(F.sequence("from", "to"))).alias("_gone"))
    lines = F.split(text_col, "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_gone")
    text = F.array_join(F.transform(kept, lambda k: F.get(lines, k)), "\n")
    removed = F.when(F.col("_gone").isNull(), 0).otherwise(F.size(F.array_distinct("_gone")))
    docs = docs.drop("lines_removed")
    joined = docs.withColumn("_doc", _document(id_col, text_col)).join(gone, "_doc", "left")
    columns = [F.when(F.col("_gone").isNull(), F.col(c)).otherwise(text).alias(c) if c == text_col else F.col(c) for c in docs.columns]
    return joined.select(*columns, removed.alias("lines_removed"))
